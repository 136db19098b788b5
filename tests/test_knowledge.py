"""Chunking, point ids, vector index, dense retrieval and retrieval quality."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import functions as F

from orderlake.plans import knowledge as K
from orderlake.session import new_run_dir
from orderlake.tables import read_table

DOC_SCHEMA = ("doc_id string, title string, domain string, authority string, status string, scopes array<string>, "
              "owner string, version string, updated_at timestamp, body string")


def test_chunks_follow_headings_and_fences(spark):
    """Made-up documents with the chunks they must give."""
    bodies = {
        "plain": "intro line\n\n# Top\npara one\nstill one\n\n## Sub\n```\ncode\n\n# not a heading\n```",
        "open": "# A\n```\nnever closed",
        "long": "# A\n" + "word " * 500,
    }
    rows = [(k, "t", "commerce", "CANONICAL", "ACTIVE", ["tenant:all"], None, "1", None, v) for k, v in bodies.items()]
    rows.append(("draft", "t", "commerce", "DRAFT", "ACTIVE", [], None, "1", None, "# x\ny"))
    rows += [("twice", "t", "commerce", "CANONICAL", "ACTIVE", [], None, v, None, v) for v in "12"]
    chunks, refused = K.chunk_documents(spark.createDataFrame(rows, DOC_SCHEMA))
    assert {r.doc_id for r in refused.collect()} == {"open", "long", "draft", "twice"}
    assert [(r.section, r.content) for r in chunks.orderBy("chunk_id").collect()] == [
        ("Document", "intro line"), ("Top", "para one\nstill one"), ("Top > Sub", "```\ncode\n\n# not a heading\n```")]


def test_point_ids_are_name_based_uuids(spark):
    ns = uuid.UUID(K.POINT_NAMESPACE)
    ids = ["kb-1#c0001", "doc-ü#c0012", ""]
    df = spark.createDataFrame([(i,) for i in ids], "c string")
    got = [r.u for r in df.select(K.uuid5(F.col("c"), ns.hex).alias("u")).collect()]
    assert got == [str(uuid.uuid5(ns, i)) for i in ids]


def test_vector_upsert_is_idempotent(spark, mid_dir):
    points = read_table(spark, mid_dir, "doc_vectors")
    index = f"{new_run_dir(spark, 'vi')}/index"
    refused = K.upsert_vectors(index, points)
    first = K.vector_index(spark, index).count()
    K.upsert_vectors(index, points)
    twice = K.vector_index(spark, index)
    assert twice.count() == first == twice.select("point_id").distinct().count()
    bad = points.where((F.size("vector") != 32) | F.forall("vector", lambda x: x == 0)).select("point_id").distinct()
    assert {r.point_id for r in refused.collect()} == {r.point_id for r in bad.collect()}


def test_dense_retrieval_matches_brute_force(spark, mid_dir):
    points = read_table(spark, mid_dir, "doc_vectors")
    index, _ = K.vector_points(points)
    cases = read_table(spark, mid_dir, "retrieval_cases")
    got = {}
    for r in K.dense_retrieval(cases, index).collect():
        got.setdefault(r.case_id, []).append((r.rank, r.point_id, round(r.score, 9)))
    pts = index.collect()
    for c in cases.collect():
        cand = []
        for p in pts:
            if not set(c.scopes) & set(p.scopes):
                continue
            if c.domain is not None and p.domain != c.domain:
                continue
            if c.authorities is not None and p.authority not in c.authorities:
                continue
            a, b = np.array(c.vector, dtype=np.float64), np.array(p.vector, dtype=np.float64)
            score = float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))
            if score >= K.SCORE_THRESHOLD:
                cand.append((-score, p.point_id))
        cand.sort()
        expected = [(i + 1, pid, round(-s, 9)) for i, (s, pid) in enumerate(cand[:5])]
        assert got.get(c.case_id, []) == expected


def test_retrieval_scores_blocks_of_vectors(spark, monkeypatch):
    """Results do not depend on how cases and points are dealt, equal scores rank by id, and no pair becomes a row. Made-up rows."""
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(40, 4)), 3, axis=0).astype(np.float32).tolist()
    points = spark.createDataFrame(
        [(f"p{n:03}", f"d{n}", "a" if n % 2 else None, "X", ["all", "t"][:1 + n % 2], v, "text") for n, v in enumerate(vectors)],
        "point_id string, doc_id string, domain string, authority string, scopes array<string>, vector array<float>, content string")
    asked = [(n, v, ["all", "t"], "a" if n % 3 else None, ["X"] if n % 2 else None) for n, v in enumerate(vectors[::7])]
    asked += [(100, [0.0] * 4, ["all"], None, None), (101, [1.0, None, 0.0, 0.0], ["all"], None, None), (102, [1.0], ["all"], None, None)]
    cases = spark.createDataFrame(asked, "case_id long, vector array<float>, scopes array<string>, domain string, authorities array<string>")
    found = K.dense_retrieval(cases, points, 20)
    assert "zip_with" not in found._jdf.queryExecution().optimizedPlan().toString()
    whole = sorted(map(tuple, found.collect()))
    monkeypatch.setattr(K, "CASE_BLOCK", 3)
    monkeypatch.setattr(K, "POINT_BLOCK", 25)
    assert sorted(map(tuple, K.dense_retrieval(cases, points, 20).collect())) == whole
    pairs = cases.alias("c").crossJoin(points.alias("p")).where(
        "arrays_overlap(c.scopes, p.scopes) and (c.domain is null or c.domain = p.domain) and (authorities is null or array_contains(authorities, authority))")
    expected: dict[int, list] = {}
    for case, point, score in pairs.select("case_id", "point_id", K.cosine(F.col("c.vector"), F.col("p.vector"))).collect():
        if score is not None and score >= K.SCORE_THRESHOLD:
            expected.setdefault(case, []).append((-score, point))
    assert [(r[0], r[1], -r[4], r[2]) for r in whole] == [
        (case, n + 1, *row) for case in sorted(expected) for n, row in enumerate(sorted(expected[case])[:20])]


def test_preview_rule(spark):
    df = spark.createDataFrame([("a" * 320,), ("b" * 316 + "   tail",)], "c string")
    out = [r.p for r in df.select(K.preview(F.col("c")).alias("p")).collect()]
    assert out[0] == "a" * 320
    assert out[1] == "b" * 316 + "..."


def test_retrieval_quality_formulas(spark):
    rel_t = "array<struct<document_id:string,relevance:int>>"
    cases = spark.createDataFrame([(1, [("d2", 2), ("d9", 1)]), (2, []), (3, [("d1", 1)])], f"case_id bigint, relevant {rel_t}")
    results = spark.createDataFrame([(1, 1, "p1", "d1", 0.9, ""), (1, 2, "p2", "d2", 0.8, ""), (1, 3, "p3", "d2", 0.7, ""),
                                     (2, 1, "p1", "d1", 0.9, "")],
                                    "case_id bigint, rank int, point_id string, doc_id string, score double, preview string")
    out = {r.case_id: r for r in K.retrieval_quality(cases, results).collect()}
    assert out[1].reciprocal_rank == 0.5 and out[1].recall == 0.5
    dcg = 3 / np.log2(3)
    idcg = 3 / np.log2(2) + 1 / np.log2(3)
    assert abs(out[1].ndcg - dcg / idcg) < 1e-12
    assert out[2].recall == 1.0 and out[2].ndcg == 1.0 and out[2].reciprocal_rank == 0.0
    assert out[3].reciprocal_rank == 0.0 and out[3].ndcg == 0.0
    assert abs(out[None].recall - (0.5 + 1.0 + 0.0) / 3) < 1e-12


def test_context_budget(spark):
    res = spark.createDataFrame([(1, 1, "x" * 400), (1, 2, "y" * 801), (1, 3, "z" * 3)],
                                "case_id bigint, rank int, preview string")
    out = [(r.tokens, r.running_tokens, r.kept) for r in K.context_budget(res).orderBy("rank").collect()]
    assert out == [(100, 100, True), (201, 301, False), (1, 302, False)]


def test_claim_arbitration(spark):
    rules = spark.createDataFrame([
        ("price", ["shop"], ["ledger"], False), ("advice", ["retrieved_text"], [], True), ("stock", ["shop"], ["retrieved_text"], False),
    ], "claim_type string, primary_sources array<string>, fallback_sources array<string>, text_allowed boolean")
    claims = spark.createDataFrame([
        (1, "price", "ledger"), (1, "price", "shop"), (1, "price", "shop"), (2, "price", "ledger"), (3, "advice", "retrieved_text"),
        (4, "stock", "retrieved_text"), (5, "stock", None), (6, "unknown", "shop"),
    ], "claim_id long, claim_type string, source string")
    found = {r.claim_id: (r.accepted, r.source, r.reason) for r in K.claim_source_arbitration(claims, rules).collect()}
    assert found == {
        1: (True, "shop", "primary source"), 2: (True, "ledger", "fallback source"), 3: (True, "retrieved_text", "primary source"),
        4: (False, None, "found text may not back this claim"), 5: (False, None, "no listed source found"),
        6: (False, None, "no rule for this claim type"),
    }
