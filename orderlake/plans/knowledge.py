"""Knowledge documents and retrieval: admission, structure-aware chunking,
vector index upsert, batch dense retrieval, retrieval quality, context
budgets and claim-source arbitration.

Chunking treats documents as a table of lines. Running counts over the lines
of a document tell code from text and number its blocks; the running last
heading of each level gives the section. Only the blocks of one section are
packed in sequence, so work grows evenly with the length of a document.
"""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import uuid5

ADMITTED_AUTHORITIES = ["CANONICAL", "GOVERNED", "REFERENCE"]
MAX_BLOCK_CHARS = 2400
TARGET_CHUNK_CHARS = 1600
#: Namespace of the name-based point ids (UUIDv5 of the chunk id); fixed so ids stay stable across runs.
POINT_NAMESPACE = "8a6fd4ba-f31f-492e-b0d9-3564ea146bf3"

_FENCE = r"(?U)^\s*```"
_HEADING = r"(?U)^(#{1,6})\s+(.+)$"


def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def admitted_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(admitted documents, rejected documents with a reason).

    Admitted: ACTIVE, authority in the allow-list, title and domain present,
    and the doc_id appears on exactly one row.
    """
    repeated = docs.groupBy(F.col("doc_id").alias("_id")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    d = docs.join(repeated, F.col("doc_id").eqNullSafe(F.col("_id")), "left")  # few ids; bodies need not move
    reason = (F.when(F.col("_rows").isNotNull(), "duplicate_doc_id")
              .when(F.col("status") != "ACTIVE", "not_active")
              .when(~F.coalesce(F.col("authority").isin(*ADMITTED_AUTHORITIES), F.lit(False)), "authority_not_admitted")
              .when(F.col("title").isNull() | F.col("domain").isNull(), "missing_metadata"))
    d = d.withColumn("reason", reason).drop("_id", "_rows")
    return d.where(F.col("reason").isNull()).drop("reason"), d.where(F.col("reason").isNotNull()).select(
        "doc_id", "version", "reason")


def _section(so_far) -> Column:
    """Titles above a line, outermost first: of each level the last heading, if no higher one came since."""
    titles, above = [], F.lit(-1)
    for level in range(1, 7):
        own = F.col("level") == level
        at = F.coalesce(F.max(F.when(own, F.col("line_no"))).over(so_far), F.lit(-1))
        title = F.last(F.when(own, F.col("title")), ignorenulls=True).over(so_far)
        titles.append(F.when((at > above) & (title != ""), title))
        above = F.greatest(above, at)
    return F.when(above < 0, "Document").otherwise(F.concat_ws(" > ", *titles))


def document_blocks(docs: DataFrame) -> DataFrame:
    """Paragraphs and fenced code of each document: its other columns, ``block``, ``section``, ``text``, ``open_fence``.

    ``block`` rises within a document. Blank lines and headings end a paragraph and belong to no block.
    """
    about = [c for c in docs.columns if c != "body"]
    document = Window.partitionBy("doc_id")
    so_far = document.orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    before = document.orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)

    def count(condition: Column, window) -> Column:
        return F.coalesce(F.sum(condition.cast("int")).over(window), F.lit(0))

    lines = docs.select(*about, F.posexplode(F.split("body", r"\r\n|\r|\n", -1)).alias("line_no", "line"))
    lines = lines.withColumn("fence", F.col("line").rlike(_FENCE)).withColumn("fences", count(F.col("fence"), so_far))
    opens, closes = F.col("fence") & (F.col("fences") % 2 == 1), F.col("fence") & (F.col("fences") % 2 == 0)
    text = ~F.col("fence") & (F.col("fences") % 2 == 0)
    heading = text & F.col("line").rlike(_HEADING)
    lines = lines.select(
        "*", opens.alias("opens"), closes.alias("closes"),
        F.when(heading, F.length(F.regexp_extract("line", _HEADING, 1))).alias("level"),
        F.when(heading, _stripped(F.regexp_extract("line", _HEADING, 2))).alias("title"),
        (heading | (text & (_stripped(F.col("line")) == ""))).alias("between"))
    numbered = lines.select(
        *about, "line_no", "line", "between", _section(so_far).alias("section"),
        (count(F.col("opens") | F.col("between"), so_far) + count(F.col("closes"), before)).alias("block"),
        (F.sum(F.col("fence").cast("int")).over(document) % 2 == 1).alias("open_fence"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n")
    return numbered.where(~F.col("between")).groupBy(*about, "block", "section", "open_fence").agg(
        _stripped(joined).alias("text"))


def _packed(texts: Column) -> Column:
    """Consecutive texts joined by blank lines, a new one begun where the target size would be passed."""
    def add(chunks: Column, text: Column) -> Column:
        last = F.try_element_at(chunks, F.lit(-1))
        fits = F.length(last) + 2 + F.length(text) <= TARGET_CHUNK_CHARS
        return F.when(fits, F.concat(F.slice(chunks, 1, F.size(chunks) - 1), F.array(F.concat(last, F.lit("\n\n"), text)))
                      ).otherwise(F.concat(chunks, F.array(text)))

    return F.aggregate(texts, F.array().cast("array<string>"), add)


def chunk_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(chunks, rejected documents) of admitted knowledge documents."""
    admitted, rejected = admitted_documents(docs)
    document = Window.partitionBy("doc_id")
    in_order = document.orderBy("block")
    blocks = document_blocks(admitted.select("doc_id", "version", "domain", "authority", "body"))
    longest = F.max(F.length("text")).over(document)
    blocks = blocks.withColumn("reason", F.when(F.col("open_fence"), "unclosed_fence").when(
        longest > MAX_BLOCK_CHARS, "block_over_limit"))
    bad = blocks.where(F.col("reason").isNotNull()).select("doc_id", "version", "reason").distinct()

    changed = F.coalesce(F.col("section") != F.lag("section").over(in_order), F.lit(False))
    good = blocks.where(F.col("reason").isNull()).withColumn("changed", changed.cast("int"))
    runs = good.withColumn("run", F.sum("changed").over(in_order)).groupBy(
        "doc_id", "domain", "authority", "run", "section").agg(
        F.array_sort(F.collect_list(F.struct("block", "text"))).alias("blocks"))
    chunks = runs.select("doc_id", "domain", "authority", "run", "section",
                         F.posexplode(_packed(F.transform("blocks", lambda b: b["text"]))).alias("place", "content"))
    chunks = chunks.withColumn("chunk_index", F.row_number().over(document.orderBy("run", "place")))
    chunks = chunks.withColumn("chunk_id", F.format_string("%s#c%04d", "doc_id", "chunk_index"))
    return (chunks.select("chunk_id", "doc_id", "chunk_index", "section", "content",
                          F.sha2("content", 256).alias("content_sha256"),
                          uuid5(F.col("chunk_id"), POINT_NAMESPACE.replace("-", "")).alias("point_id"), "domain", "authority"),
            rejected.unionByName(bad))


# ---------------------------------------------------------------- vector index

VECTOR_DIM = 32


def vector_points(points: DataFrame, dim: int = VECTOR_DIM) -> tuple[DataFrame, DataFrame]:
    """(accepted points collapsed by point_id, refused points with a reason).

    Accepted points keep their section and content as payload for previews.
    """
    zero = F.forall("vector", lambda x: F.coalesce(x, F.lit(0.0)) == 0.0)
    reason = (F.when(F.col("vector").isNull() | (F.size("vector") != dim), "wrong_dimension")
              .when(zero, "zero_vector")
              .when(F.exists("vector", lambda x: x.isNull() | F.isnan(x)), "invalid_value"))
    p = points.withColumn("reason", reason)
    cols = ["point_id", "doc_id", "chunk_id", "domain", "authority", "scopes", "vector", "section", "content"]
    ok = p.where(F.col("reason").isNull()).groupBy("point_id").agg(
        *[F.first(c).alias(c) for c in cols[1:]]).select(*cols)
    refused = p.where(F.col("reason").isNotNull()).select("point_id", "doc_id", "reason").distinct()
    return ok, refused


INDEX_COLUMNS = ["point_id", "doc_id", "chunk_id", "domain", "authority", "scopes", "vector"]


def upsert_vectors(path: str, points: DataFrame) -> DataFrame:
    """Load accepted points into the index at ``path``, replacing those with the same id; checks counts.

    Loads are appended and readers see the last one of each point, so loading twice changes nothing.
    Returns the refused points. Raises when the index would hold a point id twice.
    """
    ok, refused = vector_points(points)
    load = f"{dt.datetime.now(dt.timezone.utc).isoformat(timespec='microseconds')} {uuid.uuid4().hex}"
    ok.withColumn("load", F.lit(load)).write.mode("append").parquet(path)
    stats = vector_index(points.sparkSession, path).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("point_id").alias("d")).first()
    if stats["n"] != stats["d"]:
        raise RuntimeError(f"vector index holds {stats['n']} rows for {stats['d']} point ids")
    return refused


def vector_index(spark: SparkSession, path: str) -> DataFrame:
    """The points of the index at ``path``, each as it was loaded last."""
    loads = spark.read.parquet(path)
    last = loads.groupBy("point_id").agg(F.max("load").alias("load"))
    return loads.join(last, ["point_id", "load"], "left_semi").drop("load")


# ---------------------------------------------------------------- retrieval

SCORE_THRESHOLD = 0.35
CANDIDATES = 20
FINAL_K = 5
PREVIEW_CHARS = 320


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity of two float arrays, computed in double precision."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0),
                      lambda s, v: s + v)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    return F.try_divide(dot, na * nb)


def preview(content: Column) -> Column:
    cut = F.regexp_replace(F.substring(content, 1, PREVIEW_CHARS - 3), r"(?U)\s+$", "")
    return F.when(F.length(content) <= PREVIEW_CHARS, content).otherwise(F.concat(cut, F.lit("...")))


#: Cases and points that one task scores at once, and cases of one matrix product.
CASE_BLOCK = 4096
POINT_BLOCK = 32768
_TILE = 128


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), np.float64).reshape(len(column), -1)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(x * x for x in vectors.T))


def _best_points(cases: pa.Table, points: pa.Table) -> pa.Table:
    """The ``CANDIDATES`` most similar admitted points of each case, among cases and points that share a scope.

    A matrix product finds who may be among them; only their scores are then computed term by term, as :func:`cosine` does.
    """
    found: list[tuple[np.ndarray, ...]] = []
    if len(cases) and len(points):
        points = points.sort_by("point_id")  # so that of equal scores the smaller id comes first
        q, p = _vectors(cases["vector"]), _vectors(points["vector"])
        q_norm, p_norm = _norms(q), _norms(p)
        filters: dict[tuple, list[int]] = {}
        for n, (domain, authorities) in enumerate(zip(cases["domain"].to_pylist(), cases["authorities"].to_pylist(), strict=True)):
            filters.setdefault((domain, None if authorities is None else frozenset(authorities) - {None}), []).append(n)
        for (domain, authorities), asking in filters.items():
            admitted = np.ones(len(points), bool)
            if domain is not None:
                admitted &= np.asarray(pc.fill_null(pc.equal(points["domain"], domain), False))
            if authorities is not None:
                admitted &= np.asarray(pc.is_in(points["authority"], pa.array(authorities, pa.string())))
            among = np.flatnonzero(admitted)
            unit = (p[among] / p_norm[among, None]).T
            for start in range(0, len(asking) if len(among) else 0, _TILE):
                tile = np.array(asking[start:start + _TILE])
                near = (q[tile] / q_norm[tile, None]) @ unit
                floor = np.full(len(tile), SCORE_THRESHOLD)
                if len(among) > CANDIDATES:
                    floor = np.maximum(floor, np.partition(near, -CANDIDATES, axis=1)[:, -CANDIDATES])
                row, column = np.nonzero(~(near < floor[:, None] - 1e-9))
                case, point = tile[row], among[column]
                score = sum(q[case, d] * p[point, d] for d in range(q.shape[1])) / (q_norm[case] * p_norm[point])
                down = np.where(np.isnan(score), -np.inf, -score)  # Spark sorts NaN above all numbers
                order = np.lexsort((point, down, case))
                order = order[~(score[order] < SCORE_THRESHOLD)]
                case = case[order]
                best = np.arange(len(case)) - np.searchsorted(case, case) < CANDIDATES
                found.append((case[best], point[order][best], score[order][best]))
    case, point, score = (np.concatenate(c) for c in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
    return pa.table({"case_id": cases["case_id"].take(pa.array(case)), "point_id": points["point_id"].take(pa.array(point)),
                     "score": pa.array(score, pa.float64())})


def dense_retrieval(cases: DataFrame, index: DataFrame, final_k: int = FINAL_K) -> DataFrame:
    """Top ``final_k`` admitted chunks per judged question under scope, domain and authority filters.

    Filters apply before scoring. Cases and points meet by shared scope. Both sides of a scope are dealt into
    blocks, and each pair of blocks is scored on its own, so a scope that most points share is spread over many
    tasks. Each pair of blocks gives a case its best points, of which the best overall are taken; texts join the final rows.
    """
    def of_scopes(rows: DataFrame) -> DataFrame:
        usable = rows.where("forall(vector, x -> x is not null) and exists(vector, x -> x != 0)")
        return usable.withColumn("dims", F.size("vector")).withColumn("scope", F.explode(F.array_distinct("scopes"))).drop("scopes")

    q = of_scopes(cases.dropDuplicates(["case_id"]).select("case_id", "vector", "domain", "authorities", "scopes"))
    p = of_scopes(index.select("point_id", "vector", "domain", "authority", "scopes"))
    blocks = [rows.groupBy("scope", "dims").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))
              for rows, size, name in ((q, CASE_BLOCK, "case_blocks"), (p, POINT_BLOCK, "point_blocks"))]
    sizes = blocks[0].join(blocks[1], ["scope", "dims"])

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Rows in a block of their side, once for each block of the other."""
        return rows.join(sizes, ["scope", "dims"]).withColumn(own, F.pmod(F.xxhash64(key), own)).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other).cast("long") - 1)))

    unit = ["scope", "dims", "case_blocks", "point_blocks"]
    scored = dealt(q, "case_id", "case_blocks", "point_blocks").groupBy(*unit).cogroup(
        dealt(p, "point_id", "point_blocks", "case_blocks").groupBy(*unit)).applyInArrow(
        _best_points, f"case_id {cases.schema['case_id'].dataType.simpleString()}, point_id string, score double")
    order = Window.partitionBy("case_id").orderBy(F.desc("score"), "point_id")
    # Points that share several scopes with a case are found once for each.
    ranked = scored.dropDuplicates(["case_id", "point_id"]).withColumn("rank", F.row_number().over(order))
    top = ranked.where(F.col("rank") <= min(final_k, CANDIDATES)).join(index.select("point_id", "doc_id", "content"), "point_id")
    return top.select("case_id", F.col("rank").cast("int").alias("rank"), "point_id", "doc_id", "score", preview(F.col("content")).alias("preview"))


def retrieval_quality(cases: DataFrame, results: DataFrame, k: int = FINAL_K) -> DataFrame:
    """Reciprocal rank, recall and NDCG at ``k`` per case, plus a mean row (case_id NULL)."""
    first_pos = results.groupBy("case_id", "doc_id").agg(F.min("rank").alias("best"))
    ranked_docs = first_pos.withColumn("position", F.row_number().over(
        Window.partitionBy("case_id").orderBy("best", "doc_id"))).where(F.col("position") <= k)
    rel = cases.select("case_id", F.explode_outer("relevant").alias("r")).select(
        "case_id", F.col("r.document_id").alias("doc_id"), F.coalesce(F.col("r.relevance"), F.lit(0)).alias("relevance"))
    rel = rel.groupBy("case_id", "doc_id").agg(F.max("relevance").alias("relevance"))
    hits = ranked_docs.join(rel.where(F.col("doc_id").isNotNull()), ["case_id", "doc_id"], "left").withColumn(
        "relevance", F.coalesce("relevance", F.lit(0)))
    gain = (F.pow(F.lit(2.0), F.col("relevance")) - 1) / F.log2(F.col("position") + 1)
    obs = hits.groupBy("case_id").agg(
        F.min(F.when(F.col("relevance") > 0, F.col("position"))).alias("first_rel"),
        F.count(F.when(F.col("relevance") > 0, 1)).alias("rel_retrieved"),
        F.sum(gain).alias("dcg"))
    ideal_rank = F.row_number().over(Window.partitionBy("case_id").orderBy(F.desc("relevance"), "doc_id"))
    ideal = rel.where(F.col("doc_id").isNotNull()).withColumn("ir", ideal_rank).where(F.col("ir") <= k).groupBy(
        "case_id").agg(
        F.sum((F.pow(F.lit(2.0), F.col("relevance")) - 1) / F.log2(F.col("ir") + 1)).alias("idcg"),
    )
    n_rel = rel.where(F.col("relevance") > 0).groupBy("case_id").agg(F.count(F.lit(1)).alias("n_relevant"))
    j = cases.select("case_id").join(obs, "case_id", "left").join(ideal, "case_id", "left").join(n_rel, "case_id", "left")
    per_case = j.select(
        "case_id",
        F.coalesce(1.0 / F.col("first_rel"), F.lit(0.0)).alias("reciprocal_rank"),
        F.when(F.coalesce("n_relevant", F.lit(0)) == 0, F.lit(1.0)).otherwise(
            F.coalesce("rel_retrieved", F.lit(0)) / F.col("n_relevant")).alias("recall"),
        F.when(F.coalesce("idcg", F.lit(0.0)) == 0, F.lit(1.0)).otherwise(
            F.coalesce("dcg", F.lit(0.0)) / F.col("idcg")).alias("ndcg"))
    means = per_case.agg(F.avg("reciprocal_rank").alias("reciprocal_rank"), F.avg("recall").alias("recall"),
                         F.avg("ndcg").alias("ndcg")).select(
        F.lit(None).cast("bigint").alias("case_id"), "reciprocal_rank", "recall", "ndcg")
    return per_case.unionByName(means)


def context_budget(results: DataFrame, budget: int = 300, chars_per_token: int = 4) -> DataFrame:
    """Estimated tokens of each retrieved preview and the ranked prefix that fits the budget."""
    tokens = F.ceil(F.length("preview") / F.lit(float(chars_per_token))).cast("int")
    w = Window.partitionBy("case_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    r = results.withColumn("tokens", tokens).withColumn("running_tokens", F.sum("tokens").over(w).cast("int"))
    return r.select("case_id", "rank", "tokens", "running_tokens", (F.col("running_tokens") <= budget).alias("kept"))


# ---------------------------------------------------------------- claim sources

#: The source name of text that search found.
FOUND_TEXT = "retrieved_text"


def claim_source_arbitration(claims: DataFrame, authority: DataFrame) -> DataFrame:
    """Pick the source that may back each claim.

    ``claims`` has a row for each (claim_id, claim_type, source) found. ``authority`` lists for a claim
    type its ``primary_sources`` and ``fallback_sources`` in order of preference, and with
    ``text_allowed`` whether found text may back it. The most preferred source found wins; without one
    the claim is refused with a reason. Repeated rows change nothing.
    """
    order = authority.select(
        "claim_type", F.size("primary_sources").alias("primaries"), "text_allowed",
        F.posexplode(F.concat("primary_sources", "fallback_sources")).alias("place", "source"),
    ).where((F.col("source") != FOUND_TEXT) | F.col("text_allowed"))
    ranked = claims.join(order, ["claim_type", "source"], "left").groupBy("claim_id", "claim_type").agg(
        F.min(F.when(F.col("place").isNotNull(), F.struct("place", "source", "primaries"))).alias("best"),
        F.bool_or(F.col("source") == FOUND_TEXT).alias("has_text"))
    types = authority.select("claim_type", "text_allowed").distinct()
    best, known = F.col("best"), F.col("text_allowed").isNotNull()
    reason = (
        F.when(~known, "no rule for this claim type")
        .when(F.col("best.place") < F.col("best.primaries"), "primary source")
        .when(best.isNotNull(), "fallback source")
        .when(F.col("has_text") & ~F.col("text_allowed"), "found text may not back this claim")
        .otherwise("no listed source found")
    )
    return ranked.join(types, "claim_type", "left").select(
        "claim_id", "claim_type", best.isNotNull().alias("accepted"), F.col("best.source").alias("source"), reason.alias("reason"))
