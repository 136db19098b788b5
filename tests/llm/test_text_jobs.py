"""Text jobs against brute force, exact round trips and held-out labels, with odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlake.llm import (
    decontamination,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    suffixes,
    token_files,
    url_filter,
    vector_search,
)
from orderlake.llm.graph import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, copies string, row string"


def made_up(words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


def changed(text: str, *places: int) -> str:
    words = text.split()
    for n in places:
        words[n] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    long, short = made_up(400, 1), made_up(60, 2)
    texts = [
        (5, long), (6, changed(long, 200)), (7, long.upper()), (8, changed(long, *range(0, 400, 7))),
        (9, short), (9, short), (10, "  " + short.replace(" ", "\t")), (None, short), (11, None), (12, ""), (13, " \n"),
        (14, "one two"), (15, "ONE two"), (16, made_up(50, 3) + " " + short + " " + made_up(50, 4)), (17, made_up(30_000, 5)),
        (18, "a " * 3000), (19, "été \U0001f600 " * 20),
    ]
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}" if i != 11 else None, 1, "x", "y") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_components(spark):
    edges = spark.createDataFrame([(n, n + 1) for n in range(1, 20)] + [(40, 30), (30, 40), (7, 7), (None, 3)], "u long, v long")
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {n: 1 for n in range(1, 21)} | {30: 30, 40: 30}


def test_near_duplicates(docs, empty):
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    component = {r.doc_id: r.component_id for r in rows}
    assert [component[n] for n in (5, 6, 7, 8)] == [5, 5, 5, 8]
    assert [component[n] for n in (9, 10, None, 16)] == [9, 9, 9, 16]
    assert [component[n] for n in (11, 12, 13, 14, 15)] == [11, 12, 13, 14, 14]
    assert {r.doc_id: r.n_shingles for r in rows}[18] == 1
    kept = [r.doc_id for r in near_duplicates.distinct_documents(docs).select("doc_id").collect()]
    assert sorted(kept) == [5, 8, 9, 11, 12, 13, 14, 16, 17, 18, 19]
    assert near_duplicates.near_duplicates(empty).count() == 0


def without_earlier(rows: list[tuple[int | None, bytes]]) -> list[tuple]:
    """What ``repeated_text`` returns, by looking up every string of 50 bytes."""
    last, first = 1 << 62, {}
    for doc, raw in rows:
        for n in range(len(raw) - 49):
            first[raw[n:n + 50]] = min(first.get(raw[n:n + 50], last), last if doc is None else doc)
    expected = []
    for doc, raw in rows:
        gone = bytearray(len(raw))
        for n in range(len(raw) - 49):
            if first[raw[n:n + 50]] < (last if doc is None else doc):
                gone[n:n + 50] = b"\1" * 50
        left = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        expected.append((str(doc), len(raw), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(left).hexdigest()))
    return sorted(expected)


def test_repeated_text_equals_brute_force(docs, empty):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.where("doc_id is null or doc_id != 17").collect()]
    found = suffixes.repeated_text(docs.where("doc_id is null or doc_id != 17")).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == without_earlier(rows)
    assert suffixes.repeated_text(empty).count() == 0


@pytest.mark.parametrize("same_id", [None, 7])
def test_repeated_text_of_different_texts_under_one_id(spark, same_id):
    shared = made_up(40, 20)
    rows = [(1, shared), (same_id, made_up(60, 21) + " " + shared), (same_id, made_up(90, 22)), (same_id, made_up(12, 23)), (same_id, made_up(12, 23))]
    found = suffixes.repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == without_earlier([(d, t.encode()) for d, t in rows])


def test_common_line_between_different_texts_is_dealt_out(spark):
    # Every text has the line between other words, so each has a segment of its own under the line's marks.
    line = "all rights are reserved by the made up owner"
    rows = [(n, f"{made_up(12, 100 + n % 50)} {line} {made_up(12, 200 + n)}") for n in range(120)]
    found = suffixes.repeated_text(spark.createDataFrame(rows, "doc_id long, text string"), 2000).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == without_earlier([(d, t.encode()) for d, t in rows])
    found = [(1, n) for n in range(120)] + [(2, 1), (2, 2), (3, 1)]
    marks = spark.createDataFrame([(*row, bytes(59)) for row in found], "mark long, doc long, segment binary")
    assert {tuple(r) for r in suffixes.shared_marks(marks, 2000).collect()} == {(1, True), (2, False)}


def test_suffix_order():
    rng = np.random.default_rng(1)
    for n in [*range(12), 100, 500]:
        text = rng.integers(1, 4, n)
        assert suffixes.suffix_order(text).tolist() == sorted(range(n), key=lambda i, t=text: t[i:].tolist())


def test_only_repeated_stretches_go_on_from_the_sort(spark, monkeypatch):
    tables, write = {}, suffixes.written
    monkeypatch.setattr(suffixes, "written", lambda df, name: tables.setdefault(name, write(df, name)))
    text = made_up(300, 70)
    rows = [(1, text), (2, f"{made_up(40, 71)}\n{text[:600]}\n{made_up(40, 72)}")]
    (_, second) = sorted(suffixes.repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert (second.n_removed, second.n_spans) == (600, 1)
    assert {r.doc for r in tables["repeats"].collect()} == {2}


def test_benchmark_leaks(spark, docs, empty):
    item = " ".join(made_up(60, 2).split()[5:40])
    typo = item[:50] + "zz" + item[51:]
    items = spark.createDataFrame([(1, item), (2, typo), (3, made_up(30, 9)), (4, None), (None, item), (5, "a b")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert {d for d, _ in found} == {9, 10, None, 16}
    assert {i for _, i in found} == {1, 2, None} and found[9, 1] == found[9, None] == 0 and found[9, 2] == 2
    left = decontamination.clean_documents(docs, items)
    assert left.columns == docs.columns and left.count() == docs.count() - 5
    assert decontamination.benchmark_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.benchmark_leaks(empty, items).count() == 0


def test_every_benchmark_item_is_searched(spark):
    rng = random.Random(6)
    texts = [made_up(rng.randint(1, 60), n) for n in range(40)] + [None, "", "?!", "one", "One-two"]
    cut = lambda text, words: " ".join(text.split()[2:2 + words])
    items = [(n // 3 if n % 5 else None, cut(texts[n], rng.choice([1, 2, 4, 9]))) for n in range(40)]
    items += [(50, "x" + cut(texts[7], 12)), (51, "one, TWO"), (51, "ne"), (52, "..."), (53, None)]

    def plain(text: str | None) -> str:
        return re.sub("[^a-z0-9]+", " ", (text or "").lower())

    def edits(item: str, text: str) -> int:
        row = list(range(len(item) + 1))
        best = row[-1]
        for b in text:
            new = [0]
            for n, a in enumerate(item):
                new.append(min(row[n] + (a != b), row[n + 1] + 1, new[n] + 1))
            row, best = new, min(best, new[-1])
        return best

    expected = set()
    for d, text in enumerate(texts):
        for item_id, item in items:
            body = plain(item).strip()
            near = f" {body} " in f" {plain(text).strip()} " if len(body) < 24 else edits(body, plain(text)) <= len(body) // 16
            expected |= {(d, item_id)} if body and near else set()
    frames = (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(*frames).collect()} == expected
    assert {r.doc_id for r in decontamination.clean_documents(*frames).collect()} == set(range(len(texts))) - {d for d, _ in expected}


def test_edit_distance_equals_table():
    rng = random.Random(4)
    for _ in range(200):
        item, text = (bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 12))) for _ in range(2))
        row = list(range(len(item) + 1))
        ends = []
        for b in text:
            new = [0]
            for n, a in enumerate(item):
                new.append(min(row[n] + (a != b), row[n + 1] + 1, new[n] + 1))
            row = new
            ends.append(row[-1])
        found = decontamination.best_match(item, text, len(item))
        assert found == (min(ends), ends.index(min(ends)) + 1)


def test_mix(docs, empty):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.col("row"))
    rows = mixing.sampled_copies(sized).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 2 for r in rows)
    targets = {r.source_size: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert sorted(map(str, rows)) == sorted(map(str, mixing.sampled_copies(sized).collect()))
    mix = mixing.mix_sources(docs)
    assert mix.columns == docs.columns and mix.count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(empty).count() == 0


def word_encoder() -> token_files.Encoder:
    with open(f"{os.environ['TOKENIZER_DIR']}/{token_files.TOKENIZER}", encoding="utf-8") as file:
        return token_files.Encoder(file.read())


def test_new_words_get_the_tokenizers_ids():
    texts = ["Straße ÀÉÎ ÿ İstanbul ŉ ªº µm", "it's DON'T été e\u0301te\u0301 naïve.", "x" * 3000 + " y", "a1b2 ½ × ÷ \x01 </w> a</w>b", "", None, "<|endoftext|> Word",
             " ".join(made_up(3000, 7).split())]
    encoder = word_encoder()
    for _ in range(2):  # the second time from memory
        found = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
        assert found == [e.ids for e in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_known_words_take_little_memory():
    encoder, texts = word_encoder(), pa.array([made_up(100_000, 8)])
    tracemalloc.start()
    try:
        before = tracemalloc.get_traced_memory()[0]
        for _ in encoder.encode(texts):
            pass
        taken = tracemalloc.get_traced_memory()[0] - before
    finally:
        tracemalloc.stop()
    assert taken < 80 * len(set(texts[0].as_py().split()))


def test_token_files_round_trip(docs, empty):
    texts = [r.text or "" for r in docs.where("doc_id is not null").orderBy("doc_id").collect()]
    with open(f"{os.environ['TOKENIZER_DIR']}/{token_files.TOKENIZER}", encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    ids = [e.ids + [token_files.END_ID] for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    rows = token_files.token_files(docs.where("doc_id is not null")).orderBy("start").collect()
    assert [r.n_tokens for r in rows] == [len(i) for i in ids]
    assert [r.start for r in rows] == np.cumsum([0, *map(len, ids[:-1])]).tolist()
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids]
    assert token_files.token_files(empty).count() == 0


def test_damaged_block_is_refused():
    ids = np.random.default_rng(2).integers(0, 500, 5000) ** 2 // 500
    chunk = token_files.pack(ids)
    assert (token_files.unpack(chunk, len(ids)) == ids).all()
    chunk["blocks"][1] = b"\x55" * len(chunk["blocks"][1])
    with pytest.raises(ValueError, match="checksum"):
        token_files.unpack(chunk, len(ids))


def test_personal_data(spark, empty):
    # Made-up contacts and a card number that only passes the check digit.
    text = "mail a.b.long@example.org or a.b.long(at)example.org, 10.0.0.256 and 10.0.0.25, 4539 1488 0343 6467, +49 30 1234567"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "no 12 data"), (3, "x" * 200_000)], "doc_id long, text string")
    found = personal_data.personal_data(rows).orderBy("doc_id").collect()
    assert [tuple(r[1:5]) for r in found] == [(1, 1, 1, 1), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert found[1].base_sha256 == hashlib.sha256(b"").hexdigest() and found[1].spans == ""
    assert found[0].spans.startswith("email:5:25,")
    assert personal_data.personal_data(empty).count() == 0


def test_like_tokens_get_the_label():
    text = "write to some.name@example.org; some.name/example.org is the same"
    known = personal_data.pattern_spans(text)
    assert [text[a:b] for a, _, b in personal_data.spread_spans(text, known)] == ["some.name/example.org"]


def test_urls(spark):
    canonical = "<link rel='canonical' href='http://a.example.org/es/1'>"
    rows = spark.createDataFrame([
        (1, "https://A.Example.org/es/1?x#y", None), (2, "http://other.net/p", canonical), (3, "http://other.net/p/", ""),
        (4, None, None), (5, "no url", ""), (6, "http://x.com/fr/2", canonical), (7, "http://notexample.org?q", "")],
        "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged_urls(rows).collect()}
    assert found[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[6] == ("x.com", "/fr/2", "com/fr/", "allow")
    assert found[2][2:] == found[3][2:] == (None, "allow")  # an allowed alias outweighs the blocked one
    assert found[4] == found[5] == ("", "", None, "allow") and found[7][:3] == ("notexample.org", "", None)
    alone = url_filter.judged_urls(rows.where("page_id != 6")).where("page_id in (2, 3)").collect()
    assert [r.verdict for r in alone] == ["block", "block"]


def test_link_targets_are_judged_as_linked(spark):
    to = lambda url: f'<link rel="canonical" href="{url}">'
    rows = spark.createDataFrame([
        (1, "http://a.net/1", to("http://example.org/es/")), (2, "http://a.net/2", to("http://shop.com/de/")),
        (3, "http://a.net/3", to("http://other.com/de")), (4, "http://a.net/4", to("http://shop.com/fr/")), (4, "http://a.net/4", "x" * 300_000)],
        "page_id long, url string, html string")
    verdicts = [(r.page_id, r.verdict) for r in url_filter.judged_urls(rows).orderBy("page_id").collect()]
    assert verdicts == [(1, "block"), (2, "block"), (3, "allow"), (4, "allow"), (4, "allow")]
    assert url_filter.judged_urls(rows.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    x = np.random.default_rng(3).normal(size=(300, 8)).round(2)
    x[41] = x[40]
    odd = [(300, None), (320, [0.0] * 8), (340, [float("nan")] * 8), (360, [1.0, None] * 4), (None, [1.0] * 8)]
    rows = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(rows, F.expr("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect()
    expected = [(q, n) for q in range(0, 300, 20) for n in sorted((i for i in range(300) if i != q), key=lambda i, q=q: (-float(np.einsum("i,i", x[q], x[i])), i))[:5]]
    assert [(r.query_id, r.vec_id) for r in found] == expected
    assert vector_search.nearest_vectors(rows.limit(0), F.expr("true")).count() == 0


def test_quality_on_held_out_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = quality.quality_report(spark, mid_dir).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([[g > b for b in bad] for g in good]) > 0.95


def test_quality_without_labels():
    terms = np.concatenate(list(quality.term_weights(pa.array([None, "", "a b c"]))))
    assert not terms[:2].any() and terms[2].any()
    assert (quality.scores(terms, quality.fit(terms[:0], np.zeros(0))) == 0.5).all()


def test_quality_directions_equal_those_of_terms_in_memory(spark):
    rng = np.random.default_rng(3)
    terms = (rng.random((700, quality.TERMS)) * (rng.random((700, quality.TERMS)) < 0.1)).astype(np.float16)
    terms[:, :5] *= 9
    rows = [(n % 2, t.tobytes()) for n, t in enumerate(terms)]
    model = quality.fit_table(spark.createDataFrame(rows, "label int, terms binary"))
    whole = quality.fit(terms.astype(np.float32), np.arange(700) % 2)
    assert quality.SAMPLE >= 4096 and quality.TERMS >= 2048 and len(model.labels) == 700
    assert np.allclose(model.rarity, whole.rarity)
    assert np.allclose(np.abs((whole.directions.T @ model.directions).diagonal()[:3]), 1, atol=1e-2)
    assert len(quality.fit_table(spark.createDataFrame([], "label int, terms binary")).labels) == 0
