"""Text quality by nearest-neighbour voting among labelled documents in a latent-semantic space.

A text becomes weights of hashed byte triples, with A-Z, other letters, digits and signs kept apart,
and of a few marks of repetition. The largest singular directions of a labelled sample span the
latent space. Its vectors are broadcast (at most ``SAMPLE`` of them), every document is
multiplied with all of them in blocks, and its nearest neighbours vote for their label, weighted by
their similarity. Only the text is an input of the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.graph import written
from orderlake.llm.groups import grouped
from orderlake.llm.words import text_runs, word_hashes, word_spans
from orderlake.tables import read_table

#: Labelled documents that are learnt from, drawn by a hash of their id.
SAMPLE = 4096
TERMS = 2048
DIRECTIONS = 48
NEIGHBOURS = 25
#: Documents that score less are rejected.
THRESHOLD = 0.3

_TRIPLES = TERMS - 4
_ROWS = 512  # texts that are weighed at once
_BLOCK = 256  # terms whose products with all terms are summed in one task


class Model(NamedTuple):
    """Term weights, latent directions, and the labelled vectors with their labels."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_weights(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of term weights for consecutive texts; a text without words has only zeros."""
    for _, data, offsets in text_runs(texts):
        for a in range(0, len(offsets) - 1, _ROWS):
            at = offsets[a:a + _ROWS + 1]
            yield _weights(data[at[0]:at[-1]], at - at[0])


def _weights(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n = len(offsets) - 1
    counts = np.zeros((n, TERMS), np.float32)
    if len(data) > 2:
        row = np.repeat(np.arange(n), np.diff(offsets))
        wide = data.astype(np.uint32)
        triples = (wide[:-2] * np.uint32(0x9E3779B1) ^ wide[1:-1] * np.uint32(0x85EBCA77) ^ wide[2:] * np.uint32(0xC2B2AE3D))
        triples = ((triples ^ triples >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(8)) % np.uint32(_TRIPLES)
        within = row[:-2] == row[2:]
        cells = (row[:-2] * TERMS + triples)[within]
        counts = np.bincount(cells, minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)
    counts = np.log1p(counts)

    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    size = np.diff(first)
    text = np.repeat(np.arange(n), size)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((words, text))
    fresh = np.ones(len(words), bool)
    fresh[1:] = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])

    def share(marked: np.ndarray, rows: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return 4 * np.sqrt(np.bincount(rows[marked], minlength=n) / np.maximum(whole, 1))

    by_byte = np.repeat(np.arange(n), np.diff(offsets))
    capital = (data >= 65) & (data <= 90)
    sign = (data > 32) & (data < 127) & ~((data >= 48) & (data <= 57)) & ~capital & ~((data >= 97) & (data <= 122))
    length = np.diff(offsets)
    counts = _unit(counts)
    counts[:, _TRIPLES] = share(again, text, size)
    counts[:, _TRIPLES + 1] = share(~fresh, text[order], size)
    counts[:, _TRIPLES + 2] = share(capital, by_byte, length)
    counts[:, _TRIPLES + 3] = share(sign, by_byte, length)
    counts[size == 0] = 0
    return counts


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of terms: in how many texts each occurs, and its products with all terms, summed over the texts."""
    for table in grouped(batches, ["block"]):
        block = table.column("block")[0].as_py()
        mine = slice(block * _BLOCK, (block + 1) * _BLOCK)
        found, sums = np.zeros(_BLOCK, np.int64), np.zeros((_BLOCK, TERMS), np.float32)
        for a in range(0, len(table), _ROWS):
            terms = _unpacked(table.column("terms")[a:a + _ROWS])
            found += (terms[:, mine] > 0).sum(0)
            sums += terms[:, mine].T @ terms
        yield pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([len(table)]), pa.array([found.tobytes()]), pa.array([sums.tobytes()])], ["block", "texts", "found", "sums"])


def _unpacked(terms: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(terms.to_pylist()), np.float16).reshape(-1, TERMS).astype(np.float32)


def _directions(products: np.ndarray, found: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Rarity of the terms and the latent directions, from the terms' products and the texts each is found in."""
    rarity = np.log((1 + texts) / (1 + found)).astype(np.float32) + 1
    products *= rarity
    products *= rarity[:, None]
    return rarity, np.linalg.eigh(products)[1][:, ::-1][:, :DIRECTIONS].astype(np.float32)


def fit(terms: np.ndarray, labels: np.ndarray) -> Model:
    """Latent directions of labelled term weights in memory (``labels``: 0 or 1), and their vectors."""
    rarity, directions = _directions(terms.T @ terms, (terms > 0).sum(0), len(terms))
    return Model(rarity, directions, _unit(terms * rarity @ directions), labels.astype(np.float32))


def fit_table(sampled: DataFrame) -> Model:
    """Latent directions of ``sampled(label, terms)`` (labels 0 or 1), and the vectors of its texts.

    The driver receives the summed products of the terms and the short vectors, never the terms of the texts.
    """
    blocks = sampled.select(F.explode(F.array(*(F.lit(n).cast("long") for n in range(TERMS // _BLOCK)))).alias("block"), "label", "terms")
    parts = blocks.repartition("block").sortWithinPartitions("block", "label", "terms").mapInArrow(
        _products, "block long, texts long, found binary, sums binary").collect()
    if not parts:
        return Model(*(np.zeros(0, np.float32) for _ in range(4)))
    parts.sort(key=lambda p: p.block)
    found = np.concatenate([np.frombuffer(p.found, np.int64) for p in parts])
    products = np.concatenate([np.frombuffer(p.sums, np.float32).reshape(_BLOCK, TERMS) for p in parts])
    rarity, directions = _directions(products, found, parts[0].texts)

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _unit(_unpacked(batch.column("terms")) * rarity @ directions)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([v.tobytes() for v in vectors], pa.binary())], ["label", "vector"])

    rows = sorted((r.label, bytes(r.vector)) for r in sampled.mapInArrow(shortened, "label int, vector binary").collect())
    vectors = np.frombuffer(b"".join(v for _, v in rows), np.float32).reshape(-1, DIRECTIONS)
    return Model(rarity, directions, vectors, np.array([label for label, _ in rows], np.float32))


def scores(terms: np.ndarray, model: Model) -> np.ndarray:
    """Share of the votes for label 1 among the nearest labelled vectors, between 0 and 1."""
    if not len(model.labels):
        return np.full(len(terms), 0.5)
    near = _unit(terms * model.rarity @ model.directions) @ model.vectors.T
    k = min(NEIGHBOURS, near.shape[1])
    best = np.argpartition(near, -k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(near, best, 1), 0) ** 8 + 1e-6
    return (weight * model.labels[best]).sum(1) / weight.sum(1)


def _sampled_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [row.tobytes() for rows in term_weights(batch.column("text")) for row in rows.astype(np.float16)]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(terms, pa.binary())], ["label", "terms"])


def learnt_from(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on ``docs(doc_id, text)`` and ``labels(doc_id, label)``, label 0 or 1.

    At most ``sample`` labelled ids are drawn by the hash of the id; null ids and labels are left out,
    and a document whose id repeats counts each time. Without labelled documents every score is 0.5.
    """
    drawn = labels.where("doc_id is not null and label is not null").select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")).distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(drawn), "doc_id").select("label", "text")
    return fit_table(written(rows.mapInArrow(_sampled_terms, "label int, terms binary"), "sample"))


def quality_score(spark: SparkSession, model: Model, text: Column) -> Column:
    """The score of a text column: 0 to 1, higher for text more like label 1. Null counts as empty."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [scores(terms, sent.value) for terms in term_weights(texts)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, data_dir: str) -> Model:
    """The model learnt from the quality labels of a data folder, without held-out documents."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return learnt_from(read_table(spark, data_dir, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents of a data folder: ``doc_id, held_out, score, predicted``."""
    model = quality_model(spark, data_dir)
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
