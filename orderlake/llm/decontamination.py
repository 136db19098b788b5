"""Finding benchmark items in documents, with a budget of edits.

An item with a budget of k edits is cut into k + 1 pieces; wherever it occurs with at most k edits,
one piece is left untouched. So every exact piece hit in a document proposes a place, and the item's
edit distance to the text there is computed with one bit a character in a few integer operations.
Texts and items are compared in a plain form: A-Z lower-cased, every run of ASCII characters that
are neither letters nor digits as one blank. Items with fewer than ``SHORTEST`` characters must occur as they are, as whole words.

Items reach the tasks as broadcast slices of at most ``SLICE_BYTES``; a larger benchmark takes
several passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.words import prefix_sums, spans_hash, text_runs, word_spans
from orderlake.tables import read_table

#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 16
#: Items with fewer characters in plain form get no edits.
SHORTEST = 24
SLICE_BYTES = 16 << 20

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = [ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)]
_MATCHES = "doc_id long, item_id long, start long, end long, edits int"


def plain_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The plain form of consecutive texts, and the offsets of the texts in it."""
    data = _PLAIN[data]
    blank = data == 32
    keep = np.ones(len(data), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def best_match(item: bytes, text: bytes, most: int) -> tuple[int, int] | None:
    """(edits, end) of the closest occurrence of ``item`` in ``text`` with at most ``most`` edits.

    Column by column, the differences between neighbouring cells of the edit table are held as bits
    of two integers, so that a column takes a few operations whatever the item's length.
    """
    where: dict[int, int] = {}
    for n, b in enumerate(item):
        where[b] = where.get(b, 0) | 1 << n
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits, best = every, 0, len(item), None
    for n, b in enumerate(text):
        same = where.get(b, 0)
        flat = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(flat | up) & every, up & flat
        edits += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & every, fall << 1 & every
        same |= down
        up, down = fall | ~(same | rise) & every, rise & same
        if edits <= most and (best is None or edits < best[0]):
            best = (edits, n + 1)
    return best


class Pieces(NamedTuple):
    """Items by number, with their ids; pieces of the longer ones, in order of the hash of their first ``width`` bytes."""

    items: list[tuple[bytes, int]]
    ids: list[list[int | None]]
    width: int
    hashes: np.ndarray
    owners: list[tuple[int, int]]
    rough: np.ndarray
    #: Hashes of short items and their numbers, by how many words they have.
    short: dict[int, dict[int, int]]


def _plain(text: str) -> bytes:
    raw = np.frombuffer(text.encode(), np.uint8)
    return plain_bytes(raw, np.array([0, len(raw)]))[0].tobytes().strip()


def _hash(body: bytes) -> int:
    data = np.frombuffer(body, np.uint8)
    return int(spans_hash(prefix_sums(data), np.array([0]), np.array([len(data)]))[0])


def pieces_of(items: list[tuple[int | None, str | None]]) -> Pieces:
    """Cut items into pieces. Equal texts are searched once for all of their ids; texts without a letter or digit are left out."""
    ids: dict[bytes, set[int | None]] = {}
    for item_id, text in items:
        if text and (body := _plain(text)):
            ids.setdefault(body, set()).add(item_id)
    bodies = sorted(ids)
    plain = [(body, len(body) // CHARS_PER_EDIT if len(body) >= SHORTEST else 0) for body in bodies]
    short: dict[int, dict[int, int]] = {}
    for n, body in enumerate(bodies):
        if len(body) < SHORTEST:
            short.setdefault(body.count(b" ") + 1, {})[_hash(body)] = n
    width = min((len(body) // (most + 1) for body, most in plain if len(body) >= SHORTEST), default=1)
    found = []
    for n, (body, most) in enumerate(plain):
        if len(body) >= SHORTEST:
            starts = [len(body) * k // (most + 1) for k in range(most + 1)]
            data = np.frombuffer(body, np.uint8)
            hashes = spans_hash(prefix_sums(data), np.array(starts), np.array(starts) + width)
            found += zip(hashes.tolist(), [n] * len(starts), starts, strict=True)
    found.sort()
    hashes = np.array([f[0] for f in found], np.uint64)
    rough = np.zeros(1 << 20, bool)
    rough[hashes >> np.uint64(44)] = True
    return Pieces(plain, [sorted(ids[body], key=lambda i: (i is None, i)) for body in bodies], width, hashes, [f[1:] for f in found], rough, short)


def _matches_in(text: bytes, hits: list[tuple[int, int]], pieces: Pieces) -> Iterator[tuple[int, int, int, int]]:
    """Verified occurrences ``(item, start, end, edits)`` in one plain text; ``hits``: (place, piece)."""
    places = sorted({(pieces.owners[p][0], at - pieces.owners[p][1]) for at, p in hits})
    done = (-1, -1)
    for item_id, start in places:
        body, most = pieces.items[item_id]
        if done[0] == item_id and start <= done[1]:
            continue
        a = max(0, start - most)
        found = best_match(body, text[a:start + len(body) + most], most)
        if found:
            yield item_id, max(a, a + found[1] - len(body)), a + found[1], found[0]
            done = item_id, a + found[1] - len(body) + most


def _short_matches(data: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, start, end, 0) where short items stand as whole words in plain texts."""
    starts, ends, first = word_spans(data, offsets)
    sums, text = prefix_sums(data), np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    for words, items in pieces.short.items():
        n = len(starts) - words + 1
        if n <= 0:
            continue
        hashes = spans_hash(sums, starts[:n], ends[words - 1:])
        known = np.isin(hashes, np.array(list(items), np.uint64)) & (text[:n] == text[words - 1:])
        for at in np.flatnonzero(known).tolist():
            item, begin = items[int(hashes[at])], int(starts[at] - offsets[text[at]])
            yield int(text[at]), item, begin, begin + len(pieces.items[item][0]), 0


def _found(texts: pa.Array, pieces: Pieces) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, number of the item, start, end, edits) for a column of texts."""
    for first, data, offsets in text_runs(texts):
        data, offsets = plain_bytes(data, offsets)
        if pieces.short:
            yield from ((first + d, *found) for d, *found in _short_matches(data, offsets, pieces))
        if len(data) < pieces.width or not len(pieces.hashes):
            continue
        starts = np.arange(len(data) - pieces.width + 1)
        hashes = spans_hash(prefix_sums(data), starts, starts + pieces.width)
        at = np.flatnonzero(pieces.rough[hashes >> np.uint64(44)])
        low, high = (np.searchsorted(pieces.hashes, hashes[at], side) for side in ("left", "right"))
        doc = np.searchsorted(offsets, at, "right") - 1
        by_doc: dict[int, list[tuple[int, int]]] = {}
        for n in np.flatnonzero((high > low) & (at + pieces.width <= offsets[doc + 1])).tolist():
            by_doc.setdefault(int(doc[n]), []).extend((int(at[n] - offsets[doc[n]]), p) for p in range(low[n], high[n]))
        for d, hits in by_doc.items():
            text = data[offsets[d]:offsets[d + 1]].tobytes()
            yield from ((first + d, *found) for found in _matches_in(text, hits, pieces))


def _leaks(pieces_sent):
    @F.arrow_udf("boolean")
    def leaks(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts), bool)
        found[[row[0] for row in _found(texts, pieces_sent.value)]] = True
        return pa.array(found)

    return leaks


def _search(pieces_sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = pieces_sent.value
            rows = [(row, item_id, *place) for row, item, *place in _found(batch.column("text"), pieces) for item_id in pieces.ids[item]]
            row, *columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())),
                 *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.int32()], strict=True))],
                ["doc_id", "item_id", "start", "end", "edits"])

    return run


def benchmark_slices(benchmark: DataFrame, slice_bytes: int = SLICE_BYTES) -> Iterator[Pieces]:
    """The benchmark's pieces in slices of bounded size, each small enough to broadcast."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = -(-size * 2 // slice_bytes) or 1
    for n in range(slices):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == n).select(F.col("item_id").cast("long"), "text")
        yield pieces_of([tuple(r) for r in rows.collect()])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` and ``benchmark(item_id, text)`` to occurrences of items in documents.

    Returns ``doc_id, item_id, start, end`` (bytes in the document's plain form) and ``edits``. An
    item may occur several times in a document; overlapping places count once. Null and empty texts
    match nothing, a null doc_id is returned as it is, repeated documents are searched one by one,
    items without an id are returned without one, different texts under one id are all searched, repeated
    items count once, and an empty benchmark gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = [texts.mapInArrow(_search(spark.sparkContext.broadcast(p)), _MATCHES) for p in benchmark_slices(benchmark)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` in whose text no benchmark item occurs."""
    for pieces in benchmark_slices(benchmark):
        docs = docs.where(~_leaks(docs.sparkSession.sparkContext.broadcast(pieces))("text"))
    return docs


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents of a data folder."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
