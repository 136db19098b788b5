"""Removing text that repeats an earlier document, found with suffix arrays.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts in a document with a smaller
id. Suffixes are dealt out by content: each string of ``LENGTH`` bytes belongs to the smallest hash
among its short grams, so equal strings always meet, and neighbouring strings with the same smallest
hash travel as one segment. Segments whose hash only one document has are left out early. Segments travel
once: the task that sorts them also tells which parts of each are repeated, and only those parts go on.

Each task takes equal segments as one and sorts the suffixes of its segments with the difference-cover algorithm: it sorts and names
the triples at two of three positions, recurses on the names, merges in the other suffixes, and
compares the first ``LENGTH`` bytes of neighbours in the order. A hash that very many segments have
would fill a task; the strings of such segments are dealt out one by one, by their own content.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.graph import written
from orderlake.llm.shared_keys import Keep, in_blocks, rows_with_shared_keys
from orderlake.llm.words import prefix_sums, spans_hash, text_runs
from orderlake.tables import read_table

LENGTH = 50
GRAM = 20
#: Bytes of segments whose suffixes are sorted at once; a mark with more is dealt out by string.
SORTED_BYTES = 1 << 21

_SEGMENTS = "mark long, doc long, text_key long, place int, segment binary"
_STRINGS = "segment_key long, owner long, place int, string long"
_EARLIEST = "segment_key long, earliest binary"
_REPEATS = "doc long, text_key long, start int, end int"


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` (positive integers) in sorted order.

    Difference cover modulo 3: suffixes at positions 1 and 2 of three are ranked through their triples
    and, where triples repeat, the order of the text of triple names. Any other suffix is its first
    letter and a ranked suffix; its place among the ranked ones is found by two binary searches.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    t = np.concatenate([text.astype(np.int64), np.zeros(3, np.int64)])
    base = int(t.max()) + 1
    sampled = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    triples = t[sampled] * base + t[sampled + 1]
    if base >= 1 << 21:
        triples = np.unique(triples, return_inverse=True)[1]
    distinct, names = np.unique(triples * base + t[sampled + 2], return_inverse=True)
    if len(distinct) < len(sampled):
        order = suffix_order(names + 1)
        names = np.empty(len(sampled), np.int64)
        names[order] = np.arange(len(sampled))
    rank = np.zeros(n + 3, np.int64)
    rank[sampled] = names + 1
    by_rank = np.empty(len(sampled), np.int64)
    by_rank[names] = sampled
    by_rank = by_rank[by_rank < n]

    wide = len(sampled) + 2
    rest = np.arange(0, n, 3)
    one = t[rest] * wide + rank[rest + 1]
    inner = np.argsort(one, kind="stable")
    rest, one = rest[inner], one[inner]
    ones, twos = by_rank[by_rank % 3 == 1], by_rank[by_rank % 3 == 2]
    place = np.searchsorted(t[ones] * wide + rank[ones + 1], one)
    # Two letters are packed into one number by their order, so that the key fits.
    pairs = np.unique(np.concatenate([t[twos] * base + t[twos + 1], t[rest] * base + t[rest + 1]]), return_inverse=True)[1]
    place += np.searchsorted(pairs[:len(twos)] * wide + rank[twos + 2], pairs[len(twos):] * wide + rank[rest + 2])
    order = np.empty(n, np.int64)
    at = place + np.arange(len(rest))
    order[at] = rest
    free = np.ones(n, bool)
    free[at] = False
    order[free] = by_rank
    return order


def _segments(batch: pa.RecordBatch, keep: Keep) -> Iterator[pa.RecordBatch]:
    """Segments of texts: neighbouring strings of ``LENGTH`` bytes with the same smallest hash, their mark."""
    ids, keys = np.asarray(batch.column("doc")), np.asarray(batch.column("text_key"))
    for first, data, offsets in text_runs(batch.column("text")):
        if len(data) < LENGTH:
            continue
        starts = np.arange(len(data) - GRAM + 1)
        sums = prefix_sums(data, fold=False)
        low, reach, width = spans_hash(sums, starts, starts + GRAM), 1, LENGTH - GRAM + 1
        while reach < width:
            step = min(reach, width - reach)
            low, reach = np.minimum(low[:-step], low[step:]), reach + step
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(low)]
        whole = np.arange(len(low)) + LENGTH <= offsets[row + 1]
        new = np.ones(len(low), bool)
        new[1:] = (low[1:] != low[:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(new & whole)
        size = np.add.reduceat(whole, np.flatnonzero(new))[whole[np.flatnonzero(new)]] + LENGTH - 1
        wanted = keep(low[at], ids[first + row[at]])
        at, size = at[wanted], size[wanted]
        raw = data.tobytes() if len(at) else b""
        yield pa.RecordBatch.from_arrays(
            [pa.array(low[at].view(np.int64)), pa.array(ids[first + row[at]]), pa.array(keys[first + row[at]]),
             pa.array(at - offsets[row[at]], pa.int32()),
             pa.array([raw[a:b] for a, b in zip(at.tolist(), (at + size).tolist(), strict=True)], pa.binary())],
            ["mark", "doc", "text_key", "place", "segment"])


def _counted(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes[n]`` numbers from ``starts[n]`` on, for each n."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def earliest_owner(segments: list[bytes], owners: np.ndarray) -> np.ndarray:
    """For every string of ``LENGTH`` bytes in each segment in turn, the smallest owner of a segment that has it."""
    size = np.array([len(s) for s in segments])
    first = np.cumsum(size + 1) - size - 1
    text = np.frombuffer(b"\0".join(segments) + bytes(LENGTH), np.uint8).astype(np.int64) + 1
    text[(first + size)] = 1
    order = suffix_order(text[:-LENGTH] if LENGTH else text)
    segment = np.searchsorted(first, order, "right") - 1
    whole = order + LENGTH <= (first + size)[segment]
    order, segment = order[whole], segment[whole]
    packed = (text[:-7] - 1).astype(np.uint64)
    for k in range(1, 8):
        packed = packed << np.uint64(8) | (text[k:len(text) - 7 + k] - 1).astype(np.uint64)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        part = packed[order + k]
        new[1:] |= part[1:] != part[:-1]
    runs = np.flatnonzero(new)
    found = np.empty(len(text), np.int64)
    found[order] = np.repeat(np.minimum.reduceat(owners[segment], runs), np.diff(np.append(runs, len(order))))
    return found[_counted(first, size - LENGTH + 1)]


def _repeats(rows: pa.Table | pa.RecordBatch, earliest: np.ndarray, first: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    """Stretches of segments that an earlier document has. ``earliest`` holds for row n its strings' owners: ``size[n]`` from ``first[n]`` on."""
    row = np.repeat(np.arange(len(size)), size)
    place = _counted(np.asarray(rows["place"]).astype(np.int64), size)
    gone = earliest[_counted(first, size)] < np.asarray(rows["doc"])[row]
    row, place = row[gone], place[gone]
    new = np.ones(len(row) + 1, bool)
    new[1:-1] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
    starts, ends = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    at = row[starts]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.asarray(rows["doc"])[at]), pa.array(np.asarray(rows["text_key"])[at]), pa.array(place[starts], pa.int32()),
         pa.array(place[ends] + LENGTH, pa.int32())], ["doc", "text_key", "start", "end"])


def _sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of segments that are sorted by mark."""
    held: list[pa.RecordBatch] = []
    total = 0

    def solved(rows: pa.Table) -> pa.RecordBatch:
        coded = rows["segment"].combine_chunks().dictionary_encode()
        code, segments = np.asarray(coded.indices), coded.dictionary.to_pylist()
        owners = np.full(len(segments), np.iinfo(np.int64).max)
        np.minimum.at(owners, code, np.asarray(rows["doc"]))
        size = np.array([len(s) for s in segments]) - LENGTH + 1
        return _repeats(rows, earliest_owner(segments, owners), (np.cumsum(size) - size)[code], size[code])

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            total += batch.nbytes
        if total >= SORTED_BYTES:
            rows = pa.Table.from_batches(held)
            marks = np.asarray(rows["mark"])
            whole = int(np.argmax(marks == marks[-1]))  # the last mark may go on
            if whole:
                yield solved(rows[:whole])
            held = rows[whole:].combine_chunks().to_batches()
            total = sum(b.nbytes for b in held)
    if held:
        yield solved(pa.Table.from_batches(held))


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all strings of ``LENGTH`` bytes in each segment."""
    for batch in batches:
        found = []
        for segment in batch.column("segment"):
            raw = np.frombuffer(segment.as_buffer(), np.uint8)
            starts = np.arange(len(raw) - LENGTH + 1)
            found.append(spans_hash(prefix_sums(raw, fold=False), starts, starts + LENGTH).view(np.int64))
        if found:
            size = [len(f) for f in found]
            row = pa.array(np.repeat(np.arange(len(found)), size))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n).take(row) for n in ("segment_key", "owner")),
                 pa.array(np.concatenate([np.arange(n) for n in size]), pa.int32()), pa.array(np.concatenate(found))],
                ["segment_key", "owner", "place", "string"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.asarray(e.values.field("earliest")).tobytes() for e in batch.column("earliest")]
        yield pa.RecordBatch.from_arrays([batch.column("segment_key"), pa.array(found, pa.binary())], ["segment_key", "earliest"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owners = [np.frombuffer(e.as_buffer(), np.int64) for e in batch.column("earliest")]
        if owners:
            size = np.array([len(o) for o in owners])
            yield _repeats(batch, np.concatenate(owners), np.cumsum(size) - size, size)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, copy, starts, ends in zip(batch.column("text"), *(batch.column(n).to_pylist() for n in ("copied", "starts", "ends")), strict=True):
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            edges = np.zeros(len(raw) + 1, np.int64)
            if copy and len(raw) >= LENGTH:
                edges[0], edges[-1] = 1, -1
            if starts:
                np.add.at(edges, starts, 1)
                np.add.at(edges, ends, -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(raw), int(gone.sum()), spans, sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes()).hexdigest()))
        found = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(found, [pa.int64()] * 3 + [pa.string()], strict=True))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def shared_marks(segments: DataFrame, sorted_bytes: int = SORTED_BYTES) -> DataFrame:
    """Marks that several documents have; ``busy`` if their segments are too much for one task to sort."""
    found = segments.groupBy("mark").agg(F.min("doc").alias("a"), F.max("doc").alias("b"),
                                         (F.sum(F.octet_length("segment")) > sorted_bytes).alias("busy"))
    return found.where("a < b").select("mark", "busy")


def repeated_text(docs: DataFrame, sorted_bytes: int = SORTED_BYTES) -> DataFrame:
    """``docs(doc_id, text)`` to one row per input row: what is left without text of earlier documents.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (removed stretches) and ``kept_sha256`` (of the bytes
    left). Texts are UTF-8 bytes and matches never cross documents. Null texts are empty. A null id
    counts as the last; rows with equal ids are never earlier than each other. Other columns are ignored.
    """
    last = F.lit((1 << 63) - 1)
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"),
                        F.xxhash64("text").alias("text_key"), "text")
    # Ids can be null or repeat, so a text is known by its id and its hash together.
    # Whole copies of an earlier document go entirely and take no part in the search.
    owners = written(keyed.groupBy("text_key").agg(F.min("doc").alias("owner")), "texts")
    first = in_blocks(keyed.join(owners, "text_key").select("doc_id", "doc", "text_key", "text", (F.col("doc") > F.col("owner")).alias("copied")), "texts")
    segments = written(rows_with_shared_keys(first.where("not copied"), _segments, _SEGMENTS), "segments")
    busy = written(shared_marks(segments, sorted_bytes).where("busy").select("mark"), "marks")
    repeats = segments.join(busy, "mark", "left_anti").repartition("mark").sortWithinPartitions("mark").mapInArrow(_sorted, _REPEATS)

    often = segments.join(busy, "mark", "left_semi").withColumn("segment_key", F.xxhash64("segment"))
    strings = written(often.groupBy("segment_key").agg(F.min("doc").alias("owner"), F.first("segment").alias("segment"))
                      .mapInArrow(_strings, _STRINGS), "strings")
    earliest = strings.groupBy("string").agg(F.min("owner").alias("earliest"))
    owners = strings.join(earliest, "string").groupBy("segment_key").agg(
        F.array_sort(F.collect_list(F.struct("place", "earliest"))).alias("earliest")).mapInArrow(_packed, _EARLIEST)
    repeats = written(repeats.union(often.drop("segment").join(owners, "segment_key").mapInArrow(_compared, _REPEATS)), "repeats")
    gone = repeats.groupBy("doc", "text_key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return first.join(gone, ["doc", "text_key"], "left").mapInArrow(
        _removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of all documents of a data folder that repeats an earlier document."""
    return repeated_text(read_table(spark, data_dir, "documents"))
