"""Finding what several documents have in common without moving what only one of them has.

Texts give very many keys (hashes of short pieces), nearly all of them in one document only. So keys
travel alone first: four bytes each, packed by range into binary rows, at most two of a kind from one
stretch of texts. The task of a range answers each block of texts with the keys that occur twice. The
texts of a block then give their keys a second time, and only those in the answer become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.graph import written
from orderlake.llm.groups import grouped

#: Most text that gives the keys of one range, in bytes. Smaller tables have ranges of ``LEAST_BYTES``.
RANGE_BYTES = 1 << 27
LEAST_BYTES = 1 << 21
#: Keys that are packed at once.
PACKED_KEYS = 1 << 20
#: Neighbouring rows that are answered together.
BLOCK_ROWS = 1 << 12

_PACKED = "part long, block long, keys binary"
_LOW = np.uint64(0xFFFFFFFF)

#: Tells which keys (given with their documents) are wanted.
Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]
#: Makes rows of texts, for the keys that are wanted only.
Rows = Callable[[pa.RecordBatch, Keep], Iterator[pa.RecordBatch]]
Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _ranged(keys: np.ndarray, parts: int) -> np.ndarray:
    """The range of each key in the upper half of a number, and half of the key in the lower one."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) & ~_LOW) | (keys & _LOW)


def _at_most_two(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Sorted keys: once if one document has them, twice if several have."""
    if not len(keys):
        return keys
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    ends = np.append(starts[1:], len(keys)) - 1
    return np.repeat(keys[starts], 1 + (docs[starts] != docs[ends]))


def _within(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``keys`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Stretches of a batch with one block each."""
    blocks = np.asarray(batch.column("block"))
    for a, b in pairwise([0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]):
        if b > a:
            yield int(blocks[a]), batch.slice(a, b - a)


def _packed(rows: Rows, parts: int) -> Batches:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        block = -1

        def noted(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
            held.append((_ranged(keys, parts), docs))
            return np.zeros(len(keys), bool)

        def sent() -> Iterator[pa.RecordBatch]:
            keys = _at_most_two(*(np.concatenate(c) for c in zip(*held, strict=True)))
            held.clear()
            if len(keys):
                part, low = (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)
                edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[edges[:-1]]), pa.array(np.full(len(edges) - 1, block)),
                     pa.array([low[a:b].tobytes() for a, b in pairwise(edges)], pa.binary())], ["part", "block", "keys"])

        for batch in batches:
            for own, texts in _blocks(batch):
                if held and own != block:
                    yield from sent()
                block = own
                for _ in rows(texts, noted):
                    if sum(len(k) for k, _ in held) >= PACKED_KEYS:
                        yield from sent()
        if held:
            yield from sent()

    return packed


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each packed row, those of its keys that its range has twice."""
    for table in grouped(batches, ["part"]):
        packed = [np.frombuffer(k.as_buffer(), np.uint32) for k in table.column("keys")]
        every = np.sort(np.concatenate(packed))
        twice = every[1:][every[1:] == every[:-1]]
        found = [np.unique(keys[_within(keys, twice)]).tobytes() for keys in packed]
        yield pa.RecordBatch.from_arrays(
            [table.column("part").combine_chunks(), table.column("block").combine_chunks(), pa.array(found, pa.binary())],
            ["part", "block", "keys"])


def _chosen(rows: Rows, parts: int) -> Batches:
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, answers, known = -1, [], None
        for batch in batches:
            for own, stretch in _blocks(batch):
                if own != block:
                    block, answers, known = own, [np.zeros(0, np.uint64)], None
                is_answer = stretch.column("keys").is_valid()
                answer = stretch.filter(is_answer)
                for part, keys in zip(answer.column("part").to_pylist(), answer.column("keys"), strict=True):
                    answers.append(np.frombuffer(keys.as_buffer(), np.uint32) | np.uint64(part << 32))
                texts = stretch.filter(pc.invert(is_answer))
                if texts.num_rows:
                    if known is None:  # all answers to a block come before its texts
                        known = np.unique(np.concatenate(answers))
                    yield from rows(texts, lambda keys, docs, known=known: _within(_ranged(keys, parts), known))

    return chosen


def in_blocks(texts: DataFrame, name: str) -> DataFrame:
    """Write a table with a column ``block`` that neighbouring rows share."""
    return written(texts.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_ROWS.bit_length() - 1)), name)


def rows_with_shared_keys(texts: DataFrame, rows: Rows, schema: str) -> DataFrame:
    """What ``rows`` makes of ``texts``, without rows whose key only one document has.

    ``texts`` comes from ``in_blocks`` and has a column ``text``. ``rows`` gets batches of it and a function
    that tells for an array of keys (unsigned, 64 bits) and one of their documents which are wanted. It
    asks once for all keys of a text. A few keys of one document can remain, about one in some hundred.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + max(min(size // LEAST_BYTES, 256), size // RANGE_BYTES)
    packed = texts.mapInArrow(_packed(rows, parts), _PACKED)
    answers = packed.repartition("part").sortWithinPartitions("part").mapInArrow(_repeated, _PACKED)
    both = answers.unionByName(texts, allowMissingColumns=True)
    return both.repartition("block").sortWithinPartitions("block", F.col("keys").isNull()).mapInArrow(_chosen(rows, parts), schema)
