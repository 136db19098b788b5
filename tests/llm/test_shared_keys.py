"""Keys that several documents have, against counting them all. The texts are made-up lists of numbers."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import shared_keys
from orderlake.llm.words import mix

SCHEMA = "doc long, key long, number int"


def numbers(batch, keep):
    docs, found = [], []
    for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist(), strict=True):
        for number in (text or "").split():
            docs.append(doc)
            found.append(int(number))
    docs, found = np.array(docs, np.int64), np.array(found, np.int64)
    keys = mix(found.view(np.uint64))
    wanted = keep(keys, docs)
    yield pa.RecordBatch.from_arrays(
        [pa.array(docs[wanted]), pa.array(keys[wanted].view(np.int64)), pa.array(found[wanted], pa.int32())], ["doc", "key", "number"])


@pytest.mark.parametrize("small", [False, True])
def test_rows_of_shared_keys(spark, monkeypatch, small):
    if small:  # many ranges and blocks, and packs that end within a block
        monkeypatch.setattr(shared_keys, "LEAST_BYTES", 50)
        monkeypatch.setattr(shared_keys, "BLOCK_ROWS", 4)
        monkeypatch.setattr(shared_keys, "PACKED_KEYS", 20)
    rng = random.Random(3)
    rows = [(n, " ".join(str(rng.choice([7, rng.randrange(2000)])) for _ in range(rng.randrange(12)))) for n in range(200)]
    rows += [(200, None), (201, ""), (202, "5000 5000 5000"), (203, "6000"), (203, "6000 6001"), (204, "6001")]
    owners = defaultdict(set)
    for doc, text in rows:
        for number in (text or "").split():
            owners[int(number)].add(doc)
    expected = sorted((doc, int(n)) for doc, text in rows for n in (text or "").split() if len(owners[int(n)]) > 1)
    texts = shared_keys.in_blocks(spark.createDataFrame(rows, "doc long, text string"), "texts")
    found = sorted((r.doc, r.number) for r in shared_keys.rows_with_shared_keys(texts, numbers, SCHEMA).collect())
    assert [f for f in found if len(owners[f[1]]) > 1] == expected
    assert {n for _, n in found if len(owners[n]) == 1} <= {6000}  # two rows of one document in different blocks


def test_no_texts(spark):
    texts = shared_keys.in_blocks(spark.createDataFrame([], "doc long, text string"), "texts")
    assert shared_keys.rows_with_shared_keys(texts, numbers, SCHEMA).count() == 0
