"""Periodic runs against a definition tried on every stretch of words. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from orderlake.llm.periodic_runs import lyndon_lengths, periodic_runs, run_summary, runs_of

DOCS = "doc_id long, text string, runs string, collapsed string"


def all_runs(words: list, min_length: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            inside = any(s <= start and s + n >= start + length and period % p == 0 for s, n, p in found)
            if length >= max(min_length, 2 * period) and not inside:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def test_lyndon_lengths_and_runs():
    rng = random.Random(5)
    for _ in range(400):
        symbols = [rng.randint(1, rng.randint(1, 4)) for _ in range(rng.randint(1, 40))]
        longest = [next((j for j in range(i + 1, len(symbols)) if symbols[j:] < symbols[i:]), len(symbols)) - i
                   for i in range(len(symbols))]
        assert lyndon_lengths(np.array(symbols)).tolist() == longest
        shortest = rng.choice([1, 2, 5, 12])
        assert [tuple(r) for r in runs_of(np.array(symbols), shortest).tolist()] == all_runs(symbols, shortest)


def test_documents(spark):
    rng = random.Random(7)
    words = lambda n, kinds: [rng.choice(["be", "Be", "été", "see", "x", "\U0001f600"][:kinds]) for _ in range(n)]
    texts = [" ".join(words(rng.randint(0, 90), rng.randint(1, 6))) for _ in range(150)]
    texts += [None, "", " \n\t", "one", "a b " * 12, "a " * 5000, "\n".join(["far apart"] * 6 + words(50, 6) + ["far apart"] * 6)]
    texts += [" ".join(str(n % 700) for n in range(30_000))]
    rows = [(None if n % 50 == 3 else n // 2, text, "x", "y") for n, text in enumerate(texts)]
    result = periodic_runs(spark.createDataFrame(rows, DOCS).coalesce(1)).collect()
    for (doc_id, text, *_), row in zip(rows, result, strict=True):
        split = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = all_runs(split, 12) if len(split) < 20_000 else [(0, 30_000, 700)]
        dropped = {n for start, length, period in expected for n in range(start + period, start + length)}
        assert (row.doc_id, [tuple(r) for r in row.runs]) == (doc_id, expected)
        assert row.collapsed == " ".join(w for n, w in enumerate(split) if n not in dropped)
    assert periodic_runs(spark.createDataFrame([], DOCS)).count() == 0


def test_summary(spark):
    text = "start " + "to and fro " * 5 + "then " + "one two three " * 5 + "end"
    rows = run_summary(spark.createDataFrame([(1, text, "x", "y"), (2, None, "x", "y")], DOCS)).orderBy("doc_id").collect()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(rows[0]) == (1, 2, 1, 15, 3, 5000, digest("1,15,3\n17,15,3\n"),
                              digest("start to and fro then one two three end"))
    assert tuple(rows[1]) == (2, 0, None, None, None, None, digest(""), digest(""))
