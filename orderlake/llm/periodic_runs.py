"""Periodic runs of words: stretches in which the same few words come again and again, and the text without them.

1. A run of ``min_length`` words that holds its period twice matches itself, shifted by the period, over
   at least half its length. So each word of a run lies in a stretch of ``min_length / 2`` words that
   occurs twice in the text. Words outside such stretches end every run and are set aside.
2. What remains goes through the first phase of a grouping suffix sorter. It keeps suffixes in groups by a
   common prefix and takes the groups from the highest down. Each suffix of a group lengthens the prefix of the nearest
   suffix before it that is in a lower group. When a group's turn comes, its prefix is the longest
   Lyndon word that starts there. This is done under the order of the words and under its reverse.
3. Every run has a Lyndon word of its period's length that one of the two orders finds. Each such word is
   extended to both sides by the longest common extensions, read from names of all stretches
   of 1, 2, 4, ... words. It is the root of a run when the whole holds it twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.words import mix, prefix_sums, sequence_hashes, spans_hash, text_runs, word_spans

MIN_LENGTH = 12

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word from each position on; 0 at separators, which have symbol 0.

    Symbols are compared as numbers. Separators are below all words, so no Lyndon word goes past one.
    """
    values, names = np.unique(np.append(symbols, 0), return_inverse=True)
    names = names[:-1]
    by_name = np.argsort(names, kind="stable")
    members = [part.tolist() for part in np.split(by_name, np.searchsorted(names[by_name], np.arange(1, len(values))))]
    group, found = names.tolist(), [0] * len(names)
    width = [1] * len(values)  # of the prefix that a group has in common
    below, above = list(range(-1, len(values) - 1)), list(range(1, len(values) + 1))
    # Suffixes whose group has not had its turn, as a linked list in text order.
    left, right = list(range(-1, len(names))), list(range(1, len(names) + 2))
    current = len(values) - 1
    while current:
        size, last, times = width[current], -1, 0
        longer: dict[tuple[int, int], list[int]] = {}
        for i in members[current]:
            if group[i] != current:
                continue  # moved to a higher group since
            found[i] = size
            before, after = left[i], right[i]
            right[before], left[after] = after, before
            if before == last:
                times += 1
                continue
            if last >= 0 and group[last]:
                longer.setdefault((times, group[last]), []).append(last)
            last, times = before, 1
        if last >= 0 and group[last]:
            longer.setdefault((times, group[last]), []).append(last)
        # More copies make a higher prefix, so they are put in first and end up on top.
        for times, old in sorted(longer, reverse=True):
            new, moved = len(width), longer[times, old]
            width.append(width[old] + times * size)
            members.append(moved)
            for i in moved:
                group[i] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        current = below[current]
    return np.array(found, np.int64)


class Extensions:
    """Longest common extensions of pairs of places, to the right and to the left."""

    def __init__(self, names: np.ndarray):
        self.levels = [names]
        while True:
            last, reach = self.levels[-1], 1 << len(self.levels) - 1
            if len(last) <= reach:
                return
            distinct, following = np.unique(last[:-reach] * np.int64(len(names) + 1) + last[reach:], return_inverse=True)
            if len(distinct) == len(following):
                return  # no stretch of this length occurs twice
            self.levels.append(following)

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on."""
        total = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            names = self.levels[level]
            x, y = a + total, b + total
            fits = np.maximum(x, y) < len(names)
            total[fits] += (names[x[fits]] == names[y[fits]]) * np.int64(1 << level)
        return total

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words that end before ``a`` equal those that end before ``b``."""
        total = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            names = self.levels[level]
            x, y = a - total - (1 << level), b - total - (1 << level)
            fits = np.minimum(x, y) >= 0
            total[fits] += (names[x[fits]] == names[y[fits]]) * np.int64(1 << level)
        return total


def runs_of(symbols: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """All runs as rows ``start, length, period`` in that order. Symbols are positive; 0 separates sequences."""
    gaps = symbols == 0
    _, names = np.unique(np.where(gaps, -1 - np.arange(len(symbols)), symbols), return_inverse=True)
    same = Extensions(names)
    found = [np.zeros((0, 3), np.int64)]
    for ordered in (symbols, np.where(gaps, 0, symbols.max(initial=0) + 1 - symbols)):
        period = lyndon_lengths(ordered)
        at = np.flatnonzero(period)
        period = period[at]
        before = same.left(at, at + period)
        length = before + period + same.right(at, at + period)
        whole = length >= np.maximum(min_length, 2 * period)
        found.append(np.stack([at - before, length, period], axis=1)[whole])
    return np.unique(np.concatenate(found), axis=0)[:, [0, 1, 2]]


def _repeated(words: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Marks words within a stretch of ``width`` words that occurs twice in the same text."""
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= width:
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        starts = np.flatnonzero(text[:len(words) - width + 1] == text[width - 1:])
        keys = sequence_hashes(words, width)[starts] ^ mix(text[starts].astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        equal = keys[order[1:]] == keys[order[:-1]]
        twice = starts[np.union1d(order[1:][equal], order[:-1][equal])]
        covered[twice] += 1
        np.add.at(covered, twice + width, -1)
    return np.cumsum(covered[:-1]) > 0


def _of_texts(words: np.ndarray, first: np.ndarray, min_length: int) -> np.ndarray:
    """Runs of several texts whose words lie in one array; ``first`` has the index of each text's first word."""
    covered = _repeated(words, first, (min_length + 1) // 2)
    breaks = np.zeros(len(words) + 1, bool)
    breaks[first] = True
    places = np.flatnonzero(covered)
    if not len(places):
        return np.zeros((0, 3), np.int64)
    # A separator goes before each stretch: where words were set aside, or a text begins.
    opens = np.ones(len(places), bool)
    opens[1:] = (np.diff(places) > 1) | breaks[places[1:]]
    at = np.arange(len(places)) + np.cumsum(opens)
    symbols, origin = np.zeros(at[-1] + 1, np.int64), np.zeros(at[-1] + 1, np.int64)
    symbols[at] = np.unique(words[places], return_inverse=True)[1] + 1
    origin[at] = places
    runs = runs_of(symbols, min_length)
    runs[:, 0] = origin[runs[:, 0]]
    return runs


def _collapsed(raw: bytes, runs: np.ndarray) -> bytes:
    """The words of a text joined by one blank, without those after the first period of a run."""
    words = raw.split()
    if len(runs):
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        words = [words[n] for n in np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist()]
    return b" ".join(words)


def _find(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_runs(batch.column("text")):
                starts, ends, first = word_spans(data, offsets)
                runs = _of_texts(spans_hash(prefix_sums(data, fold=False), starts, ends), first, min_length)
                text = np.searchsorted(runs[:, 0], first)
                raw, edges = data.tobytes(), offsets.tolist()
                runs[:, 0] -= np.repeat(first[:-1], np.diff(text))
                kept = [_collapsed(raw[a:b], runs[c:d]) for a, b, c, d in zip(
                    edges[:-1], edges[1:], text[:-1].tolist(), text[1:].tolist(), strict=True)]
                found = pa.ListArray.from_arrays(pa.array(text, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(runs[:, n]) for n in range(3)], fields=list(_RUN)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(kept)), found, pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return run


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs(doc_id, text)`` to ``doc_id, runs, collapsed``, one row per input row.

    A word is a stretch of characters other than blank, tab, line feed, vertical tab, form feed and carriage return. A run is a
    stretch of at least ``min_length`` words that holds its smallest period at least twice and that no
    neighbouring word extends; ``runs`` lists first word (from 0), length and period, by start and period.
    ``collapsed`` has the words joined by one blank, without those that lie in any run after its
    first period. Null, empty and blank texts have no runs and an empty ``collapsed``. Rows with the same
    or no id are judged one by one; other columns are ignored. Texts are never compared, so nothing is shuffled.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_find(min_length), _RUNS)


def run_summary(docs: DataFrame) -> DataFrame:
    """The number of runs, the longest one, and checksums of all runs and of the collapsed text of each document.

    The longest run is the first of those with the greatest length; its columns are null without runs.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return periodic_runs(docs).select("doc_id", "runs", "collapsed", longest.alias("top")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
