"""How the tokens of two tokenizers lie on the same text, and which token ids go together across a corpus.

A token covers a range of bytes. With tokens as rows and bytes as columns, each tokenizer gives a sparse
matrix A or B, in compressed rows. Row by row, A times B transposed holds the pairs of tokens that share bytes: the links.
Where tokens of both end at the same byte, the text is cut into groups; the product of the two
token-by-group matrices holds the pairs that share a group.

Corpus-wide counts of id pairs are too many to send to every task, and single links too many to shuffle. So a task
packs the links of some megabytes of text into a chunk with a list of its distinct pairs. Only
those lists are shuffled, counted and joined back to their chunk.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.graph import written
from orderlake.llm.words import text_runs
from orderlake.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
#: Text bytes whose links travel together.
CHUNK_BYTES = 4 << 20

#: How byte-level vocabularies split text into parts that are tokenized on their own.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_shared"]
_CHUNK = pa.schema(
    [("chunk", pa.int64()), ("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32())), ("documents", pa.list_(pa.int32())),
     ("doc_id", pa.list_(pa.int64()))] + [(name, pa.list_(pa.int64())) for name in _COUNTS]
    + [("groups_sha256", pa.list_(pa.string())), ("n_pairs", pa.list_(pa.int32())), ("steps", pa.binary()), ("times", pa.binary())])
_CHUNK_SQL = ("chunk long, a array<int>, b array<int>, documents array<int>, doc_id array<long>, "
              + ", ".join(f"{name} array<long>" for name in _COUNTS)
              + ", groups_sha256 array<string>, n_pairs array<int>, steps binary, times binary")
_REPORT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, n_best long, count_sum long, groups_sha256 string"


class Rows(NamedTuple):
    """A sparse matrix of ones in compressed rows: row ``r`` has the columns ``columns[first[r]:first[r + 1]]``."""

    first: np.ndarray
    columns: np.ndarray


def transposed(matrix: Rows, width: int) -> Rows:
    """The matrix with its ``width`` columns as rows."""
    first = np.zeros(width + 1, np.int64)
    np.cumsum(np.bincount(matrix.columns, minlength=width), out=first[1:])
    row = np.repeat(np.arange(len(matrix.first) - 1), np.diff(matrix.first))
    rising = bool(np.all(matrix.columns[1:] >= matrix.columns[:-1]))
    return Rows(first, row if rising else row[np.argsort(matrix.columns, kind="stable")])


def product_size(left: Rows, right: Rows) -> np.ndarray:
    """Terms that each row of ``left`` adds up in the product; its entries, where no two fall together."""
    terms = np.zeros(len(left.columns) + 1, np.int64)
    np.cumsum(np.diff(right.first)[left.columns], out=terms[1:])
    return np.diff(terms[left.first])


def product(left: Rows, right: Rows) -> Rows:
    """Where ``left @ right`` is not zero: each row joins the rows of ``right`` that its columns name."""
    sizes = np.diff(right.first)[left.columns]
    ends = np.cumsum(sizes)
    terms = right.columns[np.arange(ends[-1] if len(ends) else 0) + np.repeat(right.first[left.columns] - (ends - sizes), sizes)]
    row = np.repeat(np.arange(len(left.first) - 1), product_size(left, right))
    rising = (row[1:] > row[:-1]) | (terms[1:] >= terms[:-1])
    if not rising.all():
        order = np.lexsort((terms, row))
        row, terms = row[order], terms[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (terms[1:] != terms[:-1])
    return Rows(np.searchsorted(row[new], np.arange(len(left.first))), terms[new])


def _byte_symbols() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes: visible Latin-1 ones stand for themselves."""
    plain = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class Vocabulary:
    """Token ids of texts, and the bytes of each id."""

    def __init__(self, tokens: list[bytes]):
        size = np.array([len(t) for t in tokens])
        self.first, self.bytes = np.append(0, np.cumsum(size)), np.frombuffer(b"".join(tokens), np.uint8)
        self.size = size

    def joined(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        ends = np.cumsum(size)
        return self.bytes[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[ids] - (ends - size), size)]


class ByteVocabulary(Vocabulary):
    """A byte-level BPE tokenizer, from its JSON text. Marks of special tokens in a text are plain text."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        model, symbols = json.loads(tokenizer_json)["model"], _byte_symbols()
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of this vocabulary are not in the order of its merges")
        ranks = {bytes(symbols[c] for c in token): n for token, n in model["vocab"].items() if set(token) <= symbols.keys()}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, n in ranks.items():
            tokens[n] = token
        super().__init__(tokens)
        self.encoding = tiktoken.Encoding("bytes", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(" " + text, disallowed_special=()) for text in texts]


class PieceVocabulary(Vocabulary):
    """A sentence-piece tokenizer that puts a blank before each text, from its model file's content."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.encoder.get_piece_size())
        super().__init__([bytes([int(piece[3:5], 16)]) if self.encoder.is_byte(n) else piece.replace("▁", " ").encode()
                          for n, piece in zip(ids, map(self.encoder.id_to_piece, ids), strict=True)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.encoder.encode(texts, num_threads=1)]


def _digits(ids: int, separators: bytes) -> np.ndarray:
    """For each id and separator, the decimal id with the separator behind it, padded with zero bytes."""
    width = len(str(ids)) + 1
    rows = b"".join((b"%d%c" % (n, s)).ljust(width, b"\0") for s in separators for n in range(ids))
    return np.frombuffer(rows, np.uint8).reshape(len(separators), ids, width)


class Alignment(NamedTuple):
    """Tokens of some texts side by side. ``first_*`` has the index of each text's first token, link or group."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    links: Rows
    shared: np.ndarray
    first_a: np.ndarray
    first_b: np.ndarray
    first_group: np.ndarray


class Aligner:
    """Tokenizes texts with both vocabularies and links their tokens."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.a, self.b = ByteVocabulary(tokenizer_json), PieceVocabulary(model)
        self.digits = [_digits(len(self.a.size), b",|"), _digits(len(self.b.size), b",;")]

    def align(self, texts: list[bytes]) -> Alignment:
        """Texts that are empty, or that the joined tokens of either side do not give back, have no tokens."""
        spaced = [b" " + t if t else b"" for t in texts]
        words = [t.decode() for t in texts]
        sides = []
        for side in (self.a, self.b):
            ids = side.encode(words)
            whole = [t and int(side.size[i].sum()) == len(t) and side.joined(i).tobytes() == t for i, t in zip(ids, spaced, strict=True)]
            sides.append((ids, whole))
        kept = [x and y for x, y in zip(sides[0][1], sides[1][1], strict=True)]
        ids, firsts, ends = [], [], []
        for side, (found, _) in zip((self.a, self.b), sides, strict=True):
            found = [i if ok else i[:0] for i, ok in zip(found, kept, strict=True)]
            ids.append(np.concatenate(found).astype(np.int64))
            firsts.append(np.append(0, np.cumsum([len(i) for i in found])))
            ends.append(np.cumsum(side.size[ids[-1]]))
        total = int(ends[0][-1]) if len(ends[0]) else 0
        over = np.arange(total)
        tokens = [Rows(np.append(0, e), over) for e in ends]
        # A group ends where both sides have a token's end.
        is_end = np.zeros(total + 1, np.int8)
        for e in ends:
            is_end[e] += 1
        closes = np.flatnonzero(is_end == 2)
        groups = [np.searchsorted(closes, e) for e in ends]
        by_group = [Rows(np.arange(len(g) + 1), g) for g in groups]
        first_group = np.append(groups[0], len(closes))[firsts[0]]
        return Alignment(
            *ids, *groups, product(tokens[0], transposed(tokens[1], total)),
            product_size(by_group[0], transposed(by_group[1], len(closes))), *firsts, first_group)

    def group_texts(self, found: Alignment) -> list[bytes]:
        """For each text its groups as ``a1,a2|b1;a3|b2,b3``: ids of both sides, in order."""
        places = [np.arange(len(found.a)) + np.searchsorted(found.group_b, found.group_a),
                  np.arange(len(found.b)) + np.searchsorted(found.group_a, found.group_b, "right")]
        width = max(d.shape[2] for d in self.digits)
        table = np.zeros((len(found.a) + len(found.b), width), np.uint8)
        for digits, ids, group, place in zip(self.digits, found[:2], found[2:4], places, strict=True):
            closing = np.append(group[1:] != group[:-1], True)[:len(group)].astype(np.int64)
            table[place, :digits.shape[2]] = digits[closing, ids]
        first = found.first_a + found.first_b
        return [(rows := table[a:b].ravel())[rows > 0].tobytes()[:-1] for a, b in zip(first[:-1], first[1:], strict=True)]


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """One aligner for all tasks of a Python process."""
    return Aligner(tokenizer_json, model)


def _aligned(aligner: Aligner, column: pa.Array) -> Iterator[tuple[int, int, Alignment, list[bytes]]]:
    """First row, text bytes, tokens and groups of runs of rows."""
    for row, data, offsets in text_runs(column):
        raw, edges = data.tobytes(), offsets.tolist()
        found = aligner.align([raw[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)])
        yield row, len(raw), found, aligner.group_texts(found)


def _groups(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*sent.value)
        for batch in batches:
            for row, _, _, groups in _aligned(aligner, batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(groups)), pa.array(groups, pa.binary()).cast(pa.string())], ["doc_id", "groups"])

    return run


def _pairs_by_text(found: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct id pairs; then for each text the places of its own among them, how often they occur, and how many it has."""
    row = np.repeat(np.arange(len(found.a)), np.diff(found.links.first))
    distinct, place = np.unique(found.a[row] << 32 | found.b[found.links.columns], return_inverse=True)
    text = np.repeat(np.arange(len(found.first_a) - 1), np.diff(found.links.first[found.first_a]))
    keys, times = np.unique(text * max(len(distinct), 1) + place, return_counts=True)
    text, place = np.divmod(keys, max(len(distinct), 1))
    return distinct, place, times, np.bincount(text, minlength=len(found.first_a) - 1)


def _pack(sent, chunk_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _aligner(*sent.value), TaskContext.get().partitionId() << 32
        docs, runs, size = [], [], 0

        def packed() -> pa.RecordBatch:
            pairs, names = np.unique(np.concatenate([r[0] for r in runs]), return_inverse=True)
            starts = np.cumsum([0] + [len(r[0]) for r in runs])
            place = np.concatenate([names[start + r[1]] for start, r in zip(starts[:-1], runs, strict=True)])
            n_pairs = np.concatenate([r[3] for r in runs])
            # Places rise within a text, so their differences are small and pack well.
            steps = np.diff(place, prepend=0)
            first = (np.cumsum(n_pairs) - n_pairs)[n_pairs > 0]
            steps[first] = place[first]
            columns = [[number], [(pairs >> 32)], [(pairs & 0xFFFFFFFF)], [np.bincount(place, minlength=len(pairs))]]
            columns += [[list(c)] for c in zip(*docs, strict=True)] + [[n_pairs]]
            columns += [[pa.compress(v.astype(np.int32).tobytes(), "zstd", asbytes=True)]
                        for v in (steps, np.concatenate([r[2] for r in runs]))]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, _CHUNK.types, strict=True)], _CHUNK.names)

        for batch in batches:
            for row, n_bytes, found, groups in _aligned(aligner, batch.column("text")):
                shared = np.append(0, np.cumsum(found.shared))[found.first_a]
                counts = [np.diff(c).tolist() for c in (
                    found.first_a, found.first_b, found.first_group, found.links.first[found.first_a], shared)]
                digests = [hashlib.sha256(g).hexdigest() if g else "" for g in groups]
                docs += zip(batch.column("doc_id").slice(row, len(groups)).to_pylist(), *counts, digests, strict=True)
                runs.append(_pairs_by_text(found))
                size += n_bytes
                if size >= chunk_bytes:
                    yield packed()
                    docs, runs, size, number = [], [], 0, number + 1
        if docs:
            yield packed()

    return run


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            chunk = {name: batch.column(name)[row] for name in batch.schema.names}
            n_pairs = np.asarray(chunk["n_pairs"].values)
            size = int(n_pairs.sum())
            steps, times = (np.frombuffer(pa.decompress(chunk[name].as_py(), 4 * size, "zstd", asbytes=True), np.int32).astype(np.int64)
                            if size else np.zeros(0, np.int64) for name in ("steps", "times"))
            first = np.append(0, np.cumsum(n_pairs))
            run = np.append(0, np.cumsum(steps))
            place = run[1:] - np.repeat(run[first[:-1]], n_pairs)
            known = chunk["known"].values
            count, best = (np.asarray(known.field(name)) if known is not None else np.zeros(0, np.int64) for name in ("count", "best"))
            totals = [np.diff(np.append(0, np.cumsum(times * value[place]))[first]) for value in (best, count)]
            columns = [chunk[name].values for name in ["doc_id", *_COUNTS]] + [pa.array(t, pa.int64()) for t in totals]
            yield pa.RecordBatch.from_arrays([*columns, chunk["groups_sha256"].values],
                                             ["doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"])


def _sent(spark: SparkSession, folder: str | None):
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as a, open(os.path.join(folder, PIECE_TOKENIZER), "rb") as b:
        return spark.sparkContext.broadcast((a.read(), b.read()))


def token_groups(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``docs(doc_id, text)`` to ``doc_id, groups``: ids of both tokenizers between common token ends.

    Groups are written ``a1,a2|b1;a3|b2,b3``. ``tokenizers`` is the folder with both files, by default the one that
    ``TOKENIZER_DIR`` names. Null and empty texts, and texts that tokens do not give back, have an empty ``groups``.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _groups(_sent(docs.sparkSession, tokenizers)), "doc_id long, groups string")


def aligned_documents(docs: DataFrame, tokenizers: str | None = None, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``docs(doc_id, text)`` to one row per input row with the size of its alignment and how usual its links are.

    ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups, ``n_links`` pairs of tokens that share bytes, and ``n_shared``
    pairs in one group. The count of an id pair is the number of rows that have it linked. ``count_sum`` adds
    the counts of all links; ``n_best`` counts links whose count is the highest of their first id, ties included.
    Null and empty texts, and texts that tokens do not give back, have zeros and an empty ``groups_sha256``. Rows
    with the same or no id are rows of their own; other columns are ignored.
    """
    sent = _sent(docs.sparkSession, tokenizers)
    chunks = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pack(sent, chunk_bytes), _CHUNK_SQL), "links")
    pairs = chunks.select("chunk", F.posexplode(F.arrays_zip("a", "b", "documents")).alias("place", "pair")).select(
        "chunk", "place", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("documents").alias("count"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    known = pairs.join(counts, ["a", "b"]).groupBy("chunk").agg(
        F.array_sort(F.collect_list(F.struct("place", "count", "best"))).alias("known"))  # as many as a chunk has pairs
    return chunks.drop("a", "b", "documents").join(known, "chunk", "left").drop("chunk").mapInArrow(_score, _REPORT)


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alignment of all documents of a data folder."""
    return aligned_documents(read_table(spark, data_dir, "documents"))
