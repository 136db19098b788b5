"""Token ids of documents in compressed, checksummed files.

Documents are put in ascending order of their ids, tokenized, closed with an end id and written in
chunks. A chunk holds the sizes of its documents, how often each id occurs in it, and blocks of
``BLOCK`` ids. Every block has a checksum and a model of its own that starts anew, so a block can be
read without any other.

Each id is coded once by a range coder, with a mix of three predictions: order 0 gives every id the
share it has in the chunk, orders 1 and 2 name the id that followed the last one or two ids before,
with a weight that grows with each hit and falls with each miss. All blocks of a chunk are coded side
by side as one numpy array a step.

Chunks are rows of Parquet files, so Spark writes them to any store and a lost task is simply redone.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.words import prefix_sums, spans_hash, text_runs, word_spans
from orderlake.session import new_run_dir
from orderlake.tables import read_table

BLOCK = 2048
#: Blocks of a chunk; each is a column of the arrays that the coder works on.
CHUNK_BLOCKS = 4096
END_ID = 2
TOKENIZER = "word_bpe_49k.json"

_CHUNK = "part int, chunk int, doc_ids array<long>, sizes array<long>, ids array<int>, counts array<int>, checks array<long>, blocks array<binary>"
_READ = "part int, chunk int, doc_id long, before long, n_tokens long, ids_crc32 long"

_SHARES = 1 << 18  # all order-0 shares together
_TRUST = np.array([0, 1, 3, 8, 16, 24, 32, 48], np.int64) << 14  # weight of a prediction after so many hits
_CONTEXTS = (1 << 10, 1 << 11)  # remembered followers of one id and of two
#: 1 for ASCII letters, 2 for ASCII signs but the apostrophe, else 0
_KINDS = np.array([(1 if chr(b).isalpha() else 2 * (chr(b) in '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~')) if b < 128 else 0
                   for b in range(256)], np.uint8)
#: Words of letters that stay single letters in lower case
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
#: What a remembered follower's count changes by, for a miss and a hit at each count
_LEARN = np.array([(n >> 1) - n for n in range(8)] + [1] * 7 + [0], np.int32)
_NARROW, _WORD = np.uint64(1 << 32), np.uint64(32)


class _Mix:
    """The predictions of all blocks of a chunk at one step, and what they learn from each id.

    A remembered follower is one number: the id times eight, plus how often it came true lately.
    """

    def __init__(self, lanes: int):
        self.memory = np.zeros(lanes * sum(_CONTEXTS), np.int32)
        self.base = np.stack([np.arange(lanes) * _CONTEXTS[0], np.arange(lanes) * _CONTEXTS[1] + lanes * _CONTEXTS[0]])
        self.mixed = np.zeros((2, lanes), np.int64)

    def predict(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Look up what followed the last id and the last two; returns the sum of all weights."""
        at = self.mixed
        np.multiply(one, 40503, out=at[0])
        np.add(at[0], two * 30011, out=at[1])
        at >>= 4
        at[0] &= _CONTEXTS[0] - 1
        at[1] &= _CONTEXTS[1] - 1
        at += self.base
        self.kept = self.memory.take(at)
        self.named, self.sure = self.kept >> 3, self.kept & 7
        self.weight = _TRUST.take(self.sure)
        return self.weight[0] + self.weight[1] + _SHARES

    def span(self, ids: np.ndarray, start: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids' parts of the total begin, and how wide they are, given their order-0 shares."""
        self.hit = self.named == ids
        below, more = self.weight * (self.named < ids), self.weight * self.hit
        return start + below[0] + below[1], share + more[0] + more[1]

    def find(self, point: np.ndarray, first: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The ids whose parts hold these points."""
        named, weight = self.named, self.weight
        other, others = named[::-1], weight[::-1]
        start = first.take(named) + others * (other < named)
        end = first.take(named + 1) + others * (other <= named) + weight
        past = point >= start
        rest = point - (weight * past).sum(0)
        inside = past & (point < end)
        ids = owner.take(np.maximum(rest, 0))
        return np.where(inside[0], named[0], np.where(inside[1], named[1], ids))

    def learn(self, ids: np.ndarray) -> None:
        kept = self.kept + _LEARN.take(self.sure + (self.hit << 3))
        self.memory[self.mixed] = np.where(self.hit | (self.sure > 1), kept, (ids << 3) + 1)


def shares_of(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to whole shares of ``_SHARES``, at least one each."""
    room = _SHARES - len(counts)
    shares = 1 + counts.astype(np.int64) * room // max(1, int(counts.sum()))
    shares[np.argmax(shares)] += _SHARES - shares.sum()
    return shares


def encode_blocks(ids: np.ndarray, shares: np.ndarray) -> list[bytes]:
    """``ids``: one row a step and one column a block, as positions in ``shares``."""
    steps, lanes = ids.shape
    mix, first = _Mix(lanes), np.concatenate([[0], np.cumsum(shares)])
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    room = steps + 2
    out, used = np.zeros(lanes * room, np.uint32), np.arange(lanes) * room
    one = two = np.zeros(lanes, np.int64)
    for step in ids:
        now = step.astype(np.int64)
        total = mix.predict(one, two)
        start, share = mix.span(now, first.take(now), shares.take(now))
        width //= total.view(np.uint64)
        low += start.view(np.uint64) * width
        width *= share.view(np.uint64)
        full = np.flatnonzero(width < _NARROW)
        lows = low[full]
        out[used[full]] = lows >> _WORD
        used[full] += 1
        low[full] = lows << _WORD
        width[full] = _kept_width(lows, width[full])
        mix.learn(now)
        one, two = now, one
    for _ in range(2):
        out[used] = low >> _WORD
        used += 1
        low <<= _WORD
    return [out[lane * room:end].astype("<u4").tobytes() for lane, end in enumerate(used.tolist())]


def _kept_width(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """The widths after a word is written: cut where the written word would change, then scaled up."""
    return np.minimum(width, _NARROW - (low & (_NARROW - np.uint64(1)))) << _WORD


def decode_blocks(blocks: list[bytes], shares: np.ndarray, steps: int = BLOCK) -> np.ndarray:
    """The ids of blocks, in the form that ``encode_blocks`` takes."""
    lanes = len(blocks)
    words = np.frombuffer(b"".join(blocks), "<u4").astype(np.uint64)
    sizes = np.array([len(b) // 4 for b in blocks])
    used = np.cumsum(sizes) - sizes
    mix, first = _Mix(lanes), np.concatenate([[0], np.cumsum(shares)])
    owner = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    # ``code`` is how far the coded point lies above the low end of the current range.
    code, width = words[used] << _WORD | words[used + 1], np.full(lanes, (1 << 64) - 1, np.uint64)
    low = np.zeros(lanes, np.uint64)
    used += 2
    ids = np.zeros((steps, lanes), np.int32)
    one = two = np.zeros(lanes, np.int64)
    for step in range(steps):
        total = mix.predict(one, two)
        width //= total.view(np.uint64)
        now = mix.find(np.minimum((code // width).view(np.int64), total - 1), first, owner)
        start, share = mix.span(now, first.take(now), shares.take(now))
        passed = start.view(np.uint64) * width
        low += passed
        code -= passed
        width *= share.view(np.uint64)
        full = np.flatnonzero(width < _NARROW)
        at = used[full]
        code[full] = code[full] << _WORD | words[at]
        used[full] = at + 1
        lows = low[full]
        low[full] = lows << _WORD
        width[full] = _kept_width(lows, width[full])
        ids[step] = now
        mix.learn(now)
        one, two = now, one
    return ids


def pack(ids: np.ndarray) -> dict[str, list]:
    """One chunk of ids: those that occur, their counts, and the blocks with their checksums."""
    counts = np.bincount(ids)
    distinct = np.flatnonzero(counts)
    counts, place = counts[distinct], np.zeros(len(counts), np.int32)
    place[distinct] = np.arange(len(distinct))
    lanes = -(-len(ids) // BLOCK)
    filled = np.zeros(lanes * BLOCK, np.int32)
    filled[:len(ids)] = place[ids]
    blocks = encode_blocks(np.ascontiguousarray(filled.reshape(lanes, BLOCK).T), shares_of(counts))
    raw = ids.astype("<u4")
    return {"ids": distinct.tolist(), "counts": counts.tolist(), "blocks": blocks,
            "checks": [zlib.crc32(raw[n:n + BLOCK].tobytes()) for n in range(0, len(raw), BLOCK)]}


def unpack(chunk: dict[str, list], size: int) -> np.ndarray:
    """The ``size`` ids of a chunk. A block that differs from its checksum raises an error."""
    places = decode_blocks(chunk["blocks"], shares_of(np.array(chunk["counts"])))
    ids = np.array(chunk["ids"], "<u4")[places.T.ravel()[:size]]
    for n, check in enumerate(chunk["checks"]):
        if zlib.crc32(ids[n * BLOCK:(n + 1) * BLOCK].tobytes()) != check:
            raise ValueError(f"token block {n} differs from its checksum")
    return ids


class Encoder:
    """Tokenizes texts word by word, remembering the ids of words it has met.

    The tokenizers this serves lower-case texts and never join white space, or an ASCII letter and a
    following ASCII sign other than the apostrophe, in one token. So the ids of a text are those of the
    parts between in a row. Texts with marks of special tokens are only cut at white space.

    Words of common letters need nothing but the model's merges. If it marks the last token of a word, all
    new ones of a text are tokenized as one text and told apart by that mark.
    """

    def __init__(self, tokenizer_json: str, remember: int = 1 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer, self.remember = Tokenizer.from_str(tokenizer_json), remember
        self.merges, mark = None, getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if mark:
            self.merges = Tokenizer(self.tokenizer.model)
            self.merges.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
            vocabulary = self.merges.get_vocab()
            self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.is_last[[n for token, n in vocabulary.items() if token.endswith(mark)]] = True
        self._forget()

    def _forget(self) -> None:
        """Start without known words: their hashes in ascending order, and for each where its ids begin and how many they are."""
        self.known, self.spans = np.zeros(0, np.uint64), np.zeros((0, 2), np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0

    def _tokenized(self, words: list[str], plain: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        if plain:
            ids = np.array(self.merges.encode_batch_fast([" ".join(words).lower()], add_special_tokens=False)[0].ids, np.int32)
            return ids, np.diff(np.flatnonzero(self.is_last[ids]), prepend=-1)
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words by their hashes, which are new and in ascending order."""
        is_plain = np.fromiter((self.merges is not None and _PLAIN(w) is not None for w in words), bool, len(words))
        spans = np.zeros((len(words), 2), np.int32)
        for plain in (True, False):
            chosen = np.flatnonzero(is_plain == plain)
            if len(chosen):
                ids, sizes = self._tokenized([words[n] for n in chosen.tolist()], plain)
                spans[chosen, 0], spans[chosen, 1] = self.used + np.cumsum(sizes) - sizes, sizes
                if self.used + len(ids) > len(self.ids):
                    self.ids = np.append(self.ids, np.zeros(len(self.ids) // 2 + len(ids), np.int32))
                self.ids[self.used:self.used + len(ids)] = ids
                self.used += len(ids)
        at = np.searchsorted(self.known, hashes)
        self.known, self.spans = np.insert(self.known, at, hashes), np.insert(self.spans, at, spans, axis=0)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null or empty text has none."""
        for _, data, offsets in text_runs(texts):
            raw = data.tobytes()
            marked = b"<|" in raw
            kind = _KINDS[data]
            cuts = None if marked else np.flatnonzero((kind[1:] * kind[:-1]) == 2) + 1
            starts, ends, first = word_spans(data, offsets, cuts)
            coded = pa.array(spans_hash(prefix_sums(data, fold=not marked), starts, ends) ^ np.uint64(marked)).dictionary_encode()
            place, distinct = np.asarray(coded.indices), np.asarray(coded.dictionary)
            example = np.zeros(len(distinct), np.int64)
            example[place] = np.arange(len(place))
            if len(self.known) > self.remember:
                self._forget()
            order = np.argsort(distinct)
            sought = distinct[order]
            fresh = np.flatnonzero(np.append(self.known, np.uint64(0))[np.searchsorted(self.known, sought)] != sought)
            if len(fresh):
                words = example[order[fresh]]
                self._learn(sought[fresh], [raw[a:b].decode() for a, b in zip(starts[words].tolist(), ends[words].tolist(), strict=True)])
            spans = np.empty((len(distinct), 2), np.int32)
            spans[order] = self.spans[np.searchsorted(self.known, sought)]
            begin, size = spans[place].T
            end = np.cumsum(size, dtype=np.int64)
            tokens = self.ids[np.repeat(begin - (end - size), size) + np.arange(end[-1] if len(end) else 0)]
            bounds = np.concatenate([[0], end])[first]
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                yield tokens[a:b]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks of a Python process, so that later tasks start with the words it knows."""
    return Encoder(tokenizer_json)


def _write(tokenizer_sent, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, chunk = _encoder(tokenizer_sent.value), TaskContext.get().partitionId(), 0
        docs, held, total = [], [], 0

        def packed() -> pa.RecordBatch:
            row = {"part": part, "chunk": chunk, "doc_ids": docs, "sizes": [len(h) for h in held]} | pack(np.concatenate(held))
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()),
                     pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            names = ["part", "chunk", "doc_ids", "sizes", "ids", "counts", "checks", "blocks"]
            return pa.RecordBatch.from_arrays([pa.array([row[n]], k) for n, k in zip(names, kinds, strict=True)], names)

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                docs.append(doc_id)
                held.append(np.append(ids, np.int32(end_id)))
                total += len(held[-1])
                if total >= BLOCK * CHUNK_BLOCKS:
                    yield packed()
                    docs, held, total, chunk = [], [], 0, chunk + 1
        if docs:
            yield packed()

    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            chunk = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            sizes = np.array(chunk["sizes"])
            ends = np.cumsum(sizes)
            ids = unpack(chunk, int(ends[-1]))
            checks = [zlib.crc32(ids[b - n:b].tobytes()) for b, n in zip(ends.tolist(), chunk["sizes"], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk["part"]] * len(sizes), pa.int32()), pa.array([chunk["chunk"]] * len(sizes), pa.int32()),
                 pa.array(chunk["doc_ids"], pa.int64()), pa.array(ends - sizes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(checks, pa.int64())], ["part", "chunk", "doc_id", "before", "n_tokens", "ids_crc32"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Write the token ids of ``docs(doc_id, text)`` to ``path``, in ascending order of ``doc_id``.

    ``tokenizer`` is a tokenizer's JSON file, by default ``word_bpe_49k.json`` in the folder that
    ``TOKENIZER_DIR`` names. Every document ends with ``end_id``; null and empty texts have only that.
    Null ids come first, and rows with the same id are ordered by their text. Other columns are ignored.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    order = ["doc_id", "tie"]
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), "text")
    texts.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(
        _write(sent, end_id), _CHUNK).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in token files, with all ids decoded.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of its ids as
    little-endian 32-bit integers.
    """
    files = spark.read.parquet(path)
    earlier = Window.orderBy("part", "chunk").rowsBetween(Window.unboundedPreceding, -1)  # one row a chunk
    chunks = files.select("part", "chunk", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("size")).select(
        "part", "chunk", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    return files.mapInArrow(_read, _READ).join(F.broadcast(chunks), ["part", "chunk"]).select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_files(docs: DataFrame) -> DataFrame:
    """Write token files to the shared work folder and report what they hold."""
    path = new_run_dir(docs.sparkSession, "tokens")
    write_token_files(docs, path)
    return read_token_files(docs.sparkSession, path)


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents of a data folder, read back."""
    return token_files(read_table(spark, data_dir, "documents"))
