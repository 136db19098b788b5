"""Near-duplicate documents: an inverted join on MinHash coordinates, confirmed on full shingle sets.

1. Each text becomes its set of distinct five-word shingles and a signature of ``COORDINATES``
   minima. Texts with the same set are one class from here on.
2. Classes are posted under their (coordinate, value) pairs. A pair of similar classes shares at
   least ``MATCHES`` of them, so it also meets within the rarest ``COORDINATES - MATCHES + 1``
   values of both (prefix filter over the global frequencies). Values that occur once can't be
   shared and are never posted; frequent ones (a line that many texts carry) stay outside the
   prefix. Posting lists link their members to the list's smallest one: candidate groups.
3. Inside a group, coordinate collisions are counted and pairs with ``MATCHES`` or more are
   compared on their full sets. Pairs that confirmed links already connect are skipped. A group
   beyond ``CELL_SHINGLES`` is split into blocks, and each pair of blocks is a unit of its own.
4. Confirmed links give the components.

``MATCHES`` follows from the similarity asked for: two texts that have it share fewer coordinates
with a probability below one in a million (14 of 32 for 0.85).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.graph import connected_components, written
from orderlake.llm.groups import grouped
from orderlake.llm.words import in_bulk, mix, shingle_sets
from orderlake.tables import read_table

COORDINATES = 32
#: Shingles of a candidate group that one task compares at once.
CELL_SHINGLES = 1_000_000

_SEEDS = np.random.default_rng(7919).integers(1, 1 << 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = "doc_id long, text_key long, n_shingles long, set_key binary, posts array<long>"
_LINKS = "u binary, v binary"


def matches_for(percent: int) -> int:
    """Shared coordinates that texts of this similarity miss less than once in a million."""
    p, below = percent / 100, 0.0
    for shared in range(COORDINATES + 1):
        below += math.comb(COORDINATES, shared) * p**shared * (1 - p) ** (COORDINATES - shared)
        if below > 1e-6:
            return max(1, shared)
    return COORDINATES


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash signatures of consecutive sets that begin at ``first``: one row a set.

    Each value carries its coordinate's number in the top bits, so values of different coordinates
    never meet.
    """
    low = np.stack([np.minimum.reduceat(shingles * seed >> np.uint64(20), first) for seed in _SEEDS], axis=1)
    return (low | np.arange(COORDINATES, dtype=np.uint64) << np.uint64(48)).view(np.int64)


def set_keys(shingles: np.ndarray, first: np.ndarray) -> list[bytes]:
    """A 128-bit key for each of the sets."""
    halves = [np.add.reduceat(mix(shingles + np.uint64(salt)), first) for salt in (0x51ED270B, 0xA0761D65)]
    return [pair.tobytes() for pair in np.stack(halves, axis=1)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for sets in in_bulk(shingle_sets(batch.column("text"))):
            size = np.array([len(s) for s in sets])
            filled = np.flatnonzero(size)
            keys, posts = np.full(len(sets), None, object), np.full(len(sets), None, object)
            if len(filled):
                joined, first = np.concatenate(sets), (np.cumsum(size) - size)[filled]
                keys[filled] = set_keys(joined, first)
                posts[filled] = list(signatures(joined, first))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(sets)), batch.column("text_key").slice(row, len(sets)),
                 pa.array(size, pa.int64()), pa.array(keys, pa.binary()), pa.array(posts, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "set_key", "posts"])
            row += len(sets)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")


def candidate_groups(classes: DataFrame, matches: int) -> DataFrame:
    """``classes(set_key, posts)`` to ``(set_key, root)``: classes that can be linked share a root."""
    posts = classes.select("set_key", F.explode("posts").alias("post"))
    shared = posts.groupBy("post").count().where("count > 1")
    prefix = (
        posts.join(shared, "post").groupBy("set_key")
        .agg(F.array_sort(F.collect_list(F.struct("count", "post"))).alias("by_rarity"))  # at most COORDINATES
        .where(F.size("by_rarity") >= matches)
        .select("set_key", F.explode(F.slice("by_rarity", F.lit(1), F.size("by_rarity") - (matches - 1))).alias("p"))
        .select("set_key", "p.post")
    )
    prefix = written(prefix, "posts")
    heads = prefix.groupBy("post").agg(F.min("set_key").alias("v"))
    return connected_components(prefix.join(heads, "post").select(F.col("set_key").alias("u"), "v")).select(
        F.col("node").alias("set_key"), "root")


def _confirmed(percent: int, matches: int):
    """Links within one unit: sets in blocks ``i`` and ``j`` of one candidate group."""

    def links(table: pa.Table) -> tuple[list[bytes], list[bytes]]:
        keys = table.column("set_key").to_pylist()
        order = sorted({k: n for n, k in enumerate(keys)}.values(), key=lambda n: keys[n])
        keys = [keys[n] for n in order]
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").take(order).to_pylist()]
        block = np.asarray(table.column("block").take(order))
        crossing = table.column("i")[0].as_py() != table.column("j")[0].as_py()
        size = np.array([len(s) for s in sets])
        at = np.concatenate([[0], np.cumsum(size)])
        marks = signatures(np.concatenate(sets), at[:-1])
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        present = np.zeros(len(distinct), bool)
        group = np.arange(len(keys))
        us, vs = [], []
        for a in range(len(keys) - 1):
            rest = slice(a + 1, None)
            open_ = (group[rest] != group[a]) & (100 * np.minimum(size[rest], size[a]) >= percent * np.maximum(size[rest], size[a]))
            if crossing:
                open_ &= block[rest] != block[a]
            near = np.flatnonzero(open_) + a + 1
            near = near[(marks[near] == marks[a]).sum(1) >= matches]
            if not len(near):
                continue
            present[codes[at[a]:at[a + 1]]] = True
            for b in near.tolist():
                if group[b] == group[a]:
                    continue
                common = int(np.count_nonzero(present[codes[at[b]:at[b + 1]]]))
                if 100 * common >= percent * (size[a] + size[b] - common):
                    group[group == group[b]] = group[a]
                    us.append(keys[a])
                    vs.append(keys[b])
            present[codes[at[a]:at[a + 1]]] = False
        return us, vs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, ["root", "i", "j"]):
            us, vs = links(table)
            yield pa.RecordBatch.from_arrays([pa.array(us, pa.binary()), pa.array(vs, pa.binary())], ["u", "v"])

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for s in shingle_sets(batch.column("text"))]
        kept = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(sets, pa.binary())],
                                         [*kept, "shingles"])


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs(doc_id, text)`` to one row per input row: which documents are near copies of each other.

    Two documents are linked when ``100 * intersection >= percent * union`` of their shingle sets.
    Returns ``doc_id, text_key`` (xxhash64 of the text), ``n_shingles``, ``component`` (a key of the
    component, null without shingles), ``component_id`` (the smallest doc_id reachable over links,
    its own included) and ``kept`` (doc_id = component_id).

    Null, empty and blank texts have no shingles and are linked with nothing. Repeated rows stay;
    they share their component. A row with a null doc_id joins its component without naming it and
    is kept only where no row of the component has an id. Other columns of ``docs`` are ignored.
    """
    matches = matches_for(percent)
    sketch = written(_keyed(docs).mapInArrow(_sketch, _SKETCH), "sketch")
    named = sketch.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "n_shingles", "posts")).alias("r"))
    classes = written(named.select("set_key", "r.doc_id", "r.text_key", "r.n_shingles", "r.posts"), "classes")

    groups = written(candidate_groups(classes, matches), "groups")
    members = groups.join(classes, "set_key").select("set_key", "root", "doc_id", "text_key", "n_shingles")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / CELL_SHINGLES).cast("int").alias("blocks"))
    members = members.join(blocks, "root").withColumn(
        "block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")).withColumnRenamed("doc_id", "named")
    texts = _keyed(docs).join(members, "text_key").where("doc_id <=> named").select(
        "set_key", "root", "block", "blocks", "text")
    units = (
        texts.mapInArrow(_sets, "set_key binary, root binary, block int, blocks int, shingles binary")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                "block", "set_key", "shingles")
        .repartition("root", "i", "j").sortWithinPartitions("root", "i", "j")
    )
    links = units.mapInArrow(_confirmed(percent, matches), _LINKS)
    joined = connected_components(links).withColumnRenamed("node", "set_key")

    component = classes.join(joined, "set_key", "left").select(
        "set_key", "doc_id", F.coalesce("root", "set_key").alias("root"))
    smallest = component.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = component.join(smallest, "root").select("set_key", F.col("root").alias("component"), "component_id")
    return sketch.join(component, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", "component",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.expr("doc_id <=> component_id"))


def distinct_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Rows of ``docs`` with one row left of each component: the one with the smallest id.

    Texts without words are no copies of each other and all stay.
    """
    row_key = lambda doc_id, text_key: F.xxhash64(F.lit(1), doc_id, text_key, doc_id.isNull())
    found = near_duplicates(docs, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("r")
    stay = found.where("n_shingles > 0").groupBy("component").agg(first).select("r.doc_id", "r.text_key", F.lit(False).alias("blank")).union(
        found.where("n_shingles = 0").select("doc_id", "text_key", F.lit(True)).distinct())
    stay = stay.select("text_key", row_key(F.col("doc_id"), F.col("text_key")).alias("row_key"), "blank")
    text_key = F.xxhash64("text")
    rows = docs.select(text_key.alias("text_key"), row_key(F.col("doc_id").cast("long"), text_key).alias("row_key"),
                       F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    again = F.row_number().over(Window.partitionBy("text_key", "row_key").orderBy("text_key"))
    return rows.join(stay, ["text_key", "row_key"]).withColumn("again", again).where("blank or again = 1").select("row.*")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components over all documents of a data folder."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")
