"""Exact nearest neighbours by inner product: a block matrix join on int8 tiles with error bounds.

Queries and candidates are dealt into blocks, and each pair of a query block and a candidate block
is one unit of work. There, vectors are rounded to int8 and multiplied in tiles. The rounding error
of a product is bounded by the norms of what rounding took away, so only pairs whose upper bound
reaches the query's current k-th lower bound survive; they are computed anew in double precision and
kept in a heap a query. The heaps of all units of a query are merged at the end. No true neighbour
can be lost.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.groups import grouped
from orderlake.tables import read_table

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 16384
TILE = 2048

_FOUND = "query_id long, vec_id long, score double"


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, ...]:
    """int8 codes (held as float32, in which their products are exact), steps, norms and norms of the rounding errors."""
    step = np.abs(vectors).max(1, keepdims=True) / 127
    codes = np.rint(vectors / step)
    near = codes * step
    norm = lambda x: np.sqrt(np.einsum("ij,ij->i", x, x))
    return codes.astype(np.int8).astype(np.float32), step[:, 0], norm(near), norm(vectors), norm(vectors - near)


def _matrix(column: pa.ChunkedArray, rows: np.ndarray) -> np.ndarray:
    values = column.take(pa.array(rows)).combine_chunks()
    return np.asarray(values.flatten()).reshape(len(rows), -1)


def _nearest(k: int):
    def heaps(table: pa.Table) -> Iterator[tuple[int, list[tuple[float, int]]]]:
        ids, asks = np.asarray(table.column("vec_id")), np.asarray(table.column("asks"))
        queries, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        if not len(queries) or not len(others):
            return
        q, c = _matrix(table.column("vector"), queries), _matrix(table.column("vector"), others)
        qi, ci = ids[queries], ids[others]
        q_codes, q_step, q_near, q_norm, q_lost = _rounded(q)
        c_codes, c_step, c_near, c_norm, c_lost = _rounded(c)
        best: list[list[tuple[float, int]]] = [[] for _ in qi]
        floor = np.full(len(qi), -np.inf)  # the k-th lower bound so far
        for a in range(0, len(ci), TILE):
            b = slice(a, a + TILE)
            score = (q_codes @ c_codes[b].T).astype(np.float64) * q_step[:, None] * c_step[b]
            slack = (q_lost[:, None] * c_norm[b] + q_near[:, None] * c_lost[b]) * (1 + 1e-9) + 1e-12 * q_norm[:, None] * c_norm[b]
            score[qi[:, None] == ci[b]] = -np.inf
            if score.shape[1] >= k:
                floor = np.maximum(floor, np.partition(score - slack, -k, axis=1)[:, -k])
            rows, columns = np.nonzero(score + slack >= floor[:, None])
            exact = np.einsum("ij,ij->i", q[rows], c[b][columns])
            at = np.searchsorted(rows, np.arange(len(qi) + 1))
            for n in range(len(qi)):
                mine = slice(at[n], at[n + 1])
                own = [(s, -i) for s, i in zip(exact[mine].tolist(), ci[b][columns[mine]].tolist(), strict=True) if i != qi[n]]
                best[n] = heapq.nlargest(k, best[n] + own)
                if len(best[n]) == k:
                    floor[n] = max(floor[n], best[n][-1][0])
        yield from zip(qi.tolist(), best, strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, ["dims", "block", "part"]):
            yield _batch(heaps(table))

    return run


def _merged(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, ["query_id"]):
            pairs = zip(table.column("score").to_pylist(), table.column("vec_id").to_pylist(), strict=True)
            best = heapq.nlargest(k, ((s, -i) for s, i in pairs))
            yield _batch([(table.column("query_id")[0].as_py(), best)], ranked=True)

    return run


def _batch(found, ranked: bool = False) -> pa.RecordBatch:
    rows = [(q, n + 1, -i, s) for q, best in found for n, (s, i) in enumerate(best)]
    queries, ranks, ids, scores = zip(*rows, strict=True) if rows else ([], [], [], [])
    columns = {"query_id": pa.array(queries, pa.int64()), "rank": pa.array(ranks, pa.int32()),
               "vec_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.float64())}
    if not ranked:
        del columns["rank"]
    return pa.RecordBatch.from_pydict(columns)


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """``vectors(vec_id, embedding)``: the ``k`` largest inner products of each query with all other vectors.

    ``is_query`` is a condition on ``vec_id``. Returns ``query_id, rank`` (from 1), ``vec_id, score``;
    equal scores rank the smaller id first, and a query with fewer than ``k`` others gets them all.

    Rows with a null id, a null, empty or zero vector, or one with a null or non-finite component take
    no part. An id names one vector: where rows repeat it, the smallest vector counts. Vectors of
    different lengths are never compared. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(
        "vec_id is not null and forall(vector, x -> x is not null and abs(x) < double('inf')) and exists(vector, x -> x != 0)"
    ).groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("dims", F.size("vector"))
    queries = usable.where(is_query)
    asked, there = queries.count(), usable.count()
    blocks, parts = -(-max(asked, 1) // QUERY_BLOCK), -(-max(there, 1) // CANDIDATE_BLOCK)
    dealt = lambda df, seed, n: df.withColumn("own", F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    units = dealt(queries, 1, blocks).select("dims", F.col("own").alias("block"), every(parts).alias("part"), F.lit(True).alias("asks"), "vec_id", "vector").union(
        dealt(usable, 2, parts).select("dims", every(blocks).alias("block"), F.col("own").alias("part"), F.lit(False).alias("asks"), "vec_id", "vector"))
    keys = ["dims", "block", "part"]
    found = units.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_nearest(k), _FOUND)
    return found.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(
        _merged(k), "query_id long, rank int, vec_id long, score double")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of a data folder, among all others."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.expr("vec_id % 20 = 0"))
