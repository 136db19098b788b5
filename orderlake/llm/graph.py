"""Connected components of a graph given as an edge table, with DataFrame operations only.

Alternates two steps until the edges stop changing: every node links its larger neighbours to
its smallest one, then its smaller neighbours. Neighbours are never gathered: the smallest one
comes from a partially aggregated minimum that is joined back, so a node with very many edges
is spread over tasks. Each round is written to the shared work folder, which cuts lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import new_run_dir


_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back; lost executors cannot lose it.

    The shuffle files of the write are of no use afterwards, so Spark drops them at once.
    """
    spark = df.sparkSession
    path, before = new_run_dir(spark, name), spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(u, v)`` to ``(node, root)``: root is the smallest node of the component.

    Nodes can be of any orderable type. Edges with a null end and loops are ignored; only nodes
    that have an edge to another node are returned. An empty edge table gives an empty result.
    """
    links = written(
        edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    state = None
    while True:
        summary = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(summary) == state or not summary[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                links.select("v", "v")).distinct()
        state = tuple(summary)
        both = links.union(links.select("v", "u"))
        low = _smallest(both).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = _smallest(large)
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = written(small.union(low.select("u", F.col("m").alias("v"))).distinct(), "edges")
