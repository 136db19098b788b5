"""Write layout of the marts and evidence that day filters prune files.

Marts are written partitioned by the UTC day of their business time and
sorted by key inside each file; the report then reads each table back and
measures file count, rows, bytes, partitions, and how many files a one-day
filter actually scans (from the ``_metadata`` column of the filtered scan)
next to whether the physical plan carries a partition filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Business-time column and key of each mart.
MART_LAYOUT = {
    "orders": ("order_time", ["order_id"]),
    "order_items": ("order_time", ["line_item_id"]),
    "payment_transactions": ("transaction_created_at", ["payment_transaction_id"]),
    "refunds": ("refund_time", ["refund_id"]),
    "refund_items": ("refund_time", ["refund_line_item_id"]),
    "fulfillments": ("fulfillment_created_at", ["fulfillment_id"]),
    "fulfillment_items": ("fulfillment_created_at", ["fulfillment_line_item_id"]),
    "fulfillment_events": ("event_time", ["fulfillment_event_id"]),
    "order_lifecycle_snapshot": ("order_time", ["order_id"]),
}


def write_mart(df: DataFrame, path: str, time_col: str, key: list[str]) -> None:
    out = df.withColumn("business_day", F.to_date(time_col))
    (out.hint("rebalance", "business_day").sortWithinPartitions("business_day", *key)
        .write.mode("errorifexists").partitionBy("business_day").parquet(path))


def layout_report(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per written table (name -> path)."""
    rows = []
    for name, path in tables.items():
        t = spark.read.parquet(path)
        stats = t.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"),
                         "business_day").groupBy("f", "s").agg(F.count(F.lit(1)).alias("n"),
                                                               F.min("business_day").alias("d"))
        agg = stats.agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("rows"), F.sum("s").alias("bytes"),
                        F.count_distinct("d").alias("partitions"), F.max("d").alias("probe")).first()
        probe = agg["probe"]
        one_day = t.where(F.col("business_day") == F.lit(probe))
        scanned = one_day.select(F.col("_metadata.file_path")).distinct().count() if probe is not None else 0
        has_filter = _has_partition_filter(one_day)
        rows.append((name, int(agg["files"] or 0), int(agg["rows"] or 0), int(agg["bytes"] or 0),
                     int(agg["partitions"] or 0), probe, int(scanned),
                     bool(probe is not None and scanned < (agg["files"] or 0)), has_filter))
    return spark.createDataFrame(rows, "table_name string, file_count bigint, row_count bigint, total_bytes bigint, "
                                       "partition_count bigint, probe_day date, files_scanned_for_day bigint, "
                                       "prunes_files boolean, plan_has_partition_filter boolean")


def _has_partition_filter(df: DataFrame) -> bool:
    """Whether the physical scan of ``df`` carries a non-empty partition filter."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    plan = buf.getvalue()
    return "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
