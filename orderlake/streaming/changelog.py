"""Streaming upsert of database changelogs into current master tables.

Each micro-batch reduces its changes to the greatest ``change_seq`` per key
and merges them with the state of the previous committed batch: a change is
applied only when its sequence number is greater than the applied one, so
late or repeated deliveries never overwrite newer rows. Deletes are kept as
tombstones in the state (so an older change cannot bring a key back) and are
hidden from the current table. Items and stores run as two queries of one
application, each with its own checkpoint and sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.changelog import ITEM_COLUMNS, STORE_COLUMNS
from orderlake.streaming.commits import BatchLog


class ChangelogSink:
    def __init__(self, spark: SparkSession, root: str, key: str, columns: list[str], schema: str):
        self.spark = spark
        self.log = BatchLog(spark, root)
        self.key = key
        self.columns = columns
        self.state_schema = schema + ", op string"

    def _state(self, before: int) -> DataFrame:
        done = self.log.committed(before)
        if not done:
            return self.spark.createDataFrame([], self.state_schema)
        last = done[-1][0]
        return self.log.read("state", self.state_schema, only=[last])

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        attempt = self.log.new_attempt()
        cols = self.columns + ["op"]
        merged = self._state(batch_id).select(*cols).unionByName(batch.select(*cols))
        carried = [c for c in cols if c != self.key]
        won = merged.groupBy(self.key).agg(
            F.max_by(F.struct(*[F.col(c) for c in carried]), F.col("change_seq")).alias("w"))
        won.select(self.key, *[F.col(f"w.{c}").alias(c) for c in carried]).write.parquet(
            self.log.path("state", batch_id, attempt))
        self.log.commit(batch_id, attempt)

    def current(self) -> DataFrame:
        done = self.log.committed()
        if not done:
            return self.spark.createDataFrame([], self.state_schema).drop("op")
        s = self.log.read("state", self.state_schema, only=[done[-1][0]])
        return s.where(F.col("op") != "d").select(*self.columns)


ITEM_SCHEMA = ("item_id string, sku string, item_name string, brand string, category string, subcategory string, "
               "price decimal(18,2), status string, updated_at timestamp, change_seq bigint")
STORE_SCHEMA = ("store_id string, store_name string, region string, state string, country string, status string, "
                "updated_at timestamp, change_seq bigint")
CHANGE_TAIL = ", op string, captured_at timestamp"


def run_changelog_streams(spark: SparkSession, items: DataFrame, stores: DataFrame, root: str,
                          available_now: bool = True) -> tuple[ChangelogSink, ChangelogSink]:
    """Start both changelog queries (one application, two sinks) and wait for them when draining."""
    item_sink = ChangelogSink(spark, f"{root}/items", "item_id", ITEM_COLUMNS, ITEM_SCHEMA)
    store_sink = ChangelogSink(spark, f"{root}/stores", "store_id", STORE_COLUMNS, STORE_SCHEMA)
    queries = []
    for name, stream, sink in (("items", items, item_sink), ("stores", stores, store_sink)):
        w = stream.writeStream.foreachBatch(sink.process_batch).option("checkpointLocation", f"{root}/_checkpoints/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
        queries.append(w.start())
    if available_now:
        for q in queries:
            q.awaitTermination()
    return item_sink, store_sink
