"""Stored Parquet tables that are merged into by key, without rewriting or deleting what readers use.

Plain Parquet has no MERGE. Both kinds of table here write each merge to a folder of its own and then replace a
short list of the folders that count, so readers see a merge whole or not at all, and one that stopped half-way never.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import files
from orderlake.operators.storage import check_schema

_LIST = "_current"


def ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


class BucketedTable:
    """Loads of rows, each bucketed and sorted by the same columns.

    Aggregations and joins on the bucket columns need no shuffle while there is one load; owners put several into one
    from time to time. ``buckets`` holds for the table's life; all tables that are joined on a column share it.
    """

    def __init__(self, spark: SparkSession, path: str, by: list[str], buckets: int):
        self.spark, self.path, self.by, self.buckets = spark, path, by, buckets

    def loads(self) -> list[str]:
        return (files.read_text(self.spark, f"{self.path}/{_LIST}") or "").split()

    def _table(self, load: str) -> DataFrame:
        """A load as a table of the session's catalog, which is where Spark looks for buckets."""
        if not self.spark.catalog.tableExists(load):
            path = f"{self.path}/{load}"
            by = ", ".join(f"`{c}`" for c in self.by)
            self.spark.sql(f"CREATE TABLE {load} ({ddl(self.spark.read.parquet(path))}) USING parquet "
                           f"CLUSTERED BY ({by}) SORTED BY ({by}) INTO {self.buckets} BUCKETS LOCATION '{path}'")
        return self.spark.table(load)

    def read(self) -> DataFrame | None:
        """The rows of all loads; None before the first."""
        found = None
        for load in self.loads():
            rows = self._table(load)
            found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
        return found

    def append(self, rows: DataFrame, replace: bool = False) -> None:
        """Add a load, or put it in the place of all earlier ones. Rows whose schema does not fit are refused."""
        stored, load = self.read(), f"load_{uuid.uuid4().hex}"
        if stored is not None:
            check_schema(stored.schema, rows.schema)
        (rows.repartition(self.buckets, *self.by).write.bucketBy(self.buckets, *self.by).sortBy(*self.by)
         .option("path", f"{self.path}/{load}").saveAsTable(load))
        files.write_text(self.spark, f"{self.path}/{_LIST}", "\n".join([load] if replace else [*self.loads(), load]))


class DayTable:
    """Rows partitioned by the UTC day of a business time and sorted by key; a merge rewrites only the days it touches."""

    def __init__(self, spark: SparkSession, path: str, time_col: str, key: list[str], files_a_day: int = 1):
        self.spark, self.path, self.time_col, self.key, self.files_a_day = spark, path, time_col, key, files_a_day

    def partitions(self) -> dict[str, str]:
        """The merge that holds the current rows of each day."""
        lines = (files.read_text(self.spark, f"{self.path}/{_LIST}") or "").splitlines()
        return dict(line.split(" ") for line in lines if line)

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.path}/{_LIST}")

    def read(self, schema: str) -> DataFrame:
        """Current rows, with the day as ``business_day``."""
        paths = [f"{self.path}/merge={merge}/{day}" for day, merge in self.partitions().items()]
        whole = f"{schema}, business_day date"
        if not paths:
            return self.spark.createDataFrame([], whole)
        return self.spark.read.option("basePath", self.path).schema(f"{whole}, merge string").parquet(*paths).drop("merge")

    def merge(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of stored rows with the same key; other rows of the days touched are written again."""
        merge, new, stored = uuid.uuid4().hex, rows.withColumn("business_day", F.to_date(self.time_col)), self.partitions()
        touched: set[str] = set()
        if stored:
            old, keys = self.read(ddl(rows)), new.select(*self.key)
            check_schema(old.schema, new.schema)
            days = old.join(keys, self.key, "left_semi").select("business_day").union(new.select("business_day")).distinct()
            named = F.concat(F.lit("business_day="), F.coalesce(F.col("business_day").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
            touched = {r[0] for r in days.select(named).collect()}  # one value a day
            new = old.where(named.isin(*touched)).join(keys, self.key, "left_anti").unionByName(new) if touched else new
        path = f"{self.path}/merge={merge}"
        # A day goes to as many tasks as it gets files; days go to all task slots, also when they are small.
        tasks = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), self.spark.sparkContext.defaultParallelism)
        (new.repartition(tasks, "business_day", F.pmod(F.xxhash64(*self.key), F.lit(self.files_a_day)))
         .sortWithinPartitions("business_day", *self.key).write.partitionBy("business_day").parquet(path))
        written = [name for name in files.list_names(self.spark, path) if name.startswith("business_day=")]
        current = {day: m for day, m in stored.items() if day not in touched} | dict.fromkeys(written, merge)
        files.write_text(self.spark, f"{self.path}/{_LIST}", "\n".join(f"{d} {m}" for d, m in sorted(current.items())))
