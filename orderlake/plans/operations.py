"""Operations analytics over scheduler run facts (``asset_runs``).

Partition health, overdue partitions, run facts, recovery decisions and
failure classes are computed as table jobs: the (asset x day) grid of a
report is small and built from its parameters, while run facts are grouped
with partial aggregation, so the work grows only with the run log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The nine daily mart assets whose partitions must all be materialized.
MART_ASSETS = [
    "orders", "order_items", "payment_transactions", "refunds", "refund_items",
    "fulfillments", "fulfillment_items", "fulfillment_events", "order_lifecycle_snapshot",
]
DEADLINE_HOUR = 1  # a day's partitions are due at 01:00 UTC on the next day
HORIZON_DAYS = 7


def deadline(day: Column) -> Column:
    """Freshness deadline of a partition day: the next day at 01:00 UTC."""
    return F.to_timestamp(F.date_add(day, 1)) + F.make_interval(hours=F.lit(DEADLINE_HOUR))


def _ts(v: dt.datetime) -> Column:
    return F.lit(v).cast("timestamp")


def _grid(spark: SparkSession, days: list[dt.date], assets: list[str] = MART_ASSETS) -> DataFrame:
    """(asset_key, partition_day) grid of a report; size = assets x report days."""
    return spark.createDataFrame([(a, d) for d in days for a in assets], "asset_key string, partition_day date")


def runs_as_of(runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    return runs.where(F.col("created_at") <= _ts(as_of)).withColumn(
        "partition_day", F.to_date("partition_key", "yyyy-MM-dd"))


def materialized_partitions(runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Distinct (asset_key, partition_day) with a materialized run created at or before ``as_of``."""
    return runs_as_of(runs, as_of).where(F.col("materialized")).select("asset_key", "partition_day").distinct()


def candidate_days(as_of: dt.datetime) -> list[dt.date]:
    """The seven days ending the day before ``as_of``'s UTC day."""
    today = as_of.astimezone(dt.timezone.utc).date()
    return [today - dt.timedelta(days=k) for k in range(HORIZON_DAYS, 0, -1)]


def overdue_partitions(spark: SparkSession, runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    grid = _grid(spark, candidate_days(as_of)).withColumn("deadline", deadline(F.col("partition_day")))
    grid = grid.where(F.col("deadline") <= _ts(as_of))
    return grid.join(materialized_partitions(runs, as_of), ["asset_key", "partition_day"], "left_anti")


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    if end < start:
        raise ValueError("end is before start")
    return [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]


def partition_completeness(spark: SparkSession, runs: DataFrame, as_of: dt.datetime,
                           start: dt.date, end: dt.date) -> DataFrame:
    grid = _grid(spark, _days(start, end))
    missing = grid.join(materialized_partitions(runs, as_of), ["asset_key", "partition_day"], "left_anti")
    per_day = missing.groupBy("partition_day").agg(F.sort_array(F.collect_list("asset_key")).alias("missing_assets"))
    days = spark.createDataFrame([(d,) for d in _days(start, end)], "partition_day date")
    j = days.join(per_day, "partition_day", "left")
    arr = F.coalesce(F.col("missing_assets"), F.array().cast("array<string>"))
    return j.select("partition_day", (F.size(arr) == 0).alias("complete"), arr.alias("missing_assets"),
                    F.size(arr).cast("int").alias("missing_count"))


def operational_health(spark: SparkSession, runs: DataFrame, as_of: dt.datetime,
                       ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """HEALTHY when every day of a range is complete, UNHEALTHY when an incomplete day is overdue, else UNKNOWN."""
    rows = [(s, e, d) for s, e in ranges for d in _days(s, e)]
    days = spark.createDataFrame(rows, "range_start date, range_end date, partition_day date")
    grid = days.withColumn("asset_key", F.explode(F.array(*[F.lit(a) for a in MART_ASSETS])))
    missing = grid.join(materialized_partitions(runs, as_of), ["asset_key", "partition_day"], "left_anti")
    incomplete = missing.select("range_start", "range_end", "partition_day").distinct().withColumn(
        "overdue", deadline(F.col("partition_day")) <= _ts(as_of))
    per_range = incomplete.groupBy("range_start", "range_end").agg(
        F.count(F.lit(1)).alias("incomplete_days"),
        F.count(F.when(F.col("overdue"), 1)).alias("overdue_incomplete_days"))
    all_ranges = days.select("range_start", "range_end").distinct()
    j = all_ranges.join(per_range, ["range_start", "range_end"], "left")
    inc = F.coalesce(F.col("incomplete_days"), F.lit(0)).cast("int")
    over = F.coalesce(F.col("overdue_incomplete_days"), F.lit(0)).cast("int")
    health = F.when(inc == 0, "HEALTHY").when(over > 0, "UNHEALTHY").otherwise("UNKNOWN")
    return j.select("range_start", "range_end", health.alias("health"), inc.alias("incomplete_days"),
                    over.alias("overdue_incomplete_days"))


def daily_health(spark: SparkSession, runs: DataFrame, as_of: dt.datetime, days: DataFrame) -> DataFrame:
    """Health of one-day ranges for every ``metric_day`` of ``days`` (a distributed variant for scans)."""
    grid = days.select(F.col("metric_day").alias("partition_day")).distinct().withColumn(
        "asset_key", F.explode(F.array(*[F.lit(a) for a in MART_ASSETS])))
    missing = grid.join(materialized_partitions(runs, as_of), ["asset_key", "partition_day"], "left_anti")
    inc = missing.select("partition_day").distinct().withColumn(
        "overdue", deadline(F.col("partition_day")) <= _ts(as_of))
    all_days = grid.select("partition_day").distinct()
    j = all_days.join(inc, "partition_day", "left")
    health = F.when(F.col("overdue").isNull(), "HEALTHY").when(F.col("overdue"), "UNHEALTHY").otherwise("UNKNOWN")
    return j.select(F.col("partition_day").alias("metric_day"), health.alias("health"))


def run_facts(runs: DataFrame) -> DataFrame:
    """Per (asset_key, partition_key): active/failed/successful runs, replays, latest failed run."""
    failed = F.col("status") == "FAILURE"
    latest_failed = F.max_by(F.when(failed, F.struct("run_id", "failure_class_tag")),
                             F.when(failed, F.struct("created_at", "run_id")))
    return runs.groupBy("asset_key", "partition_key").agg(
        F.count(F.when(F.col("status").isin("QUEUED", "STARTED"), 1)).alias("active_runs"),
        F.count(F.when(failed, 1)).alias("failed_runs"),
        F.count(F.when(F.col("status") == "SUCCESS", 1)).alias("successful_runs"),
        F.bool_or("materialized").alias("materialized"),
        F.max("replay_attempt").cast("int").alias("replay_attempts"),
        latest_failed.alias("_lf"),
    ).select("asset_key", "partition_key", "active_runs", "failed_runs", "successful_runs", "materialized",
             "replay_attempts", F.col("_lf.run_id").alias("latest_failed_run_id"),
             F.col("_lf.failure_class_tag").alias("latest_failure_class"))


def recovery_decisions(spark: SparkSession, runs: DataFrame, as_of: dt.datetime,
                       infrastructure_healthy: bool = True, max_auto_replays: int = 1) -> DataFrame:
    """First matching rule of the ordered recovery table for every recent mart partition."""
    facts = run_facts(runs_as_of(runs, as_of)).withColumn("partition_day", F.to_date("partition_key", "yyyy-MM-dd"))
    grid = _grid(spark, candidate_days(as_of))
    j = grid.join(facts.drop("partition_key"), ["asset_key", "partition_day"], "left")
    has_runs = F.col("active_runs").isNotNull()
    materialized = F.coalesce(F.col("materialized"), F.lit(False))
    overdue = deadline(F.col("partition_day")) <= _ts(as_of)
    active = F.coalesce(F.col("active_runs"), F.lit(0)) > 0
    replays = F.coalesce(F.col("replay_attempts"), F.lit(0))
    failed = F.coalesce(F.col("failed_runs"), F.lit(0)) > 0
    success = F.coalesce(F.col("successful_runs"), F.lit(0)) > 0
    cls = F.col("latest_failure_class")
    rules = [
        (materialized, "NO_ACTION"),
        (~overdue, "WAIT"),
        (active, "WAIT"),
        (F.lit(not infrastructure_healthy), "ALERT_AND_WAIT"),
        (replays >= max_auto_replays, "ALERT_MANUAL"),
        (success & ~materialized, "ALERT_MANUAL"),
        (~failed & ~has_runs, "AUTO_REPLAY"),
        (~failed, "ALERT_MANUAL"),
        (cls == "TRANSIENT_RUNTIME", "AUTO_REPLAY"),
        (cls == "INFRASTRUCTURE_UNAVAILABLE", "AUTO_REPLAY"),
        (cls == "DETERMINISTIC_CODE", "ALERT_MANUAL"),
        (cls == "DATA_CONTRACT", "ALERT_MANUAL"),
        (F.lit(True), "ALERT_MANUAL"),
    ]
    action = rule = None
    for k, (cond, act) in reversed(list(enumerate(rules, start=1))):
        c = F.coalesce(cond, F.lit(False))
        action = F.when(c, F.lit(act)) if action is None else F.when(c, F.lit(act)).otherwise(action)
        rule = F.when(c, F.lit(k)) if rule is None else F.when(c, F.lit(k)).otherwise(rule)
    return j.select("asset_key", "partition_day", action.alias("action"), rule.cast("int").alias("rule"))


def failure_classification(runs: DataFrame) -> DataFrame:
    """Governed failure class of every FAILURE run from its structured step results."""
    is_test_fail = "s -> lower(s.status) = 'fail' and s.unique_id like 'test.%'"

    def msg_has(*words):
        conds = " or ".join(f"lower(s.message) like '%{w}%'" for w in words)
        return F.expr(f"exists(coalesce(step_results, array()), s -> coalesce({conds}, false))")

    cls = (F.when(F.expr(f"exists(coalesce(step_results, array()), {is_test_fail})"), "DATA_CONTRACT")
           .when(msg_has("parse", "syntax", "compil"), "DETERMINISTIC_CODE")
           .when(msg_has("timeout", "timed out"), "TRANSIENT_RUNTIME")
           .when(msg_has("connection refused", "unavailable"), "INFRASTRUCTURE_UNAVAILABLE")
           .otherwise("UNKNOWN"))
    failed_tests = F.array_sort(F.array_distinct(F.expr(
        f"transform(filter(coalesce(step_results, array()), {is_test_fail}), s -> s.unique_id)")))
    return runs.where(F.col("status") == "FAILURE").select(
        "run_id", "asset_key", "partition_key", cls.alias("failure_class"), failed_tests.alias("failed_tests"))


def default_as_of(runs: DataFrame) -> dt.datetime:
    """Report time: 06:00 UTC on the day after the latest partition day in the run log."""
    last = runs.agg(F.max(F.to_date("partition_key", "yyyy-MM-dd"))).first()[0]
    return dt.datetime.combine(last + dt.timedelta(days=1), dt.time(6, 0), tzinfo=dt.timezone.utc)
