"""Daily rows that later reports put together: latency sketches, and sets of ids as bitmaps.

Percentiles and distinct counts of a week do not follow from those of its days. Sketches and bitmaps do: they are
stored once per day and merged for any period, without reading the records again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.plans.audit import stage_samples

#: Size of a sketch: ranks are right to about 0.4 %, also after merging.
SKETCH_SIZE = 800


def daily_latency_sketches(records: DataFrame) -> DataFrame:
    """``day, stage, sketch`` of the durations in audit records."""
    return stage_samples(records).groupBy(F.to_date("occurred_at").alias("day"), "stage").agg(
        F.kll_sketch_agg_double("duration_ms", SKETCH_SIZE).alias("sketch"))


def latency_by_period(sketches: DataFrame, grain: str = "week") -> DataFrame:
    """``period, stage, samples, p50_ms, p95_ms, p99_ms`` from daily sketches; ``period`` is its first day."""
    merged = sketches.groupBy(F.to_date(F.date_trunc(grain, "day")).alias("period"), "stage").agg(
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    at = lambda share: F.kll_sketch_get_quantile_double("sketch", F.lit(share))
    return merged.select("period", "stage", F.kll_sketch_get_n_double("sketch").alias("samples"),
                         at(0.5).alias("p50_ms"), at(0.95).alias("p95_ms"), at(0.99).alias("p99_ms"))


def numbered(ids: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``id, number`` for ids without a number in ``known``; the result must be stored, as numbers differ between runs.

    Numbers are close together within a task and never given twice, so that bitmaps over them are small.
    """
    new, first = ids.select("id").where("id is not null").distinct(), 0
    if known is not None:
        new = new.join(known, "id", "left_anti")
        first = (known.agg(F.max("number")).first()[0] or 0) + 1
    return new.select("id", (F.monotonically_increasing_id() + first).alias("number"))


def daily_id_sets(events: DataFrame, numbers: DataFrame, by: list[str]) -> DataFrame:
    """``events(day, id, by...)`` to ``day, by..., part, members``: the ids of each day as bitmaps of bounded size."""
    return events.join(numbers, "id").groupBy("day", *by, F.bitmap_bucket_number("number").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members"))


def distinct_by_period(sets: DataFrame, by: list[str], grain: str) -> DataFrame:
    """``period, by..., distinct_count`` from daily sets: exact, however often an id occurs on the days of a period."""
    joined = sets.groupBy(F.to_date(F.date_trunc(grain, "day")).alias("period"), *by, "part").agg(F.bitmap_or_agg("members").alias("members"))
    return joined.groupBy("period", *by).agg(F.sum(F.bitmap_count("members")).alias("distinct_count"))
