"""Conversion between two kinds of events of the same entity, e.g. from product view to purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = 86_400


def matched_conversions(base: DataFrame, conversions: DataFrame, entity: list[str], within_seconds: int) -> DataFrame:
    """Each conversion with the latest base event of its entity at or before it: ``entity..., time, base_time``.

    Both inputs have the entity's columns and ``time``. ``base_time`` is null when there is no base event, or only
    ones more than ``within_seconds`` before. Rows with a null entity column or time are left out; repeated
    conversions stay. Both kinds are sorted once, together: the latest base event is a running maximum, taken within a day and
    over the days before it, so an entity with very many events is spread over tasks.
    """
    columns = [*entity, "time"]
    told_apart = base.select(*columns, F.lit(0).alias("kind")).unionByName(conversions.select(*columns, F.lit(1).alias("kind")))
    events = told_apart.dropna(subset=columns).withColumn("day", F.floor(F.unix_seconds("time") / _DAY)).withColumn(
        "base", F.when(F.col("kind") == 0, F.col("time")))
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*entity, "day").agg(F.max("base").alias("base")).select(
        *entity, "day", F.max("base").over(earlier(*entity).orderBy("day")).alias("before"))
    latest = events.withColumn("on_day", F.max("base").over(earlier(*entity, "day").orderBy("time", "kind")))
    found = latest.where("kind = 1").join(days, [*entity, "day"]).withColumn("base_time", F.greatest("on_day", "before"))
    near = F.unix_micros("time") - F.unix_micros("base_time") <= within_seconds * 1_000_000
    return found.select(*columns, F.when(near, F.col("base_time")).alias("base_time"))


def conversion_by_day(base: DataFrame, conversions: DataFrame, entity: list[str], within_seconds: int) -> DataFrame:
    """``metric_day, base_events, conversions, conversion_rate`` by the UTC day of the base events.

    A conversion counts once, on the day of the latest base event before it.
    """
    matched = matched_conversions(base, conversions, entity, within_seconds).where("base_time is not null")
    per_day = lambda df, time, name: df.groupBy(F.to_date(time).alias("metric_day")).agg(F.count(F.lit(1)).alias(name))
    return per_day(base.dropna(subset=[*entity, "time"]), "time", "base_events").join(
        per_day(matched, "base_time", "conversions"), "metric_day", "left").select(
        "metric_day", "base_events", F.coalesce("conversions", F.lit(0)).alias("conversions"),
        (F.coalesce("conversions", F.lit(0)) / F.col("base_events")).alias("conversion_rate"))


def view_to_purchase(events: DataFrame, days: int = 7) -> DataFrame:
    """Daily conversion from product views to purchases of the same shopper within some days."""
    of = lambda name: events.where((F.col("event_name") == name) & (F.col("user_id") != "")).select("user_id", F.col("event_time").alias("time"))
    return conversion_by_day(of("product_view"), of("purchase"), ["user_id"], days * _DAY)
