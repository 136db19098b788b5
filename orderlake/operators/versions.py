"""Business versions: content-addressed history of keyed records.

A version is one (business key, record_hash) pair. Repeated sightings of the
same content collapse into one row whose observation interval and
source-clock interval cover all sightings, also when other content was seen
in between (A -> B -> A keeps two versions). Collapsing is one
aggregation on (key, hash) with map-side partial aggregation, and it is
associative: merging new sightings into an existing version table is the
same aggregation over the union, so re-runs and repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import record_hash

INTERVAL_COLUMNS = [
    "record_hash",
    "first_observed_at",
    "last_observed_at",
    "first_source_updated_at",
    "last_source_updated_at",
    "extracted_at",
    "batch_id",
]


def collapse_sightings(rows: DataFrame, key: list[str], business: list[str], clock: str = "source_clock",
                      group: list[str] | None = None) -> DataFrame:
    """Collapse sightings ``(key, business..., clock, extracted_at, batch_id)`` into versions.

    first/last_observed_at = min/max extracted_at; first/last_source_updated_at
    = min/max of the source clock; extracted_at = last_observed_at; batch_id =
    that of the greatest (extracted_at, batch_id). ``group`` columns split the
    collapse (one version set per group value) without entering the hash.
    """
    group = group or []
    cols = key + business
    hashed = rows.withColumn("record_hash", record_hash(cols))
    return _aggregate_versions(
        hashed.select(
            *group,
            *cols,
            "record_hash",
            F.col("extracted_at").alias("first_observed_at"),
            F.col("extracted_at").alias("last_observed_at"),
            F.col(clock).alias("first_source_updated_at"),
            F.col(clock).alias("last_source_updated_at"),
            "batch_id",
        ),
        group + key,
        business,
    )


def merge_versions(existing: DataFrame, incoming: DataFrame, key: list[str], business: list[str]) -> DataFrame:
    """Merge a new version set into an existing one (idempotent, order-free).

    Matching (key, record_hash) pairs keep the earliest ``first_*`` and the
    latest ``last_*``; the batch follows the later observation.
    """
    cols = key + business + INTERVAL_COLUMNS
    return _aggregate_versions(existing.select(*cols).unionByName(incoming.select(*cols)), key, business)


def _aggregate_versions(rows: DataFrame, key: list[str], business: list[str]) -> DataFrame:
    # Business columns are equal within (key, hash) by construction, so max()
    # carries them unchanged; unlike first() it is deterministic, which lets
    # Spark reuse identical exchanges when a plan reads a version table twice.
    carried = [F.max(c).alias(c) for c in business]
    out = rows.groupBy(*key, "record_hash").agg(
        *carried,
        F.min("first_observed_at").alias("first_observed_at"),
        F.max("last_observed_at").alias("last_observed_at"),
        F.min("first_source_updated_at").alias("first_source_updated_at"),
        F.max("last_source_updated_at").alias("last_source_updated_at"),
        F.max_by("batch_id", F.struct("last_observed_at", "batch_id")).alias("batch_id"),
    )
    return out.withColumn("extracted_at", F.col("last_observed_at")).select(*key, *business, *INTERVAL_COLUMNS)


__all__ = ["INTERVAL_COLUMNS", "collapse_sightings", "merge_versions"]
