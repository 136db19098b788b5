"""Current state: one winning version per business key.

The winner is the version with the greatest source clock, then the greatest
extracted_at, then the greatest record_hash (a deterministic last resort for
ties on both clocks). ``max_by`` over a struct is a single aggregation per
key with map-side partial aggregation, instead of ranking every version of
a key with a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def winner_order():
    return F.struct(
        F.col("last_source_updated_at"),
        F.col("extracted_at"),
        F.col("record_hash"),
    )


def current_rows(versions: DataFrame, key: list[str]) -> DataFrame:
    """Pick the current version of every key of a version table."""
    cols = versions.columns
    won = versions.groupBy(*[F.col(k) for k in key]).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), winner_order()).alias("w")
    )
    return won.select("w.*")
