"""Changelog -> current table (batch upsert).

Each key's change with the greatest sequence number wins; repeated
deliveries of a change are equal rows and count once; arrival order does
not matter. A winning delete removes the key. One aggregation per key with
partial aggregation, so a key with many changes never needs a sort of its
whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_changelog(changes: DataFrame, key: list[str], columns: list[str],
                    seq_col: str = "change_seq", op_col: str = "op") -> DataFrame:
    """Current rows of a changelog: last change per key wins, deletes drop the key."""
    carried = [c for c in columns if c not in key]
    won = changes.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in carried + [op_col]]), F.col(seq_col)).alias("w")
    )
    return won.where(F.col(f"w.{op_col}") != "d").select(*key, *[F.col(f"w.{c}").alias(c) for c in carried])


ITEM_COLUMNS = ["item_id", "sku", "item_name", "brand", "category", "subcategory", "price", "status",
                "updated_at", "change_seq"]
STORE_COLUMNS = ["store_id", "store_name", "region", "state", "country", "status", "updated_at", "change_seq"]


def item_dimension(item_changes: DataFrame) -> DataFrame:
    """Current item master from the item changelog."""
    return apply_changelog(item_changes, ["item_id"], ITEM_COLUMNS)


def store_dimension(store_changes: DataFrame) -> DataFrame:
    """Current store master from the store changelog."""
    return apply_changelog(store_changes, ["store_id"], STORE_COLUMNS)
