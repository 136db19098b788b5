"""Seed master data shipped as CSV (stores, items) read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORE_SEED_SCHEMA = "store_id string, store_name string, region string, state string, country string"
ITEM_SEED_SCHEMA = "item_id string, sku string, item_name string, brand string, category string, subcategory string"


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV seed with a header row; malformed lines fail the read instead of becoming NULLs."""
    return spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST").csv(path)
