"""Appending to partitioned Parquet tables behind a schema gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderlake.operators import files

_WIDENING = {
    (T.ByteType, T.ShortType), (T.ByteType, T.IntegerType), (T.ByteType, T.LongType),
    (T.ShortType, T.IntegerType), (T.ShortType, T.LongType), (T.IntegerType, T.LongType),
}


class SchemaChangeError(ValueError):
    """A write whose schema is not compatible with the table's."""


def check_schema(old: T.StructType, new: T.StructType) -> None:
    """Allow equal schemas, added nullable columns and widened integers; refuse the rest."""
    new_fields = {f.name: f for f in new.fields}
    for f in old.fields:
        g = new_fields.get(f.name)
        if g is None:
            raise SchemaChangeError(f"column {f.name!r} was dropped or renamed")
        if g.dataType == f.dataType:
            continue
        if (type(f.dataType), type(g.dataType)) in _WIDENING:
            continue
        raise SchemaChangeError(f"column {f.name!r} changes type {f.dataType.simpleString()} -> "
                                f"{g.dataType.simpleString()}")
    old_names = {f.name for f in old.fields}
    for g in new.fields:
        if g.name not in old_names and not g.nullable:
            raise SchemaChangeError(f"added column {g.name!r} must be nullable")


def append_partitioned(df: DataFrame, path: str, day_col: str, sort_cols: list[str]) -> None:
    """Append rows partitioned by a day column and sorted by key inside each file.

    Rows whose schema does not fit an existing table are refused. The ``rebalance`` hint lets adaptive
    execution split a large day into several evenly sized files instead of one task per day.
    """
    if files.exists(df.sparkSession, path):
        check_schema(df.sparkSession.read.parquet(path).schema, df.schema)
    (df.hint("rebalance", day_col).sortWithinPartitions(day_col, *sort_cols)
       .write.mode("append").partitionBy(day_col).parquet(path))
