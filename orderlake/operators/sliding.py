"""Exact sliding-window counts that stay parallel under hot keys.

A plain ``Window.partitionBy(key).orderBy(ts).rangeBetween(-w, 0)`` puts all
rows of one key into one task, which breaks down when one key holds a large
share of the rows. Here every row is assigned to a time bucket of the key
(``bucket_seconds`` long) and additionally copied, as context only, into the
next bucket when it lies within ``window_seconds`` of that bucket's start.
The window then runs per (key, bucket): each bucket sees exactly the rows
that can fall into its rows' look-back, so counts are exact while a hot key
is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sliding_count(df: DataFrame, key: str, ts: str, window_seconds: int, out: str,
                  bucket_seconds: int = 3600) -> DataFrame:
    """Add ``out`` = number of rows of the same key with time in ``[ts - window, ts]``."""
    if bucket_seconds < window_seconds:
        raise ValueError("bucket must be at least as long as the window")
    us = F.unix_micros(F.col(ts))
    bucket_us = bucket_seconds * 1_000_000
    window_us = window_seconds * 1_000_000
    marked = df.withColumn("_us", us).withColumn("_bucket", F.floor(F.col("_us") / F.lit(bucket_us)))
    spill = F.col("_us") - F.col("_bucket") * F.lit(bucket_us) >= F.lit(bucket_us - window_us)
    copies = F.when(spill, F.array(F.struct(F.col("_bucket").alias("b"), F.lit(True).alias("own")),
                                   F.struct((F.col("_bucket") + 1).alias("b"), F.lit(False).alias("own")))
                    ).otherwise(F.array(F.struct(F.col("_bucket").alias("b"), F.lit(True).alias("own"))))
    exploded = marked.withColumn("_c", F.explode(copies)).withColumn("_b", F.col("_c.b")).withColumn(
        "_own", F.col("_c.own")).drop("_c")
    w = Window.partitionBy(key, "_b").orderBy("_us").rangeBetween(-window_us, 0)
    counted = exploded.withColumn(out, F.count(F.lit(1)).over(w))
    return counted.where(F.col("_own")).drop("_us", "_bucket", "_b", "_own")

