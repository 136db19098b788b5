"""Resolve typed dimension mentions to governed dimension values in bulk.

Stages: exact text match, else normalized match; one match resolves, more
than one is ambiguous. Otherwise fuzzy candidates (never applied
automatically) are scored with the Ratcliff-Obershelp ratio.

Fuzzy pairs are found without comparing all texts. Characters that the ratio matches are common to both, so two texts reach the
threshold only if they share that many (character, occurrence) marks. Each text is listed under its rarest marks, as many
as it takes for any two such texts to meet under one of them, and pairs that meet are counted in full. No pair that
qualifies is lost. Only the ratio itself runs in an Arrow-batched pandas UDF (the standard library's ``difflib``).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from orderlake.session import new_run_dir

FUZZY_PERCENT = 82
MIN_FUZZY_CHARS = 3
MAX_CANDIDATES = 3
#: Straight and typographic quotes, stripped from both ends of a mention.
QUOTES = r"[\"'`\p{Pi}\p{Pf}]+"

#: Governed dimensions: name -> (master, column).
RESOLVABLE = {
    "store__region": ("store", "region"),
    "store__state": ("store", "state"),
    "item__category": ("item", "category"),
    "item__brand": ("item", "brand"),
}


def normalize(c: Column) -> Column:
    """trim, strip quotes, lower case, '_' and '-' to space, other non-word runs to one space, trim."""
    x = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    x = F.regexp_replace(x, f"^{QUOTES}|{QUOTES}$", "")
    x = F.lower(x)
    x = F.regexp_replace(x, "[_-]", " ")
    x = F.regexp_replace(x, r"(?U)\W+", " ")
    x = F.regexp_replace(x, r"(?U)\s+", " ")
    return F.regexp_replace(x, r"(?U)^\s+|\s+$", "")


def sequence_ratio(a: Column, b: Column) -> Column:
    """Ratcliff-Obershelp similarity of two text columns.

    An Arrow-batched pandas UDF, created on first use (a session must exist);
    the function is local so it is shipped to the Python workers by value.
    """

    def ratio(x: pd.Series, y: pd.Series) -> pd.Series:
        from difflib import SequenceMatcher

        return pd.Series([SequenceMatcher(a=p, b=q).ratio() for p, q in zip(x, y, strict=True)], dtype="float64")

    return pandas_udf(ratio, "double")(a, b)


def governed_values(stores: DataFrame, items: DataFrame) -> DataFrame:
    """(dimension, value) of all governed dimension values (distinct, non-null)."""
    frames = []
    for name, (master, col) in RESOLVABLE.items():
        src = stores if master == "store" else items
        frames.append(src.select(F.lit(name).alias("dimension"), F.col(col).alias("value")).where(
            F.col("value").isNotNull()).distinct())
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _once(df: DataFrame, name: str) -> DataFrame:
    """A table that several steps read, written so that it is built only once."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def marks(text: Column) -> Column:
    """The characters of a text, each with a number that counts its occurrences."""
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    return F.flatten(F.transform(F.array_distinct(chars), lambda c: F.transform(
        F.sequence(F.lit(1), F.size(F.filter(chars, lambda x: x == c))), lambda n: F.concat(c, n.cast("string")))))


def similar_pairs(terms: DataFrame, values: DataFrame) -> DataFrame:
    """Rows of ``terms(norm, ...)`` and ``values(vnorm, ...)`` whose texts share enough characters for the threshold.

    Of two texts with m and n characters, (m + n) / 2 * threshold must be shared. The shorter text must hold that many,
    so a text of n characters shares at least n * threshold / (2 - threshold) with any partner.
    """
    texts = terms.select(F.col("norm").alias("text")).distinct().withColumn("marks", marks(F.col("text")))
    known = values.select(F.col("vnorm").alias("text")).distinct().withColumn("marks", marks(F.col("text")))
    counts = known.select(F.explode("marks").alias("mark")).groupBy("mark").count()

    def listed(df: DataFrame) -> DataFrame:
        least = F.ceil(F.length("text") * FUZZY_PERCENT / (200 - FUZZY_PERCENT))
        ranked = df.select("text", "marks", F.explode("marks").alias("mark")).join(counts, "mark", "left").groupBy("text", "marks").agg(
            F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "mark"))).alias("rare"))
        return ranked.select("text", "marks", F.explode(F.slice("rare", F.lit(1), (F.size("rare") - least + 1).cast("int"))["mark"]).alias("mark"))

    met = listed(texts).alias("a").join(listed(known).alias("b"), "mark")
    shared = F.size(F.array_intersect("a.marks", "b.marks"))
    enough = met.where(200 * shared >= FUZZY_PERCENT * (F.length("a.text") + F.length("b.text")))
    pairs = enough.select(F.col("a.text").alias("norm"), F.col("b.text").alias("vnorm")).distinct()
    return terms.join(pairs, "norm").join(values, "vnorm")


def resolve_terms(terms: DataFrame, values: DataFrame) -> DataFrame:
    """One row per (term_id, candidate or NULL): status, dimension, value, score."""
    t = terms.select("term_id", "raw_text", "dimension_hint", normalize(F.col("raw_text")).alias("norm"))
    v = _once(values.withColumn("vnorm", normalize(F.col("value"))), "governed_values")
    in_hint = F.col("dimension_hint").isNull() | (F.col("dimension_hint") == F.col("dimension"))
    exact = t.join(v, t["raw_text"] == v["value"]).where(in_hint).select(
        "term_id", "dimension", "value", F.lit(1).alias("stage"))
    normal = t.join(v, t["norm"] == v["vnorm"]).where(in_hint).select(
        "term_id", "dimension", "value", F.lit(2).alias("stage"))
    matches = exact.unionByName(normal).distinct()
    best_stage = matches.groupBy("term_id").agg(F.min("stage").alias("stage"))
    chosen = matches.join(best_stage, ["term_id", "stage"]).drop("stage")
    counted = chosen.groupBy("term_id").agg(F.count(F.lit(1)).alias("n"))
    decided = chosen.join(counted, "term_id").select(
        "term_id", F.when(F.col("n") == 1, "RESOLVED").otherwise("AMBIGUOUS").alias("status"), "dimension", "value",
        F.lit(1.0).alias("score"))
    rest = t.join(counted.select("term_id"), "term_id", "left_anti")
    pairs = similar_pairs(_once(rest.where(F.length("norm") >= MIN_FUZZY_CHARS), "open_terms"), v).where(in_hint)
    exact_score = sequence_ratio(F.col("norm"), F.col("vnorm"))
    scored = pairs.withColumn("score", exact_score).where(F.col("score") >= FUZZY_PERCENT / 100).withColumn("score", F.bround("score", 4))
    from pyspark.sql import Window

    w = Window.partitionBy("term_id").orderBy(F.desc("score"), "dimension", "value")
    top = scored.select("term_id", "dimension", "value", "score").distinct().withColumn(
        "_r", F.row_number().over(w)).where(F.col("_r") <= MAX_CANDIDATES).drop("_r")
    fuzzy = top.select("term_id", F.lit("CANDIDATES").alias("status"), "dimension", "value", "score")
    found = decided.select("term_id").unionByName(fuzzy.select("term_id")).distinct()
    none = terms.select("term_id").join(found, "term_id", "left_anti").select(
        "term_id", F.lit("NOT_FOUND").alias("status"), F.lit(None).cast("string").alias("dimension"),
        F.lit(None).cast("string").alias("value"), F.lit(None).cast("double").alias("score"))
    return decided.unionByName(fuzzy).unionByName(none)
