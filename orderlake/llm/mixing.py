"""Mixing document sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times in the mix. Within a
source, documents are put in order of size, their expected copies are summed up, one random
offset is added, and a document is taken once for each whole number its share of the running sum
crosses. The copies of a source therefore add up to its expectation, and because neighbours in
the order have nearly the same size, so do the words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.tables import read_table

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
#: Documents of one source and size are ranked in so many slices, each by a task of its own.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``sizes(source, source_size)``, one row a source, to the same with ``target``.

    Sources in code-point order, null last, take the weights in turn and share ``total`` times all
    words. A source gets at most ``most`` times its size; what it can't take is shared out again by
    weight. The capped sources are those with the least room for their weight, so running sums in
    that order find the level at which the rest is filled. This table has one row a source, which
    is why its windows may run in one task.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "room", most * F.col("source_size") / F.col("weight"))
    fullest = Window.orderBy("room", "source")
    capped = F.coalesce(F.sum(most * F.col("source_size")).over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    level = (total * F.sum("source_size").over(every) - capped) / open_weight
    return (
        ranked.withColumn("level", level)
        .withColumn("filled", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(every))
        .withColumn("target", F.least(most * F.col("source_size"), F.col("filled") * F.col("weight")))
        .select("source", "source_size", F.coalesce("target", most * F.col("source_size")).alias("target"))
    )


def sampled_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = 1.5, most: float = 2.0,
                   seed: int = 17) -> DataFrame:
    """``docs(doc_id, source, size, row)`` to ``doc_id, size, source_size, target, copies, row``.

    ``row`` is whatever the caller wants back, packed into one column. ``copies`` is how often the
    mix takes it: its expectation rounded down or up. The same rows and seed give the same mix.

    Null sources form one source. Rows without words are drawn like others; a source without any
    word has the target 0 and is not taken. Rows with null or repeated ids are drawn one by one.
    """
    ranked_by = ["source_key", "size", "slice"]
    docs = docs.withColumns({
        "source_key": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
        "draw": F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size")),
    }).withColumn("slice", F.pmod("draw", F.lit(SLICES)).cast("int"))

    slices = docs.groupBy(*ranked_by).agg(F.count("*").alias("n"))
    sizes = slices.groupBy("source_key", "size").agg(F.sum("n").alias("n"))
    sources = sizes.groupBy("source_key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")).withColumn(
        "source", F.when(F.col("source_key") != "", F.expr("substring(source_key, 2)")))
    targets = source_targets(sources.select("source", "source_size"), weights, total, most).withColumn(
        "source_key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))).drop("source")

    earlier = lambda by, order: F.coalesce(
        F.sum("n").over(Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = (
        slices.withColumn("in_size", earlier(["source_key", "size"], "slice")).drop("n")
        .join(sizes.withColumn("in_source", earlier(["source_key"], "size")).drop("n"), ["source_key", "size"])
        .join(targets, "source_key")
        .select(*ranked_by, "source_size", "target", (F.col("in_size") + F.col("in_source")).alias("before"))
    )
    place = F.col("before") + F.row_number().over(Window.partitionBy(*ranked_by).orderBy("draw", "doc_id"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source_key")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return docs.join(places, ranked_by).withColumns({"place": place, "share": share, "offset": offset}).select(
        "doc_id", "size", "source_size", "target",
        (F.floor(F.col("place") * F.col("share") + F.col("offset"))
         - F.floor((F.col("place") - 1) * F.col("share") + F.col("offset"))).alias("copies"), "row")


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs`` with their columns, each as often as it is taken."""
    packed = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"),
                         F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    taken = sampled_copies(packed, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document of a data folder: ``taken`` counts words with repeats."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.lit(None).cast("int").alias("row"))
    return sampled_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
