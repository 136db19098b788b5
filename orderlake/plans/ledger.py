"""Audit of a versioned catalogue: the knowledge-document ledger.

Each document id carries numbered versions (``v1``, ``v2``...) with a status
and an effective time. The audit reports, one row per finding:

* ``duplicate_version``: a (doc_id, version) pair occurs more than once;
* ``no_active_version`` / ``multiple_active_versions``: exactly one ACTIVE
  version per document is required;
* ``supersedes_missing_version``: version N exists without version N-1;
* ``effective_date_regression``: a later version is effective before an
  earlier one;
* fingerprint drift against the registry (the vector index): chunks of the
  active version missing from the index, indexed chunks the active version
  no longer has, and chunks whose indexed content differs;
* ``indexed_without_active_version`` / ``active_not_indexed``: both-way set
  difference between the ledger's admitted active documents and the index.

All checks are aggregations, windows and anti joins keyed by document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.plans.knowledge import chunk_documents


def _finding(df: DataFrame, check: str, version=None, detail=None) -> DataFrame:
    return df.select("doc_id", (version if version is not None else F.lit(None).cast("string")).alias("version"),
                     F.lit(check).alias("check"),
                     (detail if detail is not None else F.lit(None).cast("string")).alias("detail"))


def version_ledger_audit(docs: DataFrame, index: DataFrame) -> DataFrame:
    v = docs.withColumn("vnum", F.regexp_extract("version", r"(\d+)", 1).try_cast("int"))
    dup = v.groupBy("doc_id", "version").count().where(F.col("count") > 1)
    out = _finding(dup, "duplicate_version", F.col("version"), F.concat(F.col("count").cast("string"), F.lit(" rows")))
    active = v.groupBy("doc_id").agg(F.count(F.when(F.col("status") == "ACTIVE", 1)).alias("n"))
    out = out.unionByName(_finding(active.where(F.col("n") == 0), "no_active_version"))
    out = out.unionByName(_finding(active.where(F.col("n") > 1), "multiple_active_versions",
                                   detail=F.concat(F.col("n").cast("string"), F.lit(" active"))))
    nums = v.select("doc_id", "vnum").distinct()
    prev = nums.select("doc_id", (F.col("vnum") + 1).alias("vnum"), F.lit(True).alias("has_prev"))
    first = nums.groupBy("doc_id").agg(F.min("vnum").alias("first"))
    chain = v.join(prev, ["doc_id", "vnum"], "left").join(first, "doc_id")
    gaps = chain.where((F.col("vnum") > F.col("first")) & F.col("has_prev").isNull())
    out = out.unionByName(_finding(gaps, "supersedes_missing_version", F.col("version"),
                                   F.concat(F.lit("v"), (F.col("vnum") - 1).cast("string"), F.lit(" missing"))))
    w = Window.partitionBy("doc_id").orderBy("vnum", "updated_at")
    ordered = v.withColumn("prev_time", F.lag("updated_at").over(w))
    regress = ordered.where(F.col("updated_at") < F.col("prev_time"))
    out = out.unionByName(_finding(regress, "effective_date_regression", F.col("version")))
    chunks, _ = chunk_documents(docs)
    ledger = chunks.select("doc_id", "chunk_id", F.col("content_sha256").alias("ledger_sha"))
    indexed = index.select("doc_id", "chunk_id", F.sha2("content", 256).alias("index_sha")).dropDuplicates(["chunk_id"])
    admitted_docs = ledger.select("doc_id").distinct()
    indexed_docs = indexed.select("doc_id").distinct()
    j = ledger.join(indexed.drop("doc_id"), "chunk_id", "full")
    j = j.withColumn("doc_id", F.coalesce("doc_id", F.regexp_extract("chunk_id", r"^(.*)#c\d+$", 1)))
    only_ledger = j.where(F.col("index_sha").isNull()).join(indexed_docs, "doc_id", "left_semi")
    only_index = j.where(F.col("ledger_sha").isNull()).join(admitted_docs, "doc_id", "left_semi")
    drift = j.where(F.col("ledger_sha").isNotNull() & F.col("index_sha").isNotNull()
                    & (F.col("ledger_sha") != F.col("index_sha")))
    out = out.unionByName(_finding(only_ledger, "chunk_missing_from_index", detail=F.col("chunk_id")))
    out = out.unionByName(_finding(only_index, "indexed_chunk_not_in_ledger", detail=F.col("chunk_id")))
    out = out.unionByName(_finding(drift, "content_drift", detail=F.col("chunk_id")))
    out = out.unionByName(_finding(indexed_docs.join(admitted_docs, "doc_id", "left_anti"),
                                   "indexed_without_active_version"))
    out = out.unionByName(_finding(admitted_docs.join(indexed_docs, "doc_id", "left_anti"), "active_not_indexed"))
    return out
