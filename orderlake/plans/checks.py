"""Data-quality checks: each returns a violation set (zero rows = pass) or a
one-row verdict. Checks are plain filters, aggregations and anti joins over
the marts and version tables, so they run as ordinary distributed jobs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import hours_between
from orderlake.operators.versions import merge_versions
from orderlake.plans.marts import CommerceMarts
from orderlake.plans.normalize import SPECS, sightings, versions_of
from orderlake.plans.store import together
from orderlake.session import new_run_dir
from orderlake.sources.order_payloads import parse_order


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_text(cols: list[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


#: Required columns per mart: (table name, key column, required columns).
REQUIRED = [
    ("orders_mart", "orders", "order_id", ["order_id", "store_id", "order_time"]),
    ("order_items_mart", "order_items", "line_item_id",
     ["line_item_id", "order_id", "item_id", "order_time", "gross_sales_amount"]),
    ("payment_transactions_mart", "payment_transactions", "payment_transaction_id",
     ["payment_transaction_id", "order_id"]),
    ("refunds_mart", "refunds", "refund_id", ["refund_id", "order_id"]),
    ("refund_items_mart", "refund_items", "refund_line_item_id", ["refund_line_item_id", "refund_id"]),
    ("fulfillments_mart", "fulfillments", "fulfillment_id", ["fulfillment_id", "order_id"]),
    ("fulfillment_items_mart", "fulfillment_items", "fulfillment_line_item_id",
     ["fulfillment_line_item_id", "fulfillment_id"]),
    ("fulfillment_events_mart", "fulfillment_events", "fulfillment_event_id",
     ["fulfillment_event_id", "fulfillment_id"]),
    ("order_lifecycle_snapshot", "order_lifecycle_snapshot", "order_id", ["order_id", "order_time"]),
]


def not_null_violations(marts: CommerceMarts) -> DataFrame:
    """One pass per mart: the names of a row's null required columns are exploded."""
    frames = []
    for table, mart, key, cols in REQUIRED:
        df = marts.mart(mart)
        nulls = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
        bad = df.select(F.col(key).cast("string").alias("row_key"), nulls.alias("_nulls")).where(F.size("_nulls") > 0)
        frames.append(bad.select(F.lit(table).alias("table_name"), F.explode("_nulls").alias("column_name"), "row_key"))
    return _union(frames)


#: Unique keys per mart or current table.
UNIQUE_KEYS = [
    ("orders_mart", "orders", ["order_id"]),
    ("order_items_mart", "order_items", ["line_item_id"]),
    ("line_item_discounts", "line_item_discounts", ["line_item_id", "currency_code"]),
    ("payment_transactions_mart", "payment_transactions", ["payment_transaction_id"]),
    ("refunds_mart", "refunds", ["refund_id"]),
    ("refund_items_mart", "refund_items", ["refund_line_item_id"]),
    ("fulfillments_mart", "fulfillments", ["fulfillment_id"]),
    ("fulfillment_items_mart", "fulfillment_items", ["fulfillment_line_item_id"]),
    ("fulfillment_events_mart", "fulfillment_events", ["fulfillment_event_id"]),
    ("order_lifecycle_snapshot", "order_lifecycle_snapshot", ["order_id"]),
]


def duplicate_keys(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    g = df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    return g.select(F.lit(table).alias("table_name"), _key_text(key).alias("key_value"), "occurrences")


def duplicate_key_violations(marts: CommerceMarts, extra: dict[str, tuple[DataFrame, list[str]]] | None = None) -> DataFrame:
    frames = [duplicate_keys(marts.mart(m), t, k) for t, m, k in UNIQUE_KEYS]
    for t, (df, k) in (extra or {}).items():
        frames.append(duplicate_keys(df, t, k))
    return _union(frames)


#: Child -> parent references: (child table, child mart, child key, parent table, parent mart, column).
REFERENCES = [
    ("order_items_mart", "order_items", "line_item_id", "orders_mart", "orders", "order_id"),
    ("payment_transactions_mart", "payment_transactions", "payment_transaction_id", "orders_mart", "orders", "order_id"),
    ("refunds_mart", "refunds", "refund_id", "orders_mart", "orders", "order_id"),
    ("refund_items_mart", "refund_items", "refund_line_item_id", "refunds_mart", "refunds", "refund_id"),
    ("refund_items_mart", "refund_items", "refund_line_item_id", "order_items_mart", "order_items", "line_item_id"),
    ("fulfillments_mart", "fulfillments", "fulfillment_id", "orders_mart", "orders", "order_id"),
    ("fulfillment_items_mart", "fulfillment_items", "fulfillment_line_item_id", "fulfillments_mart", "fulfillments",
     "fulfillment_id"),
    ("fulfillment_events_mart", "fulfillment_events", "fulfillment_event_id", "fulfillments_mart", "fulfillments",
     "fulfillment_id"),
]


def orphan_child_rows(marts: CommerceMarts) -> DataFrame:
    frames = []
    for child_t, child_m, child_key, parent_t, parent_m, col in REFERENCES:
        child = marts.mart(child_m).where(F.col(col).isNotNull())
        parent = marts.mart(parent_m).select(col)
        orphans = child.join(parent, col, "left_anti")
        frames.append(orphans.select(
            F.lit(child_t).alias("child_table"), F.lit(parent_t).alias("parent_table"),
            F.col(child_key).cast("string").alias("child_key"), F.col(col).cast("string").alias("parent_key")))
    return _union(frames)


MILESTONES_AFTER_ORDER = [
    "first_authorized_at", "first_paid_at", "first_refund_at", "first_fulfillment_at", "first_in_transit_at",
    "first_delivered_at", "cancelled_at", "closed_at",
]


def lifecycle_order_violations(snapshot: DataFrame) -> DataFrame:
    conds = [F.col(c) < F.col("order_time") for c in MILESTONES_AFTER_ORDER]
    conds.append(F.col("first_delivered_at") < F.col("first_in_transit_at"))
    count = reduce(lambda a, b: a + b, [F.coalesce(c.cast("int"), F.lit(0)) for c in conds])
    return snapshot.select("order_id", count.cast("int").alias("violation_count")).where(F.col("violation_count") > 0)


def check_window(start: dt.datetime, end: dt.datetime) -> None:
    """A source window needs both bounds, with a zone, and start < end."""
    if start is None or end is None:
        raise ValueError("window start and end must be given together")
    for b in (start, end):
        if b.tzinfo is None:
            raise ValueError("window bounds must carry a time zone")
    if not start < end:
        raise ValueError("window start must be before its end")


def raw_window_check(raw: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Fail-closed evidence that ``[start, end)`` of the raw table is not empty."""
    check_window(start, end)
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    n = raw.where((F.col("order_updated_at") >= s) & (F.col("order_updated_at") < e)).agg(
        F.count(F.lit(1)).alias("row_count"))
    return n.select(s.alias("window_start"), e.alias("window_end"), "row_count",
                    (F.col("row_count") > 0).alias("passed"))


def loaded_twice(raw: DataFrame, name: str) -> DataFrame:
    """One version table as stored after its observations were merged into it a second time."""
    spec, spark = SPECS[name], raw.sparkSession
    run = new_run_dir(spark, f"{name}_versions")
    seen = sightings(raw, name)
    seen.write.parquet(f"{run}/sightings")
    seen = spark.read.schema(seen.schema).parquet(f"{run}/sightings")
    for load in ("first", "second"):
        versions = versions_of(seen, name)
        if load == "second":
            versions = merge_versions(spark.read.parquet(f"{run}/first"), versions, spec.key, spec.business)
        versions.write.parquet(f"{run}/{load}")
    return spark.read.parquet(f"{run}/second")


def all_loaded_twice(raw: DataFrame) -> dict[str, DataFrame]:
    """All version tables of :func:`loaded_twice`, several built at the same time."""
    tables: dict[str, DataFrame] = {}
    together(lambda name: tables.update({name: loaded_twice(raw, name)}), SPECS)
    return {name: tables[name] for name in SPECS}


def version_idempotency_check(raw: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Versions touched by a window are unique per (key, hash) after merging the same input twice."""
    check_window(start, end)
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    frames = []
    for name, loaded in all_loaded_twice(raw).items():
        spec, touched = SPECS[name], loaded.where((F.col("first_source_updated_at") < e) & (F.col("last_source_updated_at") >= s))
        g = touched.groupBy(*spec.key, "record_hash").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        frames.append(g.select(F.lit(name).alias("table_name"), _key_text(spec.key).alias("key_value"),
                               F.col("copies").cast("bigint")))
    return _union(frames)


def table_row_counts(raw: DataFrame) -> DataFrame:
    """Counts of every version table after loading the same input twice."""
    frames = []
    for name, loaded in all_loaded_twice(raw).items():
        spec = SPECS[name]
        per_version = loaded.groupBy(*spec.key, "record_hash").agg(F.count(F.lit(1)).alias("n"))
        frames.append(per_version.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.count_distinct(*[F.col(k) for k in spec.key]).alias("key_count"),
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("duplicate_versions"),
        ).select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"), F.col("key_count").cast("bigint"),
                 F.col("duplicate_versions").cast("bigint")))
    return _union(frames)


def version_reobservation_stats(order_versions: DataFrame) -> DataFrame:
    """Versions per order, observation spread and A -> B -> A returns.

    An order "returned" when some version's first source clock lies strictly
    inside another version's source interval; for each version that is the
    running maximum of ``last`` over versions that started strictly earlier,
    computed with a range frame over the order's versions (no pairs formed).
    """
    from pyspark.sql import Window

    f_us = F.unix_micros("first_source_updated_at")
    w = Window.partitionBy("order_id").orderBy(f_us).rangeBetween(Window.unboundedPreceding, -1)
    v = order_versions.withColumn("earlier_last", F.max("last_source_updated_at").over(w))
    v = v.withColumn("returns", F.coalesce(F.col("earlier_last") > F.col("first_source_updated_at"), F.lit(False)))
    return v.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("version_count"),
        F.max(hours_between("first_observed_at", "last_observed_at")).alias("observation_span_hours"),
        hours_between(F.min("first_source_updated_at"), F.max("last_source_updated_at")).alias("source_span_hours"),
        F.bool_or("returns").alias("returned"),
    )


# ---------------------------------------------------------------- raw payload audit

_NESTED = {
    "line_item": "transform(o.lineItems.nodes, x -> x.id)",
    "transaction": "transform(o.transactions, x -> x.id)",
    "refund": "transform(o.refunds, x -> x.id)",
    "refund_line_item": "flatten(transform(o.refunds, r -> transform(r.refundLineItems.nodes, x -> x.id)))",
    "fulfillment": "transform(o.fulfillments, x -> x.id)",
    "fulfillment_line_item": "flatten(transform(o.fulfillments, f -> transform(f.fulfillmentLineItems.nodes, x -> x.id)))",
    "fulfillment_event": "flatten(transform(o.fulfillments, f -> transform(f.events.nodes, x -> x.id)))",
}


def raw_payload_audit(raw: DataFrame) -> DataFrame:
    """Per raw row: invalid JSON, missing required fields, repeated nested ids and
    references that do not resolve inside the same document.

    All checks are array expressions on one row, so the audit needs no
    shuffle and scales with the number of documents.
    """
    p = raw.select("shopify_order_id", "extracted_at", "batch_id", parse_order(F.col("payload")).alias("o"))
    invalid = F.col("o").isNull()
    problems = [
        F.when(invalid, F.array(F.struct(F.lit("invalid_json").alias("problem"), F.lit(None).cast("string").alias("id")))),
    ]
    valid = ~invalid
    for field, name in (("id", "missing_id"), ("updatedAt", "missing_updated_at"), ("createdAt", "missing_created_at")):
        problems.append(F.when(valid & F.col(f"o.{field}").isNull(),
                               F.array(F.struct(F.lit(name).alias("problem"), F.lit(None).cast("string").alias("id")))))
    for kind, ids in _NESTED.items():
        dup = (f"transform(filter(array_distinct(coalesce({ids}, array())), i -> i is not null and "
               f"size(filter(coalesce({ids}, array()), j -> j = i)) > 1), i -> named_struct('problem', "
               f"'duplicate_{kind}_id', 'id', i))")
        problems.append(F.when(valid, F.expr(dup)))
    line_ids = f"coalesce({_NESTED['line_item']}, array())"
    for kind, refs in (
        ("refund_line_item", "flatten(transform(o.refunds, r -> transform(r.refundLineItems.nodes, x -> x.lineItem.id)))"),
        ("fulfillment_line_item",
         "flatten(transform(o.fulfillments, f -> transform(f.fulfillmentLineItems.nodes, x -> x.lineItem.id)))"),
    ):
        expr = (f"transform(array_except(filter(coalesce({refs}, array()), i -> i is not null), {line_ids}), "
                f"i -> named_struct('problem', '{kind}_unknown_line_item', 'id', i))")
        problems.append(F.when(valid, F.expr(expr)))
    refund_tx = ("array_except(filter(coalesce(flatten(transform(o.refunds, r -> transform(r.transactions.nodes, "
                 "x -> x.id))), array()), i -> i is not null), coalesce(transform(o.transactions, x -> x.id), array()))")
    problems.append(F.when(valid, F.expr(
        f"transform({refund_tx}, i -> named_struct('problem', 'refund_unknown_transaction', 'id', i))")))
    no_happened = ("transform(filter(coalesce(flatten(transform(o.fulfillments, f -> f.events.nodes)), array()), "
                   "e -> e.happenedAt is null), e -> named_struct('problem', 'event_missing_happened_at', 'id', e.id))")
    problems.append(F.when(valid, F.expr(no_happened)))
    all_problems = F.flatten(F.array(*[F.coalesce(c, F.expr("array(named_struct('problem', cast(null as string), "
                                                             "'id', cast(null as string)))")) for c in problems]))
    exploded = p.select("shopify_order_id", "extracted_at", "batch_id", F.explode(all_problems).alias("x"))
    return exploded.where(F.col("x.problem").isNotNull()).select(
        "shopify_order_id", "extracted_at", "batch_id", F.col("x.problem").alias("problem"),
        F.col("x.id").alias("offending_id"))


# ---------------------------------------------------------------- result-set comparison


def result_set_diff(left: DataFrame, right: DataFrame, keys: list[str], values: list[str],
                    day_keys: tuple[str, ...] = (), tolerance: float = 0.0) -> DataFrame:
    """Differences between two metric result sets compared by key.

    Time keys in ``day_keys`` are truncated to the UTC day; values are
    compared as decimals (exactly, or within ``tolerance``), NULL equal to
    NULL. One row per (key, column) that differs, plus one per key present on
    one side only.
    """
    def prep(df, side):
        cols = [F.to_date(F.col(k)).alias(k) if k in day_keys else F.col(k) for k in keys]
        vals = [F.col(v).cast("decimal(38,10)").alias(f"{side}_{v}") for v in values]
        return df.select(*cols, *vals, F.lit(True).alias(f"_{side}"))

    lp, rp = prep(left, "l"), prep(right, "r")
    cond = None
    for k in keys:  # NULL keys match NULL keys: a NULL group is one group on both sides
        c = lp[k].eqNullSafe(rp[k])
        cond = c if cond is None else cond & c
    j = lp.join(rp, cond, "full").select(
        *[F.coalesce(lp[k], rp[k]).alias(k) for k in keys],
        *[lp[c] for c in lp.columns if c not in keys], *[rp[c] for c in rp.columns if c not in keys])
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("<null>")) for k in keys])
    frames = [
        j.where(F.col("_r").isNull()).select(key_text.alias("key_value"), F.lit(None).cast("string").alias("column_name"),
                                             F.lit("missing_right").alias("problem"),
                                             F.lit(None).cast("string").alias("left_value"),
                                             F.lit(None).cast("string").alias("right_value")),
        j.where(F.col("_l").isNull()).select(key_text.alias("key_value"), F.lit(None).cast("string").alias("column_name"),
                                             F.lit("missing_left").alias("problem"),
                                             F.lit(None).cast("string").alias("left_value"),
                                             F.lit(None).cast("string").alias("right_value")),
    ]
    both = j.where(F.col("_l").isNotNull() & F.col("_r").isNotNull())
    for v in values:
        lv, rv = F.col(f"l_{v}"), F.col(f"r_{v}")
        differs = ~lv.eqNullSafe(rv) if tolerance == 0 else (
            (lv.isNull() != rv.isNull()) | (F.abs(lv - rv) > F.lit(tolerance)))
        frames.append(both.where(differs).select(key_text.alias("key_value"), F.lit(v).alias("column_name"),
                                                 F.lit("value_differs").alias("problem"),
                                                 lv.cast("string").alias("left_value"),
                                                 rv.cast("string").alias("right_value")))
    return _union(frames)
