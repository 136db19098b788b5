"""Request audit-log analytics: latest records, stage latency percentiles,
latency decomposition per trace, model usage cost and usage summaries, and
sliding request-rate windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.sliding import sliding_count


def audit_log_latest(records: DataFrame, limit: int = 50, tenant_id: str | None = None,
                     event_type: str | None = None, runtime_status: str | None = None,
                     intent: str | None = None) -> DataFrame:
    """The ``limit`` newest records matching all given equality filters.

    ``orderBy().limit()`` runs as a per-partition top-k and a final merge, so
    only ``limit`` rows per partition ever move.
    """
    if not 1 <= limit <= 500:
        raise ValueError("limit must be within 1..500")
    df = records
    for c, v in (("tenant_id", tenant_id), ("event_type", event_type), ("runtime_status", runtime_status),
                 ("intent", intent)):
        if v is not None:
            df = df.where(F.col(c) == F.lit(v))
    top = df.orderBy(F.desc("occurred_at"), F.desc("record_id")).limit(limit).select(
        "record_id", "occurred_at", "trace_id", "tenant_id", "event_type", "runtime_status", "duration_ms")
    w = Window.orderBy(F.desc("occurred_at"), F.desc("record_id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "*")


def stage_samples(records: DataFrame) -> DataFrame:
    """(stage, duration_ms, occurred_at): every stage timing plus 'total' of RUNTIME records."""
    stages = records.select("occurred_at", F.explode("stage_timings").alias("s")).select(
        F.col("s.stage").alias("stage"), F.col("s.duration_ms").alias("duration_ms"), "occurred_at")
    total = records.where((F.col("event_type") == "RUNTIME") & F.col("duration_ms").isNotNull()).select(
        F.lit("total").alias("stage"), "duration_ms", "occurred_at")
    return stages.unionByName(total).where(F.col("duration_ms").isNotNull() & F.col("stage").isNotNull())


def stage_latency_percentiles(records: DataFrame) -> DataFrame:
    """Exact nearest-rank p50/p95/p99, max and linearly interpolated p95 per stage.

    Equal durations are counted first. Ranks are sums within slices of 100 ms plus the samples of the
    slices before, so that a stage with very many samples is spread over tasks.
    """
    slices = ["stage", "slice"]
    counted = stage_samples(records).groupBy("stage", F.floor(F.col("duration_ms") / 100).alias("slice"), "duration_ms").agg(
        F.count(F.lit(1)).alias("times"))
    stage = Window.partitionBy("stage")
    before = counted.groupBy(*slices).agg(F.sum("times").alias("times")).select(
        *slices, F.sum("times").over(stage).alias("samples"),
        (F.sum("times").over(stage.orderBy("slice")) - F.col("times")).alias("earlier"))
    ranked = counted.join(before, slices).withColumn(
        "rank", F.col("earlier") + F.sum("times").over(Window.partitionBy(*slices).orderBy("duration_ms")))

    def at_rank(rank):
        return F.min(F.when(F.col("rank") >= rank, F.col("duration_ms")))

    def nearest(percent: int):
        return F.min(F.when(F.col("rank") * 100 >= F.col("samples") * percent, F.col("duration_ms")))

    place = (F.col("samples") - 1) * 0.95
    found = ranked.groupBy("stage", "samples").agg(
        nearest(50).alias("p50_ms"), nearest(95).alias("p95_ms"), nearest(99).alias("p99_ms"), F.max("duration_ms").alias("max_ms"),
        at_rank(F.floor(place) + 1).alias("low"), at_rank(F.ceil(place) + 1).alias("high"))
    return found.select("stage", "samples", "p50_ms", "p95_ms", "p99_ms", "max_ms", (
        F.col("low") + (F.col("high") - F.col("low")) * (place - F.floor(place))).alias("p95_linear_ms"))


def approx_stage_latency_percentiles(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Mergeable sketch percentiles per (stage, UTC day); rank error about 1/accuracy of n."""
    s = stage_samples(records).withColumn("day", F.to_date("occurred_at"))
    g = s.groupBy("stage", "day").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return g.select("stage", "day", "samples", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                    F.col("q")[2].alias("p99_ms"))


def _nonneg(c):
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(F.lit(0.0), c))


def latency_decomposition(records: DataFrame) -> DataFrame:
    """Per trace: runtime, server and client time, attributed stages, unattributed time and overheads."""
    stage_sum = F.aggregate(F.coalesce("stage_timings", F.array()), F.lit(0.0),
                            lambda acc, x: acc + F.coalesce(x["duration_ms"], F.lit(0.0)))

    def latest(kind, value):
        is_kind = F.col("event_type") == kind
        return F.max_by(F.when(is_kind, F.struct(value.alias("v"))), F.when(is_kind, F.col("record_id")))["v"]

    g = records.groupBy("trace_id").agg(
        latest("RUNTIME", F.col("duration_ms")).alias("runtime_ms"),
        latest("API_SERVER", F.col("duration_ms")).alias("server_ms"),
        latest("API_CLIENT", F.col("duration_ms")).alias("client_ms"),
        latest("RUNTIME", stage_sum).alias("stages_ms"),
    )
    return g.select(
        "trace_id", "runtime_ms", "server_ms", "client_ms", "stages_ms",
        _nonneg(F.col("runtime_ms") - F.col("stages_ms")).alias("unattributed_ms"),
        _nonneg(F.col("server_ms") - F.col("runtime_ms")).alias("server_overhead_ms"),
        _nonneg(F.col("client_ms") - F.col("server_ms")).alias("network_ms"),
        F.when(F.try_divide("stages_ms", "runtime_ms").isNotNull(),
               F.least(F.try_divide("stages_ms", "runtime_ms"), F.lit(1.0))).alias("coverage"),
    )


_COST = "decimal(38,10)"


def call_costs(records: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per model call with its cost (NULL when it cannot be priced).

    Prices are matched by provider and by model name or alias. Adaptive
    execution broadcasts the price list while it is small.
    """
    calls = records.select("record_id", F.posexplode("llm_usage").alias("pos", "u"))
    names = prices.select(
        "provider", F.explode(F.array_union(F.array("model"), F.coalesce("aliases", F.array()))).alias("name"),
        "input_usd_per_mtok", "cached_input_usd_per_mtok", "output_usd_per_mtok", "cache_write_multiplier",
        "max_standard_input_tokens").distinct()
    j = calls.join(names, (F.col("u.provider") == F.col("provider")) & (F.col("u.model") == F.col("name")),
                   "left")

    def tok(c):
        return F.greatest(F.coalesce(F.col(f"u.{c}"), F.lit(0)), F.lit(0)).cast("decimal(12,0)")

    inp, cached, write, out = tok("input_tokens"), tok("cached_input_tokens"), tok("cache_write_tokens"), tok("output_tokens")
    priceable = (F.col("name").isNotNull() & (inp <= F.col("max_standard_input_tokens"))
                 & (cached + write <= inp))
    cost = ((inp - cached - write) * F.col("input_usd_per_mtok")
            + cached * F.col("cached_input_usd_per_mtok")
            + write * F.col("input_usd_per_mtok") * F.col("cache_write_multiplier")
            + out * F.col("output_usd_per_mtok")) / F.lit(1_000_000)
    return j.select("record_id", "pos", F.col("u.model").alias("model"),
                    F.when(priceable, cost.cast(_COST)).alias("cost_usd"))


def usage_cost(records: DataFrame, prices: DataFrame) -> DataFrame:
    """Cost per request record; NULL when any call is unpriceable or there are no calls."""
    c = call_costs(records, prices).groupBy("record_id").agg(
        F.count(F.lit(1)).alias("calls"), F.count("cost_usd").alias("known_calls"),
        F.sum("cost_usd").alias("cost_sum"))
    j = records.select("record_id").join(c, "record_id", "left")
    calls = F.coalesce(F.col("calls"), F.lit(0)).cast("int")
    known = F.coalesce(F.col("known_calls"), F.lit(0)).cast("int")
    ok = (calls > 0) & (known == calls)
    return j.select("record_id", calls.alias("calls"), known.alias("known_calls"),
                    F.when(ok, F.col("cost_sum")).cast(_COST).alias("cost_usd"), ok.alias("cost_known"))


def run_usage_summary(records: DataFrame) -> DataFrame:
    """Per trace of RUNTIME records: calls, tokens, models in first-seen order, retries."""
    rt = records.where(F.col("event_type") == "RUNTIME")
    per_trace = rt.groupBy("trace_id").agg(
        F.sum(F.size(F.coalesce("llm_usage", F.array()))).cast("bigint").alias("llm_calls"),
        F.sum(F.aggregate(F.coalesce("llm_usage", F.array()), F.lit(0).cast("bigint"),
                          lambda a, u: a + F.coalesce(u["total_tokens"], F.lit(0).cast("bigint")))).alias("total_tokens"),
        F.sum("retry_rounds").cast("bigint").alias("retries"),
    )
    seen = rt.select("trace_id", "occurred_at", "record_id", F.posexplode("llm_usage").alias("pos", "u")).where(
        F.col("u.model").isNotNull())
    first = seen.groupBy("trace_id", F.col("u.model").alias("model")).agg(
        F.min(F.struct("occurred_at", "record_id", "pos")).alias("first_seen"))
    models = first.groupBy("trace_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("first_seen", "model"))), lambda x: x["model"]).alias("models"))
    j = per_trace.join(models, "trace_id", "left")
    return j.select("trace_id", "llm_calls", F.coalesce("total_tokens", F.lit(0).cast("bigint")).alias("total_tokens"),
                    F.coalesce("models", F.array().cast("array<string>")).alias("models"), "retries")


SUBJECT_LIMIT = 30  # requests per subject per 60 s
TENANT_LIMIT = 120  # requests per tenant per 60 s


def request_rate_windows(records: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Per API_SERVER record: requests of its subject and its tenant in the preceding 60 s (inclusive)."""
    srv = records.where(F.col("event_type") == "API_SERVER").select("record_id", "subject", "tenant_id", "occurred_at")
    s = sliding_count(srv, "subject", "occurred_at", window_seconds, "subject_count")
    t = sliding_count(s, "tenant_id", "occurred_at", window_seconds, "tenant_count")
    return t.select("record_id", "subject", "tenant_id", "occurred_at", "subject_count", "tenant_count",
                    (F.col("subject_count") > SUBJECT_LIMIT).alias("subject_over"),
                    (F.col("tenant_count") > TENANT_LIMIT).alias("tenant_over"))


def eval_pass_rates(results: DataFrame) -> DataFrame:
    """Pass rates per evaluation run and per (run, category), with the release gate on run rows."""
    executed = F.col("status") != "SKIPPED"
    g = results.rollup("eval_run_id", "category").agg(
        F.count(F.when(executed, 1)).alias("executed"),
        F.count(F.when(F.col("status") == "PASSED", 1)).alias("passed"),
        F.count(F.when(F.col("critical") & F.col("status").isin("FAILED", "ERROR"), 1)).alias("critical_failures"),
        F.grouping("category").alias("_gc"), F.grouping("eval_run_id").alias("_gr"),
    ).where(F.col("_gr") == 0)
    rate = F.coalesce(F.try_divide(F.col("passed").cast("double"), F.col("executed").cast("double")), F.lit(0.0))
    level = F.when(F.col("_gc") == 1, "run").otherwise("category")
    gate = F.when(F.col("_gc") == 1, (F.col("critical_failures") == 0) & (rate == 1.0))
    return g.select("eval_run_id", level.alias("level"), "category", "executed", "passed", rate.alias("pass_rate"),
                    "critical_failures", gate.alias("gate_passed"))


def plateau_selection(runs: DataFrame, plateau: float = 0.95, by: tuple[str, ...] = ()) -> DataFrame:
    """Choose a group-commit delay from repeated calibration runs.

    ``runs``: (candidate_delay_ms double, repeat int, throughput double,
    correct boolean, coverage double). Per candidate: median throughput over
    repeats; eligible when every repeat is correct with coverage 1. The choice
    is the smallest eligible delay whose median is within ``plateau`` of the
    best eligible median; deltas are relative to the zero-delay baseline.
    With ``by``, each value of those columns is a calibration of its own.
    """
    per = runs.groupBy(*by, "candidate_delay_ms").agg(
        F.median("throughput").alias("median_throughput"),
        F.count(F.lit(1)).alias("repeats"),
        F.bool_and(F.coalesce("correct", F.lit(False)) & (F.coalesce("coverage", F.lit(0.0)) == 1.0)).alias("eligible"),
    )
    best = F.max(F.when(F.col("eligible"), F.col("median_throughput"))).over(Window.partitionBy(*by))
    base = F.max(F.when(F.col("candidate_delay_ms") == 0, F.col("median_throughput"))).over(Window.partitionBy(*by))
    w = per.withColumn("best_median", best).withColumn("baseline_median", base)
    w = w.withColumn("within_plateau", F.col("eligible") & (F.col("median_throughput") >= F.lit(plateau) * F.col("best_median")))
    chosen = F.min(F.when(F.col("within_plateau"), F.col("candidate_delay_ms"))).over(Window.partitionBy(*by))
    return w.select(*by, "candidate_delay_ms", "repeats", "median_throughput", "eligible", "within_plateau",
                    (F.col("median_throughput") - F.col("baseline_median")).alias("delta_to_baseline"),
                    (F.col("candidate_delay_ms") == chosen).alias("selected"))
