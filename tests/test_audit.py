"""Audit-log analytics against brute-force Python versions of the same rules."""

from __future__ import annotations

import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake.operators.sliding import sliding_count
from orderlake.plans import audit as A
from orderlake.tables import read_table


def test_nearest_rank_and_linear_percentiles(spark, mid_dir):
    records = read_table(spark, mid_dir, "audit_records")
    got = {r.stage: r for r in A.stage_latency_percentiles(records).collect()}
    samples = {}
    for r in A.stage_samples(records).collect():
        samples.setdefault(r.stage, []).append(r.duration_ms)
    for stage, vals in samples.items():
        vals.sort()
        n = len(vals)
        for p, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            assert getattr(got[stage], col) == vals[max(1, math.ceil(p * n)) - 1]
        pos = (n - 1) * 0.95
        lo = int(math.floor(pos))
        lin = vals[lo] + (vals[min(lo + 1, n - 1)] - vals[lo]) * (pos - lo)
        assert abs(got[stage].p95_linear_ms - lin) < 1e-9
        assert got[stage].samples == n and got[stage].max_ms == vals[-1]


def test_approx_percentiles_within_rank_error(spark, mid_dir):
    records = read_table(spark, mid_dir, "audit_records")
    samples = {}
    for r in A.stage_samples(records).withColumn("day", F.to_date("occurred_at")).collect():
        samples.setdefault((r.stage, r.day), []).append(r.duration_ms)
    for r in A.approx_stage_latency_percentiles(records).collect():
        vals = sorted(samples[(r.stage, r.day)])
        n = len(vals)
        assert r.samples == n
        for p, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            exact = max(1, math.ceil(p * n))
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= tol


def test_sliding_count_matches_brute_force_with_hot_key(spark):
    random.seed(7)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else f"k{i % 5}"
        rows.append((i, key, 1_700_000_000 + random.randint(0, 4000)))
    df = spark.createDataFrame(rows, "id int, k string, s long").withColumn("ts", F.timestamp_seconds("s"))
    got = {r.id: r.c for r in sliding_count(df, "k", "ts", 60, "c", bucket_seconds=120).collect()}
    for i, k, s in rows:
        assert got[i] == sum(1 for _, k2, s2 in rows if k2 == k and s - 60 <= s2 <= s)


def test_usage_cost_rules(spark):
    prices = spark.createDataFrame(
        [("m1", "p", ["m1-latest"], Decimal("3.0000"), Decimal("0.3000"), Decimal("15.0000"), Decimal("1.25"), 1000)],
        "model string, provider string, aliases array<string>, input_usd_per_mtok decimal(12,4), "
        "cached_input_usd_per_mtok decimal(12,4), output_usd_per_mtok decimal(12,4), "
        "cache_write_multiplier decimal(6,2), max_standard_input_tokens bigint")
    usage_t = ("array<struct<provider:string,model:string,input_tokens:bigint,output_tokens:bigint,total_tokens:bigint,"
               "cached_input_tokens:bigint,cache_write_tokens:bigint,response_id:string>>")
    recs = spark.createDataFrame([
        (1, [("p", "m1", 100, 10, 110, 20, 10, "x")]),
        (2, [("p", "m1-latest", 100, 10, 110, 0, 0, "x"), ("q", "m1", 1, 1, 2, 0, 0, "y")]),
        (3, [("p", "m1", 2000, 1, 2001, 0, 0, "x")]),
        (4, [("p", "m1", 10, 1, 11, 8, 5, "x")]),
        (5, []),
    ], f"record_id bigint, llm_usage {usage_t}")
    out = {r.record_id: r for r in A.usage_cost(recs, prices).collect()}
    expected1 = (Decimal(70) * Decimal("3") + Decimal(20) * Decimal("0.3") + Decimal(10) * Decimal("3") * Decimal("1.25")
                 + Decimal(10) * Decimal("15")) / Decimal(1_000_000)
    assert out[1].cost_usd == expected1.quantize(Decimal("1e-10")) and out[1].cost_known
    assert out[2].calls == 2 and out[2].known_calls == 1 and out[2].cost_usd is None
    assert out[3].cost_usd is None  # over the standard input limit
    assert out[4].cost_usd is None  # cached + cache write above input
    assert out[5].calls == 0 and out[5].cost_usd is None and not out[5].cost_known


def test_latency_decomposition_null_in_null_out(spark):
    st = "array<struct<stage:string,duration_ms:double>>"
    recs = spark.createDataFrame([
        (1, "t1", "RUNTIME", 100.0, [("a", 30.0), ("b", 50.0)]),
        (2, "t1", "API_SERVER", 90.0, []),
        (3, "t1", "API_CLIENT", 150.0, []),
        (4, "t2", "RUNTIME", None, [("a", 5.0)]),
    ], f"record_id bigint, trace_id string, event_type string, duration_ms double, stage_timings {st}")
    out = {r.trace_id: r for r in A.latency_decomposition(recs).collect()}
    t1 = out["t1"]
    assert (t1.stages_ms, t1.unattributed_ms, t1.server_overhead_ms, t1.network_ms) == (80.0, 20.0, 0.0, 60.0)
    assert t1.coverage == 0.8
    assert out["t2"].unattributed_ms is None and out["t2"].server_ms is None and out["t2"].coverage is None


def test_eval_pass_rates_levels(spark):
    rows = [(1, "r", "c1", "x", "PASSED", False), (2, "r", "c2", "x", "SKIPPED", False),
            (3, "r", "c3", None, "FAILED", True), (4, "r", "c4", None, "PASSED", False)]
    res = spark.createDataFrame(rows, "result_id bigint, eval_run_id string, case_id string, category string, "
                                      "status string, critical boolean")
    out = {(r.level, r.category): r for r in A.eval_pass_rates(res).collect()}
    assert out[("run", None)].pass_rate == 2 / 3 and out[("run", None)].gate_passed is False
    assert out[("category", "x")].executed == 1 and out[("category", "x")].gate_passed is None
    assert out[("category", None)].critical_failures == 1


def test_plateau_selection(spark):
    rows = [(d, k, float(t), True, 1.0) for d, ts in ((0.0, [100, 101, 99]), (0.5, [120, 118, 121]), (1.0, [130, 131, 129]),
                                                (2.0, [133, 134, 132])) for k, t in enumerate(ts)]
    rows += [(5.0, 0, 200.0, False, 1.0)]
    runs = spark.createDataFrame(rows, "candidate_delay_ms double, repeat int, throughput double, correct boolean, "
                                       "coverage double")
    out = {r.candidate_delay_ms: r for r in A.plateau_selection(runs).collect()}
    assert out[1.0].selected and not out[2.0].selected and not out[5.0].eligible
