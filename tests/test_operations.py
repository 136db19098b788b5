"""Partition health, run facts, recovery rules and failure classes on made-up run logs."""

from __future__ import annotations

import datetime as dt

from orderlake.plans import operations as O

UTC = dt.timezone.utc
RUN_SCHEMA = ("run_id string, asset_key string, partition_key string, status string, created_at timestamp, "
              "started_at timestamp, ended_at timestamp, materialized boolean, replay_attempt int, "
              "failure_class_tag string, step_results array<struct<unique_id:string,status:string,message:string>>")


def _t(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def _runs(spark, rows):
    full = [(r[0], r[1], r[2], r[3], _t(r[4]), None, None, r[5], r[6], r[7], r[8]) for r in rows]
    return spark.createDataFrame(full, RUN_SCHEMA)


def test_recovery_rules(spark):
    as_of = _t("2026-03-10T06:00:00")
    runs = _runs(spark, [
        ("r1", "orders", "2026-03-09", "SUCCESS", "2026-03-10T00:30:00", True, 0, None, None),
        ("r2", "order_items", "2026-03-09", "FAILURE", "2026-03-10T00:30:00", False, 0, "TRANSIENT_RUNTIME", None),
        ("r3", "refunds", "2026-03-09", "FAILURE", "2026-03-10T00:30:00", False, 0, "DATA_CONTRACT", None),
        ("r4", "refund_items", "2026-03-09", "STARTED", "2026-03-10T00:30:00", False, 0, None, None),
        ("r5", "fulfillments", "2026-03-09", "FAILURE", "2026-03-10T00:30:00", False, 1, "TRANSIENT_RUNTIME", None),
        ("r6", "fulfillment_items", "2026-03-09", "SUCCESS", "2026-03-10T00:30:00", False, 0, None, None),
        ("late", "fulfillment_events", "2026-03-09", "SUCCESS", "2026-03-10T07:00:00", True, 0, None, None),
    ])
    d = {(r.asset_key, str(r.partition_day)): (r.action, r.rule)
         for r in O.recovery_decisions(spark, runs, as_of).collect()}
    day = "2026-03-09"
    assert d[("orders", day)] == ("NO_ACTION", 1)
    assert d[("order_items", day)] == ("AUTO_REPLAY", 9)
    assert d[("refunds", day)] == ("ALERT_MANUAL", 12)
    assert d[("refund_items", day)] == ("WAIT", 3)
    assert d[("fulfillments", day)] == ("ALERT_MANUAL", 5)
    assert d[("fulfillment_items", day)] == ("ALERT_MANUAL", 6)
    assert d[("fulfillment_events", day)] == ("AUTO_REPLAY", 7)  # its run is after as_of: missed
    assert len(d) == 9 * 7
    unhealthy = O.recovery_decisions(spark, runs, as_of, infrastructure_healthy=False).collect()
    assert {(r.action, r.rule) for r in unhealthy if r.asset_key == "payment_transactions"
            and str(r.partition_day) == day} == {("ALERT_AND_WAIT", 4)}


def test_deadline_and_overdue(spark):
    runs = _runs(spark, [("r1", "orders", "2026-03-09", "SUCCESS", "2026-03-10T00:30:00", True, 0, None, None)])
    early = O.overdue_partitions(spark, runs, _t("2026-03-10T00:59:59")).collect()
    assert all(str(r.partition_day) != "2026-03-09" for r in early)
    late = O.overdue_partitions(spark, runs, _t("2026-03-10T01:00:00")).collect()
    missing = {r.asset_key for r in late if str(r.partition_day) == "2026-03-09"}
    assert "orders" not in missing and len(missing) == 8


def test_completeness_and_health(spark):
    rows = [(f"r{i}", a, "2026-03-08", "SUCCESS", "2026-03-09T00:30:00", True, 0, None, None)
            for i, a in enumerate(O.MART_ASSETS)]
    runs = _runs(spark, rows)
    as_of = _t("2026-03-10T00:30:00")
    c = {str(r.partition_day): r for r in O.partition_completeness(
        spark, runs, as_of, dt.date(2026, 3, 8), dt.date(2026, 3, 9)).collect()}
    assert c["2026-03-08"].complete and c["2026-03-08"].missing_assets == []
    assert c["2026-03-09"].missing_count == 9 and c["2026-03-09"].missing_assets == sorted(O.MART_ASSETS)
    h = {(str(r.range_start), str(r.range_end)): r.health for r in O.operational_health(
        spark, runs, as_of, [(dt.date(2026, 3, 8), dt.date(2026, 3, 8)), (dt.date(2026, 3, 9), dt.date(2026, 3, 9)),
                             (dt.date(2026, 3, 7), dt.date(2026, 3, 8))]).collect()}
    assert h[("2026-03-08", "2026-03-08")] == "HEALTHY"
    assert h[("2026-03-09", "2026-03-09")] == "UNKNOWN"  # incomplete but not yet due
    assert h[("2026-03-07", "2026-03-08")] == "UNHEALTHY"


def test_failure_classes(spark):
    steps = {
        "a": [("test.not_null", "fail", "Got 3 results"), ("model.x", "error", "Timeout after 900 seconds")],
        "b": [("model.x", "error", "ParseException: syntax error")],
        "c": [("model.x", "error", "request timed out")],
        "d": [("model.x", "error", "Connection refused by host")],
        "e": None,
        "f": [("model.x", "error", None)],
    }
    rows = [(k, "orders", "2026-03-01", "FAILURE", "2026-03-02T00:00:00", False, 0, None, v) for k, v in steps.items()]
    out = {r.run_id: (r.failure_class, r.failed_tests) for r in O.failure_classification(_runs(spark, rows)).collect()}
    assert out["a"] == ("DATA_CONTRACT", ["test.not_null"])
    assert out["b"][0] == "DETERMINISTIC_CODE"
    assert out["c"][0] == "TRANSIENT_RUNTIME"
    assert out["d"][0] == "INFRASTRUCTURE_UNAVAILABLE"
    assert out["e"] == ("UNKNOWN", [])
    assert out["f"][0] == "UNKNOWN"


def test_run_facts_latest_failure(spark):
    runs = _runs(spark, [
        ("r1", "orders", "2026-03-01", "FAILURE", "2026-03-02T00:00:00", False, 0, "A", None),
        ("r2", "orders", "2026-03-01", "FAILURE", "2026-03-02T01:00:00", False, 1, "B", None),
        ("r3", "orders", "2026-03-01", "CANCELED", "2026-03-02T02:00:00", False, 2, None, None),
        ("r4", "orders", "2026-03-01", "QUEUED", "2026-03-02T03:00:00", False, 0, None, None),
    ])
    f = O.run_facts(runs).first()
    assert (f.active_runs, f.failed_runs, f.successful_runs, f.replay_attempts) == (1, 2, 0, 2)
    assert (f.latest_failed_run_id, f.latest_failure_class) == ("r2", "B")
