"""Ledger audit, repeated loads, table layout and changelog stream on made-up rows that break each rule."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlake.plans import checks
from orderlake.plans.knowledge import chunk_documents
from orderlake.plans.layout import layout_report, write_mart
from orderlake.plans.ledger import version_ledger_audit
from orderlake.session import new_run_dir
from orderlake.streaming import changelog
from tests.payloads import RAW_SCHEMA, line, order, row, transaction


def _doc(doc_id, version, status="ACTIVE", day=1, body="# Returns\n\nWithin thirty days."):
    return (doc_id, doc_id, "ops", "CANONICAL", status, ["tenant:all"], "team", version, dt.datetime(2026, 1, day), body)


def test_ledger_audit_names_each_broken_rule(spark):
    docs = spark.createDataFrame([
        _doc("fine", "v1", "RETIRED"), _doc("fine", "v2", day=2), _doc("two-active", "v1"), _doc("two-active", "v2", day=2),
        _doc("none-active", "v1", "RETIRED"), _doc("gap", "v1", "RETIRED"), _doc("gap", "v3", day=3),
        _doc("back-in-time", "v1", "RETIRED", day=5), _doc("back-in-time", "v2", day=2), _doc("changed", "v1"), _doc("unindexed", "v1"),
    ], "doc_id string, title string, domain string, authority string, status string, scopes array<string>, owner string, "
       "version string, updated_at timestamp, body string")
    chunks, _ = chunk_documents(docs)
    stored = [(r.doc_id, r.chunk_id, "other words" if r.doc_id == "changed" else r.content)
              for r in chunks.collect() if r.doc_id != "unindexed"] + [("gone", "gone#c0001", "old")]
    index = spark.createDataFrame(stored, "doc_id string, chunk_id string, content string")
    found = {(r.doc_id, r.check) for r in version_ledger_audit(docs, index).collect()}
    assert found >= {("two-active", "multiple_active_versions"), ("none-active", "no_active_version"),
                     ("gap", "supersedes_missing_version"), ("back-in-time", "effective_date_regression"),
                     ("changed", "content_drift"), ("unindexed", "active_not_indexed"), ("gone", "indexed_without_active_version")}
    assert not {check for doc, check in found if doc == "fine"}


@pytest.fixture(scope="module")
def raw(spark):
    docs = [order(oid="A", lines=[line(lid="L1"), line(lid="L2")], transactions=[transaction()]),
            order(oid="A", updated="2026-03-02T10:00:00Z", total="90.00", lines=[line(lid="L1"), line(lid="L2")]), order(oid="B")]
    return spark.createDataFrame([row(d, "2026-03-05T00:00:00Z") for d in docs], RAW_SCHEMA)


def test_second_load_changes_no_version(spark, raw):
    counts = {r.table_name: (r.row_count, r.key_count, r.duplicate_versions) for r in checks.table_row_counts(raw).collect()}
    assert len(counts) == 10
    assert (counts["orders"], counts["order_items"], counts["transactions"], counts["refunds"]) == ((3, 2, 0), (2, 2, 0), (1, 1, 0), (0, 0, 0))


def test_repeated_versions_are_found(spark, raw, monkeypatch):
    monkeypatch.setattr(checks, "merge_versions", lambda old, new, key, business: old.unionByName(new))  # a merge that only appends
    day = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    found = checks.version_idempotency_check(raw, day, day + dt.timedelta(days=1)).collect()
    assert [(r.key_value, r.copies) for r in found if r.table_name == "orders"] == [("A", 2)]


def test_layout_report_shows_pruning(spark):
    rows = spark.createDataFrame([(str(n), dt.datetime(2026, 3, 1 + n % 3)) for n in range(30)], "order_id string, order_time timestamp")
    path = new_run_dir(spark, "layout")
    write_mart(rows, path, "order_time", ["order_id"])
    found = layout_report(spark, {"orders": path}).first()
    assert (found.row_count, found.partition_count, found.probe_day) == (30, 3, dt.date(2026, 3, 3))
    assert found.prunes_files and found.plan_has_partition_filter and found.files_scanned_for_day < found.file_count


def test_changelog_stream_keeps_the_last_change(spark):
    def change(item, seq, op="u"):
        return (item, "s", f"name {seq}", "b", "c", "d", None, "ACTIVE", None, seq, op, None)

    schema = changelog.ITEM_SCHEMA + changelog.CHANGE_TAIL
    sink = changelog.ChangelogSink(spark, new_run_dir(spark, "changes"), "item_id", changelog.ITEM_COLUMNS, changelog.ITEM_SCHEMA)
    # The second delivery brings an older change, and one for an item that was deleted later on.
    for n, changes in enumerate([[change("i", 3), change("j", 5, "d")], [change("i", 2), change("j", 4), change("k", 1)]]):
        sink.process_batch(spark.createDataFrame(changes, schema), n)
    assert {(r.item_id, r.item_name) for r in sink.current().collect()} == {("i", "name 3"), ("k", "name 1")}
