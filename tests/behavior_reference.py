"""Plain-Python statement of the behaviour-stream rules, used as the test oracle.

Processes messages one by one in arrival order, exactly as the rules read:
validity, dedup by event id with a 24 h gap since the last kept copy, the
watermark of each arrival, too-late views and 5-minute window counts.
"""

from __future__ import annotations

import datetime as dt
import json
import re

ZONED = re.compile(r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|z|[+-]\d{2}:?\d{2})\s*$")
UTC = dt.timezone.utc


def parse_time(text):
    if not isinstance(text, str) or not ZONED.match(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.strip().replace("Z", "+00:00").replace("z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        return None
    t = t.astimezone(UTC)
    return t.replace(microsecond=(t.microsecond // 1000) * 1000)


def valid_event(value):
    try:
        m = json.loads(value)
    except (TypeError, ValueError):
        return None
    if not isinstance(m, dict):
        return None
    eid, name = m.get("event_id"), m.get("event_name")
    if not isinstance(eid, str) or not eid.strip() or not isinstance(name, str) or not name.strip():
        return None
    t = parse_time(m.get("event_time"))
    if t is None:
        return None
    item = m.get("item_id")
    return {"event_id": eid.strip(), "event_name": name.strip(), "item_id": item if isinstance(item, str) else "",
            "event_time": t}


def run(rows):
    """rows: (value, broker_time aware datetime, partition, offset). Returns the final tables."""
    rows = sorted(rows, key=lambda r: (r[1], r[2], r[3]))
    max_time = None
    last_kept = {}
    canonical = {}
    windows = {}
    late = set()
    for value, broker, part, off in rows:
        e = valid_event(value)
        if e is None:
            continue
        watermark = None if max_time is None else max_time - dt.timedelta(seconds=120)
        prev = last_kept.get(e["event_id"])
        keep = prev is None or broker - prev >= dt.timedelta(hours=24)
        if keep:
            last_kept[e["event_id"]] = broker
            canonical[e["event_id"]] = value
            if e["event_name"] == "product_view" and e["item_id"] != "":
                t = e["event_time"]
                start = t.replace(minute=t.minute - t.minute % 5, second=0, microsecond=0)
                end = start + dt.timedelta(minutes=5)
                if watermark is not None and end + dt.timedelta(seconds=300) <= watermark:
                    late.add((e["event_id"], broker))
                else:
                    windows[(e["item_id"], start)] = windows.get((e["item_id"], start), 0) + 1
        max_time = e["event_time"] if max_time is None else max(max_time, e["event_time"])
    return canonical, windows, late
