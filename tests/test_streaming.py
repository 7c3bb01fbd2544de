"""Event codecs and the streaming jobs over the order-event topic."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from support import data_dir
from tillroll.operators import events, reports
from tillroll.plans import events as plans
from tillroll.plans.events import LOG, land_topic
from tillroll.schemas import TOPIC
from tillroll.session import run_dir
from tillroll.sources.tables import table_path
from tillroll.streaming import counts, landing
from tillroll.streaming.subscribe import subscribe_events

VALID = {
    "event_ts": "2026-01-01T10:00:00.123456+00:00", "order_id": "O_1", "customer_id": "C_1",
    "event_type": "PAID", "amount": 12.5, "source": "generator",
}


def message_frame(spark, values):
    rows = [(0, i, dt.datetime(2026, 1, 1), b"O_1", None if v is None else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC)


def test_decode_and_conform_odd_messages(spark):
    # Made-up message values, one per odd case.
    values = [
        json.dumps(VALID),
        json.dumps({**VALID, "channel": "web", "note": "x" * 5000}),
        json.dumps({**VALID, "amount": "1.5"}),
        json.dumps({k: v for k, v in VALID.items() if k != "order_id"}),
        json.dumps({**VALID, "event_ts": "yesterday"}),
        json.dumps({**VALID, "event_type": "paid", "customer_id": None}),
        json.dumps(VALID)[:40],
        "",
        None,
        "[1, 2]",
        json.dumps(VALID) + " trailing",
        json.dumps(VALID) + json.dumps(VALID),
        json.dumps(VALID) + ", " + json.dumps(VALID),
    ]
    decoded = events.decode_events(message_frame(spark, values)).orderBy("msg_offset").collect()
    assert decoded[0].amount == 12.5 and decoded[0].event_ts == VALID["event_ts"]
    assert decoded[1].order_id == "O_1"
    assert decoded[2].amount is None and decoded[2].order_id == "O_1"
    assert decoded[3].order_id is None and decoded[3].event_type == "PAID"
    assert decoded[5].event_type == "paid" and decoded[5].customer_id is None
    for row in decoded[6:]:
        assert all(row[f] is None for f in ("event_ts", "order_id", "customer_id", "event_type", "amount", "source"))
    conformed = events.conform_events(events.decode_events(message_frame(spark, values))).orderBy("msg_offset").collect()
    assert [r.violation for r in conformed] == [
        None, None, None, "order_id", "event_ts", None, "event_ts", "event_ts", "event_ts", "event_ts", "event_ts",
        "event_ts", "event_ts",
    ]
    assert conformed[0].amount == Decimal("12.50")
    assert conformed[0].event_ts == dt.datetime(2026, 1, 1, 10, 0, 0, 123456)


@pytest.fixture(scope="module")
def landed(spark):
    topic = table_path(data_dir("sf0.001"), LOG)
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    target = land_topic(spark, topic, "test-landing")
    return topic, target, started, landing.landed_events(spark, target).collect()


def test_report_counts_over_landed_rows(spark, landed):
    _, target, _, rows = landed
    by_type = reports.event_type_counts(landing.landed_events(spark, target)).collect()
    assert Counter({r.event_type: r["count"] for r in by_type}) == Counter(r.event_type for r in rows)
    assert [r["count"] for r in by_type] == sorted((r["count"] for r in by_type), reverse=True)
    assert reports.event_count(landing.landed_events(spark, target)).first()["count"] == len(rows)


def uneven_topic(spark):
    """A made-up topic of eight partitions, one with most of the messages and gaps in its offsets."""
    rows = [(p, 3 * i, None, b"k", None) for p in range(8) for i in range(20 if p == 2 else p % 3)]
    path = f"{run_dir(spark, 'test-uneven')}/topic"
    spark.createDataFrame(rows, TOPIC).write.parquet(path)
    return path


def test_streaming_counts_equal_batch_counts(spark, landed):
    topic, _, _, rows = landed
    work = run_dir(spark, "test-counts")
    types = counts.event_type_counts_stream(subscribe_events(spark, topic, "earliest", f"{work}/c1", 1))
    counts.start_counts(types, f"{work}/s1", f"{work}/c1").awaitTermination()
    got = {r.event_type: r["count"] for r in counts.latest_snapshot(spark, f"{work}/s1", types.schema).collect()}
    assert got == dict(Counter(r.event_type for r in rows))
    total = counts.event_count_stream(subscribe_events(spark, topic, "earliest", f"{work}/c2"))
    counts.start_counts(total, f"{work}/s2", f"{work}/c2").awaitTermination()
    assert counts.latest_snapshot(spark, f"{work}/s2", total.schema).first()["count"] == len(rows)


_ISO = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?(Z|[+-]\d{2}:\d{2})?$", re.ASCII
)


def _py_instant(text):
    if text is None:
        return None
    m = _ISO.match(text.strip())
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or "")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone in (None, "Z"):
        return local
    hours, minutes = int(zone[1:3]), int(zone[4:6])
    if hours > 23 or minutes > 59:
        return None
    sign = -1 if zone[0] == "-" else 1
    return local - sign * dt.timedelta(hours=hours, minutes=minutes)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _py_conform(value):
    """The landing rules for one message value, written in plain Python."""
    fields = dict.fromkeys(("event_ts", "order_id", "customer_id", "event_type", "amount", "source"))
    try:
        obj = json.loads(bytes(value).decode("utf-8"), parse_constant=_reject_constant)
    except (TypeError, ValueError, UnicodeDecodeError):
        obj = None
    if isinstance(obj, dict):
        for name in ("event_ts", "order_id", "customer_id", "event_type", "source"):
            fields[name] = obj.get(name) if isinstance(obj.get(name), str) else None
        amount = obj.get("amount")
        fields["amount"] = float(amount) if isinstance(amount, (int, float)) and not isinstance(amount, bool) else None
    ts = _py_instant(fields["event_ts"])
    cents = None if fields["amount"] is None else Decimal(repr(fields["amount"])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    violation = next((n for n, v in (("event_ts", ts), ("order_id", fields["order_id"]), ("event_type", fields["event_type"])) if v is None), None)
    return (ts, fields["order_id"], fields["event_type"], cents, fields["customer_id"], fields["source"], violation)


def test_text_fields_with_other_values(spark):
    # Made-up values that a text field should not hold.
    values = ['{"order_id": 5, "source": {"a": [1]}, "amount": 1e400, "event_type": true}', '{"order_id": "a", "order_id": "b", "amount": "7"}']
    rows = events.decode_events(message_frame(spark, values)).orderBy("msg_offset").collect()
    assert [(r.order_id, r.source, r.amount, r.event_type) for r in rows] == [("5", '{"a":[1]}', None, "true"), ("b", None, None, None)]


def test_streaming_queries_on_an_empty_topic(spark):
    folder = run_dir(spark, "test-empty")
    spark.createDataFrame([], TOPIC).write.parquet(f"{folder}/{LOG}.parquet")
    for query in (plans.streaming_event_type_counts, plans.live_hourly_revenue, plans.replay_event_log):
        assert query(spark, folder).count() == 0
    assert [r["count"] for r in plans.streaming_event_count(spark, folder).collect()] == [0]


def test_counted_events_land_in_a_table_of_their_own(spark, landed):
    _, target, _, rows = landed
    got = {r.event_type: r["count"] for r in plans.streaming_event_type_counts(spark, data_dir("sf0.001")).collect()}
    assert got == dict(Counter(r.event_type for r in rows))
    assert landing.landed_events(spark, landing.LandingTarget(table="counted_events")).count() == len(rows)
    assert landing.landed_events(spark, target).count() == len(rows)
