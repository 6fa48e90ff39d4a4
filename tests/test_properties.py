"""Property tests (Hypothesis): operators against plain-Python models on generated rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.functions import parse_iso_timestamp
from ledgerlake.operators import merge

FEW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})")


def python_parse(text):
    """Independent model: the same layout, then Python's calendar and offset rules."""
    if text is None or not ISO.fullmatch(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if abs(value.utcoffset()) > dt.timedelta(hours=18):
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


near_iso = st.builds(
    lambda y, mo, d, h, mi, s, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
    st.integers(1990, 2040),
    st.integers(0, 13),
    st.integers(0, 32),
    st.integers(0, 25),
    st.integers(0, 60),
    st.integers(0, 60),
    st.sampled_from(["", ".5", ".123", ".123456", ".1234567"]),
    st.sampled_from(["Z", "+00:00", "+05:45", "-03:30", "+14:00", "+23:59", "", " "]),
)


@FEW
@given(st.lists(st.one_of(near_iso, st.text(max_size=12), st.none()), min_size=20, max_size=60))
def test_iso_parser_matches_python_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_iso_timestamp("s").alias("t")).collect()]
    assert got == [python_parse(t) for t in texts]


rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", None]), st.integers(0, 3)), max_size=12)


@FEW
@given(rows, rows)
def test_insert_only_merge_model(spark, target, source):
    t = spark.createDataFrame(target, "k string, v int")
    s = spark.createDataFrame(source, "k string, v int")
    got = Counter(map(tuple, merge.merge_insert_only(t, s, ["k"]).collect()))
    keys = {k for k, _ in target if k is not None}
    expected = Counter(target) + Counter(r for r in source if r[0] is None or r[0] not in keys)
    assert got == expected


@FEW
@given(rows, st.dictionaries(st.sampled_from(["a", "b", "c", "e"]), st.integers(0, 3), max_size=4))
def test_upsert_model(spark, target, source):
    unique_target = list({k: (k, v) for k, v in target if k is not None}.values())
    t = spark.createDataFrame(unique_target, "k string, v int")
    s = spark.createDataFrame(list(source.items()), "k string, v int")
    got = sorted(map(tuple, merge.merge_upsert(t, s, ["k"]).collect()))
    model = {k: v for k, v in unique_target}
    model.update(source)
    assert got == sorted(model.items())


# Made-up payment events: a few transactions over three days with redeliveries, NULL keys,
# equal event times and unparseable times.
event = st.tuples(
    st.sampled_from(["e1", "e2", "e3", "e4", "e5", "e6", None]),
    st.sampled_from(["t1", "t2", "t3", None]),
    st.sampled_from(["INITIATED", "COMPLETED", "FAILED", "REFUNDED", "CHARGEBACK"]),
    st.sampled_from(["2026-01-01T10:00:00Z", "2026-01-01T10:00:00+05:45", "2026-01-02T08:00:00Z", "bad", None]),
    st.sampled_from(["2026-01-01", "2026-01-02", "2026-01-03"]),
    st.integers(0, 2),
    st.sampled_from(["m-1", "m-2"]),
    st.sampled_from([10.0, 20.5, None]),
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=15))
def test_daily_load_backfill_and_state_agree(spark, events):
    from ledgerlake.payments import pipeline
    from ledgerlake.payments.log import event_log
    from ledgerlake.payments.state import current_state
    from ledgerlake.session import work_dir
    from ledgerlake.sources.payments import RAW_EVENT_SCHEMA

    rows = []
    for eid, txn, etype, ts, day, hour, merchant, amount in events:
        ingested = dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=dt.timezone.utc)
        rows.append((eid, txn, etype, ts, ingested, merchant, "c-1", amount, "NPR", "CARD", etype, None, None, day))
    raw = spark.createDataFrame(rows, RAW_EVENT_SCHEMA)
    expected = sorted(map(tuple, current_state(event_log(raw)).collect()), key=repr)
    daily = pipeline.daily_load(spark, raw, work_dir(spark, "prop_daily"), compact_every=2)
    assert sorted(map(tuple, daily.collect()), key=repr) == expected
    back = pipeline.backfill(spark, raw, work_dir(spark, "prop_backfill"))
    assert sorted(map(tuple, back.collect()), key=repr) == expected
