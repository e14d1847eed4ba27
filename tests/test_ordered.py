"""The skew-safe per-key helpers against brute force, on small rows made up
for the test.

Tiny buckets make every key span many buckets, some of them empty, so the
carry from one bucket to the next is exercised.
"""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from driftwood.operators.ordered import gap_sessions, with_previous
from helpers import bag, spark_bag

T0 = dt.datetime(2026, 3, 2)
SCHEMA = "k string, ts timestamp, seq bigint, v string"


def brute_previous(rows):
    out, last = [], {}
    for k, ts, seq, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        out.append((k, ts, seq, v, last.get(k)))
        last[k] = v
    return out


def brute_sessions(rows, gap):
    out = []
    by_key = {}
    for k, ts, _, _ in rows:
        by_key.setdefault(k, []).append(ts)
    for k, times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        out.append((k, start, prev, n))
    return out


_rows = st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(0, 3000),
                           st.sampled_from(["1.0", "1.1", "1.10"])), min_size=1, max_size=40)


def _frame(spark, raw):
    rows = [(k, T0 + dt.timedelta(milliseconds=ms * 100), i, v) for i, (k, ms, v) in enumerate(raw)]
    return rows, spark.createDataFrame(rows, SCHEMA)


@settings(max_examples=20, deadline=None)
@given(_rows)
def test_with_previous_equals_window(spark, raw):
    rows, df = _frame(spark, raw)
    got = with_previous(df, "k", "ts", ["seq"], "v", "prev", bucket_seconds=1)
    assert spark_bag(got.select("k", "ts", "seq", "v", "prev")) == bag(brute_previous(rows))


@settings(max_examples=20, deadline=None)
@given(_rows, st.sampled_from([1, 5, 30]))
def test_gap_sessions_equal_brute_force(spark, raw, gap_seconds):
    rows, df = _frame(spark, raw)
    got = gap_sessions(df, "k", "ts", gap_seconds, bucket_seconds=2)
    want = brute_sessions(rows, dt.timedelta(seconds=gap_seconds))
    assert spark_bag(got.select("k", "run_start", "run_end", "rows")) == bag(want)


def test_gap_of_exactly_the_idle_time_keeps_the_run(spark):
    rows = [("a", T0, 1, "x"), ("a", T0 + dt.timedelta(minutes=6), 2, "x"),
            ("a", T0 + dt.timedelta(minutes=12, microseconds=1), 3, "x")]
    got = gap_sessions(spark.createDataFrame(rows, SCHEMA), "k", "ts", 360, bucket_seconds=60)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", T0, T0 + dt.timedelta(minutes=6), 2),
        ("a", T0 + dt.timedelta(minutes=12, microseconds=1),
         T0 + dt.timedelta(minutes=12, microseconds=1), 1)]
