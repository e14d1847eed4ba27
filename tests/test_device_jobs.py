"""Device jobs against brute-force Python over the odd tables."""

import collections
import datetime as dt
import json

import pytest

from driftwood.functions.reports import classify_report
from driftwood.operators import devices as dev
from driftwood.plans import device_reports as q
from helpers import bag, distinct_records, spark_bag, table_rows

JAVA_WS = set(chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x1680,
                               *range(0x2000, 0x2007), *range(0x2008, 0x200B),
                               0x2028, 0x2029, 0x205F, 0x3000])


def is_blank(v):
    return v is None or all(c in JAVA_WS for c in v)


@pytest.fixture(scope="module")
def records(odd_dir):
    out = []
    for r in distinct_records(table_rows(odd_dir, "device_messages")):
        r = dict(r)
        r["report"] = classify_report(r["value"])
        out.append(r)
    return out


def key(r):
    return (r["topic"], r["partition"], r["offset"])


def valid(records):
    return [r for r in records if r["report"][0] is None]


def test_filter_not_blank(spark, odd_dir, records):
    want = bag((*key(r), r["value"]) for r in records if not is_blank(r["value"]))
    assert spark_bag(q.filter_not_blank(spark, odd_dir)) == want


def test_validate_and_extract(spark, odd_dir, records):
    assert spark_bag(q.validate_device_reports(spark, odd_dir)) == bag(
        (*key(r), r["report"][0]) for r in records)
    assert spark_bag(q.extract_device_reports(spark, odd_dir)) == bag(
        (*key(r), *r["report"][1:]) for r in valid(records))


def test_render_and_encode(spark, odd_dir, records):
    good = [r for r in valid(records) if not is_blank(r["value"])]
    assert spark_bag(q.render_device_info(spark, odd_dir)) == bag(
        (*key(r), f"{r['report'][1]} : {r['report'][2]}:{r['report'][3]}") for r in good)
    rows = q.encode_device_records(spark, odd_dir).collect()
    assert len(rows) == len(good)
    by_key = {key(r): r["report"] for r in good}
    for row in rows:
        fields = by_key[(row.topic, row.partition, row.offset)][1:]
        assert (row.din, row.device_type, row.device_version) == fields
        decoded = json.loads(bytes(row.message).decode("utf-8"))
        assert (decoded["din"], decoded["device_type"], decoded["device_version"]) == fields


def test_reject_counts_hourly(spark, odd_dir, records):
    counts = collections.Counter(
        (r["timestamp"].replace(minute=0, second=0, microsecond=0), r["report"][0])
        for r in records if r["report"][0] is not None)
    assert spark_bag(q.reject_counts_hourly(spark, odd_dir)) == bag(
        (*k, n) for k, n in counts.items())


def arrival(r):
    return (r["timestamp"], r["partition"], r["offset"], r["topic"])


def test_latest_report_per_device(spark, odd_dir, records):
    best = {}
    for r in valid(records):
        din = r["report"][1]
        if din not in best or arrival(r) > arrival(best[din]):
            best[din] = r
    want = bag((d, r["report"][2], r["report"][3], r["partition"], r["offset"], r["timestamp"])
               for d, r in best.items())
    assert spark_bag(q.latest_report_per_device(spark, odd_dir)) == want


def test_device_version_changelog(spark, odd_dir, records):
    per = collections.defaultdict(list)
    for r in valid(records):
        per[r["report"][1]].append(r)
    want = []
    for din, rows in per.items():
        prev = None
        for r in sorted(rows, key=arrival):
            if prev is None or prev != r["report"][3]:
                want.append((*key(r), din, r["timestamp"], prev, r["report"][3]))
            prev = r["report"][3]
    assert spark_bag(q.device_version_changelog(spark, odd_dir)) == bag(want)


def test_device_type_sliding_counts(spark, odd_dir, records):
    counts = collections.Counter()
    for r in valid(records):
        second = r["timestamp"].replace(microsecond=0)
        for k in range(5):
            start = second - dt.timedelta(seconds=k)
            counts[(start, start + dt.timedelta(seconds=5), r["report"][2])] += 1
    assert spark_bag(q.device_type_sliding_counts(spark, odd_dir)) == bag(
        (*k, n) for k, n in counts.items())


def test_device_report_runs(spark, odd_dir, records):
    per = collections.defaultdict(list)
    for r in valid(records):
        per[r["report"][1]].append(r["timestamp"])
    want = []
    for din, times in per.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > dt.timedelta(minutes=6):
                want.append((din, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        want.append((din, start, prev, n))
    assert spark_bag(q.device_report_runs(spark, odd_dir)) == bag(want)
    counts = collections.Counter(r["report"][1] for r in valid(records))
    assert spark_bag(q.device_report_counts(spark, odd_dir)) == bag(counts.items())


def test_approx_distinct_devices_hourly(spark, odd_dir, records):
    exact = collections.defaultdict(set)
    for r in valid(records):
        exact[r["timestamp"].replace(minute=0, second=0, microsecond=0)].add(r["report"][1])
    got = {r.hour: r.devices for r in q.approx_distinct_devices_hourly(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for hour, dins in exact.items():
        assert abs(got[hour] - len(dins)) <= 0.1 * len(dins)


def test_device_table_drift(spark, odd_dir, records):
    best = {}
    for r in valid(records):
        din = r["report"][1]
        if din not in best or arrival(r) > arrival(best[din]):
            best[din] = r
    table = {r["din"]: (r["device_type"], r["device_version"]) for r in table_rows(odd_dir, "device_info")}
    want = []
    for din in set(best) | set(table):
        rep = best.get(din)
        reported = tuple(rep["report"][2:4]) if rep else (None, None)
        held = table.get(din, (None, None))
        if rep is None:
            status = "silent"
        elif din not in table:
            status = "unregistered"
        else:
            status = "current" if held == reported else "stale"
        want.append((din, status, held[0], reported[0], held[1], reported[1], rep["timestamp"] if rep else None))
    assert spark_bag(q.device_table_drift(spark, odd_dir)) == bag(want)


def test_a_changed_type_alone_makes_a_device_row_stale(spark):
    latest = spark.createDataFrame([("A", "valve", "2", 1), ("B", "pump", "2", 1)],
                                   "din string, device_type string, device_version string, last_ts long")
    table = spark.createDataFrame([("A", "VALVE", "2"), ("B", "pump", "2")],
                                  "din string, device_type string, device_version string")
    assert {(r.din, r.status) for r in dev.device_table_drift(latest, table).collect()} == {
        ("A", "stale"), ("B", "current")}


def test_quarantine_summary(spark, odd_dir, records):
    groups = collections.defaultdict(list)
    for r in records:
        if r["report"][0] is not None:
            producer = r["key"].decode("utf-8") if r["key"] is not None else None
            groups[(producer, r["report"][0])].append(r["timestamp"])
    want = bag((p, reason, len(ts), min(ts), max(ts)) for (p, reason), ts in groups.items())
    assert spark_bag(q.quarantine_summary(spark, odd_dir)) == want
