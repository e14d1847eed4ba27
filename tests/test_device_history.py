"""Device histories, roll-outs and delays against plain Python, over the odd
tables and over made-up reports that arrive late."""

import collections
import datetime as dt
import json
import math
import random

import pytest

from driftwood.functions.reports import classify_report
from driftwood.operators import devices as dev
from driftwood.plans import device_reports, device_streams
from driftwood.sources.tables import DEVICE_TABLE_SCHEMA, TOPIC_SCHEMA, read_landing_stream
from driftwood.streaming.history import DeviceHistory
from helpers import bag, distinct_records, norm, spark_bag, table_rows

T0 = dt.datetime(2026, 3, 2, 23, 0, 0)


def valid_reports(rows):
    """``(timestamp, partition, offset), din, type, version, sent`` in arrival order."""
    found = []
    for r in distinct_records(rows):
        reason, din, kind, version = classify_report(r["value"])
        if reason is None:
            place = norm(r["timestamp"]), r["partition"], r["offset"]
            found.append((place, din, kind, version, int(json.loads(r["value"])["timestamp"])))
    return sorted(found)


def history(table, reports):
    periods = {r["din"]: [[r["device_type"], r["device_version"], None]] for r in table}
    for (at, _, _), din, kind, version, _ in reports:
        known = periods.setdefault(din, [])
        if not known or known[-1][:2] != [kind, version]:
            known.append([kind, version, at])
    return bag((din, *period, following) for din, known in periods.items()
               for period, following in zip(known, [p[2] for p in known[1:]] + [None]))


def test_history_of_the_odd_table(spark, odd_dir):
    want = history(table_rows(odd_dir, "device_info"), valid_reports(table_rows(odd_dir, "device_messages")))
    assert spark_bag(device_streams.device_history_load(spark, odd_dir)) == want


@pytest.mark.parametrize("seed", [1, 2])
def test_late_reports_split_periods(spark, odd_dir, scratch, seed):
    """Made-up reports over two days arrive in four batches, in any order and partly twice."""
    dice = random.Random(seed)
    table = table_rows(odd_dir, "device_info")
    names = ["new", table[0]["din"]]
    rows = [(None, json.dumps({"din": dice.choice(names), "type": "lamp", "version": dice.choice("1112"), "timestamp": 0}),
             "t", 0, k, T0 + dt.timedelta(seconds=dice.choice([20, 3000]) * (k // 2)), 0, []) for k in range(60)]
    arrivals = rows[::2] + rows[1::2]
    for start in range(0, 60, 15):
        arrived = arrivals[:start + 15]
        (spark.createDataFrame(arrived[-18:], TOPIC_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{scratch}/landing"))
        got = device_streams.device_history_load(
            spark, odd_dir, source=read_landing_stream(spark, f"{scratch}/landing", TOPIC_SCHEMA), run=f"{scratch}/run")
        columns = spark.createDataFrame([], TOPIC_SCHEMA).columns
        assert spark_bag(got) == history(table, valid_reports(dict(zip(columns, r)) for r in arrived))


def test_first_batch_does_not_look_for_split_periods(spark, scratch, monkeypatch):
    """Made-up reports, with empty and missing fields."""
    looked, frame = [], type(spark.range(0))
    is_empty = frame.isEmpty
    monkeypatch.setattr(frame, "isEmpty", lambda self: looked.append(self) or is_empty(self))
    table = DeviceHistory(f"{scratch}/history")
    table.initialize(spark.createDataFrame([("a", "lamp", "1")], DEVICE_TABLE_SCHEMA))
    rows = [("a", "lamp", "1", 0), ("a", None, "1", 4), ("a", None, "1", 70), ("a", "lamp", "1", 90), ("", None, "", 5)]
    reports = [(*row[:3], T0 + dt.timedelta(seconds=row[3]), 0, row[3]) for row in rows]
    table.merge(spark.createDataFrame(reports, f"{DEVICE_TABLE_SCHEMA}, timestamp TIMESTAMP, partition INT, offset BIGINT"), 0)
    assert not looked
    assert spark_bag(table.read(spark)) == history(
        [{"din": "a", "device_type": "lamp", "device_version": "1"}],
        [((at, part, place), din, kind, version, 0) for din, kind, version, at, part, place in reports])


def test_rollout(spark, odd_dir):
    reports = valid_reports(table_rows(odd_dir, "device_messages"))
    days, now, want = sorted({r[0][0].date() for r in reports}), {}, {}
    for day in days:
        now |= {din: (kind, version) for (at, _, _), din, kind, version, _ in reports if at.date() == day}
        want |= {(day, *what): n for what, n in collections.Counter(now.values()).items()}
    got = device_reports.device_version_rollout_daily(spark, odd_dir).collect()
    assert len(got) == len(want) and {tuple(r)[:3]: r.devices for r in got} == want


def test_rollout_of_silent_devices(spark):
    """Made-up reports: one device is silent on the second day, the other moves
    to a new version on the third reported day, after a day without any report."""
    rows = [("a", 0, "1"), ("b", 0, "1"), ("b", 1, "1"), ("b", 3, "2")]
    df = spark.createDataFrame([("t", 0, k, T0 + dt.timedelta(days=day), din, "lamp", version)
                                for k, (din, day, version) in enumerate(rows)],
                               "topic string, partition int, offset long, timestamp timestamp, din string, type string, version string")
    got = sorted((r.day.day, r.version, r.devices) for r in dev.version_rollout_daily(df).collect())
    assert got == [(2, "1", 2), (3, "1", 2), (5, "1", 1), (5, "2", 1)]
    assert dev.version_rollout_daily(df.limit(0)).collect() == []


def delays(reports):
    groups = collections.defaultdict(list)
    for (at, _, _), _, kind, _, sent in reports:
        millis = (at - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
        groups[at.replace(minute=0, second=0, microsecond=0), kind].append(millis - sent)
    return bag((*group, len(d), *(float(sorted(d)[math.ceil(len(d) * p / 100) - 1]) for p in (50, 95)))
               for group, d in groups.items())


def test_delays(spark, odd_dir):
    want = delays(valid_reports(table_rows(odd_dir, "device_messages")))
    assert spark_bag(device_reports.device_report_delay_hourly(spark, odd_dir)) == want


def test_delays_of_clocks_that_are_far_off(spark):
    """Made-up reports whose clocks show any 64-bit number."""
    dice = random.Random(3)
    reports = [((T0 + dt.timedelta(milliseconds=dice.randrange(10**7)), 0, k), "d", dice.choice("ab"), "1",
                dice.choice([0, -2**63, 2**63 - 1, dice.randrange(10**6), dice.randrange(10**12)])) for k in range(300)]
    df = spark.createDataFrame([(at, kind, sent) for (at, _, _), _, kind, _, sent in reports],
                               "timestamp timestamp, type string, sent long")
    assert spark_bag(dev.report_delay_hourly(df)) == delays(reports)
