"""Streams over several micro-batches: changelogs, expiry, replays, resume.

Inputs are small made-up topic records written by the tests into a landing
folder, one parquet file per arrival.
"""

import collections
import datetime as dt
import time

import pytest

from driftwood.operators import devices as dev
from driftwood.plans import device_streams
from driftwood.plans.device_streams import load_topic_increment, read_archive
from driftwood.sinks.live import LiveTable
from driftwood.sinks.tables import FileDeviceTable, latest_report_rows
from driftwood.sources.tables import TOPIC_SCHEMA, read_landing_stream
from driftwood.streaming.runner import run_with_restarts, start_query

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def record(offset, din, seconds, version="1.0", partition=0):
    value = (f'{{"din":"{din}","type":"lamp","version":"{version}",'
             f'"timestamp":{offset}}}')
    return (din.encode(), value, "t", partition, offset, T0 + dt.timedelta(seconds=seconds), 0, [])


def land(spark, folder, rows):
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run_job(spark, job, scratch, rows, **options):
    """Land rows as one more arrival and run a job on what has arrived."""
    land(spark, f"{scratch}/landing", rows)
    source = read_landing_stream(spark, f"{scratch}/landing", TOPIC_SCHEMA)
    return job(spark, None, source=source, run=f"{scratch}/run", **options)


def folded(changes, columns):
    """The rows that changes leave: added more often than taken out."""
    rows = collections.Counter()
    for r in changes.collect():
        rows[tuple(r[c] for c in columns)] += 1 if r.is_add else -1
    assert set(rows.values()) <= {0, 1}
    return {row for row, n in rows.items() if n}


def test_count_changelog_retracts_then_adds(spark, scratch):
    job = device_streams.device_report_count_changelog
    run_job(spark, job, scratch, [record(1, "a", 0), record(2, "a", 1), (None, "oops", "t", 0, 9, T0, 0, [])])
    got = run_job(spark, job, scratch, [record(3, "a", 2), record(2, "a", 1)])
    assert [tuple(r) for r in got.collect()] == [("a", 3)]
    log = LiveTable(f"{scratch}/run/counts", device_streams.COUNTS_SCHEMA, ["din"]).changes(spark)
    rows = sorted((r.batch, r.is_add, r.din, r.reports) for r in log.collect())
    assert rows == [(0, True, "a", 2), (1, False, "a", 2), (1, True, "a", 3)]
    assert folded(log, ["din", "reports"]) == {("a", 3)}
    printed = spark.read.text(f"{scratch}/run/printed/run=*/batch=*").collect()
    assert sorted(r.value for r in printed) == ["(false,a,2)", "(true,a,2)", "(true,a,3)"]
    aside = spark.read.parquet(f"{scratch}/run/quarantine/run=*/batch=*").collect()
    assert [(r.offset, r.reason) for r in aside] == [(9, "malformed_json")]


def test_expiring_runs_across_batches(spark, scratch):
    """A report that comes nine hours late still gets, joins or connects runs."""
    job = device_streams.device_report_count_expiring
    run_job(spark, job, scratch, [record(1, "a", 0), record(2, "a", 100)])
    run_job(spark, job, scratch, [record(3, "a", 1000), record(4, "b", 40_000)])
    run_job(spark, job, scratch, [record(5, "a", 460)])  # exactly 6 minutes after 100 s
    run_job(spark, job, scratch, [record(6, "c", 7200), record(7, "a", 5000)])
    got = run_job(spark, job, scratch, [record(8, "a", 800)])  # 340 s after one run, 200 s before the next
    at = [T0 + dt.timedelta(seconds=x) for x in (0, 1000, 5000, 7200, 40_000)]
    want = {("a", at[0], at[1], 5), ("a", at[2], at[2], 1), ("b", at[4], at[4], 1), ("c", at[3], at[3], 1)}
    assert {(r.din, r.run_start, r.run_end, r.reports) for r in got.collect()} == want and got.count() == 4
    columns = ["din", "run_start", "run_end", "reports"]
    log = LiveTable(f"{scratch}/run/runs", device_streams.RUNS_SCHEMA, ["din", "run_start"]).changes(spark)
    assert folded(log, columns) == want


def test_upsert_keeps_last_report_and_ignores_replays(spark, scratch):
    table = FileDeviceTable(f"{scratch}/devices")
    table.initialize(spark.createDataFrame([("d3", "old", "0.1")],
                                           "din string, device_type string, device_version string"))
    schema = "din string, timestamp timestamp, partition int, offset bigint, device_type string, device_version string"

    def batch(rows):
        df = spark.createDataFrame([(d, T0 + dt.timedelta(seconds=s), 0, s, "lamp", v)
                                    for s, d, v in rows], schema)
        return latest_report_rows(df, "din", ["timestamp", "partition", "offset"],
                              ["device_type", "device_version"])

    table.upsert_batch(batch([(1, "d1", "1.0"), (2, "d2", "1.0"), (3, "d1", "1.1")]), 0)
    table.upsert_batch(batch([(4, "d2", "0.9")]), 1)
    first = sorted(tuple(r) for r in table.read(spark).collect())
    table.upsert_batch(batch([(4, "d2", "0.9")]), 1)
    table.upsert_batch(batch([(0, "d1", "0.5")]), 2)  # an older report arriving late
    again = sorted(tuple(r) for r in table.read(spark).collect())
    assert first == again == [("d1", "lamp", "1.1"), ("d2", "lamp", "0.9"), ("d3", "old", "0.1")]


def test_incremental_load_lands_each_record_once(spark, scratch):
    landing, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    land(spark, landing, [record(1, "a", 0), record(2, "b", 3600), record(2, "b", 3600)])
    load_topic_increment(spark, read_landing_stream(spark, landing, TOPIC_SCHEMA), table, ck)
    land(spark, landing, [record(3, "a", 7200), record(1, "a", 0)])  # a replayed copy
    load_topic_increment(spark, read_landing_stream(spark, landing, TOPIC_SCHEMA), table, ck)
    rows = read_archive(spark, table).select("offset", "bucket").collect()
    assert sorted((r.offset, r.bucket) for r in rows) == [
        (1, "2026-03-02--00"), (2, "2026-03-02--01"), (3, "2026-03-02--02")]


def test_fail_mode_stops_on_invalid_report(spark, scratch):
    landing = f"{scratch}/landing"
    rows = [record(1, "a", 0), (None, '{"din":"x"}', "t", 0, 2, T0, 0, [])]
    land(spark, landing, rows)
    df = spark.read.schema(TOPIC_SCHEMA).parquet(landing)
    with pytest.raises(Exception, match="invalid device report"):
        dev.valid_reports(df, on_error="fail").collect()
    assert dev.valid_reports(df, on_error="quarantine").count() == 1


def test_quarantine_side_output(spark):
    df = spark.createDataFrame([record(1, "a", 0), (None, "[1]", "t", 0, 2, T0, 0, [])], TOPIC_SCHEMA)
    rejects = dev.rejected_reports(dev.with_report(df)).select("offset", "reason").collect()
    assert [(r.offset, r.reason) for r in rejects] == [(2, "malformed_json")]


def test_stateful_streams_equal_batch_results(spark, odd_dir):
    from driftwood.plans import device_reports, device_streams

    def same(a, b):
        return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

    assert same(device_streams.device_report_count_expiring(spark, odd_dir),
                device_reports.device_report_runs(spark, odd_dir))
    assert same(device_streams.device_report_count_changelog(spark, odd_dir),
                device_reports.device_report_counts(spark, odd_dir))


def test_relay_takes_any_topic_stream(spark, scratch):
    from driftwood.plans.device_streams import device_topic_relay_timestamped
    landing = f"{scratch}/landing"
    land(spark, landing, [record(1, "a", 0, "1.10"), record(2, "b", 5),
                          (None, " ", "t", 0, 3, T0, 0, [])])
    out = device_topic_relay_timestamped(
        spark, None, source=read_landing_stream(spark, landing, TOPIC_SCHEMA), dedupe=False)
    rows = sorted((r.din, r.device_version, r.source_ts) for r in out.collect())
    assert rows == [("a", "1.10", T0), ("b", "1.0", T0 + dt.timedelta(seconds=5))]


def test_any_sql_stays_current(spark, scratch):
    """Order, limit and distinct counts give the batch answer after every arrival."""
    sql = ("SELECT din, COUNT(DISTINCT version) AS versions, COUNT(*) AS n FROM device_reports "
           "GROUP BY din ORDER BY n DESC, din LIMIT 2")
    job = device_streams.device_view_sql
    first = [record(1, "a", 0), record(2, "b", 1), record(3, "b", 2, "2.0"), record(4, "c", 3)]
    assert [tuple(r) for r in run_job(spark, job, scratch, first, sql=sql).collect()] == [("b", 2, 2), ("a", 1, 1)]
    more = [record(n, "c", n) for n in range(5, 12)] + [record(4, "c", 3)]
    assert sorted(map(tuple, run_job(spark, job, scratch, more, sql=sql).collect())) == [("b", 2, 2), ("c", 1, 8)]
    printed = spark.read.text(f"{scratch}/run/printed/run=*/batch=1").collect()
    assert sorted(r.value for r in printed) == ["(false,a,1,1)", "(true,c,1,8)"]


def test_view_repeats_common_tuples_exactly(spark):
    tuples = spark.createDataFrame([("a", "t", "1", n) for n in (1, 9999, 10_000, 10_001, 25_000)],
                                   "din string, type string, version string, copies long")
    assert device_streams._view_answer(tuples, "SELECT COUNT(*) AS n FROM device_reports").first().n == 55_001


def test_busiest_devices(spark, odd_dir):
    from driftwood.plans import device_reports
    rows = device_reports.extract_device_reports(spark, odd_dir).collect()
    counts = collections.Counter(r.din for r in rows)
    versions = collections.defaultdict(set)
    for r in rows:
        versions[r.din].add(r.version)
    top = sorted(counts, key=lambda din: (-counts[din], din))[:100]
    got = device_streams.device_sql_busiest(spark, odd_dir).collect()
    assert sorted(map(tuple, got)) == [(k + 1, din, counts[din], len(versions[din])) for k, din in enumerate(top)]


def test_two_loads_into_one_target_keep_both(spark, scratch):
    from driftwood.plans.document_jobs import access_log_collection_load
    from driftwood.sinks.documents import DocumentCollection
    from driftwood.sinks.topic import TopicTarget
    from driftwood.sources.tables import ACCESS_LOG_SCHEMA
    target, table = TopicTarget("t", landing=f"{scratch}/topic"), FileDeviceTable(f"{scratch}/devices")
    docs = DocumentCollection(f"{scratch}/docs")
    for k in (1, 2):
        rows = [record(k, "a", k), record(10 + k, f"d{k}", k)]
        got = run_job(spark, device_streams.device_store_fanout, f"{scratch}/{k}", rows, target=target, table=table)
        spark.createDataFrame([("ip", "t", str(k), None, None)], ACCESS_LOG_SCHEMA).write.parquet(f"{scratch}/log{k}")
        access_log_collection_load(spark, None, target=docs,
                                   source=read_landing_stream(spark, f"{scratch}/log{k}", ACCESS_LOG_SCHEMA))
    assert sorted(map(tuple, got.collect())) == [("a", 2, 2, "lamp", "1.0"), ("d1", 1, 1, "lamp", "1.0"),
                                                 ("d2", 1, 1, "lamp", "1.0")]
    assert sorted(r.CourseID for r in docs.read_inserted(spark, ACCESS_LOG_SCHEMA).collect()) == ["1", "2"]


def test_a_continuous_job_can_be_stopped_and_started_again(spark, scratch):
    from driftwood.streaming.runner import start_job

    def start():
        source = read_landing_stream(spark, f"{scratch}/landing", TOPIC_SCHEMA)
        return start_job(device_streams.device_report_count_changelog, spark, None, run=f"{scratch}/run",
                         trigger="100 milliseconds", source=source)

    def wait(job, rows):
        deadline = time.monotonic() + 60
        while sum(p["numInputRows"] for q in job.queries for p in q.recentProgress) < rows:
            assert time.monotonic() < deadline
            time.sleep(0.1)
        return [tuple(r) for r in job.stop().collect()]

    land(spark, f"{scratch}/landing", [record(1, "a", 0)])
    assert wait(start(), 1) == [("a", 1)]
    land(spark, f"{scratch}/landing", [record(2, "a", 1)])
    assert wait(start(), 1) == [("a", 2)]


def test_a_replayed_batch_changes_nothing(spark, scratch):
    from driftwood.sinks.live import added
    table = LiveTable(f"{scratch}/t", "k STRING, n BIGINT", ["k"])
    rows = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, n long, part string")
    for batch_id in (0, 0, 1, 1):
        table.upsert(rows, batch_id, added("n"))
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 2, "x"), ("b", 4, "y")]
    gone = table.read(spark).where("k = 'a'").selectExpr("false AS is_add", "*")
    table.apply(spark, 2, lambda: gone)
    assert [r.k for r in table.read(spark).collect()] == ["b"]


def test_a_neighbouring_table_is_not_read(spark, odd_dir, scratch):
    from driftwood.plans.document_jobs import access_log_collection_load
    log = spark.read.parquet(f"{odd_dir}/access_log.parquet")
    for name in ("access_log", "access_log_2025"):
        log.write.parquet(f"{scratch}/{name}.parquet")
    assert access_log_collection_load(spark, scratch).count() == log.count()


def test_view_sql_runs_user_queries(spark, scratch):
    from driftwood.plans.device_streams import device_view_sql
    landing = f"{scratch}/landing"
    land(spark, landing, [record(1, "a", 0), record(2, "b", 1), record(3, "a", 2, "2.0"),
                          (None, "oops", "t", 0, 4, T0, 0, [])])
    source = read_landing_stream(spark, landing, TOPIC_SCHEMA)
    rows = device_view_sql(spark, None, "SELECT din, version FROM device_reports WHERE din = 'a'",
                           source=source).collect()
    assert sorted((r.din, r.version) for r in rows) == [("a", "1.0"), ("a", "2.0")]
    counts = device_view_sql(spark, None, source=read_landing_stream(spark, landing, TOPIC_SCHEMA))
    assert sorted((r.type, r.reports, r.devices) for r in counts.collect()) == [("lamp", 3, 2)]
    distinct = device_view_sql(spark, None, "SELECT DISTINCT din FROM device_reports",
                               source=read_landing_stream(spark, landing, TOPIC_SCHEMA))
    assert sorted(r.din for r in distinct.collect()) == ["a", "b"]


def test_keyed_collection_replaces_written_ids(spark, scratch):
    from driftwood.sinks.documents import DocumentCollection
    target = DocumentCollection(f"{scratch}/collection")
    schema = "_id string, id string, type string"
    target.replace_keyed(spark.createDataFrame([("1", "1", "A"), ("2", "2", None)], schema))
    target.replace_keyed(spark.createDataFrame([("2", "2", "B"), ("3", "3", "C")], schema))
    rows = sorted(tuple(r) for r in target.read_keyed(spark, schema).collect())
    assert rows == [("1", "1", "A"), ("2", "2", "B"), ("3", "3", "C")]


def test_dedupe_within_arrival_horizon_drops_copies_not_late_rows(spark, scratch):
    from driftwood.streaming.runner import dedupe_stream
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, landing, [record(1, "a", 100), record(1, "a", 100), record(2, "a", 0)])
    stream = dedupe_stream(read_landing_stream(spark, landing, TOPIC_SCHEMA),
                           dev.RECORD_KEY, horizon="1 hour")

    def run():
        run_with_restarts(lambda: start_query(stream.select("offset"), f"{scratch}/ck",
                                              sink_format="parquet", path=out),
                          timeout_seconds=300)

    run()
    land(spark, landing, [record(1, "a", 100), record(3, "a", -7200)])  # a copy and a late row
    run()
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == [1, 2, 3]


def test_delivery_streams_equal_batch_extraction(spark, odd_dir):
    from driftwood.plans import device_reports, device_streams
    from helpers import bag, spark_bag

    extracted = device_reports.extract_device_reports(spark, odd_dir)
    fields = spark_bag(extracted.select("din", "type", "version"))
    assert spark_bag(device_streams.device_topic_relay(spark, odd_dir)) == fields
    assert spark_bag(device_streams.device_table_append(spark, odd_dir)) == fields
    assert spark_bag(device_streams.append_device_stream(spark, odd_dir)) == fields
    assert spark_bag(device_streams.device_sql_changelog(spark, odd_dir)) == bag(
        (True, *k) for k in fields.elements())

    latest = device_reports.latest_report_per_device(spark, odd_dir).collect()
    table = {r.din: (r.device_type, r.device_version)
             for r in spark.read.parquet(f"{odd_dir}/device_info.parquet").collect()}
    table.update({r.din: (r.device_type, r.device_version) for r in latest})
    assert spark_bag(device_streams.device_table_upsert(spark, odd_dir)) == bag(
        (d, *v) for d, v in table.items())


def test_streams_without_input_return_empty_results(spark, scratch):
    import os

    from driftwood.plans import device_streams
    from driftwood.session import local_path
    landing = f"{scratch}/empty"
    os.makedirs(local_path(landing))

    def source():
        return read_landing_stream(spark, landing, TOPIC_SCHEMA)

    assert device_streams.device_topic_relay(spark, None, source=source()).count() == 0
    assert device_streams.device_view_sql(spark, None, source=source()).count() == 0
    assert device_streams.device_topic_hourly_archive(spark, None, source=source()).count() == 0
    assert device_streams.device_report_count_changelog(spark, None, source=source()).count() == 0


def test_windowed_counts_with_a_late_horizon_emit_final_windows_once(spark, scratch):
    from driftwood.plans.word_jobs import windowed_word_count
    from driftwood.sources.tables import TEXT_LINES_SCHEMA
    landing = f"{scratch}/lines"

    def lines(rows):
        spark.createDataFrame([(i, T0 + dt.timedelta(seconds=s), v) for i, s, v in rows],
                              TEXT_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    lines([(1, 100, "a"), (2, 102, "a")])
    lines([(3, 200, "z")])
    source = read_landing_stream(spark, landing, TEXT_LINES_SCHEMA, max_files_per_trigger=1)
    got = windowed_word_count(spark, None, source=source, late_horizon="0 seconds")
    rows = sorted((int((r.window_start - T0).total_seconds()), r["count"])
                  for r in got.collect() if r.word == "a")
    # Windows of the first file close once the second file moves the watermark.
    assert rows == [(96, 1), (97, 1), (98, 2), (99, 2), (100, 2), (101, 1), (102, 1)]


def test_skipping_watermark_batches_leaves_the_session_setting(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, [record(1, "a", 0)])
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(key, "true")
    stream = read_landing_stream(spark, landing, TOPIC_SCHEMA).select("offset")
    run_with_restarts(lambda: start_query(stream, f"{scratch}/ck", sink_format="parquet",
                                          path=f"{scratch}/out", no_data_batches=False),
                      timeout_seconds=300)
    assert spark.conf.get(key, "true") == before
    assert [r.offset for r in spark.read.parquet(f"{scratch}/out").collect()] == [1]
