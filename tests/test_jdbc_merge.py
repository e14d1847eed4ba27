"""The statements of the relational device table, run in-process on DuckDB tables.

The device rows are made up for the test.
"""

import duckdb
import pytest

from driftwood.sinks.tables import JdbcDeviceTable

PLACED = ("din VARCHAR, device_type VARCHAR, device_version VARCHAR, "
          "last_ts TIMESTAMP, last_partition INTEGER, last_offset BIGINT")


@pytest.fixture
def con():
    con = duckdb.connect()
    con.execute("CREATE TABLE devices_batches (query_id VARCHAR, batch BIGINT)")
    return con


def apply(con, statements, rows, stop_after=None):
    """Stage rows and run the statements in one transaction, which fails after
    so many of them."""
    con.execute("DELETE FROM devices_stage")
    con.executemany(f"INSERT INTO devices_stage VALUES ({', '.join('?' * len(rows[0]))})", rows)
    con.begin()
    for sql in statements[:stop_after]:
        con.execute(sql)
    con.commit() if stop_after is None else con.rollback()


def test_merge_keeps_latest_report_and_ignores_replays(con):
    sink = JdbcDeviceTable("jdbc:unused", "devices", {})
    for name in ("devices", "devices_stage"):
        con.execute(f"CREATE TABLE {name} ({PLACED})")
    con.execute("INSERT INTO devices VALUES ('d3', 'old', '0.1', NULL, NULL, NULL), ('d4', 'kept', NULL, NULL, NULL, NULL)")
    batch1 = [("d1", "lamp", "1.1", "2026-03-02 00:00:03", 0, 3),
              ("d2", "lamp", "1.0", "2026-03-02 00:00:02", 0, 2)]
    batch2 = [("d2", "lamp", "0.9", "2026-03-02 00:00:04", 0, 4),
              ("d1", "lamp", "0.5", "2026-03-02 00:00:01", 1, 9),
              ("d3", "lamp", "2.0", "2026-03-02 00:00:05", 0, 5)]
    for batch_id, rows in enumerate((batch1, batch2, batch2)):
        apply(con, sink.upsert_statements("q", batch_id), rows)
    got = sorted(con.execute("SELECT din, device_type, device_version FROM devices").fetchall())
    assert got == [("d1", "lamp", "1.1"), ("d2", "lamp", "0.9"), ("d3", "lamp", "2.0"), ("d4", "kept", None)]


def test_appends_land_once_over_failures_replays_and_runs(con):
    sink = JdbcDeviceTable("jdbc:unused", "devices", {})
    for name in ("devices", "devices_stage"):
        con.execute(f"CREATE TABLE {name} (din VARCHAR, device_type VARCHAR, device_version VARCHAR)")
    rows = [("d1", "lamp", "1"), ("d1", "lamp", "1")]
    apply(con, sink.append_statements("q", 0), rows, stop_after=1)
    for query, batch_id in (("q", 0), ("q", 0), ("q", 1), ("second-run", 0)):
        apply(con, sink.append_statements(query, batch_id), rows)
    assert con.execute("SELECT count(*) FROM devices").fetchone() == (6,)
    assert con.execute("SELECT count(*) FROM devices_batches").fetchone() == (3,)


def test_jobs_use_the_table(spark, scratch, monkeypatch):
    """The loading jobs stage their rows, apply them and read the table back."""
    from test_streaming import record, run_job

    from driftwood.plans import device_streams
    applied = []
    monkeypatch.setattr(JdbcDeviceTable, "_apply", lambda self, rows, sql: applied.append((rows.columns, rows.count(), sql)))
    monkeypatch.setattr(JdbcDeviceTable, "read", lambda self, spark: spark.createDataFrame(
        [("d", "t", "1")], "din string, device_type string, device_version string"))
    table = JdbcDeviceTable("jdbc:unused", "devices", {})
    for job in (device_streams.device_table_upsert, device_streams.device_table_append):
        rows = [record(1, "a", 1), record(2, "a", 2)]
        assert run_job(spark, job, f"{scratch}/{job.__name__}", rows, table=table).count() == 1
    assert [(columns, n) for columns, n, _ in applied] == [
        (["din", "device_type", "device_version", "last_ts", "last_partition", "last_offset"], 1),
        (["din", "device_type", "device_version"], 2)]
    assert all("'none'" not in sql[-1] for _, _, sql in applied)
