"""Streaming jobs over the device topic.

Each job reads the topic as a stream, runs to the end of what has arrived
(``trigger="available_now"``) with its checkpoint in a new folder under the
shared checkpoint folder, and returns what its sink holds afterwards, read
back with Spark. Passing ``trigger="500 milliseconds"`` and a Kafka source
(``driftwood.sources.topic.read_kafka_stream``) runs the same job
continuously; the checkpoint resumes it after a stop without losing or
repeating input, and ``run_with_restarts`` restarts a failed run four times,
ten seconds apart. ``driftwood.streaming.runner.start_job`` runs a job in the
background and can stop it.

Every micro-batch drops records taken before, parses the rest once and hands
the valid reports to the job. Invalid reports either stop the job
(``on_error="fail"``) or are written with their reason to the job's quarantine
folder (``"quarantine"``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.timecols import hour_bucket
from driftwood.operators import devices as dev
from driftwood.session import prepare_session, run_folder
from driftwood.sinks.files import (batch_folder, query_id, read_batches, read_partitioned,
                                   write_batch_parquet, write_text_lines)
from driftwood.sinks.live import LiveTable, added, hashed_part
from driftwood.sinks.tables import FileDeviceTable, latest_report_rows
from driftwood.sinks.topic import (TopicTarget, header_ts, read_landed_output,
                                   source_ts_headers, write_topic_batch)
from driftwood.sources.tables import read_table, read_table_stream
from driftwood.streaming.history import DeviceHistory
from driftwood.streaming.runner import (AVAILABLE_NOW, dedupe_stream, run_all_with_restarts,
                                        run_with_restarts, start_query)
from driftwood.streaming.runs import merge_runs
from driftwood.streaming.seen import SeenRecords
from driftwood.streaming.views import (answer_changes, check_row_type, register_stream_view,
                                       sql_over_stream)

DEVICE_VIEW = "device_reports"
DEVICE_VIEW_COLUMNS = ["din", "type", "version"]
PROJECTION_SQL = f"SELECT din, type, version FROM {DEVICE_VIEW}"
DEVICE_TUPLE_SCHEMA = "din STRING, type STRING, version STRING"


def _each_batch(spark: SparkSession, folder: str | None, run: str, step: Callable[[DataFrame, int], None], *,
                parse: bool = True, blanks: bool = True, on_error: str = dev.ON_ERROR_QUARANTINE,
                trigger: str = AVAILABLE_NOW, source: DataFrame | None = None, dedupe: bool | str = True) -> None:
    """Run ``step(rows, batch_id)`` on every micro-batch of the device topic:
    ``source`` when given (for example ``read_kafka_stream(...)``), else the
    landed copy in ``folder``.

    Landed copies can repeat a record. ``dedupe=True`` drops repeats exactly, by
    ranges of offsets; a horizon such as ``"1 hour"`` only drops those that
    arrive within it. Kafka records are unique and can pass ``dedupe=False``.
    With ``parse``, the rows are the valid reports with their fields, and
    ``blanks=False`` drops blank messages before they are judged.
    """
    prepare_session(spark)
    stream = source if source is not None else read_table_stream(spark, folder, "device_messages")
    if isinstance(dedupe, str):
        stream = dedupe_stream(stream, dev.RECORD_KEY, dedupe)
    seen = SeenRecords(f"{run}/seen", ["topic", "partition"], "offset") if dedupe is True else None

    def emit(batch: DataFrame, batch_id: int) -> None:
        rows = batch if seen is None else seen.fresh(batch, batch_id)
        if parse:
            rows = dev.with_report(rows if blanks else dev.filter_not_blank(rows))
        rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            step(_valid_reports(rows, on_error, f"{run}/quarantine", batch_id) if parse else rows, batch_id)
            if seen is not None:
                # Blank messages aren't in the rows. One that is repeated is dropped again.
                seen.take(rows, batch_id)
        finally:
            rows.unpersist()

    run_with_restarts(lambda: start_query(stream, f"{run}/checkpoint", trigger=trigger, foreach_batch=emit))


def _valid_reports(parsed: DataFrame, on_error: str, quarantine: str, batch_id: int) -> DataFrame:
    """Write a parsed batch's rejects aside and return its valid reports."""
    if on_error == dev.ON_ERROR_QUARANTINE:
        write_batch_parquet(dev.rejected_reports(parsed).drop("headers", "key"), quarantine, batch_id)
    return dev.enforce_valid(parsed, on_error).select(
        *dev.RECORD_KEY, "timestamp", *(F.col(f"report.{name}").alias(name) for name in DEVICE_VIEW_COLUMNS))


def _printed(changes: DataFrame, columns: list[str]) -> DataFrame:
    """Changes as ``(true|false,column,...)`` lines."""
    return changes.select(F.concat(F.lit("("), F.concat_ws(",", F.col("is_add").cast("string"), *(
        F.col(f"`{name}`").cast("string") for name in columns)), F.lit(")")).alias("line"))


# ----------------------------------------------------------- SQL over the stream

def device_sql_changelog(spark: SparkSession, folder: str,
                         on_error: str = dev.ON_ERROR_QUARANTINE,
                         trigger: str = AVAILABLE_NOW, sql: str = PROJECTION_SQL,
                         source: DataFrame | None = None, dedupe: bool | str = True,
                         run: str | None = None) -> DataFrame:
    """Topic → device tuples → SQL → printed insert changes.

    The stream of valid reports is the view ``device_reports`` (columns named by
    position ``din, type, version``), and the SQL, which may only select rows,
    runs over it continuously. Each row is printed as ``(true,din,type,version)``.
    There is no blank filter: a blank message is malformed. Rejects are set
    aside by a second query, since the view holds valid reports alone.
    """
    prepare_session(spark)
    run = run or run_folder(spark, "device_sql_changelog")
    stream = source if source is not None else read_table_stream(spark, folder, "device_messages")
    if dedupe:
        stream = dedupe_stream(stream, dev.RECORD_KEY, None if dedupe is True else dedupe)
    register_stream_view(dev.valid_reports(stream, on_error, keep=[]), DEVICE_VIEW, DEVICE_VIEW_COLUMNS)
    changes = sql_over_stream(spark, sql).select(F.lit(True).alias("is_add"), "*")

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch_parquet(batch, f"{run}/changes", batch_id)
            write_text_lines(_printed(batch, batch.columns[1:]), f"{run}/printed", batch_id, single_writer=False)
        finally:
            batch.unpersist()

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        write_batch_parquet(batch, f"{run}/quarantine", batch_id)

    queries = [(changes, "checkpoint", emit)]
    if on_error == dev.ON_ERROR_QUARANTINE:
        queries.append((dev.rejected_reports(dev.with_report(stream)).drop("headers", "key"), "rejects", set_aside))
    run_all_with_restarts([lambda df=df, name=name, emit=emit: start_query(
        df, f"{run}/{name}", trigger=trigger, foreach_batch=emit) for df, name, emit in queries])
    return read_batches(spark, f"{run}/changes", changes.schema.toDDL()).drop("batch")


TYPES_SQL = (f"SELECT type, COUNT(*) AS reports, COUNT(DISTINCT din) AS devices FROM {DEVICE_VIEW} GROUP BY type")
BUSIEST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY reports DESC, din) AS INT) AS rank, din, reports, versions
FROM (SELECT din, COUNT(*) AS reports, COUNT(DISTINCT version) AS versions
      FROM {DEVICE_VIEW} GROUP BY din ORDER BY reports DESC, din LIMIT 100)
"""


def device_view_sql(spark: SparkSession, folder: str, sql: str = TYPES_SQL, trigger: str = AVAILABLE_NOW,
                    source: DataFrame | None = None, dedupe: bool | str = True,
                    on_error: str = dev.ON_ERROR_QUARANTINE, run: str | None = None) -> DataFrame:
    """Register the device tuples read so far as the view ``device_reports``
    (``din, type, version``) and keep the answer of any SQL query over it
    current, with joins, distinct counts, order and limit.

    The view is backed by a table of distinct tuples and their counts, which
    each micro-batch updates; it stays small however many reports arrive. After
    every micro-batch the query runs again, and the rows that left or entered
    its answer are printed as changes. Returns the last answer; the default
    query counts reports and distinct devices per type.
    """
    run = run or run_folder(spark, "device_view_sql")
    tuples = LiveTable(f"{run}/tuples", f"{DEVICE_TUPLE_SCHEMA}, copies BIGINT", DEVICE_VIEW_COLUMNS)
    answers = f"{run}/answers"

    def step(valid: DataFrame, batch_id: int) -> None:
        counts = (valid.groupBy(*DEVICE_VIEW_COLUMNS).agg(F.count("*").alias("copies"))
                  .withColumn("part", hashed_part(*DEVICE_VIEW_COLUMNS)))
        tuples.upsert(counts, batch_id, added("copies"))
        answer = _view_answer(tuples.read(valid.sparkSession), sql)
        write_batch_parquet(answer, answers, batch_id)
        now = valid.sparkSession.read.schema(answer.schema).parquet(batch_folder(valid.sparkSession, answers, batch_id))
        before = read_batches(valid.sparkSession, answers, answer.schema.toDDL()).where(F.col("batch") == batch_id - 1)
        write_text_lines(_printed(answer_changes(before.drop("batch"), now), answer.columns), f"{run}/printed", batch_id)

    _each_batch(spark, folder, run, step, on_error=on_error, trigger=trigger, source=source, dedupe=dedupe)
    schema = _view_answer(tuples.read(spark), sql).schema
    out = read_batches(spark, answers, schema.toDDL())
    return out.where(F.col("batch") == out.agg(F.max("batch")).scalar()).drop("batch")


def _view_answer(tuples: DataFrame, sql: str) -> DataFrame:
    """Run SQL over the tuples, each repeated as often as it was reported. Two
    steps of repeating keep the arrays short."""
    step = 10_000
    repeated = (tuples.withColumn("left", F.explode(F.sequence(F.col("copies"), F.lit(1), F.lit(-step))))
                .withColumn("each", F.explode(F.sequence(F.lit(1), F.least("left", F.lit(step))))))
    register_stream_view(repeated.select(*DEVICE_VIEW_COLUMNS), DEVICE_VIEW, DEVICE_VIEW_COLUMNS)
    return sql_over_stream(tuples.sparkSession, sql)


def device_sql_busiest(spark: SparkSession, folder: str, sql: str = BUSIEST_SQL, **options) -> DataFrame:
    """The 100 devices with the most reports and how many versions each has
    reported, kept current by SQL over the stream."""
    return device_view_sql(spark, folder, sql, **options)


# ----------------------------------------------------------- topic relays

def _messages(valid: DataFrame, with_timestamp: bool) -> DataFrame:
    message = dev.encode_device_record(*(F.col(name) for name in DEVICE_VIEW_COLUMNS)).alias("value")
    return valid.select(message, *[source_ts_headers(F.col("timestamp")).alias("headers")] * with_timestamp)


def _relay(spark: SparkSession, folder: str | None, job: str, with_timestamp: bool,
           on_error: str, trigger: str, target: TopicTarget | None,
           source: DataFrame | None = None, dedupe: bool | str = True,
           run: str | None = None) -> DataFrame:
    run = run or run_folder(spark, job)
    target = target or TopicTarget(topic="device-info", landing=f"{run}/topic")

    def step(valid: DataFrame, batch_id: int) -> None:
        write_topic_batch(_messages(valid, with_timestamp), target, batch_id)

    _each_batch(spark, folder, run, step, blanks=False, on_error=on_error, trigger=trigger, source=source, dedupe=dedupe)
    if target.landing is None:
        return spark.createDataFrame([], "din STRING, device_type STRING, device_version STRING")
    landed = read_landed_output(spark, target.landing)
    decoded = landed.select(dev.decode_device_record(F.col("value")).alias("d"), "headers")
    cols = ["d.din", "d.device_type", "d.device_version"]
    if with_timestamp:
        cols.append(header_ts(F.col("headers")).alias("source_ts"))
    return decoded.select(*cols)


def device_topic_relay(spark: SparkSession, folder: str,
                       on_error: str = dev.ON_ERROR_QUARANTINE, trigger: str = AVAILABLE_NOW,
                       target: TopicTarget | None = None, source: DataFrame | None = None,
                       dedupe: bool | str = True,
                       run: str | None = None) -> DataFrame:
    """Topic → non-blank → device records → JSON messages without key on the
    output topic; returns the published messages decoded."""
    return _relay(spark, folder, "device_topic_relay", False, on_error, trigger, target,
                  source, dedupe, run)


def device_topic_relay_timestamped(spark: SparkSession, folder: str,
                                   on_error: str = dev.ON_ERROR_QUARANTINE,
                                   trigger: str = AVAILABLE_NOW,
                                   target: TopicTarget | None = None,
                                   source: DataFrame | None = None,
                                   dedupe: bool | str = True,
                                   run: str | None = None) -> DataFrame:
    """The relay with each source record's time carried in a message header."""
    return _relay(spark, folder, "device_topic_relay_timestamped", True, on_error,
                  trigger, target, source, dedupe, run)


# ----------------------------------------------------------- device table

def device_table_upsert(spark: SparkSession, folder: str,
                        on_error: str = dev.ON_ERROR_QUARANTINE,
                        trigger: str = AVAILABLE_NOW, table=None,
                        source: DataFrame | None = None, dedupe: bool | str = True,
                        run: str | None = None) -> DataFrame:
    """Merge each device's latest valid report into the device table keyed
    by ``din``; other rows stay. Every micro-batch is reduced to one row per
    device before the merge, and a report only replaces a row written from
    an earlier one, so batch boundaries and replays do not change the
    result."""
    run = run or run_folder(spark, "device_table_upsert")
    if table is None:
        table = FileDeviceTable(f"{run}/device_info")
        table.initialize(read_table(spark, folder, "device_info"))

    def step(valid: DataFrame, batch_id: int) -> None:
        table.upsert_batch(_last_reports(valid), batch_id)

    _each_batch(spark, folder, run, step, blanks=False, on_error=on_error, trigger=trigger, source=source, dedupe=dedupe)
    return table.read(spark)


def _last_reports(valid: DataFrame) -> DataFrame:
    """Each device's last report of a batch, with its place in arrival order."""
    return latest_report_rows(
        dev.project_device_info(valid), "din", ["timestamp", "partition", "offset"], ["device_type", "device_version"])


def device_table_append(spark: SparkSession, folder: str,
                        on_error: str = dev.ON_ERROR_QUARANTINE,
                        trigger: str = AVAILABLE_NOW, table=None,
                        source: DataFrame | None = None, dedupe: bool | str = True,
                        run: str | None = None) -> DataFrame:
    """Insert one row per valid report into an append-only device table. A
    replayed batch adds nothing."""
    run = run or run_folder(spark, "device_table_append")
    table = table or FileDeviceTable(f"{run}/device_log")

    def step(valid: DataFrame, batch_id: int) -> None:
        table.append_batch(dev.project_device_info(valid.select(*DEVICE_VIEW_COLUMNS)), batch_id)

    _each_batch(spark, folder, run, step, blanks=False, on_error=on_error, trigger=trigger, source=source, dedupe=dedupe)
    return table.read_appended(spark, dev.DEVICE_RECORD_SCHEMA)


def device_history_load(spark: SparkSession, folder: str,
                        on_error: str = dev.ON_ERROR_QUARANTINE, trigger: str = AVAILABLE_NOW,
                        source: DataFrame | None = None, dedupe: bool | str = True,
                        run: str | None = None) -> DataFrame:
    """Keep every type and version that a device has had, with the time each
    was valid, beginning with the device table. A late report is put where it
    belongs and may split a period."""
    run = run or run_folder(spark, "device_history_load")
    history = DeviceHistory(f"{run}/history")
    history.initialize(read_table(spark, folder, "device_info"))

    def step(valid: DataFrame, batch_id: int) -> None:
        history.merge(dev.project_device_info(valid), batch_id)

    _each_batch(spark, folder, run, step, on_error=on_error, trigger=trigger, source=source, dedupe=dedupe)
    return history.read(spark)


def device_store_fanout(spark: SparkSession, folder: str, target: TopicTarget, table: FileDeviceTable,
                        on_error: str = dev.ON_ERROR_QUARANTINE, trigger: str = AVAILABLE_NOW,
                        source: DataFrame | None = None, dedupe: bool | str = True,
                        run: str | None = None) -> DataFrame:
    """Read the topic once and deliver every valid report to the output topic
    (with its record's time), the append-only table and the keyed table, which
    loads may share. Returns what they hold: per device the messages published
    and rows appended, which must agree, and its row in the keyed table."""
    run = run or run_folder(spark, "device_store_fanout")

    def step(valid: DataFrame, batch_id: int) -> None:
        write_topic_batch(_messages(valid, with_timestamp=True), target, batch_id)
        table.append_batch(dev.project_device_info(valid.select(*DEVICE_VIEW_COLUMNS)), batch_id)
        table.upsert_batch(_last_reports(valid), batch_id)

    _each_batch(spark, folder, run, step, blanks=False, on_error=on_error, trigger=trigger, source=source, dedupe=dedupe)
    published = (read_landed_output(spark, target.landing).groupBy(dev.decode_device_record(F.col("value"))["din"].alias("din"))
                 .agg(F.count("*").alias("published")))
    appended = table.read_appended(spark, dev.DEVICE_RECORD_SCHEMA).groupBy("din").agg(F.count("*").alias("appended"))
    held = table.read(spark)
    return (held.join(published, "din", "full").join(appended, "din", "full")
            .select("din", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("published", "appended")),
                    "device_type", "device_version"))


# ----------------------------------------------------------- append output

def append_device_stream(spark: SparkSession, folder: str,
                         on_error: str = dev.ON_ERROR_QUARANTINE,
                         trigger: str = AVAILABLE_NOW,
                         row_type: str = DEVICE_TUPLE_SCHEMA, source: DataFrame | None = None,
                         dedupe: bool | str = True,
                         run: str | None = None) -> DataFrame:
    """The insert-only projection as rows of a declared type, written in
    append mode. The declared type is checked against the query before the
    stream starts. No blank filter: a blank message is invalid."""
    run = run or run_folder(spark, "append_device_stream")
    check_row_type(spark.createDataFrame([], DEVICE_TUPLE_SCHEMA), row_type)

    def step(valid: DataFrame, batch_id: int) -> None:
        write_batch_parquet(check_row_type(valid.select(*DEVICE_VIEW_COLUMNS), row_type), f"{run}/rows", batch_id)

    _each_batch(spark, folder, run, step, on_error=on_error, trigger=trigger, source=source, dedupe=dedupe)
    return read_batches(spark, f"{run}/rows", row_type).drop("batch")


# ----------------------------------------------------------- archives

ARCHIVE_SCHEMA = ("topic STRING, `partition` INT, `offset` BIGINT, key BINARY, "
                  "value STRING, ts TIMESTAMP, bucket STRING, run STRING, batch BIGINT")


def load_topic_increment(spark: SparkSession, stream: DataFrame, table: str, run: str,
                         trigger: str = AVAILABLE_NOW) -> None:
    """Load what has arrived on a topic stream into ``table`` and stop.

    Rows are unparsed and lie in hourly folders by record time. ``run`` holds the
    checkpoint, so the next load takes only what arrived since, and the ranges
    of offsets already loaded, so that a repeated copy isn't loaded again. A
    replayed batch replaces its own files: each record lands exactly once.
    """

    def step(rows: DataFrame, batch_id: int) -> None:
        (rows.select(*dev.RECORD_KEY, "key", "value", F.col("timestamp").alias("ts"),
                     hour_bucket(F.col("timestamp")).alias("bucket"), F.lit(query_id(spark)).alias("run"), F.lit(batch_id).alias("batch"))
         .hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "run", "batch").parquet(table))

    _each_batch(spark, None, run, step, parse=False, trigger=trigger, source=stream)


def device_topic_hourly_archive(spark: SparkSession, folder: str | None,
                                trigger: str = AVAILABLE_NOW,
                                source: DataFrame | None = None,
                                run: str | None = None) -> DataFrame:
    """Every raw record, unparsed, once, in hourly folders by record time."""
    prepare_session(spark)
    run = run or run_folder(spark, "device_topic_hourly_archive")
    stream = source if source is not None else read_table_stream(spark, folder, "device_messages")
    load_topic_increment(spark, stream, f"{run}/archive", run, trigger)
    return read_archive(spark, f"{run}/archive")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    return (read_partitioned(spark, archive, ARCHIVE_SCHEMA, "bucket=*")
            .select("bucket", *dev.RECORD_KEY, "key", "value", "ts"))


# ----------------------------------------------------------- running counts

COUNTS_SCHEMA = "din STRING, reports BIGINT"
RUNS_SCHEMA = "din STRING, run_start TIMESTAMP, run_end TIMESTAMP, reports BIGINT"


def device_report_count_changelog(spark: SparkSession, folder: str,
                                  trigger: str = AVAILABLE_NOW, source: DataFrame | None = None,
                                  dedupe: bool | str = True,
                                  on_error: str = dev.ON_ERROR_QUARANTINE,
                                  run: str | None = None) -> DataFrame:
    """Running count of valid reports per device as a changelog: the first
    count is added; every change retracts the old count, then adds the new.
    Prints ``(true|false,din,reports)`` lines and returns the table the
    changelog maintains. A batch's reports are counted before they are merged,
    so a busy device costs one row per task."""
    run = run or run_folder(spark, "device_report_count_changelog")
    counts = LiveTable(f"{run}/counts", COUNTS_SCHEMA, ["din"])

    def step(valid: DataFrame, batch_id: int) -> None:
        batch = valid.groupBy("din").agg(F.count("*").alias("reports")).withColumn("part", hashed_part("din"))
        changes = counts.upsert(batch, batch_id, added("reports"))
        write_text_lines(_printed(changes, ["din", "reports"]), f"{run}/printed", batch_id, single_writer=False)

    _each_batch(spark, folder, run, step, on_error=on_error, trigger=trigger, source=source, dedupe=dedupe)
    return counts.read(spark).drop("part")


def device_report_count_expiring(spark: SparkSession, folder: str, idle_seconds: int = 360,
                                 trigger: str = AVAILABLE_NOW, source: DataFrame | None = None,
                                 dedupe: bool | str = True, on_error: str = dev.ON_ERROR_QUARANTINE,
                                 run: str | None = None) -> DataFrame:
    """Per device, runs of reports: a report more than ``idle_seconds`` after
    the device's previous one starts a new count from zero.

    Runs lie in a table by the day on which they end. A batch reads back only
    runs that ended within the idle time before its first report, so a device
    that went quiet is forgotten. A late report, however late, finds the runs
    next to it and joins or connects them. Prints each change as
    ``(true|false,din,run_start,run_end,reports)`` and returns the runs.
    """
    run = run or run_folder(spark, "device_report_count_expiring")
    runs = LiveTable(f"{run}/runs", RUNS_SCHEMA, ["din", "run_start"])

    def step(valid: DataFrame, batch_id: int) -> None:
        changes = merge_runs(runs, valid.select("din", "timestamp"), batch_id, idle_seconds)
        write_text_lines(_printed(changes, ["din", "run_start", "run_end", "reports"]), f"{run}/printed", batch_id,
                         single_writer=False)

    _each_batch(spark, folder, run, step, on_error=on_error, trigger=trigger, source=source, dedupe=dedupe)
    return runs.read(spark).drop("part")


# Reference SQL (DuckDB): the archive holds every distinct record as read.
DEVICE_TOPIC_HOURLY_ARCHIVE_SQL = """
SELECT DISTINCT strftime("timestamp", '%Y-%m-%d--%H') AS bucket, topic, "partition", "offset",
  key, value, "timestamp" AS ts
FROM device_messages
"""

DEVICE_TOPIC_LOAD_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" AS ts
FROM device_messages
"""
