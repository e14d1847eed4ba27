"""Transforms of the device-report stream.

Each function takes and returns a DataFrame and works the same on a batch
and on a stream, except where its docstring says otherwise. Input frames
have the columns of a topic record (``topic, partition, offset, value,
timestamp``; see ``driftwood.sources.tables.TOPIC_SCHEMA``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.functions import reports
from driftwood.functions.text import is_not_blank, label_raw
from driftwood.functions.timecols import utc_hour
from driftwood.operators.ordered import (DEFAULT_BUCKET_SECONDS, gap_sessions,
                                         with_previous)
from driftwood.operators.windows import sliding_window_counts

RECORD_KEY = ["topic", "partition", "offset"]
# Arrival order of records: record time, then partition, then offset.
ARRIVAL_ORDER = ["timestamp", "partition", "offset", "topic"]

ON_ERROR_FAIL = "fail"
ON_ERROR_QUARANTINE = "quarantine"


def filter_not_blank(records: DataFrame, value: str = "value") -> DataFrame:
    """Drop null, empty and whitespace-only messages; others pass unchanged."""
    return records.where(is_not_blank(F.col(value)))


def label_raw_messages(records: DataFrame) -> DataFrame:
    """``labeled``: the debug label followed by the raw message."""
    return records.select(*RECORD_KEY, label_raw(F.col("value")).alias("labeled"))


def with_report(records: DataFrame, value: str = "value") -> DataFrame:
    """Add ``report: struct<reason, din, type, version, sent>`` for each message."""
    return reports.with_report(records, value, "report")


def validate_device_reports(records: DataFrame) -> DataFrame:
    """Every record with its reject reason, null when the report is valid."""
    return with_report(records).select(*RECORD_KEY, F.col("report.reason").alias("reason"))


def rejected_reports(parsed: DataFrame) -> DataFrame:
    """The quarantine side of a parsed frame: rejected records with reason."""
    return (parsed.where(F.col("report.reason").isNotNull())
                  .select(*[c for c in parsed.columns if c != "report"],
                          F.col("report.reason").alias("reason")))


def enforce_valid(parsed: DataFrame, on_error: str = ON_ERROR_FAIL) -> DataFrame:
    """Keep the valid reports of a parsed frame.

    ``on_error="fail"`` stops the job at the first invalid report;
    ``"quarantine"`` leaves invalid ones out (see ``rejected_reports``). The
    check is a filter so that column pruning cannot remove it.
    """
    reason = F.col("report.reason")
    if on_error == ON_ERROR_FAIL:
        guard = F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(F.concat(
            F.lit("invalid device report ("), reason, F.lit(") at "),
            F.col("topic"), F.lit("/"), F.col("partition").cast("string"),
            F.lit("/"), F.col("offset").cast("string"))))
        return parsed.where(guard)
    if on_error == ON_ERROR_QUARANTINE:
        return parsed.where(reason.isNull())
    raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")


def valid_reports(records: DataFrame, on_error: str = ON_ERROR_QUARANTINE,
                  keep: list[str] | None = None) -> DataFrame:
    """Valid reports as ``din, type, version`` plus the ``keep`` columns."""
    keep = keep if keep is not None else [*RECORD_KEY, "timestamp"]
    return (enforce_valid(with_report(records), on_error)
            .select(*keep, F.col("report.din").alias("din"),
                    F.col("report.type").alias("type"),
                    F.col("report.version").alias("version")))


def extract_device_reports(records: DataFrame, on_error: str = ON_ERROR_QUARANTINE) -> DataFrame:
    """One row of ``din, type, version`` per valid report."""
    return valid_reports(records, on_error, keep=RECORD_KEY)


def project_device_info(reports: DataFrame) -> DataFrame:
    """Rename report fields to the device table's columns."""
    others = [c for c in reports.columns if c not in ("din", "type", "version")]
    return reports.select(*others, "din", F.col("type").alias("device_type"),
                          F.col("version").alias("device_version"))


def render_device_line(din: Column, device_type: Column, version: Column) -> Column:
    """The printed form of a device record: ``din : type:version``."""
    return F.concat(din, F.lit(" : "), device_type, F.lit(":"), version)


def render_device_info(reports: DataFrame) -> DataFrame:
    return reports.select(*RECORD_KEY, render_device_line(
        F.col("din"), F.col("type"), F.col("version")).alias("line"))


DEVICE_RECORD_SCHEMA = "din STRING, device_type STRING, device_version STRING"


def encode_device_record(din: Column, device_type: Column, version: Column) -> Column:
    """UTF-8 JSON bytes of ``{din, device_type, device_version}``; nulls are
    written as JSON nulls."""
    return F.to_json(F.struct(din.alias("din"), device_type.alias("device_type"),
                              version.alias("device_version")),
                     {"ignoreNullFields": "false"}).cast("binary")


def decode_device_record(message: Column) -> Column:
    """The fields of an encoded device record."""
    return F.from_json(message.cast("string"), DEVICE_RECORD_SCHEMA)


def encode_device_records(reports: DataFrame) -> DataFrame:
    """Encode each record as one message and decode it back."""
    encoded = reports.select(*RECORD_KEY, encode_device_record(
        F.col("din"), F.col("type"), F.col("version")).alias("message"))
    return encoded.select(*RECORD_KEY, "message",
                          decode_device_record(F.col("message")).alias("d")).select(
        *RECORD_KEY, "message", "d.din", "d.device_type", "d.device_version")


def reject_counts_hourly(records: DataFrame) -> DataFrame:
    """Rejected records per UTC hour of record time and reason.

    Expects one row per record (see ``distinct_records``)."""
    return count_rejects_hourly(rejected_reports(with_report(records)))


def count_rejects_hourly(rejected: DataFrame) -> DataFrame:
    """Count rejected records (with ``reason``) per UTC hour and reason."""
    return (rejected.groupBy(utc_hour(F.col("timestamp")).alias("hour"), "reason")
                    .agg(F.count(F.lit(1)).alias("records")))


def latest_report_per_device(reports: DataFrame) -> DataFrame:
    """Each device's last valid report in arrival order.

    A max over a struct led by the arrival order; partial aggregation keeps
    one row per device and map task, so a hot device costs no more than any
    other. Verbatim copies of a record do not change the result.
    """
    latest = F.max(F.struct(*[F.col(c) for c in ARRIVAL_ORDER],
                            F.col("type"), F.col("version")))
    return (reports.groupBy("din").agg(latest.alias("m"))
            .select("din", F.col("m.type").alias("device_type"),
                    F.col("m.version").alias("device_version"),
                    F.col("m.partition").alias("partition"),
                    F.col("m.offset").alias("offset"),
                    F.col("m.timestamp").alias("last_ts")))


def device_type_sliding_counts(reports: DataFrame) -> DataFrame:
    """Valid reports per type in 5-second windows sliding by 1 second.

    Expects one row per record."""
    return sliding_window_counts(reports, "timestamp", "type", "reports")


def device_version_changelog(reports: DataFrame,
                             bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each device's first report and every later report whose version text
    differs from the device's previous report, in arrival order.

    A verbatim copy of a record sorts next to it and never counts as a
    change, so the input need not be deduplicated.
    """
    with_prev = with_previous(reports, "din", "timestamp", ["partition", "offset", "topic"],
                              "version", "old_version", bucket_seconds)
    first = F.col("old_version").isNull()
    return (with_prev.where(first | (F.col("old_version") != F.col("version")))
            .select(*RECORD_KEY, "din", F.col("timestamp").alias("changed_at"),
                    "old_version", F.col("version").alias("new_version")))


def approx_distinct_devices_hourly(reports: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct devices per UTC hour from HyperLogLog sketches
    (``2**lg_config_k`` buckets, about 0.8% standard error at the default;
    small counts are exact). Each task keeps one compact sketch per hour and
    the sketches merge after the shuffle."""
    return (reports.groupBy(utc_hour(F.col("timestamp")).alias("hour"))
                   .agg(F.hll_sketch_estimate(F.hll_sketch_agg("din", lg_config_k))
                        .alias("devices")))


def device_report_counts(reports: DataFrame) -> DataFrame:
    """Valid reports per device. Expects one row per record."""
    return reports.groupBy("din").agg(F.count(F.lit(1)).alias("reports"))


def device_report_runs(reports: DataFrame, idle_seconds: int = 360,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per device, runs of reports separated by more than ``idle_seconds``
    of silence: ``din, run_start, run_end, reports``. Expects one row per
    record."""
    return (gap_sessions(reports, "din", "timestamp", idle_seconds, bucket_seconds)
            .withColumnRenamed("rows", "reports"))


def device_table_drift(latest: DataFrame, table: DataFrame) -> DataFrame:
    """Compare each device's last valid report with its row in the device
    table: ``current`` (same type and version text), ``stale`` (a load would
    change one of them), ``unregistered`` (reports but no row) or ``silent``
    (a row but no valid report). Both inputs hold one row per ``din``, so the
    join has no hot key."""
    l, t = latest.alias("l"), table.alias("t")
    status = (F.when(F.col("l.din").isNull(), F.lit("silent"))
               .when(F.col("t.din").isNull(), F.lit("unregistered"))
               .when(F.col("t.device_version").eqNullSafe(F.col("l.device_version"))
                     & F.col("t.device_type").eqNullSafe(F.col("l.device_type")),
                     F.lit("current"))
               .otherwise(F.lit("stale")))
    return l.join(t, F.col("l.din") == F.col("t.din"), "full_outer").select(
        F.coalesce(F.col("l.din"), F.col("t.din")).alias("din"), status.alias("status"),
        F.col("t.device_type").alias("table_type"),
        F.col("l.device_type").alias("reported_type"),
        F.col("t.device_version").alias("table_version"),
        F.col("l.device_version").alias("reported_version"),
        F.col("l.last_ts").alias("last_ts"))


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Rejected records (see ``rejected_reports``) per producer key (the
    record key as UTF-8 text, null for unkeyed producers) and reason, with
    the first and last record time. Expects one row per record; counts
    combine map-side, so a hot producer costs one partial row per task."""
    return (rejected.groupBy(F.col("key").cast("string").alias("producer"), "reason")
                    .agg(F.count(F.lit(1)).alias("records"),
                         F.min("timestamp").alias("first_ts"),
                         F.max("timestamp").alias("last_ts")))


def version_rollout_daily(reports: DataFrame) -> DataFrame:
    """``day, type, version, devices``: on each UTC day with a report, how many
    devices run each version. A device stands where its last report up to the
    day's end put it, also on days on which it is silent.

    Reports are first reduced to one per device and day. From then on only
    changes count: a device is added to its new version and taken from the old.
    Copies of a record do no harm.
    """
    last = F.max(F.struct(*ARRIVAL_ORDER, "type", "version")).alias("last")
    daily = (reports.groupBy("din", F.to_date("timestamp").alias("day")).agg(last)
             .select("din", "day", F.struct("last.type", "last.version").alias("now")).checkpoint())
    # Days are numbered without gaps: one row per day, so one task can do it.
    days = daily.select("day").distinct().select(
        "day", F.row_number().over(Window.orderBy("day")).alias("n"), F.count("*").over(Window.partitionBy()).alias("days"))
    steps = F.array(F.struct(F.lit(1).alias("by"), F.col("now").alias("at")),
                    F.struct(F.lit(-1).alias("by"), F.col("before").alias("at")))
    moves = (daily.withColumn("before", F.lag("now").over(Window.partitionBy("din").orderBy("day")))
             .where(~F.col("now").eqNullSafe(F.col("before")))
             .select("day", F.explode(steps).alias("step")).where("step.at is not null")
             .groupBy("day", "step.at.type", "step.at.version").agg(F.sum("step.by").alias("by")))
    order = Window.partitionBy("type", "version").orderBy("n")
    lasting = (moves.join(days, "day").select(
        "type", "version", F.sum("by").over(order).alias("devices"), "n",
        F.coalesce(F.lead("n").over(order) - 1, F.col("days").cast("int")).alias("until"))
        .withColumn("n", F.explode(F.sequence("n", "until"))))
    return lasting.where("devices > 0").join(days, "n").select("day", "type", "version", "devices")


def report_delay_hourly(reports: DataFrame) -> DataFrame:
    """``hour, type, reports, median_ms, p95_ms``: how long reports take from the
    device's clock (``sent``, epoch milliseconds) to the topic. The percentiles
    are exact: the smallest delays that so many per cent of the reports don't
    exceed. Expects one row per record.

    Equal delays are counted together. Counts of spans of about a minute show
    in which span a percentile lies, and only that span is sorted.
    """
    group, span_ms = ["hour", "type"], 1 << 16
    delay = F.unix_millis("timestamp").cast("decimal(20,0)") - F.col("sent").cast("decimal(20,0)")
    counts = (reports.groupBy(utc_hour(F.col("timestamp")).alias("hour"), "type", delay.alias("delay"))
              .agg(F.count("*").alias("n"))
              .withColumn("span", F.col("delay") - F.pmod("delay", F.lit(span_ms))).checkpoint())
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy("span"))
    spans = (counts.groupBy(*group, "span").agg(F.sum("n").alias("n"))
             .select(*group, "span", (upto - F.col("n")).alias("before"), upto.alias("upto"),
                     F.sum("n").over(Window.partitionBy(*group)).alias("reports")))

    def reached(count: Column, percent: int) -> Column:
        return count * 100 >= F.col("reports") * percent

    holds = [reached(F.col("upto"), percent) & ~reached(F.col("before"), percent) for percent in (50, 95)]
    so_far = F.col("before") + F.sum("n").over(Window.partitionBy(*group, "span").orderBy("delay"))
    return (counts.join(spans.where(holds[0] | holds[1]), [*group, "span"]).withColumn("so_far", so_far)
            .groupBy(*group, "reports")
            .agg(*(F.min(F.when(reached(F.col("so_far"), percent), F.col("delay"))).cast("double").alias(name)
                   for name, percent in (("median_ms", 50), ("p95_ms", 95)))))
