"""Batch jobs over a landed copy of the device topic.

Each job takes the session and the folder holding the landed tables and
returns a DataFrame; nothing is collected. The landed copy can repeat a
record verbatim, so jobs whose answer depends on multiplicity first keep one
row per ``(topic, partition, offset)``; jobs that take a max, a distinct
count or an ordered difference do not need to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import devices as dev
from driftwood.session import prepare_session
from driftwood.sources.tables import read_table, spread_for_cpu
from driftwood.sources.topic import distinct_records


def _records(spark: SparkSession, folder: str, columns: list[str],
             parses: bool = True) -> DataFrame:
    """The landed topic's columns; inputs that will be parsed are spread
    over all cores first when the scan yields few partitions."""
    prepare_session(spark)
    records = read_table(spark, folder, "device_messages").select(*columns)
    return spread_for_cpu(records) if parses else records


def filter_not_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose message is not null or blank, unchanged."""
    records = _records(spark, folder, [*dev.RECORD_KEY, "value"], parses=False)
    return distinct_records(dev.filter_not_blank(records))


def validate_device_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with the first reason it is rejected, or null."""
    records = _records(spark, folder, [*dev.RECORD_KEY, "value"])
    return distinct_records(dev.validate_device_reports(records))


def extract_device_reports(spark: SparkSession, folder: str) -> DataFrame:
    """``din, type, version`` of every valid report."""
    records = _records(spark, folder, [*dev.RECORD_KEY, "value"])
    return distinct_records(dev.extract_device_reports(records))


def label_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw message behind the debug label."""
    records = _records(spark, folder, [*dev.RECORD_KEY, "value"], parses=False)
    return distinct_records(dev.label_raw_messages(records))


def render_device_info(spark: SparkSession, folder: str) -> DataFrame:
    """``din : type:version`` for every valid, non-blank report."""
    records = dev.filter_not_blank(_records(spark, folder, [*dev.RECORD_KEY, "value"]))
    return distinct_records(dev.render_device_info(dev.extract_device_reports(records)))


def encode_device_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid report encoded as a topic message and decoded back."""
    records = dev.filter_not_blank(_records(spark, folder, [*dev.RECORD_KEY, "value"]))
    return distinct_records(dev.encode_device_records(dev.extract_device_reports(records)))


def reject_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per hour of record time and reason.

    Copies of a record are verbatim, so they get the same reason; parsing
    first lets only the (few) rejected keys cross the dedup shuffle instead
    of every raw message.
    """
    records = _records(spark, folder, [*dev.RECORD_KEY, "value", "timestamp"])
    rejected = dev.rejected_reports(dev.with_report(records)).select(
        *dev.RECORD_KEY, "timestamp", F.col("reason"))
    return dev.count_rejects_hourly(distinct_records(rejected))


def latest_report_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's last valid report and which record sent it."""
    records = _records(spark, folder, [*dev.RECORD_KEY, "value", "timestamp"])
    return dev.latest_report_per_device(dev.valid_reports(records))


def device_type_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reports per type in 5 s windows sliding by 1 s of record time."""
    records = _records(spark, folder, [*dev.RECORD_KEY, "value", "timestamp"])
    reports = dev.valid_reports(records, keep=[*dev.RECORD_KEY, "timestamp"])
    return dev.device_type_sliding_counts(
        distinct_records(reports.select(*dev.RECORD_KEY, "timestamp", "type")))


def device_version_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a device's reported version, in arrival order."""
    records = _records(spark, folder, [*dev.RECORD_KEY, "value", "timestamp"])
    return dev.device_version_changelog(dev.valid_reports(records))


def approx_distinct_devices_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reporting devices per hour of record time."""
    records = _records(spark, folder, [*dev.RECORD_KEY, "value", "timestamp"])
    return dev.approx_distinct_devices_hourly(
        dev.valid_reports(records, keep=["timestamp"]))


def device_report_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reports per device over the whole topic."""
    records = _records(spark, folder, [*dev.RECORD_KEY, "value", "timestamp"])
    reports = dev.valid_reports(records).select(*dev.RECORD_KEY, "din")
    return dev.device_report_counts(distinct_records(reports))


def device_report_runs(spark: SparkSession, folder: str, idle_seconds: int = 360) -> DataFrame:
    """Per device, runs of reports with no silence longer than ``idle_seconds``."""
    records = _records(spark, folder, [*dev.RECORD_KEY, "value", "timestamp"])
    reports = dev.valid_reports(records).select(*dev.RECORD_KEY, "timestamp", "din")
    return dev.device_report_runs(distinct_records(reports), idle_seconds)


# Reference SQL (DuckDB) for the jobs whose answer plain SQL states exactly.
# Java whitespace: U+0009-U+000D, U+001C-U+001F, U+0020, U+1680,
# U+2000-U+2006, U+2008-U+200A, U+2028, U+2029, U+205F, U+3000.
FILTER_NOT_BLANK_SQL = r"""
SELECT DISTINCT topic, "partition", "offset", value
FROM device_messages
WHERE regexp_matches(value, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
"""

LABEL_RAW_MESSAGES_SQL = """
SELECT DISTINCT topic, "partition", "offset", 'Stream Value ========== ' || value AS labeled
FROM device_messages
"""


def device_table_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Devices whose table row differs from what they last reported, plus
    reporting devices missing from the table and table rows that never
    report."""
    records = _records(spark, folder, [*dev.RECORD_KEY, "value", "timestamp"])
    latest = dev.latest_report_per_device(dev.valid_reports(records))
    return dev.device_table_drift(latest, read_table(spark, folder, "device_info"))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Which producers send rejected reports, why, and over what time span.
    Only rejected records (a few per cent) cross the dedup shuffle."""
    records = _records(spark, folder, [*dev.RECORD_KEY, "key", "value", "timestamp"])
    rejected = dev.rejected_reports(dev.with_report(records)).select(
        *dev.RECORD_KEY, "key", "timestamp", "reason")
    return dev.quarantine_summary(distinct_records(rejected))


def device_silence_report(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    """Devices of the device table without a valid report in the last ``hours``
    before the topic's latest record, with the time of their last one."""
    records = _records(spark, folder, [*dev.RECORD_KEY, "value", "timestamp"])
    last = dev.valid_reports(records, keep=["timestamp"]).groupBy("din").agg(F.max("timestamp").alias("last_ts"))
    end = records.agg(F.max("timestamp")).scalar()
    recent = F.col("last_ts") >= end - F.expr(f"INTERVAL {hours} HOURS")
    return (read_table(spark, folder, "device_info").join(last, "din", "left")
            .where(~F.coalesce(recent, F.lit(False)))
            .select("din", "device_type", "device_version", "last_ts"))


def device_version_rollout_daily(spark: SparkSession, folder: str) -> DataFrame:
    """How many devices of each type run each version, day by day, to follow a
    firmware roll-out."""
    records = _records(spark, folder, [*dev.RECORD_KEY, "value", "timestamp"])
    return dev.version_rollout_daily(dev.valid_reports(records))


def device_report_delay_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 95th percentile of the reports' delay per hour and type, to
    notice devices that buffer or lag."""
    records = _records(spark, folder, [*dev.RECORD_KEY, "value", "timestamp"])
    reports = dev.enforce_valid(dev.with_report(records), dev.ON_ERROR_QUARANTINE).select(
        *dev.RECORD_KEY, "timestamp", "report.type", F.col("report.sent").cast("bigint").alias("sent"))
    return dev.report_delay_hourly(distinct_records(reports))
