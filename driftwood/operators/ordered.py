"""Per-key ordered operations that stay spread out when one key is hot.

A window ``PARTITION BY key ORDER BY time`` puts every row of a key into one
task. A single device can send a large share of a topic, so these helpers
split each key's rows into time buckets, do the ordered work inside each
``(key, bucket)`` and then carry the one value each bucket needs from the
bucket before it. Buckets follow the time order, so the result equals the
plain per-key window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 60


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000))


def with_previous(df: DataFrame, key: str, time_col: str, tiebreak: list[str],
                  value_col: str, out_col: str,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the key's previous row in the order
    ``(time_col, *tiebreak)``, or null for the key's first row."""
    order = [time_col, *tiebreak]
    rows = df.withColumn("_bucket", time_bucket(F.col(time_col), bucket_seconds))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)
    rows = (rows.withColumn("_prev", F.lag(value_col).over(in_bucket))
                .withColumn("_first", F.row_number().over(in_bucket) == 1)
                .withColumn("_last", F.lead(F.lit(1)).over(in_bucket).isNull()))
    # The rows are read twice below. A reliable checkpoint (in the shared
    # checkpoint folder) computes them once and keeps their partitioning by
    # (key, bucket), so the join back does not shuffle them again.
    rows = rows.checkpoint(eager=True)
    # The last value of every (key, bucket), then the one of the bucket before.
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    carry = (rows.where("_last")
                 .select(key, "_bucket", F.lag(value_col).over(by_bucket).alias("_carry")))
    return (rows.join(carry, [key, "_bucket"], "left")
                .withColumn(out_col, F.when(F.col("_first"), F.col("_carry"))
                                      .otherwise(F.col("_prev")))
                .drop("_bucket", "_prev", "_first", "_last", "_carry"))


def gap_sessions(df: DataFrame, key: str, time_col: str, gap_seconds: int,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Split each key's rows into runs: a row more than ``gap_seconds`` after
    the key's previous row starts a new run. One row per key and run with
    ``run_start``, ``run_end`` (first and last time) and ``rows``.

    Runs are first built inside ``(key, bucket)``, so no task holds more than
    one bucket of a key; the few run pieces per bucket are then merged across
    buckets with a session window whose gap extends each piece's end.
    """
    gap = f"{gap_seconds} seconds"
    pieces = (df.withColumn("_bucket", time_bucket(F.col(time_col), bucket_seconds))
                .groupBy(key, "_bucket", F.session_window(time_col, gap).alias("_s"))
                .agg(F.min(time_col).alias("run_start"), F.max(time_col).alias("run_end"),
                     F.count(F.lit(1)).alias("reports")))
    return join_runs(pieces, key, gap_seconds).withColumnRenamed("reports", "rows")


def join_runs(runs: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Join each key's runs (``run_start, run_end, reports``) that overlap or lie
    at most ``gap_seconds`` apart."""
    span_micros = F.unix_micros("run_end") - F.unix_micros("run_start") + gap_seconds * 1_000_000
    span = F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(0),
                           (span_micros / F.lit(1_000_000)).cast("decimal(18,6)"))
    return (runs.groupBy(key, F.session_window("run_start", span).alias("_run"))
                .agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
                     F.sum("reports").alias("reports"))
                .drop("_run"))
