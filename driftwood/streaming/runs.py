"""Runs of reports that end when a key stays quiet, merged batch by batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.operators.ordered import gap_sessions, join_runs
from driftwood.sinks.live import LiveTable


def _day(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def merge_runs(runs: LiveTable, rows: DataFrame, batch_id: int, idle_seconds: int) -> DataFrame:
    """Merge a batch's rows (``din, timestamp``) into a table of runs ``din,
    run_start, run_end, reports``, whose parts are the days of ``run_end``.
    Returns the changes.

    The batch is first reduced to its own runs. Of the stored ones only those are
    read that belong to its devices and end late enough to touch them.
    """
    columns = ["din", "run_start", "run_end", "reports"]
    spark = rows.sparkSession

    def change() -> DataFrame:
        new = gap_sessions(rows, "din", "timestamp", idle_seconds).withColumnRenamed("rows", "reports").select(*columns)
        low = F.lit(rows.agg(F.min("timestamp")).first()[0]) - F.expr(f"INTERVAL {idle_seconds} SECONDS")
        old = (runs.read(spark, F.col("part") >= _day(low)).where(F.col("run_end") >= low)
               .join(rows.select("din").distinct(), "din", "left_semi").select(*columns))
        both = old.select(F.lit(-1).alias("n"), *columns).union(
            join_runs(old.union(new), "din", idle_seconds).select(F.lit(1).alias("n"), *columns))
        return (both.groupBy(*columns).agg(F.sum("n").alias("n")).where("n != 0")
                .select((F.col("n") > 0).alias("is_add"), *columns, _day(F.col("run_end")).alias("part")))

    return runs.apply(spark, batch_id, change)
