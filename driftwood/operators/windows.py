"""Time-window aggregations shared by the device and word jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sliding_window_counts(df: DataFrame, time_col: str, key: str, out_col: str,
                          size: str = "5 seconds", slide: str = "1 second") -> DataFrame:
    """Rows per key in sliding windows ``[start, start + size)`` that start
    every ``slide`` (epoch-aligned); each row falls in size/slide windows.
    Spark expands each row into its windows and counts map-side before the
    shuffle on (window, key)."""
    return (df.groupBy(F.window(time_col, size, slide).alias("w"), key)
              .agg(F.count(F.lit(1)).alias(out_col))
              .select(F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), key, out_col))
