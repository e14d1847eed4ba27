"""Text-line sources.

A line stream is landed as text files (one line per row) or, with arrival
metadata, as the ``text_lines`` table. The socket source Spark offers for
tests cannot replay after a restart, so it is not used here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_line_stream(spark: SparkSession, folder: str,
                          max_files_per_trigger: int | None = None,
                          with_arrival_time: bool = True) -> DataFrame:
    """Stream newline-delimited text files as ``value`` rows.

    New files in ``folder`` are picked up by the next micro-batch, and the
    checkpoint records which files were read. With ``with_arrival_time`` a
    ``sent_at`` column holds the micro-batch's processing time, the time
    basis of a stream that carries no time of its own.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(folder)
    if with_arrival_time:
        lines = lines.withColumn("sent_at", F.current_timestamp())
    return lines
