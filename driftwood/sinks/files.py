"""File sinks: hourly bucket folders, printed text and exactly-once loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.session import run_folder

#: What a single writer reads at a time: compressed bytes, from files of at most so many lines.
TURN_BYTES = 32 * 2 ** 20
TURN_LINES = 2_000_000


def query_id(spark: SparkSession) -> str:
    """The streaming query whose micro-batch is being written. A restarted query
    keeps its id. Outside a stream the id is ``none``."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def batch_folder(spark: SparkSession, root: str, batch_id: int) -> str:
    """The folder of one micro-batch of one streaming query: a replayed batch
    finds its own folder again, and another query that writes to the same target
    gets other folders."""
    return f"{root}/run={query_id(spark)}/batch={batch_id}"


def write_text_lines(batch: DataFrame, folder: str, batch_id: int,
                     column: str = "line", single_writer: bool = True) -> None:
    """Print one micro-batch as text lines into its own folder.

    ``single_writer`` prints through one task at a time, like a sink with
    parallelism one; the rest of the query stays parallel. The lines are first
    stored by all tasks, then printed in turns of about ``TURN_BYTES``, so that no
    task has to read a whole batch. Rewriting the same batch after a restart
    replaces its folder, so replays do not repeat lines.
    """
    spark, printed = batch.sparkSession, batch_folder(batch.sparkSession, folder, batch_id)
    lines = batch.select(F.col(column).cast("string").alias("line"))
    if not single_writer:
        lines.write.mode("overwrite").text(printed)
        return
    waiting = run_folder(spark, "lines-to-print")
    lines.write.option("maxRecordsPerFile", TURN_LINES).parquet(waiting)
    turns, room = [[]], TURN_BYTES
    for path, size in _file_sizes(spark, waiting):
        if turns[-1] and size > room:
            turns.append([])
            room = TURN_BYTES
        turns[-1].append(path)
        room -= size
    for number, paths in enumerate(turns):
        turn = spark.read.schema("line STRING").parquet(*(paths or [waiting]))
        turn.coalesce(1).write.mode("append" if number else "overwrite").text(printed)


def _file_sizes(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """The data files of a folder in order, with their bytes, as its file system lists them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return sorted((file.getPath().toString(), file.getLen()) for file in files
                  if file.getPath().getName().startswith("part-"))


def write_batch_parquet(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder; a replay replaces it."""
    batch.write.mode("overwrite").parquet(batch_folder(batch.sparkSession, folder, batch_id))


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read what ``write_batch_parquet`` wrote, with the ``batch`` number;
    empty when no batch was written."""
    return read_partitioned(spark, folder, f"{schema}, run STRING, batch BIGINT", "run=*/batch=*").drop("run")


def read_partitioned(spark: SparkSession, folder: str, schema: str, pattern: str) -> DataFrame:
    """Read partition folders matching ``pattern`` under ``folder`` with a
    declared schema; an empty frame when nothing has been written yet."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(f"{folder}/{pattern}")


def latest_value_per_key(updates: DataFrame, keys: list[str], value: str,
                         order: str = "batch") -> DataFrame:
    """Fold an update log to one fixed-width ``value`` per key: the one with
    the greatest ``order``. With a numeric value this is a hash aggregation;
    other columns should be derived from the key afterwards."""
    return updates.groupBy(*keys).agg(F.max_by(value, order).alias(value))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)

