"""Running streaming queries: checkpoints, triggers and restarts.

A query started here keeps its source offsets and state in its checkpoint
folder, so a stopped or failed query resumes where it stopped without losing
or repeating input. ``trigger="available_now"`` processes what has arrived
and stops; a processing-time interval such as ``"500 milliseconds"`` keeps
the query running.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger(__name__)

AVAILABLE_NOW = "available_now"
# Restart policy of the device jobs: four more attempts, ten seconds apart.
RESTART_ATTEMPTS = 4
RESTART_DELAY_SECONDS = 10.0


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_query(df: DataFrame, checkpoint: str, *, trigger: str = AVAILABLE_NOW,
                output_mode: str = "append", name: str | None = None,
                foreach_batch: Callable[[DataFrame, int], None] | None = None,
                sink_format: str | None = None, path: str | None = None,
                partition_by: list[str] | None = None,
                options: dict[str, str] | None = None,
                no_data_batches: bool = True) -> StreamingQuery:
    """Start one streaming query writing to a sink format or a batch function.

    ``no_data_batches=False`` skips the micro-batches Spark runs only because
    the watermark moved; use it when such a batch cannot emit anything (its
    state clean-up then happens with the next batch of data).
    """
    writer = (df.writeStream.option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    writer = writer.queryName(name or checkpoint)
    writer = with_trigger(writer, trigger)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(sink_format or "parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    conf = df.sparkSession.conf
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    previous = conf.get(key, "true")
    if not no_data_batches:
        # The query copies the session's settings when it starts.
        conf.set(key, "false")
    try:
        return writer.start(path) if path else writer.start()
    finally:
        conf.set(key, previous)


def run_with_restarts(start: Callable[[], StreamingQuery], *,
                      attempts: int = RESTART_ATTEMPTS,
                      delay_seconds: float = RESTART_DELAY_SECONDS,
                      timeout_seconds: float | None = None) -> None:
    """Run a query until it ends or is stopped (or for ``timeout_seconds``),
    restarting it from its checkpoint after a failure, up to ``attempts`` more
    times."""
    failures = 0
    while True:
        query = start()
        try:
            finished = query.awaitTermination(timeout_seconds)
            if not finished:
                query.stop()
            return
        except StreamingQueryException:
            failures += 1
            if failures > attempts:
                raise
            log.warning("query %s failed (%d of %d restarts used); restarting",
                        query.name, failures, attempts, exc_info=True)
            time.sleep(delay_seconds)


def run_all_with_restarts(starts: list[Callable[[], StreamingQuery]]) -> None:
    """Run several queries side by side, each with its own restarts."""
    with ThreadPoolExecutor(len(starts)) as pool:
        for done in [pool.submit(run_with_restarts, start) for start in starts]:
            done.result()


class RunningJob:
    """A streaming job in the background; see ``start_job``."""

    def __init__(self, spark: SparkSession, run: str, job: Callable[[], DataFrame]):
        self.spark, self.run = spark, run
        self._pool = ThreadPoolExecutor(1)
        self._result = self._pool.submit(job)
        self._pool.shutdown(wait=False)

    @property
    def queries(self) -> list[StreamingQuery]:
        """The job's active queries, with their status and progress."""
        return [query for query in self.spark.streams.active if (query.name or "").startswith(self.run)]

    def stop(self) -> DataFrame:
        """Stop the job after its current micro-batch and return what its sink
        holds. The job can be started again with the same ``run`` folder."""
        while not self._result.done():
            for query in self.queries:
                if query.status["isTriggerActive"]:
                    continue  # stopping now would interrupt a micro-batch
                query.stop()
            time.sleep(0.05)
        return self._result.result()


def start_job(job: Callable[..., DataFrame], spark: SparkSession, folder: str | None, *, run: str,
              trigger: str = "500 milliseconds", **options) -> RunningJob:
    """Start a streaming job that keeps running, in the background."""
    return RunningJob(spark, run, lambda: job(spark, folder, run=run, trigger=trigger, **options))


def dedupe_stream(df: DataFrame, keys: list[str], horizon: str | None = None) -> DataFrame:
    """Keep the first row of each key in a stream.

    Without ``horizon`` every key seen is kept in the state store, which is
    exact however far apart copies arrive. With ``horizon`` (e.g.
    ``"1 hour"``) a key is kept only for that long after it arrived, which
    bounds the state to the keys of one horizon: the watermark runs on
    arrival time, so no row is ever dropped as late, and copies that arrive
    further apart than the horizon are both kept. Kafka sources need
    neither: a record's ``(topic, partition, offset)`` is unique there.
    """
    if horizon:
        arrived = df.withColumn("_arrived", F.current_timestamp())
        return (arrived.withWatermark("_arrived", horizon)
                .dropDuplicatesWithinWatermark(keys).drop("_arrived"))
    return df.dropDuplicates(keys)
