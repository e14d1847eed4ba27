"""Jobs over the text-line stream: tokens, totals and windowed counts.

Batch jobs read the landed lines; streaming jobs read them as a stream with
a declared schema, run to the end of what has arrived with a checkpoint in a
new folder under the shared checkpoint folder, and return what their sink
holds, read back with Spark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.timecols import hour_bucket
from driftwood.operators import words as w
from driftwood.session import prepare_session, run_folder
from driftwood.sinks.files import (latest_value_per_key, read_batches, read_partitioned,
                                   write_batch_parquet, write_text_lines)
from driftwood.sinks.live import LiveTable
from driftwood.sources.tables import read_table, read_table_stream
from driftwood.streaming.runner import AVAILABLE_NOW, dedupe_stream, run_with_restarts, start_query
from driftwood.streaming.seen import SeenRecords

# Reference SQL (DuckDB) for the token split: drop the trailing run of
# separators, then split at every separator; a separators-only line has no
# words. DuckDB's \s lacks the vertical tab, so the class is spelled out.
TOKENIZE_WORDS_SQL = r"""
WITH lines AS (SELECT DISTINCT line_id, value FROM text_lines),
parts AS (
  SELECT line_id,
    CASE WHEN regexp_full_match(value, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
         ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
    END AS words
  FROM lines)
SELECT line_id, CAST(i - 1 AS INTEGER) AS position, words[i] AS word
FROM parts, range(1, len(words) + 1) AS t(i)
"""

WORD_TOTALS_SQL = f"""
WITH tokens AS ({TOKENIZE_WORDS_SQL})
SELECT word, count(*) AS count FROM tokens GROUP BY word
"""

WINDOWED_WORD_COUNT_SQL = r"""
WITH lines AS (SELECT DISTINCT line_id, sent_at, value FROM text_lines WHERE sent_at IS NOT NULL),
parts AS (
  SELECT sent_at,
    CASE WHEN regexp_full_match(value, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
         ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
    END AS words
  FROM lines),
tokens AS (SELECT sent_at, unnest(words) AS word FROM parts),
starts AS (
  SELECT date_trunc('second', sent_at) - k * INTERVAL 1 SECOND AS window_start, word
  FROM tokens, range(5) AS offsets(k))
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word,
  count(*) AS count, word || ' : ' || CAST(count(*) AS VARCHAR) AS line
FROM starts GROUP BY window_start, word
"""

WINDOWED_WORD_COUNT_HOURLY_FILES_SQL = f"""
WITH counts AS ({WINDOWED_WORD_COUNT_SQL})
SELECT strftime(window_start, '%Y-%m-%d--%H') AS bucket, window_start, window_end, word, count
FROM counts
"""


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, folder, "text_lines")


def _line_stream(spark: SparkSession, folder: str | None, source: DataFrame | None = None,
                 dedupe: bool | str = True) -> DataFrame:
    """The text lines as a stream: ``source`` when given, else the landed
    lines in ``folder``; lines landed twice share a ``line_id`` and are kept
    once (exactly, or within an arrival horizon such as ``"1 hour"``)."""
    prepare_session(spark)
    stream = source if source is not None else read_table_stream(spark, folder, "text_lines")
    if not dedupe:
        return stream
    return dedupe_stream(stream, ["line_id"], None if dedupe is True else dedupe)


# ----------------------------------------------------------------- batch

def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence of every distinct line."""
    return w.tokenize_words(w.distinct_lines(_lines(spark, folder).select("line_id", "value")))


def approx_frequent_words(spark: SparkSession, folder: str, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all word occurrences."""
    lines = w.distinct_lines(_lines(spark, folder).select("line_id", "value"))
    return w.frequent_words(w.tokenize_words(lines), support)


def approx_distinct_words_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct words per hour of send time. Repeated lines carry
    the same words at the same time, so they need not be removed first."""
    lines = _lines(spark, folder).where(F.col("sent_at").isNotNull())
    return w.approx_distinct_words_hourly(w.tokenize_words(lines, keep=["sent_at"]))


# ----------------------------------------------------------------- streams

PANES_SCHEMA = "second TIMESTAMP, word STRING, count BIGINT, batch BIGINT"
WINDOWS_SCHEMA = "window_start TIMESTAMP, word STRING, count BIGINT"
#: Counts per word and second whose windows share a file of an hourly folder.
PANES_PER_FILE = 250_000


def _count_panes(spark: SparkSession, folder: str | None, run: str, trigger: str, source: DataFrame | None,
                 dedupe: bool | str, step: Callable[[DataFrame, list[int], int], None]) -> LiveTable:
    """Keep one count per word and second of the stream in a table of hourly
    folders, the only state there is. After each micro-batch, ``step`` gets the
    panes around those that changed, the hours touched (counted from 1970) and the
    batch's number.

    A late line, however late, finds its panes. Lines from plain text files have
    no ``line_id`` and are all taken.
    """
    prepare_session(spark)
    panes = LiveTable(f"{run}/panes", PANES_SCHEMA, ["second", "word"])
    stream = source if source is not None else read_table_stream(spark, folder, "text_lines")
    numbered = "line_id" in stream.columns
    if numbered and isinstance(dedupe, str):
        stream = dedupe_stream(stream, ["line_id"], dedupe)
    seen = SeenRecords(f"{run}/seen", [], "line_id") if numbered and dedupe is True else None

    def merged(old: Column, new: Column) -> Column:
        return F.struct((F.coalesce(old["count"], F.lit(0)) + new["count"]).alias("count"), new["batch"].alias("batch"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        lines = (batch if seen is None else seen.fresh(batch, batch_id)).persist()
        try:
            # The lines are at hand and fewer than their counts, so they tell the hours.
            hour = F.floor(F.unix_seconds("sent_at") / 3600).alias("hour")
            touched = [row.hour for row in lines.where("sent_at is not null").select(hour).distinct().collect()]
            counts = w.words_per_second(w.tokenize_words(lines, keep=["sent_at"])).withColumn(
                "batch", F.lit(batch_id).cast("long"))
            panes.upsert(counts.withColumn("part", hour_bucket(F.col("second"))), batch_id, merged,
                         parts=[_bucket(hour) for hour in touched])
            # A window may start in the hour before its last pane and end in the hour after its first.
            hours = {hour - back for hour in touched for back in (0, 1)}
            around = [_bucket(hour) for hour in {*hours, *(hour + 1 for hour in hours)}]
            step(panes.read(batch.sparkSession, F.col("part").isin(around)), sorted(hours), batch_id)
            if seen is not None:
                seen.take(lines, batch_id)
        finally:
            lines.unpersist()

    run_with_restarts(lambda: start_query(stream, f"{run}/checkpoint", trigger=trigger, foreach_batch=emit))
    return panes


def _bucket(hour: int) -> str:
    """The name of an hour, counted from 1970, as ``hour_bucket`` gives it."""
    return (dt.datetime(1970, 1, 1) + dt.timedelta(hours=hour)).isoformat("T", "hours").replace("T", "--")


def _printed_windows(windows: DataFrame, folder: str, batch_id: int) -> None:
    """``word : count`` lines through one writer."""
    write_text_lines(windows.select(w.render_word_count(F.col("word"), F.col("count")).alias("line")), folder, batch_id)


def windowed_word_count(spark: SparkSession, folder: str | None,
                        trigger: str = AVAILABLE_NOW, source: DataFrame | None = None,
                        dedupe: bool | str = True,
                        late_horizon: str | None = None,
                        run: str | None = None) -> DataFrame:
    """Word counts in 5 s windows sliding by 1 s of send time. Each micro-batch
    prints the windows that it changed as ``word : count`` lines through one
    writer; the job returns all windows.

    ``source`` may be any stream of lines with ``value`` and ``sent_at``, such as
    ``read_text_line_stream(...)``. Every line counts, however late it arrives.
    With ``late_horizon`` (e.g. ``"2 hours"``) a window is only counted and
    printed once, when the watermark passes it, and later lines are dropped.
    """
    run = run or run_folder(spark, "windowed_word_count")
    if late_horizon:
        counts = _final_windows(spark, folder, run, trigger, source, dedupe, late_horizon)
    else:
        def step(panes: DataFrame, hours: list[int], batch_id: int) -> None:
            changed = w.windows_of(panes).where(F.col("hour").isin(hours) & (F.col("batch") == batch_id))
            _printed_windows(changed, f"{run}/printed", batch_id)

        counts = w.windows_of(_count_panes(spark, folder, run, trigger, source, dedupe, step).read(spark))
    return counts.select("window_start", _window_end(), "word", "count",
                         w.render_word_count(F.col("word"), F.col("count")).alias("line"))


def _final_windows(spark: SparkSession, folder: str | None, run: str, trigger: str, source: DataFrame | None,
                   dedupe: bool | str, late_horizon: str) -> DataFrame:
    tokens = w.tokenize_words(_line_stream(spark, folder, source, dedupe), keep=["sent_at"])
    counts = w.sliding_word_counts(tokens.withWatermark("sent_at", late_horizon))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch_parquet(batch, f"{run}/windows", batch_id)
            _printed_windows(batch, f"{run}/printed", batch_id)
        finally:
            batch.unpersist()

    run_with_restarts(lambda: start_query(counts, f"{run}/checkpoint", trigger=trigger, foreach_batch=emit))
    return read_batches(spark, f"{run}/windows", WINDOWS_SCHEMA)


def _window_end():
    return (F.col("window_start") + F.expr("INTERVAL 5 SECONDS")).alias("window_end")


def windowed_word_count_hourly_files(spark: SparkSession, folder: str | None,
                                     trigger: str = AVAILABLE_NOW,
                                     source: DataFrame | None = None,
                                     dedupe: bool | str = True,
                                     run: str | None = None) -> DataFrame:
    """The sliding word counts in hourly bucket folders (``bucket=
    yyyy-MM-dd--HH``, UTC, by window start). A micro-batch writes the folders
    that it touches anew, so each holds the current counts and nothing else."""
    run = run or run_folder(spark, "windowed_word_count_hourly_files")

    def step(panes: DataFrame, hours: list[int], batch_id: int) -> None:
        # An hour goes to one file, a heavy one to more. Tasks are small enough to sort their windows in memory.
        heaviest, total = panes.groupBy("part").count().agg(F.max("count"), F.sum("count")).first()
        tasks = max(panes.sparkSession.sparkContext.defaultParallelism, 2 * (total or 0) // PANES_PER_FILE)
        windows = w.windows_of(panes, shares=1 + (heaviest or 0) // PANES_PER_FILE, tasks=tasks)
        (windows.where(F.col("hour").isin(hours)).select("bucket", "window_start", _window_end(), "word", "count")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket")
         .parquet(f"{run}/buckets"))

    _count_panes(spark, folder, run, trigger, source, dedupe, step)
    columns = "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, count BIGINT, bucket STRING"
    return read_partitioned(spark, f"{run}/buckets", columns, "bucket=*").select(
        "bucket", "window_start", "window_end", "word", "count")


def word_totals(spark: SparkSession, folder: str | None, trigger: str = AVAILABLE_NOW,
                source: DataFrame | None = None, dedupe: bool | str = True,
                run: str | None = None) -> DataFrame:
    """Running totals of every word over the whole stream.

    A streaming aggregation in update mode: partial counts are combined
    before the shuffle, state holds one row per distinct word, and each
    micro-batch emits the totals it changed. Returns the final totals.
    """
    run = run or run_folder(spark, "word_totals")
    totals = w.word_totals(w.tokenize_words(_line_stream(spark, folder, source, dedupe)))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch_parquet(batch, f"{run}/updates", batch_id)

    run_with_restarts(lambda: start_query(totals, f"{run}/checkpoint", trigger=trigger,
                                          output_mode="update", foreach_batch=emit))
    log = read_batches(spark, f"{run}/updates", "word STRING, count BIGINT")
    return latest_value_per_key(log, ["word"], "count")
