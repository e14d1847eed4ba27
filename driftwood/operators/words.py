"""Word counting over a stream of text lines.

Lines have ``line_id, sent_at, value``. A landed copy can hold a line twice
with the same id; those rows are copies, so one is kept where multiplicity
matters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.functions.text import split_words
from driftwood.functions.timecols import hour_bucket, utc_hour
from driftwood.operators.windows import sliding_window_counts


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``. Rows sharing a ``line_id`` are verbatim
    copies, so removing equal rows (a hash aggregation) is enough."""
    return lines.distinct()


def tokenize_words(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence: ``line_id, position, word`` plus ``keep``.
    Lines of plain text files have no ``line_id``."""
    keep = [name for name in ("line_id", *(keep or [])) if name in lines.columns]
    return lines.select(*keep,
                        F.posexplode(split_words(F.col("value"))).alias("position", "word"))


def word_totals(tokens: DataFrame) -> DataFrame:
    """Occurrences per distinct word (exact text)."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def render_word_count(word: Column, count: Column) -> Column:
    """The printed form of a count: ``word : count``."""
    return F.concat(word, F.lit(" : "), count.cast("string"))


def sliding_word_counts(tokens: DataFrame, time_col: str = "sent_at",
                        size: str = "5 seconds", slide: str = "1 second") -> DataFrame:
    """Word counts in sliding windows, with the printed line."""
    counts = sliding_window_counts(tokens.where(F.col(time_col).isNotNull()),
                                   time_col, "word", "count", size, slide)
    return counts.withColumn("line", render_word_count(F.col("word"), F.col("count")))


def words_per_second(tokens: DataFrame) -> DataFrame:
    """``second, word, count`` of tokens with a send time."""
    second = F.timestamp_seconds(F.floor(F.unix_micros("sent_at") / 1_000_000)).alias("second")
    return (tokens.where(F.col("sent_at").isNotNull()).groupBy(second, "word")
                  .agg(F.count(F.lit(1)).alias("count")))


def windows_of(panes: DataFrame, panes_per_window: int = 5, shares: int = 1000, tasks: int | None = None) -> DataFrame:
    """Windows of so many seconds, one starting each second, from counts per
    second (one row per word and second); ``hour`` is the hour since 1970 in which
    a window starts, ``bucket`` that hour's name and ``batch`` the last batch that
    changed one of a window's panes.

    Panes are shuffled, not the more numerous windows: each hour's words are dealt
    to ``shares`` groups, with the panes that its last windows share with the next
    hour; each group stays in one of the ``tasks``. A window is made at its first
    pane, from that and the ones that follow. A condition on ``hour`` holds before
    the shuffle, and a bucket is named once per pane, not once per window.
    """
    at, reach = F.unix_seconds("second"), panes_per_window - 1
    hours = F.sequence(F.floor((at - reach) / 3600), F.floor(at / 3600))
    dealt = (panes.select(F.explode(hours).alias("hour"), F.pmod(F.xxhash64("word"), F.lit(shares)).alias("share"),
                          "word", at.alias("at"), "count", "batch")
             .repartition(*([tasks] if tasks else []), "hour", "share"))
    in_order = Window.partitionBy("hour", "share", "word").orderBy("at")
    following = [f"next{k}" for k in range(1, panes_per_window)]
    first = F.greatest(F.col("at") - reach, F.lag("at").over(in_order) + 1, F.col("hour") * 3600)
    bucket = hour_bucket(F.timestamp_seconds(F.col("hour") * 3600))
    owned = (dealt.select("*", first.alias("first"), F.least("at", F.col("hour") * 3600 + 3599).alias("last"),
                          *(F.lead(F.struct("at", "count", "batch"), k).over(in_order).alias(name)
                            for k, name in enumerate(following, 1)))
             .where("first <= last").withColumn("bucket", bucket)
             .select("hour", "bucket", "word", "count", "batch", *following,
                     F.explode(F.sequence("first", "last")).alias("start")))

    def inside(name: str, value: str) -> Column:
        return F.when(F.col(f"{name}.at") <= F.col("start") + reach, F.col(f"{name}.{value}")).otherwise(0)

    count = sum((inside(name, "count") for name in following), F.col("count"))
    batch = F.greatest(F.lit(0), "batch", *(inside(name, "batch") for name in following))
    return owned.select(F.timestamp_seconds("start").alias("window_start"), "word", count.alias("count"),
                        batch.alias("batch"), "hour", "bucket")


def frequent_words_exact(tokens: DataFrame, support: float = 0.001) -> DataFrame:
    """Words that make up at least ``support`` of all occurrences, with exact
    counts.

    The aggregation combines map-side, so each task sends one row per
    distinct word it saw. The total is a scalar subquery over those counts,
    which Spark computes once and inlines into the filter.
    """
    counts = word_totals(tokens)
    total = counts.agg(F.sum("count"))
    return (counts.where(F.col("count") >= F.lit(support) * total.scalar())
                  .select("word", F.col("count").alias("est_count")))


def frequent_words(tokens: DataFrame, support: float = 0.001, max_items: int = 20000,
                   fan_in: int = 1024) -> DataFrame:
    """Words that make up at least ``support`` of all occurrences, with
    estimated counts, from frequent-items sketches.

    Each task builds one sketch of at most ``max_items`` items; sketches are
    merged in a tree (first within ``fan_in`` groups of tasks, then once), so
    the shuffle carries one fixed-size sketch per task and no merge takes
    more than about ``fan_in`` sketches. A frequent-items sketch errs by at
    most 3.5 / (its map size) of all occurrences per count; tracking 20000
    items the map holds at least 16384 entries, so the error is below
    0.00022 of all occurrences. Reporting estimates of at least
    0.75 x ``support`` therefore reports every word at ``support`` or above
    and none below 0.5 x ``support`` (for the default support of 0.001).
    The ``k`` passed to the estimate is not a cap on the answer: words whose
    estimate reaches the threshold each hold more than 0.5 x ``support`` of
    all occurrences, so there are fewer than 2 / ``support`` of them.
    """
    shard = F.pmod(F.spark_partition_id(), F.lit(fan_in))
    per_shard = tokens.groupBy(shard.alias("_shard")).agg(
        F.expr(f"approx_top_k_accumulate(word, {max_items})").alias("_sketch"),
        F.count(F.lit(1)).alias("_n"))
    merged = per_shard.agg(
        F.expr(f"approx_top_k_combine(_sketch, {max_items})").alias("_sketch"),
        F.sum("_n").alias("_n"))
    k = math.ceil(2 / support)
    if max_items < k:
        raise ValueError(f"max_items must be at least {k} for support {support}")
    top = merged.select(F.explode(F.expr(f"approx_top_k_estimate(_sketch, {k})")).alias("t"), "_n")
    return (top.where(F.col("t.count") >= F.lit(0.75 * support) * F.col("_n"))
               .select(F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("est_count")))


def approx_distinct_words_hourly(tokens: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct words per UTC hour of send time from HyperLogLog
    sketches (about 0.8% standard error at the default; small counts are
    exact)."""
    return (tokens.where(F.col("sent_at").isNotNull())
                  .groupBy(utc_hour(F.col("sent_at")).alias("hour"))
                  .agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_config_k))
                       .alias("words")))
