"""Exact duplicates by sorting the texts' contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.tables import read_table, stored, without_repeated_rows

#: White space that doesn't count when texts are compared.
BLANKS = r"[\x20\x09-\x0D]+"
#: Rows looked at to find texts so common that several tasks should share them.
SAMPLE_ROWS = 20_000
COMMON_ROWS = 10
SLICES = 64
#: Code points of a text that its place among the partitions depends on.
HEAD = 32


def normalized(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, "")


def _common_texts(docs: DataFrame) -> list[int]:
    """Hashes of texts that make up a noticeable share of the rows, found in a
    sample; at most SAMPLE_ROWS / COMMON_ROWS. They decide only how the rows
    are spread over tasks, never which texts are equal."""
    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    seen = docs.sample(share, seed=7).groupBy(F.xxhash64(normalized(F.col("text"))).alias("h")).count()
    return [row.h for row in seen.filter(F.col("count") >= COMMON_ROWS).orderBy(F.desc("count"), "h")
            .limit(SAMPLE_ROWS // COMMON_ROWS).collect()]


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of
    ``docs`` (doc_id, text); other columns are ignored.

    Texts are equal if they are identical without white space; null counts as
    empty. Of equal texts the row with the longest original text stays, then
    the one with the smallest doc_id. If that row is repeated, one of its
    copies stays.

    The rows are range-partitioned by their normalised text at sampled
    splitters and sorted, so that equal texts are adjacent, and each text is
    compared in full with its neighbour. Very common texts are cut into slices
    that sort apart; their groups, one row per text and slice, are put
    together afterwards.
    """
    common = _common_texts(docs)
    text = F.coalesce("text", F.lit(""))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int")
    rows = docs.select(F.col("doc_id").cast("long"), F.length(text).alias("length"),
                       normalized(F.col("text")).alias("content"))
    in_common = F.xxhash64("content").isin(common) if common else F.lit(False)
    rows = rows.withColumn("slice", F.when(in_common, part).otherwise(-1))
    # Splitters hold a text's beginning and a hash for texts that begin alike, so that their sample stays small.
    order = F.left("content", F.lit(HEAD)).alias("head"), F.xxhash64("content").alias("code")
    rows = rows.select("*", *order).repartitionByRange("head", "code", "slice")
    equal = Window.partitionBy("head", "code", "slice", "content")
    best_first = equal.orderBy(F.desc("length"), "doc_id")
    everyone = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = stored(rows.select(
        "doc_id", "length", "slice", F.sha2("content", 256).alias("text_sha256"),
        F.row_number().over(best_first).alias("place"),
        F.first("doc_id").over(best_first).alias("keep_id"),
        F.count("*").over(everyone).alias("group_size")), "exact-duplicates")

    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    whole = found.filter("slice < 0").withColumn("kept", F.col("place") == 1).select(*columns)
    if not common:
        return whole
    # One row per slice of a common text, so at most SLICES for each of a bounded number of texts.
    heads = found.filter("slice >= 0 and place = 1")
    merged = heads.groupBy("text_sha256").agg(
        F.min_by(F.struct("keep_id", "slice"), F.struct(-F.col("length"), "doc_id", "slice")).alias("best"),
        F.sum("group_size").alias("total"))
    sliced = (found.filter("slice >= 0").join(F.broadcast(merged), "text_sha256")
              .select("doc_id", F.col("best.keep_id").alias("keep_id"), F.col("total").alias("group_size"),
                      ((F.col("place") == 1) & (F.col("slice") == F.col("best.slice"))).alias("kept"), "text_sha256"))
    return whole.union(sliced)


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns."""
    kept = exact_duplicates(docs).filter("kept").select("doc_id")
    return without_repeated_rows(docs.join(kept, "doc_id", "left_semi"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts and whether it stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))
