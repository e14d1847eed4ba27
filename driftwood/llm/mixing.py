"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix should take it. Among
all rates between 0 and MOST_COPIES whose expected words meet the sources'
targets, the ones closest in entropy to "once each" are exponential tilts of
the document's size, with one multiplier per source. The multipliers solve a
convex dual problem, found by Newton steps whose sums Spark computes. Rates are
then rounded to whole copies so that each source stays within about one
document of its target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
#: No document is taken more often, and no target exceeds this multiple of its source.
MOST_COPIES = 2
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
_STEEPEST = 1e6  # a multiplier this large takes every document 0 or MOST_COPIES times
_BINS = 1024


def token_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
                  share: float = SHARE) -> dict[str | None, float]:
    """Each source's target words: ``share`` times all words, dealt by weight.
    Sources take the weights in turn, by code point and null last. What would
    exceed MOST_COPIES times a source's words goes to the others by weight."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_names = share * sum(sizes.values()), names
    while open_names:
        unit = left / sum(weight[name] for name in open_names)
        full = [name for name in open_names if unit * weight[name] > MOST_COPIES * sizes[name]]
        if not full:
            return targets | {name: unit * weight[name] for name in open_names}
        targets |= {name: float(MOST_COPIES * sizes[name]) for name in full}
        left -= sum(targets[name] for name in full)
        open_names = [name for name in open_names if name not in targets]
    return targets


def _rate(multiplier: Column, size: Column, scale: Column) -> Column:
    """MOST_COPIES / (1 + exp(-multiplier * size / scale)): once for a multiplier of zero."""
    return MOST_COPIES / (1 + F.exp(-F.least(F.lit(700.0), F.greatest(F.lit(-700.0), multiplier * size / scale))))


def _per_source(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """A small table with a row for each source, which joins stay local with."""
    return F.broadcast(spark.createDataFrame(rows, columns))


def _balance(spark: SparkSession, histogram: DataFrame, sizes: dict[int, tuple[int, int]],
             targets: dict[int, float], steps: int = 60) -> dict[int, float]:
    """Each source's multiplier, by Newton steps that fall back to bisection."""
    low, high = dict.fromkeys(targets, -_STEEPEST), dict.fromkeys(targets, _STEEPEST)
    found = {k: _STEEPEST if targets[k] >= MOST_COPIES * sizes[k][0] else 0.0 for k in targets}
    todo = {k for k in targets if found[k] == 0.0 and sizes[k][0]}
    for _ in range(steps):
        if not todo:
            break
        state = _per_source(spark, [(k, found[k], sizes[k][0] / sizes[k][1]) for k in todo],
                            "source_key int, multiplier double, scale double")
        rate = _rate(F.col("multiplier"), F.col("size"), F.col("scale"))
        sums = (histogram.join(state, "source_key").groupBy("source_key").agg(
            F.sum(F.col("documents") * F.col("size") * rate).alias("words"),
            F.sum(F.col("documents") * F.col("size") * F.col("size") / F.col("scale") * rate
                  * (1 - rate / MOST_COPIES)).alias("slope"))).collect()
        for row in sums:
            k, excess = row.source_key, row.words - targets[row.source_key]
            if abs(excess) <= 1e-9 * targets[k] + 1e-6:
                todo.discard(k)
                continue
            (high if excess > 0 else low)[k] = found[k]
            step = found[k] - excess / row.slope if row.slope > 0 else math.inf
            found[k] = step if low[k] < step < high[k] else (low[k] + high[k]) / 2
    return found


def _cut_points(spark: SparkSession, extras: DataFrame, wanted: dict[int, float]) -> dict[int, float]:
    """For each source the value of ``order`` below which the documents' sizes
    add up to what is wanted, to within half a document. Each pass sums words
    in bins and goes on inside the bin where the sum is reached, until that
    bin holds one document (or equal places)."""
    start, width, left = dict.fromkeys(wanted, 0.0), dict.fromkeys(wanted, 1.0), dict(wanted)
    todo = set(wanted)
    while todo:
        state = _per_source(spark, [(k, start[k], width[k]) for k in todo],
                            "source_key int, start double, width double")
        place = F.floor((F.col("order") - F.col("start")) / F.col("width") * _BINS)
        bins: dict[int, dict[int, tuple[int, int]]] = {k: {} for k in todo}
        for row in (extras.join(state, "source_key").withColumn("bin", place)
                    .filter((F.col("bin") >= 0) & (F.col("bin") < _BINS)).groupBy("source_key", "bin")
                    .agg(F.sum("size").alias("words"), F.count("*").alias("documents")).collect()):
            bins[row.source_key][row.bin] = row.words, row.documents
        for k, found in bins.items():
            for at in sorted(found):
                words, documents = found[at]
                if left[k] < words:
                    width[k] /= _BINS
                    start[k] += width[k] * at
                    if documents == 1 or width[k] < 1e-12:
                        start[k] += width[k] * (2 * left[k] >= words)
                        todo.discard(k)
                    break
                left[k] -= words
            else:
                start[k] += width[k]
                todo.discard(k)
    return start


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` for every row of ``docs``
    (doc_id, text, source); other columns are ignored.

    ``size`` counts the text's words, ``target`` is the number of words that
    the mix should take from the row's source, and ``copies`` says how often
    it takes the row. Null and empty texts have no words and are taken once.
    A null source is a source of its own. The same rows give the same mix.
    The driver holds one row for each source, as many as there are weights.
    """
    spark = docs.sparkSession
    sized = stored(docs.select(F.col("doc_id").cast("long"), "source",
                               F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")),
                   "mixing-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).collect()
    if not totals:
        return sized.select("doc_id", "size", F.col("size").alias("source_size"), F.lit(0.0).alias("target"),
                            F.lit(0).alias("copies"))
    goal = token_targets({row.source: row.size for row in totals}, weights, share)
    keys = {row.source: k for k, row in enumerate(totals)}
    sizes = {k: (row.size, row.documents) for k, row in enumerate(totals)}
    targets = {keys[name]: words for name, words in goal.items()}
    named = _per_source(spark, [(name, k, sizes[k][0], targets[k]) for name, k in keys.items()],
                        "name string, source_key int, source_size long, target double")
    rows = sized.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")

    histogram = stored(rows.groupBy("source_key", "size").agg(F.count("*").alias("documents")), "mixing-histogram")
    found = _balance(spark, histogram, sizes, targets)
    tilts = _per_source(spark, [(k, found[k], max(1.0, sizes[k][0] / sizes[k][1])) for k in found],
                        "source_key int, multiplier double, scale double")
    rate = _rate(F.col("multiplier"), F.col("size"), F.col("scale"))
    rated = rows.join(tilts, "source_key").withColumn("rate", F.when(F.col("size") == 0, 1.0).otherwise(rate))
    # Documents compete for one more copy in a fixed random order in which
    # larger fractions come earlier.
    chance = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    part = F.col("rate") - F.floor("rate")
    rated = rated.select("*", F.floor("rate").cast("int").alias("sure"),
                         F.when(part > 0, chance / (chance + part)).alias("order"))
    taken = {row.source_key: row.words for row in
             rated.groupBy("source_key").agg(F.sum(F.col("sure") * F.col("size")).alias("words")).collect()}
    cuts = _cut_points(spark, rated.filter("order is not null and size > 0"),
                       {k: targets[k] - taken[k] for k in targets})
    cut = _per_source(spark, list(cuts.items()), "source_key int, cut double")
    return rated.join(cut, "source_key").select(
        "doc_id", "size", "source_size", "target",
        (F.col("sure") + F.when(F.col("order") < F.col("cut"), 1).otherwise(0)).alias("copies"))


def repeated_to_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their columns.
    Rows that share a doc_id are all taken as often as the one taken most."""
    copies = mixed(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0")
    taken = copies.select("doc_id", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id")
    return docs.join(taken, "doc_id").select(*(F.col(f"`{name.replace('`', '``')}`") for name in docs.columns))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return (mixed(read_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
