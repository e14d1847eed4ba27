"""Toxicity scores from two smoothed word models, one for each class.

Both models follow Kneser and Ney: a word counts once for every context that it
occurs in (here a document), a fixed discount is taken off each count, and the
freed mass goes to a distribution over all documents that the classes share.
The class counts come from all labelled documents. Most words have nothing to do
with toxicity and differ by chance, so each word's difference is weighted by how
likely its counts make a real one: rare words need clear counts, and slight
differences show in common words. A text's score compares its
toxic and its ordinary log-likelihood, per word, and is scaled to a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from driftwood.llm.membership import BITS, may_hold, members, place
from driftwood.llm.tables import read_table, stored

#: Slope and offset are fitted to this many labelled documents at most, chosen by a hash of doc_id.
SCALE_ROWS = 12_500
DISCOUNT = 0.75
#: The share of words that the classes are expected to use differently.
TELLING = 0.01
#: So many of the commonest words are looked up in memory; texts' other words are joined with the counts.
COMMON_WORDS = 100_000
#: Counts of so many words are added up in memory before they are passed on.
_HELD_WORDS = 200_000
TOXIC_FROM = 0.7
_WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@dataclass(frozen=True)
class Model:
    """``words``: word, documents and difference, the toxic minus the ordinary
    log-likelihood; None without labels of both kinds. The probability is the
    logistic of slope * mean difference + offset."""

    words: DataFrame | None
    slope: float = 1.0
    offset: float = 0.0

    def score(self, text: str | None) -> float:
        """The score of a single text; ``scored`` is for tables."""
        found, total = Counter(words(text)), 0.0
        if found and self.words is not None:
            total = math.fsum(found[row.word] * row.difference for row in
                              self.words.filter(F.col("word").isin(list(found))).collect())
        value = self.slope * total / max(1, found.total()) + self.offset
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, value))))


def _places(found: list[str]) -> np.ndarray:
    """The words' bits in a filter."""
    return np.fromiter((xxh64_intdigest(word.encode("utf-8", "replace"), 42) % BITS for word in found), np.int64, len(found))


def _counted(docs: DataFrame, kinds: tuple[str, ...], known: Broadcast | None = None) -> DataFrame:
    """``word`` and, for each kind, in how many texts of that kind it occurs. The
    column ``kind`` has a text's number among the kinds. Only words that
    ``known`` may hold are kept; the others are added up under the word null."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(held: list[Counter], left: list[int]) -> pa.RecordBatch:
            found = list(set().union(*held))
            if known is not None:
                keep = may_hold(known.value, _places(found))
                left = [n + sum(counts[word] for word, kept in zip(found, keep) if not kept)
                        for n, counts in zip(left, held)]
                found = [word for word, kept in zip(found, keep) if kept]
            columns = [[*(counts[word] for word in found), n] for n, counts in zip(left, held)]
            return pa.RecordBatch.from_arrays(
                [pa.array([*found, None], pa.string()), *(pa.array(column, pa.int64()) for column in columns)],
                ["word", *kinds])

        held = [Counter() for _ in kinds]
        for batch in batches:
            for text, kind in zip(batch.column("text").to_pylist(), batch.column("kind").to_pylist()):
                held[kind].update(set(words(text)))
                if len(held[kind]) > _HELD_WORDS:
                    yield batch_of(held, [0] * len(kinds))
                    held = [Counter() for _ in kinds]
        yield batch_of(held, [0] * len(kinds))

    return (docs.select("text", "kind").mapInArrow(contexts, ", ".join(["word string", *(f"{kind} long" for kind in kinds)]))
            .groupBy("word").agg(*(F.sum(kind).alias(kind) for kind in kinds)))


def _word_counts(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, int]:
    """``word, toxic, ordinary, documents``: how many toxic, ordinary and other
    texts have each word, the last with the first two, for all words of labelled
    texts; and the sum of ``documents`` over all words there are.

    Filters keep texts without a label, and words of no labelled text, out of
    the shuffles.
    """
    context = docs.sparkSession.sparkContext
    labelled = context.broadcast(members(labels, "doc_id"))

    def with_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(labelled.value, batch.column("place").to_numpy()))).select(["doc_id", "text"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn("place", place("doc_id"))
    classes = stored(_counted(texts.mapInArrow(with_label, "doc_id long, text string").join(labels, "doc_id")
                              .withColumn("kind", 1 - F.col("toxic")), ("toxic", "ordinary"))
                     .filter("word is not null"), "toxicity-classes")
    known = context.broadcast(members(classes, "word"))
    shared = stored(_counted(docs.select("text", F.lit(0).alias("kind")), ("documents",), known), "toxicity-words")
    return stored(classes.join(shared, "word"), "toxicity-counts"), shared.agg(F.sum("documents")).first()[0] or 0


def _difference(counts: DataFrame, documents: int) -> Callable[[Column, Column], Column] | None:
    """Gives the toxic minus the ordinary log-likelihood of a row of counts for
    the given toxic and ordinary count, weighted by the probability that the
    classes differ (from the likelihood ratio, less half the logarithm of the
    count for the free share). None if a class has no words."""
    kinds = ("toxic", "ordinary")
    total = counts.agg(*(F.sum(x) for x in kinds),
                       *(F.sum(F.least(F.col(x), F.lit(DISCOUNT))) for x in kinds)).first()
    if not total[0] or not total[1]:
        return None
    shared = F.col("documents") / documents

    def likelihood(count: Column, all_: int, freed: float) -> Column:
        return F.log(F.greatest(count - DISCOUNT, F.lit(0.0)) / all_ + freed / all_ * shared)

    def surplus(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    def difference(toxic: Column, ordinary: Column) -> Column:
        n, share = toxic + ordinary, total[0] / (total[0] + total[1])
        evidence = surplus(toxic, n * share) + surplus(ordinary, n * (1 - share)) - F.log(n + 1) / 2
        weight = 1 / (1 + (1 - TELLING) / TELLING * F.exp(-evidence))
        return F.when(n > 0, weight * (likelihood(toxic, total[0], total[2])
                                       - likelihood(ordinary, total[1], total[3]))).otherwise(0.0)

    return difference


def _scale(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that put TOXIC_FROM at the cut between the classes with
    the fewest mistakes, midway between the values on either side."""
    order = np.argsort(x, kind="stable")
    x, toxic = x[order], toxic[order]
    # Mistakes if everything from place k on counts as toxic.
    mistakes = np.concatenate(([0], np.cumsum(toxic))) + np.concatenate((np.cumsum(1 - toxic[::-1])[::-1], [0]))
    cuts = np.flatnonzero(np.diff(x) > 0) + 1
    if not len(cuts):
        return 1.0, 0.0
    k = min(cuts, key=lambda k: (mistakes[k], -k))
    cut = (x[k - 1] + x[k]) / 2
    slope = 4 / max(abs(cut), 1e-3)
    return float(slope), float(math.log(TOXIC_FROM / (1 - TOXIC_FROM)) - slope * cut)


def fit(docs: DataFrame, labels: DataFrame, scale_rows: int = SCALE_ROWS) -> Model:
    """A model of the labels (doc_id, toxic 0 or 1) of all documents. At most
    ``scale_rows`` of them give the scale, each judged as if its own words hadn't
    been counted. Without labels of both kinds every text scores a half."""
    usable = (labels.filter("toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max("toxic").cast("long").alias("toxic")))
    counts, documents = _word_counts(docs, usable)
    difference = _difference(counts, documents)
    if difference is None:
        return Model(None)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, toxic, word, n)
                    for doc_id, toxic, text in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "toxic", "text")))
                    for word, n in (Counter(words(text)) or {"": 1}).items()]
            columns = zip(*rows) if rows else ([], [], [], [])
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)],
                                             ["doc_id", "label", "word", "n"])

    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(scale_rows)
    others = difference(F.col("toxic") - F.col("label"), F.col("ordinary") - (1 - F.col("label")))
    seen = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(counted, "doc_id long, label long, word string, n long").join(counts, "word", "left")
            .groupBy("doc_id", "label").agg((F.sum(F.col("n") * F.coalesce(others, F.lit(0.0))) / F.sum("n")).alias("value"))
            .select("value", "label").collect())
    x, y = (np.array([row[k] for row in seen], float) for k in (0, 1))
    if not 0 < y.sum() < len(y):
        return Model(None)
    return Model(counts.select("word", "documents", difference(F.col("toxic"), F.col("ordinary")).alias("difference")),
                 *_scale(x, y))


def _commonest(words: DataFrame) -> DataFrame:
    """Words with so many documents that there are COMMON_WORDS of them at most."""
    scale = F.floor(8 * F.log2("documents"))  # a few hundred values
    left, least = COMMON_WORDS, None
    for row in words.groupBy(scale.alias("scale")).count().orderBy(F.desc("scale")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row.scale
    return words.filter(scale >= least) if least is not None else words.limit(0)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (doc_id, text): how likely
    the whole text is toxic. Null and empty texts score like texts without
    telling words. Repeated rows stay repeated; other columns are ignored."""
    if model.words is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(1 / (1 + math.exp(-model.offset))).alias("score"))
    context = docs.sparkSession.sparkContext
    common = context.broadcast({row.word: row.difference for row in _commonest(model.words).collect()})
    others = context.broadcast(members(model.words, "word"))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value

        def rare(found: list[str]) -> list[str]:
            found = [word for word in found if word not in known]
            return [word for word, may in zip(found, may_hold(others.value, _places(found))) if may]

        for batch in batches:
            sums, sizes, rest = [], [], []
            for text in batch.column("text").to_pylist():
                found = words(text)
                values = list(map(known.get, found))
                sums.append(math.fsum(x for x in values if x is not None))
                sizes.append(len(found))
                rest.append(rare(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sums, pa.float64()), pa.array(sizes, pa.int64()),
                 pa.array(rest, pa.list_(pa.string()))], ["doc_id", "total", "n", "rest"])

    texts = stored(docs.select(F.col("doc_id").cast("long"), "text")
                   .mapInArrow(looked_up, "doc_id long, total double, n long, rest array<string>")
                   .withColumn("row", F.monotonically_increasing_id()), "toxicity-texts")
    rest = (texts.select("row", F.explode("rest").alias("word")).join(model.words.select("word", "difference"), "word")
            .groupBy("row").agg(F.sum("difference").alias("more")))
    mean = (F.col("total") + F.coalesce("more", F.lit(0.0))) / F.greatest("n", F.lit(1))
    value = F.greatest(F.lit(-50.0), F.least(F.lit(50.0), model.slope * mean + model.offset))
    return texts.drop("rest").join(rest, "row", "left").select("doc_id", (1 / (1 + F.exp(-value))).alias("score"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score. A third of the documents, by a checksum of
    their ids, is held out: their labels aren't used and can test the scores."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(docs, labels.filter(~held_out))
    return scored(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                      (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
