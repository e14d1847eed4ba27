"""Quality scores from learned vectors of words and character n-grams.

A word's vector is the mean over the word itself and its character n-grams, each
hashed to one of a fixed number of vectors; a text's vector is the mean over its
words. A softmax over two outputs turns it into a probability. Vectors and
outputs are learned together by stochastic gradient descent on a bounded number
of labelled documents.

No vector of a word says that it is repeated. So a word that follows itself adds
one mark, the same for all words, to the text's words, and every text ends with
another mark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.tables import read_table

#: About so many labelled documents are learned from, chosen by a hash of doc_id.
FIT_ROWS = 4_000
BUCKETS = 2 ** 16
LENGTHS = (3, 4)
DIMENSIONS = 8
EPOCHS = 5
RATE = 5.0
GOOD_FROM = 0.3
REPEATED, END = " =", " ."
#: Words whose values a task keeps at hand, and texts that it looks up together.
_KNOWN_WORDS, _TOGETHER = 200_000, 64
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def pieces(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' places and buckets, one pair for each word and for each of its
    character n-grams; ``<`` and ``>`` mark a word's ends."""
    codes = np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = codes.astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(sizes)
    of = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(codes))
    powers = np.multiply.accumulate(np.full(sizes.max(), _FACTOR, np.uint64))
    places, hashes = [np.arange(len(words))], [np.add.reduceat(codes * powers[at - (ends - sizes)[of]], ends - sizes)]
    for n in LENGTHS:
        starts = np.flatnonzero(at + n <= ends[of])
        places.append(of[starts])
        hashes.append(sum(codes[starts + k] * powers[k] for k in range(n)) + np.uint64(n))
    mixed = np.concatenate(hashes)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _FACTOR
    return np.concatenate(places), (mixed >> np.uint64(40)).astype(np.int64) % BUCKETS


def tokens(text: str | None) -> list[str]:
    """A text's words between white space, and its marks."""
    words = (text or "").split()
    return words + [REPEATED] * sum(map(eq, words, words[1:])) + [END]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text uses and their shares, which add up to 1."""
    found = Counter(tokens(text))
    places, buckets = pieces(list(found))
    weights = np.array(list(found.values())) / np.bincount(places) / found.total()
    shares = np.bincount(buckets, weights[places])
    buckets = np.flatnonzero(shares)
    return buckets.astype(np.int32), shares[buckets].astype(np.float32)


@dataclass(frozen=True)
class Model:
    vectors: np.ndarray
    outputs: np.ndarray

    @property
    def values(self) -> np.ndarray:
        """What each bucket adds to the second output's lead over the first."""
        return self.vectors @ (self.outputs[:, 1] - self.outputs[:, 0])


def learn(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], seed: int = 1) -> Model:
    """Stochastic gradient descent over texts' features, one text at a time."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    outputs = np.zeros((DIMENSIONS, 2))
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for k in random.permutation(len(texts)):
            buckets, shares = texts[k]
            text = shares @ vectors[buckets]
            lead = text @ outputs
            error = np.exp(lead - lead.max())
            error /= error.sum()
            error[labels[k]] -= 1
            back = outputs @ error
            outputs -= rate * np.outer(text, error)
            vectors[buckets] -= rate * np.outer(shares, back)
    return Model(vectors, outputs)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", fit_rows: int = FIT_ROWS) -> Model | None:
    """A model of the labels (doc_id, ``label`` 0 or 1) of about ``fit_rows``
    documents; None without labels of both kinds.

    Rows that share a doc_id count once, with the larger text and label.
    """
    usable = (labels.filter(F.col(label).isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max(label).cast("int").alias("label")))
    share = min(1.0, fit_rows / max(1, usable.count()))
    chosen = usable.filter(F.abs(F.xxhash64("doc_id") / 2.0 ** 63) <= share)

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[x.tobytes() for x in features(text)] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"),
                                              *(pa.array([row[k] for row in found], pa.binary()) for k in (0, 1))],
                                             ["doc_id", "label", "buckets", "shares"])

    seen = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "label").agg(F.max("text").alias("text"))
            .mapInArrow(of_texts, "doc_id long, label int, buckets binary, shares binary").collect())
    seen.sort(key=lambda row: row.doc_id)  # so that reruns learn the same
    if len({row.label for row in seen}) < 2:
        return None
    return learn([(np.frombuffer(row.buckets, np.int32), np.frombuffer(row.shares, np.float32)) for row in seen],
                 [row.label for row in seen])


def scored(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (doc_id, text): how likely the
    whole text has label 1.

    Null and empty texts score like texts without words. Without a model every
    text scores a half. Repeated rows stay repeated; other columns are ignored.
    """
    if model is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model.values)  # one number per bucket

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, known = shared.value, {}
        for batch in batches:
            leads = []
            for start in range(0, len(batch), _TOGETHER):
                texts = [tokens(text) for text in batch.column("text").slice(start, _TOGETHER).to_pylist()]
                if len(known) > _KNOWN_WORDS:
                    known.clear()
                new = list(set().union(*texts).difference(known))
                if new:
                    places, buckets = pieces(new)
                    known.update(zip(new, (np.bincount(places, values[buckets]) / np.bincount(places)).tolist()))
                leads += [sum(map(known.__getitem__, words)) / len(words) for words in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.array(leads))))],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score. A fifth of the documents, by a checksum
    of their ids, is held out: their labels aren't used and can test the scores."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return scored(docs, fit(docs, labels.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
