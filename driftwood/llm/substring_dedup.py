"""Passages that repeat anywhere in a corpus, found by blockwise suffix sorting.

Only the first ``length`` bytes of a suffix matter here: a suffix repeats if
those bytes also start earlier. Suffixes are dealt to buckets and each bucket
is sorted on its own, so memory is bounded by one bucket's distinct suffixes:

1. A cover sample of positions is taken such that every string of ``length``
   bytes contains one, and equal strings have it at the same place: the place
   of the string's smallest hash of SAMPLE_BYTES bytes. Neighbouring suffixes
   share their sample, which leaves about one sample in 40 positions.
2. A suffix belongs to the bucket of its sample's content. Samples whose
   content occurs once have no repeated suffix and go no further.
3. A bucket's suffixes are compared by names of their 8, 16, 32 and 64-byte
   parts, each named from two shorter ones, instead of byte by byte. In order
   of document and place, all but the first of equal suffixes repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.tables import read_table

SAMPLE_BYTES = 24
#: Suffixes looked at together; their places fit into the low bits of a hash.
_PLACE_BITS = 20
_BLOCK = (1 << _PLACE_BITS) - 4096


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """64-bit names of pairs of names."""
    named = a * np.uint64(0x9E3779B97F4A7C15)
    named += b * np.uint64(0xC2B2AE3D27D4EB4F)
    named ^= named >> np.uint64(29)
    named *= np.uint64(0xBF58476D1CE4E5B9)
    named ^= named >> np.uint64(32)
    return named


def names(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit name of the ``size`` bytes (8 or more) at each place of ``data``."""
    if len(data) < size:
        return np.empty(0, np.uint64)
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    named, length = _joined(words, words >> np.uint64(32)), 8
    while length < size:
        step = min(length, size - length)
        named, length = _joined(named[:-step], named[step:]), length + step
    return named


def samples(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts that lie one after another in ``data``: each sample's name,
    the first suffix that belongs to it and the number of such suffixes."""
    found = []
    for at in range(0, len(data) - length + 1, _BLOCK):
        part = data[at:at + _BLOCK + length - 1]
        named = names(part, SAMPLE_BYTES)
        place = np.uint64((1 << _PLACE_BITS) - 1)
        least = (named & ~place) | np.arange(len(named), dtype=np.uint64)  # of equal hashes the leftmost
        width, span = 1, length - SAMPLE_BYTES + 1
        while width < span:
            step = min(width, span - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        inside = np.ones(len(least), bool)  # suffixes with enough bytes in their own text
        for end in ends[np.searchsorted(ends, at, "right"):np.searchsorted(ends, at + len(part))].tolist():
            inside[max(0, end - at - length + 1):end - at] = False
        starts = np.flatnonzero(inside)
        if not len(starts):
            continue
        sample = (least[starts] & place).astype(np.int64)
        first = np.flatnonzero(np.diff(sample, prepend=-1))
        found.append((named[sample[first]], starts[first] + at, np.diff(first, append=len(starts))))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(map(np.concatenate, zip(*found)))


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A binary column's bytes, one value after another, and the values' borders."""
    borders = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[borders[0]:borders[-1]], (borders - borders[0]).astype(np.int64)


def _sampled(docs: DataFrame, length: int) -> DataFrame:
    """``bucket, doc_id, place`` for each sample: ``place`` is ``length`` times the
    start of its first suffix, plus the number of further suffixes."""

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = _bytes_of(batch.column("text"))
            named, starts, count = samples(data, borders[1:], length)
            row = np.searchsorted(borders, starts, "right") - 1
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(named.view(np.int64)), pa.array(ids[row]),
                 pa.array((starts - borders[row]) * length + count - 1)], ["bucket", "doc_id", "place"])

    return docs.mapInArrow(sampled, "bucket long, doc_id long, place long")


def _with_bytes(texts: DataFrame, length: int) -> DataFrame:
    """``bucket, doc_id, start, bytes``: the bytes that a sample's suffixes span."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text, parts = batch.column("text")[row].as_py(), batch.column("samples")[row].values
                starts, more = np.divmod(parts.field("place").to_numpy(), length)
                spans = [text[a:b] for a, b in zip(starts.tolist(), (starts + more + length).tolist())]
                ids = pa.array(np.full(len(spans), batch.column("doc_id")[row].as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([parts.field("bucket"), ids, pa.array(starts.astype(np.int32)),
                                                  pa.array(spans, pa.binary())],
                                                 ["bucket", "doc_id", "start", "bytes"])

    return texts.mapInArrow(cut, "bucket long, doc_id long, start int, bytes binary")


def _repeated(spans: DataFrame, length: int) -> DataFrame:
    """``doc_id, from, to``: bytes covered by repeated suffixes. Expects each
    bucket in one partition, sorted by document and place."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buckets may go on in the next batch: the open one's suffixes so far, and its last row.
        open_bucket, known, last = None, np.empty(0, np.uint64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            data, borders = _bytes_of(batch.column("bytes"))
            bucket, ids, start = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("bucket", "doc_id", "start"))
            count = np.diff(borders) - length + 1
            same = np.zeros(len(ids), bool)  # the same suffixes again, from a repeated row
            same[1:] = (ids[1:] == ids[:-1]) & (start[1:] == start[:-1]) & (bucket[1:] == bucket[:-1])
            same[0] = last == (bucket[0], ids[0], start[0])
            last = bucket[-1], ids[-1], start[-1]
            count[same] = 0
            row = np.repeat(np.arange(len(ids)), count)
            within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            suffix = names(data, length)[borders[row] + within]
            distinct, first = np.unique(suffix, return_index=True)
            again = np.ones(len(suffix), bool)
            again[first] = False
            if bucket[0] == open_bucket:
                again[first[np.isin(distinct, known)]] = True
            ending = suffix[bucket[row] == bucket[-1]]
            known = np.union1d(known, ending) if bucket[-1] == open_bucket else np.unique(ending)
            open_bucket = bucket[-1]
            hit = np.flatnonzero(again)
            begins = np.ones(len(hit), bool)
            begins[1:] = (np.diff(hit) > 1) | (np.diff(row[hit]) > 0)
            begin = np.flatnonzero(begins)
            ends = np.append(begin[1:], len(hit)) - 1 if len(hit) else begin
            a, b = hit[begin], hit[ends]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row[a]]), pa.array((start[row[a]] + within[a]).astype(np.int32)),
                 pa.array((start[row[b]] + within[b] + length).astype(np.int32))], ["doc_id", "from", "to"])

    return spans.mapInArrow(repeated, "doc_id long, from int, to int")


def _without(texts: DataFrame) -> DataFrame:
    """Cuts the spans out of the texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text, kept, at, runs = batch.column("text")[row].as_py(), [], 0, 0
                spans = batch.column("spans")[row].as_py() or []
                end = -1
                for span in sorted(spans, key=lambda s: s["from"]):
                    if span["from"] > end:
                        kept.append(text[at:span["from"]])
                        runs += 1
                    at = end = max(end, span["to"])
                kept.append(text[at:])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, 1), pa.array([len(text)], pa.int64()), pa.array([runs], pa.int64()),
                     pa.array([b"".join(kept)], pa.binary())], ["doc_id", "n_bytes", "n_spans", "kept"])

    return texts.mapInArrow(cut, "doc_id long, n_bytes long, n_spans long, kept binary")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, n_bytes, n_spans, kept`` for every row of ``docs`` (doc_id,
    text): the text's UTF-8 bytes without those covered by a string of
    ``length`` bytes that also starts earlier, in a document of smaller doc_id
    or further ahead in the same one. All strings are judged on the input.

    Null counts as empty; shorter texts stay whole. A row that is repeated
    counts once and is returned as often. Other columns are ignored.
    """
    # Without nulls in the key, both joins below read the texts from one shuffle.
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("doc_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    shared = (_sampled(texts, length).withColumn("n", F.count("*").over(Window.partitionBy("bucket")))
              .filter("n > 1").groupBy("doc_id")
              .agg(F.collect_list(F.struct("bucket", "place")).alias("samples")))
    spans = _with_bytes(texts.join(shared, "doc_id"), length)
    # A document's spans are bounded by its length.
    repeats = (_repeated(spans.repartition("bucket").sortWithinPartitions("bucket", "doc_id", "start"), length)
               .groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("spans")))
    return (_without(texts.join(repeats, "doc_id", "left"))
            .withColumn("doc_id", F.nullif("doc_id", F.lit(-1 << 63))))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without repeated passages of 100 bytes."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
