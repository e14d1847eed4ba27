"""SimHash near-duplicates: fingerprints of whole texts, linked by a grid join.

Each fingerprint is cut into two-bit segments and mapped to the number of set
bits per segment. The Manhattan distance of two such count vectors never
exceeds the fingerprints' Hamming distance, so vectors further apart than the
allowed distance can't link. The grid finds the close vectors: the segments
are dealt to ``max_distance + 3`` groups, a difference of ``max_distance``
counts leaves at least three groups untouched, and so every linked pair shares
a grid cell for at least one triple of groups. Pairs in a cell are checked
first by Manhattan distance, then by their exact Hamming distance.

Equal fingerprints are merged before the join, so groups of copies cost one
row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from driftwood.llm.components import connected_components
from driftwood.llm.tables import read_table, stored, without_repeated_rows

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Each byte value's bits, one per byte of a 64-bit number: up to 255 add up without a carry.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").reshape(-1).view(np.uint64)
_EVEN_BITS = 0x5555555555555555


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is set if more than half of
    the shingles' hashes have it. Texts without words give zero."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64, n)
    lanes = _SPREAD[hashes.view(np.uint8)].reshape(n, 8)
    whole = n - n % 255
    votes = lanes[whole:].sum(axis=0).view(np.uint8).astype(np.int64)
    if whole:
        votes += lanes[:whole].reshape(-1, 255, 8).sum(axis=1).view(np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every row.
    Null texts count as empty, and empty texts have fingerprint zero."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words, seed)
                                 for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(hashed, "doc_id long, fingerprint long"))


def segment_counts(bits: F.Column) -> F.Column:
    """The number of set bits of each two-bit segment, written in unary in the
    segment's own place (0, 1 or 3), so that the bits in which two such
    numbers differ count their Manhattan distance."""
    some = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(_EVEN_BITS))
    both = bits.bitwiseAND(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(_EVEN_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _cell_masks(max_distance: int) -> list[int]:
    """For each triple of segment groups the bits of its segments, as signed longs."""
    groups = [0] * (max_distance + 3)
    for segment in range(32):
        groups[segment % len(groups)] |= 3 << 2 * segment
    masks = [a | b | c for a, b, c in combinations(groups, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """``a, b`` with a < b: the ids of all rows of ``prints`` (id, fingerprint;
    fingerprints distinct) that differ in ``max_distance`` bits or fewer.

    Spark takes the cells for as small as the rows they are made from, of which
    each gives one per triple, and would broadcast them; the hint keeps them out
    of the driver.
    """
    masks = F.array(*(F.lit(m).cast("long") for m in _cell_masks(max_distance)))
    cells = (prints.select("id", "fingerprint", segment_counts(F.col("fingerprint")).alias("counts"))
             .select("*", F.posexplode(masks).alias("triple", "mask"))
             .select("id", "fingerprint", "counts", "triple", F.col("counts").bitwiseAND(F.col("mask")).alias("cell")))
    x, y = cells.alias("x"), cells.alias("y")
    near = F.bit_count(F.col("x.counts").bitwiseXOR(F.col("y.counts"))) <= max_distance
    linked = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_distance
    return (x.join(y.hint("merge"), (F.col("x.triple") == F.col("y.triple")) & (F.col("x.cell") == F.col("y.cell"))
                   & (F.col("x.id") < F.col("y.id")) & near & linked)
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (doc_id,
    text): the component is the smallest doc_id that can be reached over links
    of ``max_distance`` differing bits or fewer, the row's own included.

    Null and empty texts have fingerprint zero and link like any other.
    Repeated rows stay repeated. Other columns are ignored.

    Fingerprints and components grow with the documents. They are joined by
    sorting and merging, so the driver never gathers them for a broadcast.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash-fingerprints")
    # Equal fingerprints act as one node, named by their smallest doc_id.
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "simhash-nodes")
    links = close_pairs(nodes, max_distance)
    joined = (nodes.join(connected_components(links).hint("merge"), F.col("id") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    merged = stored(joined, "simhash-components")
    return (prints.join(merged.hint("merge"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group, that of the smallest doc_id, with its columns."""
    kept = near_duplicates(docs).filter("doc_id = component_id").select("doc_id")
    return without_repeated_rows(docs.join(kept.hint("merge"), "doc_id", "left_semi"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and group: four-word shingles, four bits."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
