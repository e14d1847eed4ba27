"""Byte-level BPE: texts to token ids and back, by a given rank file."""

from __future__ import annotations

import base64
import os
from collections import ChainMap
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.tables import read_table

#: How texts are cut into pieces; no token spans two of them.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Pieces that a worker holds before it looks up their ids. As text objects they take many times their bytes.
PIECES_AT_ONCE = 100_000
_NO_PAIR = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 text and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece. As long as two neighbouring tokens form a known
    token, the pair of lowest rank is merged, the leftmost one first.

    A segment tree over the byte positions holds, at each token's first byte,
    the rank of its pair with the next token. Its root is the next merge, and
    a merge changes three leaves, so a piece of n bytes takes O(n log n).
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    width = 1 << (n - 1).bit_length()

    def pair(start: int, end: int) -> int:
        rank = ranks.get(piece[start:end])
        return _NO_PAIR if rank is None else rank * width + start  # equal ranks: leftmost first

    tree = [_NO_PAIR] * (2 * width)
    tree[width:width + n - 1] = [pair(i, i + 2) for i in range(n - 1)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(leaf: int, value: int) -> None:
        node = leaf + width
        tree[node] = value
        while node > 1:
            node >>= 1
            least = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == least:
                break
            tree[node] = least

    end = list(range(1, n + 1))  # of the live token that starts here
    before = list(range(-1, n))  # start of the live token before the one that starts here
    while tree[1] != _NO_PAIR:
        left = tree[1] % width
        right = end[left]
        end[left] = after = end[right]
        before[after] = left
        update(right, _NO_PAIR)
        update(left, pair(left, end[after]) if after < n else _NO_PAIR)
        if left:
            update(before[left], pair(before[left], after))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


class Encoder:
    """Ids of pieces as little-endian 32-bit numbers. It remembers short pieces
    and starts anew when full, so its memory is bounded.

    New short pieces are merged together: pieces of similar length are the rows
    of a matrix that holds one segment tree each, and every step merges the
    next pair of all rows. Long pieces are rare and merged one by one.
    """

    SHORT = 64

    def __init__(self, ranks: dict[bytes, int], most: int = 150_000):
        self.ranks, self.most, self.known = ranks, most, {}
        # Each token by the ids of two tokens that form it.
        pairs = np.fromiter((((ranks[token[:k]] << 32) + ranks[token[k:]], rank) for token, rank in ranks.items()
                             for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks),
                            [("pair", np.int64), ("formed", np.int64)])
        pairs = pairs[np.argsort(pairs["pair"])]
        self.pairs, self.formed = pairs["pair"].copy(), pairs["formed"].copy()
        self.of_byte = np.array([ranks.get(bytes([k]), 0) for k in range(256)], np.int64)

    def __call__(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of texts that are cut into pieces."""
        if len(self.known) >= self.most:
            self.known.clear()
        new: dict[int, list[str]] = {}
        long = {}
        for piece in set(chain.from_iterable(texts)).difference(self.known):
            raw = piece.encode()
            if raw in self.ranks:
                self.known[piece] = self.ranks[raw].to_bytes(4, "little")
            elif len(raw) <= self.SHORT:
                new.setdefault((len(raw) - 1).bit_length(), []).append(piece)
            else:
                long[piece] = np.array(merge_pairs(raw, self.ranks), "<u4").tobytes()
        for depth, pieces in new.items():
            for k in range(0, len(pieces), 5_000):
                part = pieces[k:k + 5_000]
                self.known.update(zip(part, self._merged([piece.encode() for piece in part], depth)))
        ids = ChainMap(self.known, long).__getitem__ if long else self.known.__getitem__
        return [b"".join(map(ids, text)) for text in texts]

    def _ranked(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Leaves for pairs of tokens: rank, then place; equal ranks go leftmost first."""
        pair = (left << 32) + right
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pair, self.formed[found] * width + at, _NO_PAIR)

    def _merged(self, pieces: list[bytes], depth: int) -> list[bytes]:
        """``merge_pairs`` for many pieces of at most 2 ** depth bytes."""
        width = 1 << depth
        size = np.array([len(piece) for piece in pieces])
        places = np.arange(width)
        token = self.of_byte[np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8)]
        tree = np.full((len(pieces), 2 * width), _NO_PAIR)
        leaves = self._ranked(token[:-1], token[1:], np.arange(len(token) - 1) % width, width)
        tree[:, width:] = np.where(places < size[:, None] - 1, np.append(leaves, _NO_PAIR).reshape(-1, width), _NO_PAIR)
        for level in range(depth - 1, -1, -1):
            below = tree[:, 2 << level:4 << level]
            tree[:, 1 << level:2 << level] = np.minimum(below[:, ::2], below[:, 1::2])
        tree = tree.ravel()
        after = np.tile(np.arange(1, width + 1), len(pieces))  # start of the next live token
        before = np.tile(np.arange(-1, width - 1), len(pieces))
        live = (places < size[:, None]).ravel()
        row = np.arange(len(pieces))
        while True:
            least = tree[row * 2 * width + 1]
            row, least = row[least != _NO_PAIR], least[least != _NO_PAIR]
            if not len(row):
                break
            base, root, left = row * width, row * 2 * width, least % width
            right = after[base + left]
            following, preceding = after[base + right], before[base + left]
            token[base + left], live[base + right], after[base + left] = least // width, False, following
            more, any_before = following < size[row], preceding >= 0
            before[(base + following)[more]] = left[more]
            tree[root + width + right] = tree[root + width + left] = _NO_PAIR
            for chosen, first, second in ((more, left, following), (any_before, preceding, left)):
                at, start = first[chosen], base[chosen]
                tree[root[chosen] + width + at] = self._ranked(
                    token[start + at], token[start + second[chosen]], at, width)
            nodes = [width + right, width + left, width + np.where(any_before, preceding, left)]
            for _ in range(depth):
                nodes = [node >> 1 for node in nodes]
                for node in nodes:
                    tree[root + node] = np.minimum(tree[root + 2 * node], tree[root + 2 * node + 1])
        ids = token[live].astype("<u4").tobytes()
        ends = 4 * np.cumsum(live.reshape(-1, width).sum(axis=1))
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def _batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Rows, each a number and byte strings, as record batches of about ``most`` bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(map(len, row[1:])) + 64
        if size >= most:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (doc_id, text): the whole
    text's token ids, each as four bytes, lowest first. Null texts count as
    empty and have no ids. Repeated rows stay repeated; other columns are
    ignored. No text is read as a special token."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # its size is the vocabulary's
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        cut, encoder = regex.compile(PIECES), Encoder(shared.value)
        held, texts, pieces = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                held.append(doc_id.as_py())
                texts.append(cut.findall(text.as_py() or ""))
                pieces += len(texts[-1])
                if pieces >= PIECES_AT_ONCE:
                    yield from zip(held, encoder(texts))
                    held, texts, pieces = [], [], 0
        yield from zip(held, encoder(texts))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _batches(rows(batches), schema), "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids, bytes`` for every row of ``encoded`` (doc_id, ids): the
    bytes that the ids stand for. Null ids count as none."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("bytes", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, bytes]]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id"), batch.column("ids")):
                ids = ids.as_py() or b""
                yield doc_id.as_py(), ids, b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _batches(rows(batches), schema), "doc_id long, ids binary, bytes binary")


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encodes and decodes all texts; per row the number of tokens and the
    SHA-256 of the ids and of the decoded bytes. ``vocabulary`` is a rank
    file, by default the multilingual one in the folder TOKENIZER_DIR."""
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read_table(spark, folder, "documents"))
