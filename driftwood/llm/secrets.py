"""Secrets in texts, also under layers of encoding.

A worklist holds the text and every layer decoded from it. Each layer is
scanned, then its percent escapes, Unicode escapes, base64 runs and compressed
data are unwrapped into further layers, until nothing new appears; a layer that
was seen before at the same place is not followed again. Every layer remembers
which parts of the original text its own parts came from, so all spans refer to
the original. Compressed data is unpacked and scanned piece by piece, so a small
text that unpacks to a huge one needs little memory.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from array import array
from bisect import bisect_right
from codecs import getincrementaldecoder
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Spans with the same start are listed in this order.
KINDS = ("assign", "access", "hex")

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|\\u\{[0-9A-Fa-f]{1,6}\}|(?:\\x[0-9A-Fa-f]{2})+")
#: A run may go on after a line break, also one written as \\n, and after the next line's indentation or quote mark.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-](?:(?:(?:\r?\n|(?:\\r)?\\n)[\x20\t>]*+)?[A-Za-z0-9+/_-]){15,}+={0,2}")
_LINE = re.compile(r"(?:(?<!\\)|(?<=\\n))[A-Za-z0-9+/_-]+={0,2}")
#: UTF-8 text of at least as many bytes as the shortest secret (token=abcdef) has.
_TEXT = re.compile(rb"(?:[\t\n\r\x20-\x7e]|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3}){12,}")
#: How gzip and zlib data begin.
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
_STANDARD = str.maketrans("-_", "+/")

#: Unpacked text is cut into pieces of about so many characters, at characters that no secret or encoding holds.
PIECE = 2 ** 24
_WITHIN = "".join(map(chr, range(128))).translate({ord(c): None for c in "!#$&()*,;<?@[]^`|~"})

#: A span: kind, start, end (exclusive), and whether the text shows it undecoded.
Span = tuple[str, int, int, bool]
_SPANS = "array<struct<kind: string, start: int, end: int, plain: boolean>>"


def scan(text: str) -> list[tuple[str, int, int]]:
    """Spans of secrets that stand in the text as it is."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _unescaped(run: str) -> str:
    """What a run of escapes of one kind stands for; bytes that aren't UTF-8 stay marked."""
    if run.startswith("\\u{"):
        code = int(run[3:-1], 16)
        return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�"
    if run.startswith("\\u"):
        return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")
    return bytes.fromhex(run.replace("%", "").replace("\\x", "")).decode("utf-8", "replace")


def _readable(text: str) -> bool:
    return text.isprintable() or all(c.isprintable() or c in "\t\n\r" for c in text)


class Packed:
    """Text under gzip or zlib compression, which may have other data behind it.
    ``size`` is the number of its packed bytes, 0 if they don't hold a text."""

    def __init__(self, data: bytes):
        self.data, self.size = data, 0
        try:
            if any([len(text) > 0 for text in self._steps()]):
                self.size = len(data) - self.rest
        except (zlib.error, ValueError, EOFError):
            pass

    def _steps(self) -> Iterator[str]:
        reader, decoder, data = zlib.decompressobj(47), getincrementaldecoder("utf-8")(), self.data
        while True:
            some = reader.decompress(data, 2 ** 20)
            data = reader.unconsumed_tail
            text = decoder.decode(some, reader.eof)
            if not _readable(text):
                raise ValueError("not a text")
            yield text
            if reader.eof:
                data = reader.unused_data
                if data[:2] != b"\x1f\x8b":
                    self.rest = len(data)
                    return
                reader = zlib.decompressobj(47)  # gzip files may follow one another
            elif not some and not data:
                raise EOFError

    def __iter__(self) -> Iterator[str]:
        held, size = [], 0
        for text in self._steps():
            held.append(text)
            size += len(text)
            if size >= PIECE and (cut := len(text.rstrip(_WITHIN))):
                yield "".join(held[:-1]) + text[:cut]
                held, size = [text[cut:]], len(text) - cut
        yield "".join(held)


def _pieces(inner: str | Packed) -> Iterator[str]:
    return iter((inner,)) if isinstance(inner, str) else iter(inner)


def _unpacked(run: str) -> str | Packed | None:
    """The text that a whole base64 run stands for, decompressed if need be; None if there is none."""
    body = run.rstrip("=").translate(_STANDARD)
    try:
        data = base64.b64decode(body + "=" * (-len(body) % 4))
        if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
            packed = Packed(data)
            if packed.size and (packed.size == len(data) or data[:1] == b"\x78"):
                return packed
        text = data.decode()  # plain text may start with an x
    except (binascii.Error, ValueError):
        return None
    return text if _readable(text) else None


def _parts(run: str) -> Iterator[tuple[str | Packed, int, int]]:
    """Texts inside a run that has other characters before or after the
    encoded ones, such as a path, with their start and end in the run. The
    encoding may begin anywhere, so all four alignments are tried."""
    body = run.rstrip("=").translate(_STANDARD)
    for first in range(4):
        part = body[first:]
        part = part[:-1] if len(part) % 4 == 1 else part
        data = base64.b64decode(part + "=" * (-len(part) % 4))

        def place(a: int, b: int) -> tuple[int, int]:
            return first + a * 4 // 3, len(run) if b == len(data) else first + -(-b * 4 // 3)

        at = 0
        while found := _PACKED.search(data, at):
            at = found.start() + 1
            packed = Packed(data[found.start():])
            if packed.size:
                at = found.start() + packed.size
                yield packed, *place(found.start(), at)
        for found in _TEXT.finditer(data):
            yield found[0].decode("utf-8", "replace"), *place(*found.span())


def _decoded(layer: str, start: int, end: int) -> list[tuple[str | Packed, int, int]]:
    """Texts inside the base64 run at a place of the layer, each with its own place."""
    lines = [m.span() for m in _LINE.finditer(layer, start, end)]

    def texts(lines: list[tuple[int, int]]) -> list[tuple[str | Packed, int, int]]:
        # Words at the end of the line before or at the start of the line after aren't part of the encoding.
        for some in (lines, lines[:-1], lines[1:], lines[1:-1])[:1 if len(lines) == 1 else 4]:
            if some and (text := _unpacked("".join(layer[a:b] for a, b in some))):
                return [(text, some[0][0], some[-1][1])]
        at = Places()  # of the joined lines in the layer
        for a, b in lines:
            at.add(a, b - a)
        return [(text, at.start(a), at.end(b)) for text, a, b in _parts("".join(layer[a:b] for a, b in lines))]

    def hits(found: list[tuple[str | Packed, int, int]]) -> int:
        return sum(len(scan(piece)) for text, _, _ in found for piece in _pieces(text))

    found = texts(lines)
    if len(lines) > 1:  # lines that are encoded each on its own show more secrets apart
        apart = [part for line in lines if line[1] - line[0] >= 16 for part in texts([line])]
        if hits(apart) > hits(found):
            return apart
    return found


class Places:
    """Where the parts of a text came from: ranges of its characters that stand
    for as many of the source's, one by one, or together for a range of it."""

    def __init__(self) -> None:
        self.length = 0
        self.at, self.starts, self.ends = array("q"), array("q"), array("q")

    def add(self, start: int, length: int, end: int = -1) -> None:
        """``length`` more characters: one by one for the source's from ``start``,
        or together for those from start to end."""
        if length:
            self.at.append(self.length)
            self.starts.append(start)
            self.ends.append(end)
            self.length += length

    def _part(self, place: int) -> tuple[int, bool]:
        k = bisect_right(self.at, place) - 1
        return k, self.ends[k] < 0

    def start(self, place: int) -> int:
        """Where the character at a place begins in the source."""
        k, single = self._part(place)
        return self.starts[k] + (place - self.at[k] if single else 0)

    def end(self, place: int) -> int:
        """Where the character before a place ends in the source."""
        k, single = self._part(place - 1)
        return self.starts[k] + place - self.at[k] if single else self.ends[k]

    def copy(self, other: Places, first: int, last: int) -> None:
        """Adds another text's characters from first to last, with their places."""
        while first < last:
            k, _ = other._part(first)
            end = min(last, other.at[k + 1] if k + 1 < len(other.at) else other.length)
            self.add(other.start(first), end - first, other.ends[k])
            first = end


def _layers(layer: str, places: Places) -> Iterator[tuple[str, Places]]:
    """The texts that a layer has under one more encoding."""
    if "%" in layer or "\\" in layer:
        parts, origin, at = [], Places(), 0
        for run in ESCAPES.finditer(layer):
            a, b = run.span()
            parts += [layer[at:a], _unescaped(run[0])]
            origin.copy(places, at, a)
            origin.add(places.start(a), len(parts[-1]), places.end(b))
            at = b
        if at:
            origin.copy(places, at, len(layer))
            yield "".join([*parts, layer[at:]]), origin
    for run in BASE64.finditer(layer):
        for inner, a, b in _decoded(layer, *run.span()):
            for piece in _pieces(inner):
                origin = Places()
                origin.add(places.start(a), len(piece), places.end(b))
                yield piece, origin


def find_secrets(text: str) -> list[Span]:
    """All spans of secrets by start and kind, each once. Those that the text
    shows undecoded are marked; a span found under an encoding covers the
    encoded characters that it came from."""
    plain = {(*span, True) for span in scan(text)}
    hidden: set[tuple[str, int, int]] = set()
    origin = Places()
    origin.add(0, len(text))
    seen = {(_digest(text), 0, len(text))}
    work = [_layers(text, origin)]
    while work:
        layer, places = next(work[-1], (None, None))
        if layer is None:
            work.pop()
        elif layer and (key := (_digest(layer), places.start(0), places.end(len(layer)))) not in seen:
            seen.add(key)
            hidden.update((kind, places.start(a), places.end(b)) for kind, a, b in scan(layer))
            work.append(_layers(layer, places))
    new = {(*span, False) for span in hidden if (*span, True) not in plain}
    return sorted(plain | new, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _digest(text: str) -> bytes:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (doc_id, text): kind, start,
    end (code points, end exclusive) and ``plain`` of each secret. Null and
    empty texts have none. Repeated rows stay repeated; other columns are
    ignored."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("plain", pa.bool_())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "plain"), s)) for s in find_secrets(text or "")]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, f"doc_id long, spans {_SPANS}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts by kind and a digest of those in plain
    sight, and a list of all, hidden ones included."""
    plain = F.filter("spans", lambda s: s["plain"])
    counts = [F.size(F.filter("spans", lambda s: s["plain"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
