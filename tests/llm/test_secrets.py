"""Secrets under heavy packing and in odd tables. All credentials are made up."""

import base64
import re
import tracemalloc
import zlib
from urllib.parse import quote

from driftwood.llm import secrets


def packed(text, repeats):
    """``text`` so many times, then a password, as base64 of zlib data."""
    squeeze = zlib.compressobj()
    data = b"".join(squeeze.compress(text.encode()) for _ in range(repeats))
    return base64.b64encode(data + squeeze.compress(b" password=hunter22") + squeeze.flush()).decode()


def test_a_small_text_may_unpack_to_a_huge_one():
    run = packed("some words, and more of the same " * 32_768, 200)
    tracemalloc.start()
    assert secrets.find_secrets(f"see {run} end") == [("assign", 4, 4 + len(run), False)]
    assert tracemalloc.get_traced_memory()[1] < 200_000_000
    tracemalloc.stop()


def test_pieces_are_cut_between_secrets(monkeypatch):
    """A secret or a nested encoding is found wherever the cuts fall."""
    monkeypatch.setattr(secrets, "PIECE", 1)
    inner = quote("words; " * 3 + "token: abcdef, " + base64.b64encode(b"api_key = 'zyxwvu99'").decode(), safe="")
    run = packed("fine, " + inner + "; ", 3)
    assert secrets.find_secrets(run) == [("assign", 0, len(run), False)]


def test_one_escape_in_a_long_text():
    text = "a%20b " + "plain words, " * 100_000 + "to%6ben=abcdef123 secret=abcdef"
    at = text.index("to%6b")
    assert secrets.find_secrets(text) == [("assign", at, at + 17, False), ("assign", at + 18, len(text), True)]


def test_equal_lengths_are_not_taken_for_equal_characters():
    """Packed text that is as long as its encoding still maps to the whole run."""
    for n in range(400):
        run = packed("ab, ", n)
        if 4 * n + 18 == len(run):
            break
    assert secrets.find_secrets("x " + run) == [("assign", 2, 2 + len(run), False)]


def test_odd_rows_of_a_table(texts):
    """Plain spans equal those of a direct scan; repeated rows stay repeated."""
    rows = [(1, None, "s"), (2, "", None), (3, "token=abcdef", "s"), (3, "token=abcdef", "s"), (None, "AKIA" + "A1" * 8, "s"),
            (5, "f" * 300_000, "s")]
    got = secrets.secrets(texts(*rows)).collect()
    kinds = {"assign": secrets.ASSIGN, "access": secrets.ACCESS, "hex": secrets.HEX}
    want = [(k, [(kind, *m.span()) for kind, pattern in kinds.items() for m in re.finditer(pattern, text or "")])
            for k, text, _ in rows]
    assert [(r.doc_id, [(s.kind, s.start, s.end) for s in r.spans if s.plain]) for r in got] == want
    assert secrets.secrets(texts()).collect() == []
