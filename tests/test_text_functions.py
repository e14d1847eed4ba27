"""Text expressions on lines and messages made up for the test."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from driftwood.functions.text import is_not_blank, label_raw, split_words
from driftwood.functions.timecols import hour_bucket, parse_access_time, utc_hour

BLANK = [None, "", " ", "\t\r\n", "　", "\u001c", " ", " ", "\x0b\x0c"]
NOT_BLANK = [" x ", " ", " ", " ", "a"]


def test_blank_filter_uses_java_whitespace(spark):
    rows = [(v,) for v in BLANK + NOT_BLANK]
    df = spark.createDataFrame(rows, "value string")
    kept = [r.value for r in df.where(is_not_blank(F.col("value"))).collect()]
    assert sorted(kept) == sorted(NOT_BLANK)


TOKEN_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("  ", []),
    ("a\tb", ["a", "b"]),
    ("A a,", ["A", "a,"]),
    ("a b c", ["a b", "c"]),
    ("a  ", ["a", " "]),
    ("x\x0by\x0cz\r", ["x", "y", "z"]),
    ("　 a", ["　", "a"]),
]


@pytest.mark.parametrize("line,tokens", TOKEN_CASES)
def test_split_words(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "value string")
    assert df.select(split_words(F.col("value")).alias("w")).first().w == tokens


def test_split_law_join_equals_normalised_line(spark):
    import re
    lines = [c[0] for c in TOKEN_CASES]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    for row in df.select("value", split_words(F.col("value")).alias("w")).collect():
        expected = re.sub(r"[ \t\n\x0b\f\r]", " ", re.sub(r"[ \t\n\x0b\f\r]+\Z", "", row.value))
        if row.w:
            assert " ".join(row.w) == expected


def test_label_keeps_null(spark):
    df = spark.createDataFrame([("x",), (None,), (" ",)], "value string")
    got = [r.l for r in df.select(label_raw(F.col("value")).alias("l")).collect()]
    assert got == ["Stream Value ========== x", None, "Stream Value ==========  "]


def test_hour_helpers(spark):
    df = spark.createDataFrame([("2026-03-02 23:59:59.999999",)], "s string").select(
        F.col("s").cast("timestamp").alias("ts"))
    row = df.select(hour_bucket("ts").alias("b"), utc_hour("ts").cast("string").alias("h")).first()
    assert row.b == "2026-03-02--23"
    assert row.h == "2026-03-02 23:00:00"


@pytest.mark.parametrize("text,bucket", [
    ("2026-03-02 05:06:07", "2026-03-02--05"),
    (" 2026-03-02 05:06:07 +0000 ", "2026-03-02--05"),
    ("1772427600", "2026-03-02--05"),
    ("2026-02-30 01:00:00", None),
    ("-", None),
    (None, None),
    ("2026-03-02T05:06:07", None),
])
def test_access_time_buckets(spark, text, bucket):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(hour_bucket(parse_access_time(F.col("t"))).alias("b")).first().b == bucket


_line = st.text(alphabet=st.sampled_from(["a", "B", ",", " ", "\t", "\n", "\x0b", "\x0c", "\r",
                                          " ", "　", " ", "é"]), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(_line, min_size=1, max_size=25))
def test_split_words_matches_python(spark, lines):
    import re
    sep = "[ \t\n\x0b\f\r]"

    def expected(line):
        if line and re.fullmatch(sep + "+", line):
            return []
        return re.split(sep, re.sub(sep + r"+\Z", "", line))

    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = [r.w for r in df.select("i", split_words(F.col("value")).alias("w")).orderBy("i").collect()]
    assert got == [expected(v) for v in lines]


_SPACE_LIKE = [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
               *range(0x2000, 0x200C), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF, 0x61]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from([chr(c) for c in _SPACE_LIKE]), max_size=4),
                min_size=1, max_size=30))
def test_blank_filter_matches_java_whitespace(spark, values):
    is_ws = spark.sparkContext._jvm.java.lang.Character.isWhitespace
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = [r.k for r in df.select("i", is_not_blank(F.col("value")).alias("k")).orderBy("i").collect()]
    assert got == [any(not is_ws(ord(c)) for c in v) for v in values]
