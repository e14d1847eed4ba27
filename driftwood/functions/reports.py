"""Parsing and validation of JSON device reports.

A report is valid when the message is one JSON object (RFC 8259) whose
``din``, ``type``, ``version`` and ``timestamp`` members are present and not
null, and whose timestamp text is a sign-optional integer within 64 bits.
Keys are case-sensitive and the last duplicate wins. A field's text is a
string's content, or the JSON text of any other value as written, so an
unquoted ``1.10`` stays ``"1.10"``.

Two paths compute the same result:

* **JVM path.** Most messages are flat objects. A regular expression over
  the message proves it is strict JSON in which the four fields hold
  strings, integers, booleans or null; for those messages Spark's
  ``from_json`` gives exactly the field texts, and the checks are built-in
  expressions.
* **Python path.** The rest (malformed text, decimals or nested values in
  the fields, long or unusual messages) goes to an Arrow-batched pandas UDF
  that runs Python's strict JSON decoder. The UDF receives null for every
  message the JVM path has already handled, so its per-row cost there is
  nil.

``with_report`` adds ``struct<reason, din, type, version, sent>``; ``reason``
is null for a valid report, else the first of ``malformed_json``,
``missing_field`` or ``bad_timestamp``. ``sent`` is the timestamp's text.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"

REPORT_FIELDS = ("din", "type", "version", "timestamp")
REPORT_COLUMNS = ("reason", "din", "type", "version", "sent")
REPORT_SCHEMA = StructType([StructField(n, StringType()) for n in REPORT_COLUMNS])

# Messages longer than this always take the Python path. It bounds the work
# of the JVM regular expression, whose repeated groups recurse per item.
JVM_PATH_MAX_LENGTH = 2048

_INT64_MAX = 2 ** 63 - 1


def _strict_object_pattern() -> str:
    """A Java regular expression matching the messages the JVM path handles:
    one strict JSON object whose report fields hold a string, an integer, a
    boolean or null, and whose other members hold a scalar or a flat object
    or array of scalars. String escapes of UTF-16 surrogates and the integer
    ``-0`` are left to the Python path, as are numbers of more than 300
    digits, which the JVM's parser may refuse."""
    ws = r"[ \t\n\r]*+"
    char = r'[^"\\\x00-\x1F]'
    escape = r'\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])[0-9a-fA-F]{4})'
    string = f'"{char}*+(?:{escape}{char}*+)*+"'
    number = r"-?+(?:0|[1-9][0-9]{0,300}+)(?:\.[0-9]{1,300}+)?+(?:[eE][+-]?+[0-9]{1,300}+)?+(?![0-9])"
    integer = r"(?:0|-?[1-9][0-9]{0,300}+)(?![0-9])"
    scalar = f"(?:{string}|{number}|true|false|null)"
    flat_object = (rf"\{{{ws}(?:{string}{ws}:{ws}{scalar}"
                   rf"(?:{ws},{ws}{string}{ws}:{ws}{scalar})*+)?+{ws}\}}")
    flat_array = rf"\[{ws}(?:{scalar}(?:{ws},{ws}{scalar})*+)?+{ws}\]"
    names = "|".join(REPORT_FIELDS)
    field_member = f'"(?:{names})"{ws}:{ws}(?:{string}|{integer}|true|false|null)'
    other_key = f'"(?!(?:{names})")[^"\\\\\\x00-\\x1F]*+"'
    other_member = f"{other_key}{ws}:{ws}(?:{scalar}|{flat_object}|{flat_array})"
    member = f"(?:{field_member}|{other_member})"
    return rf"\A{ws}\{{{ws}(?:{member}(?:{ws},{ws}{member})*+)?+{ws}\}}{ws}\z"


STRICT_OBJECT_PATTERN = _strict_object_pattern()

_TIMESTAMP_TEXT = r"\A[+-]?[0-9]+\z"


_FIELDS_DDL = "din STRING, type STRING, version STRING, timestamp STRING"
_FROM_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                      "allowNonNumericNumbers": "false"}


def _jvm_reason(fields: Column) -> Column:
    """Reject reason of a message proven strict, from its parsed fields."""
    ts = fields["timestamp"]
    missing = (fields["din"].isNull() | fields["type"].isNull()
               | fields["version"].isNull() | ts.isNull())
    good_ts = ts.rlike(_TIMESTAMP_TEXT) & ts.try_cast("bigint").isNotNull()
    return F.when(missing, F.lit(MISSING_FIELD)).when(~good_ts, F.lit(BAD_TIMESTAMP))


# ---------------------------------------------------------------- Python path

class _Number(str):
    """A JSON number kept as the text it was written as."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


_DECODER = json.JSONDecoder(parse_int=_Number, parse_float=_Number,
                            parse_constant=_reject_constant, strict=True)
_SPACE = re.compile(r"[ \t\n\r]*")
_TIMESTAMP_RE = re.compile(r"[+-]?[0-9]+\Z", re.ASCII)


def _field_text(value, written: str) -> str:
    """A string's content; anything else as it was written."""
    text = str(value) if isinstance(value, str) else written
    if not text.isascii():
        # A lone UTF-16 surrogate cannot be stored as UTF-8; it becomes '?'.
        text = text.encode("utf-8", "replace").decode("utf-8")
    return text


def _members(message: str) -> dict[str, tuple[object, str]]:
    """The members of a message known to be one JSON object: each key's last
    value and the text it was written as."""
    found = {}
    at = _SPACE.match(message, message.index("{") + 1).end()
    while message[at] != "}":
        key, at = _DECODER.raw_decode(message, at)
        start = _SPACE.match(message, _SPACE.match(message, at).end() + 1).end()  # past the colon
        value, end = _DECODER.raw_decode(message, start)
        found[key] = value, message[start:end]
        at = _SPACE.match(message, end).end()
        if message[at] == ",":
            at = _SPACE.match(message, at + 1).end()
    return found


def _is_int64(text: str) -> bool:
    """Whether a text is a whole number in the signed 64-bit range."""
    if not _TIMESTAMP_RE.match(text):
        return False
    digits = text.lstrip("+-").lstrip("0")
    return len(digits) < 20 and int(digits or 0) <= _INT64_MAX + text.startswith("-")


def classify_report(message):
    """Reference classification of one message: (reason, din, type, version)."""
    return _report(message)[:4]


def _report(message):
    if message is None:
        return (MALFORMED_JSON, None, None, None, None)
    try:
        report = _DECODER.decode(message)
    except (ValueError, RecursionError):
        return (MALFORMED_JSON, None, None, None, None)
    if not isinstance(report, dict):
        return (MALFORMED_JSON, None, None, None, None)
    if any(report.get(name) is None for name in REPORT_FIELDS):
        return (MISSING_FIELD, None, None, None, None)
    members = _members(message)
    din, kind, version, ts = (_field_text(*members[name]) for name in REPORT_FIELDS)
    if not _is_int64(ts):
        return (BAD_TIMESTAMP, None, None, None, None)
    return (None, din, kind, version, ts)


@pandas_udf(REPORT_SCHEMA)
def _python_report(messages: pd.Series) -> pd.DataFrame:
    todo = messages.notna()
    out = pd.DataFrame({name: pd.Series([None] * len(messages), dtype=object)
                        for name in REPORT_COLUMNS})
    if todo.any():
        out.loc[todo.values, list(REPORT_COLUMNS)] = [_report(m) for m in messages[todo]]
    return out


def on_jvm_path(value: Column) -> Column:
    """True for messages the JVM path classifies."""
    return F.coalesce((F.length(value) <= JVM_PATH_MAX_LENGTH)
                      & value.rlike(STRICT_OBJECT_PATTERN), F.lit(False))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often
    ``body`` refers to it (a one-element ``transform`` binds it)."""
    return F.transform(F.array(value), body)[0]


def _jvm_report(value: Column) -> Column:
    """Classify a message proven strict by ``STRICT_OBJECT_PATTERN``."""
    def classify(fields: Column) -> Column:
        return _let(F.struct(fields.alias("f"), _jvm_reason(fields).alias("r")), assemble)

    def assemble(b: Column) -> Column:
        return F.struct(b["r"].alias("reason"),
                        *(F.when(b["r"].isNull(), b["f"][field]).alias(name)
                          for name, field in zip(REPORT_COLUMNS[1:], REPORT_FIELDS)))

    return _let(F.from_json(value, _FIELDS_DDL, _FROM_JSON_OPTIONS), classify)


def with_report(df: DataFrame, value: str = "value", out: str = "report") -> DataFrame:
    """Add ``out: struct<reason, din, type, version, sent>`` for the message column.

    The path test runs in its own projection, ``from_json`` is bound once per
    row, and the UDF call sits inside the result, which is marked
    non-deterministic: filters on the result then stay above it instead of
    being inlined below with copies of the parse.
    """
    v = F.col(value)
    staged = df.withColumn("_on_jvm", on_jvm_path(v))
    on_jvm = F.col("_on_jvm")
    python = _python_report.asNondeterministic()(
        F.when(on_jvm, F.lit(None).cast("string")).otherwise(v))
    malformed = F.struct(F.lit(MALFORMED_JSON).alias("reason"),
                         *(F.lit(None).cast("string").alias(n) for n in REPORT_COLUMNS[1:]))
    report = F.when(on_jvm, _jvm_report(v)).when(v.isNull(), malformed).otherwise(python)
    # The UDF's result becomes a plain column once Spark extracts the UDF, so
    # a filter on the report would again be rewritten with a copy of the
    # parse. An always-true test on the partition id is non-deterministic
    # and keeps the report computed once, in this projection.
    report = F.when(F.spark_partition_id() >= 0, report)
    return staged.withColumn(out, report).drop("_on_jvm")
