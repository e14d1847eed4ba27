import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftwood.functions.reports import classify_report, with_report
from helpers import table_rows

# Device reports made up for the test, including deliberately malformed ones.
CASES = [
    ('{"din":"d1","type":"lamp","version":"1.0","timestamp":1,"extra":0}', (None, "d1", "lamp", "1.0")),
    ('{"din":12,"type":true,"version":1.10,"timestamp":"+5"}', (None, "12", "true", "1.10")),
    ('{"din":"","type":"lamp","version":"1","timestamp":-1}', (None, "", "lamp", "1")),
    ('{"din":"a","din":"b","type":"lamp","version":"1","timestamp":1}', (None, "b", "lamp", "1")),
    ('{"din":{"x": [1, 2.50]},"type":"t","version":"v","timestamp":0}', (None, '{"x": [1, 2.50]}', "t", "v")),
    ('{"din":"d\\u00f8","type":"t","version":"v","timestamp":0}', (None, "dø", "t", "v")),
    ('{"din":null,"type":"lamp","version":"1","timestamp":1}', ("missing_field", None, None, None)),
    ('{"DIN":"d1","type":"lamp","version":"1","timestamp":1}', ("missing_field", None, None, None)),
    ('{"din":"d1","type":"lamp","version":"1"}', ("missing_field", None, None, None)),
    ('{"din":"d1","type":"lamp","version":"1","timestamp":1.5}', ("bad_timestamp", None, None, None)),
    ('{"din":"d1","type":"lamp","version":"1","timestamp":" 1 "}', ("bad_timestamp", None, None, None)),
    ('{"din":"d1","type":"lamp","version":"1","timestamp":""}', ("bad_timestamp", None, None, None)),
    ('{"din":"d1","type":"lamp","version":"1","timestamp":1e3}', ("bad_timestamp", None, None, None)),
    ('{"din":"d1","type":"lamp","version":"1","timestamp":9223372036854775808}', ("bad_timestamp", None, None, None)),
    ('{"din":"d1","type":"lamp","version":"1","timestamp":-9223372036854775808}', (None, "d1", "lamp", "1")),
    ('{"din":"d1"', ("malformed_json", None, None, None)),
    ('[{"din":"d1"}]', ("malformed_json", None, None, None)),
    ("null", ("malformed_json", None, None, None)),
    ('{"din":"d1",}', ("malformed_json", None, None, None)),
    ("{din:\"d1\"}", ("malformed_json", None, None, None)),
    ("{'din':'d1','type':'t','version':'v','timestamp':1}", ("malformed_json", None, None, None)),
    ('{"din":"d","type":"t","version":"v","timestamp":1} x', ("malformed_json", None, None, None)),
    ('{"din":"d","type":"t","version":"v","timestamp":NaN}', ("malformed_json", None, None, None)),
    ("", ("malformed_json", None, None, None)),
    (" \t", ("malformed_json", None, None, None)),
    (None, ("malformed_json", None, None, None)),
]


def _parse(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    rows = with_report(df, "value", "r").select("i", "r").orderBy("i").collect()
    return [(r.r.reason, r.r.din, r.r.type, r.r.version) for r in rows]


def test_report_cases(spark):
    got = _parse(spark, [c[0] for c in CASES])
    for (message, want), have in zip(CASES, got):
        assert have == want, message
        assert classify_report(message) == want, message


def test_spark_parse_equals_reference_on_odd_table(spark, odd_dir):
    values = [r["value"] for r in table_rows(odd_dir, "device_messages")]
    assert _parse(spark, values) == [classify_report(v) for v in values]


_scalar = st.one_of(st.none(), st.booleans(), st.integers(-2**70, 2**70),
                    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=6))
_value = st.recursive(_scalar, lambda c: st.lists(c, max_size=3)
                      | st.dictionaries(st.text(max_size=3), c, max_size=3), max_leaves=6)


@st.composite
def _messages(draw):
    keys = draw(st.lists(st.sampled_from(["din", "type", "version", "timestamp", "x", "DIN"]),
                         max_size=7))
    body = ",".join(f'{json.dumps(k)}:{json.dumps(draw(_value))}' for k in keys)
    text = "{" + body + "}"
    return draw(st.sampled_from([text, text.replace(",", ", "), " " + text + "\n", text + ",",
                                 text[:-1], text.replace('"', "'", 2)]))


@settings(max_examples=60, deadline=None)
@given(st.lists(_messages(), min_size=1, max_size=20))
def test_jvm_and_python_paths_agree(spark, messages):
    assert _parse(spark, messages) == [classify_report(m) for m in messages]


@pytest.mark.parametrize("padding", ["", "x" * 3000])
def test_extreme_messages_are_classified(spark, padding):
    """Made-up reports with very long numbers, deep nesting and spaced values."""
    report = '{"din": "A", "type": %s, "version": "1", "timestamp": %s, "more": %s, "pad": "' + padding + '"}'
    deep = "[" * 600 + "]" * 600
    cases = {
        report % ('"t"', "9" * 5000, "1"): ("bad_timestamp", None),
        report % ('"t"', "5", "7" * 1500): (None, "t"),
        report % ('{"x": [1]}', "5", "1"): (None, '{"x": [1]}'),
        report % ('"t"', "5", deep): (None, "t"),
        report % ('"t"', "-9223372036854775808", "1"): (None, "t"),
        report % ('"t"', "9223372036854775808", "1"): ("bad_timestamp", None),
    }
    df = with_report(spark.createDataFrame([(m,) for m in cases], "value string"))
    found = {r.value: (r.report.reason, r.report.type) for r in df.collect()}
    assert found == cases
