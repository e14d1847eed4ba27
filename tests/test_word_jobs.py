"""Word jobs against their reference SQL (DuckDB) and exact counts."""

import collections
import re

import duckdb
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from driftwood.operators import words as w
from driftwood.plans import word_jobs as q
from driftwood.sinks import files
from helpers import bag, spark_bag, table_rows

SEP = "[ \t\n\x0b\f\r]"


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW text_lines AS SELECT * FROM read_parquet('{folder}/text_lines.parquet')")
    return bag(con.execute(sql).fetchall())


def words(line):
    if line and re.fullmatch(SEP + "+", line):
        return []
    return re.split(SEP, re.sub(SEP + r"+\Z", "", line))


@pytest.fixture(scope="module")
def lines(odd_dir):
    seen = {}
    for r in table_rows(odd_dir, "text_lines"):
        seen.setdefault(r["line_id"], r)
    return list(seen.values())


def test_tokenize_matches_reference_sql(spark, odd_dir, lines):
    want = duck(odd_dir, q.TOKENIZE_WORDS_SQL)
    assert spark_bag(q.tokenize_words(spark, odd_dir)) == want
    brute = bag((r["line_id"], i, w) for r in lines for i, w in enumerate(words(r["value"])))
    assert want == brute


def test_windowed_counts_match_reference_sql(spark, odd_dir):
    assert spark_bag(q.windowed_word_count(spark, odd_dir)) == duck(
        odd_dir, q.WINDOWED_WORD_COUNT_SQL)


def test_hourly_files_match_reference_sql(spark, odd_dir):
    assert spark_bag(q.windowed_word_count_hourly_files(spark, odd_dir)) == duck(
        odd_dir, q.WINDOWED_WORD_COUNT_HOURLY_FILES_SQL)


def test_windows_are_made_after_the_shuffle(spark):
    panes = {(s, word): count for word, seconds in {"a": [0, 1, 4, 5, 3594, 3598, 3600, 3603, 7300], "b": [3601], "c": [-2]}.items()
             for count, s in enumerate(seconds, 1)}
    rows = [(s, word, count, s % 3) for (s, word), count in panes.items()]
    windows = w.windows_of(spark.createDataFrame(rows, "s long, word string, count long, batch long")
                           .withColumn("second", F.timestamp_seconds("s")), shares=2)
    want = {}
    for s, word, count, batch in rows:
        for start in range(s - 4, s + 1):
            total, last = want.get((start, word), (0, 0))
            want[start, word] = total + count, max(last, batch)
    found = windows.select(F.unix_seconds("window_start"), "word", "count", "batch").collect()
    assert sorted(map(tuple, found)) == sorted((*key, *value) for key, value in want.items())
    plan = windows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1 and "Window" in plan.split("Exchange")[0]


def test_window_hours_are_chosen_before_the_shuffle_and_named_once_per_pane(spark):
    panes = spark.createDataFrame([(3602, "a", 1, 0), (7205, "a", 2, 0)], "s long, word string, count long, batch long")
    windows = w.windows_of(panes.withColumn("second", F.timestamp_seconds("s")), shares=2).where("hour = 0")
    found = windows.select(F.unix_seconds("window_start"), "bucket", "count")
    assert sorted(map(tuple, found.collect())) == [(3598, "1970-01-01--00", 1), (3599, "1970-01-01--00", 1)]
    made, shuffled = found._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert "Filter (hour" in shuffled and "date_format" not in made.split("Generate")[0]


def test_odd_lines_in_a_later_batch(spark, scratch):
    """Lines without time, words or news, in hours with and without counts."""
    import datetime as dt

    from driftwood.sources.tables import TEXT_LINES_SCHEMA, read_landing_stream
    at = dt.datetime(2026, 3, 2, 1, 0, 1)
    first = [(1, at, "a"), (2, None, "a"), (3, at + dt.timedelta(hours=9), "b")]
    later = [(1, at, "a"), (4, None, "c"), (5, at + dt.timedelta(hours=9), " "), (6, at + dt.timedelta(hours=5), " "), (7, at, "")]
    for rows in (first, later, [(8, None, "a")]):
        spark.createDataFrame(rows, TEXT_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        found = q.windowed_word_count_hourly_files(spark, None, run=f"{scratch}/run", source=read_landing_stream(
            spark, f"{scratch}/lines", TEXT_LINES_SCHEMA))
    assert collections.Counter((r.bucket, r.word, r["count"]) for r in found.collect()) == {
        ("2026-03-02--01", "a", 1): 2, ("2026-03-02--00", "a", 1): 3, ("2026-03-02--01", "", 1): 2,
        ("2026-03-02--00", "", 1): 3, ("2026-03-02--10", "b", 1): 2, ("2026-03-02--09", "b", 1): 3}


def test_one_writer_prints_in_turns(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "TURN_BYTES", 1)
    lines = spark.range(0, 1000, 1, 3).select(F.col("id").cast("string").alias("line"))
    for _ in range(2):  # the second time as a replay
        files.write_text_lines(lines, f"{scratch}/a folder", 0)
    printed = spark.read.text(f"{scratch}/a folder/run=*/batch=0")
    assert sorted(int(r.value) for r in printed.collect()) == list(range(1000))
    assert len(printed.inputFiles()) == 3
    files.write_text_lines(lines.where("false"), f"{scratch}/a folder", 0)
    assert spark.read.text(f"{scratch}/a folder/run=*/batch=0").count() == 0


def test_stored_lines_are_read_once_to_print_them(spark, scratch, monkeypatch):
    """The turns are planned from the files' sizes alone: each line counts once as it is read again."""
    monkeypatch.setattr(files, "TURN_BYTES", 1)
    read, parquet = [], DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths: read.extend(paths) or parquet(self, *paths))
    lines = spark.createDataFrame([("a",), ("",), (None,), ("a",)], "line string").repartition(3)
    files.write_text_lines(lines, f"{scratch}/a folder", 0)
    assert read and len(set(read)) == len(read) and all(".parquet" in path for path in read)
    printed = spark.read.text(f"{scratch}/a folder/run=*/batch=0")
    assert sorted(r.value for r in printed.collect()) == ["", "", "a", "a"]


def test_word_totals(spark, odd_dir, lines):
    want = collections.Counter(w for r in lines for w in words(r["value"]))
    assert spark_bag(q.word_totals(spark, odd_dir)) == bag(want.items())


def test_frequent_words_bounds(spark, odd_dir, lines):
    counts = collections.Counter(w for r in lines for w in words(r["value"]))
    n = sum(counts.values())
    got = {r.word: r.est_count for r in q.approx_frequent_words(spark, odd_dir).collect()}
    for word, c in counts.items():
        if c >= 0.001 * n:
            assert word in got
        if c < 0.0005 * n:
            assert word not in got
    for word, est in got.items():
        assert abs(est - counts[word]) <= 0.0005 * n


def test_distinct_words_hourly_within_bounds(spark, odd_dir, lines):
    exact = collections.defaultdict(set)
    for r in lines:
        if r["sent_at"] is not None:
            hour = r["sent_at"].replace(minute=0, second=0, microsecond=0)
            exact[hour].update(words(r["value"]))
    exact = {h: ws for h, ws in exact.items() if ws}
    got = {r.hour: r.words for r in q.approx_distinct_words_hourly(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for hour, ws in exact.items():
        assert abs(got[hour] - len(ws)) <= 0.1 * len(ws)


def test_sketch_and_exact_frequent_words_agree(spark, odd_dir):
    from driftwood.operators import words as w
    from driftwood.sources.tables import read_table
    lines = w.distinct_lines(read_table(spark, odd_dir, "text_lines").select("line_id", "value"))
    tokens = w.tokenize_words(lines)
    sketch = {r.word: r.est_count for r in w.frequent_words(tokens, support=0.002).collect()}
    exact = {r.word: r.est_count for r in w.frequent_words_exact(tokens, support=0.002).collect()}
    assert set(exact) <= set(sketch)
    n = tokens.count()
    for word, est in sketch.items():
        assert abs(est - exact.get(word, est)) <= 0.001 * n


def test_plain_text_files_and_hour_folders(spark, tmp_path):
    """Lines without ids count, and each folder read directly holds the current counts."""
    import datetime as dt

    from driftwood.sources.lines import read_text_line_stream
    from driftwood.sources.tables import TEXT_LINES_SCHEMA, read_landing_stream
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("to be or\nnot to be\n")
    got = q.windowed_word_count(spark, None, source=read_text_line_stream(spark, f"{tmp_path}/in")).collect()
    assert collections.Counter((r.word, r["count"]) for r in got) == {
        ("to", 2): 5, ("be", 2): 5, ("or", 1): 5, ("not", 1): 5}

    at = dt.datetime(2026, 3, 2, 1, 0, 1)
    for k, row in enumerate([(1, at, "a"), (2, at - dt.timedelta(hours=5), "a"), (3, at, "a b"), (1, at, "a")]):
        spark.createDataFrame([row], TEXT_LINES_SCHEMA).write.mode("append").parquet(f"{tmp_path}/lines")
        rows = q.windowed_word_count_hourly_files(spark, None, run=f"{tmp_path}/run", source=read_landing_stream(
            spark, f"{tmp_path}/lines", TEXT_LINES_SCHEMA))
    direct = spark.read.parquet(f"{tmp_path}/run/buckets").select(*rows.columns)
    assert spark_bag(direct) == spark_bag(rows)
    assert collections.Counter((r.bucket, r.word, r["count"]) for r in rows.collect()) == {
        ("2026-03-02--01", "a", 2): 2, ("2026-03-02--00", "a", 2): 3, ("2026-03-02--01", "b", 1): 2,
        ("2026-03-02--00", "b", 1): 3, ("2026-03-01--20", "a", 1): 2, ("2026-03-01--19", "a", 1): 3}
