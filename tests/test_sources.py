"""Sources over small made-up files written by the tests."""

import os

from driftwood.session import local_path
from driftwood.sources.documents import documents_as_text, read_collection
from driftwood.sources.lines import read_text_line_stream
from driftwood.streaming.runner import run_with_restarts, start_query


def test_text_line_stream_keeps_every_line(spark, scratch):
    folder = local_path(f"{scratch}/lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("a b\n\n  x\n")
    stream = read_text_line_stream(spark, folder)
    out = f"{scratch}/out"
    run_with_restarts(lambda: start_query(stream.select("value"), f"{scratch}/ck",
                                          sink_format="parquet", path=out), timeout_seconds=300)
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == ["", "  x", "a b"]


def test_collection_export_reads(spark, scratch):
    folder = local_path(f"{scratch}/export")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.json"), "w") as fh:
        fh.write('{"_id": {"$oid": "65f0"}, "jsonld": {"@id": "urn:1", "@type": "Product"}}\n')
        fh.write('{"_id": {"$oid": "65f1"}, "other": 1}\n')
    rows = read_collection(spark, "jsonld STRUCT<`@id`: STRING, `@type`: STRING>", folder).collect()
    assert [r.jsonld["@id"] if r.jsonld else None for r in rows] == ["urn:1", None]
    docs = documents_as_text(spark, folder).collect()
    assert [d["_id"] for d in docs] == ["65f0", "65f1"]


def test_word_totals_over_a_raw_text_stream(spark, scratch):
    from pyspark.sql import functions as F

    from driftwood.plans.word_jobs import word_totals
    folder = local_path(f"{scratch}/raw")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("a b a\n\nb  \n")
    stream = read_text_line_stream(spark, folder).withColumn(
        "line_id", F.lit(None).cast("bigint"))
    rows = word_totals(spark, None, source=stream, dedupe=False).collect()
    assert sorted((r.word, r["count"]) for r in rows) == [("", 1), ("a", 2), ("b", 2)]


def test_command_line_lists_every_job():
    from driftwood.__main__ import jobs
    names = set(jobs())
    assert {"extract_device_reports", "windowed_word_count", "jsonld_collection_copy",
            "device_table_upsert", "access_log_hourly_archive"} <= names
