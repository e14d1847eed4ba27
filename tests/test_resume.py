"""Streaming jobs over a table of several files, stopped and resumed."""

import os
import shutil
from collections import Counter

import pytest

from driftwood.plans import device_streams, document_jobs, word_jobs

JOBS = {
    device_streams.device_sql_changelog: "device_messages",
    device_streams.device_topic_relay: "device_messages",
    device_streams.device_table_append: "device_messages",
    device_streams.append_device_stream: "device_messages",
    device_streams.device_topic_hourly_archive: "device_messages",
    device_streams.device_report_count_changelog: "device_messages",
    word_jobs.windowed_word_count: "text_lines",
    word_jobs.word_totals: "text_lines",
    document_jobs.access_log_collection_load: "access_log",
    document_jobs.access_log_hourly_archive: "access_log",
}


def rows(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_parts_and_resuming_give_the_result_of_one_run(spark, small_dir, tmp_path, job):
    table = f"{JOBS[job]}.parquet"
    whole = spark.read.parquet(f"{small_dir}/{table}")
    whole.repartition(3).write.parquet(f"{tmp_path}/parts")
    parts = sorted(p for p in os.listdir(tmp_path / "parts") if p.startswith("part-"))
    landing = tmp_path / "landing" / table
    landing.mkdir(parents=True)
    shutil.copy(tmp_path / "parts" / parts[0], landing)
    run = f"{tmp_path}/run"
    job(spark, f"{tmp_path}/landing", run=run)
    for part in parts[1:]:
        shutil.copy(tmp_path / "parts" / part, landing)
    assert rows(job(spark, f"{tmp_path}/landing", run=run)) == rows(job(spark, small_dir))
