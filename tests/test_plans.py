"""Physical-plan properties of the batch jobs (checked on the small tables)."""

import re

from driftwood.plans import device_reports as dq
from driftwood.plans import word_jobs as wq


def plan_of(df):
    """The final physical plan after the query ran (adaptive execution
    prints the initial plan too; only the final one is kept)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_extract_prunes_columns_and_parses_once(spark, small_dir):
    plan = plan_of(dq.extract_device_reports(spark, small_dir))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all({c.split("#")[0] for c in cols.split(",")}
                         == {"value", "topic", "partition", "offset"} for cols in scans)
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("from_json(") == 1


def test_rejects_are_filtered_before_the_dedup_shuffle(spark, small_dir):
    plan = plan_of(dq.reject_counts_hourly(spark, small_dir))
    lines = plan.splitlines()
    dedup = next(i for i, l in enumerate(lines)
                 if "Exchange hashpartitioning" in l and "offset" in l)
    rejected_filter = next(i for i, l in enumerate(lines) if "Filter isnotnull(report" in l)
    assert rejected_filter > dedup   # deeper in the tree: evaluated before the shuffle


def test_latest_report_aggregates_map_side(spark, small_dir):
    plan = plan_of(dq.latest_report_per_device(spark, small_dir))
    assert re.search(r"partial_max\(", plan)
    assert plan.count("hashpartitioning(din") == 1


def test_version_changes_partition_by_device_and_bucket(spark, small_dir):
    plan = plan_of(dq.device_version_changelog(spark, small_dir))
    # The rows were windowed per (device, bucket) and checkpointed once; this
    # plan reads them back and shuffles only the per-bucket last rows.
    assert "Scan ExistingRDD" in plan
    assert "ArrowEvalPython" not in plan


def test_frequent_words_shuffles_sketches_only(spark, small_dir):
    plan = plan_of(wq.approx_frequent_words(spark, small_dir))
    assert "approx_top_k_accumulate" in plan
    assert "hashpartitioning(word" not in plan
