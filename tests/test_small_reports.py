"""Reports on silent devices, overwritten documents and course traffic, against
plain Python over the odd tables."""

import collections
import datetime as dt
import re

import duckdb
import pytest

from driftwood.plans import device_reports, document_jobs
from helpers import bag, norm, spark_bag, table_rows


@pytest.mark.parametrize("hours", [1, 24, 1000])
def test_silent_devices(spark, odd_dir, hours):
    end = max(r["timestamp"] for r in table_rows(odd_dir, "device_messages"))
    last = {r.din: r.last_ts for r in device_reports.latest_report_per_device(spark, odd_dir).collect()}
    want = bag((r["din"], r["device_type"], r["device_version"], last.get(r["din"]))
               for r in table_rows(odd_dir, "device_info")
               if r["din"] not in last or last[r["din"]] < norm(end) - dt.timedelta(hours=hours))
    assert spark_bag(device_reports.device_silence_report(spark, odd_dir, hours)) == want


def test_overwritten_documents(spark, odd_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW jsonld_docs AS SELECT * FROM read_parquet('{odd_dir}/jsonld_docs.parquet')")
    got = spark_bag(document_jobs.jsonld_overwritten_documents(spark, odd_dir))
    assert got == bag(con.execute(document_jobs.JSONLD_OVERWRITTEN_DOCUMENTS_SQL).fetchall()) and got
    copied = document_jobs.jsonld_collection_copy(spark, odd_dir).count()
    keyed = document_jobs.project_jsonld(spark, odd_dir).where("reason is null").count()
    assert got.total() == keyed - copied


def hour_of(text):
    text = (text or "").strip(" ")
    if re.fullmatch(r"[0-9]{1,12}", text):
        at = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(text))
    else:
        found = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})( \+0000)?", text)
        if not found:
            return None
        at = dt.datetime.strptime(found[1], "%Y-%m-%d %H:%M:%S")
    return at.replace(minute=0, second=0)


def test_course_traffic(spark, odd_dir):
    groups = collections.defaultdict(list)
    for r in table_rows(odd_dir, "access_log"):
        course = r["CourseID"] and r["CourseID"].strip(" ")
        groups[course, hour_of(r["TIME"])].append(r)
    got = {(r.course, r.hour): r for r in document_jobs.access_log_course_hits_hourly(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        visitors = len({r["IP"] for r in rows} - {None, "-"})
        errors = sum(bool(re.fullmatch("[45][0-9][0-9]", r["Status_Code"] or "")) for r in rows)
        assert (got[key].requests, got[key].errors) == (len(rows), errors)
        assert abs(got[key].visitors - visitors) <= max(1, 0.05 * visitors)
