"""Document and access-log jobs against brute force and reference SQL."""

import json

import duckdb

from driftwood.plans import document_jobs as q
from helpers import bag, spark_bag, table_rows


def compact(v):
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def expected_projection(doc):
    try:
        parsed = json.loads(doc)
    except ValueError:
        return (None, None, "missing_jsonld")
    jsonld = parsed.get("jsonld") if isinstance(parsed, dict) else None
    if not isinstance(jsonld, dict):
        return (None, None, "missing_jsonld")
    if jsonld.get("@id") is None:
        return (None, None, "missing_id")
    text = [v if isinstance(v, str) or v is None else compact(v)
            for v in (jsonld["@id"], jsonld.get("@type"))]
    return (*text, None)


def test_project_jsonld(spark, odd_dir):
    rows = table_rows(odd_dir, "jsonld_docs")
    want = bag((r["_id"], *expected_projection(r["doc"])) for r in rows)
    assert spark_bag(q.project_jsonld(spark, odd_dir)) == want


def test_collection_copy_keeps_greatest_source_per_id(spark, odd_dir):
    best = {}
    for r in table_rows(odd_dir, "jsonld_docs"):
        id_, type_, reason = expected_projection(r["doc"])
        if reason is None and (id_ not in best or r["_id"] > best[id_][0]):
            best[id_] = (r["_id"], type_)
    want = bag((i, i, t) for i, (_, t) in best.items())
    assert spark_bag(q.jsonld_collection_copy(spark, odd_dir)) == want


def duck(folder, sql):
    con = duckdb.connect()
    for name in ("access_log", "jsonld_docs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return bag(con.execute(sql).fetchall())


def test_jsonld_jobs_match_reference_sql(spark, odd_dir):
    assert spark_bag(q.project_jsonld(spark, odd_dir)) == duck(odd_dir, q.PROJECT_JSONLD_SQL)
    assert spark_bag(q.jsonld_collection_copy(spark, odd_dir)) == duck(
        odd_dir, q.JSONLD_COLLECTION_COPY_SQL)


def test_access_log_jobs_match_reference_sql(spark, odd_dir):
    assert spark_bag(q.access_log_collection_load(spark, odd_dir)) == duck(
        odd_dir, q.ACCESS_LOG_COLLECTION_LOAD_SQL)
    assert spark_bag(q.access_log_hourly_archive(spark, odd_dir)) == duck(
        odd_dir, q.ACCESS_LOG_HOURLY_ARCHIVE_SQL)


def test_numbers_as_ids_keep_their_digits(spark):
    docs = spark.createDataFrame([("1", '{"jsonld": {"@id": 1.10, "@type" : -2e3 , "x": "\\"@id\\": 7.50"}}')],
                                 "_id string, doc string")
    from driftwood.operators.documents import project_jsonld
    assert tuple(project_jsonld(docs).first()) == ("1", "1.10", "-2e3", None)


def test_a_copy_may_run_again_and_read_an_export(spark, odd_dir, scratch):
    from driftwood.plans.document_jobs import jsonld_collection_copy
    from driftwood.sources.documents import documents_as_text
    rows = [sorted(map(tuple, jsonld_collection_copy(spark, odd_dir, run=f"{scratch}/run").collect())) for _ in (1, 2)]
    spark.read.parquet(f"{odd_dir}/jsonld_docs.parquet").select("doc").write.text(f"{scratch}/export")
    export = jsonld_collection_copy(spark, None, source=documents_as_text(spark, f"{scratch}/export"))
    assert rows[0] == rows[1] == sorted(map(tuple, export.collect()))
