"""Jobs over the JSON-LD document collection and the access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.timecols import hour_bucket, parse_access_time, utc_hour
from driftwood.operators import documents as docs
from driftwood.session import prepare_session, run_folder
from driftwood.sinks.documents import DocumentCollection
from driftwood.sources.tables import ACCESS_LOG_SCHEMA, read_table, read_table_stream
from driftwood.streaming.runner import AVAILABLE_NOW, run_with_restarts, start_query

ACCESS_FIELDS = ["IP", "TIME", "CourseID", "Status_Code", "Referer"]
KEYED_DOCUMENT_SCHEMA = "_id STRING, id STRING, type STRING"


def project_jsonld(spark: SparkSession, folder: str) -> DataFrame:
    """``_id, id, type, reason`` for every document of the collection."""
    prepare_session(spark)
    return docs.project_jsonld(read_table(spark, folder, "jsonld_docs"))


def jsonld_collection_copy(spark: SparkSession, folder: str | None, on_error: str = "quarantine",
                           target: DocumentCollection | None = None,
                           source: DataFrame | None = None,
                           run: str | None = None) -> DataFrame:
    """Scan the whole source collection and write ``{_id: id, id, type}``
    documents keyed by id to the target collection; among source documents
    sharing an id the greatest source ``_id`` wins, and a written id replaces
    the old document. Rejected documents stop the job (``fail``) or are
    written with their reason to a quarantine folder (``quarantine``).
    ``source`` may be any collection as ``_id, doc`` rows, such as
    ``documents_as_text(...)`` reads. Returns the target collection read back."""
    prepare_session(spark)
    run = run or run_folder(spark, "jsonld_collection_copy")
    target = target or DocumentCollection(f"{run}/target")
    projected = docs.project_jsonld(source if source is not None else read_table(spark, folder, "jsonld_docs"))
    if on_error == "quarantine":
        projected.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{run}/quarantine")
    keyed = docs.keyed_documents(docs.enforce_keyed(projected, on_error))
    target.replace_keyed(keyed)
    return target.read_keyed(spark, KEYED_DOCUMENT_SCHEMA)


def jsonld_overwritten_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that a copy keyed by JSON-LD id would overwrite, each with
    the document that stays, to judge what the copy loses."""
    prepare_session(spark)
    keyed = docs.enforce_keyed(docs.project_jsonld(read_table(spark, folder, "jsonld_docs")), "quarantine")
    kept = keyed.groupBy("id").agg(F.max(F.struct("_id", "type")).alias("kept"))
    return (keyed.join(kept, "id").where(F.col("_id") != F.col("kept._id"))
            .select("_id", "id", "type", F.col("kept._id").alias("kept_id"), F.col("kept.type").alias("kept_type")))


def access_log_course_hits_hourly(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Requests, error responses and estimated distinct visitors per course and
    hour of access time; a missing course or an unreadable time is a group of its
    own. Visitors come from HyperLogLog sketches (about 0.8 % standard error, small
    counts exact), which combine map-side, so a busy course costs one row per task."""
    prepare_session(spark)
    log = read_table(spark, folder, "access_log")
    visitor = F.when(F.col("IP") != "-", F.col("IP"))
    return (log.groupBy(F.trim("CourseID").alias("course"), utc_hour(parse_access_time(F.col("TIME"))).alias("hour"))
            .agg(F.count("*").alias("requests"), F.count_if(F.col("Status_Code").rlike(r"\A[45][0-9]{2}\z")).alias("errors"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(visitor, lg_config_k)), F.lit(0)).alias("visitors")))


def access_log_collection_load(spark: SparkSession, folder: str | None,
                               trigger: str = AVAILABLE_NOW,
                               target: DocumentCollection | None = None,
                               source: DataFrame | None = None,
                               run: str | None = None) -> DataFrame:
    """Insert every access-log row of the stream as an unkeyed five-field
    document, nulls kept as present null fields, one insert per micro-batch.
    Returns the collection's documents read back."""
    prepare_session(spark)
    run = run or run_folder(spark, "access_log_collection_load")
    target = target or DocumentCollection(f"{run}/collection")
    stream = source if source is not None else read_table_stream(spark, folder, "access_log")

    def emit(batch: DataFrame, batch_id: int) -> None:
        target.insert_batch(batch.select(*ACCESS_FIELDS), batch_id)

    run_with_restarts(lambda: start_query(stream, f"{run}/checkpoint", trigger=trigger,
                                          foreach_batch=emit))
    return target.read_inserted(spark, ACCESS_LOG_SCHEMA).select(*ACCESS_FIELDS)


def access_log_hourly_archive(spark: SparkSession, folder: str | None,
                              trigger: str = AVAILABLE_NOW,
                              source: DataFrame | None = None,
                              run: str | None = None) -> DataFrame:
    """Write the access-log stream into hourly bucket folders by access
    time, every row as received. Rows whose time cannot be read go to the
    null bucket. The file sink commits each micro-batch once, so a restart
    neither loses nor repeats rows. Returns the archive read back."""
    prepare_session(spark)
    run = run or run_folder(spark, "access_log_hourly_archive")
    stream = source if source is not None else read_table_stream(spark, folder, "access_log")
    rows = stream.select(hour_bucket(parse_access_time(F.col("TIME"))).alias("bucket"),
                         *ACCESS_FIELDS)
    archive = f"{run}/archive"
    run_with_restarts(lambda: start_query(rows, f"{run}/checkpoint", trigger=trigger,
                                          sink_format="parquet", path=archive,
                                          partition_by=["bucket"]))
    return (spark.read.schema(f"{ACCESS_LOG_SCHEMA}, bucket STRING").parquet(archive)
            .select("bucket", *ACCESS_FIELDS))



# Reference SQL (DuckDB) for the access-log jobs.
ACCESS_LOG_COLLECTION_LOAD_SQL = """
SELECT IP, "TIME", CourseID, Status_Code, Referer FROM access_log
"""

ACCESS_LOG_HOURLY_ARCHIVE_SQL = r"""
WITH t AS (SELECT *, trim("TIME", ' ') AS tt FROM access_log)
SELECT strftime(coalesce(
    try_strptime(regexp_extract(tt, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})( \+0000)?$', 1),
                 '%Y-%m-%d %H:%M:%S'),
    CASE WHEN regexp_full_match(tt, '[0-9]{1,12}') THEN make_timestamp(CAST(tt AS BIGINT) * 1000000) END),
  '%Y-%m-%d--%H') AS bucket,
  IP, "TIME", CourseID, Status_Code, Referer
FROM t
"""

# Reference SQL (DuckDB) for the JSON-LD jobs: jsonld must be a JSON object;
# @id and @type are string contents, or compact JSON for other values.
PROJECT_JSONLD_SQL = r"""
WITH d AS (
  SELECT _id, doc,
    CASE WHEN json_valid(doc) AND json_type(doc, '$.jsonld') = 'OBJECT' THEN 1 ELSE 0 END AS has_obj
  FROM jsonld_docs),
f AS (
  SELECT _id, has_obj,
    json_extract(doc, '$.jsonld."@id"') AS id_json,
    json_extract(doc, '$.jsonld."@type"') AS type_json
  FROM d)
SELECT _id,
  CASE WHEN has_obj = 1 AND id_json IS NOT NULL AND json_type(id_json) <> 'NULL'
       THEN CASE WHEN json_type(id_json) = 'VARCHAR' THEN id_json ->> '$' ELSE CAST(id_json AS VARCHAR) END END AS id,
  CASE WHEN has_obj = 1 AND id_json IS NOT NULL AND json_type(id_json) <> 'NULL'
        AND type_json IS NOT NULL AND json_type(type_json) <> 'NULL'
       THEN CASE WHEN json_type(type_json) = 'VARCHAR' THEN type_json ->> '$' ELSE CAST(type_json AS VARCHAR) END END AS type,
  CASE WHEN has_obj = 0 THEN 'missing_jsonld'
       WHEN id_json IS NULL OR json_type(id_json) = 'NULL' THEN 'missing_id' END AS reason
FROM f
"""

JSONLD_COLLECTION_COPY_SQL = f"""
WITH p AS ({PROJECT_JSONLD_SQL}),
ranked AS (
  SELECT id, type, row_number() OVER (PARTITION BY id ORDER BY _id DESC) AS rn
  FROM p WHERE reason IS NULL)
SELECT id AS _id, id, type FROM ranked WHERE rn = 1
"""

JSONLD_OVERWRITTEN_DOCUMENTS_SQL = f"""
WITH p AS ({PROJECT_JSONLD_SQL}),
k AS (SELECT *, max(_id) OVER (PARTITION BY id) AS kept_id FROM p WHERE reason IS NULL)
SELECT k._id, k.id, k.type, k.kept_id, kept.type AS kept_type
FROM k JOIN k AS kept ON kept._id = k.kept_id WHERE k._id <> k.kept_id
"""
