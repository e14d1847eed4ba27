"""Declared schemas and readers for the landed inputs.

Every input is read with a declared schema: nothing is inferred from data.
Record times are declared as ``TIMESTAMP`` so that the stored UTC
microseconds are taken as instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A topic landed with the columns of Spark's Kafka source.
TOPIC_SCHEMA = (
    "key BINARY, value STRING, topic STRING, `partition` INT, `offset` BIGINT, "
    "`timestamp` TIMESTAMP, timestampType INT, "
    "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)
DEVICE_TABLE_SCHEMA = "din STRING, device_type STRING, device_version STRING"
TEXT_LINES_SCHEMA = "line_id BIGINT, sent_at TIMESTAMP, value STRING"
DOCUMENTS_SCHEMA = "_id STRING, doc STRING"
ACCESS_LOG_SCHEMA = (
    "IP STRING, `TIME` STRING, CourseID STRING, Status_Code STRING, Referer STRING")

SCHEMAS = {
    "device_messages": TOPIC_SCHEMA,
    "device_info": DEVICE_TABLE_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "jsonld_docs": DOCUMENTS_SCHEMA,
    "access_log": ACCESS_LOG_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one landed table ``<folder>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores before CPU-heavy per-row work.

    Parquet splits at row groups, so a small file can arrive as one or two
    partitions. When the scan yields fewer partitions than the default
    parallelism, the rows are redistributed round-robin over up to eight
    times as many partitions (never more than the cores); large inputs
    already have more splits than cores and are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < cores:
        return df.repartition(min(cores, 8 * splits))
    return df


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed table, stored as one file or as a folder of
    part files: files added later are picked up by the next micro-batch. The
    pattern matches this table alone; a stream takes no plain path to a file."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{name}.parque[t]")


def read_landing_stream(spark: SparkSession, folder: str, schema: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landing folder of parquet files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
