"""Document-collection sources.

A whole collection is scanned in batch, either through the MongoDB Spark
connector or from an export of JSON documents (one per line). Both are read
with a declared schema, so only the named fields are materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def read_collection(spark: SparkSession, schema: str, path: str | None = None,
                    mongo_options: dict[str, str] | None = None) -> DataFrame:
    """Scan a whole collection with a declared schema."""
    if mongo_options:
        return spark.read.format("mongodb").options(**mongo_options).schema(schema).load()
    if not path:
        raise ValueError("a collection needs a path or connector options")
    return spark.read.schema(schema).json(path)


def documents_as_text(spark: SparkSession, path: str | None = None,
                      mongo_options: dict[str, str] | None = None) -> DataFrame:
    """A collection as ``_id, doc`` rows (each document as JSON text), the shape
    the JSON-LD transforms take: an export, as written, or a live collection,
    of which only the members used are read."""
    if mongo_options:
        live = read_collection(spark, "_id STRING, jsonld STRUCT<`@id`: STRING, `@type`: STRING>",
                               mongo_options=mongo_options)
        return live.select("_id", F.to_json(F.struct("*")).alias("doc"))
    raw = spark.read.text(path).withColumnRenamed("value", "doc")
    oid = F.get_json_object("doc", "$._id")
    return raw.select(F.coalesce(F.get_json_object(oid, "$['$oid']"), oid).alias("_id"), "doc")
