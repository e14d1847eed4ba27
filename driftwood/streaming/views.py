"""Streams as SQL tables, and declared row types for append outputs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def register_stream_view(df: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Expose a stream (or batch) as a named view, naming its columns by
    position."""
    named = df.toDF(*columns)
    named.createOrReplaceTempView(name)
    return named


def sql_over_stream(spark: SparkSession, query: str) -> DataFrame:
    """Run SQL over registered views; over a streaming view the result is a
    streaming DataFrame that Spark maintains incrementally."""
    return spark.sql(query)


def check_row_type(df: DataFrame, declared: str) -> DataFrame:
    """Fail before starting when the query's columns do not match the
    declared row type in number and type (names may differ)."""
    spark = df.sparkSession
    ddl = spark._jvm.org.apache.spark.sql.types.StructType.fromDDL(declared).json()
    expected = StructType.fromJson(json.loads(ddl))
    got = df.schema
    if len(expected.fields) != len(got.fields) or any(
            e.dataType != g.dataType for e, g in zip(expected.fields, got.fields)):
        raise TypeError(f"query columns {got.simpleString()} do not match the "
                        f"declared row type {expected.simpleString()}")
    return df.toDF(*[f.name for f in expected.fields])


def answer_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """What changed between two answers of any query: rows that left it, then
    rows that entered it, each as often as it did."""
    left = before.exceptAll(now).select(F.lit(False).alias("is_add"), "*")
    return left.union(now.exceptAll(before).select(F.lit(True).alias("is_add"), "*"))
