"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftwood.session import prepare_session, run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    prepare_session(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    Later steps then neither repeat its work nor depend on the executors that
    did it.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without_repeated_rows(df: DataFrame) -> DataFrame:
    """Rows that are repeated as a whole, once. Maps can't be compared, so
    columns that hold them don't tell rows apart."""
    return df.dropDuplicates([name for name, kind in df.dtypes if "map<" not in kind])
