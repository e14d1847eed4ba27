"""Document-collection sink.

With ``mongo_options`` the MongoDB Spark connector is used. Otherwise the
collection is a folder of JSON-lines files in a shared folder, which is also
what a collection export looks like. Null fields are written as present
nulls in both cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftwood.sinks.files import batch_folder, path_exists


class DocumentCollection:
    """A document collection: unkeyed inserts per micro-batch, keyed
    replacement by ``_id``, and reading the documents back."""

    def __init__(self, path: str | None = None, mongo_options: dict[str, str] | None = None):
        if not path and not mongo_options:
            raise ValueError("a collection needs a folder or connector options")
        self.path = path.rstrip("/") if path else None
        self.mongo_options = dict(mongo_options or {})

    # -- unkeyed inserts
    def insert_batch(self, docs: DataFrame, batch_id: int) -> None:
        """Insert one batch as new documents. A replayed batch replaces its own
        folder; through the connector it is inserted again (at least once)."""
        if self.mongo_options:
            (docs.write.format("mongodb").options(**self.mongo_options)
                 .option("ignoreNullValues", "false").mode("append").save())
            return
        (docs.write.mode("overwrite").option("ignoreNullFields", "false")
             .json(batch_folder(docs.sparkSession, f"{self.path}/inserts", batch_id)))

    # -- keyed writes
    def replace_keyed(self, docs: DataFrame) -> None:
        """Write documents keyed by ``_id``; a written id replaces the old
        document. ``docs`` must hold one row per ``_id``."""
        if self.mongo_options:
            (docs.write.format("mongodb").options(**self.mongo_options)
                 .option("operationType", "replace").option("idFieldList", "_id")
                 .option("upsertDocument", "true").mode("append").save())
            return
        spark = docs.sparkSession
        current = self._keyed_path(spark)
        if current is not None:
            kept = (spark.read.schema(docs.schema).json(current)
                    .join(docs.select("_id"), "_id", "left_anti"))
            docs = kept.unionByName(docs)
        target = f"{self.path}/keyed/version={self._next_version(spark):012d}"
        docs.write.mode("overwrite").option("ignoreNullFields", "false").json(target)

    def _keyed_versions(self, spark: SparkSession) -> list[str]:
        root = f"{self.path}/keyed"
        if not path_exists(spark, root):
            return []
        jvm = spark._jvm
        jroot = jvm.org.apache.hadoop.fs.Path(root)
        fs = jroot.getFileSystem(spark._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(jroot)]
        return sorted(n for n in names if n.startswith("version=")
                      and path_exists(spark, f"{root}/{n}/_SUCCESS"))

    def _keyed_path(self, spark: SparkSession) -> str | None:
        versions = self._keyed_versions(spark)
        return f"{self.path}/keyed/{versions[-1]}" if versions else None

    def _next_version(self, spark: SparkSession) -> int:
        versions = self._keyed_versions(spark)
        return int(versions[-1].split("=", 1)[1]) + 1 if versions else 0

    # -- reading back
    def read_inserted(self, spark: SparkSession, schema: str) -> DataFrame:
        if self.mongo_options:
            return spark.read.format("mongodb").options(**self.mongo_options).schema(schema).load()
        root = f"{self.path}/inserts"
        if not path_exists(spark, root):
            return spark.createDataFrame([], schema)
        return (spark.read.schema(f"{schema}, run STRING, batch BIGINT").option("basePath", root)
                .json(f"{root}/run=*/batch=*").drop("run", "batch"))

    def read_keyed(self, spark: SparkSession, schema: str) -> DataFrame:
        if self.mongo_options:
            return spark.read.format("mongodb").options(**self.mongo_options).schema(schema).load()
        current = self._keyed_path(spark)
        if current is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).json(current)

