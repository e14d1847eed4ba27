"""Keyed tables that streams keep up to date, as Parquet in a shared folder.

A micro-batch first writes its changes (rows taken out and rows added) to a
folder of its own and then applies them to the parts of the table that they
touch. A batch that is replayed after a failure finds its changes and applies
them again, which leaves the table as it was: no count is added twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.sinks.files import batch_folder, path_exists, read_batches, read_partitioned

#: Parts of a table whose rows are dealt by a hash of their key.
HASHED_PARTS = 16


def hashed_part(*keys: str, parts: int = HASHED_PARTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("string").alias("part")


def added(name: str) -> Callable[[Column, Column], Column]:
    """Merges counts: the new total of ``name`` is the old one plus the batch's."""
    return lambda old, new: F.struct((F.coalesce(old[name], F.lit(0)) + new[name]).alias(name))


class LiveTable:
    """A table with the columns ``schema`` (DDL), one row for each value of
    ``keys`` in a part. Keys are never null. Every row names its ``part``, the
    folder that holds it, such as an hour or a hash. One query writes at a time."""

    def __init__(self, path: str, schema: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.schema = f"{schema}, part STRING"
        self.index = ["part", *keys]

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, f"{self.path}/rows")

    def read(self, spark: SparkSession, parts: Column | None = None) -> DataFrame:
        """The rows as they stand, of all parts or of those that a condition
        on ``part`` selects."""
        rows = read_partitioned(spark, f"{self.path}/rows", self.schema, "part=*")
        rows = rows.where(F.col(self.index[1]).isNotNull())
        return rows if parts is None else rows.where(parts)

    def changes(self, spark: SparkSession) -> DataFrame:
        """Every change so far: ``is_add``, the row and its ``batch``. Of a
        changed row, the old version was taken out and the new one added."""
        return read_batches(spark, f"{self.path}/changes", f"is_add BOOLEAN, {self.schema}")

    def upsert(self, rows: DataFrame, batch_id: int,
               merged: Callable[[Column, Column], Column] = lambda old, new: new,
               parts: list[str] | None = None) -> DataFrame:
        """Merge one row per key into the table. ``merged`` gives the values to
        keep from the stored and the new ones (structs; a missing old one is
        null). ``parts`` names the parts that the rows belong to; without it
        the rows are computed once more to find them. Returns the batch's changes."""

        def change() -> DataFrame:
            values = [name for name in rows.columns if name not in self.index]
            if not self.exists(rows.sparkSession):
                first = merged(F.lit(None).cast(rows.select(F.struct(*values)).schema[0].dataType), F.struct(*values))
                return rows.select(F.lit(True).alias("is_add"), *self.index, first.alias("new")).select(
                    "is_add", *self.index, "new.*")
            touched = parts or [row.part for row in rows.select("part").distinct().collect()]
            stored = self.read(rows.sparkSession, F.col("part").isin(touched))
            both = (rows.select(*self.index, F.struct(*values).alias("new"))
                    .join(stored.select(*self.index, F.struct(*values).alias("old")), self.index, "left")
                    .withColumn("new", merged(F.col("old"), F.col("new")))
                    .where(~F.col("old").eqNullSafe(F.col("new"))))
            steps = F.array(F.struct(F.lit(False).alias("is_add"), F.col("old").alias("row")),
                            F.struct(F.lit(True).alias("is_add"), F.col("new").alias("row")))
            return (both.select(*self.index, F.explode(steps).alias("step")).where("step.row is not null")
                    .select("step.is_add", *self.index, "step.row.*"))

        return self.apply(rows.sparkSession, batch_id, change)

    def apply(self, spark: SparkSession, batch_id: int, change: Callable[[], DataFrame]) -> DataFrame:
        """Apply a batch's changes, computed by ``change`` unless an earlier
        attempt at the same batch has left them."""
        folder = batch_folder(spark, f"{self.path}/changes", batch_id)
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            change().write.mode("overwrite").parquet(folder)
        changes = spark.read.schema(f"is_add BOOLEAN, {self.schema}").parquet(folder)
        if not self.exists(spark):
            self._write(changes.where("is_add").drop("is_add"))
            return changes
        touched = [row.part for row in changes.select("part").distinct().collect()]
        if touched:
            kept = self.read(spark, F.col("part").isin(touched)).join(
                changes.select(*self.index).distinct(), self.index, "left_anti")
            # A row without key makes sure that a part is replaced even if nothing is left in it.
            marks = spark.createDataFrame([(part,) for part in touched], "part STRING")
            self._write(kept.unionByName(changes.where("is_add").drop("is_add"))
                        .unionByName(marks, allowMissingColumns=True))
        return changes

    def _write(self, rows: DataFrame) -> None:
        """Replace the parts that the rows belong to."""
        (rows.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("part").parquet(f"{self.path}/rows"))
