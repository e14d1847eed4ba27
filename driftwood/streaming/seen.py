"""Which records a stream has already taken, as ranges of their numbers.

Topic offsets and line ids rise by one from record to record, so what has been
read is a few ranges however many records there were. Landed copies of a record
carry its number again and are recognised exactly, at any distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.sinks.files import path_exists

#: Records are looked up in blocks of 2 ** BLOCK_BITS numbers.
BLOCK_BITS = 12


class SeenRecords:
    """Ranges of ``number`` for each value of ``keys``, kept under ``path`` for
    one streaming query. Two folders take turns, so that the ranges before a
    batch are still there when it is replayed."""

    def __init__(self, path: str, keys: list[str], number: str):
        self.path, self.number = path.rstrip("/"), number
        self.of = F.struct(*keys) if keys else F.lit(0)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/turn={batch_id % 2}"

    def _before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        folder = self._folder(batch_id - 1)
        return spark.read.parquet(folder) if batch_id and path_exists(spark, f"{folder}/_SUCCESS") else None

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's records that no earlier batch had, each once. Rows with
        the same number are verbatim copies."""
        rows, taken = batch.distinct(), self._before(batch.sparkSession, batch_id)
        if taken is None:
            return rows
        rows = rows.withColumn("_of", self.of).withColumn("_block", F.shiftright(self.number, BLOCK_BITS))
        span = rows.groupBy("_of").agg(F.min(self.number).alias("low"), F.max(self.number).alias("high"))
        # Ranges are cut to the batch's span and into blocks, for a join on equal keys.
        near = (taken.join(span, "_of").where("first <= high and last >= low")
                .select("_of", F.greatest("first", "low").alias("first"), F.least("last", "high").alias("last"))
                .withColumn("_block", F.explode(F.sequence(F.shiftright("first", BLOCK_BITS),
                                                           F.shiftright("last", BLOCK_BITS)))))
        rows, near = rows.alias("r"), near.alias("n")
        same = ((F.col("r._of") == F.col("n._of")) & (F.col("r._block") == F.col("n._block"))
                & F.col(f"r.{self.number}").between(F.col("n.first"), F.col("n.last")))
        return rows.join(near, same, "left_anti").drop("_of", "_block")

    def take(self, fresh: DataFrame, batch_id: int) -> None:
        """Remember a batch's records once its outputs are written."""
        taken = self._before(fresh.sparkSession, batch_id)
        numbers = fresh.select(self.of.alias("_of"), F.col(self.number).alias("n"))
        block = Window.partitionBy("_of", F.shiftright("n", BLOCK_BITS)).orderBy("n")
        ranges = (numbers.withColumn("run", F.col("n") - F.row_number().over(block))
                  .groupBy("_of", F.shiftright("n", BLOCK_BITS), "run").agg(F.min("n").alias("first"), F.max("n").alias("last"))
                  .select("_of", "first", "last"))
        if taken is not None:
            ranges = ranges.union(taken)
        # Ranges that touch become one.
        order = Window.partitionBy("_of").orderBy("first")
        apart = F.col("first") > F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)) + 1
        (ranges.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("group", F.sum("new").over(order))
         .groupBy("_of", "group").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("group")
         .write.mode("overwrite").parquet(self._folder(batch_id)))
