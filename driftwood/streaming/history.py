"""Periods in which devices kept their type and version, merged batch by batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.sinks.files import path_exists, query_id, read_partitioned
from driftwood.sinks.live import LiveTable

#: A record's place in arrival order.
_PLACE = "STRUCT<at: BIGINT, partition: INT, offset: BIGINT>"
_VALUES = ["device_type", "device_version"]
_COLUMNS = ["part", "din", *_VALUES, "first", "last"]
_RECORDS = f"din STRING, device_type STRING, device_version STRING, first {_PLACE}, last {_PLACE}"
#: The time, in microseconds, of what was known before the first record.
_BEFORE = -2 ** 63


def _place(at: Column, partition: Column, offset: Column) -> Column:
    return F.struct(at.alias("at"), partition.alias("partition"), offset.alias("offset")).cast(_PLACE)


def _joined(pieces: DataFrame, *by: str) -> DataFrame:
    """Join the pieces of each group that follow one another with equal values."""
    order = Window.partitionBy(*by).orderBy("first")
    values = F.struct(*_VALUES)
    return (pieces.withColumn("n", (~values.eqNullSafe(F.lag(values).over(order))).cast("int"))
            .withColumn("n", F.sum("n").over(order))
            .groupBy(*by, "n", *_VALUES).agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("n"))


def _periods(records: DataFrame) -> DataFrame:
    """Each device's periods within a day. Minutes are reduced first, so that a
    busy device is spread over tasks."""
    minute = F.floor(F.col("first.at") / 60_000_000)
    return _joined(_joined(records.withColumn("minute", minute), "part", "din", "minute"), "part", "din").select(_COLUMNS)


class DeviceHistory:
    """A history table under ``path``. Periods are stored day by day, with their
    first and last record, and joined across days when the table is read. A batch
    therefore only meets the periods of its own days, however late it is. The
    records are kept beside them, for late ones that split a period."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.periods = LiveTable(f"{self.path}/periods", _RECORDS, ["din", "first"])

    def initialize(self, table: DataFrame) -> None:
        """Begin with a device table (``din, device_type, device_version``), one
        row per device. A history that has begun stays."""
        if not path_exists(table.sparkSession, f"{self.path}/before/_SUCCESS"):
            table.select("din", *_VALUES).write.mode("overwrite").parquet(f"{self.path}/before")

    def merge(self, reports: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch of new reports (``din, device_type, device_version,
        timestamp, partition, offset``) and return the changed periods."""
        spark = reports.sparkSession
        place = _place(F.unix_micros("timestamp"), F.col("partition"), F.col("offset"))
        new = reports.select(F.date_format("timestamp", "yyyy-MM-dd").alias("part"), "din", *_VALUES,
                             place.alias("first"), place.alias("last"))
        (new.withColumns({"run": F.lit(query_id(spark)), "batch": F.lit(batch_id)})
         .hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part", "run", "batch").parquet(f"{self.path}/records"))

        def change() -> DataFrame:
            if not self.periods.exists(spark):
                # There is nothing that the batch's periods could continue or split.
                return _periods(new).distinct().select(F.lit(True).alias("is_add"), *_COLUMNS)
            devices = new.select("part", "din").distinct()
            days = F.col("part").isin([row.part for row in new.select("part").distinct().collect()])
            old = self.periods.read(spark, days).join(devices, ["part", "din"], "left_semi").select(_COLUMNS)
            now = _joined(old.union(_periods(new)), "part", "din").select(_COLUMNS)
            # A late record may fall into a period with other values. That device's day is built again.
            earlier = Window.partitionBy("part", "din").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
            split = (now.withColumn("reach", F.max("last").over(earlier)).where("first < reach")
                     .select("part", "din").distinct())
            if not split.isEmpty():
                records = read_partitioned(spark, f"{self.path}/records", f"{_RECORDS}, part STRING, run STRING, batch BIGINT",
                                           "part=*/run=*/batch=*").where(days)
                now = (now.join(split, ["part", "din"], "left_anti").select(_COLUMNS)
                       .union(_periods(records.join(split, ["part", "din"], "left_semi").select(_COLUMNS))))
            both = old.withColumn("n", F.lit(-1)).union(now.withColumn("n", F.lit(1)))
            return (both.groupBy(*_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0")
                    .select((F.col("n") > 0).alias("is_add"), *_COLUMNS))

        return self.periods.apply(spark, batch_id, change)

    def read(self, spark: SparkSession) -> DataFrame:
        """``din, device_type, device_version, valid_from, valid_to``: one row per
        period. ``valid_from`` is null for what the device table held before, and
        ``valid_to`` for what is still valid."""
        start = _place(F.lit(_BEFORE), F.lit(-1), F.lit(-1))
        before = spark.read.schema(f"din STRING, {_VALUES[0]} STRING, {_VALUES[1]} STRING").parquet(f"{self.path}/before")
        pieces = before.select("din", *_VALUES, start.alias("first"), start.alias("last")).union(
            self.periods.read(spark).select("din", *_VALUES, "first", "last"))
        since = F.col("first.at")
        following = F.lead(since).over(Window.partitionBy("din").orderBy("first"))
        return _joined(pieces, "din").select(
            "din", *_VALUES, F.when(since != _BEFORE, F.timestamp_micros(since)).alias("valid_from"),
            F.timestamp_micros(following).alias("valid_to"))
