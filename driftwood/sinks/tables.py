"""Relational device-table sinks: append and keyed upsert.

``JdbcDeviceTable`` writes to a database through Spark's JDBC writer: a batch is
staged and applied by a few statements in one transaction, which also records
the batch, so a replayed batch changes nothing.

``FileDeviceTable`` keeps the same table as Parquet in a shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.sinks.files import query_id, read_batches, write_batch_parquet
from driftwood.sinks.live import LiveTable, hashed_part

_ORDER = "_order STRUCT<timestamp: TIMESTAMP, partition: INT, offset: BIGINT>"


def latest_report_rows(rows: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """The last row per key by ``order``, with an ``_order`` struct column."""
    best = F.max(F.struct(F.struct(*order).alias("_order"), *values))
    return (rows.groupBy(key).agg(best.alias("_b"))
                .select(key, *[F.col(f"_b.{v}").alias(v) for v in values],
                        F.col("_b._order").alias("_order")))


def _newer(old: Column, new: Column) -> Column:
    """The later report of two; rows loaded before any report have no order."""
    stays = old.isNotNull() & old["_order"].isNotNull() & (old["_order"] >= new["_order"])
    return F.when(stays, old).otherwise(new)


class FileDeviceTable:
    """A device table kept under ``path``, by any number of loads: the keyed
    table in parts by a hash of the key, of which a batch replaces those that it
    touches, and the append-only table in one folder per batch."""

    def __init__(self, path: str, key: str = "din",
                 values: tuple[str, ...] = ("device_type", "device_version")):
        self.path = path.rstrip("/")
        self.key = key
        self.values = list(values)
        columns = ", ".join(f"{name} STRING" for name in (key, *values))
        self.keyed = LiveTable(f"{self.path}/keyed", f"{columns}, {_ORDER}", [key])

    def initialize(self, rows: DataFrame) -> None:
        """Fill the keyed table as it stands before any load. A table that is
        already there stays."""
        if not self.keyed.exists(rows.sparkSession):
            start = rows.select(self.key, *self.values, F.lit(None).cast(_ORDER.split(" ", 1)[1]).alias("_order"),
                                hashed_part(self.key))
            self.keyed.upsert(start, -1)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.keyed.read(spark).select(self.key, *self.values)

    def upsert_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Merge one batch of ``latest_report_rows`` rows: a key's report
        replaces its row unless the row came from a later report."""
        self.keyed.upsert(updates.withColumn("part", hashed_part(self.key)), batch_id, _newer)

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append one batch of rows; a replayed batch replaces its own."""
        write_batch_parquet(rows, f"{self.path}/appended", batch_id)

    def read_appended(self, spark: SparkSession, schema: str) -> DataFrame:
        return read_batches(spark, f"{self.path}/appended", schema).drop("batch")


class JdbcDeviceTable:
    """A device table in a relational database reached over JDBC.

    A batch is written to the staging table ``<table>_stage`` and applied from
    there in one transaction, which also enters the batch in the table
    ``<table>_batches`` (``query_id`` text, ``batch`` 64-bit integer). A batch
    that is already entered changes nothing, so each report counts once. The
    statements are plain SQL that MySQL, PostgreSQL and others share.

    The keyed table has, beside its own columns, ``last_ts``, ``last_partition``
    and ``last_offset``: the place of the report that a row came from, null for
    rows loaded otherwise. A batch's later report replaces the whole row.
    """

    PLACE = ("last_ts", "last_partition", "last_offset")

    def __init__(self, url: str, table: str, properties: dict[str, str],
                 key: str = "din", values: tuple[str, ...] = ("device_type", "device_version")):
        self.url, self.table, self.properties = url, table, dict(properties)
        self.key, self.columns = key, [key, *values]
        self.stage, self.batches = f"{table}_stage", f"{table}_batches"

    def _entered(self, query: str, batch_id: int) -> str:
        return f"SELECT 1 FROM {self.batches} b WHERE b.query_id = '{query}' AND b.batch = {int(batch_id)}"

    def _enter(self, query: str, batch_id: int) -> str:
        return (f"INSERT INTO {self.batches} (query_id, batch) SELECT '{query}', {int(batch_id)} FROM "
                f"(SELECT COUNT(*) AS n FROM {self.batches} WHERE query_id = '{query}' AND batch = {int(batch_id)}) e "
                f"WHERE e.n = 0")

    def append_statements(self, query: str, batch_id: int) -> list[str]:
        """Adds the staged rows."""
        columns = ", ".join(self.columns)
        return [f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {self.stage} "
                f"WHERE NOT EXISTS ({self._entered(query, batch_id)})", self._enter(query, batch_id)]

    def upsert_statements(self, query: str, batch_id: int) -> list[str]:
        """Takes out the rows that a staged report replaces, then adds the staged
        rows whose key is missing."""
        ts, part, offset = self.PLACE
        newer = (f"(t.{ts} IS NULL OR s.{ts} > t.{ts} OR (s.{ts} = t.{ts} AND (s.{part} > t.{part} "
                 f"OR (s.{part} = t.{part} AND s.{offset} > t.{offset}))))")
        columns = ", ".join([*self.columns, *self.PLACE])
        t, unseen = self.table, f"NOT EXISTS ({self._entered(query, batch_id)})"
        return [f"DELETE FROM {t} WHERE {unseen} AND {self.key} IN (SELECT s.{self.key} FROM {self.stage} s "
                f"JOIN (SELECT * FROM {t}) t ON t.{self.key} = s.{self.key} WHERE {newer})",
                f"INSERT INTO {t} ({columns}) SELECT {columns} FROM {self.stage} WHERE {unseen} "
                f"AND {self.key} NOT IN (SELECT {self.key} FROM {t})", self._enter(query, batch_id)]

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        self._apply(rows.select(*self.columns), self.append_statements(query_id(rows.sparkSession), batch_id))

    def upsert_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Merge one batch of ``latest_report_rows`` rows."""
        place = [F.col(f"_order.{part}").alias(name) for part, name in zip(("timestamp", "partition", "offset"), self.PLACE)]
        self._apply(updates.select(*self.columns, *place), self.upsert_statements(query_id(updates.sparkSession), batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties).select(*self.columns)

    def read_appended(self, spark: SparkSession, schema: str) -> DataFrame:
        return self.read(spark).to(spark.createDataFrame([], schema).schema)

    def _apply(self, rows: DataFrame, statements: list[str]) -> None:
        rows.write.jdbc(self.url, self.stage, mode="overwrite", properties=self.properties)
        jvm = rows.sparkSession._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            for sql in statements:
                statement.executeUpdate(sql)
            connection.commit()
        finally:
            connection.close()  # takes back what wasn't committed
