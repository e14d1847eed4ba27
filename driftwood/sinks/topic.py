"""Message-topic sink.

With ``brokers`` set, rows go to Kafka. Without, they are landed as parquet
files with the Kafka record columns (one folder per micro-batch), which is
what a topic export looks like and what tests read back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.sinks.files import read_batches, write_batch_parquet

# Header that carries the source record's time, as epoch microseconds text.
SOURCE_TS_HEADER = "source-ts"

LANDED_OUTPUT_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, "
    "headers ARRAY<STRUCT<key: STRING, value: BINARY>>")


@dataclass(frozen=True)
class TopicTarget:
    """Where messages go: a Kafka ``topic`` on ``brokers`` (with extra
    ``kafka.*`` producer ``options``, e.g. security settings), or a landing
    folder when no broker is given."""
    topic: str
    brokers: str | None = None
    landing: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def source_ts_headers(ts: Column) -> Column:
    """Headers carrying a record time outside the message value."""
    return F.array(F.struct(F.lit(SOURCE_TS_HEADER).alias("key"),
                            F.unix_micros(ts).cast("string").cast("binary").alias("value")))


def header_ts(headers: Column, name: str = SOURCE_TS_HEADER) -> Column:
    """Read back a time written by ``source_ts_headers``."""
    found = F.filter(headers, lambda h: h["key"] == F.lit(name))
    return F.timestamp_micros(F.element_at(found, 1)["value"].cast("string").cast("bigint"))


def write_topic_batch(batch: DataFrame, target: TopicTarget, batch_id: int) -> None:
    """Publish one micro-batch of ``value`` (and optional ``key``/``headers``).

    Kafka delivery is at least once: a replayed batch is sent again. Landed
    batches replace their folder on replay.
    """
    cols = [c for c in ("key", "value", "headers") if c in batch.columns]
    out = batch.select(*cols)
    if target.brokers:
        # An idempotent producer keeps its own retries from duplicating
        # messages; a replayed micro-batch is still sent again.
        options = {"kafka.enable.idempotence": "true", **target.options}
        (out.write.format("kafka")
            .option("kafka.bootstrap.servers", target.brokers)
            .option("topic", target.topic).options(**options).save())
        return
    if "key" not in cols:
        out = out.withColumn("key", F.lit(None).cast("binary"))
    if "headers" not in cols:
        out = out.withColumn("headers", F.array().cast(
            "array<struct<key: string, value: binary>>"))
    write_batch_parquet(out.select("key", F.col("value").cast("binary").alias("value"),
                                   F.lit(target.topic).alias("topic"), "headers"),
                        target.landing, batch_id)


def read_landed_output(spark: SparkSession, landing: str) -> DataFrame:
    """All messages landed by ``write_topic_batch``."""
    return read_batches(spark, landing, LANDED_OUTPUT_SCHEMA).drop("batch")
