"""Message-topic sources.

On a cluster the device topic is read from Kafka; in a landing zone it is a
folder of parquet files with the same columns. Both give one row per record
with ``value`` as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.sources.tables import TOPIC_SCHEMA

RECORD_KEY = ["topic", "partition", "offset"]


def read_kafka_stream(spark: SparkSession, brokers: str, topic: str,
                      starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None,
                      group_id: str | None = None) -> DataFrame:
    """Subscribe to one Kafka topic; ``value`` is decoded as UTF-8 text.

    Offsets are kept in the streaming checkpoint, so a restarted query
    continues where it stopped; ``starting_offsets`` only applies to a new
    checkpoint. ``max_offsets_per_trigger`` bounds each micro-batch.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("includeHeaders", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return (reader.load()
            .withColumn("value", F.col("value").cast("string")))


def read_landed_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a landed topic copy (parquet with the Kafka columns)."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per topic record.

    A landed copy can hold a record several times (a replayed export); rows
    equal in ``(topic, partition, offset)`` are verbatim copies, and so are
    any columns derived from them. Removing equal rows therefore keeps one
    row per record, and as a grouping on all columns it runs as a hash
    aggregation (``dropDuplicates`` on the key would need ``first()`` over
    strings, which sorts). Partial aggregation removes copies within a map
    task before the shuffle; the shuffle key includes the offset, so it is
    spread evenly. Callers narrow the columns first so that little crosses
    the shuffle.
    """
    return df.distinct()
