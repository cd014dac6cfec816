"""Reading the live topics from Kafka into the raw envelope.

Needs the ``spark-sql-kafka`` package on the classpath; it is not bundled.
The envelope maps ``offset`` to ``seq``. Offsets order records only within one
Kafka partition, so with several partitions pass ``seq_from_partition=True``:
``seq`` then packs the partition into the high bits, which keeps it unique and
ordered within each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


OFFSET_BITS = 40


def envelope(df: DataFrame, seq_from_partition: bool = False) -> DataFrame:
    """Kafka source rows (key, value, partition, offset, timestamp) as the raw
    envelope (seq, key, ts, value) that the decoders read."""
    seq = F.col("offset")
    if seq_from_partition:
        seq = F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS) + F.col("offset")
    return df.select(
        seq.alias("seq"),
        F.col("key").cast("string").alias("key"),
        F.col("timestamp").alias("ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    seq_from_partition: bool = False,
) -> DataFrame:
    """A topic as a stream of (seq, key, ts, value).

    ``starting_offsets="latest"`` skips the backlog on the first start; after
    that the query's checkpoint decides where it resumes.
    """
    df = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return envelope(df, seq_from_partition)


def read_topic_batch(
    spark: SparkSession, bootstrap_servers: str, topic: str, seq_from_partition: bool = False
) -> DataFrame:
    """The topic's retained history as a batch DataFrame, for backfills."""
    df = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )
    return envelope(df, seq_from_partition)
