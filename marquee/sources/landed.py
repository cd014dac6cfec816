"""Landed topic files: one parquet table per topic under a landing folder.

Every read declares its schema, so a file with a drifting schema fails loudly
instead of being silently re-inferred, and column pruning and filter pushdown
reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import (
    BOARD_REQUEST_SCHEMA,
    BOARD_REQUESTS,
    LIKE_RECORDS,
    MOVIE_REQUEST_SCHEMA,
    MOVIE_REQUESTS,
    PARTITION_COMMIT_SCHEMA,
    PARTITION_COMMITS,
    PARTITION_RECORD_SCHEMA,
    PARTITION_RECORDS,
    RAW_TOPIC_SCHEMA,
    VIEW_RECORDS,
)


def table_path(landing_dir: str, table: str) -> str:
    return f"{landing_dir.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, landing_dir: str, table: str, schema: str) -> DataFrame:
    # A landing folder split into part folders would add their names as a column.
    names = [field.split()[0] for field in schema.split(",")]
    return spark.read.schema(schema).parquet(table_path(landing_dir, table)).select(*names)


def read_view_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw views topic: seq, key, ts, value."""
    return read_landed(spark, landing_dir, VIEW_RECORDS, RAW_TOPIC_SCHEMA)


def read_like_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw likes topic: seq, key, ts, value."""
    return read_landed(spark, landing_dir, LIKE_RECORDS, RAW_TOPIC_SCHEMA)


def read_movie_requests(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landed(spark, landing_dir, MOVIE_REQUESTS, MOVIE_REQUEST_SCHEMA)


def read_board_requests(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landed(spark, landing_dir, BOARD_REQUESTS, BOARD_REQUEST_SCHEMA)


def read_partition_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The views topic of an installation with several topic partitions."""
    return read_landed(spark, landing_dir, PARTITION_RECORDS, PARTITION_RECORD_SCHEMA)


def read_partition_commits(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The positions that the reader of the partitioned topic saved."""
    return read_landed(spark, landing_dir, PARTITION_COMMITS, PARTITION_COMMIT_SCHEMA)


def files_landed(spark: SparkSession, landing_dir: str, table: str) -> int:
    """A number that changes whenever a file of the table is added, changed or removed.

    Only lists the files; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(landing_dir, table))
    each = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return int(files.agg(F.coalesce(F.sum(each), F.lit(0))).first()[0])


def stream_landed(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    schema: str = RAW_TOPIC_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A landed table as a file stream: new parquet files become new batches.

    The landing folder may hold a single file ``<table>.parquet`` or a folder
    of that name with many part files; both are picked up.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(landing_dir, table)
    if _is_folder(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    # A single file: watch the landing folder for files of that name.
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(landing_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
