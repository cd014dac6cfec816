"""What the operators share: reading corpus tables and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors see: ``spark.checkpoint.dir``.

    Where the session names none, a folder under the SQL warehouse is used, and
    becomes the session's checkpoint folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def with_fields(schema: StructType, ddl: str) -> StructType:
    """``schema`` and the fields of ``ddl`` after it."""
    return StructType(schema.fields + StructType.fromDDL(ddl).fields)


def new_folder(spark: SparkSession, label: str) -> str:
    """The path of a folder of this run alone, under the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared folder, so that losing
    an executor never makes later steps compute it again."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
