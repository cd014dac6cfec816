"""Stored tables: plain Parquet folders, and a small marker that says which are current.

A store is a folder with one or more tables. A write puts its rows into new folders,
one per partition; then a new marker names them in place of those they replace, for all
tables at once. Readers follow the newest marker, so they see all of a write or nothing,
a failed write leaves no trace, and reading takes as long after a million writes as
after one. Folders that this session wrote and has since replaced are deleted after
``KEPT_WRITES`` more writes, when no reader goes through them any more.

The store root is a folder shared by the cluster. ``store_root`` takes it from
``marquee.store.root``, else from Spark's checkpoint folder.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

STORE_ROOT_CONF = "marquee.store.root"
ROWS = "rows"
KEPT_WRITES = 16
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32
# Times that follow each other evenly take next to no space as differences.
TIMES_CONF = "spark.sql.parquet.outputTimestampType"
DIFFERENCES = {"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary#window_start": "false"}

# What this session wrote and replaced, oldest first, by store: the only files ever deleted.
_written_here: set[str] = set()
_replaced: dict[str, list[list[str]]] = defaultdict(list)


def store_root(spark: SparkSession) -> str:
    """The configured shared folder for stored tables and stream checkpoints."""
    root = spark.conf.get(STORE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        raise RuntimeError(f"set {STORE_ROOT_CONF} or spark.checkpoint.dir to a folder shared by the cluster")
    root = f"{checkpoint.rstrip('/')}/marquee-store"
    spark.conf.set(STORE_ROOT_CONF, root)
    return root


def job_root(spark: SparkSession, landing_dir: str, root: str | None = None) -> str:
    """The store folder of jobs over one landing folder.

    Stored positions and stream checkpoints belong to one source, so jobs
    over different landing folders keep separate stores. A landing folder whose
    files are replaced by others of the same name needs a new store root."""
    base = (root or store_root(spark)).rstrip("/")
    tag = hashlib.sha1(landing_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/{tag}"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


@dataclass(frozen=True)
class Write:
    """Rows for one table. They replace the partitions they have rows for, or with ``whole``
    the table; ``expired`` names partitions to drop besides. Rows that are ``gathered`` by
    partition are written as they come, without a sort."""

    rows: DataFrame
    partition_by: Sequence[str] = ()
    whole: bool = False
    expired: Sequence[str] = ()
    form: str = "parquet"
    gathered: bool = False


def _current(spark: SparkSession, path: str) -> tuple[int, dict[str, dict[str, str]]]:
    """Number of the newest marker, and per table the folder of each partition."""
    fs, markers = file_system(spark, f"{path}/_commits")
    if not fs.exists(markers):
        return 0, {}
    numbers = [s.getPath().getName() for s in fs.listStatus(markers)]
    newest = max((n for n in numbers if n.isdigit()), default=None)
    if newest is None:
        return 0, {}
    stream = fs.open(file_system(spark, f"{path}/_commits/{newest}")[1])
    try:
        return int(newest), json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _mark(spark: SparkSession, path: str, number: int, tables: dict[str, dict[str, str]]) -> None:
    marker = f"{path}/_commits/{number:012d}"
    fs, draft = file_system(spark, f"{path}/_commits/_{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(json.dumps(tables).encode())
    out.close()
    target = file_system(spark, marker)[1]
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"another run wrote to {path} at the same time")
    _written_here.add(marker)


def _partitions(fs, folder, name: str = "") -> list[str]:
    """The partition folders below ``folder``, such as ``date=2024-01-01/hour=3``."""
    below = [s.getPath() for s in fs.listStatus(folder) if s.isDirectory() and "=" in s.getPath().getName()]
    if not below:
        return [name]
    return [p for d in below for p in _partitions(fs, d, f"{name}/{d.getName()}".lstrip("/"))]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Runs what is inside with these settings, then puts back the earlier ones."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def commit(spark: SparkSession, path: str, writes: dict[str, Write]) -> None:
    """Writes to several tables of a store at once."""
    number, tables = _current(spark, path)
    replaced = [f"{path}/_commits/{number:012d}"] if number else []
    for name, write in writes.items():
        run = f"{name}/run=r{uuid.uuid4().hex[:16]}"
        writer = write.rows.write.partitionBy(*write.partition_by) if write.partition_by else write.rows.write
        # A task may write to so many partitions at a time before it sorts its rows.
        with settings(spark, {OPEN_FILES_CONF: str(OPEN_FILES), TIMES_CONF: "TIMESTAMP_MICROS"} if write.gathered else {}):
            writer.options(**DIFFERENCES if write.gathered else {}).format(write.form).save(f"{path}/{run}")
        found = _partitions(*file_system(spark, f"{path}/{run}"))
        new = {p: f"{run}/{p}".rstrip("/") for p in found if p or not write.partition_by}
        old = tables.get(name, {})
        kept = {p: f for p, f in old.items() if not (write.whole or p in new or p in write.expired)}
        replaced += [f"{path}/{f}" for p, f in old.items() if p not in kept]
        tables[name] = kept | new
        _written_here.update(f"{path}/{f}" for f in new.values())
    _mark(spark, path, number + 1, tables)
    _replaced[path].append(replaced)
    clean_up(spark, path, KEPT_WRITES)


def clean_up(spark: SparkSession, path: str, keep: int = 0) -> None:
    """Deletes what this session wrote and has replaced, but for the last ``keep`` writes.

    What earlier sessions left behind is named by no marker; a retention job may delete it."""
    writes = _replaced[path]
    while len(writes) > keep:
        for old in writes.pop(0):
            if old in _written_here:
                fs, hpath = file_system(spark, old)
                fs.delete(hpath, True)
                _written_here.discard(old)


def partitions(spark: SparkSession, path: str, table: str = ROWS) -> list[str]:
    """Names of the table's current partitions."""
    return list(_current(spark, path)[1].get(table, {}))


def read(spark: SparkSession, path: str, schema, table: str = ROWS) -> DataFrame:
    """The table's current rows; none before the first write."""
    folders = _current(spark, path)[1].get(table, {})
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("basePath", f"{path}/{table}")
    return reader.parquet(*[f"{path}/{f}" for f in folders.values()]).drop("run")


def replace(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Publishes ``df`` as the whole table and returns it read back."""
    commit(df.sparkSession, path, {ROWS: Write(df, partition_by, whole=True)})
    return read(df.sparkSession, path, df.schema).select(*df.columns)


def replace_documents(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> list[str]:
    """Publishes the one text column of ``df`` as lines of text files, one document a
    line; returns the folders that hold them."""
    commit(df.sparkSession, path, {ROWS: Write(df, partition_by, whole=True, form="text")})
    return [f"{path}/{f}" for f in _current(df.sparkSession, path)[1][ROWS].values()]


def append(df: DataFrame, path: str) -> None:
    """Adds rows to a log. A retried batch adds its rows again, so readers drop repeated ones."""
    df.write.mode("append").parquet(path)


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """The distinct rows of a log; none before the first batch."""
    fs, folder = file_system(spark, path)
    return spark.read.schema(schema).parquet(path).distinct() if fs.exists(folder) else spark.createDataFrame([], schema)
