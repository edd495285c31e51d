"""Table writers shared by batch jobs and streaming ``foreachBatch`` handlers.

Without a transactional table format, two idioms keep writes safe to repeat:

* per-batch folders: a micro-batch writes ``batch=<id>`` with overwrite, so a batch
  replayed after a failure replaces its own earlier attempt instead of adding to it;
* keyed upserts: the table is partitioned by a hash bucket of its key, and a merge
  rewrites only the buckets its updates touch (dynamic partition overwrite). Merged
  buckets that replace stored ones are first kept beside the table, so the job never reads the files it replaces,
  and a merge that was cut off while replacing them is completed by the next one.
  Rows that never change go to slices of their own, which no merge reads or rewrites.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Hash buckets of an upserted table; a merge rewrites only the buckets it touches.
UPSERT_BUCKETS = 64

# Merged rows on their way into a table. Spark doesn't read folders that begin with an underscore as part of the table.
PENDING = "_pending"


def write_console(df: DataFrame, rows: int = 20) -> None:
    """Print a batch DataFrame, as the console sink does for streams."""
    df.show(rows, truncate=False)


def write_batch_folder(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``path/batch=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def read_batch_folders(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows written by :func:`write_batch_folder` under ``path``."""
    return spark.read.schema(schema).option("basePath", path).parquet(f"{path.rstrip('/')}/batch=*").select(
        *[f.name for f in schema.fields]
    )


def _bucket(key: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, hpath = _located(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder at ``path``."""
    fs, hpath = _located(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _mark(spark: SparkSession, path: str) -> None:
    fs, hpath = _located(spark, path)
    fs.create(hpath, True).close()


def complete_pending(spark: SparkSession, path: str, parts: list[str]) -> None:
    """Finish a merge into the table at ``path`` whose job ended while it replaced slices.

    Its rows were stored in full before (``_READY``), so replacing the slices once more restores what they lost. A merge that
    ended earlier has changed nothing, and its source repeats it.
    """
    fs, pending = _located(spark, f"{path}/{PENDING}")
    for folder in [str(status.getPath()) for status in fs.listStatus(pending)] if fs.exists(pending) else []:
        if exists(spark, f"{folder}/_READY") and not exists(spark, f"{folder}/_APPLIED"):
            replace_slices(spark.read.parquet(folder), path, parts)
            _mark(spark, f"{folder}/_APPLIED")


def _replace_safely(merged: DataFrame, path: str, parts: list[str], replaces: bool) -> None:
    if not replaces:
        # Nothing stored can be lost, and a merge that is cut off here is repeated by its source.
        return replace_slices(merged, path, parts)
    spark, folder = merged.sparkSession, f"{path}/{PENDING}/{uuid.uuid4().hex}"
    merged.write.parquet(folder)
    _mark(spark, f"{folder}/_READY")
    replace_slices(spark.read.schema(merged.schema).parquet(folder), path, parts)
    # The mark goes first: without it, a folder that is only partly removed counts for nothing.
    for done in (f"{folder}/_READY", folder):
        fs, hpath = _located(spark, done)
        fs.delete(hpath, True)


def replace_slices(df: DataFrame, path: str, parts: list[str]) -> None:
    """Write rows into the slices they name by ``parts``; what these slices held goes, all others stay untouched."""
    # Rows of a slice go to one task, or to several where a slice is large.
    df.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def read_slices(spark: SparkSession, path: str, wanted: DataFrame, part: str) -> DataFrame | None:
    """The stored rows of the slices that ``wanted`` names in its column ``part``, or None without any.

    Only the folders of these slices are listed, so the cost doesn't grow with the table. Slice names must be
    plain: letters, digits, spaces and hyphens.
    """
    names = [row[0] for row in wanted.select(part).distinct().collect()]
    folders = [f"{path}/{part}={'__HIVE_DEFAULT_PARTITION__' if name is None else name}" for name in names]
    stored = [folder for folder in folders if exists(spark, folder)]
    if not stored:
        return None
    rows = spark.read.option("basePath", path).parquet(*stored)
    return rows.withColumn(part, F.col(part).cast(wanted.schema[part].dataType))


def upsert(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    key: list[str],
    merge: Callable[[DataFrame], DataFrame],
    buckets: int = UPSERT_BUCKETS,
    partition_by: str | None = None,
) -> None:
    """Merge ``updates`` into the keyed table at ``path``, rewriting only the pieces touched.

    The table is split by ``partition_by`` (a column of the rows that never changes for
    a key, such as its day) and by a hash bucket of the key; a merge reads and rewrites only the
    (partition, bucket) pieces its updates reach. ``merge`` receives the stored rows of
    those pieces together with the updates (same columns) and returns one row per key.
    It must give the same result when an update is applied twice, so a replayed
    micro-batch changes nothing. One job at a time may merge into a table.
    """
    cols = updates.columns
    parts = ([partition_by] if partition_by else []) + ["_bucket"]
    complete_pending(spark, path, parts)
    incoming = updates.withColumn("_bucket", _bucket(key, buckets)).persist(StorageLevel.MEMORY_AND_DISK)
    stored = read_slices(spark, path, incoming, parts[0])
    combined = incoming
    if stored is not None:
        touched = incoming.select(*parts).distinct()
        combined = stored.join(touched, parts, "left_semi").select(*cols, "_bucket").unionByName(incoming)
    merged = merge(combined.drop("_bucket")).withColumn("_bucket", _bucket(key, buckets))
    _replace_safely(merged, path, parts, replaces=stored is not None)
    incoming.unpersist()


def read_upserted(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The current rows of a table maintained by :func:`upsert`; with a ``schema``, the table may still be empty."""
    if schema is not None:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return spark.read.parquet(path).drop("_bucket")


def latest_by(key: list[str], order: list) -> Callable[[DataFrame], DataFrame]:
    """A merge keeping, per key, the row with the greatest ``order`` struct."""

    def merge(df: DataFrame) -> DataFrame:
        rest = [c for c in df.columns if c not in key]
        best = df.groupBy(*key).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_r"))
        return best.select(*key, *[F.col("_r")[c].alias(c) for c in rest]).select(*df.columns)

    return merge
