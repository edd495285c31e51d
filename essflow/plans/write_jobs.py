"""Batch jobs that write tables: the routed table, the device-table catalogue, and wide-row merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from essflow import schemas
from essflow.functions import columns as C
from essflow.operators import alarms as A
from essflow.operators import channels as CH
from essflow.operators import feed as FD
from essflow.operators import readings as R
from essflow.operators import routing
from essflow.operators import wide as W
from essflow.plans.stream_jobs import wide_rows_stream
from essflow.session import run_folder
from essflow.sinks import lines as LN
from essflow.sinks import routed as RT
from essflow.sinks import tables as sink
from essflow.sources import tables

WIDE_KEY = ["family", "station_id", "equipment_type", "equipment_id", "ts"]
# Pieces of a stored day: few, as each is a folder to write.
WIDE_BUCKETS = 8


def routed_rows(flat: DataFrame) -> DataFrame:
    """Alarm records, wide rows of all families and latest channels in the routed layout."""
    return routing.routed_layout(
        alarms=A.alarm_records(flat), wide=W.wide_rows(flat), channels=CH.latest_channel(flat)
    )


def write_routed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every output record of the readings to the routed table and read it back."""
    path = f"{run_folder(spark, 'write_routed')}/routed"
    RT.write_routed(routed_rows(R.flatten_readings(tables.readings(spark, base_dir))), path)
    return RT.read_routed(spark, path)


def device_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue of the per-device tables the routed output addresses."""
    return routing.device_tables(routed_rows(R.flatten_readings(tables.readings(spark, base_dir))))


def database_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all alarms, wide rows and channels as text lines that a time-series database loads, and return them."""
    lines = LN.line_records(routed_rows(R.flatten_readings(tables.readings(spark, base_dir))))
    LN.write_lines(lines, f"{run_folder(spark, 'database_export')}/lines")
    return lines


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", C.utc_day(F.col("ts")))


def upsert_wide_rows(spark: SparkSession, flat: DataFrame, path: str) -> None:
    """Merge the wide rows of new flat readings into the stored wide table at ``path``.

    The table is split by UTC day and key bucket, so new readings rewrite only the days
    they fall on.
    """
    updates = _with_day(W.pivot_entries(W.wide_entries(flat), with_versions=True))
    sink.upsert(spark, updates, path, WIDE_KEY, lambda df: _with_day(W.merge_wide_rows(df)), WIDE_BUCKETS, "day")


def wide_rows_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the wide rows of the readings, then merge in the wide rows of the reading topic."""
    path = f"{run_folder(spark, 'wide_rows_upsert')}/wide"
    upsert_wide_rows(spark, R.flatten_readings(tables.readings(spark, base_dir)), path)
    feed = R.flatten_readings(FD.decoded_readings(FD.decode_feed(tables.reading_feed(spark, base_dir))))
    upsert_wide_rows(spark, feed, path)
    return sink.read_upserted(spark, path).select(*schemas.WIDE_COLUMNS)


def _canonical(df: DataFrame) -> DataFrame:
    return df.withColumn("_fields", F.to_json(F.array_sort(F.map_entries("fields"))))


def late_wide_repair(spark: SparkSession, base_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Wide rows of the reading topic that its watermarked stream did not emit as the batch computes them.

    Runs the streaming wide-row job over the topic, then the batch pivot over the same
    decoded readings; every batch row missing from the stream output, or differing
    from it, is a repair row to write over the streamed table.
    """
    streamed = _canonical(wide_rows_stream(spark, base_dir, delay))
    feed = R.flatten_readings(FD.decoded_readings(FD.decode_feed(tables.reading_feed(spark, base_dir))))
    batch = _canonical(W.wide_rows(feed))
    key = ["family", "table_name", "station_id", "equipment_type", "equipment_id", "ts", "_fields"]
    return batch.join(streamed.select(*key), key, "left_anti").select(*schemas.WIDE_COLUMNS)
