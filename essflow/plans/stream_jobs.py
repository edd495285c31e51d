"""Streaming jobs run over a stored topic until it is drained, then read back.

Each function starts the job's checkpointed streaming query on the topic stored
under the base folder, with an ``availableNow`` trigger, waits for it to finish and
returns what the job wrote. Output and checkpoints go to a new folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from essflow import schemas
from essflow.operators.joins import fix_small
from essflow.operators.messages import EXPANDED_OUT
from essflow.session import run_folder
from essflow.sinks import tables as sink
from essflow.sources import tables
from essflow.sources.topic import read_topic_files
from essflow.streaming import jobs


def _feed(spark: SparkSession, base_dir: str, name: str = "reading_feed") -> DataFrame:
    return read_topic_files(spark, tables.table_path(base_dir, name), stream=True)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def reading_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reading job: decode, flatten and route every record of the reading topic."""
    run = run_folder(spark, "reading_stream")
    _drain(jobs.start_reading_job(_feed(spark, base_dir), f"{run}/out", f"{run}/checkpoint"))
    flat = spark.read.parquet(f"{run}/out/readings")
    return flat.select(*schemas.FLAT_COLUMNS)


def land_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the reading topic into the stored nested readings layout."""
    run = run_folder(spark, "land_readings")
    _drain(jobs.start_landing_job(_feed(spark, base_dir), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out/readings").select(*schemas.READINGS.fieldNames())


def message_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw-message job: decode messages and expand them by the layout rules."""
    run = run_folder(spark, "message_stream")
    rules, small = fix_small(tables.parse_rules(spark, base_dir))
    query = jobs.start_message_job(
        _feed(spark, base_dir, "message_feed"), rules, small, f"{run}/out", f"{run}/checkpoint"
    )
    _drain(query)
    return spark.read.parquet(f"{run}/out/readings").select(*EXPANDED_OUT)


def alarm_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Graded alarm records appended as the topic flows."""
    run = run_folder(spark, "alarm_stream")
    _drain(jobs.start_alarm_job(_feed(spark, base_dir), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out").select(*schemas.ALARM_COLUMNS)


def latest_channel_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current connection row per station, maintained from the topic."""
    run = run_folder(spark, "latest_channel_stream")
    _drain(jobs.start_latest_channel_job(spark, _feed(spark, base_dir), f"{run}/table", f"{run}/checkpoint"))
    return sink.read_upserted(spark, f"{run}/table").select(*schemas.CHANNEL_COLUMNS)


def alarm_counts_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarm record counts per station, device-time hour, alarm name and level."""
    run = run_folder(spark, "alarm_counts_hourly_stream")
    _drain(jobs.start_alarm_counts_job(spark, _feed(spark, base_dir), f"{run}/table", f"{run}/checkpoint"))
    return sink.read_upserted(spark, f"{run}/table").select(
        "station_id", "window_start", "alarm_name", "alarm_level", "records"
    )


def feed_dedup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct payload of the reading topic once."""
    run = run_folder(spark, "feed_dedup_stream")
    _drain(jobs.start_dedup_job(spark, _feed(spark, base_dir), f"{run}/out", f"{run}/checkpoint"))
    return sink.read_upserted(spark, f"{run}/out").select("partition", "offset", "value")


def wide_rows_stream(spark: SparkSession, base_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Wide rows closed by the watermark as the topic flows."""
    run = run_folder(spark, "wide_rows_stream")
    _drain(jobs.start_wide_rows_job(_feed(spark, base_dir), f"{run}/out", f"{run}/checkpoint/rows", delay=delay))
    _drain(jobs.start_clock_rejects_job(_feed(spark, base_dir), f"{run}/rejects", f"{run}/checkpoint/rejects"))
    return spark.read.parquet(f"{run}/out").select(*schemas.WIDE_COLUMNS)


def routed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full reading job: alarms, wide rows and latest channels merged into the routed table as the topic flows."""
    run = run_folder(spark, "routed_stream")
    _drain(jobs.start_routed_job(spark, _feed(spark, base_dir), f"{run}/out", f"{run}/checkpoint"))
    return sink.read_upserted(spark, f"{run}/out/routed", schemas.ROUTED)


def message_tables_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """From device to storage: raw messages become readings, then alarms, wide rows and latest channels in the routed table."""
    run = run_folder(spark, "message_tables_stream")
    rules, small = fix_small(tables.parse_rules(spark, base_dir))
    _drain(jobs.start_message_tables_job(spark, _feed(spark, base_dir, "message_feed"), rules, small, f"{run}/out", f"{run}/checkpoint"))
    return sink.read_upserted(spark, f"{run}/out/routed", schemas.ROUTED)


def alarm_episodes_stream(spark: SparkSession, base_dir: str, delay_ms: int = 7_200_000) -> DataFrame:
    """Episodes of every alarm, kept up to date as the topic flows: since when it is on, and whether that can still change."""
    run = run_folder(spark, "alarm_episodes_stream")
    _drain(jobs.start_alarm_episodes_job(spark, _feed(spark, base_dir), f"{run}/out", f"{run}/checkpoint"))
    return jobs.read_alarm_episodes(spark, f"{run}/out", delay_ms)
