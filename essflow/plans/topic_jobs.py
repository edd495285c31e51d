"""Batch jobs over the stored topics (reading feed and raw-message feed) and the layout rules."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from essflow.operators import feed as FD
from essflow.operators import messages as M
from essflow.session import computed_once, run_folder
from essflow.sinks.topic import write_topic_files
from essflow.sources import tables


# Topic the published readings go to.
READING_TOPIC = "telemetry.kv"


def _decode_and_set_aside(spark: SparkSession, base_dir: str) -> str:
    """Decode the reading topic once; decoded readings and rejects go to their own tables."""
    run = run_folder(spark, "decode_readings")
    decoded = FD.decode_feed(tables.reading_feed(spark, base_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    FD.decoded_readings(decoded).write.parquet(f"{run}/readings")
    FD.rejected_records(decoded).write.parquet(f"{run}/rejects")
    decoded.unpersist()
    return run


def decode_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded readings of the reading topic; undecodable records are set aside in a rejects table."""
    run = _decode_and_set_aside(spark, base_dir)
    return spark.read.parquet(f"{run}/readings").select(*FD.READING_OUT)


def feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rejects table of the decoding job: null and undecodable records with their bytes."""
    run = _decode_and_set_aside(spark, base_dir)
    return spark.read.parquet(f"{run}/rejects").select("seq", "partition", "offset", "reason", "value")


def redelivered_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic records repeating an earlier record's exact bytes."""
    return FD.redelivered_records(tables.reading_feed(spark, base_dir))


def partition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, offset range, offset holes and arrival span of each topic partition."""
    return FD.partition_summary(tables.reading_feed(spark, base_dir))


def arrival_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles per station of broker time minus device time."""
    return FD.arrival_lag_quantiles(FD.decoded_readings(FD.decode_feed(tables.reading_feed(spark, base_dir))))


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded raw device messages of the message topic."""
    return M.decoded_messages(M.decode_feed(tables.message_feed(spark, base_dir)))


def _pairs(spark: SparkSession, base_dir: str, shared: bool = False) -> tuple[DataFrame, DataFrame]:
    """Decoded messages and their rules' results; ``shared`` keeps the former for several readers."""
    decoded = M.decode_feed(tables.message_feed(spark, base_dir))
    if shared:
        decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    return decoded, M.apply_rules(M.decoded_messages(decoded), tables.parse_rules(spark, base_dir))


def expand_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings expanded from raw messages by their layout rules."""
    return M.expanded_readings(_pairs(spark, base_dir)[1])


def quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bad message records and failing rules, written to a rejects table; good readings go on."""
    run = run_folder(spark, "quarantine")
    decoded, pairs = _pairs(spark, base_dir, shared=True)
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    M.record_rejects(decoded).unionByName(M.rule_rejects(pairs)).write.parquet(f"{run}/rejects")
    M.expanded_readings(pairs).write.parquet(f"{run}/readings")
    pairs.unpersist()
    decoded.unpersist()
    return spark.read.parquet(f"{run}/rejects").select(
        "seq", "partition", "offset", "rule_key", "property_name", "reason"
    )


def rule_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per layout key: messages, rules, readings produced and rules failed."""
    messages = computed_once(M.decoded_messages(M.decode_feed(tables.message_feed(spark, base_dir))))
    rules = tables.parse_rules(spark, base_dir)
    return M.rule_coverage(messages, rules, M.apply_rules(messages, rules))


def message_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarm readings produced by raw messages, graded."""
    return M.message_alarms(expand_messages(spark, base_dir))


def publish_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expanded readings encoded as reading-topic records keyed by gateway, written to the topic.

    The topic here is stored as Parquet under the run folder; ``sinks.topic.write_kafka``
    produces the same records to a live topic.
    """
    path = f"{run_folder(spark, 'publish_readings')}/topic"
    # Numbering the records reads them twice, first to find even ranges. They wait on disk, as they grow with the topic.
    records = M.publish_records(expand_messages(spark, base_dir)).persist(StorageLevel.DISK_ONLY)
    write_topic_files(records, path, READING_TOPIC, order=["seq", "property_name"])
    records.unpersist()
    return spark.read.parquet(path).select("seq", "property_name", "key", "value")


# Expected-result SQL (DuckDB, over a view named ``reading_feed``) stating what the jobs return.

PARTITION_SUMMARY_SQL = """
SELECT "partition", count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_values,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM reading_feed GROUP BY 1
"""

REDELIVERED_RECORDS_SQL = """
WITH v AS (SELECT "partition", "offset", value FROM reading_feed WHERE value IS NOT NULL AND octet_length(value) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") AS rn,
             first_value("partition") OVER (PARTITION BY value ORDER BY "partition", "offset") AS first_partition,
             first_value("offset") OVER (PARTITION BY value ORDER BY "partition", "offset") AS first_offset,
             count(*) OVER (PARTITION BY value) AS copies
      FROM v)
SELECT "partition", "offset", first_partition, first_offset, copies FROM r WHERE rn > 1
"""
