"""Topic readers, batch and streaming.

``read_kafka`` reads a live Kafka topic from the earliest offset (it needs the
``spark-sql-kafka`` package on the cluster). ``read_topic_files`` reads topic records
landed as Parquet files with the same columns (key, value, topic, partition, offset,
timestamp); as a stream it picks up new files as they arrive, which is how the jobs
here are exercised and how a topic archive is replayed.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from essflow import schemas
from essflow.sinks.tables import is_folder


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    group_id_prefix: str = "essflow",
    starting_offsets: str = "earliest",
    stream: bool = True,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """A Kafka topic as records with ``key, value, topic, partition, offset, timestamp``.

    ``min_partitions`` splits large topic partitions into several Spark tasks, so
    decoding runs wider than the topic's partition count.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("groupIdPrefix", group_id_prefix)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if stream and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    df = reader.load()
    return df.select("key", "value", "topic", "partition", "offset", "timestamp")


def read_topic_files(
    spark: SparkSession, path: str, stream: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Topic records stored as Parquet: a folder of files, or one file.

    A single file is read as a stream through its folder with a file-name filter,
    since a file stream source watches folders. A folder may itself be named like a file (``topic.parquet``).
    """
    if not stream:
        return spark.read.schema(schemas.TOPIC).parquet(path)
    folder, glob = path, None
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, glob = posixpath.dirname(path), posixpath.basename(path)
    reader = spark.readStream.schema(schemas.TOPIC)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
