"""Writers of topic records: Kafka, or Parquet files with the record columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from essflow.operators.sequence import rank_within


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Produce ``key``/``value`` records to a Kafka topic (needs the ``spark-sql-kafka`` package)."""
    (
        records.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def write_topic_files(records: DataFrame, path: str, topic: str, order: list[str], partitions: int = 8,
                      mode: str = "append", first_offset: int = 0) -> None:
    """Append records to a topic stored as Parquet, with the fields a broker would assign.

    Records with equal keys share a partition and are numbered from ``first_offset`` on in ``order``,
    which must be unique. Appending to a topic that holds records needs a greater ``first_offset``.
    """
    placed = records.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    numbered = rank_within(placed, ["partition"], order, "offset")
    (
        numbered.withColumns({"topic": F.lit(topic), "offset": F.col("offset") + F.lit(first_offset - 1), "timestamp": F.current_timestamp()})
        .write.mode(mode).parquet(path)
    )
