"""Stored tables: one Parquet dataset per table name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from essflow import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema, so no file footer drives the types."""
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch table over at least as many tasks as the cluster has cores.

    Decoding is CPU-bound per record; a topic stored in few large files would otherwise
    decode in few tasks. With enough input splits this adds nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "readings")


def reading_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "reading_feed"))


def message_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "message_feed"))


def parse_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "parse_rules")


def energy_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "energy_intervals")


def pack_currents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pack_currents")


def station_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "station_layout")


def charge_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "charge_log")
