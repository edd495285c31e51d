"""The routed table: every output family in one Parquet table partitioned by family and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from essflow import schemas


def write_routed(routed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write routed rows partitioned by ``family`` and ``day``, sorted by table name and time.

    Range partitioning on (family, day, table_name, ts) gives balanced tasks that each
    write a few partition folders, even when one station or day dominates, and files
    whose rows are clustered per device table for fast per-table scans.
    """
    (
        routed.repartitionByRange("family", "day", "table_name", "ts")
        .sortWithinPartitions("family", "day", "table_name", "ts")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("family", "day")
        .parquet(path)
    )


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """The routed table with its declared column types and order."""
    return spark.read.schema(schemas.ROUTED).parquet(path).select(*schemas.ROUTED.fieldNames())


def routed_family(spark: SparkSession, path: str, family: str) -> DataFrame:
    """One family of the routed table; the partition filter prunes every other family's files."""
    return read_routed(spark, path).filter(F.col("family") == F.lit(family))
