"""Reading topic: decoding, rejects, redeliveries and per-partition health.

A topic record carries ``key, value, topic, partition, offset, timestamp``. Its arrival
position ``seq = partition * 2^48 + offset`` orders records within a partition, and a
device always writes to one partition, so ``seq`` is each device's arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from essflow.sources import protobuf as PB

READING_OUT = ["seq", "partition", "offset", "arrived", "equip_info", "channel", "timestamp",
               "property_name", "value_kind", "analog", "digital", "literal", "remark"]


def _positioned(records: DataFrame) -> DataFrame:
    return records.withColumn("seq", PB.seq_column()).withColumn("arrived", F.col("timestamp"))


def decode_feed(records: DataFrame) -> DataFrame:
    """Every record with its decoded reading, ``error`` (null when it decoded) and raw ``value``."""
    positioned = _positioned(records).drop("timestamp")
    return PB.decode(positioned, "Reading", keep=["seq", "partition", "offset", "arrived"], keep_value=True)


def decoded_readings(decoded: DataFrame) -> DataFrame:
    """The records of :func:`decode_feed` that decoded, as structured readings."""
    return decoded.filter(F.col("error").isNull()).select(*READING_OUT)


def rejected_records(decoded: DataFrame) -> DataFrame:
    """The records of :func:`decode_feed` that did not decode, with their bytes and the reason."""
    return decoded.filter(F.col("error").isNotNull()).select(
        "seq", "partition", "offset", F.col("error").alias("reason"), "value"
    )


def as_stored_readings(readings: DataFrame) -> DataFrame:
    """Decoded readings in the column layout of the stored readings table."""
    return readings.select("seq", "equip_info", "channel", "timestamp", "property_name", "value_kind",
                           "analog", "digital", "literal", "remark")


def redelivered_records(records: DataFrame) -> DataFrame:
    """Records repeating an earlier record's exact bytes, with the first copy's position and group size.

    The groups are found with one aggregation that combines map-side, then joined back
    on the value; adaptive execution splits a hot value across tasks.
    """
    carrying = records.filter(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        "partition", "offset", "value"
    )
    groups = (
        carrying.groupBy("value")
        .agg(F.min(F.struct("partition", "offset")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
    joined = carrying.join(groups, "value")
    return joined.filter(
        ~((F.col("partition") == F.col("first.partition")) & (F.col("offset") == F.col("first.offset")))
    ).select(
        "partition",
        "offset",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        "copies",
    )


def partition_summary(records: DataFrame) -> DataFrame:
    """Volume, offset range, offset holes and arrival span of each topic partition."""
    return records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count_distinct("offset")).alias("missing_offsets"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )


def arrival_lag_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per station of broker arrival time minus device time, in ms."""
    lag = F.unix_millis(F.col("arrived")) - F.col("timestamp")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (
        readings.groupBy(F.col("equip_info.station_id").alias("station_id"))
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select("station_id", "records", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                F.col("q")[2].alias("p99_ms"))
    )


def distinct_payloads(records: DataFrame) -> DataFrame:
    """One record per distinct non-null value: the one with the smallest (partition, offset)."""
    first = records.filter(F.col("value").isNotNull()).groupBy("value").agg(
        F.min(F.struct("partition", "offset")).alias("first")
    )
    return first.select("first.partition", "first.offset", "value")
