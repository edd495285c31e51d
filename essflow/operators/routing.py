"""The routed layout: every output family in one table, and its catalogue of device tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from essflow import schemas
from essflow.functions import columns as C
from essflow.operators.wide import merge_wide_rows


def _conform(df: DataFrame, extra: T.StructType = T.StructType()) -> DataFrame:
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in [*schemas.ROUTED.fields, *extra.fields]
        ]
    )


def routed_layout(alarms: DataFrame, wide: DataFrame, channels: DataFrame) -> DataFrame:
    """Alarm records, wide rows and latest channels in one layout; missing columns are null."""
    parts = [
        alarms.drop("seq"),
        wide,
        channels.drop("seq").drop("equipment_type", "equipment_id"),
    ]
    return _union([_conform(p.withColumn("day", C.utc_day(F.col("ts")))) for p in parts])


def mergeable_layout(wide: DataFrame, channels: DataFrame) -> DataFrame:
    """The routed layout of rows that later ones may change, with what merges need: ``seq``, ``versions``, and where a row is stored.

    ``slice`` is the row's hour, or ``latest`` for connections, which have one row per station whatever its time.
    """
    known = T.StructType([T.StructField("seq", T.LongType()), wide.schema["versions"]])
    parts = [_conform(p.withColumn("day", C.utc_day(F.col("ts"))), known) for p in (wide, channels)]
    latest = F.col("family") == "channel"
    place = F.when(latest, "latest").otherwise(F.concat(F.lit("hour "), F.floor(F.col("ts") / C.MS_PER_HOUR).cast("string")))
    row_key = F.when(latest, F.xxhash64("family", "station_id")).otherwise(F.xxhash64("family", "station_id", "equipment_type", "equipment_id", "ts"))
    return _union(parts).withColumns({"slice": place, "row_key": row_key})


def alarm_layout(alarms: DataFrame, name: str, beside: DataFrame) -> DataFrame:
    """Alarm records as stored ``beside`` mergeable rows. They never change, so they have slices ``name`` of their own."""
    rows = alarms.withColumns({"day": C.utc_day(F.col("ts")), "slice": F.lit(name)})
    return _conform(rows, T.StructType([f for f in beside.schema.fields if f.name not in schemas.ROUTED.names]))


def merge_routed(rows: DataFrame) -> DataFrame:
    """Stored and new rows of :func:`mergeable_layout` as one: wide rows merged, latest connections."""
    channel = F.col("family") == "channel"
    channels = rows.filter(channel).groupBy("station_id").agg(
        F.max_by(F.struct(*[c for c in rows.columns if c not in ("station_id", "fields", "versions")]), F.struct(F.col("ts"), -F.col("seq"))).alias("r")
    ).select("station_id", "r.*")
    return mergeable_layout(merge_wide_rows(rows.filter(~channel)), channels)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def device_tables(routed: DataFrame) -> DataFrame:
    """Per (family, table_name): rows, time range and how many devices share the name."""
    # A struct is never null, and distinct counting treats null parts as equal values.
    device = F.struct("station_id", "equipment_type", "equipment_id")
    return routed.groupBy("family", "table_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(device).alias("devices"),
    )
