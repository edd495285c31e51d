"""Measurements of many devices on one grid of times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from essflow.functions import columns as C
from essflow.operators import sequence

SERIES = ["station_id", "equipment_type", "equipment_id", "field_name"]


def aligned_measurements(nested: DataFrame, step_ms: int = 900_000, max_gap_ms: int = 3_600_000) -> DataFrame:
    """Each analog series at the multiples of ``step_ms``: read there, or on the straight line between neighbours.

    Neighbours over ``max_gap_ms`` apart leave a hole. Every reading gives the grid times since the one before it, so their number per row is
    bounded and no grid is joined; a series of any length spreads over tasks by day.
    """
    text = lambda column, name: F.coalesce(column, F.lit("")).alias(name)
    ts = F.coalesce(F.col("timestamp"), F.lit(0))
    readings = nested.filter(~C.is_alarm_remark(F.coalesce("remark", F.lit("")))).select(
        *[text(F.col("equip_info")[name], name) for name in SERIES[:3]], text(F.col("property_name"), "field_name"), ts.alias("ts"), "seq",
        F.when(F.col("value_kind") == C.KIND_ANALOG, F.coalesce("analog", F.lit(0.0))).alias("value"))
    latest = readings.groupBy(*SERIES, "ts").agg(F.max_by("value", "seq").alias("value"))
    usable = latest.filter(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") < float("inf")))
    follows = sequence.with_previous(usable, SERIES, ["ts"], ["ts", "value"], sequence.day_chunk(F.col("ts")))
    grid = lambda at: at - F.pmod(at, F.lit(step_ms))
    own = F.when(grid(F.col("ts")) == F.col("ts"), F.array("ts"))
    first, last = grid(F.col("prev_ts")) + step_ms, grid(F.col("ts"))
    near = ~F.col("_first") & (F.col("ts") - F.col("prev_ts") <= max_gap_ms) & (first <= last)
    share = F.coalesce((F.col("grid_ts") - F.col("prev_ts")) / (F.col("ts") - F.col("prev_ts")), F.lit(1.0))
    between = F.col("prev_value") * (1 - share) + F.col("value") * share
    return follows.withColumn("grid_ts", F.explode(F.when(near, F.sequence(first, last, F.lit(step_ms).cast("long"))).otherwise(own))).select(
        *SERIES, "grid_ts", F.when(F.col("grid_ts") == F.col("ts"), F.col("value")).otherwise(between).alias("value"))
