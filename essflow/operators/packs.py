"""Battery packs beside the devices in charge of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from essflow.functions import columns as C
from essflow.operators import charging as CG
from essflow.operators import readings as R
from essflow.operators import sequence

BMS_PROPERTIES = ["soc", "curr_total"]
# Samples are mA that flow for a minute.
MA_MINUTES_PER_AH = 60_000


def current_places(layout: DataFrame) -> DataFrame:
    """Each pack's last entry in the installation register."""
    rest = [c for c in layout.columns if c != "pack_id"]
    latest = layout.groupBy("pack_id").agg(F.max_by(F.struct(*rest), "slot_id").alias("r"))
    return latest.select("pack_id", *[F.col("r")[c].alias(c) for c in rest])


def pack_with_bms(spread: DataFrame, layout: DataFrame, flat: DataFrame, max_age_ms: int) -> DataFrame:
    """Cell imbalance of every pack snapshot beside what its battery management device last reported.

    Snapshots and reports of a device are put in one order of time and each report is carried forward, in chunks as long as a report may
    be old. So a device with many packs or reports spreads over tasks, and no pairs within a range are listed.
    """
    snapshots = spread.join(current_places(layout).select(F.col("pack_id").alias("equipment_id"), "bms_id"), "equipment_id", "left").select(
        "bms_id", "ts", F.struct("station_id", "equipment_id", "v_min", "v_max", "spread").alias("pack"))
    reported = lambda name: F.when(F.col("field_name") == name, F.struct("ts", C.decimal_number(F.col("field_value")).alias("value"))).alias(name)
    reports = R.details(flat).filter(F.col("field_name").isin(BMS_PROPERTIES)).select(
        F.col("equipment_id").alias("bms_id"), "ts", "seq", *map(reported, BMS_PROPERTIES))
    # A report is seen from its own chunk and the next one, a snapshot only from its own.
    shared = sequence.with_neighbours(reports, "ts", before_ms=max_age_ms, after_ms=0, chunk_ms=max_age_ms).drop("_own")
    asked = snapshots.withColumn("_chunk", F.floor(F.col("ts") / F.lit(max_age_ms)))
    # Packs without a device have nothing to wait for, and are kept apart so that they don't meet in one task.
    nobody = F.when(F.col("bms_id").isNull(), F.col("pack.equipment_id"))
    # At equal times reports come first: their seq is never null.
    order = Window.partitionBy("bms_id", "_nobody", "_chunk").orderBy("ts", F.col("seq").asc_nulls_last())
    both = asked.unionByName(shared, allowMissingColumns=True).withColumn("_nobody", nobody)
    carried = both.withColumns({name: F.last(name, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)) for name in BMS_PROPERTIES})
    recent = lambda name: F.when(F.col(name)["ts"] >= F.col("ts") - max_age_ms, F.col(name)["value"]).alias(name)
    return carried.filter(F.col("pack").isNotNull()).select(
        "pack.station_id", "pack.equipment_id", "ts", "pack.v_min", "pack.v_max", "pack.spread", "bms_id", *map(recent, BMS_PROPERTIES))


def battery_passport(layout: DataFrame, log: DataFrame, currents: DataFrame, voltages: DataFrame) -> DataFrame:
    """One record per battery pack from all sources: place, charge moved, charging sessions, extremes and warnings.

    Each source is condensed to one row per pack first; these rows then meet in one grouping. A current series counts only
    where another source knows its pack.
    """
    place = current_places(layout).select("pack_id", F.struct("station_id", "cab", "stack", "cluster", "pack").alias("place"))
    sessions = CG.charge_sessions(log).groupBy("pack_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.max("t_max").alias("t_max"), F.flatten(F.collect_set("warnings")).alias("warnings"))
    logged = CG.snapshots(log).select("pack_id", CG.numbers("cell_volts").alias("v")).groupBy("pack_id").agg(
        F.min(F.array_min("v")).alias("v_min"), F.max(F.array_max("v")).alias("v_max"))
    volt = F.when(~F.isnan("voltage"), F.col("voltage"))
    reported = voltages.groupBy(F.col("equipment_id").alias("pack_id")).agg(F.min(volt).alias("v_min"), F.max(volt).alias("v_max"))
    ah = lambda sign: (F.sum(F.greatest(sign * F.col("value"), F.when(F.col("value").isNotNull(), F.lit(0)))) / MA_MINUTES_PER_AH)
    moved = currents.filter(F.col("value").isNotNull()).groupBy(F.col("series_id").alias("pack_id")).agg(ah(1).alias("charged_ah"), ah(-1).alias("discharged_ah"))
    parts = [part.withColumn("known", F.lit(known)) for part, known in ((place, True), (sessions, True), (logged, True), (reported, True), (moved, False))]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).filter(F.col("pack_id") != "")
    records = together.groupBy("pack_id").agg(
        F.max("place").alias("place"), F.max("charged_ah").alias("charged_ah"), F.max("discharged_ah").alias("discharged_ah"),
        F.coalesce(F.max("sessions"), F.lit(0)).alias("sessions"), F.min("v_min").alias("v_min"), F.max("v_max").alias("v_max"), F.max("t_max").alias("t_max"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("warnings")))).alias("warnings"), F.max("known").alias("known"))
    return records.filter("known").select("pack_id", "place.*", "charged_ah", "discharged_ah", "sessions", "v_min", "v_max", "t_max", "warnings")
