"""Which warnings announce which faults at a station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from essflow.functions import columns as C
from essflow.operators import alarms as A

EVENT = ["station_id", "equipment_type", "equipment_id", "name", "ts"]


def _events(records: DataFrame, remark: str) -> DataFrame:
    """Active alarms of one remark, counted per station, name and time; equal ones of a device are one."""
    active = records.filter((F.col("remark") == remark) & C.is_active_level(F.col("alarm_level"))).withColumnRenamed("alarm_name", "name")
    return active.select(*EVENT).distinct().groupBy("station_id", "name", "ts").agg(F.count(F.lit(1)).alias("n"))


def _after(events: DataFrame, signals: DataFrame, time: Column, window_ms: int) -> DataFrame:
    """How many ``events`` of each name have a signal of each name on their station, at most ``window_ms`` before, in ``time``.

    Time is cut into slots as long as the window. For an event only the first signal in its own slot and the last one in the slot
    before can matter, so each slot keeps these two times per signal name, and no pairs are listed.
    """
    slot = F.floor(F.col("at") / F.lit(window_ms))
    placed = signals.withColumn("at", time).select("station_id", F.col("name").alias("signal"), "at", slot.alias("slot"))
    both = F.array(F.struct("slot", F.col("at").alias("first"), F.lit(None).cast("long").alias("last")),
                   F.struct((F.col("slot") + 1).alias("slot"), F.lit(None).cast("long").alias("first"), F.col("at").alias("last")))
    slots = placed.select("station_id", "signal", F.explode(both).alias("s")).groupBy("station_id", "signal", "s.slot").agg(
        F.min("s.first").alias("first"), F.max("s.last").alias("last"))
    announced = (F.col("first") < F.col("at")) | (F.col("last") >= F.col("at") - window_ms)
    return (events.withColumn("at", time).withColumn("slot", slot).join(slots, ["station_id", "slot"]).filter(announced)
            .groupBy("name", "signal").agg(F.sum("n").alias("n")))


def fault_precursors(flat_alarms: DataFrame, window_ms: int) -> DataFrame:
    """Per fault and warning name: how many faults such a warning precedes, and how many warnings such a fault follows.

    Both lie on one station, whatever the device, the warning at most ``window_ms`` before the fault. Seen with time
    reversed, the faults that follow a warning are found the same way as the warnings before a fault.
    """
    records = A.grade(flat_alarms, extra=("remark",))
    faults, warnings = (_events(records, remark) for remark in (C.REMARK_FAULT, C.REMARK_WARN))
    total = lambda events, name, n: events.groupBy(F.col("name").alias(name)).agg(F.sum("n").alias(n))
    preceded = _after(faults, warnings, F.col("ts"), window_ms).select(F.col("name").alias("fault_name"), F.col("signal").alias("warning_name"), F.col("n").alias("preceded"))
    followed = _after(warnings, faults, -F.col("ts"), window_ms).select(F.col("signal").alias("fault_name"), F.col("name").alias("warning_name"), F.col("n").alias("followed"))
    return (preceded.join(followed, ["fault_name", "warning_name"]).join(total(faults, "fault_name", "faults"), "fault_name")
            .join(total(warnings, "warning_name", "warnings"), "warning_name")
            .select("fault_name", "warning_name", "faults", "preceded", "warnings", "followed"))
