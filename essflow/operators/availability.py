"""When devices were available: neither silent nor in fault."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from essflow.functions import columns as C
from essflow.operators import sequence
from essflow.operators.alarms import DEVICE


def _silences(flat: DataFrame, from_ms: int, to_ms: int, gap_ms: int) -> DataFrame:
    """Times over ``gap_ms`` without a reading; the period's ends count as readings."""
    heard = flat.select(*DEVICE, F.when(F.col("ts").between(from_ms, to_ms), F.col("ts")).alias("ts")).distinct()
    ends = F.array(F.lit(from_ms).cast("long"), F.lit(to_ms).cast("long"))
    times = heard.filter("ts is not null").union(heard.select(*DEVICE).distinct().select(*DEVICE, F.explode(ends))).distinct()
    follows = sequence.with_previous(times, DEVICE, ["ts"], ["ts"], sequence.day_chunk(F.col("ts")))
    return follows.filter(F.col("ts") - F.col("prev_ts") > gap_ms).select(*DEVICE, F.col("prev_ts").alias("start"), F.col("ts").alias("end"))


def _faults(flat: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Times within the period with a fault on: from an active record until the fault's next one, or for good."""
    alarm = [*DEVICE, "alarm_name"]
    records = flat.filter(F.col("remark") == C.REMARK_FAULT).select(
        *DEVICE, "ts", "seq", F.col("field_name").alias("alarm_name"), C.is_active_level(F.col("field_value")).alias("on"))
    follows = sequence.with_previous(records, alarm, ["ts", "seq"], ["ts", "on"], sequence.day_chunk(F.col("ts")))
    ended = follows.filter("prev_on").select(*DEVICE, F.col("prev_ts").alias("start"), F.col("ts").alias("end"))
    last = records.groupBy(*alarm).agg(F.max(F.struct("ts", "seq", "on")).alias("r"))
    lasting = last.filter("r.on").select(*DEVICE, F.col("r.ts").alias("start"), F.lit(to_ms).cast("long").alias("end"))
    within = ended.union(lasting).select(*DEVICE, F.greatest("start", F.lit(from_ms)).alias("start"), F.least("end", F.lit(to_ms)).alias("end"))
    return within.filter(F.col("start") < F.col("end"))


def device_availability(flat: DataFrame, from_ms: int, to_ms: int, gap_ms: int) -> DataFrame:
    """Silent time, time in fault and either of both per device within a period, and the share that is left.

    Times that overlap count once: in order of their starts, each adds what lies beyond the latest end so far.
    """
    named = flat.filter((F.col("station_id") != "") & (F.col("equipment_id") != ""))
    silent, fault = _silences(named, from_ms, to_ms, gap_ms), _faults(named, from_ms, to_ms)
    kinds = silent.withColumn("kind", F.explode(F.array(F.lit("silent"), F.lit("down")))).union(
        fault.withColumn("kind", F.explode(F.array(F.lit("fault"), F.lit("down")))))
    spans = kinds.groupBy(*DEVICE, "kind", "start").agg(F.max("end").alias("end"))
    reached = sequence.with_running_max(spans, [*DEVICE, "kind"], ["start"], "end", sequence.day_chunk(F.col("start")), "reached")
    added = F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached"))
    total = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("added")).otherwise(0)).alias(f"{kind}_ms")
    # Every device takes part, also one without any such time.
    everyone = named.select(*DEVICE).distinct().withColumns({"kind": F.lit("none"), "added": F.lit(0).cast("long")})
    sums = reached.select(*DEVICE, "kind", added.alias("added")).union(everyone).groupBy(*DEVICE).agg(total("silent"), total("fault"), total("down"))
    return sums.withColumn("availability", 1 - F.col("down_ms") / F.lit(to_ms - from_ms))
