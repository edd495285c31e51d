"""The charge log: snapshots of battery packs while charging, their sessions, and examples to learn warnings from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from essflow.functions.columns import MS_PER_HOUR
from essflow.operators import sequence

CHARGE_WARNINGS = ["over_volt", "over_curr", "over_temp"]


def snapshots(log: DataFrame) -> DataFrame:
    """One row per pack and time: of repeated and corrected ones that logged last."""
    rest = [c for c in log.columns if c not in ("pack_id", "ts")]
    latest = log.groupBy("pack_id", "ts").agg(F.max_by(F.struct(*rest), "log_id").alias("r"))
    return latest.select("pack_id", "ts", *[F.col("r")[c].alias(c) for c in rest])


def numbers(values: str) -> Column:
    """The elements of an array that are numbers."""
    return F.filter(values, lambda x: x.isNotNull() & ~F.isnan(x))


def charge_sessions(log: DataFrame, gap_ms: int = 900_000) -> DataFrame:
    """Sessions of every pack: runs of snapshots at most ``gap_ms`` apart, with the charge taken in, extremes and warnings.

    A snapshot's current flows until the next one. Sessions are found in daily chunks whose borders are then repaired, so a session
    that crosses midnight stays whole and no pack has to fit in one task.
    """
    rows = snapshots(log).select(
        "pack_id", "ts", F.coalesce("current", F.lit(0.0)).alias("current"), F.array_max(numbers("cell_volts")).alias("v_max"),
        F.array_max(numbers("cell_temps")).alias("t_max"), F.array_sort(F.array_distinct(F.array_compact("warnings"))).alias("warnings"))
    day = sequence.day_chunk(F.col("ts"))
    follows = sequence.with_previous(rows, ["pack_id"], ["ts"], ["ts", "current"], day)
    apart = F.col("ts") - F.col("prev_ts")
    marked = follows.withColumn("_start", F.col("_first") | (apart > gap_ms)).withColumn(
        "charge_ah", F.when(~F.col("_start"), F.col("prev_current") * apart / MS_PER_HOUR).otherwise(0.0)).drop("_first", "prev_ts", "prev_current")
    tagged = sequence.with_last_marked(marked, ["pack_id"], ["ts"], "_start", ["ts"], day)
    return tagged.groupBy("pack_id", F.col("mark_ts").alias("start_ts")).agg(
        F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("snapshots"), F.sum("charge_ah").alias("charge_ah"), F.max("v_max").alias("v_max"),
        F.max("t_max").alias("t_max"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("warnings")))).alias("warnings"))


def charge_warning_examples(log: DataFrame, rise_ms: tuple[int, int] = (900_000, 1_800_000), ahead_ms: int = 3_600_000) -> DataFrame:
    """Features of every pack snapshot, and as ``label`` whether a charge warning follows within ``ahead_ms``.

    Rises compare with the pack's latest snapshot that is ``rise_ms`` older. Where the log ends before the time ahead
    does, silence proves nothing, so the label is null.
    """
    log_end = log.agg(F.max("ts")).first()[0]
    volts = numbers("cell_volts")
    rows = snapshots(log).select(
        "log_id", "pack_id", "ts", "current", F.array_max(volts).alias("v_max"), F.array_min(volts).alias("v_min"),
        F.array_max(numbers("cell_temps")).alias("t_max"),
        F.coalesce(F.arrays_overlap(F.array_compact("warnings"), F.array(*map(F.lit, CHARGE_WARNINGS))), F.lit(False)).alias("warned"))
    near = sequence.with_neighbours(rows, "ts", before_ms=rise_ms[1], after_ms=ahead_ms)
    by_time = Window.partitionBy("pack_id", "_chunk").orderBy("ts")
    earlier = F.last(F.struct("v_max", "t_max")).over(by_time.rangeBetween(-rise_ms[1], -rise_ms[0]))
    follows = F.max("warned").over(by_time.rangeBetween(1, ahead_ms))
    seen = near.withColumns({"_earlier": earlier, "_follows": F.coalesce(follows, F.lit(False))}).filter("_own")
    label = F.when(F.col("_follows"), True).when(F.col("ts") + ahead_ms <= F.lit(log_end), False)
    return seen.select("log_id", "pack_id", "ts", "current", "v_max", "v_min", "t_max", (F.col("v_max") - F.col("_earlier.v_max")).alias("v_rise"),
                       (F.col("t_max") - F.col("_earlier.t_max")).alias("t_rise"), "warned", label.alias("label"))


def _middle(ascending: Column) -> Column:
    """The element at half the length of a sorted array, rounded up; null if it is empty."""
    return F.get(ascending, F.ceil(F.size(ascending) / 2).cast("int") - 1)


def pack_offsets(log: DataFrame) -> DataFrame:
    """How far each cell lies above the middle of its pack, in mV: one array per snapshot, null where a cell has no usable value."""
    usable = F.transform("cell_volts", lambda v: F.when((v >= 0) & (v <= 10), F.round(v * 1000).cast("int")))
    # As the element of an array, the middle is found once for each snapshot, not for each cell.
    middle = F.array(_middle(F.array_sort(F.array_compact("mv"))))
    offsets = F.transform(middle, lambda m: F.transform("mv", lambda v: v - m))[0]
    return snapshots(log.select("log_id", "pack_id", "ts", usable.alias("mv"))).select("pack_id", "ts", offsets.alias("offsets"))


def cell_offsets(log: DataFrame) -> DataFrame:
    """How far each cell lies above the middle of its pack in every snapshot, in mV."""
    cells = pack_offsets(log).select("pack_id", "ts", F.posexplode("offsets").alias("at", "offset_mv")).filter(F.col("offset_mv").isNotNull())
    return cells.select("pack_id", (F.col("at") + 1).alias("cell"), "ts", "offset_mv")



def cell_drift(log: DataFrame, first_n: int = 24, slack_mv: int = 5, limit_mv: int = 100) -> DataFrame:
    """Cells that drift away from their pack, and since when.

    A cell's first ``first_n`` offsets tell what is usual for it. Later deviations beyond ``slack_mv`` add up, in each direction
    apart, until they are made up for; a cell is reported once its sum exceeds ``limit_mv``.
    """
    cell, day = ["pack_id", "cell"], sequence.day_chunk(F.col("ts"))
    offsets = cell_offsets(log)
    # The first of all are among the first of each day, so no cell's whole history is sorted in one task.
    early = offsets.withColumn("_n", F.row_number().over(Window.partitionBy(*cell, day).orderBy("ts"))).filter(F.col("_n") <= first_n)
    first = early.withColumn("_n", F.row_number().over(Window.partitionBy(*cell).orderBy("ts"))).filter(F.col("_n") <= first_n)
    usual = first.groupBy(*cell).agg(_middle(F.array_sort(F.collect_list("offset_mv"))).alias("usual_mv"), F.max("ts").alias("until"))
    # Packs meet what is usual for their cells as whole snapshots, which are far smaller than a row per cell.
    by_pack = usual.groupBy("pack_id").agg(F.map_from_entries(F.collect_list(F.struct("cell", F.struct("usual_mv", "until")))).alias("usual"))
    cells = F.transform("offsets", lambda v, at: F.struct(
        (at + 1).alias("cell"), v.alias("offset_mv"), F.try_element_at("usual", at + 1).alias("usual")))
    later = pack_offsets(log).join(by_pack, "pack_id").select("pack_id", "ts", F.inline(cells)).filter(
        F.col("offset_mv").isNotNull() & (F.col("ts") > F.col("usual.until"))).select(*cell, "ts", "offset_mv", "usual.usual_mv")
    away = F.col("offset_mv") - F.col("usual_mv")
    summed = sequence.with_floored_sums(later, cell, ["ts"], {"up": away - slack_mv, "down": -away - slack_mv}, day)
    ways = F.array(*[F.struct(F.lit(way).alias("direction"), F.col(way).alias("sum")) for way in ("up", "down")])
    found = summed.select("*", F.inline(ways)).filter(F.col("sum") > limit_mv).groupBy(*cell, "direction").agg(
        F.min(F.struct("ts", F.col("usual_mv").cast("long").alias("usual_mv"), F.col("offset_mv").cast("long").alias("offset_mv"))).alias("r"))
    return found.select(*cell, "direction", "r.*")
