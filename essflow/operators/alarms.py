"""Alarm grading and the reports built on alarm records.

An alarm reading carries remark ``warn`` (a warning bit whose name ends in a level
suffix) or ``fault`` (a fault code in the value). Grading is a per-row projection;
the reports group or order the graded records per device and alarm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from essflow.functions import columns as C
from essflow.operators import readings as R
from essflow.operators import sequence

ALARM_GROUP = ["station_id", "equipment_type", "equipment_id", "alarm_name"]
DEVICE = ["station_id", "equipment_type", "equipment_id"]


def warn_levels(flat: DataFrame) -> DataFrame:
    """Graded warning readings (remark exactly ``warn``)."""
    name, value = F.col("field_name"), F.col("field_value")
    return flat.filter(F.col("remark") == F.lit(C.REMARK_WARN)).select(
        "seq",
        "field_name",
        "field_value",
        C.alarm_stem(name).alias("alarm_name"),
        C.warn_level(name, value).alias("alarm_level"),
    )


def fault_levels(flat: DataFrame) -> DataFrame:
    """Graded fault readings (remark exactly ``fault``): name and value pass through."""
    return flat.filter(F.col("remark") == F.lit(C.REMARK_FAULT)).select(
        "seq", F.col("field_name").alias("alarm_name"), F.col("field_value").alias("alarm_level")
    )


def grade(flat_alarms: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Alarm records from flat alarm readings, one per reading; no aggregation, no shuffle.

    ``extra`` columns are carried after ``seq``.
    """
    alarm_name, alarm_level = C.alarm_name_and_level(
        F.col("remark"), F.col("field_name"), F.col("field_value")
    )
    return flat_alarms.select(
        "seq",
        *extra,
        F.lit("alarm").alias("family"),
        C.join_name(F.lit("warn"), F.col("station_id"), F.col("equipment_id"), F.col("equipment_type")).alias(
            "table_name"
        ),
        F.lit("warn").alias("data_type"),
        "ts",
        "station_id",
        "equipment_type",
        "equipment_id",
        "terminal_id",
        alarm_name.alias("alarm_name"),
        alarm_level.alias("alarm_level"),
    )


def alarm_records(flat: DataFrame) -> DataFrame:
    """Every alarm reading (remark warn/fault in any case) as a graded alarm record."""
    return grade(R.alarms(flat))


def alarm_counts_daily(records: DataFrame) -> DataFrame:
    """Records and distinct devices per station, UTC day, alarm name and level."""
    return (
        records.withColumn("day", C.utc_day(F.col("ts")))
        .groupBy("station_id", "day", "alarm_name", "alarm_level")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("equipment_type", "equipment_id").alias("devices"),
        )
    )


def alarm_transitions(records: DataFrame) -> DataFrame:
    """Each change of an alarm's level per device, in (ts, seq) order; first record included."""
    with_prev = sequence.with_previous(
        records.select("seq", "ts", *ALARM_GROUP, "alarm_level"),
        group=ALARM_GROUP,
        order=["ts", "seq"],
        carry=["alarm_level"],
        chunk=sequence.day_chunk(F.col("ts")),
    )
    changed = with_prev.filter(
        F.col("_first") | ~F.col("alarm_level").eqNullSafe(F.col("prev_alarm_level"))
    )
    return changed.select(
        "seq", "ts", *ALARM_GROUP, F.col("prev_alarm_level").alias("prev_level"), "alarm_level"
    )


def alarm_episodes(records: DataFrame) -> DataFrame:
    """Maximal runs of consecutive active records per device and alarm, in (ts, seq) order."""
    base = records.select("seq", "ts", *ALARM_GROUP, C.is_active_level(F.col("alarm_level")).alias("active"))
    with_prev = sequence.with_previous(
        base, group=ALARM_GROUP, order=["ts", "seq"], carry=["active"], chunk=sequence.day_chunk(F.col("ts"))
    )
    starts = with_prev.withColumn(
        "_start", F.col("active") & (F.col("_first") | ~F.coalesce(F.col("prev_active"), F.lit(False)))
    )
    # Each active record belongs to the latest episode start at or before it.
    tagged = sequence.with_last_marked(
        starts,
        group=ALARM_GROUP,
        order=["ts", "seq"],
        mark="_start",
        carry=["seq", "ts"],
        chunk=sequence.day_chunk(F.col("ts")),
    )
    return (
        tagged.filter(F.col("active"))
        .groupBy(*ALARM_GROUP, F.col("mark_seq").alias("start_seq"), F.col("mark_ts").alias("start_ts"))
        .agg(
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("records"),
        )
        .select("start_seq", *ALARM_GROUP, "start_ts", "end_ts", "records")
    )


# Runs of consecutive records of an alarm that are all active or all inactive, cut at the hour.
RUNS = "station_id STRING, equipment_type STRING, equipment_id STRING, alarm_name STRING, active BOOLEAN, start_ts BIGINT, " \
       "start_seq BIGINT, end_ts BIGINT, end_seq BIGINT, last_level STRING, records BIGINT, hour BIGINT"


def hourly(records: DataFrame) -> DataFrame:
    """What episodes need of alarm records, with the ``hour`` of each by its device's clock."""
    return records.select("seq", "ts", *ALARM_GROUP, "alarm_level", F.floor(F.col("ts") / C.MS_PER_HOUR).alias("hour"))


def hourly_runs(records: DataFrame) -> DataFrame:
    """The runs within each hour, from all records of :func:`hourly` in these hours."""
    group = [*ALARM_GROUP, "hour"]
    by_time = Window.partitionBy(*group).orderBy("ts", "seq")
    marked = records.withColumn("active", C.is_active_level(F.col("alarm_level")))
    turns = marked.withColumn("_turn", (~F.col("active").eqNullSafe(F.lag("active").over(by_time))).cast("int"))
    order = F.struct("ts", "seq")
    runs = turns.withColumn("_run", F.sum("_turn").over(by_time)).groupBy(*group, "_run").agg(
        F.first("active").alias("active"), F.min(order).alias("start"), F.max(order).alias("end"),
        F.max_by("alarm_level", order).alias("last_level"), F.count(F.lit(1)).alias("records"))
    return runs.select(*ALARM_GROUP, "active", F.col("start.ts").alias("start_ts"), F.col("start.seq").alias("start_seq"),
                       F.col("end.ts").alias("end_ts"), F.col("end.seq").alias("end_seq"), "last_level", "records", "hour")


def episodes_of_runs(runs: DataFrame) -> DataFrame:
    """Whole episodes from the runs of every hour, and whether an inactive record ended them."""
    order, day = ["start_ts", "start_seq"], sequence.day_chunk(F.col("start_ts"))
    follows = sequence.with_previous(runs, ALARM_GROUP, order, ["active"], day)
    begins = follows.withColumn("_start", F.col("active") & (F.col("_first") | ~F.coalesce("prev_active", F.lit(False))))
    tagged = sequence.with_last_marked(begins, ALARM_GROUP, order, "_start", order, day).filter(F.col("mark_start_seq").isNotNull())
    last = F.when(F.col("active"), F.struct("end_ts", "end_seq"))
    # The inactive run after an episode is tagged with it, too.
    return tagged.groupBy(*ALARM_GROUP, "mark_start_seq", "mark_start_ts").agg(
        F.max(last)["end_ts"].alias("end_ts"), F.max_by("last_level", last).alias("last_level"),
        F.sum(F.when(F.col("active"), F.col("records"))).alias("records"), F.max(~F.col("active")).alias("cleared"),
    ).select(F.col("mark_start_seq").alias("start_seq"), *ALARM_GROUP, F.col("mark_start_ts").alias("start_ts"), "end_ts", "last_level",
             "records", "cleared")


def active_alarm_board(records: DataFrame) -> DataFrame:
    """Latest record per device and alarm name (greatest ts, then seq), kept when still active."""
    latest = records.groupBy(*ALARM_GROUP).agg(
        F.max_by(F.struct("ts", "seq", "alarm_level"), F.struct("ts", "seq")).alias("r")
    )
    return latest.select(*ALARM_GROUP, "r.ts", "r.seq", "r.alarm_level").filter(
        C.is_active_level(F.col("alarm_level"))
    )


def top_fault_codes(flat: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent fault codes per station, ties by code."""
    counts = (
        flat.filter((F.col("remark") == F.lit(C.REMARK_FAULT)) & F.col("field_value").isNotNull())
        .groupBy("station_id", F.col("field_value").alias("fault_code"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    w = Window.partitionBy("station_id").orderBy(F.col("records").desc(), F.col("fault_code").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("station_id", "rank", "fault_code", "records")
    )


def top_alarm_devices(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` devices with the most active alarm records across the fleet."""
    counts = (
        records.filter(C.is_active_level(F.col("alarm_level")))
        .groupBy(*DEVICE)
        .agg(F.count(F.lit(1)).alias("active_records"))
    )
    top = counts.orderBy(F.col("active_records").desc(), *[F.col(c).asc() for c in DEVICE]).limit(k)
    w = Window.orderBy(F.col("active_records").desc(), *[F.col(c).asc() for c in DEVICE])
    return top.select(F.row_number().over(w).alias("rank"), *DEVICE, "active_records")
