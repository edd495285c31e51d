"""Fleet reports over flat readings: energy, reporting health, properties and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from essflow.functions import columns as C
from essflow.operators import readings as R
from essflow.operators import sequence
from essflow.operators.joins import join_small
from essflow.session import computed_once

DEVICE = ["station_id", "equipment_type", "equipment_id"]
ENERGY_REGISTERS = ["energy_in", "energy_out"]


def meter_daily_energy(flat: DataFrame) -> DataFrame:
    """First and last cumulative energy register reading per meter and UTC day, and their difference."""
    regs = (
        flat.filter(
            (F.col("remark") == F.lit(C.REMARK_METER))
            & ~R.is_cell_column(F.col("equipment_type"))
            & F.col("field_name").isin(*ENERGY_REGISTERS)
        )
        .withColumn("v", C.decimal_number(F.col("field_value")))
        .filter(F.col("v").isNotNull())
        .withColumn("day", C.utc_day(F.col("ts")))
    )
    order = F.struct("ts", "seq")
    return (
        regs.groupBy("station_id", "equipment_id", "field_name", "day")
        .agg(
            F.min_by("v", order).alias("first_value"),
            F.max_by("v", order).alias("last_value"),
            F.count(F.lit(1)).alias("readings"),
        )
        .select(
            "station_id", "equipment_id", "field_name", "day", "first_value", "last_value",
            (F.col("last_value") - F.col("first_value")).alias("delta"), "readings",
        )
    )


def hourly_rollup(nested: DataFrame) -> DataFrame:
    """Numeric measurements condensed to one row per device, property and hour of device time.

    Of readings of one property at one time only the latest arrival counts, so replays and corrected
    values don't count twice. Text values, NaN and infinite values are left out.
    """
    kind = F.col("value_kind")
    number = F.when(kind == C.KIND_ANALOG, F.coalesce("analog", F.lit(0.0))).when(
        kind == C.KIND_DIGITAL, F.coalesce("digital", F.lit(0)).cast("double"))
    key = [*DEVICE, "field_name"]
    text = {"station_id": "equip_info.station_id", "equipment_type": "equip_info.equipment_type",
            "equipment_id": "equip_info.equipment_id", "field_name": "property_name"}
    details = nested.filter(~C.is_alarm_remark(F.col("remark"))).select(
        "seq", *[F.coalesce(F.col(source), F.lit("")).alias(name) for name, source in text.items()],
        F.coalesce("timestamp", F.lit(0)).alias("ts"), number.alias("value"))
    latest = details.groupBy(*key, "ts").agg(F.max_by("value", "seq").alias("value"))
    finite = latest.filter(~F.isnan("value") & (F.abs("value") < float("inf")))
    hour = F.try_subtract(F.col("ts"), F.pmod("ts", F.lit(C.MS_PER_HOUR)))
    return finite.groupBy(*key, hour.alias("hour_start")).agg(
        F.count("value").alias("samples"), F.min("value").alias("v_min"), F.max("value").alias("v_max"), F.avg("value").alias("v_mean"),
        F.max_by("value", "ts").alias("v_last"))


def silent_devices(flat: DataFrame, as_of_ms: int, gap_ms: int = 3_600_000) -> DataFrame:
    """Devices whose last reading at or before ``as_of_ms`` is more than ``gap_ms`` old."""
    last = flat.filter(F.col("ts") <= F.lit(as_of_ms)).groupBy(*DEVICE).agg(F.max("ts").alias("last_ts"))
    silent = F.lit(as_of_ms) - F.col("last_ts")
    return last.filter(silent > F.lit(gap_ms)).select(*DEVICE, "last_ts", silent.alias("silent_ms"))


def reporting_gaps(flat: DataFrame, gap_ms: int = 3_600_000) -> DataFrame:
    """Consecutive distinct snapshot times of a device further apart than ``gap_ms``."""
    times = flat.select(*DEVICE, "ts").distinct()
    with_prev = sequence.with_previous(
        times, group=DEVICE, order=["ts"], carry=["ts"], chunk=sequence.day_chunk(F.col("ts"))
    )
    gap = F.col("ts") - F.col("prev_ts")
    return with_prev.filter(F.col("prev_ts").isNotNull() & (gap > F.lit(gap_ms))).select(
        *DEVICE, F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), gap.alias("gap_ms")
    )


def late_readings(flat: DataFrame, delay_ms: int = 600_000) -> DataFrame:
    """Readings arriving after their gateway delivered a reading timed more than ``delay_ms`` later."""
    high = sequence.with_running_max(
        flat.select("seq", "terminal_id", "station_id", "ts"),
        group=["terminal_id"],
        order=["seq"],
        value="ts",
        chunk=sequence.seq_chunk(F.col("seq")),
        name="high",
    )
    return high.filter(F.col("high") > F.col("ts") + F.lit(delay_ms)).select(
        "seq", "terminal_id", "station_id", "ts", (F.col("high") - F.col("ts")).alias("lateness_ms")
    )


def top_stations(nested: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations sending the most readings, with their share of all readings."""
    counts = computed_once(
        nested.groupBy(F.coalesce(F.col("equip_info.station_id"), F.lit("")).alias("station_id"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    # One row per station is kept, so the total is summed from it instead of a second scan.
    total = counts.select(F.sum("readings")).scalar()
    order = [F.col("readings").desc(), F.col("station_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "station_id",
        "readings",
        (F.col("readings") / total).cast("double").alias("share"),
    )


def approx_devices_daily(flat: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct devices per station and UTC day from mergeable HLL sketches.

    Small counts stay exact (the sketch keeps individual hashes until it fills), and the
    relative error at ``lg_k = 14`` is under 1%, so estimates stay well within 5%.
    """
    device = F.concat(F.length("equipment_type").cast("string"), F.lit(":"), F.col("equipment_type"),
                      F.col("equipment_id"))
    return (
        flat.withColumn("day", C.utc_day(F.col("ts")))
        .groupBy("station_id", "day")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(device, lg_k)).alias("devices"))
    )


def station_daily_report(flat: DataFrame) -> DataFrame:
    """Per station and UTC day: readings, devices, alarm records, active alarms and metered energy."""
    alarm_name, alarm_level = C.alarm_name_and_level(F.col("remark"), F.col("field_name"), F.col("field_value"))
    is_alarm = C.is_alarm_remark(F.col("remark"))
    daily = (
        flat.withColumn("day", C.utc_day(F.col("ts")))
        .groupBy("station_id", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("equipment_type", "equipment_id").alias("devices"),
            F.count(F.when(is_alarm, 1)).alias("alarm_records"),
            F.count(F.when(is_alarm & C.is_active_level(alarm_level), 1)).alias("active_alarms"),
        )
    )
    energy = (
        meter_daily_energy(flat)
        .groupBy("station_id", "day")
        .agg(
            F.sum(F.when(F.col("field_name") == "energy_in", F.col("delta"))).alias("energy_in"),
            F.sum(F.when(F.col("field_name") == "energy_out", F.col("delta"))).alias("energy_out"),
        )
    )
    return daily.join(energy, ["station_id", "day"], "left").select(
        "station_id", "day", "readings", "devices", "alarm_records", "active_alarms", "energy_in", "energy_out"
    )


def _property_keys(nested: DataFrame) -> DataFrame:
    return nested.withColumn(
        "equipment_type", F.coalesce(F.col("equip_info.equipment_type"), F.lit(""))
    ).withColumn("field_name", F.coalesce(F.col("property_name"), F.lit("")))


def property_catalog(nested: DataFrame) -> DataFrame:
    """Properties each equipment type reports: volume, devices, value kinds and time range."""
    keyed = _property_keys(nested)
    return keyed.groupBy("equipment_type", "field_name").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(
            F.coalesce(F.col("equip_info.station_id"), F.lit("")),
            F.coalesce(F.col("equip_info.equipment_id"), F.lit("")),
        ).alias("devices"),
        F.array_sort(F.collect_set("value_kind")).alias("kinds"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def _analog(nested: DataFrame) -> DataFrame:
    return _property_keys(nested).filter(F.col("value_kind") == F.lit(C.KIND_ANALOG)).withColumn(
        "value", F.coalesce(F.col("analog"), F.lit(0.0))
    )


def property_quantiles(nested: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of each analog property per equipment type."""
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return (
        _analog(nested)
        .groupBy("equipment_type", "field_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("equipment_type", "field_name", "n",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def property_outliers(nested: DataFrame, z_limit: float = 4.0) -> DataFrame:
    """Analog readings more than ``z_limit`` population standard deviations from their property's mean."""
    values = _analog(nested).select("seq", "equipment_type", "field_name", "value")
    stats = values.groupBy("equipment_type", "field_name").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("dev")
    ).filter(F.col("dev") > 0)
    joined = join_small(values, stats, ["equipment_type", "field_name"])
    return joined.filter(F.abs(F.col("value") - F.col("mean")) > F.lit(z_limit) * F.col("dev")).select(
        "seq", "equipment_type", "field_name", "value", ((F.col("value") - F.col("mean")) / F.col("dev")).alias("z")
    )
