"""Flat readings and the per-reading splits.

A stored or decoded reading is nested (equipment and channel sub-records). Jobs work
on the flat form: one typed row per reading, unset text as '' and unset numbers as 0,
as the wire format defines them, with the value chosen by its kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from essflow.functions import columns as C

_EQUIP_TEXT = ("station_id", "equipment_type", "equipment_id")
_LOCATION = ("cab", "stack", "cluster", "pack", "cell")


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _number(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def flatten_readings(nested: DataFrame) -> DataFrame:
    """Nested readings (``seq, equip_info, channel, timestamp, ...``) to flat readings."""
    e, ch = F.col("equip_info"), F.col("channel")
    return nested.select(
        F.col("seq"),
        *[_text(e[n]).alias(n) for n in _EQUIP_TEXT],
        _number(F.col("timestamp")).cast("bigint").alias("ts"),
        _text(F.col("property_name")).alias("field_name"),
        C.select_value(F.col("value_kind"), F.col("analog"), F.col("digital"), F.col("literal")).alias(
            "field_value"
        ),
        _text(ch["server_ip"]).alias("server_ip"),
        _number(ch["server_port"]).cast("int").alias("server_port"),
        _text(ch["client_ip"]).alias("client_ip"),
        _number(ch["client_port"]).cast("int").alias("client_port"),
        _text(e["terminal_id"]).alias("terminal_id"),
        _text(F.col("remark")).alias("remark"),
        *[_text(e[n]).alias(n) for n in _LOCATION],
    )


def select_value(nested: DataFrame) -> DataFrame:
    """Each reading's value as text, with its kind as stored."""
    return nested.select(
        "seq",
        "value_kind",
        C.select_value(F.col("value_kind"), F.col("analog"), F.col("digital"), F.col("literal")).alias(
            "field_value"
        ),
    )


def split_alarm_detail(nested: DataFrame) -> DataFrame:
    """Route each reading: ``alarm`` for remark warn/fault in any case, else ``detail``."""
    return nested.select(
        "seq",
        F.when(C.is_alarm_remark(F.col("remark")), F.lit("alarm")).otherwise(F.lit("detail")).alias("route"),
    )


def alarms(flat: DataFrame) -> DataFrame:
    """The alarm branch of flat readings."""
    return flat.filter(C.is_alarm_remark(F.col("remark")))


def details(flat: DataFrame) -> DataFrame:
    """The detail branch of flat readings: everything that is not an alarm."""
    return flat.filter(~C.is_alarm_remark(F.col("remark")))


def is_cell_column(equipment_type: Column) -> Column:
    return F.coalesce(equipment_type == F.lit("cell"), F.lit(False))


def split_cell(nested: DataFrame) -> DataFrame:
    """Flag battery-cell readings: equipment type exactly ``cell``."""
    return nested.select("seq", is_cell_column(F.col("equip_info.equipment_type")).alias("is_cell"))


def filter_meter(flat: DataFrame) -> DataFrame:
    """Metered readings of non-cell devices: remark exactly ``em``."""
    return flat.filter(
        ~is_cell_column(F.col("equipment_type")) & (F.col("remark") == F.lit(C.REMARK_METER))
    ).select("seq", "station_id", "equipment_type", "equipment_id", "ts", "field_name", "field_value")


def failed_checks(horizon_ms: int) -> Column:
    """Names of the checks that a stored reading fails, as an array."""
    station = F.col("equip_info.station_id")
    prop = F.col("property_name")
    kind = F.col("value_kind")
    ts = F.col("timestamp")
    checks = [
        ("no_station", station.isNull() | (station == F.lit(""))),
        ("no_property", prop.isNull() | (prop == F.lit(""))),
        ("bad_kind", kind.isNull() | ~kind.isin(C.KIND_ANALOG, C.KIND_DIGITAL, C.KIND_LITERAL)),
        ("future_time", F.coalesce(ts > F.lit(horizon_ms), F.lit(False))),
        ("no_time", ts.isNull() | (ts == F.lit(0))),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def validate_readings(nested: DataFrame, horizon_ms: int) -> DataFrame:
    """One row per (reading, failed check); a reading passing every check gives none."""
    return nested.select("seq", F.explode(failed_checks(horizon_ms)).alias("check"))


def passing_readings(nested: DataFrame, horizon_ms: int) -> DataFrame:
    """Readings that pass every check of :func:`validate_readings`."""
    return nested.filter(F.size(failed_checks(horizon_ms)) == 0)


def dedup_readings(flat: DataFrame) -> DataFrame:
    """Drop replayed readings: rows equal in every flat column but ``seq`` keep the smallest ``seq``.

    A plain grouping on the content columns: map-side partial aggregation collapses
    copies before the shuffle, so a burst of replays does not land on one task whole.
    """
    content = [c for c in flat.columns if c != "seq"]
    kept = flat.groupBy(*content).agg(F.min("seq").alias("seq"))
    return kept.select(*flat.columns)
