"""Wide rows: readings pivoted from long form into one map of properties per device snapshot.

Property names are data, so a wide row carries its properties in a
``MAP<STRING,STRING>`` beside fixed header columns, and a property never overwrites
a header. Within a group the reading with the greatest ``seq`` (latest arrival) wins
for each name, even when its value is null.

The pivot runs on long-form entries (row header, name, value, seq), dealt out once by row
header. One aggregation keeps the latest value per row and name, a second gathers these into
the map, so a row's size is bounded by the number of property names, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from essflow.functions import columns as C
from essflow.operators import readings as R

ENTRY_HEADER = ["family", "table_name", "data_type", "ts", "station_id", "equipment_type", "equipment_id"]


def _cell(flat: DataFrame):
    return R.is_cell_column(F.col("equipment_type"))


def meter_entries(flat: DataFrame) -> DataFrame:
    """Long-form entries of meter rows: metered detail readings of non-cell devices."""
    meters = R.details(flat).filter(~_cell(flat) & (F.col("remark") == F.lit(C.REMARK_METER)))
    return meters.select(
        F.lit("meter").alias("family"),
        C.join_name(F.lit("em"), F.col("station_id"), F.col("equipment_id"), F.col("equipment_type")).alias(
            "table_name"
        ),
        F.lit(None).cast("string").alias("data_type"),
        "ts", "station_id", "equipment_type", "equipment_id",
        F.col("field_name").alias("name"), F.col("field_value").alias("value"), "seq",
    )


def equipment_entries(flat: DataFrame) -> DataFrame:
    """Long-form entries of equipment rows: every non-cell detail reading, meters included."""
    devices = R.details(flat).filter(~_cell(flat))
    return devices.select(
        F.lit("equipment").alias("family"),
        C.join_name(F.col("equipment_type"), F.col("station_id"), F.col("equipment_id")).alias("table_name"),
        F.col("equipment_type").alias("data_type"),
        "ts", "station_id", "equipment_type", "equipment_id",
        F.col("field_name").alias("name"), F.col("field_value").alias("value"), "seq",
    )


def cell_entries(flat: DataFrame) -> DataFrame:
    """Long-form entries of cell rows: cell detail readings under names without the cell index."""
    cells = R.details(flat).filter(_cell(flat))
    return cells.select(
        F.lit("cell").alias("family"),
        C.join_name(F.lit("cell_info"), F.col("station_id"), F.col("equipment_id")).alias("table_name"),
        F.lit("cell").alias("data_type"),
        "ts", "station_id", F.lit("cell").alias("equipment_type"), "equipment_id",
        C.strip_index(F.col("field_name")).alias("name"), F.col("field_value").alias("value"), "seq",
    )


def wide_entries(flat: DataFrame) -> DataFrame:
    """Entries of all three families from one pass; a metered reading gives a meter and an equipment entry."""
    cell = F.coalesce(_cell(flat), F.lit(False))
    station, device, kind = F.col("station_id"), F.col("equipment_id"), F.col("equipment_type")

    def entry(family: str, table: Column, data_type: Column, equipment_type: Column, name: Column) -> Column:
        return F.struct(F.lit(family).alias("family"), table.alias("table_name"), data_type.cast("string").alias("data_type"),
                        equipment_type.alias("equipment_type"), name.alias("name"))

    of_cell = entry("cell", C.join_name(F.lit("cell_info"), station, device), F.lit("cell"), F.lit("cell"), C.strip_index(F.col("field_name")))
    of_device = entry("equipment", C.join_name(kind, station, device), kind, kind, F.col("field_name"))
    of_meter = entry("meter", C.join_name(F.lit("em"), station, device, kind), F.lit(None), kind, F.col("field_name"))
    entries = F.when(cell, F.array(of_cell)).when(F.col("remark") == F.lit(C.REMARK_METER), F.array(of_device, of_meter)).otherwise(F.array(of_device))
    return R.details(flat).select("ts", "station_id", "equipment_id", F.col("field_value").alias("value"), "seq", F.explode(entries).alias("e")).select(
        "e.family", "e.table_name", "e.data_type", "ts", "station_id", "e.equipment_type", "equipment_id", "e.name", "value", "seq")


def pivot_entries(entries: DataFrame, with_versions: bool = False) -> DataFrame:
    """Wide rows from entries: ``fields`` maps each name to its latest value.

    Entries are dealt out once by their row; both aggregations then run without another
    shuffle. With ``with_versions`` a ``versions`` map keeps each name's ``seq``, which lets a
    stored wide table merge newer entries later.
    """
    latest = entries.repartition(*ENTRY_HEADER).groupBy(*ENTRY_HEADER, "name").agg(
        F.max_by(F.col("value"), F.col("seq")).alias("value"), F.max("seq").alias("seq"))
    aggs = [F.map_from_entries(F.collect_list(F.struct(F.col("name"), F.col("value")))).alias("fields")]
    if with_versions:
        aggs.append(F.map_from_entries(F.collect_list(F.struct(F.col("name"), F.col("seq")))).alias("versions"))
    return latest.groupBy(*ENTRY_HEADER).agg(*aggs)


def merge_wide_rows(rows: DataFrame) -> DataFrame:
    """One row per row key from several with ``versions``: per property the greatest seq wins."""
    both = F.map_zip_with("fields", "versions", lambda _, value, seq: F.struct(value.alias("value"), seq.alias("seq")))
    entries = rows.select(*ENTRY_HEADER, F.explode(both).alias("name", "latest")).select(*ENTRY_HEADER, "name", "latest.*")
    return pivot_entries(entries, with_versions=True)


def meter_rows(flat: DataFrame) -> DataFrame:
    """Metered detail readings of non-cell devices, one wide row per meter and timestamp."""
    return pivot_entries(meter_entries(flat))


def equipment_rows(flat: DataFrame) -> DataFrame:
    """All non-cell detail readings, meters included, one wide row per device and timestamp."""
    return pivot_entries(equipment_entries(flat))


def cell_rows(flat: DataFrame) -> DataFrame:
    """Battery-cell detail readings, one wide row per pack and timestamp.

    Cell indexes are stripped from property names (``volt1`` .. ``volt16`` become one
    ``volt`` entry holding the latest of them), so the per-cell values survive only in
    :func:`cell_voltages`.
    """
    return pivot_entries(cell_entries(flat))


def wide_rows(flat: DataFrame) -> DataFrame:
    """Cell, equipment and meter rows together, pivoted in one pass over all entries."""
    return pivot_entries(wide_entries(flat))


# Properties a power converter row exposes as real columns.
PCS_COLUMNS = ["p_active", "q_reactive", "volt_ab", "volt_bc", "volt_ca", "curr_a", "freq", "run_state", "mode"]


def equipment_columns(equipment: DataFrame, equipment_type: str = "pcs", names: list[str] = PCS_COLUMNS) -> DataFrame:
    """Equipment rows of one type with a column per listed property, for tools that cannot read maps."""
    return equipment.filter(F.col("equipment_type") == F.lit(equipment_type)).select(
        "station_id", "equipment_id", "ts", *[F.col("fields")[n].alias(n) for n in names]
    )


def device_latest_state(flat: DataFrame) -> DataFrame:
    """Latest value of every property of every device: greatest ts, then greatest seq."""
    key = ["station_id", "equipment_type", "equipment_id", "field_name"]
    latest = R.details(flat).groupBy(*key).agg(
        F.max_by(F.struct("ts", "seq", "field_value"), F.struct("ts", "seq")).alias("r")
    )
    return latest.select(*key, "r.ts", "r.seq", "r.field_value")


def cell_voltages(flat: DataFrame) -> DataFrame:
    """Each cell's voltage per pack snapshot, keyed by the index the wide cell rows strip."""
    volt = (
        R.details(flat)
        .filter(_cell(flat) & F.col("field_name").rlike(r"^volt[0-9]+\z"))
        .withColumn("cell_index", F.regexp_extract(F.col("field_name"), r"^volt([0-9]+)\z", 1).try_cast("int"))
    )
    key = ["station_id", "equipment_id", "ts", "cell_index"]
    latest = volt.groupBy(*key).agg(F.max_by(F.col("field_value"), F.col("seq")).alias("v"))
    return latest.select(*key, C.decimal_number(F.col("v")).alias("voltage"))


def cell_spread(voltages: DataFrame) -> DataFrame:
    """Lowest, highest and spread of cell voltages per pack snapshot."""
    return (
        voltages.filter(F.col("voltage").isNotNull())
        .groupBy("station_id", "equipment_id", "ts")
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.min("voltage").alias("v_min"),
            F.max("voltage").alias("v_max"),
        )
        .withColumn("spread", F.col("v_max") - F.col("v_min"))
    )
