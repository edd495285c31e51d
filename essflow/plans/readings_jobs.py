"""Batch jobs over the stored readings table.

Every job takes a session and the folder holding the tables, reads the whole
``readings`` table and returns the job's DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from essflow.functions import columns as C
from essflow.operators import alarms as A
from essflow.operators import alignment as AL
from essflow.operators import availability as AV
from essflow.operators import bundles as B
from essflow.operators import charge_warning as CW
from essflow.operators import channels as CH
from essflow.operators import readings as R
from essflow.operators import reports as RP
from essflow.operators import wide as W
from essflow.session import computed_once, ensure_checkpoint_dir, run_folder
from essflow.sources import tables

# Moment and horizon used by the health jobs unless a caller passes its own.
SILENT_AS_OF_MS = 1_773_014_400_000
FUTURE_HORIZON_MS = 1_773_446_400_000


def _nested(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.readings(spark, base_dir)


def _flat(spark: SparkSession, base_dir: str, remark: str | None = None) -> DataFrame:
    """Flat readings; of one ``remark`` only, if given. Flattening fills in defaults, so only a filter before it reaches the files."""
    nested = _nested(spark, base_dir)
    return R.flatten_readings(nested if remark is None else nested.filter(nested["remark"] == remark))


def flatten_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat typed readings: wire defaults filled, value chosen by its kind."""
    return _flat(spark, base_dir)


def select_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading's value as text, chosen by its value kind."""
    return R.select_value(_nested(spark, base_dir))


def split_alarm_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route of each reading: alarm (remark warn/fault in any case) or detail."""
    return R.split_alarm_detail(_nested(spark, base_dir))


def split_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each reading comes from a battery pack (equipment type exactly 'cell')."""
    return R.split_cell(_nested(spark, base_dir))


def filter_meter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metered readings of non-cell devices, the input of meter rows."""
    return R.filter_meter(_flat(spark, base_dir, C.REMARK_METER))


def split_by_checks(nested: DataFrame, out: str, horizon_ms: int = FUTURE_HORIZON_MS) -> None:
    """Write failed checks to ``out/quarantine`` and the readings that pass all to ``out/readings``."""
    R.validate_readings(nested, horizon_ms).write.parquet(f"{out}/quarantine")
    R.passing_readings(nested, horizon_ms).write.parquet(f"{out}/readings")


def validate_readings(spark: SparkSession, base_dir: str, horizon_ms: int = FUTURE_HORIZON_MS) -> DataFrame:
    """Failed checks per reading, written to a quarantine table; passing readings are written on."""
    run = run_folder(spark, "validate_readings")
    split_by_checks(_nested(spark, base_dir), run, horizon_ms)
    return spark.read.parquet(f"{run}/quarantine").select("seq", "check")


def readings_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings without replays: copies equal in everything but seq keep the earliest."""
    return R.dedup_readings(_flat(spark, base_dir))


def warn_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Graded warning readings: alarm name from the property name, level 0-3 from suffix and value."""
    return A.warn_levels(_flat(spark, base_dir, C.REMARK_WARN))


def fault_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Graded fault readings: the property name is the alarm, the value its level."""
    return A.fault_levels(_flat(spark, base_dir, C.REMARK_FAULT))


def alarm_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every alarm reading as an alarm record addressed to its device's warning table."""
    return A.alarm_records(_flat(spark, base_dir))


def alarm_counts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarm records and devices per station, UTC day, alarm name and level."""
    return A.alarm_counts_daily(alarm_records(spark, base_dir))


def _alarm_records_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarm records kept after their first computation: a small slice of the readings that
    order-dependent jobs read in several branches."""
    return computed_once(alarm_records(spark, base_dir))


def alarm_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change of an alarm's level per device, in device-time order."""
    return A.alarm_transitions(_alarm_records_once(spark, base_dir))


def alarm_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive active records per device and alarm, with start, end and size."""
    return A.alarm_episodes(_alarm_records_once(spark, base_dir))


def active_alarm_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarms whose latest record per device is still active."""
    return A.active_alarm_board(alarm_records(spark, base_dir))


def top_fault_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most frequent fault codes per station."""
    return A.top_fault_codes(_flat(spark, base_dir, C.REMARK_FAULT))


def top_alarm_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty devices with the most active alarm records."""
    return A.top_alarm_devices(alarm_records(spark, base_dir))


def latest_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, the gateway connection of its most recent reading."""
    return CH.latest_channel(_flat(spark, base_dir))


def channel_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of a gateway's connection endpoints over device time."""
    nested = _nested(spark, base_dir)
    return CH.channel_history(R.flatten_readings(nested.filter(nested["channel"].isNotNull())))


def meter_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per meter and timestamp from metered readings."""
    return W.meter_rows(_flat(spark, base_dir))


def equipment_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per non-cell device and timestamp."""
    return W.equipment_rows(_flat(spark, base_dir))


def cell_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per battery pack and timestamp, cell indexes stripped from names."""
    return W.cell_rows(_flat(spark, base_dir))


def wide_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell, equipment and meter rows together."""
    return W.wide_rows(_flat(spark, base_dir))


def equipment_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Power-converter wide rows with a real column per listed property."""
    return W.equipment_columns(equipment_rows(spark, base_dir))


def hourly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric measurements per device, property and hour: samples, least, greatest, mean and last value."""
    return RP.hourly_rollup(_nested(spark, base_dir))


def device_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest value of every property of every device."""
    return W.device_latest_state(_flat(spark, base_dir))


def cell_voltages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cell's voltage per pack snapshot, keyed by cell index."""
    return W.cell_voltages(_flat(spark, base_dir))


def cell_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest, highest and spread of cell voltages per pack snapshot."""
    return W.cell_spread(cell_voltages(spark, base_dir))


def meter_daily_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last energy register reading per meter and UTC day, and their difference."""
    return RP.meter_daily_energy(_flat(spark, base_dir))


def silent_devices(spark: SparkSession, base_dir: str, as_of_ms: int = SILENT_AS_OF_MS,
                   gap_ms: int = 3_600_000) -> DataFrame:
    """Devices silent for longer than a gap at a given moment."""
    return RP.silent_devices(_flat(spark, base_dir), as_of_ms, gap_ms)


def reporting_gaps(spark: SparkSession, base_dir: str, gap_ms: int = 3_600_000) -> DataFrame:
    """Holes in each device's reporting longer than a threshold."""
    return RP.reporting_gaps(_flat(spark, base_dir), gap_ms)


def late_readings(spark: SparkSession, base_dir: str, delay_ms: int = 600_000) -> DataFrame:
    """Readings arriving after their gateway already delivered much later device times."""
    return RP.late_readings(_flat(spark, base_dir), delay_ms)


def top_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten stations sending the most readings, with their share."""
    return RP.top_stations(_nested(spark, base_dir))


def approx_devices_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct reporting devices per station and UTC day."""
    return RP.approx_devices_daily(_flat(spark, base_dir))


def station_daily_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily line per station: volume, devices, alarms and metered energy."""
    return RP.station_daily_report(_flat(spark, base_dir))


def property_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Properties each equipment type reports: volume, devices, kinds, time range."""
    return RP.property_catalog(_nested(spark, base_dir))


def property_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of each analog property per equipment type."""
    return RP.property_quantiles(_nested(spark, base_dir))


def property_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analog readings more than four standard deviations from their property's mean."""
    return RP.property_outliers(_nested(spark, base_dir))


def aligned_measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements that devices take at different moments, on a common grid of quarter hours."""
    return AL.aligned_measurements(_nested(spark, base_dir))


def alarm_bundles(spark: SparkSession, base_dir: str, min_hours: int = 2) -> DataFrame:
    """Alarms that keep occurring together at a station, to be treated as one event."""
    return B.alarm_bundles(alarm_records(spark, base_dir), min_hours)


def device_availability(spark: SparkSession, base_dir: str, from_ms: int = 1_772_409_600_000, to_ms: int = 1_773_014_400_000,
                        gap_ms: int = 21_600_000) -> DataFrame:
    """The share of a billing period in which each device was available, neither silent nor in fault."""
    return AV.device_availability(_flat(spark, base_dir), from_ms, to_ms, gap_ms)


def charge_warning_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-warning score of every pack snapshot, from a model trained on the other packs."""
    flat = _flat(spark, base_dir)
    labelled = CW.label_snapshots(CW.pack_snapshots(flat), A.alarm_records(flat))
    ensure_checkpoint_dir(spark)
    return CW.train_and_score(labelled.checkpoint(eager=True))


# Expected-result SQL (DuckDB, over a view named ``readings``) stating what the jobs return.
# Doubles print with a plain cast, which agrees with Spark for magnitudes in [0.001, 10^7).

FLAT_READINGS_SQL = """
SELECT seq,
       coalesce(equip_info.station_id, '') AS station_id,
       coalesce(equip_info.equipment_type, '') AS equipment_type,
       coalesce(equip_info.equipment_id, '') AS equipment_id,
       coalesce("timestamp", 0) AS ts,
       coalesce(property_name, '') AS field_name,
       CASE value_kind WHEN 1 THEN CAST(coalesce(analog, 0.0) AS VARCHAR)
                       WHEN 2 THEN CAST(coalesce(digital, 0) AS VARCHAR)
                       WHEN 3 THEN coalesce(literal, '') END AS field_value,
       coalesce(channel.server_ip, '') AS server_ip,
       CAST(coalesce(channel.server_port, 0) AS INTEGER) AS server_port,
       coalesce(channel.client_ip, '') AS client_ip,
       CAST(coalesce(channel.client_port, 0) AS INTEGER) AS client_port,
       coalesce(equip_info.terminal_id, '') AS terminal_id,
       coalesce(remark, '') AS remark,
       coalesce(equip_info.cab, '') AS cab,
       coalesce(equip_info.stack, '') AS stack,
       coalesce(equip_info."cluster", '') AS "cluster",
       coalesce(equip_info.pack, '') AS pack,
       coalesce(equip_info.cell, '') AS cell
FROM readings
"""

ALARM_RECORDS_SQL = f"""
WITH flat AS ({FLAT_READINGS_SQL}),
graded AS (
  SELECT *, regexp_replace(field_name, '_[^_]*$', '') AS stem FROM flat
  WHERE lower(remark) IN ('warn', 'fault'))
SELECT seq, 'alarm' AS family,
       'warn_' || station_id || '_' || equipment_id || '_' || equipment_type AS table_name,
       'warn' AS data_type, ts, station_id, equipment_type, equipment_id, terminal_id,
       CASE remark WHEN 'warn' THEN stem WHEN 'fault' THEN field_name ELSE '' END AS alarm_name,
       CASE WHEN remark = 'warn' THEN
              CASE WHEN field_value = '1' AND field_name = stem || '_3' THEN '1'
                   WHEN field_value = '1' AND field_name = stem || '_2' THEN '2'
                   WHEN field_value = '1' AND field_name = stem || '_1' THEN '3'
                   ELSE '0' END
            WHEN remark = 'fault' THEN field_value
            ELSE '0' END AS alarm_level
FROM graded
"""

SPLIT_ALARM_DETAIL_SQL = """
SELECT seq, CASE WHEN lower(remark) IN ('warn', 'fault') THEN 'alarm' ELSE 'detail' END AS route
FROM readings
"""

SPLIT_CELL_SQL = """
SELECT seq, coalesce(equip_info.equipment_type = 'cell', false) AS is_cell FROM readings
"""

SELECT_VALUE_SQL = """
SELECT seq, value_kind,
       CASE value_kind WHEN 1 THEN CAST(coalesce(analog, 0.0) AS VARCHAR)
                       WHEN 2 THEN CAST(coalesce(digital, 0) AS VARCHAR)
                       WHEN 3 THEN coalesce(literal, '') END AS field_value
FROM readings
"""

FILTER_METER_SQL = f"""
WITH flat AS ({FLAT_READINGS_SQL})
SELECT seq, station_id, equipment_type, equipment_id, ts, field_name, field_value
FROM flat WHERE equipment_type <> 'cell' AND remark = 'em'
"""

WARN_LEVELS_SQL = f"""
WITH flat AS ({FLAT_READINGS_SQL}),
w AS (SELECT *, regexp_replace(field_name, '_[^_]*$', '') AS stem FROM flat WHERE remark = 'warn')
SELECT seq, field_name, field_value, stem AS alarm_name,
       CASE WHEN field_value = '1' AND field_name = stem || '_3' THEN '1'
            WHEN field_value = '1' AND field_name = stem || '_2' THEN '2'
            WHEN field_value = '1' AND field_name = stem || '_1' THEN '3'
            ELSE '0' END AS alarm_level
FROM w
"""

FAULT_LEVELS_SQL = f"""
WITH flat AS ({FLAT_READINGS_SQL})
SELECT seq, field_name AS alarm_name, field_value AS alarm_level FROM flat WHERE remark = 'fault'
"""

ALARM_COUNTS_DAILY_SQL = f"""
WITH a AS ({ALARM_RECORDS_SQL})
SELECT station_id, CAST(epoch_ms(ts) AS DATE) AS day, alarm_name, alarm_level,
       count(*) AS records, count(DISTINCT (equipment_type, equipment_id)) AS devices
FROM a GROUP BY ALL
"""

ALARM_TRANSITIONS_SQL = f"""
WITH a AS ({ALARM_RECORDS_SQL}),
o AS (SELECT *, lag(alarm_level) OVER w AS prev_level, row_number() OVER w AS rn
      FROM a WINDOW w AS (PARTITION BY station_id, equipment_type, equipment_id, alarm_name ORDER BY ts, seq))
SELECT seq, ts, station_id, equipment_type, equipment_id, alarm_name, prev_level, alarm_level
FROM o WHERE rn = 1 OR prev_level IS DISTINCT FROM alarm_level
"""

ALARM_EPISODES_SQL = f"""
WITH a AS ({ALARM_RECORDS_SQL}),
f AS (SELECT *, alarm_level IS NOT NULL AND alarm_level <> '0' AS active,
             row_number() OVER w AS rn
      FROM a WINDOW w AS (PARTITION BY station_id, equipment_type, equipment_id, alarm_name ORDER BY ts, seq)),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY station_id, equipment_type, equipment_id, alarm_name, active
                                       ORDER BY ts, seq) AS island
      FROM f)
SELECT arg_min(seq, rn) AS start_seq, station_id, equipment_type, equipment_id, alarm_name,
       arg_min(ts, rn) AS start_ts, arg_max(ts, rn) AS end_ts, count(*) AS records
FROM g WHERE active
GROUP BY station_id, equipment_type, equipment_id, alarm_name, island
"""

ACTIVE_ALARM_BOARD_SQL = f"""
WITH a AS ({ALARM_RECORDS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id, equipment_type, equipment_id, alarm_name
                                   ORDER BY ts DESC, seq DESC) AS rn FROM a)
SELECT station_id, equipment_type, equipment_id, alarm_name, ts, seq, alarm_level
FROM r WHERE rn = 1 AND alarm_level IS NOT NULL AND alarm_level <> '0'
"""

TOP_FAULT_CODES_SQL = f"""
WITH flat AS ({FLAT_READINGS_SQL}),
c AS (SELECT station_id, field_value AS fault_code, count(*) AS records FROM flat
      WHERE remark = 'fault' AND field_value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY station_id ORDER BY records DESC, fault_code) AS INTEGER)
                AS rank FROM c)
SELECT station_id, rank, fault_code, records FROM r WHERE rank <= 5
"""

TOP_ALARM_DEVICES_SQL = f"""
WITH a AS ({ALARM_RECORDS_SQL}),
c AS (SELECT station_id, equipment_type, equipment_id, count(*) AS active_records FROM a
      WHERE alarm_level IS NOT NULL AND alarm_level <> '0' GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY active_records DESC, station_id, equipment_type, equipment_id)
                     AS INTEGER) AS rank FROM c)
SELECT rank, station_id, equipment_type, equipment_id, active_records FROM r WHERE rank <= 20
"""

LATEST_CHANNEL_SQL = f"""
WITH flat AS ({FLAT_READINGS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, seq ASC) AS rn FROM flat)
SELECT 'channel' AS family, 'channel_info_' || terminal_id AS table_name, 'channel_info' AS data_type,
       station_id, seq, ts, terminal_id, server_ip, server_port, client_ip, client_port
FROM r WHERE rn = 1
"""

CHANNEL_HISTORY_SQL = f"""
WITH flat AS ({FLAT_READINGS_SQL} WHERE channel IS NOT NULL),
o AS (SELECT *, lag((server_ip, server_port, client_ip, client_port)) OVER w AS prev,
             row_number() OVER w AS rn
      FROM flat WINDOW w AS (PARTITION BY terminal_id ORDER BY ts, seq))
SELECT terminal_id, station_id, seq, ts, server_ip, server_port, client_ip, client_port
FROM o WHERE rn = 1 OR prev IS DISTINCT FROM (server_ip, server_port, client_ip, client_port)
"""

METER_DAILY_ENERGY_SQL = f"""
WITH flat AS ({FLAT_READINGS_SQL}),
m AS (SELECT *, TRY_CAST(field_value AS DOUBLE) AS v, CAST(epoch_ms(ts) AS DATE) AS day FROM flat
      WHERE remark = 'em' AND equipment_type <> 'cell' AND field_name IN ('energy_in', 'energy_out')),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id, equipment_id, field_name, day ORDER BY ts, seq) AS a,
             row_number() OVER (PARTITION BY station_id, equipment_id, field_name, day
                                ORDER BY ts DESC, seq DESC) AS b
      FROM m WHERE v IS NOT NULL AND isfinite(v))
SELECT station_id, equipment_id, field_name, day,
       max(CASE WHEN a = 1 THEN v END) AS first_value, max(CASE WHEN b = 1 THEN v END) AS last_value,
       max(CASE WHEN b = 1 THEN v END) - max(CASE WHEN a = 1 THEN v END) AS delta, count(*) AS readings
FROM r GROUP BY ALL
"""

SILENT_DEVICES_SQL = f"""
WITH flat AS ({FLAT_READINGS_SQL}),
l AS (SELECT station_id, equipment_type, equipment_id, max(ts) AS last_ts FROM flat
      WHERE ts <= {SILENT_AS_OF_MS} GROUP BY ALL)
SELECT station_id, equipment_type, equipment_id, last_ts, {SILENT_AS_OF_MS} - last_ts AS silent_ms
FROM l WHERE {SILENT_AS_OF_MS} - last_ts > 3600000
"""

REPORTING_GAPS_SQL = f"""
WITH flat AS ({FLAT_READINGS_SQL}),
t AS (SELECT DISTINCT station_id, equipment_type, equipment_id, ts FROM flat),
o AS (SELECT *, lag(ts) OVER (PARTITION BY station_id, equipment_type, equipment_id ORDER BY ts) AS prev FROM t)
SELECT station_id, equipment_type, equipment_id, prev AS gap_start, ts AS gap_end, ts - prev AS gap_ms
FROM o WHERE prev IS NOT NULL AND ts - prev > 3600000
"""

LATE_READINGS_SQL = f"""
WITH flat AS ({FLAT_READINGS_SQL}),
o AS (SELECT *, max(ts) OVER (PARTITION BY terminal_id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM flat)
SELECT seq, terminal_id, station_id, ts, high - ts AS lateness_ms FROM o WHERE high > ts + 600000
"""

TOP_STATIONS_SQL = """
WITH c AS (SELECT coalesce(equip_info.station_id, '') AS station_id, count(*) AS readings FROM readings GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY readings DESC, station_id) AS INTEGER) AS rank,
             readings / (SELECT count(*) FROM readings) AS share FROM c)
SELECT rank, station_id, readings, share FROM r WHERE rank <= 10
"""

VALIDATE_READINGS_SQL = f"""
SELECT seq, 'no_station' AS "check" FROM readings WHERE coalesce(equip_info.station_id, '') = ''
UNION ALL SELECT seq, 'no_property' FROM readings WHERE coalesce(property_name, '') = ''
UNION ALL SELECT seq, 'bad_kind' FROM readings WHERE value_kind IS NULL OR value_kind NOT IN (1, 2, 3)
UNION ALL SELECT seq, 'future_time' FROM readings WHERE "timestamp" > {FUTURE_HORIZON_MS}
UNION ALL SELECT seq, 'no_time' FROM readings WHERE coalesce("timestamp", 0) = 0
"""

READINGS_DEDUP_SQL = f"""
WITH flat AS ({FLAT_READINGS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id, equipment_type, equipment_id, ts, field_name,
                                   field_value, server_ip, server_port, client_ip, client_port, terminal_id,
                                   remark, cab, stack, "cluster", pack, cell ORDER BY seq) AS rn FROM flat)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""

PROPERTY_CATALOG_SQL = """
SELECT coalesce(equip_info.equipment_type, '') AS equipment_type, coalesce(property_name, '') AS field_name,
       count(*) AS readings,
       count(DISTINCT (coalesce(equip_info.station_id, ''), coalesce(equip_info.equipment_id, ''))) AS devices,
       list_sort(list_distinct(list(value_kind))) AS kinds,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM readings GROUP BY 1, 2
"""

DEVICE_LATEST_STATE_SQL = f"""
WITH flat AS ({FLAT_READINGS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id, equipment_type, equipment_id, field_name
                                   ORDER BY ts DESC, seq DESC) AS rn
      FROM flat WHERE lower(remark) NOT IN ('warn', 'fault'))
SELECT station_id, equipment_type, equipment_id, field_name, ts, seq, field_value FROM r WHERE rn = 1
"""

HOURLY_ROLLUP_SQL = """
WITH d AS (SELECT seq, coalesce(equip_info.station_id, '') AS station_id, coalesce(equip_info.equipment_type, '') AS equipment_type,
                  coalesce(equip_info.equipment_id, '') AS equipment_id, coalesce(property_name, '') AS field_name,
                  coalesce("timestamp", 0) AS ts,
                  CASE value_kind WHEN 1 THEN coalesce(analog, 0) WHEN 2 THEN CAST(coalesce(digital, 0) AS DOUBLE) END AS v
           FROM readings WHERE lower(coalesce(remark, '')) NOT IN ('warn', 'fault')),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id, equipment_type, equipment_id, field_name, ts ORDER BY seq DESC) AS rn FROM d)
SELECT station_id, equipment_type, equipment_id, field_name, ts - ((ts % 3600000) + 3600000) % 3600000 AS hour_start,
       count(*) AS samples, min(v) AS v_min, max(v) AS v_max, avg(v) AS v_mean, arg_max(v, ts) AS v_last
FROM r WHERE rn = 1 AND v IS NOT NULL AND isfinite(v) GROUP BY 1, 2, 3, 4, 5
"""

CELL_VOLTAGES_SQL = f"""
WITH flat AS ({FLAT_READINGS_SQL}),
c AS (SELECT *, CAST(regexp_extract(field_name, '^volt([0-9]+)$', 1) AS INTEGER) AS cell_index FROM flat
      WHERE lower(remark) NOT IN ('warn', 'fault') AND equipment_type = 'cell'
        AND regexp_matches(field_name, '^volt[0-9]+$')),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id, equipment_id, ts, cell_index ORDER BY seq DESC) AS rn
      FROM c)
SELECT station_id, equipment_id, ts, cell_index, TRY_CAST(field_value AS DOUBLE) AS voltage FROM r WHERE rn = 1
"""

CELL_SPREAD_SQL = f"""
WITH v AS ({CELL_VOLTAGES_SQL})
SELECT station_id, equipment_id, ts, count(*) AS cells, min(voltage) AS v_min, max(voltage) AS v_max,
       max(voltage) - min(voltage) AS spread
FROM v WHERE voltage IS NOT NULL GROUP BY ALL
"""

STATION_DAILY_REPORT_SQL = f"""
WITH flat AS ({FLAT_READINGS_SQL}),
a AS ({ALARM_RECORDS_SQL}),
e AS ({METER_DAILY_ENERGY_SQL}),
d AS (SELECT station_id, CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS readings,
             count(DISTINCT (equipment_type, equipment_id)) AS devices,
             count(*) FILTER (WHERE lower(remark) IN ('warn', 'fault')) AS alarm_records
      FROM flat GROUP BY ALL),
aa AS (SELECT station_id, CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS active_alarms FROM a
       WHERE alarm_level IS NOT NULL AND alarm_level <> '0' GROUP BY ALL),
en AS (SELECT station_id, day, sum(delta) FILTER (WHERE field_name = 'energy_in') AS energy_in,
              sum(delta) FILTER (WHERE field_name = 'energy_out') AS energy_out FROM e GROUP BY ALL)
SELECT d.station_id, d.day, d.readings, d.devices, d.alarm_records, coalesce(aa.active_alarms, 0) AS active_alarms,
       en.energy_in, en.energy_out
FROM d LEFT JOIN aa USING (station_id, day) LEFT JOIN en USING (station_id, day)
"""

ALIGNED_MEASUREMENTS_SQL = """
WITH r AS (
  SELECT coalesce(equip_info.station_id, '') AS station_id, coalesce(equip_info.equipment_type, '') AS equipment_type,
         coalesce(equip_info.equipment_id, '') AS equipment_id, coalesce(property_name, '') AS field_name, coalesce("timestamp", 0) AS ts, seq,
         CASE WHEN value_kind = 1 THEN coalesce(analog, 0) END AS value
  FROM readings WHERE lower(coalesce(remark, '')) NOT IN ('warn', 'fault')),
latest AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY station_id, equipment_type, equipment_id, field_name, ts ORDER BY seq DESC) = 1),
n AS (SELECT *, lead(ts) OVER w AS next_ts, lead(value) OVER w AS next_value FROM latest WHERE isfinite(value)
      WINDOW w AS (PARTITION BY station_id, equipment_type, equipment_id, field_name ORDER BY ts)),
g AS (SELECT *, unnest(range(ts // 900000 * 900000, next_ts, 900000)) AS grid_ts FROM n WHERE next_ts - ts <= 3600000)
SELECT station_id, equipment_type, equipment_id, field_name, ts AS grid_ts, value FROM n WHERE ts % 900000 = 0
UNION ALL
SELECT station_id, equipment_type, equipment_id, field_name, grid_ts, value + (next_value - value) * (grid_ts - ts) / (next_ts - ts)
FROM g WHERE grid_ts > ts
"""

# Looks at every stretch between neighbouring borders of any kind, and at all times that cover it.
DEVICE_AVAILABILITY_SQL = f"""
WITH p AS (SELECT 1772409600000 AS a, 1773014400000 AS b),
flat AS MATERIALIZED (SELECT * FROM ({FLAT_READINGS_SQL}) WHERE station_id <> '' AND equipment_id <> ''),
d AS (SELECT DISTINCT station_id, equipment_type, equipment_id FROM flat),
heard AS (SELECT station_id, equipment_type, equipment_id, ts FROM flat, p WHERE ts BETWEEN a AND b UNION SELECT d.*, a FROM d, p UNION SELECT d.*, b FROM d, p),
spans AS MATERIALIZED (
  SELECT station_id, equipment_type, equipment_id, 'silent' AS kind, ts AS s, next AS e
  FROM (SELECT *, lead(ts) OVER (PARTITION BY station_id, equipment_type, equipment_id ORDER BY ts) AS next FROM heard) WHERE next - ts > 21600000
  UNION ALL
  SELECT station_id, equipment_type, equipment_id, 'fault', greatest(ts, a), least(next, b)
  FROM (SELECT *, lead(ts, 1, 9000000000000) OVER (PARTITION BY station_id, equipment_type, equipment_id, field_name ORDER BY ts, seq) AS next
        FROM flat WHERE remark = 'fault'), p WHERE field_value IS NOT NULL AND field_value <> '0' AND greatest(ts, a) < least(next, b)),
borders AS (SELECT station_id, equipment_type, equipment_id, s AS t FROM spans UNION SELECT station_id, equipment_type, equipment_id, e FROM spans),
pieces AS (SELECT *, lead(t) OVER (PARTITION BY station_id, equipment_type, equipment_id ORDER BY t) AS u FROM borders),
covered AS (
  SELECT station_id, equipment_type, equipment_id, t, u - t AS ms, bool_or(kind = 'silent') AS silent, bool_or(kind = 'fault') AS fault
  FROM pieces JOIN spans USING (station_id, equipment_type, equipment_id) WHERE s <= t AND u <= e GROUP BY ALL)
SELECT station_id, equipment_type, equipment_id, CAST(coalesce(sum(ms) FILTER (silent), 0) AS BIGINT) AS silent_ms,
       CAST(coalesce(sum(ms) FILTER (fault), 0) AS BIGINT) AS fault_ms, CAST(coalesce(sum(ms), 0) AS BIGINT) AS down_ms,
       1 - coalesce(sum(ms), 0) / 604800000.0 AS availability
FROM d LEFT JOIN covered USING (station_id, equipment_type, equipment_id) GROUP BY ALL
"""
