"""Batch jobs on battery packs and what goes wrong with them: charging, imbalance, and the warnings before faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from essflow.functions import columns as C
from essflow.operators import charging as CG
from essflow.operators import packs as P
from essflow.operators import precursors as PC
from essflow.operators import readings as R
from essflow.operators import wide as W
from essflow.plans.readings_jobs import ALARM_RECORDS_SQL, CELL_SPREAD_SQL, CELL_VOLTAGES_SQL, FLAT_READINGS_SQL
from essflow.sources import tables

# How long a report of a battery management device, and a warning, count: stations may report only every few hours.
MAX_AGE_MS = WINDOW_MS = 21_600_000


def charge_sessions(spark: SparkSession, base_dir: str, gap_ms: int = 900_000) -> DataFrame:
    """Every charging session of every pack: when it ran, charge taken in, extremes and warnings."""
    return CG.charge_sessions(tables.charge_log(spark, base_dir), gap_ms)


def charge_warning_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training examples from the charge log: features of each snapshot, and whether a charge warning follows within the hour."""
    return CG.charge_warning_examples(tables.charge_log(spark, base_dir))


def pack_with_bms(spark: SparkSession, base_dir: str, max_age_ms: int = MAX_AGE_MS) -> DataFrame:
    """Cell imbalance of every pack snapshot beside the charge state and current its management device last reported."""
    nested = tables.readings(spark, base_dir)
    spread = W.cell_spread(W.cell_voltages(R.flatten_readings(nested)))
    reports = R.flatten_readings(nested.filter(F.col("property_name").isin(P.BMS_PROPERTIES)))
    return P.pack_with_bms(spread, tables.station_layout(spark, base_dir), reports, max_age_ms)


def fault_precursors(spark: SparkSession, base_dir: str, window_ms: int = WINDOW_MS) -> DataFrame:
    """How often each fault had each warning on its station shortly before, and how often the warning led to it."""
    alarms = tables.readings(spark, base_dir).filter(F.col("remark").isin(C.REMARK_WARN, C.REMARK_FAULT))
    return PC.fault_precursors(R.flatten_readings(alarms), window_ms)


def battery_passport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every battery pack's record from all sources, as owners and regulators ask for it."""
    voltages = W.cell_voltages(R.flatten_readings(tables.readings(spark, base_dir)))
    return P.battery_passport(tables.station_layout(spark, base_dir), tables.charge_log(spark, base_dir), tables.pack_currents(spark, base_dir), voltages)


def cell_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Battery cells whose voltage drifts away from the rest of their pack, and since when."""
    return CG.cell_drift(tables.charge_log(spark, base_dir))


# Expected-result SQL (DuckDB), by comparing every pair of rows.

_SNAPSHOTS_SQL = """
SELECT * FROM charge_log QUALIFY row_number() OVER (PARTITION BY pack_id, ts ORDER BY log_id DESC) = 1
"""

CHARGE_SESSIONS_SQL = f"""
WITH s AS ({_SNAPSHOTS_SQL}),
n AS (SELECT *, lag(ts) OVER w AS before, lead(ts) OVER w AS after FROM s WINDOW w AS (PARTITION BY pack_id ORDER BY ts)),
m AS (SELECT *, sum(CASE WHEN ts - before <= 900000 THEN 0 ELSE 1 END) OVER (PARTITION BY pack_id ORDER BY ts) AS session FROM n),
names AS (SELECT pack_id, session, list_sort(list(DISTINCT name)) AS warnings
          FROM (SELECT pack_id, session, unnest(warnings) AS name FROM m) WHERE name IS NOT NULL GROUP BY ALL)
SELECT m.pack_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS snapshots,
       sum(CASE WHEN after - ts <= 900000 THEN coalesce("current", 0) * (after - ts) / 3600000.0 ELSE 0 END) AS charge_ah,
       max(list_max(list_filter(cell_volts, lambda x: x IS NOT NULL AND NOT isnan(x)))) AS v_max,
       max(list_max(list_filter(cell_temps, lambda x: x IS NOT NULL AND NOT isnan(x)))) AS t_max,
       coalesce(any_value(names.warnings), []) AS warnings
FROM m LEFT JOIN names ON names.pack_id = m.pack_id AND names.session = m.session GROUP BY m.pack_id, m.session
"""

CHARGE_WARNING_EXAMPLES_SQL = f"""
WITH s AS (
  SELECT log_id, pack_id, ts, "current",
         list_max(list_filter(cell_volts, lambda x: x IS NOT NULL AND NOT isnan(x))) AS v_max,
         list_min(list_filter(cell_volts, lambda x: x IS NOT NULL AND NOT isnan(x))) AS v_min,
         list_max(list_filter(cell_temps, lambda x: x IS NOT NULL AND NOT isnan(x))) AS t_max,
         coalesce(list_has_any(warnings, ['over_volt', 'over_curr', 'over_temp']), false) AS warned
  FROM ({_SNAPSHOTS_SQL})),
earlier AS (
  SELECT a.log_id, b.v_max, b.t_max FROM s a JOIN s b ON a.pack_id = b.pack_id AND a.ts - b.ts BETWEEN 900000 AND 1800000
  QUALIFY row_number() OVER (PARTITION BY a.log_id ORDER BY b.ts DESC) = 1),
follows AS (SELECT DISTINCT a.log_id FROM s a JOIN s b ON a.pack_id = b.pack_id AND b.ts > a.ts AND b.ts - a.ts <= 3600000 AND b.warned)
SELECT log_id, pack_id, ts, "current", s.v_max, v_min, s.t_max, s.v_max - e.v_max AS v_rise, s.t_max - e.t_max AS t_rise, warned,
       CASE WHEN log_id IN (SELECT log_id FROM follows) THEN true
            WHEN ts + 3600000 > (SELECT max(ts) FROM charge_log) THEN NULL ELSE false END AS label
FROM s LEFT JOIN earlier e USING (log_id)
"""

_NUMBER_SQL = r"""CASE WHEN regexp_matches(field_value, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN try_cast(field_value AS DOUBLE) END"""


def _reported_sql(name: str) -> str:
    return f"""(SELECT p.station_id, p.equipment_id, p.ts, {_NUMBER_SQL} AS {name}
      FROM packs p JOIN flat r ON r.equipment_id = p.bms_id AND r.field_name = '{name}' AND p.ts - r.ts BETWEEN 0 AND {MAX_AGE_MS}
      QUALIFY row_number() OVER (PARTITION BY p.station_id, p.equipment_id, p.ts ORDER BY r.ts DESC, r.seq DESC) = 1)"""


PACK_WITH_BMS_SQL = f"""
WITH flat AS MATERIALIZED (SELECT * FROM ({FLAT_READINGS_SQL}) WHERE lower(remark) NOT IN ('warn', 'fault') AND field_name IN ('soc', 'curr_total')),
spread AS ({CELL_SPREAD_SQL}),
place AS (SELECT pack_id, bms_id FROM station_layout QUALIFY row_number() OVER (PARTITION BY pack_id ORDER BY slot_id DESC) = 1),
packs AS MATERIALIZED (SELECT s.*, bms_id FROM spread s LEFT JOIN place ON pack_id = equipment_id)
SELECT station_id, equipment_id, ts, v_min, v_max, spread, bms_id, soc, curr_total
FROM packs LEFT JOIN {_reported_sql("soc")} USING (station_id, equipment_id, ts) LEFT JOIN {_reported_sql("curr_total")} USING (station_id, equipment_id, ts)
"""

FAULT_PRECURSORS_SQL = f"""
WITH a AS (SELECT a.*, r.remark FROM ({ALARM_RECORDS_SQL}) a JOIN readings r USING (seq) WHERE alarm_level <> '0'),
f AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT station_id, equipment_type, equipment_id, alarm_name, ts FROM a WHERE remark = 'fault')),
w AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT station_id, equipment_type, equipment_id, alarm_name, ts FROM a WHERE remark = 'warn'))
SELECT f.alarm_name AS fault_name, w.alarm_name AS warning_name, (SELECT count(*) FROM f g WHERE g.alarm_name = f.alarm_name) AS faults,
       count(DISTINCT f.id) AS preceded, (SELECT count(*) FROM w v WHERE v.alarm_name = w.alarm_name) AS warnings, count(DISTINCT w.id) AS followed
FROM f JOIN w ON f.station_id = w.station_id AND w.ts < f.ts AND f.ts - w.ts <= {WINDOW_MS} GROUP BY f.alarm_name, w.alarm_name
"""

CELL_DRIFT_SQL = f"""
WITH v AS (
  SELECT pack_id, ts, unnest(range(1, len(cell_volts) + 1)) AS cell, unnest(cell_volts) AS volt FROM ({_SNAPSHOTS_SQL})),
m AS (SELECT pack_id, ts, CAST(cell AS INTEGER) AS cell, CAST(round(volt * 1000) AS BIGINT) AS mv FROM v WHERE volt BETWEEN 0 AND 10),
middle AS (SELECT pack_id, ts, list_sort(list(mv))[CAST(ceil(count(*) / 2) AS BIGINT)] AS mid FROM m GROUP BY pack_id, ts),
o AS (SELECT m.*, mv - mid AS off, row_number() OVER (PARTITION BY pack_id, cell ORDER BY ts) AS n FROM m JOIN middle USING (pack_id, ts)),
usual AS (SELECT pack_id, cell, list_sort(list(off))[CAST(ceil(count(*) / 2) AS BIGINT)] AS usual_mv FROM o WHERE n <= 24 GROUP BY pack_id, cell),
s AS (SELECT o.*, usual_mv, direction, CASE direction WHEN 'up' THEN off - usual_mv ELSE usual_mv - off END - 5 AS step
      FROM o JOIN usual USING (pack_id, cell), (VALUES ('up'), ('down')) d(direction) WHERE n > 24),
sums AS (SELECT a.pack_id, a.cell, a.direction, a.ts, a.usual_mv, a.off, sum(a.step) OVER w AS total FROM s a
         WINDOW w AS (PARTITION BY pack_id, cell, direction ORDER BY ts)),
levels AS (SELECT *, total - least(0, min(total) OVER (PARTITION BY pack_id, cell, direction ORDER BY ts)) AS level FROM sums)
SELECT pack_id, cell, direction, ts, CAST(usual_mv AS BIGINT) AS usual_mv, off AS offset_mv FROM levels WHERE level > 100
QUALIFY row_number() OVER (PARTITION BY pack_id, cell, direction ORDER BY ts) = 1
"""

BATTERY_PASSPORT_SQL = f"""
WITH s AS MATERIALIZED ({CHARGE_SESSIONS_SQL}), c AS MATERIALIZED ({CELL_VOLTAGES_SQL}),
v AS (SELECT equipment_id AS pack_id, voltage AS v FROM c UNION ALL SELECT pack_id, unnest(cell_volts) FROM ({_SNAPSHOTS_SQL})),
place AS (SELECT * FROM station_layout QUALIFY row_number() OVER (PARTITION BY pack_id ORDER BY slot_id DESC) = 1)
SELECT p.pack_id, station_id, cab, stack, "cluster", pack,
       (SELECT sum(greatest(value, 0)) / 60000.0 FROM pack_currents WHERE series_id = p.pack_id AND value IS NOT NULL) AS charged_ah,
       (SELECT sum(greatest(-value, 0)) / 60000.0 FROM pack_currents WHERE series_id = p.pack_id AND value IS NOT NULL) AS discharged_ah,
       (SELECT count(*) FROM s WHERE s.pack_id = p.pack_id) AS sessions,
       (SELECT min(v) FROM v WHERE v.pack_id = p.pack_id AND NOT isnan(v)) AS v_min,
       (SELECT max(v) FROM v WHERE v.pack_id = p.pack_id AND NOT isnan(v)) AS v_max,
       (SELECT max(t_max) FROM s WHERE s.pack_id = p.pack_id) AS t_max,
       coalesce((SELECT list_sort(list_distinct(flatten(list(warnings)))) FROM s WHERE s.pack_id = p.pack_id), []) AS warnings
FROM (SELECT pack_id FROM station_layout UNION SELECT pack_id FROM charge_log UNION SELECT equipment_id FROM c) p
LEFT JOIN place ON place.pack_id = p.pack_id WHERE p.pack_id <> ''
"""
