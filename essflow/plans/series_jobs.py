"""Batch jobs over the per-device series tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from essflow.operators import cycles, twins
from essflow.operators import series as S
from essflow.sources import tables

# Energy target of the shortest-run job, in Wh.
ENERGY_TARGET_WH = 5000


def shortest_run(spark: SparkSession, base_dir: str, target: int = ENERGY_TARGET_WH) -> DataFrame:
    """Per energy series, the fewest consecutive intervals reaching the target energy."""
    return S.shortest_run(tables.energy_intervals(spark, base_dir), target)


def sorted_squares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per current series, squared samples ranked ascending."""
    return S.sorted_squares(tables.pack_currents(spark, base_dir))


def energy_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per energy series and day of the week, total energy and interval counts."""
    return S.energy_daily_totals(tables.energy_intervals(spark, base_dir))


def pack_charge_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pack current series and day, charge, discharge and peak currents."""
    return S.pack_charge_daily(tables.pack_currents(spark, base_dir))


def pack_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pack current series and depth in whole Ah, its full and half charge cycles."""
    return cycles.pack_cycles(tables.pack_currents(spark, base_dir))


def fleet_twins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per energy series, the five others with the most similar daily load."""
    return twins.fleet_twins(tables.energy_intervals(spark, base_dir))


# Expected-result SQL (DuckDB, over views ``energy_intervals`` and ``pack_currents``), by brute force.

SHORTEST_RUN_SQL = f"""
WITH v AS (SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY seq) AS i,
                  sum(value) OVER (PARTITION BY series_id ORDER BY seq) AS p
           FROM energy_intervals WHERE value IS NOT NULL),
prefix AS (SELECT series_id, i, p FROM v UNION ALL SELECT DISTINCT series_id, 0, 0 FROM v),
runs AS (SELECT b.series_id, b.i - a.i AS len
         FROM v b JOIN prefix a ON a.series_id = b.series_id AND a.i < b.i AND b.p - a.p >= {ENERGY_TARGET_WH})
SELECT s.series_id, CAST(coalesce(min(len), 0) AS BIGINT) AS min_len
FROM (SELECT DISTINCT series_id FROM v) s LEFT JOIN runs USING (series_id) GROUP BY 1
"""

SORTED_SQUARES_SQL = """
SELECT series_id,
       row_number() OVER (PARTITION BY series_id ORDER BY CAST(value AS HUGEINT) * value, seq) AS rank,
       seq, CAST(CAST(value AS HUGEINT) * value AS BIGINT) AS square
FROM pack_currents WHERE value IS NOT NULL
"""

ENERGY_DAILY_TOTALS_SQL = """
SELECT series_id, CAST(floor(seq / 288) AS INTEGER) AS day, CAST(sum(value) AS BIGINT) AS energy_wh,
       count(value) AS intervals, count(*) FILTER (WHERE value = 0) AS zero_intervals
FROM energy_intervals GROUP BY 1, 2
"""

PACK_CHARGE_DAILY_SQL = """
SELECT series_id, CAST(floor(seq / 1440) AS INTEGER) AS day, count(*) AS samples,
       coalesce(sum(value) FILTER (WHERE value > 0), 0) / 60.0 AS charge_mah,
       coalesce(sum(-value) FILTER (WHERE value < 0), 0) / 60.0 AS discharge_mah,
       max(value) FILTER (WHERE value > 0) AS peak_charge_ma,
       max(-value) FILTER (WHERE value < 0) AS peak_discharge_ma
FROM pack_currents WHERE value IS NOT NULL GROUP BY 1, 2
"""

FLEET_TWINS_SQL = """
WITH hours AS (SELECT series_id, (seq % 288) // 12 AS hour, avg(value) AS mean FROM energy_intervals WHERE value IS NOT NULL GROUP BY ALL),
profiles AS (SELECT series_id FROM hours GROUP BY 1 HAVING count(*) = 24 AND min(mean) < max(mean)),
pairs AS (SELECT a.series_id, b.series_id AS peer_id, round(corr(a.mean, b.mean), 10) AS similarity
          FROM hours a JOIN hours b ON a.hour = b.hour AND a.series_id <> b.series_id
          WHERE a.series_id IN (FROM profiles) AND b.series_id IN (FROM profiles) GROUP BY ALL)
FROM pairs QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY similarity DESC, peer_id) <= 5
"""
