"""Each job with expected-result SQL returns exactly the rows of that SQL."""

import pytest

from compare import data_dir, duck, rows_of_duck, rows_of_spark, same_rows
from essflow.plans import pack_jobs as PJ
from essflow.plans import readings_jobs as RJ
from essflow.plans import series_jobs as SJ
from essflow.plans import topic_jobs as TJ

CASES = [
    (RJ.flatten_readings, RJ.FLAT_READINGS_SQL),
    (RJ.select_value, RJ.SELECT_VALUE_SQL),
    (RJ.split_alarm_detail, RJ.SPLIT_ALARM_DETAIL_SQL),
    (RJ.split_cell, RJ.SPLIT_CELL_SQL),
    (RJ.filter_meter, RJ.FILTER_METER_SQL),
    (RJ.warn_levels, RJ.WARN_LEVELS_SQL),
    (RJ.fault_levels, RJ.FAULT_LEVELS_SQL),
    (RJ.alarm_records, RJ.ALARM_RECORDS_SQL),
    (RJ.alarm_counts_daily, RJ.ALARM_COUNTS_DAILY_SQL),
    (RJ.alarm_transitions, RJ.ALARM_TRANSITIONS_SQL),
    (RJ.alarm_episodes, RJ.ALARM_EPISODES_SQL),
    (RJ.active_alarm_board, RJ.ACTIVE_ALARM_BOARD_SQL),
    (RJ.top_fault_codes, RJ.TOP_FAULT_CODES_SQL),
    (RJ.top_alarm_devices, RJ.TOP_ALARM_DEVICES_SQL),
    (RJ.latest_channel, RJ.LATEST_CHANNEL_SQL),
    (RJ.channel_history, RJ.CHANNEL_HISTORY_SQL),
    (RJ.meter_daily_energy, RJ.METER_DAILY_ENERGY_SQL),
    (RJ.silent_devices, RJ.SILENT_DEVICES_SQL),
    (RJ.reporting_gaps, RJ.REPORTING_GAPS_SQL),
    (RJ.late_readings, RJ.LATE_READINGS_SQL),
    (RJ.top_stations, RJ.TOP_STATIONS_SQL),
    (RJ.validate_readings, RJ.VALIDATE_READINGS_SQL),
    (RJ.readings_dedup, RJ.READINGS_DEDUP_SQL),
    (RJ.property_catalog, RJ.PROPERTY_CATALOG_SQL),
    (RJ.device_latest_state, RJ.DEVICE_LATEST_STATE_SQL),
    (RJ.hourly_rollup, RJ.HOURLY_ROLLUP_SQL),
    (RJ.cell_voltages, RJ.CELL_VOLTAGES_SQL),
    (RJ.cell_spread, RJ.CELL_SPREAD_SQL),
    (RJ.station_daily_report, RJ.STATION_DAILY_REPORT_SQL),
    (TJ.partition_summary, TJ.PARTITION_SUMMARY_SQL),
    (TJ.redelivered_records, TJ.REDELIVERED_RECORDS_SQL),
    (SJ.shortest_run, SJ.SHORTEST_RUN_SQL),
    (SJ.sorted_squares, SJ.SORTED_SQUARES_SQL),
    (SJ.energy_daily_totals, SJ.ENERGY_DAILY_TOTALS_SQL),
    (SJ.pack_charge_daily, SJ.PACK_CHARGE_DAILY_SQL),
    (SJ.fleet_twins, SJ.FLEET_TWINS_SQL),
    (PJ.charge_sessions, PJ.CHARGE_SESSIONS_SQL),
    (PJ.charge_warning_examples, PJ.CHARGE_WARNING_EXAMPLES_SQL),
    (PJ.pack_with_bms, PJ.PACK_WITH_BMS_SQL),
    (PJ.fault_precursors, PJ.FAULT_PRECURSORS_SQL),
    (PJ.cell_drift, PJ.CELL_DRIFT_SQL),
    (PJ.battery_passport, PJ.BATTERY_PASSPORT_SQL),
    (RJ.aligned_measurements, RJ.ALIGNED_MEASUREMENTS_SQL),
    (RJ.device_availability, RJ.DEVICE_AVAILABILITY_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, tables, job, sql):
    base = data_dir(tables)
    ok, diff = same_rows(rows_of_spark(job(spark, base)), rows_of_duck(duck(base), sql))
    assert ok, diff
