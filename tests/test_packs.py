"""Jobs on battery packs across midnight and chunk borders, compared with SQL that looks at every pair of rows."""

import random
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import reading, readings_df
from compare import duck, rows_of_duck, rows_of_spark, same_rows
from essflow import schemas
from essflow.operators import bundles as B
from essflow.operators import charging as CG
from essflow.operators import packs as P
from essflow.operators import readings as R
from essflow.operators import wide as W
from essflow.plans import pack_jobs as PJ

DAY = 86_400_000


def _made_up_log(folder, seed=5):
    """Three days of snapshots of two packs, many around midnight, with repeated times and missing values."""
    draw = random.Random(seed)
    rows = []
    for log_id in range(400):
        ts = draw.choice([1, 2, 3]) * DAY + draw.choice([-1, 1]) * 300_000 * draw.randrange(40)
        volts = draw.choice([None, [], [3.1, None, float("nan")], [3.2, 3.4], [3.5]])
        warnings = draw.choice([None, [], ["over_volt", None], ["Over_volt"], ["over_temp", "fan"]]) if draw.random() < 0.2 else []
        rows.append((log_id, draw.choice("ab"), ts, draw.choice([None, 10.0, 20.0]), volts, volts, warnings))
    names = schemas.CHARGE_LOG.fieldNames()
    types = [pa.int64(), pa.string(), pa.int64(), pa.float64(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.list_(pa.string())]
    pq.write_table(pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names), f"{folder}/charge_log.parquet")


def test_charging_across_midnight(spark, tmp_path):
    _made_up_log(tmp_path)
    for job, sql in [(PJ.charge_sessions, PJ.CHARGE_SESSIONS_SQL), (PJ.charge_warning_examples, PJ.CHARGE_WARNING_EXAMPLES_SQL)]:
        ok, diff = same_rows(rows_of_spark(job(spark, str(tmp_path))), rows_of_duck(duck(str(tmp_path)), sql))
        assert ok, diff
    sessions = PJ.charge_sessions(spark, str(tmp_path))
    assert sessions.filter(F.floor(F.col("start_ts") / DAY) < F.floor(F.col("end_ts") / DAY)).count() > 0


def test_no_charge_log_gives_no_examples(spark, tmp_path):
    spark.createDataFrame([], schemas.CHARGE_LOG).write.parquet(f"{tmp_path}/charge_log.parquet")
    assert PJ.charge_warning_examples(spark, str(tmp_path)).count() == PJ.charge_sessions(spark, str(tmp_path)).count() == 0


def test_reports_count_up_to_their_greatest_age(spark):
    packs = [reading(seq, etype="cell", eid="pack", ts=ts, name=f"volt{seq % 2}", analog=3.0 + seq % 2)
             for ts in (1000, 1999, 2000, 2001, 3100) for seq in (2 * ts, 2 * ts + 1)]
    reports = [reading(1, eid="b", ts=1000, name="soc", analog=50.0), reading(3, eid="b", ts=1000, name="soc", analog=51.0),
               reading(4, eid="b", ts=2001, name="curr_total", kind=3, literal="none")]
    flat = R.flatten_readings(readings_df(spark, packs + reports))
    layout = spark.createDataFrame([(1, "s1", "1", "1", "1", "1", "pack", "a"), (2, "s1", "1", "1", "1", "2", "pack", "b")], schemas.STATION_LAYOUT)
    found = P.pack_with_bms(W.cell_spread(W.cell_voltages(flat)), layout, flat, max_age_ms=1000)
    assert {r.ts: (r.bms_id, r.soc, r.curr_total) for r in found.collect()} == {
        1000: ("b", 51.0, None), 1999: ("b", 51.0, None), 2000: ("b", 51.0, None), 2001: ("b", None, None), 3100: ("b", None, None)}


def test_drifting_cells_are_found_and_steady_ones_are_not(spark):
    draw = random.Random(1)
    rows = []
    for i in range(600):
        # Made-up voltages: the second cell rises by 1 mV every five snapshots after the 300th, the third falls for a while and recovers.
        volts = [3.3, 3.302, 3.299, 3.301, 3.3]
        volts[1] += max(0, i - 300) // 5 / 1000
        volts[2] -= 0.03 if 100 <= i < 103 else 0
        rows.append((i, "p", i * 3_000_000, 1.0, [v + draw.choice([-0.001, 0, 0.001]) for v in volts], [], []))
    log = spark.createDataFrame(rows, schemas.CHARGE_LOG)
    want = {}
    offsets = {}
    for r in CG.cell_offsets(log).orderBy("ts").collect():
        offsets.setdefault(r.cell, []).append((r.ts, r.offset_mv))
    for limit in (60, 100):
        for cell, seen in offsets.items():
            usual = sorted(o for _, o in seen[:24])[11]
            for direction, sign in (("up", 1), ("down", -1)):
                level = 0
                for ts, offset in seen[24:]:
                    level = max(0, level + sign * (offset - usual) - 5)
                    if level > limit:
                        want[limit, cell, direction] = (ts, usual, offset)
                        break
        got = {(limit, r.cell, r.direction): (r.ts, r.usual_mv, r.offset_mv) for r in CG.cell_drift(log, limit_mv=limit).collect()}
        assert got == {k: v for k, v in want.items() if k[0] == limit}
    assert {k[1:] for k in want if k[0] == 100} == {(2, "up")} and (60, 3, "down") in want


def _bundles(hours, min_hours):
    """Every set of names that occurs together, counted one by one."""
    places = {}
    for (station, hour), names in hours.items():
        for size in range(2, len(names) + 1):
            for names_of in combinations(sorted(names), size):
                places.setdefault(names_of, []).append(station)
    often = {names: (len(at), len(set(at))) for names, at in places.items() if len(at) >= min_hours}
    return {(names, *n) for names, n in often.items() if not any(set(names) < set(other) and n[0] == m[0] for other, m in often.items())}


@pytest.mark.parametrize("min_hours", [2, 5, 1000])
def test_bundles_equal_a_plain_count(spark, min_hours):
    # Made-up alarms: two planted bundles among others that occur by chance.
    draw = random.Random(3)
    hours = {}
    for station in "abc":
        for hour in range(-5, 30):
            names = set(draw.sample(["fan", "door", "fire", "volt"], draw.randrange(3)))
            hours[station, hour] = names | ({"pump", "valve", "flow"} if hour % 4 == 0 else set()) | ({"net", "gps"} if station == "a" else set())
    rows = [(station, hour * 3_600_000 + draw.randrange(3_600_000), name, draw.choice("12")) for (station, hour), names in hours.items() for name in names for _ in range(2)]
    rows += [("a", 0, "quiet", "0"), ("a", 0, "quiet too", None)]
    records = spark.createDataFrame(rows, "station_id string, ts long, alarm_name string, alarm_level string")
    got = {(tuple(r.alarms), r.hours, r.stations) for r in B.alarm_bundles(records, min_hours).collect()}
    assert got == _bundles(hours, min_hours)
    assert B.alarm_bundles(records.limit(0), min_hours).count() == 0
