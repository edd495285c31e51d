"""Hand-worked cases for each branch of the reading rules."""

import pytest

from builders import flat_df, flat_row, reading, readings_df
from essflow.operators import alarms as A
from essflow.operators import channels as CH
from essflow.operators import readings as R
from essflow.operators import series as S
from essflow.operators import wide as W


def test_select_value_by_kind(spark):
    rows = [
        reading(1, kind=1, analog=3.25, digital=7, literal="run"),
        reading(2, kind=1, analog=1.0, digital=7, literal="run"),
        reading(3, kind=2, analog=3.25, digital=7, literal="run"),
        reading(4, kind=3, analog=3.25, digital=7, literal=" Run "),
        reading(5, kind=0, analog=3.25, digital=7, literal="run"),
        reading(6, kind=None, analog=3.25),
        reading(7, kind=1, analog=None),
        reading(8, kind=2, digital=None),
        reading(9, kind=3, literal=None),
        reading(10, kind=1, analog=1e7),
        reading(11, kind=1, analog=1e-4),
        reading(12, kind=1, analog=-12.5),
    ]
    got = {r.seq: r.field_value for r in R.select_value(readings_df(spark, rows)).collect()}
    assert got == {1: "3.25", 2: "1.0", 3: "7", 4: " Run ", 5: None, 6: None, 7: "0.0", 8: "0", 9: "",
                   10: "1.0E7", 11: "1.0E-4", 12: "-12.5"}


def test_flatten_fills_wire_defaults(spark):
    rows = [reading(1, station=..., channel=None, ts=None, name=None, remark=None, kind=2, digital=5)]
    (r,) = R.flatten_readings(readings_df(spark, rows)).collect()
    assert (r.station_id, r.equipment_type, r.terminal_id, r.ts, r.field_name, r.remark) == ("", "", "", 0, "", "")
    assert (r.server_ip, r.server_port, r.client_ip, r.client_port) == ("", 0, "", 0)
    assert r.field_value == "5"


ALARM_CASES = [
    # remark, name, value, route, alarm_name, alarm_level
    ("warn", "over_volt_3", "1", "alarm", "over_volt", "1"),
    ("warn", "over_volt_2", "1", "alarm", "over_volt", "2"),
    ("warn", "over_volt_1", "1", "alarm", "over_volt", "3"),
    ("warn", "over_volt_1", "0", "alarm", "over_volt", "0"),
    ("warn", "over_volt_1", "1.0", "alarm", "over_volt", "0"),
    ("warn", "over_volt_1", None, "alarm", "over_volt", "0"),
    ("warn", "over_volt_13", "1", "alarm", "over_volt", "0"),
    ("warn", "over_temp", "1", "alarm", "over", "0"),
    ("warn", "smoke", "1", "alarm", "smoke", "0"),
    ("warn", "_3", "1", "alarm", "", "1"),
    ("warn", "", "1", "alarm", "", "0"),
    ("fault", "fan_2", "E17", "alarm", "fan_2", "E17"),
    ("fault", "fan_2", None, "alarm", "fan_2", None),
    ("WARN", "over_volt_1", "1", "alarm", "", "0"),
    ("Fault", "dc_fault", "E1", "alarm", "", "0"),
    (" warn", "over_volt_1", "1", "detail", None, None),
    ("em", "energy", "5.0", "detail", None, None),
    ("", "volt", "3.2", "detail", None, None),
]


def test_alarm_grading(spark):
    flat = flat_df(spark, [flat_row(i, remark=c[0], name=c[1], value=c[2]) for i, c in enumerate(ALARM_CASES)])
    records = {r.seq: r for r in A.alarm_records(flat).collect()}
    for i, (_, _, _, route, name, level) in enumerate(ALARM_CASES):
        if route == "detail":
            assert i not in records
        else:
            assert (records[i].alarm_name, records[i].alarm_level) == (name, level), ALARM_CASES[i]
            assert records[i].table_name == "warn_s1_e1_bms"
    assert R.details(flat).count() == sum(c[3] == "detail" for c in ALARM_CASES)


def test_alarm_transitions_and_episodes(spark):
    # One device and alarm; levels in device-time order with a replay and a null level.
    levels = [("1", 1000), ("1", 2000), ("0", 3000), ("2", 4000), (None, 5000), (None, 6000), ("3", 7000)]
    rows = [flat_row(i + 1, remark="fault", name="dc", value=v, ts=t) for i, (v, t) in enumerate(levels)]
    recs = A.alarm_records(flat_df(spark, rows))
    trans = sorted((r.seq, r.prev_level, r.alarm_level) for r in A.alarm_transitions(recs).collect())
    assert trans == [(1, None, "1"), (3, "1", "0"), (4, "0", "2"), (5, "2", None), (7, None, "3")]
    eps = sorted((r.start_seq, r.start_ts, r.end_ts, r.records) for r in A.alarm_episodes(recs).collect())
    assert eps == [(1, 1000, 2000, 2), (4, 4000, 4000, 1), (7, 7000, 7000, 1)]


def test_wide_rows_examples(spark):
    rows = [
        flat_row(1, etype="pcs", eid="e1", ts=1000, name="power", value="10.0"),
        flat_row(2, etype="pcs", eid="e1", ts=1000, name="power", value="11.0"),
        flat_row(3, etype="pcs", eid="e1", ts=1000, name="state", value="run"),
        flat_row(4, etype="pcs", eid="e1", ts=1000, name="state", value=None),
        flat_row(5, etype="pcs", eid="e1", ts=2000, name="timestamp", value="7"),
        flat_row(6, etype="meter", eid="e2", ts=1000, name="energy1", value="5.0", remark="em"),
        flat_row(7, etype="meter", eid="e2", ts=1000, name="freq", value="50.0", remark="EM"),
        flat_row(8, etype="cell", eid="e3", ts=1000, name="volt2", value="3.2"),
        flat_row(9, etype="cell", eid="e3", ts=1000, name="volt1", value="3.3"),
        flat_row(10, etype="cell", eid="e3", ts=1000, name="temp_12", value="25.0", remark="em"),
        flat_row(11, etype="cell", eid="e3", ts=1000, name="1", value="1"),
        flat_row(12, etype="", eid="e4", ts=1000, name="soc", value="80"),
        flat_row(13, etype="pcs", eid="e1", ts=1000, name="alarm_bit_1", value="1", remark="warn"),
    ]
    got = sorted(
        (r.family, r.table_name, r.data_type, r.ts, tuple(sorted(r.fields.items())))
        for r in W.wide_rows(flat_df(spark, rows)).collect()
    )
    assert got == sorted([
        ("equipment", "pcs_s1_e1", "pcs", 1000, (("power", "11.0"), ("state", None))),
        ("equipment", "pcs_s1_e1", "pcs", 2000, (("timestamp", "7"),)),
        ("equipment", "meter_s1_e2", "meter", 1000, (("energy1", "5.0"), ("freq", "50.0"))),
        ("equipment", "_s1_e4", "", 1000, (("soc", "80"),)),
        ("meter", "em_s1_e2_meter", None, 1000, (("energy1", "5.0"),)),
        ("cell", "cell_info_s1_e3", "cell", 1000, (("", "1"), ("temp_", "25.0"), ("volt", "3.3"))),
    ])


def test_latest_channel_ties(spark):
    rows = [
        flat_row(1, station="s1", terminal="t1", ts=2000, client_port=40001),
        flat_row(2, station="s1", terminal="t2", ts=1000, client_port=40002),
        flat_row(3, station="s2", terminal="t3", ts=1000, client_port=40003),
        flat_row(4, station="s2", terminal="t4", ts=1000, client_port=40004),
        flat_row(5, station="s3", terminal="t5", ts=999, client_port=40005),
        flat_row(6, station="s3", terminal="t6", ts=1000, client_port=40006),
    ]
    got = sorted((r.station_id, r.table_name, r.client_port) for r in CH.latest_channel(flat_df(spark, rows)).collect())
    assert got == [("s1", "channel_info_t1", 40001), ("s2", "channel_info_t3", 40003), ("s3", "channel_info_t6", 40006)]


def _series(spark, values_by_id):
    rows = [(sid, i, v) for sid, vals in values_by_id.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "series_id STRING, seq BIGINT, value BIGINT")


def test_shortest_run_examples(spark):
    def run(data, target):
        return {r.series_id: r.min_len for r in S.shortest_run(_series(spark, data), target).collect()}

    assert run({"a": [2, 3, 1, 2, 4, 3]}, 7) == {"a": 2}
    assert run({"b": [1, 4, 4], "c": [3, 0, 0, 4], "d": [1, 1, 1], "e": [None, 5, None]}, 4) == {
        "b": 1, "c": 1, "d": 0, "e": 1}
    assert run({"c": [3, 0, 0, 4]}, 7) == {"c": 4}


def test_shortest_run_rejects_bad_input(spark):
    with pytest.raises(ValueError):
        S.shortest_run(_series(spark, {"a": [1]}), 0)
    with pytest.raises(Exception):
        S.shortest_run(_series(spark, {"a": [1, -2]}), 3).collect()


def test_sorted_squares_examples(spark):
    df = _series(spark, {"a": [-4, -1, 0, 3], "b": [-2, 2], "c": [46341, -1, 3, None]})
    got = {}
    for r in S.sorted_squares(df).orderBy("series_id", "rank").collect():
        got.setdefault(r.series_id, []).append(r.square)
    assert got == {"a": [0, 1, 9, 16], "b": [4, 4], "c": [1, 9, 2147488281]}


def test_shortest_run_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    data = {f"s{k}": [rnd.choice([None, 0, 1, 2, 5, 9]) for _ in range(rnd.randint(1, 25))] for k in range(40)}
    target = 11

    def brute(vals):
        v = [x for x in vals if x is not None]
        best = 0
        for i in range(len(v)):
            total = 0
            for j in range(i, len(v)):
                total += v[j]
                if total >= target:
                    best = j - i + 1 if best == 0 else min(best, j - i + 1)
                    break
        return best

    expected = {k: brute(v) for k, v in data.items() if any(x is not None for x in v)}
    got = {r.series_id: r.min_len for r in S.shortest_run(_series(spark, data), target).collect()}
    assert got == expected


def test_doubles_print_shortest(spark):
    from essflow.functions.columns import double_text

    cases = {
        1e23: "1.0E23",
        2.26797932753915e17: "2.26797932753915E17",
        4.289305879150052e18: "4.289305879150052E18",
        8.773833219672013e16: "8.773833219672013E16",
        0.30000000000000004: "0.30000000000000004",
        9999999.999999998: "9999999.999999998",
        1e7: "1.0E7",
        0.001: "0.001",
        1e-4: "1.0E-4",
        -12.5: "-12.5",
        3.432: "3.432",
        0.0: "0.0",
        123456789.0: "1.23456789E8",
    }
    df = spark.createDataFrame([(k,) for k in cases], "d double")
    got = {r.d: r.s for r in df.select("d", double_text(df["d"]).alias("s")).collect()}
    assert got == cases
