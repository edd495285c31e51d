"""Wide rows, sketches and statistics checked against brute force over whole tables."""

import math
from collections import defaultdict

import pytest

from compare import data_dir, rows_of_spark, same_rows
from essflow.plans import readings_jobs as RJ
from essflow.plans import write_jobs as WJ


def _flat(spark, base):
    return [r.asDict() for r in RJ.flatten_readings(spark, base).collect()]


def _strip(name):
    i = len(name)
    while i > 0 and name[i - 1] in "0123456789":
        i -= 1
    return name[:i]


def brute_wide(flat):
    groups = defaultdict(dict)
    for r in flat:
        if r["remark"].lower() in ("warn", "fault"):
            continue
        s, t, e, ts = r["station_id"], r["equipment_type"], r["equipment_id"], r["ts"]
        targets = []
        if t == "cell":
            targets.append((("cell", f"cell_info_{s}_{e}", "cell", ts, s, "cell", e), _strip(r["field_name"])))
        else:
            targets.append((("equipment", f"{t}_{s}_{e}", t, ts, s, t, e), r["field_name"]))
            if r["remark"] == "em":
                targets.append((("meter", f"em_{s}_{e}_{t}", None, ts, s, t, e), r["field_name"]))
        for key, name in targets:
            cur = groups[key].get(name)
            if cur is None or r["seq"] > cur[0]:
                groups[key][name] = (r["seq"], r["field_value"])
    return [key + (tuple(sorted((n, v[1]) for n, v in m.items())),) for key, m in groups.items()]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_wide_rows_match_brute_force(spark, tables):
    base = data_dir(tables)
    expected = brute_wide(_flat(spark, base))
    ok, diff = same_rows(rows_of_spark(RJ.wide_rows(spark, base)), expected)
    assert ok, diff
    fam = {"meter": RJ.meter_rows, "equipment": RJ.equipment_rows, "cell": RJ.cell_rows}
    for name, job in fam.items():
        ok, diff = same_rows(rows_of_spark(job(spark, base)), [e for e in expected if e[0] == name])
        assert ok, (name, diff)


def test_equipment_columns(spark):
    base = data_dir("odd")
    names = ["p_active", "q_reactive", "volt_ab", "volt_bc", "volt_ca", "curr_a", "freq", "run_state", "mode"]
    expected = [(w[4], w[6], w[3]) + tuple(dict(w[7]).get(n) for n in names)
                for w in brute_wide(_flat(spark, base)) if w[0] == "equipment" and w[5] == "pcs"]
    ok, diff = same_rows(rows_of_spark(RJ.equipment_columns(spark, base)), expected)
    assert ok, diff


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_devices_within_bound(spark, tables):
    base = data_dir(tables)
    exact = defaultdict(set)
    for r in _flat(spark, base):
        exact[(r["station_id"], r["ts"] // 86_400_000)].add((r["equipment_type"], r["equipment_id"]))
    got = RJ.approx_devices_daily(spark, base).collect()
    assert len(got) == len(exact)
    import datetime

    epoch = datetime.date(1970, 1, 1)
    for r in got:
        n = len(exact[(r.station_id, (r.day - epoch).days)])
        assert (r.devices == n) if n <= 100 else abs(r.devices - n) <= 0.05 * n


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = 0.01 * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(rk - target) <= tol + 1e-9 for rk in ranks) or (
        ranks and min(ranks) - tol <= target <= max(ranks) + tol
    )


def test_property_quantiles_rank_bound(spark):
    base = data_dir("sf0.01")
    groups = defaultdict(list)
    for r in RJ._nested(spark, base).filter("value_kind = 1").collect():
        e = r.equip_info
        groups[((e.equipment_type if e and e.equipment_type is not None else ""), r.property_name or "")].append(
            r.analog if r.analog is not None else 0.0)
    got = RJ.property_quantiles(spark, base).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.equipment_type, r.field_name)]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, q, v), (r, q)


def test_property_outliers_match_brute_force(spark):
    base = data_dir("odd")
    groups = defaultdict(list)
    for r in RJ._nested(spark, base).filter("value_kind = 1").collect():
        e = r.equip_info
        key = ((e.equipment_type if e and e.equipment_type is not None else ""), r.property_name or "")
        groups[key].append((r.seq, r.analog if r.analog is not None else 0.0))
    expected = []
    for key, rows in groups.items():
        vals = [v for _, v in rows]
        mean = sum(vals) / len(vals)
        dev = math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals))
        for seq, v in rows:
            if dev > 0 and abs(v - mean) > 4 * dev:
                expected.append((seq, key[0], key[1], v, round((v - mean) / dev, 9)))
    ok, diff = same_rows(rows_of_spark(RJ.property_outliers(spark, base)), expected)
    assert ok, diff


def test_write_routed_reads_back_every_family(spark):
    base = data_dir("sf0.001")
    routed = WJ.write_routed(spark, base)
    counts = {r.family: r["count"] for r in routed.groupBy("family").count().collect()}
    assert counts == {
        "alarm": RJ.alarm_records(spark, base).count(),
        "meter": RJ.meter_rows(spark, base).count(),
        "equipment": RJ.equipment_rows(spark, base).count(),
        "cell": RJ.cell_rows(spark, base).count(),
        "channel": RJ.latest_channel(spark, base).count(),
    }
    alarms = routed.filter("family = 'alarm'").select(
        "table_name", "ts", "station_id", "equipment_type", "equipment_id", "terminal_id", "alarm_name", "alarm_level")
    expected = RJ.alarm_records(spark, base).select(*alarms.columns)
    ok, diff = same_rows(rows_of_spark(alarms), rows_of_spark(expected))
    assert ok, diff
    assert routed.filter("family = 'channel'").filter("equipment_type IS NOT NULL OR fields IS NOT NULL").count() == 0


def test_device_tables_counts(spark):
    base = data_dir("sf0.001")
    cat = {(r.family, r.table_name): r for r in WJ.device_tables(spark, base).collect()}
    wide = RJ.wide_rows(spark, base).collect()
    per = defaultdict(list)
    for w in wide:
        per[(w.family, w.table_name)].append(w)
    for key, rows in per.items():
        assert cat[key].records == len(rows)
        assert cat[key].first_ts == min(r.ts for r in rows)
        assert cat[key].devices == len({(r.station_id, r.equipment_type, r.equipment_id) for r in rows})
