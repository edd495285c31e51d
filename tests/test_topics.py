"""Topic decoding, message expansion and rejects, checked against an independent reader."""

import pandas as pd
import pytest

import wire
from pyspark.sql import functions as F

from compare import data_dir, rows_of_spark, same_rows
from essflow.operators import feed as FD
from essflow.operators import messages as M
from essflow.plans import topic_jobs as TJ
from essflow.sinks.topic import write_topic_files
from essflow.sources.topic import read_topic_files

TABLES = ["sf0.001", "odd"]


def _feed(name, tables):
    return pd.read_parquet(f"{data_dir(tables)}/{name}.parquet")


def _seq(p, o):
    return (int(p) << 48) + int(o)


@pytest.mark.parametrize("tables", TABLES)
def test_decode_readings_and_rejects(spark, tables):
    feed = _feed("reading_feed", tables)
    good, bad = [], []
    for r in feed.itertuples():
        s = _seq(r.partition, r.offset)
        if r.value is None:
            bad.append((s, r.partition, r.offset, "null_value", None))
            continue
        try:
            e, ch, ts, prop, kind, analog, digital, literal, remark = wire.reading(bytes(r.value))
        except wire.Bad:
            bad.append((s, r.partition, r.offset, "undecodable", bytes(r.value)))
            continue
        good.append((s, r.partition, r.offset, e, ch, ts, prop, kind, round(analog, 9), digital, literal, remark))
    got = [row[:3] + row[4:] for row in rows_of_spark(TJ.decode_readings(spark, data_dir(tables)))]
    ok, diff = same_rows(got, good)
    assert ok, diff
    ok, diff = same_rows(rows_of_spark(TJ.feed_rejects(spark, data_dir(tables))), bad)
    assert ok, diff


def _messages(tables):
    out, bad = [], []
    for r in _feed("message_feed", tables).itertuples():
        s = _seq(r.partition, r.offset)
        if r.value is None:
            bad.append((s, r.partition, r.offset, None, None, "null_value"))
            continue
        try:
            out.append((s, r.partition, r.offset) + wire.message(bytes(r.value)))
        except wire.Bad:
            bad.append((s, r.partition, r.offset, None, None, "undecodable"))
    return out, bad


def _apply(msg, rule):
    """Expected outcome of one (message, rule) pair: ('ok', values) or ('bad', reason)."""
    payload = msg[8]
    kind, start, width, divisor = rule.value_kind, rule.start, rule.width, rule.divisor
    if (start < 1 or width < 1 or (kind in (1, 2) and width > 4)
            or (kind == 1 and (divisor is None or pd.isna(divisor) or divisor == 0)) or kind not in (1, 2, 3)):
        return "bad", "bad_rule"
    if start + width - 1 > len(payload):
        return "bad", "out_of_range"
    b = payload[start - 1:start - 1 + width]
    if kind == 3:
        try:
            return "ok", (None, None, b.decode("utf-8"))
        except UnicodeDecodeError:
            return "bad", "bad_text"
    n = int.from_bytes(b, "big")
    return "ok", ((round(n / divisor, 9), None, None) if kind == 1 else (None, n, None))


@pytest.mark.parametrize("tables", TABLES)
def test_expand_and_quarantine(spark, tables):
    msgs, bad = _messages(tables)
    rules = _feed("parse_rules", tables)
    expanded, rejects = [], list(bad)
    for m in msgs:
        for rule in rules[rules.rule_key == m[3]].itertuples():
            status, val = _apply(m, rule)
            if status == "bad":
                rejects.append((m[0], m[1], m[2], rule.rule_key, rule.property_name, val))
                continue
            remark = rule.remark if isinstance(rule.remark, str) else ""
            expanded.append((m[0], m[4], m[5], rule.equipment_type, rule.equipment_id, m[6], rule.property_name,
                             rule.value_kind) + val + (remark,) + m[7])
    base = data_dir(tables)
    ok, diff = same_rows(rows_of_spark(TJ.expand_messages(spark, base)), expanded)
    assert ok, diff
    ok, diff = same_rows(rows_of_spark(TJ.quarantine(spark, base)), rejects)
    assert ok, diff
    keys = set(rules.rule_key) | {m[3] for m in msgs}
    got = {r.rule_key: (r.messages, r.rules, r.readings, r.failures) for r in TJ.rule_coverage(spark, base).collect()}
    assert set(got) == keys
    seq_key = {m[0]: m[3] for m in msgs}
    for k in keys:
        assert got[k][0] == sum(m[3] == k for m in msgs)
        assert got[k][1] == int((rules.rule_key == k).sum())
        assert got[k][2] == sum(seq_key[e[0]] == k for e in expanded)
        assert got[k][3] == sum(r[3] == k for r in rejects)


def test_published_readings_decode_back(spark):
    base = data_dir("sf0.001")
    published = TJ.publish_readings(spark, base).collect()
    expanded = {(r.seq, r.property_name): r for r in TJ.expand_messages(spark, base).collect()}
    assert len(published) == len(expanded)
    for p in published:
        e = expanded[(p.seq, p.property_name)]
        equip, ch, ts, prop, kind, analog, digital, literal, remark = wire.reading(bytes(p.value))
        assert bytes(p.key) == e.terminal_id.encode()
        assert equip == (e.station_id, e.equipment_type, e.equipment_id, e.terminal_id, "", "", "", "", "")
        assert ch == (e.server_ip, e.server_port, e.client_ip, e.client_port)
        assert (ts, prop, kind, remark) == (e.ts, e.property_name, e.value_kind, e.remark)
        assert analog == (e.analog or 0.0) and digital == (e.digital or 0) and literal == (e.literal or "")


def test_message_alarms_grade_expanded_readings(spark):
    base = data_dir("sf0.001")
    alarms = TJ.message_alarms(spark, base).collect()
    expanded = [r for r in TJ.expand_messages(spark, base).collect() if r.remark.lower() in ("warn", "fault")]
    assert len(alarms) == len(expanded)
    source = {(r.seq, r.property_name): r for r in expanded}
    for a in alarms:
        assert a.table_name == f"warn_{a.station_id}_{a.equipment_id}_{a.equipment_type}"
        r = source[a.seq, a.property_name]
        value = str(r.digital or 0) if r.value_kind == 2 else r.literal or ""
        if r.remark == "fault":
            assert (a.alarm_name, a.alarm_level) == (r.property_name, value)
        elif r.remark == "warn":
            stem, _, suffix = r.property_name.rpartition("_")
            level = {"3": "1", "2": "2", "1": "3"}.get(suffix, "0") if value == "1" else "0"
            assert (a.alarm_name, a.alarm_level) == (stem or r.property_name, level)


def test_published_topic_feeds_the_reading_job(spark, tmp_path):
    records = M.publish_records(TJ.expand_messages(spark, data_dir("sf0.001")))
    write_topic_files(records, str(tmp_path / "topic"), "telemetry.kv", order=["seq", "property_name"])
    read = FD.decoded_readings(FD.decode_feed(read_topic_files(spark, str(tmp_path / "topic"), stream=False))).collect()
    assert len({r.seq for r in read} - {None}) == len(read) == records.count() and all(r.arrived for r in read)


def test_publishing_encodes_each_reading_once(spark, monkeypatch):
    encoded, publish = spark.sparkContext.accumulator(0), M.publish_records

    def counted(expanded):
        def count(batches):
            for batch in batches:
                encoded.add(batch.num_rows)
                yield batch

        records = publish(expanded)
        return records.mapInArrow(count, records.schema)

    monkeypatch.setattr(M, "publish_records", counted)
    published = TJ.publish_readings(spark, data_dir("sf0.001")).count()
    assert encoded.value == published > 0


def test_arrival_lag_quantiles_match_sorted_lags(spark):
    read = FD.decoded_readings(FD.decode_feed(read_topic_files(spark, f"{data_dir('sf0.01')}/reading_feed.parquet", stream=False)))
    lags = {}
    for station, lag in read.select("equip_info.station_id", F.unix_millis("arrived") - F.col("timestamp")).collect():
        lags.setdefault(station, []).append(lag)
    rows = TJ.arrival_lag_quantiles(spark, data_dir("sf0.01")).collect()
    assert {r.station_id: r.records for r in rows} == {s: len(x) for s, x in lags.items()}
    for r in rows:
        ordered = sorted(lags[r.station_id])
        for share, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert abs(sum(x <= got for x in ordered) - share * len(ordered)) <= 1 + 0.01 * len(ordered) or ordered.count(got) > 1


def test_decoding_works_outside_the_source_tree(tmp_path):
    """Executors import the library even when it is not installed or on their path."""
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = (
        "import sys; sys.path.insert(0, %r)\n"
        "from essflow.session import local_session\n"
        "from essflow.plans import topic_jobs\n"
        "spark = local_session(cores=2, shuffle_partitions=2)\n"
        "print('rows', topic_jobs.expand_messages(spark, %r).count())\n"
    ) % (repo, data_dir("sf0.001"))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True,
                         timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "rows " in out.stdout
