"""Streaming jobs equal their batch counterparts, across restarts from the checkpoint."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import data_dir, rows_of_spark, same_rows
from essflow import schemas
from essflow.operators import alarms as A
from essflow.operators import channels as CH
from essflow.operators import feed as FD
from essflow.operators import messages as M
from essflow.operators import readings as R
from essflow.operators import wide as W
from essflow.plans import topic_jobs as TJ
from essflow.plans.stream_jobs import land_readings, wide_rows_stream
from essflow.plans.write_jobs import late_wide_repair, routed_rows
from essflow.sinks import tables as sink
from essflow.sources import tables
from essflow.sources.topic import read_topic_files
from essflow.streaming import jobs


def _split_topic(name, parts, folder):
    """Write a stored topic as ``parts`` files, in offset order, to feed a stream file by file."""
    t = pq.read_table(f"{data_dir('odd')}/{name}.parquet")
    n = t.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((p, t.slice(cuts[i], cuts[i + 1] - cuts[i])))
    return paths


def _run_in_steps(spark, name, start, steps=3, backwards=False):
    """Feed the topic in ``steps`` files, restarting the query from its checkpoint after each."""
    root = tempfile.mkdtemp(prefix="essflow-stream-test-")
    src, out, ckpt = f"{root}/src", f"{root}/out", f"{root}/ckpt"
    os.makedirs(src)
    parts = _split_topic(name, steps, src)
    for path, part in reversed(parts) if backwards else parts:
        pq.write_table(part, path)
        q = start(read_topic_files(spark, src, max_files_per_trigger=1), out, ckpt)
        q.awaitTermination()
        assert q.exception() is None
    return out


@pytest.fixture(scope="module")
def odd_flat(spark):
    return R.flatten_readings(FD.decoded_readings(FD.decode_feed(tables.reading_feed(spark, data_dir("odd")))))


def test_reading_stream_equals_batch(spark, odd_flat):
    out = _run_in_steps(spark, "reading_feed", jobs.start_reading_job)
    flat_schema = odd_flat.schema
    got = sink.read_batch_folders(spark, f"{out}/readings", flat_schema)
    ok, diff = same_rows(rows_of_spark(got), rows_of_spark(odd_flat))
    assert ok, diff
    alarms = sink.read_batch_folders(spark, f"{out}/alarms", flat_schema)
    details = sink.read_batch_folders(spark, f"{out}/details", flat_schema)
    assert alarms.count() + details.count() == odd_flat.count()
    assert alarms.count() == R.alarms(odd_flat).count()
    rejects = sink.read_batch_folders(spark, f"{out}/rejects", FD.rejected_records(
        FD.decode_feed(tables.reading_feed(spark, data_dir("odd")))).schema)
    ok, diff = same_rows(rows_of_spark(rejects), rows_of_spark(TJ.feed_rejects(spark, data_dir("odd"))))
    assert ok, diff


def test_landed_readings_equal_decoded_ones(spark):
    base = data_dir("odd")
    want = FD.as_stored_readings(FD.decoded_readings(FD.decode_feed(tables.reading_feed(spark, base))))
    ok, diff = same_rows(rows_of_spark(land_readings(spark, base)), rows_of_spark(want))
    assert ok, diff


def test_alarm_stream_equals_batch(spark, odd_flat):
    out = _run_in_steps(spark, "reading_feed", jobs.start_alarm_job)
    ok, diff = same_rows(rows_of_spark(spark.read.parquet(out).select(*schemas.ALARM_COLUMNS)),
                         rows_of_spark(A.alarm_records(odd_flat)))
    assert ok, diff


def test_latest_channel_stream_equals_batch(spark, odd_flat):
    out = _run_in_steps(spark, "reading_feed",
                        lambda recs, o, c: jobs.start_latest_channel_job(spark, recs, o, c))
    got = sink.read_upserted(spark, out).select(*schemas.CHANNEL_COLUMNS)
    ok, diff = same_rows(rows_of_spark(got), rows_of_spark(CH.latest_channel(odd_flat)))
    assert ok, diff


def test_hourly_counts_stream_equals_batch(spark, odd_flat):
    out = _run_in_steps(spark, "reading_feed",
                        lambda recs, o, c: jobs.start_alarm_counts_job(spark, recs, o, c))
    got = sink.read_upserted(spark, out).select("station_id", "window_start", "alarm_name", "alarm_level", "records")
    rec = A.alarm_records(odd_flat)
    expected = rec.groupBy("station_id", (F.col("ts") - F.pmod("ts", F.lit(3600000))).alias("window_start"),
                           "alarm_name", "alarm_level").count()
    ok, diff = same_rows(rows_of_spark(got), rows_of_spark(expected))
    assert ok, diff


def test_dedup_stream_keeps_first_copy(spark):
    out = _run_in_steps(spark, "reading_feed", lambda recs, o, c: jobs.start_dedup_job(spark, recs, o, c))
    got = sink.read_upserted(spark, out).select("partition", "offset", "value")
    feed = tables.reading_feed(spark, data_dir("odd"))
    ok, diff = same_rows(rows_of_spark(got), rows_of_spark(FD.distinct_payloads(feed)))
    assert ok, diff


def test_routed_stream_equals_batch(spark, odd_flat):
    out = _run_in_steps(spark, "reading_feed", lambda recs, o, c: jobs.start_routed_job(spark, recs, o, c))
    got = sink.read_upserted(spark, f"{out}/routed").select(*schemas.ROUTED.fieldNames())
    ok, diff = same_rows(rows_of_spark(got), rows_of_spark(routed_rows(odd_flat)))
    assert ok, diff
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() + odd_flat.count() == tables.reading_feed(spark, data_dir("odd")).count()


def _files(folder):
    return {os.path.join(where, f): os.stat(os.path.join(where, f)).st_mtime_ns
            for where, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_few_new_records_leave_stored_files_alone(spark):
    feed = pq.read_table(f"{data_dir('sf0.001')}/reading_feed.parquet")
    last = feed.num_rows - 3
    root = tempfile.mkdtemp(prefix="essflow-append-test-")
    src = f"{root}/src"
    os.makedirs(src)
    stores = {"values": lambda recs: jobs.start_dedup_job(spark, recs, f"{root}/values", f"{root}/c1"),
              "routed": lambda recs: jobs.start_routed_job(spark, recs, f"{root}/routed", f"{root}/c2")}
    before = {}
    # Three later records, with a redelivery of an early one.
    for i, part in enumerate([feed.slice(0, last), feed.slice(last), feed.slice(0, 1)]):
        pq.write_table(part, f"{src}/{i}.parquet")
        for name, start in stores.items():
            start(read_topic_files(spark, src, max_files_per_trigger=1)).awaitTermination()
            now = _files(f"{root}/{name}")
            kept = sum(now.get(path) == time for path, time in before.get(name, {}).items())
            if name == "values":
                assert kept == len(before.get(name, {}))
            else:
                # Wide rows of an hour, and the latest connections, are rewritten where readings of that hour came.
                assert kept >= 0.9 * len(before.get(name, {}))
            before[name] = now
    got = sink.read_upserted(spark, f"{root}/values").select("partition", "offset", "value")
    ok, diff = same_rows(rows_of_spark(got), rows_of_spark(FD.distinct_payloads(tables.reading_feed(spark, data_dir("sf0.001")))))
    assert ok, diff


def _episodes(records, watermark):
    """Episodes found record by record."""
    groups = {}
    for r in sorted(records, key=lambda r: (r.ts, r.seq)):
        groups.setdefault((r.station_id, r.equipment_type, r.equipment_id, r.alarm_name), []).append(r)
    for group, rows in groups.items():
        run = []
        for r in [*rows, None]:
            if r is not None and r.alarm_level not in (None, "0"):
                run.append(r)
            elif run:
                yield (run[0].seq, *group, run[0].ts, run[-1].ts, run[-1].alarm_level, len(run), r is not None, run[-1].ts < watermark)
                run = []


@pytest.mark.parametrize("tables_dir,backwards", [("odd", False), ("odd", True), ("sf0.001", True)])
def test_alarm_episodes_survive_restarts_and_late_records(spark, tables_dir, backwards, monkeypatch):
    base = data_dir(tables_dir)
    monkeypatch.setitem(globals(), "data_dir", lambda _: base)
    out = _run_in_steps(spark, "reading_feed", lambda recs, o, c: jobs.start_alarm_episodes_job(spark, recs, o, c), steps=4, backwards=backwards)
    feed = tables.reading_feed(spark, base)
    watermark = feed.agg(F.max(F.unix_millis("timestamp"))).first()[0] - 7_200_000
    records = A.alarm_records(R.flatten_readings(FD.decoded_readings(FD.decode_feed(feed)))).collect()
    ok, diff = same_rows(rows_of_spark(jobs.read_alarm_episodes(spark, out)), list(_episodes(records, watermark)))
    assert ok, diff


@pytest.mark.parametrize("backwards", [False, True])
def test_message_tables_equal_batch(spark, backwards):
    base = data_dir("odd")
    rules = tables.parse_rules(spark, base)
    out = _run_in_steps(spark, "message_feed", lambda recs, o, c: jobs.start_message_tables_job(spark, recs, rules, True, o, c), backwards=backwards)
    # A position for every reading, in the order of message and property name, lets the batch operators do the rest.
    rank = F.row_number().over(Window.orderBy("seq", "property_name"))
    flat = M.flat_readings(TJ.expand_messages(spark, base)).withColumn("seq", rank.cast("long"))
    ok, diff = same_rows(rows_of_spark(sink.read_upserted(spark, f"{out}/routed", schemas.ROUTED)), rows_of_spark(routed_rows(flat)))
    assert ok, diff
    got = sink.read_batch_folders(spark, f"{out}/rejects", TJ.quarantine(spark, base).schema)
    ok, diff = same_rows(rows_of_spark(got), rows_of_spark(TJ.quarantine(spark, base)))
    assert ok, diff


def test_readings_of_fast_clocks_are_set_aside(spark):
    decoded = FD.decoded_readings(FD.decode_feed(tables.reading_feed(spark, data_dir("sf0.01"))))
    root = tempfile.mkdtemp(prefix="essflow-clock-test-")
    source = read_topic_files(spark, f"{data_dir('sf0.01')}/reading_feed.parquet")
    # A lead below zero sets aside what arrived within that time.
    jobs.start_clock_rejects_job(source, f"{root}/out", f"{root}/ckpt", max_clock_lead_ms=-2000).awaitTermination()
    early = decoded.filter(F.col("timestamp") > F.unix_millis("arrived") - 2000)
    assert 0 < early.count() < decoded.count()
    ok, diff = same_rows(rows_of_spark(spark.read.parquet(f"{root}/out").select("seq")), rows_of_spark(early.select("seq")))
    assert ok, diff


def test_repair_completes_the_streamed_wide_rows(spark):
    base = data_dir("sf0.001")
    flat = R.flatten_readings(FD.decoded_readings(FD.decode_feed(tables.reading_feed(spark, base))))
    key = lambda r: (r.family, r.station_id, r.equipment_type, r.equipment_id, r.ts)
    stored = {key(r): r.fields for r in wide_rows_stream(spark, base).collect()}
    repaired = {key(r): r.fields for r in late_wide_repair(spark, base).collect()}
    want = {key(r): r.fields for r in W.wide_rows(flat).collect()}
    assert {**stored, **repaired} == want and all(stored.get(k) != fields for k, fields in repaired.items())


def test_message_stream_equals_batch(spark):
    base = data_dir("odd")
    rules = tables.parse_rules(spark, base)
    out = _run_in_steps(spark, "message_feed",
                        lambda recs, o, c: jobs.start_message_job(recs, rules, True, o, c))
    expected = TJ.expand_messages(spark, base)
    got = sink.read_batch_folders(spark, f"{out}/readings", expected.schema)
    ok, diff = same_rows(rows_of_spark(got), rows_of_spark(expected))
    assert ok, diff
    q = TJ.quarantine(spark, base)
    ok, diff = same_rows(rows_of_spark(sink.read_batch_folders(spark, f"{out}/rejects", q.schema)), rows_of_spark(q))
    assert ok, diff


def test_wide_stream_closes_groups_and_drops_late_rows(spark):
    # Made-up readings for the test: two snapshots, then a later one that moves the watermark.
    from essflow.sources.protobuf import encode_readings

    def rec(offset, ts, name, value, etype="pcs"):
        return (offset, ("s1", etype, "e1", "t1", "", "", "", "", ""), ("a", 1, "b", 2), ts, name, 1, value, 0, "", "")

    schema = "offset BIGINT, equip_info STRUCT<station_id:STRING,equipment_type:STRING,equipment_id:STRING," \
             "terminal_id:STRING,cab:STRING,stack:STRING,cluster:STRING,pack:STRING,cell:STRING>, " \
             "channel STRUCT<server_ip:STRING,server_port:INT,client_ip:STRING,client_port:INT>, timestamp BIGINT, " \
             "property_name STRING, value_kind INT, analog DOUBLE, digital BIGINT, literal STRING, remark STRING"
    batches = [
        [rec(1, 1000, "power", 10.0)],
        [rec(2, 1000, "power", 11.0), rec(3, 2000, "freq", 50.0)],
        [rec(4, 60000, "power", 1.0)],
        [rec(5, 1000, "mode", 2.0)],
    ]
    root = tempfile.mkdtemp(prefix="essflow-wide-test-")
    src, out, ckpt = f"{root}/src", f"{root}/out", f"{root}/ckpt"
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema)
        enc = encode_readings(df, ["offset"]).select(
            F.lit(None).cast("binary").alias("key"), "value", F.lit("telemetry.kv").alias("topic"),
            F.lit(0).alias("partition"), "offset", F.timestamp_millis(F.lit(61000)).alias("timestamp"))
        enc.write.mode("overwrite").parquet(f"{src}/b{i}")
        q = jobs.start_wide_rows_job(
            spark.readStream.schema(schemas.TOPIC).option("recursiveFileLookup", "true").parquet(src),
            out, ckpt, delay="10 seconds")
        q.awaitTermination()
    got = sorted((r.ts, tuple(sorted(r.fields.items())))
                 for r in spark.read.parquet(out).filter("family = 'equipment'").collect())
    assert got == [(1000, (("power", "11.0"),)), (2000, (("freq", "50.0"),))]


def test_console_stream_prints_batches(spark):
    root = tempfile.mkdtemp(prefix="essflow-console-test-")
    src = f"{root}/src"
    os.makedirs(src)
    for path, part in _split_topic("reading_feed", 1, src):
        pq.write_table(part.slice(0, 5), path)
    records = read_topic_files(spark, src)
    q = jobs.start_console_job(records.select("partition", "offset"), f"{root}/ckpt", rows=5)
    q.awaitTermination()
    assert q.exception() is None
    assert sum(p["numInputRows"] for p in q.recentProgress) == 5
