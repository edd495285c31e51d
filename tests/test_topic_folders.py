"""Streaming jobs over topics that are stored as folders of several files, as Spark writes them."""

import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from essflow.plans import stream_jobs, write_jobs
from essflow.sources.protobuf import message_class

HOUR = 3_600_000
NOON = 1_772_452_800_000


def _reading(name, ts, remark, value=1):
    equip = {"station_id": "s1", "equipment_type": "bms", "equipment_id": "e1", "terminal_id": "t1"}
    return message_class("Reading")(equip_info=equip, timestamp=ts, property_name=name, value_kind=2, digital=value, remark=remark).SerializeToString()


def _write_topic(path, values):
    """One file per record."""
    path.mkdir(parents=True)
    for at, value in enumerate(values):
        record = {"key": b"t1", "value": value, "topic": "made-up", "partition": 0, "offset": at, "timestamp": datetime.datetime(2026, 3, 3, tzinfo=datetime.UTC)}
        pq.write_table(pa.Table.from_pylist([record]).cast(pa.schema([
            ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
            ("timestamp", pa.timestamp("us", "UTC"))])), path / f"part-{at}.parquet")


@pytest.fixture(scope="module")
def base(tmp_path_factory):
    """Records made up for the test: two alarms, one of them delivered twice, and the values of a device at two times."""
    base = tmp_path_factory.mktemp("tables")
    alarm = _reading("over_temp_2", NOON, "warn")
    _write_topic(base / "reading_feed.parquet", [
        alarm, alarm, _reading("over_temp_2", NOON + HOUR, "warn"), _reading("soc", NOON, ""), _reading("soc", NOON + HOUR, "")])
    message = message_class("RawMessage")(rule_key="k", station_id="s1", terminal_id="t1", timestamp=NOON, payload=b"\x01\x02")
    _write_topic(base / "message_feed.parquet", [message.SerializeToString()])
    rules = [{"rule_key": "k", "equipment_type": "bms", "equipment_id": "e1", "property_name": name, "remark": None, "value_kind": 2, "start": start,
              "width": 1, "divisor": 1.0} for name, start in (("soc", 1), ("soh", 2))]
    pq.write_table(pa.Table.from_pylist(rules).cast(pa.schema([
        *[(name, pa.string()) for name in ("rule_key", "equipment_type", "equipment_id", "property_name", "remark")],
        *[(name, pa.int32()) for name in ("value_kind", "start", "width")], ("divisor", pa.float64())])), base / "parse_rules.parquet")
    return str(base)


@pytest.mark.parametrize("job,rows", [
    (stream_jobs.alarm_counts_hourly_stream, 2),
    (stream_jobs.alarm_stream, 3),
    (stream_jobs.feed_dedup_stream, 4),
    (stream_jobs.alarm_episodes_stream, 1),
    (stream_jobs.land_readings, 5),
    (stream_jobs.latest_channel_stream, 1),
    (write_jobs.late_wide_repair, 1),
    (stream_jobs.message_stream, 2),
    (stream_jobs.message_tables_stream, 2),
    (stream_jobs.reading_stream, 5),
    (stream_jobs.wide_rows_stream, 1),
    (stream_jobs.routed_stream, 6),
], ids=lambda x: getattr(x, "__name__", None))
def test_every_file_of_a_topic_folder_is_read(spark, base, job, rows):
    assert job(spark, base).count() == rows
