"""Merging wide rows into a stored table equals recomputing them over all readings."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_dir, rows_of_spark, same_rows
from essflow import schemas
from essflow.operators import feed as FD
from essflow.operators import readings as R
from essflow.operators import wide as W
from essflow.plans import write_jobs as WJ
from essflow.sinks import tables as sink
from essflow.sources import tables


def test_upsert_equals_recompute_and_repeats_safely(spark):
    base = data_dir("odd")
    stored = R.flatten_readings(tables.readings(spark, base))
    feed = R.flatten_readings(FD.decoded_readings(FD.decode_feed(tables.reading_feed(spark, base))))
    path = tempfile.mkdtemp(prefix="essflow-upsert-test-") + "/wide"
    WJ.upsert_wide_rows(spark, stored, path)
    WJ.upsert_wide_rows(spark, feed, path)
    expected = rows_of_spark(W.wide_rows(stored.unionByName(feed)))
    got = sink.read_upserted(spark, path).select(*schemas.WIDE_COLUMNS)
    ok, diff = same_rows(rows_of_spark(got), expected)
    assert ok, diff
    WJ.upsert_wide_rows(spark, feed, path)
    ok, diff = same_rows(rows_of_spark(sink.read_upserted(spark, path).select(*schemas.WIDE_COLUMNS)), expected)
    assert ok, diff


def test_upsert_leaves_untouched_buckets_alone(spark):
    base = data_dir("sf0.001")
    flat = R.flatten_readings(tables.readings(spark, base))
    path = tempfile.mkdtemp(prefix="essflow-upsert-test-") + "/wide"
    WJ.upsert_wide_rows(spark, flat, path)
    before = {f.path: f.modificationTime for f in _files(spark, path)}
    one_device = flat.filter(flat.equipment_id == flat.select("equipment_id").first()[0]).limit(1)
    WJ.upsert_wide_rows(spark, one_device, path)
    after = {f.path: f.modificationTime for f in _files(spark, path)}
    kept = [p for p in before if p in after and before[p] == after[p]]
    assert len(kept) >= len(before) - 1


@pytest.mark.parametrize("slices_lost", [False, True])
def test_next_merge_completes_one_that_was_cut_off(spark, tmp_path, monkeypatch, slices_lost):
    path, later = f"{tmp_path}/table", sink.latest_by(["k"], [F.col("v")])
    rows = lambda numbers, v: spark.createDataFrame([(k, k % 3, v) for k in numbers], "k long, day long, v long")
    merge = lambda updates: sink.upsert(spark, updates, path, ["k"], later, buckets=2, partition_by="day")
    merge(rows(range(60), 1))
    replace = sink.replace_slices

    def cut_off(df, path, parts):
        if slices_lost:  # old slices are gone before the new ones are in place
            os.rename(f"{path}/day=1", f"{tmp_path}/gone")
        raise OSError("the job ends here")

    monkeypatch.setattr(sink, "replace_slices", cut_off)
    with pytest.raises(OSError):
        merge(rows(range(0, 60, 2), 2))
    monkeypatch.setattr(sink, "replace_slices", replace)
    merge(rows([3], 3))
    expected = {k: 3 if k == 3 else 2 - k % 2 for k in range(60)}
    assert sorted(map(tuple, sink.read_upserted(spark, path).select("k", "v").collect())) == sorted(expected.items())
    merge(rows([4], 4))  # a completed merge isn't applied again
    merge(rows([5], 5))
    assert dict(map(tuple, sink.read_upserted(spark, path).select("k", "v").collect())) == expected | {4: 4, 5: 5}


def test_only_rows_that_replace_stored_ones_are_written_twice(spark, tmp_path):
    path, later = f"{tmp_path}/table", sink.latest_by(["k"], [F.col("v")])
    rows = lambda numbers, v: spark.createDataFrame([(k, k % 3 or None, v) for k in numbers], "k long, day long, v long")
    merge = lambda updates: sink.upsert(spark, updates, path, ["k"], later, buckets=2, partition_by="day")
    merge(rows(range(0, 60, 3), 1))  # no day is known
    merge(rows(range(1, 60, 3), 1))
    assert not sink.exists(spark, f"{path}/{sink.PENDING}")
    merge(rows([4], 2))
    assert sink.exists(spark, f"{path}/{sink.PENDING}")
    expected = {k: 2 if k == 4 else 1 for k in range(60) if k % 3 < 2}
    assert sorted(map(tuple, sink.read_upserted(spark, path).select("k", "v").collect())) == sorted(expected.items())


def _files(spark, path):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(hpath, True)
    out = []
    while it.hasNext():
        st = it.next()
        if st.getPath().getName().endswith(".parquet"):
            out.append(type("F", (), {"path": st.getPath().toString(), "modificationTime": st.getModificationTime()}))
    return out
