"""Odd clocks and numbers: one broken device stops no job, and only decimal text is a number."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import data_dir
from essflow.functions import columns as C
from essflow.operators import sequence
from essflow.plans.readings_jobs import FUTURE_HORIZON_MS, split_by_checks
from essflow.sources import tables


@pytest.mark.parametrize("text,number", [
    ("3.3", 3.3), (" -1e3 ", -1000.0), (".5", 0.5), ("5.", 5.0), ("NaN", None), ("Infinity", None), ("7d", None), ("0x1p3", None),
    ("1e999", None), ("", None), (None, None), ("1 2", None),
])
def test_decimal_number(spark, text, number):
    assert spark.createDataFrame([(text,)], "t string").select(C.decimal_number(F.col("t"))).first()[0] == number


def test_any_clock_has_a_day_or_none(spark):
    clocks = [(-(2**63),), (2**63 - 1,), (0,), (-1,), (253_402_300_799_999,), (253_402_300_800_000,), (None,)]
    days = [r[0] and r[0].isoformat() for r in spark.createDataFrame(clocks, "ts long").select(C.utc_day(F.col("ts"))).collect()]
    assert days == [None, None, "1970-01-01", "1969-12-31", "9999-12-31", None, None]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_running_sums_equal_a_window(spark, many_pieces, reuse):
    # Enough rows for range boundaries to be sampled, and a column besides those sorted by.
    chance = random.Random(4)
    rows = [(f"s{min(chance.randrange(9), 3)}", i, chance.randrange(100), "kept") for i in range(60_000)]
    df = spark.createDataFrame(rows, "g string, i long, v long, other string").repartition(7)
    whole = Window.partitionBy("g").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = sequence.running_sums(df, ["g"], ["i"], {"total": F.col("v")})
        assert got.exceptAll(df.withColumn("total", F.sum("v").over(whole))).count() == 0 and got.count() == len(rows)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_checks_share_out_all_readings(spark, tmp_path):
    nested = tables.readings(spark, data_dir("odd"))
    split_by_checks(nested, str(tmp_path))
    failed = {r.seq for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()}
    passed = {r.seq for r in spark.read.parquet(f"{tmp_path}/readings").collect()}
    assert failed and passed and not failed & passed and failed | passed == {r.seq for r in nested.select("seq").collect()}
    for r in nested.collect():
        wrong = (not (r.equip_info and r.equip_info.station_id) or not r.property_name or r.value_kind not in (1, 2, 3)
                 or not r.timestamp or r.timestamp > FUTURE_HORIZON_MS)
        assert wrong == (r.seq in failed)
