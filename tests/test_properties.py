"""Properties: chunked steps equal whole-group windows, results ignore partitioning, codecs round-trip."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import flat_df, flat_row
from compare import rows_of_spark, same_rows
from essflow import schemas
from essflow.operators import alarms as A
from essflow.operators import feed as FD
from essflow.operators import readings as R
from essflow.operators import sequence
from essflow.operators import wide as W
from essflow.sources import protobuf as PB

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["g1", "g2", "g3"]),
        st.integers(min_value=0, max_value=40),
        st.sampled_from(["a", "b", None]),
    ),
    min_size=1,
    max_size=60,
)


def _rows(spark, data):
    return spark.createDataFrame(
        [(g, i, ts, v) for i, (g, ts, v) in enumerate(data)], "g STRING, seq BIGINT, ts BIGINT, v STRING"
    )


@SETTINGS
@given(rows_strategy, st.integers(min_value=1, max_value=7))
def test_with_previous_equals_whole_window(spark, data, width):
    df = _rows(spark, data)
    got = sequence.with_previous(df, ["g"], ["ts", "seq"], ["v"], F.floor(F.col("ts") / width))
    w = Window.partitionBy("g").orderBy("ts", "seq")
    want = df.select("seq", F.lag("v").over(w).alias("prev_v"), (F.row_number().over(w) == 1).alias("_first"))
    ok, diff = same_rows(rows_of_spark(got.select("seq", "prev_v", "_first")), rows_of_spark(want))
    assert ok, diff


@SETTINGS
@given(rows_strategy, st.integers(min_value=1, max_value=7))
def test_running_max_and_last_marked_equal_whole_window(spark, data, width):
    df = _rows(spark, data).withColumn("m", F.col("v") == "a")
    chunk = F.floor(F.col("seq") / width)
    got = sequence.with_running_max(df, ["g"], ["seq"], "ts", chunk, "high")
    w = Window.partitionBy("g").orderBy("seq")
    want = df.select("seq", F.max("ts").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("high"))
    ok, diff = same_rows(rows_of_spark(got.select("seq", "high")), rows_of_spark(want))
    assert ok, diff
    got = sequence.with_last_marked(df, ["g"], ["seq"], "m", ["seq", "ts"], chunk)
    marked = F.when(F.col("m"), F.struct("seq", "ts"))
    want = df.select("seq", F.last(marked, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
                     .alias("k")).select("seq", F.col("k.seq").alias("mark_seq"), F.col("k.ts").alias("mark_ts"))
    ok, diff = same_rows(rows_of_spark(got.select("seq", "mark_seq", "mark_ts")), rows_of_spark(want))
    assert ok, diff


flat_strategy = st.lists(
    st.tuples(
        st.sampled_from(["pcs", "cell", "meter", "", "Cell"]),
        st.sampled_from(["e1", "e2"]),
        st.sampled_from([1000, 2000]),
        st.sampled_from(["volt1", "volt2", "power", "over_volt_1", "7", ""]),
        st.sampled_from(["1", "0", "3.5", None]),
        st.sampled_from(["", "em", "EM", "warn", "WARN", "fault", " warn"]),
    ),
    min_size=1,
    max_size=50,
)


def _flat(spark, data):
    return flat_df(spark, [flat_row(i, etype=t, eid=e, ts=ts, name=n, value=v, remark=r)
                           for i, (t, e, ts, n, v, r) in enumerate(data)])


@SETTINGS
@given(flat_strategy)
def test_splits_are_disjoint_and_complete(spark, data):
    flat = _flat(spark, data)
    alarms = {r.seq for r in R.alarms(flat).collect()}
    details = {r.seq for r in R.details(flat).collect()}
    assert not alarms & details and alarms | details == set(range(len(data)))
    assert {r.seq for r in A.alarm_records(flat).collect()} == alarms


@SETTINGS
@given(flat_strategy, st.integers(min_value=1, max_value=5))
def test_wide_rows_ignore_partitioning(spark, data, parts):
    flat = _flat(spark, data)
    shuffled = flat.repartition(parts, F.rand(seed=parts))
    ok, diff = same_rows(rows_of_spark(W.wide_rows(flat)), rows_of_spark(W.wide_rows(shuffled)))
    assert ok, diff


def test_encode_then_decode_round_trips(spark):
    rnd = random.Random(3)
    # Made-up readings for the test, including empty and non-ASCII text.
    texts = ["", "a", "ÄÖü", "温度", " x ", "E017"]
    rows = []
    for i in range(200):
        equip = tuple(rnd.choice(texts) for _ in range(9))
        channel = (rnd.choice(texts), rnd.randint(-5, 70000), rnd.choice(texts), rnd.randint(0, 2**31 - 1))
        rows.append((i, equip, channel, rnd.randint(-2**40, 2**40), rnd.choice(texts), rnd.randint(-3, 5),
                     rnd.uniform(-1e6, 1e6), rnd.randint(-2**62, 2**62), rnd.choice(texts), rnd.choice(texts)))
    nested = spark.createDataFrame(rows, schemas.READINGS)
    encoded = PB.encode_readings(nested.withColumnRenamed("seq", "offset"), keep=["offset"])
    records = encoded.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        "offset", F.current_timestamp().alias("timestamp"))
    back = FD.as_stored_readings(FD.decoded_readings(FD.decode_feed(records)))
    ok, diff = same_rows(rows_of_spark(back), rows_of_spark(nested))
    assert ok, diff


def test_unset_fields_are_not_encoded(spark):
    # Made-up readings for the test: nothing set, sub-records without any field, single fields, defaults.
    no_equip, no_channel = (None,) * 9, (None,) * 4
    rows = [(0, None, None, *[None] * 7), (1, no_equip, no_channel, *[None] * 7), (2, ("s", *[None] * 8), (None, 7, None, None), 5, "p", 1, None, -3, None, None),
            (3, ("", *[None] * 8), (None, 0, None, None), 0, "", 0, 0.0, 0, "", "")]
    encoded = PB.encode_readings(spark.createDataFrame(rows, schemas.READINGS).coalesce(1), keep=["seq"])
    minus_three = b"\xfd" + b"\xff" * 8 + b"\x01"
    assert {r.seq: bytes(r.value) for r in encoded.collect()} == {
        0: b"", 1: b"", 2: b"\x0a\x03\x0a\x01s\x12\x02\x10\x07\x18\x05\x22\x01p\x28\x01\x38" + minus_three, 3: b"\x0a\x00\x12\x00"}


@SETTINGS
@given(rows_strategy, st.integers(min_value=1, max_value=9))
def test_rank_within_equals_row_number(spark, many_pieces, data, parts):
    # Eight sorted pieces over at most 60 rows: groups span several pieces.
    df = _rows(spark, data).repartition(parts)
    rows = rows_of_spark(sequence.rank_within(df, ["g"], ["ts", "seq"], "rank").select("seq", "rank"))
    w = Window.partitionBy("g").orderBy("ts", "seq")
    want = df.select("seq", F.row_number().over(w).cast("bigint").alias("rank"))
    ok, diff = same_rows(rows, rows_of_spark(want))
    assert ok, diff
