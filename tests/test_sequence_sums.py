"""Sums that never fall below 0, over several chunks of a group."""

import random

from pyspark.sql import functions as F

from essflow.operators import sequence


def test_sums_of_both_directions_start_again_at_zero(spark):
    rng = random.Random(5)
    rows = [(group, at, rng.randint(-9, 9)) for group in "ab" for at in range(60)]  # made up for the test
    df = spark.createDataFrame(rows, "g string, at long, step long")
    steps = {"up": F.col("step"), "down": -F.col("step")}
    got = sequence.with_floored_sums(df, ["g"], ["at"], steps, F.floor(F.col("at") / 7)).orderBy("g", "at").collect()
    want, up, down = [], 0, 0
    for group, at, step in rows:
        up, down = (0, 0) if at == 0 else (up, down)
        up, down = max(0, up + step), max(0, down - step)
        want.append((group, at, step, up, down))
    assert [tuple(r) for r in got] == want
