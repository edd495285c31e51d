"""Per-series jobs over (series_id, seq, value) tables.

* shortest run: the fewest consecutive values of a series whose sum reaches a target.
* sorted squares: the squares of signed samples of a series in ascending order.

Both use distributed running totals over a range-partitioned sort, so a series of any
length is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from essflow.operators import sequence


def _checked_values(series: DataFrame) -> DataFrame:
    values = series.filter(F.col("value").isNotNull()).select("series_id", "seq", "value")
    return values.withColumn(
        "value",
        F.when(F.col("value") >= 0, F.col("value")).otherwise(
            F.raise_error(F.concat(F.lit("negative value in series "), F.col("series_id")))
        ),
    )


def shortest_run(series: DataFrame, target: int) -> DataFrame:
    """Per series, the fewest consecutive non-null values summing to at least ``target``; 0 if none.

    Values must be non-negative and ``target`` positive, otherwise the job fails.

    With ``i`` the position of a value and ``p_i`` the running sum up to it, the shortest run
    ending at ``i`` starts after the last position ``j`` with ``p_j <= p_i - target``. Running
    sums never decrease, so ``j`` is how many positions have that: a running count over the
    running sums and the reachable targets ``p_i - target`` sorted together.
    """
    if target <= 0:
        raise ValueError(f"target must be positive, got {target}")
    values = _checked_values(series)
    prefix = sequence.running_sums(
        values, ["series_id"], ["seq"], {"i": F.lit(1).cast("bigint"), "p": F.col("value").cast("bigint")}
    ).select("series_id", "i", "p")
    # Running sums as points (kind 0) and each reachable target as a query (kind 1); at equal
    # keys the points sort first, so a query counts every point with p_j <= p_i - target.
    points = prefix.select("series_id", F.col("p").alias("key"), F.lit(0).alias("kind"), "i")
    queries = prefix.filter(F.col("p") >= target).select(
        "series_id", (F.col("p") - F.lit(target)).alias("key"), F.lit(1).alias("kind"), "i"
    )
    counted = sequence.running_sums(
        points.unionByName(queries), ["series_id"], ["key", "kind", "i"],
        {"below": F.when(F.col("kind") == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")},
    )
    runs = counted.filter(F.col("kind") == 1).select("series_id", (F.col("i") - F.col("below")).alias("run"))
    best = runs.groupBy("series_id").agg(F.min("run").alias("run"))
    every = values.select("series_id").distinct()
    return every.join(best, "series_id", "left").select(
        "series_id", F.coalesce(F.col("run"), F.lit(0)).cast("bigint").alias("min_len")
    )


def sorted_squares(series: DataFrame) -> DataFrame:
    """Per series, every non-null sample squared as a 64-bit integer and ranked ascending (ties by seq)."""
    squares = series.filter(F.col("value").isNotNull()).select(
        "series_id", "seq", (F.col("value").cast("bigint") * F.col("value").cast("bigint")).alias("square")
    )
    ranked = sequence.rank_within(squares, ["series_id"], ["square", "seq"], "rank")
    return ranked.select("series_id", "rank", "seq", "square")


# Samples per day: 5-minute energy intervals and 1-minute current samples.
INTERVALS_PER_DAY = 288
SAMPLES_PER_DAY = 1440


def energy_daily_totals(series: DataFrame) -> DataFrame:
    """Per energy series and day of its week: total Wh, intervals reported and intervals at zero."""
    return (
        series.withColumn("day", F.floor(F.col("seq") / INTERVALS_PER_DAY).cast("int"))
        .groupBy("series_id", "day")
        .agg(
            F.sum("value").cast("bigint").alias("energy_wh"),
            F.count("value").alias("intervals"),
            F.count(F.when(F.col("value") == 0, 1)).alias("zero_intervals"),
        )
    )


def pack_charge_daily(series: DataFrame) -> DataFrame:
    """Per pack current series and day: charge and discharge in mAh and the peak currents in mA.

    Samples are one minute apart, so a sample of ``i`` mA moves ``i / 60`` mAh.
    """
    v = F.col("value")
    return (
        series.filter(v.isNotNull())
        .withColumn("day", F.floor(F.col("seq") / SAMPLES_PER_DAY).cast("int"))
        .groupBy("series_id", "day")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            (F.sum(F.when(v > 0, v).otherwise(0)) / 60.0).alias("charge_mah"),
            (F.sum(F.when(v < 0, -v).otherwise(0)) / 60.0).alias("discharge_mah"),
            F.max(F.when(v > 0, v)).alias("peak_charge_ma"),
            F.max(F.when(v < 0, -v)).alias("peak_discharge_ma"),
        )
    )
