"""Charge-warning scoring of battery packs.

For every pack snapshot (station, pack, device time) the model estimates how likely
the pack is to raise an active charge warning (over-voltage, over-current or
over-temperature) within the next hour. Features come from the snapshot's cell
readings: cell count, lowest, highest and spread of cell voltages, mean voltage and
highest cell temperature. Labels come from the pack's own alarm records.

Everything is distributed: features are aggregations, the "next warning" time is a
chunked running extreme per pack (no range join), and the model is a Spark ML
logistic regression trained on packs held apart from the evaluation packs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from essflow.functions import columns as C
from essflow.operators import readings as R
from essflow.operators import sequence
from essflow.operators import wide as W

# Alarm names that count as charge warnings, and how far ahead a snapshot looks for one.
CHARGE_ALARMS = ["over_volt", "over_curr", "over_temp"]
HORIZON_MS = 3_600_000
FEATURES = ["cells", "v_min", "v_max", "spread", "v_mean", "t_max"]
# Share of packs whose snapshots are held out of training, chosen by a hash of the pack.
HOLDOUT_SHARE = 0.2

PACK = ["station_id", "equipment_id"]


def pack_snapshots(flat: DataFrame) -> DataFrame:
    """Per pack snapshot: cell voltage statistics and the highest cell temperature."""
    volts = W.cell_spread(W.cell_voltages(flat)).join(
        W.cell_voltages(flat)
        .filter(F.col("voltage").isNotNull())
        .groupBy(*PACK, "ts")
        .agg(F.avg("voltage").alias("v_mean")),
        [*PACK, "ts"],
    )
    temps = (
        R.details(flat)
        .filter(R.is_cell_column(F.col("equipment_type")) & (C.strip_index(F.col("field_name")) == F.lit("temp")))
        .groupBy(*PACK, "ts")
        .agg(F.max(C.decimal_number(F.col("field_value"))).alias("t_max"))
    )
    return volts.join(temps, [*PACK, "ts"], "left").select(*PACK, "ts", *FEATURES)


def label_snapshots(snapshots: DataFrame, records: DataFrame, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """Add ``next_warning_ts`` and ``label``: an active charge warning within ``horizon_ms`` after ``ts``.

    Snapshots and warnings of a pack are ordered by descending time (snapshots first at
    equal times, so a warning at the snapshot's own time does not count); the running
    greatest negated warning time over earlier rows is the next warning after each snapshot.
    """
    warnings = records.filter(
        (F.col("equipment_type") == F.lit("cell"))
        & F.col("alarm_name").isin(*CHARGE_ALARMS)
        & C.is_active_level(F.col("alarm_level"))
    ).select(*PACK, "ts", F.lit(1).alias("kind"), (-F.col("ts")).alias("neg_warning"))
    points = snapshots.select(*PACK, "ts", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("neg_warning"))
    events = points.unionByName(warnings).withColumn("neg_ts", -F.col("ts"))
    scanned = sequence.with_running_max(
        events, PACK, ["neg_ts", "kind"], "neg_warning", -sequence.day_chunk(F.col("ts")), "next_neg"
    )
    nxt = scanned.filter(F.col("kind") == 0).select(*PACK, "ts", (-F.col("next_neg")).alias("next_warning_ts"))
    labelled = snapshots.join(nxt, [*PACK, "ts"], "left")
    within = F.coalesce(F.col("next_warning_ts") - F.col("ts") <= F.lit(horizon_ms), F.lit(False))
    return labelled.withColumn("label", within.cast("double"))


def holdout_column() -> F.Column:
    """True for snapshots of held-out packs (a fixed share of packs by hash)."""
    return F.pmod(F.xxhash64(*PACK), F.lit(1000)) < F.lit(int(HOLDOUT_SHARE * 1000))


def train_and_score(labelled: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Fit on training packs and score every snapshot; missing features count as 0."""
    data = labelled.fillna(0.0, subset=FEATURES).withColumn("held_out", holdout_column())
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
        ]
    ).fit(data.filter(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select(
        *PACK, "ts", *FEATURES, "label", "held_out",
        vector_to_array("probability")[1].alias("score"),
    )
