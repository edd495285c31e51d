"""Peers of metered devices: those whose load has the most similar course over the day.

Similarity is the correlation of two daily profiles, which is the cosine of the angle between them once they are centred. Profiles are dealt
to cells around some of them, and a profile is compared with a cell only if its peers can lie there by the triangle inequality of angles.
The result is therefore exact. How much is left out depends on the loads: fleets with typical courses need few cells each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from essflow.session import computed_once, ship_package

INTERVALS_PER_DAY = 288
INTERVALS_PER_HOUR = 12
# Profiles compared with one cell in one task, about.
VISITS_PER_TASK = 100_000
# Profiles multiplied at once, so that products stay small.
BLOCK = 1000
# Angles near 0 carry errors of about 1e-8.
ANGLE_ERROR = 1e-6

NEAR = pa.schema({"first_id": pa.string(), "peer_id": pa.string(), "similarity": pa.float64()})


def load_shapes(series: DataFrame) -> DataFrame:
    """Each series' mean load per hour of the day, centred and of length 1.

    Series without a value for some hour, and those with the same load all day, have no shape and are left out.
    """
    hour = F.floor(F.pmod("seq", F.lit(INTERVALS_PER_DAY)) / INTERVALS_PER_HOUR)
    means = F.array(*[F.avg(F.when(hour == h, F.col("value"))) for h in range(24)])
    total = lambda numbers: F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)
    profiles = series.groupBy("series_id").agg(means.alias("load")).filter(
        ~F.exists("load", F.isnull) & (F.array_min("load") < F.array_max("load")))
    centred = profiles.withColumn("mean", total(F.col("load")) / 24).withColumn("load", F.transform("load", lambda x: x - F.col("mean")))
    length = centred.withColumn("length", F.sqrt(total(F.transform("load", lambda x: x * x))))
    # Rounding makes the shapes of proportional loads equal.
    return length.select("series_id", F.transform("load", lambda x: F.round(x / F.col("length"), 12) + 0.0).alias("shape"))


def _matrix(shapes) -> np.ndarray:
    return np.array([np.asarray(s) for s in shapes], dtype="float64").reshape(-1, 24)


def _angles(shapes: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(shapes @ others.T, -1, 1))


def _place(centres: np.ndarray):
    """Each shape's nearest centre and the angle to it."""

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BLOCK):
                part = frame.iloc[at:at + BLOCK]
                angles = _angles(_matrix(part["shape"]), centres)
                yield part.assign(cell=angles.argmin(1), angle=angles.min(1))

    return place


def _visit(centres: np.ndarray, radii: np.ndarray, wanted: int):
    """The cells that can hold one of the ``wanted`` nearest shapes. As centres are shapes too, these are no further than as many centres."""

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BLOCK):
                part = frame.iloc[at:at + BLOCK]
                angles = _angles(_matrix(part["shape"]), centres)
                reach = np.partition(angles, wanted - 1, 1)[:, wanted - 1:wanted] if len(centres) >= wanted else np.pi
                row, cell = np.nonzero(angles - radii <= reach + ANGLE_ERROR)
                yield part.iloc[row][["first_id", "shape"]].assign(cell=cell)

    return visit


def _compare(wanted: int):
    """The ``wanted`` nearest series of a cell to each shape that visits it."""

    def compare(visits: pa.Table, cell: pa.Table) -> pa.Table:
        members = sorted((i.encode(), i, m["shape"]) for m in cell.to_pylist() for i in m["ids"])
        ids, shapes, found = np.array([m[1] for m in members], dtype=object), _matrix(m[2] for m in members), [NEAR.empty_table()]
        for part in visits.to_batches(BLOCK):
            near = np.clip(_matrix(part["shape"].to_pylist()) @ shapes.T, -1, 1).round(10)
            best = np.argsort(-near, axis=1, kind="stable")[:, :wanted]
            first = np.array(part["first_id"].to_pylist(), dtype=object).repeat(best.shape[1])
            found.append(pa.table([first, ids[best].ravel(), np.take_along_axis(near, best, 1).ravel()], NEAR))
        return pa.concat_tables(found)

    return compare


def fleet_twins(series: DataFrame, peers: int = 5) -> DataFrame:
    """For each series the ``peers`` others with the most similar daily load; ties go to the lesser id.

    Series of equal shape share one search, and only the first few of them can be anyone's peers, so a shape that much of the fleet
    has costs no more than others.
    """
    spark, wanted = series.sparkSession, peers + 1  # a series finds itself, too
    ship_package(spark)
    shapes = computed_once(load_shapes(series))
    order = F.row_number().over(Window.partitionBy("shape").orderBy("series_id"))
    distinct = shapes.withColumn("n", order).filter(F.col("n") <= wanted).groupBy("shape").agg(
        F.array_sort(F.collect_list("series_id")).alias("ids")).withColumn("first_id", F.get("ids", F.lit(0)))
    distinct = computed_once(distinct)
    n = distinct.count()
    # The square root of their number of shapes, drawn by hash, are the centres: few enough for every task to know.
    centres = _matrix(r.shape for r in distinct.orderBy(F.xxhash64("first_id"), "first_id").limit(math.isqrt(n) + 1).select("shape").collect())
    placed = computed_once(distinct.mapInPandas(_place(centres), "shape array<double>, ids array<string>, first_id string, cell bigint, angle double"))
    radii = np.full(len(centres), -np.inf)
    for cell, radius in placed.groupBy("cell").agg(F.max("angle")).collect():
        radii[cell] = radius
    visits = placed.mapInPandas(_visit(centres, radii, wanted), "first_id string, shape array<double>, cell bigint").withColumn(
        "part", F.pmod(F.xxhash64("first_id"), F.lit(n // VISITS_PER_TASK + 1)))
    visited = placed.select("cell", "ids", "shape").join(visits.select("cell", F.col("part").alias("for_part")).distinct(), "cell")
    near = visits.groupBy("cell", "part").cogroup(visited.groupBy("cell", "for_part")).applyInArrow(
        _compare(wanted), "first_id string, peer_id string, similarity double")
    rank = F.row_number().over(Window.partitionBy("first_id").orderBy(F.desc("similarity"), "peer_id"))
    nearest = near.withColumn("rank", rank).filter(F.col("rank") <= wanted).groupBy("first_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "peer_id", "similarity"))).alias("near"))
    found = shapes.join(distinct.select("shape", "first_id").join(nearest, "first_id"), "shape")
    others = F.slice(F.filter("near", lambda p: p["peer_id"] != F.col("series_id")), 1, peers)
    return found.select("series_id", F.inline(others)).select("series_id", "peer_id", "similarity")
