"""Sums of equally long number arrays, one from each task, added up by Spark."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def as_matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists are equally long, as one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``part`` over all batches of ``rows``: an array of ``size`` doubles.

    Every task adds up its own batches. About the square root of as many tasks add up those sums, so that
    the driver gets few rows of fixed size however large the table is.
    """
    def add(batches: Iterator[pa.RecordBatch], one: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += one(batch)
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["sums"])

    first = rows.mapInArrow(lambda batches: add(batches, part), "sums array<double>")
    tasks = max(1, math.isqrt(rows.rdd.getNumPartitions()))
    second = first.repartition(tasks).mapInArrow(lambda batches: add(batches, lambda batch: as_matrix(batch.column(0)).sum(0)), "sums array<double>")
    return np.sum([np.array(row["sums"]) for row in second.collect()], axis=0) if size else np.zeros(0)
