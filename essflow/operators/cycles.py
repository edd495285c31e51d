"""Charge cycles of battery packs by depth, counted from their currents by the rainflow method."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from essflow.session import ship_package

# Samples are a minute apart, so levels are in mA minutes.
MA_MINUTES_PER_AH = 60_000
# Samples of one series that are reduced together.
SAMPLES_PER_CHUNK = 1 << 16

LONGS = pa.list_(pa.int64())
CHUNKS = pa.schema({"series_id": pa.string(), "chunk": pa.int64(), "levels": LONGS, "depths": LONGS, "counts": LONGS})
CYCLES = pa.schema({"series_id": pa.string(), "depth_ah": pa.int64(), "full_cycles": pa.int64(), "half_cycles": pa.int64()})


def close_cycles(levels: Iterable[int]) -> tuple[list[int], list[int]]:
    """Take every full cycle out of a course of levels: the turning points left, and the height of each cycle.

    A cycle is full when its two turning points lie within the moves before and after it. The first and last level stay, so courses
    can be reduced piece by piece, and what is left of the pieces joined and reduced again.
    """
    left, full = [], []
    for level in levels:
        if left and level == left[-1]:
            continue
        if len(left) > 1 and (left[-1] > left[-2]) == (level > left[-1]):
            left[-1] = level
        else:
            left.append(level)
        while len(left) > 3 and abs(left[-2] - left[-3]) <= min(abs(left[-3] - left[-4]), abs(left[-1] - left[-2])):
            full.append(abs(left[-2] - left[-3]))
            del left[-3:-1]
    return left, full


def _reduce_chunk(samples: pa.Table) -> pa.Table:
    left, full = close_cycles(accumulate(samples.sort_by("seq")["value"].to_pylist(), initial=0))
    depths = Counter(height // MA_MINUTES_PER_AH for height in full)
    return pa.Table.from_pylist([{"series_id": samples["series_id"][0].as_py(), "chunk": samples["chunk"][0].as_py(), "levels": left,
                                  "depths": list(depths), "counts": list(depths.values())}], CHUNKS)


def _join_chunks(chunks: pa.Table) -> pa.Table:
    levels, full_cycles = [0], Counter()
    for chunk in chunks.sort_by("chunk").to_pylist():
        start = levels[-1]
        levels, full = close_cycles([*levels, *(start + level for level in chunk["levels"])])
        full_cycles.update(height // MA_MINUTES_PER_AH for height in full)
        full_cycles.update(dict(zip(chunk["depths"], chunk["counts"])))
    half_cycles = Counter(abs(b - a) // MA_MINUTES_PER_AH for a, b in zip(levels, levels[1:]))
    return pa.Table.from_pylist([{"series_id": chunks["series_id"][0].as_py(), "depth_ah": depth, "full_cycles": full_cycles[depth],
                                  "half_cycles": half_cycles[depth]} for depth in full_cycles | half_cycles], CYCLES)


def pack_cycles(currents: DataFrame, samples_per_chunk: int = SAMPLES_PER_CHUNK) -> DataFrame:
    """Full and half cycles of each series by depth in whole Ah; null samples change nothing.

    Each stretch of a series is reduced on its own, so no task holds more than ``samples_per_chunk`` samples. What is left of a stretch
    is a swing that first widens and then narrows, far shorter than the stretch, and these are joined per series.
    """
    ship_package(currents.sparkSession)
    samples = currents.filter(F.col("value").isNotNull()).select(
        "series_id", "seq", "value", F.floor(F.col("seq") / samples_per_chunk).alias("chunk"))
    reduced = samples.groupBy("series_id", "chunk").applyInArrow(_reduce_chunk, from_arrow_schema(CHUNKS))
    return reduced.groupBy("series_id").applyInArrow(_join_chunks, from_arrow_schema(CYCLES))
