"""Alarms that keep occurring together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from essflow.functions import columns as C
from essflow.session import computed_once


def alarm_bundles(records: DataFrame, min_hours: int) -> DataFrame:
    """Sets of alarms that are active within the same hour at a station, in ``min_hours`` station-hours or more.

    A set that occurs only as part of a larger one is left out. ``stations`` counts where the set occurs.
    """
    active = records.filter(C.is_active_level(F.col("alarm_level")))
    hours = active.groupBy("station_id", F.floor(F.col("ts") / C.MS_PER_HOUR).alias("hour")).agg(
        F.array_sort(F.collect_set("alarm_name")).alias("items"))
    together = computed_once(hours.filter(F.size("items") > 1).select("station_id", "items"))
    # Half an hour less than the least number, as a share, is safe from rounding.
    support = min(1.0, (min_hours - 0.5) / max(1, together.count()))
    found = FPGrowth(itemsCol="items", minSupport=support).fit(together).freqItemsets
    sets = computed_once(found.filter((F.size("items") > 1) & (F.col("freq") >= min_hours)).select(F.array_sort("items").alias("alarms"), "freq"))
    parts = sets.select(F.explode(F.transform("alarms", lambda name: F.array_remove("alarms", name))).alias("alarms"), "freq").distinct()
    whole = sets.join(parts, ["alarms", "freq"], "left_anti")
    # Stations repeat the same few combinations, so each is looked at once.
    seen = together.distinct().select("station_id", "items", F.explode("items").alias("first"))
    places = whole.withColumn("first", F.col("alarms")[0]).join(seen, "first").filter(F.size(F.array_except("alarms", "items")) == 0)
    return places.groupBy("alarms", F.col("freq").alias("hours")).agg(F.count_distinct("station_id").alias("stations"))
