"""Gateway connections: the latest connection per station and the history of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from essflow.functions import columns as C
from essflow.operators import sequence
from essflow.operators.joins import fix_small

ENDPOINTS = ["server_ip", "server_port", "client_ip", "client_port"]


def latest_channel(flat: DataFrame) -> DataFrame:
    """Per station, the connection of its reading with the greatest ts; the smallest seq wins a tie.

    A single aggregation with ``max_by``: partial aggregation keeps one candidate per
    station per task before the shuffle, so a hub station costs no more than any other.
    """
    winner = F.max_by(
        F.struct("seq", "ts", "terminal_id", *ENDPOINTS), F.struct(F.col("ts"), (-F.col("seq")).alias("n"))
    )
    latest = flat.groupBy("station_id").agg(winner.alias("r"))
    return channel_records(latest.select("station_id", "r.*"))


def channel_records(rows: DataFrame) -> DataFrame:
    """Latest-connection rows addressed to their gateway's channel table."""
    return rows.select(
        F.lit("channel").alias("family"),
        C.join_name(F.lit("channel_info"), F.col("terminal_id")).alias("table_name"),
        F.lit("channel_info").alias("data_type"),
        "station_id",
        "seq",
        "ts",
        "terminal_id",
        *ENDPOINTS,
    )


def _telling_rows(rows: DataFrame) -> DataFrame:
    """The rows that can begin a new connection, and one row, without ``seq``, for every hour that just continues the one before.

    Most gateways keep their endpoints for days. Which hours hold only the endpoints of the hour before is found
    with small groups, so their rows need not be put in order.
    """
    hour = F.floor(F.col("ts") / F.lit(C.MS_PER_HOUR)).alias("_hour")
    spans = rows.groupBy("terminal_id", hour, "ep").agg(F.min("ts").alias("ts"))
    hours = spans.groupBy("terminal_id", "_hour").agg(F.min("ts").alias("ts"), F.min("ep").alias("ep"), F.count(F.lit(1)).alias("_n"))
    before = F.lag(F.when(F.col("_n") == 1, F.col("ep"))).over(Window.partitionBy("terminal_id").orderBy("_hour"))
    known, small = fix_small(hours.withColumn("_steady", (F.col("_n") == 1) & F.col("ep").eqNullSafe(before)))
    open_hours = known.filter(~F.col("_steady")).select("terminal_id", "_hour")
    telling = rows.withColumn("_hour", hour).join(F.broadcast(open_hours) if small else open_hours, ["terminal_id", "_hour"], "left_semi")
    return telling.drop("_hour").unionByName(known.filter("_steady").select("terminal_id", "ts", "ep"), allowMissingColumns=True)


def channel_history(nested_with_flat: DataFrame) -> DataFrame:
    """Each change of a gateway's endpoints in (ts, seq) order; the first reading always counts.

    Expects flat readings of rows whose channel was set.
    """
    with_prev = sequence.with_previous(
        _telling_rows(nested_with_flat.select("terminal_id", "station_id", "seq", "ts", F.struct(*ENDPOINTS).alias("ep"))),
        group=["terminal_id"],
        order=["ts", "seq"],
        carry=["ep"],
        chunk=sequence.day_chunk(F.col("ts")),
    )
    changed = with_prev.filter(F.col("_first") | ~F.col("ep").eqNullSafe(F.col("prev_ep")))
    return changed.select("terminal_id", "station_id", "seq", "ts", "ep.*")
