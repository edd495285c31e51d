"""Routed rows as text lines that a time-series database loads into per-device tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAGS = ["table_name", "station_id", "equipment_type", "equipment_id", "terminal_id", "alarm_name"]
CHANNEL_FIELDS = ["server_ip", "server_port", "client_ip", "client_port"]


def _one_line(text: Column) -> Column:
    return F.translate(text, "\r\n", "  ")


def _name(text: Column) -> Column:
    return F.regexp_replace(_one_line(text), r"([,= ])", r"\\$1")


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.regexp_replace(_one_line(text), r'(["\\])', r"\\$1"), F.lit('"'))


def line_records(routed: DataFrame) -> DataFrame:
    """One line per routed row: family, tags, fields and time. A row without any field gives none."""
    tags = [F.when(F.col(tag) != "", F.concat(F.lit(f",{tag}="), _name(F.col(tag)))).otherwise("") for tag in TAGS]
    field = lambda name: F.struct(F.lit(name).alias("key"), F.col(name).cast("string").alias("value"))
    fields = (F.when(F.col("family") == "alarm", F.array(field("alarm_level")))
              .when(F.col("family") == "channel", F.array(*map(field, CHANNEL_FIELDS)))
              .otherwise(F.array_sort(F.map_entries("fields"))))
    known = F.filter(fields, lambda f: f["value"].isNotNull() & (f["key"] != ""))
    body = F.array_join(F.transform(known, lambda f: F.concat(_name(f["key"]), F.lit("="), _quoted(f["value"]))), ",")
    lines = routed.withColumn("body", F.coalesce(body, F.lit(""))).filter(F.col("body") != "")
    return lines.select("family", "table_name", "ts",
                        F.concat("family", *[F.coalesce(tag, F.lit("")) for tag in tags], F.lit(" "), "body", F.lit(" "), F.col("ts").cast("string")).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the lines as text files, a folder per family."""
    lines.select("family", "line").write.partitionBy("family").text(path)
