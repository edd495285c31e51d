"""Raw device messages: decoding, expansion into readings by layout rules, and rejects.

A raw message carries a packed binary payload whose layout is named by its
``rule_key``. Each rule of that key extracts one property: kinds 1 and 2 read an
unsigned big-endian integer of up to 4 bytes (kind 1 divides it by ``divisor``),
kind 3 reads UTF-8 text. The expansion is a join of messages with the rules, with
every byte operation done by built-in expressions; each rule succeeds or fails alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from essflow.functions import columns as C
from essflow.operators import alarms as A
from essflow.operators.joins import join_small
from essflow.sources import protobuf as PB

MESSAGE_OUT = ["seq", "partition", "offset", "arrived", "rule_key", "station_id", "terminal_id",
               "timestamp", "channel", "payload"]

EXPANDED_OUT = ["seq", "station_id", "terminal_id", "equipment_type", "equipment_id", "ts", "property_name",
                "value_kind", "analog", "digital", "literal", "remark", "server_ip", "server_port",
                "client_ip", "client_port"]

# Widest integer a rule may read, in bytes.
MAX_INT_WIDTH = 4


def decode_feed(records: DataFrame) -> DataFrame:
    """Every message record with its decoded message, ``error`` and raw ``value``."""
    positioned = records.withColumn("seq", PB.seq_column()).withColumn("arrived", F.col("timestamp")).drop(
        "timestamp"
    )
    return PB.decode(positioned, "RawMessage", keep=["seq", "partition", "offset", "arrived"], keep_value=True)


def decoded_messages(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("error").isNull()).select(*MESSAGE_OUT)


def record_rejects(decoded: DataFrame) -> DataFrame:
    """Message records that carry no value or do not decode, in the quarantine layout."""
    return decoded.filter(F.col("error").isNotNull()).select(
        "seq", "partition", "offset", F.lit(None).cast("string").alias("rule_key"),
        F.lit(None).cast("string").alias("property_name"), F.col("error").alias("reason"),
    )


def apply_rules(messages: DataFrame, rules: DataFrame, broadcast_rules: bool | None = None) -> DataFrame:
    """Every (message, rule) pair with the same key, with the extracted value or a failure ``reason``.

    The rules table is small and fixed; its size is checked before it is broadcast, so
    the messages are never shuffled for the join. A caller that has already checked
    the rules (a stream, once at start) passes ``broadcast_rules``.
    """
    r = rules.select(
        "rule_key", "equipment_type", "equipment_id", "property_name",
        F.coalesce(F.col("remark"), F.lit("")).alias("remark"),
        "value_kind", "start", "width", "divisor",
    )
    if broadcast_rules is None:
        pairs = join_small(messages, r, ["rule_key"])
    else:
        pairs = messages.join(F.broadcast(r) if broadcast_rules else r, ["rule_key"])
    kind, start, width, divisor = F.col("value_kind"), F.col("start"), F.col("width"), F.col("divisor")
    is_int = kind.isin(C.KIND_ANALOG, C.KIND_DIGITAL)
    bad_rule = (
        (start < 1)
        | (width < 1)
        | (is_int & (width > MAX_INT_WIDTH))
        | ((kind == C.KIND_ANALOG) & (divisor.isNull() | (divisor == 0)))
        | ~kind.isin(C.KIND_ANALOG, C.KIND_DIGITAL, C.KIND_LITERAL)
    )
    out_of_range = (start.cast("bigint") + width - 1) > F.length("payload")
    raw = F.substring("payload", start, width)
    text = raw.cast("string")
    bad_text = (kind == C.KIND_LITERAL) & ~F.is_valid_utf8(text)
    reason = (
        F.when(bad_rule, F.lit("bad_rule"))
        .when(out_of_range, F.lit("out_of_range"))
        .when(bad_text, F.lit("bad_text"))
    )
    number = F.conv(F.hex(raw), 16, 10).cast("bigint")
    ok = reason.isNull()
    return pairs.select(
        "*",
        reason.alias("reason"),
        F.when(ok & (kind == C.KIND_ANALOG), number / divisor).alias("analog"),
        F.when(ok & (kind == C.KIND_DIGITAL), number).alias("digital"),
        F.when(ok & (kind == C.KIND_LITERAL), text).alias("literal"),
    )


def expanded_readings(pairs: DataFrame) -> DataFrame:
    """The successful pairs of :func:`apply_rules` as readings."""
    return pairs.filter(F.col("reason").isNull()).select(
        "seq", "station_id", "terminal_id", "equipment_type", "equipment_id",
        F.col("timestamp").alias("ts"), "property_name", "value_kind", "analog", "digital", "literal",
        "remark", "channel.server_ip", "channel.server_port", "channel.client_ip", "channel.client_port",
    )


def rule_rejects(pairs: DataFrame) -> DataFrame:
    """The failing pairs of :func:`apply_rules` in the quarantine layout."""
    return pairs.filter(F.col("reason").isNotNull()).select(
        "seq", "partition", "offset", "rule_key", "property_name", "reason"
    )


def rule_coverage(messages: DataFrame, rules: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per layout key: messages that arrived, rules defined, readings produced and rules failed."""
    m = messages.groupBy("rule_key").agg(F.count(F.lit(1)).alias("messages"))
    r = rules.groupBy("rule_key").agg(F.count(F.lit(1)).alias("rules"))
    p = pairs.groupBy("rule_key").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("readings"),
        F.count(F.col("reason")).alias("failures"),
    )
    joined = m.join(r, "rule_key", "full").join(p, "rule_key", "left")
    return joined.select(
        "rule_key",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("messages", "rules", "readings",
                                                                              "failures")]
    )


def flat_readings(expanded: DataFrame) -> DataFrame:
    """Expanded readings with the name and the value as text that flat readings have."""
    value = C.select_value(F.col("value_kind"), F.col("analog"), F.col("digital"), F.col("literal"))
    return expanded.withColumns({"field_value": value, "field_name": F.col("property_name")})


def message_alarms(expanded: DataFrame) -> DataFrame:
    """Alarm readings produced by raw messages, graded as flat alarm readings are."""
    flat = flat_readings(expanded)
    graded = A.grade(flat.filter(C.is_alarm_remark(F.col("remark"))), extra=("property_name",))
    return graded.select(
        "seq", "property_name", "table_name", "ts", "station_id", "equipment_type", "equipment_id", "terminal_id",
        "alarm_name", "alarm_level",
    )


def publish_records(expanded: DataFrame) -> DataFrame:
    """Expanded readings as reading-topic records: key = gateway id, value = encoded reading."""
    nested = expanded.select(
        "seq",
        "property_name",
        F.encode(F.col("terminal_id"), "UTF-8").alias("key"),
        F.struct(
            F.col("station_id"), F.col("equipment_type"), F.col("equipment_id"), F.col("terminal_id"),
            *[F.lit("").alias(n) for n in ("cab", "stack", "cluster", "pack", "cell")],
        ).alias("equip_info"),
        F.struct("server_ip", "server_port", "client_ip", "client_port").alias("channel"),
        F.col("ts").alias("timestamp"),
        F.col("value_kind"),
        F.col("analog"),
        F.col("digital"),
        F.col("literal"),
        F.col("remark"),
    )
    return PB.encode_readings(nested, keep=["seq", "property_name", "key"])
