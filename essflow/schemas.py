"""Schemas of the stored tables, the topics and the output records."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

EQUIP_INFO = T.StructType(
    [T.StructField(n, S) for n in (
        "station_id", "equipment_type", "equipment_id", "terminal_id",
        "cab", "stack", "cluster", "pack", "cell",
    )]
)

CHANNEL = T.StructType(
    [
        T.StructField("server_ip", S),
        T.StructField("server_port", I),
        T.StructField("client_ip", S),
        T.StructField("client_port", I),
    ]
)

# The nested reading as landed from the reading topic.
READING_FIELDS = [
    T.StructField("equip_info", EQUIP_INFO),
    T.StructField("channel", CHANNEL),
    T.StructField("timestamp", L),
    T.StructField("property_name", S),
    T.StructField("value_kind", I),
    T.StructField("analog", D),
    T.StructField("digital", L),
    T.StructField("literal", S),
    T.StructField("remark", S),
]

READINGS = T.StructType([T.StructField("seq", L, False)] + READING_FIELDS)

TOPIC = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", S),
        T.StructField("partition", I),
        T.StructField("offset", L),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# One record per distinct payload of a topic.
TOPIC_DISTINCT = T.StructType(
    [T.StructField("partition", I), T.StructField("offset", L), T.StructField("value", T.BinaryType())]
)

PARSE_RULES = T.StructType(
    [
        T.StructField("rule_key", S),
        T.StructField("equipment_type", S),
        T.StructField("equipment_id", S),
        T.StructField("property_name", S),
        T.StructField("remark", S),
        T.StructField("value_kind", I),
        T.StructField("start", I),
        T.StructField("width", I),
        T.StructField("divisor", D),
    ]
)

SERIES = T.StructType(
    [T.StructField("series_id", S), T.StructField("seq", L), T.StructField("value", L)]
)

STATION_LAYOUT = T.StructType(
    [T.StructField("slot_id", L)] + [T.StructField(n, S) for n in ("station_id", "cab", "stack", "cluster", "pack", "pack_id", "bms_id")]
)

CHARGE_LOG = T.StructType(
    [
        T.StructField("log_id", L),
        T.StructField("pack_id", S),
        T.StructField("ts", L),
        T.StructField("current", D),
        T.StructField("cell_volts", T.ArrayType(D)),
        T.StructField("cell_temps", T.ArrayType(D)),
        T.StructField("warnings", T.ArrayType(S)),
    ]
)

# The raw device message as carried by the message topic.
MESSAGE_FIELDS = [
    T.StructField("rule_key", S),
    T.StructField("station_id", S),
    T.StructField("terminal_id", S),
    T.StructField("timestamp", L),
    T.StructField("channel", CHANNEL),
    T.StructField("payload", T.BinaryType()),
]

TABLE_SCHEMAS = {
    "readings": READINGS,
    "reading_feed": TOPIC,
    "message_feed": TOPIC,
    "parse_rules": PARSE_RULES,
    "energy_intervals": SERIES,
    "pack_currents": SERIES,
    "station_layout": STATION_LAYOUT,
    "charge_log": CHARGE_LOG,
}

# Column order of a flat reading.
FLAT_COLUMNS = [
    "seq", "station_id", "equipment_type", "equipment_id", "ts", "field_name", "field_value",
    "server_ip", "server_port", "client_ip", "client_port", "terminal_id", "remark",
    "cab", "stack", "cluster", "pack", "cell",
]

# Column order shared by the wide row families.
WIDE_COLUMNS = [
    "family", "table_name", "data_type", "ts", "station_id", "equipment_type", "equipment_id", "fields",
]

# Column order of alarm records.
ALARM_COLUMNS = [
    "seq", "family", "table_name", "data_type", "ts", "station_id", "equipment_type",
    "equipment_id", "terminal_id", "alarm_name", "alarm_level",
]

# Column order of latest-channel records.
CHANNEL_COLUMNS = [
    "family", "table_name", "data_type", "station_id", "seq", "ts", "terminal_id",
    "server_ip", "server_port", "client_ip", "client_port",
]

# One layout for every routed family, as stored by the routed table.
ROUTED = T.StructType(
    [
        T.StructField("family", S),
        T.StructField("table_name", S),
        T.StructField("data_type", S),
        T.StructField("ts", L),
        T.StructField("day", T.DateType()),
        T.StructField("station_id", S),
        T.StructField("equipment_type", S),
        T.StructField("equipment_id", S),
        T.StructField("terminal_id", S),
        T.StructField("alarm_name", S),
        T.StructField("alarm_level", S),
        T.StructField("fields", T.MapType(S, S)),
        T.StructField("server_ip", S),
        T.StructField("server_port", I),
        T.StructField("client_ip", S),
        T.StructField("client_port", I),
    ]
)
