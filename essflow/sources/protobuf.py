"""Protobuf (proto3) codecs for the two topics, run as Arrow-batched Python tasks.

The wire formats:

* reading: 1 ``equip_info`` {1 station_id, 2 equipment_type, 3 equipment_id,
  4 terminal_id, 5 cab, 6 stack, 7 cluster, 8 pack, 9 cell; all string},
  2 ``channel`` {1 server_ip string, 2 server_port int32, 3 client_ip string,
  4 client_port int32}, 3 timestamp int64, 4 property_name string, 5 value_kind int32,
  6 analog double, 7 digital int64, 8 literal string, 9 remark string.
* raw message: 1 rule_key string, 2 station_id string, 3 terminal_id string,
  4 timestamp int64, 5 channel (as above), 6 payload bytes.

Descriptors are built in Python, so no generated code or ``protoc`` is needed. Where
the cluster has the ``spark-protobuf`` package, :func:`descriptor_set` feeds
``from_protobuf``; the Arrow path here works everywhere, keeps Spark's partitioning
and moves whole column batches, not rows, between the JVM and Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from essflow import schemas
from essflow.session import ship_package

PACKAGE = "essflow.wire"

_FD = None  # filled lazily: google.protobuf is imported only inside tasks and codecs

_EQUIP_NAMES = [f.name for f in schemas.EQUIP_INFO.fields]
_CHANNEL_FIELDS = [("server_ip", "string"), ("server_port", "int32"), ("client_ip", "string"),
                   ("client_port", "int32")]
_READING_FIELDS = [("equip_info", "EquipInfo"), ("channel", "Channel"), ("timestamp", "int64"),
                   ("property_name", "string"), ("value_kind", "int32"), ("analog", "double"),
                   ("digital", "int64"), ("literal", "string"), ("remark", "string")]
_MESSAGE_FIELDS = [("rule_key", "string"), ("station_id", "string"), ("terminal_id", "string"),
                   ("timestamp", "int64"), ("channel", "Channel"), ("payload", "bytes")]


@lru_cache(maxsize=1)
def _file_descriptor():
    from google.protobuf import descriptor_pb2

    fdp = descriptor_pb2.FileDescriptorProto(name="essflow_wire.proto", package=PACKAGE, syntax="proto3")
    fd = descriptor_pb2.FieldDescriptorProto
    scalar = {"string": fd.TYPE_STRING, "int32": fd.TYPE_INT32, "int64": fd.TYPE_INT64,
              "double": fd.TYPE_DOUBLE, "bytes": fd.TYPE_BYTES}

    def add(name, fields):
        m = fdp.message_type.add(name=name)
        for number, (fname, ftype) in enumerate(fields, start=1):
            if ftype in scalar:
                m.field.add(name=fname, number=number, type=scalar[ftype], label=fd.LABEL_OPTIONAL)
            else:
                m.field.add(name=fname, number=number, type=fd.TYPE_MESSAGE, label=fd.LABEL_OPTIONAL,
                            type_name=f".{PACKAGE}.{ftype}")

    add("EquipInfo", [(n, "string") for n in _EQUIP_NAMES])
    add("Channel", _CHANNEL_FIELDS)
    add("Reading", _READING_FIELDS)
    add("RawMessage", _MESSAGE_FIELDS)
    return fdp


def descriptor_set() -> bytes:
    """The serialized ``FileDescriptorSet`` of the wire messages, for ``from_protobuf``."""
    from google.protobuf import descriptor_pb2

    return descriptor_pb2.FileDescriptorSet(file=[_file_descriptor()]).SerializeToString()


@lru_cache(maxsize=4)
def message_class(name: str):
    """The Python message class of ``Reading`` or ``RawMessage``."""
    from google.protobuf import descriptor_pool, message_factory

    pool = descriptor_pool.DescriptorPool()
    pool.Add(_file_descriptor())
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{PACKAGE}.{name}"))


# Spark types of the decoded fields.
READING_DECODED = T.StructType(schemas.READING_FIELDS)
MESSAGE_DECODED = T.StructType(schemas.MESSAGE_FIELDS)

def _struct(children: dict[str, tuple[list, pa.DataType]], valid: list[bool]) -> pa.StructArray:
    arrays = [pa.array(vals, typ) for vals, typ in children.values()]
    mask = pa.array([not v for v in valid], pa.bool_())
    return pa.StructArray.from_arrays(arrays, names=list(children), mask=mask)


def _channel_columns(channels, valid) -> pa.StructArray:
    ip_s, port_s, ip_c, port_c = [], [], [], []
    for ch in channels:
        if ch is None:
            ip_s.append(None), port_s.append(None), ip_c.append(None), port_c.append(None)
        else:
            ip_s.append(ch.server_ip), port_s.append(ch.server_port)
            ip_c.append(ch.client_ip), port_c.append(ch.client_port)
    return _struct({"server_ip": (ip_s, pa.string()), "server_port": (port_s, pa.int32()),
                    "client_ip": (ip_c, pa.string()), "client_port": (port_c, pa.int32())}, valid)


def _decode_batches(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    """Decode the ``value`` column of each batch; keep pass-through columns; add ``error``."""
    from google.protobuf.message import DecodeError

    cls = message_class(kind)
    for batch in batches:
        values = batch.column(batch.schema.get_field_index("value")).to_pylist()
        n = len(values)
        errors: list[str | None] = [None] * n
        msgs = [None] * n
        for i, raw in enumerate(values):
            if raw is None:
                errors[i] = "null_value"
                continue
            m = cls()
            try:
                m.ParseFromString(raw)
            except (DecodeError, ValueError, RuntimeError):
                errors[i] = "undecodable"
                continue
            msgs[i] = m
        cols = {name: batch.column(batch.schema.get_field_index(name)) for name in batch.schema.names
                if name != "value"}
        if kind == "Reading":
            decoded = _reading_columns(msgs)
        else:
            decoded = _message_columns(msgs)
        arrays = list(cols.values()) + list(decoded.values()) + [pa.array(errors, pa.string())]
        names = list(cols.keys()) + list(decoded.keys()) + ["error"]
        if "value" in batch.schema.names:
            arrays.append(batch.column(batch.schema.get_field_index("value")))
            names.append("value")
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def _reading_columns(msgs) -> dict[str, pa.Array]:
    valid = [m is not None for m in msgs]
    equip = {n: [] for n in _EQUIP_NAMES}
    for m in msgs:
        e = m.equip_info if m is not None else None
        for n, col in equip.items():
            col.append(getattr(e, n) if e is not None else None)

    def field(name):
        return [getattr(m, name) if m is not None else None for m in msgs]

    return {
        "equip_info": _struct({n: (v, pa.string()) for n, v in equip.items()}, valid),
        "channel": _channel_columns([m.channel if m is not None else None for m in msgs], valid),
        "timestamp": pa.array(field("timestamp"), pa.int64()),
        "property_name": pa.array(field("property_name"), pa.string()),
        "value_kind": pa.array(field("value_kind"), pa.int32()),
        "analog": pa.array(field("analog"), pa.float64()),
        "digital": pa.array(field("digital"), pa.int64()),
        "literal": pa.array(field("literal"), pa.string()),
        "remark": pa.array(field("remark"), pa.string()),
    }


def _message_columns(msgs) -> dict[str, pa.Array]:
    valid = [m is not None for m in msgs]

    def field(name):
        return [getattr(m, name) if m is not None else None for m in msgs]

    return {
        "rule_key": pa.array(field("rule_key"), pa.string()),
        "station_id": pa.array(field("station_id"), pa.string()),
        "terminal_id": pa.array(field("terminal_id"), pa.string()),
        "timestamp": pa.array(field("timestamp"), pa.int64()),
        "channel": _channel_columns([m.channel if m is not None else None for m in msgs], valid),
        "payload": pa.array(field("payload"), pa.binary()),
    }


def decode(records: DataFrame, kind: str, keep: list[str], keep_value: bool = False) -> DataFrame:
    """Decode ``value`` as ``kind`` (``Reading`` or ``RawMessage``) in Arrow batches.

    Returns the ``keep`` columns, the decoded fields (null when the record failed) and
    ``error``: null, ``null_value`` or ``undecodable``. With ``keep_value`` the raw bytes
    are kept in ``value`` for rejects. Works on batch and streaming DataFrames.
    """
    decoded = READING_DECODED if kind == "Reading" else MESSAGE_DECODED
    fields = [records.schema[c] for c in keep] + list(decoded.fields) + [T.StructField("error", T.StringType())]
    if keep_value:
        fields.append(T.StructField("value", T.BinaryType()))
    cols = keep + ["value"]
    out_schema = T.StructType(fields)
    ship_package(records.sparkSession)

    def run(batches):
        for b in _decode_batches(batches, kind):
            if not keep_value:
                b = b.drop_columns(["value"]) if "value" in b.schema.names else b
            yield b

    return records.select(*cols).mapInArrow(run, out_schema)


def _python_values(column: pa.Array) -> list:
    """The values of a column, None where null; a struct gives a dictionary, or None where all its fields are null.

    NumPy converts whole columns many times faster than Arrow does value by value, but knows no nulls among numbers.
    """
    if pa.types.is_struct(column.type):
        names, unset = [field.name for field in column.type], (None,) * column.type.num_fields
        return [None if row == unset else dict(zip(names, row)) for row in zip(*map(_python_values, column.flatten()))]
    if pa.types.is_string(column.type) or not column.null_count:
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def encode_readings(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Encode rows carrying the reading fields (``equip_info``, ``channel``, ...) as ``value`` bytes."""
    fields = [rows.schema[c] for c in keep] + [T.StructField("value", T.BinaryType())]
    names = [f.name for f in READING_DECODED.fields]

    def run(batches):
        cls = message_class("Reading")
        for batch in batches:
            values = zip(*[_python_values(batch.column(batch.schema.get_field_index(n))) for n in names])
            out = [cls(**dict(zip(names, row))).SerializeToString() for row in values]
            kept = [batch.column(batch.schema.get_field_index(f"_keep_{c}")) for c in keep]
            yield pa.RecordBatch.from_arrays(kept + [pa.array(out, pa.binary())], names=keep + ["value"])

    kept_cols = [F.col(c).alias(f"_keep_{c}") for c in keep]
    ship_package(rows.sparkSession)
    return rows.select(*kept_cols, *names).mapInArrow(run, T.StructType(fields))


def seq_column(partition="partition", offset="offset"):
    """Arrival position of a topic record: ``partition * 2^48 + offset``."""
    return F.shiftleft(F.col(partition).cast("bigint"), 48) + F.col(offset)
