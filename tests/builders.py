"""Small input tables built by the tests; every row here is made up for the tests."""

from __future__ import annotations

from essflow import schemas


def reading(seq, station="s1", etype="bms", eid="e1", terminal="t1", ts=1000, name="volt", kind=1,
            analog=None, digital=None, literal=None, remark=None, channel=("10.0.0.1", 9000, "10.0.0.2", 40000)):
    equip = None if station is ... else (station, etype, eid, terminal, None, None, None, None, None)
    return (seq, equip, channel, ts, name, kind, analog, digital, literal, remark)


def readings_df(spark, rows):
    return spark.createDataFrame(rows, schemas.READINGS)


def flat_row(seq, station="s1", etype="bms", eid="e1", ts=1000, name="volt", value="1", remark="", terminal="t1",
             client_port=40000):
    """A flat reading; ``value`` is the field_value text."""
    return dict(seq=seq, station_id=station, equipment_type=etype, equipment_id=eid, ts=ts, field_name=name,
                field_value=value, server_ip="10.0.0.1", server_port=9000, client_ip="10.0.0.2",
                client_port=client_port, terminal_id=terminal, remark=remark, cab="", stack="", cluster="",
                pack="", cell="")


FLAT_DDL = (
    "seq BIGINT, station_id STRING, equipment_type STRING, equipment_id STRING, ts BIGINT, field_name STRING, "
    "field_value STRING, server_ip STRING, server_port INT, client_ip STRING, client_port INT, terminal_id STRING, "
    "remark STRING, cab STRING, stack STRING, cluster STRING, pack STRING, cell STRING"
)


def flat_df(spark, rows):
    cols = [c.split()[0] for c in FLAT_DDL.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], FLAT_DDL)
