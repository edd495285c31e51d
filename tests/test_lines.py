"""Text lines for a time-series database."""

from compare import data_dir, rows_of_spark, same_rows
from essflow import schemas
from essflow.operators import readings as R
from essflow.plans import write_jobs as WJ
from essflow.sinks import lines as LN
from essflow.sources import tables


def _line(r):
    """The line of a routed row, put together piece by piece."""
    flat = lambda text: str(text).replace("\r", " ").replace("\n", " ")
    name = lambda text: "".join("\\" + c if c in ",= " else c for c in flat(text))
    value = lambda text: '"' + "".join("\\" + c if c in '"\\' else c for c in flat(text)) + '"'
    tags = "".join(f",{tag}={name(r[tag])}" for tag in LN.TAGS if r[tag] not in (None, ""))
    if r["family"] == "alarm":
        fields = [("alarm_level", r["alarm_level"])]
    elif r["family"] == "channel":
        fields = [(n, r[n]) for n in LN.CHANNEL_FIELDS]
    else:
        fields = sorted((r["fields"] or {}).items(), key=lambda f: f[0].encode())
    body = ",".join(f"{name(n)}={value(v)}" for n, v in fields if n and v is not None)
    return f"{r['family']}{tags} {body} {r['ts']}" if body else None


def test_lines_of_made_up_and_stored_rows(spark, tmp_path):
    empty = dict.fromkeys(schemas.ROUTED.fieldNames())
    # Made-up rows for the test, with marks that need a backslash.
    rows = [empty | dict(family="alarm", table_name="warn_S1_P1_pcs", ts=1772409600000, station_id="S1", equipment_type="pcs", equipment_id="P1",
                         terminal_id="G1", alarm_name="over_volt", alarm_level="2"),
            empty | dict(family="cell", table_name="a,b=c d\\", ts=-5, station_id="", fields={"b\n": 'say "hi"\\\r', "": "x", "a=": "", "é": None, "B": "1"}),
            empty | dict(family="meter", table_name="m", ts=1, fields={"x": None}), empty | dict(family="alarm", table_name="m", ts=1),
            empty | dict(family="channel", table_name="c", ts=2, server_port=0, client_ip="")]
    made_up = spark.createDataFrame([tuple(r.values()) for r in rows], schemas.ROUTED)
    stored = WJ.routed_rows(R.flatten_readings(tables.readings(spark, data_dir("odd"))))
    for routed in (made_up, stored):
        want = [(r["family"], r["table_name"], r["ts"], _line(r)) for r in routed.collect() if _line(r)]
        ok, diff = same_rows(rows_of_spark(LN.line_records(routed)), want)
        assert ok, diff
    first = LN.line_records(made_up).first().line
    assert first == ('alarm,table_name=warn_S1_P1_pcs,station_id=S1,equipment_type=pcs,equipment_id=P1,terminal_id=G1,alarm_name=over_volt '
                     'alarm_level="2" 1772409600000')
    LN.write_lines(LN.line_records(made_up), f"{tmp_path}/lines")
    written = spark.read.text(f"{tmp_path}/lines").select("value")
    ok, diff = same_rows(rows_of_spark(written), rows_of_spark(LN.line_records(made_up).select("line")))
    assert ok, diff
