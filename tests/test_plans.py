"""Physical plans: shuffles only where a job groups, Python only in decoding, pruned scans."""

from compare import data_dir
from essflow.plans import readings_jobs as RJ
from essflow.plans import series_jobs as SJ
from essflow.plans import topic_jobs as TJ

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_alarm_grading_is_one_stage(spark):
    plan = _plan(RJ.alarm_records(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan
    assert not any(n in plan for n in PYTHON_NODES)


def _read_schema(plan: str) -> str:
    return plan.split("ReadSchema: ")[1].splitlines()[0]


def test_readings_scan_reads_only_needed_fields(spark):
    base = data_dir("sf0.001")
    assert _read_schema(_plan(RJ.select_value(spark, base))) == (
        "struct<seq:bigint,value_kind:int,analog:double,digital:bigint,literal:string>"
    )
    assert _read_schema(_plan(RJ.split_cell(spark, base))) == "struct<seq:bigint,equip_info:struct<equipment_type:string>>"


def test_latest_channel_has_one_shuffle_and_partial_aggregation(spark):
    plan = _plan(RJ.latest_channel(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in plan


def test_pivot_reads_and_shuffles_once_and_stays_in_the_jvm(spark):
    plan = _plan(RJ.wide_rows(spark, data_dir("sf0.001"))).split("+- == Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("FileScan") == 1
    assert not any(n in plan for n in PYTHON_NODES)


def test_python_only_in_decoding(spark):
    base = data_dir("sf0.001")
    assert "MapInArrow" in _plan(TJ.expand_messages(spark, base))
    for job in (RJ.wide_rows, RJ.alarm_transitions, RJ.station_daily_report, SJ.shortest_run):
        assert not any(n in _plan(job(spark, base)) for n in PYTHON_NODES), job.__name__


def test_filters_reach_the_scan(spark):
    plan = _plan(SJ.pack_charge_daily(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(value)]" in plan


def _adapted_plan(df) -> str:
    """The plan as run, after adaptive execution found shuffles it can use twice."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("+- == Initial Plan ==")[0]


def test_previous_rows_come_from_the_same_scan_and_shuffle(spark):
    plan = _adapted_plan(RJ.channel_history(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1


def test_running_maximum_is_combined_before_its_shuffle(spark):
    plan = _plan(RJ.late_readings(spark, data_dir("sf0.001"))).split("+- == Initial Plan ==")[0]
    assert "partial_max" in plan and plan.count("Window [max") == 2


def test_remark_filters_reach_the_files(spark):
    for job, remark in [(RJ.warn_levels, "warn"), (RJ.fault_levels, "fault"), (RJ.filter_meter, "em")]:
        pushed = _plan(job(spark, data_dir("sf0.001"))).split("PushedFilters: ")[1].splitlines()[0]
        assert f"EqualTo(remark,{remark})" in pushed
