"""Table sinks, whole jobs that store their results, and the shape of the physical plans."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from bedside.plans import features, meld, sirs, study
from bedside.plans.first_values import run_first_wbc
from bedside.sources import sinks
from bedside.sources.sinks import StagingArea, replace_table, stage_table
from bedside.sources.tables import ClinicalTables


def test_replace_table_replaces(spark):
    replace_table(spark.range(5), "sink_replace", "sink_tests")
    assert replace_table(spark.range(3), "sink_replace", "sink_tests").count() == 3


def test_failed_write_keeps_the_earlier_table(spark):
    replace_table(spark.range(4), "sink_kept", "sink_tests")
    with pytest.raises(Exception, match="broken row"):
        replace_table(spark.range(9).withColumn("id", F.raise_error(F.lit("broken row")).cast("long")), "sink_kept", "sink_tests")
    assert spark.table("sink_tests.sink_kept").count() == 4
    kept = spark.table("sink_tests.sink_kept")
    assert replace_table(kept.where("id > 0"), "sink_kept", "sink_tests").count() == 3


def test_leftover_files_do_not_block_a_rerun(spark):
    replace_table(spark.range(1), "sink_other", "sink_tests")
    home = spark.catalog.getDatabase("sink_tests").locationUri
    spark.range(7).write.mode("overwrite").parquet(f"{home}/sink_left")
    assert replace_table(spark.range(2), "sink_left", "sink_tests").count() == 2


def test_stage_table_refuses_to_overwrite(spark):
    stage_table(spark.range(2), "sink_staged", "sink_tests")
    with pytest.raises(AnalysisException):
        stage_table(spark.range(2), "sink_staged", "sink_tests")


def test_staging_area_drops_its_tables_even_on_failure(spark):
    with pytest.raises(RuntimeError):
        with StagingArea(spark, "failing", "sink_tests") as area:
            area.stage(spark.range(1), "a")
            raise RuntimeError("step failed")
    names = [t.name for t in spark.catalog.listTables("sink_tests")]
    assert not [n for n in names if n.startswith("failing_")]


def test_replacing_keeps_the_table_and_lists_its_earlier_folders(spark, monkeypatch):
    sinks.replace_table(spark.range(3), "kept", "sink_tests")
    # Equal columns never take the path by which a table is missing for a moment.
    monkeypatch.setattr(sinks, "drop_table", None)
    assert sinks.replace_table(spark.range(5), "kept", "sink_tests").count() == 5
    assert spark.table("sink_tests.kept").count() == 5
    monkeypatch.undo()
    assert sinks.replace_table(spark.range(2).toDF("other"), "kept", "sink_tests").columns == ["other"]
    folders = [folder for folder, _ in sinks.replaced_folders(spark, "kept", "sink_tests")]
    assert [spark.read.parquet(folder).count() for folder in folders] == [3, 5]


def test_leftovers_of_killed_runs_go_and_those_of_live_runs_stay(spark):
    killed = sinks.StagingArea(spark, "rerun", "sink_tests", claim_hours=0)
    killed.stage(spark.range(1), "step")
    live = sinks.StagingArea(spark, "rerun", "sink_tests")
    live.stage(spark.range(2), "step")
    sinks.stage_table(spark.range(1), "rerun_of_another_kind", "sink_tests")
    with pytest.raises(RuntimeError), sinks.StagingArea(spark, "rerun", "sink_tests"):
        raise RuntimeError("a failed run leaves them alone")
    assert spark.catalog.tableExists(f"sink_tests.{killed.name_for('step')}")
    with sinks.StagingArea(spark, "rerun", "sink_tests") as area:
        area.stage(spark.range(3), "step")
    left = {t.name for t in spark.catalog.listTables("sink_tests") if t.name.startswith("rerun")}
    assert left == {live.name_for("step"), "rerun_of_another_kind"}
    assert spark.table(f"sink_tests.{live.name_for('step')}").count() == 2


def test_aligned_rows_are_staged(spark, odd):
    found = sirs.run_sirs_align_wbc(spark, odd, database="align_tests")
    (table,) = spark.catalog.listTables("align_tests")
    assert table.name.startswith("sirs_align_wbc_") and spark.table(f"align_tests.{table.name}").count() == found.count() > 0


def test_sirs_build_keeps_only_the_final_table(spark, odd):
    t = ClinicalTables(spark, odd)
    out = sirs.build_sirs(t.chart, t.chart_items, "sirs_final", "sirs_tests")
    expected = sirs.sirs(t.chart, t.chart_items)
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    n = out.count()
    again = sirs.build_sirs(t.chart, t.chart_items, "sirs_final", "sirs_tests")
    assert again.count() == n
    assert [t.name for t in spark.catalog.listTables("sirs_tests")] == ["sirs_final"]


def test_study_build_stores_every_step_and_reruns(spark, odd):
    t = ClinicalTables(spark, odd)
    first = study.cirrhosis_study_build(t, "study_tests")
    expected = features.build_features(t)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    stored = {x.name for x in spark.catalog.listTables("study_tests")}
    assert {"cirrhosis_cohort", "first_wbc", "meld_cohort_series", "sofa_daily", "bmi", "bmi_rejected_lines",
            "mortality_features"} <= stored
    n = first.count()
    second = study.cirrhosis_study_build(t, "study_tests")
    assert second.count() == n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, odd):
    for df in (meld.run_meld_series(spark, odd), sirs.run_sirs_score(spark, odd, database=None), features.run_mortality_features(spark, odd)):
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, bad


def test_item_filter_reaches_the_scan(spark, odd):
    plan = _plan(run_first_wbc(spark, odd, database=None))
    assert "PushedFilters" in plan and "itemid" in plan.split("PushedFilters")[1][:400]


def test_nearest_join_window_is_partitioned_by_stay_and_bucket(spark, odd):
    from pyspark.sql import functions as F

    from bedside import concepts as C
    from bedside.operators.temporal import NearestLookup, join_nearest_multi
    from bedside.sources.tables import ClinicalTables

    labs = ClinicalTables(spark, odd).labs.select("icustay_id", "itemid", "charttime", "valuenum")
    lookup = NearestLookup(F.col("itemid") == C.LAB_BILIRUBIN, 12.0, (("t2", F.col("charttime")),))
    swept = join_nearest_multi(
        labs, "icustay_id", "charttime", F.col("itemid") == C.LAB_CREATININE, [("t", F.col("charttime"))], [lookup]
    )
    plan = _plan(swept)
    assert "Window" in plan
    assert "hashpartitioning(_k" in plan and "_b" in plan


def test_nearest_lookups_read_and_shuffle_events_once(spark, odd):
    t = ClinicalTables(spark, odd)
    for df in (meld.meld_series(t.labs), sirs.sirs(t.chart, t.chart_items)):
        plan = _plan(df)
        assert plan.count("Scan parquet") == 1 and plan.count("Exchange") == 1
        assert "Join" not in plan and "ExistingRDD" not in plan


def test_sweeps_sort_each_list_of_readings_once(spark, odd):
    t = ClinicalTables(spark, odd)
    # Spark adds columns named _w0, _w1 and so on where a window needs a copy of what the row already holds.
    plan = _plan(sirs.sirs(t.chart, t.chart_items))
    assert plan.count("Sort [") == 2 and "_w0" not in plan


def test_readings_of_other_stays_do_not_move(spark, odd):
    from bedside.plans.daily import run_sofa_daily

    # Small tables: days and cohort are broadcast, and only the final aggregate shuffles.
    plan = _plan(run_sofa_daily(spark, odd, database=None))
    assert "SortMergeJoin" not in plan and "_eb" not in "".join(x for x in plan.splitlines() if "hashpartitioning" in x)

    # Large tables: the interval join shuffles by stay and time bucket, after the readings were cut to the cohort.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(run_sofa_daily(spark, odd, database=None)).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    interval = next(i for i, line in enumerate(lines) if "hashpartitioning(icustay_id" in line and "_eb" in line)
    assert "LeftSemi" in "".join(lines[interval : interval + 6])


def test_step_jobs_store_their_results(spark, odd):
    from bedside.plans.quality import run_chart_exact_dedup
    from bedside.sources.bmi import run_bmi_load

    lazy = run_chart_exact_dedup(spark, odd, database=None)
    n = run_chart_exact_dedup(spark, odd, database="step_tests").count()
    assert n == lazy.count()
    assert run_chart_exact_dedup(spark, odd, database="step_tests").count() == n
    stored = run_bmi_load(spark, odd, database="step_tests")
    names = {t.name for t in spark.catalog.listTables("step_tests")}
    assert {"chart_exact_dedup", "bmi", "bmi_rejected_lines"} <= names
    assert stored.count() == run_bmi_load(spark, odd, database=None).count()
    first = run_first_wbc(spark, odd)
    assert spark.table("clinical_results.first_wbc").count() == first.count()
