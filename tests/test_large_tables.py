"""Large tables are dealt among more tasks, so that the memory of a task doesn't grow with them (made-up rows)."""

import datetime as dt

import pytest

from bedside import session
from bedside.operators.temporal import join_nearest
from bedside.plans import integrity, matching, quality, sirs
from bedside.sources.tables import declared_schema

ROWS = 400


@pytest.fixture
def chart(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    start = dt.datetime(2150, 1, 1)
    times = [start + dt.timedelta(hours=i) for i in range(ROWS)]
    return spark.createDataFrame([(1, 1, 1, t, t, None, 120.0, "u") for t in times], declared_schema("chartevents"))


def test_tasks_of_aligned_signals_grow_with_the_chart(spark, chart):
    items = spark.createDataFrame([(1, "Heart Rate", "v")], declared_schema("d_chartitems"))
    aligned = sirs.align_signals(chart, items)
    assert aligned.rdd.getNumPartitions() == ROWS // 10
    assert aligned.count() == ROWS


def test_tasks_of_a_single_lookup_grow_with_the_anchors(chart):
    anchors = chart.select("icustay_id", "charttime")
    readings = chart.selectExpr("icustay_id", "charttime AS t", "value1num AS v")
    nearest = join_nearest(anchors, readings, "icustay_id", "charttime", "t", 1.0)
    assert nearest.rdd.getNumPartitions() == ROWS // 10
    assert nearest.where("t = charttime").count() == ROWS


def test_tasks_of_deduplication_grow_with_the_chart(chart):
    once = quality.chart_exact_dedup(chart.union(chart))
    assert once.rdd.getNumPartitions() == 2 * ROWS // 10
    assert once.count() == ROWS


def test_tasks_of_the_search_for_repeated_rows_grow_with_the_table(chart, capsys):
    integrity.repeated_rows(chart, "chartevents").explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_matching_stores_no_comparisons(spark, capsys):
    stays = spark.createDataFrame(
        [(i, "F", 60 + i % 3, float(i % 5), float(i % 7), 0) for i in range(100)],
        "icustay_id long, gender string, age long, sofa double, saps double, died int",
    )
    matches = matching.matched_controls(stays.where("icustay_id < 10"), stays.where("icustay_id >= 10"))
    assert matches.count() == 30
    capsys.readouterr()
    matches.explain()
    # Only controls that look alike are ranked by sorting, before and after they are copied to each age.
    assert capsys.readouterr().out.count("Window [") == 2


def test_highest_scores_do_not_need_all_equally_near_readings(spark):
    """Readings charted many times at once multiply the rows of the full result only."""
    labels = {1: "Heart Rate", 2: "WBC", 3: "Resp Rate", 4: "Temperature C", 5: "Arterial PaCO2"}
    items = spark.createDataFrame([(i, x, "v") for i, x in labels.items()], declared_schema("d_chartitems"))
    start = dt.datetime(2150, 1, 1)
    readings = []
    for stay in range(1, 9):
        for hour in range(3):
            values = {1: (95.0, 80.0, 120.0), 2: (8.0, None, 13.0), 3: (15.0, 18.0, 21.0), 4: (37.0, None, 35.0), 5: (40.0, 35.0, 30.0)}
            for item, (first, second, scoring) in values.items():
                time = start + dt.timedelta(hours=hour + (item > 1) * (stay % 3 - 1) / 2)
                last = scoring if (stay + hour) >> (item - 2 if item > 1 else 0) & 1 else first
                readings += [(1, stay, item, time, time, None, value, "u") for value in (first, second, last)]
    chart = spark.createDataFrame(readings, declared_schema("chartevents"))
    everything, highest = sirs.sirs(chart, items), sirs.sirs(chart, items, highest=True)
    assert sorted(sirs.first_alert(highest).collect()) == sorted(sirs.first_alert(everything).collect())
    times = highest.groupBy("icustay_id", "hrtime").count()
    assert times.where("count > 1").count() == 0
    assert everything.count() > 50 * highest.count() > 0
