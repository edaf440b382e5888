"""The correction history kept from a stream (all readings are made up for the tests)."""

import datetime as dt
import random

import pytest

from bedside.plans.quality import chart_latest_correction
from bedside.sources.tables import declared_schema
from bedside.streaming.history import _ungathered, read_chart_history, start_chart_history, store_batch, with_replacement_time

T0 = dt.datetime(2150, 1, 1, 8, 0)


def readings(n, seed):
    """Few readings with many recordings, some at the same instant, some repeated, some without a stay."""
    rng = random.Random(seed)

    def at(hours):
        return T0 + dt.timedelta(hours=hours)

    return [
        (1, rng.choice((1, None)), rng.randint(1, 2), at(rng.randint(0, 1)), at(rng.randint(0, 9)), None, rng.choice((1.0, 2.0, None)), "u")
        for _ in range(n)
    ]


def expected(rows):
    found = set()
    for row in set(rows):
        later = [other[4] for other in rows if other[:4] == row[:4] and other[4] > row[4]]
        found.add((*row, min(later, default=None)))
    return found


def frame(spark, rows):
    return spark.createDataFrame(rows, declared_schema("chartevents"))


def test_history_over_many_batches_with_replays(spark, tmp_path):
    store, seen = str(tmp_path / "history"), []
    for number in range(10):
        rows = readings(6, number) if number != 4 else []
        seen += rows
        for _ in range(2 if number in (0, 3, 7, 8) else 1):  # delivered again, also right after slots were gathered
            store_batch(frame(spark, rows), number, store, slots=2)
    found = read_chart_history(spark, store)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected(seen)))

    folders = [p for p in (tmp_path / "history").glob("level*/_slot=*")]
    assert len(folders) <= 2 * 4  # ten batches of two slots a level reach level 3

    for instant in (T0 + dt.timedelta(hours=h) for h in (0, 4, 9)):
        known = found.where((found["realtime"] <= instant) & (found["replaced_at"].isNull() | (found["replaced_at"] > instant)))
        latest = chart_latest_correction(frame(spark, [r for r in seen if r[4] <= instant]))
        assert sorted(map(repr, known.drop("replaced_at").collect())) == sorted(map(repr, latest.collect()))
    with pytest.raises(ValueError, match="another stream"):
        store_batch(frame(spark, readings(1, 1)), 2, store, slots=2)


def test_stream_resumes_where_it_stopped(spark, tmp_path):
    landing, store, seen = str(tmp_path / "landing"), str(tmp_path / "history"), []
    for seed in (1, 2):
        rows = readings(8, seed)
        seen += rows
        frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(declared_schema("chartevents")).parquet(landing)
        start_chart_history(stream, store, str(tmp_path / "progress")).awaitTermination()
    found = read_chart_history(spark, store)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected(seen)))


def test_gathered_rows_are_read_from_one_level(spark, tmp_path):
    store = str(tmp_path / "history")
    for number in range(2):
        store_batch(frame(spark, readings(6, number)), number, store, slots=2)
    assert _ungathered(spark, store, 0).count() == 0
    assert _ungathered(spark, store, 1).count() == 12


def test_repeated_rows_go_within_the_sort_for_later_recordings(spark):
    rows = [
        (1, None, 1, T0, T0, None, 0.0, None),
        (1, None, 1, T0, T0, None, -0.0, None),
        (1, None, 1, T0, T0, None, float("nan"), None),
        (1, None, 1, T0, T0, None, float("nan"), None),
        (1, None, 1, T0, T0, "", None, None),
        (1, None, 1, T0, T0, None, None, None),
        (1, None, 1, T0, T0 + dt.timedelta(hours=1), None, 0.0, None),
    ]
    found = with_replacement_time(frame(spark, rows * 2))
    assert sorted(map(repr, map(tuple, found.drop("replaced_at").collect()))) == sorted(map(repr, {repr(r): r for r in rows if repr(r[6]) != "-0.0"}.values()))
    assert found.where("replaced_at IS NULL").count() == 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan
