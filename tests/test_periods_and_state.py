"""Merged periods and the hourly bedside state, hand-worked and against brute force (all rows are made up)."""

import datetime as dt
import random

from bedside.plans import hourly_state, periods
from bedside.sources.tables import declared_schema

T0 = dt.datetime(2150, 1, 30, 8, 0)


def h(hours):
    return T0 + dt.timedelta(hours=hours)


def orders(spark, rows):
    """rows: (poe_id, subject_id, start, stop, medication)."""
    full = [(p, s, 1, None, h(a), h(b), m, None, None, None) for p, s, a, b, m in rows]
    return spark.createDataFrame(full, declared_schema("poe_order"))


def found_periods(df):
    return sorted((r[0], r[1], (r[2] - T0).total_seconds() / 3600, (r[3] - T0).total_seconds() / 3600, r[4]) for r in df.collect())


def test_medication_periods_by_hand(spark):
    rows = [
        (1, 1, 0, 10, "Lactulose"), (2, 1, 2, 3, "LACTULOSE"), (3, 1, 9, 12, "lactulose"),  # nested, then a chain
        (4, 1, 12, 13, "lactulose"),  # touches
        (5, 1, 13.5, 14, "lactulose"), (5, 1, 13.5, 14, "lactulose"),  # after a gap, repeated
        (6, 1, 800, 801, "lactulose"), (7, 1, 20, 900, "lactulose"),  # an order of another month within a long one
        (8, 1, 5, 4, "lactulose"), (9, 1, 5, 6, None), (10, 1, 5, 6, "lactulose enema"), (11, 2, 5, 5, "lactulose"),
    ]
    assert found_periods(periods.medication_periods(orders(spark, rows))) == [
        (1, "lactulose", 0, 13, 4), (1, "lactulose", 13.5, 14, 1), (1, "lactulose", 20, 900, 2),
        (1, "lactulose enema", 5, 6, 1), (2, "lactulose", 5, 5, 1),
    ]


def test_medication_periods_merge_like_a_sweep(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        start = rng.randint(0, 4000)
        rows.append((i, rng.randint(1, 3), start, start + rng.choice((0, 1, 5, 40, 1500 if rng.random() < 0.02 else 2)), "x"))
    wanted = []
    for subject in (1, 2, 3):
        period = None
        for i, _, start, stop, _ in sorted((r for r in rows if r[1] == subject), key=lambda r: r[2]):
            if period is None or start > period[3]:
                period = [subject, "x", start, stop, 0]
                wanted.append(period)
            period[3] = max(period[3], stop)
            period[4] += 1
    assert found_periods(periods.medication_periods(orders(spark, rows))) == sorted(map(tuple, wanted))


def test_ventilation_episodes(spark):
    readings = [(1, 505, 0, 5.0), (1, 506, 8, 7.0), (1, 505, 8, 7.0), (1, 505, 12, 0.0), (1, 505, 16.5, 4.0), (None, 505, 1, 5.0), (2, 211, 1, 5.0)]
    rows = [(1, stay, item, h(t), h(t), None, v, None) for stay, item, t, v in readings]
    found = periods.ventilation_episodes(spark.createDataFrame(rows, declared_schema("chartevents"))).orderBy("episode").collect()
    assert [tuple(r) for r in found] == [(1, 1, h(0), h(8), 480.0, 7.0), (1, 2, h(16.5), h(16.5), 0.0, 4.0)]


def test_hourly_state_knows_nothing_too_early(spark):
    rng = random.Random(5)
    stays = {1: (0, 30.5), 2: (3.25, 9.25), 3: (5, 5.5)}
    table = [(i, i, i, h(a), h(b), 1, None, None, None, None, None, None, None, None) for i, (a, b) in stays.items()]
    readings = []
    for _ in range(400):
        seen = rng.randint(-20, 130) / 4
        readings.append((rng.choice((1, 2, 3, None)), rng.choice(("hr", "temp", "inr")), seen, seen + rng.choice((0, 0, 0.5, 9, -1)), float(rng.randint(1, 4))))
    rows = [(i, s, h(a), h(b), v) for i, s, a, b, v in readings] * 2
    known = spark.createDataFrame(rows, "icustay_id long, signal string, charttime timestamp_ntz, realtime timestamp_ntz, value double")
    found = hourly_state.bedside_state_hourly(spark.createDataFrame(table, declared_schema("icustay_detail")), known).collect()
    assert sorted((r["icustay_id"], r["hour"]) for r in found) == [(1, n) for n in range(1, 31)] + [(2, n) for n in range(1, 7)]
    for row in found:
        now = stays[row["icustay_id"]][0] + row["hour"]
        assert row["as_of"] == h(now) and row["wbc"] is None
        for signal in ("hr", "temp", "inr"):
            seen = [(a, b, v) for i, s, a, b, v in readings if (i, s) == (row["icustay_id"], signal) and a <= now and b <= now]
            at, _, value = max(seen, default=(None, None, None))
            assert (row[signal], row[f"{signal}_time"]) == (value, None if at is None else h(at))
