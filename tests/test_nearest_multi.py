"""The one-pass multi-signal nearest join equals per-signal brute force, ties multiplied."""

import datetime as dt
from collections import Counter
from itertools import product

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bedside.operators.temporal import NearestLookup, join_nearest_multi

T0 = dt.datetime(2150, 1, 1)


def to_ts(m):
    return T0 + dt.timedelta(minutes=m)


def minutes(t):
    return None if t is None else int((t - T0).total_seconds() // 60)


def brute(rows, tol_x, tol_y):
    """Per anchor row: the X rows at the smallest distance within tol_x, then the smallest label; the
    Y rows at the smallest distance within tol_y; no row gives NULLs; the two lists multiply."""

    def nearest(k, t, kind, tol, tiebreak):
        inrange = [r for r in rows if r[2] == kind and k is not None and r[0] == k and abs(r[1] - t) <= tol]
        if not inrange:
            return [(None, None)]
        best = min(abs(r[1] - t) for r in inrange)
        win = [r for r in inrange if abs(r[1] - t) == best]
        if tiebreak:
            lab = min(r[4] for r in win)
            win = [r for r in win if r[4] == lab]
        return [(r[1], r[4] if tiebreak else r[3]) for r in win]

    out = []
    for k, t, kind, v, _ in rows:
        if kind != "A":
            continue
        xs = nearest(k, t, "X", tol_x, True)
        ys = nearest(k, t, "Y", tol_y, False)
        out += [(k, t, v, x[0], x[1], y[0], y[1]) for x, y in product(xs, ys)]
    return Counter(out)


row_st = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 3)),
        st.integers(0, 3000),
        st.sampled_from("AXY"),
        st.integers(0, 5),
        st.sampled_from("ab"),
    ),
    max_size=30,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=row_st, tol_x=st.sampled_from([30, 240, 720]), tol_y=st.sampled_from([30, 240]),
       bucket=st.sampled_from([None, 1.0, 50.0]))
def test_multi_nearest_equals_brute_force(spark, rows, tol_x, tol_y, bucket):
    # Repeat some rows so duplicate anchors and duplicate candidates occur.
    rows = rows + rows[:3]
    df = spark.createDataFrame(
        [(k, to_ts(t), kind, v, lab) for k, t, kind, v, lab in rows],
        "k long, t timestamp_ntz, kind string, v long, lab string",
    )
    lookups = [
        NearestLookup(F.col("kind") == "X", tol_x / 60, (("xt", F.col("t")), ("xl", F.col("lab"))), F.col("lab")),
        NearestLookup(F.col("kind") == "Y", tol_y / 60, (("yt", F.col("t")), ("yv", F.col("v")))),
    ]
    anchor_cols = [("k", F.col("k")), ("t", F.col("t")), ("v", F.col("v"))]
    out = join_nearest_multi(df, "k", "t", F.col("kind") == "A", anchor_cols, lookups, bucket_hours=bucket)
    got = Counter(
        (r["k"], minutes(r["t"]), r["v"], minutes(r["xt"]), r["xl"], minutes(r["yt"]), r["yv"]) for r in out.collect()
    )
    assert got == brute(rows, tol_x, tol_y)


def test_null_keys_repeats_and_ties(spark):
    # Made-up readings: a NULL stay, a repeated anchor, an exact-time candidate and equidistant ties.
    rows = [
        (1, 100, "A", 1, "a"), (1, 100, "A", 1, "a"), (1, 100, "X", 2, "b"), (1, 100, "X", 3, "a"),
        (1, 160, "Y", 4, "a"), (1, 40, "Y", 5, "a"), (1, 40, "Y", 6, "a"), (2, 900, "A", 7, "a"),
        (None, 100, "A", 8, "a"), (None, 101, "X", 9, "a"), (2, 1700, "X", 1, "b"),
    ]
    df = spark.createDataFrame(
        [(k, to_ts(t), kind, v, lab) for k, t, kind, v, lab in rows],
        "k long, t timestamp_ntz, kind string, v long, lab string",
    )
    lookups = [
        NearestLookup(F.col("kind") == "X", 12.0, (("xt", F.col("t")), ("xl", F.col("lab"))), F.col("lab")),
        NearestLookup(F.col("kind") == "Y", 1.0, (("yt", F.col("t")), ("yv", F.col("v")))),
    ]
    anchor_cols = [("k", F.col("k")), ("t", F.col("t")), ("v", F.col("v"))]

    out = join_nearest_multi(df, "k", "t", F.col("kind") == "A", anchor_cols, lookups)
    got = Counter(
        (r["k"], minutes(r["t"]), r["v"], minutes(r["xt"]), r["xl"], minutes(r["yt"]), r["yv"]) for r in out.collect()
    )
    assert got == brute(rows, 720, 60)


def test_anchor_without_a_time_stays(spark):
    df = spark.createDataFrame([(1, None, "A"), (1, to_ts(5), "X")], "k long, t timestamp_ntz, kind string")
    lookup = NearestLookup(F.col("kind") == "X", 1.0, (("xt", F.col("t")),))
    out = join_nearest_multi(df, "k", "t", F.col("kind") == "A", [("k", F.col("k"))], [lookup])
    assert [tuple(r) for r in out.collect()] == [(1, None)]
