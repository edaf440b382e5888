"""The bucketed nearest-in-time join equals a brute-force band join ranked by distance."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bedside.operators.temporal import join_band, join_nearest

T0 = dt.datetime(2150, 1, 1)


def brute_nearest(anchors, cands, tol_min, tiebreak=False):
    """Expected semantics: per anchor row, every candidate at the smallest distance within the
    tolerance (then the smallest label when breaking ties); no candidate gives one NULL row."""
    out = []
    for k, t, av in anchors:
        inrange = [(ck, ct, cv, cl) for ck, ct, cv, cl in cands if k is not None and ck == k and abs(ct - t) <= tol_min]
        if not inrange:
            out.append((k, t, av, None, None, None))
            continue
        best = min(abs(ct - t) for _, ct, _, _ in inrange)
        win = [c for c in inrange if abs(c[1] - t) == best]
        if tiebreak:
            lab = min(c[3] for c in win)
            win = [c for c in win if c[3] == lab]
        out += [(k, t, av, ct, cv, cl) for _, ct, cv, cl in win]
    return Counter(out)


def to_ts(m):
    return T0 + dt.timedelta(minutes=m)


def from_rows(rows):
    res = []
    for r in rows:
        mt = None if r["mtime"] is None else int((r["mtime"] - T0).total_seconds() // 60)
        res.append((r["k"], int((r["t"] - T0).total_seconds() // 60), r["av"], mt, r["mv"], r["ml"]))
    return Counter(res)


anchor_st = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.integers(0, 3000), st.integers(0, 5)), max_size=25
)
cand_st = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 3000), st.one_of(st.none(), st.integers(0, 5)), st.sampled_from("ab")),
    max_size=25,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(anchors=anchor_st, cands=cand_st, tol=st.sampled_from([30, 240, 720]), bucket=st.sampled_from([None, 1.0, 50.0]),
       tiebreak=st.booleans())
def test_nearest_equals_brute_force(spark, anchors, cands, tol, bucket, tiebreak):
    a = spark.createDataFrame([(k, to_ts(t), v) for k, t, v in anchors], "k long, t timestamp_ntz, av long")
    c = spark.createDataFrame(
        [(k, to_ts(t), v, lab) for k, t, v, lab in cands], "k long, mtime timestamp_ntz, mv long, ml string"
    )
    got = join_nearest(
        a, c, "k", "t", "mtime", tol / 60.0, how="left", tiebreak="ml" if tiebreak else None, bucket_hours=bucket
    )
    assert from_rows(got.collect()) == brute_nearest(anchors, cands, tol, tiebreak)


def test_equidistant_earlier_and_later_both_kept(spark):
    a = spark.createDataFrame([(1, to_ts(100), 0)], "k long, t timestamp_ntz, av long")
    c = spark.createDataFrame(
        [(1, to_ts(90), 1, "a"), (1, to_ts(110), 2, "a"), (1, to_ts(110), 2, "a"), (1, to_ts(300), 3, "a")],
        "k long, mtime timestamp_ntz, mv long, ml string",
    )
    rows = join_nearest(a, c, "k", "t", "mtime", 1.0).collect()
    assert sorted(r["mv"] for r in rows) == [1, 2, 2]


def test_candidates_are_read_once(spark, tmp_path):
    spark.createDataFrame([(1, to_ts(5), 1)], "k long, mtime timestamp_ntz, mv long").write.parquet(str(tmp_path / "readings"))
    a = spark.createDataFrame([(1, to_ts(0), 0)], "k long, t timestamp_ntz, av long")
    found = join_nearest(a, spark.read.parquet(str(tmp_path / "readings")), "k", "t", "mtime", 1.0)
    assert found._jdf.queryExecution().executedPlan().toString().count("Scan parquet") == 1
    assert [r["mv"] for r in found.collect()] == [1]


def test_null_keys_and_times_and_repeated_anchors(spark):
    a = spark.createDataFrame(
        [(1, to_ts(0), 0), (1, to_ts(0), 0), (None, to_ts(0), 1), (1, None, 2)], "k long, t timestamp_ntz, av long"
    )
    c = spark.createDataFrame(
        [(1, to_ts(5), None, None), (1, to_ts(5), 3, "b"), (None, to_ts(0), 4, "a"), (1, None, 5, "a")],
        "k long, mtime timestamp_ntz, mv long, ml string",
    )
    every = join_nearest(a, c, "k", "t", "mtime", 1.0).collect()
    assert sorted((r["av"], r["mv"] or 0) for r in every) == [(0, 0), (0, 0), (0, 3), (0, 3), (1, 0), (2, 0)]
    labelled = join_nearest(a, c, "k", "t", "mtime", 1.0, how="inner", tiebreak="ml").collect()
    assert [(r["av"], r["mv"], r["ml"]) for r in labelled] == [(0, 3, "b")] * 2


def test_inner_drops_unmatched_and_null_keys(spark):
    a = spark.createDataFrame([(1, to_ts(0), 0), (None, to_ts(0), 1), (2, to_ts(0), 2)], "k long, t timestamp_ntz, av long")
    c = spark.createDataFrame([(1, to_ts(5), 1, "a"), (2, to_ts(500), 1, "a")], "k long, mtime timestamp_ntz, mv long, ml string")
    assert [r["av"] for r in join_nearest(a, c, "k", "t", "mtime", 1.0, how="inner").collect()] == [0]
    assert join_nearest(a, c, "k", "t", "mtime", 1.0, how="left").count() == 3


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=st.lists(st.tuples(st.integers(1, 2), st.integers(0, 2000)), max_size=20),
       right=st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 2)), st.integers(0, 2000)), max_size=20),
       tol=st.sampled_from([10, 120, 600]), bucket=st.sampled_from([None, 0.5, 30.0]))
def test_band_join_equals_brute_force(spark, left, right, tol, bucket):
    l_df = spark.createDataFrame([(k, to_ts(t)) for k, t in left], "k long, lt timestamp_ntz")
    r_df = spark.createDataFrame([(k, to_ts(t)) for k, t in right], "rk long, rt timestamp_ntz")
    got = join_band(l_df, r_df.withColumnRenamed("rk", "k"), "k", "lt", "rt", tol / 60.0, bucket_hours=bucket)
    got_c = Counter((r["k"], r["lt"], r["rt"]) for r in got.collect())
    want = Counter(
        (k, to_ts(t), to_ts(u)) for k, t in left for rk, u in right if rk == k and abs(u - t) <= tol
    )
    assert got_c == want
