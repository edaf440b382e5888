"""Approximate reports stay within their stated error of exact answers."""

import bisect

import oracle
from bedside.plans import quality


def test_quantiles_are_data_values_within_rank_tolerance(spark, sf01):
    got = {r["itemid"]: r for r in quality.run_chart_item_quantiles_approx(spark, sf01).collect()}
    con = oracle.duck(sf01)
    rows = con.sql(
        "SELECT itemid, list(value1num ORDER BY value1num) FROM chartevents WHERE value1num IS NOT NULL GROUP BY itemid"
    ).fetchall()
    assert set(got) == {i for i, _ in rows}
    for itemid, values in rows:
        n = len(values)
        r = got[itemid]
        assert r["n_values"] == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            v = r[col]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert hi > lo, "returned value must occur in the data"
            target = q * n
            # Some occurrence of v has a rank within 0.01 n of the exact rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_counts_within_five_percent_and_exact_when_small(spark, sf01):
    got = {r["itemid"]: r for r in quality.run_chart_item_stays_approx(spark, sf01).collect()}
    con = oracle.duck(sf01)
    exact = con.sql(
        "SELECT itemid, count(*), count(DISTINCT icustay_id), count(DISTINCT subject_id) FROM chartevents GROUP BY itemid"
    ).fetchall()
    assert set(got) == {e[0] for e in exact}
    for itemid, n_rows, n_stays, n_subjects in exact:
        r = got[itemid]
        assert r["n_rows"] == n_rows
        for want, have in ((n_stays, r["n_stays"]), (n_subjects, r["n_subjects"])):
            if want < 100:
                assert have == want
            else:
                assert abs(have - want) <= 0.05 * want


def test_preview_shows_at_most_100_wbc_rows_from_the_table(spark, sf01, odd):
    from collections import Counter

    from bedside.plans.audits import run_preview_wbc_events
    from bedside.sources.tables import read_table

    for src in (sf01, odd):
        wbc = read_table(spark, src, "chartevents").where("itemid IN (861, 1127, 1542, 4200)")
        shown = run_preview_wbc_events(spark, src).collect()
        assert len(shown) == min(100, wbc.count())
        pool = Counter(tuple(r) for r in wbc.collect())
        assert not Counter(tuple(r) for r in shown) - pool


def test_publish_results_round_trip(spark, odd):
    from bedside.plans.study import run_result_table_sinks

    summary = {r["table"]: r["n_rows"] for r in run_result_table_sinks(spark, odd, "publish_tests").collect()}
    assert summary["cohort_attrition"] == 6
    stored = spark.table("publish_tests.cirrhosis_cohort").count()
    assert stored == summary["cirrhosis_cohort"]
    names = [t.name for t in spark.catalog.listTables("publish_tests")]
    assert sorted(names) == ["cirrhosis_cohort", "cohort_attrition"]
