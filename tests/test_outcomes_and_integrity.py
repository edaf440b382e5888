"""Survival, discrimination, baseline table and source checks, hand-worked or by brute force (made-up rows)."""

import datetime as dt
import random

import pytest

from bedside.plans import diagnosis, integrity, outcomes
from bedside.plans.features import FEATURE_COLUMNS
from bedside.sources.tables import DECLARED, declared_schema

SCORED = "icustay_id long, icustay_los double, icustay_expire_flg string, sapsi_first double, sofa_first double, meldscore double"


def test_survival_curve_by_hand(spark):
    rows = [(1, 1000.0, "Y", 12.0), (2, 2000.0, "N", 19.9), (3, 3000.0, "Y", 10.0), (4, 3000.0, "Y", 10.0), (5, 9000.0, None, 10.0),
            (6, 50.0, "Y", 20.0), (7, 10.0, "N", 1.0), (8, None, "Y", 15.0)]
    scored = spark.createDataFrame([(i, los, flag, 1.0, 1.0, m) for i, los, flag, m in rows], SCORED)
    found = [tuple(r) for r in outcomes.survival_by_meld(scored).orderBy("meld_from", "los_minutes").collect()]
    assert [r[:4] for r in found] == [(10, 1000.0, 5, 1), (10, 3000.0, 3, 2), (20, 50.0, 1, 1)]
    assert [r[4] for r in found] == pytest.approx([0.8, 0.8 / 3, 0.0])


def test_discrimination_counts_every_pair(spark):
    rng = random.Random(7)
    rows = [(i, 1.0, rng.choice(("Y", "N", None)), float(rng.randint(0, 9)), float(rng.randint(0, 3)), rng.randint(4, 60) / 4) for i in range(80)]
    rows.append((99, 1.0, "Y", None, 1.0, 2.0))
    for cohort in (range(0, 80, 3), ()):
        members = spark.createDataFrame([(i,) for i in cohort], "icustay_id long")
        found = outcomes.score_discrimination(spark.createDataFrame(rows, SCORED), members).collect()
        assert len(found) == 6
        for r in found:
            column = {"saps": 3, "sofa": 4, "meld": 5}[r["score"]]
            part = [x for x in rows[:80] if r["population"] == "all" or x[0] in cohort]
            deaths, alive = ([x[column] for x in part if (x[2] == "Y") == dead] for dead in (True, False))
            pairs = [(a > b) + (a == b) / 2 for a in deaths for b in alive]
            assert (r["n_stays"], r["n_deaths"]) == (len(part), len(deaths))
            assert r["auc"] == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)


def test_baseline_table(spark):
    def row(stay, died, age, bmi):
        values = dict.fromkeys(FEATURE_COLUMNS, 0.0) | {"died": died, "age": age, "bmi": bmi}
        return (stay, *values.values())

    rows = [row(1, 0, 10.0, 20.0), row(1, 0, 10.0, 30.0), row(2, 0, 20.0, None), row(3, 0, 40.0, 20.0), row(4, 1, 50.0, None)]
    schema = "icustay_id long, " + ", ".join(f"{c} {'int' if c == 'died' else 'double'}" for c in FEATURE_COLUMNS)
    found = {(r["feature"], r["died"]): tuple(r)[2:] for r in outcomes.cohort_characteristics(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == 2 * (len(FEATURE_COLUMNS) - 1)
    assert found["age", 0] == (3, 3, pytest.approx(70 / 3), pytest.approx(15.2752523), 15.0, 20.0, 30.0)
    assert found["bmi", 0][:2] == (3, 3) and found["bmi", 0][5] == 20.0
    assert found["age", 1] == (1, 1, 50.0, None, 50.0, 50.0, 50.0) and found["bmi", 1] == (1, 0, None, None, None, None, None)


def test_diagnosis_profile(spark):
    codes = [(1, 10, 1, "571.5", "cirrhosis"), (1, 10, None, "571.5", "cirrhosis"), (2, 20, 1, "571.5", "cirrhosis"), (2, 20, 2, "401.9", "x"), (3, 30, 1, "401.9", "x")]
    icd9 = spark.createDataFrame(codes, declared_schema("icd9"))
    cohort = spark.createDataFrame([(10,)], "hadm_id long")
    found = {r["code"]: tuple(r)[1:] for r in diagnosis.diagnosis_profile(icd9, cohort).collect()}
    assert found == {"571.5": ("cirrhosis", 1, 1, 1.0, 0.5), "401.9": ("x", 0, 2, 0.0, 1.0)}
    alone = diagnosis.diagnosis_profile(icd9, cohort.limit(0)).where("code = '571.5'").first()
    assert (alone["n_cohort"], alone["share_cohort"], alone["n_other"]) == (0, None, 2)


class Tables:
    """Empty tables, and those given."""

    names = dict(stays="icustay_detail", days="icustay_days", chart="chartevents", labs="labevents", orders="poe_order",
                 icd9="icd9", chart_items="d_chartitems", lab_items="d_labitems")

    def __init__(self, spark, **rows):
        for attribute, table in self.names.items():
            setattr(self, attribute, spark.createDataFrame(rows.get(attribute, []), declared_schema(table)))


def test_source_checks(spark):
    at = dt.datetime(2150, 1, 1)
    stay = (1, 100, *[None] * (len(DECLARED["icustay_detail"]) - 2))
    chart = [(100, 1, 5, at, at, None, 1.0, None)] * 3 + [(100, None, 5, at, at, None, 1.0, None), (100, 2, 6, at, at, None, 1.0, None), (None, 1, 5, at, at, None, 1.0, None)]
    t = Tables(spark, stays=[stay], chart=chart, chart_items=[(5, "Heart Rate", "x")], days=[(1, 1, at, at), (7, 1, at, at)])
    found = {(r["table_name"], r["rule"]): (r["n_rows"], r["n_failed"]) for r in integrity.source_integrity_check(t, "integrity_tests").collect()}
    wanted = {"no_stay": 1, "unknown_stay": 1, "wrong_patient": 1, "unknown_item": 1, "repeated": 2}
    assert {rule: found.pop(("chartevents", rule)) for rule in wanted} == {rule: (6, n) for rule, n in wanted.items()}
    assert found.pop(("icustay_days", "unknown_stay")) == (2, 1)
    assert len(found) == 10 and set(found.values()) == {(0, 0)}
    bad = spark.table("integrity_tests.bad_chartevents")
    assert sorted((r["rule"], r["icustay_id"]) for r in bad.collect()) == [("unknown_item", 2), ("unknown_stay", 2), ("wrong_patient", 1)]
