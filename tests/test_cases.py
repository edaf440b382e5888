"""Hand-worked cases on small tables built here (all rows are made up for the tests)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from bedside.functions.scores import meld_score
from bedside.plans import cohort, daily, diagnosis, features, first_values, meld, sirs
from bedside.sources.bmi import parse_bmi_lines
from bedside.sources.tables import SchemaMismatch, conform, declared_schema

T0 = dt.datetime(2150, 1, 1, 8, 0)


def h(hours):
    return T0 + dt.timedelta(hours=hours)


def stays_df(spark, rows):
    """rows: (icustay_id, seq, service, los, age_group, gender, sapsi, sofa, expire)."""
    full = [
        (i, i, i, T0, h(100), seq, svc, los, age, g, 60.0, saps, sofa, exp)
        for i, seq, svc, los, age, g, saps, sofa, exp in rows
    ]
    return spark.createDataFrame(full, declared_schema("icustay_detail"))


def orders_df(spark, rows):
    """rows: (poe_id, icustay_id, medication, frequency)."""
    full = [(p, 1, 1, i, T0, h(1), m, "PO", f, "1") for p, i, m, f in rows]
    return spark.createDataFrame(full, declared_schema("poe_order"))


def chart_df(spark, rows):
    """rows: (icustay_id, itemid, hours after T0, value)."""
    full = [(1, i, item, h(t), h(t), None, v, "u") for i, item, t, v in rows]
    return spark.createDataFrame(full, declared_schema("chartevents"))


def labs_df(spark, rows):
    full = [(1, 1, i, item, h(t), None, v, "u", None) for i, item, t, v in rows]
    return spark.createDataFrame(full, declared_schema("labevents"))


def days_df(spark, stay, n=4):
    return spark.createDataFrame(
        [(stay, d, h(24 * (d - 1)), h(24 * d)) for d in range(1, n + 1)], declared_schema("icustay_days")
    )


def test_cohort_rules(spark):
    stays = stays_df(
        spark,
        [
            (1, 1, "MICU", 4320.0, "Adult", "F", 10.0, 5.0, "N"),
            (2, 1, "MICU", 4319.0, "adult", "F", 10.0, 5.0, "N"),  # too short
            (3, 1, "micu", 5000.0, "adult", "F", 10.0, 5.0, "N"),  # service case matters
            (4, 1, "MICU", 5000.0, " adult", "F", 10.0, 5.0, "N"),  # leading blank
            (5, 2, "MICU", 5000.0, "ADULT", "F", 10.0, 5.0, "N"),  # not the first stay
            (6, 1, "MICU", 5000.0, "adult", "F", 10.0, 5.0, "N"),  # only rejected frequencies
            (7, 1, "MICU", 5000.0, "adult", "F", 10.0, 5.0, "N"),  # full-width letter
            (8, 1, None, 5000.0, "adult", "F", 10.0, 5.0, "N"),
        ],
    )
    orders = orders_df(
        spark,
        [
            (1, 1, "LACTULOSE Enema", "Q 8H"),
            (2, 1, "LACTULOSE Enema", "Q 8H"),
            (3, 2, "Lactulose", "TID"),
            (4, 3, "Lactulose", "TID"),
            (5, 4, "Lactulose", "TID"),
            (6, 5, "Lactulose", "TID"),
            (7, 6, "Lactulose", "Q12H"),
            (8, 6, "lactulose syrup", "tid"),
            (9, 6, "Heparin", "TID"),
            (10, 6, "Lactulose", " TID"),
            (11, 7, "Ｌactulose", "TID"),
            (12, 8, "Lactulose", "TID"),
            (13, None, "Lactulose", "TID"),
        ],
    )
    assert [r[0] for r in cohort.cirrhosis_cohort(stays, orders).collect()] == [1]
    steps = {r["step"]: r["n_stays"] for r in cohort.cohort_attrition(stays, orders).collect()}
    assert steps == {0: 8, 1: 7, 2: 5, 3: 4, 4: 3, 5: 1}
    freq = {r["frequency"]: r["accepted"] for r in cohort.lactulose_order_frequencies(orders).collect()}
    assert freq["Q 8H"] and freq["TID"] and not freq["Q12H"] and not freq["tid"] and not freq[" TID"]


def test_first_value_rules(spark):
    stays = stays_df(spark, [(1, 1, "MICU", 5000.0, "adult", "F", 1.0, 1.0, "N"), (2, 1, "MICU", 5000.0, "adult", "F", 1.0, 1.0, "N"),
                             (3, 1, "MICU", 5000.0, "adult", "F", 1.0, 1.0, "N"), (4, 1, "MICU", 5000.0, "adult", "F", 1.0, 1.0, "N")])
    coh = stays.select("icustay_id")
    labs = labs_df(
        spark,
        [
            (1, 50090, -3, 1.1), (1, 50090, 1, 2.2),  # a pre-admission result wins
            (2, 50090, 24, 9.9),  # exactly at the cutoff: no row
            (3, 50090, 1, None), (3, 50090, 2, 2.2),  # NULL kept when earliest
            (4, 50090, 1, None), (4, 50090, 1, 3.0), (4, 50090, 1, 2.0), (4, 50090, 1, 2.0),
            (None, 50090, 0, 5.0),
        ],
    )
    got = {r["icustay_id"]: r["valuenum"] for r in first_values.first_creatinine(labs, stays, coh).collect()}
    assert got == {1: 1.1, 3: None, 4: 2.0}


@pytest.mark.parametrize(
    "c,b,i,want",
    [(1, 1, 1, 6.43), (2, 3, 1.5, 21.757382), (0.3, 0.2, 0.8, 1.0), (8, 30, 5, 57.212486), (1, None, 1, None), (0, 1, 1, None)],
)
def test_meld_formula(spark, c, b, i, want):
    vals = tuple(None if v is None else float(v) for v in (c, b, i))
    df = spark.createDataFrame([vals], "c double, b double, i double")
    got = df.select(meld_score("c", "b", "i").alias("m")).first()["m"]
    if want is None:
        assert got is None
    else:
        assert math.isclose(got, want, abs_tol=1e-6)


def test_meld_window_and_ties(spark):
    labs = labs_df(
        spark,
        [
            (1, 50090, 10, 1.0), (1, 50170, 9, 1.0), (1, 50170, 11, 2.0), (1, 50399, 8, 1.0), (1, 50399, 12, 1.5),
            (2, 50090, 0, 1.0), (2, 50399, 0, 1.0), (2, 50170, 12, 1.0),
            (3, 50090, 0, 1.0), (3, 50399, 0, 1.0), (3, 50170, 12 + 1 / 3600, 1.0),
            (None, 50090, 0, 1.0), (None, 50170, 0, 1.0), (None, 50399, 0, 1.0),
        ],
    )
    rows = meld.meld_series(labs).groupBy("icustay_id").count().collect()
    assert {r["icustay_id"]: r["count"] for r in rows} == {1: 4, 2: 1}
    wide = meld.meld_series(labs, 24.0).groupBy("icustay_id").count().collect()
    assert {r["icustay_id"]: r["count"] for r in wide} == {1: 4, 2: 1, 3: 1}
    doubled = labs.unionByName(labs.where((F.col("itemid") == 50090) & (F.col("icustay_id") == 1)))
    assert meld.meld_series(doubled).where(F.col("icustay_id") == 1).count() == 8


def _items(spark, rows):
    return spark.createDataFrame(rows, declared_schema("d_chartitems"))


BASE_ITEMS = [(1, "Heart Rate", "v"), (2, "WBC", "l"), (3, "WBC 4.0-11.0", "l"), (4, "Resp Rate", "v"),
              (5, "Temperature C", "v"), (6, "Arterial PaCO2", "a")]


def test_sirs_label_tiebreak_and_fallback(spark):
    items = _items(spark, BASE_ITEMS)
    chart = chart_df(spark, [(1, 1, 5, 100.0), (1, 3, 4, 13.0), (1, 2, 6, 3.0), (2, 1, 5, 100.0), (None, 1, 5, 95.0)])
    rows = {r["icustay_id"]: r for r in sirs.align_wbc(chart, items).collect()}
    assert rows[1]["wbclabel"] == "WBC" and rows[1]["wbcvalue"] == 3.0
    assert rows[2]["wbctime"] is None and rows[2]["wbclabel"] == "WBC"
    assert rows[None]["wbclabel"] == "WBC"
    two = _items(spark, BASE_ITEMS + [(7, "WBC", "l")])
    assert sirs.align_wbc(chart.where(F.col("icustay_id") == 2), two).count() == 2
    none = _items(spark, [(1, "Heart Rate", "v")])
    r = sirs.align_wbc(chart.where(F.col("icustay_id") == 2), none).collect()
    assert len(r) == 1 and r[0]["wbclabel"] is None


def test_sirs_score_cases(spark):
    items = _items(spark, BASE_ITEMS)
    chart = chart_df(
        spark,
        [
            (1, 1, 0, 91.0), (1, 5, 0, 38.0), (1, 4, 0, 20.0), (1, 6, 0, 32.0), (1, 2, 0, 12.0),  # one point only
            (2, 1, 0, 91.0), (2, 5, 0, 35.9), (2, 4, 0, 21.0), (2, 6, 0, 31.0), (2, 2, 0, 3.9),  # all four
            (3, 1, 0, 90.0), (3, 5, 0, 39.0), (3, 4, 0, 30.0), (3, 2, 0, 1.0),  # heart rate 90 is no anchor
            (4, 1, 0, 100.0), (4, 6, 12, 30.0),  # PaCO2 12 h away still counts
        ],
    )
    got = {r["icustay_id"]: r["score"] for r in sirs.sirs(chart, items).collect()}
    assert got == {2: 4, 4: 2}


def test_sofa_boundary_and_ventilation(spark):
    days = days_df(spark, 1)
    chart = chart_df(spark, [(1, 20009, 24, 7.0), (1, 505, 10, 0.0), (1, 505, 30, 5.0), (1, 506, 80, 5.0), (1, 506, 20, None)])
    coh = spark.createDataFrame([(1,)], "icustay_id long")
    s = daily.sofa_daily(chart, days, coh).first()
    assert s["totalsofa1"] == 7.0 and s["totalsofa2"] == 7.0 and s["sofadelta2_1"] == 0.0
    assert s["sofadelta3_2"] is None and s["sofadelta3_1"] is None
    v = daily.ventilation_daily(chart, days, coh).first()
    assert (v["ventday1"], v["ventday2"], v["ventday3"]) == (0, 1, 0)


def test_feature_fill_rules(spark):
    stays = stays_df(spark, [(1, 1, "MICU", 5000.0, "adult", None, 10.0, 5.0, None)])
    coh = stays.select("icustay_id")
    one = spark.createDataFrame([(1, 1.0, T0, 1)], "icustay_id long, valuenum double, charttime timestamp_ntz, rang long")
    chart_one = spark.createDataFrame([(1, T0, None)], "icustay_id long, charttime timestamp_ntz, value1num double")
    m = spark.createDataFrame([(1, T0, 7.5, 1)], "icustay_id long, meldtime timestamp_ntz, meldscore double, rang long")
    sofa = daily.sofa_daily(chart_df(spark, [(1, 20009, 1, 7.0)]), days_df(spark, 1), coh)
    vent = spark.createDataFrame([], "icustay_id long, ventday1 int, ventday2 int, ventday3 int")
    bmi = spark.createDataFrame([(1, 22.5), (1, 23.0)], "icustay_id long, bmi double")
    out = features.mortality_features(stays, coh, one, chart_one, m, chart_one, one, one, sofa, vent, bmi).collect()
    assert len(out) == 2
    r = out[0]
    assert r["gender"] == 0 and r["died"] == 0 and r["ventday1"] == 0 and r["na1"] is None
    assert r["totalsofa2"] == 0.0 and r["sofadelta2_1"] == 0.0
    no_bmi = features.mortality_features(stays, coh, one, chart_one, m, chart_one, one, one, sofa, vent, bmi.limit(0))
    assert no_bmi.first()["bmi"] is None
    assert len(features.mortality_features(stays, coh, one, chart_one, m, chart_one, one, one, sofa, vent, bmi).columns) == 43


def test_bmi_lines(spark):
    # Made-up BMI file lines covering the accepted and rejected shapes.
    lines = [
        "1,22.5", "2,", " 3 , 24.0 ", "icustay_id,bmi", '"4","25.0"', "5;26.0", "6,n/a", "", "7", "8,1,2",
        "99999999999999999999,20", "-9,1e1", "10,\t30.5\t",
    ]
    df = spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(lines)], declared_schema("bmi_lines"))
    valid, rejected = parse_bmi_lines(df)
    assert sorted(tuple(r) for r in valid.collect()) == [(-9, 10.0), (1, 22.5), (2, None), (3, 24.0), (10, 30.5)]
    assert rejected.count() == len(lines) - 5
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_primary_diagnosis_order(spark):
    rows = [(1, 1, 3, "038", "a"), (1, 1, 2, "572", "b"), (1, 1, 2, "571", "c"), (2, 2, None, "001", "d"), (2, 2, 5, "999", "e"),
            (3, 3, None, "123", "f")]
    icd = spark.createDataFrame(rows, declared_schema("icd9"))
    got = {r["hadm_id"]: r["code"] for r in diagnosis.primary_diagnosis(icd).collect()}
    assert got == {1: "571", 2: "999", 3: "123"}
    counts = diagnosis.diagnosis_code_counts(diagnosis.primary_diagnosis(icd))
    assert counts.agg(F.sum("n_admissions")).first()[0] == 3


def test_schema_check_rejects_wrong_types(spark):
    bad = spark.createDataFrame([("x", 1)], "icustay_id string, seq int")
    with pytest.raises(SchemaMismatch):
        conform(bad, "icustay_days")
    widened = spark.createDataFrame([(1, 1, T0, T0)], "icustay_id int, seq int, begintime timestamp_ntz, endtime timestamp_ntz")
    assert conform(widened, "icustay_days").schema == declared_schema("icustay_days")


def test_meld_strict_inputs_fail(spark):
    from pyspark.errors import PySparkException

    df = spark.createDataFrame([(0.0, 1.0, 1.0)], "c double, b double, i double")
    with pytest.raises(Exception):
        df.select(meld_score("c", "b", "i", on_invalid="error")).collect()
    assert df.select(meld_score("c", "b", "i")).first()[0] is None
    assert issubclass(PySparkException, Exception)


def test_bmi_text_files_round_trip(spark, tmp_path):
    from bedside.sources.bmi import load_bmi_csv, read_bmi_text

    # Made-up BMI files: one clean, one with a header line and a malformed line.
    (tmp_path / "a.csv").write_text("1,22.5\n2,\n")
    (tmp_path / "b.csv").write_text("icustay_id,bmi\n3,24.0\n4;25\n")
    lines = read_bmi_text(spark, str(tmp_path / "*.csv"))
    assert lines.count() == 5
    valid, rejected = parse_bmi_lines(lines)
    assert sorted(tuple(r) for r in valid.collect()) == [(1, 22.5), (2, None), (3, 24.0)]
    assert sorted((r["source_file"], r["line_no"]) for r in rejected.collect()) == [("b.csv", 1), ("b.csv", 3)]
    assert sorted(tuple(r) for r in load_bmi_csv(spark, str(tmp_path / "a.csv")).collect()) == [(1, 22.5), (2, None)]
    with pytest.raises(Exception):
        load_bmi_csv(spark, str(tmp_path / "b.csv")).collect()
