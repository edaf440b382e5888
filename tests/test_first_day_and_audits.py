"""First-day values, audits and daily scores of half of all stays, against pandas over the same tables."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bedside import concepts as C
from bedside.plans import audits, daily, features, first_values, meld, sirs
from bedside.sources.tables import ClinicalTables

DAY = pd.Timedelta(hours=24)


@pytest.fixture(scope="module")
def t(spark, sf01):
    return ClinicalTables(spark, sf01)


@pytest.fixture(scope="module")
def cohort(t):
    return t.stays.where("icustay_id % 2 = 0").select("icustay_id")


@pytest.fixture(scope="module")
def frames(sf01):
    return {name: pd.read_parquet(f"{sf01}/{name}.parquet") for name in ("icustay_detail", "icustay_days", "chartevents", "labevents")}


def in_time(events, stays, time="charttime", hours=24, even=True):
    """Events of the stays before so many hours after admission."""
    met = events.merge(stays[["icustay_id", "icustay_intime"]], on="icustay_id")
    met = met[met[time] < met["icustay_intime"] + pd.Timedelta(hours=hours)]
    return met[met["icustay_id"] % 2 == 0] if even else met


def earliest(events, time, value):
    first = events.sort_values(["icustay_id", time, value], na_position="last").drop_duplicates("icustay_id")
    return {int(i): (at.to_pydatetime(), None if pd.isna(v) else v) for i, at, v in first[["icustay_id", time, value]].itertuples(index=False)}


def found(df, time, value):
    rows = df.select("icustay_id", time, value).collect()
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: (r[1], r[2]) for r in rows}


@pytest.mark.parametrize("first, table, items, value", [
    (first_values.first_wbc, "chartevents", C.WBC_ITEMS, "value1num"),
    (first_values.first_sodium, "chartevents", C.SODIUM_ITEMS, "value1num"),
    (first_values.first_bilirubin_chart, "chartevents", C.CHART_BILIRUBIN_ITEMS, "value1num"),
    (first_values.first_bilirubin, "labevents", [C.LAB_BILIRUBIN], "valuenum"),
    (first_values.first_inr, "labevents", [C.LAB_INR], "valuenum"),
    (first_values.first_creatinine, "labevents", [C.LAB_CREATININE], "valuenum"),
], ids=lambda x: getattr(x, "__name__", None))
def test_first_values(t, cohort, frames, first, table, items, value):
    events = frames[table]
    expected = earliest(in_time(events[events["itemid"].isin(items)], frames["icustay_detail"]), "charttime", value)
    assert expected and found(first(t.table(table), t.stays, cohort), "charttime", value) == expected


def test_first_values_in_one_pass(t, cohort, frames):
    wide = first_values.first_values_wide(t.labs, t.stays, cohort, {"inr": [C.LAB_INR], "creat": [C.LAB_CREATININE]}, "valuenum")
    for name, item in (("inr", C.LAB_INR), ("creat", C.LAB_CREATININE)):
        events = in_time(frames["labevents"].query(f"itemid == {item}"), frames["icustay_detail"])
        assert found(wide.where(F.col(f"{name}_time").isNotNull()), f"{name}_time", f"{name}_value") == earliest(events, "charttime", "valuenum")


def test_first_meld_and_audits(t, cohort, frames):
    stays, series = frames["icustay_detail"], meld.meld_series(t.labs)
    scores = series.toPandas()
    expected = earliest(in_time(scores, stays, "meldtime", even=False), "meldtime", "meldscore")
    assert expected and found(meld.first_meld(series, t.stays), "meldtime", "meldscore") == expected

    def ids(df):
        rows = [r[0] for r in df.collect()]
        assert len(rows) == len(set(rows))
        return set(rows)

    died = set(stays.loc[stays["icustay_expire_flg"] == "Y", "icustay_id"])
    early = set(in_time(scores, stays, "meldtime", 48, even=False)["icustay_id"])
    assert died & early and ids(audits.audit_meld_deaths(series, t.stays)) == died & early
    unscored = set(stays.loc[stays["sofa_first"].isna(), "icustay_id"]) & set(scores["icustay_id"])
    assert unscored and ids(audits.audit_missing_sofa(series, t.stays)) == unscored
    sofa = in_time(frames["chartevents"].query(f"itemid == {C.SOFA_TOTAL_ITEM}"), stays)
    assert ids(audits.audit_sofa_coverage(t.chart, t.stays, cohort)) == set(sofa["icustay_id"])
    labs = in_time(frames["labevents"].query(f"itemid == {C.LAB_CREATININE}"), stays)
    assert ids(audits.audit_lab_coverage(t.labs, t.stays, cohort, C.LAB_CREATININE)) == set(labs["icustay_id"])


def by_day(events, days, time="charttime"):
    met = events.merge(days[days["seq"].isin(C.SOFA_DAYS)], on="icustay_id")
    return met[(met["begintime"] <= met[time]) & (met[time] <= met["endtime"])]


def test_daily_sofa_of_all_stays(t, frames):
    chart = frames["chartevents"]
    rows = by_day(chart[chart["itemid"].isin([i for _, i in C.SOFA_ITEMS])], frames["icustay_days"])
    highest = rows.groupby(["icustay_id", "seq", "itemid"])["value1num"].max()
    expected = {tuple(map(int, key)): None if pd.isna(v) else v for key, v in highest.items()}
    assert expected and {tuple(r)[:3]: r[3] for r in daily.sofa_daily_all_stays(t.chart, t.days).collect()} == expected


def test_missing_features_are_counted(spark):
    # Two made-up feature rows: one without any value, one of zeros.
    schema = ", ".join(f"{name} double" for name in features.FEATURE_COLUMNS)
    n = len(features.FEATURE_COLUMNS)
    rows = features.feature_missingness(spark.createDataFrame([(None,) * n, (0.0,) * n, (1.0,) * n], schema)).collect()
    assert [tuple(r) for r in rows] == [(i, name, 3, 1, 1) for i, name in enumerate(features.FEATURE_COLUMNS, 1)]
