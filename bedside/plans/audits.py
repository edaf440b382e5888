"""Coverage audits of the cohort and dictionary lookups used while building the study.

The audits answer "how many cohort stays have the data a feature needs": MELD deaths, MELD without
an admission SOFA score, a recorded total SOFA on the first day, and an audit laboratory item on
the first day.  Each returns one row per qualifying stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside import concepts as C
from bedside.operators.temporal import join_before_cutoff
from bedside.plans.cohort import cirrhosis_cohort
from bedside.plans.first_values import cohort_stays
from bedside.plans.meld import meld_cohort_series
from bedside.sources.tables import ClinicalTables


def audit_meld_deaths(meld: DataFrame, stays: DataFrame, hours: float = 48.0) -> DataFrame:
    """Stays that died in the ICU and have a MELD row before admission + ``hours``."""
    died = stays.where(F.col("icustay_expire_flg") == F.lit("Y"))
    return join_before_cutoff(meld.select("icustay_id", "meldtime"), died, hours, time="meldtime").select(
        "icustay_id"
    ).distinct()


def audit_missing_sofa(meld: DataFrame, stays: DataFrame) -> DataFrame:
    """Stays with a MELD row at any time but no admission SOFA score."""
    missing = stays.where(F.col("sofa_first").isNull()).select("icustay_id")
    return missing.join(meld.select("icustay_id"), "icustay_id", "left_semi")


def _first_day_presence(events: DataFrame, stays: DataFrame, cohort: DataFrame, hours: float = 24.0) -> DataFrame:
    hits = join_before_cutoff(events.select("icustay_id", "charttime"), cohort_stays(stays, cohort), hours)
    return hits.select("icustay_id").distinct()


def audit_sofa_coverage(chart: DataFrame, stays: DataFrame, cohort: DataFrame) -> DataFrame:
    """Cohort stays with a recorded total SOFA score before admission + 24 h."""
    return _first_day_presence(chart.where(F.col("itemid") == F.lit(C.SOFA_TOTAL_ITEM)), stays, cohort)


def audit_lab_coverage(labs: DataFrame, stays: DataFrame, cohort: DataFrame, itemid: int = C.LAB_AUDIT) -> DataFrame:
    """Cohort stays with a result of laboratory item ``itemid`` before admission + 24 h."""
    return _first_day_presence(labs.where(F.col("itemid") == F.lit(itemid)), stays, cohort)


def search_items(items: DataFrame, column: str, text: str) -> DataFrame:
    """Dictionary rows whose ``column``, lower-cased, contains ``text`` lower-cased."""
    return items.where(F.lower(F.col(column)).contains(text.lower()))


def search_chart_items(items: DataFrame, text: str = "sofa") -> DataFrame:
    return search_items(items, "label", text)


def search_lab_items(lab_items: DataFrame, text: str = "wbc") -> DataFrame:
    return search_items(lab_items, "test_name", text)


def lookup_items(items: DataFrame, itemids: Sequence[int] = C.WBC_ITEMS) -> DataFrame:
    return items.where(F.col("itemid").isin(list(itemids)))


def preview_events(chart: DataFrame, itemids: Sequence[int] = C.WBC_ITEMS, n: int = 100) -> DataFrame:
    """Up to ``n`` chart rows of ``itemids`` for inspection (which rows is not specified)."""
    return chart.where(F.col("itemid").isin(list(itemids))).limit(n)


def _meld_inputs(spark: SparkSession, source: str):
    t = ClinicalTables(spark, source)
    return t, meld_cohort_series(t.labs, cirrhosis_cohort(t.stays, t.orders))


def run_audit_meld_deaths(spark: SparkSession, source: str) -> DataFrame:
    t, meld = _meld_inputs(spark, source)
    return audit_meld_deaths(meld, t.stays)


def run_audit_missing_sofa(spark: SparkSession, source: str) -> DataFrame:
    t, meld = _meld_inputs(spark, source)
    return audit_missing_sofa(meld, t.stays)


def run_audit_sofa_coverage(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return audit_sofa_coverage(t.chart, t.stays, cirrhosis_cohort(t.stays, t.orders))


def run_audit_lab_coverage(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return audit_lab_coverage(t.labs, t.stays, cirrhosis_cohort(t.stays, t.orders))


def run_search_chart_items(spark: SparkSession, source: str, text: str = "sofa") -> DataFrame:
    return search_chart_items(ClinicalTables(spark, source).chart_items, text)


def run_search_chart_items_peep(spark: SparkSession, source: str) -> DataFrame:
    return search_chart_items(ClinicalTables(spark, source).chart_items, "peep")


def run_search_lab_items(spark: SparkSession, source: str) -> DataFrame:
    return search_lab_items(ClinicalTables(spark, source).lab_items)


def run_lookup_wbc_items(spark: SparkSession, source: str) -> DataFrame:
    return lookup_items(ClinicalTables(spark, source).chart_items)


def run_preview_wbc_events(spark: SparkSession, source: str) -> DataFrame:
    return preview_events(ClinicalTables(spark, source).chart)


# Reference SQL (DuckDB), used by the tests.


SEARCH_CHART_ITEMS_SQL = "SELECT * FROM d_chartitems WHERE contains(lower(label), 'sofa')"
SEARCH_CHART_ITEMS_PEEP_SQL = "SELECT * FROM d_chartitems WHERE contains(lower(label), 'peep')"
SEARCH_LAB_ITEMS_SQL = "SELECT * FROM d_labitems WHERE contains(lower(test_name), 'wbc')"
LOOKUP_WBC_ITEMS_SQL = "SELECT * FROM d_chartitems WHERE itemid IN (861, 1127, 1542, 4200)"
