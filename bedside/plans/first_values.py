"""First-day values: the earliest reading of a concept per stay before admission + 24 hours.

"First day" has an upper bound only: readings charted before admission count, and the earliest row
wins even when its value is NULL.  Among rows tied on time the smallest value is returned (NULL
last), which makes the pick repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside import concepts as C
from bedside.functions.time import shift_hours
from bedside.operators.grouping import first_per_key
from bedside.operators.temporal import join_before_cutoff
from bedside.plans.cohort import cirrhosis_cohort
from bedside.sources.tables import ClinicalTables
from bedside.sources.sinks import storable

FIRST_DAY_HOURS = 24.0


def cohort_stays(stays: DataFrame, cohort: DataFrame) -> DataFrame:
    """Admission times of the cohort stays."""
    return stays.select("icustay_id", "icustay_intime").join(cohort, "icustay_id", "left_semi")


def first_chart_value(
    chart: DataFrame, stays: DataFrame, cohort: DataFrame, itemids: Sequence[int], hours: float = FIRST_DAY_HOURS
) -> DataFrame:
    """``icustay_id, charttime, value1num`` of the earliest charted reading of ``itemids``."""
    events = chart.where(F.col("itemid").isin(list(itemids))).select("icustay_id", "charttime", "value1num")
    cand = join_before_cutoff(events, cohort_stays(stays, cohort), hours, time="charttime")
    return first_per_key(cand, "icustay_id", "charttime", "value1num")


def first_lab_value(
    labs: DataFrame, stays: DataFrame, cohort: DataFrame, itemid: int, hours: float = FIRST_DAY_HOURS
) -> DataFrame:
    """``icustay_id, valuenum, charttime, rang`` of the earliest result of lab ``itemid``."""
    events = labs.where(F.col("itemid") == F.lit(itemid)).select("icustay_id", "charttime", "valuenum")
    cand = join_before_cutoff(events, cohort_stays(stays, cohort), hours, time="charttime")
    first = first_per_key(cand, "icustay_id", "charttime", "valuenum")
    return first.select("icustay_id", "valuenum", "charttime", F.lit(1).cast("long").alias("rang"))


def first_values_wide(
    events: DataFrame,
    stays: DataFrame,
    cohort: DataFrame | None,
    concepts: dict[str, Sequence[int]],
    value: str,
    hours: float = FIRST_DAY_HOURS,
) -> DataFrame:
    """Earliest first-day value of several concepts in one pass: ``icustay_id`` and, per concept
    ``c``, ``c_time`` and ``c_value`` (both NULL when the stay has no candidate of ``c``).

    The earliest reading of all decides: if it comes after the first day, so do the others.  Readings are
    therefore reduced to one row per stay, by partial aggregates before they move, and only then meet the
    admission times, so a stay with most of the readings stays spread over many tasks.
    """
    ids = sorted({i for items in concepts.values() for i in items})
    reading = F.struct(F.col("charttime").alias("t"), F.col(value).isNull().alias("n"), F.col(value).alias("v"))
    earliest = events.where(F.col("itemid").isin(ids) & F.col("charttime").isNotNull()).groupBy("icustay_id").agg(
        *[F.min(F.when(F.col("itemid").isin(list(items)), reading)).alias(name) for name, items in concepts.items()]
    )
    admitted = stays.select("icustay_id", "icustay_intime")
    if cohort is not None:
        admitted = admitted.join(cohort, "icustay_id", "left_semi")
    end = shift_hours("icustay_intime", hours)
    first = earliest.join(admitted, "icustay_id").select(
        "icustay_id", *[F.when(F.col(f"{name}.t") < end, F.col(name)).alias(name) for name in concepts]
    )
    cols = []
    for name in concepts:
        cols += [F.col(f"{name}.t").alias(f"{name}_time"), F.col(f"{name}.v").alias(f"{name}_value")]
    return first.where(F.coalesce(*concepts).isNotNull()).select("icustay_id", *cols)


def first_wbc(chart, stays, cohort):
    return first_chart_value(chart, stays, cohort, C.WBC_ITEMS)


def first_sodium(chart, stays, cohort):
    return first_chart_value(chart, stays, cohort, C.SODIUM_ITEMS)


def first_bilirubin_chart(chart, stays, cohort):
    """Charted bilirubin; an alternative to the laboratory value that the feature table does not use."""
    return first_chart_value(chart, stays, cohort, C.CHART_BILIRUBIN_ITEMS)


def first_bilirubin(labs, stays, cohort):
    return first_lab_value(labs, stays, cohort, C.LAB_BILIRUBIN)


def first_inr(labs, stays, cohort):
    return first_lab_value(labs, stays, cohort, C.LAB_INR)


def first_creatinine(labs, stays, cohort):
    return first_lab_value(labs, stays, cohort, C.LAB_CREATININE)


def first_day_labs_all_stays(labs: DataFrame, stays: DataFrame, hours: float = FIRST_DAY_HOURS) -> DataFrame:
    """Earliest first-day bilirubin, INR and creatinine of every stay, one wide row per stay."""
    items = {"bili": (C.LAB_BILIRUBIN,), "inr": (C.LAB_INR,), "creat": (C.LAB_CREATININE,)}
    wide = first_values_wide(labs, stays, None, items, "valuenum", hours)
    return wide.withColumnsRenamed({f"{name}_value": name for name in items})


def first_reading_per_item(chart: DataFrame) -> DataFrame:
    """Earliest charted reading of every item in every stay (realtime plays no part)."""
    rows = chart.where(F.col("icustay_id").isNotNull()).select("icustay_id", "itemid", "charttime", "value1num")
    return first_per_key(rows, ["icustay_id", "itemid"], "charttime", "value1num")


def _cohort_inputs(spark: SparkSession, source: str):
    t = ClinicalTables(spark, source)
    return t, cirrhosis_cohort(t.stays, t.orders)


@storable("first_wbc")
def run_first_wbc(spark: SparkSession, source: str) -> DataFrame:
    t, cohort = _cohort_inputs(spark, source)
    return first_wbc(t.chart, t.stays, cohort)


@storable("first_sodium")
def run_first_sodium(spark: SparkSession, source: str) -> DataFrame:
    t, cohort = _cohort_inputs(spark, source)
    return first_sodium(t.chart, t.stays, cohort)


@storable("first_bilirubin_chart")
def run_first_bilirubin_chart(spark: SparkSession, source: str) -> DataFrame:
    t, cohort = _cohort_inputs(spark, source)
    return first_bilirubin_chart(t.chart, t.stays, cohort)


@storable("first_bilirubin")
def run_first_bilirubin(spark: SparkSession, source: str) -> DataFrame:
    t, cohort = _cohort_inputs(spark, source)
    return first_bilirubin(t.labs, t.stays, cohort)


@storable("first_inr")
def run_first_inr(spark: SparkSession, source: str) -> DataFrame:
    t, cohort = _cohort_inputs(spark, source)
    return first_inr(t.labs, t.stays, cohort)


@storable("first_creatinine")
def run_first_creatinine(spark: SparkSession, source: str) -> DataFrame:
    t, cohort = _cohort_inputs(spark, source)
    return first_creatinine(t.labs, t.stays, cohort)


def run_first_day_labs_all_stays(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return first_day_labs_all_stays(t.labs, t.stays)


def run_first_reading_per_item(spark: SparkSession, source: str) -> DataFrame:
    return first_reading_per_item(ClinicalTables(spark, source).chart)


# Reference SQL (DuckDB), used by the tests: rank-1 row per stay, ties by value ascending NULLs last.


FIRST_DAY_LABS_ALL_STAYS_SQL = f"""
WITH cand AS (
  SELECT l.icustay_id, l.itemid, l.charttime, l.valuenum
  FROM labevents l JOIN icustay_detail d ON d.icustay_id = l.icustay_id
  WHERE l.itemid IN ({C.LAB_BILIRUBIN}, {C.LAB_INR}, {C.LAB_CREATININE})
    AND l.charttime < d.icustay_intime + INTERVAL 24 HOUR),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY icustay_id, itemid ORDER BY charttime, valuenum ASC NULLS LAST) AS rn
    FROM cand) WHERE rn = 1)
SELECT icustay_id,
       max(charttime) FILTER (WHERE itemid = {C.LAB_BILIRUBIN}) AS bili_time,
       max(valuenum) FILTER (WHERE itemid = {C.LAB_BILIRUBIN}) AS bili,
       max(charttime) FILTER (WHERE itemid = {C.LAB_INR}) AS inr_time,
       max(valuenum) FILTER (WHERE itemid = {C.LAB_INR}) AS inr,
       max(charttime) FILTER (WHERE itemid = {C.LAB_CREATININE}) AS creat_time,
       max(valuenum) FILTER (WHERE itemid = {C.LAB_CREATININE}) AS creat
FROM firsts GROUP BY icustay_id
"""

FIRST_READING_PER_ITEM_SQL = """
SELECT icustay_id, itemid, charttime, value1num FROM (
  SELECT icustay_id, itemid, charttime, value1num,
         row_number() OVER (PARTITION BY icustay_id, itemid ORDER BY charttime, value1num ASC NULLS LAST) AS rn
  FROM chartevents WHERE icustay_id IS NOT NULL) WHERE rn = 1
"""
