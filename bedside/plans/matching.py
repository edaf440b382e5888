"""Matched controls: stays without lactulose that resemble each cohort stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedside import concepts as C
from bedside.functions.scores import indicator
from bedside.plans.cohort import cirrhosis_cohort, eligible_stays, lactulose_mention
from bedside.sources.sinks import RESULTS_DATABASE, replace_table
from bedside.sources.tables import ClinicalTables

CONTROLS_PER_CASE = 3
AGE_YEARS = 5


def _profiles(stays: DataFrame) -> DataFrame:
    """Stays with all that matching compares: gender, age in completed years, and both admission scores."""
    return stays.dropna(subset=["gender", "sapsi_first", "sofa_first"]).select(
        "icustay_id", "gender", F.floor("icustay_admit_age").alias("age"), F.col("sofa_first").alias("sofa"),
        F.col("sapsi_first").alias("saps"), indicator(F.col("icustay_expire_flg") == "Y").alias("died"),
    )


def cases_and_controls(stays: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cohort stays, and the stays that meet the cohort's criteria but whose admission has no lactulose order."""
    cohort = cirrhosis_cohort(stays, orders)
    treated = orders.where(lactulose_mention(orders)).select("hadm_id").distinct()
    others = eligible_stays(stays).join(treated, "hadm_id", "left_anti").join(cohort, "icustay_id", "left_anti")
    return _profiles(stays.join(cohort, "icustay_id", "left_semi")), _profiles(others)


def matched_controls(cases: DataFrame, controls: DataFrame, wanted: int = CONTROLS_PER_CASE) -> DataFrame:
    """The ``wanted`` nearest controls of every case, nearest first; a control may serve several cases.

    A control fits if its gender is equal and its age differs by at most 5 years.  Nearest means by SOFA, then
    by SAPS, then the smallest stay id.

    Stays are compared by what they look like, not one by one: of controls equal in gender, age and scores only
    the first few can ever be chosen, and equal cases have equal controls.  The comparisons are therefore bounded
    by the number of different ages and scores, however many stays there are.  Each kind of case picks its
    controls from one list of all that fit its gender and age, so the comparisons themselves are never stored.
    """
    alike = Window.partitionBy("gender", "age", "sofa", "saps").orderBy("control_id")
    chosen = controls.select("gender", "age", "sofa", "saps", F.col("icustay_id").alias("control_id"), F.col("died").alias("control_died"))

    def first_of_each(df: DataFrame) -> DataFrame:
        return df.withColumn("_n", F.row_number().over(alike)).where(F.col("_n") <= wanted).drop("_n")

    ages = F.explode(F.sequence(F.col("age") - AGE_YEARS, F.col("age") + AGE_YEARS))
    control = F.struct("sofa", "saps", "control_id", "control_died")
    fitting = first_of_each(first_of_each(chosen).withColumn("age", ages)).groupBy("gender", "age").agg(F.collect_list(control).alias("_fitting"))

    profile = ["gender", "age", "sofa", "saps"]
    by_distance = F.transform(
        "_fitting",
        lambda c: F.struct(F.abs(F.col("sofa") - c["sofa"]), F.abs(F.col("saps") - c["saps"]), c["control_id"], c["control_died"]),
    )
    nearest = F.slice(F.array_sort(by_distance), 1, wanted)
    matches = cases.select(*profile).distinct().join(fitting, ["gender", "age"]).select(*profile, F.posexplode(nearest).alias("_n", "_match"))
    return cases.join(matches, profile).select(
        "icustay_id", (F.col("_n") + 1).alias("match_no"), "_match.control_id", "died", "_match.control_died"
    )


def run_matched_controls(spark: SparkSession, source: str, database: str | None = RESULTS_DATABASE) -> DataFrame:
    """The matches; with a ``database``, they and the cases left without a control are stored there."""
    t = ClinicalTables(spark, source)
    cases, controls = cases_and_controls(t.stays, t.orders)
    matches = matched_controls(cases, controls)
    if database is None:
        return matches
    stored = replace_table(matches, "matched_controls", database)
    replace_table(cases.select("icustay_id").join(stored, "icustay_id", "left_anti"), "cases_without_control", database)
    return stored


# Reference SQL (DuckDB), used by the tests: every case against every control.
_FREQUENCIES = ", ".join(f"'{f}'" for f in C.ACCEPTED_FREQUENCIES)


MATCHED_CONTROLS_SQL = f"""
WITH eligible AS (
  SELECT *, floor(icustay_admit_age) AS age, CASE WHEN icustay_expire_flg = 'Y' THEN 1 ELSE 0 END AS dead,
    icustay_id IN (SELECT icustay_id FROM poe_order WHERE icustay_id IS NOT NULL
      AND contains(lower(medication), 'lactulose') AND frequency IN ({_FREQUENCIES})) AS is_case,
    hadm_id IN (SELECT hadm_id FROM poe_order WHERE contains(lower(medication), 'lactulose')) AS treated
  FROM icustay_detail
  WHERE icustay_seq = 1 AND icustay_first_service = '{C.COHORT_SERVICE}' AND icustay_los >= {C.COHORT_MIN_LOS_MINUTES}
    AND lower(icustay_age_group) = '{C.COHORT_AGE_GROUP}'
    AND gender IS NOT NULL AND sapsi_first IS NOT NULL AND sofa_first IS NOT NULL),
pairs AS (
  SELECT a.icustay_id, b.icustay_id AS control_id, a.dead AS died, b.dead AS control_died,
    row_number() OVER (PARTITION BY a.icustay_id ORDER BY abs(a.sofa_first - b.sofa_first),
      abs(a.sapsi_first - b.sapsi_first), b.icustay_id) AS match_no
  FROM eligible a JOIN eligible b ON a.gender = b.gender AND abs(a.age - b.age) <= {AGE_YEARS}
  WHERE a.is_case AND NOT b.is_case AND NOT b.treated)
SELECT icustay_id, match_no, control_id, died, control_died FROM pairs WHERE match_no <= {CONTROLS_PER_CASE}
"""
