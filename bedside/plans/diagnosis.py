"""Primary diagnosis per hospital admission and how often each code is primary.

The primary diagnosis is the code listed first (smallest ``sequence``) for the admission; rows with
a NULL sequence come after every numbered row.  Ties on the smallest sequence are broken by code and
description so the choice is repeatable.  The pick is an aggregate (``min`` of a struct), which
combines map-side, so an admission with very many codes never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.plans.cohort import cirrhosis_cohort
from bedside.sources.tables import ClinicalTables
from bedside.sources.sinks import storable


def primary_diagnosis(icd9: DataFrame, order: str = "sequence") -> DataFrame:
    """``subject_id, hadm_id, code, description`` of the first-listed code of each admission."""
    best = F.min(
        F.struct(
            F.col(order).isNull().alias("_missing"),
            F.col(order).alias("_pos"),
            F.col("code").alias("code"),
            F.col("description").alias("description"),
        )
    ).alias("_best")
    return icd9.groupBy("subject_id", "hadm_id").agg(best).select(
        "subject_id", "hadm_id", F.col("_best.code").alias("code"), F.col("_best.description").alias("description")
    )


def diagnosis_code_counts(primary: DataFrame) -> DataFrame:
    """Number of admissions whose primary code is each code."""
    return primary.groupBy("code").agg(F.count(F.lit(1)).cast("long").alias("n_admissions"))


def diagnosis_profile(icd9: DataFrame, cohort_admissions: DataFrame) -> DataFrame:
    """How often each code occurs, at any position, in cohort admissions and in all others.

    ``cohort_admissions`` has hadm_id.  Shares are of all admissions of the group that have any code, NULL if
    there are none.
    """
    member = cohort_admissions.select("hadm_id").distinct().withColumn("_cohort", F.lit(True))
    coded = icd9.groupBy("hadm_id", "code").agg(F.min("description").alias("description"))
    coded = coded.join(member, "hadm_id", "left").withColumn("_cohort", F.col("_cohort").isNotNull())
    sizes = coded.groupBy("_cohort").agg(F.count_distinct("hadm_id").alias("n")).collect()
    size = {row["_cohort"]: row["n"] for row in sizes}
    counts = coded.groupBy("code").agg(
        F.min("description").alias("description"),
        F.count_if("_cohort").alias("n_cohort"),
        F.count_if(~F.col("_cohort")).alias("n_other"),
    )
    return counts.select(
        "*",
        (F.col("n_cohort") / F.lit(size.get(True)).cast("long")).alias("share_cohort"),
        (F.col("n_other") / F.lit(size.get(False)).cast("long")).alias("share_other"),
    )


@storable("primary_diagnosis")
def run_primary_diagnosis(spark: SparkSession, source: str) -> DataFrame:
    return primary_diagnosis(ClinicalTables(spark, source).icd9)


def run_diagnosis_code_counts(spark: SparkSession, source: str) -> DataFrame:
    return diagnosis_code_counts(primary_diagnosis(ClinicalTables(spark, source).icd9))


def run_cohort_diagnosis_profile(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    cohort = t.stays.join(cirrhosis_cohort(t.stays, t.orders), "icustay_id", "left_semi")
    return diagnosis_profile(t.icd9, cohort)


# Reference SQL (DuckDB), used by the tests.
PRIMARY_DIAGNOSIS_SQL = """
SELECT subject_id, hadm_id, code, description FROM (
  SELECT *, row_number() OVER (PARTITION BY subject_id, hadm_id
                               ORDER BY sequence ASC NULLS LAST, code, description) AS rn
  FROM icd9) WHERE rn = 1
"""

DIAGNOSIS_CODE_COUNTS_SQL = f"""
SELECT code, count(*) AS n_admissions FROM ({PRIMARY_DIAGNOSIS_SQL}) p GROUP BY code
"""
