"""The feature table for ICU-mortality modelling: one wide row per eligible cohort stay.

Eligible stays are cohort stays with both admission scores (SAPS I and SOFA) that have a row in each
first-day result (INR, sodium, MELD, WBC, bilirubin, creatinine) and in the daily SOFA table -- a row
suffices, its value may be NULL.  Ventilation flags and BMI are optional.  Day scores are zero-filled
after the deltas are taken, so a missing day gives a zero score (which may mean "normal" or "not
recorded"); labs, MELD, age and BMI are never filled.  A stay with several BMI rows repeats.

Every input holds at most one row per stay (BMI aside), so the joins are plain equi-joins on the
stay; adaptive execution picks broadcast or sort-merge at runtime from the actual sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.functions.scores import indicator
from bedside.plans import daily
from bedside.plans.cohort import cirrhosis_cohort
from bedside import concepts as C
from bedside.plans.first_values import first_values_wide
from bedside.plans.meld import first_meld, meld_cohort_series
from bedside.session import computed_once
from bedside.sources.bmi import bmi_load
from bedside.sources.tables import ClinicalTables

FEATURE_COLUMNS = (
    ["gender", "age", "saps1", "sofa1", "inr1", "na1", "bili1", "creat1", "meld", "wbc"]
    + daily.SOFA_COLUMNS
    + [n for n, _, _ in daily.SOFA_DELTAS]
    + daily.VENT_COLUMNS
    + ["bmi", "died"]
)


def _base(stays: DataFrame, cohort: DataFrame) -> DataFrame:
    return (
        stays.join(cohort, "icustay_id", "left_semi")
        .where(F.col("sapsi_first").isNotNull() & F.col("sofa_first").isNotNull())
        .select(
            "icustay_id",
            indicator(F.col("gender") == F.lit("F")).alias("gender"),
            F.col("icustay_admit_age").alias("age"),
            F.col("sapsi_first").alias("saps1"),
            F.col("sofa_first").alias("sofa1"),
            indicator(F.col("icustay_expire_flg") == F.lit("Y")).alias("died"),
        )
    )


def _sofa_filled(sofa: DataFrame) -> list:
    return [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in daily.SOFA_COLUMNS] + [
        F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n, _, _ in daily.SOFA_DELTAS
    ]


def _assemble(base: DataFrame, required: list[DataFrame], optional: list[DataFrame], include_key: bool) -> DataFrame:
    x = base
    for r in required:
        x = x.join(r, "icustay_id", "inner")
    for o in optional:
        x = x.join(o, "icustay_id", "left")
    cols = [F.coalesce(F.col(c), F.lit(0)).alias(c) if c in daily.VENT_COLUMNS else F.col(c) for c in FEATURE_COLUMNS]
    out = x.select("icustay_id", *cols)
    return out if include_key else out.drop("icustay_id")


def mortality_features(
    stays: DataFrame,
    cohort: DataFrame,
    inr: DataFrame,
    sodium: DataFrame,
    meld: DataFrame,
    wbc: DataFrame,
    bilirubin: DataFrame,
    creatinine: DataFrame,
    sofa: DataFrame,
    ventilation: DataFrame,
    bmi: DataFrame,
    include_key: bool = True,
) -> DataFrame:
    """Assemble the 42 features (plus ``icustay_id`` first when ``include_key``) from step results.

    ``inr``/``bilirubin``/``creatinine`` carry ``valuenum``; ``sodium``/``wbc`` carry ``value1num``;
    ``meld`` carries ``meldscore``; ``sofa`` and ``ventilation`` are the daily tables; ``bmi`` is the
    parsed BMI rows.
    """
    required = [
        inr.select("icustay_id", F.col("valuenum").alias("inr1")),
        sodium.select("icustay_id", F.col("value1num").alias("na1")),
        bilirubin.select("icustay_id", F.col("valuenum").alias("bili1")),
        creatinine.select("icustay_id", F.col("valuenum").alias("creat1")),
        meld.select("icustay_id", F.col("meldscore").alias("meld")),
        wbc.select("icustay_id", F.col("value1num").alias("wbc")),
        sofa.select("icustay_id", *_sofa_filled(sofa)),
    ]
    optional = [ventilation.select("icustay_id", *daily.VENT_COLUMNS), bmi.select("icustay_id", "bmi")]
    return _assemble(_base(stays, cohort), required, optional, include_key)


def build_features(t: ClinicalTables, include_key: bool = True) -> DataFrame:
    """The feature table computed from the raw tables of ``t`` in few passes.

    The five first-day values come from two aggregates (one over the chart, one over the labs) and
    the daily SOFA scores and ventilation flags from one, instead of one pass per concept; the
    result equals assembling the separate step results with :func:`mortality_features`.
    """
    cohort = computed_once(cirrhosis_cohort(t.stays, t.orders))
    chart_first = first_values_wide(t.chart, t.stays, cohort, {"wbc": C.WBC_ITEMS, "na": C.SODIUM_ITEMS}, "value1num")
    lab_first = first_values_wide(
        t.labs,
        t.stays,
        cohort,
        {"inr": (C.LAB_INR,), "bili": (C.LAB_BILIRUBIN,), "creat": (C.LAB_CREATININE,)},
        "valuenum",
    )
    summary = daily.daily_summary(t.chart, t.days, cohort)
    required = [
        chart_first.where(F.col("wbc_time").isNotNull() & F.col("na_time").isNotNull()).select(
            "icustay_id", F.col("wbc_value").alias("wbc"), F.col("na_value").alias("na1")
        ),
        lab_first.where(
            F.col("inr_time").isNotNull() & F.col("bili_time").isNotNull() & F.col("creat_time").isNotNull()
        ).select(
            "icustay_id",
            F.col("inr_value").alias("inr1"),
            F.col("bili_value").alias("bili1"),
            F.col("creat_value").alias("creat1"),
        ),
        first_meld(meld_cohort_series(t.labs, cohort), t.stays).select(
            "icustay_id", F.col("meldscore").alias("meld")
        ),
        # Ventilation flags of a stay without a positive PEEP reading are already 0 here.
        summary.where(F.col("has_sofa")).select("icustay_id", *_sofa_filled(summary), *daily.VENT_COLUMNS),
    ]
    return _assemble(_base(t.stays, cohort), required, [bmi_load(t.bmi_lines).select("icustay_id", "bmi")], include_key)


def run_mortality_features(spark: SparkSession, source: str) -> DataFrame:
    return build_features(ClinicalTables(spark, source))


def feature_missingness(features: DataFrame) -> DataFrame:
    """Per feature column: rows, NULL values and zero values (a zero day score may mean "not
    recorded"), to see which features a model can rely on.  One aggregate pass."""
    aggs = []
    for c in FEATURE_COLUMNS:
        aggs += [
            F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}__null"),
            F.count(F.when(F.col(c) == 0, F.lit(1))).alias(f"{c}__zero"),
        ]
    counts = features.agg(F.count(F.lit(1)).alias("_n"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(c).alias("feature"),
                F.col("_n").alias("n_rows"),
                F.col(f"{c}__null").alias("n_null"),
                F.col(f"{c}__zero").alias("n_zero"),
            )
            for i, c in enumerate(FEATURE_COLUMNS, start=1)
        ]
    )
    return counts.select(F.inline(rows)).select(
        F.col("position").cast("int"), "feature", F.col("n_rows").cast("long"), F.col("n_null").cast("long"), F.col("n_zero").cast("long")
    )


def run_feature_missingness(spark: SparkSession, source: str) -> DataFrame:
    return feature_missingness(build_features(ClinicalTables(spark, source)))
