"""Whole jobs that store their results as tables.

``cirrhosis_study_build`` runs the study from the raw tables to the stored feature table.  Every
intermediate result is stored (replacing an earlier table of the same name) and the next step reads
the stored table, which cuts the lineage: a lost executor costs at most the step it was running, and
a rerun -- also after a run stopped part way -- replaces every table with the same rows.

``publish_results`` stores a set of results so that no final table is touched until all of them
have been computed: each is first staged under a run-unique name (never overwriting a table), then
the final tables are replaced from the staged copies, and the staged copies are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside import concepts as C
from bedside.plans import daily, first_values
from bedside.plans.cohort import cirrhosis_cohort, cohort_attrition
from bedside.plans.features import mortality_features
from bedside.plans.meld import first_meld, meld_cohort_series
from bedside.sources.bmi import parse_bmi_lines
from bedside.sources.sinks import StagingArea, replace_table
from bedside.sources.tables import ClinicalTables

STUDY_DATABASE = "cirrhosis_study"


def cirrhosis_study_build(t: ClinicalTables, database: str | None = STUDY_DATABASE) -> DataFrame:
    """Run the cirrhosis study and return the stored feature table (``icustay_id`` first).

    The first-day chart values, first-day lab values and daily SOFA/ventilation summaries are each
    computed in one pass and stored as wide tables; the per-step tables (``first_wbc``,
    ``first_sodium``, ``first_inr``, ...) are projections of those stored tables, so the chart and
    lab tables are scanned once per family instead of once per step.
    """

    def store(df: DataFrame, name: str) -> DataFrame:
        return replace_table(df, name, database)

    def concept(wide: DataFrame, name: str, value: str, lab: bool) -> DataFrame:
        present = wide.where(F.col(f"{name}_time").isNotNull())
        if lab:
            return present.select(
                "icustay_id",
                F.col(f"{name}_value").alias(value),
                F.col(f"{name}_time").alias("charttime"),
                F.lit(1).cast("long").alias("rang"),
            )
        return present.select("icustay_id", F.col(f"{name}_time").alias("charttime"), F.col(f"{name}_value").alias(value))

    cohort = store(cirrhosis_cohort(t.stays, t.orders), "cirrhosis_cohort")
    chart_wide = store(
        first_values.first_values_wide(t.chart, t.stays, cohort, {"wbc": C.WBC_ITEMS, "na": C.SODIUM_ITEMS}, "value1num"),
        "first_day_chart_values",
    )
    lab_wide = store(
        first_values.first_values_wide(
            t.labs,
            t.stays,
            cohort,
            {"bili": (C.LAB_BILIRUBIN,), "inr": (C.LAB_INR,), "creat": (C.LAB_CREATININE,)},
            "valuenum",
        ),
        "first_day_lab_values",
    )
    wbc = store(concept(chart_wide, "wbc", "value1num", lab=False), "first_wbc")
    bili = store(concept(lab_wide, "bili", "valuenum", lab=True), "first_bilirubin")
    sodium = store(concept(chart_wide, "na", "value1num", lab=False), "first_sodium")
    inr = store(concept(lab_wide, "inr", "valuenum", lab=True), "first_inr")
    creat = store(concept(lab_wide, "creat", "valuenum", lab=True), "first_creatinine")
    meld = store(meld_cohort_series(t.labs, cohort), "meld_cohort_series")
    fmeld = store(first_meld(meld, t.stays), "first_meld")
    summary = store(daily.daily_summary(t.chart, t.days, cohort), "daily_summary")
    sofa_cols = daily.SOFA_COLUMNS + [n for n, _, _ in daily.SOFA_DELTAS]
    sofa = store(summary.where(F.col("has_sofa")).select("icustay_id", *sofa_cols), "sofa_daily")
    vent = store(summary.where(F.col("has_vent")).select("icustay_id", *daily.VENT_COLUMNS), "ventilation_daily")
    valid, rejected = parse_bmi_lines(t.bmi_lines)
    store(rejected, "bmi_rejected_lines")
    bmi = store(valid, "bmi")
    features = mortality_features(t.stays, cohort, inr, sodium, fmeld, wbc, bili, creat, sofa, vent, bmi)
    return store(features, "mortality_features")


def publish_results(results: dict[str, DataFrame], database: str | None, job: str = "publish") -> DataFrame:
    """Stage every result, then replace the final tables from the staged copies, then drop them.

    Returns ``table, n_rows`` for the published tables (computed lazily from the stored tables).
    """
    if not results:
        raise ValueError("nothing to publish")
    spark = next(iter(results.values())).sparkSession
    with StagingArea(spark, job, database) as staging:
        staged = {name: staging.stage(df, name) for name, df in results.items()}
        final = {name: replace_table(df, name, database) for name, df in staged.items()}
    summary = [df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(F.lit(n).alias("table"), "n_rows") for n, df in final.items()]
    out = summary[0]
    for s in summary[1:]:
        out = out.unionByName(s)
    return out


def run_cirrhosis_study_build(spark: SparkSession, source: str, database: str = STUDY_DATABASE) -> DataFrame:
    return cirrhosis_study_build(ClinicalTables(spark, source), database)


def run_result_table_sinks(spark: SparkSession, source: str, database: str = "study_results") -> DataFrame:
    """Publish the cohort and its attrition report together through the staged sinks."""
    t = ClinicalTables(spark, source)
    return publish_results(
        {
            "cirrhosis_cohort": cirrhosis_cohort(t.stays, t.orders),
            "cohort_attrition": cohort_attrition(t.stays, t.orders),
        },
        database,
    )
