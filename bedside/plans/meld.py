"""MELD liver score at every creatinine result.

For each creatinine result (the anchor) the nearest bilirubin and the nearest INR of the same stay
within a tolerance are looked up; every tied and repeated candidate is kept, so an anchor can give
several rows.  Because the two lookups are independent given the anchor, the lexicographic
"nearest bilirubin, then nearest INR" choice is the product of the two nearest sets; both are found
in one sort-and-sweep over the three lab items instead of forming every bilirubin x INR pair.

The score is the study's formula (see :func:`bedside.functions.scores.meld_score`), floored at 1,
NULL when an input is NULL or not positive; it is not the transplant-allocation MELD.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside import concepts as C
from bedside.functions.scores import meld_score
from bedside.functions.time import minutes_between
from bedside.operators.grouping import first_per_key
from bedside.operators.temporal import NearestLookup, join_band, join_before_cutoff, join_nearest_multi
from bedside.plans.cohort import cirrhosis_cohort
from bedside.sources.tables import ClinicalTables
from bedside.sources.sinks import storable

MELD_TOLERANCE_HOURS = 12.0
COHORT_MELD_TOLERANCE_HOURS = 24.0


def _lab(labs: DataFrame, itemid: int, time: str, value: str) -> DataFrame:
    return labs.where((F.col("itemid") == F.lit(itemid)) & F.col("icustay_id").isNotNull()).select(
        "icustay_id", F.col("charttime").alias(time), F.col("valuenum").alias(value)
    )


def meld_inputs(
    labs: DataFrame,
    tolerance_hours: float = MELD_TOLERANCE_HOURS,
    stays: DataFrame | None = None,
    bucket_hours: float | None = None,
) -> DataFrame:
    """Every MELD row with its inputs: ``icustay_id, meldtime, creat, bilitime, bili, inrtime, inr,
    meldscore`` (see :func:`meld_series`).

    Creatinine, bilirubin and INR are read in one scan and both lookups run in one sweep
    (:func:`bedside.operators.temporal.join_nearest_multi`); anchors lacking either input are
    dropped.
    """
    rows = labs.where(
        F.col("itemid").isin([C.LAB_CREATININE, C.LAB_BILIRUBIN, C.LAB_INR]) & F.col("icustay_id").isNotNull()
    ).select("icustay_id", "itemid", "charttime", "valuenum")
    if stays is not None:
        rows = rows.join(stays.select("icustay_id"), "icustay_id", "left_semi")
    lookups = [
        NearestLookup(
            F.col("itemid") == F.lit(C.LAB_BILIRUBIN),
            tolerance_hours,
            (("bilitime", F.col("charttime")), ("bili", F.col("valuenum"))),
        ),
        NearestLookup(
            F.col("itemid") == F.lit(C.LAB_INR),
            tolerance_hours,
            (("inrtime", F.col("charttime")), ("inr", F.col("valuenum"))),
        ),
    ]
    anchor_cols = [
        ("icustay_id", F.col("icustay_id")),
        ("meldtime", F.col("charttime")),
        ("creat", F.col("valuenum")),
    ]
    x = join_nearest_multi(
        rows, "icustay_id", "charttime", F.col("itemid") == F.lit(C.LAB_CREATININE), anchor_cols, lookups, bucket_hours
    )
    return x.where(F.col("bilitime").isNotNull() & F.col("inrtime").isNotNull()).select(
        "icustay_id", "meldtime", "creat", "bilitime", "bili", "inrtime", "inr",
        meld_score("creat", "bili", "inr").alias("meldscore"),
    )


def meld_series(
    labs: DataFrame,
    tolerance_hours: float = MELD_TOLERANCE_HOURS,
    stays: DataFrame | None = None,
    bucket_hours: float | None = None,
) -> DataFrame:
    """``icustay_id, meldtime, meldscore`` for every creatinine result (optionally of ``stays`` only).

    An anchor lacking a bilirubin or an INR within the tolerance yields no row.
    """
    return meld_inputs(labs, tolerance_hours, stays, bucket_hours).select("icustay_id", "meldtime", "meldscore")


def meld_first_day_inputs(labs: DataFrame, stays: DataFrame, cohort: DataFrame, hours: float = 24.0) -> DataFrame:
    """The lab rows behind each cohort stay's first-day MELD (all tied combinations at the earliest
    MELD time), with how many hours after admission the latest of the three was taken -- up to
    nearly 48 h, since bilirubin and INR may lie 24 h after a creatinine near the cutoff."""
    inputs = meld_inputs(labs, COHORT_MELD_TOLERANCE_HOURS, stays=cohort)
    first = first_meld(inputs.select("icustay_id", "meldtime", "meldscore"), stays, hours, with_rank=False)
    keys = first.select("icustay_id", F.col("meldtime").alias("_first"))
    rows = inputs.join(keys, (inputs["icustay_id"] == keys["icustay_id"]) & (F.col("meldtime") == F.col("_first")), "left_semi")
    start = stays.select(F.col("icustay_id").alias("_sid"), "icustay_intime")
    latest = F.greatest("meldtime", "bilitime", "inrtime")
    return rows.join(start, F.col("icustay_id") == F.col("_sid")).select(
        "icustay_id", "meldtime", "creat", "bilitime", "bili", "inrtime", "inr", "meldscore",
        (minutes_between("icustay_intime", latest) / F.lit(60.0)).alias("latest_input_hours"),
    )


def meld_series_ordered(labs: DataFrame, tolerance_hours: float = MELD_TOLERANCE_HOURS) -> DataFrame:
    """:func:`meld_series` over all stays, sorted by stay and time for reporting."""
    return meld_series(labs, tolerance_hours).orderBy("icustay_id", "meldtime")


def meld_cohort_series(labs: DataFrame, cohort: DataFrame, tolerance_hours: float = COHORT_MELD_TOLERANCE_HOURS):
    """MELD at every creatinine result of the cohort stays, with a +-24 h window by default."""
    return meld_series(labs, tolerance_hours, stays=cohort)


def first_meld(meld: DataFrame, stays: DataFrame, hours: float = 24.0, with_rank: bool = True) -> DataFrame:
    """Earliest MELD row per stay timed before admission + ``hours`` (no lower bound).

    Bilirubin and INR may lie up to the window width after the creatinine, so a "first-day" score
    can use labs from nearly two days after admission.  A stay's earliest score of all is taken first and then
    held against the cutoff, since no later one can be in time if it is not.
    """
    first = join_before_cutoff(first_per_key(meld, "icustay_id", "meldtime", "meldscore"), stays, hours, time="meldtime")
    if with_rank:
        return first.withColumn("rang", F.lit(1).cast("long"))
    return first


def lab_band_pairs(labs: DataFrame, tolerance_hours: float = MELD_TOLERANCE_HOURS) -> DataFrame:
    """All same-stay (creatinine, bilirubin) pairs within the tolerance; repeats multiply."""
    creat = _lab(labs, C.LAB_CREATININE, "creat_time", "creat_value")
    bili = _lab(labs, C.LAB_BILIRUBIN, "bili_time", "bili_value")
    pairs = join_band(creat, bili, "icustay_id", "creat_time", "bili_time", tolerance_hours)
    return pairs.select(
        "icustay_id",
        "creat_time",
        "creat_value",
        "bili_time",
        "bili_value",
        minutes_between("creat_time", "bili_time").alias("minutes_apart"),
    )


def run_meld_series(spark: SparkSession, source: str) -> DataFrame:
    return meld_series_ordered(ClinicalTables(spark, source).labs)


@storable("meld_cohort_series")
def run_meld_cohort_series(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return meld_cohort_series(t.labs, cirrhosis_cohort(t.stays, t.orders))


@storable("first_meld")
def run_first_meld(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return first_meld(meld_cohort_series(t.labs, cirrhosis_cohort(t.stays, t.orders)), t.stays)


def run_first_meld_all_stays(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return first_meld(meld_series(t.labs), t.stays, with_rank=False)


def run_meld_first_day_inputs(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return meld_first_day_inputs(t.labs, t.stays, cirrhosis_cohort(t.stays, t.orders))


def run_lab_band_pairs(spark: SparkSession, source: str) -> DataFrame:
    return lab_band_pairs(ClinicalTables(spark, source).labs)


# Reference SQL (DuckDB), used by the tests: the band self-joins ranked by the two distances.


LAB_BAND_PAIRS_SQL = f"""
SELECT c.icustay_id, c.charttime AS creat_time, c.valuenum AS creat_value,
       b.charttime AS bili_time, b.valuenum AS bili_value,
       CAST(trunc((epoch_us(b.charttime) - epoch_us(c.charttime)) / 60000000) AS BIGINT) AS minutes_apart
FROM labevents c JOIN labevents b
  ON b.icustay_id = c.icustay_id AND b.itemid = {C.LAB_BILIRUBIN}
 AND b.charttime BETWEEN c.charttime - INTERVAL 12 HOUR AND c.charttime + INTERVAL 12 HOUR
WHERE c.itemid = {C.LAB_CREATININE} AND c.icustay_id IS NOT NULL
"""
