"""Per-day summaries over the numbered ICU days: SOFA organ scores and ventilation flags.

A reading belongs to day ``d`` when its time lies within ``[begintime, endtime]`` of the stay's day
row with ``seq = d``, both ends included, so a reading on the boundary shared by two days counts for
both.  The supplied day table is joined as it is (calendar or window arithmetic would not reproduce
the shared boundaries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside import concepts as C
from bedside.operators.grouping import period_presence, pivot_period_max
from bedside.operators.temporal import join_interval
from bedside.plans.cohort import cirrhosis_cohort
from bedside.sources.tables import ClinicalTables
from bedside.sources.sinks import storable

SOFA_COLUMNS = [f"{p}sofa{d}" for d in C.SOFA_DAYS for p, _ in C.SOFA_ITEMS]
SOFA_DELTAS = [("sofadelta2_1", 2, 1), ("sofadelta3_2", 3, 2), ("sofadelta3_1", 3, 1)]
VENT_COLUMNS = [f"ventday{d}" for d in C.SOFA_DAYS]


def readings_by_day(
    chart: DataFrame, days: DataFrame, itemids, seqs=None, cohort: DataFrame | None = None
) -> DataFrame:
    """``icustay_id, seq, itemid, charttime, value1num`` for each reading and each day holding it."""
    events = chart.where(F.col("itemid").isin(list(itemids))).select("icustay_id", "itemid", "charttime", "value1num")
    periods = days.select("icustay_id", "seq", "begintime", "endtime")
    if seqs is not None:
        periods = periods.where(F.col("seq").isin(list(seqs)))
    if cohort is not None:
        # Readings of other stays are left out before any of them moves.
        events = events.join(cohort, "icustay_id", "left_semi")
        periods = periods.join(cohort, "icustay_id", "left_semi")
    return join_interval(events, periods, "icustay_id", "charttime").select(
        "icustay_id", "seq", "itemid", "charttime", "value1num"
    )


def chart_day_assignment(chart: DataFrame, days: DataFrame) -> DataFrame:
    """Every chart reading paired with every numbered day of its stay that contains it."""
    events = chart.select("icustay_id", "itemid", "charttime", "value1num")
    periods = days.select("icustay_id", "seq", "begintime", "endtime")
    return join_interval(events, periods, "icustay_id", "charttime").select(
        "icustay_id", "seq", "itemid", "charttime", "value1num"
    )


def sofa_daily(chart: DataFrame, days: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """Daily maximum of each recorded SOFA item on days 1-3, and the changes in the total score.

    The total is the recorded total item, never summed from the parts.  Deltas are later minus
    earlier total and NULL when either day has no total.  One row per stay with a counted reading.
    """
    rows = readings_by_day(chart, days, [i for _, i in C.SOFA_ITEMS], C.SOFA_DAYS, cohort)
    wide = pivot_period_max(
        rows, "icustay_id", "seq", "itemid", "value1num", C.SOFA_DAYS, C.SOFA_ITEMS, name=lambda p, d: f"{p}sofa{d}"
    )
    deltas = [(F.col(f"totalsofa{a}") - F.col(f"totalsofa{b}")).alias(n) for n, a, b in SOFA_DELTAS]
    return wide.select("icustay_id", *SOFA_COLUMNS, *deltas)


def sofa_daily_all_stays(chart: DataFrame, days: DataFrame) -> DataFrame:
    """Long form over every stay: ``icustay_id, seq, itemid, max_value`` per counted (day, item)."""
    rows = readings_by_day(chart, days, [i for _, i in C.SOFA_ITEMS], C.SOFA_DAYS)
    return rows.groupBy("icustay_id", "seq", "itemid").agg(F.max("value1num").alias("max_value"))


def ventilation_daily(chart: DataFrame, days: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """0/1 flags for days 1-3 holding a positive PEEP reading; stays without one inside days 1-3 are absent."""
    positive = chart.where(F.col("value1num") > F.lit(0.0))
    rows = readings_by_day(positive, days, C.PEEP_ITEMS, C.SOFA_DAYS, cohort)
    return period_presence(rows, "icustay_id", "seq", C.SOFA_DAYS, "ventday")


def daily_summary(chart: DataFrame, days: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """SOFA maxima, deltas and ventilation flags for days 1-3 from one pass over the chart rows.

    Adds ``has_sofa`` (the stay has a counted SOFA reading, so it has a :func:`sofa_daily` row) and
    ``has_vent`` (it has a positive PEEP reading, so it has a :func:`ventilation_daily` row).
    """
    sofa_ids = [i for _, i in C.SOFA_ITEMS]
    rows = readings_by_day(chart, days, sofa_ids + list(C.PEEP_ITEMS), C.SOFA_DAYS, cohort)
    is_sofa = F.col("itemid").isin(sofa_ids)
    is_vent = F.col("itemid").isin(list(C.PEEP_ITEMS)) & (F.col("value1num") > F.lit(0.0))
    aggs = [
        F.max(F.when((F.col("seq") == F.lit(d)) & (F.col("itemid") == F.lit(i)), F.col("value1num"))).alias(
            f"{p}sofa{d}"
        )
        for d in C.SOFA_DAYS
        for p, i in C.SOFA_ITEMS
    ]
    aggs += [F.max(F.when(is_vent & (F.col("seq") == F.lit(d)), F.lit(1)).otherwise(F.lit(0))).alias(f"ventday{d}") for d in C.SOFA_DAYS]
    aggs += [F.max(is_sofa).alias("has_sofa"), F.max(is_vent).alias("has_vent")]
    wide = rows.groupBy("icustay_id").agg(*aggs)
    deltas = [(F.col(f"totalsofa{a}") - F.col(f"totalsofa{b}")).alias(n) for n, a, b in SOFA_DELTAS]
    return wide.select("icustay_id", *SOFA_COLUMNS, *deltas, *VENT_COLUMNS, "has_sofa", "has_vent")


@storable("sofa_daily")
def run_sofa_daily(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return sofa_daily(t.chart, t.days, cirrhosis_cohort(t.stays, t.orders))


def run_sofa_daily_all_stays(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return sofa_daily_all_stays(t.chart, t.days)


@storable("ventilation_daily")
def run_ventilation_daily(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return ventilation_daily(t.chart, t.days, cirrhosis_cohort(t.stays, t.orders))


def run_chart_day_assignment(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return chart_day_assignment(t.chart, t.days)


# Reference SQL (DuckDB), used by the tests.
CHART_DAY_ASSIGNMENT_SQL = """
SELECT c.icustay_id, d.seq, c.itemid, c.charttime, c.value1num
FROM chartevents c JOIN icustay_days d
  ON d.icustay_id = c.icustay_id AND c.charttime BETWEEN d.begintime AND d.endtime
"""
