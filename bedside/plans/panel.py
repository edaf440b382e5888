"""The daily panel: one row per completed ICU day, to model mortality day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside import concepts as C
from bedside.functions.scores import indicator, meld_score
from bedside.functions.time import shift_hours
from bedside.operators.temporal import join_interval
from bedside.plans.cohort import lactulose_mention
from bedside.sources.sinks import storable
from bedside.sources.tables import ClinicalTables

LABS = {"creat": C.LAB_CREATININE, "bili": C.LAB_BILIRUBIN, "inr": C.LAB_INR}


def completed_days(stays: DataFrame, days: DataFrame) -> DataFrame:
    """Numbered days that ended before their stay did, and whether death followed within 24 hours."""
    soon = F.col("icustay_outtime") <= shift_hours("endtime", 24)
    known = stays.select("icustay_id", "icustay_outtime", "icustay_expire_flg")
    return days.distinct().join(known, "icustay_id").where(F.col("endtime") < F.col("icustay_outtime")).select(
        "icustay_id", "seq", "begintime", "endtime",
        indicator((F.col("icustay_expire_flg") == "Y") & soon).alias("died_next_day"),
    )


def days_on_lactulose(orders: DataFrame, days: DataFrame) -> DataFrame:
    """The days (icustay_id, seq) on which an order for lactulose was active.

    Orders and days meet by stay and calendar day, so a very long stay is no single task.
    """
    def dates(start: str, end: str):
        return F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("_date")

    active = orders.where(lactulose_mention(orders)).select("icustay_id", "start_dt", "stop_dt").distinct()
    dated = days.select("icustay_id", "seq", "begintime", "endtime", dates("begintime", "endtime"))
    met = dated.join(active.select("*", dates("start_dt", "stop_dt")), ["icustay_id", "_date"])
    overlap = (F.col("start_dt") <= F.col("endtime")) & (F.col("stop_dt") >= F.col("begintime"))
    return met.where(overlap).select("icustay_id", "seq").distinct()


def daily_mortality_panel(t: ClinicalTables) -> DataFrame:
    """Worst labs, MELD, SOFA and treatments of every completed ICU day, and whether death followed.

    Only what was known by the end of the day counts: a chart reading recorded later is left out, and no value
    is carried over from another day.  Days without a value have NULL.
    """
    days = completed_days(t.stays, t.days)
    charted = t.chart.where(F.col("itemid").isin(C.SOFA_TOTAL_ITEM, *C.PEEP_ITEMS)).select(
        "icustay_id", "charttime", F.col("realtime").alias("known"), F.col("value1num").alias("value"),
        F.when(F.col("itemid") == C.SOFA_TOTAL_ITEM, "sofa").otherwise("peep").alias("signal"),
    )
    names = F.coalesce(*[F.when(F.col("itemid") == item, F.lit(name)) for name, item in LABS.items()])
    taken = t.labs.where(F.col("itemid").isin(*LABS.values())).select(
        "icustay_id", "charttime", F.col("charttime").alias("known"), F.col("valuenum").alias("value"), names.alias("signal")
    )
    readings = join_interval(charted.unionByName(taken), days, "icustay_id", "charttime").where("known <= endtime")
    worst = readings.groupBy("icustay_id", "seq").agg(
        *[F.max(F.when(F.col("signal") == name, F.col("value"))).alias(name) for name in [*LABS, "sofa", "peep"]]
    )
    treated = days_on_lactulose(t.orders, days).withColumn("_treated", F.lit(True))
    return days.join(worst, ["icustay_id", "seq"], "left").join(treated, ["icustay_id", "seq"], "left").select(
        "icustay_id", "seq", *LABS, meld_score(*LABS).alias("meld"), "sofa",
        indicator(F.col("peep") > 0).alias("vent"), indicator(F.col("_treated")).alias("lactulose"), "died_next_day",
    )


@storable("daily_mortality_panel")
def run_daily_mortality_panel(spark: SparkSession, source: str) -> DataFrame:
    return daily_mortality_panel(ClinicalTables(spark, source))


# Reference SQL (DuckDB), used by the tests: one lookup per column and day.
def _worst(table: str, value: str, items: str, condition: str = "true") -> str:
    return f"""(SELECT max({value}) FROM {table} e WHERE e.icustay_id = d.icustay_id AND e.itemid IN ({items})
      AND e.charttime BETWEEN d.begintime AND d.endtime AND {condition})"""


DAILY_MORTALITY_PANEL_SQL = f"""
WITH d AS (
  SELECT DISTINCT y.*, s.icustay_outtime, s.icustay_expire_flg
  FROM icustay_days y JOIN icustay_detail s USING (icustay_id) WHERE y.endtime < s.icustay_outtime),
v AS (
  SELECT d.*, {", ".join(f"{_worst('labevents', 'valuenum', str(item))} AS {name}" for name, item in LABS.items())},
    {_worst("chartevents", "value1num", str(C.SOFA_TOTAL_ITEM), "e.realtime <= d.endtime")} AS sofa,
    {_worst("chartevents", "value1num", ", ".join(map(str, C.PEEP_ITEMS)), "e.realtime <= d.endtime")} AS peep,
    (SELECT count(*) FROM poe_order o WHERE o.icustay_id = d.icustay_id AND contains(lower(o.medication), 'lactulose')
      AND o.start_dt <= d.endtime AND o.stop_dt >= d.begintime) AS n_orders
  FROM d)
SELECT icustay_id, seq, creat, bili, inr,
  CASE WHEN creat > 0 AND bili > 0 AND inr > 0
    THEN greatest(1.0, 10 * (0.957 * ln(creat) + 0.378 * ln(bili) + 1.12 * ln(inr) + 0.643)) END AS meld,
  sofa, CASE WHEN peep > 0 THEN 1 ELSE 0 END AS vent, CASE WHEN n_orders > 0 THEN 1 ELSE 0 END AS lactulose,
  CASE WHEN icustay_expire_flg = 'Y' AND icustay_outtime <= endtime + INTERVAL 24 HOUR THEN 1 ELSE 0 END AS died_next_day
FROM v
"""
