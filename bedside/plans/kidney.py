"""Stages of acute kidney injury, from the rise of creatinine over a patient's recent values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedside import concepts as C
from bedside.functions.time import MICROS_PER_HOUR, epoch_micros
from bedside.sources.tables import ClinicalTables

SHORT_HOURS, LONG_HOURS = 48, 7 * 24


def kidney_injury_stages(labs: DataFrame) -> DataFrame:
    """One row per patient, stay and time of a creatinine result, with the stage (0 to 3) reached then.

    The value is held against the patient's lowest within 48 hours and within 7 days before, whatever the stay.
    Results that are not positive don't count.  Each patient's results are cut into spans of 7 days that also
    hold the span before, so a patient with most of the results spreads over many tasks.
    """
    span = LONG_HOURS * MICROS_PER_HOUR
    results = labs.where((F.col("itemid") == C.LAB_CREATININE) & (F.col("valuenum") > 0))
    timed = results.groupBy("subject_id", "icustay_id", "charttime").agg(
        F.max("valuenum").alias("creat"), F.min("valuenum").alias("low")
    ).withColumn("_at", epoch_micros("charttime"))
    own = F.floor(F.col("_at") / span)
    copies = timed.withColumn("_own", own).withColumn("_span", F.explode(F.array(own, own + 1)))

    def lowest(hours: int):
        recent = Window.partitionBy("subject_id", "_span").orderBy("_at").rangeBetween(-hours * MICROS_PER_HOUR, 0)
        return F.min("low").over(recent)

    compared = copies.withColumn("low_48h", lowest(SHORT_HOURS)).withColumn("low_7d", lowest(LONG_HOURS))
    rise = F.round(F.col("creat") - F.col("low_48h"), 6)
    ratio = F.round(F.col("creat") / F.col("low_7d"), 6)
    injured = (rise >= 0.3) | (ratio >= 1.5)
    stage = F.when((ratio >= 3) | ((F.col("creat") >= 4) & injured), 3).when(ratio >= 2, 2).when(injured, 1).otherwise(0)
    return compared.where((F.col("_span") == F.col("_own")) & F.col("icustay_id").isNotNull()).select(
        "subject_id", "icustay_id", "charttime", "creat", "low_48h", "low_7d", stage.alias("stage")
    )


def run_kidney_injury_stages(spark: SparkSession, source: str) -> DataFrame:
    return kidney_injury_stages(ClinicalTables(spark, source).labs)


# Reference SQL (DuckDB), used by the tests.
KIDNEY_INJURY_STAGES_SQL = f"""
WITH results AS (
  SELECT subject_id, icustay_id, charttime, valuenum FROM labevents WHERE itemid = {C.LAB_CREATININE} AND valuenum > 0),
own AS (
  SELECT subject_id, icustay_id, charttime, max(valuenum) AS creat FROM results
  WHERE icustay_id IS NOT NULL GROUP BY ALL),
lows AS (
  SELECT o.subject_id, o.icustay_id, o.charttime, o.creat, min(r.valuenum) AS low_7d,
         min(r.valuenum) FILTER (WHERE r.charttime >= o.charttime - INTERVAL 48 HOUR) AS low_48h
  FROM own o JOIN results r ON r.subject_id = o.subject_id
   AND r.charttime BETWEEN o.charttime - INTERVAL 168 HOUR AND o.charttime
  GROUP BY ALL),
changes AS (
  SELECT *, round(creat - low_48h, 6) AS rise, round(creat / low_7d, 6) AS ratio FROM lows)
SELECT subject_id, icustay_id, charttime, creat, low_48h, low_7d,
       CASE WHEN ratio >= 3 OR (creat >= 4 AND (rise >= 0.3 OR ratio >= 1.5)) THEN 3
            WHEN ratio >= 2 THEN 2 WHEN rise >= 0.3 OR ratio >= 1.5 THEN 1 ELSE 0 END AS stage
FROM changes
"""
