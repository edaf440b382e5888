"""Continuous periods of treatment: active medication orders, and mechanical ventilation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedside import concepts as C
from bedside.functions.time import epoch_micros, shift_hours
from bedside.operators.intervals import with_period_start
from bedside.sources.tables import ClinicalTables

VENTILATION_GAP_HOURS = 8.0


def medication_periods(orders: DataFrame) -> DataFrame:
    """Periods in which a patient had an active order for a medication, overlapping orders merged.

    An order is active from its start to its stop, both included; orders without a medication or that stop
    before they start are left out.  Medications are the same if their texts differ only in case.
    ``n_orders`` counts distinct orders, so repeated rows change nothing.
    """
    active = orders.where(F.col("medication").isNotNull() & (F.col("stop_dt") >= F.col("start_dt"))).select(
        "subject_id", F.lower("medication").alias("medication"), "start_dt", "stop_dt", "poe_id"
    )
    keys = ["subject_id", "medication"]
    return with_period_start(active, keys, "start_dt", "stop_dt").groupBy(*keys, "period_start").agg(
        F.max("stop_dt").alias("period_end"), F.count_distinct("poe_id").alias("n_orders")
    )


def ventilation_episodes(chart: DataFrame, gap_hours: float = VENTILATION_GAP_HOURS) -> DataFrame:
    """Episodes of mechanical ventilation of every stay, numbered in order of time.

    Positive ventilator pressures at most ``gap_hours`` apart belong to one episode; readings of 0 or NULL
    neither extend nor end one.  ``minutes`` runs from the first to the last reading.
    """
    positive = chart.where(
        F.col("itemid").isin(list(C.PEEP_ITEMS)) & (F.col("value1num") > 0) & F.col("icustay_id").isNotNull()
    )
    # One row per time is enough, and bounds what one stay can hold.
    readings = positive.groupBy("icustay_id", "charttime").agg(F.max("value1num").alias("peep"))
    readings = readings.withColumn("until", shift_hours("charttime", gap_hours))
    episodes = with_period_start(readings, ["icustay_id"], "charttime", "until").groupBy("icustay_id", "period_start").agg(
        F.max("charttime").alias("end_time"), F.max("peep").alias("max_peep")
    )
    number = F.row_number().over(Window.partitionBy("icustay_id").orderBy("period_start"))
    minutes = (epoch_micros("end_time") - epoch_micros("period_start")) / 60_000_000
    return episodes.select(
        "icustay_id", number.alias("episode"), F.col("period_start").alias("start_time"), "end_time",
        minutes.alias("minutes"), "max_peep",
    )


def run_medication_periods(spark: SparkSession, source: str) -> DataFrame:
    return medication_periods(ClinicalTables(spark, source).orders)


def run_ventilation_episodes(spark: SparkSession, source: str) -> DataFrame:
    return ventilation_episodes(ClinicalTables(spark, source).chart)
