"""One cleaned timeline of vital signs and lab values, as a common source for scores and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedside import concepts as C
from bedside.operators.temporal import join_interval
from bedside.plans.sirs import ItemIndex
from bedside.sources.sinks import RESULTS_DATABASE, StagingArea, replace_table
from bedside.sources.tables import ClinicalTables

FAHRENHEIT_LABELS = ("Temperature F",)
LABELLED_SIGNALS = {
    "hr": C.HEART_RATE_LABELS,
    "paco2": C.PACO2_LABELS,
    "temp": C.TEMPERATURE_LABELS + FAHRENHEIT_LABELS,
    "resp": C.RESP_RATE_LABELS,
    "wbc": C.WBC_LABELS,
}
CHART_SIGNALS = {"sodium": C.SODIUM_ITEMS, "bili": C.CHART_BILIRUBIN_ITEMS}
LAB_SIGNALS = {"creat": (C.LAB_CREATININE,), "bili": (C.LAB_BILIRUBIN,), "inr": (C.LAB_INR,), "sodium": (C.LAB_SODIUM,)}
COLUMNS = ["subject_id", "icustay_id", "signal", "source", "itemid", "charttime", "value"]


def _signal(items: dict) -> Column:
    return F.coalesce(*[F.when(F.col("itemid").isin(list(ids)), F.lit(name)) for name, ids in items.items()])


def implausible() -> Column:
    """Heart rates and Celsius temperatures that no living patient has."""
    hr = (F.col("signal") == "hr") & ((F.col("value") <= 0) | (F.col("value") > 300))
    return hr | ((F.col("signal") == "temp") & ((F.col("value") < 25) | (F.col("value") > 45)))


def with_found_stay(readings: DataFrame, stays: DataFrame) -> DataFrame:
    """Give readings without a stay their patient's only stay at that time; with none or several it stays NULL.

    Only these readings are looked up, once for each patient and time; the others don't move.
    """
    homeless = readings.where(F.col("icustay_id").isNull()).drop("icustay_id")
    spans = stays.select("subject_id", F.col("icustay_id").alias("_stay"), "icustay_intime", "icustay_outtime")
    times = homeless.select("subject_id", "charttime").distinct()
    found = join_interval(times, spans, "subject_id", "charttime", "icustay_intime", "icustay_outtime")
    stay = F.when(F.min("_stay") == F.max("_stay"), F.min("_stay")).alias("icustay_id")
    placed = homeless.join(found.groupBy("subject_id", "charttime").agg(stay), ["subject_id", "charttime"], "left")
    return readings.where(F.col("icustay_id").isNotNull()).unionByName(placed)


def timeline_readings(t: ClinicalTables) -> DataFrame:
    """All values of the timeline, the implausible ones included.

    Readings first get their stay; then of each bedside reading only its last recording counts, even one
    without a number.
    """
    index = ItemIndex.resolve(t.chart_items, [label for labels in LABELLED_SIGNALS.values() for label in labels])
    items = {name: index.ids(labels) for name, labels in LABELLED_SIGNALS.items()} | CHART_SIGNALS
    fahrenheit = F.col("itemid").isin(index.ids(FAHRENHEIT_LABELS))
    charted = t.chart.where(F.col("itemid").isin([i for ids in items.values() for i in ids])).select(
        "subject_id", "icustay_id", _signal(items).alias("signal"), F.lit("chart").alias("source"), "itemid", "charttime",
        F.when(fahrenheit, (F.col("value1num") - 32) * 5 / 9).otherwise(F.col("value1num")).alias("value"), "realtime",
    )
    taken = t.labs.where(F.col("itemid").isin([i for ids in LAB_SIGNALS.values() for i in ids])).select(
        "subject_id", "icustay_id", _signal(LAB_SIGNALS).alias("signal"), F.lit("lab").alias("source"), "itemid",
        "charttime", F.col("valuenum").alias("value"), F.lit(None).cast("timestamp_ntz").alias("realtime"),
    )
    readings = with_found_stay(charted.unionByName(taken), t.stays).distinct()
    recordings = Window.partitionBy("source", "subject_id", "icustay_id", "itemid", "charttime")
    last = readings.withColumn("_last", F.max("realtime").over(recordings)).where(F.col("realtime").eqNullSafe(F.col("_last")))
    return last.where(F.col("value").isNotNull()).select(*COLUMNS).distinct()


def run_observation_timeline(spark: SparkSession, source: str, database: str | None = RESULTS_DATABASE) -> DataFrame:
    """The timeline without implausible values; with a ``database``, it is stored there beside these values."""
    t = ClinicalTables(spark, source)
    if database is None:
        return timeline_readings(t).where(~implausible())
    with StagingArea(spark, "observation_timeline", database) as area:
        readings = area.stage(timeline_readings(t), "readings")
        replace_table(readings.where(implausible()), "implausible_observations", database)
        return replace_table(readings.where(~implausible()), "observation_timeline", database)


# Reference SQL (DuckDB), used by the tests.
def _cases(column: str, values: dict) -> str:
    return " ".join(f"WHEN {column} IN ({', '.join(repr(v) for v in listed)}) THEN '{name}'" for name, listed in values.items())


OBSERVATION_TIMELINE_SQL = f"""
WITH raw AS (
  SELECT c.subject_id, c.icustay_id, CASE {_cases("i.label", LABELLED_SIGNALS)} {_cases("c.itemid", CHART_SIGNALS)} END AS signal,
    'chart' AS source, c.itemid, c.charttime, c.realtime,
    CASE WHEN i.label = 'Temperature F' THEN (value1num - 32) * 5 / 9 ELSE value1num END AS value
  FROM chartevents c LEFT JOIN d_chartitems i USING (itemid)
  UNION ALL
  SELECT subject_id, icustay_id, CASE {_cases("itemid", LAB_SIGNALS)} END, 'lab', itemid, charttime, NULL, valuenum FROM labevents),
placed AS (
  SELECT r.* REPLACE (coalesce(r.icustay_id, (
    SELECT CASE WHEN count(*) = 1 THEN min(s.icustay_id) END FROM icustay_detail s
    WHERE s.subject_id = r.subject_id AND r.charttime BETWEEN s.icustay_intime AND s.icustay_outtime)) AS icustay_id)
  FROM raw r WHERE signal IS NOT NULL),
latest AS (
  SELECT *, max(realtime) OVER (PARTITION BY source, subject_id, icustay_id, itemid, charttime) AS last FROM placed)
SELECT DISTINCT subject_id, icustay_id, signal, source, itemid, charttime, value FROM latest
WHERE realtime IS NOT DISTINCT FROM last AND value IS NOT NULL
  AND NOT (signal = 'hr' AND (value <= 0 OR value > 300)) AND NOT (signal = 'temp' AND (value < 25 OR value > 45))
"""
