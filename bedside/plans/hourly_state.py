"""What was known at the bedside at each hour of a stay, for replaying a live risk score.

A reading has two clocks: when it was observed and when it was recorded.  It counts from the first full hour
at which both have passed, so a late entry or a correction never changes an earlier hour.

Each reading is dated by the hour at which it became known, and only the newest of each hour moves through
the shuffle.  The state at an hour is then the newest of all hours so far, a running maximum over one row per
hour of the stay, however many readings the stay has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedside import concepts as C
from bedside.functions.time import MICROS_PER_HOUR, epoch_micros
from bedside.plans.sirs import ItemIndex
from bedside.sources.tables import ClinicalTables

CHART_SIGNALS = {
    "hr": C.HEART_RATE_LABELS,
    "resp": C.RESP_RATE_LABELS,
    "temp": C.TEMPERATURE_LABELS,
    "wbc": C.WBC_LABELS,
    "paco2": C.PACO2_LABELS,
}
LAB_SIGNALS = {"creat": C.LAB_CREATININE, "bili": C.LAB_BILIRUBIN, "inr": C.LAB_INR}
SIGNALS = [*CHART_SIGNALS, *LAB_SIGNALS]


def _signal(ids: dict[str, list[int]]) -> Column:
    """The signal that an item belongs to."""
    return F.coalesce(*[F.when(F.col("itemid").isin(items), F.lit(name)) for name, items in ids.items()])


def signal_readings(chart: DataFrame, labs: DataFrame, items: DataFrame) -> DataFrame:
    """Rows (icustay_id, signal, charttime, realtime, value) of all signals; a lab result counts as recorded
    when it was taken."""
    index = ItemIndex.resolve(items, [label for labels in CHART_SIGNALS.values() for label in labels])
    chart_ids = {name: index.ids(labels) for name, labels in CHART_SIGNALS.items()}
    lab_ids = {name: [item] for name, item in LAB_SIGNALS.items()}
    charted = chart.where(F.col("itemid").isin(sum(chart_ids.values(), [])) & F.col("value1num").isNotNull())
    taken = labs.where(F.col("itemid").isin(sum(lab_ids.values(), [])) & F.col("valuenum").isNotNull())
    return charted.select(
        "icustay_id", _signal(chart_ids).alias("signal"), "charttime", "realtime", F.col("value1num").alias("value")
    ).union(taken.select("icustay_id", _signal(lab_ids), "charttime", "charttime", "valuenum"))


def bedside_state_hourly(stays: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per stay and full hour since admission, with value and time of each signal's newest known reading.

    Newest means latest observed; of readings observed at once the one recorded last wins, then the larger
    value.  Readings from before admission count.  Hours without any reading are kept, with NULLs.
    """
    admitted = epoch_micros("icustay_intime")
    hours = F.floor((epoch_micros("icustay_outtime") - admitted) / MICROS_PER_HOUR).cast("int")
    spans = stays.select("icustay_id", "icustay_intime", hours.alias("hours")).where(F.col("hours") >= 1)

    known = F.ceil((epoch_micros(F.greatest("charttime", "realtime")) - admitted) / MICROS_PER_HOUR)
    dated = readings.join(spans, "icustay_id").withColumn("hour", F.greatest(known, F.lit(1)).cast("int"))
    newest = [
        F.max(F.when(F.col("signal") == name, F.struct("charttime", "realtime", "value"))).alias(name) for name in SIGNALS
    ]
    changes = dated.where(F.col("hour") <= F.col("hours")).groupBy("icustay_id", "hour").agg(*newest)

    grid = spans.select("icustay_id", "icustay_intime", F.explode(F.sequence(F.lit(1), "hours")).alias("hour"))
    so_far = Window.partitionBy("icustay_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    as_of = F.col("icustay_intime") + F.make_dt_interval(hours=F.col("hour"))
    state = grid.join(changes, ["icustay_id", "hour"], "left").select(
        "icustay_id", "hour", as_of.alias("as_of"), *[F.max(name).over(so_far).alias(name) for name in SIGNALS]
    )
    values = [c for name in SIGNALS for c in (F.col(f"{name}.value").alias(name), F.col(f"{name}.charttime").alias(f"{name}_time"))]
    return state.select("icustay_id", "hour", "as_of", *values)


def run_bedside_state_hourly(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return bedside_state_hourly(t.stays, signal_readings(t.chart, t.labs, t.chart_items))
