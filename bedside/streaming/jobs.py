"""Streaming versions of MELD, SIRS alerts and the first-day white-cell count.

Each ``start_*`` function takes a streaming DataFrame of raw rows (for example
``spark.readStream.schema(declared_schema(...)).parquet(landing_folder)``), a ``store`` folder for
the history and result tables, and a ``checkpoint`` folder for the stream's progress, and returns
the started ``StreamingQuery``.  Results are maintained as described in
:mod:`bedside.streaming.incremental`; ``read_*`` returns the current result table.  Once all input
has arrived, the result equals the batch job over the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside import concepts as C
from bedside.operators.grouping import first_per_key
from bedside.operators.temporal import join_before_cutoff
from bedside.plans import meld as meld_plan
from bedside.plans import sirs as sirs_plan
from bedside.streaming.incremental import (
    DEFAULT_BUCKETS,
    PERIOD_DAYS,
    append_history,
    bucket_of,
    changed_periods,
    overwrite_partitions,
    period_of,
    periods_around,
    read_history,
    read_result,
    write_result_partitions,
)

MELD_COLUMNS = ["icustay_id", "meldtime", "meldscore"]
MELD_SCHEMA = "icustay_id bigint, meldtime timestamp_ntz, meldscore double"
FIRST_WBC_COLUMNS = ["icustay_id", "charttime", "value1num"]
FIRST_WBC_SCHEMA = "icustay_id bigint, charttime timestamp_ntz, value1num double"
SIRS_SCHEMA = (
    "icustay_id bigint, hrtime timestamp_ntz, hrvalue double, hrunit string, wbctime timestamp_ntz, "
    "wbcvalue double, wbcunit string, wbclabel string, rrtime timestamp_ntz, respvalue double, "
    "respunit string, rrlabel string, temptime timestamp_ntz, tempvalue double, tempunit string, score int"
)


def _within_reach(history: DataFrame, is_anchor: F.Column, affected: list[int], hours: float) -> DataFrame:
    """Anchors of the ``affected`` periods, and the other rows that lie at most ``hours`` from such a period."""
    reach = math.ceil(hours / (24 * PERIOD_DAYS))
    near = sorted({p + step for p in affected for step in range(-reach, reach + 1)})
    touched = F.arrays_overlap(periods_around("charttime", hours), F.array(*[F.lit(p) for p in affected]))
    return history.where(F.col("_period").isin(near)).where(
        F.when(is_anchor, F.col("_period").isin(affected)).otherwise(touched)
    )


def _start(stream: DataFrame, handler, checkpoint: str, trigger_once: bool, name: str):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------------------------------------
# MELD


def meld_batch_handler(store: str, tolerance_hours: float = 12.0):
    """foreachBatch function keeping ``<store>/meld`` equal to the MELD series of all labs so far."""
    history_path, result_path = f"{store}/meld_labs", f"{store}/meld"
    items = [C.LAB_CREATININE, C.LAB_BILIRUBIN, C.LAB_INR]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("itemid").isin(items) & F.col("icustay_id").isNotNull()).select(
            "icustay_id", "itemid", "charttime", "valuenum", period_of("charttime").alias("_period")
        )
        affected = changed_periods(rows, periods_around("charttime", tolerance_hours))
        if not affected:
            return
        append_history(rows, batch_id, history_path, ["_period"])
        history = read_history(batch.sparkSession, history_path, rows)
        labs = _within_reach(history, F.col("itemid") == C.LAB_CREATININE, affected, tolerance_hours)
        scored = meld_plan.meld_series(labs.drop("_period"), tolerance_hours)
        write_result_partitions(scored.withColumn("_period", period_of("meldtime")), affected, result_path, MELD_COLUMNS)

    return handle


def start_meld_stream(labs: DataFrame, store: str, checkpoint: str, trigger_once: bool = True, tolerance_hours: float = 12.0):
    return _start(labs, meld_batch_handler(store, tolerance_hours), checkpoint, trigger_once, "meld_stream")


def read_meld(spark: SparkSession, store: str) -> DataFrame:
    return read_result(spark, f"{store}/meld", MELD_COLUMNS, MELD_SCHEMA)


# ---------------------------------------------------------------------------------------------
# SIRS


def sirs_batch_handler(store: str, items: DataFrame):
    """foreachBatch function keeping ``<store>/sirs`` equal to the SIRS alerts of all chart rows so far.

    A late reading (recorded hours after it was observed) changes the alerts of its stay around
    its observation time; those periods are recomputed, so an alert first raised on a partial
    match is replaced, not duplicated.
    """
    history_path, result_path = f"{store}/sirs_chart", f"{store}/sirs"
    index = sirs_plan.ItemIndex.resolve(items, sirs_plan.all_labels())
    window = max(s.tolerance_hours for s in (sirs_plan.WBC, sirs_plan.RESP, sirs_plan.TEMP, sirs_plan.PACO2))
    is_hr = F.col("itemid").isin(index.ids(C.HEART_RATE_LABELS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("itemid").isin([i for i, _ in index.pairs])).select(
            "icustay_id", "itemid", "charttime", "value1num", "value1uom", period_of("charttime").alias("_period")
        )
        # New heart rates change their own period; other readings change anchors within the window.
        affected = changed_periods(rows, F.when(is_hr, F.array("_period")).otherwise(periods_around("charttime", window)))
        if not affected:
            return
        append_history(rows, batch_id, history_path, ["_period"])
        history = read_history(batch.sparkSession, history_path, rows)
        chart = _within_reach(history, is_hr, affected, window)
        scored = sirs_plan.sirs(chart.drop("_period"), items, index)
        write_result_partitions(scored.withColumn("_period", period_of("hrtime")), affected, result_path, sirs_plan.SCORE_COLUMNS)

    return handle


def start_sirs_stream(chart: DataFrame, items: DataFrame, store: str, checkpoint: str, trigger_once: bool = True):
    return _start(chart, sirs_batch_handler(store, items), checkpoint, trigger_once, "sirs_stream")


def read_sirs(spark: SparkSession, store: str) -> DataFrame:
    return read_result(spark, f"{store}/sirs", sirs_plan.SCORE_COLUMNS, SIRS_SCHEMA)


# ---------------------------------------------------------------------------------------------
# First-day white-cell count


def first_value_batch_handler(
    store: str,
    cohort_stays: DataFrame,
    itemids: Sequence[int] = C.WBC_ITEMS,
    hours: float = 24.0,
    buckets: int = DEFAULT_BUCKETS,
):
    """foreachBatch function upserting each cohort stay's earliest first-day value.

    ``cohort_stays`` (``icustay_id, icustay_intime``) is static.  Only first-day candidates of
    cohort stays enter the history, so it stays small; the stay buckets a batch touches are
    recomputed from it -- the earliest row wins, also when it arrives late -- and replaced.
    """
    history_path, result_path = f"{store}/first_value_candidates", f"{store}/first_value"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ev = batch.where(F.col("itemid").isin(list(itemids))).select("icustay_id", "charttime", "value1num")
        cand = join_before_cutoff(ev, cohort_stays, hours).withColumn("_bucket", bucket_of("icustay_id", buckets))
        append_history(cand, batch_id, history_path, ["_bucket"])
        touched = cand.select("_bucket").distinct()
        history = read_history(spark, history_path, cand)
        current = first_per_key(
            history.join(touched, "_bucket", "left_semi"), ["_bucket", "icustay_id"], "charttime", "value1num"
        )
        overwrite_partitions(current.select(*FIRST_WBC_COLUMNS, "_bucket"), result_path, ["_bucket"])

    return handle


def start_first_value_stream(
    chart: DataFrame, cohort_stays: DataFrame, store: str, checkpoint: str, trigger_once: bool = True
):
    return _start(chart, first_value_batch_handler(store, cohort_stays), checkpoint, trigger_once, "first_value_stream")


def read_first_values(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{store}/first_value").select(*FIRST_WBC_COLUMNS)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], FIRST_WBC_SCHEMA)
        raise
