"""The full correction history of bedside readings, kept from a stream in a bounded number of files.

The history is a set of rows, so a row stored twice counts once, and a batch delivered again changes nothing.
Storage builds on that.  Level 0 has a fixed number of slots, which batches fill in turn.  Each time the last
slot is filled, one job writes the rows of all slots to the next slot of level 1, whose slots are gathered into
level 2 in the same way, and so on.  Only then is a slot used again.  Nothing has to be deleted: what a slot
still holds after it was gathered is passed over by the number of its batch.  A job that fails at any point is
simply run again.  Rows are written as they come; repeated ones are removed when the history is read.

Each row is thus rewritten once per level, and the slots number ``SLOTS`` times the levels, which grow with the
logarithm of the number of batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedside.functions.time import epoch_micros
from bedside.plans.quality import READING
from bedside.session import deal
from bedside.sources.tables import declared_schema
from bedside.streaming.incremental import overwrite_partitions
from bedside.streaming.jobs import _start

SLOTS = 8
_STORED = T.StructType([*declared_schema("chartevents").fields, T.StructField("_batch", T.LongType()), T.StructField("_slot", T.IntegerType())])


def _level(spark: SparkSession, store: str, level: int) -> DataFrame | None:
    """The rows of a level, or None if nothing was gathered that far."""
    try:
        return spark.read.schema(_STORED).parquet(f"{store}/level{level}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _newest(stored: DataFrame | None) -> int:
    """The number of the last batch in a level, or -1."""
    newest = None if stored is None else stored.agg(F.max("_batch")).first()[0]
    return -1 if newest is None else newest


def _ungathered(spark: SparkSession, store: str, level: int) -> DataFrame | None:
    """The rows of a level that the next level doesn't hold yet."""
    stored = _level(spark, store, level)
    return None if stored is None else stored.where(F.col("_batch") > _newest(_level(spark, store, level + 1)))


def _fill(rows: DataFrame, batch_id: int, path: str, slot: int) -> None:
    stamped = rows.select(*declared_schema("chartevents").names).withColumn("_batch", F.lit(batch_id).cast("long")).withColumn("_slot", F.lit(slot))
    overwrite_partitions(stamped, path, ["_slot"])


def store_batch(batch: DataFrame, batch_id: int, store: str, slots: int = SLOTS) -> None:
    """Add a micro-batch to the history; batches are numbered from 0 and come in order, the last one maybe again."""
    spark = batch.sparkSession
    newest = _newest(_level(spark, store, 0))
    if newest > batch_id:
        raise ValueError(f"{store} already holds batch {newest}, so batch {batch_id} comes from another stream's checkpoint")
    _fill(batch, batch_id, f"{store}/level0", batch_id % slots)
    level, filled = 0, batch_id + 1
    while filled % slots == 0:
        level, filled = level + 1, filled // slots
        below = _ungathered(spark, store, level - 1)
        if below is not None:
            _fill(below, batch_id, f"{store}/level{level}", (filled - 1) % slots)


def start_chart_history(chart: DataFrame, store: str, checkpoint: str, trigger_once: bool = True):
    """Keep the history of a stream of chart rows in ``store``; return the started query."""
    return _start(chart, lambda batch, batch_id: store_batch(batch, batch_id, store), checkpoint, trigger_once, "chart_history")


def with_replacement_time(rows: DataFrame) -> DataFrame:
    """The distinct ``rows`` with ``replaced_at``: when a later recording of the same reading replaced this one,
    or NULL if none did.

    Recordings of the same instant don't replace each other.  One sort serves to find repeated rows and later
    recordings, so a task holds its rows once.
    """
    reading = Window.partitionBy(*READING)
    newest_first = reading.orderBy(F.desc("_recorded"), "value1", "value1num", "value1uom")
    later = reading.orderBy(F.desc("_recorded")).rangeBetween(Window.unboundedPreceding, -1)
    # Adding zero turns -0.0 into 0.0, since the two are one value.
    rows = rows.withColumns({"value1num": F.col("value1num") + F.lit(0.0), "_recorded": epoch_micros("realtime")})
    # Repeated rows share the rank of the first of them.
    once = rows.withColumn("_repeat", F.row_number().over(newest_first) - F.rank().over(newest_first)).where("_repeat = 0")
    return once.withColumn("replaced_at", F.min("realtime").over(later)).drop("_recorded", "_repeat")


def read_chart_history(spark: SparkSession, store: str) -> DataFrame:
    """Every distinct chart row stored so far, with the time from which it no longer held.

    The chart as it was known at an instant T: rows recorded by T and not replaced by then.
    """
    columns = declared_schema("chartevents")
    rows, level = spark.createDataFrame([], columns), 0
    while (stored := _ungathered(spark, store, level)) is not None:
        rows, level = rows.unionByName(stored.select(*columns.names)), level + 1
    return with_replacement_time(deal(rows, *READING))
