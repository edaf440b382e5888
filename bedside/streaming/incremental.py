"""Incremental maintenance of a result table from a stream of new rows.

Each micro-batch (``foreachBatch``) is handled in three idempotent steps:

1. The batch's relevant rows are written to a *history* table partitioned by the stay bucket (and
   the period of the row, where the result depends on time) and then by ``_batch=<id>``, with
   dynamic partition overwrite: replaying a batch after a failure rewrites the same partitions
   instead of appending twice.
2. The batch determines which result partitions it can change.  Results are partitioned by the
   ``_period`` of ``PERIOD_DAYS`` days that holds the row's anchor time, and a new reading can only
   change anchors within the lookup window.  Readings arrive mostly in time order, so a batch
   changes few periods.  Narrower partitions would cost more in files than they save in work.
3. Those partitions are recomputed from the history with the *batch* operators and written with
   dynamic partition overwrite; every recomputed partition also gets a marker row (``_live`` false)
   so a partition whose rows all disappear is still replaced.  Only the history folders of those
   periods and their neighbours are read.

The streaming query's checkpoint records which input files were processed, so a stopped query
resumes without losing or repeating input; together with the idempotent steps above, a batch that
is re-run after a failure leaves the same tables.  Work per batch grows with the partitions it
touches, not with the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedside.functions.time import epoch_micros, shift_hours

DAY_MICROS = 86_400_000_000
DEFAULT_BUCKETS = 64
PERIOD_DAYS = 28


def day_of(t) -> Column:
    """Day number (since 1970-01-01) of a timestamp without zone."""
    return F.floor(epoch_micros(t) / F.lit(DAY_MICROS)).cast("long")


def period_of(t) -> Column:
    """Number of the period of ``PERIOD_DAYS`` days that holds a timestamp without zone."""
    return F.floor(day_of(t) / F.lit(PERIOD_DAYS)).cast("int")


def periods_around(t: str, hours: float) -> Column:
    """Every period touched by ``[t - hours, t + hours]``."""
    return F.sequence(period_of(shift_hours(t, -hours)), period_of(shift_hours(t, hours)))


def changed_periods(rows: DataFrame, periods: Column) -> list[int]:
    """The distinct numbers in the arrays ``periods`` of ``rows``: 13 for each year that the rows span."""
    found = rows.select(F.explode(periods).alias("period")).where(F.col("period").isNotNull())
    return sorted(r["period"] for r in found.distinct().collect())


def bucket_of(key, buckets: int) -> Column:
    """Hash bucket of a stay id; a NULL stay has its own bucket, -1."""
    c = F.col(key) if isinstance(key, str) else key
    return F.when(c.isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64(c), F.lit(buckets))).cast("int")


def _in_few_files(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """``df`` dealt so that a small partition is written by one task, and only a large one by several."""
    return df.hint("rebalance", *partition_cols)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append_history(batch: DataFrame, batch_id: int, path: str, partition_cols: list[str]) -> None:
    """Store one micro-batch's rows under ``<partition_cols>/_batch=<batch_id>``.

    ``partition_cols`` are columns of ``batch`` (the stay bucket, the day); a replay of the batch
    rewrites exactly the partitions it wrote before.
    """
    stamped = batch.withColumn("_batch", F.lit(int(batch_id)).cast("long"))
    overwrite_partitions(_in_few_files(stamped, partition_cols), path, [*partition_cols, "_batch"])


def _missing(err: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err)


def read_history(spark: SparkSession, path: str, schema_of: DataFrame) -> DataFrame:
    """All rows stored so far, typed like ``schema_of`` (empty before the first write).

    The explicit schema gives the partition columns the types of the batch's columns, so joins on
    them stay on the bare partition columns and can be pruned.
    """
    schema = T.StructType([*schema_of.schema.fields, T.StructField("_batch", T.LongType())])
    try:
        return spark.read.schema(schema).parquet(path).drop("_batch")
    except Exception as err:  # the folder does not exist before the first batch
        if _missing(err):
            return spark.createDataFrame([], schema_of.schema)
        raise


def write_result_partitions(
    rows: DataFrame, affected: list[int], path: str, columns: list[str]
) -> None:
    """Write recomputed ``rows`` (with their ``_period``) for the ``affected`` periods.

    A marker row per affected partition makes sure a partition is replaced even when it no longer
    holds any result row.
    """
    live = rows.select(*columns, "_period", F.lit(True).alias("_live"))
    empty = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in columns]
    periods = rows.sparkSession.range(0, 1, 1, 1).select(F.explode(F.array(*map(F.lit, affected))).alias("_period"))
    markers = periods.select(*empty, "_period", F.lit(False).alias("_live"))
    overwrite_partitions(_in_few_files(live.unionByName(markers), ["_period"]), path, ["_period"])


def read_result(spark: SparkSession, path: str, columns: list[str], schema: str) -> DataFrame:
    """The current result rows (markers removed); empty, typed by ``schema``, before any result."""
    try:
        return spark.read.parquet(path).where(F.col("_live")).select(*columns)
    except Exception as err:
        if _missing(err):
            return spark.createDataFrame([], schema)
        raise
