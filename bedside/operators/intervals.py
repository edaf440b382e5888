"""Merging of overlapping intervals, also for a key that holds a large share of all rows.

A window over a whole key would sort all of its rows in one task.  The running latest end and the running
latest period start are therefore taken in two steps: within each span of time, and over one row per span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = "_span"


def _running_max(df: DataFrame, keys: Sequence[str], order: str, value: Column, name: str, peers: bool) -> DataFrame:
    """Add the largest ``value`` of a key's earlier rows in ``order``, or of all rows up to it if ``peers``.

    Rows that tie in ``order`` come one after another in any order; with ``peers`` they see each other.
    ``df`` carries a span per row that never falls within the order.
    """
    df = df.withColumn("_value", value)
    spans = df.groupBy(*keys, SPAN).agg(F.max("_value").alias("_most"))
    earlier_spans = Window.partitionBy(*keys).orderBy(SPAN).rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(*keys, SPAN, F.max("_most").over(earlier_spans).alias("_carried"))
    ordered = Window.partitionBy(*keys, SPAN).orderBy(order)
    if peers:
        rows = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        rows = ordered.rowsBetween(Window.unboundedPreceding, -1)
    joined = df.join(carried, [*keys, SPAN])
    return joined.withColumn(name, F.greatest(F.max("_value").over(rows), "_carried")).drop("_value", "_carried")


def with_period_start(df: DataFrame, keys: Sequence[str], start: str, end: str, span: str = "month") -> DataFrame:
    """Add ``period_start``: the start of the continuous period to which each row's interval belongs.

    Intervals include both ends.  Those of one key that overlap or touch share a period, also through a
    chain of others; any gap starts a new one.  Keys, starts and ends must not be NULL, and no interval may
    end before it starts.  ``span`` (a unit of ``date_trunc``) only moves work between tasks.
    """
    columns = [*df.columns, "period_start"]
    df = df.withColumn(SPAN, F.date_trunc(span, F.col(start).cast("timestamp_ntz")))
    df = _running_max(df, keys, start, F.col(end), "_latest_end", peers=False)
    begins = F.when(F.col("_latest_end").isNull() | (F.col(start) > F.col("_latest_end")), F.col(start))
    return _running_max(df, keys, start, begins, "period_start", peers=True).select(*columns)
