"""Per-key selection and long-to-wide aggregation.

``first_per_key`` is written as an aggregate of ``min(struct(...))`` rather than a ranked window:
the aggregate combines map-side before the shuffle, so a key holding a large share of the rows is
reduced to one row per task before it moves, where a window would sort the whole key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def first_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    time: str,
    values: str | Sequence[str],
) -> DataFrame:
    """Exactly one earliest row per key.

    Returns ``keys``, ``time`` (the earliest time of the key) and ``values`` taken from one row at
    that time.  A NULL value is returned when its row is earliest; among rows tied on time the
    smallest values win, NULLs last, so the choice is repeatable.  Rows with a NULL time are ignored.
    """
    keys, values = _names(keys), _names(values)
    parts: list[Column] = [F.col(time).alias("_t")]
    for i, v in enumerate(values):
        parts += [F.col(v).isNull().alias(f"_n{i}"), F.col(v).alias(f"_v{i}")]
    best = F.min(F.when(F.col(time).isNotNull(), F.struct(*parts))).alias("_best")
    out = df.groupBy(*keys).agg(best).where(F.col("_best").isNotNull())
    return out.select(
        *keys,
        F.col("_best._t").alias(time),
        *[F.col(f"_best._v{i}").alias(v) for i, v in enumerate(values)],
    )


def pivot_period_max(
    df: DataFrame,
    key: str,
    period: str,
    item: str,
    value: str,
    periods: Sequence[int],
    items: Sequence[tuple[str, int]],
    name=lambda prefix, p: f"{prefix}{p}",
) -> DataFrame:
    """Long to wide: the maximum ``value`` per key, period and item, one column per (period, item).

    One grouped aggregate with conditional maxima, planned as a partial and a final hash aggregate
    around a single shuffle.  An empty cell is NULL.  Columns are ordered period by period, items in
    the given order within each period.
    """
    aggs = [
        F.max(F.when((F.col(period) == F.lit(p)) & (F.col(item) == F.lit(i)), F.col(value))).alias(name(prefix, p))
        for p in periods
        for prefix, i in items
    ]
    return df.groupBy(key).agg(*aggs)


def period_presence(df: DataFrame, key: str, period: str, periods: Sequence[int], prefix: str) -> DataFrame:
    """0/1 per period for "the key has any row in that period"; keys without rows have no row."""
    aggs = [F.max(F.when(F.col(period) == F.lit(p), F.lit(1)).otherwise(F.lit(0))).alias(f"{prefix}{p}") for p in periods]
    return df.groupBy(key).agg(*aggs)


def running_total(
    df: DataFrame, keys: str | Sequence[str], order: str, value: Column, name: str, span: Column, product: bool = False
) -> DataFrame:
    """Add ``name``: the sum (or product) of ``value`` over a key's rows up to and including this one.

    ``order`` must not repeat within a key.  ``span`` is a coarser step of ``order``: totals are taken within
    each span and over one row per span, so a key with most of the rows still spreads over many tasks.
    """
    keys, total = _names(keys), F.product if product else F.sum
    df = df.withColumn("_span", span).withColumn("_value", value)
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = df.groupBy(*keys, "_span").agg(total("_value").alias("_total"))
    carried = spans.select(*keys, "_span", F.coalesce(total("_total").over(earlier), F.lit(int(product))).alias("_carried"))
    so_far = Window.partitionBy(*keys, "_span").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within, before = total("_value").over(so_far), F.col("_carried")
    joined = df.join(carried, [*keys, "_span"]).withColumn(name, within * before if product else within + before)
    return joined.drop("_span", "_value", "_carried")
