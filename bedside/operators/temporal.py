"""Time joins for keyed event data: cutoff, band, interval and nearest-in-time joins.

Event tables are keyed by a stay, and one stay can hold a large share of all rows (a stay of over a
year, charted every few minutes).  A join or window keyed by the stay alone would put all of that
stay in one task.  The band, interval and nearest joins here therefore key their shuffles by
``(stay, time bucket)``: a row is placed in the bucket of its time and copied into a neighbouring
bucket only when its tolerance reaches into it, so every pair is still found exactly once while the
work of a long stay spreads over as many tasks as it has buckets.  The bucket width only moves work
between tasks; results never depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedside.functions.time import epoch_micros, hours_to_micros, shift_hours
from bedside.session import deal


def _floor_div(x: Column, width: int) -> Column:
    return F.floor(x / F.lit(width)).cast("long")


def join_before_cutoff(
    events: DataFrame,
    stays: DataFrame,
    hours: float,
    key: str = "icustay_id",
    time: str = "charttime",
    start: str = "icustay_intime",
) -> DataFrame:
    """Events whose stay matches and whose time is strictly before the stay's ``start + hours``.

    There is no lower bound: events before the start count.  ``stays`` must hold one row per key.
    The join shuffles by stay; adaptive execution splits a skewed stay or broadcasts a small stays
    side at runtime.
    """
    s = stays.select(F.col(key).alias("_sk"), F.col(start).alias("_start"))
    cond = (F.col(key) == F.col("_sk")) & (F.col(time) < shift_hours(F.col("_start"), hours))
    return events.join(s, cond, "inner").drop("_sk", "_start")


def join_band(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance_hours: float,
    how: str = "inner",
    bucket_hours: float | None = None,
) -> DataFrame:
    """Every same-key pair with ``|right_time - left_time| <= tolerance`` (both ends included).

    Both sides carry the key under the name ``key``; their other column names must differ.  The
    output has all columns of ``left`` and the other columns of ``right``.  ``how`` is ``inner`` or
    ``left``.  Rows with a NULL key or time never pair.  The right side is copied into the
    neighbouring time bucket where the tolerance reaches it and the join runs on (key, bucket).
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    tol = hours_to_micros(tolerance_hours)
    width = max(tol, hours_to_micros(bucket_hours or tolerance_hours), 1)
    lt, rt = epoch_micros(left_time), epoch_micros(right_time)
    lb = left.withColumn("_b", _floor_div(lt, width))
    rbase = _floor_div(rt, width)
    offset = rt - rbase * F.lit(width)
    copies = F.filter(
        F.array(
            F.when(offset < F.lit(tol), rbase - 1),
            rbase,
            F.when(offset >= F.lit(width - tol), rbase + 1),
        ),
        lambda b: b.isNotNull(),
    )
    rb = (
        right.withColumnRenamed(key, "_rk")
        .where(F.col("_rk").isNotNull() & F.col(right_time).isNotNull())
        .withColumn("_rb", F.explode(copies))
        .repartition("_rk", "_rb")
    )
    # Explicit (key, bucket) partitioning: an input already hashed by the key alone would otherwise
    # satisfy the join and keep a long stay in one task.
    lb = lb.repartition(key, "_b")
    cond = (
        (F.col(key) == F.col("_rk"))
        & (F.col("_b") == F.col("_rb"))
        & (F.col(right_time) >= shift_hours(F.col(left_time), -tolerance_hours))
        & (F.col(right_time) <= shift_hours(F.col(left_time), tolerance_hours))
    )
    return lb.join(rb, cond, how).drop("_b", "_rb", "_rk")


def join_interval(
    events: DataFrame,
    periods: DataFrame,
    key: str,
    time: str,
    begin: str = "begintime",
    end: str = "endtime",
    bucket_hours: float = 24.0,
) -> DataFrame:
    """Each event paired with every same-key period that contains it, ``begin <= time <= end``.

    An event on a boundary shared by two periods pairs with both.  ``periods`` must name its key
    differently from ``events`` or carry it under ``key`` (it is renamed internally); the output has
    the event columns plus the period columns other than the key.  Periods are copied into each
    time bucket they overlap and joined on ``(key, bucket)``; where Spark finds the periods small, it
    broadcasts them and no event moves.
    """
    width = hours_to_micros(bucket_hours)
    p = (
        periods.withColumnRenamed(key, "_pk")
        .where(F.col("_pk").isNotNull() & F.col(begin).isNotNull() & F.col(end).isNotNull())
        .where(F.col(begin) <= F.col(end))
        .withColumn(
            "_pb",
            F.explode(F.sequence(_floor_div(epoch_micros(begin), width), _floor_div(epoch_micros(end), width))),
        )
    )
    e = (
        events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .withColumn("_eb", _floor_div(epoch_micros(time), width))
    )
    cond = (
        (F.col(key) == F.col("_pk"))
        & (F.col("_eb") == F.col("_pb"))
        & (F.col(time) >= F.col(begin))
        & (F.col(time) <= F.col(end))
    )
    return e.join(p, cond, "inner").drop("_eb", "_pb", "_pk")


def nearest_matches(
    anchors: DataFrame,
    candidates: DataFrame,
    key: str,
    anchor_time: str,
    candidate_time: str,
    tolerance_hours: float,
    tiebreak: str | None = None,
    bucket_hours: float | None = None,
    anchor_rows: int | None = None,
    candidate_rows: int | None = None,
) -> DataFrame:
    """For each distinct anchor ``(key, time)``, the nearest candidate rows within the tolerance.

    Returns ``_k, _t`` and the columns of ``candidates`` other than ``key``: one row per winning candidate
    row, so an earlier and a later one that are equally near both count, and repeated ones each.
    With a tie-break, only the smallest tie-break value among the nearest candidates wins (NULL
    last).  Anchors without a candidate in range are absent.  Both inputs are counted to size the tasks, unless
    ``anchor_rows`` and ``candidate_rows`` say how many rows they have, about or at most.

    Method: anchors and candidates are unioned per ``(key, time bucket)``, the rows of one time are gathered
    into one, and these are swept in time order, once forward and once backward.  This costs a sort of the
    rows, never the anchors-times-candidates product of a band join.  A candidate is copied into the
    neighbouring bucket only when the tolerance reaches it, so every anchor sees all candidates
    within range.
    """
    tol = hours_to_micros(tolerance_hours)
    width = max(tol, hours_to_micros(bucket_hours if bucket_hours else 2 * tolerance_hours), 1)
    lookup = NearestLookup(
        member=F.lit(True),
        tolerance_hours=tolerance_hours,
        columns=tuple((c, F.col(c)) for c in candidates.columns if c != key),
        tiebreak=F.col(tiebreak).cast("string") if tiebreak else None,
    )
    base = _floor_div(F.col("_us"), width)
    a = (
        anchors.where(F.col(key).isNotNull() & F.col(anchor_time).isNotNull())
        .select(F.col(key).alias("_k"), epoch_micros(anchor_time).alias("_us"), F.lit(True).alias("_anchor"))
        .withColumn("_b", base)
    )
    row = F.struct(*[column.alias(name) for name, column in lookup.columns]).alias("row")
    ranked = F.struct(row) if lookup.tiebreak is None else F.struct(lookup.tiebreak.alias("tb"), row)
    offset = F.col("_us") - base * F.lit(width)
    copies = F.array_compact(
        F.array(
            F.when(offset < F.lit(tol), base - 1),
            base,
            F.when(offset >= F.lit(width - tol), base + 1),
        )
    )
    c = (
        candidates.where(F.col(key).isNotNull() & F.col(candidate_time).isNotNull())
        .select(F.col(key).alias("_k"), epoch_micros(candidate_time).alias("_us"), ranked.alias("_row"))
        .withColumn("_b", F.explode(copies))
    )
    # Partition explicitly by (key, bucket): an input already hashed by the key alone would
    # otherwise satisfy the grouping and keep a long stay in one task.
    anchor_rows = anchors.count() if anchor_rows is None else anchor_rows
    candidate_rows = candidates.count() if candidate_rows is None else candidate_rows
    dealt = anchor_rows + candidate_rows * (width + 2 * tol) // width  # with the copies in other buckets
    u = deal(a.unionByName(c, allowMissingColumns=True), "_k", "_b", rows=dealt)
    times = u.groupBy("_k", "_b", "_us").agg(F.bool_or("_anchor").alias("_anchor"), F.collect_list("_row").alias("_l1"))
    swept = _sweep(times, F.col("_anchor"), [lookup])
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return swept.select("_k", "_us", F.explode("_m1").alias("_m")).select(
        "_k", F.timestamp_add("MICROSECOND", F.col("_us"), epoch).alias("_t"), "_m.row.*"
    )


def join_nearest(
    anchors: DataFrame,
    candidates: DataFrame,
    key: str,
    anchor_time: str,
    candidate_time: str,
    tolerance_hours: float,
    how: str = "left",
    tiebreak: str | None = None,
    bucket_hours: float | None = None,
    match_times_from: DataFrame | None = None,
    anchor_rows: int | None = None,
    candidate_rows: int | None = None,
) -> DataFrame:
    """Two-sided as-of join that keeps ties: each anchor row with its nearest same-key candidates.

    ``candidates`` carries ``key`` plus its own, differently named columns (its time column
    ``candidate_time`` among them).  For each anchor row, every candidate row at the smallest
    absolute time distance within ``tolerance_hours`` (ends included) is attached -- an earlier and a
    later one at equal distance both, and repeated candidate rows each.  With ``tiebreak`` (a
    candidate column), only candidates with its smallest value among the nearest are kept.
    Candidates with NULL values compete like any other.  ``how='left'`` keeps anchors without a
    candidate (and anchors with a NULL key or time) with NULL candidate columns; ``'inner'`` drops
    them.  Output: the anchor columns, then the candidate columns other than ``key``.

    The winning candidate rows are found for the distinct anchor times first, and only then joined
    to the (wide) anchor rows on ``(key, anchor_time)``, so the candidates are read once.
    ``match_times_from`` may supply a cheaper DataFrame holding the same ``(key, anchor_time)`` values as
    ``anchors``.  ``anchor_rows`` and ``candidate_rows`` are as in :func:`nearest_matches`.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    times = anchors if match_times_from is None else match_times_from
    anchor_rows = anchors.count() if anchor_rows is None else anchor_rows
    matched = nearest_matches(
        times,
        candidates,
        key,
        anchor_time,
        candidate_time,
        tolerance_hours,
        tiebreak,
        bucket_hours,
        anchor_rows=anchor_rows,
        candidate_rows=candidate_rows,
    )
    cols = [c for c in candidates.columns if c != key]
    same_time = (F.col(key) == F.col("_k")) & (F.col(anchor_time) == F.col("_t"))
    out = deal(anchors, key, anchor_time, rows=anchor_rows).join(matched, same_time, how)
    return out.select(*anchors.columns, *cols)


@dataclass(frozen=True)
class NearestLookup:
    """One signal looked up by :func:`join_nearest_multi`.

    ``member`` says which rows are candidates of this signal; ``columns`` are the output columns
    (name, expression over the source row) taken from the matched candidate row; ``tiebreak``, when
    given, is an expression over the candidate row whose smallest value wins among the nearest
    candidates (NULL last).  With ``prefer``, another such expression, only one of the candidates that
    are then left is attached: one with its largest value.
    """

    member: Column
    tolerance_hours: float
    columns: tuple[tuple[str, Column], ...]
    tiebreak: Column | None = None
    prefer: Column | None = None


def join_nearest_multi(
    rows: DataFrame,
    key: str,
    time: str,
    anchor: Column,
    anchor_columns: Sequence[tuple[str, Column]],
    lookups: Sequence[NearestLookup],
    bucket_hours: float | None = None,
    prefer_anchor: Column | None = None,
) -> DataFrame:
    """Anchor rows with the nearest same-key candidate rows of several signals, from one input.

    ``rows`` holds anchors (where ``anchor`` is true) and the candidates of every lookup together,
    for example one scan of an event table filtered to the items of all signals.  For each anchor
    row and each lookup, every candidate row at the smallest absolute time distance within that
    lookup's tolerance (ends included) is attached -- an earlier and a later one at equal distance
    both, repeated candidate rows each, narrowed by the lookup's tie-break when it has one -- so
    ties multiply across lookups.  An anchor without a candidate of a lookup (or with a NULL key
    or time) gets NULL columns for it.  Output: ``anchor_columns`` then each lookup's ``columns``.
    With ``prefer_anchor``, each key and time keeps only one anchor, one with the largest value of it.

    The rows are read once and shuffled once, by ``(key, time bucket)``, a row being copied into a
    neighbouring bucket only where a tolerance reaches it.  The rows of one time are gathered into one,
    with a list for the anchors and one for each signal, and these lists are swept once forward and once
    backward in time order.  Each anchor time so meets the nearest readings themselves, and nothing has
    to be joined back.
    """
    tols = [hours_to_micros(lk.tolerance_hours) for lk in lookups]
    reach = max(tols)
    width = max(hours_to_micros(bucket_hours) if bucket_hours else 2 * reach, reach, 1)
    base = _floor_div(F.col("_us"), width)
    offset = F.col("_us") - base * F.lit(width)
    buckets = F.array_compact(
        F.array(
            F.when(offset < F.lit(reach), base - 1),
            F.coalesce(base, F.lit(0)),
            F.when(offset >= F.lit(width - reach), base + 1),
        )
    )
    is_anchor = F.coalesce(anchor, F.lit(False)) & (F.col("_b") == F.coalesce(base, F.lit(0)))

    def is_candidate(lk: NearestLookup, tol: int) -> Column:
        near = F.col("_us").between(F.col("_b") * F.lit(width) - tol, (F.col("_b") + 1) * F.lit(width) + tol)
        return F.coalesce(lk.member & F.col(key).isNotNull() & near, F.lit(False))

    kinds = [is_anchor] + [is_candidate(lk, tol) for lk, tol in zip(lookups, tols)]
    columns = [anchor_columns] + [lk.columns for lk in lookups]
    structs = [F.struct(*[c.alias(f"c{j}") for j, (_, c) in enumerate(cols)]) for cols in columns]
    tiebreaks = [None] + [lk.tiebreak for lk in lookups]
    preferred = [prefer_anchor] + [lk.prefer for lk in lookups]
    for i, (tiebreak, prefer) in enumerate(zip(tiebreaks, preferred)):
        ranks = [c.alias(name) for name, c in (("tb", tiebreak), ("best", prefer)) if c is not None]
        structs[i] = F.struct(*ranks, structs[i].alias("row"))
    spread = (
        rows.select("*", epoch_micros(time).alias("_us"))
        .select("*", F.explode(buckets).alias("_b"))
        .where(reduce(or_, kinds))
        .select("*", F.col(key).alias("_k"))
    )
    # Explicit (key, bucket) partitioning also serves the grouping by time below.
    spread = deal(spread, "_k", "_b", rows=rows.count())
    lists = [F.collect_list(F.when(kind, struct)).alias(f"_l{i}") for i, (kind, struct) in enumerate(zip(kinds, structs))]
    times = spread.groupBy("_k", "_b", "_us").agg(*lists)
    if prefer_anchor is not None:
        times = times.withColumn("_l0", _only_best(F.col("_l0")))
    swept = _sweep(times, F.size("_l0") > 0, lookups)
    ahead = range(1, len(lookups) + 1)
    out = swept.select(F.explode("_l0").alias("_r0"), *[f"_m{i}" for i in ahead])
    for i in ahead:
        out = out.select("*", F.explode_outer(f"_m{i}").alias(f"_r{i}")).drop(f"_m{i}")
    return out.select(*[F.col(f"_r{i}.row.c{j}").alias(name) for i, cols in enumerate(columns) for j, (name, _) in enumerate(cols)])


def _sweep(times: DataFrame, is_anchor: Column, lookups: Sequence[NearestLookup]) -> DataFrame:
    """The anchor times among ``times`` with the nearest rows of each lookup in ``_m1``, ``_m2`` and so on.

    ``times`` has one row for each key ``_k``, bucket ``_b`` and time ``_us``, with the rows of the lookups at
    that time in the lists ``_l1``, ``_l2`` and so on.
    """
    for i, lk in enumerate(lookups, start=1):
        if lk.tiebreak is not None:
            # A NULL tie-break comes last, so the smallest one is NULL only if all are.
            least = F.array_min(F.transform(f"_l{i}", lambda x: x["tb"]))
            kept = F.filter(f"_l{i}", lambda x: x["tb"].eqNullSafe(F.col("_tb")))
            times = times.withColumn("_tb", least).withColumn(f"_l{i}", kept).drop("_tb")
        if lk.prefer is not None:
            times = times.withColumn(f"_l{i}", _only_best(F.col(f"_l{i}")))

    by_bucket = Window.partitionBy("_k", "_b")
    forward = by_bucket.orderBy("_us").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backward = by_bucket.orderBy(F.desc("_us")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    signals = [(i, hours_to_micros(lk.tolerance_hours), lk) for i, lk in enumerate(lookups, start=1)]

    def found(i: int) -> Column:
        return F.when(F.size(f"_l{i}") > 0, F.struct(F.col("_us").alias("us"), F.col(f"_l{i}").alias("rows")))

    def latest(i: int, window) -> Column:
        return F.last(f"_l{i}", ignorenulls=True).over(window)

    # Both sweeps sort whole rows.  So these hold each list once, and earlier readings only where an anchor can use them.
    swept = times.withColumns({f"_l{i}": found(i) for i, _, _ in signals})
    swept = swept.select("*", *[latest(i, forward).alias(f"_prev{i}") for i, _, _ in signals])
    usable = {i: is_anchor & (F.col("_us") - F.col(f"_prev{i}.us") <= tol) for i, tol, _ in signals}
    swept = swept.withColumns({f"_prev{i}": F.when(usable[i], F.col(f"_prev{i}")) for i in usable})
    swept = swept.select("*", *[latest(i, backward).alias(f"_next{i}") for i, _, _ in signals]).where(is_anchor)
    return swept.select("*", *[_nearest_rows(i, tol, lk) for i, tol, lk in signals])


def _only_best(rows: Column) -> Column:
    return F.when(F.size(rows) > 1, F.array(F.array_max(rows))).otherwise(rows)


def _nearest_rows(i: int, tolerance: int, lookup: NearestLookup) -> Column:
    """The rows of signal ``i`` nearest to a swept time: those before, those after, or both if equally near."""
    before = F.when(F.col("_us") - F.col(f"_prev{i}.us") <= tolerance, F.col("_us") - F.col(f"_prev{i}.us"))
    after = F.when(F.col(f"_next{i}.us") - F.col("_us") <= tolerance, F.col(f"_next{i}.us") - F.col("_us"))
    earlier, later = F.col(f"_prev{i}.rows"), F.col(f"_next{i}.rows")
    # Rows at the anchor's own time are both the latest before and the first after it: take them once.
    both = F.concat(earlier, later)
    if lookup.tiebreak is not None:
        first, second = earlier[0]["tb"], later[0]["tb"]
        both = (
            F.when(first.eqNullSafe(second), both)
            .when(second.isNull() | (first < second), earlier)
            .otherwise(later)
        )
    found = (
        F.when((before == after) & (before > 0), both)
        .when(after.isNull() | (before <= after), F.when(before.isNotNull(), earlier))
        .otherwise(later)
    )
    return (found if lookup.prefer is None else _only_best(found)).alias(f"_m{i}")
