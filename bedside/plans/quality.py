"""Data-quality reports on the raw tables: repeats, corrections, late charting, free text,
implausible values, value distributions and the day table.

The clinical jobs use the raw readings as they are (no de-duplication, unit conversion or
plausibility filter); these reports show where that matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedside import concepts as C
from bedside.functions.text import normalise_text
from bedside.functions.time import minutes_between, shift_hours
from bedside.operators.temporal import NearestLookup, join_nearest_multi
from bedside.session import deal
from bedside.sources.sinks import storable
from bedside.sources.tables import ClinicalTables

CHART_COLUMNS = ["subject_id", "icustay_id", "itemid", "charttime", "realtime", "value1", "value1num", "value1uom"]

#: What a chart row observes; corrections of a reading are equal in these.
READING = ["subject_id", "icustay_id", "itemid", "charttime"]


def chart_exact_dedup(chart: DataFrame) -> DataFrame:
    """One row per distinct chart row over all columns (NULLs compare equal); corrections stay."""
    return deal(chart.select(*CHART_COLUMNS), *READING).distinct()


def chart_latest_correction(chart: DataFrame) -> DataFrame:
    """Per stay, item and observation time, the distinct rows recorded last (re-charted values win).

    A NULL stay forms its own group.  The window and the de-duplication share one shuffle: the rows
    are partitioned by the group, which also clusters identical rows.
    """
    latest = F.max("realtime").over(Window.partitionBy(*READING))
    return (
        deal(chart.select(*CHART_COLUMNS), *READING)
        .withColumn("_latest", latest)
        .where(F.col("realtime") == F.col("_latest"))
        .drop("_latest")
        .dropDuplicates(CHART_COLUMNS)
    )


def chart_late_recordings(chart: DataFrame, late_hours: float = 6.0) -> DataFrame:
    """Readings recorded more than ``late_hours`` after, or before, their observation time."""
    late = F.col("realtime") > shift_hours("charttime", late_hours)
    early = F.col("realtime") < F.col("charttime")
    return chart.where(late | early).select(
        "icustay_id",
        "itemid",
        "charttime",
        "realtime",
        minutes_between("charttime", "realtime").alias("delay_minutes"),
        F.when(early, F.lit("early")).otherwise(F.lit("late")).alias("kind"),
    )


def chart_text_values(chart: DataFrame) -> DataFrame:
    """Readings without a number, their text trimmed of Unicode white space and NFC-normalised."""
    rows = chart.where(F.col("value1num").isNull()).select(
        "icustay_id", "itemid", "charttime", normalise_text(F.col("value1")).alias("text_value")
    )
    return rows.withColumn("n_chars", F.char_length("text_value").cast("int"))


def implausible_vitals(chart: DataFrame, items: DataFrame) -> DataFrame:
    """Heart rates <= 0 or > 300 and Celsius temperatures < 25 or > 45 (labels matched exactly)."""
    hr_lo, hr_hi = C.HEART_RATE_LIMITS
    t_lo, t_hi = C.TEMPERATURE_C_LIMITS
    sel = items.where(F.col("label").isin(*C.HEART_RATE_LABELS, *C.TEMPERATURE_LABELS)).select("itemid", "label")
    v = F.col("value1num")
    bad = (F.col("label").isin(*C.HEART_RATE_LABELS) & ((v <= hr_lo) | (v > hr_hi))) | (
        F.col("label").isin(*C.TEMPERATURE_LABELS) & ((v < t_lo) | (v > t_hi))
    )
    return chart.where(v.isNotNull()).join(sel, "itemid", "inner").where(bad).select(
        "icustay_id", "itemid", "label", "charttime", "value1num"
    )


def chart_item_quantiles_approx(chart: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of the numeric values per item.

    ``percentile_approx`` keeps a mergeable sketch per item and task, so only sketches shuffle; with
    the default accuracy the rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("value1num", [0.05, 0.5, 0.95], accuracy)
    return (
        chart.where(F.col("value1num").isNotNull())
        .groupBy("itemid")
        .agg(F.count(F.lit(1)).cast("long").alias("n_values"), q.alias("_q"))
        .select("itemid", "n_values", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
    )


def chart_item_stays_approx(chart: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Rows, and approximately the distinct stays and patients, charting each item.

    Distinct counts come from HyperLogLog++ sketches (only sketches shuffle).  Items whose sketch
    estimate is below ``exact_below`` are recounted exactly from their own rows, so small counts are
    exact; the recount touches only those items' rows.
    """
    approx = chart.groupBy("itemid").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.approx_count_distinct("icustay_id", rsd).alias("a_stays"),
        F.approx_count_distinct("subject_id", rsd).alias("a_subjects"),
    )
    small = approx.where((F.col("a_stays") < exact_below) | (F.col("a_subjects") < exact_below)).select("itemid")
    exact = (
        chart.join(small, "itemid", "left_semi")
        .groupBy("itemid")
        .agg(F.count_distinct("icustay_id").alias("e_stays"), F.count_distinct("subject_id").alias("e_subjects"))
    )
    out = approx.join(exact, "itemid", "left")
    return out.select(
        "itemid",
        "n_rows",
        F.when(F.col("a_stays") < exact_below, F.col("e_stays")).otherwise(F.col("a_stays")).cast("long").alias("n_stays"),
        F.when(F.col("a_subjects") < exact_below, F.col("e_subjects"))
        .otherwise(F.col("a_subjects"))
        .cast("long")
        .alias("n_subjects"),
    )


def lab_item_profile(labs: DataFrame, lab_items: DataFrame) -> DataFrame:
    """Per laboratory item: rows, numeric rows, stays, rows outside the ICU and the value range."""
    prof = labs.groupBy("itemid").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count("valuenum").cast("long").alias("n_numeric"),
        F.count_distinct("icustay_id").cast("long").alias("n_stays"),
        F.count(F.when(F.col("icustay_id").isNull(), F.lit(1))).cast("long").alias("n_outside_icu"),
        F.min("valuenum").alias("min_value"),
        F.max("valuenum").alias("max_value"),
        F.avg("valuenum").alias("mean_value"),
    )
    return prof.join(lab_items.select("itemid", "test_name"), "itemid", "left").select(
        "itemid", "test_name", "n_rows", "n_numeric", "n_stays", "n_outside_icu", "min_value", "max_value", "mean_value"
    )


def stay_day_check(days: DataFrame, stays: DataFrame) -> DataFrame:
    """Check the numbered day table against each stay: count, last number, first and last edges,
    and whether the days are numbered 1..n without gaps between consecutive days."""
    w = Window.partitionBy("icustay_id").orderBy("seq")
    d = days.withColumn("_prev_end", F.lag("endtime").over(w)).withColumn("_prev_seq", F.lag("seq").over(w))
    per_stay = d.groupBy("icustay_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_days"),
        F.max("seq").alias("max_seq"),
        F.min("seq").alias("_min_seq"),
        F.count_distinct("seq").alias("_n_seq"),
        F.min(F.when(F.col("seq") == 1, F.col("begintime"))).alias("_first_begin"),
        F.max_by("endtime", "seq").alias("_last_end"),
        F.sum(
            F.when(
                F.col("_prev_seq").isNotNull()
                & ((F.col("begintime") != F.col("_prev_end")) | (F.col("seq") != F.col("_prev_seq") + 1)),
                F.lit(1),
            ).otherwise(F.lit(0))
        ).alias("_breaks"),
        F.max(F.when(F.col("seq") == 1, F.lit(1))).alias("_has_first"),
    )
    s = stays.select("icustay_id", "icustay_intime", "icustay_outtime")
    x = s.join(per_stay, "icustay_id", "left")
    has_days = F.col("n_days").isNotNull()
    gapless = (
        (F.col("_min_seq") == 1)
        & (F.col("max_seq") == F.col("n_days"))
        & (F.col("_n_seq") == F.col("n_days"))
        & (F.col("_breaks") == 0)
    )
    return x.select(
        "icustay_id",
        F.coalesce(F.col("n_days"), F.lit(0)).cast("long").alias("n_days"),
        F.col("max_seq").cast("int").alias("max_seq"),
        F.when(F.col("_has_first").isNotNull(), F.coalesce(F.col("_first_begin") == F.col("icustay_intime"), F.lit(False))).alias(
            "first_begin_ok"
        ),
        F.when(has_days, F.coalesce(F.col("_last_end") == F.col("icustay_outtime"), F.lit(False))).alias("last_end_ok"),
        F.when(has_days, F.coalesce(gapless, F.lit(False))).alias("gapless"),
    )


def nearest_chart_reading(
    chart: DataFrame, anchor_item: int = 7101, match_item: int = 7131, tolerance_hours: float = 4.0
) -> DataFrame:
    """For each reading of ``anchor_item``, the nearest ``match_item`` readings of the same stay
    within the tolerance (ties kept; anchors without one, or without a stay, keep NULL matches)."""
    rows = chart.where(F.col("itemid").isin([anchor_item, match_item])).select(
        "icustay_id", "itemid", "charttime", "value1num"
    )
    lookup = NearestLookup(
        F.col("itemid") == F.lit(match_item),
        tolerance_hours,
        (("match_time", F.col("charttime")), ("match_value", F.col("value1num"))),
    )
    anchor_cols = [
        ("icustay_id", F.col("icustay_id")),
        ("anchor_time", F.col("charttime")),
        ("anchor_value", F.col("value1num")),
    ]
    anchor = F.col("itemid") == F.lit(anchor_item)
    return join_nearest_multi(rows, "icustay_id", "charttime", anchor, anchor_cols, [lookup])


@storable("chart_exact_dedup")
def run_chart_exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    return chart_exact_dedup(ClinicalTables(spark, source).chart)


@storable("chart_latest_correction")
def run_chart_latest_correction(spark: SparkSession, source: str) -> DataFrame:
    return chart_latest_correction(ClinicalTables(spark, source).chart)


def run_chart_late_recordings(spark: SparkSession, source: str) -> DataFrame:
    return chart_late_recordings(ClinicalTables(spark, source).chart)


def run_chart_text_values(spark: SparkSession, source: str) -> DataFrame:
    return chart_text_values(ClinicalTables(spark, source).chart)


def run_implausible_vitals(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return implausible_vitals(t.chart, t.chart_items)


def run_chart_item_quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    return chart_item_quantiles_approx(ClinicalTables(spark, source).chart)


def run_chart_item_stays_approx(spark: SparkSession, source: str) -> DataFrame:
    return chart_item_stays_approx(ClinicalTables(spark, source).chart)


def run_lab_item_profile(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return lab_item_profile(t.labs, t.lab_items)


def run_stay_day_check(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return stay_day_check(t.days, t.stays)


def run_nearest_chart_reading(spark: SparkSession, source: str) -> DataFrame:
    return nearest_chart_reading(ClinicalTables(spark, source).chart)


# Reference SQL (DuckDB), used by the tests.
CHART_EXACT_DEDUP_SQL = """
SELECT DISTINCT subject_id, icustay_id, itemid, charttime, realtime, value1, value1num, value1uom FROM chartevents
"""

CHART_LATEST_CORRECTION_SQL = """
SELECT DISTINCT subject_id, icustay_id, itemid, charttime, realtime, value1, value1num, value1uom FROM (
  SELECT *, max(realtime) OVER (PARTITION BY subject_id, icustay_id, itemid, charttime) AS latest
  FROM chartevents) WHERE realtime = latest
"""

CHART_LATE_RECORDINGS_SQL = """
SELECT icustay_id, itemid, charttime, realtime,
       CAST(trunc((epoch_us(realtime) - epoch_us(charttime)) / 60000000) AS BIGINT) AS delay_minutes,
       CASE WHEN realtime < charttime THEN 'early' ELSE 'late' END AS kind
FROM chartevents
WHERE realtime > charttime + INTERVAL 6 HOUR OR realtime < charttime
"""

CHART_TEXT_VALUES_SQL = r"""
SELECT icustay_id, itemid, charttime, t AS text_value, CAST(length(t) AS INTEGER) AS n_chars FROM (
  SELECT icustay_id, itemid, charttime,
         nfc_normalize(regexp_replace(value1, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) AS t
  FROM chartevents WHERE value1num IS NULL)
"""

IMPLAUSIBLE_VITALS_SQL = """
SELECT c.icustay_id, c.itemid, i.label, c.charttime, c.value1num
FROM chartevents c JOIN d_chartitems i ON i.itemid = c.itemid
WHERE (i.label = 'Heart Rate' AND (c.value1num <= 0 OR c.value1num > 300))
   OR (i.label = 'Temperature C' AND (c.value1num < 25 OR c.value1num > 45))
"""

LAB_ITEM_PROFILE_SQL = """
SELECT l.itemid, i.test_name, count(*) AS n_rows, count(l.valuenum) AS n_numeric,
       count(DISTINCT l.icustay_id) AS n_stays, count(*) FILTER (WHERE l.icustay_id IS NULL) AS n_outside_icu,
       min(l.valuenum) AS min_value, max(l.valuenum) AS max_value, avg(l.valuenum) AS mean_value
FROM labevents l LEFT JOIN d_labitems i ON i.itemid = l.itemid
GROUP BY l.itemid, i.test_name
"""

STAY_DAY_CHECK_SQL = """
WITH d AS (
  SELECT *, lag(endtime) OVER (PARTITION BY icustay_id ORDER BY seq) AS prev_end,
            lag(seq) OVER (PARTITION BY icustay_id ORDER BY seq) AS prev_seq
  FROM icustay_days),
a AS (
  SELECT icustay_id, count(*) AS n_days, max(seq) AS max_seq, min(seq) AS min_seq, count(DISTINCT seq) AS n_seq,
         max(begintime) FILTER (WHERE seq = 1) AS first_begin, bool_or(seq = 1) AS has_first,
         arg_max(endtime, seq) AS last_end,
         count(*) FILTER (WHERE prev_seq IS NOT NULL AND (begintime <> prev_end OR seq <> prev_seq + 1)) AS breaks
  FROM d GROUP BY icustay_id)
SELECT s.icustay_id, coalesce(a.n_days, 0) AS n_days, a.max_seq,
       CASE WHEN a.has_first THEN coalesce(a.first_begin = s.icustay_intime, false) END AS first_begin_ok,
       CASE WHEN a.n_days IS NOT NULL THEN coalesce(a.last_end = s.icustay_outtime, false) END AS last_end_ok,
       CASE WHEN a.n_days IS NOT NULL THEN
         coalesce(a.min_seq = 1 AND a.max_seq = a.n_days AND a.n_seq = a.n_days AND a.breaks = 0, false) END AS gapless
FROM icustay_detail s LEFT JOIN a ON a.icustay_id = s.icustay_id
"""

NEAREST_CHART_READING_SQL = """
WITH a AS (SELECT icustay_id, charttime AS anchor_time, value1num AS anchor_value,
                  row_number() OVER () AS aid FROM chartevents WHERE itemid = 7101),
p AS (
  SELECT a.*, b.charttime AS match_time, b.value1num AS match_value,
         rank() OVER (PARTITION BY a.aid ORDER BY abs(epoch_us(b.charttime) - epoch_us(a.anchor_time)) ASC NULLS LAST) AS rk
  FROM a LEFT JOIN chartevents b ON b.itemid = 7131 AND b.icustay_id = a.icustay_id
   AND b.charttime BETWEEN a.anchor_time - INTERVAL 4 HOUR AND a.anchor_time + INTERVAL 4 HOUR)
SELECT icustay_id, anchor_time, anchor_value, match_time, match_value FROM p WHERE rk = 1
"""
