"""SIRS (systemic inflammatory response) alerts anchored on high heart rates.

Every charted heart rate above 90 is an anchor.  The nearest white-cell count (+-12 h), respiratory
rate (+-4 h), Celsius temperature (+-4 h) and arterial PaCO2 (+-12 h) of the same stay are attached
in turn; each lookup keeps every candidate at the smallest distance (WBC and respiratory rate then
prefer the smallest label), so ties and repeated readings multiply rows.  Readings are selected by
their dictionary label, matched exactly.

An anchor with no reading in range keeps one row per dictionary item bearing the signal's first
label (the smallest label among those listed; all listed labels for temperature and PaCO2, which
carry no label) with NULL reading columns -- or one row with a NULL label when the dictionary has no
such item.  The fan-out count comes from a one-row summary of the dictionary.

The score gives one point each for temperature above 38 or below 36, heart rate above 90,
respiratory rate above 20 or PaCO2 below 32, and WBC below 4 or above 12 (strict limits, units never
converted, a NULL value scores nothing); rows scoring at least 2 are kept.  Since every anchor has a
heart rate above 90, SIRS without tachycardia is never reported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside import concepts as C
from bedside.functions.scores import sirs_score as sirs_points
from bedside.operators.temporal import NearestLookup, join_nearest, join_nearest_multi
from bedside.sources.sinks import RESULTS_DATABASE, StagingArea, replace_table, storable
from bedside.sources.tables import ClinicalTables

ANCHOR_COLUMNS = ["icustay_id", "hrtime", "hrvalue", "hrunit"]
WBC_COLUMNS = ["wbctime", "wbcvalue", "wbcunit", "wbclabel"]
RESP_COLUMNS = ["rrtime", "respvalue", "respunit", "rrlabel"]
TEMP_COLUMNS = ["temptime", "tempvalue", "tempunit"]
PACO2_COLUMNS = ["pftime", "pfvalue", "pfunit"]
SCORED_COLUMNS = ["tempvalue", "hrvalue", "respvalue", "pfvalue", "wbcvalue"]
SCORE_COLUMNS = ANCHOR_COLUMNS + WBC_COLUMNS + RESP_COLUMNS + TEMP_COLUMNS + ["score"]


@dataclass(frozen=True)
class Signal:
    """One looked-up signal: its labels, window, output columns and whether the label breaks ties."""

    labels: tuple[str, ...]
    tolerance_hours: float
    columns: tuple[str, ...]  # time, value, unit[, label]
    label_tiebreak: bool


WBC = Signal(C.WBC_LABELS, 12.0, tuple(WBC_COLUMNS), True)
RESP = Signal(C.RESP_RATE_LABELS, 4.0, tuple(RESP_COLUMNS), True)
TEMP = Signal(C.TEMPERATURE_LABELS, 4.0, tuple(TEMP_COLUMNS), False)
PACO2 = Signal(C.PACO2_LABELS, 12.0, tuple(PACO2_COLUMNS), False)


def labelled_items(items: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Dictionary rows whose label is exactly one of ``labels``."""
    return items.where(F.col("label").isin(list(labels))).select("itemid", "label")


@dataclass(frozen=True)
class ItemIndex:
    """Item ids and labels of the dictionary rows bearing any of the study's labels.

    Resolved once per job with one small query on the dictionary, a fixed-size table of which a few
    labels are looked up, so each chart scan filters on a literal item list that Parquet can push down, and
    the no-reading fan-out needs no further query.  ``counts`` has the chart rows of each label, for jobs that
    read the chart signal by signal and would count them each time.
    """

    pairs: tuple[tuple[int, str], ...]
    counts: tuple[tuple[str, int], ...] | None = None

    @staticmethod
    def resolve(items: DataFrame, labels: Sequence[str]) -> "ItemIndex":
        rows = labelled_items(items, labels).collect()
        return ItemIndex(tuple(sorted((int(r["itemid"]), r["label"]) for r in rows)))

    def counted(self, chart: DataFrame) -> "ItemIndex":
        """The same index with ``counts``, from one pass over the chart's item ids."""
        rows = chart.where(F.col("itemid").isin([i for i, _ in self.pairs])).groupBy("itemid").count()
        labels = dict(self.pairs)
        return replace(self, counts=tuple((labels[r["itemid"]], r["count"]) for r in rows.collect()))

    def rows_of(self, labels: Sequence[str]) -> int | None:
        """How many chart rows bear one of ``labels``; None if they were not counted."""
        return None if self.counts is None else sum(n for lab, n in self.counts if lab in labels)

    def ids(self, labels: Sequence[str]) -> list[int]:
        return [i for i, lab in self.pairs if lab in labels]

    def label_of(self) -> Column:
        """The label of the row's ``itemid`` as a literal lookup."""
        expr = F.lit(None).cast("string")
        for i, lab in reversed(self.pairs):
            expr = F.when(F.col("itemid") == F.lit(i), F.lit(lab)).otherwise(expr)
        return expr

    def fallback(self, signal: Signal) -> tuple[str | None, int]:
        labs = [lab for _, lab in self.pairs if lab in signal.labels]
        if signal.label_tiebreak:
            if not labs:
                return None, 1
            first = min(labs)
            return first, labs.count(first)
        return None, max(len(labs), 1)


def all_labels() -> tuple[str, ...]:
    return tuple(C.HEART_RATE_LABELS) + tuple(l for s in (WBC, RESP, TEMP, PACO2) for l in s.labels)


def _index(items: DataFrame, index: "ItemIndex | None") -> "ItemIndex":
    return index if index is not None else ItemIndex.resolve(items, all_labels())


def heart_rate_anchors(
    chart: DataFrame, items: DataFrame, threshold: float = 90.0, index: "ItemIndex | None" = None
) -> DataFrame:
    """Heart-rate readings above ``threshold`` (repeats and NULL stays included)."""
    index = _index(items, index)
    hot = chart.where(F.col("value1num") > F.lit(threshold))
    hot = hot.where(F.col("itemid").isin(index.ids(C.HEART_RATE_LABELS)))
    return hot.select(
        "icustay_id",
        F.col("charttime").alias("hrtime"),
        F.col("value1num").alias("hrvalue"),
        F.col("value1uom").alias("hrunit"),
    )


def signal_readings(
    chart: DataFrame, items: DataFrame, signal: Signal, index: "ItemIndex | None" = None
) -> DataFrame:
    """Candidate readings of ``signal`` with its output column names (and label)."""
    index = _index(items, index)
    t, v, u = signal.columns[:3]
    base = chart.where(F.col("icustay_id").isNotNull())
    out = base.where(F.col("itemid").isin(index.ids(signal.labels))).withColumn("label", index.label_of())
    cols = [F.col("charttime").alias(t), F.col("value1num").alias(v), F.col("value1uom").alias(u)]
    if signal.label_tiebreak:
        cols.append(F.col("label").alias(signal.columns[3]))
    return out.select("icustay_id", *cols)


def fallback(items: DataFrame, signal: Signal) -> tuple[str | None, int]:
    """(label, copies) for an anchor without a reading: the first listed label in binary order and
    the number of dictionary rows bearing it (all listed labels when the label breaks no ties)."""
    return ItemIndex.resolve(items, signal.labels).fallback(signal)


def align(
    rows: DataFrame,
    chart: DataFrame,
    items: DataFrame,
    signal: Signal,
    anchor_times: DataFrame | None = None,
    index: "ItemIndex | None" = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Attach the nearest reading of ``signal`` to every row (all ties kept; see module doc).

    ``anchor_times`` may give a cheaper source of the same ``(icustay_id, hrtime)`` values as
    ``rows`` (the raw anchors), so the lookup does not recompute ``rows``.  ``n_rows`` is the number of
    ``rows``, about or at most, where it is known.
    """
    index = _index(items, index)
    cands = signal_readings(chart, items, signal, index)
    label_col = signal.columns[3] if signal.label_tiebreak else None
    joined = join_nearest(
        rows,
        cands,
        "icustay_id",
        "hrtime",
        signal.columns[0],
        signal.tolerance_hours,
        how="left",
        tiebreak=label_col,
        match_times_from=anchor_times,
        anchor_rows=n_rows,
        candidate_rows=index.rows_of(signal.labels),
    )
    label, copies = index.fallback(signal) if index is not None else fallback(items, signal)
    return _without_reading(joined, signal, label, copies)


def _without_reading(joined: DataFrame, signal: Signal, label: str | None, copies: int) -> DataFrame:
    """Give rows without a reading of ``signal`` their dictionary fan-out and first label."""
    unmatched = F.col(signal.columns[0]).isNull()
    if copies > 1:
        joined = joined.withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), F.when(unmatched, F.lit(copies)).otherwise(F.lit(1))))
        ).drop("_copy")
    if signal.label_tiebreak and label is not None:
        label_col = signal.columns[3]
        joined = joined.withColumn(label_col, F.when(unmatched, F.lit(label)).otherwise(F.col(label_col)))
    return joined


def _points_alone(column: str) -> Column:
    """What a chart row's value adds to the SIRS score as the value called ``column``."""
    return sirs_points(*[F.col("value1num") if c == column else F.lit(None).cast("double") for c in SCORED_COLUMNS])


def align_signals(
    chart: DataFrame,
    items: DataFrame,
    signals: Sequence[Signal] = (),
    threshold: float = 90.0,
    index: "ItemIndex | None" = None,
    highest: bool = False,
) -> DataFrame:
    """Heart-rate anchors with the nearest reading of each of ``signals``, in one pass over the chart.

    Same rows as chaining :func:`align` signal by signal, but the chart is scanned once for the
    items of every signal and shuffled once by (stay, time bucket) for all lookups together.

    Equally near readings multiply rows.  ``highest`` is for jobs that need only the highest score of
    each stay and heart-rate time: of the equally near readings of a signal it attaches one that scores,
    if any does, and it keeps one heart rate.
    """
    signals = tuple(signals) or (WBC, RESP, TEMP, PACO2)
    index = _index(items, index)
    hr_ids = index.ids(C.HEART_RATE_LABELS)
    wanted = sorted(set(hr_ids).union(*[index.ids(s.labels) for s in signals]))
    rows = chart.where(F.col("itemid").isin(wanted)).select(
        "icustay_id", "itemid", "charttime", "value1num", "value1uom"
    )
    label = index.label_of()
    lookups = []
    for signal in signals:
        t, v, u = signal.columns[:3]
        cols = [(t, F.col("charttime")), (v, F.col("value1num")), (u, F.col("value1uom"))]
        if signal.label_tiebreak:
            cols.append((signal.columns[3], label))
        lookups.append(
            NearestLookup(
                member=F.col("itemid").isin(index.ids(signal.labels)),
                tolerance_hours=signal.tolerance_hours,
                columns=tuple(cols),
                tiebreak=label if signal.label_tiebreak else None,
                prefer=_points_alone(v) if highest else None,
            )
        )
    anchor = F.col("itemid").isin(hr_ids) & (F.col("value1num") > F.lit(threshold))
    anchor_cols = [
        ("icustay_id", F.col("icustay_id")),
        ("hrtime", F.col("charttime")),
        ("hrvalue", F.col("value1num")),
        ("hrunit", F.col("value1uom")),
    ]
    prefer_anchor = F.col("value1num") if highest else None
    out = join_nearest_multi(
        rows, "icustay_id", "charttime", anchor, anchor_cols, lookups, prefer_anchor=prefer_anchor
    )
    for signal in signals:
        out = _without_reading(out, signal, *index.fallback(signal))
    return out


def align_wbc(chart, items, anchors=None, index=None):
    index = _index(items, index)
    anchors = heart_rate_anchors(chart, items, index=index) if anchors is None else anchors
    # Without those up to the threshold, the anchors are fewer than the counted heart rates.
    n_rows = index.rows_of(C.HEART_RATE_LABELS)
    return align(anchors, chart, items, WBC, anchor_times=anchors, index=index, n_rows=n_rows)


def align_resp(aligned, chart, items, anchors=None, index=None):
    return align(aligned, chart, items, RESP, anchor_times=anchors, index=index)


def align_temp(aligned, chart, items, anchors=None, index=None):
    return align(aligned, chart, items, TEMP, anchor_times=anchors, index=index)


def align_paco2(aligned, chart, items, anchors=None, index=None):
    return align(aligned, chart, items, PACO2, anchor_times=anchors, index=index)


def score(aligned: DataFrame, min_score: int = 2) -> DataFrame:
    """Score the aligned rows and keep those meeting at least ``min_score`` criteria.

    PaCO2 counts toward the score but is not part of the output.
    """
    pts = sirs_points(*SCORED_COLUMNS)
    return aligned.withColumn("score", pts).where(F.col("score") >= F.lit(min_score)).select(*SCORE_COLUMNS)


def sirs_aligned(
    chart: DataFrame, items: DataFrame, index: "ItemIndex | None" = None, highest: bool = False
) -> DataFrame:
    """All four lookups on the heart-rate anchors, in one pass over the chart."""
    return align_signals(chart, items, (WBC, RESP, TEMP, PACO2), index=index, highest=highest)


def sirs(
    chart: DataFrame, items: DataFrame, index: "ItemIndex | None" = None, highest: bool = False
) -> DataFrame:
    """The scored rows; ``highest`` leaves out equally near readings that can't raise a time's highest score."""
    return score(sirs_aligned(chart, items, index, highest))


def first_alert(scored: DataFrame) -> DataFrame:
    """Per stay: first alert time, highest score and number of distinct alert times."""
    return (
        scored.where(F.col("icustay_id").isNotNull())
        .groupBy("icustay_id")
        .agg(
            F.min("hrtime").alias("first_alert"),
            F.max("score").cast("int").alias("max_score"),
            F.count_distinct("hrtime").alias("n_alert_times"),
        )
    )


def build_sirs(chart: DataFrame, items: DataFrame, name: str = "sirs", database: str | None = None) -> DataFrame:
    """The whole SIRS job with staged intermediates.

    Each lookup is staged as its own table (refusing to overwrite an existing one), the next lookup
    reads the staged table, the scored result replaces the final table ``name`` and the staged
    tables are dropped -- also when a step fails, so a rerun starts clean.
    """
    spark = chart.sparkSession
    with StagingArea(spark, name, database) as staging:
        index = _index(items, None).counted(chart)
        anchors = heart_rate_anchors(chart, items, index=index)
        x = staging.stage(align_wbc(chart, items, anchors, index), "wbc")
        x = staging.stage(align_resp(x, chart, items, index=index), "resp")
        x = staging.stage(align_temp(x, chart, items, index=index), "temp")
        x = staging.stage(align_paco2(x, chart, items, index=index), "paco2")
        return replace_table(score(x), name, database)


def _tables(spark: SparkSession, source: str):
    t = ClinicalTables(spark, source)
    return t.chart, t.chart_items


def stage_aligned(chart: DataFrame, items: DataFrame, signals: Sequence[Signal], step: str, database: str) -> DataFrame:
    """Stage the rows aligned with ``signals`` for the jobs that go on from them.

    The table stays after the call.  A later call drops it once its claim has ended.
    """
    staging = StagingArea(chart.sparkSession, "sirs_align", database)
    aligned = staging.stage(align_signals(chart, items, signals), step)
    staging.drop_leftovers()
    return aligned


def run_sirs_align_wbc(spark: SparkSession, source: str, database: str = RESULTS_DATABASE) -> DataFrame:
    return stage_aligned(*_tables(spark, source), (WBC,), "wbc", database)


def run_sirs_align_resp(spark: SparkSession, source: str, database: str = RESULTS_DATABASE) -> DataFrame:
    return stage_aligned(*_tables(spark, source), (WBC, RESP), "resp", database)


def run_sirs_align_temp(spark: SparkSession, source: str, database: str = RESULTS_DATABASE) -> DataFrame:
    return stage_aligned(*_tables(spark, source), (WBC, RESP, TEMP), "temp", database)


def run_sirs_align_paco2(spark: SparkSession, source: str, database: str = RESULTS_DATABASE) -> DataFrame:
    return stage_aligned(*_tables(spark, source), (WBC, RESP, TEMP, PACO2), "paco2", database)


@storable("sirs")
def run_sirs_score(spark: SparkSession, source: str) -> DataFrame:
    chart, items = _tables(spark, source)
    return sirs(chart, items)


def run_sirs_first_alert(spark: SparkSession, source: str) -> DataFrame:
    chart, items = _tables(spark, source)
    return first_alert(sirs(chart, items, highest=True))


def run_sirs_build(spark: SparkSession, source: str, database: str = "sirs_job") -> DataFrame:
    chart, items = _tables(spark, source)
    return build_sirs(chart, items, "sirs", database)


def sirs_daily(scored: DataFrame, days: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """SIRS alerts per stay and ICU day 1-3: distinct alert times, highest score, first alert.

    An alert belongs to every numbered day whose ``[begintime, endtime]`` holds its heart-rate time
    (both ends included), like the daily SOFA scores, so it can join the feature table by day.
    """
    from bedside.operators.temporal import join_interval

    periods = days.where(F.col("seq").isin(list(C.SOFA_DAYS))).select("icustay_id", "seq", "begintime", "endtime")
    if cohort is not None:
        periods = periods.join(cohort, "icustay_id", "left_semi")
    alerts = scored.where(F.col("icustay_id").isNotNull()).select("icustay_id", "hrtime", "score")
    rows = join_interval(alerts, periods, "icustay_id", "hrtime")
    return rows.groupBy("icustay_id", "seq").agg(
        F.count_distinct("hrtime").alias("n_alert_times"),
        F.max("score").cast("int").alias("max_score"),
        F.min("hrtime").alias("first_alert"),
    )


def run_sirs_daily(spark: SparkSession, source: str) -> DataFrame:
    from bedside.plans.cohort import cirrhosis_cohort

    t = ClinicalTables(spark, source)
    return sirs_daily(sirs(t.chart, t.chart_items, highest=True), t.days, cirrhosis_cohort(t.stays, t.orders))
