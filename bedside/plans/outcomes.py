"""How severity scores and features relate to death in intensive care: survival curves, the power of scores
to tell deaths from survivors, and the study's baseline table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.operators.grouping import running_total
from bedside.plans.cohort import cirrhosis_cohort
from bedside.plans.features import FEATURE_COLUMNS, build_features
from bedside.plans.meld import first_meld, meld_series
from bedside.sources.tables import ClinicalTables

#: Lower ends of the MELD bands; scores start at 1.
MELD_BANDS = (1, 10, 20, 30, 40)
MINUTES_PER_DAY = 1440
SCORES = {"saps": "sapsi_first", "sofa": "sofa_first", "meld": "meldscore"}


def died(flag: str = "icustay_expire_flg") -> Column:
    """Whether a stay ended in death; anything but a plain Y, NULL included, is survival."""
    return F.coalesce(F.col(flag) == "Y", F.lit(False))


def scored_stays(stays: DataFrame, labs: DataFrame) -> DataFrame:
    """Stays with their first-day MELD score, those without one left out."""
    meld = first_meld(meld_series(labs), stays, with_rank=False).where(F.col("meldscore").isNotNull())
    return stays.join(meld.select("icustay_id", "meldscore"), "icustay_id")


def survival_by_meld(scored: DataFrame) -> DataFrame:
    """Product-limit survival curves of ICU stays by band of their first-day MELD.

    A stay is observed for its length and then ends in death or, alive, leaves the risk set.  One row per
    band and length at which a stay of the band died, with the stays still observed then, the deaths, and
    the share surviving beyond it.  ``scored`` has icustay_los, icustay_expire_flg and meldscore.
    """
    band = F.coalesce(*[F.when(F.col("meldscore") >= low, low) for low in reversed(MELD_BANDS[1:])], F.lit(MELD_BANDS[0]))
    observed = scored.where(F.col("icustay_los").isNotNull()).select(
        band.alias("meld_from"), F.col("icustay_los").alias("los_minutes"), died().alias("died")
    )
    lengths = observed.groupBy("meld_from", "los_minutes").agg(F.count("*").alias("n"), F.count_if("died").alias("n_deaths"))
    day = F.floor(F.col("los_minutes") / MINUTES_PER_DAY)
    left = running_total(lengths, "meld_from", "los_minutes", F.col("n"), "ended", day)
    sizes = lengths.groupBy("meld_from").agg(F.sum("n").alias("size"))
    at_risk = left.join(sizes, "meld_from").withColumn("n_at_risk", F.col("size") - F.col("ended") + F.col("n"))
    surviving = 1 - F.col("n_deaths") / F.col("n_at_risk")
    deadly = at_risk.where(F.col("n_deaths") > 0)
    curve = running_total(deadly, "meld_from", "los_minutes", surviving, "survival", day, product=True)
    return curve.select("meld_from", "los_minutes", "n_at_risk", "n_deaths", "survival")


def score_discrimination(scored: DataFrame, cohort: DataFrame) -> DataFrame:
    """How well admission SAPS, admission SOFA and first-day MELD tell deaths from survivors.

    ``auc`` is the share of all pairs of a death and a survivor in which the death has the higher score, ties
    counting one half.  It comes from the deaths and survivors at each distinct score, so no pair is formed.
    Only stays with all three scores count, in the cohort and in all; NULL where there are no pairs.
    """
    complete = scored.dropna(subset=list(SCORES.values()))
    member = cohort.select("icustay_id").distinct().withColumn("member", F.lit(True))
    populations = F.explode(F.array_compact(F.array(F.lit("all"), F.when(F.col("member"), F.lit("cohort")))))
    long = complete.join(member, "icustay_id", "left").select(
        populations.alias("population"), died().alias("died"), *[F.col(c).alias(name) for name, c in SCORES.items()]
    ).unpivot(["population", "died"], list(SCORES), "score", "value")
    keys = ["population", "score"]
    counts = long.groupBy(*keys, "value").agg(F.count_if("died").alias("deaths"), F.count_if(~F.col("died")).alias("alive"))
    ranked = running_total(counts, keys, "value", F.col("alive"), "not_above", F.floor("value"))
    won = F.col("deaths") * (F.col("not_above") - F.col("alive") / 2)
    found = ranked.groupBy(*keys).agg(F.sum("deaths").alias("deaths"), F.sum("alive").alias("alive"), F.sum(won).alias("won"))
    wanted = [(population, score) for population in ("all", "cohort") for score in SCORES]
    deaths, alive = F.coalesce("deaths", F.lit(0)), F.coalesce("alive", F.lit(0))
    return scored.sparkSession.createDataFrame(wanted, "population string, score string").join(found, keys, "left").select(
        *keys, (deaths + alive).alias("n_stays"), deaths.alias("n_deaths"),
        F.when((deaths > 0) & (alive > 0), F.col("won") / (deaths * alive)).alias("auc"),
    )


def cohort_characteristics(features: DataFrame) -> DataFrame:
    """The baseline table: the distribution of every feature among stays that ended in death and the others.

    A stay that repeats, having several BMI rows, counts once per distinct value of a feature.  Quartiles are
    exact and interpolated; all statistics are NULL for a feature without values.
    """
    names = [name for name in FEATURE_COLUMNS if name != "died"]
    rows = features.select("icustay_id", "died", *[F.col(name).cast("double").alias(name) for name in names])
    values = rows.unpivot(["icustay_id", "died"], names, "feature", "value").distinct()
    quartiles = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")
    found = values.groupBy("feature", "died").agg(
        F.count_distinct("icustay_id").alias("n_stays"), F.count("value").alias("n_values"),
        F.mean("value").alias("mean"), F.stddev_samp("value").alias("sd"), quartiles,
    )
    parts = [F.get("q", F.lit(i)).alias(name) for i, name in enumerate(("q1", "median", "q3"))]
    return found.select("feature", "died", "n_stays", "n_values", "mean", "sd", *parts)


def run_survival_by_meld(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return survival_by_meld(scored_stays(t.stays, t.labs))


def run_score_discrimination(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return score_discrimination(scored_stays(t.stays, t.labs), cirrhosis_cohort(t.stays, t.orders))


def run_cohort_characteristics(spark: SparkSession, source: str) -> DataFrame:
    return cohort_characteristics(build_features(ClinicalTables(spark, source)))
