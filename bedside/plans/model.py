"""ICU-mortality model of the cohort stays, trained on the feature table with Spark ML.

A logistic regression on the standardised features.  Missing laboratory values and BMI are filled
with the training-set mean (one aggregate row), so stays are never dropped for a missing value.
Stays are split into training and held-out sets by a hash of the stay id, which is repeatable and
needs no shuffle; the held-out area under the ROC curve measures the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.plans.features import FEATURE_COLUMNS, build_features
from bedside.session import computed_once
from bedside.sources.tables import ClinicalTables

PREDICTORS = [c for c in FEATURE_COLUMNS if c != "died"]
SPLITS = ("train", "test")


def assign_split(features: DataFrame, holdout_share: float = 0.25, seed: int = 17) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a hash of ``icustay_id``."""
    bucket = F.pmod(F.xxhash64(F.col("icustay_id"), F.lit(seed)), F.lit(10_000))
    return features.withColumn("split", F.when(bucket < F.lit(int(holdout_share * 10_000)), "test").otherwise("train"))


def fill_means(train: DataFrame, df: DataFrame, columns=PREDICTORS) -> DataFrame:
    """Fill NULL predictors with their training-set mean (0 when a column has no value at all)."""
    means = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first().asDict()
    return df.select(
        *[c for c in df.columns if c not in columns],
        *[F.coalesce(F.col(c).cast("double"), F.lit(float(means[c] or 0.0))).alias(c) for c in columns],
    )


def train_mortality_model(features: DataFrame, reg_param: float = 0.1, max_iter: int = 100):
    """Fit the model on the training split; returns ``(fitted pipeline, filled data with split)``."""
    data = assign_split(features.where(F.col("died").isNotNull()))
    train_raw = data.where(F.col("split") == "train")
    filled = fill_means(train_raw, data)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=PREDICTORS, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter, family="binomial"
            ),
        ]
    )
    labelled = filled.withColumn("label", F.col("died").cast("double"))
    model = pipe.fit(labelled.where(F.col("split") == "train"))
    return model, labelled


def mortality_model(features: DataFrame) -> DataFrame:
    """Per stay: ``icustay_id, split, died, p_death, predicted`` from a model fitted on the train split.

    When the training split holds fewer than two outcome classes no model can be fitted, and every
    stay's probability and prediction are NULL.
    """
    features = computed_once(features)  # training and scoring read them several times
    data = assign_split(features.where(F.col("died").isNotNull()))
    counts = data.where(F.col("split") == "train").agg(
        F.count_distinct("died").alias("classes")
    ).first()
    if counts["classes"] < 2:
        return data.select(
            "icustay_id",
            "split",
            "died",
            F.lit(None).cast("double").alias("p_death"),
            F.lit(None).cast("int").alias("predicted"),
        )
    model, labelled = train_mortality_model(features)
    scored = model.transform(labelled)
    return scored.select(
        "icustay_id",
        "split",
        "died",
        vector_to_array("probability")[1].alias("p_death"),
        F.col("prediction").cast("int").alias("predicted"),
    )


def holdout_auc(predictions: DataFrame) -> float:
    """Area under the ROC curve on the held-out stays (rank statistic computed by Spark)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    test = predictions.where(F.col("split") == "test").select(
        F.col("p_death").alias("rawPrediction"), F.col("died").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(test)


def split_auc(predictions: DataFrame, split: str) -> float | None:
    """Exact area under the ROC curve of one split (ties count half); NULL with one outcome class.

    Spark ML sorts the scores across the cluster and sums the curve per partition; ``numBins=0``
    keeps every distinct score, so the area is exact rather than down-sampled.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = predictions.where((F.col("split") == split) & F.col("died").isNotNull() & F.col("p_death").isNotNull())
    classes = rows.agg(F.count_distinct("died").alias("k")).first()["k"]
    if classes < 2:
        return None
    scored = rows.select(F.col("p_death").alias("rawPrediction"), F.col("died").cast("double").alias("label"))
    return BinaryClassificationEvaluator(numBins=0).evaluate(scored)


def evaluate_mortality_model(predictions: DataFrame, bands: int = 10) -> DataFrame:
    """Discrimination and calibration of mortality predictions, per split.

    ``predictions`` holds ``split, died, p_death`` (as returned by :func:`mortality_model`).  One row
    per split and risk band -- ``bands`` equal-width bands of the predicted probability, band 1
    starting at 0 -- with the stays, deaths, observed death rate and mean predicted probability in
    it, so predicted and observed risk can be compared band by band; and one row per split with
    ``band`` NULL for the whole split, which also carries the Brier score and the ROC AUC.  Stays
    without an outcome or a prediction are left out.  Columns: ``split, band, p_low, p_high, stays,
    deaths, observed_rate, mean_p_death, brier, auc``.
    """
    rows = predictions.where(F.col("died").isNotNull() & F.col("p_death").isNotNull()).select(
        "split",
        F.col("died").cast("int").alias("died"),
        F.col("p_death").cast("double").alias("p"),
    )
    band = F.least(F.floor(F.col("p") * F.lit(bands)).cast("int") + F.lit(1), F.lit(bands))
    measures = [
        F.count(F.lit(1)).alias("stays"),
        F.sum("died").cast("long").alias("deaths"),
        F.avg("died").alias("observed_rate"),
        F.avg("p").alias("mean_p_death"),
        F.avg((F.col("p") - F.col("died")) ** 2).alias("brier"),
    ]
    by_band = (
        rows.withColumn("band", band)
        .groupBy("split", "band")
        .agg(*measures)
        .withColumn("p_low", (F.col("band") - 1) / F.lit(float(bands)))
        .withColumn("p_high", F.col("band") / F.lit(float(bands)))
        .withColumn("brier", F.lit(None).cast("double"))
        .withColumn("auc", F.lit(None).cast("double"))
    )
    whole = rows.groupBy("split").agg(*measures)
    aucs = predictions.sparkSession.createDataFrame(
        [(sp, split_auc(predictions, sp)) for sp in SPLITS], "split string, auc double"
    )
    whole = (
        whole.join(aucs, "split", "left")
        .withColumn("band", F.lit(None).cast("int"))
        .withColumn("p_low", F.lit(0.0))
        .withColumn("p_high", F.lit(1.0))
    )
    cols = ["split", "band", "p_low", "p_high", "stays", "deaths", "observed_rate", "mean_p_death", "brier", "auc"]
    return by_band.select(*cols).unionByName(whole.select(*cols))


def run_mortality_model(spark: SparkSession, source: str) -> DataFrame:
    return mortality_model(build_features(ClinicalTables(spark, source)))


def run_mortality_model_evaluation(spark: SparkSession, source: str) -> DataFrame:
    return evaluate_mortality_model(run_mortality_model(spark, source))
