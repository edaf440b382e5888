"""The mortality model separates outcomes on held-out stays when the features carry signal."""

import random

from pyspark.sql import functions as F

from bedside.plans.features import FEATURE_COLUMNS
from bedside.plans.model import evaluate_mortality_model, holdout_auc, mortality_model


def test_model_learns_a_planted_signal(spark):
    # Made-up feature rows: death depends on the MELD score, other features are noise or missing.
    rng = random.Random(7)
    rows = []
    for i in range(400):
        m = rng.uniform(5, 40)
        died = 1 if m + rng.gauss(0, 4) > 25 else 0
        vals = {c: rng.uniform(0, 4) for c in FEATURE_COLUMNS}
        vals.update(meld=m, died=died, gender=rng.randint(0, 1), ventday1=0, ventday2=0, ventday3=0)
        vals["bmi"] = None if i % 5 == 0 else rng.uniform(18, 40)
        rows.append(tuple([i] + [vals[c] for c in FEATURE_COLUMNS]))
    types = ", ".join(f"{c} {'int' if c in ('gender', 'ventday1', 'ventday2', 'ventday3', 'died') else 'double'}" for c in FEATURE_COLUMNS)
    df = spark.createDataFrame(rows, f"icustay_id long, {types}")
    pred = mortality_model(df)
    assert pred.count() == 400
    assert pred.where(F.col("split") == "test").count() > 50
    assert holdout_auc(pred) > 0.85


def test_model_without_two_classes_predicts_nothing(spark):
    types = ", ".join(f"{c} {'int' if c in ('gender', 'ventday1', 'ventday2', 'ventday3', 'died') else 'double'}" for c in FEATURE_COLUMNS)
    rows = [tuple([1] + [0 if c in ("gender", "ventday1", "ventday2", "ventday3", "died") else 1.0 for c in FEATURE_COLUMNS])]
    out = mortality_model(spark.createDataFrame(rows, f"icustay_id long, {types}")).collect()
    assert [(r["p_death"], r["predicted"]) for r in out] == [(None, None)]


def _pairwise_auc(pairs):
    pos = [p for p, d in pairs if d == 1]
    neg = [p for p, d in pairs if d == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_evaluation_matches_brute_force(spark):
    # Made-up predictions: coarse probabilities so scores tie across outcomes, a probability of
    # exactly 1.0 (top band), and rows without an outcome or a prediction, which are left out.
    rng = random.Random(3)
    rows = []
    for i in range(300):
        split = "test" if i % 4 == 0 else "train"
        p = round(rng.random(), 1)
        died = 1 if rng.random() < p else 0
        rows.append((i, split, died, p))
    rows += [(900, "test", 1, 1.0), (901, "test", None, 0.3), (902, "train", 0, None)]
    pred = spark.createDataFrame(rows, "icustay_id long, split string, died int, p_death double")
    out = {(r["split"], r["band"]): r for r in evaluate_mortality_model(pred, bands=10).collect()}

    kept = [(s, d, p) for _, s, d, p in rows if d is not None and p is not None]
    for split in ("train", "test"):
        sub = [(p, d) for s, d, p in kept if s == split]
        whole = out[(split, None)]
        assert whole["stays"] == len(sub)
        assert whole["deaths"] == sum(d for _, d in sub)
        assert abs(whole["brier"] - sum((p - d) ** 2 for p, d in sub) / len(sub)) < 1e-9
        assert abs(whole["auc"] - _pairwise_auc(sub)) < 1e-9
        for band in range(1, 11):
            members = [(p, d) for p, d in sub if min(int(p * 10) + 1, 10) == band]
            if not members:
                assert (split, band) not in out
                continue
            r = out[(split, band)]
            assert r["stays"] == len(members)
            assert r["deaths"] == sum(d for _, d in members)
            assert abs(r["mean_p_death"] - sum(p for p, _ in members) / len(members)) < 1e-9
            assert r["auc"] is None


def test_evaluation_without_two_outcomes_has_no_auc(spark):
    pred = spark.createDataFrame(
        [(1, "test", 0, 0.2), (2, "test", 0, 0.7), (3, "train", 1, 0.9), (4, "train", 0, 0.1)],
        "icustay_id long, split string, died int, p_death double",
    )
    out = {(r["split"], r["band"]): r for r in evaluate_mortality_model(pred).collect()}
    assert out[("test", None)]["auc"] is None
    assert out[("train", None)]["auc"] == 1.0
