"""Clinical score expressions: MELD and the SIRS criteria, plus small conditional helpers."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the MELD formula as the study writes it:
# 10 * (0.643 + 0.957 ln(creatinine) + 0.378 ln(bilirubin) + 1.120 ln(INR)), raised to 1 when below 1.
MELD_INTERCEPT = 0.643
MELD_CREATININE = 0.957
MELD_BILIRUBIN = 0.378
MELD_INR = 1.120
MELD_SCALE = 10.0
MELD_FLOOR = 1.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def indicator(condition: Column) -> Column:
    """1 when the condition is true, 0 when it is false or unknown."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def criteria_count(conditions: list[Column]) -> Column:
    """Number of conditions that are true (an unknown condition counts as not met)."""
    return reduce(add, [indicator(c) for c in conditions])


def floor_at(x: Column, minimum: float) -> Column:
    """Raise ``x`` to ``minimum`` when below it; NULL stays NULL (unlike ``greatest``)."""
    return F.when(x < F.lit(minimum), F.lit(minimum)).otherwise(x)


def log_linear_score(terms: list[tuple[float, Column]], intercept: float, scale: float) -> Column:
    """``scale * (intercept + sum(w * ln(x)))``; NULL when any input is NULL or not positive."""
    positive = reduce(lambda a, b: a & b, [x > F.lit(0.0) for _, x in terms])
    total = reduce(add, [F.lit(w) * F.ln(x) for w, x in terms], F.lit(intercept))
    return F.when(positive, F.lit(scale) * total)


def meld_score(creatinine, bilirubin, inr, on_invalid: str = "null") -> Column:
    """MELD as the study computes it: no input clamping, rounding, upper cap or dialysis rule.

    This is *not* the transplant-allocation (UNOS) MELD: inputs below 1 are used as they are and the
    score is only floored at 1.  It is NULL when any input is NULL.  An input of zero or below has
    no logarithm: ``on_invalid='null'`` (default) gives NULL, ``'error'`` fails the query.
    """
    if on_invalid not in ("null", "error"):
        raise ValueError("on_invalid must be 'null' or 'error'")
    if on_invalid == "error":
        bad = reduce(lambda a, b: a | b, [_col(c) <= F.lit(0.0) for c in (creatinine, bilirubin, inr)])
        creatinine = F.when(bad, F.raise_error(F.lit("MELD input is zero or negative"))).otherwise(_col(creatinine))
    raw = log_linear_score(
        [
            (MELD_CREATININE, _col(creatinine)),
            (MELD_BILIRUBIN, _col(bilirubin)),
            (MELD_INR, _col(inr)),
        ],
        MELD_INTERCEPT,
        MELD_SCALE,
    )
    return floor_at(raw, MELD_FLOOR)


# SIRS criteria limits (all strict): temperature above 38 or below 36, heart rate above 90,
# respiratory rate above 20 or PaCO2 below 32, white cells below 4 or above 12.
SIRS_TEMP_HIGH, SIRS_TEMP_LOW = 38.0, 36.0
SIRS_HEART_RATE = 90.0
SIRS_RESP_RATE, SIRS_PACO2 = 20.0, 32.0
SIRS_WBC_LOW, SIRS_WBC_HIGH = 4.0, 12.0


def sirs_criteria(temp, heart_rate, resp_rate, paco2, wbc) -> list[Column]:
    """The four SIRS criteria; a NULL value makes its criterion unknown, which scores nothing."""
    temp, hr, rr, pf, wbc = (_col(c) for c in (temp, heart_rate, resp_rate, paco2, wbc))
    return [
        (temp > SIRS_TEMP_HIGH) | (temp < SIRS_TEMP_LOW),
        hr > SIRS_HEART_RATE,
        (rr > SIRS_RESP_RATE) | (pf < SIRS_PACO2),
        (wbc < SIRS_WBC_LOW) | (wbc > SIRS_WBC_HIGH),
    ]


def sirs_score(temp, heart_rate, resp_rate, paco2, wbc) -> Column:
    """Number of SIRS criteria met (0 to 4)."""
    return criteria_count(sirs_criteria(temp, heart_rate, resp_rate, paco2, wbc))
