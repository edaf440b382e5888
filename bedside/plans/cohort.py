"""The study cohort: first ICU stays of adult medical patients lasting at least 72 hours who
received lactulose at an accepted dosing frequency (lactulose marks cirrhosis in this study; no
diagnosis code is consulted, and stays shorter than 72 hours -- including early deaths -- are
excluded by design)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside import concepts as C
from bedside.sources.tables import ClinicalTables
from bedside.sources.sinks import storable


def lactulose_mention(orders: DataFrame, text: str = C.COHORT_MEDICATION_TEXT) -> Column:
    """The order's medication, lower-cased, contains ``text`` (NULL medication never matches)."""
    return F.coalesce(F.lower(F.col("medication")).contains(text.lower()), F.lit(False))


def accepted_frequency(frequencies: Sequence[str] = C.ACCEPTED_FREQUENCIES) -> Column:
    """The order's frequency is exactly one of the accepted values (NULL is not accepted)."""
    return F.coalesce(F.col("frequency").isin(list(frequencies)), F.lit(False))


def qualifying_order_stays(orders: DataFrame, frequencies: Sequence[str] = C.ACCEPTED_FREQUENCIES) -> DataFrame:
    """Stays with at least one lactulose order at an accepted frequency (one row per stay).

    The bare predicates (a NULL fails a filter) let the frequency list reach the Parquet scan.
    """
    return (
        orders.where(F.col("icustay_id").isNotNull())
        .where(F.col("frequency").isin(list(frequencies)))
        .where(F.lower(F.col("medication")).contains(C.COHORT_MEDICATION_TEXT))
        .select("icustay_id")
        .distinct()
    )


def _stay_criteria(
    service: str = C.COHORT_SERVICE,
    min_los: float = C.COHORT_MIN_LOS_MINUTES,
    age_group: str = C.COHORT_AGE_GROUP,
    as_flags: bool = True,
) -> list[tuple[str, Column]]:
    """Stay-level criteria in the order they are applied; an unknown value fails its test.

    As filters the bare predicates are returned (so they reach the Parquet scan); as flags they are
    made two-valued.
    """
    crit = [
        ("first ICU stay of the patient", F.col("icustay_seq") == 1),
        (f"first service exactly {service}", F.col("icustay_first_service") == F.lit(service)),
        (f"length of stay at least {int(min_los)} minutes", F.col("icustay_los") >= F.lit(float(min_los))),
        (f"age group '{age_group}' in any case", F.lower(F.col("icustay_age_group")) == F.lit(age_group)),
    ]
    if not as_flags:
        return crit
    return [(name, F.coalesce(c, F.lit(False))) for name, c in crit]


def eligible_stays(stays: DataFrame) -> DataFrame:
    """Stays that meet the cohort's criteria on the stay itself, whatever was ordered."""
    for _, cond in _stay_criteria(as_flags=False):
        stays = stays.where(cond)
    return stays


def cirrhosis_cohort(stays: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per cohort stay: ``icustay_id``."""
    return eligible_stays(stays).select("icustay_id").join(qualifying_order_stays(orders), "icustay_id", "left_semi")


def cohort_attrition(stays: DataFrame, orders: DataFrame) -> DataFrame:
    """Stays remaining after each cohort criterion, applied cumulatively (step 0 = all stays).

    One pass over the stays: each stay carries a flag per cumulative step (the order criterion comes
    from a left join with the qualifying-order stays), and a single aggregate counts the flags.
    """
    crit = _stay_criteria()
    has_order = qualifying_order_stays(orders).withColumn("_has_order", F.lit(True))
    flagged = stays.select("icustay_id", *[c.alias(f"_c{i}") for i, (_, c) in enumerate(crit)]).join(
        has_order, "icustay_id", "left"
    )
    names = ["all ICU stays"] + [n for n, _ in crit] + ["lactulose order at an accepted frequency"]
    cumulative = [F.lit(True)]
    acc = F.lit(True)
    for i in range(len(crit)):
        acc = acc & F.col(f"_c{i}")
        cumulative.append(acc)
    cumulative.append(acc & F.coalesce(F.col("_has_order"), F.lit(False)))
    counts = flagged.where(F.col("icustay_id").isNotNull()).agg(
        *[F.count(F.when(c, F.col("icustay_id"))).alias(f"n{i}") for i, c in enumerate(cumulative)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("step"), F.lit(n).alias("criterion"), F.col(f"n{i}").alias("n_stays"))
            for i, n in enumerate(names)
        ]
    )
    return counts.select(F.inline(rows)).select(
        F.col("step").cast("int"), "criterion", F.col("n_stays").cast("long")
    )


def lactulose_order_frequencies(orders: DataFrame) -> DataFrame:
    """Lactulose orders counted by raw frequency text, with whether the cohort accepts the value."""
    lact = orders.where(lactulose_mention(orders))
    return lact.groupBy("frequency").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("icustay_id").alias("n_stays"),
    ).select(
        "frequency",
        accepted_frequency().alias("accepted"),
        F.col("n_orders").cast("long"),
        F.col("n_stays").cast("long"),
    )


@storable("cirrhosis_cohort")
def run_cirrhosis_cohort(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return cirrhosis_cohort(t.stays, t.orders)


def run_cohort_attrition(spark: SparkSession, source: str) -> DataFrame:
    t = ClinicalTables(spark, source)
    return cohort_attrition(t.stays, t.orders)


def run_lactulose_order_frequencies(spark: SparkSession, source: str) -> DataFrame:
    return lactulose_order_frequencies(ClinicalTables(spark, source).orders)


# Reference SQL (DuckDB, tables as views under their names), used by the tests.
_FREQ_LIST = ", ".join("'" + f + "'" for f in C.ACCEPTED_FREQUENCIES)


LACTULOSE_ORDER_FREQUENCIES_SQL = f"""
SELECT frequency,
       coalesce(frequency IN ({_FREQ_LIST}), false) AS accepted,
       count(*) AS n_orders,
       count(DISTINCT icustay_id) AS n_stays
FROM poe_order
WHERE contains(lower(medication), 'lactulose')
GROUP BY frequency
"""
