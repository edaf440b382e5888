"""Checks of the raw tables against stays and dictionaries before a study, with a quarantine for bad rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.session import deal
from bedside.sources.sinks import replace_table
from bedside.sources.tables import ClinicalTables

QUARANTINE_DATABASE = "quarantine"
#: Rows failing these belong to no known stay, patient or item and are set aside.
QUARANTINED = ("unknown_stay", "wrong_patient", "unknown_item")


def failed_rules(rows: DataFrame, stays: DataFrame, items: DataFrame | None) -> tuple[DataFrame, dict[str, Column]]:
    """``rows`` with what is known of their stay and item, and for each rule whether a row fails it."""
    known = stays.select(F.col("icustay_id").alias("_stay"), F.col("subject_id").alias("_patient"))
    joined = rows.join(known, F.col("icustay_id") == F.col("_stay"), "left")
    rules = {"unknown_stay": F.col("icustay_id").isNotNull() & F.col("_stay").isNull()}
    if "subject_id" in rows.columns:
        rules["no_stay"] = F.col("icustay_id").isNull()
        rules["wrong_patient"] = F.col("_stay").isNotNull() & ~F.col("subject_id").eqNullSafe(F.col("_patient"))
    if items is not None:
        known_items = items.select(F.col("itemid").alias("_item")).distinct()
        joined = joined.join(known_items, F.col("itemid") == F.col("_item"), "left")
        rules["unknown_item"] = F.col("_item").isNull()
    return joined, rules


def quarantined_rows(rows: DataFrame, stays: DataFrame, items: DataFrame | None, table: str) -> DataFrame:
    """The rows to set aside, once per rule they fail, after the columns ``table_name`` and ``rule``."""
    joined, rules = failed_rules(rows, stays, items)
    failed = F.array_compact(F.array(*[F.when(rules[name], F.lit(name)) for name in QUARANTINED if name in rules]))
    return joined.select(F.lit(table).alias("table_name"), F.explode(failed).alias("rule"), *rows.columns)


def _counts(table: str, counted: DataFrame, rules: list[str]) -> DataFrame:
    """One row per rule from one row of counts."""
    results = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col("n_rows"), F.col(rule).alias("n_failed")) for rule in rules])
    return counted.select(F.lit(table).alias("table_name"), F.inline(results))


def repeated_rows(rows: DataFrame, table: str) -> DataFrame:
    """Rows beyond the first of each set that is equal in every column."""
    # Equal rows are equal in these columns too; a double could be 0.0 in one row and -0.0 in the other.
    keys = [name for name, kind in rows.dtypes if kind != "double"]
    sets = deal(rows, *keys).groupBy(*rows.columns).agg(F.count("*").alias("n"))
    total = F.coalesce(F.sum("n"), F.lit(0))
    return _counts(table, sets.agg(total.alias("n_rows"), (total - F.count("*")).alias("repeated")), ["repeated"])


def source_integrity_check(t: ClinicalTables, database: str | None = QUARANTINE_DATABASE) -> DataFrame:
    """Rows and failing rows per table and rule, also where nothing fails.

    Rows of no known stay, patient or item are stored in ``database``, one table for each source table.
    """
    sources = {
        "chartevents": (t.chart, t.chart_items), "labevents": (t.labs, t.lab_items),
        "poe_order": (t.orders, None), "icustay_days": (t.days, None),
    }
    results = [repeated_rows(rows, name) for name, rows in
               {"chartevents": t.chart, "labevents": t.labs, "poe_order": t.orders, "icd9": t.icd9}.items()]
    for table, (rows, items) in sources.items():
        joined, rules = failed_rules(rows, t.stays, items)
        counts = [F.count_if(failed).alias(rule) for rule, failed in rules.items()]
        results.append(_counts(table, joined.agg(F.count("*").alias("n_rows"), *counts), list(rules)))
        if database is not None:
            replace_table(quarantined_rows(rows, t.stays, items, table), f"bad_{table}", database)
    return reduce(DataFrame.unionByName, results)


def run_source_integrity_check(spark: SparkSession, source: str) -> DataFrame:
    return source_integrity_check(ClinicalTables(spark, source))
