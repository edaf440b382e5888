"""Typed scans of the clinical tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside a source directory.  Scans check the
stored schema against the declared one: a column of the declared type is read as it is, a column
that widens losslessly (int to bigint, float to double, timestamp to timestamp without zone) is cast,
and anything else fails the job instead of silently turning values into NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()

# Declared schemas of the clinical tables: ids are 64-bit, dictionary item ids 32-bit, times carry no
# zone.  Column order is the order of the declared table.
DECLARED: dict[str, list[tuple[str, T.DataType]]] = {
    "icustay_detail": [
        ("icustay_id", L),
        ("subject_id", L),
        ("hadm_id", L),
        ("icustay_intime", TS),
        ("icustay_outtime", TS),
        ("icustay_seq", I),
        ("icustay_first_service", S),
        ("icustay_los", D),
        ("icustay_age_group", S),
        ("gender", S),
        ("icustay_admit_age", D),
        ("sapsi_first", D),
        ("sofa_first", D),
        ("icustay_expire_flg", S),
    ],
    "icustay_days": [("icustay_id", L), ("seq", I), ("begintime", TS), ("endtime", TS)],
    "chartevents": [
        ("subject_id", L),
        ("icustay_id", L),
        ("itemid", I),
        ("charttime", TS),
        ("realtime", TS),
        ("value1", S),
        ("value1num", D),
        ("value1uom", S),
    ],
    "labevents": [
        ("subject_id", L),
        ("hadm_id", L),
        ("icustay_id", L),
        ("itemid", I),
        ("charttime", TS),
        ("value", S),
        ("valuenum", D),
        ("valueuom", S),
        ("flag", S),
    ],
    "d_chartitems": [("itemid", I), ("label", S), ("category", S)],
    "d_labitems": [("itemid", I), ("test_name", S), ("fluid", S), ("category", S)],
    "poe_order": [
        ("poe_id", L),
        ("subject_id", L),
        ("hadm_id", L),
        ("icustay_id", L),
        ("start_dt", TS),
        ("stop_dt", TS),
        ("medication", S),
        ("route", S),
        ("frequency", S),
        ("dose_val_rx", S),
    ],
    "icd9": [("subject_id", L), ("hadm_id", L), ("sequence", I), ("code", S), ("description", S)],
    "bmi_lines": [("source_file", S), ("line_no", L), ("line", S)],
}

# Lossless widenings accepted from storage.
_WIDENINGS = {
    (T.ByteType, T.IntegerType),
    (T.ShortType, T.IntegerType),
    (T.ByteType, T.LongType),
    (T.ShortType, T.LongType),
    (T.IntegerType, T.LongType),
    (T.FloatType, T.DoubleType),
    (T.IntegerType, T.DoubleType),
    (T.TimestampType, T.TimestampNTZType),
}


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def declared_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in DECLARED[name]])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and return it in declared column order.

    Missing columns or incompatible types raise :class:`SchemaMismatch`; extra stored columns are
    left out of the projection (and so pruned from the scan).
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    problems = []
    for col, want in DECLARED[name]:
        have = stored.get(col)
        if have is None:
            problems.append(f"{col}: missing")
        elif have == want:
            cols.append(F.col(col))
        elif (type(have), type(want)) in _WIDENINGS:
            cols.append(F.col(col).cast(want).alias(col))
        else:
            problems.append(f"{col}: stored {have.simpleString()}, declared {want.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*cols)


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan table ``name`` from the directory ``source`` under its declared schema."""
    return conform(spark.read.parquet(table_path(source, name)), name)


@dataclass
class ClinicalTables:
    """Lazy, typed access to the clinical tables of one source directory.

    Attribute access returns the typed DataFrame; nothing is read until an action runs, and Catalyst
    prunes unused columns and pushes filters into each Parquet scan.
    """

    spark: SparkSession
    source: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source, name)
        return self._cache[name]

    @property
    def stays(self) -> DataFrame:
        return self.table("icustay_detail")

    @property
    def days(self) -> DataFrame:
        return self.table("icustay_days")

    @property
    def chart(self) -> DataFrame:
        return self.table("chartevents")

    @property
    def labs(self) -> DataFrame:
        return self.table("labevents")

    @property
    def chart_items(self) -> DataFrame:
        return self.table("d_chartitems")

    @property
    def lab_items(self) -> DataFrame:
        return self.table("d_labitems")

    @property
    def orders(self) -> DataFrame:
        return self.table("poe_order")

    @property
    def icd9(self) -> DataFrame:
        return self.table("icd9")

    @property
    def bmi_lines(self) -> DataFrame:
        return self.table("bmi_lines")


def scan_chartevents_typed(spark: SparkSession, source: str) -> DataFrame:
    """Every bedside chart row under the declared schema, repeats and corrections included."""
    return read_table(spark, source, "chartevents")


# Reference SQL (DuckDB), used by the tests.
SCAN_CHARTEVENTS_TYPED_SQL = """
SELECT subject_id, icustay_id, itemid, charttime, realtime, value1, value1num, value1uom FROM chartevents
"""
