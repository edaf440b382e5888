"""Body-mass-index files: raw comma-separated lines parsed into typed ``(icustay_id, bmi)`` rows.

A line is valid when it splits on ``,`` into exactly two fields and, after spaces and tabs are
removed at both ends of each field, the first is an optionally signed decimal integer that fits in
64 bits and the second is empty (NULL BMI) or a decimal number.  Headers, quoted fields, other
separators, ``n/a``, empty lines and lines with one or three fields are set aside with a reason.
Nothing is deduplicated: a repeated id gives repeated rows.

The input is a DataFrame of lines ``(source_file, line_no, line)``; :func:`read_bmi_text` builds one
from text files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.sources.sinks import RESULTS_DATABASE, replace_table
from bedside.sources.tables import ClinicalTables

_ID = r"^[+-]?[0-9]+\z"
_NUMBER = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _strip_blanks(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", "")


def _classified(lines: DataFrame) -> DataFrame:
    fields = F.split(F.col("line"), ",", -1)
    id_text = _strip_blanks(F.get(fields, 0))
    bmi_text = _strip_blanks(F.get(fields, 1))
    n = F.size(fields)
    parsed_id = F.when(F.regexp_like(id_text, F.lit(_ID)), F.expr("try_cast(_id_text AS BIGINT)"))
    reason = (
        F.when(F.col("line").isNull(), F.lit("missing line"))
        .when(F.length(F.regexp_replace(F.col("line"), r"[ \t]", "")) == 0, F.lit("empty line"))
        .when(n != 2, F.concat(F.lit("expected 2 comma-separated fields, found "), n.cast("string")))
        .when(~F.regexp_like(F.col("_id_text"), F.lit(_ID)), F.lit("stay id is not an integer"))
        .when(F.col("_id").isNull(), F.lit("stay id does not fit 64 bits"))
        .when((F.length(F.col("_bmi_text")) > 0) & ~F.regexp_like(F.col("_bmi_text"), F.lit(_NUMBER)), F.lit("BMI is not a number"))
    )
    return (
        lines.withColumn("_id_text", id_text)
        .withColumn("_bmi_text", bmi_text)
        .withColumn("_id", parsed_id)
        .withColumn("reason", reason)
    )


def parse_bmi_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split BMI lines into ``(valid rows, rejected lines)``.

    Valid: ``icustay_id bigint, bmi double``.  Rejected: ``source_file, line_no, line, reason``.
    Every input line lands in exactly one of the two.
    """
    c = _classified(lines)
    valid = c.where(F.col("reason").isNull()).select(
        F.col("_id").alias("icustay_id"),
        F.when(F.length(F.col("_bmi_text")) > 0, F.col("_bmi_text").cast("double")).alias("bmi"),
    )
    rejected = c.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")
    return valid, rejected


def bmi_load(lines: DataFrame) -> DataFrame:
    return parse_bmi_lines(lines)[0]


def bmi_rejected_lines(lines: DataFrame) -> DataFrame:
    return parse_bmi_lines(lines)[1]


def read_bmi_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of BMI text files as ``(source_file, line_no, line)``.

    Each file is read whole by one task (``wholetext``) so line numbers are exact; BMI files are
    small per-site exports, and many files still spread over many tasks.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("source_file"), F.col("value")
    )
    lines = files.select(
        "source_file", F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n", -1))
    )
    return lines.select("source_file", (F.col("pos") + 1).cast("long").alias("line_no"), F.col("col").alias("line"))


BMI_SCHEMA = "icustay_id bigint, bmi double"


def load_bmi_csv(spark: SparkSession, path: str) -> DataFrame:
    """Strict load of BMI files: no header, no quoting, an empty field is NULL, and any malformed
    line fails the job (``FAILFAST``).  Use :func:`parse_bmi_lines` to set bad lines aside instead."""
    return (
        spark.read.schema(BMI_SCHEMA)
        .option("header", False)
        .option("nullValue", "")
        .option("quote", "\u0000")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(path)
    )


def run_bmi_load(spark: SparkSession, source: str, database: str | None = RESULTS_DATABASE) -> DataFrame:
    """Parsed BMI rows, stored as ``bmi``, with malformed lines in ``bmi_rejected_lines`` (both replacing
    earlier tables).  With ``database=None`` nothing is stored."""
    valid, rejected = parse_bmi_lines(ClinicalTables(spark, source).bmi_lines)
    if database is None:
        return valid
    replace_table(rejected, "bmi_rejected_lines", database)
    return replace_table(valid, "bmi", database)


def run_bmi_rejected_lines(spark: SparkSession, source: str) -> DataFrame:
    return bmi_rejected_lines(ClinicalTables(spark, source).bmi_lines)


# Reference SQL (DuckDB), used by the tests.  The reasons mirror the classification order above.
_BMI_CLASSIFIED_SQL = r"""
WITH p AS (
  SELECT source_file, line_no, line, string_split(line, ',') AS f FROM bmi_lines),
q AS (
  SELECT *, len(f) AS n,
         regexp_replace(f[1], '^[ \t]+|[ \t]+$', '', 'g') AS id_t,
         regexp_replace(coalesce(f[2], ''), '^[ \t]+|[ \t]+$', '', 'g') AS bmi_t
  FROM p)
SELECT source_file, line_no, line, id_t, bmi_t,
  CASE
    WHEN length(regexp_replace(line, '[ \t]', '', 'g')) = 0 THEN 'empty line'
    WHEN n <> 2 THEN 'expected 2 comma-separated fields, found ' || CAST(n AS VARCHAR)
    WHEN NOT regexp_full_match(id_t, '[+-]?[0-9]+') THEN 'stay id is not an integer'
    WHEN TRY_CAST(id_t AS BIGINT) IS NULL THEN 'stay id does not fit 64 bits'
    WHEN length(bmi_t) > 0 AND NOT regexp_full_match(bmi_t, '([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN 'BMI is not a number'
  END AS reason
FROM q
"""

BMI_LOAD_SQL = f"""
SELECT CAST(id_t AS BIGINT) AS icustay_id, CASE WHEN length(bmi_t) > 0 THEN CAST(bmi_t AS DOUBLE) END AS bmi
FROM ({_BMI_CLASSIFIED_SQL}) c WHERE reason IS NULL
"""

BMI_REJECTED_LINES_SQL = f"""
SELECT source_file, line_no, line, reason FROM ({_BMI_CLASSIFIED_SQL}) c WHERE reason IS NOT NULL
"""
