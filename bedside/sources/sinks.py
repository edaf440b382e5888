"""Named-table sinks.

``replace_table`` stores a result under a name, replacing an earlier one.  The rows are first written whole
to a folder of their own, and one catalog change then points the table to it, so a write that fails or is
killed leaves the earlier table as it was, and readers always find a table.  (Only where the columns
change is the table dropped and made anew.)  The folder it pointed to before stays, for jobs that still read
it; ``replaced_folders`` lists these with the time of their replacement, for whoever keeps the warehouse to
remove once no job can be reading them.

``StagingArea`` stores intermediate results under run-unique names, refusing to overwrite a table that
already exists, and drops the tables it staged once the final result is safe.  Each staged table carries
its job, its run and the time until which that run claims it.  A run that is killed leaves tables behind;
the next successful run of the job drops those whose claim has ended, and never those of a run at work.

Tables lie in their database's folder in the cluster's warehouse (``spark.sql.warehouse.dir``) as
Parquet and are read back with ``spark.table``.  No files are ever removed but those of the run itself.
"""

from __future__ import annotations

import functools
import json
import re
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from bedside.session import new_run_id

#: Where the jobs of single steps store their results.
RESULTS_DATABASE = "clinical_results"

#: Table properties: what a table pointed to before, and who staged it until when.
REPLACED = "replaced.folders"
STAGED_JOB, STAGED_RUN, STAGED_UNTIL = "staged.job", "staged.run", "staged.until"

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(part: str) -> str:
    if not _NAME.match(part):
        raise ValueError(f"not a plain table or database name: {part!r}")
    return part


def qualified(name: str, database: str | None = None) -> str:
    """``database.name`` (or ``name``), after checking both are plain identifiers."""
    _check_name(name)
    return f"{_check_name(database)}.{name}" if database else name


def ensure_database(spark: SparkSession, database: str | None) -> None:
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check_name(database)}")


def _write(df: DataFrame, name: str, database: str | None) -> str:
    """Write ``df`` whole to a new folder of the database and return the folder."""
    spark = df.sparkSession
    home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    folder = f"{home.rstrip('/')}/{name}-{new_run_id()}"
    df.write.parquet(folder)
    return folder


def _details(spark: SparkSession, full: str) -> tuple[str, dict[str, str]]:
    """Folder and properties of a table."""
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").where("col_name = 'Location'").first()
    return location["data_type"], {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}


def _set_properties(spark: SparkSession, full: str, **values: str) -> None:
    listed = ", ".join(f"'{key}' = '{value}'" for key, value in values.items())
    spark.sql(f"ALTER TABLE {full} SET TBLPROPERTIES ({listed})")


def replace_table(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name``, replacing an earlier one; return the stored table."""
    spark = df.sparkSession
    ensure_database(spark, database)
    full = qualified(name, database)
    folder = _write(df, name, database)
    stored = spark.read.parquet(folder).schema
    if not spark.catalog.tableExists(full):
        return spark.catalog.createTable(full, path=folder, source="parquet", schema=stored)
    earlier, properties = _details(spark, full)
    if spark.table(full).schema == stored:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{folder}'")
    else:
        drop_table(spark, name, database)
        spark.catalog.createTable(full, path=folder, source="parquet", schema=stored)
    replaced = [*json.loads(properties.get(REPLACED, "[]")), [earlier, int(time.time())]]
    _set_properties(spark, full, **{REPLACED: json.dumps(replaced)})
    spark.catalog.refreshTable(full)
    return spark.table(full)


def replaced_folders(spark: SparkSession, name: str, database: str | None = None) -> list[tuple[str, int]]:
    """Folders that the table pointed to before, each with the second (Unix time) of its replacement."""
    _, properties = _details(spark, qualified(name, database))
    return [(folder, when) for folder, when in json.loads(properties.get(REPLACED, "[]"))]


def stage_table(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Store ``df`` as a new table ``name``; fail if a table of that name already exists."""
    spark = df.sparkSession
    ensure_database(spark, database)
    full = qualified(name, database)
    if spark.catalog.tableExists(full):
        raise AnalysisException(f"table {full} already exists")
    folder = _write(df, name, database)
    return spark.catalog.createTable(full, path=folder, source="parquet", schema=spark.read.parquet(folder).schema)


def drop_table(spark: SparkSession, name: str, database: str | None = None) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {qualified(name, database)}")


class StagingArea:
    """Intermediate tables of one job run.

    Each staged table is named ``<job>_<step>_<run id>``, so a rerun never collides with tables left
    behind by an interrupted run, and ``stage`` still refuses to overwrite an existing table.  Used as
    a context manager, the area drops every table it staged when the block ends, whether the job
    succeeded or failed, and after success also what killed runs of the job left.

    ``claim_hours`` is how long a run may work on one step: every ``stage`` renews the claim on all of the
    run's tables.
    """

    def __init__(self, spark: SparkSession, job: str, database: str | None = None, claim_hours: float = 24.0):
        self.spark = spark
        self.job = _check_name(job)
        self.database = database
        self.claim_hours = claim_hours
        self.run_id = new_run_id()
        self.staged: list[str] = []

    def name_for(self, step: str) -> str:
        return f"{self.job}_{_check_name(step)}_{self.run_id}"

    def stage(self, df: DataFrame, step: str) -> DataFrame:
        name = self.name_for(step)
        out = stage_table(df, name, self.database)
        self.staged.append(name)
        until = str(int(time.time() + self.claim_hours * 3600))
        claim = {STAGED_JOB: self.job, STAGED_RUN: self.run_id, STAGED_UNTIL: until}
        for table in self.staged:
            _set_properties(self.spark, qualified(table, self.database), **claim)
        return out

    def drop_all(self) -> None:
        """Drop this run's tables and remove their files."""
        while self.staged:
            name = self.staged.pop()
            folder, _ = _details(self.spark, qualified(name, self.database))
            drop_table(self.spark, name, self.database)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def drop_leftovers(self) -> list[str]:
        """Drop tables that earlier runs of this job staged and no longer claim; return their names."""
        dropped = []
        for table in self.spark.catalog.listTables(self.database or self.spark.catalog.currentDatabase()):
            if table.name.startswith(f"{self.job}_") and not table.isTemporary and table.name not in self.staged:
                _, properties = _details(self.spark, qualified(table.name, self.database))
                if properties.get(STAGED_JOB) == self.job and int(properties[STAGED_UNTIL]) <= time.time():
                    drop_table(self.spark, table.name, self.database)
                    dropped.append(table.name)
        return dropped

    def __enter__(self) -> "StagingArea":
        return self

    def __exit__(self, failure, *_) -> None:
        self.drop_all()
        if failure is None:
            self.drop_leftovers()


def storable(name: str):
    """Let a ``run_*(spark, source)`` job store its result as table ``name`` in ``database``, replacing
    an earlier one, and return the stored table.  With ``database=None`` nothing is stored and the
    lazy result is returned."""

    def wrap(fn):
        @functools.wraps(fn)
        def run(spark, source, database: str | None = RESULTS_DATABASE):
            df = fn(spark, source)
            return df if database is None else replace_table(df, name, database)

        return run

    return wrap
