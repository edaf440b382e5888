"""Session helpers: recommended settings and the shared folders a job may write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  Adaptive execution re-plans joins at runtime, coalesces small
# shuffle partitions and splits skewed join partitions (one stay can hold a large share of rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


#: Rows that one task sorts or groups, on average.
ROWS_PER_TASK = 250_000


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints and lineage cuts live there.  The library never invents a folder of its
    own: a cluster must name one that every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")


def checkpoint_configured(spark: SparkSession) -> bool:
    """Whether the session names a shared checkpoint folder."""
    return bool(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register ``spark.checkpoint.dir`` with the SparkContext so ``DataFrame.checkpoint`` works."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def computed_once(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the shared checkpoint folder, for jobs that use it several times.

    A session without such a folder computes it anew at each use.
    """
    if not checkpoint_configured(df.sparkSession):
        return df
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def deal(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Partition ``df`` by ``keys`` among so many tasks that each gets about ``ROWS_PER_TASK`` rows.

    What a task sorts or groups then takes the same memory however large the table grows.  ``rows`` is the number
    of rows, where it is known or cheaper to count elsewhere.  Few rows are left to the session's settings.
    """
    tasks = -(-(df.count() if rows is None else rows) // ROWS_PER_TASK)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)


def new_run_id() -> str:
    """A short unique id for one run of a job (used to name its staged tables and checkpoints)."""
    return uuid.uuid4().hex[:12]
