"""Helpers shared by the text operators: table scans, training samples, lineage cuts, text blocks."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.session import checkpoint_configured, ensure_checkpoint_dir


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of the id's decimal text, modulo ``modulus``: a split that every engine can repeat."""
    return F.crc32(F.col(column).cast("string")) % modulus


def learning_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, those whose key hashes lowest: bounded, and the same at every run.

    The hashes alone are sorted first, so that only chosen rows ever leave their tasks.
    """
    value = F.xxhash64(F.col(key))
    last = rows.select(value.alias("value")).orderBy("value").limit(limit).agg(F.max("value")).first()[0]
    return rows.where(value <= last).limit(limit)


def shared_folder(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``.

    Only a session without any, such as a test, gets a temporary one.
    """
    if checkpoint_configured(spark):
        return ensure_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return spark.sparkContext.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def text_blocks(texts: list[str], overlap: int, size: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points of ``texts`` with the index of each point's text, in blocks of bounded size.

    A text longer than a block goes on in the next one, which repeats its last ``overlap`` points, so
    that every window of ``overlap + 1`` points lies whole in exactly one block.  A line feed ends
    each text.
    """
    parts: list[str] = []
    owners: list[int] = []
    held = 0
    for i, text in enumerate(texts):
        start = 0
        while True:
            part = text[start : start + size]
            parts.append(part + "\n" if start + size >= len(text) else part)
            owners.append(i)
            held += len(part) + 1
            last = start + size >= len(text)
            if held >= size or (last and i == len(texts) - 1):
                points = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
                yield points, np.repeat(owners, [len(p) for p in parts])
                parts, owners, held = [], [], 0
            if last:
                break
            start += size - overlap
