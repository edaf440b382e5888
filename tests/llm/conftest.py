import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    os.environ["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="text-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, repeated and very long texts, and columns named like results; all made up."""
    rows = [
        (1, None), (2, ""), (3, " \n\t"), (4, "one two three"), (4, "one two three"), (5, "ONE two three"),
        (6, "word " * 50_000), (7, "a  b\n\n  c "), (8, "\U0001f600 日本 é"), (None, "no id"),
    ]
    return spark.createDataFrame([(*r, 9.0, "x") for r in rows], "doc_id long, text string, score double, found string")
