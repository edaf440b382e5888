"""Distances between times without zone don't depend on the session's or the process's zone."""

import datetime as dt

from pyspark.sql import functions as F

from bedside.functions.time import epoch_micros, minutes_between
from bedside.sources.bmi import parse_bmi_lines


def test_distance_across_a_daylight_saving_gap(spark):
    rows = [(dt.datetime(2150, 3, 8, 1, 30), dt.datetime(2150, 3, 8, 2, 30)), (None, None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = df.select(
            minutes_between("a", "b").alias("there"),
            minutes_between("b", "a").alias("back"),
            (epoch_micros("b") - epoch_micros("a")).alias("micros"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in out] == [(60, -60, 3_600_000_000), (None, None, None)]


def test_epoch_counts_from_1970(spark):
    df = spark.createDataFrame([(dt.datetime(1970, 1, 2),)], "t timestamp_ntz")
    assert df.select(epoch_micros(F.col("t"))).first()[0] == 86_400_000_000


def test_bmi_line_with_a_carriage_return_is_rejected(spark):
    # The lines are made up for this test.
    lines = spark.createDataFrame([("f", 1, "1,22.5\r"), ("f", 2, "2,22.5")], "source_file string, line_no long, line string")
    good = parse_bmi_lines(lines)
    good = good[0] if isinstance(good, tuple) else good
    assert [r["icustay_id"] for r in good.collect()] == [2]
