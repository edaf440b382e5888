"""Streaming jobs end equal to the batch jobs, also when readings arrive late (rows made up here)."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from bedside.plans import meld, sirs
from bedside.sources.tables import declared_schema
from bedside.streaming import jobs

T0 = dt.datetime(2150, 1, 1, 8, 0)


def h(x):
    return T0 + dt.timedelta(hours=x)


def land(spark, folder, batches, table):
    for rows in batches:
        spark.createDataFrame(rows, declared_schema(table)).coalesce(1).write.mode("append").parquet(folder)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_sirs_stream_replaces_alert_when_late_reading_arrives(spark):
    root = tempfile.mkdtemp(prefix="sirs-stream-")
    items = spark.createDataFrame(
        [(1, "Heart Rate", "v"), (2, "WBC", "l"), (4, "Resp Rate", "v"), (5, "Temperature C", "v"), (6, "Arterial PaCO2", "a")],
        declared_schema("d_chartitems"),
    )

    def chart(stay, item, t, rec, v):
        return (1, stay, item, h(t), h(rec), None, v, "u")

    first = [chart(1, 1, 10, 10, 120.0), chart(1, 5, 12, 12, 39.0), chart(None, 1, 3, 3, 130.0), chart(2, 1, 0, 0, 95.0)]
    # Recorded 30 h late: a nearer, normal temperature that removes stay 1's alert.
    late = [chart(1, 5, 10, 40, 37.0), chart(2, 2, 1, 1, 20.0)]
    land(spark, f"{root}/landing", [first, late], "chartevents")
    stream = spark.readStream.schema(declared_schema("chartevents")).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
    jobs.start_sirs_stream(stream, items, f"{root}/store", f"{root}/ckpt").awaitTermination()
    whole = spark.read.parquet(f"{root}/landing")
    assert rows_of(jobs.read_sirs(spark, f"{root}/store")) == rows_of(sirs.sirs(whole, items))
    assert jobs.read_sirs(spark, f"{root}/store").where(F.col("icustay_id") == 1).count() == 0


def test_meld_stream_resumes_without_repeating_input(spark):
    root = tempfile.mkdtemp(prefix="meld-stream-")

    def lab(stay, item, t, v):
        return (1, 1, stay, item, h(t), None, v, "u", None)

    b1 = [lab(1, 50090, 0, 1.0), lab(1, 50170, 1, 2.0)]
    b2 = [lab(1, 50399, -2, 1.5), lab(1, 50170, -1, 3.0), lab(2, 50090, 5, 0.0), lab(2, 50170, 5, 1.0), lab(2, 50399, 5, 1.0)]
    b3 = [lab(1, 50090, 30, 2.0), lab(1, 50399, 31, 1.0), lab(1, 50170, 29, 1.0)]
    land(spark, f"{root}/landing", [b1, b2], "labevents")
    schema = declared_schema("labevents")

    def run():
        s = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
        jobs.start_meld_stream(s, f"{root}/store", f"{root}/ckpt").awaitTermination()

    run()
    land(spark, f"{root}/landing", [b3], "labevents")
    run()  # resumes from the checkpoint: only the new file is read
    whole = spark.read.parquet(f"{root}/landing")
    assert rows_of(jobs.read_meld(spark, f"{root}/store")) == rows_of(meld.meld_series(whole))
    assert os.path.isdir(f"{root}/ckpt")


def test_history_replay_rewrites_the_same_partitions(spark, tmp_path):
    from bedside.streaming.incremental import append_history, bucket_of, day_of, read_history

    # Made-up lab rows: two stays over two days, one row repeated on purpose.
    rows = spark.createDataFrame(
        [(1, "2150-01-01 10:00:00", 1.0), (1, "2150-01-02 10:00:00", 2.0), (2, "2150-01-01 11:00:00", 3.0),
         (2, "2150-01-01 11:00:00", 3.0)],
        "icustay_id long, t string, v double",
    ).select("icustay_id", F.col("t").cast("timestamp_ntz").alias("charttime"), "v")
    rows = rows.withColumn("_bucket", bucket_of("icustay_id", 4)).withColumn("_day", day_of("charttime"))
    path = str(tmp_path / "history")
    append_history(rows, 0, path, ["_bucket", "_day"])
    append_history(rows, 0, path, ["_bucket", "_day"])  # the same batch again, as after a failure
    append_history(rows.limit(1), 1, path, ["_bucket", "_day"])
    history = read_history(spark, path, rows)
    assert history.count() == 5
    assert history.schema == rows.schema
    assert any(p.name.startswith("_bucket=") for p in (tmp_path / "history").iterdir())


def files_under(folder):
    return [os.path.join(top, name) for top, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]


def test_meld_over_months_is_kept_in_few_files(spark, tmp_path):
    # Made-up results: ten stays, each with one set of results on each of 100 days.
    rows = [(s, s, s, item, h(24 * day), None, 1.5, "u", None) for s in range(10) for day in range(100) for item in (50090, 50170, 50399)]
    labs = spark.createDataFrame(rows, declared_schema("labevents"))
    jobs.meld_batch_handler(str(tmp_path))(labs, 0)
    assert rows_of(jobs.read_meld(spark, str(tmp_path))) == rows_of(meld.meld_series(labs))
    assert len(files_under(tmp_path)) <= 20


def test_sirs_alerts_over_months_are_kept_in_few_files(spark, tmp_path):
    # Made-up readings: ten stays, each with a fast heart rate and a fever on each of 100 days.
    items = spark.createDataFrame([(1, "Heart Rate", "v"), (5, "Temperature C", "v")], declared_schema("d_chartitems"))
    rows = [(s, s, item, h(24 * day), h(24 * day), None, value, "u") for s in range(10) for day in range(100) for item, value in ((1, 120.0), (5, 39.0))]
    chart = spark.createDataFrame(rows, declared_schema("chartevents"))
    jobs.sirs_batch_handler(str(tmp_path), items)(chart, 0)
    assert jobs.read_sirs(spark, str(tmp_path)).count() == sirs.sirs(chart, items).count() == 1000
    assert len(files_under(tmp_path)) <= 20


def test_alert_batches_need_the_dictionary_only_once(spark, tmp_path, monkeypatch):
    # Made-up readings: a fast heart rate and a high temperature at the same time.
    at = dt.datetime(2150, 1, 1)
    items = spark.createDataFrame([(1, "Heart Rate", "v"), (2, "Temperature C", "v")], declared_schema("d_chartitems"))
    rows = [(1, 1, item, at, at, None, value, "u") for item, value in ((1, 120.0), (2, 39.5))]
    handle = jobs.sirs_batch_handler(str(tmp_path), items)
    monkeypatch.setattr(sirs.ItemIndex, "resolve", None)
    handle(spark.createDataFrame(rows, declared_schema("chartevents")), 0)
    assert [(r["hrvalue"], r["tempvalue"], r["score"]) for r in jobs.read_sirs(spark, str(tmp_path)).collect()] == [(120.0, 39.5, 2)]
