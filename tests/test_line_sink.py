"""Arriving lines are written once, and the tables they go to are searched without extra jobs."""

from __future__ import annotations

from vectorlab.session import new_work_dir
from vectorlab.streaming import points
from vectorlab.streaming.common import LINE_KEY, OncePerKeySink, file_date, file_dates

DAY_1, DAY_2 = "p/dt=2026-03-01/a.txt", "p/dt=2026-03-02/a.txt"


def test_rows_with_known_dates_are_not_read_to_find_written_lines(spark):
    keys = lambda *rows: spark.createDataFrame(rows, "file_path string, line_no long")
    sink = OncePerKeySink(spark, new_work_dir(spark, "test-sink"), LINE_KEY)
    sink.write(keys((DAY_1, 0), (DAY_2, 0), ("undated.txt", 0), (None, 0)), 0)
    sink.write(keys((DAY_1, 1)), 1)
    rows = keys((DAY_1, 0), (DAY_1, 1), (DAY_1, 2), ("undated.txt", 0), (None, 0)).withColumn("file_date", file_date())
    dates = file_dates(rows)
    spark.sparkContext.setJobGroup("find-written", "find written lines")
    fresh = sink.fresh(rows, 1, dates)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("find-written")
    spark.sparkContext.setJobGroup("tests", "tests")
    assert list(jobs) == []
    # What the same batch wrote before a stop counts as new, and so does a line without a path.
    found = [(r.file_path, r.line_no) for r in fresh.collect()]
    assert sorted(found, key=str) == sorted([(DAY_1, 1), (DAY_1, 2), (None, 0)], key=str)


def test_lines_that_arrive_again_are_written_once(spark):
    # The lines, some of them unreadable, are made up for the test.
    first = [("a", DAY_1, 0, "1 2"), ("a", DAY_1, 1, "x"), ("a", DAY_1, 2, " "), ("a", DAY_1, 3, None)]
    again = [("a", DAY_1, 0, "1 2"), ("a", DAY_1, 1, "x"), ("a", DAY_2, 0, "3"), ("a", DAY_2, 0, "3"), ("a", DAY_2, 1, "1,5")]
    root = new_work_dir(spark, "test-ingest")
    for rows in (first, again):
        lines = spark.createDataFrame([(*r, None) for r in rows], points.POINT_LINE_SCHEMA)
        lines.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = spark.readStream.schema(points.POINT_LINE_SCHEMA).parquet(f"{root}/landing")
        written = points.incremental_point_ingest(stream, f"{root}/points", f"{root}/quarantine", f"{root}/checkpoint")
    assert sorted((r.file_path, r.line_no, r.features, r.dim) for r in written.collect()) == [
        (DAY_1, 0, [1.0, 2.0], 2),
        (DAY_2, 0, [3.0], 1),
    ]
    bad = spark.read.parquet(f"{root}/quarantine").select("file_path", "line_no", "line", "reason").collect()
    assert sorted(map(tuple, bad)) == [
        (DAY_1, 1, "x", "bad_token"),
        (DAY_1, 3, None, "null"),
        (DAY_2, 1, "1,5", "bad_token"),
    ]
