"""Parsing text lines into vectors, profiling vectors, and printing doubles."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from vectorlab.operators.aggregates import profile_vectors
from vectorlab.sources.lines import read_text_lines, with_parsed

# Made-up lines for the test, including deliberately corrupted ones.
CASES = [
    ("1 2", "ok", [1.0, 2.0]),
    ("1 2 ", "ok", [1.0, 2.0]),
    ("-1.5e2 .5", "ok", [-150.0, 0.5]),
    (" 1 2", "ok", [1.0, 2.0]),
    ("1  2", "ok", [1.0, 2.0]),
    ("1\t2", "ok", [1.0, 2.0]),
    ("1 2\r", "ok", [1.0, 2.0]),
    ("+1 1. 1E5", "ok", [1.0, 1.0, 100000.0]),
    ("", "blank", None),
    (" \t\r\n", "blank", None),
    (None, "null", None),
    ("1 x", "invalid", None),
    ("1,2", "invalid", None),
    ("NaN 1", "invalid", None),
    ("Infinity", "invalid", None),
    ("1e400", "invalid", None),
    ("\ufeff1 2", "invalid", None),
    ("1\u00a02", "invalid", None),
    ("\u22121", "invalid", None),
    ("\uff11", "invalid", None),
    ("x0 x1", "invalid", None),
    ("1\r 2", "invalid", None),
    ("1\n 2", "invalid", None),
    ("1 2\u0085", "invalid", None),
    ("1 2\u2028", "invalid", None),
]


def test_parse_rules(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, line string")
    got = {r["i"]: r for r in with_parsed(df).collect()}
    for i, (line, status, values) in enumerate(CASES):
        assert got[i]["status"] == status, line
        assert got[i]["features"] == values, line


def test_profile_vectors(spark):
    df = spark.createDataFrame(
        [([1.0, 2.0],), ([1.0, 2.0, 3.0],), ([math.nan, 1.0],), (None,), ([],)],
        "features array<double>",
    )
    row = profile_vectors(df).first()
    assert (row["n_rows"], row["min_dim"], row["max_dim"], row["n_invalid"]) == (5, 0, 3, 3)


def test_read_text_lines_numbers_lines_per_file(spark, tmp_path):
    a = tmp_path / "a.txt"
    b = tmp_path / "b.txt"
    a.write_text("1 2\n3 4\n\n5 6\n")
    b.write_text("7 8\n")
    got = read_text_lines(spark, str(tmp_path)).select(
        F.regexp_extract("file_path", r"([ab])\.txt$", 1).alias("f"), "line_no", "line"
    ).orderBy("f", "line_no").collect()
    assert [(r["f"], r["line_no"], r["line"]) for r in got] == [
        ("a", 0, "1 2"), ("a", 1, "3 4"), ("a", 2, ""), ("a", 3, "5 6"), ("b", 0, "7 8"),
    ]


def test_read_text_lines_across_file_blocks(spark, tmp_path):
    path = tmp_path / "big.txt"
    path.write_text("".join(f"{i} {i * 0.5}\n" for i in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, str(path))
        assert df.rdd.getNumPartitions() > 1
        got = df.select("line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["line_no"], r["line"]) for r in got) == [(i, f"{i} {i * 0.5}") for i in range(5000)]


def test_read_files_and_parse_modes(spark, tmp_path):
    from vectorlab.sources.lines import parse_vectors, read_center_file, read_vector_file

    points = tmp_path / "points"
    points.mkdir()
    (points / "a.txt").write_text("1 2\n\n3 4\nx 5\n")
    seeds = tmp_path / "seeds.txt"
    seeds.write_text("0 0\n\n5 5\n")
    got = sorted((r["line_no"], r["features"]) for r in read_vector_file(spark, str(points)).collect())
    assert got == [(0, [1.0, 2.0]), (2, [3.0, 4.0])]
    centers = sorted((r["cluster_id"], r["center"]) for r in read_center_file(spark, str(seeds)).collect())
    assert centers == [(0, [0.0, 0.0]), (1, [5.0, 5.0])]
    df = spark.createDataFrame([("1 2",), ("",), ("x",)], "line string")
    assert parse_vectors(df, on_error="keep").count() == 3
    assert parse_vectors(df, on_error="drop").count() == 1
    with pytest.raises(Exception):
        parse_vectors(df, on_error="fail").collect()
    assert parse_vectors(df.limit(2), on_error="fail").count() == 1
