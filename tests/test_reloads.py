"""Files that were loaded more than once: their lines count once, and only theirs are shuffled."""

from __future__ import annotations

import pytest

from tests.test_plans import plan_of
from vectorlab.sources import lines as src

SCHEMA = "file_path string, line_no long, line string"


@pytest.fixture
def loaded(spark, tmp_path):
    def write(rows):
        spark.createDataFrame(rows, SCHEMA).repartition(12).write.parquet(f"{tmp_path}/lines")
        return spark.read.parquet(f"{tmp_path}/lines")

    # As with a large table, more tasks read the lines than there are cores.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    yield write
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def file_lines(name, numbers):
    return [(name, n, f"{name} {n}") for n in numbers]


ONCE = file_lines("a", range(70_000)) + file_lines("b", [0, 5, 32_768, 32_769, 10**12]) + file_lines("c", [7])


def test_lines_of_files_loaded_once_are_not_shuffled(loaded):
    df = loaded(ONCE)
    kept = src.distinct_lines(df)
    assert "Exchange" not in plan_of(kept)
    assert kept.count() == len(ONCE)


@pytest.mark.parametrize("most", [10_000, 1])
def test_reloaded_lines_count_once(loaded, monkeypatch, most):
    monkeypatch.setattr(src, "MAX_RELOADED_FILES", most)
    # One file came again whole, one in part, and one has no line numbers.
    df = loaded(ONCE + file_lines("d", range(50)) * 3 + file_lines("b", [32_769]) + [("e", None, "x")] * 2)
    assert {r["file_path"] for r in src.reloaded_files(df).collect()} == {"b", "d", "e"}
    kept = src.distinct_lines(df)
    assert sorted(map(tuple, kept.where("line_no is not null").collect())) == sorted(ONCE + file_lines("d", range(50)))
    assert kept.where("line_no is null").count() == 1
    if most > 1:
        once, again = plan_of(kept).split("Union")[1].split("FileScan")[:2]
        assert "Exchange" not in once and "Exchange" in again


def test_small_tables_are_spread_over_all_cores(spark):
    df = spark.createDataFrame(file_lines("a", [1, 1, 2]), SCHEMA).coalesce(2)
    kept = src.distinct_lines(df)
    assert "Exchange" in plan_of(kept) and kept.count() == 2
