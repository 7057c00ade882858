"""Dataset profiles over small tables with missing names, copies and datasets listed on one side only."""

from __future__ import annotations

from vectorlab.plans import ingest


def test_profiles_of_odd_rows(spark, tmp_path):
    def line(dataset, line_no, text):
        return dataset, f"{dataset}.txt", line_no, text

    # The lines, some of them unreadable, are made up for the test.
    lines = [
        *(line("a", i, text) for i, text in enumerate(["1 2 3", "4 5", "6 7", "8 9 1", " ", "x", None])),
        line("a", 0, "1 2 3"),
        line("bad", 0, "1,5"),
        line("even", 0, "1 2"),
        line(None, 0, "1 2"),
    ]
    configs = [("a", 2), ("even", 2), ("twice", 3), ("twice", 3), ("undeclared", None), (None, 2)]
    spark.createDataFrame(lines, "dataset string, file_path string, line_no long, line string").write.parquet(
        f"{tmp_path}/point_lines.parquet"
    )
    spark.createDataFrame(configs, "dataset string, declared_dim int").write.parquet(f"{tmp_path}/vector_datasets.parquet")
    found = sorted(map(tuple, ingest.profile_datasets(spark, str(tmp_path)).collect()), key=str)
    empty = (0, 0, 0, 0, None, None, None)
    assert found == [
        ("a", 7, 4, 1, 2, 2, 3, 2, 2, False),
        ("bad", 1, 0, 0, 1, None, None, None, None, None),
        ("even", 1, 1, 0, 0, 2, 2, 2, 2, True),
        ("twice", *empty, 3, None),
        ("twice", *empty, 3, None),
        ("undeclared", *empty, None, None),
        (None, *empty, None, None),
    ]
