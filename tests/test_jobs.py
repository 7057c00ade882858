"""End-to-end k-means jobs: validation, export, restart and the centers table."""

from __future__ import annotations

import os

import numpy as np
import pytest

from vectorlab.plans import clustering
from vectorlab.session import new_work_dir
from vectorlab.sources.sinks import read_text_file


def test_write_assignments_fails_if_target_exists(spark, sf001):
    path = new_work_dir(spark, "test-assign")
    clustering.write_assignments(spark, sf001, output_path=path)
    with pytest.raises(Exception):
        clustering.write_assignments(spark, sf001, output_path=path)


def test_write_centers_file_layout(spark, sf001):
    from vectorlab.operators.clustering import centers_frame
    from vectorlab.sources.sinks import write_centers

    centers = centers_frame(spark, np.array([[11.0, 1e-4, 3.0], [1.0, 1.0, 2.0]]))
    target = new_work_dir(spark, "test-centers-file") + "/out.txt"
    written = write_centers(centers, target, dims=(0, 1), epsilon=1e-4)
    assert written.endswith("out_1.0E-4.txt")
    lines = [r["value"] for r in read_text_file(spark, written).orderBy("line_no").collect()]
    assert lines == ["11.0\t1.0E-4", "1.0\t1.0"]
    with pytest.raises(FileExistsError):
        write_centers(centers, target, dims=(0, 1), epsilon=1e-4)


def test_many_center_files_in_one_job(spark):
    from vectorlab.sources.sinks import write_center_files

    root = new_work_dir(spark, "test-many-files")
    a = f"{root}/x/a_1.0E-4.txt"
    b = f"{root}/y/deeper/b.txt"
    written = write_center_files(spark, [([[1.0, 2.0, 3.0], [4.5, 1e-4, 0.0]], a), ([[7.0, 8.0]], b)], dims=(0, 1))
    assert sorted(written) == sorted([a, b])
    assert [r["value"] for r in read_text_file(spark, a).orderBy("line_no").collect()] == ["1.0\t2.0", "4.5\t1.0E-4"]
    assert [r["value"] for r in read_text_file(spark, b).collect()] == ["7.0\t8.0"]
    assert write_center_files(spark, [([[0.5, -0.0]], a)]) == [a]
    assert [r["value"] for r in read_text_file(spark, a).collect()] == ["0.5\t-0.0"]
