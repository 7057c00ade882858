"""Shared inputs of the table-level jobs: tables, the chosen dataset, its seeds and points.

The jobs read five tables from one folder, each stored as ``<name>.parquet``:

* ``point_lines`` - point files as text lines (``dataset, file_path, line_no, line, landed_at``).
* ``seed_lines`` - starting-center files as text lines (``dataset, file_path, line_no, line``).
* ``vector_datasets`` - one run configuration per dataset (k, max_iter, epsilon, out_path, ...).
* ``round_vectors`` - partial vectors sent by workers, per run and round.
* ``host_records`` - keyed records made by tasks on cluster hosts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlab.operators.clustering import collect_centers
from vectorlab.sources.lines import default_dataset, read_centers, read_vectors


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass
class RunConfig:
    """One ``vector_datasets`` row."""

    dataset: str
    declared_dim: int | None
    k: int | None
    max_iter: int | None
    epsilon: float | None
    partitions: int | None
    out_path: str | None

    def params_ok(self) -> bool:
        return (
            self.max_iter is not None
            and self.max_iter >= 0
            and self.epsilon is not None
            and not np.isnan(self.epsilon)
            and self.epsilon >= 0
        )


def run_configs(spark: SparkSession, tables_dir: str) -> dict[str, RunConfig]:
    """Every dataset's run configuration; the table holds one small row per dataset."""
    rows = read_table(spark, tables_dir, "vector_datasets").select(
        "dataset", "declared_dim", "k", "max_iter", "epsilon", "partitions", "out_path"
    ).collect()
    return {r["dataset"]: RunConfig(**r.asDict()) for r in rows}


def run_config(spark: SparkSession, tables_dir: str, dataset: str) -> RunConfig:
    rows = (
        read_table(spark, tables_dir, "vector_datasets")
        .filter(F.col("dataset") == F.lit(dataset))
        .select("dataset", "declared_dim", "k", "max_iter", "epsilon", "partitions", "out_path")
        .collect()
    )
    if not rows:
        raise ValueError(f"dataset {dataset!r} has no run configuration")
    return RunConfig(**rows[0].asDict())


def resolve_dataset(spark: SparkSession, tables_dir: str, dataset: str | None) -> str:
    """The given dataset, or by default the one with most point lines (ties: smallest name)."""
    if dataset is not None:
        return dataset
    return default_dataset(read_table(spark, tables_dir, "point_lines").select("dataset"))


@dataclass
class DatasetInputs:
    """A dataset's seeds and the points of the seeds' length."""

    dataset: str
    seeds: np.ndarray
    points: DataFrame

    @property
    def k(self) -> int:
        return int(self.seeds.shape[0])

    @property
    def dim(self) -> int:
        return int(self.seeds.shape[1]) if self.seeds.size else 0


def dataset_inputs(
    spark: SparkSession,
    tables_dir: str,
    dataset: str | None = None,
    partitions: int | None = None,
) -> DatasetInputs:
    """Seeds of the dataset and its valid points whose length equals the seeds' length.

    No seeds, invalid seeds or seeds of unequal lengths are errors.
    """
    name = resolve_dataset(spark, tables_dir, dataset)
    seeds = collect_centers(read_centers(read_table(spark, tables_dir, "seed_lines"), name))
    if len(seeds) == 0:
        raise ValueError(f"dataset {name!r} has no seed lines")
    vectors = read_vectors(read_table(spark, tables_dir, "point_lines"), name, partitions)
    points = vectors.filter(F.size("features") == F.lit(seeds.shape[1]))
    return DatasetInputs(name, seeds, points)
