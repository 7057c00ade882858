"""Weekly refits, fits from files and fading streams against the same steps in NumPy."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from vectorlab.plans.refit import kmeans_weekly_refit_job
from vectorlab.session import list_dir, new_work_dir
from vectorlab.streaming.points import POINT_LINE_SCHEMA, streaming_kmeans_decay

SEEDS = np.array([[0.0, 0.0], [10.0, 10.0], [99.0, 99.0]])
#: Sunday, Monday and later days around changes of week, in UTC.
DAYS = [date(2026, 3, 1), date(2026, 3, 2), date(2026, 3, 8), date(2026, 3, 23)]


def lines():
    """Made-up point lines: dataset, file, line number, text and time of landing, some of them twice."""
    rng, rows = np.random.default_rng(2), []
    for f, day in enumerate(DAYS):
        landed = datetime(day.year, day.month, day.day, 23 if f % 2 else 0, 30, tzinfo=timezone.utc)
        for i in range(30):
            x, y = rng.normal(10 * (i % 2) + f, 2, 2).round(3).tolist()
            rows.append(("d", f"/p/dt={day}/{f}.txt", i, f"{x} {y}", landed))
        rows += [("d", f"/p/dt={day}/{f}.txt", 30, "not a point", landed), rows[-1]]
    return rows


def points(rows):
    return [(r[4].date(), np.array(r[3].split(), float)) for r in dict.fromkeys(rows) if r[3] != "not a point"]


def nearest(x, centers):
    return ((x[:, None] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)


def lloyd(x, centers, max_iter, epsilon):
    for i in range(max_iter):
        near = nearest(x, centers)
        new = np.array([x[near == j].mean(axis=0) if (near == j).any() else c for j, c in enumerate(centers)])
        moved, centers = np.sqrt(((new - centers) ** 2).sum(axis=1)).max(), new
        if moved <= epsilon:
            break
    return centers, i + 1


def test_each_week_starts_from_the_week_before(spark):
    folder, state, rows = new_work_dir(spark, "refit-tables"), new_work_dir(spark, "refit-state"), lines()
    spark.createDataFrame(rows, POINT_LINE_SCHEMA).write.parquet(f"{folder}/point_lines.parquet")
    seeds = [("d", "s", i, f"{a} {b}") for i, (a, b) in enumerate(SEEDS.tolist())]
    spark.createDataFrame(seeds, "dataset string, file_path string, line_no int, line string").write.parquet(f"{folder}/seed_lines.parquet")
    config = "dataset string, declared_dim int, k int, max_iter int, epsilon double, partitions int, out_path string"
    spark.createDataFrame([("d", 2, 3, 20, 1e-6, None, None)], config).write.parquet(f"{folder}/vector_datasets.parquet")
    found = {}
    for r in kmeans_weekly_refit_job(spark, folder, state_root=state).collect():
        found.setdefault(r.week_start, {})[r.cluster_id] = r
    assert sorted(found) == [date(2026, 2, 23), date(2026, 3, 2), date(2026, 3, 23)]
    centers = SEEDS
    for start in sorted(found):
        landed = np.array([x for day, x in points(rows) if day < start + timedelta(weeks=1)])
        before, (centers, iterations) = centers, lloyd(landed, centers, 20, 1e-6)
        assert np.allclose([found[start][j].center for j in range(3)], centers)
        assert {r.iterations for r in found[start].values()} == {iterations}
        assert sum(r.size for r in found[start].values()) == len(landed)
    kept = list_dir(spark, state)
    kmeans_weekly_refit_job(spark, folder, state_root=state)
    assert list_dir(spark, state) == kept and len(kept) == 3  # nothing was fitted again


@pytest.mark.parametrize("keep", [0.5, 1.0])
def test_older_days_fade(spark, keep):
    root, rows = new_work_dir(spark, "decay"), lines()
    centers, weight = SEEDS, np.zeros(3)
    for day in DAYS:
        x = np.array([p for d, p in points(rows) if d == day])
        near = nearest(x, centers)
        n = np.bincount(near, minlength=3)
        sums = np.array([x[near == j].sum(axis=0) for j in range(3)])
        new = keep * weight + n
        centers = np.where(n[:, None] > 0, (keep * weight[:, None] * centers + sums) / np.maximum(new, 1)[:, None], centers)
        weight = new
    # Two runs, with a day cut in two by the restart and some lines arriving again.
    for part in (rows[:47], rows[40:]):
        spark.createDataFrame(part, POINT_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = spark.readStream.schema(POINT_LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
        found = streaming_kmeans_decay(stream, SEEDS, f"{root}/state", f"{root}/seen", f"{root}/checkpoint", keep)
    found = found.orderBy("cluster_id").collect()
    assert np.allclose([r.center for r in found], centers)
    assert np.allclose([r.weight for r in found], weight)
    assert keep < 1 or sum(r.weight for r in found) == len(points(rows))
