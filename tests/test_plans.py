"""Physical plans: filters reach the scan, aggregations combine before shuffles, no Python in JVM paths."""

from __future__ import annotations

from vectorlab.plans import clustering, ingest, rounds


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dataset_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(ingest.read_vectors(spark, sf001))
    assert "PushedFilters: [IsNotNull(dataset), EqualTo(dataset," in plan
    assert "ReadSchema: struct<dataset:string,file_path:string,line_no:bigint,line:string>" in plan


def test_vector_sums_combine_before_the_shuffle(spark, sf001):
    plan = plan_of(rounds.vector_sum_by_key(spark, sf001))
    assert "partial_sum" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_parsing_runs_once_per_line(spark, sf001):
    plan = plan_of(ingest.read_vectors(spark, sf001))
    assert plan.count("forall(") == 1
    assert plan.count("transform(split(") == 1


def test_dataset_profiles_parse_every_line_once(spark, sf001):
    plan = plan_of(ingest.profile_datasets(spark, sf001))
    assert plan.count("transform(split(") == 1


def test_cost_is_one_aggregate_over_unshuffled_points(spark, sf001):
    plan = plan_of(clustering.clustering_cost(spark, sf001))
    assert "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
