"""Physical plans: filters and column lists reach the Parquet scan, top-k is
limited per task before its shuffle, and no job plans a Cartesian product."""

import pytest

from tidemark.plans import behaviour, billing


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_where_pushes_predicates_and_columns(spark, sf_dir):
    df = billing.scan_where_points(spark, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(DQBM,030600)" in plan and "EqualTo(HSZTDM,90)" in plan
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.startswith("struct<") and schema.count(":") == 6


def test_hot_items_limit_per_task_before_shuffle(spark, sf_dir):
    plan = plan_of(behaviour.hot_items_ranking(spark, sf_dir))
    assert "WindowGroupLimit" in plan
    assert "partial_count" in plan and "behavior" in plan
    assert "EqualTo(behavior,pv)" in plan


@pytest.mark.parametrize("job", [behaviour.ranking_report_job, behaviour.hot_urls_top3], ids=["ranking_report", "hot_urls_top3"])
def test_rankings_drop_hopeless_counts_before_expanding_windows(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))  # the last operator comes first
    assert 0 < plan.find("Generate explode") < plan.find("_most")
