"""Physical plans: no Python evaluation, filters and column pruning reach the scans."""

from __future__ import annotations

import pytest

from bazaar.plans import jobs

BATCH_JOBS = [
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(jobs, name).__module__ == jobs.__name__
    and name
    not in {
        "delivery_days_regression",
        "late_delivery_classifier",
        "repeat_purchase_propensity",
        "customer_rfm_segments",
        "merge_order_snapshots",
        "store_customer_types",
        "customer_loyalty_segments",
        "seller_revenue_ranking",
        "products_bought_together",
    }
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_year_range_reaches_the_scan(spark, sf0001):
    plan = formatted(spark, jobs.monthly_revenue(spark, sf0001))
    assert "GreaterThanOrEqual(order_purchase_timestamp,2018-01-01T00:00)" in plan
    assert "LessThan(order_purchase_timestamp,2019-01-01T00:00)" in plan


def test_status_filter_reaches_the_scan(spark, sf0001):
    plan = formatted(spark, jobs.top_revenue_categories(spark, sf0001))
    assert "Not(In(order_status, [canceled,unavailable]))" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = formatted(spark, jobs.top_revenue_categories(spark, sf0001))
    assert "ReadSchema: struct<order_id:string,product_id:string,price:decimal(18,2),freight_value:decimal(18,2)>" in plan
    assert "ReadSchema: struct<order_id:string,order_status:string>" in plan
    assert "ReadSchema: struct<product_id:string,product_category_name:string>" in plan
    band = formatted(spark, jobs.products_in_price_band(spark, sf0001))
    assert "ReadSchema: struct<product_id:string,price:decimal(18,2)>" in band


def test_top_k_merges_per_task_results(spark, sf0001):
    plan = plan_of(jobs.top_revenue_categories(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_profiles_hash_their_rows(spark, sf0001):
    """Sorting every value of every column would need room for all of them, repeated ones too."""
    assert "Sort [" not in plan_of(jobs.profile_marketplace_tables(spark, sf0001))


PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_pairwise_join_in_plan(spark, sf0001, name):
    plan = formatted(spark, getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PAIR_JOINS), plan


def _subquery_bodies(plan: str) -> list[str]:
    """The text of each scalar subquery section, with plan ids and node numbers removed."""
    import re

    sections = plan.split("\nSubquery:")[1:]
    strip = [r"#\d+L?", r"\[id=#?\d+\]", r"\(\d+\)", r"plan_id=\d+", r"^\d+ Hosting operator id = \d+"]
    bodies = []
    for section in sections:
        body = section.split("\n", 1)[1] if "\n" in section else ""
        for pattern in strip:
            body = re.sub(pattern, "", body, flags=re.M)
        bodies.append(body)
    return bodies


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_each_grand_total_runs_once(spark, sf0001, name):
    bodies = _subquery_bodies(formatted(spark, getattr(jobs, name)(spark, sf0001)))
    assert len(bodies) == len(set(bodies)), f"{name} plans the same subquery {len(bodies)} times"
