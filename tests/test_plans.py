"""Physical plan shape: pushed filters, pruned columns, top-k, partial aggregation, no Python UDFs."""

from __future__ import annotations

import pytest

from revlens import jobs
from revlens.operators import filters, quality, reports
from revlens.sources.tables import read_orders


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_completed_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(reports.yearly_summary(read_orders(spark, sf001)))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Completed)]" in plan
    # Only the five columns the report needs are read.
    assert "ReadSchema: struct<order_date:date,net_revenue:decimal(18,2),profit:decimal(18,2)," in plan
    assert "customer" not in plan and "loaded_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_year_slicer_is_a_date_range_at_the_scan(spark, sf001):
    plan = plan_of(filters.slice_orders(read_orders(spark, sf001), years=[2024]))
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in plan and "LessThan(order_date,2025-01-01)" in plan


def test_top_k_without_full_sort(spark, sf001):
    plan = plan_of(reports.top_products(read_orders(spark, sf001)))
    assert "TakeOrderedAndProject" in plan


def test_partial_aggregation_before_every_shuffle(spark, sf001):
    orders = read_orders(spark, sf001)
    assert "partial_sum" in plan_of(reports.monthly_trend(orders))
    assert "partial_max" in plan_of(quality.deduplicate_orders(orders))


def test_orders_are_shuffled_before_they_are_sorted(spark, sf001):
    deduplicated = quality.deduplicate_orders(read_orders(spark, sf001))
    deduplicated.write.format("noop").mode("overwrite").save()
    usual = plan_of(deduplicated).split("Union")[1].split("REPARTITION_BY_COL")
    assert "Sort [order_id" in usual[0] and "Sort [" not in usual[1].split("FileScan")[0]


@pytest.mark.parametrize(
    "name",
    [n for n in dir(jobs) if not n.startswith("_") and n not in {
        "output_dir", "current_output", "generate_order_data", "load_order_feed", "refresh_orders_from_feed", "replace_orders_table",
        "write_partitioned_orders", "export_query_catalog", "export_report_tables", "export_chart_data",
        "build_dimension_tables", "sql_analysis_suite", "dashboard_snapshot", "write_clustered_orders", "publish_report_release", "maintain_monthly_rollup",
        "build_star_schema", "sliced_box_stats", "merge_bucketed_orders",
    } and callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__],
)
def test_no_python_udf(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = plan_of(df)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, (name, marker)


@pytest.mark.parametrize("name", ["quarterly_yoy", "revenue_share_of_total", "measure_table"])
def test_orders_are_read_once(spark, sf0001, name):
    assert plan_of(getattr(jobs, name)(spark, sf0001)).count("FileScan") == 1


@pytest.mark.parametrize("name", ["revenue_prior_year", "revenue_yoy_growth", "revenue_to_date", "running_total_revenue", "rolling_3m_revenue", "box_stats"])
def test_only_small_written_steps_are_read_again(spark, sf0001, name):
    assert "order_facts" not in plan_of(getattr(jobs, name)(spark, sf0001))


def test_outliers_are_found_without_a_shuffle_of_the_orders(spark, sf0001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = plan_of(jobs.box_outliers(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
