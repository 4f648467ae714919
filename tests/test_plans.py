"""Plan shape: date bounds reach the scan, facts are read once, no Python in the plan."""

from __future__ import annotations

import os

import pytest

from tillroll.plans import daytype, decline, forecast


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [daytype.daily_sales, decline.yoy_difference,
                                   forecast.monthly_units])
def test_date_range_is_pushed_to_the_scan(spark, sf001, query):
    plan = plan_text(query(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date," in plan


@pytest.mark.parametrize("query", [decline.yoy_difference, decline.yoy_difference_all_years,
                                   decline.top_products, forecast.product_trend_fit])
def test_fact_table_is_scanned_once(spark, sf001, query):
    df = query(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = final.count("order_detail.parquet")
    reused = final.count("ReusedExchange")
    assert scans - reused <= 1, final


def test_units_are_summed_per_product_before_the_join(spark, sf001):
    plan = plan_text(decline.yoy_difference(spark, sf001))
    below_join = plan[plan.index("Join"):].splitlines()
    assert any("partial_sum(" in line and "qty_ordered" in line for line in below_join)


@pytest.mark.parametrize("query", [daytype.daytype_avg_overall, decline.top_products,
                                   forecast.forecast_every_year, decline.decline_insight])
def test_no_python_in_the_plan(spark, sf001, query):
    plan = plan_text(query(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_sums_and_join_share_one_partitioning_when_sort_merging(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = decline.yoy_difference(spark, sf001)
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in final
    # One shuffle of the per-product sums, one of the product table, one by name.
    assert final.count("Exchange hashpartitioning") == 3, final


def test_repartitioning_changes_no_result(spark, sf001, scratch):
    from oracle import same_rows
    path = os.path.join(scratch, "shuffled")
    spark.read.parquet(os.path.join(sf001, "order_detail.parquet")).repartition(7) \
        .write.mode("overwrite").parquet(os.path.join(path, "order_detail.parquet"))
    spark.read.parquet(os.path.join(sf001, "sku_detail.parquet")) \
        .write.mode("overwrite").parquet(os.path.join(path, "sku_detail.parquet"))
    for query in (decline.yoy_difference, daytype.daytype_avg_monthly):
        a = [tuple(r) for r in query(spark, sf001).collect()]
        b = [tuple(r) for r in query(spark, path).collect()]
        assert same_rows(a, b)
