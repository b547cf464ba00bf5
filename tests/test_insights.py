"""Analyses of valued sales on small cases worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tendero.operators import insights
from tendero.operators.stock import replenishment_plan
from tendero.plans import jobs
from tendero.schemas import STOCK_LEVELS
from tests.conftest import data_dir
from tests.test_history import at, catalog, sales


def test_each_subtotal_counts_a_product_once(spark):
    rows = [(1, 1, 2, "2025-01-01", " web", "toys", 4.0, 1.0), (2, 1, 1, "01/02/2025", "WEB ", "toys", 2.0, None),
            (3, 2, 1, None, None, None, 5.0, 2.0)]
    valued = spark.createDataFrame(rows, "sale_id long, product_id long, quantity long, sale_date string, "
                                         "store_code string, category string, value double, profit double")
    cube = insights.dashboard_cube(valued)
    assert cube.groupBy("by_month", "by_category", "by_channel").agg(F.sum("sales")).collect()[0][3] == 3
    total = cube.where("NOT by_month AND NOT by_category AND NOT by_channel").collect()
    assert [tuple(r)[3:] for r in total] == [(None, None, None, 3, 2, 4, 11.0, 3.0)]
    channels = cube.where("by_channel AND NOT by_month AND NOT by_category").orderBy("channel").collect()
    assert [(r.channel, r.sales, r.products, r.profit) for r in channels] == [(None, 1, 1, 2.0), ("WEB", 2, 1, 1.0)]


def test_median_of_even_and_odd_numbers_of_sales(spark):
    quantities = {1: [1, 2, 3, 26], 2: [1, 1, 11], 3: [1, 10], 4: [5, -900, 0]}
    rows = [(10 * p + i, p, q, None, None, at(1, 1)) for p, qs in quantities.items() for i, q in enumerate(qs)]
    found = insights.quantity_outliers(sales(spark, *rows)).orderBy("sale_id").collect()
    assert [tuple(r) for r in found] == [(13, 1, 26, 2.5, 4, 26 / 32), (22, 2, 11, 1.0, 3, 11 / 13)]


def test_running_share_over_several_ranges(spark, tmp_path):
    rows = [(i, float(r)) for i, r in enumerate([50, 30, 10, 5, 3, 2, 0, -4])]
    revenue = spark.createDataFrame(rows, "product_id long, revenue double")
    found = insights.abc_classes(revenue, str(tmp_path / "ranges")).orderBy("product_id").collect()
    assert [r["class"] for r in found] == ["A", "A", "B", "B", "C", "C", "C", "C"]
    assert [r.share_before for r in found] == [0.0, 0.5, 0.8, 0.9, 0.95, 0.98, None, None]


def test_sales_between_close_changes_count_for_both(spark):
    feed = catalog(spark, (1, 10.0, at(1, 1)), (1, 12.0, at(3, 1)), (1, 9.0, at(3, 10)), (2, 1.0, at(1, 1)), (2, 2.0, at(3, 1)))
    sold = sales(spark, (1, 1, 4, "2025-02-01", None, at(2, 1)), (2, 1, 3, "2025-03-01", None, at(3, 1)),
                 (3, 1, 2, "2025-03-28", None, at(3, 28)), (4, 1, 7, "2025-01-31", None, at(3, 28)),
                 (5, 3, 1, "2025-03-29", None, at(3, 29)))
    found = insights.price_change_effect(sold, feed).orderBy("id", "fetched_at").collect()
    assert [(r.id, r.units_before, r.units_after, r.complete) for r in found] == [
        (1, 4, 5, True), (1, 3, 2, False), (2, 0, 0, True)]
    assert [r.units_change_pct and round(r.units_change_pct, 9) for r in found] == [25.0, -33.333333333, None]


def test_the_backtest_sees_no_sale_of_the_days_it_forecasts(spark):
    start, rows = dt.date(2024, 1, 1), []
    for day in range(0, 420, 5):
        rows += [(1000 * p + day, p, 1 + (day * p) % 4, str(start + dt.timedelta(day)), None, at(12, 31)) for p in (1, 2, 3)]
    last = start + dt.timedelta(415)
    changed = [(i, p, q * 50 if last - dt.timedelta(28) < dt.date.fromisoformat(d) else q, d, c, t) for i, p, q, d, c, t in rows]
    one, other = (insights.demand_forecast(sales(spark, *r)).orderBy("product_id").collect() for r in (rows, changed))
    assert [r.backtest_units for r in one] == [r.backtest_units for r in other]
    assert [r.actual_units * 50 for r in one] == [r.actual_units for r in other]
    assert all(a.forecast_units < b.forecast_units for a, b in zip(one, other))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_the_forecast_beats_repeating_the_last_days(spark, folder):
    rows = jobs.demand_forecast(spark, data_dir(folder)).collect()
    error = {c: sum(abs(r[c] - r.actual_units) for r in rows) for c in ("backtest_units", "baseline_units")}
    assert error["backtest_units"] < 0.9 * error["baseline_units"]
    assert all(r.forecast_units >= 0 and r.backtest_units >= 0 for r in rows)


def test_needs_are_met_from_spare_units_first(spark):
    rows = [(1, 2, 10, None, "a", None), (1, 9, 4, None, "b", None), (1, 0, 3, None, "c", None), (1, 5, 4, None, "d", None),
            (1, 5, 4, None, "d", None), (2, 1, 3, None, "a", None), (3, 9, 1, None, "a", None), (4, None, 1, None, "a", None)]
    plan = replenishment_plan(spark.createDataFrame(rows, STOCK_LEVELS)).collect()
    assert {tuple(r) for r in plan} == {(1, "a", "b", 5), (1, "a", "d", 1), (1, "a", None, 2), (1, "c", None, 3), (2, "a", None, 2)}
    assert len(plan) == 5


def test_bridge_splits_volume_price_and_assortment(spark):
    rows = [(1, "2025-01-05", 10, 20.0), (1, "2025-02-05", 15, 45.0), (2, "2025-02-07", 1, 7.0), (3, "2025-01-01", 2, 4.0),
            (3, "2025-02-01", 1, None)]
    sold = spark.createDataFrame(rows, "product_id long, sale_day string, quantity long, value_at_sale double").withColumn(
        "sale_day", F.to_date("sale_day"))
    products = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "id long, category string")
    found = {(str(r.month)[:7], r.category): tuple(r)[2:] for r in insights.revenue_bridge(sold, products).collect()}
    assert found == {("2025-01", "a"): (0.0, 20.0, 0.0, 0.0, 20.0), ("2025-01", None): (0.0, 4.0, 0.0, 0.0, 4.0),
                     ("2025-02", "a"): (20.0, 52.0, 10.0, 15.0, 7.0), ("2025-02", None): (4.0, 0.0, 0.0, 0.0, -4.0)}


def test_dashboard_cube_counts_products_once_without_a_row_per_product_and_grouping(spark):
    from itertools import product

    # Made-up sales: products in several months, channels and categories, nulls among them.
    rows = [(i, i % 5, 1, [None, "2024-01-03", "2024-02-03"][i % 3], ["web", "APP", None][i // 3 % 3],
             ["toys", None][i // 7 % 2], 2.0, 1.0) for i in range(60)]
    valued = spark.createDataFrame(rows, "sale_id bigint, product_id bigint, quantity bigint, sale_date string, "
                                         "store_code string, category string, value double, profit double")
    cube = insights.dashboard_cube(valued)
    want = {}
    for choice in product([True, False], repeat=3):
        for _, item, _, day, store, category, _, _ in rows:
            parts = (day and day[:7], category, store and store.upper())
            want.setdefault((choice, tuple(p if on else None for p, on in zip(parts, choice))), []).append(item)
    got = {((r.by_month, r.by_category, r.by_channel), (r.month and f"{r.month:%Y-%m}", r.category, r.channel)):
           (r.sales, r.products, r.revenue) for r in cube.collect()}
    assert got == {k: (len(v), len(set(v)), 2.0 * len(v)) for k, v in want.items()}
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert not any("by_month" in line and "product_id" in line for line in plan.splitlines() if "Aggregate" in line)


def test_revenue_bridge_gathers_months_by_product(spark, tmp_path, monkeypatch):
    from tendero.sources import tables

    # Made-up valued sales.
    spark.range(500).selectExpr("id AS product_id", "1L AS quantity", "date'2024-01-05' AS sale_day",
                                "2D AS value_at_sale").write.parquet(str(tmp_path / "valued"))
    valued = spark.read.parquet(str(tmp_path / "valued"))
    monkeypatch.setattr(tables, "PARTITION_BYTES", 100)
    bridge = insights.revenue_bridge(valued, valued.selectExpr("product_id AS id", "'toys' AS category"))
    assert "REPARTITION_BY_NUM" in bridge._jdf.queryExecution().executedPlan().toString()
    assert [r.revenue for r in bridge.collect()] == [1000.0]
