"""Estimates stay within their stated bounds of the exact values."""

from pyspark.sql import functions as F

from tendero.operators import approx, metrics
from tendero.operators.enrich import sales_model
from tendero.sources.tables import read_landed
from tests.conftest import data_dir


def test_distinct_estimates_within_five_percent(spark):
    rows = sales_model(read_landed(spark, data_dir("sf0.01"))).rows
    est = approx.approx_distinct_counts(rows).first()
    k = metrics.report_kpis(metrics.product_sales(rows)).first()
    sales = rows.select(F.count_distinct("sale_id")).first()[0]
    for got, exact in ((est.productos_est, k.productos), (est.categorias_est, k.categorias),
                       (est.ventas_est, sales)):
        assert abs(got - exact) <= 0.05 * exact


def test_distinct_estimates_of_nothing_are_zero(spark):
    rows = spark.createDataFrame([], "product_id long, category string, sale_id long")
    assert tuple(approx.approx_distinct_counts(rows).first()) == (0.0, 0.0, 0.0)


def test_heavy_products_bounds(spark):
    rows = sales_model(read_landed(spark, data_dir("odd"))).rows
    positive = F.when(F.col("quantity") > 0, F.col("quantity"))
    exact = {r.product_id: r.u or 0 for r in rows.where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.sum(positive).alias("u")).collect()}
    total = sum(exact.values())
    listed = {r.product_id: r.units_est for r in approx.heavy_products(rows, 0.01).collect()}
    assert {p for p, u in exact.items() if u >= 0.01 * total} <= set(listed)
    assert all(exact[p] >= 0.009 * total and abs(u - exact[p]) <= 0.001 * total
               for p, u in listed.items())


def test_an_empty_category_is_counted(spark):
    rows = spark.createDataFrame([(1, "", 1), (2, "a", 2), (3, None, 3)],
                                 "product_id long, category string, sale_id long")
    assert round(approx.approx_distinct_counts(rows).first().categorias_est) == 2
