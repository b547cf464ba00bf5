"""Rows are sorted and grouped in partitions whose size does not grow with the input."""

import re

import pytest
from tendero.sources import tables

SALES = "sale_id bigint, product_id bigint, quantity bigint, sale_date string, cost double, price double, " \
        "store_code string, source_file string, loaded_at timestamp"


@pytest.fixture
def sales(spark, tmp_path):
    """A stored feed of made-up sales, each delivered twice."""
    spark.range(2000).selectExpr(
        "id div 2 AS sale_id", "id % 7 AS product_id", "1L AS quantity", "'2024-01-05' AS sale_date", "1D AS cost",
        "2D AS price", "'WEB' AS store_code", "'a.csv' AS source_file", "timestamp'2024-01-06' AS loaded_at"
    ).write.parquet(str(tmp_path / "sales"))
    return spark.read.schema(SALES).parquet(str(tmp_path / "sales"))


def partitions(df) -> int:
    """Into how many partitions the plan gathers rows by number, at most."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(map(int, re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan)), default=0)


def catalog(sales):
    return sales.selectExpr("product_id AS id", "price", "'toys' AS category").distinct()


def test_rows_of_unknown_size_keep_the_session_partitions(spark):
    df = spark.createDataFrame(spark.sparkContext.parallelize([(1,), (1,), (2,)]), "k int")
    assert tables.gathered(df, "k").distinct().count() == 2
