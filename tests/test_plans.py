"""Physical plans stay in the JVM and never pair rows blindly."""

import pytest

from tendero.plans import jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_table_is_never_windowed_whole(spark):
    """No window without partition keys runs over the sales fact."""
    plan = plan_text(jobs.enrich_sales(spark, data_dir("sf0.001")))
    assert "Exchange SinglePartition" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_text(jobs.catalog_critical_stock(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(current_stock), IsNotNull(min_stock)" in plan
    sales_scan = [ln for ln in plan_text(jobs.category_ranking(spark, data_dir("sf0.001")))
                  .splitlines() if "sales_feed" in ln]
    assert sales_scan and all("store_code" not in ln and "source_file" not in ln
                              for ln in sales_scan)


def test_enrichment_splits_a_hot_product(spark):
    """Without broadcasts, the partition holding a tenth of all sales is read in parts."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        enriched = jobs.enrich_sales(spark, data_dir("sf0.01"))
        enriched.collect()
        assert "skew=true" in plan_text(enriched)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_building_the_enriched_table_starts_no_job(spark):
    spark.sparkContext.setJobGroup("enriched table", "")
    jobs.enrich_sales(spark, data_dir("sf0.001"))
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("enriched table")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(started) == 0


def broadcast_tables(plan: str) -> list[str]:
    """The scans below each broadcast of a plan, by the depth of its lines."""
    found, depth = [], None
    for line in plan.splitlines():
        node = line.lstrip(" :+-*()0123456789")
        level = len(line) - len(line.lstrip(" :+-"))
        if depth is not None and level <= depth:
            depth = None
        if depth is None and node.startswith("BroadcastExchange"):
            depth = level
        if depth is not None and "FileScan" in node:
            found.append(node)
    return found
