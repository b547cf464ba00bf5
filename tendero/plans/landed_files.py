"""From files as they land to the results of the daily run.

Raw catalogue responses and CSV texts are read, unusable responses, files and records are set
aside with their reasons, and the rest goes through the same enrichment and results as the typed
tables do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.values import nan_to_null, zero_if_null
from tendero.operators.current import catalog_upsert
from tendero.operators.enrich import enrich_sales
from tendero.plans.analytics import materialize, write_results
from tendero.sources import landed_csv, payloads, sinks


def parse_landed_sales(files: DataFrame, path: str) -> DataFrame:
    """One typed row per sale of the latest delivery of each sales file, stored at ``path``.

    Files without a required column and unreadable records lie beside them; ``quarantined`` reads
    those back.
    """
    parsed = landed_csv.parse_files(landed_csv.latest_files(files, "sales"), landed_csv.SALES)
    return landed_csv.store_parsed(parsed, path)


def stock_from_files(files: DataFrame, path: str) -> DataFrame:
    """Each product's stock: its last record in the latest stock file that has one."""
    parsed = landed_csv.parse_files(landed_csv.latest_files(files, "inventory"), landed_csv.INVENTORY)
    last = F.max(F.struct("landed_at", "file_id", "record_no", "current_stock", "min_stock")).alias("last")
    return landed_csv.store_parsed(parsed, path).where("product_id IS NOT NULL").groupBy("product_id").agg(
        last).select("product_id", "last.current_stock", "last.min_stock")


def run_from_files(spark: SparkSession, files: DataFrame, responses: DataFrame, product_feed: DataFrame,
                   out_dir: str, run_id: str | None = None) -> DataFrame:
    """The daily run over landed files; returns sales, profit and stock deficit per sold product.

    Under ``out_dir`` it leaves raw snapshots of the inputs, everything set aside with its reason,
    the enriched sales and every result of the daily run, stamped with one run id.  Failed quality
    checks only warn.
    """
    rid = run_id or sinks.run_stamp()
    sinks.write_snapshots({"landed_files": files, "catalog_payloads": responses, "product_feed": product_feed},
                          f"{out_dir}/raw/run_id={rid}")
    work = f"{out_dir}/work/run_id={rid}"
    payloads.payload_quarantine(responses).write.mode("overwrite").parquet(f"{work}/unusable_responses")
    sales = parse_landed_sales(files, f"{work}/sales").drop("landed_at")
    stock = stock_from_files(files, f"{work}/stock")
    catalog = catalog_upsert(product_feed, payloads.parse_catalog_payloads(responses)).withColumn(
        "price", nan_to_null("price"))
    rows = materialize(enrich_sales(catalog, sales, stock), f"{work}/rows")
    write_results(spark, rows, out_dir, rid)
    return product_results(rows)


def product_results(rows: DataFrame) -> DataFrame:
    """Units, revenue, profit and stock deficit per product of enriched sales with one stock row each."""
    deficit = F.col("min_stock") - F.col("current_stock")
    return rows.groupBy("product_id", "title", "category", "current_stock", "min_stock").agg(
        F.sum("quantity").alias("units"), F.sum("total_sale_value").alias("revenue"),
        zero_if_null(F.sum("rentabilidad")).cast("double").alias("profit")).select(
        "product_id", "title", "category", "units", "revenue", "profit", "current_stock", "min_stock",
        F.when(deficit > 0, deficit).alias("deficit"))
