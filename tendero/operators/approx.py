"""Fast estimates for very large enriched tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HyperLogLog sketch size: 2^14 buckets give a relative standard
# error of about 0.8%, so the 5% bound lies more than six standard errors away.
SKETCH_LG_K = 14


def approx_distinct_counts(rows: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct products, categories and sales, one mergeable sketch each.

    Each task builds fixed-size HyperLogLog sketches (Apache DataSketches,
    built into Spark) in one pass, and the sketches are unioned; nothing grows
    with the number of distinct values.  Categories are prefixed because sketches
    ignore empty strings, which are a value of their own here.
    """
    def estimate(col):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)) \
            .cast("double")

    return rows.agg(estimate("product_id").alias("productos_est"),
                    estimate(F.concat(F.lit("="), "category")).alias("categorias_est"),
                    estimate("sale_id").alias("ventas_est"))


def heavy_products(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all positive units sold.

    Units are summed per product by a distributed hash aggregate (partial
    sums on every task, spilling when memory is short), and the grand total is
    a scalar subquery, so no task or driver holds more than its share.  The
    sums are exact, which satisfies any estimate bound.
    """
    positive = F.when(F.col("quantity") > 0, F.col("quantity"))
    per_product = (rows.where(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.sum(positive).alias("units_est")))
    total = per_product.select(F.sum("units_est")).scalar()
    return per_product.where(F.col("units_est") >= total * F.lit(share)).select(
        "product_id", F.col("units_est").cast("long").alias("units_est"))
