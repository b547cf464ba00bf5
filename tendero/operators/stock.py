"""Low-stock results.

A sale row carries its product's stock row, so the sales-driven list flags
only products with at least one valid sale.  Choosing one row per product is
an aggregate (max of an ordering struct), which Spark combines partially on
each map task before the shuffle, so a product with very many sale rows never
lands whole in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CRITICAL_COLUMNS = ["product_id", "title", "category", "current_stock", "min_stock", "deficit"]


def _pick_worst(df: DataFrame, key: str, gap: str, fields: list[str]) -> DataFrame:
    """Per ``key``: the row with the largest ``gap``, then the smallest current_stock."""
    best = F.min(F.struct((-F.col(gap)).alias("neg_gap"), F.col("current_stock").alias("cur"),
                          *[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in fields])


def critical_stock(rows: DataFrame, factor: float | str | Decimal = 1) -> DataFrame:
    """Sold products whose stock is below ``factor`` times their minimum, once per product.

    With the default factor 1 a row qualifies when ``current_stock < min_stock``
    strictly.  The factor is applied in exact decimal arithmetic.  ``deficit``
    is ``min_stock - current_stock`` (zero or negative is possible for a
    factor above 1).
    """
    f = F.lit(Decimal(str(factor))).cast("decimal(20,6)")
    threshold = F.col("min_stock").cast("decimal(20,0)") * f
    qualifying = (
        rows.where(F.col("current_stock").isNotNull() & F.col("min_stock").isNotNull()
                   & (F.col("current_stock") < threshold))
        .select("product_id", "title", "category", "current_stock", "min_stock",
                (threshold - F.col("current_stock")).alias("_gap"),
                (F.col("min_stock") - F.col("current_stock")).alias("deficit"))
    )
    return _pick_worst(qualifying, "product_id", "_gap",
                       ["title", "category", "current_stock", "min_stock", "deficit"]
                       ).select(*CRITICAL_COLUMNS)


def critical_stock_by_category(critical: DataFrame) -> DataFrame:
    """Critical products and their total deficit per category (null is a group)."""
    return critical.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("deficit").alias("total_deficit"),
        F.min(F.struct((-F.col("deficit")).alias("neg_deficit"), "product_id"))["product_id"]
        .alias("worst_product_id"),
    )


def catalog_critical_stock(stock_levels: DataFrame, product_ids: DataFrame,
                           critical: DataFrame) -> DataFrame:
    """Every catalogued product below its minimum, sold or not.

    ``in_sales_list`` tells whether the sales-driven ``critical_stock`` shows
    it.  Ties on deficit and stock keep the smallest warehouse code.
    """
    known = product_ids.select(F.col("id").alias("product_id")).distinct()
    qualifying = (
        stock_levels.where(F.col("current_stock").isNotNull() & F.col("min_stock").isNotNull()
                           & (F.col("current_stock") < F.col("min_stock")))
        .join(known, "product_id", "left_semi")
    )
    # Smallest (-deficit, current_stock, warehouse): largest deficit, then least stock,
    # then the smallest warehouse code.
    best = F.min(F.struct((F.col("current_stock") - F.col("min_stock")).alias("neg_deficit"),
                          "current_stock", "warehouse", "min_stock")).alias("_best")
    picked = qualifying.groupBy("product_id").agg(best).select(
        "product_id", "_best.warehouse", "_best.current_stock", "_best.min_stock",
        (-F.col("_best.neg_deficit")).alias("deficit"))
    listed = critical.select("product_id", F.lit(True).alias("_listed")).distinct()
    return (
        picked.join(listed, "product_id", "left")
        .select("product_id", "warehouse", "current_stock", "min_stock", "deficit",
                F.coalesce(F.col("_listed"), F.lit(False)).alias("in_sales_list"))
    )


def stock_cover_days(sales: DataFrame, catalog: DataFrame, stock_levels: DataFrame,
                     window_days: int = 28) -> DataFrame:
    """Days of stock left per stocked catalogue product at its recent daily sales rate.

    ``sales`` are current sales (one row per sale) and ``catalog`` the current
    catalogue.  A sale counts when its quantity is present and its product is
    catalogued with a price, as in the enriched table, but once per sale, not
    once per stock row.  The rate is the units of the ``window_days`` sale
    days ending at the latest sale day, divided by ``window_days``; the stock
    is the sum of the product's distinct stock rows.  ``cover_days`` is null
    when nothing sold in the window.
    """
    from tendero.functions.dates import sale_day
    from tendero.functions.values import nan_to_null

    priced = catalog.where(nan_to_null("price").isNotNull()).select(F.col("id").alias("_pid"))
    valid = (sales.where(F.col("quantity").isNotNull())
             .join(priced, F.col("product_id") == F.col("_pid"), "left_semi")
             .select("product_id", "quantity", sale_day("sale_date").alias("_day")))
    last_day = valid.select(F.max("_day")).scalar()
    recent = (valid.where(F.col("_day") > F.date_sub(last_day, window_days))
              .groupBy("product_id").agg(F.sum("quantity").alias("units_window")))
    on_hand = (stock_levels.dropDuplicates()
               .join(catalog.select(F.col("id").alias("_cid")),
                     F.col("product_id") == F.col("_cid"), "left_semi")
               .groupBy("product_id").agg(F.sum("current_stock").alias("stock")))
    rate = F.coalesce(F.col("units_window"), F.lit(0)) / F.lit(window_days)
    return on_hand.join(recent, "product_id", "left").select(
        "product_id", "stock",
        F.coalesce(F.col("units_window"), F.lit(0)).cast("long").alias("units_window"),
        rate.alias("avg_daily_units"),
        F.when(rate > 0, F.col("stock") / rate).alias("cover_days"))


def replenishment_plan(stock_levels: DataFrame) -> DataFrame:
    """Which units to move between warehouses and which to order, so that every minimum is met.

    A product's needed units and its spare units are lined up by warehouse; the n-th spare unit goes
    to the n-th needed one, and what is still needed is ordered (``from_warehouse`` is null).  Both
    lines are running totals, so units are never listed one by one.
    """
    gap = F.col("min_stock") - F.col("current_stock")
    lines = stock_levels.where("current_stock IS NOT NULL AND min_stock IS NOT NULL").dropDuplicates(
        ["product_id", "warehouse"]).select("product_id", "warehouse", F.abs(gap).alias("units"), (gap > 0).alias("needs"))
    in_line = Window.partitionBy("product_id", "needs").orderBy("warehouse")
    placed = lines.where("units > 0").withColumn("end", F.sum("units").over(in_line)).withColumn(
        "start", F.col("end") - F.col("units"))

    def side(needs: bool, prefix: str) -> DataFrame:
        return placed.where(F.col("needs") == needs).select(
            F.col("product_id"), *[F.col(c).alias(prefix + c) for c in ("warehouse", "start", "end")])

    spare = side(False, "from_")
    total = spare.groupBy("product_id").agg(F.max("from_end").alias("spare"))
    shared = F.least("to_end", "from_end") - F.greatest("to_start", "from_start")
    # A product has few warehouses, so its needs meet its spare lines within the product.
    moved = side(True, "to_").join(spare, "product_id").select(
        "product_id", "to_warehouse", "from_warehouse", shared.alias("units"))
    ordered = side(True, "to_").join(total, "product_id", "left").select(
        "product_id", "to_warehouse", F.lit(None).cast("string").alias("from_warehouse"),
        (F.col("to_end") - F.greatest("to_start", F.coalesce("spare", F.lit(0)))).alias("units"))
    return moved.unionByName(ordered).where("units > 0")
