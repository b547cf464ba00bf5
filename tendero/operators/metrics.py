"""Sales metrics: rankings, category totals, KPIs and top-k lists.

Most results only need per-product totals, and every product row of the
enriched table carries the same title, category and price.  The result
functions therefore take a table of per-product totals: ``product_sales``
(one hash aggregate, written once when several results share it, as the daily
run does) or ``as_product_sales`` (the rows themselves, when a single result
should aggregate straight to its own keys).  Either way every aggregate is
combined partially on each task before its shuffle, which absorbs a product
holding a large share of all sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.dates import sale_day
from tendero.functions.values import zero_if_null
from tendero.sources.tables import gathered

PRODUCT_KEYS = ["product_id", "title", "category", "price"]


def product_sales(rows: DataFrame) -> DataFrame:
    """Per product (and its catalogue title, category, price): rows, units, revenue, profit.

    ``profit`` is null when every row's profit is null.
    """
    return rows.groupBy(*PRODUCT_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("quantity").alias("units"),
        F.sum("total_sale_value").alias("revenue"),
        F.sum("rentabilidad").alias("profit"),
    )


def as_product_sales(rows: DataFrame) -> DataFrame:
    """Enriched rows in the shape of ``product_sales``, each row its own group.

    A single result then aggregates the rows once, straight to its own keys,
    instead of first per product and then again; partial aggregation on each
    task still absorbs a product with very many rows.  Rows that already are sums
    say in ``n_rows`` how many they stand for.
    """
    n_rows = F.col("n_rows") if "n_rows" in rows.columns else F.lit(1).cast("long").alias("n_rows")
    return rows.select(*PRODUCT_KEYS, n_rows,
                       F.col("quantity").alias("units"),
                       F.col("total_sale_value").alias("revenue"),
                       F.col("rentabilidad").alias("profit"))


def product_ranking(per_product: DataFrame) -> DataFrame:
    """Units sold per (product_id, title), highest first; null ids and titles left out."""
    return (
        per_product.where(F.col("product_id").isNotNull() & F.col("title").isNotNull())
        .groupBy("product_id", "title")
        .agg(F.sum("units").alias("total_vendido"))
        .orderBy(F.col("total_vendido").desc(), "product_id", "title")
    )


def category_ranking(per_product: DataFrame) -> DataFrame:
    """Units, revenue and profit per category (exact text), by units sold descending."""
    return (
        per_product.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("units").alias("unidades_vendidas"),
             zero_if_null(F.sum("revenue")).cast("double").alias("ventas_totales"),
             zero_if_null(F.sum("profit")).cast("double").alias("rentabilidad_total"))
        .orderBy(F.col("unidades_vendidas").desc(), "category")
    )


def units_by_category(per_product: DataFrame) -> DataFrame:
    """Units per category, descending: the report's fallback when category totals are absent."""
    return (
        per_product.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("units").alias("unidades"))
        .orderBy(F.col("unidades").desc(), "category")
    )


def category_units_above_price(per_product: DataFrame, bound: float = 100.0) -> DataFrame:
    """Units per category counting only products priced strictly above ``bound``."""
    return (
        per_product.where((F.col("price") > F.lit(bound)) & F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("units").alias("unidades"))
    )


def top_products(ranking: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` products of the ranking with rank 1..k; ties by id, then title."""
    order = [F.col("total_vendido").desc(), F.col("product_id"), F.col("title")]
    top = ranking.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id", "title", "total_vendido")


def profit_by_title(per_product: DataFrame) -> DataFrame:
    """Profit per title alone, so products sharing a title merge; null titles left out."""
    return (
        per_product.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(zero_if_null(F.sum("profit")).cast("double").alias("rentabilidad"))
    )


def top_profitable_titles(per_product: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` titles with the highest total profit; ties by title (code-point order)."""
    return profit_by_title(per_product).orderBy(F.col("rentabilidad").desc(), "title").limit(k)


def margin_pct(profit: Column, revenue: Column) -> Column:
    """Profit over revenue in percent, null when revenue is zero or null."""
    return F.when(revenue != 0, profit / revenue * 100)


def report_kpis(per_product: DataFrame) -> DataFrame:
    """Rows, distinct products and categories, units, revenue, profit and overall margin.

    The margin is a ratio of sums and shows only when total profit is positive.
    """
    totals = per_product.agg(
        zero_if_null(F.sum("n_rows")).cast("long").alias("registros"),
        F.count_distinct("product_id").alias("productos"),
        F.count_distinct("category").alias("categorias"),
        zero_if_null(F.sum("units")).cast("long").alias("unidades"),
        zero_if_null(F.sum("revenue")).cast("double").alias("ventas"),
        zero_if_null(F.sum("profit")).cast("double").alias("rentabilidad"),
    )
    return totals.withColumn(
        "margen",
        F.when((F.col("rentabilidad") > 0) & (F.col("ventas") != 0),
               F.col("rentabilidad") / F.col("ventas") * 100))


def category_margin(categories: DataFrame) -> DataFrame:
    """Category totals with profit margin and share of all units.

    The unit total is a scalar subquery over the (small) category table.
    """
    total_units = categories.select(F.sum("unidades_vendidas")).scalar()
    return categories.select(
        "category", "unidades_vendidas", "ventas_totales", "rentabilidad_total",
        margin_pct(F.col("rentabilidad_total"), F.col("ventas_totales")).alias("margin_pct"),
        F.when(total_units != 0, F.col("unidades_vendidas") / total_units * 100)
        .alias("unit_share_pct"),
    )


def category_top_products(per_product: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products of each category; ties by product id.

    The rank filter lets Spark cut each category to ``k`` rows before the
    shuffle, so a large category never sorts all its products in one task.
    """
    groups = (
        per_product.where(F.col("category").isNotNull() & F.col("product_id").isNotNull()
                          & F.col("title").isNotNull())
        .groupBy("category", "product_id", "title")
        .agg(F.sum("units").alias("units"))
    )
    w = Window.partitionBy("category").orderBy(F.col("units").desc(), "product_id", "title")
    return (
        groups.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("category", "rank", "product_id", "title", "units")
    )


def daily_category_sales(rows: DataFrame) -> DataFrame:
    """Units, revenue and profit per sale day and category; an unknown day is a group."""
    return (
        rows.where(F.col("category").isNotNull())
        .groupBy(sale_day("sale_date").alias("sale_day"), "category")
        .agg(F.sum("quantity").alias("units"),
             zero_if_null(F.sum("total_sale_value")).cast("double").alias("revenue"),
             zero_if_null(F.sum("rentabilidad")).cast("double").alias("profit"))
    )


def daily_totals(rows: DataFrame) -> DataFrame:
    """Rows, units, revenue and profit per sale day; an unknown day is a group."""
    return (
        rows.groupBy(sale_day("sale_date").alias("sale_day"))
        .agg(F.count(F.lit(1)).alias("rows"),
             F.sum("quantity").alias("units"),
             zero_if_null(F.sum("total_sale_value")).cast("double").alias("revenue"),
             zero_if_null(F.sum("rentabilidad")).cast("double").alias("profit"))
    )


def product_scorecard(rows: DataFrame) -> DataFrame:
    """One line per sold product: units, revenue, profit, margin and low-stock flag.

    ``critical`` is true when a row of the product has both stock values and
    less stock than its minimum (the rule of ``critical_stock``), so the flag
    comes from the same single pass as the totals.
    """
    low = F.coalesce(F.col("current_stock") < F.col("min_stock"), F.lit(False))
    return (
        rows.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "title", "category")
        .agg(F.sum("quantity").alias("units"),
             zero_if_null(F.sum("total_sale_value")).cast("double").alias("revenue"),
             zero_if_null(F.sum("rentabilidad")).cast("double").alias("profit"),
             F.max(low).alias("critical"))
        .select("product_id", "title", "category", "units", "revenue", "profit",
                margin_pct(F.col("profit"), F.col("revenue")).alias("margin_pct"), "critical")
    )


def sales_by_channel(rows: DataFrame) -> DataFrame:
    """Units, revenue and profit per sales channel.

    Store codes arrive in several spellings (``WEB``, ``web``, `` APP``); the
    channel is the code with surrounding white space removed and upper-cased,
    and ``spellings`` lists the raw codes seen.  A missing code is its own
    group (null channel).  A sale that is enriched once per warehouse counts once.
    """
    from tendero.functions.values import strip_space

    return (
        gathered(rows, "sale_id").dropDuplicates(["sale_id"]).groupBy(F.upper(strip_space("store_code")).alias("channel"))
        .agg(F.sort_array(F.collect_set("store_code")).alias("spellings"),
             F.count("sale_id").alias("sales"),
             F.sum("quantity").alias("units"),
             zero_if_null(F.sum("total_sale_value")).cast("double").alias("revenue"),
             zero_if_null(F.sum("rentabilidad")).cast("double").alias("profit"))
    )


def returns_by_product(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Returned units per product beside units sold, for products with a return.

    ``sales`` are current sales (one row per sale) and ``catalog`` the current
    catalogue.  A negative quantity is a return.  Sales count once each (not
    once per stock row) when their quantity is present and their product is
    catalogued with a price, as in the enriched table.  ``return_rate_pct``
    is returned over sold units, null when nothing was sold.
    """
    from tendero.functions.values import nan_to_null

    priced = catalog.where(nan_to_null("price").isNotNull()).select(
        F.col("id").alias("_pid"), "title", "category")
    valid = sales.where(F.col("quantity").isNotNull()).join(
        priced, F.col("product_id") == F.col("_pid"))
    sold = F.when(F.col("quantity") > 0, F.col("quantity"))
    returned = F.when(F.col("quantity") < 0, -F.col("quantity"))
    per_product = valid.groupBy("product_id", "title", "category").agg(
        zero_if_null(F.sum(sold)).cast("long").alias("sold_units"),
        zero_if_null(F.sum(returned)).cast("long").alias("returned_units"),
        F.count_if(F.col("quantity") < 0).alias("return_sales"))
    return per_product.where(F.col("returned_units") > 0).withColumn(
        "return_rate_pct",
        F.when(F.col("sold_units") > 0, F.col("returned_units") / F.col("sold_units") * 100))
