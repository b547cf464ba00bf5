"""Audits of the landed data: what the enrichment drops, repeats or silently discards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.dates import sale_date_parts
from tendero.functions.values import day_end_micros, nan_to_null, normal_form, utc_day, zero_if_null
from tendero.operators.current import catalog_versions
from tendero.sources.tables import gathered

RECORD_KEY = ["sale_id", "loaded_at"]


def sale_records(sales_feed: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct delivered records: identical redelivered rows count once.

    Rows sharing ``(sale_id, loaded_at)`` are copies of one record, so a
    distinct over the needed columns keeps one row per record.  Copies meet in
    partitions of a bounded size, by sale id.
    """
    return gathered(sales_feed.select(*columns), "sale_id").distinct()


def normalize_sale_dates(sales_feed: DataFrame) -> DataFrame:
    """Parsed sale day and date shape of every distinct delivered record."""
    day, fmt = sale_date_parts("sale_date")
    return sale_records(sales_feed, ["sale_id", "loaded_at", "sale_date"]).select(
        "sale_id", "loaded_at", day.alias("sale_day"), fmt.alias("date_format"))


def _catalog_ids(product_feed: DataFrame) -> DataFrame:
    return product_feed.select(F.col("id").alias("_known_id")).distinct()


def sales_with_reasons(sales_feed: DataFrame, product_feed: DataFrame,
                       columns: list[str] | None = None) -> DataFrame:
    """Distinct records with ``reasons``: every rule that stops them being valued.

    Reasons, in ascending order: bad_date, null_product_id, null_quantity,
    unknown_product.  A missing date is allowed.  ``columns`` (default: all)
    chooses the record columns kept.
    """
    _, fmt = sale_date_parts("sale_date")
    needed = ["sale_id", "loaded_at", "product_id", "quantity", "sale_date"]
    keep = columns or sales_feed.columns
    records = sale_records(sales_feed, keep + [c for c in needed if c not in keep])
    joined = records.join(_catalog_ids(product_feed),
                          records["product_id"] == F.col("_known_id"), "left")
    reasons = F.array_compact(F.array(
        F.when(fmt == "invalid", F.lit("bad_date")),
        F.when(F.col("product_id").isNull(), F.lit("null_product_id")),
        F.when(F.col("quantity").isNull(), F.lit("null_quantity")),
        F.when(F.col("product_id").isNotNull() & F.col("_known_id").isNull(),
               F.lit("unknown_product")),
    ))
    return joined.withColumn("reasons", reasons).drop("_known_id")


def split_sales(sales_feed: DataFrame, product_feed: DataFrame,
                columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) distinct records; together they hold every record once."""
    checked = sales_with_reasons(sales_feed, product_feed, columns)
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantined = checked.where(F.size("reasons") > 0)
    return clean, quarantined


def sales_quarantine(sales_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Records set aside before enrichment, with every reason."""
    return split_sales(sales_feed, product_feed, ["sale_id", "loaded_at", "product_id"])[1] \
        .select("sale_id", "loaded_at", "product_id", "reasons")


def file_landing_audit(sales_feed: DataFrame, late_days: int = 7) -> DataFrame:
    """Per landed file: rows, distinct records, repeats, corrections and late sales.

    A record is a correction when its sale id has a record with an earlier
    ``loaded_at`` (in any file); it is late when its sale day lies more than
    ``late_days`` before the UTC day it landed.  The rows are shuffled once by
    sale id, which serves both the per-record grouping and the first-version
    window.
    """
    day, _ = sale_date_parts("sale_date")
    late = F.coalesce(day < F.date_sub(utc_day("loaded_at"), late_days), F.lit(False))
    records = (
        gathered(sales_feed.select("source_file", "sale_id", "loaded_at", late.alias("_late_row")), "sale_id")
        .groupBy("source_file", *RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("_copies"), F.max("_late_row").alias("_late"))
        .withColumn("_first_at", F.min("loaded_at").over(Window.partitionBy("sale_id")))
    )
    return records.groupBy("source_file").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.count_if(F.col("loaded_at") > F.col("_first_at")).alias("corrections"),
        F.count_if("_late").alias("late_records"),
        F.min("loaded_at").alias("first_loaded_at"),
    )


def duplicate_key_audit(stock_levels: DataFrame, rows: DataFrame) -> DataFrame:
    """Stock keys that repeat, and the extra enriched rows they create."""
    repeated = (stock_levels.groupBy("product_id").agg(F.count(F.lit(1)).alias("stock_rows"))
                .where(F.col("stock_rows") > 1))
    distinct_rows = (stock_levels.dropDuplicates()
                     .join(repeated.select("product_id"), "product_id", "left_semi")
                     .groupBy("product_id").agg(F.count(F.lit(1)).alias("distinct_rows")))
    kept = (rows.join(repeated.select("product_id"), "product_id", "left_semi")
            .groupBy("product_id").agg(F.count_distinct("sale_id").alias("kept_sales")))
    return (
        repeated.join(distinct_rows, "product_id").join(kept, "product_id", "left")
        .select("product_id", "stock_rows", "distinct_rows",
                zero_if_null(F.col("kept_sales")).cast("long").alias("kept_sales"))
        .withColumn("extra_rows", F.col("kept_sales") * (F.col("stock_rows") - 1))
    )


def orphan_sales(current_sales: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Products that current sales name but the catalogue does not know, with volume.

    Sales are summed per product before the catalogue is looked up.
    """
    ids = _catalog_ids(product_feed)
    volumes = current_sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales"),
        zero_if_null(F.sum("quantity")).cast("long").alias("units"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return volumes.join(ids, F.col("product_id") == F.col("_known_id"), "left_anti")


def unsold_products(catalog: DataFrame, rows: DataFrame) -> DataFrame:
    """Current catalogue products with no valid sale."""
    sold = rows.select(F.col("product_id").alias("_sold")).distinct()
    return (catalog.join(sold, F.col("id") == F.col("_sold"), "left_anti")
            .select("id", "title", "category", "price"))


def products_sharing_title(catalog: DataFrame) -> DataFrame:
    """Titles held by two or more current catalogue products, with their ids.

    The id list of one title is collected into one row by design; it holds
    only the products that share that exact title.
    """
    return (
        catalog.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("products"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("products") >= 2)
    )


def category_name_variants(catalog: DataFrame) -> DataFrame:
    """Category spellings that differ only in case or surrounding white space."""
    return (
        catalog.where(F.col("category").isNotNull())
        .groupBy(normal_form("category").alias("normal_form"))
        .agg(F.sort_array(F.collect_set("category")).alias("variants"),
             F.count(F.lit(1)).alias("products"))
        .where(F.size("variants") >= 2)
    )


def stock_category_mismatch(stock_levels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stock rows whose category disagrees with the catalogue's."""
    cat = catalog.select(F.col("id").alias("_id"), F.col("category").alias("catalog_category"))
    stock = stock_levels.dropDuplicates().select(
        "product_id", "warehouse", F.col("category").alias("stock_category"))
    return (
        stock.join(cat, F.col("product_id") == F.col("_id"))
        .where(F.col("stock_category").isNotNull() & F.col("catalog_category").isNotNull()
               & (F.col("stock_category") != F.col("catalog_category")))
        .select("product_id", "warehouse", "stock_category", "catalog_category",
                (normal_form("stock_category") == normal_form("catalog_category"))
                .alias("same_when_normalized"))
    )


def sales_at_fetch_price(current_sales: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Each current sale valued at the catalogue price in force on its sale day.

    An as-of lookup written as one equi-join on the product with a range
    condition on the version's validity interval: the version fetched last
    before the end of the sale day (UTC), or, for a sale older than every
    fetch, the first version (which then gives no price at sale).  Each sale
    matches exactly one version of a known product, and every version carries
    the product's latest price, so one join gives both prices.
    """
    day, _ = sale_date_parts("sale_date")
    sales = (current_sales.select("sale_id", "product_id", "quantity", day.alias("sale_day"))
             .where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull()
                    & F.col("sale_day").isNotNull())
             .withColumn("_day_end", day_end_micros("sale_day")))
    whole = Window.partitionBy("id").orderBy("valid_from").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    versions = catalog_versions(product_feed).select(
        F.col("id").alias("_vid"), F.unix_micros("valid_from").alias("_from"),
        F.unix_micros("valid_to").alias("_to"), F.col("price").alias("_price"),
        (F.col("valid_from") == F.min("valid_from").over(whole)).alias("_first"),
        F.last("price").over(whole).alias("price_now"))
    in_force = (F.col("_from") < F.col("_day_end")) & \
        (F.col("_to").isNull() | (F.col("_to") >= F.col("_day_end")))
    matched = sales.join(
        versions, (F.col("product_id") == F.col("_vid"))
        & (in_force | (F.col("_first") & (F.col("_from") >= F.col("_day_end")))), "left")
    price_at_sale = F.when(in_force, F.col("_price"))
    return matched.select(
        "sale_id", "product_id", "sale_day", "quantity", price_at_sale.alias("price_at_sale"),
        "price_now", (F.col("quantity") * price_at_sale).alias("value_at_sale"),
        (F.col("quantity") * F.col("price_now")).alias("value_now"))


def stage_row_counts(inputs: dict[str, DataFrame], joined: DataFrame) -> DataFrame:
    """Row counts of every stage of the enrichment, in few passes.

    ``inputs`` maps stage names to tables counted as they are (landed inputs,
    current sales, current catalogue).  Every later stage is counted from one
    per-product aggregate of ``joined`` (the rows before invalid ones go):
    ``joined_inventory`` and ``joined_catalog`` (equal, as the current
    catalogue has one row per id), ``dropped``, ``merged``, and the row counts
    of ``stock_critico``, ``top_productos`` and ``ventas_categoria``.
    """
    valid = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    critical = valid & (F.col("current_stock") < F.col("min_stock"))
    per_product = joined.groupBy("product_id", "title", "category").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(valid).alias("kept"),
        F.count_if(F.coalesce(critical, F.lit(False))).alias("crit"))
    sold = F.col("kept") > 0
    later = per_product.agg(
        F.sum("n").alias("joined"),
        F.sum(F.col("n") - F.col("kept")).alias("dropped"),
        F.sum("kept").alias("merged"),
        F.count_distinct(F.when((F.col("crit") > 0) & F.col("product_id").isNotNull(),
                                F.col("product_id"))).alias("stock_critico"),
        F.count_distinct(F.when(sold & F.col("product_id").isNotNull() & F.col("title").isNotNull(),
                                F.struct("product_id", "title"))).alias("top_productos"),
        F.count_distinct(F.when(sold, F.col("category"))).alias("ventas_categoria"),
    ).select(F.inline(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.coalesce(F.col(src), F.lit(0)).cast("long").alias("rows"))
        for stage, src in [("joined_inventory", "joined"), ("joined_catalog", "joined"),
                           ("dropped", "dropped"), ("merged", "merged"),
                           ("stock_critico", "stock_critico"), ("top_productos", "top_productos"),
                           ("ventas_categoria", "ventas_categoria")]])))
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
             for name, df in inputs.items()]
    out = parts[0]
    for p in parts[1:] + [later]:
        out = out.unionByName(p)
    return out


def file_withdrawal_effect(sales_feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """What withdrawing each landed file, alone, would change in the current sales.

    Only a sale whose current record lies in the file changes: it goes, or the latest record from
    another file becomes current again.  So each sale counts for one file only, the one that holds
    its current record.
    """
    prices = catalog.select(F.col("id").alias("_id"), nan_to_null("price").alias("_price"))
    records = sales_feed.select("sale_id", "loaded_at", "source_file", "product_id", "quantity").dropDuplicates(
        ["sale_id", "loaded_at"]).join(prices, F.col("product_id") == F.col("_id"), "left")
    units = F.when(F.col("_price").isNotNull(), F.col("quantity"))
    latest = Window.partitionBy("sale_id").orderBy(F.col("loaded_at").desc())
    valued = records.select("sale_id", "loaded_at", "source_file", zero_if_null(units).alias("units"),
                            zero_if_null(units * F.col("_price")).alias("value"))
    current = valued.withColumn("_file", F.first("source_file").over(latest))
    own = F.col("source_file") == F.col("_file")
    best = lambda cond: F.max(F.when(cond, F.struct("loaded_at", "units", "value")))
    per_sale = current.groupBy("sale_id", F.col("_file").alias("source_file")).agg(
        best(own).alias("now"), best(~own).alias("then"))
    effects = per_sale.groupBy("source_file").agg(
        F.count_if(F.col("then").isNull()).alias("removed_sales"), F.count_if(F.col("then").isNotNull()).alias("restored_sales"),
        *[F.sum(zero_if_null(F.col(f"then.{c}")) - F.col(f"now.{c}")).alias(c) for c in ("units", "value")])
    return sales_feed.select("source_file").distinct().join(effects, "source_file", "left").select(
        "source_file", *[zero_if_null(F.col(c)).alias(c) for c in ("removed_sales", "restored_sales")],
        zero_if_null(F.col("units")).alias("units_change"),
        F.round(zero_if_null(F.col("value")).cast("double"), 2).alias("revenue_change"))
