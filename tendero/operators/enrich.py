"""The enriched sales table: sales joined with stock and the current catalogue.

Plan shape: while the stock rows and the catalogue are below Spark's broadcast threshold,
sales meet each of them where they lie.  Beyond it both first meet in one product table, and
the sales fact is joined once, on ``product_id``, by a sort-merge join: adaptive execution can
then split the partition of a product that carries a large share of all sales.  The sales are
never the broadcast side.

The category total on every row depends on the row's product alone, so it is added to the
products: sales are summed per product, then per category, and the fact table is never
shuffled by category.  Results that need only sums per product (``sold_products``) sum the
sales before they meet the products at all.

Rows that will be stored by sale day are gathered by day while they are still plain sales
(``by_day``), and every group of days gets a copy of the products: one shuffle of narrow rows
serves both the join and the files of a day.  The sales of a hot product are spread over the groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.functions.dates import sale_day
from tendero.operators.conform import Conformed, conform_inputs
from tendero.operators.current import catalog_current, dedup_sales
from tendero.sources.tables import PARTITION_BYTES, Landed, below_broadcast_threshold, input_bytes

KEY = "product_id"
_CATALOG_HIT = "_catalog_hit"
CATEGORY_UNITS = "ventas_totales_categoria"

# Sales gathered by day lie in so many groups of days, each split by product when it is large.
# More groups give a day fewer files, but every group gets a copy of the products.
DAY_GROUPS = 16


def _joined_names(left: list[str], right: list[str]) -> tuple[list[str], list[str]]:
    """Column names of both sides after a join: names they share get ``_x`` and ``_y``."""
    shared = set(left) & set(right)
    return ([f"{c}_x" if c in shared else c for c in left],
            [f"{c}_y" if c in shared else c for c in right])


def check_joined_columns(df: DataFrame) -> None:
    """Raise ``ValueError`` when a name clash removed ``price`` or ``quantity``."""
    lost = [c for c in ("price", "quantity") if c not in df.columns]
    if lost:
        raise ValueError(f"columns {lost} were lost to a name clash in the join; "
                         f"columns: {df.columns}")


def joined_sales(conformed: Conformed, category_units: bool = False, by_day: bool = False) -> DataFrame:
    """Sales left-joined to stock and the catalogue, before invalid rows go.

    Null product ids match nothing.  Carries a private ``_catalog_hit`` flag telling whether
    a catalogue row matched; ``valid_rows`` and ``dropped_rows`` drop it.  With
    ``category_units`` each row also has ``ventas_totales_categoria``.  With ``by_day`` the rows
    of a sale day lie in few partitions.
    """
    catalog = conformed.catalog.withColumn(_CATALOG_HIT, F.lit(True))
    stock_columns = [c for c in conformed.inventory.columns if c != KEY]
    catalog_columns = [c for c in catalog.columns if c != KEY]
    sales_names, stock_names = _joined_names(conformed.sales.columns, stock_columns)
    names, catalog_names = _joined_names(sales_names + stock_names, catalog_columns)

    def named(df: DataFrame, key: str, old: list[str], new: list[str]) -> DataFrame:
        return df.select(F.col(KEY).alias(key), *[F.col(f"`{o}`").alias(n) for o, n in zip(old, new)])

    sales = conformed.sales.toDF(*names[:len(sales_names)])
    stock = named(conformed.inventory, "_stock_id", stock_columns, names[len(sales_names):])
    known = named(catalog, "_catalog_id", catalog_columns, catalog_names)
    products = stock.join(known, F.col("_stock_id") == F.col("_catalog_id"), "full").withColumn(
        "_id", F.coalesce("_stock_id", "_catalog_id")).drop("_stock_id", "_catalog_id")
    check_joined_columns(sales.join(products, F.col(KEY) == F.col("_id"), "left"))
    small = below_broadcast_threshold(stock, known)
    if category_units:
        totals = _category_units(products, sales)
        known, products = (df.join(totals, F.col("category") == F.col("_cat"), "left").drop("_cat")
                           for df in (known, products))
    if by_day:
        splits = -(-(input_bytes(sales) or 1) // (DAY_GROUPS * PARTITION_BYTES))
        group = F.pmod(F.hash(sale_day("sale_date")), F.lit(DAY_GROUPS))
        key = F.col(KEY).cast(products.schema["_id"].dataType)
        sales = _placed(sales, "_place", group, key, splits)
    if small:
        return sales.join(F.broadcast(stock), F.col(KEY) == F.col("_stock_id"), "left").join(
            F.broadcast(known), F.col(KEY) == F.col("_catalog_id"), "left").drop("_stock_id", "_catalog_id", "_place")
    met = F.col(KEY) == F.col("_id")
    if by_day:
        copies = products.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(DAY_GROUPS - 1))))
        products = _placed(copies, "_copy_place", F.col("_group"), F.col("_id"), splits).drop("_group")
        met = (F.col("_place") == F.col("_copy_place")) & met
    return sales.join(products.hint("merge"), met, "left").drop("_id", "_place", "_copy_place")


def _placed(df: DataFrame, name: str, group: Column, key: Column, splits: int) -> DataFrame:
    """``df`` in ``splits`` partitions for each group of days, by ``key``; column ``name`` has their number."""
    place = group * splits + F.pmod(F.hash(key), F.lit(splits))
    return df.withColumn(name, place.cast("int")).repartitionById(DAY_GROUPS * splits, name)


def _category_units(products: DataFrame, sales: DataFrame) -> DataFrame:
    """The units sold in each category (``_cat``); a sale counts once per stock row."""
    sold = sales.groupBy(F.col(KEY).alias("_sold_id")).agg(F.sum("quantity").alias("_units"))
    return (
        products.where(F.col("price").isNotNull() & F.col("category").isNotNull())
        .join(sold, F.col("_id") == F.col("_sold_id"))
        .groupBy(F.col("category").alias("_cat")).agg(F.sum("_units").alias(CATEGORY_UNITS))
    )


def sold_products(conformed: Conformed) -> DataFrame:
    """The enriched sales summed per product and stock row; ``n_rows`` sales each.

    Has the columns that hold for a whole product, and the sums of ``quantity``,
    ``total_sale_value`` and ``rentabilidad`` under their own names, so whatever only adds up
    enriched rows gives the same result from these.  Sales are summed before the join, which
    makes a product with very many sales one row.
    """
    quantity, cost = F.col("quantity"), F.col("cost")
    sums = conformed.sales.where(quantity.isNotNull()).groupBy(KEY).agg(
        F.count("*").alias("n_rows"), F.sum(quantity).alias("quantity"),
        F.sum(F.when(cost.isNotNull(), quantity)).alias("_costed"), F.sum(cost * quantity).alias("_spent"))
    products = conformed.catalog.where("price IS NOT NULL").join(
        conformed.inventory.select(KEY, "current_stock", "min_stock"), KEY, "left")
    value = F.col("quantity") * F.col("price")
    return products.join(sums, KEY).select(
        KEY, "title", "category", "price", "current_stock", "min_stock", "n_rows", "quantity",
        value.alias("total_sale_value"), (F.col("_costed") * F.col("price") - F.col("_spent")).alias("rentabilidad"))


def is_valid_sale() -> Column:
    """A joined row can be valued when its catalogue price and its quantity are present."""
    return F.col("price").isNotNull() & F.col("quantity").isNotNull()


def add_sale_metrics(df: DataFrame) -> DataFrame:
    """``total_sale_value = quantity * price``; ``rentabilidad`` subtracts cost per unit."""
    value = F.col("quantity") * F.col("price")
    return (
        df.withColumn("total_sale_value", value)
        .withColumn("rentabilidad", F.col("total_sale_value") - F.col("cost") * F.col("quantity"))
    )


def valid_rows(joined: DataFrame) -> DataFrame:
    """Kept rows with sale value and profit, without the category total."""
    return add_sale_metrics(joined.where(is_valid_sale()).drop(_CATALOG_HIT))


def with_category_units(rows: DataFrame) -> DataFrame:
    """Add ``ventas_totales_categoria`` to stored rows: units of the row's exact category."""
    totals = (
        rows.where(F.col("category").isNotNull())
        .groupBy(F.col("category").alias("_cat"))
        .agg(F.sum("quantity").alias(CATEGORY_UNITS))
    )
    return rows.join(totals, F.col("category") == F.col("_cat"), "left").drop("_cat")


def dropped_rows(joined: DataFrame) -> DataFrame:
    """Joined rows removed as invalid, with the first reason that applies."""
    reason = (
        F.when(F.col(_CATALOG_HIT).isNull(), F.lit("unknown_product"))
        .when(F.col("price").isNull(), F.lit("null_price"))
        .otherwise(F.lit("null_quantity"))
    )
    return joined.where(~is_valid_sale()).withColumn("reason", reason).drop(_CATALOG_HIT)


@dataclass(frozen=True)
class SalesModel:
    """Every stage of the enrichment of one set of landed inputs, as lazy DataFrames."""

    catalog: DataFrame          # current catalogue, one row per id (all columns)
    sales: DataFrame            # current sales, one row per sale id (with versions)
    conformed: Conformed
    joined: DataFrame           # before invalid rows are dropped
    rows: DataFrame             # kept rows, without the category total

    @property
    def by_product(self) -> DataFrame:
        """The enriched rows summed per product and stock row."""
        return sold_products(self.conformed)

    @property
    def enriched(self) -> DataFrame:
        """The enriched sales table, with the category total on every row."""
        return _enriched(self.conformed)

    @property
    def enriched_by_day(self) -> DataFrame:
        """The rows of ``enriched``, those of a sale day in few partitions, to be stored by day."""
        return _enriched(self.conformed, by_day=True)


def _enriched(conformed: Conformed, by_day: bool = False) -> DataFrame:
    rows = valid_rows(joined_sales(conformed, category_units=True, by_day=by_day))
    return rows.select(*[c for c in rows.columns if c != CATEGORY_UNITS], CATEGORY_UNITS)


def sales_model(landed: Landed) -> SalesModel:
    """Build the enrichment from landed inputs: latest sale versions, latest catalogue
    fetch, every stock row."""
    catalog = catalog_current(landed.product_feed)
    sales = dedup_sales(landed.sales_feed)
    conformed = conform_inputs(catalog.drop("first_fetched_at", "fetches"),
                               sales.drop("versions"), landed.stock_levels)
    joined = joined_sales(conformed)
    return SalesModel(catalog=catalog, sales=sales, conformed=conformed, joined=joined,
                      rows=valid_rows(joined))


def enrich_sales(products: DataFrame, sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Enrich already-current sales, catalogue and inventory frames (any input layout)."""
    return _enriched(conform_inputs(products, sales, inventory))
