"""Conform raw input schemas before they are joined.

Header names are lower-cased and stripped, the catalogue's ``id`` becomes
``product_id``, missing optional columns get their defaults, columns the
catalogue supersedes are dropped, and an input missing a required column is
rejected with the missing and the available names.  Nothing here starts a
Spark job: the checks read only ``DataFrame.columns``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.functions.values import nan_to_null

CATALOG_REQUIRED = ["product_id", "title", "price", "category"]
SALES_REQUIRED = ["product_id", "quantity"]
INVENTORY_REQUIRED = ["product_id", "current_stock"]
DEFAULT_MIN_STOCK = 5
DEFAULT_COST = 0.0


def _quoted(name: str):
    return F.col(f"`{name}`")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case and strip column names; inner spaces and values are untouched."""
    names = [c.strip().lower() for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"columns {dupes} collide after normalising headers; available: {df.columns}")
    return df.toDF(*names)


def standardize_key(products: DataFrame) -> DataFrame:
    """Rename the catalogue's ``id`` column to ``product_id``."""
    if "id" not in products.columns:
        return products
    if "product_id" in products.columns:
        raise ValueError(f"catalogue has both id and product_id; available: {products.columns}")
    return products.withColumnRenamed("id", "product_id")


def require_columns(df: DataFrame, required: list[str], name: str) -> None:
    """Raise ``ValueError`` naming the missing and the available columns."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{name} is missing columns {missing}; available: {df.columns}")


def default_column(df: DataFrame, name: str, value, dtype: T.DataType) -> DataFrame:
    """Add ``name`` with a constant when the column is absent; nulls are never filled."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(value).cast(dtype))


def nan_as_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NaN by null in the floating-point columns among ``columns``."""
    floating = {f.name for f in df.schema.fields
                if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.select(*[nan_to_null(_quoted(c)).alias(c) if c in floating and c in columns
                       else _quoted(c) for c in df.columns])


@dataclass(frozen=True)
class Conformed:
    """The three inputs after conforming, ready to join."""

    catalog: DataFrame
    sales: DataFrame
    inventory: DataFrame


def conform_inputs(products: DataFrame, sales: DataFrame, inventory: DataFrame) -> Conformed:
    """Conform catalogue, sales and inventory; the first failing input raises."""
    products = standardize_key(normalize_headers(products))
    sales = normalize_headers(sales)
    inventory = normalize_headers(inventory)
    require_columns(products, CATALOG_REQUIRED, "catalogue")
    require_columns(sales, SALES_REQUIRED, "sales")
    require_columns(inventory, INVENTORY_REQUIRED, "inventory")
    inventory = default_column(inventory, "min_stock", DEFAULT_MIN_STOCK, T.LongType())
    sales = default_column(sales, "cost", DEFAULT_COST, T.DoubleType())
    # The catalogue's price and category win over copies carried by the other inputs.
    if "price" in sales.columns:
        sales = sales.drop("price")
    if "category" in inventory.columns:
        inventory = inventory.drop("category")
    catalog = products.select("product_id", "title", "category", "price")
    return Conformed(
        catalog=nan_as_null(catalog, ["price"]),
        sales=nan_as_null(sales, ["quantity", "cost"]),
        inventory=nan_as_null(inventory, ["current_stock", "min_stock"]),
    )
