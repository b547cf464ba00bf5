"""Readers for landed text files: JSON catalogue responses and CSV sales or stock files.

CSV files are read as text and cast by column name, never by position and
never with inference, so a reordered or extra column cannot shift values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.operators.conform import normalize_headers
from tendero.schemas import PRODUCT_FEED

# Text that means "missing" in landed CSV files.
NULL_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "#N/A"]

SALES_TYPES = {"product_id": T.LongType(), "quantity": T.LongType(), "cost": T.DoubleType(),
               "price": T.DoubleType()}
INVENTORY_TYPES = {"product_id": T.LongType(), "current_stock": T.LongType(),
                   "min_stock": T.LongType()}


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue files holding JSON arrays of product objects, all fields kept."""
    fields = [f for f in PRODUCT_FEED.fields if f.name != "fetched_at"]
    return spark.read.schema(T.StructType(fields)).option("multiLine", True).json(path)


def _cast_by_name(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    cols = []
    for c in df.columns:
        text = F.when(~F.trim(F.col(f"`{c}`")).isin(NULL_TOKENS), F.col(f"`{c}`"))
        cols.append(text.cast(types[c]).alias(c) if c in types else text.alias(c))
    return df.select(*cols)


def read_csv_by_name(spark: SparkSession, path: str, types: dict[str, T.DataType]) -> DataFrame:
    """CSV with a header, read as text, null tokens removed, typed by normalised name."""
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("inferSchema", False).csv(path))
    return _cast_by_name(normalize_headers(raw), types)


def read_sales_csv(spark: SparkSession, path: str, types=None) -> DataFrame:
    return read_csv_by_name(spark, path, {**SALES_TYPES, **(types or {})})


def read_inventory_csv(spark: SparkSession, path: str, types=None) -> DataFrame:
    return read_csv_by_name(spark, path, {**INVENTORY_TYPES, **(types or {})})
