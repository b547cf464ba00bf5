"""Declared schemas of the landed inputs.

Inputs are always read with these schemas, never with type inference, so a
changed file cannot silently change a column's type.
"""

from pyspark.sql import types as T

RATING = T.StructType([
    T.StructField("rate", T.DoubleType()),
    T.StructField("count", T.LongType()),
])

# One row per product per catalogue fetch.
PRODUCT_FEED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("rating", RATING),
    T.StructField("fetched_at", T.TimestampType()),
])

# One row per raw product API response.
CATALOG_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# One row per delivered sale record.
SALES_FEED = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# One row per product and warehouse stock count.
STOCK_LEVELS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("current_stock", T.LongType()),
    T.StructField("min_stock", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("warehouse", T.StringType()),
    T.StructField("counted_at", T.TimestampType()),
])

# One row per stock count, the history behind STOCK_LEVELS.
STOCK_COUNTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("warehouse", T.StringType()),
    T.StructField("counted_at", T.TimestampType()),
    T.StructField("current_stock", T.LongType()),
    T.StructField("min_stock", T.LongType()),
])

# One row per delivered CSV file, as text.
LANDED_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LANDING_SCHEMAS = {
    "product_feed": PRODUCT_FEED,
    "catalog_payloads": CATALOG_PAYLOADS,
    "sales_feed": SALES_FEED,
    "stock_levels": STOCK_LEVELS,
    "stock_counts": STOCK_COUNTS,
    "landed_files": LANDED_FILES,
}
