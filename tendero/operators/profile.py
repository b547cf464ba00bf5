"""Profile the columns of raw tables: missing, blank, distinct and dominant values.

All columns of a table are profiled in one pass: each row gives one entry per column, entries are
counted per value, first within partitions of a bounded size, and the values then per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.functions.values import nan_to_null, zero_if_null
from tendero.sources.tables import gathered

# A longer text is told from others by its SHA-256 digest.
LONG_TEXT = 64
COUNTS = ["row_count", "missing", "blank", "distinct_values", "top_rows"]


def _leaves(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """Every column, with the fields of a struct in its place."""
    return [leaf for f in schema.fields for leaf in (
        _leaves(f.dataType, f"{prefix}{f.name}.") if isinstance(f.dataType, T.StructType)
        else [(prefix + f.name, f.dataType)])]


def _entry(name: str, kind: T.DataType) -> Column:
    """The column's name, a text that is equal for equal values only, and whether it is blank."""
    value, blank = F.col(name), F.lit(False)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        value = (nan_to_null(value) + F.lit(0.0)).cast("string")            # -0.0 + 0.0 is 0.0
    elif isinstance(kind, T.TimestampType):
        value = F.unix_micros(value).cast("string")
    elif isinstance(kind, T.StringType):
        blank = F.coalesce(value.rlike(r"\A[ \t\r\n]*\z"), F.lit(False))
        value = F.when(F.length(value) > LONG_TEXT, F.concat(F.lit("#"), F.sha2(value, 256))).otherwise(
            F.concat(F.lit("="), value))
    return F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value"), blank.alias("blank"))


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column; an empty table has its rows too, with 0 in every count.

    NaN counts as missing.  Texts are compared exactly and are blank when they hold only spaces, tabs
    and line breaks.
    """
    leaves = _leaves(df.schema)
    entries = gathered(df, *[name for name, _ in leaves]).select(F.inline(F.array(*[_entry(*leaf) for leaf in leaves])))
    per_value = entries.groupBy("column_name", "value", "blank").agg(F.count("*").alias("n"))
    there = F.col("value").isNotNull()
    counted = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~there, F.col("n"))).alias("missing"),
        F.sum(F.when(F.col("blank"), F.col("n"))).alias("blank"), F.count("value").alias("distinct_values"),
        F.max(F.when(there, F.col("n"))).alias("top_rows"))
    columns = df.sparkSession.createDataFrame([(name,) for name, _ in leaves], "column_name string")
    return columns.join(counted, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", *[zero_if_null(F.col(c)).alias(c) for c in COUNTS])


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several tables, one below the other."""
    return reduce(DataFrame.unionByName, [profile_columns(df, name) for name, df in tables.items()])
