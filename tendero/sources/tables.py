"""Read the landed Parquet tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tendero.schemas import LANDING_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of landed tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(LANDING_SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Landed:
    """The landed inputs of one run, as lazy DataFrames."""

    product_feed: DataFrame
    sales_feed: DataFrame
    stock_levels: DataFrame
    catalog_payloads: DataFrame | None = None


def read_landed(spark: SparkSession, base_dir: str, payloads: bool = False) -> Landed:
    """Read product_feed, sales_feed and stock_levels (and the raw payloads)."""
    return Landed(
        product_feed=read_table(spark, base_dir, "product_feed"),
        sales_feed=read_table(spark, base_dir, "sales_feed"),
        stock_levels=read_table(spark, base_dir, "stock_levels"),
        catalog_payloads=read_table(spark, base_dir, "catalog_payloads") if payloads else None,
    )


# Bytes of input files whose rows one partition of ``gathered`` rows gets.
PARTITION_BYTES = 8 * 2**20


def input_bytes(df: DataFrame) -> int | None:
    """The size of the input files of ``df``; none if that is unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    return size if size < df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes() else None


def partitions_for(df: DataFrame) -> list[int]:
    """The number of partitions for ``df`` by the size of its input files; none if that is unknown."""
    size = input_bytes(df)
    if size is None:
        return []
    return [max(df.sparkSession.sparkContext.defaultParallelism, -(-size // PARTITION_BYTES))]


def gathered(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of equal ``keys`` in one partition, in partitions of about equal size.

    Their number follows the size of the input files, so no task has more rows to sort or group when
    the input grows; the session decides for rows of unknown size.  Meant for keys that few rows share.
    """
    return df.repartition(*partitions_for(df), *keys)


def below_broadcast_threshold(*frames: DataFrame) -> bool:
    """Whether Spark estimates all frames together below ``spark.sql.autoBroadcastJoinThreshold``."""
    context = frames[0].sparkSession._jsparkSession.sessionState().conf()
    sizes = [int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) for df in frames]
    return sum(sizes) <= context.autoBroadcastJoinThreshold()
