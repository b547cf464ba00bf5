"""Keep the batches that travel to Python workers small while long values are in them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Limit the Arrow batches of the jobs started inside; the session's setting returns after."""
    before = spark.conf.get(BYTES)
    spark.conf.set(BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(BYTES, before)
