"""CSV files held as text in a table, one row per delivered file, turned into typed records.

Files differ in the order and spelling of their headers, so every value is found by its column's
name.  Python's ``csv`` reader finds the fields, since only a reader that knows quotes can tell a
record's end from a line break inside a note; types, defaults and reasons are Spark expressions.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text that means "missing" in landed files.
MISSING = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"]
WHOLE_TEXT = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
RECORDS_AT_ONCE = 20_000

# What became of a file or record.
RECORD, BAD_RECORD, BAD_FILE = "record", "bad_record", "bad_file"


@dataclass(frozen=True)
class CsvLayout:
    """The columns wanted from a kind of file, and what they are when the file lacks them."""

    whole: tuple[str, ...]
    required: tuple[str, ...]
    decimal: tuple[str, ...] = ()
    text: tuple[str, ...] = ()
    defaults: dict[str, float] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [*self.whole, *self.text, *self.decimal]


SALES = CsvLayout(whole=("product_id", "quantity"), text=("sale_date",), decimal=("cost",),
                  required=("product_id", "quantity"), defaults={"cost": 0})
INVENTORY = CsvLayout(whole=("product_id", "current_stock", "min_stock"),
                      required=("product_id", "current_stock"), defaults={"min_stock": 5})


def latest_files(files: DataFrame, dataset: str) -> DataFrame:
    """The latest delivery (``landed_at``, then ``file_id``) of each file name of a dataset.

    Only ids and times are compared; the text of the files is not shuffled for it.
    """
    chosen = files.where(F.col("dataset") == dataset)
    latest = chosen.groupBy("file_name").agg(F.max(F.struct("landed_at", "file_id")).alias("last"))
    return chosen.join(latest.select(F.col("last.file_id").alias("file_id")), "file_id", "left_semi")


def read_records(body: str | None, layout: CsvLayout) -> Iterator[tuple[int, list[str], bool, list]]:
    """The header of one CSV text, then each record if no required column is missing.

    Gives ``(number, names, extra, values)``.  The header has number 0 and all its names; records
    count from 1, and their names are the wanted columns that the file lacks.  ``extra`` tells that
    a record has more fields than the header.  A column that stands twice counts once, the first
    time.  Blank lines and a leading byte-order mark mean nothing.
    """
    csv.field_size_limit(2 ** 31 - 1)
    rows = (row for row in csv.reader(io.StringIO((body or "").removeprefix("\ufeff"), newline=""))
            if len(row) > 1 or (row and row[0].strip()))
    names = [name.strip().lower() for name in next(rows, [])]
    yield 0, names, False, [None] * len(layout.columns)
    if not set(layout.required) <= set(names):
        return
    absent = [c for c in layout.columns if c not in names]
    places = [names.index(c) if c in names else len(names) for c in layout.columns]
    for number, row in enumerate(rows, 1):
        yield number, absent, len(row) > len(names), [
            row[p] if p < min(len(row), len(names)) else None for p in places]


def _records(layout: CsvLayout):
    def arrow(batch: pa.RecordBatch, at: int, records: list[tuple]) -> pa.RecordBatch:
        same = pa.array([at] * len(records), pa.int32())
        numbers, names, extra, values = zip(*records)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(same), batch.column(1).take(same), pa.array(numbers, pa.int64()),
             pa.array(names, pa.list_(pa.string())), pa.array(extra, pa.bool_()),
             *(pa.array(column, pa.string()) for column in zip(*values))],
            names=["file_id", "landed_at", "record_no", "names", "extra", *layout.columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                records = read_records(batch.column(2)[at].as_py(), layout)
                while held := list(islice(records, RECORDS_AT_ONCE)):
                    yield arrow(batch, at, held)

    return run


def _present(name: str) -> Column:
    return F.when(~F.col(name).isin(MISSING), F.col(name))


def parse_files(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Typed records of CSV texts, beside the records and files that cannot be used.

    ``outcome`` is ``record``, ``bad_record`` (``reason`` says why) or ``bad_file`` (a required
    column is missing; ``reason`` names it and the columns there are).  ``record_no`` counts a file's
    records from 1, unusable ones included, and is 0 for a file.
    """
    rows = files.select("file_id", "landed_at", "body").mapInArrow(
        _records(layout), "file_id bigint, landed_at timestamp, record_no bigint, names array<string>, "
        "extra boolean, " + ", ".join(f"{c} string" for c in layout.columns))
    header = F.col("record_no") == 0
    lacking = F.array_except(F.array(*map(F.lit, layout.required)), "names")
    reasons, typed = [F.when(F.col("extra"), F.lit("more fields than the header"))], []
    for name in layout.columns:
        value = F.when(~F.col(name).isin(MISSING), F.col(name))
        if name in layout.text:
            typed.append(value.alias(name))
            continue
        whole = name in layout.whole
        kind = "bigint" if whole else "double"
        digits = F.regexp_replace(F.trim(value), r"\.0*$", "") if whole else F.trim(value)
        number = F.when(value.rlike(WHOLE_TEXT if whole else DECIMAL_TEXT), digits.try_cast(kind))
        reasons.append(F.when(value.isNotNull() & number.isNull(),
                              F.lit(f"{name} is not a {'whole ' if whole else ''}number")))
        absent = ~header & F.array_contains("names", name)
        typed.append(F.when(absent, F.lit(layout.defaults.get(name)).cast(kind)).otherwise(number).alias(name))
    reason = F.when(header, F.concat(F.lit("missing columns: "), F.array_join(lacking, ", "),
                                     F.lit("; available: "), F.array_join("names", ", "))
                    ).otherwise(F.nullif(F.concat_ws("; ", *reasons), F.lit("")))
    return rows.where(~header | (F.size(lacking) > 0)).select(
        "file_id", "landed_at", "record_no", *typed, reason.alias("reason"),
        F.when(header, BAD_FILE).when(reason.isNotNull(), BAD_RECORD).otherwise(RECORD).alias("outcome"))


def store_parsed(parsed: DataFrame, path: str) -> DataFrame:
    """Store parsed files by outcome, so that unusable ones lie apart; returns the good records."""
    parsed.write.mode("overwrite").partitionBy("outcome").parquet(path)
    stored = parsed.sparkSession.read.schema(parsed.schema).parquet(path)
    return stored.where(F.col("outcome") == RECORD).drop("outcome", "reason")


def quarantined(spark: SparkSession, path: str) -> DataFrame:
    """Files and records of a stored parse that could not be used, with their reasons."""
    stored = spark.read.schema("file_id bigint, record_no bigint, reason string, outcome string").parquet(path)
    return stored.where(F.col("outcome") != RECORD).select("outcome", "file_id", "record_no", "reason")
