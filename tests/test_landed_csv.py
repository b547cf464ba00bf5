"""Landed CSV texts become typed records; what cannot be used is set aside with a reason."""

import csv
import datetime as dt
import io
import re

from tendero.plans import jobs
from tendero.plans.landed_files import parse_landed_sales, product_results, run_from_files, stock_from_files
from tendero.schemas import CATALOG_PAYLOADS, LANDED_FILES, PRODUCT_FEED
from tendero.sources.landed_csv import quarantined
from tendero.sources.tables import read_table
from tests.conftest import data_dir

DAY = dt.datetime(2025, 3, 1)


def _files(spark, *rows):
    return spark.createDataFrame(
        [(i, name, kind, DAY + dt.timedelta(days=day), body) for i, (name, kind, day, body) in enumerate(rows, 1)],
        LANDED_FILES)


def test_headers_quotes_line_ends_and_missing_values(spark, tmp_path):
    files = _files(
        spark,
        ("a", "sales", 0, "﻿ Quantity ,note,PRODUCT_ID,sale_date\r\n2.0,\"one, \"\"two\"\"\r\n\r\nthree\",7, 2025-02-30 \r\n"
                          "\r\nNA,,8\r\n1,x,9,n/a\r\n"),
        ("b", "sales", 0, "product_id,quantity,cost\n1,-3,2.50\n2,1.5,1\n3,4,free\n4,4,1,9\nnull,99999999999999999999,\n5,0,NaN"),
        ("c", "sales", 0, "product_id,amount\n1,2\n"),
        ("d", "sales", 0, "product_id,quantity\n"),
        ("e", "sales", 0, ""),
        ("f", "inventory", 0, "product_id,current_stock\n1,2\n"),
        ("g", "sales", 1, "product_id,quantity\n11,1\n"),
        ("g", "sales", 1, "product_id,quantity\n12,1\n"),
        ("g", "sales", 0, "product_id,quantity\n13,1\n"))
    path = str(tmp_path / "sales")
    good = parse_landed_sales(files, path).drop("landed_at")
    assert sorted(map(tuple, good.collect()), key=lambda r: r[:2]) == [
        (1, 1, 7, 2, " 2025-02-30 ", 0.0), (1, 2, 8, None, None, 0.0), (1, 3, 9, 1, None, 0.0),
        (2, 1, 1, -3, None, 2.5), (2, 6, 5, 0, None, None), (8, 1, 12, 1, None, 0.0)]
    aside = {(r.file_id, r.record_no): (r.outcome, r.reason) for r in quarantined(spark, path).collect()}
    assert aside == {
        (2, 2): ("bad_record", "quantity is not a whole number"),
        (2, 3): ("bad_record", "cost is not a number"),
        (2, 4): ("bad_record", "more fields than the header"),
        (2, 5): ("bad_record", "quantity is not a whole number"),
        (3, 0): ("bad_file", "missing columns: quantity; available: product_id, amount"),
        (5, 0): ("bad_file", "missing columns: product_id, quantity; available: ")}


def test_every_record_of_the_landed_files(spark):
    """The same records as plain Python finds in the whole tables."""
    missing = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}
    for folder in ("sf0.01", "odd"):
        files = read_table(spark, data_dir(folder), "landed_files").where("dataset = 'sales'").collect()
        last = {f.file_name: f for f in sorted(files, key=lambda f: (f.landed_at, f.file_id))}
        want = []
        for file in last.values():
            rows = [r for r in csv.reader(io.StringIO(file.body.lstrip("﻿"), newline="")) if r]
            names = [n.strip().lower() for n in rows[0]] if rows else []
            if not {"product_id", "quantity"} <= set(names):
                continue
            for number, row in enumerate(rows[1:], 1):
                value = {n: (None if v in missing else v) for n, v in zip(names, row)}
                numbers = [value.get("product_id"), value.get("quantity")]
                if len(row) > len(names) or any(v and not re.fullmatch(r"-?\d+(\.0+)?", v) for v in numbers) or (
                        value.get("cost") and not re.fullmatch(r"-?\d+(\.\d+)?", value["cost"])):
                    continue
                cost = (float(value["cost"]) if value.get("cost") else None) if "cost" in names else 0.0
                want.append((file.file_id, number, *(v and int(float(v)) for v in numbers), value.get("sale_date"), cost))
        got = sorted(map(tuple, jobs.parse_landed_sales(spark, data_dir(folder)).collect()), key=lambda r: r[:2])
        assert got == sorted(want, key=lambda r: r[:2]) and len(got) > 1000


def test_stock_is_the_last_record_of_the_latest_file_with_one(spark, tmp_path):
    files = _files(
        spark, ("a", "inventory", 2, "current_stock,product_id\n4,1\n3,1\n"),
        ("b", "inventory", 1, "product_id,current_stock,min_stock,category\n1,9,9,x\n2,7.0,,x\n2,oops,1,x\n"))
    found = stock_from_files(files, str(tmp_path / "stock"))
    assert sorted(map(tuple, found.collect())) == [(1, 3, 5), (2, 7, None)]


def test_run_from_files(spark, tmp_path):
    files = _files(
        spark, ("s", "sales", 0, "product_id,quantity,sale_date,cost\n1,2,2025-03-01,4\n1,-1,2025-03-01,\n2,5,,1\n9,1,,1\n3,1,,1\n1,,,1\n"),
        ("i", "inventory", 0, "product_id,current_stock,min_stock\n1,3,10\n3,5,5\n"))
    feed = spark.createDataFrame(
        [(1, "old", 1.0, None, "toys", "i", None, DAY), (2, "b", float("nan"), None, "toys", "i", None, DAY),
         (3, "c", 2.0, None, None, "i", None, DAY)], PRODUCT_FEED)
    responses = spark.createDataFrame(
        [(1, DAY + dt.timedelta(days=1), "/p", 200, '[{"id": 1, "title": "new", "price": "10.5", "category": "toys"}]'),
         (2, DAY, "/p", 500, "{}")], CATALOG_PAYLOADS)
    found = run_from_files(spark, files, responses, feed, str(tmp_path), "run")
    assert sorted(map(tuple, found.collect())) == [
        (1, "new", "toys", 1, 10.5, 13.0, 3, 10, 7), (3, "c", None, 1, 2.0, 1.0, 5, 5, None)]
    assert spark.read.parquet(f"{tmp_path}/work/run_id=run/unusable_responses").count() == 1
    assert spark.read.parquet(f"{tmp_path}/results/stock_critico/run_id=run").count() == 1
    assert spark.read.parquet(f"{tmp_path}/raw/run_id=run/landed_files").count() == 2
    assert product_results(spark.read.parquet(f"{tmp_path}/work/run_id=run/rows")).count() == 2
