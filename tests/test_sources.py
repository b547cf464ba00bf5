"""Readers and writers: round trips keep every value, including awkward text."""

import datetime as dt
from tendero.sources.files import read_catalog_json, read_inventory_csv, read_sales_csv


def test_sales_csv_cast_by_name_with_null_tokens(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text(" Quantity ,Product_ID,sale_date,note\nNA,1,2024-10-10,x\n3,2,2024-10-11,\n",
                    encoding="utf-8")
    df = read_sales_csv(spark, str(path))
    assert df.columns == ["quantity", "product_id", "sale_date", "note"]
    assert dict(df.dtypes)["quantity"] == "bigint"
    assert set(map(tuple, df.collect())) == {(None, 1, "2024-10-10", "x"), (3, 2, "2024-10-11", None)}
    inv = tmp_path / "inventory.csv"
    inv.write_text("product_id,current_stock\n1,10\n", encoding="utf-8")
    assert read_inventory_csv(spark, str(inv)).collect()[0].current_stock == 10


def test_catalog_json_array_file(spark, tmp_path):
    path = tmp_path / "products.json"
    path.write_text('[{"id": 1, "title": "Mug", "price": 3.5, "category": "home",'
                    ' "rating": {"rate": 4.1, "count": 7}, "extra": true},'
                    ' {"id": 2, "title": "Caf\\u00e9", "price": null, "category": null}]',
                    encoding="utf-8")
    rows = {r.id: r for r in read_catalog_json(spark, str(path)).collect()}
    assert rows[1].rating["count"] == 7 and rows[2].title == "Café" and rows[2].price is None
