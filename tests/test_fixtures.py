"""Small hand-built inputs: a recorded daily run's results, and edge cases."""

import math

import pytest

from tendero.operators import metrics, stock
from tendero.operators.conform import conform_inputs
from tendero.operators.enrich import (dropped_rows, joined_sales, valid_rows,
                                      with_category_units)

GOLDEN_PRODUCTS = [
    (1, "Fjallraven - Foldsack No. 1 Backpack, Fits 15 Laptops", 109.95, "men's clothing"),
    (2, "Mens Casual Premium Slim Fit T-Shirts ", 22.30, "men's clothing"),
    (3, "Mens Cotton Jacket", 55.99, "men's clothing"),
    (4, "Mens Casual Slim Fit", 15.99, "men's clothing"),
    (5, "John Hardy Women's Legends Naga Gold & Silver Dragon Station Chain Bracelet", 695.00,
     "jewelery"),
]
GOLDEN_SALES = [(1, 3, "2024-10-10"), (2, 5, "2024-10-11"), (3, 1, "2024-10-12"),
                (4, 2, "2024-10-13"), (5, 4, "2024-10-14")]
GOLDEN_INVENTORY = [(1, 10, 5), (2, 5, 10), (3, 8, 5), (4, 3, 10), (5, 9, 5)]

PRODUCTS_DDL = "id long, title string, price double, category string"


@pytest.fixture(scope="module")
def golden(spark):
    products = spark.createDataFrame(GOLDEN_PRODUCTS, PRODUCTS_DDL)
    sales = spark.createDataFrame(GOLDEN_SALES, "product_id long, quantity long, sale_date string")
    inventory = spark.createDataFrame(GOLDEN_INVENTORY,
                                      "product_id long, current_stock long, min_stock long")
    return valid_rows(joined_sales(conform_inputs(products, sales, inventory)))


def test_golden_enriched_values(golden):
    rows = {r["product_id"]: r for r in with_category_units(golden).collect()}
    assert [round(rows[i]["total_sale_value"], 2) for i in range(1, 6)] == \
        [329.85, 111.50, 55.99, 31.98, 2780.00]
    assert [rows[i]["rentabilidad"] for i in range(1, 6)] == \
        [rows[i]["total_sale_value"] for i in range(1, 6)]
    assert [rows[i]["ventas_totales_categoria"] for i in range(1, 6)] == [11, 11, 11, 11, 4]


# Table rows of the daily report recorded for the inputs above.
RECORDED_CRITICAL = [
    "Mens Casual Premium Slim Fit T-Shirts               5           10          5",
    "Mens Casual Slim Fit                                3           10          7",
]
RECORDED_TOP = [
    "1    Mens Casual Premium Slim Fit T-Shirts                       5",
    "2    John Hardy Women's Legends Naga Gold & Silv                 4",
    "3    Fjallraven - Foldsack No. 1 Backpack, Fits                  3",
    "4    Mens Casual Slim Fit                                        2",
    "5    Mens Cotton Jacket                                          1",
]
RECORDED_CATEGORIES = [
    "men's clothing                      11 $        529.32 $        529.32",
    "jewelery                             4 $      2,780.00 $      2,780.00",
]
RECORDED_PROFIT = [
    "John Hardy Women's Legends Naga Gold & Silv   $           2,780.00",
    "Fjallraven - Foldsack No. 1 Backpack, Fits    $             329.85",
    "Mens Casual Premium Slim Fit T-Shirts         $             111.50",
    "Mens Cotton Jacket                            $              55.99",
    "Mens Casual Slim Fit                          $              31.98",
]
RECORDED_KPIS = [
    "  Total de registros procesados: 5", "  Productos únicos: 5", "  Categorías distintas: 2",
    "  Total de unidades vendidas: 15", "  Valor total de ventas: $3,309.32",
    "  Rentabilidad total: $3,309.32", "  Margen promedio: 100.00%",
]
RECORDED_CHECKS = [
    "✓ ESTADO GENERAL: TODOS LOS TESTS PASARON",
    "    [OK] Precios No Negativos: ✓ PASÓ",
    "    [OK] Stock Valido: ✓ PASÓ",
    "    [OK] Categorias No Nulas: ✓ PASÓ",
]


EDGE_PRODUCTS = [(1, "Lamp", 10.0, "home"), (2, "Lamp", 20.0, "home"), (3, None, 5.0, "toys"),
                 (4, "Cable", 4.0, None), (5, "Mug ", 3.0, ""), (6, "Ghost", None, "home"),
                 (7, "Coupon", -2.0, "toys"), (8, "Shelf", 50.0, "home")]
EDGE_SALES = [(1, 2, "2024-01-01", 6.0), (1, 1, "2024-01-02", None), (2, 3, "2024-01-02", 25.0),
              (3, 4, "2024-01-03", 1.0), (4, 5, "2024-02-30", 1.0), (5, 1, None, None),
              (6, 1, "2024-01-04", 1.0), (7, 1, "2024-01-04", 0.0), (99, 1, "2024-01-05", 1.0),
              (1, None, "2024-01-05", 6.0)]
EDGE_INVENTORY = [(1, 2, 5), (2, 5, 5), (3, 9, 5), (3, 1, 5), (4, -1, None), (6, 0, 5),
                  (7, 8, 5), (8, 0, 5)]
SALES_DDL = "product_id long, quantity long, sale_date string, cost double"
INVENTORY_DDL = "product_id long, current_stock long, min_stock long"


@pytest.fixture(scope="module")
def edge(spark):
    conformed = conform_inputs(spark.createDataFrame(EDGE_PRODUCTS, PRODUCTS_DDL),
                               spark.createDataFrame(EDGE_SALES, SALES_DDL),
                               spark.createDataFrame(EDGE_INVENTORY, INVENTORY_DDL))
    joined = joined_sales(conformed)
    return joined, valid_rows(joined)


def test_edge_counts_and_category_units(edge):
    joined, rows = edge
    assert (joined.count(), dropped_rows(joined).count(), rows.count()) == (11, 3, 8)
    units = {r.category: r.ventas_totales_categoria for r in with_category_units(rows).collect()}
    assert units == {"home": 6, "toys": 9, "": 1, None: None}


def test_edge_results(edge):
    _, rows = edge
    per_product = metrics.product_sales(rows)
    crit = stock.critical_stock(rows).orderBy("product_id").collect()
    assert [(r.product_id, r.current_stock, r.min_stock, r.deficit) for r in crit] == \
        [(1, 2, 5, 3), (3, 1, 5, 4)]
    ranking = {(r.product_id, r.total_vendido) for r in metrics.product_ranking(per_product).collect()}
    assert ranking == {(4, 5), (1, 3), (2, 3), (5, 1), (7, 1)}
    cats = [tuple(r) for r in metrics.category_ranking(per_product).collect()]
    assert cats == [("toys", 9, 38.0, 30.0), ("home", 6, 90.0, -7.0), ("", 1, 3.0, 0.0)]
    top = [(r.title, r.rentabilidad) for r in metrics.top_profitable_titles(per_product).collect()]
    assert top == [("Cable", 15.0), ("Mug ", 0.0), ("Coupon", -2.0), ("Lamp", -7.0)]
    k = metrics.report_kpis(per_product).first()
    assert (k.productos, k.categorias, k.unidades, k.ventas, k.rentabilidad) == (6, 3, 21, 151, 38)
    assert round(k.margen, 2) == 25.17


def test_missing_required_column_names_missing_and_available(spark):
    products = spark.createDataFrame(GOLDEN_PRODUCTS, PRODUCTS_DDL)
    sales = spark.createDataFrame([(1, "2024-10-10")], "product_id long, sale_date string")
    inventory = spark.createDataFrame(GOLDEN_INVENTORY, INVENTORY_DDL)
    with pytest.raises(ValueError, match=r"quantity.*available.*product_id"):
        conform_inputs(products, sales, inventory)


def test_defaults_for_absent_min_stock_and_cost(spark):
    products = spark.createDataFrame(GOLDEN_PRODUCTS, PRODUCTS_DDL)
    sales = spark.createDataFrame(GOLDEN_SALES, "product_id long, quantity long, sale_date string")
    inventory = spark.createDataFrame([(p, s) for p, s, _ in GOLDEN_INVENTORY],
                                      "product_id long, current_stock long")
    rows = valid_rows(joined_sales(conform_inputs(products, sales, inventory)))
    crit = [(r.product_id, r.deficit) for r in stock.critical_stock(rows).collect()]
    assert crit == [(4, 2)]
    assert all(r.cost == 0.0 for r in rows.collect())


def test_clash_that_removes_quantity_fails(spark):
    products = spark.createDataFrame(GOLDEN_PRODUCTS, PRODUCTS_DDL)
    sales = spark.createDataFrame(GOLDEN_SALES, "product_id long, quantity long, sale_date string")
    inventory = spark.createDataFrame([(1, 10, 5, 3)], INVENTORY_DDL + ", quantity long")
    with pytest.raises(ValueError, match="quantity"):
        joined_sales(conform_inputs(products, sales, inventory))


def test_shared_columns_get_suffixes_and_headers_normalise(spark):
    products = spark.createDataFrame(GOLDEN_PRODUCTS, " ID long, Title string, PRICE double, category string")
    sales = spark.createDataFrame([(1, 3, "a")], "Product_ID long, quantity long, note string")
    inventory = spark.createDataFrame([(1, 10, 5, "b")], INVENTORY_DDL + ", note string")
    joined = joined_sales(conform_inputs(products, sales, inventory))
    assert {"note_x", "note_y"} <= set(joined.columns)


def test_nan_price_is_missing(spark):
    products = spark.createDataFrame([(1, "A", math.nan, "c"), (2, "B", 1.0, "c")], PRODUCTS_DDL)
    sales = spark.createDataFrame([(1, 1, "2024-01-01", 0.0), (2, 1, "2024-01-01", 0.0)], SALES_DDL)
    inventory = spark.createDataFrame([(1, 1, 1)], INVENTORY_DDL)
    rows = valid_rows(joined_sales(conform_inputs(products, sales, inventory)))
    assert [r.product_id for r in rows.collect()] == [2]


def _golden_with(spark, products=GOLDEN_PRODUCTS, sales=GOLDEN_SALES, inventory=GOLDEN_INVENTORY,
                 inventory_ddl=INVENTORY_DDL, sales_ddl="product_id long, quantity long, sale_date string"):
    return valid_rows(joined_sales(conform_inputs(
        spark.createDataFrame(products, PRODUCTS_DDL), spark.createDataFrame(sales, sales_ddl),
        spark.createDataFrame(inventory, inventory_ddl))))
