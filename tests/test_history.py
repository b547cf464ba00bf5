"""Past states follow from recorded versions; small cases worked out by hand."""

import datetime as dt

from tendero.operators.history import month_restatements, run_history, stock_movement, stock_out_periods
from tendero.schemas import PRODUCT_FEED, SALES_FEED, STOCK_COUNTS


def at(month: int, day: int) -> dt.datetime:
    return dt.datetime(2025, month, day, 12)


def sales(spark, *rows):
    """(sale id, product, quantity, sale date, cost, time loaded)"""
    return spark.createDataFrame([(i, p, q, d, c, None, None, "f", t) for i, p, q, d, c, t in rows], SALES_FEED)


def catalog(spark, *rows):
    return spark.createDataFrame([(i, None, p, None, None, "i", None, t) for i, p, t in rows], PRODUCT_FEED)


def counts(spark, *rows):
    return spark.createDataFrame([(p, w, t, c, m) for p, w, t, c, m in rows], STOCK_COUNTS)


def test_each_report_uses_what_was_known_then(spark):
    found = run_history(
        sales(spark, (1, 1, 2, None, 1.0, at(1, 5)), (1, 1, 3, None, None, at(3, 5)), (1, 1, 3, None, None, at(3, 5)),
              (2, 2, 4, None, float("nan"), at(1, 6)), (2, 1, 4, None, 0.5, at(5, 1)), (3, None, 9, None, 1.0, at(1, 7))),
        catalog(spark, (1, 10.0, at(1, 1)), (1, 20.0, at(3, 31)), (2, 5.0, at(2, 1)), (1, None, at(6, 1))),
        counts(spark, (1, "a", at(1, 2), 1, 5), (1, "a", at(2, 2), 9, 5), (1, "b", at(3, 9), 0, 1),
               (2, "a", at(2, 1), 0, 5)))
    assert [tuple(r) for r in found.orderBy("month").collect()] == [
        (dt.date(2025, 1, 1), 1, 2, 20.0, 18.0, 1, 1, 0),
        # By the end of March product 1 was refilled and is low again elsewhere; product 2 has a price.
        (dt.date(2025, 3, 1), 2, 7, 80.0, 0.0, 2, 1, 0),
        (dt.date(2025, 5, 1), 2, 7, 140.0, 78.0, 1, 0, 1)]


def test_late_and_corrected_sales_restate_their_month(spark):
    found = month_restatements(
        sales(spark, (1, 1, 2, "2025-01-10", None, at(1, 11)), (1, 1, 5, "2025-01-10", None, at(2, 1)),      # corrected
              (2, 1, 1, "2025-01-31", None, at(2, 2)),                                                        # late
              (3, 1, 7, "2025-01-20", None, at(1, 21)), (3, 1, 7, "2025-02-20", None, at(2, 21)),             # moved
              (4, 1, 1, "2025-02-03", None, at(2, 4)), (5, 2, 1, "2025-02-03", None, at(2, 4)), (6, 1, 1, "?", None, at(2, 4))),
        catalog(spark, (1, 2.0, at(1, 1)), (2, float("nan"), at(1, 1))))
    assert [tuple(r) for r in found.orderBy("month").collect()] == [
        (dt.date(2025, 1, 1), 9, 18.0, 6, 12.0, 1, 2), (dt.date(2025, 2, 1), 8, 16.0, 8, 16.0, 0, 0)]


def test_ledger_carries_stock_across_months(spark):
    found = stock_movement(counts(
        spark, (1, "a", at(1, 1), 10, 0), (1, "a", at(1, 9), 4, 0), (1, "a", at(1, 9), 4, 0), (2, "a", at(2, 1), 3, 0),
        (1, "a", at(4, 1), 6, 0), (1, "a", at(4, 2), None, 0), (2, "a", at(4, 2), -1, 0)))
    assert [tuple(r)[1:] for r in found.orderBy("month").collect()] == [
        (dt.date(2025, 1, 1), 0, 10, 6, 4), (dt.date(2025, 2, 1), 4, 3, 0, 7), (dt.date(2025, 4, 1), 7, 2, 4, 5)]


def test_stock_outs_start_end_and_stay_open(spark):
    found = stock_out_periods(counts(
        spark, (1, "a", at(1, 1), 0, 0), (1, "a", at(1, 2), None, 0), (1, "a", at(1, 3), -2, 0), (1, "a", at(1, 5), 1, 0),
        (1, "a", at(1, 6), 2, 0), (1, "a", at(1, 7), 0, 0), (1, "b", at(1, 1), 5, 0)))
    assert [tuple(r) for r in found.orderBy("started_at").collect()] == [
        (1, "a", at(1, 1), at(1, 5), 2, 4.0), (1, "a", at(1, 7), None, 1, None)]


def test_no_history(spark):
    nothing = sales(spark), catalog(spark), counts(spark)
    assert run_history(*nothing).count() == 0
    assert month_restatements(*nothing[:2]).count() == 0
    assert stock_movement(nothing[2]).count() == stock_out_periods(nothing[2]).count() == 0
