"""What was known when: past reports, late corrections, stock ledgers and stock-outs.

Histories are read once.  Each version of a record becomes a difference at the moment it takes
effect and an opposite one when the next version replaces it; sums over time then give every past
state, however many months there are.  Differences are added up per key and month before they are
put in order, so a product with very many sales is no larger than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.dates import sale_day
from tendero.functions.values import MICROS_PER_DAY, nan_to_null, utc_day, zero_if_null
from tendero.sources.tables import gathered


def month_of(ts: Column | str) -> Column:
    """The first day of a timestamp's UTC calendar month."""
    return F.trunc(utc_day(ts), "month")


def _replaced_at(df: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """Distinct versions per key with ``_until``, the time of the next one."""
    return gathered(df, *keys).dropDuplicates([*keys, time_col]).withColumn(
        "_until", F.lead(time_col).over(Window.partitionBy(*keys).orderBy(time_col)))


def _differences(versions: DataFrame, time_col: str, key: str, values: dict[str, Column], report: Column) -> DataFrame:
    """Sums per key and report month of what versions add when they start and take away when they end."""
    sides = F.array(F.struct(F.col(time_col).alias("at"), F.lit(1).alias("sign")),
                    F.struct(F.col("_until").alias("at"), F.lit(-1).alias("sign")))
    events = versions.select(F.col(key).alias("product_id"), *[v.alias(n) for n, v in values.items()],
                             F.explode(sides).alias("_side")).where("_side.at IS NOT NULL")
    return events.withColumn("_month", month_of("_side.at")).withColumn("month", report).where(
        "month IS NOT NULL").groupBy("product_id", "month").agg(
        *[F.sum(F.col(n) * F.col("_side.sign")).alias(n) for n in values])


def run_history(sales_feed: DataFrame, product_feed: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """What the daily run would have reported at the end of every month in which sales were loaded.

    Each row uses only what had arrived by then: the latest version of each sale, the latest price
    of each product and the latest count of each stock.  ``critical`` counts products with a valid
    sale and a stock below its minimum; ``newly_critical`` and ``recovered`` compare with the row
    before.
    """
    months = sales_feed.select(month_of("loaded_at").alias("month")).distinct()
    # An event shows in the first report at or after it.  There are as few reports as months.
    known = F.array(*[F.lit(row.month) for row in months.collect()]).cast("array<date>")
    report = F.array_min(F.filter(known, lambda m: m >= F.col("_month")))

    cost, quantity = nan_to_null("cost"), F.col("quantity")
    sold = _differences(
        _replaced_at(sales_feed.select("sale_id", "product_id", "quantity", "cost", "loaded_at"), ["sale_id"],
                     "loaded_at").where("product_id IS NOT NULL AND quantity IS NOT NULL"),
        "loaded_at", "product_id",
        {"n": F.lit(1), "units": quantity, "costed": F.when(cost.isNotNull(), quantity).otherwise(0),
         "spent": F.coalesce(cost * quantity, F.lit(0.0))}, report)
    low = F.coalesce((F.col("current_stock") < F.col("min_stock")).cast("int"), F.lit(0))
    short = _differences(_replaced_at(stock_counts, ["product_id", "warehouse"], "counted_at"),
                         "counted_at", "product_id", {"low": low}, report)
    prices = product_feed.withColumn("_month", month_of("fetched_at")).withColumn("month", report).where(
        "month IS NOT NULL").groupBy(F.col("id").alias("product_id"), "month").agg(
        F.max(F.struct("fetched_at", nan_to_null("price").alias("price"))).alias("priced"))

    in_order = Window.partitionBy("product_id").orderBy("month")
    sums = [zero_if_null(F.sum(c).over(in_order)).alias(c) for c in ("n", "units", "costed", "spent", "low")]
    state = sold.unionByName(short, True).unionByName(prices, True).groupBy("product_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("n", "units", "costed", "spent", "low")], F.max("priced").alias("priced")
    ).select("product_id", "month", *sums, F.last("priced", True).over(in_order)["price"].alias("price"))
    kept = F.col("price").isNotNull() & (F.col("n") > 0)
    totals = {"sales": F.when(kept, F.col("n")), "units": F.when(kept, F.col("units")),
              "revenue": F.when(kept, F.col("units") * F.col("price")),
              "profit": F.when(kept, F.col("costed") * F.col("price") - F.col("spent")),
              "critical": F.when(kept & (F.col("low") > 0), 1)}
    reported = state.select("product_id", "month", *[F.coalesce(v, F.lit(0)).alias(n) for n, v in totals.items()])
    changes = reported.select("month", *[
        (F.col(n) - F.lag(n, 1, 0).over(in_order)).alias(n) for n in totals])
    monthly = changes.groupBy("month").agg(
        *[F.sum(n).alias(n) for n in totals], F.count_if(F.col("critical") > 0).alias("newly_critical"),
        F.count_if(F.col("critical") < 0).alias("recovered"))
    so_far = Window.orderBy("month")          # one row per calendar month
    return months.join(monthly, "month", "left").select(
        "month", *[zero_if_null(F.sum(n).over(so_far)).cast("double" if n in ("revenue", "profit") else "bigint")
                   .alias(n) for n in totals],
        zero_if_null(F.col("newly_critical")).alias("newly_critical"), zero_if_null(F.col("recovered")).alias("recovered"))


def month_restatements(sales_feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units and revenue of each sales month when it closed, and as known now.

    A month closes when the next one begins.  Both sides use today's prices, so that only late and
    corrected sales make a difference.
    """
    whole = Window.partitionBy("sale_id")
    versions = _replaced_at(sales_feed.select("sale_id", "product_id", "quantity", "sale_date", "loaded_at"),
                            ["sale_id"], "loaded_at")
    month = F.trunc(sale_day("sale_date"), "month")
    closes = F.unix_date(F.add_months("month", 1)).cast("bigint") * MICROS_PER_DAY
    dated = versions.withColumn("_first", F.min("loaded_at").over(whole)).withColumn(
        "_last", F.max("loaded_at").over(whole)).withColumn("month", month).withColumn("_closes", closes)
    before = lambda name: F.unix_micros(name) < F.col("_closes")
    now = F.col("_until").isNull()
    at_close = before("loaded_at") & (now | ~before("_until"))
    counted = dated.withColumn("_now", now).withColumn("_at_close", at_close).where(
        "month IS NOT NULL AND quantity IS NOT NULL AND (_now OR _at_close)")
    prices = catalog.select(F.col("id").alias("_id"), nan_to_null("price").alias("_price")).where("_price IS NOT NULL")
    valued = counted.join(prices, F.col("product_id") == F.col("_id")).withColumn(
        "_value", F.col("quantity") * F.col("_price"))

    def total(value: str, side: str, kind: str) -> Column:
        return zero_if_null(F.sum(F.when(F.col(side), F.col(value)))).cast(kind)

    per_sale = valued.groupBy("sale_id", "month").agg(
        total("quantity", "_at_close", "bigint").alias("units_at_close"),
        total("_value", "_at_close", "double").alias("revenue_at_close"),
        total("quantity", "_now", "bigint").alias("units_now"), total("_value", "_now", "double").alias("revenue_now"),
        F.bool_or(F.col("_now") & ~before("_first")).alias("_late"),
        F.bool_or(before("_first") & ~before("_last")).alias("_corrected"))
    return per_sale.groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("units_at_close", "revenue_at_close", "units_now", "revenue_now")],
        F.count_if("_late").alias("late_sales"), F.count_if("_corrected").alias("corrected_sales"))


def _known_counts(stock_counts: DataFrame) -> DataFrame:
    """Each count once, without those that give no stock."""
    return stock_counts.where("current_stock IS NOT NULL").dropDuplicates(["product_id", "warehouse", "counted_at"])


def stock_movement(stock_counts: DataFrame) -> DataFrame:
    """Opening stock, units in, units out and closing stock per warehouse and month.

    A count moves the stock by its difference to the count before it, the first by all it counts.
    The closing stock is the sum of all movements so far, so products counted in no later month
    keep their last count.
    """
    by_time = Window.partitionBy("product_id", "warehouse").orderBy("counted_at")
    moved = F.col("current_stock") - F.lag("current_stock", 1, 0).over(by_time)
    monthly = _known_counts(stock_counts).select("warehouse", month_of("counted_at").alias("month"), moved.alias("moved")
                                                 ).groupBy("warehouse", "month").agg(
        F.sum(F.greatest("moved", F.lit(0))).alias("units_in"), F.sum(F.greatest(-F.col("moved"), F.lit(0))).alias("units_out"))
    closing = F.sum(F.col("units_in") - F.col("units_out")).over(Window.partitionBy("warehouse").orderBy("month"))
    return monthly.withColumn("closing_stock", closing).select(
        "warehouse", "month", (F.col("closing_stock") - F.col("units_in") + F.col("units_out")).alias("opening_stock"),
        "units_in", "units_out", "closing_stock")


def stock_out_periods(stock_counts: DataFrame) -> DataFrame:
    """Every period in which a product was out of stock in a warehouse, with its length in days.

    It starts at the first count of 0 or less and ends at the next count above 0; the last one may
    be open.
    """
    keys = ["product_id", "warehouse"]
    by_time = Window.partitionBy(*keys).orderBy("counted_at")
    out = F.col("current_stock") <= 0
    turns = F.coalesce((out != F.lag(out).over(by_time)).cast("int"), F.lit(0))
    runs = _known_counts(stock_counts).withColumn("_out", out).withColumn("_turn", turns).withColumn(
        "_run", F.sum("_turn").over(by_time)).groupBy(*keys, "_run", "_out").agg(
        F.min("counted_at").alias("started_at"), F.count("*").alias("counts"))
    ended = F.lead("started_at").over(Window.partitionBy(*keys).orderBy("_run"))
    days = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(MICROS_PER_DAY)
    return runs.withColumn("ended_at", ended).where("_out").select(
        *keys, "started_at", "ended_at", "counts", days.cast("double").alias("days_out"))
