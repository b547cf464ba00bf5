"""Analyses of valued sales for the dashboard, stock control and pricing.

Sales are first added up per product and day, value or group, on the tasks that read them.  What
then meets in one place per product is a list of days or distinct quantities, never its sales.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.dates import sale_day
from tendero.functions.values import nan_to_null, strip_space, utc_day, zero_if_null
from tendero.operators.current import catalog_price_changes
from tendero.sources.tables import gathered


def valued_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current sales that have a quantity and a catalogue price, each once, with value and profit."""
    priced = catalog.select(F.col("id").alias("_id"), "title", "category", nan_to_null("price").alias("_price"))
    value = F.col("quantity") * F.col("_price")
    return sales.where("quantity IS NOT NULL").join(
        priced.where("_price IS NOT NULL"), F.col("product_id") == F.col("_id")).select(
        "sale_id", "product_id", "quantity", "sale_date", "store_code", "title", "category",
        value.alias("value"), (value - nan_to_null("cost") * F.col("quantity")).alias("profit"))


def dashboard_cube(valued: DataFrame) -> DataFrame:
    """Sales, products, units, revenue and profit by month, category and channel, with all subtotals.

    Sales are summed per finest group and product.  A product counts in a subtotal by the first of its
    groups there, so the eight groupings are made from one row per finest group, without products.
    """
    dimensions = {"month": F.trunc(sale_day("sale_date"), "month"), "category": F.col("category"),
                  "channel": F.upper(strip_space("store_code"))}
    names, measures = list(dimensions), ["sales", "units", "revenue", "profit"]
    finest = gathered(valued.groupBy(*[c.alias(n) for n, c in dimensions.items()], "product_id").agg(
        F.count("*").alias("sales"), F.sum("quantity").alias("units"), F.sum("value").alias("revenue"),
        zero_if_null(F.sum("profit")).alias("profit")), "product_id")
    firsts = {frozenset(names): F.count("*")}
    for turn in range(len(names)):          # the choices that start one order of the names share its sort
        order = names[turn:] + names[:turn]
        for n in range(min(turn, 1), len(names)):
            place = F.row_number().over(Window.partitionBy("product_id", *order[:n]).orderBy(*order[n:]))
            flag = "_first_" + "_".join(order[:n])
            finest = finest.withColumn(flag, place == 1)
            firsts[frozenset(order[:n])] = F.count_if(flag)
    splits = [[n for n, on in zip(names, choice) if on] for choice in product([True, False], repeat=len(names))]
    groups = finest.groupBy(*names).agg(*[F.sum(m).alias(m) for m in measures], F.array(
        *[F.struct(*[F.lit(n in chosen).alias(f"by_{n}") for n in names], firsts[frozenset(chosen)].alias("products"))
          for chosen in splits]).alias("_splits"))
    split = groups.select(*names, *measures, F.inline("_splits"))
    return split.groupBy(*[f"by_{n}" for n in names], *[F.when(F.col(f"by_{n}"), F.col(n)).alias(n) for n in names]).agg(
        *[F.sum(m).alias(m) for m in ("sales", "products", *measures[1:])])


def quantity_outliers(sales: DataFrame, factor: float = 10) -> DataFrame:
    """Sales whose quantity is more than ``factor`` times their product's exact median.

    The median comes from the number of sales per distinct quantity.  Only sales with a positive
    quantity count.
    """
    positive = sales.where("quantity > 0 AND product_id IS NOT NULL")
    per_value = positive.groupBy("product_id", "quantity").agg(F.count("*").alias("_n"))
    up_to = Window.partitionBy("product_id").orderBy("quantity")
    whole = Window.partitionBy("product_id")
    placed = per_value.withColumn("_end", F.sum("_n").over(up_to)).withColumn("product_sales", F.sum("_n").over(whole))

    def at(place: Column) -> Column:
        """The quantity at a place (from 1) among all sales of the product in order."""
        return F.min(F.when(F.col("_end") >= place, F.col("quantity"))).over(whole)

    middle = (at(F.floor((F.col("product_sales") + 1) / 2)) + at(F.floor(F.col("product_sales") / 2) + 1)) / 2
    # Few quantities are outliers, so the sales are matched with a short list of them.
    far = placed.withColumn("_units", F.sum(F.col("quantity") * F.col("_n")).over(whole)).withColumn(
        "usual_quantity", middle).where(F.col("quantity") > F.col("usual_quantity") * factor)
    return positive.select("sale_id", "product_id", "quantity").join(
        far.drop("_n", "_end"), ["product_id", "quantity"]).select(
        "sale_id", "product_id", "quantity", "usual_quantity", "product_sales",
        (F.col("quantity") / F.col("_units")).alias("unit_share"))


def product_revenue(valued: DataFrame) -> DataFrame:
    """Revenue per product, rounded to cents."""
    return valued.groupBy("product_id").agg(F.round(F.sum("value"), 2).alias("revenue"))


def abc_classes(revenue: DataFrame, path: str, a: float = 0.8, b: float = 0.95) -> DataFrame:
    """Class each product by the share of revenue that better-selling products bring.

    The running share over all products needs no task that sees them all: products are stored at
    ``path`` in ranges of revenue, and each range starts from the sum of the ranges before it.
    Products with a revenue of 0 or less are class C and have no share.
    """
    ranges = revenue.repartitionByRange(F.col("revenue").desc(), "product_id").withColumn("_range", F.spark_partition_id())
    ranges.write.mode("overwrite").parquet(path)
    stored = revenue.sparkSession.read.parquet(path)
    cents = F.round(F.greatest("revenue", F.lit(0.0)) * 100).cast("decimal(38,0)")
    sums = stored.groupBy("_range").agg(F.sum(cents).alias("_sum"))       # one row per range
    starts = sums.select("_range", (F.sum("_sum").over(Window.orderBy("_range")) - F.col("_sum")).alias("_start"),
                         F.sum("_sum").over(Window.partitionBy()).alias("_total"))
    in_order = Window.partitionBy("_range").orderBy(F.col("revenue").desc(), "product_id")
    before = F.sum(cents).over(in_order) - cents
    share = F.when(F.col("revenue") > 0, (F.col("_start") + F.col("_before")).cast("double") / F.col("_total").cast("double"))
    return stored.withColumn("_before", before).join(starts, "_range").select(
        "product_id", "revenue", share.alias("share_before")).withColumn(
        "class", F.when(F.col("share_before") < a, "A").when(F.col("share_before") < b, "B").otherwise("C"))


def price_change_effect(sales: DataFrame, product_feed: DataFrame, days: int = 28) -> DataFrame:
    """Units sold in the ``days`` before and from each price change on.

    Sales become running totals per product and day; a change reads the totals at three days.  So
    changes close together may share sales, and no sale is compared with a change.
    """
    changes = catalog_price_changes(product_feed).where("change_pct IS NOT NULL").select(
        "id", "fetched_at", "change_pct", utc_day("fetched_at").alias("_day"))
    dated = sales.where("quantity IS NOT NULL").select("product_id", "quantity", sale_day("sale_date").alias("_on")).where(
        "_on IS NOT NULL")
    daily = dated.groupBy("product_id", "_on").agg(F.sum("quantity").alias("_units"))
    span = daily.agg(F.min("_on").alias("first"), F.max("_on").alias("last"))
    # The end of the day before the first window, between both, and at the end of the second.
    asked = changes.select("id", "fetched_at", F.posexplode(F.array(
        *[F.date_add("_day", d) for d in (-days - 1, -1, days - 1)])).alias("_which", "_on"))
    running = F.sum("_units").over(Window.partitionBy("product_id").orderBy("_on"))    # whole days
    totals = daily.unionByName(asked.withColumnRenamed("id", "product_id"), True).withColumn(
        "_total", zero_if_null(running)).where("_which IS NOT NULL").groupBy(F.col("product_id").alias("id"), "fetched_at").agg(
        *[F.max(F.when(F.col("_which") == i, F.col("_total"))).alias(f"_t{i}") for i in range(3)])
    before, after = F.col("_t1") - F.col("_t0"), F.col("_t2") - F.col("_t1")
    inside = (F.date_sub("_day", days) >= span.select("first").scalar()) & (
        F.date_add("_day", days - 1) <= span.select("last").scalar())
    return changes.join(totals, ["id", "fetched_at"]).select(
        "id", "fetched_at", "change_pct", before.alias("units_before"), after.alias("units_after"),
        F.when(before > 0, (after - before) / before * 100).alias("units_change_pct"),
        F.coalesce(inside, F.lit(False)).alias("complete"))


# Periods averaged, and what share of the average is expected, in the order of preference.
AVERAGED = (1, 2, 3, 6, 12)
EXPECTED = (1.0, 0.75, 0.5)


def demand_forecast(sales: DataFrame, days: int = 28) -> DataFrame:
    """Forecast each product's units of the next ``days`` days, and of the last ones as a backtest.

    A forecast is a share of the average of the product's latest periods.  How many periods and what
    share is chosen once for all products: the choice that would have forecast the period before
    with the smallest total error.  The backtest sees no sale of the days it forecasts.
    """
    day = sale_day("sale_date")
    sold = sales.where("product_id IS NOT NULL AND quantity > 0").select(
        "product_id", "quantity", day.alias("_on"), utc_day("loaded_at").alias("_loaded")).where("_on <= _loaded")
    last = sold.select(F.max("_on")).scalar()
    periods = max(AVERAGED) + 2
    age = F.floor(F.datediff(last, "_on") / days)
    units = sold.withColumn("_age", age).groupBy("product_id").agg(
        *[zero_if_null(F.sum(F.when(F.col("_age") == i, F.col("quantity")))).cast("bigint").alias(f"_u{i}")
          for i in range(periods + 1)])

    choices = list(product(AVERAGED, EXPECTED))

    def forecasts(newest: int) -> list[Column]:
        """Every choice's forecast from the periods of age ``newest`` and more."""
        return [sum(F.col(f"_u{newest + i}") for i in range(n)) / F.lit(n) * F.lit(share) for n, share in choices]

    errors = [F.struct(F.sum(F.abs(guess - F.col(f"_u{at}"))).alias("error"), F.lit(i).alias("choice"))
              for at in (0, 1) for i, guess in enumerate(forecasts(at + 1))]
    best = units.agg(F.array_min(F.array(*errors[:len(choices)])).alias("now"),
                     F.array_min(F.array(*errors[len(choices):])).alias("then"))
    chosen = [F.get(F.array(*forecasts(newest)), best.select(F.col(f"{side}.choice")).scalar())
              for newest, side in ((1, "then"), (0, "now"))]
    return units.select("product_id", F.col("_u1").alias("baseline_units"), F.col("_u0").alias("actual_units"),
                        chosen[0].alias("backtest_units"), chosen[1].alias("forecast_units"))


def revenue_bridge(valued_at_sale: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each month's change in revenue per category, by volume, by price and by assortment.

    ``valued_at_sale`` are sales with their value at the price of their day.  A product sold in both
    months changes revenue by its units at the old average price (volume) and by the rest (price);
    one that started or stopped selling changes the assortment.
    """
    monthly = valued_at_sale.where("value_at_sale IS NOT NULL").groupBy(
        "product_id", F.trunc("sale_day", "month").alias("_in")).agg(
        F.sum("quantity").alias("_units"), F.sum("value_at_sale").alias("_value"))
    last = monthly.select(F.max("_in")).scalar()
    # A month's sums stand on one side of its own change and on the other side of the next month's.
    sides = gathered(monthly, "product_id").select("product_id", "_units", "_value", F.posexplode(
        F.array("_in", F.add_months("_in", 1))).alias("_ago", "month")).where(F.col("month") <= last)

    def side(ago: int, value: str) -> Column:
        return zero_if_null(F.sum(F.when(F.col("_ago") == ago, F.col(value))))

    changes = sides.groupBy("product_id", "month").agg(
        side(0, "_units").alias("u1"), side(0, "_value").alias("r1"), side(1, "_units").alias("u0"), side(1, "_value").alias("r0"))
    stayed, change = (F.col("u0") > 0) & (F.col("u1") > 0), F.col("r1") - F.col("r0")
    volume = F.when(stayed, (F.col("u1") - F.col("u0")) * F.col("r0") / F.col("u0")).otherwise(0.0)
    effects = {"revenue_before": F.col("r0"), "revenue": F.col("r1"), "volume_effect": volume,
               "price_effect": F.when(stayed, change - volume).otherwise(0.0),
               "assortment_effect": F.when(stayed, 0.0).otherwise(change)}
    # Rounded twice, so that the last bits of a binary sum do not decide a cent.
    return changes.join(catalog.select(F.col("id").alias("product_id"), "category"), "product_id").groupBy(
        "month", "category").agg(*[F.round(F.round(F.sum(v), 6), 2).alias(n) for n, v in effects.items()])
