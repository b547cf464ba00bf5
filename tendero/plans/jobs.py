"""Ready-made jobs over a folder of landed tables.

Each function takes a ``SparkSession`` and the folder holding
``product_feed``, ``sales_feed``, ``stock_levels`` and ``catalog_payloads``
(one Parquet table each) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tendero.operators import approx, audits, current, history, insights, metrics, profile, quality, stock
from tendero.operators.conform import conform_inputs
from tendero.operators.enrich import SalesModel, dropped_rows, sales_model
from tendero.plans import report
from tendero.sources import payloads
from tendero.sources.tables import read_landed, read_table


def model(spark: SparkSession, base_dir: str) -> SalesModel:
    return sales_model(read_landed(spark, base_dir))


def _per_product(spark, base_dir):
    """Per-product totals of the enriched rows."""
    return metrics.as_product_sales(model(spark, base_dir).by_product)


# --- current records ---------------------------------------------------------

def dedup_sales(spark, base_dir):
    """One current record per sale id (latest delivery) with its number of versions."""
    return current.dedup_sales(read_table(spark, base_dir, "sales_feed"))


def catalog_current(spark, base_dir):
    """One row per product: its latest catalogue fetch, first fetch time and fetch count."""
    return current.catalog_current(read_table(spark, base_dir, "product_feed"))


def catalog_versions(spark, base_dir):
    """Version history of every product with validity intervals."""
    return current.catalog_versions(read_table(spark, base_dir, "product_feed"))


def catalog_price_changes(spark, base_dir):
    """Every price change between consecutive fetches of a product."""
    return current.catalog_price_changes(read_table(spark, base_dir, "product_feed"))


def parse_catalog_payloads(spark, base_dir):
    """Typed product rows from the usable raw API responses."""
    return payloads.parse_catalog_payloads(read_table(spark, base_dir, "catalog_payloads"))


def catalog_upsert_payloads(spark, base_dir):
    """Current catalogue from feed rows and API payload objects; newest version wins."""
    parsed = payloads.parse_catalog_payloads(read_table(spark, base_dir, "catalog_payloads"))
    return current.catalog_upsert(read_table(spark, base_dir, "product_feed"), parsed)


def payload_ingest_audit(spark, base_dir):
    """Per endpoint: responses, usable and quarantined ones, products, irregular prices."""
    return payloads.payload_ingest_audit(read_table(spark, base_dir, "catalog_payloads"))


# --- enrichment and its results ---------------------------------------------

def conform_inputs_job(spark, base_dir):
    """Each conformed input (current catalogue, current sales, stock) with its row count
    and its column names after conforming."""
    from pyspark.sql import functions as F

    landed = read_landed(spark, base_dir)
    conformed = conform_inputs(current.catalog_current(landed.product_feed),
                               current.dedup_sales(landed.sales_feed).drop("versions"),
                               landed.stock_levels)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
                 F.lit(name).alias("input"), "rows",
                 F.array(*[F.lit(c) for c in df.columns]).alias("columns"))
             for name, df in (("catalog", conformed.catalog), ("sales", conformed.sales),
                              ("inventory", conformed.inventory))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def enrich_sales(spark, base_dir):
    """The enriched sales table, with the category units on every row."""
    return model(spark, base_dir).enriched


def dropped_sale_rows(spark, base_dir):
    """Joined sale rows removed as invalid, with the first reason that applies."""
    return dropped_rows(model(spark, base_dir).joined).select(
        "sale_id", "product_id", "warehouse", "reason")


def critical_stock(spark, base_dir):
    """Sold products below their minimum stock, once per product, with the deficit."""
    return stock.critical_stock(model(spark, base_dir).by_product)


def critical_stock_threshold(spark, base_dir):
    """Critical stock with the threshold factor 1.2 applied to each minimum."""
    return stock.critical_stock(model(spark, base_dir).by_product, factor="1.2")


def stock_cover_days(spark, base_dir):
    """Days of stock left per stocked product at its last-28-days sales rate."""
    landed = read_landed(spark, base_dir)
    return stock.stock_cover_days(current.dedup_sales(landed.sales_feed),
                                  current.catalog_current(landed.product_feed),
                                  landed.stock_levels, 28)


def critical_stock_by_category(spark, base_dir):
    """Critical products, total deficit and worst product per category."""
    return stock.critical_stock_by_category(critical_stock(spark, base_dir))


def catalog_critical_stock(spark, base_dir):
    """Every catalogued product below its minimum, flagging those the sales list misses."""
    m = model(spark, base_dir)
    landed = read_landed(spark, base_dir)
    return stock.catalog_critical_stock(landed.stock_levels, landed.product_feed,
                                        stock.critical_stock(m.by_product))


def product_ranking(spark, base_dir):
    """Every sold (product, title) by units sold, highest first."""
    return metrics.product_ranking(_per_product(spark, base_dir))


def category_ranking(spark, base_dir):
    """Units, revenue and profit per category, by units sold."""
    return metrics.category_ranking(_per_product(spark, base_dir))


def units_by_category_fallback(spark, base_dir):
    """Units per category, descending: the report's fallback section."""
    return metrics.units_by_category(_per_product(spark, base_dir))


def category_units_above_price(spark, base_dir):
    """Units per category counting only products priced above 100."""
    return metrics.category_units_above_price(_per_product(spark, base_dir), 100.0)


def category_margin(spark, base_dir):
    """Category totals with profit margin and share of all units."""
    return metrics.category_margin(category_ranking(spark, base_dir))


def category_top_products(spark, base_dir):
    """The three best-selling products of each category."""
    return metrics.category_top_products(_per_product(spark, base_dir))


def top_products(spark, base_dir):
    """The ten best-selling products with their rank."""
    return metrics.top_products(product_ranking(spark, base_dir))


def top_profitable_titles(spark, base_dir):
    """The five titles with the highest total profit."""
    return metrics.top_profitable_titles(_per_product(spark, base_dir))


def report_kpis(spark, base_dir):
    """Headline totals: rows, products, categories, units, revenue, profit, margin."""
    return metrics.report_kpis(_per_product(spark, base_dir))


def daily_category_sales(spark, base_dir):
    """Units, revenue and profit per sale day and category."""
    return metrics.daily_category_sales(model(spark, base_dir).rows)


def sales_by_channel(spark, base_dir):
    """Units, revenue and profit per sales channel (store code folded)."""
    return metrics.sales_by_channel(model(spark, base_dir).rows)


def returns_by_product(spark, base_dir):
    """Returned beside sold units per product with a return, and the return rate."""
    landed = read_landed(spark, base_dir)
    return metrics.returns_by_product(current.dedup_sales(landed.sales_feed),
                                      current.catalog_current(landed.product_feed))


def product_scorecard(spark, base_dir):
    """Per sold product: units, revenue, profit, margin and low-stock flag."""
    return metrics.product_scorecard(model(spark, base_dir).by_product)


def approx_distinct_counts(spark, base_dir):
    """Sketch estimates of distinct products, categories and sales."""
    return approx.approx_distinct_counts(model(spark, base_dir).rows)


def approx_top_products(spark, base_dir):
    """Products carrying at least 1% of all positive units sold."""
    return approx.heavy_products(model(spark, base_dir).rows, 0.01)


# --- data quality ------------------------------------------------------------

def quality_checks(spark, base_dir):
    """The three checks of the daily run and the overall verdict."""
    return quality.quality_checks(model(spark, base_dir).by_product)


def check_category_present(spark, base_dir):
    """Rows whose category is null or empty."""
    return quality.check_category_present(model(spark, base_dir).by_product)


def check_dates(spark, base_dir):
    """Rows whose sale date is present but not a real ISO date or date-time."""
    return quality.check_dates(model(spark, base_dir).rows)


def check_price_above_cost(spark, base_dir):
    """Rows whose catalogue price does not exceed a known unit cost."""
    return quality.check_price_above_cost(model(spark, base_dir).rows)


def violation_counts(spark, base_dir):
    """Failing rows for all six checks, from one pass."""
    return quality.violation_counts(model(spark, base_dir).rows)


def configured_checks(spark, base_dir):
    """Required columns, minimum price and minimum stock checks with defaults."""
    return quality.configured_checks(model(spark, base_dir).by_product)


# --- report lines ------------------------------------------------------------

def critical_stock_lines(spark, base_dir):
    """The report's aligned line for each critical-stock product."""
    return report.critical_stock_lines(critical_stock(spark, base_dir))


def top_products_lines(spark, base_dir):
    """The report's aligned lines for the ten best sellers."""
    return report.top_products_lines(top_products(spark, base_dir))


def category_lines(spark, base_dir):
    """The report's aligned line for each category total."""
    return report.category_lines(category_ranking(spark, base_dir))


def profit_lines(spark, base_dir):
    """The report's aligned lines for the five most profitable titles."""
    return report.profit_lines(top_profitable_titles(spark, base_dir))


def kpi_lines(spark, base_dir):
    """The report's headline statistics as text lines."""
    return report.kpi_lines(report_kpis(spark, base_dir))


def check_lines(spark, base_dir):
    """The report's data-quality section as text lines."""
    return report.check_lines(quality_checks(spark, base_dir))


# --- audits ------------------------------------------------------------------

def normalize_sale_dates(spark, base_dir):
    """Parsed sale day and date shape of every delivered record."""
    return audits.normalize_sale_dates(read_table(spark, base_dir, "sales_feed"))


def sales_quarantine(spark, base_dir):
    """Delivered records that cannot be valued, with every reason."""
    return audits.sales_quarantine(read_table(spark, base_dir, "sales_feed"),
                                   read_table(spark, base_dir, "product_feed"))


def file_landing_audit(spark, base_dir):
    """Per landed file: rows, records, repeats, corrections and late sales."""
    return audits.file_landing_audit(read_table(spark, base_dir, "sales_feed"))


def duplicate_key_audit(spark, base_dir):
    """Repeated stock keys and the extra enriched rows they create."""
    m = model(spark, base_dir)
    return audits.duplicate_key_audit(read_table(spark, base_dir, "stock_levels"), m.rows)


def orphan_sales(spark, base_dir):
    """Products named by current sales but unknown to the catalogue."""
    landed = read_landed(spark, base_dir)
    return audits.orphan_sales(current.dedup_sales(landed.sales_feed), landed.product_feed)


def unsold_products(spark, base_dir):
    """Current catalogue products with no valid sale."""
    m = model(spark, base_dir)
    return audits.unsold_products(m.catalog, m.by_product)


def products_sharing_title(spark, base_dir):
    """Titles held by several products, which merge in profit by title."""
    return audits.products_sharing_title(catalog_current(spark, base_dir))


def category_name_variants(spark, base_dir):
    """Category spellings differing only in case or surrounding spaces."""
    return audits.category_name_variants(catalog_current(spark, base_dir))


def stock_category_mismatch(spark, base_dir):
    """Stock rows whose category disagrees with the catalogue."""
    return audits.stock_category_mismatch(read_table(spark, base_dir, "stock_levels"),
                                          catalog_current(spark, base_dir))


def sales_at_fetch_price(spark, base_dir):
    """Each current sale valued at its sale day's price and at today's."""
    landed = read_landed(spark, base_dir)
    return audits.sales_at_fetch_price(current.dedup_sales(landed.sales_feed),
                                       landed.product_feed)


def stage_row_counts(spark, base_dir):
    """Row counts at every stage of the enrichment."""
    landed = read_landed(spark, base_dir)
    m = sales_model(landed)
    return audits.stage_row_counts({
        "sales_raw": landed.sales_feed,
        "sales": m.sales,
        "products_raw": landed.product_feed,
        "products": m.catalog,
        "inventory": landed.stock_levels,
    }, m.joined)


# --- analyses ----------------------------------------------------------------

def _valued(spark, base_dir):
    return insights.valued_sales(dedup_sales(spark, base_dir), catalog_current(spark, base_dir))


def dashboard_cube(spark, base_dir):
    """Sales by month, category and channel with every subtotal."""
    return insights.dashboard_cube(_valued(spark, base_dir))


def quantity_outliers(spark, base_dir):
    """Current sales with more than ten times their product's median quantity."""
    return insights.quantity_outliers(dedup_sales(spark, base_dir))


def abc_classes(spark, base_dir):
    """Each sold product's class by its share of revenue."""
    from tendero.session import run_dir

    return insights.abc_classes(insights.product_revenue(_valued(spark, base_dir)),
                                f"{run_dir(spark, 'abc_classes')}/revenue")


def price_change_effect(spark, base_dir):
    """Units sold in the 28 days before and after every price change."""
    return insights.price_change_effect(dedup_sales(spark, base_dir), read_table(spark, base_dir, "product_feed"))


def revenue_bridge(spark, base_dir):
    """Each month's change in revenue per category, by volume, price and assortment."""
    return insights.revenue_bridge(sales_at_fetch_price(spark, base_dir), catalog_current(spark, base_dir))


def demand_forecast(spark, base_dir):
    """Each product's forecast for the next 28 days, with a backtest on the last ones."""
    return insights.demand_forecast(dedup_sales(spark, base_dir))


# --- history -----------------------------------------------------------------

def run_history_backfill(spark, base_dir):
    """What the daily run would have reported at the end of every month."""
    return history.run_history(*(read_table(spark, base_dir, t)
                                 for t in ("sales_feed", "product_feed", "stock_counts")))


def month_restatements(spark, base_dir):
    """Each sales month's units and revenue when it closed, and as known now."""
    return history.month_restatements(read_table(spark, base_dir, "sales_feed"),
                                      catalog_current(spark, base_dir))


def stock_movement(spark, base_dir):
    """Monthly stock ledger per warehouse."""
    return history.stock_movement(read_table(spark, base_dir, "stock_counts"))


def replenishment_plan(spark, base_dir):
    """Which units to move between warehouses, and which to order."""
    return stock.replenishment_plan(read_table(spark, base_dir, "stock_levels"))


def profile_inputs(spark, base_dir):
    """Missing, blank, distinct and dominant values of every column of the raw inputs."""
    return profile.profile_tables({t: read_table(spark, base_dir, t) for t in ("product_feed", "sales_feed", "stock_levels")})


def file_withdrawal_effect(spark, base_dir):
    """What withdrawing each landed sales file would change."""
    return audits.file_withdrawal_effect(read_table(spark, base_dir, "sales_feed"), catalog_current(spark, base_dir))


def stock_out_periods(spark, base_dir):
    """Every period in which a product was out of stock in a warehouse."""
    return history.stock_out_periods(read_table(spark, base_dir, "stock_counts"))


# --- sources, sinks and runs -------------------------------------------------
# These write to a new folder inside the session's shared checkpoint folder.

def ingest_raw_snapshots(spark, base_dir):
    """Write raw snapshots of the three inputs; one row per snapshot written."""
    from tendero.plans.analytics import landed_snapshots
    from tendero.session import run_dir
    from tendero.sources.sinks import write_snapshots

    return write_snapshots(landed_snapshots(read_landed(spark, base_dir)),
                           f"{run_dir(spark, 'ingest_raw_snapshots')}/raw")


def replay_snapshot(spark, base_dir):
    """Category totals recomputed from raw snapshots, reading only needed columns."""
    from tendero.plans.analytics import landed_snapshots, replay_category_ranking
    from tendero.session import run_dir
    from tendero.sources.sinks import write_snapshots

    snap = f"{run_dir(spark, 'replay_snapshot')}/raw"
    write_snapshots(landed_snapshots(read_landed(spark, base_dir)), snap)
    return replay_category_ranking(spark, snap)


def date_partitioned_snapshot(spark, base_dir):
    """Store the enriched table by sale year/month/day; rows and units per partition."""
    from tendero.session import run_dir
    from tendero.sources.sinks import partition_summary, write_by_sale_day

    path = f"{run_dir(spark, 'date_partitioned_snapshot')}/enriched"
    write_by_sale_day(model(spark, base_dir).enriched_by_day, path, gathered=True)
    return partition_summary(spark, path)


def sales_analytics_run(spark, base_dir):
    """The whole stamped daily run; rows written per result."""
    from tendero.plans.analytics import run_sales_analytics
    from tendero.session import run_dir

    return run_sales_analytics(spark, read_landed(spark, base_dir),
                               run_dir(spark, "sales_analytics_run"))


def export_result_csvs(spark, base_dir):
    """Export the result CSV files named with the run stamp; one row per file."""
    from tendero.plans.analytics import export_result_csvs as export
    from tendero.session import run_dir

    return export(spark, read_landed(spark, base_dir), run_dir(spark, "export_result_csvs"))


def parse_landed_sales(spark, base_dir):
    """One typed row per sale of the landed CSV files; unusable files and records go aside."""
    from tendero.plans import landed_files
    from tendero.session import run_dir

    return landed_files.parse_landed_sales(
        read_table(spark, base_dir, "landed_files"), f"{run_dir(spark, 'parse_landed_sales')}/sales"
    ).drop("landed_at")


def daily_run_from_files(spark, base_dir):
    """The whole daily run from landed files and raw responses; totals and deficit per product."""
    from tendero.plans.landed_files import run_from_files
    from tendero.session import run_dir

    return run_from_files(spark, *(read_table(spark, base_dir, t) for t in (
        "landed_files", "catalog_payloads", "product_feed")), run_dir(spark, "daily_run_from_files"))
