"""Current records from repeated deliveries.

Sales files can be delivered twice (identical rows) and a correction re-sends
a sale id in a later file.  Catalogue fetches repeat each product once per
fetch.  These operators reduce both to one current row per key, keep version
histories, and merge new deliveries into an existing result.

Every reduction shuffles once on its key (sale id or product id, both close to
uniform) and sorts within the partition; no key collects more than its own few
versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.values import nan_to_null
from tendero.sources.tables import gathered

SALES_COLUMNS = ["sale_id", "product_id", "quantity", "sale_date", "cost", "price",
                 "store_code", "source_file", "loaded_at"]
CATALOG_COLUMNS = ["id", "title", "price", "description", "category", "image", "rating",
                   "fetched_at"]


def latest_per_key(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Keep the row with the latest ``time_col`` of each ``key``.

    Adds ``_versions`` (distinct ``time_col`` values of the key) and
    ``_first_time`` (the earliest).  Rows sharing key and time are treated as
    copies, so whichever survives is the same row.  One shuffle on ``key``,
    one sort in partitions of a bounded size; both window passes reuse that partitioning.
    """
    by_time = Window.partitionBy(key).orderBy(F.col(time_col).desc())
    whole = Window.partitionBy(key)
    return (
        gathered(df, key).withColumn("_rn", F.row_number().over(by_time))
        .withColumn("_dr", F.dense_rank().over(by_time))
        .withColumn("_versions", F.max("_dr").over(whole).cast("int"))
        .withColumn("_first_time", F.min(time_col).over(whole))
        .where(F.col("_rn") == 1)
        .drop("_rn", "_dr")
    )


def dedup_sales(sales_feed: DataFrame) -> DataFrame:
    """One current record per sale id: the latest delivery, plus ``versions``.

    Redelivered identical rows are one delivery; a later ``loaded_at`` of the
    same sale id is a correction and replaces the earlier record.
    """
    return (
        latest_per_key(sales_feed.select(*SALES_COLUMNS), "sale_id", "loaded_at")
        .withColumnRenamed("_versions", "versions")
        .select(*SALES_COLUMNS, "versions")
    )


def _take_fresh(current: DataFrame, fresh: DataFrame, key: str, columns: list[str]) -> list:
    """Columns of a full outer join: the fresh row's values when there is one."""
    has_fresh = F.col(f"f.{key}").isNotNull()
    return [F.when(has_fresh, F.col(f"f.{c}")).otherwise(F.col(f"c.{c}")).alias(c)
            for c in columns]


def merge_sales(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge newly delivered sale rows into a ``dedup_sales`` result.

    Deliveries arrive in landing order, so a delivered row whose ``loaded_at``
    is not later than the stored record of its sale id was already counted
    (a redelivered copy) and changes nothing.  Later rows add one version per
    distinct ``loaded_at`` and the latest becomes the current record.  Merging
    is idempotent, and merging batch by batch equals one ``dedup_sales`` run
    over everything.  Both joins are on the sale id.
    """
    known = current.select("sale_id", F.col("loaded_at").alias("_known_at"))
    fresh = (
        delivered.select(*SALES_COLUMNS)
        .join(known, "sale_id", "left")
        .where(F.col("_known_at").isNull() | (F.col("loaded_at") > F.col("_known_at")))
        .drop("_known_at")
    )
    fresh_latest = latest_per_key(fresh, "sale_id", "loaded_at")
    merged = current.alias("c").join(
        fresh_latest.alias("f"), F.col("c.sale_id") == F.col("f.sale_id"), "full_outer")
    versions = (F.coalesce(F.col("c.versions"), F.lit(0))
                + F.coalesce(F.col("f._versions"), F.lit(0))).cast("int")
    return merged.select(
        F.coalesce(F.col("f.sale_id"), F.col("c.sale_id")).alias("sale_id"),
        *_take_fresh(current, fresh_latest, "sale_id", SALES_COLUMNS[1:]),
        versions.alias("versions"))


def catalog_current(product_feed: DataFrame) -> DataFrame:
    """One row per product id: its latest fetch, with first fetch time and fetch count."""
    return (
        latest_per_key(product_feed.select(*CATALOG_COLUMNS), "id", "fetched_at")
        .select(*CATALOG_COLUMNS,
                F.col("_first_time").alias("first_fetched_at"),
                F.col("_versions").alias("fetches"))
    )


def merge_catalog(current: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert new catalogue fetches into a ``catalog_current`` result by id.

    A fetch at a time already stored for the id is a copy and counts once.
    """
    known = current.select("id", F.col("fetched_at").alias("_known_at"))
    fresh = (
        fetched.select(*CATALOG_COLUMNS)
        .join(known, "id", "left")
        .where(F.col("_known_at").isNull() | (F.col("fetched_at") > F.col("_known_at")))
        .drop("_known_at")
    )
    fresh_latest = latest_per_key(fresh, "id", "fetched_at")
    merged = current.alias("c").join(fresh_latest.alias("f"), F.col("c.id") == F.col("f.id"),
                                     "full_outer")
    return merged.select(
        F.coalesce(F.col("f.id"), F.col("c.id")).alias("id"),
        *_take_fresh(current, fresh_latest, "id", CATALOG_COLUMNS[1:]),
        F.coalesce(F.col("c.first_fetched_at"), F.col("f._first_time")).alias("first_fetched_at"),
        (F.coalesce(F.col("c.fetches"), F.lit(0))
         + F.coalesce(F.col("f._versions"), F.lit(0))).cast("int").alias("fetches"))


def catalog_fetches(product_feed: DataFrame) -> DataFrame:
    """Distinct fetches (id, fetched_at) with NaN prices as null."""
    return (
        product_feed.dropDuplicates(["id", "fetched_at"])
        .withColumn("price", nan_to_null("price"))
    )


def _with_validity(versions: DataFrame) -> DataFrame:
    w = Window.partitionBy("id").orderBy("valid_from")
    return (
        versions.withColumn("valid_to", F.lead("valid_from").over(w))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select("id", "valid_from", "valid_to", "is_current", "title", "price", "category")
    )


def catalog_versions(product_feed: DataFrame) -> DataFrame:
    """Full version history per product: one row per distinct fetch.

    ``valid_to`` is the next version's ``valid_from`` (null for the current
    one), so versions of one id never overlap and leave no gap.
    """
    fetches = catalog_fetches(product_feed).select(
        "id", F.col("fetched_at").alias("valid_from"), "title", "price", "category")
    return _with_validity(fetches)


def merge_catalog_versions(history: DataFrame, fetched: DataFrame) -> DataFrame:
    """Merge new fetches into a ``catalog_versions`` history.

    The previous current version of each touched id is closed by the new
    fetch; versions already stored are kept as they are.
    """
    new_versions = catalog_fetches(fetched).select(
        "id", F.col("fetched_at").alias("valid_from"), "title", "price", "category")
    stored = history.select("id", "valid_from", "title", "price", "category")
    fresh = new_versions.join(stored.select("id", "valid_from"), ["id", "valid_from"], "left_anti")
    return _with_validity(stored.unionByName(fresh))


def catalog_price_changes(product_feed: DataFrame) -> DataFrame:
    """Every price change between consecutive distinct fetches of a product.

    Null against a number is a change; null against null is not.
    """
    w = Window.partitionBy("id").orderBy("fetched_at")
    fetches = catalog_fetches(product_feed).select("id", "fetched_at", "price")
    old = F.lag("price").over(w)
    prev_time = F.lag("fetched_at").over(w)
    return (
        fetches.select("id", "fetched_at", old.alias("old_price"),
                       F.col("price").alias("new_price"), prev_time.alias("_prev"))
        .where(F.col("_prev").isNotNull() & ~F.col("old_price").eqNullSafe(F.col("new_price")))
        .select(
            "id", "fetched_at", "old_price", "new_price",
            F.when(F.col("old_price") != 0,
                   (F.col("new_price") - F.col("old_price")) / F.col("old_price") * 100)
            .alias("change_pct"),
        )
    )


UPSERT_COLUMNS = ["id", "title", "price", "description", "category", "image", "rating_rate",
                  "rating_count", "updated_at", "source"]


def catalog_candidates(product_feed: DataFrame, payload_products: DataFrame) -> DataFrame:
    """Every version of every product, from catalogue fetches and from API payload objects.

    ``payload_products`` is the output of ``parse_catalog_payloads``; only its rows have a
    ``payload_id`` and a ``position``.
    """
    feed = product_feed.select(
        "id", "title", "price", "description", "category", "image",
        F.col("rating.rate").alias("rating_rate"), F.col("rating.count").alias("rating_count"),
        F.col("fetched_at").alias("updated_at"), F.lit("feed").alias("source"),
        F.lit(None).cast("long").alias("payload_id"), F.lit(None).cast("int").alias("position"))
    api = payload_products.where(F.col("id").isNotNull()).select(
        "id", "title", "price", "description", "category", "image", "rating_rate",
        "rating_count", F.col("received_at").alias("updated_at"), F.lit("payload").alias("source"),
        "payload_id", "position")
    return feed.unionByName(api)


def newest_candidates(candidates: DataFrame) -> DataFrame:
    """The newest version of each product.

    At equal times a payload beats a feed row, then the higher payload id, then the
    higher array position.
    """
    w = Window.partitionBy("id").orderBy(
        F.col("updated_at").desc(), F.col("payload_id").desc_nulls_last(), F.col("position").desc_nulls_last())
    return candidates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def catalog_upsert(product_feed: DataFrame, payload_products: DataFrame) -> DataFrame:
    """Current catalogue from feed rows and API payload objects; the newest version wins.

    The winner gives every field, nulls included.
    """
    return newest_candidates(catalog_candidates(product_feed, payload_products)).select(*UPSERT_COLUMNS)
