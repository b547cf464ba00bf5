"""Merging deliveries batch by batch equals one run over everything, and is idempotent."""

from pyspark.sql import functions as F

from tendero.operators import current
from tendero.sources.tables import read_landed
from tests.compare import diff, rows_of_spark
from tests.conftest import data_dir


def _split(df, col, parts=3):
    q = df.select(F.percentile_approx(F.unix_micros(col), [1 / parts, 2 / parts])).first()[0]
    t = F.unix_micros(col)
    return [df.where(t <= q[0]), df.where((t > q[0]) & (t <= q[1])), df.where(t > q[1])]


def test_merge_sales_batches_equals_one_run(spark):
    sales = read_landed(spark, data_dir("odd")).sales_feed
    a, b, c = _split(sales, "loaded_at")
    state = current.dedup_sales(a)
    for batch in (b, c):
        state = current.merge_sales(state, batch)
    assert diff(rows_of_spark(state), rows_of_spark(current.dedup_sales(sales))) is None
    again = current.merge_sales(state, c)
    assert diff(rows_of_spark(again), rows_of_spark(state)) is None


def test_merge_catalog_batches_equals_one_run(spark):
    feed = read_landed(spark, data_dir("odd")).product_feed
    a, b, c = _split(feed, "fetched_at")
    state = current.catalog_current(a)
    for batch in (b, c, c):
        state = current.merge_catalog(state, batch)
    assert diff(rows_of_spark(state), rows_of_spark(current.catalog_current(feed))) is None


def test_merge_versions_closes_superseded_versions(spark):
    feed = read_landed(spark, data_dir("odd")).product_feed
    a, b, c = _split(feed, "fetched_at")
    history = current.catalog_versions(a)
    for batch in (b, c, b):
        history = current.merge_catalog_versions(history, batch)
    assert diff(rows_of_spark(history), rows_of_spark(current.catalog_versions(feed))) is None
    versions = current.catalog_versions(feed)
    assert versions.groupBy("id").agg(F.count_if("is_current").alias("n")).where("n <> 1").count() == 0


def test_upsert_payload_beats_feed_at_equal_time(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    feed = spark.createDataFrame(
        [(1, "feed", 1.0, None, "c", "i", None, t), (2, "feed", 2.0, None, "c", "i", None, t)],
        "id long, title string, price double, description string, category string, image string,"
        " rating struct<rate:double,count:bigint>, fetched_at timestamp")
    payload = spark.createDataFrame(
        [(10, t, 0, 1, "p10", None, None, None, None, None, None),
         (11, t, 0, 1, "p11", None, None, None, None, None, None),
         (11, t, 1, 1, "p11b", None, None, None, None, None, None),
         (12, t - dt.timedelta(days=1), 0, 2, "old", 9.0, None, None, None, None, None)],
        "payload_id long, received_at timestamp, position int, id long, title string,"
        " price double, description string, category string, image string,"
        " rating_rate double, rating_count bigint")
    got = {r.id: (r.title, r.price, r.source) for r in current.catalog_upsert(feed, payload).collect()}
    assert got == {1: ("p11b", None, "payload"), 2: ("feed", 2.0, "feed")}
