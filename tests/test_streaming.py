"""Streams fed file by file, stopped and resumed, end where one batch run over everything ends."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tendero.schemas import SALES_FEED
from tendero.sources.tables import read_landed
from tendero.streaming.landing import LandingVolumeJob
from tests.compare import diff, rows_of_spark
from tests.conftest import data_dir

PIECES = 4


def land_in_pieces(spark, sales_feed, landing_dir, upto):
    """Write the first ``upto`` of PIECES landing files, split by loaded_at, in landing order."""
    bounds = sales_feed.select(
        F.percentile_approx(F.unix_micros("loaded_at"), [i / PIECES for i in range(1, PIECES)])
    ).first()[0]
    edges = [None, *bounds, None]
    for i in range(upto):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros("loaded_at") > lo)
        if hi is not None:
            cond = cond & (F.unix_micros("loaded_at") <= hi)
        (sales_feed.where(cond).coalesce(1).write.mode("overwrite")
         .parquet(f"{landing_dir}/piece={i:02d}"))


@pytest.fixture(scope="module")
def odd(spark):
    return read_landed(spark, data_dir("odd"))


def test_landing_volume_closes_every_day_once(spark, odd, tmp_path_factory):
    landing = str(tmp_path_factory.mktemp("landing_volume"))
    land_in_pieces(spark, odd.sales_feed, landing, PIECES)
    job = LandingVolumeJob(str(tmp_path_factory.mktemp("volume_state")))
    job.run_to_end(spark.readStream.schema(SALES_FEED).option("maxFilesPerTrigger", 1)
                   .option("recursiveFileLookup", True).parquet(landing))
    job.finish(spark)
    from tendero.functions.values import utc_day
    records = odd.sales_feed.groupBy(utc_day("loaded_at").alias("landing_day"), "sale_id",
                                     "loaded_at").agg(F.count(F.lit(1)).alias("c"),
                                                      F.max("quantity").alias("q"))
    want = records.groupBy("landing_day").agg(
        F.sum("c").cast("long").alias("rows"), F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("q"), F.lit(0)).cast("long").alias("units"))
    assert diff(rows_of_spark(job.volume(spark)), rows_of_spark(want)) is None


def sale(sale_id, quantity, time, day="2025-01-01", product=1):
    return (sale_id, product, quantity, day, 1.0, None, None, "f", time)


def land(spark, folder, name, *rows):
    spark.createDataFrame(rows, SALES_FEED).coalesce(1).write.parquet(f"{folder}/{name}")
    return (spark.readStream.schema(SALES_FEED).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", True).parquet(str(folder)))


T0 = dt.datetime(2025, 1, 1, 9)
LATER = [T0 + dt.timedelta(hours=h) for h in range(1, 60)]


def test_a_day_split_by_a_stop_is_closed_once_whole(spark, tmp_path):
    job = LandingVolumeJob(str(tmp_path / "state"))
    job.run_to_end(land(spark, tmp_path / "in", "a", sale(1, 5, LATER[0])))
    assert job.volume(spark).count() == 0
    job = LandingVolumeJob(str(tmp_path / "state"))
    job.run_to_end(land(spark, tmp_path / "in", "b", sale(2, 7, LATER[1]), sale(3, 3, LATER[2]), sale(4, 1, LATER[30])))
    assert [tuple(r)[1:] for r in job.volume(spark).collect()] == [(3, 3, 15)]
    job.finish(spark)
    assert sorted(tuple(r)[1:] for r in job.volume(spark).collect()) == [(1, 1, 1), (3, 3, 15)]
