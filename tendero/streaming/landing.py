"""Landing volume per UTC day, emitted once a day is complete.

Files land in ``loaded_at`` order, so a day is complete as soon as a later
day has been seen.  A stopped stream leaves its newest day open, since more of
it may land; ``finish`` closes it when no more input will come.  Each micro-batch writes its
per-record partial counts under its own batch number (replaying a batch
rewrites the same partition); closed days are then summarised once from the
partials and appended to the output, partitioned by day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tendero.functions.values import utc_day


@dataclass
class LandingVolumeJob:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partial = (
            batch.groupBy(utc_day("loaded_at").alias("landing_day"), "sale_id", "loaded_at")
            .agg(F.count(F.lit(1)).alias("copies"), F.max("quantity").alias("quantity"))
            .withColumn("batch_id", F.lit(batch_id))
        )
        (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path("partials")))
        self.close_days(spark, final=False)

    def close_days(self, spark: SparkSession, final: bool) -> None:
        """Summarise every complete day not yet emitted (all remaining ones when ``final``)."""
        try:
            partials = spark.read.parquet(self.path("partials"))
        except AnalysisException:
            return
        if not final:
            newest = partials.select(F.max("landing_day")).scalar()
            partials = partials.where(F.col("landing_day") < newest)
        try:
            done = spark.read.parquet(self.path("volume")).select("landing_day")
            partials = partials.join(done, "landing_day", "left_anti")
        except AnalysisException:
            pass
        records = partials.groupBy("landing_day", "sale_id", "loaded_at").agg(
            F.sum("copies").alias("copies"), F.max("quantity").alias("quantity"))
        days = records.groupBy("landing_day").agg(
            F.sum("copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"))
        (days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("landing_day").parquet(self.path("volume")))

    def run_to_end(self, stream: DataFrame) -> None:
        """Process everything that has landed, then stop (restartable)."""
        q = (stream.writeStream.foreachBatch(self.process)
             .option("checkpointLocation", self.path("checkpoint"))
             .trigger(availableNow=True).start())
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

    def finish(self, spark: SparkSession) -> None:
        """Close the newest day too: the input has ended for good."""
        self.close_days(spark, final=True)

    def volume(self, spark: SparkSession) -> DataFrame:
        """The complete days so far."""
        schema = "rows bigint, records bigint, units bigint, landing_day date"
        try:
            days = spark.read.schema(schema).parquet(self.path("volume"))
        except AnalysisException:
            days = spark.createDataFrame([], schema)
        return days.select("landing_day", "rows", "records", "units")
