"""Rows read per hour of page fetch time, from the assortment read as a stream.

Every micro-batch is reduced to counts per (run, fetch time) - one row per
page read, since a page's rows share their fetch time - and appended under
its batch id, so a replayed batch rewrites only its own partials and no
streaming state grows with the data.  The hourly figures, including how many
rows were read more than an hour after the run's first page, are then a
small aggregation over the partials; a page that arrives however late simply
lands in a later batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.streaming.runs import stream_source

LATE_AFTER = "INTERVAL 1 HOUR"


def land_fetch_counts(spark: SparkSession, assortment_path: str, out: str, max_files: int = 10_000) -> str:
    schema = spark.read.parquet(assortment_path).select("run_id", "fetched_at").schema
    partials = f"{out}/partials"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("run_id", "fetched_at").agg(F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(f"{partials}/batch_id={batch_id}"))

    query = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
             .parquet(stream_source(spark, assortment_path))
             .select("run_id", "fetched_at")
             .writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return partials


def hourly_volume(partials: DataFrame) -> DataFrame:
    """Rows and late rows per (hour of fetch time, run) from per-page partials."""
    pages = partials.groupBy("run_id", "fetched_at").agg(F.sum("rows").alias("rows"))
    first = pages.groupBy("run_id").agg(F.min("fetched_at").alias("first_fetch"))
    late = F.col("fetched_at") > F.col("first_fetch") + F.expr(LATE_AFTER)
    return (pages.join(F.broadcast(first), "run_id")
            .groupBy(F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("hour_start"), "run_id")
            .agg(F.sum("rows").alias("row_count"),
                 F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0)).alias("late_rows")))


def fetch_volume_by_hour(spark: SparkSession, assortment_path: str, out: str) -> DataFrame:
    partials = land_fetch_counts(spark, assortment_path, out)
    return hourly_volume(spark.read.parquet(partials).drop("batch_id"))
