"""Drive per-run work from a stream of scan run records.

The stream reads the ``scan_runs`` records as files arrive.  Each micro-batch
hands its newly completed runs, in ``run_id`` order, to a handler; the run
ids of one batch are a handful of control rows, collected on the driver.
Handlers write run-partitioned outputs with dynamic overwrite and keep their
state in per-run folders they never overwrite, so a replayed micro-batch
(after a failure between the sink write and the checkpoint commit) gives the
same result, and the streaming checkpoint makes a restart resume after the
last committed batch: no run is repeated in effect or skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import list_dirs

SCAN_RUNS_SCHEMA = ("run_id BIGINT, started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, "
                    "status STRING, page_size INT")


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder, or a glob naming one file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def read_run_stream(spark: SparkSession, scan_runs_path: str, max_files: int = 10_000) -> DataFrame:
    return (spark.readStream.schema(SCAN_RUNS_SCHEMA).option("maxFilesPerTrigger", max_files)
            .parquet(stream_source(spark, scan_runs_path)))


def completed_in_batch(batch: DataFrame) -> list[int]:
    rows = (batch.where(F.col("status") == "completed").select("run_id").distinct()
            .orderBy("run_id").collect())
    return [r.run_id for r in rows]


def run_feed(spark: SparkSession, scan_runs_path: str, checkpoint: str, name: str,
             handle_runs: Callable[[list[int]], None]) -> None:
    """Process every completed run available now, then stop.

    ``handle_runs`` gets all completed runs of a micro-batch at once, in order.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        run_ids = completed_in_batch(batch)
        if run_ids:
            handle_runs(run_ids)

    query = (read_run_stream(spark, scan_runs_path).writeStream
             .queryName(f"{name}_{abs(hash(checkpoint)) % 10**8}")
             .foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_partitioned(spark: SparkSession, path: str, columns: list[str], schema: str) -> DataFrame:
    """Read a run-partitioned output, or an empty frame when no run wrote rows."""
    if not any(d.startswith("run_id=") for d in list_dirs(spark, path)):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).withColumn("run_id", F.col("run_id").cast("bigint")).select(*columns)
