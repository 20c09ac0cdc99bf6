"""Writers for reports, history, diff state and replaced tables.

History tables are partitioned by ``run_id`` and written with dynamic
partition overwrite, so publishing a run again replaces exactly that run's
partition and nothing else.  State for the change report is written per run
under its own path and read back by run id: a job never overwrites the data
its own plan reads.  Empty results are not published.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Python strftime patterns of the two run label styles (see functions.text).
RUN_LABEL_PATTERNS = {"export": "Export_%Y%m%d_%H%M%S", "dashed": "%Y-%m-%d_%H-%M-%S"}

STATE_SCHEMA = "code STRING, stock DOUBLE"

# CSV options that keep text exactly: no trimming, empty text is written
# quoted and read back as '', and a null is written as NUL and read as null.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "encoding": "UTF-8",
}


def output_name(name: str, run_ts: dt.datetime, style: str = "dashed") -> str:
    """``<name>_<timestamp>`` for a report or export of one run."""
    stamp = run_ts.strftime(RUN_LABEL_PATTERNS[style])
    return f"{name}_{stamp}" if name else stamp


def export_report(df: DataFrame, out_root: str, name: str, run_ts: dt.datetime,
                  fmt: str = "parquet", style: str = "dashed") -> str | None:
    """Write a report under a new output ``<name>_<timestamp>``.

    Returns the path, or None (and writes nothing) when the report is empty.
    CSV output turns nested columns into JSON text.
    """
    if df.isEmpty():
        return None
    path = f"{out_root.rstrip('/')}/{output_name(name, run_ts, style)}"
    writer_df = df
    if fmt == "csv":
        nested = [f.name for f in df.schema.fields
                  if f.dataType.typeName() in ("struct", "array", "map")]
        writer_df = df.select(*[F.to_json(c).alias(c) if c in nested else F.col(c) for c in df.columns])
        writer_df.write.mode("errorifexists").options(**CSV_TEXT_OPTIONS).csv(path)
    else:
        writer_df.write.mode("errorifexists").parquet(path)
    return path


def append_run(df: DataFrame, history: str, run_id: int) -> None:
    """Publish one run's rows into a history partitioned by ``run_id``.

    A rerun replaces only that run's partition, also by an empty result.  A
    first empty result creates no partition (dynamic partition overwrite only
    touches partitions present in the data).
    """
    from shelfwise.session import path_exists
    published = f"{history.rstrip('/')}/run_id={run_id}"
    if path_exists(df.sparkSession, published):
        df.drop("run_id").write.mode("overwrite").parquet(published)
        return
    rows = df.withColumn("run_id", F.lit(run_id).cast("bigint"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(history))


def append_runs(df: DataFrame, history: str, run_ids: Iterable[int] = ()) -> None:
    """Publish rows of several runs (``run_id`` column) into a run-partitioned history.

    Partitions that ``run_ids`` left there earlier are emptied first, so that a
    run without rows now keeps none of its old ones.
    """
    from shelfwise.session import path_exists
    spark = df.sparkSession
    for run_id in run_ids:
        published = f"{history.rstrip('/')}/run_id={run_id}"
        if path_exists(spark, published):
            spark.createDataFrame([], df.drop("run_id").schema).write.mode("overwrite").parquet(published)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(history))


def state_path(state_root: str, run_id: int) -> str:
    return f"{state_root.rstrip('/')}/run_id={run_id}"


def write_state(df: DataFrame, state_root: str, run_id: int) -> str:
    """Write the ``(code, stock)`` diff state of a run as CSV, text kept exactly."""
    path = state_path(state_root, run_id)
    (df.select(F.col("code").cast("string"), F.col("stock").cast("double"))
     .write.mode("overwrite").options(**CSV_TEXT_OPTIONS).csv(path))
    return path


def write_states(df: DataFrame, state_root: str, run_ids: list[int] = ()) -> None:
    """Write the ``(code, stock)`` states of several runs (``run_id`` column) at once.

    Those of ``run_ids`` that have no rows get an empty state.  Each run lands in its own ``run_id=<run>`` folder, readable like a state
    written by :func:`write_state`; other runs' states are left alone.
    """
    (df.select(F.col("run_id").cast("bigint"), F.col("code").cast("string"), F.col("stock").cast("double"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_TEXT_OPTIONS)
     .partitionBy("run_id").csv(state_root))
    for run_id in set(run_ids) - {r.run_id for r in df.select("run_id").distinct().collect()}:
        write_state(df.limit(0), state_root, run_id)


def replace_table(df: DataFrame, target: str, version: int) -> None:
    """Make ``df`` the rows of a table: a catalog name, or a folder that :func:`current_table` reads.

    The rows are written aside as ``version`` and the table moves to them in one
    step, so a write that fails leaves it as it was.  A version older than the
    table's is kept but not shown.  Earlier versions stay where they are.
    """
    spark = df.sparkSession
    if "/" in target:
        write_version(spark, df, target, version)
        return
    df.write.mode("overwrite").saveAsTable(f"{target}_version_{version}")
    shown = None
    if spark.catalog.tableExists(target):
        shown = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {target}").collect()}.get("version")
    if shown is None or int(shown) <= version:
        spark.sql(f"CREATE OR REPLACE VIEW {target} TBLPROPERTIES ('version' = '{version}') AS SELECT * FROM {target}_version_{version}")


def current_table(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete version of a table that :func:`replace_table` wrote."""
    return spark.read.parquet(f"{target.rstrip('/')}/version={latest_version(spark, target)}") if "/" in target else spark.table(target)


def write_version(spark: SparkSession, df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` of a versioned folder ``root/version=N``."""
    path = f"{root.rstrip('/')}/version={version}"
    df.write.mode("overwrite").parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The newest version under ``root`` that was written to its end."""
    from shelfwise.session import list_dirs, path_exists
    versions = sorted((int(d.split("=", 1)[1]) for d in list_dirs(spark, root) if d.startswith("version=")), reverse=True)
    return next((v for v in versions if path_exists(spark, f"{root}/version={v}/_SUCCESS")), None)


def materialize(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Used where one large intermediate feeds several branches of a plan: the
    branches then scan a columnar table (with pruning and real sizes for
    adaptive planning) instead of each recomputing the intermediate, and the
    lineage is cut, so a lost executor does not send work back to the start.
    """
    from shelfwise.session import new_work_dir
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)
