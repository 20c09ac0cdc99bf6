"""Landed tables: one Parquet dataset per table under a root folder.

A dataset may be a single file or a directory (for instance partitioned by
``run_id``); either way filters on ``run_id`` reach the scan, so a query over
one run reads only that run's row groups or partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "scan_runs", "folders", "assortment", "stock_rows", "products",
    "entity_rows", "report_marks",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table by name."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the landed tables under ``root``.

    Each table is opened once per accessor, so a query that uses a table in
    several branches lists its files once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.root, name)
        return self._opened[name]
