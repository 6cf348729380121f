"""Names of the marketplace and funnel tables and how to read them.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading is lazy: only the columns a query touches are scanned, and filters
reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKETPLACE_TABLES = (
    "buyers",
    "sellers",
    "products",
    "category_translation",
    "purchase_orders",
    "order_items",
    "payments",
    "reviews",
    "geolocation",
)
FUNNEL_TABLES = ("leads_raw", "deals_raw")
ALL_TABLES = MARKETPLACE_TABLES + FUNNEL_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table from a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


class TableSet:
    """Lazy access to every table of one folder: ``TableSet(spark, d).buyers``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
