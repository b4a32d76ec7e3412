"""Reading the catalogue, sales and auction tables with fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gavel.schemas import TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLES[name]).parquet(os.path.join(folder, f"{name}.parquet"))


class Tables:
    """Lazy access to the tables of one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
