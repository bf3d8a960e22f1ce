"""Read-only access to a folder of tables stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinlake.sources.tables import read_table


class TableFolder:
    """Declared-schema scans of the tables in one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)
