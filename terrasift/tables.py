"""Access to the input tables of a harvest, by name, under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Lazy reader of `<folder>/<name>.parquet` tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def file_count(self) -> int:
        """Rows of `landed_files`: an upper bound of every per-file table (read from metadata)."""
        if "_file_count" not in self.__dict__:
            self.__dict__["_file_count"] = self.spark.read.parquet(f"{self.folder}/landed_files.parquet").count()
        return self.__dict__["_file_count"]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        return self.__getattr__(name)
