"""Intermediate tables on shared storage, which cut lineage and survive lost executors."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from parley.plans.workspace import new_run_folder


class Workspace:
    """A new shared folder for one run's intermediate tables."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder = spark, new_run_folder(spark, purpose)
        self.tables = 0

    def keep(self, df: DataFrame, partitions: int | None = None) -> DataFrame:
        """Write a table and return it as read back, with its real size known to the optimizer."""
        self.tables += 1
        path = f"{self.folder}/table-{self.tables}"
        (df.coalesce(partitions) if partitions else df).write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_all(self, parts: Iterable[DataFrame]) -> DataFrame:
        """Write tables of one schema, one after the other, and return them as one."""
        self.tables += 1
        path = f"{self.folder}/table-{self.tables}"
        for part in parts:
            part.write.mode("append").parquet(path)
        return self.spark.read.parquet(path)
