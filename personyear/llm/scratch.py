"""Intermediate tables in the cluster's shared folder.

A job that reads an intermediate result more than once, or loops, writes it
as Parquet under ``spark.checkpoint.dir`` and reads it back.  That cuts the
lineage and survives lost executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from personyear.session import shared_dir


class Scratch:
    """A fresh folder of tables made by one run."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as ``name`` and read it back."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote and nobody reads any more."""
        if name in self._made:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._made.discard(name)
