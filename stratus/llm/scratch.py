"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

import stratus
from stratus.session import checkpoint_root, prepare


def prepare_workers(spark: SparkSession) -> None:
    """Make the session ready, and let Python workers import this package where
    it runs from a source folder. A cluster has it installed or shipped."""
    prepare(spark)
    source = os.path.dirname(os.path.dirname(os.path.abspath(stratus.__file__)))
    known = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    if source not in known:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([source, *filter(None, known)])


class Scratch:
    """Writes intermediate results as Parquet, so that later steps survive
    lost executors and never repeat earlier work.

    Every instance has a folder of its own; ``drop`` removes a table that the
    same instance wrote and that no later step reads.
    """

    def __init__(self, spark: SparkSession, name: str):
        prepare_workers(spark)
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
        self._count = 0
        self._paths: dict[int, str] = {}

    def store(self, frame: DataFrame, **options: str) -> DataFrame:
        """Write ``frame`` and return it as read back, cut off from its lineage.
        ``options`` go to the Parquet writer."""
        self._count += 1
        path = f"{self.root}/{self._count:03d}"
        frame.write.options(compression="zstd", **options).parquet(path)
        stored = self.spark.read.schema(frame.schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table returned by ``store`` of this instance."""
        path = self._paths.pop(id(stored))
        jvm = self.spark._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
