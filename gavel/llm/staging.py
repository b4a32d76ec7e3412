"""Intermediate tables in the shared folder that the cluster names."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from gavel.session import checkpoint_dir


class Workspace:
    """Writes intermediate results as Parquet and reads them back.

    A written table survives the loss of executors, cuts the lineage, and has
    a known size, so Spark can plan the joins that follow. Tables live under
    ``spark.checkpoint.dir``; only a local session may leave that unset.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        base = root or checkpoint_dir(spark)
        if not base:
            if not spark.sparkContext.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            base = tempfile.mkdtemp(prefix="gavel-llm-")
        self.root = f"{base.rstrip('/')}/llm-{uuid.uuid4().hex}"
        self._paths: dict[int, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.option("compression", "zstd").parquet(path)
        back = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(back)] = path
        return back

    def drop(self, df: DataFrame) -> None:
        """Delete a table that this workspace wrote and nothing reads any more."""
        path = self._paths.pop(id(df))
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
