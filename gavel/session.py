"""Spark session settings and materialisation helpers."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# splitting, and Arrow for the Python folds.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.ansi.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "gavel",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Without ``shuffle_partitions`` the cluster's own setting holds.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.execution.arrow.pyspark.enabled"):
        spark.conf.set(key, BASE_CONF[key])
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        jsc = spark.sparkContext._jsc
        if not jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(path)
    return path or None


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage of an expensive intermediate that is read more than once.

    With ``spark.checkpoint.dir`` set the result is written there (reliable
    checkpoint, survives executor loss); otherwise it is persisted to memory
    and disk and recomputed from its deterministic lineage if a block is lost.
    """
    if checkpoint_dir(df.sparkSession):
        # Persist first so the checkpoint writer reuses the computed blocks
        # instead of evaluating the plan a second time.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        written = cached.checkpoint(eager=True)
        cached.unpersist()
        return written
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def write_step(df: DataFrame) -> DataFrame:
    """Cut the lineage of a large intermediate whose readers need only some columns or rows.

    As :func:`materialize`, but kept as Parquet, so each row is written once and
    a reader decodes only the columns that it uses. How rows are dealt to
    partitions is not kept.
    """
    base = checkpoint_dir(df.sparkSession)
    if not base:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{base.rstrip('/')}/gavel/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
