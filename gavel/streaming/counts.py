"""Streaming count of calls per kind in tumbling one-minute event-time windows.

The call log is read as a stream; repeated deliveries are dropped, kinds are
normalised as in ingest, and counts are kept per (window, kind) in the state
store. Each micro-batch emits the windows it updated (update mode) into a
write-once version, so the latest row per key is the full count, however late
a call arrives, and a restart from the checkpoint does not count anything
twice. The state keeps the number of every call for that; where calls can be
trusted to arrive within some delay, a ``lateness`` bounds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.plans.state import complete_attempt, list_dirs, read_version, write_version
from gavel.sources.commands import normalise_kind, reject_reason
from gavel.streaming.verdicts import commands_stream

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_SCHEMA = "window_start timestamp, window_end timestamp, kind string, calls bigint, batch bigint"


def well_formed(calls: DataFrame) -> DataFrame:
    """Stream-safe ingest filter: the calls ingest keeps, kind normalised."""
    return (calls.where(reject_reason().isNull())
            .withColumn("kind", normalise_kind(F.col("kind"))))


def per_minute_stream(calls: DataFrame, lateness: str | None = None) -> DataFrame:
    calls = well_formed(calls).select("seq", "ts", "kind")
    once = (calls.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["seq"]) if lateness
            else calls.dropDuplicates(["seq"]))
    return (once
            .groupBy(F.window("ts", "1 minute").alias("w"), "kind")
            .agg(F.count(F.lit(1)).alias("calls"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "kind", "calls"))


def run_commands_per_minute(spark: SparkSession, commands_path: str, root: str,
                            lateness: str | None = None, max_files: int | None = None) -> DataFrame:
    """Run (or resume) the count stream over what is available; return the counts."""
    root = root.rstrip("/")
    # The ids of all calls are remembered, on the executors' disks and not in their memory.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_version(spark, f"{root}/versions/batch={batch_id:012d}",
                      {"updates": batch.withColumn("batch", F.lit(batch_id).cast("bigint"))})

    query = (per_minute_stream(commands_stream(spark, commands_path, max_files), lateness)
             .writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_counts(spark, root)


def latest_counts(spark: SparkSession, root: str) -> DataFrame:
    """The latest emitted count of every (window, kind)."""
    names = [n for n in list_dirs(spark, f"{root}/versions")
             if complete_attempt(spark, f"{root}/versions/{n}")]
    parts = [read_version(spark, f"{root}/versions/{n}", {"updates": COUNT_SCHEMA})["updates"]
             for n in names]
    if not parts:
        return spark.createDataFrame([], COUNT_SCHEMA).drop("batch")
    updates = parts[0]
    for part in parts[1:]:
        updates = updates.unionByName(part)
    latest = Window.partitionBy("window_start", "kind").orderBy(F.col("batch").desc())
    return (updates.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .select("window_start", "window_end", "kind", "calls"))
