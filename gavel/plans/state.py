"""Versioned, write-once state folders.

A version is a folder holding several tables. Each attempt to write it goes
to a fresh ``attempt-<id>`` sub-folder; only after every table is written is
a ``_COMPLETE`` file published that names the attempt. It is written under a
temporary name and renamed, so it never exists without its content. Readers follow the
marker, so a version is visible only when all its tables are complete, a
crashed attempt is simply ignored, and writing a version that is already
complete does nothing. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.schemas import TABLES

MARKER = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Every file under ``path`` with its length and time of change."""
    fs, p = _fs(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return sorted(found)


def complete_attempt(spark: SparkSession, version_path: str) -> str | None:
    """The attempt folder a complete version points to, or None."""
    fs, marker = _fs(spark, f"{version_path}/{MARKER}")
    if not fs.exists(marker):
        return None
    java = spark.sparkContext._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(fs.open(marker)))
    try:
        return reader.readLine()
    finally:
        reader.close()


def _publish(spark: SparkSession, version_path: str, attempt: str) -> None:
    """Name ``attempt`` in the version's marker, unless another attempt is named there."""
    sc = spark.sparkContext
    fs, draft = _fs(spark, f"{version_path}/{attempt}/{MARKER}")
    out = fs.create(draft, False)
    out.write(bytearray(attempt.encode()))
    out.close()
    hadoop = sc._jvm.org.apache.hadoop.fs
    files = hadoop.FileContext.getFileContext(draft.toUri(), sc._jsc.hadoopConfiguration()) \
        if draft.toUri().getScheme() else hadoop.FileContext.getFileContext(sc._jsc.hadoopConfiguration())
    never_overwrite = sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    files.rename(draft, hadoop.Path(f"{version_path}/{MARKER}"), never_overwrite)


def write_version(spark: SparkSession, version_path: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` as one version unless it is already complete; return its attempt."""
    done = complete_attempt(spark, version_path)
    if done:
        return done
    attempt = f"attempt-{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{version_path}/{attempt}/{name}")
    try:
        _publish(spark, version_path, attempt)
    except Exception:
        # Another writer completed the version first; its attempt wins.
        winner = complete_attempt(spark, version_path)
        if winner is None:
            raise
        return winner
    return attempt


def read_version(spark: SparkSession, version_path: str, schemas: dict[str, str]) -> dict[str, DataFrame]:
    """Read the tables of a complete version with fixed schemas."""
    attempt = complete_attempt(spark, version_path)
    if attempt is None:
        raise FileNotFoundError(f"no complete version at {version_path}")
    return {name: spark.read.schema(schema).parquet(f"{version_path}/{attempt}/{name}")
            for name, schema in schemas.items()}


def publish(spark: SparkSession, version_path: str, names: tuple[str, ...],
            make: Callable[[], dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """Read the named tables of a version, after writing those that ``make`` gives if it is not complete."""
    attempt = complete_attempt(spark, version_path) or write_version(spark, version_path, make())
    return {name: spark.read.parquet(f"{version_path}/{attempt}/{name}") for name in names}


def snapshot_state(spark: SparkSession, auctions: DataFrame, bids: DataFrame, config: DataFrame,
                   folder: str, version: str) -> DataFrame:
    """Write auctions, bids and the configuration row as a new version, and read it back.

    Returns one row per table with the number of rows read back. Running it
    again with the same version leaves the folder and the result unchanged.
    """
    threshold = config.select("threshold_id", "min_increase", "max_price_ratio",
                              "min_start_date", "max_expire_date")
    path = f"{folder}/{version}"
    write_version(spark, path, {"auctions": auctions, "bids": bids, "threshold": threshold})
    back = read_version(spark, path, {n: TABLES[n] for n in ("auctions", "bids", "threshold")})
    counts = [back[n].select(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows"))
              for n in ("auctions", "bids", "threshold")]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
