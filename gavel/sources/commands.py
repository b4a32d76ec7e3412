"""Ingest of the auction service's raw call log.

Each call may be delivered more than once (identical rows with the same
``seq``); kinds arrive in other case or padded with blanks. Ingest keeps one
row per call, normalises ``kind`` and splits the log into the well-formed
calls the auction jobs consume and a quarantine of the rest, so that the two
outputs partition the distinct ``seq`` values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID_KINDS = ["add", "bid", "cancel", "history", "close"]

CLEAN_COLUMNS = ["seq", "ts", "received_at", "kind", "product_id", "customer_id", "amount",
                 "expire_date", "start_time", "end_time", "active"]


def normalise_kind(kind: Column) -> Column:
    """Drop leading and trailing spaces and tabs and lower-case; nothing else."""
    # Nearly all calls name their kind as it should be, and comparing is faster than trimming.
    return F.when(kind.isin(*VALID_KINDS), kind).otherwise(F.lower(F.btrim(kind, F.lit(" \t"))))


def reject_reason() -> Column:
    """Why a raw call is rejected ('unknown_kind', 'missing_field'), NULL when kept."""
    norm = normalise_kind(F.col("kind"))
    missing = (
        (norm.isin("add", "bid", "cancel") & F.col("product_id").isNull())
        | ((norm == "bid") & F.col("customer_id").isNull())
        | ((norm == "history") & (F.col("customer_id").isNull() | F.col("start_time").isNull()
                                  | F.col("end_time").isNull()))
    )
    return (F.when(F.col("kind").isNull() | ~norm.isin(*VALID_KINDS), F.lit("unknown_kind"))
            .when(missing, F.lit("missing_field")))


def _classified(commands: DataFrame) -> DataFrame:
    """Every delivery with its normalised kind and reject reason."""
    return (commands.withColumn("norm_kind", normalise_kind(F.col("kind")))
            .withColumn("reason", reject_reason()))


def well_formed(commands: DataFrame) -> DataFrame:
    """Every delivery of a clean call, kind normalised, client dropped."""
    return (_classified(commands).where(F.col("reason").isNull())
            .withColumn("kind", F.col("norm_kind")).select(*CLEAN_COLUMNS))


def ingest_commands(commands: DataFrame, *kinds: str) -> DataFrame:
    """The clean calls: one row per well-formed call, kind normalised, client dropped.

    With ``kinds``, only calls of these. Repeated deliveries are identical, so
    the filters come first and only what they keep is shuffled to remove them.
    Meanwhile the kind is a number: rows of fixed width need no sorting for that.
    """
    kept = well_formed(commands)
    if kinds:
        kept = kept.where(F.col("kind").isin(*kinds))
    names = F.array(*map(F.lit, VALID_KINDS))
    once = kept.withColumn("kind", F.array_position(names, F.col("kind")).cast("int")).dropDuplicates(["seq"])
    return once.withColumn("kind", F.element_at(names, F.col("kind")))


def quarantine_commands(commands: DataFrame) -> DataFrame:
    """Every rejected call once, with its kind exactly as logged and the reason."""
    return (_classified(commands)
            .where(F.col("reason").isNotNull())
            .select("seq", "kind", "reason").dropDuplicates(["seq"]))


def classify_with_client(commands: DataFrame) -> DataFrame:
    """Distinct calls with client and reject reason (NULL when kept)."""
    return _classified(commands).select("seq", "client", "reason").dropDuplicates(["seq"])


def write_ingested(commands: DataFrame, folder: str, mode: str = "errorifexists") -> tuple[str, str]:
    """Write the clean calls and the quarantine side by side under ``folder``."""
    clean_path = os.path.join(folder, "clean_commands")
    quarantine_path = os.path.join(folder, "quarantine_commands")
    ingest_commands(commands).write.mode(mode).parquet(clean_path)
    quarantine_commands(commands).write.mode(mode).parquet(quarantine_path)
    return clean_path, quarantine_path


def calls_of(clean: DataFrame, *kinds: str) -> DataFrame:
    """Clean calls of the given kinds."""
    return clean.where(F.col("kind").isin(*kinds))
