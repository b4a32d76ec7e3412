"""The global campaign rules and their use as literals.

The configuration is one row (:func:`campaign_config`). Jobs read it once
and use its values as literals, so Catalyst folds them into filters and
pushes comparisons such as ``ts > max_expire_date`` down to the scans.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.plans.state import exists
from gavel.schemas import MONEY, TABLES

# Built-in default campaign: 5 cent minimum raise, cap at the list price,
# the last two weeks of November 2023 (UTC).
DEFAULT_MIN_INCREASE = "0.0500"
DEFAULT_MAX_PRICE_RATIO = 1.0
DEFAULT_MIN_START_DATE = "2023-11-13 00:00:00"
DEFAULT_MAX_EXPIRE_DATE = "2023-11-26 23:59:59"

CONFIG_COLUMNS = ["threshold_id", "min_increase", "max_price_ratio", "min_start_date",
                  "max_expire_date", "is_default"]


def default_config(spark: SparkSession) -> DataFrame:
    """The built-in default configuration row."""
    return spark.range(1).select(
        F.lit(None).cast("bigint").alias("threshold_id"),
        F.lit(DEFAULT_MIN_INCREASE).cast(MONEY).alias("min_increase"),
        F.lit(DEFAULT_MAX_PRICE_RATIO).cast("double").alias("max_price_ratio"),
        F.to_timestamp(F.lit(DEFAULT_MIN_START_DATE)).alias("min_start_date"),
        F.to_timestamp(F.lit(DEFAULT_MAX_EXPIRE_DATE)).alias("max_expire_date"),
        F.lit(True).alias("is_default"),
    )


def campaign_config(threshold: DataFrame) -> DataFrame:
    """The effective rules: the row with the largest ``threshold_id``, else the default.

    Rows are taken as they are (validation is an audit's job). Adding the
    default to a table that has rows changes nothing, since a configured row
    always sorts first.
    """
    configured = threshold.select(
        F.col("threshold_id").cast("bigint"),
        F.col("min_increase").cast(MONEY),
        F.col("max_price_ratio").cast("double"),
        F.col("min_start_date").cast("timestamp"),
        F.col("max_expire_date").cast("timestamp"),
        F.lit(False).alias("is_default"),
    )
    return (configured.unionByName(default_config(threshold.sparkSession))
            .orderBy(F.col("is_default").asc(), F.col("threshold_id").desc_nulls_last())
            .limit(1))


def write_default_config(spark: SparkSession, path: str) -> bool:
    """Write the default threshold row to ``path`` only when no row exists there.

    Returns True when it wrote. Running it again is a no-op.
    """
    found = exists(spark, path)
    if found:
        existing = spark.read.schema(TABLES["threshold"]).parquet(path)
        if existing.limit(1).count() > 0:
            return False
    row = (default_config(spark).withColumn("threshold_id", F.lit(1).cast("bigint"))
           .drop("is_default"))
    row.write.mode("append" if found else "errorifexists").parquet(path)
    return True


@dataclass(frozen=True)
class Rules:
    """Values of the configuration row, usable as Column literals."""

    min_increase: Decimal
    max_price_ratio: float
    min_start_us: int
    max_expire_us: int

    @property
    def min_increase_col(self) -> Column:
        return F.lit(str(self.min_increase)).cast(MONEY)

    @property
    def ratio_col(self) -> Column:
        return F.lit(self.max_price_ratio).cast("double")

    @property
    def min_start_col(self) -> Column:
        return F.timestamp_micros(F.lit(self.min_start_us))

    @property
    def max_expire_col(self) -> Column:
        return F.timestamp_micros(F.lit(self.max_expire_us))


def load_rules(threshold: DataFrame) -> Rules:
    """Evaluate the one configuration row once and keep it as literals."""
    row = (campaign_config(threshold)
           .select(F.col("min_increase").cast("string").alias("inc"),
                   F.col("max_price_ratio").alias("ratio"),
                   F.unix_micros("min_start_date").alias("start"),
                   F.unix_micros("max_expire_date").alias("expire"))
           .first())
    return Rules(Decimal(row["inc"]), float(row["ratio"]), int(row["start"]), int(row["expire"]))
