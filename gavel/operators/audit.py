"""Integrity audits of the auction tables: column rules and key rules.

The stored tables are plain Parquet, which enforces no NOT NULL, CHECK,
primary or foreign key. These audits report every row or value that breaks
the declared rules instead of failing a write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUCTION_REQUIRED = ["auction_id", "start_date", "expire_date", "initial_bid_price", "status"]
BID_REQUIRED = ["bid_id", "customer_id", "auction_id", "bid_amount", "bid_date"]
THRESHOLD_REQUIRED = ["threshold_id", "min_increase", "max_price_ratio", "min_start_date",
                      "max_expire_date"]
STATUSES = ["Active", "Closed", "Cancelled"]


def _findings(df: DataFrame, table: str, id_col: str, checks) -> DataFrame:
    """Explode (rule, column) findings; a check that evaluates to NULL passes."""
    hits = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)),
               F.struct(F.lit(rule).alias("rule"), F.lit(column).cast("string").alias("column_name")))
        for rule, column, cond in checks]))
    return (df.dropDuplicates()
            .select(F.col(id_col).cast("bigint").alias("row_id"), F.explode(hits).alias("f"))
            .select(F.lit(table).alias("table_name"), "row_id", "f.rule", "f.column_name"))


def audit_auction_rows(auctions: DataFrame, bids: DataFrame, threshold: DataFrame) -> DataFrame:
    """One row per broken column rule and (distinct) row."""
    a_checks = [("not_null", c, F.col(c).isNull()) for c in AUCTION_REQUIRED]
    a_checks += [("status_domain", None, ~F.col("status").isin(*STATUSES)),
                 ("expiry_price_pair", None,
                  F.col("expire_date").isNull() != F.col("initial_bid_price").isNull())]
    b_checks = [("not_null", c, F.col(c).isNull()) for c in BID_REQUIRED]
    t_checks = [("not_null", c, F.col(c).isNull()) for c in THRESHOLD_REQUIRED]
    t_checks += [("ratio_range", None,
                  ~((F.col("max_price_ratio") > 0) & (F.col("max_price_ratio") <= 1)))]
    return (_findings(auctions, "auctions", "auction_id", a_checks)
            .unionByName(_findings(bids, "bids", "bid_id", b_checks))
            .unionByName(_findings(threshold, "threshold", "threshold_id", t_checks)))


def _orphans(table: str, column: str, values: DataFrame, keys: DataFrame) -> DataFrame:
    counted = (values.select(F.col(column).alias("key_value")).where(F.col("key_value").isNotNull())
               .groupBy("key_value").agg(F.count(F.lit(1)).alias("rows")))
    return (counted.join(keys.select(F.col(keys.columns[0]).alias("key_value")).distinct(),
                         "key_value", "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit("orphan").alias("finding"), "key_value", "rows"))


def _duplicates(df: DataFrame, table: str, column: str) -> DataFrame:
    return (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit("duplicate_key").alias("finding"), "key_value", "rows"))


def audit_keys(auctions: DataFrame, bids: DataFrame, products: DataFrame,
               customer_accounts: DataFrame) -> DataFrame:
    """Repeated ids, dangling references and products with two open auctions."""
    open_counts = (auctions.where((F.col("status") == "Active") & F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.countDistinct("auction_id").alias("_open"))
                   .where(F.col("_open") > 1))
    carried = (auctions.where(F.col("product_id").isNotNull()).groupBy("product_id")
               .agg(F.count(F.lit(1)).alias("rows")))
    two_active = (open_counts.join(carried, "product_id")
                  .select(F.lit("auctions").alias("table_name"), F.lit("product_id").alias("column_name"),
                          F.lit("two_active").alias("finding"),
                          F.col("product_id").alias("key_value"), "rows"))
    return (_duplicates(auctions, "auctions", "auction_id")
            .unionByName(_duplicates(bids, "bids", "bid_id"))
            .unionByName(_orphans("auctions", "product_id", auctions, products.select("product_id")))
            .unionByName(_orphans("bids", "auction_id", bids, auctions.select("auction_id")))
            .unionByName(_orphans("bids", "customer_id", bids, customer_accounts.select("customer_id")))
            .unionByName(_orphans("auctions", "winner_bid", auctions, bids.select("bid_id")))
            .unionByName(two_active))
