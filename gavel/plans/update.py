"""Changes of the stored auctions and bids, worked out as the tables that they leave behind.

The stored tables are only read. What a change leaves is published as one new
version (:func:`gavel.plans.state.publish`), so readers see all of it or nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.ordered import number_in_order
from gavel.functions.rules import Rules
from gavel.operators.bidding import high_bids
from gavel.operators.catalog import eligible_not_listed, price_bounds
from gavel.plans.replay import ReplayState, replay
from gavel.schemas import AUCTION_COLUMNS, BID_COLUMNS


def apply_calls(clean: DataFrame, auctions: DataFrame, bids: DataFrame, products: DataFrame, inventory: DataFrame,
                customer_accounts: DataFrame, rules: Rules, since: Column) -> dict[str, DataFrame]:
    """The auctions and bids tables after all calls from ``since`` on, applied to the stored ones.

    Open auctions go on with their stored high bids, and new ids follow the
    largest stored ones. Rows that no call changes stay as they are, faults
    included; rows that repeat an id count once.
    """
    result = replay(clean.where(F.col("ts") >= since), products, inventory, customer_accounts, rules,
                    state=ReplayState(auctions, bids))
    return {"auctions": result.auctions.select(*AUCTION_COLUMNS), "bids": result.bids.select(*BID_COLUMNS)}


def with_bid_totals(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Each auction with its number of bids and the highest of them."""
    counts = bids.groupBy("auction_id").agg(F.count(F.lit(1)).alias("bids"))
    return (auctions.join(counts, "auction_id", "left").join(high_bids(bids), "auction_id", "left")
            .select(*AUCTION_COLUMNS, F.coalesce("bids", F.lit(0)).cast("bigint").alias("bids"), "high_bid"))


def list_all_eligible(auctions: DataFrame, products: DataFrame, inventory: DataFrame, rules: Rules,
                      as_of: Column) -> DataFrame:
    """A new auction for every eligible product without an open one, as a call at ``as_of`` would open it.

    No price is named, so the floor is the opening price, and each auction
    runs for seven days. Ids follow the largest stored one in order of the
    products. After the end of the campaign there are none.
    """
    start = F.greatest(as_of, rules.min_start_col)
    free = (eligible_not_listed(products, inventory, auctions).select("product_id")
            .join(price_bounds(products, rules), "product_id").where(as_of <= rules.max_expire_col))
    last = auctions.agg(F.max("auction_id")).first()[0] or 0
    return number_in_order(free, ["product_id"], "auction_id", after=last).select(
        "auction_id", "product_id", start.alias("start_date"),
        (start + F.expr("INTERVAL 7 DAYS")).alias("expire_date"), F.lit(None).cast("timestamp").alias("end_date"),
        F.col("floor_price").alias("initial_bid_price"), F.lit("Active").alias("status"),
        F.lit(None).cast("bigint").alias("winner_bid"))
