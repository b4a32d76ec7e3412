"""Bid-history requests against the stored state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEVER_BID = "NEVER_BID"


def bid_history(history_calls: DataFrame, bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Each request's bids of its customer inside the inclusive time window.

    ``active`` true keeps bids on auctions whose status is exactly 'Active';
    false or NULL keeps all. The range condition rides on the customer
    equi-join, so only a customer's own bids are compared.
    """
    calls = history_calls.select("seq", "customer_id", "start_time", "end_time", "active")
    stored = bids.dropDuplicates(["bid_id"]).select("bid_id", "customer_id", "auction_id",
                                                    "bid_amount", "bid_date")
    auction_info = (auctions.dropDuplicates(["auction_id"])
                    .select("auction_id", "product_id", "status"))
    cond = ((calls["customer_id"] == stored["customer_id"])
            & (stored["bid_date"] >= calls["start_time"]) & (stored["bid_date"] <= calls["end_time"]))
    return (calls.join(stored, cond).drop(stored["customer_id"])
            .join(auction_info, "auction_id")
            .where(~F.coalesce(F.col("active"), F.lit(False)) | (F.col("status") == "Active"))
            .select("seq", "bid_id", "auction_id", "product_id", "bid_amount", "bid_date"))


def unknown_bidders(history_calls: DataFrame, bids: DataFrame) -> DataFrame:
    """History requests whose customer has never placed a bid."""
    bidders = bids.select("customer_id").distinct()
    return (history_calls.select("seq", "customer_id").join(bidders, "customer_id", "left_anti")
            .select("seq", "customer_id", F.lit(NEVER_BID).alias("verdict")))
