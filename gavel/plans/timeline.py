"""The states that each auction of a replayed campaign passed through."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.ordered import running_within
from gavel.schemas import MONEY
from gavel.sources.commands import calls_of

NO_BID = f"cast(null as struct<bid_amount:{MONEY},earlier:bigint,customer_id:bigint>)"


def auction_timeline(auctions: DataFrame, bids: DataFrame, intervals: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per change of an auction, with its state from then on until ``valid_to``.

    ``auctions``, ``bids`` and ``intervals`` are those of a replay of ``clean``
    from empty tables. Of several sweeps at one instant the first in the log
    closes an auction. A busy auction's changes are followed in several ranges
    at once.
    """
    opened = intervals.select("auction_id", F.col("open_seq").alias("seq"), F.timestamp_micros("open_us").alias("valid_from"),
                              F.lit("Active").alias("status"), F.lit(0).alias("bid"), F.expr(NO_BID).alias("offer"))
    # As for the winner, equal amounts go to the earlier bid.
    offer = F.struct("bid_amount", (-F.col("bid_id")).alias("earlier"), "customer_id")
    placed = bids.select("auction_id", "seq", F.col("bid_date").alias("valid_from"), F.lit("Active").alias("status"),
                         F.lit(1).alias("bid"), offer.alias("offer"))
    sweeps = calls_of(clean, "close").groupBy(F.col("ts").alias("end_date")).agg(F.min("seq").alias("sweep"))
    ended = (auctions.where(F.col("status") != "Active").join(intervals.select("auction_id", "end_seq"), "auction_id")
             .join(sweeps, "end_date", "left")
             .select("auction_id", F.when(F.col("status") == "Closed", F.col("sweep")).otherwise(F.col("end_seq")).alias("seq"),
                     F.col("end_date").alias("valid_from"), "status", F.lit(0).alias("bid"), F.expr(NO_BID).alias("offer")))
    changes = running_within(opened.unionByName(placed).unionByName(ended), "auction_id", ["valid_from", "seq"],
                             sums={"bids": "bid"}, tops={"high": "offer"}, upcoming={"valid_to": "valid_from"})
    return changes.select("auction_id", "seq", "valid_from", "valid_to", "status", F.col("bids").cast("bigint").alias("bids"),
                          F.col("high.bid_amount").alias("high_bid"), F.col("high.customer_id").alias("high_bidder"))
