"""Ending auctions: winners, sweeps of expired auctions, cancels, new bid ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.ordered import number_in_order

CANCELLED = "CANCELLED"
NOT_IN_AUCTION = "NOT_IN_AUCTION"


def winning_bids(bids: DataFrame) -> DataFrame:
    """Highest bid of every auction; equal amounts go to the smallest bid_id.

    A grouped ``max`` over (amount, -bid_id) is partially aggregated before the
    shuffle, so a heavily bid auction costs one row per map task.
    """
    best = F.max(F.struct(F.col("bid_amount"), (-F.col("bid_id")).alias("_neg"),
                          F.col("bid_id"), F.col("customer_id")))
    return (bids.dropDuplicates(["bid_id"]).groupBy("auction_id").agg(best.alias("_w"))
            .select("auction_id", F.col("_w.bid_id").alias("bid_id"),
                    F.col("_w.customer_id").alias("customer_id"),
                    F.col("_w.bid_amount").alias("bid_amount")))


def close_expired_auctions(auctions: DataFrame, bids: DataFrame, as_of) -> DataFrame:
    """Close every open auction with expire_date < ``as_of`` and record its winner.

    ``as_of`` is a timestamp Column. Closing the output again at the same
    instant changes nothing.
    """
    winners = winning_bids(bids).select("auction_id", F.col("bid_id").alias("_winner"))
    closing = (F.col("status") == "Active") & (F.col("expire_date") < as_of)
    return (auctions.dropDuplicates(["auction_id"]).join(winners, "auction_id", "left")
            .select("auction_id", "product_id", "start_date", "expire_date",
                    F.when(closing, as_of).otherwise(F.col("end_date")).alias("end_date"),
                    "initial_bid_price",
                    F.when(closing, F.lit("Closed")).otherwise(F.col("status")).alias("status"),
                    F.when(closing, F.col("_winner")).otherwise(F.col("winner_bid")).alias("winner_bid"),
                    F.coalesce(closing, F.lit(False)).alias("closed_now")))


def cancel_auctions(cancels: DataFrame, auctions: DataFrame) -> DataFrame:
    """The first cancel call for a product with an open auction cancels it; others are refused."""
    once = auctions.dropDuplicates(["auction_id"])
    open_ = (once.where((F.col("status") == "Active") & F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.max("auction_id").alias("_open_id")))
    first = cancels.groupBy("product_id").agg(F.min(F.struct("ts", "seq")).alias("_first"))
    judged = (cancels.select("seq", "ts", "product_id").join(open_, "product_id", "left")
              .join(first, "product_id", "left"))
    wins = F.col("_open_id").isNotNull() & (F.struct("ts", "seq") == F.col("_first"))
    return judged.select("seq", "product_id",
                         F.when(wins, CANCELLED).otherwise(NOT_IN_AUCTION).alias("verdict"),
                         F.when(wins, F.col("_open_id")).alias("auction_id"),
                         F.when(wins, F.col("ts")).alias("ended_at"))


def apply_cancels(auctions: DataFrame, cancel_verdicts: DataFrame) -> DataFrame:
    """Every open auction of a cancelled product becomes Cancelled at the call's ts."""
    done = (cancel_verdicts.where(F.col("verdict") == CANCELLED)
            .select("product_id", F.col("ended_at").alias("_ended")))
    hit = (F.col("status") == "Active") & F.col("_ended").isNotNull()
    return (auctions.dropDuplicates(["auction_id"]).join(done, "product_id", "left")
            .select("auction_id", "product_id", "start_date", "expire_date",
                    F.when(hit, F.col("_ended")).otherwise(F.col("end_date")).alias("end_date"),
                    "initial_bid_price",
                    F.when(hit, F.lit("Cancelled")).otherwise(F.col("status")).alias("status"),
                    "winner_bid"))


def append_bids_with_ids(bids: DataFrame, adjudicated: DataFrame, calls: DataFrame) -> DataFrame:
    """Stored bids plus the accepted ones, numbered after the largest stored id in call order."""
    once = bids.dropDuplicates(["bid_id"])
    max_id = once.agg(F.max("bid_id")).first()[0] or 0
    accepted = (adjudicated.where(F.col("verdict") == "ACCEPTED")
                .join(calls.select("seq", "ts"), "seq"))
    numbered = number_in_order(accepted, ["ts", "seq"], "bid_id", after=max_id)
    new = numbered.select("bid_id", "customer_id", "auction_id", "bid_amount",
                          F.col("ts").alias("bid_date"), F.col("seq").alias("source_seq"))
    return (once.select("bid_id", "customer_id", "auction_id", "bid_amount", "bid_date",
                        F.lit(None).cast("bigint").alias("source_seq"))
            .unionByName(new))
