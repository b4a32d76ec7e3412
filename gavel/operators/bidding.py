"""Bid calls against the stored auction state: screening, quotes, adjudication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.ordered import in_ranges
from gavel.functions.rules import Rules
from gavel.operators.catalog import price_bounds
from gavel.operators.fold import BID_FOLD_SCHEMA, SLICE_SCHEMA, bid_fold, slice_maps
from gavel.operators.high_bid_map import HighBidMap, Piece
from gavel.schemas import MONEY

PASS = "PASS"
UNKNOWN_CUSTOMER = "UNKNOWN_CUSTOMER"
AUCTION_UNAVAILABLE = "AUCTION_UNAVAILABLE"
TOO_EARLY = "TOO_EARLY"


def open_auction_per_product(auctions: DataFrame) -> DataFrame:
    """For each product, its auction with status exactly 'Active' (largest id if several)."""
    best = F.max(F.struct("auction_id", "start_date", "expire_date", "initial_bid_price"))
    return (auctions.where((F.col("status") == "Active") & F.col("product_id").isNotNull())
            .groupBy("product_id").agg(best.alias("_a"))
            .select("product_id", F.col("_a.auction_id").alias("auction_id"),
                    F.col("_a.start_date").alias("start_date"),
                    F.col("_a.expire_date").alias("expire_date"),
                    F.col("_a.initial_bid_price").alias("initial_bid_price")))


def known_customers(customer_accounts: DataFrame) -> DataFrame:
    return customer_accounts.select("customer_id", F.lit(True).alias("_known"))


def screening_verdict(rules: Rules):
    """First failing check of a bid call that has been joined to its auction."""
    return (F.when(~F.coalesce(F.col("_known"), F.lit(False)), UNKNOWN_CUSTOMER)
            .when(F.col("auction_id").isNull() | (F.col("ts") > F.col("expire_date"))
                  | (F.col("ts") > rules.max_expire_col), AUCTION_UNAVAILABLE)
            .when(F.col("ts") < F.col("start_date"), TOO_EARLY)
            .otherwise(PASS))


def screen_bid_calls(bids_calls: DataFrame, auctions: DataFrame, customer_accounts: DataFrame,
                     rules: Rules) -> DataFrame:
    """Bid calls with their open auction, its dates and opening price, and a verdict."""
    once = auctions.dropDuplicates(["auction_id"])
    return (bids_calls.select("seq", "ts", "product_id", "customer_id", "amount")
            .join(known_customers(customer_accounts), "customer_id", "left")
            .join(open_auction_per_product(once), "product_id", "left")
            .withColumn("verdict", screening_verdict(rules)))


def screen_bids(bid_calls: DataFrame, auctions: DataFrame, customer_accounts: DataFrame,
                rules: Rules) -> DataFrame:
    """Customer and time checks of every bid call against the stored state."""
    return screen_bid_calls(bid_calls, auctions, customer_accounts, rules).select(
        "seq", "product_id", "customer_id", "auction_id", "verdict")


def high_bids(bids: DataFrame) -> DataFrame:
    """Largest stored bid amount per auction (bids deduplicated)."""
    return (bids.dropDuplicates(["bid_id"]).groupBy("auction_id")
            .agg(F.max("bid_amount").alias("high_bid")))


def auction_quotes(auctions: DataFrame, bids: DataFrame, products: DataFrame,
                   rules: Rules) -> DataFrame:
    """High bid, next automatic bid and whether it fits under the cap, per open auction."""
    bounds = price_bounds(products, rules).select("product_id", "cap_price")
    open_ = auctions.dropDuplicates(["auction_id"]).where(F.col("status") == "Active")
    next_auto = F.when(F.col("high_bid").isNull(), F.col("initial_bid_price")) \
        .otherwise(F.col("high_bid") + rules.min_increase_col).cast(MONEY)
    return (open_.select("auction_id", "product_id", "initial_bid_price")
            .join(high_bids(bids), "auction_id", "left")
            .join(bounds, "product_id", "left")
            .withColumn("next_auto_bid", next_auto)
            .select("auction_id", "product_id", "high_bid", "next_auto_bid", "cap_price",
                    (~F.coalesce(F.col("next_auto_bid") > F.col("cap_price"), F.lit(False)))
                    .alias("auto_fits")))


def cap_reached_auctions(quotes: DataFrame) -> DataFrame:
    """Open auctions whose next automatic bid no longer fits under the cap."""
    return quotes.where(~F.col("auto_fits")).select("auction_id", "product_id", "high_bid",
                                                    "next_auto_bid", "cap_price")


def _entry_highs(ranged: DataFrame, rules: Rules, accept_first_explicit: bool) -> dict:
    """The high bid with which auctions that span several ranges of the log enter each of them.

    Ranges follow the order of auctions, so at most two auctions of a range
    go on elsewhere: what reaches the driver is bounded by the number of ranges.
    """
    edges = (ranged.where(F.col("akey").isNotNull()).groupBy("part")
             .agg(F.min("akey").alias("lo"), F.max("akey").alias("hi")).orderBy("part").collect())
    split = {a["hi"] for a, b in zip(edges, edges[1:], strict=False) if a["hi"] == b["lo"]}
    if not split:
        return {}
    slices = (ranged.where(F.col("akey").isin(*split)).sortWithinPartitions("part", "akey", "ts", "seq")
              .mapInArrow(slice_maps(rules.min_increase, accept_first_explicit), SLICE_SCHEMA).collect())
    entries, highs = {}, {}
    for row in sorted(slices, key=lambda r: (r["akey"], r["part"])):
        high = highs.get(row["akey"], row["start_high"])
        entries[row["part"], row["akey"]] = high
        pieces = [Piece(*p) for p in row["pieces"]]
        highs[row["akey"]] = HighBidMap(rules.min_increase, row["cap"], pieces, row["from_none"]).exit(high)
    return entries


def run_bid_fold(calls: DataFrame, rules: Rules, accept_first_explicit: bool = False,
                 partitions: int | None = None) -> DataFrame:
    """Apply the bid rules in (ts, seq) order within each auction.

    ``calls`` holds ``akey, seq, ts, customer_id, amount, init_price, cap_price,
    start_high`` and, unless all have passed it, the verdict ``screen`` of the
    checks before, which stands if it is not PASS. Calls are cut into even ranges by auction and
    time, so a busy auction is judged by many tasks (see
    :mod:`gavel.operators.high_bid_map`).
    """
    if "screen" not in calls.columns:
        calls = calls.withColumn("screen", F.lit(PASS))
    ranged = in_ranges(calls.select("akey", "seq", "ts", "customer_id", "amount", "screen", "init_price",
                                    "cap_price", "start_high"), ["akey", "ts", "seq"], partitions, "part")
    entries = _entry_highs(ranged, rules, accept_first_explicit)
    return (ranged.sortWithinPartitions("part", "akey", "ts", "seq")
            .mapInArrow(bid_fold(rules.min_increase, accept_first_explicit, entries), BID_FOLD_SCHEMA))


def adjudicate_bids(screened: DataFrame, bids: DataFrame, auctions: DataFrame,
                    products: DataFrame, rules: Rules,
                    accept_first_explicit: bool = False) -> DataFrame:
    """Verdict and amount of every screened (PASS) bid call, in call order per auction."""
    bounds = price_bounds(products, rules).select("product_id", "cap_price")
    passed = (screened.where(F.col("verdict") == PASS)
              .select("seq", "ts", "product_id", "customer_id", "amount", "auction_id",
                      F.col("initial_bid_price").alias("init_price"), F.col("verdict").alias("screen"))
              .join(high_bids(bids).withColumnRenamed("high_bid", "start_high"), "auction_id", "left")
              .join(bounds, "product_id", "left")
              .withColumn("akey", F.col("auction_id")))
    folded = run_bid_fold(passed, rules, accept_first_explicit)
    return folded.select("seq", F.col("akey").alias("auction_id"), "customer_id", "verdict",
                         "bid_amount")
