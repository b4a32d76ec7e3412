"""Reports on replayed campaigns: rule sets side by side, prices by day, busy auctions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.ordered import number_in_order
from gavel.functions.rules import campaign_config, load_rules
from gavel.plans.replay import closing_rows, replay
from gavel.session import materialize

# Verdicts that depend on the bids before them, so that calls must be judged in order.
JUDGED_IN_ORDER = ("ACCEPTED", "BID_TOO_LOW", "FIRST_EXPLICIT_DROPPED", "ABOVE_CAP")


def compare_rules(clean: DataFrame, products: DataFrame, inventory: DataFrame, customer_accounts: DataFrame,
                  threshold: DataFrame) -> DataFrame:
    """What the campaign would have brought under each configured set of rules.

    The calls are read from the log once and kept for all replays. Sets that
    differ in nothing but their id share one replay; the number of sets is that
    of a table edited by hand. Without any, the default rules are replayed.
    """
    clean = materialize(clean)
    values = [c for c in threshold.columns if c != "threshold_id"]
    sets = [r[0] for r in threshold.groupBy(*values).agg(F.min("threshold_id")).select("min(threshold_id)").collect()]
    rows = None
    for name in sets or [None]:
        chosen = threshold.where(F.col("threshold_id") == name) if sets else threshold
        result = replay(clean, products, inventory, customer_accounts, load_rules(chosen))
        accepted = F.col("verdict") == "ACCEPTED"
        is_bid = F.col("kind") == "bid"
        calls = result.verdicts.agg(
            F.count_if((F.col("kind") == "add") & accepted).alias("listings"), F.count_if(is_bid & accepted).alias("bids"),
            F.count_if(is_bid & ~accepted).alias("refused_bids"))
        sales = closing_rows(result.auctions, result.bids).agg(
            F.count("winner_bid").alias("sold"),
            F.coalesce(F.sum("winning_amount"), F.lit(0)).cast("decimal(29,4)").alias("revenue"))
        same = (threshold.join(chosen.select(*(F.col(c).alias(f"_{c}") for c in values)),
                               [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in values]) if sets
                else campaign_config(threshold)).select("threshold_id")
        row = same.join(F.broadcast(calls.join(F.broadcast(sales))))
        rows = row if rows is None else rows.unionByName(row)
    return rows


def price_quantiles_by_day(bids: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the accepted amounts of each UTC day."""
    found = F.percentile_approx("bid_amount", [0.5, 0.9], accuracy).alias("found")
    return (bids.groupBy(F.to_date("bid_date").alias("day")).agg(F.count(F.lit(1)).alias("bids"), found)
            .select("day", "bids", F.col("found")[0].alias("approx_median"), F.col("found")[1].alias("approx_p90")))


def hot_auctions(verdicts: DataFrame, auctions: DataFrame) -> DataFrame:
    """Bid calls of each auction by verdict, busiest first, and its share of all that are judged in order."""
    counts = [F.count_if(F.col("verdict") == v).alias(v.lower()) for v in JUDGED_IN_ORDER]
    names = [v.lower() for v in JUDGED_IN_ORDER]
    per = (verdicts.where((F.col("kind") == "bid") & F.col("auction_id").isNotNull()).groupBy("auction_id")
           .agg(*counts, F.count_if(~F.col("verdict").isin(*JUDGED_IN_ORDER)).alias("screened_out")))
    filled = (auctions.select("auction_id", "product_id").join(per, "auction_id", "left")
              .fillna(0, [*names, "screened_out"]).withColumn("adjudicated", sum(F.col(n) for n in names)))
    ranked = number_in_order(filled.withColumn("_less", -F.col("adjudicated")), ["_less", "auction_id"], "load_rank")
    total = ranked.agg(F.sum("adjudicated").alias("_all"))
    return ranked.join(F.broadcast(total)).select(
        "load_rank", "auction_id", "product_id", "adjudicated", *names, "screened_out",
        F.when(F.col("_all") > 0, F.col("adjudicated") / F.col("_all")).alias("share"))


def compare_verdicts(verdicts: DataFrame, strict: DataFrame) -> DataFrame:
    """Verdicts of a replay beside those of the strict rules; add and cancel calls have no amount."""
    return verdicts.join(strict.select("seq", F.col("verdict").alias("strict_verdict")), "seq")
