"""Listing requests: dates, opening price and admission.

A listing call names a product and optionally an expiry and an opening
price. Dates and price are pure functions of the call, the product and the
configuration; admission adds the state checks: the product must be
eligible, must not be in an open auction, and only the first valid call per
product is accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.ordered import number_in_order
from gavel.functions.rules import Rules
from gavel.operators.catalog import eligible_products, price_bounds
from gavel.schemas import MONEY
from gavel.session import materialize

ACCEPTED = "ACCEPTED"
PRODUCT_NOT_ELIGIBLE = "PRODUCT_NOT_ELIGIBLE"
ALREADY_LISTED = "ALREADY_LISTED"
CAMPAIGN_OVER = "CAMPAIGN_OVER"
EXPIRY_BEFORE_CAMPAIGN = "EXPIRY_BEFORE_CAMPAIGN"
EXPIRY_IN_PAST = "EXPIRY_IN_PAST"
DATES_OK = "OK"


def with_listing_window(adds: DataFrame, rules: Rules) -> DataFrame:
    """Add start_date, the effective expire_date and date_verdict to add calls.

    The requested expiry (``expire_date`` of the call) is kept; the effective
    one replaces it, and is never cut to the campaign end.
    """
    start = F.greatest(F.col("ts"), rules.min_start_col)
    requested = F.col("expire_date")
    verdict = (F.when(F.col("ts") > rules.max_expire_col, CAMPAIGN_OVER)
               .when(requested < rules.min_start_col, EXPIRY_BEFORE_CAMPAIGN)
               .when(requested < F.col("ts"), EXPIRY_IN_PAST)
               .otherwise(DATES_OK))
    return (adds.withColumn("start_date", start)
            .withColumn("requested_expire", requested)
            .withColumn("expire_date", F.coalesce(requested, start + F.expr("INTERVAL 7 DAYS")))
            .withColumn("date_verdict", verdict))


def listing_window(adds: DataFrame, rules: Rules) -> DataFrame:
    """Start, expiry and the first failing date check of each listing call."""
    return with_listing_window(adds, rules).select("seq", "product_id", "start_date",
                                                   "expire_date", "date_verdict")


def opening_price_expr(amount, floor, cap, rules: Rules):
    """Floor when no price is named; else raise to floor, then pull above-cap under it."""
    raised = F.greatest(amount, floor)
    corrected = F.when(raised > cap, (cap - rules.min_increase_col).cast(MONEY)).otherwise(raised)
    return F.when(amount.isNull(), floor).otherwise(corrected).cast(MONEY)


def with_opening_price(adds: DataFrame, products: DataFrame, rules: Rules,
                       how: str = "inner") -> DataFrame:
    """Join price bounds and add ``opening_price``; ``how='left'`` keeps unknown products."""
    bounds = price_bounds(products, rules)
    return (adds.join(bounds, "product_id", how)
            .withColumn("opening_price", opening_price_expr(F.col("amount"), F.col("floor_price"),
                                                            F.col("cap_price"), rules)))


def opening_price(adds: DataFrame, products: DataFrame, rules: Rules) -> DataFrame:
    """Opening price each listing call would get, for calls on known products."""
    return with_opening_price(adds, products, rules).select("seq", "product_id", "opening_price")


def listing_price_corrections(adds: DataFrame, products: DataFrame, rules: Rules) -> DataFrame:
    """Which correction a named opening price got, and by how much."""
    named = adds.where(F.col("amount").isNotNull())
    priced = with_opening_price(named, products, rules)
    correction = (F.when(F.greatest("amount", "floor_price") > F.col("cap_price"), "lowered_under_cap")
                  .when(F.col("amount") < F.col("floor_price"), "raised_to_floor")
                  .otherwise("kept"))
    return priced.select("seq", "product_id", F.col("amount").alias("requested"), "opening_price",
                         correction.alias("correction"),
                         (F.col("opening_price") - F.col("amount")).cast(MONEY).alias("delta"))


def open_products(auctions: DataFrame) -> DataFrame:
    """Products with a stored auction whose status is exactly 'Active'."""
    return (auctions.where((F.col("status") == "Active") & F.col("product_id").isNotNull())
            .select("product_id").distinct())


def admit_listings(adds: DataFrame, auctions: DataFrame, products: DataFrame,
                   inventory: DataFrame, rules: Rules) -> DataFrame:
    """Verdict of every listing call against the stored auctions, with new auction ids.

    Per product only the first valid call (in ts, seq order) is accepted. That
    call is found with a grouped ``min`` (partially aggregated, so a hot
    product does not serialise) instead of an ordered window.
    """
    once = auctions.dropDuplicates(["auction_id"])
    eligible = eligible_products(products, inventory).select("product_id",
                                                             F.lit(True).alias("_eligible"))
    listed = open_products(once).withColumn("_listed", F.lit(True))
    dated = with_listing_window(adds, rules)
    flagged = (dated.join(eligible, "product_id", "left").join(listed, "product_id", "left")
               .withColumn("_eligible", F.coalesce("_eligible", F.lit(False)))
               .withColumn("_listed", F.coalesce("_listed", F.lit(False))))
    valid = F.col("_eligible") & ~F.col("_listed") & (F.col("date_verdict") == DATES_OK)
    first_valid = (flagged.where(valid).groupBy("product_id")
                   .agg(F.min(F.struct("ts", "seq")).alias("_first")))
    judged = flagged.join(first_valid, "product_id", "left")
    pos = F.struct("ts", "seq")
    verdict = (F.when(~F.col("_eligible"), PRODUCT_NOT_ELIGIBLE)
               .when(F.col("_listed"), ALREADY_LISTED)
               .when(F.col("_first").isNotNull() & (pos > F.col("_first")), ALREADY_LISTED)
               .when(F.col("date_verdict") != DATES_OK, F.col("date_verdict"))
               .otherwise(ACCEPTED))
    # Read twice below (ids for the accepted calls, verdicts for all): compute once.
    judged = materialize(judged.withColumn("verdict", verdict))

    max_id = once.agg(F.max("auction_id")).first()[0] or 0
    accepted = with_opening_price(judged.where(F.col("verdict") == ACCEPTED)
                                  .select("seq", "ts", "product_id", "amount", "start_date",
                                          "expire_date"), products, rules)
    numbered = number_in_order(accepted, ["ts", "seq"], "auction_id", after=max_id).select(
        "seq", "auction_id", F.col("start_date").alias("_start"),
        F.col("expire_date").alias("_expire"), F.col("opening_price").alias("initial_bid_price"))
    return (judged.select("seq", "product_id", "verdict").join(numbered, "seq", "left")
            .select("seq", "product_id", "verdict", "auction_id",
                    F.col("_start").alias("start_date"), F.col("_expire").alias("expire_date"),
                    "initial_bid_price"))


def apply_listings(auctions: DataFrame, admitted: DataFrame) -> DataFrame:
    """The auctions table with the accepted listings appended as 'Active'."""
    new = (admitted.where(F.col("verdict") == ACCEPTED)
           .select("auction_id", "product_id", "start_date", "expire_date",
                   F.lit(None).cast("timestamp").alias("end_date"), "initial_bid_price",
                   F.lit("Active").alias("status"), F.lit(None).cast("bigint").alias("winner_bid")))
    return auctions.dropDuplicates(["auction_id"]).unionByName(new)
