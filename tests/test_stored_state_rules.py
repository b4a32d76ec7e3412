"""Listing admission and bid adjudication against the stored state equal the call-by-call model."""

from pyspark.sql import functions as F

from brute_replay import simulate
from gavel import jobs
from gavel.functions.rules import load_rules
from gavel.operators.catalog import eligible_products, price_bounds
from gavel.operators.listing import with_listing_window, with_opening_price
from gavel.sources import Tables
from gavel.sources.commands import calls_of, ingest_commands


def _stored(t):
    auctions = [r.asDict() for r in t.auctions.dropDuplicates(["auction_id"]).select(
        "auction_id", "product_id", F.unix_micros("start_date").alias("start_date"),
        F.unix_micros("expire_date").alias("expire_date"), "end_date", "initial_bid_price", "status",
        "winner_bid").collect()]
    bids = [r.asDict() for r in t.bids.dropDuplicates(["bid_id"]).select(
        "bid_id", "customer_id", "auction_id", "bid_amount",
        F.unix_micros("bid_date").alias("bid_date")).collect()]
    return auctions, bids


def _calls(t, rules, kind):
    clean = calls_of(ingest_commands(t.commands), kind)
    if kind == "add":
        clean = with_opening_price(with_listing_window(clean, rules), t.products, rules, how="left")
        cols = ["seq", F.unix_micros("ts").alias("ts"), "kind", "product_id", "customer_id", "amount",
                F.unix_micros("start_date").alias("start_date"),
                F.unix_micros("expire_date").alias("expire"), "date_verdict", "opening_price"]
    else:
        cols = ["seq", F.unix_micros("ts").alias("ts"), "kind", "product_id", "customer_id", "amount"]
    return [r.asDict() for r in clean.select(*cols).collect()]


def _model(t, rules, kind):
    auctions, bids = _stored(t)
    eligible = {r[0] for r in eligible_products(t.products, t.inventory).select("product_id").collect()}
    caps = {r[0]: r[1] for r in price_bounds(t.products, rules).select("product_id", "cap_price").collect()}
    known = {r[0] for r in t.customer_accounts.select("customer_id").collect()}
    model_rules = {"min_increase": rules.min_increase, "max_expire_date": rules.max_expire_us}
    return simulate(_calls(t, rules, kind), eligible, caps, known, model_rules, auctions, bids)


def test_admit_listings_matches_model(spark, sf001):
    t = Tables(spark, sf001)
    want, _, _ = _model(t, load_rules(t.threshold), "add")
    got = {r["seq"]: (r["verdict"], r["auction_id"]) for r in jobs.admit_listings(spark, sf001).collect()}
    assert got == {s: (v["verdict"], v["auction_id"]) for s, v in want.items()}


def test_adjudicate_bids_matches_model(spark, sf001):
    t = Tables(spark, sf001)
    want, _, _ = _model(t, load_rules(t.threshold), "bid")
    screened = {r["seq"]: r["verdict"] for r in jobs.screen_bids(spark, sf001).collect()}
    judged = {r["seq"]: (r["verdict"], r["bid_amount"]) for r in jobs.adjudicate_bids(spark, sf001).collect()}
    for seq, v in want.items():
        if screened[seq] == "PASS":
            assert judged[seq] == (v["verdict"], v["bid_amount"]), seq
        else:
            assert screened[seq] == v["verdict"], seq
    assert set(judged) == {s for s, v in screened.items() if v == "PASS"}
