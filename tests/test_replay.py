"""The distributed replay equals a call-by-call model of the service rules."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brute_replay import simulate
from gavel.functions.rules import load_rules
from gavel.operators.catalog import eligible_products, price_bounds
from gavel.operators.listing import with_listing_window, with_opening_price
from gavel.plans.replay import replay
from gavel.sources import Tables
from gavel.sources.commands import calls_of, ingest_commands


def _model_inputs(t, rules):
    clean = ingest_commands(t.commands)
    adds = with_opening_price(with_listing_window(calls_of(clean, "add"), rules), t.products,
                              rules, how="left")
    add_rows = {r["seq"]: r for r in adds.select(
        "seq", F.unix_micros("start_date").alias("start_date"),
        F.unix_micros("expire_date").alias("expire"), "date_verdict", "opening_price").collect()}
    calls = []
    for r in clean.select("seq", F.unix_micros("ts").alias("ts"), "kind", "product_id",
                          "customer_id", "amount").collect():
        c = r.asDict()
        if c["seq"] in add_rows:
            c.update(add_rows[c["seq"]].asDict())
        calls.append(c)
    eligible = {r[0] for r in eligible_products(t.products, t.inventory).select("product_id").collect()}
    caps = {r[0]: r[1] for r in price_bounds(t.products, rules).select("product_id", "cap_price").collect()}
    known = {r[0] for r in t.customer_accounts.select("customer_id").collect()}
    model_rules = {"min_increase": rules.min_increase, "max_expire_date": rules.max_expire_us}
    return clean, calls, eligible, caps, known, model_rules


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_replay_matches_call_by_call_model(spark, data_root, folder_name):
    t = Tables(spark, f"{data_root}/{folder_name}")
    rules = load_rules(t.threshold)
    clean, calls, eligible, caps, known, model_rules = _model_inputs(t, rules)
    want_verdicts, want_auctions, want_bids = simulate(calls, eligible, caps, known, model_rules)

    result = replay(clean, t.products, t.inventory, t.customer_accounts, rules)
    got = {r["seq"]: r.asDict() for r in result.verdicts.collect()}
    assert set(got) == set(want_verdicts)
    for seq, want in want_verdicts.items():
        row = got[seq]
        assert (row["kind"], row["verdict"], row["auction_id"], row["bid_id"]) == \
            (want["kind"], want["verdict"], want["auction_id"], want["bid_id"]), seq
        assert row["bid_amount"] == want["bid_amount"], seq

    got_auctions = {r["auction_id"]: r.asDict() for r in result.auctions.select(
        "auction_id", "product_id", F.unix_micros("start_date").alias("start_date"),
        F.unix_micros("expire_date").alias("expire_date"), F.unix_micros("end_date").alias("end_date"),
        "initial_bid_price", "status", "winner_bid").collect()}
    assert got_auctions == want_auctions

    got_bids = {r["bid_id"]: r.asDict() for r in result.bids.select(
        "bid_id", "customer_id", "auction_id", "bid_amount",
        F.unix_micros("bid_date").alias("bid_date"), "seq").collect()}
    assert got_bids == want_bids


def test_replay_laws_on_bids(spark, sf001):
    """Within an auction bids rise by the increment, stay under the cap and open at the price."""
    t = Tables(spark, sf001)
    rules = load_rules(t.threshold)
    result = replay(ingest_commands(t.commands), t.products, t.inventory, t.customer_accounts, rules)
    bids = result.bids.join(result.auctions.select("auction_id", "product_id", "initial_bid_price"),
                            "auction_id")
    caps = {r[0]: r[1] for r in price_bounds(t.products, rules).select("product_id", "cap_price").collect()}
    by_auction = {}
    for r in bids.orderBy("bid_date", "seq").collect():
        by_auction.setdefault(r["auction_id"], []).append(r)
    assert by_auction
    for rows in by_auction.values():
        assert rows[0]["bid_amount"] == rows[0]["initial_bid_price"]
        for prev, cur in zip(rows, rows[1:]):
            assert cur["bid_amount"] >= prev["bid_amount"] + Decimal(rules.min_increase)
        for r in rows:
            assert caps[r["product_id"]] is None or r["bid_amount"] <= caps[r["product_id"]]
