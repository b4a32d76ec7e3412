"""State changes read back from their versions, and reports on replays, against the call-by-call model or their laws."""

import math
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brute_replay import simulate
from gavel import jobs
from gavel.functions.rules import load_rules
from gavel.operators.catalog import eligible_products, price_bounds
from gavel.operators.listing import with_listing_window, with_opening_price
from gavel.plans import replay
from gavel.plans.campaign_reports import compare_rules
from gavel.plans.state import complete_attempt, list_dirs
from gavel.plans.update import apply_calls, list_all_eligible
from gavel.schemas import MONEY, TABLES
from gavel.sources import Tables
from gavel.sources.commands import ingest_commands

SINCE = "2023-11-20 00:00:00"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def in_micros(df):
    """Timestamps as numbers, for the model."""
    return [r.asDict() for r in df.select(*(F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c)
                                            for c, t in df.dtypes)).collect()]


def model_of(t, since):
    rules = load_rules(t.threshold)
    clean = ingest_commands(t.commands).where(F.col("ts") >= since)
    adds = with_opening_price(with_listing_window(clean.where("kind = 'add'"), rules), t.products, rules, how="left")
    calls = in_micros(adds.withColumn("expire", F.col("expire_date")).select(
        "seq", "ts", "kind", "product_id", "customer_id", "amount", "start_date", "expire", "date_verdict", "opening_price"))
    calls += in_micros(clean.where("kind in ('bid', 'cancel', 'close')").select(
        "seq", "ts", "kind", "product_id", "customer_id", "amount"))
    eligible = {r[0] for r in eligible_products(t.products, t.inventory).select("product_id").collect()}
    caps = {r[0]: r[1] for r in price_bounds(t.products, rules).select("product_id", "cap_price").collect()}
    known = {r[0] for r in t.customer_accounts.select("customer_id").collect()}
    return simulate(calls, eligible, caps, known, {"min_increase": rules.min_increase, "max_expire_date": rules.max_expire_us},
                    in_micros(t.auctions.dropDuplicates(["auction_id"])), in_micros(t.bids.dropDuplicates(["bid_id"])))


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stored_state_after_calls_equals_the_model(spark, data_root, scratch, size):
    folder = os.path.join(data_root, size)
    t = Tables(spark, folder)
    _, auctions, bids = model_of(t, F.lit(SINCE).cast("timestamp"))
    amounts = {}
    for bid in bids.values():
        amounts.setdefault(bid["auction_id"], []).append(bid["bid_amount"])
    want = {i: (*a.values(), len(amounts.get(i, [])), max(amounts.get(i, []), default=None)) for i, a in auctions.items()}
    before = rows_of(t.auctions)
    changed = jobs.apply_calls_to_stored_state(spark, folder, root=scratch)
    got = {r["auction_id"]: tuple(r[c] for c in [*t.auctions.columns, "bids", "high_bid"]) for r in in_micros(changed)}
    assert got == want and rows_of(t.auctions) == before
    # A second run reads the same version back.
    (version,) = list_dirs(spark, scratch)
    attempt = complete_attempt(spark, f"{scratch}/{version}")
    assert rows_of(jobs.apply_calls_to_stored_state(spark, folder, root=scratch)) == rows_of(changed)
    assert complete_attempt(spark, f"{scratch}/{version}") == attempt
    assert spark.read.parquet(f"{scratch}/{version}/{attempt}/bids").count() == len(bids)


def test_several_open_auctions_of_a_product(spark):
    def at(day, hour=0):
        return f"timestamp'2023-11-{day} {hour:02d}:00:00'"

    auctions = spark.sql("select * from values " + ", ".join(
        f"({i}L, 5L, {at(13)}, {at(end)}, cast(null as timestamp), cast(10 as decimal(19,4)), 'Active', cast(null as long))"
        for i, end in [(1, 25), (2, 16), (3, 14)]) + " t(auction_id, product_id, start_date, expire_date, end_date, "
        "initial_bid_price, status, winner_bid)")
    calls = [(1, "bid", at(13, 1)), (2, "close", at(15)), (3, "bid", at(15, 1)), (4, "close", at(17)), (5, "bid", at(17, 1)),
             (6, "cancel", at(18)), (7, "bid", at(18, 1))]
    clean = spark.sql("select * from values " + ", ".join(
        f"({s}L, {ts}, {ts}, '{k}', 5L, 1L, cast(null as decimal(19,4)))" for s, k, ts in calls)
        + " t(seq, ts, received_at, kind, product_id, customer_id, amount)").withColumn("expire_date", F.lit(None).cast("timestamp"))
    products = spark.sql("select 5L product_id, cast(100 as decimal(19,4)) list_price, true make_flag, "
                         "cast(null as timestamp) sell_end_date, cast(null as timestamp) discontinued_date")
    inventory = spark.sql("select 5L product_id, 6 location_id, 3 quantity")
    rules = load_rules(spark.createDataFrame([], "threshold_id long, min_increase decimal(19,4), max_price_ratio double, "
                                                 "min_start_date timestamp, max_expire_date timestamp"))
    bids = spark.createDataFrame([], "bid_id long, customer_id long, auction_id long, bid_amount decimal(19,4), bid_date timestamp")
    after = apply_calls(clean, auctions, bids, products, inventory, spark.sql("select 1L customer_id"), rules,
                        F.lit("2023-11-01").cast("timestamp"))
    assert [(r.bid_id, r.auction_id) for r in after["bids"].orderBy("bid_id").collect()] == [(1, 3), (2, 2), (3, 1)]
    assert {r.auction_id: (r.status, r.winner_bid) for r in after["auctions"].collect()} == {
        1: ("Cancelled", None), 2: ("Closed", 2), 3: ("Closed", 1)}


def test_without_calls_the_stored_state_is_unchanged(spark, odd):
    t = Tables(spark, odd)
    after = apply_calls(ingest_commands(t.commands), t.auctions, t.bids, t.products, t.inventory, t.customer_accounts,
                        load_rules(t.threshold), F.lit("2030-01-01").cast("timestamp"))
    assert rows_of(after["auctions"]) == rows_of(t.auctions.dropDuplicates(["auction_id"]))
    assert rows_of(after["bids"]) == rows_of(t.bids.dropDuplicates(["bid_id"]))


def test_listing_all_products_twice_opens_none(spark, sf0001):
    t = Tables(spark, sf0001)
    as_of, rules = F.lit(SINCE).cast("timestamp"), load_rules(t.threshold)
    opened = list_all_eligible(t.auctions, t.products, t.inventory, rules, as_of)
    ids = [r.auction_id for r in opened.orderBy("product_id").collect()]
    first = t.auctions.agg(F.max("auction_id")).first()[0] + 1
    assert ids and ids == list(range(first, first + len(ids)))
    assert rows_of(jobs.list_all_eligible_products(spark, sf0001)) == rows_of(opened.drop("end_date", "winner_bid"))
    assert list_all_eligible(t.auctions.unionByName(opened), t.products, t.inventory, rules, as_of).count() == 0
    late = F.lit("2024-01-01").cast("timestamp")
    assert list_all_eligible(t.auctions, t.products, t.inventory, rules, late).count() == 0


def test_published_tables_hold_the_changes(spark, sf0001):
    admitted = jobs.admit_listings(spark, sf0001).where("verdict = 'ACCEPTED'")
    cancelled = jobs.cancel_auctions(spark, sf0001).where("verdict = 'CANCELLED'")

    def table(purpose, name):
        here = f"{jobs._scratch_root(spark, sf0001, purpose)}/v1"
        return spark.read.parquet(f"{here}/{complete_attempt(spark, here)}/{name}")

    stored = Tables(spark, sf0001).auctions.dropDuplicates(["auction_id"])
    listed = table("admitted-listings", "auctions")
    assert rows_of(listed.join(stored, "auction_id", "left_anti").select("auction_id", "product_id")) == rows_of(
        admitted.select("auction_id", "product_id"))
    ended = table("cancelled-auctions", "auctions").where("status = 'Cancelled'").join(
        stored.where("status = 'Active'"), "auction_id", "left_semi")
    assert {r.product_id for r in ended.collect()} == {r.product_id for r in cancelled.collect()}


def test_two_sets_of_bid_rules_share_the_placing_of_calls(spark, scratch, monkeypatch):
    # Made up: one product is listed, and its first bid names an amount.
    tables = {
        "products": "1L product_id, true make_flag, 100 list_price", "inventory": "1L product_id, 6 location_id, 5 quantity",
        "customer_accounts": "7L customer_id",
        "threshold": "1L threshold_id, 0.05 min_increase, 1.0D max_price_ratio, timestamp '2023-11-01' min_start_date, "
                     "timestamp '2023-12-01' max_expire_date",
        "commands": "id + 1 seq, timestamp '2023-11-06 10:00:00' + make_interval(0, 0, 0, int(id)) ts, "
                    "if(id = 0, 'add', 'bid') kind, 1L product_id, 7L customer_id, if(id = 1, 60, null) amount"}
    for name, columns in tables.items():
        rows = spark.sql(f"select {columns} from range({3 if name == 'commands' else 1})")
        kinds = [c.strip().split(" ") for c in TABLES[name].replace("decimal(19,4)", "money").split(",")]
        rows.select(*((F.col(c) if c in rows.columns else F.lit(None)).cast(k.replace("money", MONEY)).alias(c) for c, k in kinds)
                    ).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    runs = []
    monkeypatch.setattr(replay, "_run_lifecycle", lambda rows, run=replay._run_lifecycle: runs.append(1) or run(rows))
    found = jobs.replay_verdicts_accept_first_explicit(spark, scratch).orderBy("seq").collect()
    assert [(r.verdict, r.bid_amount, r.strict_verdict) for r in found] == [
        ("ACCEPTED", None, "ACCEPTED"), ("ACCEPTED", 60, "FIRST_EXPLICIT_DROPPED"), ("ACCEPTED", Decimal("60.05"), "ACCEPTED")]
    assert len(runs) == 1


def test_reports_on_replays_keep_their_laws(spark, sf0001):
    t = Tables(spark, sf0001)
    strict = {r.seq: r for r in jobs.replay_campaign_verdicts(spark, sf0001).collect()}
    loose = jobs.replay_verdicts_accept_first_explicit(spark, sf0001).collect()
    assert {r.seq: r.strict_verdict for r in loose} == {s: r.verdict for s, r in strict.items()}
    assert all(r.verdict != "FIRST_EXPLICIT_DROPPED" and r.auction_id == strict[r.seq].auction_id for r in loose)
    assert all(r.verdict == r.strict_verdict for r in loose if r.kind != "bid")

    bids = jobs.replay_campaign_bids(spark, sf0001).collect()
    days = {}
    for bid in bids:
        days.setdefault(bid.bid_date.date(), []).append(bid.bid_amount)
    for row in jobs.auction_price_quantiles_by_day(spark, sf0001).collect():
        amounts = sorted(days.pop(row.day))
        assert row.bids == len(amounts)
        for share, value in ((0.5, row.approx_median), (0.9, row.approx_p90)):
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert min(abs(r - math.ceil(share * len(amounts))) for r in ranks) <= 0.01 * len(amounts) + 1
    assert not days

    hot = jobs.hot_auction_verdicts(spark, sf0001).orderBy("load_rank").collect()
    assert [r.load_rank for r in hot] == list(range(1, len(hot) + 1))
    assert hot == sorted(hot, key=lambda r: (-r.adjudicated, r.auction_id))
    assert len(hot) == jobs.replay_campaign_auctions(spark, sf0001).count() and math.isclose(sum(r.share for r in hot), 1)
    counts = Counter(r.verdict for r in strict.values() if r.kind == "bid" and r.auction_id is not None)
    assert sum(r.accepted for r in hot) == counts["ACCEPTED"] == len(bids)
    assert sum(r.screened_out + r.adjudicated for r in hot) == sum(counts.values())

    rules = {r.threshold_id: r for r in jobs.compare_campaign_rules(spark, sf0001).collect()}
    assert set(rules) == {r.threshold_id for r in t.threshold.collect()}
    current = rules[max(rules)]
    assert current.bids == len(bids) and current.listings == len(hot)
    assert len({r.bids + r.refused_bids for r in rules.values()}) == 1
    won = {b.bid_id: b.bid_amount for b in bids}
    winners = [r.winner_bid for r in jobs.replay_campaign_auctions(spark, sf0001).collect() if r.winner_bid]
    assert (current.sold, current.revenue) == (len(winners), sum(won[w] for w in winners))
    default = compare_rules(ingest_commands(t.commands), t.products, t.inventory, t.customer_accounts, t.threshold.limit(0))
    assert [r.threshold_id for r in default.collect()] == [None]
