"""Timeline, billing, checked loading and offers against plain Python over the same tables."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gavel import jobs
from gavel.functions.ordered import running_within
from gavel.operators.integrity import check_state, sound_chains
from gavel.plans.billing import bill_winners
from gavel.plans.state import complete_attempt
from gavel.schemas import TABLES
from gavel.sources import Tables
from gavel.sources.commands import ingest_commands

SIZES = ["sf0.001", "odd"]


def test_running_values_across_ranges(spark):
    rng = random.Random(3)
    rows = [(key, at, rng.randrange(100), rng.choice([None, *range(50)]))
            for key, n in [(1, 2), (2, 3000), (3, 1), (4, 700), (5, 1)] for at in range(n)]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "key int, at int, n int, top int")
    got = running_within(df, "key", ["at"], {"total": "n"}, {"best": "top"}, {"later": "at"}, partitions=7)
    want, total, best = {}, Counter(), {}
    for key, at, n, top in rows:
        total[key] += n
        best[key] = max((x for x in (best.get(key), top) if x is not None), default=None)
        want[key, at] = [total[key], best[key], None]
        if at:
            want[key, at - 1][2] = at
    assert {(r.key, r.at): [r.total, r.best, r.later] for r in got.collect()} == want


@pytest.mark.parametrize("size", SIZES)
def test_timeline_follows_every_change(spark, data_root, size):
    folder = f"{data_root}/{size}"
    calls = {r.seq: r for r in ingest_commands(Tables(spark, folder).commands).collect()}
    auctions = {r.auction_id: r for r in jobs.replay_campaign_auctions(spark, folder).collect()}
    changes = defaultdict(list)
    for r in jobs.replay_campaign_verdicts(spark, folder).collect():
        if r.verdict in ("ACCEPTED", "CANCELLED"):
            changes[r.auction_id].append((calls[r.seq].ts, r.seq, r))
    for a in auctions.values():
        if a.status == "Closed":
            sweep = min(c.seq for c in calls.values() if c.kind == "close" and c.ts == a.end_date)
            changes[a.auction_id].append((a.end_date, sweep, None))
    want = []
    for auction, found in changes.items():
        found.sort(key=lambda c: c[:2])
        bids, high = 0, (None, None)
        for i, (at, seq, call) in enumerate(found):
            if call and call.kind == "bid":
                bids += 1
                if high[0] is None or call.bid_amount > high[0]:
                    high = call.bid_amount, calls[seq].customer_id
            status = "Closed" if call is None else "Cancelled" if call.kind == "cancel" else "Active"
            want.append((auction, seq, at, found[i + 1][0] if i + 1 < len(found) else None, status, bids, *high))
    rows = jobs.auction_timeline(spark, folder).collect()
    assert sorted(map(tuple, rows)) == sorted(want) and want
    assert {r.auction_id: r.status for r in rows if r.valid_to is None} == {i: a.status for i, a in auctions.items()}


@pytest.mark.parametrize("size", SIZES)
def test_won_auctions_become_orders(spark, data_root, size):
    folder = f"{data_root}/{size}"
    t = Tables(spark, folder)
    bids = {r.bid_id: r for r in jobs.replay_campaign_bids(spark, folder).collect()}
    won = [a for a in jobs.replay_campaign_auctions(spark, folder).collect() if a.winner_bid is not None]
    orders = defaultdict(list)
    for a in won:
        orders[a.end_date, bids[a.winner_bid].customer_id].append(a)
    headers, details = t.order_headers.collect(), t.order_details.collect()
    order_id = max(r.order_id for r in headers + details)
    line_id = max(r.order_detail_id for r in details)
    want = []
    for at, customer in sorted(orders):
        order_id += 1
        lines = sorted(orders[at, customer], key=lambda a: a.auction_id)
        total = sum(bids[a.winner_bid].bid_amount for a in lines)
        for a in lines:
            line_id += 1
            want.append((a.auction_id, order_id, line_id, at, customer, a.product_id, bids[a.winner_bid].bid_amount, total))
    first = jobs.post_auction_orders(spark, folder).collect()
    assert sorted(map(tuple, first)) == sorted(want)
    assert sorted(jobs.post_auction_orders(spark, folder).collect()) == sorted(first)

    tables = jobs.sales_with_wins(spark, folder)
    assert tables["order_headers"].count() == len(headers) + len(orders)
    assert tables["order_details"].count() == len(details) + len(won)
    joined = tables["order_details"].join(tables["order_headers"].select("order_id", "customer_id"), "order_id")
    assert joined.where(F.col("order_detail_id") > line_id - len(won)).count() == len(won)

    again = bill_winners(jobs.replay_campaign_auctions(spark, folder), jobs.replay_campaign_bids(spark, folder),
                         tables["order_headers"], tables["order_details"], t.customer_accounts,
                         billed=jobs.post_auction_orders(spark, folder))
    assert all(part.isEmpty() for part in again.values())


def test_chains_of_any_length(spark):
    # A sound chain, one with a broken end, a ring, a ring with a broken node and its followers, and a lost reference.
    nodes = [(i, i + 1, True) for i in range(40)] + [(40, None, True)]
    nodes += [(100 + i, 101 + i, True) for i in range(37)] + [(137, None, False)]
    nodes += [(200 + i, 200 + (i + 1) % 5, True) for i in range(5)]
    nodes += [(300 + i, 300 + (i + 1) % 6, i != 3) for i in range(6)] + [(310, 300, True), (400, 999, True), (401, 400, True)]
    got = dict(sound_chains(spark.createDataFrame(nodes, "node long, next long, sound boolean")).collect())
    assert got == {n: n <= 40 or 200 <= n < 205 for n, *_ in nodes}


def largest_valid_part(auctions, bids, products, customers):
    """Remove rows that break a rule until none is left."""
    auctions, bids = dict(auctions), dict(bids)
    while True:
        bad = [i for i, a in auctions.items() if a["status"] not in ("Active", "Closed", "Cancelled")
               or a["product_id"] not in products | {None} or a["winner_bid"] not in bids.keys() | {None}]
        lost = [i for i, b in bids.items() if b["customer_id"] not in customers or b["auction_id"] not in auctions]
        if not bad and not lost:
            return set(auctions), set(bids)
        for i in bad:
            del auctions[i]
        for i in lost:
            del bids[i]


def check_loading(auctions, bids, found, products, customers):
    a, b = {r["auction_id"]: r for r in auctions}, {r["bid_id"]: r for r in bids}
    good = dict(zip(("auctions", "bids"), largest_valid_part(a, b, products, customers), strict=True))
    rows = [r for r in found["outcome"].collect() if r.table_name != "threshold"]
    assert len(rows) == len(a) + len(b)
    for r in rows:
        wrong = r.table_name == "auctions" and a[r.row_id]["status"] not in ("Active", "Closed", "Cancelled")
        assert r.loaded == (r.row_id in good[r.table_name])
        assert r.reason == (None if r.loaded else "value" if wrong else "reference")
    assert {r.auction_id for r in found["auctions"].collect()} == good["auctions"]
    assert {r.bid_id for r in found["bids"].collect()} == good["bids"]


def test_rejected_rows_take_their_followers_along(spark):
    rng = random.Random(11)
    at = datetime(2023, 11, 1)
    auctions = [(i, rng.choice([None, 1, 2, *[1] * 9, 77 if i % 10 == 0 else 2]), at, at, None, Decimal(1),
                 rng.choice(["Active", "Closed", "Cancelled", "Closed", "active" if i % 7 == 0 else "Closed"]),
                 rng.choice([None, rng.randrange(700)])) for i in range(200)]
    bids = [(i, 99 if i % 50 == 0 else rng.randrange(3), rng.randrange(203), Decimal(2), at) for i in range(690)]
    rules = [(1, Decimal(1), 0.5, at, at), (2, Decimal(1), float("nan"), at, at), (3, Decimal(1), 0.0, at, at),
             (4, Decimal(1), 1.0, at, at), (5, Decimal(1), 1.1, at, at)]
    args = [spark.createDataFrame(rows, TABLES[name]) for name, rows in
            (("auctions", auctions + auctions[:5]), ("bids", bids + bids[:5]), ("threshold", rules))]
    products = spark.createDataFrame([(1,), (2,)], "product_id long")
    customers = spark.createDataFrame([(0,), (1,), (2,)], "customer_id long")
    found = check_state(*args, products, customers)
    check_loading([r.asDict() for r in args[0].collect()], [r.asDict() for r in args[1].collect()], found, {1, 2}, {0, 1, 2})
    assert {r.threshold_id for r in found["threshold"].collect()} == {1, 4}
    assert {r.reason for r in found["rejected_threshold"].collect()} == {"value"}
    again = check_state(found["auctions"], found["bids"], found["threshold"], products, customers)
    assert again["outcome"].where("not loaded").isEmpty() and not found["auctions"].isEmpty()


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_checked_tables_are_written_with_their_quarantine(spark, data_root, size):
    folder = f"{data_root}/{size}"
    t = Tables(spark, folder)
    outcome = jobs.load_checked_state(spark, folder)
    version = f"{jobs._scratch_root(spark, folder, 'checked-state')}/v1"
    path = f"{version}/{complete_attempt(spark, version)}"
    found = {"outcome": outcome, "auctions": spark.read.parquet(f"{path}/auctions"), "bids": spark.read.parquet(f"{path}/bids")}
    check_loading([r.asDict() for r in t.auctions.collect()], [r.asDict() for r in t.bids.collect()], found,
                  {r[0] for r in t.products.select("product_id").collect()},
                  {r[0] for r in t.customer_accounts.select("customer_id").collect()})
    assert found["auctions"].columns == t.auctions.columns and found["bids"].columns == t.bids.columns
    rejected = sum(spark.read.parquet(f"{path}/rejected_{n}").count() for n in ("auctions", "bids", "threshold"))
    assert rejected == outcome.where("not loaded").count()


@pytest.mark.parametrize("size", SIZES)
def test_recommended_auctions(spark, data_root, size):
    folder = f"{data_root}/{size}"
    t = Tables(spark, folder)
    as_of = datetime(2023, 11, 20)
    offered = {}
    for a in t.auctions.collect():
        if a.status == "Active" and a.product_id is not None and a.expire_date >= as_of:
            offered[a.product_id] = max(a.auction_id, offered.get(a.product_id, 0))
    buyers = {r.order_id: r.customer_id for r in t.order_headers.collect() if r.status in (1, 2, 5)}
    accounts = {r.customer_id for r in t.customer_accounts.collect()}
    bought = defaultdict(set)
    for r in t.order_details.collect():
        if buyers.get(r.order_id) in accounts:
            bought[buyers[r.order_id]].add(r.product_id)
    partners = defaultdict(list)
    for r in jobs.basket_pairs(spark, folder).collect():
        partners[r.product_a].append((r.product_b, r.orders, r.orders_b))
        partners[r.product_b].append((r.product_a, r.orders, r.orders_a))
    want = set()
    for customer, products in bought.items():
        together, contain = Counter(), {}
        for product in products:
            for other, orders, total in partners[product]:
                if other in offered and other not in products:
                    together[other] += orders
                    contain[other] = total
        best = sorted((-n / contain[p], p) for p, n in together.items())[:3]
        want |= {(customer, i + 1, offered[p], p, -score) for i, (score, p) in enumerate(best)}
    assert {tuple(r) for r in jobs.recommend_auctions(spark, folder).collect()} == want
