"""Bids of one auction judged in slices equal the same bids judged one after the other."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from gavel.functions.rules import Rules
from gavel.operators.bidding import run_bid_fold
from gavel.operators.fold import judge_bid
from gavel.operators.high_bid_map import HighBidMap

INC = Decimal("0.05")


def amounts(rng, n, low=900, high=1100):
    """Amounts around each other, many closer than an increment, and automatic bids."""
    return [None if rng.random() < 0.3 else Decimal(rng.randint(low, high)).scaleb(-2) for _ in range(n)]


def judge_all(calls, high, init, cap, accept=False):
    found = []
    for amount in calls:
        verdict, bid = judge_bid(high, amount, init, cap, INC, accept)
        high = bid if verdict == "ACCEPTED" else high
        found.append((verdict, bid))
    return found, high


def test_a_map_leads_to_the_same_high_bid():
    rng = random.Random(1)
    for _ in range(400):
        cap = rng.choice([None, Decimal("10.4"), Decimal("10.97")])
        calls = amounts(rng, rng.randint(0, 40))
        found = HighBidMap(INC, cap)
        for amount in calls:
            found.add(amount)
        for cents in range(880, 1120, 3):
            high = Decimal(cents).scaleb(-2)
            assert found.exit(high) == judge_all(calls, high, Decimal(9), cap)[1], (calls, high, cap)


def test_pieces_stay_few():
    rng = random.Random(2)
    found = HighBidMap(INC, None)
    for i in range(20_000):
        found.add(Decimal(rng.randint(0, 500) + i).scaleb(-4))
        assert len(found.pieces) <= INC.scaleb(4) + 2


def test_one_auction_over_many_ranges(spark):
    rng = random.Random(3)
    calls, want = [], {}
    for akey, n, high, cap in [(-3, 5, None, None), (7, 4000, None, Decimal("10.90")), (8, 3, Decimal(10), None),
                               (9, 2500, Decimal("9.5"), None), (11, 40, None, Decimal(5))]:
        offered = amounts(rng, n)
        screens = [rng.choice(["PASS"] * 9 + ["TOO_EARLY"]) for _ in offered]
        for accept in (False, True):
            judged = iter(judge_all([a for a, s in zip(offered, screens, strict=True) if s == "PASS"], high, Decimal(9),
                                    cap, accept)[0])
            for i, (amount, screen) in enumerate(zip(offered, screens, strict=True)):
                want[accept, akey * 10_000 + i] = next(judged) if screen == "PASS" else (screen, amount)
        calls += [(akey, akey * 10_000 + i, i, 1, a, s, Decimal(9), cap, high)
                  for i, (a, s) in enumerate(zip(offered, screens, strict=True))]
    # Calls without an auction.
    calls += [(None, 10 ** 6 + i, i, 1, None, "AUCTION_UNAVAILABLE", None, None, None) for i in range(3000)]
    rng.shuffle(calls)
    table = spark.createDataFrame(calls, "akey long, seq long, ts int, customer_id long, amount decimal(19,4), screen string, "
                                         "init_price decimal(19,4), cap_price decimal(19,4), start_high decimal(19,4)")
    table = table.withColumn("ts", F.timestamp_seconds("ts"))
    for accept in (False, True):
        got = run_bid_fold(table, Rules(INC, 1.0, 0, 0), accept, partitions=9).collect()
        assert len(got) == len(calls)
        assert {r.seq: (r.verdict, r.bid_amount) for r in got if r.akey is not None} == {
            seq: found for (a, seq), found in want.items() if a == accept}
