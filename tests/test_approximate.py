"""Approximate jobs stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from gavel import jobs
from gavel.sources import Tables
from gavel.sources.commands import calls_of, ingest_commands


def test_approx_distinct_bidders_error(spark, sf001):
    t = Tables(spark, sf001)
    exact = dict(calls_of(ingest_commands(t.commands), "bid").groupBy("product_id")
                 .agg(F.countDistinct("customer_id")).collect())
    approx = {r["product_id"]: r["approx_bidders"] for r in jobs.approx_distinct_bidders(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for k, d in exact.items():
        assert approx[k] > 0 and abs(approx[k] - d) <= max(1, 0.10 * d)


def test_approx_bid_quantiles_rank_error(spark, sf001):
    t = Tables(spark, sf001)
    amounts = {}
    for r in t.bids.dropDuplicates(["bid_id"]).collect():
        amounts.setdefault(r["auction_id"], []).append(r["bid_amount"])
    for r in jobs.approx_bid_quantiles(spark, sf001).collect():
        values = sorted(amounts[r["auction_id"]])
        n = len(values)
        assert r["bids"] == n
        for value, p in ((r["approx_median"], 0.5), (r["approx_p90"], 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1


def test_heavy_bidders_bounds(spark, sf001):
    t = Tables(spark, sf001)
    bids = calls_of(ingest_commands(t.commands), "bid")
    n = bids.count()
    exact = dict(bids.groupBy("customer_id").count().collect())
    got = dict(map(tuple, jobs.approx_heavy_bidders(spark, sf001).collect()))
    for c, f in exact.items():
        if f > 0.001 * n:
            assert c in got
        if f < 0.0009 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.0001 * n
