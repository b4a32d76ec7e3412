"""Audits, customer scores and price comparisons against plain Python over the same tables."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from gavel import jobs
from gavel.sources import Tables

SIZES = ["sf0.01", "odd"]


@pytest.mark.parametrize("size", SIZES)
def test_customer_scores(spark, data_root, size):
    folder = f"{data_root}/{size}"
    orders = Tables(spark, folder).order_headers.collect()
    anchor = max(r.order_date for r in orders).date()
    per = defaultdict(list)
    for r in orders:
        if r.status in (1, 2, 5):
            per[r.customer_id].append(r)
    values = {c: ((anchor - max(r.order_date for r in rows).date()).days, len(rows), sum(r.sub_total for r in rows))
              for c, rows in per.items()}

    def score(i, sign):
        counts, below, scores = Counter(sign * v[i] for v in values.values()), 0, {}
        for value in sorted(counts):
            scores[value] = 1 + 5 * below // len(values)
            below += counts[value]
        return lambda v: scores[sign * v[i]]

    r_score, f_score, m_score = score(0, -1), score(1, 1), score(2, 1)
    want = {(c, *v, r_score(v), f_score(v), m_score(v)) for c, v in values.items()}
    assert {tuple(r) for r in jobs.customer_rfm(spark, folder).collect()} == want


@pytest.mark.parametrize("size", SIZES)
def test_auction_prices_beside_sale_prices(spark, data_root, size):
    folder = f"{data_root}/{size}"
    t = Tables(spark, folder)
    highs = defaultdict(Decimal)
    for b in t.bids.collect():
        highs[b.auction_id] = max(highs.get(b.auction_id, b.bid_amount), b.bid_amount)
    auctions = defaultdict(list)
    for auction, product in {(a.auction_id, a.product_id) for a in t.auctions.collect()}:
        if auction in highs and product is not None:
            auctions[product].append(float(highs[auction]))
    good = {r.order_id for r in t.order_headers.collect() if r.status in (1, 2, 5)}
    sales = defaultdict(list)
    for r in {r.order_detail_id: r for r in t.order_details.collect()}.values():
        if r.order_id in good and r.unit_price is not None:
            sales[r.product_id].append(float(r.unit_price))
    prices = {r.product_id: r.list_price for r in t.products.collect()}
    got = {r.product_id: r for r in jobs.auction_vs_sale_price(spark, folder).collect()}
    assert set(got) == set(auctions) & set(sales)
    for product, r in got.items():
        high, unit = (sum(x[product]) / len(x[product]) for x in (auctions, sales))
        assert (r.list_price, r.auctions) == (prices.get(product), len(auctions[product]))
        assert (r.avg_high_bid, r.avg_unit_price) == pytest.approx((high, unit))
        assert r.ratio == (pytest.approx(high / unit) if unit else None)


@pytest.mark.parametrize("size", SIZES)
def test_rows_that_break_column_rules(spark, data_root, size):
    folder = f"{data_root}/{size}"
    t = Tables(spark, folder)
    want = Counter()
    for name, optional in (("auctions", {"product_id", "end_date", "winner_bid"}), ("bids", set()), ("threshold", set())):
        for r in set(getattr(t, name).collect()):
            row = r.asDict()
            want.update((name, r[0], "not_null", c) for c, v in row.items() if v is None and c not in optional)
            if name == "auctions" and r.status is not None and r.status not in ("Active", "Closed", "Cancelled"):
                want[name, r[0], "status_domain", None] += 1
            if name == "auctions" and (r.expire_date is None) != (r.initial_bid_price is None):
                want[name, r[0], "expiry_price_pair", None] += 1
            if name == "threshold" and r.max_price_ratio is not None and not 0 < r.max_price_ratio <= 1:
                want[name, r[0], "ratio_range", None] += 1
    assert Counter(map(tuple, jobs.audit_auction_rows(spark, folder).collect())) == want


@pytest.mark.parametrize("size", SIZES)
def test_key_faults(spark, data_root, size):
    folder = f"{data_root}/{size}"
    t = Tables(spark, folder)
    auctions, bids = t.auctions.collect(), t.bids.collect()
    want = set()
    for name, column, rows in (("auctions", "auction_id", auctions), ("bids", "bid_id", bids)):
        want |= {(name, column, "duplicate_key", k, n) for k, n in Counter(r[column] for r in rows).items()
                 if k is not None and n > 1}
    for name, column, rows, known in (
            ("auctions", "product_id", auctions, {r.product_id for r in t.products.collect()}),
            ("bids", "auction_id", bids, {r.auction_id for r in auctions}),
            ("bids", "customer_id", bids, {r.customer_id for r in t.customer_accounts.collect()}),
            ("auctions", "winner_bid", auctions, {r.bid_id for r in bids})):
        want |= {(name, column, "orphan", k, n) for k, n in Counter(r[column] for r in rows).items()
                 if k is not None and k not in known}
    open_ids = defaultdict(set)
    for r in auctions:
        if r.status == "Active" and r.product_id is not None:
            open_ids[r.product_id].add(r.auction_id)
    carried = Counter(r.product_id for r in auctions)
    want |= {("auctions", "product_id", "two_active", p, carried[p]) for p, ids in open_ids.items() if len(ids) > 1}
    assert {tuple(r) for r in jobs.audit_keys(spark, folder).collect()} == want
