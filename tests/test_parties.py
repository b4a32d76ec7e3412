"""Linked accounts against a search from account to account; previous bids across ranges."""

import random

import pytest

from gavel import jobs
from gavel.functions.ordered import with_previous
from gavel.operators.parties import connected_nodes
from gavel.sources import Tables


def components(links):
    """The smallest node that each node reaches."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    root = {}
    for start in sorted(near, key=str):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo += near[node]
    return root


def test_chains_stars_and_rings(spark):
    rng = random.Random(5)
    names = rng.sample(range(10_000), 400)
    links = list(zip(names[:150], names[1:151]))
    links += [(names[200], n) for n in names[201:300]] + [(names[300 + i], names[300 + (i + 1) % 40]) for i in range(40)]
    links += [(7, 7), *links[:10], *((b, a) for a, b in links[5:20])]
    got = {r.node: r.root for r in connected_nodes(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components([link for link in links if link[0] != link[1]])
    assert set(got) == set(want)
    pairs = {(got[n], want[n]) for n in got}
    assert len(pairs) == len(set(got.values())) == len(set(want.values()))


def test_previous_row_across_ranges(spark):
    rng = random.Random(6)
    rows = [(key, at, key * 10_000 + at) for key, n in [(1, 3), (2, 3000), (3, 1), (4, 900)] for at in range(n)]
    shuffled = rng.sample(rows, len(rows))
    found = with_previous(spark.createDataFrame(shuffled, "key int, at int, id int"), "key", ["at"], ["id"], partitions=7)
    assert {r.id: r["_prev"] and r["_prev"].id for r in found.collect()} == {
        i: i - 1 if at else None for _, at, i in rows}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_linked_accounts_equal_a_search(spark, data_root, size):
    folder = f"{data_root}/{size}"
    t = Tables(spark, folder)
    accounts = t.customer_accounts.collect()
    links = [(("c", r.customer_id), ("e", e)) for r in accounts for e in (r.person_id, r.store_id) if e is not None]
    links += [(("e", r.business_entity_id), ("a", r.address_id)) for r in t.entity_addresses.collect()]
    root, party = components(links), {}
    for row in sorted(accounts):
        party.setdefault(root.get(("c", row.customer_id), row.customer_id), row.customer_id)
    known = {r.customer_id: party[root.get(("c", r.customer_id), r.customer_id)] for r in accounts}
    winners = {r.auction_id: r.winner_bid for r in t.auctions.collect()}
    groups, last = {}, {}
    for bid in t.bids.distinct().orderBy("auction_id", "bid_date", "bid_id").collect():
        before = last.get(bid.auction_id)
        last[bid.auction_id] = bid.customer_id
        if bid.customer_id in known:
            key = bid.auction_id, known[bid.customer_id]
            group = groups.setdefault(key, [set(), 0, 0, False])
            group[0].add(bid.customer_id)
            group[1] += 1
            group[2] += before != bid.customer_id and known.get(before) == key[1]
            group[3] |= winners.get(bid.auction_id) == bid.bid_id
    want = {(*key, len(g[0]), *g[1:]) for key, g in groups.items() if len(g[0]) > 1}
    got = jobs.linked_account_bidding(spark, folder).select("auction_id", "party_id", "customers", "bids", "raises", "won")
    assert {tuple(r) for r in got.collect()} == want
