"""A slow, obviously sequential model of the auction service, for tests.

It applies calls one at a time in (ts, sweep first, seq) order to in-memory
tables, exactly as the service rules read, and is used to check the
distributed replay on small inputs.
"""

from __future__ import annotations

from decimal import Decimal


def simulate(calls, eligible, caps, known_customers, rules, auctions=None, bids=None,
             accept_first_explicit=False):
    """Return (verdicts, auctions, bids) as dicts keyed by seq / auction_id / bid_id.

    ``calls`` is a list of dicts with seq, ts (comparable), kind, product_id,
    customer_id, amount, expire_date (requested) and, for adds, start_date,
    expire (effective), date_verdict and opening_price precomputed.
    """
    auctions = {a["auction_id"]: dict(a) for a in (auctions or [])}
    bids = {b["bid_id"]: dict(b) for b in (bids or [])}
    next_auction = max(auctions, default=0) + 1
    next_bid = max(bids, default=0) + 1
    inc = Decimal(rules["min_increase"])
    verdicts = {}

    def open_of(product):
        ids = [i for i, a in auctions.items() if a["product_id"] == product and a["status"] == "Active"]
        return max(ids) if ids else None

    def high_of(aid):
        amounts = [b["bid_amount"] for b in bids.values() if b["auction_id"] == aid]
        return max(amounts) if amounts else None

    order = sorted(calls, key=lambda c: (c["ts"], 0 if c["kind"] == "close" else 1, c["seq"]))
    for c in order:
        kind, ts, p = c["kind"], c["ts"], c["product_id"]
        if kind == "close":
            for aid, a in auctions.items():
                if a["status"] == "Active" and a["expire_date"] < ts:
                    mine = [b for b in bids.values() if b["auction_id"] == aid]
                    win = max(mine, key=lambda b: (b["bid_amount"], -b["bid_id"]))["bid_id"] if mine else None
                    a.update(status="Closed", end_date=ts, winner_bid=win)
        elif kind == "add":
            if p not in eligible:
                v = "PRODUCT_NOT_ELIGIBLE"
            elif open_of(p) is not None:
                v = "ALREADY_LISTED"
            elif c["date_verdict"] != "OK":
                v = c["date_verdict"]
            else:
                v = "ACCEPTED"
            aid = None
            if v == "ACCEPTED":
                aid = next_auction
                next_auction += 1
                auctions[aid] = dict(auction_id=aid, product_id=p, start_date=c["start_date"],
                                     expire_date=c["expire"], end_date=None,
                                     initial_bid_price=c["opening_price"], status="Active",
                                     winner_bid=None)
            verdicts[c["seq"]] = dict(kind=kind, verdict=v, auction_id=aid, bid_id=None, bid_amount=None)
        elif kind == "cancel":
            aid = open_of(p)
            if aid is None:
                verdicts[c["seq"]] = dict(kind=kind, verdict="NOT_IN_AUCTION", auction_id=None,
                                          bid_id=None, bid_amount=None)
            else:
                for a in auctions.values():
                    if a["product_id"] == p and a["status"] == "Active":
                        a.update(status="Cancelled", end_date=ts)
                verdicts[c["seq"]] = dict(kind=kind, verdict="CANCELLED", auction_id=aid,
                                          bid_id=None, bid_amount=None)
        elif kind == "bid":
            aid = open_of(p)
            a = auctions.get(aid)
            amount = c["amount"]
            bid_id = None
            if c["customer_id"] not in known_customers:
                v, bid = "UNKNOWN_CUSTOMER", amount
            elif a is None or ts > a["expire_date"] or ts > rules["max_expire_date"]:
                v, bid = "AUCTION_UNAVAILABLE", amount
            elif ts < a["start_date"]:
                v, bid = "TOO_EARLY", amount
            else:
                high = high_of(aid)
                v = None
                if amount is None:
                    bid = a["initial_bid_price"] if high is None else high + inc
                else:
                    bid = amount
                    if high is None:
                        if amount < a["initial_bid_price"]:
                            v = "BID_TOO_LOW"
                        elif not accept_first_explicit:
                            v = "FIRST_EXPLICIT_DROPPED"
                    elif amount < high + inc:
                        v = "BID_TOO_LOW"
                if v is None:
                    cap = caps.get(p)
                    if cap is not None and bid > cap:
                        v = "ABOVE_CAP"
                    else:
                        v = "ACCEPTED"
                        bid_id = next_bid
                        next_bid += 1
                        bids[bid_id] = dict(bid_id=bid_id, customer_id=c["customer_id"],
                                            auction_id=aid, bid_amount=bid, bid_date=ts,
                                            seq=c["seq"])
            verdicts[c["seq"]] = dict(kind=kind, verdict=v, auction_id=aid, bid_id=bid_id,
                                      bid_amount=bid)
    return verdicts, auctions, bids
