"""The two order-dependent steps of the auction rules, as streaming folds.

Bid acceptance is not a running maximum: a bid is compared with the last
*accepted* bid, and automatic bids fill in their amount from it, so each
verdict depends on all earlier verdicts of the same auction. Likewise,
whether a listing call is accepted depends on whether an earlier call opened
an auction that is still open. Neither can be written as a window function.

Both folds run under ``mapInArrow`` on data that Spark has partitioned and
sorted by ``(key, ts, seq)``. Each reads Arrow batches, keeps little state for
the current key (carried across batch boundaries) and writes one output row
per input row, so a large group is streamed, never collected. The bids of a
busy auction are cut into slices that are judged at the same time.

Timestamps travel as epoch microseconds and money as exact decimals.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Iterator

import pyarrow as pa

from gavel.operators.high_bid_map import HighBidMap

MONEY_TYPE = pa.decimal128(19, 4)
NEG_INF = -(2 ** 63)
# The last day that a timestamp can show.
FAR_US = 253_402_214_400_000_000

BID_FOLD_SCHEMA = ("seq bigint, ts timestamp, akey bigint, customer_id bigint, verdict string, "
                   "bid_amount decimal(19,4)")

SLICE_SCHEMA = ("part int, akey bigint, start_high decimal(19,4), from_none decimal(19,4), cap decimal(19,4), "
                "pieces array<struct<upto: decimal(20,4), fixed: boolean, value: decimal(20,4)>>")
SLICE_ARROW = pa.schema([
    ("part", pa.int32()), ("akey", pa.int64()), ("start_high", MONEY_TYPE), ("from_none", MONEY_TYPE), ("cap", MONEY_TYPE),
    ("pieces", pa.list_(pa.struct([("upto", pa.decimal128(20, 4)), ("fixed", pa.bool_()), ("value", pa.decimal128(20, 4))])))])

LIFECYCLE_SCHEMA = ("row_type string, seq bigint, product_id bigint, kind string, verdict string, "
                    "opened_seq bigint, stored_id bigint, open_us bigint, start_us bigint, "
                    "expire_us bigint, init_price decimal(19,4), status string, end_us bigint, "
                    "end_seq bigint")


def judge_bid(high, amount, init, cap, inc: Decimal, accept_first_explicit: bool):
    """Verdict and amount of one bid call on an auction whose high bid is ``high`` (None: no bid yet)."""
    if amount is None:
        bid = init if high is None else high + inc
    else:
        bid = amount
        if high is None:
            if init is not None and amount < init:
                return "BID_TOO_LOW", bid
            if not accept_first_explicit:
                return "FIRST_EXPLICIT_DROPPED", bid
        elif amount < high + inc:
            return "BID_TOO_LOW", bid
    if bid is None:
        return "AUCTION_UNAVAILABLE", bid
    return ("ABOVE_CAP" if cap is not None and bid > cap else "ACCEPTED"), bid


def _judged(batch: pa.RecordBatch) -> Iterator[tuple]:
    """What a bid is judged by, row by row; the other columns, of which times are slow to convert, stay in Arrow."""
    part, akey, *rest = (batch.column(name).to_pylist() for name in (
        "part", "akey", "amount", "screen", "init_price", "cap_price", "start_high"))
    return zip(zip(part, akey), *rest)


def bid_fold(min_increase: Decimal, accept_first_explicit: bool = False,
             entries: dict[tuple[int, int], Decimal | None] | None = None):
    """Fold over bid calls sorted by (part, akey, ts, seq).

    Input columns: ``part`` (the slice of the log), ``akey`` (the auction),
    ``seq``, ``ts``, ``customer_id``, ``amount`` (NULL = automatic), ``screen``
    (a verdict other than PASS stands), ``init_price``, ``cap_price`` (NULL
    rejects nothing) and ``start_high`` (the auction's highest stored bid, NULL
    if none). ``entries`` gives the high bid with which an auction enters a
    slice that it does not begin in.
    """
    inc, entries = Decimal(min_increase), entries or {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, high = None, None
        for batch in batches:
            verdicts, bid_amounts = [], []
            for key, amount, screen, init, cap, start in _judged(batch):
                if key != current:
                    current, high = key, entries.get(key, start)
                if screen != "PASS":
                    verdict, bid = screen, amount
                else:
                    verdict, bid = judge_bid(high, amount, init, cap, inc, accept_first_explicit)
                    if verdict == "ACCEPTED":
                        high = bid
                verdicts.append(verdict)
                bid_amounts.append(bid)
            yield pa.RecordBatch.from_arrays(
                [batch.column("seq"), batch.column("ts"), batch.column("akey"), batch.column("customer_id"),
                 pa.array(verdicts, pa.string()), pa.array(bid_amounts, MONEY_TYPE)],
                names=["seq", "ts", "akey", "customer_id", "verdict", "bid_amount"])

    return run


def slice_maps(min_increase: Decimal, accept_first_explicit: bool = False):
    """Sum up each auction's calls in each slice, sorted as for :func:`bid_fold`, as one high-bid map."""
    inc = Decimal(min_increase)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found, start = None, None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "part": current[0], "akey": current[1], "start_high": start, "from_none": found.from_none,
                "cap": found.cap, "pieces": [p._asdict() for p in found.pieces]}], schema=SLICE_ARROW)

        for batch in batches:
            for key, amount, screen, init, cap, high in _judged(batch):
                if key != current:
                    if current:
                        yield row()
                    current, found, start = key, HighBidMap(inc, cap), high
                if screen == "PASS":
                    found.add(amount)
                    verdict, bid = judge_bid(found.from_none, amount, init, cap, inc, accept_first_explicit)
                    if verdict == "ACCEPTED":
                        found.from_none = bid
        if current:
            yield row()

    return run


class _Lifecycle:
    """Output buffers of the lifecycle fold."""

    NAMES = ["row_type", "seq", "product_id", "kind", "verdict", "opened_seq", "stored_id",
             "open_us", "start_us", "expire_us", "init_price", "status", "end_us", "end_seq"]
    TYPES = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(),
             pa.int64(), pa.int64(), pa.int64(), pa.int64(), MONEY_TYPE, pa.string(),
             pa.int64(), pa.int64()]

    def __init__(self):
        self.rows = []

    def call(self, seq, product, kind, verdict, auction):
        opened, stored = (auction["opened_seq"], auction["stored_id"]) if auction else (None, None)
        self.rows.append(("call", seq, product, kind, verdict, opened, stored, None, None, None, None, None, None, None))

    def auction(self, a):
        self.rows.append(("auction", None, a["product_id"], None, None, a["opened_seq"], a["stored_id"], a["open_us"],
                          a["start_us"], a["expire_us"], a["init_price"], a["status"], a["end_us"], a["end_seq"]))

    def flush(self) -> pa.RecordBatch:
        cols = zip(*self.rows) if self.rows else [()] * len(self.NAMES)
        arrays = [pa.array(values, t) for values, t in zip(cols, self.TYPES)]
        self.rows = []
        return pa.RecordBatch.from_arrays(arrays, names=self.NAMES)


def lifecycle_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold over listing, cancel and stored-auction rows sorted by (product, order, ts, seq).

    Input columns: ``product_id``, ``kind`` ('state' for an open stored
    auction, 'add' or 'cancel'), ``seq``, ``ts_us``, ``eligible``,
    ``date_verdict``, ``start_us``, ``expire_us``, ``init_price``,
    ``closes_us`` (the first sweep after expiry, NULL if none) and
    ``stored_id``. An open auction closes at ``closes_us``: before any call at
    or after that instant. A product may have several open stored auctions,
    which come in order of their ids: a cancel ends them all. Emits a 'call' row per listing or cancel with its
    verdict and the auction it opened or cancelled, and an 'auction' row with
    the final state of every auction it saw.
    """
    out = _Lifecycle()
    product = None
    open_: list[dict] = []

    def settle(upto):
        """Close the open auctions whose sweep came at or before ``upto`` (None: all that have one)."""
        for a in list(open_):
            if a["closes_us"] is not None and (upto is None or a["closes_us"] <= upto):
                a.update(status="Closed", end_us=a["closes_us"], end_seq=NEG_INF)
                out.auction(a)
                open_.remove(a)

    def found(col, i):
        """The auction that row ``i`` stores or opens."""
        return dict(product_id=col["product_id"][i], opened_seq=None, stored_id=col["stored_id"][i], open_us=None,
                    start_us=col["start_us"][i], expire_us=col["expire_us"][i], init_price=col["init_price"][i],
                    closes_us=col["closes_us"][i], status="Active", end_us=None, end_seq=None)

    def leave():
        settle(None)
        for a in open_:
            out.auction(a)
        open_.clear()

    for batch in batches:
        col = batch.to_pydict()
        for i in range(batch.num_rows):
            p = col["product_id"][i]
            if p != product:
                leave()
                product = p
            ts, kind, seq = col["ts_us"][i], col["kind"][i], col["seq"][i]
            if kind == "state":
                auction = found(col, i)
                # Bids go to the newest open auction; the others get them once all newer ones are closed.
                for a in open_:
                    a["open_us"] = max(a["open_us"] or NEG_INF, FAR_US if auction["closes_us"] is None else auction["closes_us"])
                open_.append(auction)
                continue
            settle(ts)
            if kind == "add":
                if not col["eligible"][i]:
                    out.call(seq, p, kind, "PRODUCT_NOT_ELIGIBLE", None)
                elif open_:
                    out.call(seq, p, kind, "ALREADY_LISTED", None)
                elif col["date_verdict"][i] != "OK":
                    out.call(seq, p, kind, col["date_verdict"][i], None)
                else:
                    auction = found(col, i)
                    auction.update(opened_seq=seq, open_us=ts)
                    open_.append(auction)
                    out.call(seq, p, kind, "ACCEPTED", auction)
            elif kind == "cancel":
                out.call(seq, p, kind, "CANCELLED" if open_ else "NOT_IN_AUCTION", open_[-1] if open_ else None)
                for a in open_:
                    a.update(status="Cancelled", end_us=ts, end_seq=seq)
                    out.auction(a)
                open_.clear()
        yield out.flush()
    leave()
    yield out.flush()
