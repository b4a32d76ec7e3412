"""Nightly incremental update of the auction state.

Day D's clean calls are applied to the state version written for day D - 1,
with the same rules and order as the full replay: open auctions continue
with their stored high bids, sweeps of day D close them, and new auctions
and bids are numbered after the largest ids so far. Each day is one
write-once version holding the upserted auctions table, the bids appended
that day, all bids of auctions that are still open and the id counters. So a
day reads only its own calls and the version before it, running a day twice
changes nothing, and running every day in turn ends at the full replay's state.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.rules import Rules
from gavel.plans.replay import ReplayState, replay
from gavel.plans.state import complete_attempt, list_dirs, read_version, write_version
from gavel.schemas import TABLES
from gavel.session import materialize

DAY_SCHEMAS = {
    "auctions": TABLES["auctions"],
    "new_bids": TABLES["bids"] + ", seq bigint",
    "open_bids": TABLES["bids"] + ", seq bigint",
    "counters": "max_auction_id bigint, max_bid_id bigint",
}


def _day_path(root: str, day: dt.date) -> str:
    return f"{root}/day={day.isoformat()}"


def _earlier_days(spark, root: str, day: dt.date) -> list[dt.date]:
    days = [dt.date.fromisoformat(name[4:]) for name in list_dirs(spark, root)
            if name.startswith("day=") and complete_attempt(spark, f"{root}/{name}")]
    return sorted(d for d in days if d < day)


def bids_until(spark, root: str, day: dt.date) -> DataFrame:
    """All bids that were placed up to the end of ``day``."""
    days = _earlier_days(spark, root, day + dt.timedelta(days=1))
    parts = [read_version(spark, _day_path(root, d), DAY_SCHEMAS)["new_bids"] for d in days]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], DAY_SCHEMAS["new_bids"]))


def _write_day(spark, path, result, before, after_auction, after_bid):
    auctions = materialize(result.auctions)
    top_auction = auctions.agg(F.max("auction_id")).first()[0] or 0
    top_bid = result.new_bids.agg(F.max("bid_id")).first()[0] or 0
    counters = spark.createDataFrame([(max(top_auction, after_auction), max(top_bid, after_bid))],
                                     DAY_SCHEMAS["counters"])
    still_open = auctions.where(F.col("status") == "Active").select("auction_id")
    known = result.new_bids if before is None else before.unionByName(result.new_bids)
    write_version(spark, path, {"auctions": auctions, "new_bids": result.new_bids, "counters": counters,
                                "open_bids": known.join(still_open, "auction_id", "left_semi")})


def daily_state_update(clean: DataFrame, products: DataFrame, inventory: DataFrame,
                       customer_accounts: DataFrame, rules: Rules, root: str,
                       day: dt.date, bootstrap: bool = True) -> DataFrame:
    """Apply day ``day``'s calls to the previous day's version and return the auctions.

    When no version exists yet and the log has calls before ``day``, the
    previous day's version is first built with ``bootstrap`` by one full
    replay of those calls, which is what running every earlier day gives.
    """
    spark = clean.sparkSession
    path = _day_path(root, day)
    if complete_attempt(spark, path) is None:
        earlier = _earlier_days(spark, root, day)
        previous = day - dt.timedelta(days=1)
        if earlier and earlier[-1] != previous:
            raise ValueError(f"state of {previous} is missing under {root}")
        if not earlier and bootstrap:
            before = clean.where(F.col("ts") < F.lit(day).cast("timestamp"))
            if before.limit(1).count() > 0:
                _write_day(spark, _day_path(root, previous),
                           replay(before, products, inventory, customer_accounts, rules), None, 0, 0)
                earlier = [previous]
        state, open_bids, after_auction, after_bid = None, None, 0, 0
        if earlier:
            stored = read_version(spark, _day_path(root, previous), DAY_SCHEMAS)
            open_bids = stored["open_bids"]
            state = ReplayState(stored["auctions"], open_bids)
            after_auction, after_bid = stored["counters"].first()
        today = clean.where(F.to_date("ts") == F.lit(day))
        result = replay(today, products, inventory, customer_accounts, rules, state=state,
                        after_auction=after_auction, after_bid=after_bid)
        _write_day(spark, path, result, open_bids, after_auction, after_bid)
    return read_version(spark, path, DAY_SCHEMAS)["auctions"]


def last_day(clean: DataFrame) -> dt.date:
    """The latest UTC day with a call."""
    return clean.agg(F.max(F.to_date("ts"))).first()[0]


def replay_by_day(clean: DataFrame, products: DataFrame, inventory: DataFrame,
                  customer_accounts: DataFrame, rules: Rules, root: str) -> DataFrame:
    """Run the nightly update for every day of the log in turn; return the last state."""
    span = clean.agg(F.min(F.to_date("ts")).alias("lo"), F.max(F.to_date("ts")).alias("hi")).first()
    day, auctions = span["lo"], None
    while day is not None and day <= span["hi"]:
        auctions = daily_state_update(clean, products, inventory, customer_accounts, rules, root, day,
                                      bootstrap=False)
        day += dt.timedelta(days=1)
    return auctions
