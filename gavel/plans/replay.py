"""Replay of the auction service's call log, from empty tables or from a stored state.

The live service handles one call at a time. Replaying a whole log call by
call would be serial, so the replay is split along what actually depends on
what:

1. **Lifecycle.** Whether an auction is open depends only on listing calls,
   cancel calls and sweeps, never on bids. A fold per product over listing
   and cancel calls (a small share of the log) yields every auction with the
   interval of call positions in which it is open. Sweeps enter as each
   auction's ``closes_at``: the first sweep strictly after its expiry, found
   by an as-of join, so no sweep has to be copied to every product.
2. **Assignment.** Each bid call finds the auction of its product that is
   open at its position by an equi-join on (product, time slot) plus the
   interval condition. A product that is listed often has more and shorter
   slots, so each call meets only a few auctions however long the log is.
3. **Bids.** Calls that fail the customer and time checks have their verdict.
   For the others the bid rules fold per *auction*, and the calls of a busy
   auction are cut into slices that are judged at the same time.
4. **Ids.** New auctions and bids are numbered in call order by a
   range-partitioned scan, independent of partitioning.

Calls are ordered by ``(ts, seq)``; a sweep goes first among equal ``ts``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.ordered import first_after, number_in_order, time_slots
from gavel.functions.rules import Rules
from gavel.operators.bidding import PASS, known_customers, run_bid_fold
from gavel.operators.catalog import eligible_products, price_bounds
from gavel.operators.fold import FAR_US, LIFECYCLE_SCHEMA, NEG_INF, lifecycle_fold
from gavel.operators.listing import with_listing_window, with_opening_price
from gavel.schemas import AUCTION_COLUMNS, MONEY, TABLES
from gavel.session import materialize, write_step
from gavel.sources.commands import calls_of

POS_INF = 2 ** 63 - 1
# Time slots of a product with few auctions: enough to deal the bids on a popular one to several tasks.
LEAST_SLOTS = 32
BIDS_A_SLOT = 1000
CALL_COLUMNS = ["seq", "ts", "kind", "product_id", "customer_id", "amount", "expire_date"]
REPLAY_BID_COLUMNS = ["bid_id", "customer_id", "auction_id", "bid_amount", "bid_date", "seq"]


@dataclass
class ReplayState:
    """Stored auctions and bids a replay continues from."""

    auctions: DataFrame
    bids: DataFrame


@dataclass
class PlacedCalls:
    """What a log comes to before its bids are compared: listings and cancels judged, each bid beside its auction."""

    calls: DataFrame
    auctions: DataFrame
    ids: DataFrame
    intervals: DataFrame
    bids: DataFrame
    stored_auctions: DataFrame
    stored_bids: DataFrame


@dataclass
class ReplayResult:
    """Verdicts of the calls, and the auctions and bids tables they leave."""

    verdicts: DataFrame
    auctions: DataFrame
    bids: DataFrame
    intervals: DataFrame
    new_bids: DataFrame
    touched: DataFrame


def empty_state(spark) -> ReplayState:
    return ReplayState(spark.createDataFrame([], TABLES["auctions"]),
                       spark.createDataFrame([], TABLES["bids"] + ", seq bigint"))


def _us(col: str):
    return F.unix_micros(F.col(col))


def _lifecycle_input(clean: DataFrame, state: ReplayState, products: DataFrame,
                     inventory: DataFrame, rules: Rules) -> DataFrame:
    closes = calls_of(clean, "close").select("ts")
    eligible = eligible_products(products, inventory).select("product_id",
                                                             F.lit(True).alias("eligible"))
    adds = with_listing_window(calls_of(clean, "add"), rules)
    adds = with_opening_price(adds, products, rules, how="left").join(eligible, "product_id", "left")
    adds = first_after(adds, "expire_date", closes, "ts", "closes_at")
    adds = adds.select("product_id", F.lit("add").alias("kind"), "seq", _us("ts").alias("ts_us"),
                       F.coalesce("eligible", F.lit(False)).alias("eligible"), "date_verdict",
                       _us("start_date").alias("start_us"), _us("expire_date").alias("expire_us"),
                       F.col("opening_price").alias("init_price"),
                       _us("closes_at").alias("closes_us"),
                       F.lit(None).cast("bigint").alias("stored_id"), F.lit(1).alias("_o"))
    cancels = calls_of(clean, "cancel").select(
        "product_id", F.lit("cancel").alias("kind"), "seq", _us("ts").alias("ts_us"),
        F.lit(None).cast("boolean").alias("eligible"), F.lit(None).cast("string").alias("date_verdict"),
        F.lit(None).cast("bigint").alias("start_us"), F.lit(None).cast("bigint").alias("expire_us"),
        F.lit(None).cast(MONEY).alias("init_price"), F.lit(None).cast("bigint").alias("closes_us"),
        F.lit(None).cast("bigint").alias("stored_id"), F.lit(1).alias("_o"))
    open_ = state.auctions.dropDuplicates(["auction_id"]).where(F.col("status") == "Active")
    open_ = first_after(open_, "expire_date", closes, "ts", "closes_at")
    stored = open_.select(
        "product_id", F.lit("state").alias("kind"), F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("bigint").alias("ts_us"), F.lit(None).cast("boolean").alias("eligible"),
        F.lit(None).cast("string").alias("date_verdict"), _us("start_date").alias("start_us"),
        _us("expire_date").alias("expire_us"), F.col("initial_bid_price").alias("init_price"),
        _us("closes_at").alias("closes_us"), F.col("auction_id").alias("stored_id"),
        F.lit(0).alias("_o"))
    return adds.unionByName(cancels).unionByName(stored)


def _run_lifecycle(rows: DataFrame) -> DataFrame:
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (rows.repartition(n, "product_id")
               .sortWithinPartitions("product_id", "_o", "ts_us", "seq", "stored_id")
               .drop("_o"))
    out = ordered.mapInArrow(lifecycle_fold, LIFECYCLE_SCHEMA)
    return write_step(out.withColumn(
        "akey", F.when(F.col("opened_seq").isNotNull(), F.col("opened_seq"))
        .otherwise(-F.col("stored_id") - 1)))


def _by_slot(intervals: DataFrame) -> tuple[DataFrame, DataFrame, Callable[[Column], Column]]:
    """Spread each product's auctions over time slots, as many as it has auctions (and ``LEAST_SLOTS`` at least).

    Returns the auctions once per ``slot`` that they touch, and what
    :func:`time_slots` gives to find the slot of a bid. At most one auction of a
    product is open at a time, so the rows are at most its auctions and slots together.
    """
    times = intervals.select("product_id", *(F.when(~F.col(c).isin(NEG_INF, FAR_US, POS_INF), F.col(c)).alias(c)
                                             for c in ("open_us", "end_us")))
    widths, slot = time_slots(times, "product_id", ["open_us", "end_us"], rows_a_slot=1, least=LEAST_SLOTS)
    ever_open = ((F.col("open_us") < F.col("end_us"))
                 | ((F.col("open_us") == F.col("end_us")) & (F.col("open_seq") < F.col("end_seq"))))
    touched = F.sequence(slot(F.col("open_us")), slot(F.col("end_us")))
    return intervals.where(ever_open).join(widths, "product_id").withColumn("slot", F.explode(touched)).drop("width", "busy"), widths, slot


def replay(clean: DataFrame, products: DataFrame, inventory: DataFrame,
           customer_accounts: DataFrame, rules: Rules, state: ReplayState | None = None,
           accept_first_explicit: bool = False, after_auction: int | None = None,
           after_bid: int | None = None) -> ReplayResult:
    """Apply the clean calls in call order to ``state`` (empty tables by default).

    ``state.bids`` needs only the bids of open auctions; ``after_auction`` and
    ``after_bid`` give the largest ids used so far when the stored tables are
    not complete.
    """
    placed = place_calls(clean, products, inventory, customer_accounts, rules, state, after_auction)
    return judge_placed(placed, rules, accept_first_explicit, after_bid)


def place_calls(clean: DataFrame, products: DataFrame, inventory: DataFrame, customer_accounts: DataFrame, rules: Rules,
                state: ReplayState | None = None, after_auction: int | None = None) -> PlacedCalls:
    """Steps 1 and 2 of a replay, which do not depend on how bids are compared."""
    spark = clean.sparkSession
    state = state or empty_state(spark)
    # Every branch below reads the calls; derive them from the raw log once.
    clean = write_step(calls_of(clean, "add", "bid", "cancel", "close").select(*CALL_COLUMNS))
    stored_auctions = state.auctions.dropDuplicates(["auction_id"])
    stored_bids = state.bids.dropDuplicates(["bid_id"])
    max_auction = after_auction if after_auction is not None else (
        stored_auctions.agg(F.max("auction_id")).first()[0] or 0)

    life = _run_lifecycle(_lifecycle_input(clean, state, products, inventory, rules))
    calls = life.where(F.col("row_type") == "call")
    auctions = life.where(F.col("row_type") == "auction")

    # -- ids of new auctions, in call order of the listing that opened them
    new = auctions.where(F.col("opened_seq").isNotNull()).select("akey", "open_us", "opened_seq")
    new_ids = number_in_order(new, ["open_us", "opened_seq"], "auction_id", after=max_auction)
    ids = (new_ids.select("akey", "auction_id")
           .unionByName(auctions.where(F.col("stored_id").isNotNull())
                        .select("akey", F.col("stored_id").alias("auction_id"))))

    # -- the interval of each auction, with all that its bids are judged by
    stored_high = (stored_bids.groupBy("auction_id").agg(F.max("bid_amount").alias("start_high"))
                   .select((-F.col("auction_id") - 1).alias("akey"), "start_high"))
    intervals = materialize(auctions.select(
        "product_id", "akey",
        F.coalesce("open_us", F.lit(NEG_INF)).alias("open_us"),
        F.coalesce("opened_seq", F.lit(NEG_INF)).alias("open_seq"),
        F.coalesce("end_us", F.lit(POS_INF)).alias("end_us"),
        F.coalesce("end_seq", F.lit(POS_INF)).alias("end_seq"),
        "start_us", "expire_us", "init_price").join(ids, "akey").join(stored_high, "akey", "left")
        .join(price_bounds(products, rules).select("product_id", "cap_price"), "product_id", "left"))

    # -- bids: attach the customer check, then the auction open at each call
    by_slot, widths, slot = _by_slot(intervals)
    # Products with more auctions than LEAST_SLOTS are few: a small broadcast, so that the bids are not moved for it.
    busy = F.broadcast(widths.where("busy").select("product_id", "width"))
    bids = (calls_of(clean, "bid")
            .select("seq", "ts", _us("ts").alias("ts_us"), "product_id", "customer_id", "amount")
            .join(known_customers(customer_accounts), "customer_id", "left")
            .join(busy, "product_id", "left")
            .withColumn("slot", slot(F.col("ts_us"))))
    # A bid meets few auctions, so these are looked up in a hash table and the bids, which are many, need no sorting.
    b, iv = bids.alias("b"), by_slot.hint("shuffle_hash").alias("iv")
    after_open = ((F.col("b.ts_us") > F.col("iv.open_us"))
                  | ((F.col("b.ts_us") == F.col("iv.open_us")) & (F.col("b.seq") > F.col("iv.open_seq"))))
    before_end = ((F.col("b.ts_us") < F.col("iv.end_us"))
                  | ((F.col("b.ts_us") == F.col("iv.end_us")) & (F.col("b.seq") < F.col("iv.end_seq"))))
    on = ((F.col("b.product_id") == F.col("iv.product_id")) & (F.col("b.slot") == F.col("iv.slot"))
          & after_open & before_end)
    screen = (F.when(~F.coalesce(F.col("_known"), F.lit(False)), "UNKNOWN_CUSTOMER")
              .when(F.col("akey").isNull() | (F.col("ts_us") > F.col("expire_us"))
                    | (F.col("ts") > rules.max_expire_col), "AUCTION_UNAVAILABLE")
              .when(F.col("ts_us") < F.col("start_us"), "TOO_EARLY")
              .otherwise(PASS))
    placed = write_step(b.join(iv, on, "left").select(
        "b.seq", "b.ts", "b.customer_id", "b.amount", "iv.cap_price", F.col("iv.auction_id").alias("akey"),
        "iv.init_price", "iv.start_high", screen.alias("screen")))
    return PlacedCalls(calls, auctions, ids, intervals, placed, stored_auctions, stored_bids)


def _with_auction_id(calls: DataFrame, ids: DataFrame) -> DataFrame:
    """Look up the auctions of calls; those without one, which are many, would all meet in one task."""
    has_one = F.col("akey").isNotNull()
    return (calls.where(has_one).join(ids, "akey", "left")
            .unionByName(calls.where(~has_one).withColumn("auction_id", F.lit(None).cast("bigint"))))


def judge_placed(log: PlacedCalls, rules: Rules, accept_first_explicit: bool = False,
                 after_bid: int | None = None) -> ReplayResult:
    """Steps 3 and 4 of a replay: judge the bids of each auction in call order, and build the tables they leave."""
    calls, auctions, ids, placed = log.calls, log.auctions, log.ids, log.bids
    stored_auctions, stored_bids = log.stored_auctions, log.stored_bids
    max_bid = after_bid if after_bid is not None else (
        stored_bids.agg(F.max("bid_id")).first()[0] or 0)
    folded = write_step(run_bid_fold(placed.where(F.col("screen") == PASS), rules, accept_first_explicit)
                         .withColumnRenamed("akey", "auction_id"))

    accepted = folded.where(F.col("verdict") == "ACCEPTED").drop("verdict")
    new_bids = write_step(number_in_order(accepted, ["ts", "seq"], "bid_id", after=max_bid))

    # -- verdicts of every listing, cancel and bid call
    call_rows = (_with_auction_id(calls, ids)
                 .select("seq", "kind", "verdict", "auction_id",
                         F.lit(None).cast("bigint").alias("bid_id"),
                         F.lit(None).cast(MONEY).alias("bid_amount")))

    def bid_rows(rows: DataFrame, verdict: Column, auction: str, bid_id: Column, amount: str) -> DataFrame:
        return rows.select("seq", F.lit("bid").alias("kind"), verdict.alias("verdict"), F.col(auction).alias("auction_id"),
                           bid_id.cast("bigint").alias("bid_id"), F.col(amount).alias("bid_amount"))

    verdicts = (call_rows
                .unionByName(bid_rows(placed.where(F.col("screen") != PASS), F.col("screen"), "akey", F.lit(None), "amount"))
                .unionByName(bid_rows(folded.where(F.col("verdict") != "ACCEPTED"), F.col("verdict"), "auction_id",
                                      F.lit(None), "bid_amount"))
                .unionByName(bid_rows(new_bids, F.lit("ACCEPTED"), "auction_id", F.col("bid_id"), "bid_amount")))

    # -- auctions table: new auctions, and stored ones that a call or a sweep ended
    candidates = (new_bids.select("auction_id", "bid_id", "bid_amount")
                  .unionByName(stored_bids.select("auction_id", "bid_id", "bid_amount")))
    winners = (candidates.groupBy("auction_id")
               .agg(F.max(F.struct("bid_amount", (-F.col("bid_id")).alias("_n"), "bid_id"))
                    .alias("_w"))
               .select("auction_id", F.col("_w.bid_id").alias("_winner")))
    final = (auctions.where(F.col("opened_seq").isNotNull() | (F.col("status") != "Active"))
             .join(ids, "akey").join(winners, "auction_id", "left")
             .withColumn("end_date", F.timestamp_micros("end_us"))
             .withColumn("winner_bid", F.when(F.col("status") == "Closed", F.col("_winner"))))
    added_auctions = final.where(F.col("opened_seq").isNotNull()).select(
        "auction_id", "product_id", F.timestamp_micros("start_us").alias("start_date"),
        F.timestamp_micros("expire_us").alias("expire_date"), "end_date",
        F.col("init_price").alias("initial_bid_price"), "status", "winner_bid")
    ended = final.where(F.col("stored_id").isNotNull()).select(
        "auction_id", F.struct("end_date", "status", "winner_bid").alias("_now"))
    kept = stored_auctions.join(ended, "auction_id", "left")
    updated = kept.select(
        "auction_id", "product_id", "start_date", "expire_date",
        F.when(F.col("_now").isNull(), F.col("end_date")).otherwise(F.col("_now.end_date")).alias("end_date"),
        "initial_bid_price", F.coalesce("_now.status", "status").alias("status"),
        F.when(F.col("_now.status") == "Closed", F.col("_now.winner_bid")).otherwise(F.col("winner_bid"))
        .alias("winner_bid"), F.col("_now").isNotNull().alias("_changed"))
    auctions_out = updated.select(*AUCTION_COLUMNS).unionByName(added_auctions)
    touched = updated.where("_changed").select(*AUCTION_COLUMNS).unionByName(added_auctions)

    stored_bid_rows = stored_bids.select(
        "bid_id", "customer_id", "auction_id", "bid_amount", "bid_date",
        (F.col("seq") if "seq" in stored_bids.columns else F.lit(None)).cast("bigint").alias("seq"))
    added = new_bids.select("bid_id", "customer_id", "auction_id", "bid_amount",
                            F.col("ts").alias("bid_date"), "seq")
    bids_out = stored_bid_rows.unionByName(added)

    interval_ids = log.intervals.select("auction_id", "product_id", "open_us", "open_seq", "end_us", "end_seq")
    return ReplayResult(verdicts, auctions_out, bids_out, interval_ids, added,
                        touched)


def verdict_counts(verdicts: DataFrame, clean: DataFrame) -> DataFrame:
    """Calls per UTC day, kind and verdict, with the amount of accepted bids."""
    accepted_bid = (F.col("kind") == "bid") & (F.col("verdict") == "ACCEPTED")
    return (verdicts.join(clean.select("seq", "ts"), "seq")
            .groupBy(F.to_date("ts").alias("day"), "kind", "verdict")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.sum(F.when(accepted_bid, F.col("bid_amount"))).cast("decimal(29,4)")
                 .alias("bid_amount_sum")))


def replay_bid_history(history_calls: DataFrame, bids: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each history call answered from the bids placed by earlier calls.

    With ``active`` true only bids on auctions open just before the call
    count. A customer with no earlier bid at all gets one NEVER_BID row.
    """
    spark = history_calls.sparkSession
    calls = history_calls.select("seq", _us("ts").alias("ts_us"), "customer_id", "start_time",
                                 "end_time", "active")
    placed = materialize(bids.select(F.col("seq").alias("bid_seq"), _us("bid_date").alias("bid_us"),
                                     "bid_id", "customer_id", "auction_id", "bid_amount", "bid_date"))
    # A customer with many bids has many calls too: their answers are made by many tasks, a slot of bids each.
    widths, slot = time_slots(placed, "customer_id", ["bid_us"], rows_a_slot=BIDS_A_SLOT)
    until = F.least(_us("end_time"), F.col("ts_us"))
    asked = (calls.where(_us("start_time") <= until).join(widths, "customer_id")
             .withColumn("slot", F.explode(F.sequence(slot(_us("start_time")), slot(until)))).drop("width", "busy"))
    stored = placed.join(intervals, "auction_id").join(widths, "customer_id").withColumn("slot", slot(F.col("bid_us")))
    # A fixed number of tasks, as answers are far more than what is read for them.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    c, p = (df.repartition(n, "customer_id", "slot").alias(name) for df, name in ((asked, "c"), (stored, "p")))
    earlier = ((F.col("p.bid_us") < F.col("c.ts_us"))
               | ((F.col("p.bid_us") == F.col("c.ts_us")) & (F.col("p.bid_seq") < F.col("c.seq"))))
    in_window = (F.col("p.bid_date") >= F.col("c.start_time")) & (F.col("p.bid_date") <= F.col("c.end_time"))
    open_then = (((F.col("ts_us") > F.col("open_us"))
                  | ((F.col("ts_us") == F.col("open_us")) & (F.col("seq") > F.col("open_seq"))))
                 & ((F.col("ts_us") < F.col("end_us"))
                    | ((F.col("ts_us") == F.col("end_us")) & (F.col("seq") < F.col("end_seq")))))
    same = (F.col("c.customer_id") == F.col("p.customer_id")) & (F.col("c.slot") == F.col("p.slot"))
    rows = (c.join(p, same & earlier & in_window & (~F.coalesce(F.col("active"), F.lit(False)) | open_then))
            .select("seq", "bid_id", "auction_id", "product_id", "bid_amount", "bid_date",
                    F.lit(None).cast("string").alias("verdict")))
    first_bid = placed.groupBy("customer_id").agg(F.min(F.struct("bid_us", "bid_seq")).alias("_first"))
    never = (calls.join(first_bid, "customer_id", "left")
             .where(F.col("_first").isNull() | (F.col("_first") > F.struct("ts_us", "seq")))
             .select("seq", F.lit(None).cast("bigint").alias("bid_id"),
                     F.lit(None).cast("bigint").alias("auction_id"),
                     F.lit(None).cast("bigint").alias("product_id"),
                     F.lit(None).cast(MONEY).alias("bid_amount"),
                     F.lit(None).cast("timestamp").alias("bid_date"),
                     F.lit("NEVER_BID").alias("verdict")))
    return rows.unionByName(never)


def closing_rows(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Closed auctions with the sweep instant and the winning bid's customer and amount."""
    winners = bids.select(F.col("bid_id").alias("winner_bid"),
                          F.col("customer_id").alias("winner_customer_id"),
                          F.col("bid_amount").alias("winning_amount"))
    return (auctions.where(F.col("status") == "Closed")
            .join(winners, "winner_bid", "left")
            .select("auction_id", "product_id", F.col("end_date").alias("closed_at"), "winner_bid",
                    "winner_customer_id", "winning_amount"))


def closings(result: ReplayResult) -> DataFrame:
    """Each auction closed by a sweep during the replay, with its winner."""
    return closing_rows(result.touched, result.bids)
