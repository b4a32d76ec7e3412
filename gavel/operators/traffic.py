"""Traffic reports over the clean call log of the auction service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.ordered import running_max_before
from gavel.session import materialize
from gavel.sources.commands import calls_of, classify_with_client

LATE_AFTER_SECONDS = 600


def late_commands(clean: DataFrame, delay_seconds: int = LATE_AFTER_SECONDS,
                  seen_before_us: int | None = None) -> DataFrame:
    """Calls arriving more than ``delay_seconds`` behind the event time already seen.

    The running maximum of ``ts`` in arrival order is computed over
    range-partitioned arrival order, not one global window. Of calls that go
    on an earlier batch, ``seen_before_us`` is that batch's latest ``ts``.
    """
    seen = running_max_before(clean.select("seq", "kind", "ts", "received_at"),
                              ["received_at", "seq"], "ts", "_seen")
    latest = F.greatest(F.unix_micros("_seen"), F.lit(seen_before_us).cast("bigint"))
    behind = (latest - F.unix_micros("ts")) / F.lit(1e6)
    return (seen.withColumn("behind_seconds", behind)
            .where(F.col("behind_seconds") > delay_seconds)
            .select("seq", "kind", "ts", "received_at", "behind_seconds"))


def commands_by_day(clean: DataFrame) -> DataFrame:
    """Calls, distinct products and distinct customers per UTC day and kind."""
    return (clean.groupBy(F.to_date("ts").alias("day"), "kind")
            .agg(F.count(F.lit(1)).alias("calls"), F.countDistinct("product_id").alias("products"),
                 F.countDistinct("customer_id").alias("customers")))


def bid_volume_sliding(clean: DataFrame, length: str = "60 minutes",
                       slide: str = "15 minutes") -> DataFrame:
    """Bid calls and explicit amounts per product in sliding event-time windows."""
    bids = calls_of(clean, "bid")
    return (bids.groupBy("product_id", F.window("ts", length, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("bid_calls"),
                 F.count(F.when(F.col("amount").isNull(), 1)).alias("automatic_calls"),
                 F.sum("amount").cast("decimal(29,4)").alias("explicit_sum"))
            .select("product_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "bid_calls", "automatic_calls",
                    "explicit_sum"))


def bidder_sessions(clean: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each customer's bid calls, split by gaps longer than ``gap_minutes``.

    Calls in one slot of ``gap_minutes`` always share a session, so they are
    summed per slot first. Only slots are then ordered per customer, and their
    number follows from the calendar, however many calls a customer makes.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("ts")
    per = (calls_of(clean, "bid")
           .groupBy("customer_id", (at - F.pmod(at, F.lit(gap))).alias("_slot"), "product_id")
           .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_calls"),
                F.count(F.when(F.col("amount").isNull(), 1)).alias("_automatic")))
    w = Window.partitionBy("customer_id").orderBy("_slot")
    quiet = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(w))
    slots = (per.groupBy("customer_id", "_slot").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
             .withColumn("_start", F.when(quiet.isNull() | (quiet > gap), F.col("_first")))
             .select("customer_id", "_slot", F.max("_start").over(w).alias("session_start")))
    return (per.join(slots, ["customer_id", "_slot"]).groupBy("customer_id", "session_start")
            .agg((F.max("_last") + F.make_interval(mins=F.lit(gap_minutes))).alias("session_end"),
                 F.sum("_calls").alias("bid_calls"), F.countDistinct("product_id").alias("products"),
                 F.sum("_automatic").alias("automatic_calls")))


def hot_products(clean: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by add, bid and cancel calls, with their share of all of them."""
    calls = calls_of(clean, "add", "bid", "cancel")
    per = materialize(calls.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("calls"), F.count(F.when(F.col("kind") == "bid", 1)).alias("bids")))
    total = per.agg(F.sum("calls")).first()[0] or 0
    order = [F.col("calls").desc(), F.col("product_id").asc()]
    return (per.orderBy(*order).limit(top)
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "product_id", "calls", "bids",
                    (F.col("calls") / F.lit(float(max(total, 1)))).alias("share")))


def bids_per_hour_of_day(clean: DataFrame) -> DataFrame:
    """Bid calls per UTC hour of day, automatic and explicit."""
    return (calls_of(clean, "bid").groupBy(F.hour("ts").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("bid_calls"),
                 F.count(F.when(F.col("amount").isNull(), 1)).alias("automatic_calls"),
                 F.count(F.when(F.col("amount").isNotNull(), 1)).alias("explicit_calls"),
                 F.countDistinct("customer_id").alias("customers")))


def approx_distinct_bidders(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact bid calls and a HyperLogLog++ estimate of distinct bidders per product."""
    return (calls_of(clean, "bid").groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("bid_calls"),
                 F.approx_count_distinct("customer_id", rsd).alias("approx_bidders")))


def client_error_rates(commands: DataFrame) -> DataFrame:
    """Calls and rejections per caller software (NULL client is its own group)."""
    return (classify_with_client(commands).groupBy("client")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count("reason").alias("rejected"),
                 F.count(F.when(F.col("reason") == "unknown_kind", 1)).alias("unknown_kind"),
                 F.count(F.when(F.col("reason") == "missing_field", 1)).alias("missing_field"))
            .withColumn("reject_share", F.col("rejected") / F.col("calls")))


def approx_heavy_bidders(clean: DataFrame, share: float = 0.001) -> DataFrame:
    """Customers with more than ``share`` of all bid calls.

    Counts are exact: one grouped count per customer, partially aggregated per
    task, which is a single pass over the calls and well within the allowed
    error of a heavy-hitter sketch.
    """
    per = materialize(calls_of(clean, "bid").groupBy("customer_id").agg(F.count(F.lit(1)).alias("est_calls")))
    total = per.agg(F.sum("est_calls")).first()[0] or 0
    return per.where(F.col("est_calls") > F.lit(share * total)).select("customer_id", "est_calls")
