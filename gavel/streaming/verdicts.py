"""Verdicts for calls as they arrive on a stream.

Calls arrive out of order (up to hours after their event time) and some are
delivered twice, but a verdict depends on every earlier call in event order.
So each micro-batch only *finalises* calls whose event time is older than
the latest arrival time seen minus the allowed lateness: by then every call
that precedes them has arrived. Finalised calls are applied, in call order,
to the auction state of the previous batch with the same replay used in
batch mode; the rest is carried to the next batch.

Every micro-batch writes one write-once version (verdicts, closings, state,
carried calls, counters). A batch that Spark re-runs after a failure finds
its version complete and does nothing, or starts a fresh attempt if the
earlier one died half-way, so each call's verdict reaches the sink exactly
once and never changes.

A version holds the open auctions and what the batch changed, not what ended
before, so a batch costs the same however long the stream has run.

When the log is complete, :meth:`StreamReplay.flush` judges the calls still
carried. These verdicts are final too: should the log go on after all, calls
from before that end count as late and change nothing.

The low-latency variant (``drop_late``) waits for a fixed delay only. A call
is late if it arrives more than that delay behind the event time of the calls
that arrived before it. This depends on the calls alone, not on how files
fall into batches. Late calls are kept in a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.rules import load_rules
from gavel.operators.traffic import late_commands
from gavel.plans.replay import ReplayState, closing_rows, replay
from gavel.plans.state import complete_attempt, is_file, list_dirs, read_version, write_version
from gavel.schemas import TABLES, VERDICT_SCHEMA
from gavel.session import materialize
from gavel.sources.commands import ingest_commands, quarantine_commands, well_formed

NEG_INF = -(2 ** 63)

VERSION_SCHEMAS = {
    "verdicts": VERDICT_SCHEMA,
    "closings": "auction_id bigint, product_id bigint, closed_at timestamp, winner_bid bigint, "
                "winner_customer_id bigint, winning_amount decimal(19,4)",
    "quarantine": "seq bigint, kind string, reason string",
    "open_auctions": TABLES["auctions"],
    "ended_auctions": TABLES["auctions"],
    "open_bids": TABLES["bids"] + ", seq bigint",
    "new_bids": TABLES["bids"] + ", seq bigint",
    "carry": TABLES["commands"],
    "meta": "frontier_us bigint, max_received_us bigint, max_auction_id bigint, "
            "max_bid_id bigint, max_ts_us bigint",
    "late": "seq bigint, kind string, ts timestamp, received_at timestamp",
}


class StreamReplay:
    """``foreachBatch`` handler that finalises and judges calls batch by batch."""

    def __init__(self, spark: SparkSession, products: DataFrame, inventory: DataFrame,
                 customer_accounts: DataFrame, threshold: DataFrame, root: str,
                 lateness_seconds: int = 8 * 3600, drop_late: bool = False):
        self.spark = spark
        self.products = products
        self.inventory = inventory
        self.customer_accounts = customer_accounts
        self.rules = load_rules(threshold)
        self.root = root.rstrip("/")
        self.lateness_us = int(lateness_seconds) * 1_000_000
        self.drop_late = drop_late

    # -- versions -------------------------------------------------------
    def _versions(self) -> list[str]:
        names = [n for n in list_dirs(self.spark, f"{self.root}/versions") if n.startswith("batch=")]
        return [n for n in names if complete_attempt(self.spark, f"{self.root}/versions/{n}")]

    def _path(self, name: str) -> str:
        return f"{self.root}/versions/{name}"

    def _read(self, name: str) -> dict[str, DataFrame]:
        return read_version(self.spark, self._path(name), VERSION_SCHEMAS)

    def _write(self, name: str, tables: dict[str, DataFrame]) -> None:
        write_version(self.spark, self._path(name), tables)

    @staticmethod
    def _name(batch_id: int, end: bool = False) -> str:
        """Names sort in the order of the stream; its end comes after the last batch before it."""
        return f"batch={batch_id:012d}{'-end' if end else ''}"

    # -- processing -----------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)

    def process(self, batch: DataFrame, batch_id: int, final: bool = False) -> None:
        name = self._name(batch_id, final)
        if complete_attempt(self.spark, self._path(name)):
            return
        earlier = [n for n in self._versions() if n < name]
        spark = self.spark
        raw = batch.select(*[f.split(" ")[0] for f in VERSION_SCHEMAS["carry"].split(", ")])
        if earlier:
            prev = self._read(earlier[-1])
            meta = prev["meta"].first()
            pending = prev["carry"].unionByName(raw)
            state = ReplayState(prev["open_auctions"], prev["open_bids"])
            old_frontier, old_received = meta["frontier_us"], meta["max_received_us"]
            after_auction, after_bid = meta["max_auction_id"], meta["max_bid_id"]
            old_ts = meta["max_ts_us"]
        else:
            pending, state = raw, None
            old_frontier, old_received, after_auction, after_bid = NEG_INF, NEG_INF, 0, 0
            old_ts = NEG_INF
        arrived, last_ts = well_formed(raw).agg(F.max(F.unix_micros("received_at")), F.max(F.unix_micros("ts"))).first()
        received = max(old_received, arrived if arrived is not None else NEG_INF)
        newest = max(old_ts, last_ts if last_ts is not None else NEG_INF)
        if final:
            frontier = max(old_frontier, newest + 1)
        elif received == NEG_INF:
            frontier = old_frontier
        else:
            frontier = max(old_frontier, (newest if self.drop_late else received) - self.lateness_us)

        ts_us = F.unix_micros("ts")
        if self.drop_late:
            late = late_commands(ingest_commands(raw), self.lateness_us // 1_000_000,
                                 seen_before_us=old_ts if earlier else None)
            pending = pending.join(late.select("seq"), "seq", "left_anti").select(*raw.columns)
        else:
            late = ingest_commands(pending.where(ts_us < F.lit(old_frontier)), "add", "bid", "cancel")
        late = late.select("seq", "kind", "ts", "received_at")
        if not late.isEmpty():
            # A repeated delivery of a call that has its verdict is not late.
            late = late.join(self._union("verdicts", earlier).select("seq"), "seq", "left_anti")
        live = pending.where(ts_us >= F.lit(old_frontier))
        ready = live.where(ts_us < F.lit(frontier))
        carry = live.where(ts_us >= F.lit(frontier))

        result = replay(ingest_commands(ready), self.products, self.inventory,
                        self.customer_accounts, self.rules, state=state,
                        after_auction=after_auction, after_bid=after_bid)
        top_auction = result.auctions.agg(F.max("auction_id")).first()[0] or 0
        top_bid = result.new_bids.agg(F.max("bid_id")).first()[0] or 0
        is_open = F.col("status") == "Active"
        open_auctions = materialize(result.auctions.where(is_open))
        open_ids = open_auctions.select("auction_id")
        prior_open = state.bids if state is not None else result.new_bids.limit(0)
        open_bids = prior_open.unionByName(result.new_bids).join(open_ids, "auction_id", "left_semi")
        closed = closing_rows(result.touched, prior_open.unionByName(result.new_bids))
        meta = spark.createDataFrame(
            [(frontier, received, max(top_auction, after_auction), max(top_bid, after_bid), newest)],
            VERSION_SCHEMAS["meta"])
        self._write(name, {"verdicts": result.verdicts, "closings": closed,
                           "quarantine": quarantine_commands(ready), "open_auctions": open_auctions,
                           "ended_auctions": result.touched.where(~is_open), "open_bids": open_bids, "new_bids": result.new_bids, "carry": carry,
                           "meta": meta, "late": late})

    def flush(self) -> None:
        """Judge every call still carried, as the log is complete."""
        versions = self._versions()
        if versions:
            empty = self.spark.createDataFrame([], TABLES["commands"])
            self.process(empty, int(versions[-1][len("batch="):][:12]), final=True)

    # -- sinks ----------------------------------------------------------
    def _union(self, table: str, names: list[str] | None = None) -> DataFrame:
        parts = [self._read(n)[table] for n in (self._versions() if names is None else names)]
        if not parts:
            return self.spark.createDataFrame([], VERSION_SCHEMAS[table])
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def verdicts(self) -> DataFrame:
        return self._union("verdicts")

    def closings(self) -> DataFrame:
        return self._union("closings")

    def auctions(self) -> DataFrame:
        """All auctions after the last batch."""
        return self._union("ended_auctions").unionByName(self._union("open_auctions", self._versions()[-1:]))

    def quarantine(self) -> DataFrame:
        return self._union("quarantine")

    def late(self) -> DataFrame:
        """Calls that came too late for a verdict, once each."""
        return self._union("late").dropDuplicates(["seq"])


def commands_stream(spark: SparkSession, commands_path: str, max_files: int | None = None) -> DataFrame:
    """The raw call log read as a stream with its fixed schema.

    ``commands_path`` is a folder that receives Parquet files, or one file,
    which the file source then matches by pattern.
    """
    reader = spark.readStream.schema(TABLES["commands"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(commands_path + "*" if is_file(spark, commands_path) else commands_path)


def run_verdict_stream(spark: SparkSession, commands_path: str, handler: StreamReplay,
                       max_files: int | None = None, flush: bool = False) -> StreamReplay:
    """Run (or resume) the verdict stream over what is available; ``flush`` if the log is complete."""
    query = (commands_stream(spark, commands_path, max_files).writeStream
             .foreachBatch(handler)
             .option("checkpointLocation", f"{handler.root}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if flush:
        handler.flush()
    return handler
