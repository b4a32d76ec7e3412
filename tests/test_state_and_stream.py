"""Incremental paths equal the full replay; versions are write-once."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gavel import jobs
from gavel.operators.traffic import late_commands
from gavel.functions.rules import campaign_config, load_rules
from gavel.plans.daily import bids_until, daily_state_update, last_day, replay_by_day
from gavel.plans.replay import closings, replay
from gavel.plans import state
from gavel.plans.state import complete_attempt, snapshot_state
from gavel.sources import Tables
from gavel.sources.commands import ingest_commands
from gavel.streaming.counts import run_commands_per_minute
from gavel.streaming.verdicts import StreamReplay, run_verdict_stream


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_equals_batch_replay(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    rules = load_rules(t.threshold)
    batch = replay(ingest_commands(t.commands), t.products, t.inventory, t.customer_accounts, rules)
    handler = StreamReplay(spark, t.products, t.inventory, t.customer_accounts, t.threshold,
                           scratch, 8 * 3600 + 60)
    run_verdict_stream(spark, os.path.join(sf0001, "commands.parquet"), handler, flush=True)
    assert _sorted(handler.verdicts()) == _sorted(batch.verdicts)
    assert _sorted(handler.closings()) == _sorted(closings(batch))
    assert _sorted(handler.auctions()) == _sorted(batch.auctions)
    # A restart on the same input emits nothing new.
    run_verdict_stream(spark, os.path.join(sf0001, "commands.parquet"), handler, flush=True)
    assert handler.verdicts().count() == batch.verdicts.count()


def _in_files(commands, folder, parts):
    """The call log in arrival order, cut into files that arrive one after the other."""
    rows = commands.orderBy("received_at", "seq").toPandas()
    size = -(-len(rows) // parts)
    schema = commands.schema
    for i in range(parts):
        part = commands.sparkSession.createDataFrame(
            commands.join(commands.sparkSession.createDataFrame(
                [(int(s),) for s in rows.seq[i * size:(i + 1) * size].unique()], "seq long"), "seq", "left_semi")
            .collect(), schema)
        yield lambda part=part: part.coalesce(1).write.mode("append").parquet(folder)


def test_stream_goes_on_after_its_end(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    log = os.path.join(scratch, "log")
    handler = StreamReplay(spark, t.products, t.inventory, t.customer_accounts, t.threshold,
                           os.path.join(scratch, "state"), 8 * 3600 + 60)
    first, second, third = _in_files(t.commands, log, 3)
    first()
    second()
    run_verdict_stream(spark, log, handler, max_files=1)
    early = _sorted(handler.verdicts())
    third()
    run_verdict_stream(spark, log, handler, max_files=1, flush=True)
    batch = replay(ingest_commands(t.commands), t.products, t.inventory, t.customer_accounts,
                   load_rules(t.threshold))
    final = _sorted(handler.verdicts())
    assert 0 < len(early) < len(final) and set(early) <= set(final)
    assert final == _sorted(batch.verdicts)
    assert _sorted(handler.closings()) == _sorted(closings(batch))
    assert handler.late().count() == 0
    # A call from before the end of a complete log changes no verdict that was given.
    bid = t.commands.where("kind = 'bid'").orderBy(F.desc("ts")).limit(1)
    bid.withColumn("seq", F.lit(10 ** 9)).select(*t.commands.columns).write.mode("append").parquet(log)
    run_verdict_stream(spark, log, handler, flush=True)
    assert _sorted(handler.verdicts()) == final
    assert [r.seq for r in handler.late().collect()] == [10 ** 9]


def test_bounded_delay_does_not_depend_on_files(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    clean = ingest_commands(t.commands)
    late = late_commands(clean)
    want = replay(clean.join(late.select("seq"), "seq", "left_anti"), t.products, t.inventory,
                  t.customer_accounts, load_rules(t.threshold)).verdicts
    for parts in (1, 3):
        log = os.path.join(scratch, f"log-{parts}")
        for write in _in_files(t.commands, log, parts):
            write()
        handler = StreamReplay(spark, t.products, t.inventory, t.customer_accounts, t.threshold,
                               os.path.join(scratch, f"state-{parts}"), 600, drop_late=True)
        run_verdict_stream(spark, log, handler, max_files=1, flush=True)
        assert _sorted(handler.verdicts()) == _sorted(want)
        assert _sorted(handler.late().select("seq")) == _sorted(late.select("seq"))


def test_version_survives_a_stop_before_its_marker(spark, sf0001, scratch, monkeypatch):
    t = Tables(spark, sf0001)
    args = (spark, t.auctions, t.bids, campaign_config(t.threshold), scratch, "v1")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(state, "_publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            snapshot_state(*args)
    assert complete_attempt(spark, os.path.join(scratch, "v1")) is None
    assert dict(_sorted(snapshot_state(*args)))["auctions"] == t.auctions.count()


def test_daily_update_equals_replay_and_is_idempotent(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    rules = load_rules(t.threshold)
    clean = ingest_commands(t.commands)
    full = replay(clean, t.products, t.inventory, t.customer_accounts, rules).auctions
    args = (clean, t.products, t.inventory, t.customer_accounts, rules)
    day = last_day(clean)
    once = _sorted(daily_state_update(*args, os.path.join(scratch, "a"), day))
    assert once == _sorted(full)
    assert _sorted(daily_state_update(*args, os.path.join(scratch, "a"), day)) == once


def test_day_by_day_equals_replay(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    rules = load_rules(t.threshold)
    # Two days of calls keep this test short; the law holds for any span.
    clean = ingest_commands(t.commands).where(F.col("ts") < F.lit(dt.datetime(2023, 11, 15)))
    clean = clean.where(F.col("ts") >= F.lit(dt.datetime(2023, 11, 13)))
    full = replay(clean, t.products, t.inventory, t.customer_accounts, rules)
    stepped = replay_by_day(clean, t.products, t.inventory, t.customer_accounts, rules,
                            os.path.join(scratch, "b"))
    assert _sorted(stepped) == _sorted(full.auctions)
    assert _sorted(bids_until(spark, os.path.join(scratch, "b"), dt.date(2023, 11, 14))) == _sorted(full.bids)


def test_nightly_job_finds_the_day_before_in_a_longer_log(spark, data_root, scratch):
    source, folder = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "tables")
    os.mkdir(folder)
    for table in ("products", "inventory", "customer_accounts", "threshold"):
        os.symlink(f"{source}/{table}.parquet", f"{folder}/{table}.parquet")
    commands = Tables(spark, source).commands
    for day in ("2023-11-14", "2023-11-15"):
        commands.where(F.to_date("ts") == day).write.mode("append").parquet(f"{folder}/commands.parquet")
        last = jobs.daily_state_update(spark, folder)
    root = jobs._scratch_root(spark, folder, "daily-state", follow_content=False)
    # No day before the first one was built anew.
    assert state.list_dirs(spark, root) == ["day=2023-11-14", "day=2023-11-15"]
    assert _sorted(last) == _sorted(jobs.replay_campaign_auctions(spark, folder))


def test_snapshot_is_write_once(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    config = campaign_config(t.threshold)
    first = _sorted(snapshot_state(spark, t.auctions, t.bids, config, scratch, "v1"))
    assert dict(first) == {"auctions": t.auctions.count(), "bids": t.bids.count(), "threshold": 1}
    again = _sorted(snapshot_state(spark, t.auctions.limit(1), t.bids, config, scratch, "v1"))
    assert again == first
    entries = sorted(e for e in os.listdir(os.path.join(scratch, "v1")) if not e.startswith("."))
    assert entries[0] == "_COMPLETE" and len([e for e in entries if e.startswith("attempt-")]) == 1


def test_per_minute_stream_equals_batch(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    got = run_commands_per_minute(spark, os.path.join(sf0001, "commands.parquet"), scratch)
    want = (ingest_commands(t.commands).groupBy(F.window("ts", "1 minute").alias("w"), "kind")
            .count().select("w.start", "w.end", "kind", "count"))
    assert _sorted(got) == _sorted(want)
