"""Products that are listed very often, and customers who bid, ask and buy very often."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gavel.functions.rules import default_config, load_rules
from gavel.plans.replay import NEG_INF, POS_INF, _by_slot, _with_auction_id, place_calls, replay_bid_history
from gavel.schemas import CLEAN_COMMANDS, TABLES

MINUTE = 60_000_000


def test_a_bid_meets_few_auctions_of_a_product_listed_very_often(spark):
    # Made up: product 1 has 2,000 auctions in a row, product 2 a single one that never ends.
    often = spark.range(2000).select(
        F.lit(1).cast("bigint").alias("product_id"), (F.col("id") * 10 * MINUTE).alias("open_us"), "id",
        ((F.col("id") + 1) * 10 * MINUTE).alias("end_us"))
    once = spark.range(1).select(F.lit(2).cast("bigint").alias("product_id"), F.lit(NEG_INF).alias("open_us"),
                                 (F.col("id") + 2000).alias("id"), F.lit(POS_INF).alias("end_us"))
    auctions = often.unionByName(once).withColumns({"open_seq": F.lit(NEG_INF), "end_seq": F.lit(NEG_INF)})
    by_slot, widths, slot = _by_slot(auctions)
    assert by_slot.groupBy("product_id", "slot").count().agg(F.max("count")).first()[0] <= 3
    assert by_slot.count() <= 3 * 2000 + 32
    # Only bids on such products need to look up how long their slots are.
    assert [r["product_id"] for r in widths.where("busy").collect()] == [1]

    bids = (spark.range(4000).select((F.col("id") % 2 + 1).alias("product_id"), (F.col("id") * 5 * MINUTE + 7).alias("ts_us"))
            .join(widths, "product_id").withColumn("slot", slot(F.col("ts_us"))))
    met = bids.join(by_slot.drop("open_seq", "end_seq"), ["product_id", "slot"]).where("ts_us > open_us and ts_us < end_us")
    # Every bid finds its auction, and no other.
    assert met.count() == 4000
    assert met.where("id <> if(product_id = 2, 2000, ts_us div (10 * 60000000))").isEmpty()


def test_refused_calls_do_not_meet_in_one_task(spark):
    # Made up: of 1,000 calls in 4 parts, one in ten has an auction.
    calls = spark.range(0, 1000, 1, 4).selectExpr("id seq", "if(id % 10 = 0, id, null) akey")
    found = _with_auction_id(calls, spark.range(0, 1000, 10).selectExpr("id akey", "id + 7 auction_id"))
    assert found.count() == 1000 and found.where("auction_id <=> akey + 7").count() == 1000
    by_task = found.where("akey is null").groupBy(F.spark_partition_id()).count().collect()
    assert sorted(r["count"] for r in by_task) == [225] * 4


def test_readers_of_placed_bids_decode_only_what_they_use(spark):
    # Made up: product 1 is listed on the first day, then customer 5 bids on it and on product 2, and customer 6 is unknown.
    def rows(schema, *found):
        names = [c.strip().split(" ")[0] for c in schema.replace("decimal(19,4)", "money").split(",")]
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in found], schema)

    def at(day):
        return dt.datetime(2023, 11, day, 12, tzinfo=dt.UTC)

    calls = rows(CLEAN_COMMANDS, dict(seq=1, ts=at(14), kind="add", product_id=1),
                 *(dict(seq=s, ts=at(15), kind="bid", product_id=p, customer_id=c) for s, p, c in ((2, 1, 5), (3, 2, 5), (4, 1, 6))))
    products = rows(TABLES["products"], *(dict(product_id=p, list_price=Decimal(10)) for p in (1, 2)))
    stock = rows(TABLES["inventory"], *(dict(product_id=p, location_id=6, quantity=1) for p in (1, 2)))
    placed = place_calls(calls, products, stock, rows(TABLES["customer_accounts"], dict(customer_id=5)),
                         load_rules(default_config(spark).drop("is_default"))).bids
    assert {tuple(r) for r in placed.select("seq", "akey", "screen").collect()} == {
        (2, 1, "PASS"), (3, None, "AUCTION_UNAVAILABLE"), (4, 1, "UNKNOWN_CUSTOMER")}
    plan = placed.select("screen")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<screen:string>" in plan


def test_history_of_a_busy_customer_is_answered_by_many_tasks(spark):
    # Made up: customer 5 placed 20,000 bids, one a minute, and asks 40 times for half of them.
    bids = spark.range(20000).select(
        (F.col("id") + 1).alias("bid_id"), F.lit(5).cast("bigint").alias("customer_id"), F.lit(1).cast("bigint").alias("auction_id"),
        F.lit(1).cast("decimal(19,4)").alias("bid_amount"), F.timestamp_micros(F.col("id") * MINUTE).alias("bid_date"),
        (F.col("id") + 1).alias("seq"))
    intervals = spark.range(1).select(
        F.lit(1).cast("bigint").alias("auction_id"), F.lit(9).cast("bigint").alias("product_id"),
        *(F.lit(v).alias(c) for c, v in {"open_us": NEG_INF, "open_seq": NEG_INF, "end_us": POS_INF, "end_seq": POS_INF}.items()))
    calls = spark.range(40).select(
        (F.col("id") + 100_000).alias("seq"), F.timestamp_micros(F.lit(20_000 * MINUTE)).alias("ts"),
        F.lit(5).cast("bigint").alias("customer_id"), F.timestamp_micros(F.col("id") * MINUTE).alias("start_time"),
        F.timestamp_micros((F.col("id") + 9999) * MINUTE).alias("end_time"), F.lit(True).alias("active"))
    answers = replay_bid_history(calls, bids, intervals)
    assert {(r["seq"] - 100_000, r["n"], r["lo"]) for r in answers.groupBy("seq").agg(
        F.count("*").alias("n"), F.min("bid_id").alias("lo")).collect()} == {(i, 10_000, i + 1) for i in range(40)}
    by_task = [r["count"] for r in answers.groupBy(F.spark_partition_id()).count().collect()]
    assert len(by_task) > 1 and max(by_task) < 0.9 * sum(by_task)
