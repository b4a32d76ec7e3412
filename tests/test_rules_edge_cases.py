"""Hand-built edge cases of the bid, listing and site rules."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from gavel.functions.rules import Rules, campaign_config, default_config
from gavel.operators.bidding import run_bid_fold
from gavel.operators.listing import opening_price_expr
from gavel.operators.sales import select_store_sites

RULES = Rules(D("0.0500"), 1.0, 1699833600000000, 1701043199000000)
FOLD_SCHEMA = ("akey bigint, seq bigint, ts timestamp, customer_id bigint, amount decimal(19,4), "
               "init_price decimal(19,4), cap_price decimal(19,4), start_high decimal(19,4)")


def _fold(spark, rows, accept_first_explicit=False):
    t0 = dt.datetime(2023, 11, 14)
    data = [(1, i, t0 + dt.timedelta(minutes=i), 7, amt, init, cap, None)
            for i, (amt, init, cap) in enumerate(rows)]
    df = spark.createDataFrame(data, FOLD_SCHEMA)
    out = run_bid_fold(df, RULES, accept_first_explicit).orderBy("seq").collect()
    return [(r["verdict"], r["bid_amount"]) for r in out]


def test_acceptance_is_not_a_running_max(spark):
    # Opening 10.00, cap 20.00: automatic, 10.03, 10.06, automatic.
    rows = [(None, D("10"), D("20")), (D("10.03"), D("10"), D("20")),
            (D("10.06"), D("10"), D("20")), (None, D("10"), D("20"))]
    assert _fold(spark, rows) == [("ACCEPTED", D("10")), ("BID_TOO_LOW", D("10.03")),
                                  ("ACCEPTED", D("10.06")), ("ACCEPTED", D("10.11"))]


def test_cap_is_inclusive(spark):
    # Opening 121.44, cap 121.49: three automatic bids.
    rows = [(None, D("121.44"), D("121.49"))] * 3
    assert _fold(spark, rows) == [("ACCEPTED", D("121.44")), ("ACCEPTED", D("121.49")),
                                  ("ABOVE_CAP", D("121.54"))]


def test_first_explicit_bid(spark):
    for amount, strict, lenient in [(D("40"), "BID_TOO_LOW", "BID_TOO_LOW"),
                                    (D("60"), "FIRST_EXPLICIT_DROPPED", "ACCEPTED"),
                                    (D("500"), "FIRST_EXPLICIT_DROPPED", "ABOVE_CAP")]:
        row = [(amount, D("50.62"), D("101.24"))]
        assert _fold(spark, row)[0][0] == strict
        assert _fold(spark, row, accept_first_explicit=True)[0][0] == lenient


def test_null_cap_rejects_nothing(spark):
    assert _fold(spark, [(None, D("5"), None)]) == [("ACCEPTED", D("5"))]


def test_opening_price_corrections(spark):
    df = spark.createDataFrame(
        [(None, D("0"), D("0")), (D("1"), D("0"), D("0")), (D("10"), D("75"), D("60")),
         (None, D("75"), D("60")), (D("150"), D("60.745"), D("121.49"))],
        "amount decimal(19,4), floor decimal(19,4), cap decimal(19,4)")
    got = [r[0] for r in df.select(opening_price_expr(F.col("amount"), F.col("floor"),
                                                      F.col("cap"), RULES)).collect()]
    assert got == [D("0"), D("-0.05"), D("59.95"), D("75"), D("121.44")]


def test_config_prefers_largest_id_and_default_when_empty(spark):
    rows = spark.createDataFrame(
        [(1, D("0.05"), 1.0, dt.datetime(2023, 11, 13), dt.datetime(2023, 11, 26, 23, 59, 59)),
         (4, D("0.10"), 0.9, dt.datetime(2023, 11, 13), dt.datetime(2023, 11, 26, 23, 59, 59))],
        "threshold_id bigint, min_increase decimal(19,4), max_price_ratio double, "
        "min_start_date timestamp, max_expire_date timestamp")
    assert campaign_config(rows).first()["threshold_id"] == 4
    empty = rows.limit(0)
    assert campaign_config(empty).first()["is_default"] is True
    with_default = rows.unionByName(default_config(spark).drop("is_default"))
    assert campaign_config(with_default).first()["threshold_id"] == 4


def test_null_city_among_top_stores_empties_sites(spark):
    margins = spark.createDataFrame([("A", D("5")), ("B", D("3")), (None, D("9"))],
                                    "city string, total_gross_margin decimal(19,4)")
    top = spark.createDataFrame([("B",)], "city string")
    assert [r["city"] for r in select_store_sites(margins, top).collect()] == ["A"]
    top_null = spark.createDataFrame([("B",), (None,)], "city string")
    assert select_store_sites(margins, top_null).count() == 0
