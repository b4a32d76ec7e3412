"""Sales orders for the auctions that customers won."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.ordered import number_in_order
from gavel.plans.replay import closing_rows
from gavel.schemas import MONEY, TABLES
from gavel.session import materialize

# An order in process, at list conditions.
IN_PROCESS, NO_OFFER = 1, 1


def _as_table(rows: DataFrame, name: str, values: dict) -> DataFrame:
    """``rows`` with all columns of a table, in its order; those neither in ``rows`` nor in ``values`` are NULL."""
    columns = [c.strip().split(" ") for c in TABLES[name].replace("decimal(19,4)", "money").split(",")]
    return rows.select(*(F.lit(values[c]).cast(kind.replace("money", MONEY)).alias(c) if c in values
                         else (F.col(c) if c in rows.columns else F.lit(None)).cast(kind.replace("money", MONEY)).alias(c)
                         for c, kind in columns))


def bill_winners(auctions: DataFrame, bids: DataFrame, order_headers: DataFrame, order_details: DataFrame,
                 customer_accounts: DataFrame, billed: DataFrame | None = None, days_to_pay: int = 14) -> dict[str, DataFrame]:
    """Orders for all won auctions that ``billed`` does not list yet.

    What a customer won in one sweep is one order. Returns ``billed`` (one row
    per newly billed auction) and the rows to append to ``order_headers`` and
    ``order_details``; new ids follow the largest in use. Prices are the
    winning bids, free of tax and freight.
    """
    won = closing_rows(auctions, bids).where(F.col("winner_bid").isNotNull()).select(
        "auction_id", F.col("closed_at").alias("order_date"), F.col("winner_customer_id").alias("customer_id"), "product_id",
        F.col("winning_amount").alias("unit_price"))
    if billed is not None:
        won = won.join(billed.select("auction_id"), "auction_id", "left_anti")
    last_order, last_line = (order_headers.agg(F.max("order_id").alias("o"), F.lit(0).alias("d"))
                             .union(order_details.agg(F.max("order_id"), F.max("order_detail_id")))
                             .agg(F.coalesce(F.max("o"), F.lit(0)), F.coalesce(F.max("d"), F.lit(0))).first())
    totals = won.groupBy("order_date", "customer_id").agg(F.sum("unit_price").cast(MONEY).alias("sub_total"))
    orders = materialize(number_in_order(totals, ["order_date", "customer_id"], "order_id", after=last_order))
    lines = materialize(number_in_order(won.join(orders, ["order_date", "customer_id"]), ["order_id", "auction_id"],
                                        "order_detail_id", after=last_line))
    territories = customer_accounts.select("customer_id", "territory_id")
    headers = (orders.join(territories, "customer_id", "left")
               .withColumns({"due_date": F.col("order_date") + F.expr(f"interval {int(days_to_pay)} days"),
                             "total_due": F.col("sub_total"), "modified_date": F.col("order_date")}))
    return {
        "billed": lines.select("auction_id", "order_id", "order_detail_id", "order_date", "customer_id", "product_id",
                               "unit_price", "sub_total"),
        "order_headers": _as_table(headers, "order_headers", {"revision_number": 1, "status": IN_PROCESS,
                                                              "online_order_flag": True, "tax_amt": 0, "freight": 0}),
        "order_details": _as_table(lines.withColumn("modified_date", F.col("order_date")), "order_details",
                                   {"order_qty": 1, "special_offer_id": NO_OFFER, "unit_price_discount": 0}),
    }
