"""Loading the auction tables so that every declared key and check holds.

An auction refers to its winning bid, and a bid to its auction, which need not
be the same one. A broken row therefore takes others with it, which take
others again. Every auction names one winning bid at most, so the auctions
form chains, and each round doubles how far along its chain an auction looks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.audit import STATUSES
from gavel.session import materialize


def sound_chains(nodes: DataFrame) -> DataFrame:
    """node and sound: whether a node and all that ``next`` leads to, step by step, are sound.

    ``nodes`` has node (unique), next (NULL at the end of a chain) and sound. A
    next that is no node is not sound; a chain that leads back into itself is,
    if all of its nodes are. A chain of n nodes takes log2(n) rounds.
    """
    nodes = materialize(nodes)
    for _ in range(nodes.where("next is not null").count().bit_length()):
        ahead = nodes.select(F.col("node").alias("next"), F.col("sound").alias("_sound"), F.col("next").alias("_next"))
        moved = (nodes.where("next is not null").join(ahead, "next", "left")
                 .select("node", F.col("_next").alias("next"), (F.col("sound") & F.coalesce("_sound", F.lit(False))).alias("sound")))
        nodes = materialize(nodes.where("next is null").select("node", "next", "sound").unionByName(moved))
        if nodes.where("next is not null and sound").isEmpty():
            break
    return nodes.select("node", "sound")


def check_state(auctions: DataFrame, bids: DataFrame, threshold: DataFrame, products: DataFrame,
                customer_accounts: DataFrame) -> dict[str, DataFrame]:
    """The largest part of the tables in which all rules hold together, and the rest.

    Returns ``auctions``, ``bids`` and ``threshold`` with the rows that keep the
    rules; ``rejected_auctions``, ``rejected_bids`` and ``rejected_threshold``
    with the others and their ``reason``: 'value' for a wrong status or ratio of
    their own, else 'reference'; and ``outcome``, one row per row of the three
    tables. Repeated rows count once.
    """
    products = products.select("product_id", F.lit(True).alias("_product")).distinct()
    customers = customer_accounts.select("customer_id", F.lit(True).alias("_customer")).distinct()
    placed = bids.dropDuplicates(["bid_id"]).join(customers, "customer_id", "left")
    winners = placed.where("_customer").select(F.col("bid_id").alias("winner_bid"), F.col("auction_id").alias("_next"))
    once = auctions.dropDuplicates(["auction_id"])
    # Auctions without a winner stay out of the join by it, where they would all meet in one task.
    won = once.where("winner_bid is not null").join(winners, "winner_bid").select("auction_id", "_next")
    listed = materialize(once.join(products, "product_id", "left").join(won, "auction_id", "left")
                         .withColumn("_valid", F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))))
    refers = ((F.col("product_id").isNull() | F.col("_product").isNotNull())
              & (F.col("winner_bid").isNull() | F.col("_next").isNotNull()))
    chains = sound_chains(listed.select(F.col("auction_id").alias("node"), F.when(
        F.col("_next") != F.col("auction_id"), F.col("_next")).alias("next"), (F.col("_valid") & refers).alias("sound")))
    loaded = chains.select(F.col("node").alias("auction_id"), F.col("sound").alias("_loaded"))

    def reason(valid):
        return F.when(~F.col("_loaded"), F.when(valid, "reference").otherwise("value")).alias("reason")

    ratio = F.coalesce((F.col("max_price_ratio") > 0) & (F.col("max_price_ratio") <= 1), F.lit(False))
    judged = {
        "auctions": listed.join(loaded, "auction_id").select(*auctions.columns, reason(F.col("_valid"))),
        "bids": placed.join(loaded, "auction_id", "left")
        .withColumn("_loaded", F.coalesce(F.col("_loaded") & F.col("_customer"), F.lit(False)))
        .select(*bids.columns, reason(F.lit(True))),
        "threshold": threshold.dropDuplicates(["threshold_id"]).withColumn("_loaded", ratio)
        .select(*threshold.columns, reason(F.lit(False))),
    }
    found, outcome = {}, None
    for name, rows in judged.items():
        rows = materialize(rows)
        found[name] = rows.where("reason is null").drop("reason")
        found[f"rejected_{name}"] = rows.where("reason is not null")
        part = rows.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).cast("bigint").alias("row_id"),
                           F.col("reason").isNull().alias("loaded"), "reason")
        outcome = part if outcome is None else outcome.unionByName(part)
    return found | {"outcome": outcome}
