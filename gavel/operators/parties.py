"""Accounts that belong together, and auctions in which they bid against each other.

Accounts of one party share a person, a store, or an address of either, in
chains of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.auction_stats import previous_bids
from gavel.session import materialize


def connected_nodes(links: DataFrame) -> DataFrame:
    """node and root for every node of ``links`` (a, b): equal roots for all that links connect.

    Every node starts as its own root. In each round it offers the smallest
    root among its neighbours to itself and to its root, then takes over the
    root of its root, so a chain of n nodes needs about log n rounds. Offers
    are minima, which are summed up before they move, so a node with very many
    neighbours does no harm.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    roots = both.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    while True:
        roots = materialize(roots)
        of_neighbour = roots.select(F.col("node").alias("b"), F.col("root").alias("offer"))
        lowest = both.join(of_neighbour, "b").groupBy("a").agg(F.min("offer").alias("offer"))
        offered = roots.join(lowest, F.col("node") == F.col("a")).select("node", "root", "offer")
        offers = offered.select("node", "offer").union(offered.select("root", "offer")).groupBy("node").agg(
            F.min("offer").alias("offer"))
        hung = materialize(roots.join(offers, "node").select("node", "root", F.least("root", "offer").alias("next")))
        above = hung.select(F.col("node").alias("next"), F.col("next").alias("top"))
        moved = materialize(hung.join(above, "next").select("node", "root", "top"))
        if moved.where("root <> top").isEmpty():
            return moved.select("node", "root")
        roots = moved.select("node", F.col("top").alias("root"))


def account_parties(customer_accounts: DataFrame, entity_addresses: DataFrame) -> DataFrame:
    """The party of every account: the smallest customer_id among all that are linked to it."""
    def node(kind: int, column: str):
        # Accounts, entities and addresses are numbered apart.
        return F.col(column) * 3 + kind

    entities = customer_accounts.select("customer_id", F.explode(F.array("person_id", "store_id")).alias("entity"))
    links = (entities.where("entity is not null").select(node(0, "customer_id").alias("a"), node(1, "entity").alias("b"))
             .union(entity_addresses.select(node(1, "business_entity_id"), node(2, "address_id"))))
    accounts = customer_accounts.select("customer_id", node(0, "customer_id").alias("node"))
    found = accounts.join(connected_nodes(links), "node", "left").select("customer_id", F.coalesce("root", "node").alias("root"))
    lowest = found.groupBy("root").agg(F.min("customer_id").alias("party_id"))
    return found.join(lowest, "root").select("customer_id", "party_id")


def linked_account_bidding(auctions: DataFrame, bids: DataFrame, customer_accounts: DataFrame,
                           entity_addresses: DataFrame) -> DataFrame:
    """Parties of which several accounts bid on one auction.

    ``raises`` counts the bids that directly follow one of another account of
    the party. Bidders without an account belong to no party.
    """
    parties = materialize(account_parties(customer_accounts, entity_addresses))
    placed = previous_bids(bids.dropDuplicates(["bid_id"])).select("bid_id", "auction_id", "customer_id",
                                                                   F.col("_prev.customer_id").alias("previous"))
    before = parties.select(F.col("customer_id").alias("previous"), F.col("party_id").alias("previous_party"))
    winners = auctions.dropDuplicates(["auction_id"]).select("auction_id", "winner_bid")
    raised = (F.col("previous_party") == F.col("party_id")) & (F.col("previous") != F.col("customer_id"))
    return (placed.join(parties, "customer_id").join(before, "previous", "left").join(winners, "auction_id", "left")
            .groupBy("auction_id", "party_id", "customer_id")
            .agg(F.count(F.lit(1)).alias("bids"), F.count_if(raised).alias("raises"),
                 F.coalesce(F.max(F.col("winner_bid") == F.col("bid_id")), F.lit(False)).alias("won"))
            .groupBy("auction_id", "party_id")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("bids").alias("bids"), F.sum("raises").alias("raises"),
                 F.max("won").alias("won"))
            .where("customers > 1"))
