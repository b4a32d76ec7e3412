"""gavel: auction-campaign and store-site analytics on Spark DataFrames.

The library turns the call log of a retail auction service and the sales
tables of the shop into answers: which products may be auctioned and at what
price, which listing, bid and cancel calls are accepted and in what order,
who wins, how the bidding went, and which cities suit new physical stores.

Everything is expressed as DataFrame transformations so Catalyst can prune,
push down and plan the joins; the only Python in the hot path are the two
ordered folds in :mod:`gavel.operators.fold`, which Spark partitions by
product or auction and streams through Arrow batches.
"""

__all__ = ["session", "schemas"]
