"""Catalogue: stock at the auction location, eligibility and price bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.money import money, ratio_decimal
from gavel.functions.rules import Rules

AUCTION_LOCATION = 6   # the stock location that supplies the auctions


def stock_on_hand(products: DataFrame, inventory: DataFrame,
                  location_id: int = AUCTION_LOCATION) -> DataFrame:
    """Units of every product at ``location_id``; 0 when it holds none."""
    held = (inventory.where(F.col("location_id") == location_id)
            .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("_held")))
    return (products.select("product_id").join(held, "product_id", "left")
            .select("product_id", F.coalesce("_held", F.lit(0)).cast("bigint").alias("stock")))


def eligible_products(products: DataFrame, inventory: DataFrame,
                      location_id: int = AUCTION_LOCATION) -> DataFrame:
    """Products on sale, not discontinued and in stock at the auction location."""
    held = (inventory.where(F.col("location_id") == location_id)
            .groupBy("product_id").agg(F.sum("quantity").alias("_held"))
            .where(F.col("_held") > 0))
    return (products.where(F.col("sell_end_date").isNull() & F.col("discontinued_date").isNull())
            .join(held, "product_id", "left_semi")
            .select("product_id", "list_price", "make_flag"))


def floor_price(list_price, make_flag):
    """Opening floor: 75 % of list price when bought in, else 50 % (NULL flag too)."""
    factor = F.when(make_flag == F.lit(False), F.lit(0.75).cast("decimal(3,2)")) \
        .otherwise(F.lit(0.5).cast("decimal(3,2)"))
    return money(list_price * factor)


def cap_price(list_price, rules: Rules):
    """Highest allowed bid: list price times the configured ratio."""
    return money(list_price * ratio_decimal(rules.ratio_col))


def price_bounds(products: DataFrame, rules: Rules) -> DataFrame:
    """Floor and cap of every product under the configuration."""
    return products.select("product_id",
                           floor_price(F.col("list_price"), F.col("make_flag")).alias("floor_price"),
                           cap_price(F.col("list_price"), rules).alias("cap_price"))


def stock_by_location(inventory: DataFrame) -> DataFrame:
    """Stock overview per location: products in stock, units and rows with no units."""
    return (inventory.groupBy("location_id")
            .agg(F.countDistinct(F.when(F.col("quantity") > 0, F.col("product_id"))).alias("products_in_stock"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.count(F.when(F.col("quantity") == 0, F.lit(1))).alias("empty_rows")))


def eligible_not_listed(products: DataFrame, inventory: DataFrame, auctions: DataFrame,
                        location_id: int = AUCTION_LOCATION) -> DataFrame:
    """Eligible products with no auction whose status is exactly 'Active'."""
    once = auctions.dropDuplicates(["auction_id"]).where(F.col("product_id").isNotNull())
    per_product = once.groupBy("product_id").agg(
        F.max(F.col("status") == "Active").alias("_open"),
        F.count(F.when(F.col("status") != "Active", F.lit(1))).alias("past_auctions"))
    stock = stock_on_hand(products, inventory, location_id)
    return (eligible_products(products, inventory, location_id)
            .join(per_product, "product_id", "left")
            .where(F.coalesce("_open", F.lit(False)) == F.lit(False))
            .join(stock, "product_id")
            .select("product_id", "list_price", "stock",
                    F.coalesce("past_auctions", F.lit(0)).cast("bigint").alias("past_auctions")))
