"""Sales analytics and store site selection.

Site choice ranks US cities by the gross margin of person customers over the
last year of orders, and keeps away from the cities of the top store
customers. Sales rows fan out to every address row of the customer's person
or store, so the same order counts once per matching address row.

For scale, fact rows are aggregated down to one row per customer (or store)
before they meet the address fan-out: the big order-line join feeds a partial
aggregation, and only the much smaller per-customer totals are joined to the
addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.money import money
from gavel.functions.ordered import running_sum_before
from gavel.schemas import MONEY
from gavel.session import materialize
from gavel.sources.orders import dedupe_order_lines

SALE_STATUSES = (1, 2, 5)      # in process, approved, shipped
STORE_STATUSES = (2, 5)        # approved, shipped


def latest_order_micros(order_headers: DataFrame) -> int:
    """The latest order date of all orders, before any filter, in epoch microseconds."""
    return order_headers.agg(F.unix_micros(F.max("order_date"))).first()[0]


def entity_places(entity_addresses: DataFrame, addresses: DataFrame,
                  state_provinces: DataFrame, country: str | None = "US") -> DataFrame:
    """Every entity-address row with its city, state and country.

    With ``country`` set only addresses in that country (exact code) remain;
    with None every address whose state is known remains.
    """
    states = state_provinces.select("state_province_id", "country_region_code")
    if country is not None:
        states = states.where(F.col("country_region_code") == country)
    return (entity_addresses.select(F.col("business_entity_id").alias("entity_id"), "address_id")
            .join(addresses.select("address_id", "city", "state_province_id"), "address_id")
            .join(states, "state_province_id"))


def person_margins(order_headers: DataFrame, order_details: DataFrame, products: DataFrame,
                   customer_accounts: DataFrame, since_us: int | None,
                   by_month: bool = False) -> DataFrame:
    """Margin of each person customer's order lines, pre-aggregated per customer.

    Lines are deduplicated, orders have status 1, 2 or 5 (and order_date on or
    after ``since_us`` when given) and products must be on sale. Returns
    ``entity_id`` (the person), ``lines``, ``margin`` and, with ``by_month``,
    ``month``.
    """
    orders = order_headers.where(F.col("status").isin(*SALE_STATUSES))
    if since_us is not None:
        orders = orders.where(F.col("order_date") >= F.timestamp_micros(F.lit(since_us)))
    orders = orders.select("order_id", "customer_id",
                           F.trunc("order_date", "month").alias("month"))
    on_sale = products.where(F.col("sell_end_date").isNull()).select("product_id", "standard_cost")
    # The orders cut the lines before repeats are removed, in the same partitions.
    lines = (order_details.select("order_id", "order_detail_id", "product_id", "unit_price")
             .join(orders, "order_id").dropDuplicates(["order_id", "order_detail_id"])
             .join(on_sale, "product_id").withColumn("m", F.col("unit_price") - F.col("standard_cost")))
    persons = (customer_accounts.where(F.col("person_id").isNotNull())
               .select("customer_id", F.col("person_id").alias("entity_id")))
    keys = ["customer_id", "month"] if by_month else ["customer_id"]
    per_customer = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.sum("m").alias("margin"))
    return per_customer.join(persons, "customer_id")


def city_margins(order_headers, order_details, products, customer_accounts, entity_addresses,
                 addresses, state_provinces, years: int = 1, country: str = "US") -> DataFrame:
    """Gross margin per city of person customers over the last ``years`` of orders."""
    anchor = latest_order_micros(order_headers)
    since = (F.timestamp_micros(F.lit(anchor)) - F.make_interval(F.lit(years)))
    since_us = order_headers.sparkSession.range(1).select(F.unix_micros(since)).first()[0]
    margins = person_margins(order_headers, order_details, products, customer_accounts, since_us)
    places = entity_places(entity_addresses, addresses, state_provinces, country)
    return (margins.join(places, "entity_id")
            .groupBy("city").agg(F.sum("margin").cast(MONEY).alias("total_gross_margin")))


def store_sales(order_headers: DataFrame, customer_accounts: DataFrame) -> DataFrame:
    """Sales and orders per store over all time (orders with status 2 or 5)."""
    stores = (customer_accounts.where(F.col("store_id").isNotNull())
              .select("customer_id", "store_id"))
    return (order_headers.where(F.col("status").isin(*STORE_STATUSES))
            .select("customer_id", "order_id", "sub_total")
            .join(stores, "customer_id")
            .groupBy("store_id").agg(F.sum("sub_total").alias("sales"),
                                     F.count(F.lit(1)).alias("orders")))


def store_city_rows(order_headers, customer_accounts, entity_addresses, addresses,
                    state_provinces, country: str = "US") -> DataFrame:
    """(store_id, city) with the store's sales, orders and matching address rows."""
    places = entity_places(entity_addresses, addresses, state_provinces, country)
    return (store_sales(order_headers, customer_accounts)
            .join(places.withColumnRenamed("entity_id", "store_id"), "store_id")
            .groupBy("store_id", "city")
            .agg(F.count(F.lit(1)).alias("address_rows"), F.max("sales").alias("sales"),
                 F.max("orders").alias("orders")))


def top_store_pairs(order_headers, customer_accounts, entity_addresses, addresses,
                    state_provinces, n: int = 30, country: str = "US") -> DataFrame:
    """The ``n`` (store, city) pairs with the largest sales to store customers."""
    pairs = (store_city_rows(order_headers, customer_accounts, entity_addresses, addresses,
                             state_provinces, country)
             .select("store_id", "city",
                     (F.col("sales") * F.col("address_rows")).cast(MONEY).alias("store_sales")))
    order = [F.col("store_sales").desc(), F.col("store_id").asc(), F.col("city").asc_nulls_first()]
    top = pairs.orderBy(*order).limit(n)
    # At most n rows remain, so ranking them in one partition is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "store_id", "city", "store_sales")


def select_store_sites(margins: DataFrame, top_pairs: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` cities with the largest margin that hold none of the top store pairs.

    Exclusion follows SQL ``NOT IN``: a NULL among the excluded cities empties
    the result and a NULL city is never kept. The excluded side has at most
    ``n`` rows, so it is planned as a broadcast null-aware anti join.
    """
    spark = margins.sparkSession
    kept = spark.sql("SELECT city, total_gross_margin FROM {m} "
                     "WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM {t})", m=margins, t=top_pairs)
    order = [F.col("total_gross_margin").desc_nulls_last(), F.col("city").asc()]
    return (kept.orderBy(*order).limit(k)
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "city", "total_gross_margin"))


def store_city_sales(order_headers, customer_accounts, entity_addresses, addresses,
                     state_provinces, country: str = "US") -> DataFrame:
    """Per city: stores behind the sales, distinct orders and summed sub totals."""
    rows = store_city_rows(order_headers, customer_accounts, entity_addresses, addresses,
                           state_provinces, country)
    return (rows.groupBy("city")
            .agg(F.count(F.lit(1)).alias("stores"),
                 F.sum("orders").cast("bigint").alias("orders"),
                 F.sum(F.col("sales") * F.col("address_rows")).cast(MONEY).alias("store_sales")))


def city_margin_by_month(order_headers, order_details, products, customer_accounts,
                         entity_addresses, addresses, state_provinces,
                         country: str = "US") -> DataFrame:
    """Monthly margin per city of person customers over the whole order history."""
    margins = person_margins(order_headers, order_details, products, customer_accounts, None,
                             by_month=True)
    places = entity_places(entity_addresses, addresses, state_provinces, country)
    return (margins.join(places, "entity_id")
            .groupBy("month", "city")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("margin").cast(MONEY).alias("margin")))


def margin_rollup(order_headers, order_details, products, customer_accounts, entity_addresses,
                  addresses, state_provinces, years: int = 1) -> DataFrame:
    """Last-year margin rolled up by country, state and city, with a grand total."""
    anchor = latest_order_micros(order_headers)
    since = F.timestamp_micros(F.lit(anchor)) - F.make_interval(F.lit(years))
    since_us = order_headers.sparkSession.range(1).select(F.unix_micros(since)).first()[0]
    margins = person_margins(order_headers, order_details, products, customer_accounts, since_us)
    places = entity_places(entity_addresses, addresses, state_provinces, None)
    rolled = (margins.join(places, "entity_id")
              .rollup("country_region_code", "state_province_id", "city")
              .agg(F.sum("lines").cast("bigint").alias("lines"),
                   F.sum("margin").cast(MONEY).alias("margin"),
                   F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "state")
             .when(F.col("_g") == 3, "country").otherwise("all"))
    return rolled.select(level.alias("level"), "country_region_code", "state_province_id",
                         "city", "lines", "margin")


def product_margins(order_headers, order_details, products) -> DataFrame:
    """Per product: lines, units, summed per-unit margin and discounted revenue."""
    orders = order_headers.where(F.col("status").isin(*SALE_STATUSES)).select("order_id")
    lines = dedupe_order_lines(order_details).join(orders, "order_id")
    gross = (F.col("unit_price") * F.col("order_qty").cast("decimal(9,0)")).cast("decimal(28,4)")
    net = gross * (F.lit(1) - F.col("unit_price_discount")).cast("decimal(9,4)")
    return (lines.join(products.select("product_id", "standard_cost"), "product_id")
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("order_qty").cast("bigint").alias("units"),
                 F.sum(F.col("unit_price") - F.col("standard_cost")).cast(MONEY).alias("unit_margin"),
                 money(F.sum(net)).alias("revenue")))


def customer_cities(customer_accounts, entity_addresses, addresses, state_provinces) -> DataFrame:
    """Every distinct address reached through a customer's person or store."""
    roles = (customer_accounts.where(F.col("person_id").isNotNull())
             .select("customer_id", F.lit("person").alias("role"), F.col("person_id").alias("entity_id"))
             .unionByName(customer_accounts.where(F.col("store_id").isNotNull())
                          .select("customer_id", F.lit("store").alias("role"),
                                  F.col("store_id").alias("entity_id"))))
    links = (entity_addresses.select(F.col("business_entity_id").alias("entity_id"), "address_id")
             .distinct())
    states = state_provinces.select("state_province_id", "country_region_code")
    return (roles.join(links, "entity_id")
            .join(addresses.select("address_id", "city", "state_province_id"), "address_id")
            .join(states, "state_province_id", "left")
            .select("customer_id", "role", "address_id", "city", "state_province_id",
                    "country_region_code")
            .distinct())


def namesake_cities(addresses: DataFrame) -> DataFrame:
    """City texts found in more than one state."""
    return (addresses.where(F.col("city").isNotNull())
            .groupBy("city")
            .agg(F.countDistinct("state_province_id").alias("states"),
                 F.count(F.lit(1)).alias("addresses"))
            .where(F.col("states") > 1))


def city_name_variants(addresses: DataFrame) -> DataFrame:
    """City spellings equal after NFC, trimming and lower-casing, yet different as text.

    Only the distinct city texts pass through the (vectorised) normaliser.
    """
    from gavel.functions.text import normal_city

    counts = (addresses.where(F.col("city").isNotNull())
              .groupBy("city").agg(F.count(F.lit(1)).alias("n")))
    return (counts.withColumn("normal_city", normal_city(F.col("city")))
            .groupBy("normal_city")
            .agg(F.array_sort(F.collect_list("city")).alias("variants"),
                 F.sum("n").cast("bigint").alias("addresses"))
            .where(F.size("variants") > 1))


def unify_city_names(addresses: DataFrame) -> DataFrame:
    """Add ``clean_city``: the spelling that most addresses of the same city have.

    Addresses are of the same city if they have the same state and their city
    texts are equal after NFC, trimming and lower-casing. On equal numbers the
    first spelling by code point is taken. A NULL city stays NULL.
    """
    from gavel.functions.text import clean_spelling, normal_city

    # One row per state and exact text, so a city with very many addresses does no harm.
    counts = materialize(addresses.where(F.col("city").isNotNull()).groupBy("state_province_id", "city")
                         .agg(F.count(F.lit(1)).alias("n"))
                         .select("state_province_id", "city", "n", clean_spelling("city").alias("spelling"),
                                 normal_city("city").alias("normal")))
    best = (counts.groupBy("state_province_id", "normal", "spelling").agg(F.sum("n").alias("n"))
            .groupBy("state_province_id", "normal").agg(F.min(F.struct(-F.col("n"), "spelling")).alias("_best"))
            .select("state_province_id", "normal", F.col("_best.spelling").alias("clean_city")))
    agreed = counts.join(best, ["state_province_id", "normal"]).select("state_province_id", "city", "clean_city")
    return addresses.join(agreed, ["state_province_id", "city"], "left").select(*addresses.columns, "clean_city")


def approx_distinct_customers_by_city(customer_accounts, entity_addresses, addresses,
                                      state_provinces, country: str = "US",
                                      rsd: float = 0.01) -> DataFrame:
    """Links and an estimate (HyperLogLog++) of distinct person customers per city."""
    persons = (customer_accounts.where(F.col("person_id").isNotNull())
               .select("customer_id", F.col("person_id").alias("entity_id")))
    places = entity_places(entity_addresses, addresses, state_provinces, country)
    return (persons.join(places, "entity_id")
            .groupBy("city")
            .agg(F.count(F.lit(1)).alias("links"),
                 F.approx_count_distinct("customer_id", rsd).alias("approx_customers")))


def sales_integrity(order_headers, order_details, products, customer_accounts,
                    entity_addresses, addresses, state_provinces) -> DataFrame:
    """Broken links across the sales tables, one row per finding and value."""
    def anti(left, lcol, right, rcol, table, finding):
        keys = right.select(F.col(rcol).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        vals = left.select(F.col(lcol).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        return (vals.join(keys, "_k", "left_anti")
                .select(F.lit(table).alias("table_name"), F.lit(finding).alias("finding"),
                        F.col("_k").cast("bigint").alias("key_value")))

    entity_ids = (customer_accounts.select(F.col("person_id").alias("_e"))
                  .unionByName(customer_accounts.select(F.col("store_id").alias("_e"))))
    parts = [
        anti(order_headers, "order_id", order_details, "order_id", "order_headers",
             "order_without_lines"),
        anti(order_details, "order_id", order_headers, "order_id", "order_details",
             "line_without_order"),
        anti(order_details, "product_id", products, "product_id", "order_details",
             "unknown_product"),
        anti(order_headers, "customer_id", customer_accounts, "customer_id", "order_headers",
             "unknown_customer"),
        anti(entity_addresses, "address_id", addresses, "address_id", "entity_addresses",
             "unknown_address"),
        anti(addresses, "state_province_id", state_provinces, "state_province_id", "addresses",
             "unknown_state"),
        anti(entity_ids, "_e", entity_addresses, "business_entity_id", "customer_accounts",
             "no_address"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def order_status_by_month(order_headers: DataFrame) -> DataFrame:
    """Orders and summed sub totals per calendar month and status."""
    return (order_headers.groupBy(F.trunc("order_date", "month").alias("month"), "status")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("sub_total").cast(MONEY).alias("sub_total")))


def customer_value(order_headers: DataFrame, customer_accounts: DataFrame) -> DataFrame:
    """Lifetime value per customer over orders that were not cancelled or rejected."""
    kinds = customer_accounts.select(
        "customer_id",
        F.when(F.col("store_id").isNotNull(), "store")
        .when(F.col("person_id").isNotNull(), "person").alias("_kind"))
    per = (order_headers.where(F.col("status").isin(*SALE_STATUSES))
           .groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("first_order"),
                F.max("order_date").alias("last_order"), F.sum("sub_total").cast(MONEY).alias("total")))
    return (per.join(kinds, "customer_id", "left")
            .select("customer_id", F.coalesce("_kind", F.lit("unknown")).alias("kind"), "orders",
                    "first_order", "last_order", "total",
                    (F.col("total").cast("double") / F.col("orders")).alias("average")))


def _score(df: DataFrame, value_col: str, out_col: str, n_total, larger: bool) -> DataFrame:
    """1 + floor(5 a / N), a = rows with a strictly smaller (or larger) value."""
    key = F.col(value_col) if not larger else -F.col(value_col)
    levels = df.groupBy(key.alias("_v")).agg(F.count(F.lit(1)).alias("_w"))
    below = running_sum_before(levels, ["_v"], "_w", "_a")
    joined = df.withColumn("_v", key).join(below.select("_v", "_a"), "_v")
    return joined.withColumn(out_col, (F.lit(1) + F.floor(F.lit(5) * F.col("_a") / F.lit(n_total)))
                             .cast("int")).drop("_v", "_a")


def customer_rfm(order_headers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary values with 1-5 scores per customer.

    Scores come from the count of customers with a strictly smaller (or, for
    recency, larger) value, computed by a range-partitioned prefix sum over the
    distinct values rather than a global window.
    """
    anchor = latest_order_micros(order_headers)
    per = materialize(
        order_headers.where(F.col("status").isin(*SALE_STATUSES))
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
             F.sum("sub_total").cast(MONEY).alias("monetary"))
        .withColumn("recency_days",
                    F.datediff(F.to_date(F.timestamp_micros(F.lit(anchor))), F.to_date("_last"))
                    .cast("int"))
        .drop("_last"))
    n = per.count()
    if n == 0:
        return per.select("customer_id", "recency_days", "frequency", "monetary",
                          F.lit(None).cast("int").alias("r_score"),
                          F.lit(None).cast("int").alias("f_score"),
                          F.lit(None).cast("int").alias("m_score"))
    scored = _score(per, "frequency", "f_score", n, larger=False)
    scored = _score(scored, "monetary", "m_score", n, larger=False)
    scored = _score(scored, "recency_days", "r_score", n, larger=True)
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score",
                         "f_score", "m_score")


def basket_pairs(order_details: DataFrame, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders.

    A pair can only reach ``min_orders`` when both products do, so lines of
    rarer products are pruned before the per-order self-join.
    """
    baskets = dedupe_order_lines(order_details).select("order_id", "product_id").distinct()
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = counts.where(F.col("n") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
             .where(F.col("orders") >= min_orders))
    return (pairs.join(frequent.select(F.col("product_id").alias("product_a"),
                                       F.col("n").alias("orders_a")), "product_a")
            .join(frequent.select(F.col("product_id").alias("product_b"),
                                  F.col("n").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders", "orders_a", "orders_b"))
