"""Fixed schemas of every table the jobs read or write.

Money is ``decimal(19,4)``; timestamps are instants, read and shown in UTC.
Reading with these schemas (instead of inferring) keeps types stable across
files and lets Parquet prune columns and push filters.
"""

MONEY = "decimal(19,4)"

TABLES = {
    "threshold": "threshold_id bigint, min_increase decimal(19,4), max_price_ratio double, "
                 "min_start_date timestamp, max_expire_date timestamp",
    "state_provinces": "state_province_id int, state_province_code string, "
                       "country_region_code string, name string, territory_id int",
    "products": "product_id bigint, product_number string, name string, make_flag boolean, "
                "finished_goods_flag boolean, color string, list_price decimal(19,4), "
                "standard_cost decimal(19,4), sell_start_date timestamp, sell_end_date timestamp, "
                "discontinued_date timestamp, modified_date timestamp",
    "inventory": "product_id bigint, location_id int, shelf string, bin int, quantity int, "
                 "modified_date timestamp",
    "customer_accounts": "customer_id bigint, person_id bigint, store_id bigint, territory_id int, "
                         "account_number string, modified_date timestamp",
    "entity_addresses": "business_entity_id bigint, address_id bigint, address_type string, "
                        "modified_date timestamp",
    "addresses": "address_id bigint, address_line1 string, address_line2 string, city string, "
                 "state_province_id int, postal_code string, modified_date timestamp",
    "order_headers": "order_id bigint, revision_number int, order_date timestamp, due_date timestamp, "
                     "ship_date timestamp, status int, online_order_flag boolean, customer_id bigint, "
                     "territory_id int, sub_total decimal(19,4), tax_amt decimal(19,4), "
                     "freight decimal(19,4), total_due decimal(19,4), modified_date timestamp",
    "order_details": "order_id bigint, order_detail_id bigint, carrier_tracking_number string, "
                     "order_qty int, product_id bigint, special_offer_id int, "
                     "unit_price decimal(19,4), unit_price_discount decimal(19,4), "
                     "modified_date timestamp",
    "auctions": "auction_id bigint, product_id bigint, start_date timestamp, expire_date timestamp, "
                "end_date timestamp, initial_bid_price decimal(19,4), status string, winner_bid bigint",
    "bids": "bid_id bigint, customer_id bigint, auction_id bigint, bid_amount decimal(19,4), "
            "bid_date timestamp",
    "commands": "seq bigint, ts timestamp, received_at timestamp, kind string, product_id bigint, "
                "customer_id bigint, amount decimal(19,4), expire_date timestamp, "
                "start_time timestamp, end_time timestamp, active boolean, client string",
}

# The clean call log that the auction jobs consume.
CLEAN_COMMANDS = ("seq bigint, ts timestamp, received_at timestamp, kind string, product_id bigint, "
                  "customer_id bigint, amount decimal(19,4), expire_date timestamp, "
                  "start_time timestamp, end_time timestamp, active boolean")

AUCTION_COLUMNS = ["auction_id", "product_id", "start_date", "expire_date", "end_date",
                   "initial_bid_price", "status", "winner_bid"]
BID_COLUMNS = ["bid_id", "customer_id", "auction_id", "bid_amount", "bid_date"]
THRESHOLD_COLUMNS = ["threshold_id", "min_increase", "max_price_ratio", "min_start_date",
                     "max_expire_date"]

VERDICT_SCHEMA = ("seq bigint, kind string, verdict string, auction_id bigint, bid_id bigint, "
                  "bid_amount decimal(19,4)")
