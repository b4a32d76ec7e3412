"""Named jobs: each reads the tables of one folder and returns its DataFrame.

Every job takes ``(spark, folder)``; parameters keep their documented
defaults and can be passed as keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import sales
from gavel.session import configure
from gavel.sources import Tables
from gavel.sources.orders import dedupe_order_lines as _dedupe_lines


def _tables(spark: SparkSession, folder: str) -> Tables:
    configure(spark)
    return Tables(spark, folder)


def _scratch_root(spark: SparkSession, folder: str, purpose: str, follow_content: bool = True) -> str:
    """A per-input folder under the cluster's shared checkpoint folder.

    Results of the tables as they are start afresh when these change
    (``follow_content``); jobs that go on from their own earlier state find it
    by the path of their input.
    """
    import hashlib

    from gavel.session import checkpoint_dir
    from gavel.plans.state import list_files
    content = "\n".join([folder.rstrip("/"), *(list_files(spark, folder) if follow_content else [])])
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"{purpose} needs a shared folder: set spark.checkpoint.dir "
                             "or pass one explicitly")
        import tempfile
        # Local mode runs on one machine, so a private folder is shared by all tasks.
        base = tempfile.mkdtemp(prefix="gavel-")
    return f"{base.rstrip('/')}/gavel/{purpose}/{hashlib.sha1(content.encode()).hexdigest()[:12]}"


def _published(spark: SparkSession, folder: str, purpose: str, names: tuple[str, ...], make) -> dict[str, DataFrame]:
    """The tables of a job's version for this input, written by its first run and read by all later ones."""
    from gavel.plans.state import publish
    return publish(spark, f"{_scratch_root(spark, folder, purpose)}/v1", names, make)


def _sales_args(t: Tables) -> tuple:
    return (t.order_headers, t.order_details, t.products, t.customer_accounts,
            t.entity_addresses, t.addresses, t.state_provinces)


def _store_args(t: Tables) -> tuple:
    return (t.order_headers, t.customer_accounts, t.entity_addresses, t.addresses,
            t.state_provinces)


# ---------------------------------------------------------------- store sites

def city_margins(spark: SparkSession, folder: str, years: int = 1, country: str = "US") -> DataFrame:
    return sales.city_margins(*_sales_args(_tables(spark, folder)), years=years, country=country)


def top_store_pairs(spark: SparkSession, folder: str, n: int = 30, country: str = "US") -> DataFrame:
    return sales.top_store_pairs(*_store_args(_tables(spark, folder)), n=n, country=country)


def select_store_sites(spark: SparkSession, folder: str, k: int = 2, exclude_top: int = 30,
                       country: str = "US") -> DataFrame:
    """Where to open physical stores: the flagship site-selection report, written as a table."""
    t = _tables(spark, folder)

    def choose() -> dict[str, DataFrame]:
        margins = sales.city_margins(*_sales_args(t), country=country)
        top = sales.top_store_pairs(*_store_args(t), n=exclude_top, country=country)
        return {"sites": sales.select_store_sites(margins, top, k=k)}

    return _published(spark, folder, f"store-sites-{country}-{k}-{exclude_top}", ("sites",), choose)["sites"]


def write_store_sites(spark: SparkSession, folder: str, out_path: str, k: int = 2,
                      exclude_top: int = 30) -> str:
    """Run the site selection on ``folder`` and write the chosen sites to ``out_path``."""
    select_store_sites(spark, folder, k=k, exclude_top=exclude_top).write.parquet(out_path)
    return out_path


def store_city_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.store_city_sales(*_store_args(_tables(spark, folder)))


def city_margin_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales.city_margin_by_month(*_sales_args(_tables(spark, folder)))


def margin_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return sales.margin_rollup(*_sales_args(_tables(spark, folder)))


def product_margins(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sales.product_margins(t.order_headers, t.order_details, t.products)


def customer_cities(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sales.customer_cities(t.customer_accounts, t.entity_addresses, t.addresses,
                                 t.state_provinces)


def namesake_cities(spark: SparkSession, folder: str) -> DataFrame:
    return sales.namesake_cities(_tables(spark, folder).addresses)


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return sales.city_name_variants(_tables(spark, folder).addresses)


def unify_city_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every address with the agreed spelling of its city; also writes the addresses table with that spelling."""
    t = _tables(spark, folder)

    def unify() -> dict[str, DataFrame]:
        from gavel.session import materialize
        found = materialize(sales.unify_city_names(t.addresses))
        cleaned = found.withColumn("city", found["clean_city"]).select(*t.addresses.columns)
        return {"addresses": cleaned, "spellings": found.select("address_id", "state_province_id", "city", "clean_city")}

    return _published(spark, folder, "city-names", ("spellings",), unify)["spellings"]


def approx_distinct_customers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sales.approx_distinct_customers_by_city(t.customer_accounts, t.entity_addresses,
                                                   t.addresses, t.state_provinces)


def sales_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_integrity(*_sales_args(_tables(spark, folder)))


def order_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales.order_status_by_month(_tables(spark, folder).order_headers)


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sales.customer_value(t.order_headers, t.customer_accounts)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_rfm(_tables(spark, folder).order_headers)


def basket_pairs(spark: SparkSession, folder: str, min_orders: int = 5) -> DataFrame:
    return sales.basket_pairs(_tables(spark, folder).order_details, min_orders=min_orders)


def dedupe_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The clean order-line table, written once and read back."""
    return _published(spark, folder, "order-lines", ("order_lines",), lambda: {
        "order_lines": _dedupe_lines(_tables(spark, folder).order_details)})["order_lines"]


def build_sales_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines joined to their order, customer and product; lines without these go to a quarantine table."""
    from gavel.sources.orders import sales_facts, split_facts
    t = _tables(spark, folder)
    return _published(spark, folder, "sales-facts", ("facts",), lambda: split_facts(
        sales_facts(t.order_headers, t.order_details, t.customer_accounts, t.products)))["facts"]


# ------------------------------------------------------------- call log ingest

def _clean(t: Tables, *kinds: str) -> DataFrame:
    from gavel.sources.commands import ingest_commands as _ingest
    return _ingest(t.commands, *kinds)


def _rules(t: Tables):
    from gavel.functions.rules import load_rules
    return load_rules(t.threshold)


def _ingested(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    from gavel.sources.commands import quarantine_commands as _quarantine
    t = _tables(spark, folder)
    return _published(spark, folder, "call-log", ("clean", "quarantine"), lambda: {
        "clean": _clean(t), "quarantine": _quarantine(t.commands)})


def ingest_commands(spark: SparkSession, folder: str) -> DataFrame:
    """The well-formed calls, each once, with normalised kind, written beside the rejected ones."""
    return _ingested(spark, folder)["clean"]


def quarantine_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Every call that ingest rejects, once, with the reason."""
    return _ingested(spark, folder)["quarantine"]


def write_ingested_commands(spark: SparkSession, folder: str, out_folder: str) -> tuple[str, str]:
    """Write the clean calls and the quarantine next to each other."""
    from gavel.sources.commands import write_ingested
    return write_ingested(_tables(spark, folder).commands, out_folder)


# ---------------------------------------------------------------- catalogue

def campaign_config(spark: SparkSession, folder: str) -> DataFrame:
    """The effective rules. Where none are configured, the default row is written once."""
    from gavel.functions.rules import campaign_config as _config, write_default_config
    threshold = _tables(spark, folder).threshold
    if threshold.isEmpty():
        write_default_config(spark, f"{_scratch_root(spark, folder, 'campaign-config')}/threshold")
    return _config(threshold)


def stock_on_hand(spark: SparkSession, folder: str, location_id: int = 6) -> DataFrame:
    from gavel.operators.catalog import stock_on_hand as _stock
    t = _tables(spark, folder)
    return _stock(t.products, t.inventory, location_id)


def stock_by_location(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators.catalog import stock_by_location as _by_location
    return _by_location(_tables(spark, folder).inventory)


def eligible_products(spark: SparkSession, folder: str, location_id: int = 6) -> DataFrame:
    from gavel.operators.catalog import eligible_products as _eligible
    t = _tables(spark, folder)
    return _eligible(t.products, t.inventory, location_id)


def price_bounds(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators.catalog import price_bounds as _bounds
    t = _tables(spark, folder)
    return _bounds(t.products, _rules(t))


def eligible_not_listed(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators.catalog import eligible_not_listed as _not_listed
    t = _tables(spark, folder)
    return _not_listed(t.products, t.inventory, t.auctions)


# ----------------------------------------------------------------- listing

def _adds(t: Tables) -> DataFrame:
    return _clean(t, "add")


def listing_window(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators.listing import listing_window as _window
    t = _tables(spark, folder)
    return _window(_adds(t), _rules(t))


def opening_price(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators.listing import opening_price as _price
    t = _tables(spark, folder)
    return _price(_adds(t), t.products, _rules(t))


def listing_price_corrections(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators.listing import listing_price_corrections as _corrections
    t = _tables(spark, folder)
    return _corrections(_adds(t), t.products, _rules(t))


def admit_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of all listing calls; the auctions table with the accepted ones is published beside them."""
    from gavel.operators.listing import admit_listings as _admit, apply_listings
    from gavel.session import materialize
    t = _tables(spark, folder)

    def admit() -> dict[str, DataFrame]:
        admitted = materialize(_admit(_adds(t), t.auctions, t.products, t.inventory, _rules(t)))
        return {"verdicts": admitted, "auctions": apply_listings(t.auctions, admitted)}

    return _published(spark, folder, "admitted-listings", ("verdicts",), admit)["verdicts"]


def list_all_eligible_products(spark: SparkSession, folder: str, as_of: str = "2023-11-20 00:00:00") -> DataFrame:
    """Open an auction for every eligible product without one; publish the auctions table with them."""
    from gavel.plans.update import list_all_eligible
    from gavel.session import materialize
    t = _tables(spark, folder)

    def open_all() -> dict[str, DataFrame]:
        stored = t.auctions.dropDuplicates(["auction_id"])
        opened = materialize(list_all_eligible(stored, t.products, t.inventory, _rules(t), _instant(as_of)))
        return {"opened": opened, "auctions": stored.unionByName(opened)}

    purpose = f"listed-{as_of}".replace(" ", "-").replace(":", "")
    return _published(spark, folder, purpose, ("opened",), open_all)["opened"].drop("end_date", "winner_bid")


# ----------------------------------------------------------------- bidding

def _bid_calls(t: Tables) -> DataFrame:
    return _clean(t, "bid")


def screen_bids(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators.bidding import screen_bids as _screen
    t = _tables(spark, folder)
    return _screen(_bid_calls(t), t.auctions, t.customer_accounts, _rules(t))


def adjudicate_bids(spark: SparkSession, folder: str, accept_first_explicit: bool = False) -> DataFrame:
    from gavel.operators.bidding import adjudicate_bids as _adjudicate, screen_bid_calls
    t = _tables(spark, folder)
    rules = _rules(t)
    screened = screen_bid_calls(_bid_calls(t), t.auctions, t.customer_accounts, rules)
    return _adjudicate(screened, t.bids, t.auctions, t.products, rules, accept_first_explicit)


def auction_quotes(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators.bidding import auction_quotes as _quotes
    t = _tables(spark, folder)
    return _quotes(t.auctions, t.bids, t.products, _rules(t))


def cap_reached_auctions(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators.bidding import cap_reached_auctions as _cap_reached
    return _cap_reached(auction_quotes(spark, folder))


def append_bids_with_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The bids table with the accepted bids appended, published as a new version."""
    from gavel.operators.settlement import append_bids_with_ids as _append
    t = _tables(spark, folder)
    return _published(spark, folder, "appended-bids", ("bids",), lambda: {
        "bids": _append(t.bids, adjudicate_bids(spark, folder), _bid_calls(t))})["bids"]


# -------------------------------------------------------------- settlement

def winning_bids(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators.settlement import winning_bids as _winners
    return _winners(_tables(spark, folder).bids)


def _instant(text: str):
    from pyspark.sql import functions as F
    return F.to_timestamp(F.lit(text))


def close_expired_auctions(spark: SparkSession, folder: str,
                           as_of: str = "2023-11-24 00:00:00") -> DataFrame:
    """The auctions table after a sweep at ``as_of``, published as a new version."""
    from gavel.operators.settlement import close_expired_auctions as _close
    t = _tables(spark, folder)
    purpose = f"closed-{as_of}".replace(" ", "-").replace(":", "")
    return _published(spark, folder, purpose, ("auctions",), lambda: {
        "auctions": _close(t.auctions, t.bids, _instant(as_of))})["auctions"]


def apply_calls_to_stored_state(spark: SparkSession, folder: str, since: str = "2023-11-20 00:00:00",
                                root: str | None = None) -> DataFrame:
    """Every auction, with its bids, after all calls since the stored state was taken.

    Auctions and bids are published together as one version under ``root``;
    the stored tables stay as they are.
    """
    from gavel.plans.state import publish
    from gavel.plans.update import apply_calls, with_bid_totals
    t = _tables(spark, folder)
    version = f"since-{since}".replace(" ", "-").replace(":", "")
    tables = publish(spark, f"{root or _scratch_root(spark, folder, 'applied-calls')}/{version}", ("auctions", "bids"),
                     lambda: apply_calls(_clean(t), t.auctions, t.bids, t.products, t.inventory, t.customer_accounts,
                                         _rules(t), _instant(since)))
    return with_bid_totals(tables["auctions"], tables["bids"])


def cancel_auctions(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of all cancel calls; the auctions table after them is published beside."""
    from gavel.operators.settlement import apply_cancels, cancel_auctions as _cancel
    from gavel.session import materialize
    t = _tables(spark, folder)

    def cancel() -> dict[str, DataFrame]:
        judged = materialize(_cancel(_clean(t, "cancel"), t.auctions))
        return {"verdicts": judged, "auctions": apply_cancels(t.auctions, judged)}

    return _published(spark, folder, "cancelled-auctions", ("verdicts",), cancel)["verdicts"]


# ----------------------------------------------------------------- history

def _history_calls(t: Tables) -> DataFrame:
    return _clean(t, "history")


def bid_history(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators.history import bid_history as _history
    t = _tables(spark, folder)
    return _history(_history_calls(t), t.bids, t.auctions)


def unknown_bidders(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators.history import unknown_bidders as _unknown
    t = _tables(spark, folder)
    return _unknown(_history_calls(t), t.bids)


# --------------------------------------------------- stored-state reports

def auction_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import auction_stats as s
    t = _tables(spark, folder)
    return s.auction_outcomes(t.auctions, t.bids, t.products)


def bidder_summary(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import auction_stats as s
    t = _tables(spark, folder)
    return s.bidder_summary(t.auctions, t.bids)


def product_auction_history(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import auction_stats as s
    return s.product_auction_history(_tables(spark, folder).auctions)


def approx_bid_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import auction_stats as s
    return s.approx_bid_quantiles(_tables(spark, folder).bids)


def bid_steps(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import auction_stats as s
    return s.bid_steps(_tables(spark, folder).bids)


def self_outbids(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import auction_stats as s
    return s.self_outbids(_tables(spark, folder).bids)


def linked_account_bidding(spark: SparkSession, folder: str) -> DataFrame:
    """Auctions in which several accounts of one party bid, with the raises among themselves."""
    from gavel.operators.parties import linked_account_bidding as _linked
    t = _tables(spark, folder)
    return _linked(t.auctions, t.bids, t.customer_accounts, t.entity_addresses)


def time_to_first_bid(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import auction_stats as s
    t = _tables(spark, folder)
    return s.time_to_first_bid(t.auctions, t.bids)


def expiring_soon(spark: SparkSession, folder: str, as_of: str = "2023-11-20 00:00:00") -> DataFrame:
    from gavel.operators import auction_stats as s
    t = _tables(spark, folder)
    return s.expiring_soon(t.auctions, t.bids, _instant(as_of))


def stale_active_auctions(spark: SparkSession, folder: str,
                          as_of: str = "2023-11-20 00:00:00") -> DataFrame:
    from gavel.operators import auction_stats as s
    t = _tables(spark, folder)
    return s.stale_active_auctions(t.auctions, t.bids, _instant(as_of))


def relist_gaps(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import auction_stats as s
    return s.relist_gaps(_tables(spark, folder).auctions)


def auction_calendar(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import auction_stats as s
    return s.auction_calendar(_tables(spark, folder).auctions)


def cancelled_with_bids(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import auction_stats as s
    t = _tables(spark, folder)
    return s.cancelled_with_bids(t.auctions, t.bids)


def auction_vs_sale_price(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import auction_stats as s
    t = _tables(spark, folder)
    return s.auction_vs_sale_price(t.auctions, t.bids, t.order_headers, t.order_details, t.products)


# ----------------------------------------------------------------- traffic

def late_commands(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import traffic
    return traffic.late_commands(_clean(_tables(spark, folder)))


def commands_by_day(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import traffic
    return traffic.commands_by_day(_clean(_tables(spark, folder)))


def bid_volume_sliding(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import traffic
    return traffic.bid_volume_sliding(_clean(_tables(spark, folder), "bid"))


def bidder_sessions(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import traffic
    return traffic.bidder_sessions(_clean(_tables(spark, folder), "bid"))


def hot_products(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import traffic
    return traffic.hot_products(_clean(_tables(spark, folder), "add", "bid", "cancel"))


def bids_per_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import traffic
    return traffic.bids_per_hour_of_day(_clean(_tables(spark, folder), "bid"))


def approx_distinct_bidders(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import traffic
    return traffic.approx_distinct_bidders(_clean(_tables(spark, folder), "bid"))


def client_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import traffic
    return traffic.client_error_rates(_tables(spark, folder).commands)


def approx_heavy_bidders(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators import traffic
    return traffic.approx_heavy_bidders(_clean(_tables(spark, folder), "bid"))


# ------------------------------------------------------------------ replay

def _place(spark: SparkSession, folder: str):
    """The calls of the log with each bid beside its auction, to be judged by one or more replays."""
    from gavel.plans.replay import place_calls
    t = _tables(spark, folder)
    return place_calls(_clean(t, "add", "bid", "cancel", "close"), t.products, t.inventory, t.customer_accounts, _rules(t))


def _replay(spark: SparkSession, folder: str, accept_first_explicit: bool = False, place=None) -> dict[str, DataFrame]:
    """The replay of the whole call log, stored by the first report that needs it: verdicts, auctions, bids, intervals.

    ``place`` gives the placed calls if several replays share them.
    """
    from gavel.plans.replay import judge_placed

    def run() -> dict[str, DataFrame]:
        placed = place() if place else _place(spark, folder)
        result = judge_placed(placed, _rules(_tables(spark, folder)), accept_first_explicit)
        return {"verdicts": result.verdicts, "auctions": result.auctions, "bids": result.bids,
                "intervals": result.intervals}

    purpose = "replay-first-explicit" if accept_first_explicit else "replay"
    return _published(spark, folder, purpose, ("verdicts", "auctions", "bids", "intervals"), run)


def replay_campaign_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing, bid and cancel call of the log judged as the live service would."""
    return _replay(spark, folder)["verdicts"]


def replay_campaign_auctions(spark: SparkSession, folder: str) -> DataFrame:
    """The auctions table the replay leaves after its last call."""
    return _replay(spark, folder)["auctions"]


def replay_campaign_bids(spark: SparkSession, folder: str) -> DataFrame:
    """The bids table the replay leaves, with the call that placed each bid."""
    return _replay(spark, folder)["bids"]


def replay_verdict_counts(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.plans.replay import verdict_counts
    return verdict_counts(_replay(spark, folder)["verdicts"], _clean(_tables(spark, folder)))


def replay_bid_history(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.plans.replay import replay_bid_history as _history
    found = _replay(spark, folder)
    return _history(_history_calls(_tables(spark, folder)), found["bids"], found["intervals"])


def replay_verdicts_accept_first_explicit(spark: SparkSession, folder: str) -> DataFrame:
    """The replay with a first explicit bid allowed to open the bidding, beside the strict verdicts."""
    from functools import cache

    from gavel.plans.campaign_reports import compare_verdicts
    # Both replays judge the same bids on the same auctions, which are found once.
    place = cache(lambda: _place(spark, folder))
    return compare_verdicts(_replay(spark, folder, accept_first_explicit=True, place=place)["verdicts"],
                            _replay(spark, folder, place=place)["verdicts"])


def auction_price_quantiles_by_day(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.plans.campaign_reports import price_quantiles_by_day
    return price_quantiles_by_day(_replay(spark, folder)["bids"])


def hot_auction_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.plans.campaign_reports import hot_auctions
    found = _replay(spark, folder)
    return hot_auctions(found["verdicts"], found["auctions"])


def auction_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that each auction of the replay passed through, written as a table."""
    from gavel.plans.timeline import auction_timeline as _timeline
    found = _replay(spark, folder)
    return _published(spark, folder, "timeline", ("timeline",), lambda: {"timeline": _timeline(
        found["auctions"], found["bids"], found["intervals"], _clean(_tables(spark, folder)))})["timeline"]


def post_auction_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Bill the auctions won in the replay; one row per auction with its order and line.

    The new orders and lines are published together. :func:`sales_with_wins`
    reads the sales tables with them.
    """
    return _billed(spark, folder)["billed"]


def _billed(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    from gavel.plans.billing import bill_winners
    t, found = _tables(spark, folder), _replay(spark, folder)
    return _published(spark, folder, "auction-orders", ("billed", "order_headers", "order_details"), lambda: bill_winners(
        found["auctions"], found["bids"], t.order_headers, t.order_details, t.customer_accounts))


def sales_with_wins(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """``order_headers`` and ``order_details`` with the orders of won auctions, which no run copies or bills twice."""
    t, added = _tables(spark, folder), _billed(spark, folder)
    return {name: getattr(t, name).unionByName(added[name]) for name in ("order_headers", "order_details")}


def compare_campaign_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Listings, bids and revenue of the whole call log under every configured set of rules."""
    from gavel.plans.campaign_reports import compare_rules
    t = _tables(spark, folder)
    return compare_rules(_clean(t), t.products, t.inventory, t.customer_accounts, t.threshold)


# ------------------------------------------------------- state and versions

def daily_state_update(spark: SparkSession, folder: str, day: str | None = None,
                       state_root: str | None = None) -> DataFrame:
    """Nightly update for ``day`` (ISO date, default the last day of the log)."""
    import datetime as dt

    from pyspark import StorageLevel

    from gavel.plans.daily import daily_state_update as _update, last_day
    from gavel.plans.replay import CALL_COLUMNS
    from gavel.sources.commands import well_formed
    t = _tables(spark, folder)
    root = state_root or _scratch_root(spark, folder, "daily-state", follow_content=False)
    when = dt.date.fromisoformat(day) if day else last_day(well_formed(t.commands))
    # Read for the day itself and, on the first run, for all days before it.
    clean = _clean(t, "add", "bid", "cancel", "close").select(*CALL_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _update(clean, t.products, t.inventory, t.customer_accounts, _rules(t), root, when)
    finally:
        clean.unpersist()


def snapshot_state(spark: SparkSession, folder: str, out_folder: str | None = None,
                   version: str = "v1") -> DataFrame:
    """Write auctions, bids and the configuration as one version and count it back."""
    from gavel.functions.rules import campaign_config as _config
    from gavel.plans.state import snapshot_state as _snapshot
    t = _tables(spark, folder)
    root = out_folder or _scratch_root(spark, folder, "snapshots")
    return _snapshot(spark, t.auctions, t.bids, _config(t.threshold), root, version)


# --------------------------------------------------------------- streaming

def _verdict_stream(spark: SparkSession, folder: str, purpose: str, lateness_seconds: int,
                    root: str | None = None, drop_late: bool = False):
    import os

    from gavel.streaming.verdicts import StreamReplay, run_verdict_stream
    t = _tables(spark, folder)
    root = root or _scratch_root(spark, folder, purpose, follow_content=False)
    handler = StreamReplay(spark, t.products, t.inventory, t.customer_accounts, t.threshold, root,
                           lateness_seconds, drop_late)
    return run_verdict_stream(spark, os.path.join(folder, "commands.parquet"), handler, flush=True)


def stream_command_verdicts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Verdicts of the call log read as a stream, tolerating 8 hours of lateness."""
    return _verdict_stream(spark, folder, "stream-verdicts", 8 * 3600 + 60, root).verdicts()


def stream_auction_closings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each auction's closing and winner, emitted once by the verdict stream."""
    return _verdict_stream(spark, folder, "stream-verdicts", 8 * 3600 + 60, root).closings()


def stream_verdicts_bounded_delay(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Low-latency verdicts with a ten-minute delay; calls further behind get none and are kept aside."""
    return _verdict_stream(spark, folder, "stream-verdicts-10m", 600, root, drop_late=True).verdicts()


def replay_closings(spark: SparkSession, folder: str) -> DataFrame:
    """Batch counterpart of the closing stream: every auction a sweep closed, with its winner."""
    from gavel.plans.replay import closing_rows
    found = _replay(spark, folder)
    return closing_rows(found["auctions"], found["bids"])


def commands_per_minute(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Calls per kind in one-minute event-time windows, counted by a streaming job."""
    import os

    from gavel.streaming.counts import run_commands_per_minute
    _tables(spark, folder)
    root = root or _scratch_root(spark, folder, "commands-per-minute", follow_content=False)
    return run_commands_per_minute(spark, os.path.join(folder, "commands.parquet"), root)


# ------------------------------------------------------------------ audits

def audit_auction_rows(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators.audit import audit_auction_rows as _audit
    t = _tables(spark, folder)
    return _audit(t.auctions, t.bids, t.threshold)


def audit_keys(spark: SparkSession, folder: str) -> DataFrame:
    from gavel.operators.audit import audit_keys as _audit
    t = _tables(spark, folder)
    return _audit(t.auctions, t.bids, t.products, t.customer_accounts)


def load_checked_state(spark: SparkSession, folder: str) -> DataFrame:
    """Load auctions, bids and rules into tables in which every key and check holds, the rest into a quarantine."""
    from gavel.operators.integrity import check_state
    t = _tables(spark, folder)
    return _published(spark, folder, "checked-state", ("outcome",), lambda: check_state(
        t.auctions, t.bids, t.threshold, t.products, t.customer_accounts))["outcome"]


# ------------------------------------------------------------------ offers

def recommend_auctions(spark: SparkSession, folder: str, as_of: str = "2023-11-20 00:00:00", n: int = 3) -> DataFrame:
    """The open auctions that best match each customer's past purchases, at an instant in UTC."""
    from pyspark.sql import functions as F

    from gavel.operators.offers import recommend_auctions as _recommend
    t = _tables(spark, folder)
    return _recommend(t.auctions, sales.basket_pairs(t.order_details), t.order_headers, t.order_details, t.customer_accounts,
                      F.lit(as_of).cast("timestamp"), n)


def forecast_auction_prices(spark: SparkSession, folder: str) -> DataFrame:
    """What each eligible product without an open auction would fetch, learned from stored and replayed auctions."""
    from gavel.operators.offers import forecast_unlisted, price_history
    t, found = _tables(spark, folder), _replay(spark, folder)
    history = price_history(t.auctions, t.bids).unionByName(price_history(found["auctions"], found["bids"]))
    return forecast_unlisted(t.products, t.inventory, t.auctions, history)
