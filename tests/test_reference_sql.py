"""Each job equals its reference SQL run by DuckDB over the same tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from gavel import jobs
from gavel.reference_sql import ORACLE_SQL

TABLE_NAMES = ["threshold", "state_provinces", "products", "inventory", "customer_accounts",
               "entity_addresses", "addresses", "order_headers", "order_details", "auctions",
               "bids", "commands"]


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.quantize(Decimal("0.0001")))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("a", tuple(_norm(x) for x in v))
    return ("v", v)


def _rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x[1] is None, str(x)) for x in r))


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_equals_reference_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001).collect()
    want = duck(sf001, ORACLE_SQL[name])
    assert len(got) == len(want)
    assert _rows(got) == _rows(want)
