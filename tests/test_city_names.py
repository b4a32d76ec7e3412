"""City spellings against plain Python, with made-up variants of one name."""

import unicodedata
from collections import Counter, defaultdict

import pytest

from gavel import jobs
from gavel.operators.sales import unify_city_names
from gavel.plans.state import complete_attempt
from gavel.sources import Tables


def spelling(city):
    return unicodedata.normalize("NFC", city).strip()


def agreed(rows):
    """address_id and clean city of (address_id, state, city) rows."""
    votes = defaultdict(Counter)
    for _, state, city in rows:
        if city is not None:
            votes[state, spelling(city).lower()][spelling(city)] += 1
    return {i: None if c is None else min(votes[s, spelling(c).lower()].items(), key=lambda v: (-v[1], v[0]))[0]
            for i, s, c in rows}


def test_most_frequent_spelling_wins(spark):
    cities = ["Orléans", "Orléans ", "ORLÉANS", " orléans", "orléans", "Paris", "paris", None, "", " ", "Ulm"]
    rows = [(i, i % 2, city) for i, city in enumerate(cities * 3 + ["Paris\t", "Orléans", "Orléans"])]
    df = spark.createDataFrame(rows, "address_id long, state_province_id int, city string")
    once = unify_city_names(df)
    got = {r.address_id: r.clean_city for r in once.collect()}
    assert got == agreed(rows)
    again = unify_city_names(once.select("address_id", "state_province_id", once.clean_city.alias("city")))
    assert {r.address_id: r.clean_city for r in again.collect()} == got


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_cleaned_addresses_are_written(spark, data_root, size):
    folder = f"{data_root}/{size}"
    addresses = Tables(spark, folder).addresses
    want = agreed([(r.address_id, r.state_province_id, r.city) for r in addresses.collect()])
    found = jobs.unify_city_names(spark, folder)
    assert {r.address_id: r.clean_city for r in found.collect()} == want
    version = f"{jobs._scratch_root(spark, folder, 'city-names')}/v1"
    written = spark.read.parquet(f"{version}/{complete_attempt(spark, version)}/addresses")
    assert written.columns == addresses.columns
    assert {r.address_id: r.city for r in written.collect()} == want
    assert written.drop("city").exceptAll(addresses.drop("city")).isEmpty()


def test_variants_of_a_city(spark, sf001):
    found = defaultdict(Counter)
    for r in Tables(spark, sf001).addresses.where("city is not null").collect():
        found[spelling(r.city).lower()][r.city] += 1
    want = {(name, tuple(sorted(texts)), sum(texts.values())) for name, texts in found.items() if len(texts) > 1}
    assert {(r.normal_city, tuple(r.variants), r.addresses) for r in jobs.city_name_variants(spark, sf001).collect()} == want
