"""Stages of the corpus pipeline on rows made up here, with ids that are null or repeat."""

import random

from corpus_pipeline import drop_benchmark_leaks, drop_near_copies, hide_secrets

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"


def texts(n):
    rng = random.Random(8)
    return [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60)) for _ in range(n)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "a", len(t)) for i, t in rows], SCHEMA).repartition(3)


def test_one_of_each_group_of_copies_stays(spark):
    a, b, c, d = texts(4)
    rows = [(5, a), (5, a), (None, a), (3, b), (7, b), (7, c), (None, d), (None, d)]
    got = drop_near_copies(spark, table(spark, rows), "").collect()
    assert {(r.doc_id, r.text) for r in got} == {(5, a), (3, b), (7, c), (None, d)} and len(got) == 4


def test_short_benchmark_items_drop_no_document(spark, scratch):
    a, b = texts(2)
    items = [(1, "plain"), (2, " ".join(a.split()[5:20]))]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = drop_benchmark_leaks(spark, table(spark, [(1, a), (2, f"plain {b}"), (3, "plain")]), scratch).collect()
    assert sorted(r.doc_id for r in got) == [2, 3]


def test_secrets_go_from_rows_with_null_and_repeated_ids(spark):
    # Credentials made up for this test.
    rows = [(None, "password=hunter22 x"), (4, "password=hunter23 y"), (4, "password=hunter23 y"), (4, "plain"), (None, "words")]
    got = hide_secrets(spark, table(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text, r.n_chars) for r in got) == [
        (0, "[SECRET] x", 10), (0, "words", 5), (4, "[SECRET] y", 10), (4, "[SECRET] y", 10), (4, "plain", 5)]
