"""From raw documents to packed training sequences, in stages.

Each stage takes the session, the documents that the stage before it kept,
and the folder of the tables. All but the last return documents with the
columns that they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.decontamination import find_benchmark
from gavel.llm.jobs import held_out, prepare, read
from gavel.llm.packing import pack_documents
from gavel.llm.quality import score_quality
from gavel.llm.secrets import find_secrets, list_spans, redact
from gavel.llm.simhash import near_duplicates
from gavel.llm.staging import Workspace
from gavel.llm.tokens import tokenizer_path


def number_rows(docs: DataFrame, store: Workspace) -> DataFrame:
    """Write the documents with a key ``_row`` for each row, as ids may be null or repeat."""
    return store.write(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    labels = read(spark, folder, "labels").where(~held_out())
    scored = score_quality(docs, labels, metadata=("n_chars",), keep=tuple(docs.columns))
    return scored.where("predicted = 1").select("document.*").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, without an id only if none has one."""
    prepare(spark)
    store = Workspace(spark)
    rows = number_rows(docs, store)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col("_row"))
    groups = near_duplicates(rows.select(rank.alias("rank"), "text"), shingle=3, max_bits=3, id_col="rank", workspace=store)
    copies = groups.where("doc_id._row <> component_id._row").select("doc_id._row")
    return rows.join(store.write(copies, "copies"), "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item.

    Shorter items, such as an answer of one word, also stand in clean
    documents and drop none.
    """
    found = find_benchmark(docs, read(spark, folder, "benchmark"), out="_hits", short_items=False)
    return found.where("_hits.n_hit = 0").drop("_hits")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in each text by a mark and count its characters anew."""
    prepare(spark)
    store = Workspace(spark)
    numbered = number_rows(docs, store)
    rows, spans = find_secrets(numbered, id_col="_row", workspace=store)
    cuts = (list_spans(rows, spans).where(F.size("spans") > 0)
            .select(F.col("doc_id").alias("_row"), F.col("spans").alias("_cuts")))
    hidden = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("_cuts")))
    return (numbered.join(store.write(cuts, "cuts"), "_row", "left").withColumn("text", hidden)
            .withColumn("n_chars", F.when(F.col("_cuts").isNull(), F.col("n_chars"))
                        .otherwise(F.length("text").cast("bigint")))
            .select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into pieces and place them in sequences of 1024 tokens."""
    prepare(spark)
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, writing and rereading each result."""
    docs, store = read(spark, folder, "documents"), Workspace(spark)
    for name, stage in STAGES:
        docs = store.write(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
