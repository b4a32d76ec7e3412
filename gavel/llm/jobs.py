"""The corpus jobs: each applies one operation to the tables of a folder.

Every job takes ``(spark, folder)``, where ``folder`` holds one Parquet file
or folder per table, and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.decontamination import find_benchmark
from gavel.llm.infilling import digest, fill_in_middle, restore
from gavel.llm.language import language_samples, predict_language
from gavel.llm.order_minhash import compare_edited
from gavel.llm.packing import pack_documents
from gavel.llm.perspectives import rotate_perspectives
from gavel.llm.quality import score_quality
from gavel.llm.repeated_passages import remove_repeated
from gavel.llm.secrets import PATTERNS, find_secrets, list_spans
from gavel.llm.shared_chunks import decode_ids, encode_texts
from gavel.llm.simhash import near_duplicates
from gavel.llm.staging import Workspace
from gavel.llm.token_files import read_token_files, write_token_files
from gavel.llm.tokens import tokenizer_path
from gavel.session import configure

# Texts vary from a word to whole books, so Python workers get few at a time.
BATCH_ROWS = 2000
BATCH_BYTES = 4 << 20


def prepare(spark: SparkSession) -> None:
    """Settings that the jobs need, on any session."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens.

    One row per piece of a document: where it begins in the document, its
    length, a checksum of its ids, and its sequence and offset there.
    """
    packed = pack_documents(read(spark, folder, "documents"), tokenizer_path(), ids_as=F.crc32("ids"))
    return packed.select("doc_id", "start", "length", F.col("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and read them back.

    One row per document: where its ids begin in the corpus, how many there
    are with the end id, and a checksum of them.
    """
    docs = read(spark, folder, "documents")
    path = f"{Workspace(spark).root}/token-ids"
    write_token_files(docs, path, tokenizer_path(), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most 3 bits, over 3-word shingles."""
    groups = near_duplicates(read(spark, folder, "documents"), shingle=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their id, from which nothing is learned."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learned from the language codes of four fifths of them."""
    docs = read(spark, folder, "documents")
    samples = language_samples(docs.where(~held_out()))
    found = predict_language(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score", "language.accepted")


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document, learned from the labels of four fifths of them."""
    scored = score_quality(read(spark, folder, "documents"), read(spark, folder, "labels").where(~held_out()),
                           metadata=("n_chars",))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words of every document that lie in ten-word passages of benchmark items."""
    found = find_benchmark(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort("benchmark_hits.items"), ",")
    return found.select("doc_id", "benchmark_hits.n_words", "benchmark_hits.n_hit",
                        F.size("benchmark_hits.items").cast("bigint").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"),
                        (F.col("benchmark_hits.n_hit") > 0).alias("contaminated"))


def find_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """List the secrets of every document; spans that only their owners have join the plain patterns'.

    ``n_copied`` counts the spans whose value many sources have, such as
    examples from manuals, and ``n_owner_specific`` the others.
    """
    rows, spans = find_secrets(read(spark, folder, "documents"))
    listed = list_spans(rows, spans)

    def line(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    copied = F.size(F.filter("spans", lambda s: s["widely_copied"]))
    base = F.filter("spans", lambda s: s["kind"] != "owned")
    count = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in PATTERNS]
    return listed.select("doc_id", *count, F.sha2(line(base), 256).alias("base_sha256"),
                         line(F.col("spans")).alias("spans"), copied.alias("n_copied"),
                         (F.size("spans") - copied).alias("n_owner_specific"))


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a half-edited copy, to see how well fingerprints follow edits."""
    compared = compare_edited(read(spark, folder, "documents"))

    def digits(fingerprint: str) -> Column:
        return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x))), "-")

    return compared.select("doc_id", F.length("text").cast("bigint").alias("n_chars"),
                           F.sha2("edited_text", 256).alias("edited_sha256"),
                           digits("fingerprint").alias("fingerprint"),
                           digits("edited_fingerprint").alias("edited_fingerprint"), "near_edited", "near_next")


def format_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation once for each participant, with that speaker as the assistant."""
    return rotate_perspectives(read(spark, folder, "conversations"))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 13 words and more that an earlier document already has."""
    return remove_repeated(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, text that many share only once, and decode the ids again."""
    coded = encode_texts(read(spark, folder, "documents").select("doc_id", "text"), tokenizer_path())
    return coded.select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(decode_ids(F.col("ids"), tokenizer_path()), 256).alias("decoded_sha256"))


def make_infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Turn half of the documents into fill-in-the-middle examples, and rebuild every text from the result."""
    made = fill_in_middle(read(spark, folder, "documents").select("doc_id", "text"))
    example, form = F.col("infilling.example"), F.col("infilling.form")
    return made.select("doc_id", "infilling.n", form.alias("form"), example["prefix_chars"].alias("prefix_chars"),
                       example["middle_chars"].alias("middle_chars"), digest(example["frames"]).alias("output_sha256"),
                       digest(restore(example["frames"], form)).alias("restored_sha256"))
