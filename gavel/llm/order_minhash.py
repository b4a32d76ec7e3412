r"""Fingerprints of documents that follow their edit distance.

Plain MinHash sees a text as a set and is blind to order. Order MinHash
numbers the repeats of each k-mer, selects the smallest of these under a
hash, but keeps the selected ones in the order of the text and hashes the
tuple. Here the k-mers are of words, and one hash serves all selections: its
upper bits deal the k-mers into bins, and each bin selects its smallest two.
All steps are Spark's own array functions.

Short texts, and texts in scripts that set no spaces, have too few words for
this. They get a second set of bins from k-mers of characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
# A k-mer is packed into one number: 36 bits of hash, then 27 bits of position.
HASH_BITS, PLACE_BITS = 36, 27


# Texts of fewer characters, or with words of more characters on average, are compared by characters.
SHORT_TEXT, LONG_WORDS = 400, 10
CHARACTER_KMER = 5
# Bins of characters are numbered from here on.
FIRST_CHARACTER_BIN = 1 << 16


def with_fingerprint(df: DataFrame, text_col: str, out: str, k: int = 3, bin_bits: int = 6) -> DataFrame:
    """Add the array ``out``: for each bin that has k-mers, its number and the hash of its tuple.

    A text of fewer than ``k`` words is one k-mer; a text without words has
    an empty fingerprint. White space alone makes no difference between words.
    """
    df = df.withColumn("_split", F.filter(F.split(text_col, WORD_GAP), lambda w: w != ""))
    by_characters = (F.length(text_col) < SHORT_TEXT) | (F.length(text_col) > LONG_WORDS * F.size("_split"))
    characters = F.filter(F.split(F.array_join("_split", " "), ""), lambda c: c != "")
    df = _add_bins(df.withColumn("_characters", F.when(by_characters, characters).otherwise(F.array().cast("array<string>"))),
                   "_split", "_by_words", k, bin_bits)
    df = _add_bins(df, "_characters", "_by_characters", CHARACTER_KMER, bin_bits)
    moved = F.transform("_by_characters", lambda x: x + F.lit(FIRST_CHARACTER_BIN << 32))
    return df.withColumn(out, F.concat("_by_words", moved)).drop("_split", "_characters", "_by_words", "_by_characters")


def _add_bins(df: DataFrame, units_col: str, out: str, k: int, bin_bits: int) -> DataFrame:
    """Add the bins of the k-mers of an array of words or characters."""
    mask, low = (1 << HASH_BITS) - 1, (1 << PLACE_BITS) - 1
    bin_of = HASH_BITS + PLACE_BITS - bin_bits
    kmer = ", ".join(f"get(_words, i + {j})" for j in range(k))
    steps = {
        "_words": F.col(units_col),
        # Ascending by hash, so that the repeats of a k-mer stand side by side in the order of the text.
        "_sorted": F.expr(f"if(size(_words) = 0, array(), sort_array(transform(sequence(0, greatest(size(_words) - {k}, 0)), "
                          f"i -> shiftleft(xxhash64({kmer}) & {mask}L, {PLACE_BITS}) | i)))"),
        "_firsts": F.expr(f"if(size(_sorted) = 0, array(), filter(sequence(0, size(_sorted) - 1), j -> j = 0 or "
                          f"shiftright(_sorted[j], {PLACE_BITS}) <> shiftright(_sorted[j - 1], {PLACE_BITS})))"),
        "_repeats": F.expr("flatten(transform(_firsts, (s, t) -> sequence(0, "
                           "if(t + 1 < size(_firsts), _firsts[t + 1], size(_sorted)) - s - 1)))"),
        # A first occurrence keeps its hash; the others get one of their own.
        "_ranked": F.expr(f"if(size(_firsts) = size(_sorted), _sorted, sort_array(zip_with(_sorted, _repeats, (x, n) -> if(n = 0, x, "
                          f"shiftleft(xxhash64(shiftright(x, {PLACE_BITS}), n) & {mask}L, {PLACE_BITS}) | (x & {low}L)))))"),
        "_chosen": F.expr(f"filter(_ranked, (x, j) -> j < 2 or shiftright(x, {bin_of}) <> shiftright(_ranked[j - 2], {bin_of}))"),
        out: F.expr(f"""
            transform(filter(sequence(0, size(_chosen)), j -> j < size(_chosen) and
                             (j = 0 or shiftright(_chosen[j], {bin_of}) <> shiftright(_chosen[j - 1], {bin_of}))),
                      j -> shiftleft(shiftright(_chosen[j], {bin_of}), 32) | (4294967295L & case
                          when j + 1 = size(_chosen) or shiftright(_chosen[j], {bin_of}) <> shiftright(_chosen[j + 1], {bin_of})
                              then xxhash64(shiftright(_chosen[j], {PLACE_BITS}))
                          when (_chosen[j] & {low}L) < (_chosen[j + 1] & {low}L)
                              then xxhash64(shiftright(_chosen[j], {PLACE_BITS}), shiftright(_chosen[j + 1], {PLACE_BITS}))
                          else xxhash64(shiftright(_chosen[j + 1], {PLACE_BITS}), shiftright(_chosen[j], {PLACE_BITS})) end))"""),
    }
    for name, step in steps.items():
        df = df.withColumn(name, step)
    return df.drop(*(name for name in steps if name != out))


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins used by either text whose tuples agree; 1 for two texts without words.

    Two texts that both have bins of characters are compared by these, others by words.
    """
    def of_characters(x: Column) -> Column:
        return F.shiftright(x, 32) >= FIRST_CHARACTER_BIN

    def share(a: Column, b: Column) -> Column:
        used = F.size(F.array_union(*(F.transform(f, lambda x: F.shiftright(x, 32)) for f in (a, b))))
        return F.when(used == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / used)

    return F.when(F.exists(a, of_characters) & F.exists(b, of_characters), share(F.filter(a, of_characters), F.filter(b, of_characters))
                  ).otherwise(share(*(F.filter(f, lambda x: ~of_characters(x)) for f in (a, b))))


def with_next(df: DataFrame, id_col: str, columns: list[str], buckets: int) -> DataFrame:
    """Add the struct ``following``: ``columns`` of the row with the next higher id; the first follows the last.

    Rows move once, to a bucket of consecutive ids, which is a task of its own;
    the first row of each bucket also goes to the bucket before it, so every
    row meets its next.
    """
    shares = [i / buckets for i in range(1, buckets)]
    # ``buckets`` numbers at most reach the driver, here and below.
    bounds = sorted(set(df.agg(F.percentile_approx(id_col, shares, 10 * buckets)).first()[0] or [])) if shares else []
    bucket = F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda b: b < F.col(id_col)))
    starts = sorted(tuple(r) for r in df.groupBy(bucket.alias("b")).agg(F.min(id_col)).collect())
    before = [(first, starts[i - 1][0]) for i, (_, first) in enumerate(starts)]
    doubled = df.sparkSession.createDataFrame(before, "_first bigint, _before int")
    placed = (df.join(F.broadcast(doubled), F.col(id_col) == F.col("_first"), "left")
              .withColumn("_at", F.explode(F.filter(F.array(
                  F.struct(bucket.alias("bucket"), F.lit(False).alias("extra")),
                  F.struct(F.col("_before").alias("bucket"), F.lit(True).alias("extra"))), lambda a: a["bucket"].isNotNull())))
              .withColumns({"_bucket": F.col("_at.bucket"), "_extra": F.col("_at.extra")})
              .repartitionById(buckets, "_bucket"))
    order = Window.partitionBy("_bucket").orderBy("_extra", id_col)
    return (placed.withColumn("following", F.lead(F.struct(*columns)).over(order)).where("not _extra")
            .drop("_first", "_before", "_at", "_bucket", "_extra"))


def compare_edited(docs: DataFrame, k: int = 3, id_col: str = "doc_id", text_col: str = "text",
                   buckets: int | None = None) -> DataFrame:
    """Fingerprint every text and the same text with its second half taken from the next document.

    Returns doc_id, text, edited_text, their fingerprints (arrays) and the
    likeness (0 to 1) of the first to the edited text (``near_edited``) and
    to the next document (``near_next``). A null text counts as empty; ids
    must be unique and not null; other columns are ignored; an empty table
    gives an empty result.
    """
    count = buckets or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The fingerprint moves along with its text, so the next document's is at hand.
    rows = with_next(with_fingerprint(rows, "text", "fingerprint", k), "doc_id", ["text", "fingerprint"], count)
    half = F.floor(F.length("text") / 2).cast("int")
    rows = rows.withColumn("edited_text", F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                                                   F.substring("following.text", F.lit(1), half)))
    return with_fingerprint(rows, "edited_text", "edited_fingerprint", k).select(
        "doc_id", "text", "edited_text", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("following.fingerprint")).alias("near_next"))
