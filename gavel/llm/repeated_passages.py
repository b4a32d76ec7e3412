"""Passages that repeat across documents, found with one full-text index per shard.

Every window of words has an anchor: the run of a few words within it whose
hash is smallest. Equal windows have equal anchors, so passages are dealt to
shards by their anchors, and those whose anchor occurs in one document only
cannot repeat and stay behind. Each shard indexes its distinct passages and
searches the index for all of their windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from xxhash import xxh64_intdigest

from gavel.llm.fm_index import FMIndex
from gavel.llm.staging import Workspace

ANCHOR_WORDS = 5
# Text that repeats a phrase has one anchor throughout; its stretches are cut after so many windows.
LONGEST_STRETCH = 1000


def anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each stretch of windows that share one, and where the stretches begin.

    The last begin is the number of windows.
    """
    k = min(ANCHOR_WORDS, window)
    if len(words) < window:
        return np.empty(0, np.int64), np.zeros(1, np.int64)
    hashes = np.array([xxh64_intdigest(w) for w in words], dtype=np.uint64)
    runs = hashes[:len(hashes) - k + 1].copy()
    for i in range(1, k):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(hashes) - k + 1 + i]
    runs ^= runs >> np.uint64(29)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    runs ^= runs >> np.uint64(32)
    lowest = np.lib.stride_tricks.sliding_window_view(runs, window - k + 1).min(axis=1)
    begins = np.concatenate(([0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1))
    return lowest[begins].view(np.int64), np.append(begins, len(lowest))


def _shared_anchors(docs: DataFrame, window: int) -> DataFrame:
    """doc_id and anchor, once each, for the anchors that more than one document has."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(anchors((t or b"").split(), window)[0]) for t in batch.column(1).to_pylist()]
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)) if found else pa.array([], pa.int64()), ids],
                                             names=["anchor", "doc_id"])

    def keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, held = None, None  # the anchor before the held row, and the row that waits for its successor
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, ids = (c.to_numpy() for c in batch.columns)
            if held is not None:
                keys, ids = np.append(held[0], keys), np.append(held[1], ids)
            same = keys[1:] == keys[:-1]
            shared = np.append(same, False)
            shared[1:] |= same
            shared[0] |= before is not None and before == keys[0]
            before, held = (keys[-2] if len(keys) > 1 else before), (keys[-1], ids[-1])
            yield pa.RecordBatch.from_arrays([pa.array(keys[:-1][shared[:-1]]), pa.array(ids[:-1][shared[:-1]])],
                                             names=["anchor", "doc_id"])
        if held is not None and before == held[0]:
            yield pa.RecordBatch.from_arrays([pa.array([held[0]]), pa.array([held[1]])], names=["anchor", "doc_id"])

    schema = "anchor bigint, doc_id bigint"
    # A document gives an anchor once, so no anchor can have more than a small share of the rows.
    return (docs.mapInArrow(extract, schema).repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(keep_shared, schema))


@F.pandas_udf(BinaryType())
def compress(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Each text by itself, for joins that move all of them."""
    compressor = zstandard.ZstdCompressor()
    for texts in batches:
        yield pd.Series([None if t is None else compressor.compress(bytes(t)) for t in texts], dtype=object)


def _passages(docs: DataFrame, window: int) -> DataFrame:
    """The stretches of each document (compressed) whose anchor is in its array ``shared``.

    No passage has more than LONGEST_STRETCH windows, however long its stretch is.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows: tuple[list, list, list, list, list] = ([], [], [], [], [])
            for doc_id, text, shared in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = decompress(text).split()
                keys, begins = anchors(words, window)
                for i in np.flatnonzero(np.isin(keys, shared)):
                    for a in range(int(begins[i]), int(begins[i + 1]), LONGEST_STRETCH):
                        b = min(a + LONGEST_STRETCH, int(begins[i + 1])) + window - 1
                        row = (keys[i], b" ".join(words[a:b]), doc_id, a, b - a)
                        for column, value in zip(rows, row, strict=True):
                            column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.binary()),
                                              pa.array(rows[2], pa.int64()), pa.array(rows[3], pa.int32()),
                                              pa.array(rows[4], pa.int32())],
                                             names=["anchor", "passage", "doc_id", "begin", "n_words"])
    return docs.mapInArrow(cut, "anchor bigint, passage binary, doc_id bigint, begin int, n_words int")


def _split_crowded(passages: DataFrame, window: int, crowded: int, shard_words: int, store: Workspace) -> DataFrame:
    """Deal the passages of an anchor by single windows if they are too many or too long for one shard.

    That is, if more than ``crowded`` are different or these have more than
    ``shard_words`` words. A common phrase anchors windows that share nothing
    else. Each of these gets its own hash as its anchor, so they spread over
    all shards. Text that repeats a phrase has only a few different windows.
    """
    busy = store.write(passages.select("anchor", F.xxhash64("passage"), "n_words").distinct().groupBy("anchor")
                       .agg(F.count("*").alias("passages"), F.sum("n_words").alias("words"))
                       .where((F.col("passages") > crowded) | (F.col("words") > shard_words))
                       .select("anchor", F.lit(True).alias("busy")), "crowded")

    def windows(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(words) - window), lambda i: F.struct(
            F.array_join(F.slice(words, i + 1, window), " ").cast("binary").alias("passage"), i.alias("i")))

    # As the element of an array, the words are split once a passage, not once a window.
    single = F.transform(F.array(F.split(F.col("passage").cast("string"), " ")), windows)[0]
    whole = F.array(F.struct(F.col("passage"), F.lit(0).alias("i")))
    return (passages.join(busy, "anchor", "left")
            .select("anchor", "busy", "doc_id", "begin", F.explode(F.when(F.col("busy"), single).otherwise(whole)).alias("p"))
            .select(F.when(F.col("busy"), F.xxhash64("p.passage")).otherwise(F.col("anchor")).alias("anchor"),
                    "p.passage", "doc_id", (F.col("begin") + F.col("p.i")).alias("begin")))


def _first_owners(passages: DataFrame, window: int, shard_words: int) -> DataFrame:
    """For each distinct passage, the smallest document that has each of its windows."""
    def search(shard: list[tuple[int, bytes, int]]) -> pa.RecordBatch:
        split = [p.split(b" ") for _, p, _ in shard]
        sizes = np.array([len(s) for s in split])
        coded = pa.array([w for s in split for w in (*s, b"")], pa.binary()).dictionary_encode()
        # The empty word ends each passage; no pattern contains it.
        text = coded.indices.to_numpy().astype(np.int64)
        index = FMIndex(text, len(coded.dictionary), window)
        owners = np.repeat(np.array([o for *_, o in shard]), sizes + 1)
        windows = sizes - window + 1
        firsts = np.cumsum(sizes + 1) - sizes - 1
        offsets = np.concatenate(([0], np.cumsum(windows)))
        starts = np.repeat(firsts - offsets[:-1], windows) + np.arange(offsets[-1])
        low, high = index.search(text, starts, window)
        first = owners[starts]
        repeated = np.flatnonzero(high - low > 1)
        if len(repeated):
            # Ranges of different windows do not overlap, so this reads each suffix at most once.
            lows, place = np.unique(low[repeated], return_inverse=True)
            highs = np.empty_like(lows)
            highs[place] = high[repeated]
            by_suffix = np.append(owners[index.suffixes], np.iinfo(np.int64).max)
            least = np.minimum.reduceat(by_suffix, np.column_stack((lows, highs)).ravel())[::2]
            first[repeated] = least[place]
        return pa.RecordBatch.from_arrays([
            pa.array([k for k, *_ in shard], pa.int64()), pa.array([p for _, p, _ in shard], pa.binary()),
            pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(first)),
        ], names=["anchor", "passage", "firsts"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[tuple[int, bytes, int]] = []
        n_words = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if n_words >= shard_words and row[0] != shard[-1][0]:
                    yield search(shard)
                    shard, n_words = [], 0
                shard.append(row)
                n_words += row[1].count(b" ") + 2
        if shard:
            yield search(shard)

    distinct = passages.groupBy("anchor", "passage").agg(F.min("doc_id").alias("owner"))
    return (distinct.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(index, "anchor bigint, passage binary, firsts array<bigint>"))


def remove_repeated(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
                    shard_words: int = 500_000, crowded: int = 5000, workspace: Workspace | None = None) -> DataFrame:
    """Texts without the passages that a document with a smaller id already has.

    A word goes if it lies in a run of ``window`` words that also stands in a
    document with a smaller id. Returns doc_id, n_words, n_removed and
    ``kept``, the words left, joined by one space. Words are what ASCII white
    space separates. A null text has no words; ids must be unique and not
    null; other columns are ignored; an empty table gives an empty result.
    """
    store = workspace or Workspace(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    shared = _shared_anchors(texts, window).groupBy("doc_id").agg(F.collect_list("anchor").alias("shared"))
    packed = texts.withColumn("text", compress("text"))
    passages = store.write(_passages(packed.join(shared, "doc_id").select("doc_id", "text", "shared"), window), "passages")
    passages = _split_crowded(passages, window, crowded, shard_words, store)
    owners = store.write(_first_owners(passages, window, shard_words).select(
        "anchor", F.xxhash64("passage").alias("passage_id"), "firsts"), "owners")
    # Within an anchor, a hash names a passage, so the join moves no text.
    repeats = (passages.select("anchor", F.xxhash64("passage").alias("passage_id"), "doc_id", "begin")
               .join(owners, ["anchor", "passage_id"])
               .select("doc_id", F.expr("transform(filter(sequence(0, size(firsts) - 1), i -> firsts[i] < doc_id), "
                                        "i -> i + begin)").alias("starts"))
               .where(F.size("starts") > 0)
               .groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts")))

    @F.pandas_udf("n_words bigint, n_removed bigint, kept string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        decompress = zstandard.ZstdDecompressor().decompress
        for texts, starts in batches:
            rows = []
            for text, begins in zip(texts, starts, strict=True):
                words = decompress(text).split() if text is not None else []
                if begins is None:
                    rows.append((len(words), 0, b" ".join(words).decode()))
                    continue
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, begins, 1)
                np.add.at(change, np.asarray(begins) + window, -1)
                kept = [w for w, covered in zip(words, np.cumsum(change), strict=False) if not covered]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return (packed.join(repeats, "doc_id", "left").withColumn("_cut", cut("text", "starts"))
            .select("doc_id", "_cut.n_words", "_cut.n_removed", "_cut.kept"))
