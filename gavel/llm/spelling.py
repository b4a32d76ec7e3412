"""Spelling variants: each rare word beside the frequent word one letter away.

Nearly all strings one edit away from a word are no words. So the edits of
every word are first probed against Bloom filters of the vocabulary, one per
word length, which are small enough to broadcast. Only edits that a filter
lets through move, to a join with the vocabulary that removes false positives.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.staging import Workspace

LETTERS = "a-zÀ-ÿ"
RUN = re.compile(f"[{LETTERS}]+")
# All letters lie below code point 256, so a word has one byte for each.
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], dtype=np.uint8)
BASE = np.uint64(0x9E3779B97F4A7C15)
SLICE = 4096
TILE = 1 << 20
LONG_TEXT = 1 << 20


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5,
                held: int = 300_000) -> DataFrame:
    """word and n of all runs of letters with A-Z in lower case, by length and number of occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            kept = [(w, n) for w, n in found.items() if len(w) >= min_length]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()),
                                               pa.array([n for _, n in kept], pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                lowered = lower_ascii(text.as_py() or "")
                found.update(RUN.findall(lowered) if len(lowered) < LONG_TEXT
                             else (m[0] for m in RUN.finditer(lowered)))
                if len(found) > held:
                    yield flush()
        yield flush()

    return (docs.select(text_col).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def powers(length: int) -> np.ndarray:
    """The weight of each letter of a word in its hash, which is their weighted sum."""
    factors = np.full(length, BASE, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)[::-1]


def probes(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter block of each hash and the five bits that it sets there."""
    mixed = hashes ^ (hashes >> np.uint64(31))
    mixed = mixed * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    block = (mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    bits = np.zeros_like(mixed)
    for i in range(5):
        bits |= np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))
    return block.astype(np.int64), bits


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and letters, one row per word, for each length among ``words``."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for length in np.unique(sizes):
        rows = np.flatnonzero(sizes == length)
        letters = "".join([words[i] for i in rows]).encode("latin-1")
        yield rows, np.frombuffer(letters, dtype=np.uint8).reshape(-1, length)


class WordFilters:
    """Sizes of the Bloom filters: one for each word length, the longest lengths sharing one."""

    def __init__(self, counts: dict[int, int], longest: int, max_bytes: int):
        self.longest = longest
        share = min(0.5, max_bytes / 8 / max(1, sum(counts.values())))
        self.blocks = {length: max(64, int(n * share)) for length, n in counts.items()}

    def shard(self, length: int) -> int:
        return min(length, self.longest)

    def build(self, vocabulary: DataFrame) -> dict[int, np.ndarray]:
        """Fill the filters on the executors, in slices, and gather them: never more than their fixed size."""
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, letters in by_length(batch.column(0).to_pylist()):
                    shard = self.shard(letters.shape[1])
                    block, bits = probes(letters @ powers(letters.shape[1]), self.blocks[shard])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(block), shard, dtype=np.int32)), pa.array((block // SLICE).astype(np.int32)),
                         pa.array((block % SLICE).astype(np.int32)), pa.array(bits.view(np.int64))],
                        names=["shard", "part", "block", "bits"])

        def fill(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            part = np.zeros(SLICE, dtype=np.int64)
            np.bitwise_or.at(part, rows["block"].to_numpy(), rows["bits"].to_numpy())
            return pa.table({"shard": [key[0]], "part": [key[1]], "filled": [part.tobytes()]},
                            schema=pa.schema([("shard", pa.int32()), ("part", pa.int32()), ("filled", pa.binary())]))

        placed = vocabulary.select("word").mapInArrow(place, "shard int, part int, block int, bits bigint")
        single = placed.groupBy("shard", "part", "block").agg(F.bit_or("bits").alias("bits"))
        filters = {shard: np.zeros(-(-n // SLICE) * SLICE, dtype=np.uint64) for shard, n in self.blocks.items()}
        for row in single.groupBy("shard", "part").applyInArrow(fill, "shard int, part int, filled binary").collect():
            filters[row["shard"]][row["part"] * SLICE:][:SLICE] = np.frombuffer(row["filled"], dtype=np.uint64)
        return filters


def tiles(letters: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Cut a table of letters into parts of bounded size."""
    width = min(letters.shape[1], TILE)
    for top in range(0, len(letters), step := max(1, TILE // width)):
        for left in range(0, letters.shape[1], width):
            yield slice(top, top + step), slice(left, left + width)


def likely_edits(letters: np.ndarray, filters: dict[int, np.ndarray],
                 sizes: WordFilters) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Row numbers and edited words that the filters let through.

    Edits are one letter left out, or one replaced by a later one of the
    alphabet. Each pair of near words is found once this way, from one of the two.
    """
    length = letters.shape[1]
    weight, codes = powers(length), letters.astype(np.uint64)
    whole = codes @ weight

    def known(hashes: np.ndarray, shard: int) -> np.ndarray:
        block, bits = probes(hashes, sizes.blocks[shard])
        return filters[shard][block] & bits == bits

    same, shorter = sizes.shard(length), sizes.shard(length - 1)
    for rows, columns in tiles(letters):
        part = letters[rows, columns]
        for letter in ALPHABET:
            changed = whole[rows, None] + (np.uint64(letter) - codes[rows, columns]) * weight[columns]
            row, place = np.nonzero((part < letter) & known(changed, same))
            if len(row):
                edited = letters[row + rows.start]
                edited[np.arange(len(row)), place + columns.start] = letter
                yield row + rows.start, [e.tobytes().decode("latin-1") for e in edited]
    if shorter not in filters:
        return
    # The letters before the gap lose one power of the base; those after it keep theirs.
    before = np.zeros(len(letters), dtype=np.uint64)
    after = whole
    lower = np.append(weight[1:], np.uint64(0))
    for place in range(length):
        after = after - codes[:, place] * weight[place]
        fresh = letters[:, place] != letters[:, place - 1] if place else np.ones(len(letters), dtype=bool)
        row = np.flatnonzero(fresh & known(before + after, shorter))
        if len(row):
            yield row, [e.tobytes().decode("latin-1") for e in np.delete(letters[row], place, axis=1)]
        before = before + codes[:, place] * lower[place]


def near_words(vocabulary: DataFrame, workspace: Workspace, longest: int = 40,
               max_filter_bytes: int = 64 << 20) -> DataFrame:
    """Both directions (word, near, near_n) of all pairs of words that one edit turns into each other.

    ``vocabulary`` has each word once, with its count n. The filters take 32
    bits a word until they reach ``max_filter_bytes``; a larger vocabulary
    lets more false positives through to the join, and changes no result.
    """
    shard = F.least(F.length("word"), F.lit(longest)).alias("shard")
    sizes = WordFilters({r["shard"]: r["count"] for r in vocabulary.groupBy(shard).count().collect()},
                        longest, max_filter_bytes)
    filters = vocabulary.sparkSession.sparkContext.broadcast(sizes.build(vocabulary))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            for numbers, letters in by_length(words):
                for row, edited in likely_edits(letters, filters.value, sizes):
                    row = numbers[row]
                    yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in row]), pa.array(counts[row]),
                                                      pa.array(edited)], names=["a", "a_n", "b"])

    spread = vocabulary.select("word", "n").repartition("word")
    likely = spread.mapInArrow(edit, "a string, a_n bigint, b string")
    pairs = workspace.write(likely.join(vocabulary.selectExpr("word as b", "n as b_n"), "b"), "near-words")
    filters.unpersist()
    return pairs.selectExpr("a as word", "b as near", "b_n as near_n").union(pairs.selectExpr("b", "a", "a_n"))


def follow(forms: DataFrame, steps: int, workspace: Workspace) -> DataFrame:
    """The last word (word, root) that each word's chain of forms reaches within ``steps``, doubling the reach."""
    reached = forms.selectExpr("word", "form as root")
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        beyond = reached.selectExpr("word as root", "root as next")
        reached = workspace.write(reached.join(beyond, "root", "left").selectExpr("word", "coalesce(next, root) as root"),
                                  "roots")
    return reached


def group_spellings(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5,
                    dominance: int = 5, workspace: Workspace | None = None) -> DataFrame:
    """Every word of the texts with the form that it is probably a misspelling of.

    Returns word, form, root, n, n_near and form_n. Words are runs of letters
    (a-z after lower-casing A-Z, and the accented letters of Latin-1) with at
    least ``min_length`` letters and ``min_count`` occurrences. ``form`` is the
    most frequent word one edit away, the first in order of code points among
    equals, if it occurs at least ``dominance`` times as often; else null.
    ``root`` is where the chain of forms ends.

    Null and empty texts have no words; repeated rows count each time; other
    columns are ignored; an empty table gives no rows.
    """
    if dominance < 2:
        raise ValueError("a form must be at least twice as frequent, or chains of forms might not end")
    store = workspace or Workspace(docs.sparkSession)
    vocabulary = store.write(count_words(docs, text_col, min_length, min_count), "vocabulary")
    best = (near_words(vocabulary, store).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    found = store.write(
        vocabulary.join(best, "word", "left").selectExpr(
            "word", "n", "coalesce(n_near, 0L) as n_near", f"-best.less >= {dominance} * n as formed", "best")
        .selectExpr("word", "if(formed, best.near, null) as form", "n", "n_near", "if(formed, -best.less, null) as form_n"),
        "forms")
    most = vocabulary.agg(F.max("n")).first()[0] or min_count
    steps = 1 + int(math.log(max(1, most / min_count), dominance))
    roots = follow(found.where("form is not null"), steps, store)
    return (found.join(roots, "word", "left")
            .selectExpr("word", "form", "coalesce(root, word) as root", "n", "n_near", "form_n"))
