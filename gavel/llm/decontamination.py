"""Passages of benchmark items inside documents, by Wu-Manber search over words.

Every window of consecutive item words is a pattern. A table tells for each
pair of words how far the search may move on before a pattern can end there;
only where it says zero are the patterns that end in this pair compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.staging import Workspace

HITS = ("struct<n_words: bigint, n_hit: bigint, items: array<string>, "
        "spans: array<struct<start: bigint, end: bigint>>>")
# Letters in lower case, digits and all bytes beyond ASCII make words; the rest separates them.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


class WindowSearch:
    """Finds all patterns of one length in lists of words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], length: int):
        self.length, self.block = length, min(2, length)
        self.longest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.longest), length - end)
            self.ending[pattern[-self.block:]][pattern] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start and items of every occurrence."""
        shift, longest, length, block = self.shift.get, self.longest, self.length, self.block
        end = length
        while end <= len(words):
            last = tuple(words[end - block:end])
            step = shift(last, longest)
            if not step:
                items = self.ending[last].get(tuple(words[end - length:end]))
                if items:
                    yield end - length, items
                step = 1
            end += step


def searches(items: list[tuple[str, str]], window: int, short_items: bool = True) -> list[WindowSearch]:
    """A search for each length of pattern: the window and, with ``short_items``, items shorter than it."""
    patterns: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = split_words(text)
        length = min(window, len(words))
        if length < window and not short_items:
            continue
        for i in range(len(words) - length + 1 if words else 0):
            patterns[length][tuple(words[i:i + length])].add(item)
    return [WindowSearch(dict(found), length) for length, found in sorted(patterns.items())]


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", out: str = "benchmark_hits",
                   block_chars: int = 4_000_000, workspace: Workspace | None = None,
                   short_items: bool = True) -> DataFrame:
    """Add the struct ``out`` to every document: n_words, n_hit, items and spans.

    ``items`` are the ids (as text) with an occurring window; ``spans`` are
    the merged ranges of document words inside any occurrence. An item of
    fewer words than ``window`` is one pattern, or none unless
    ``short_items``; an item without words has none. Null texts have no words. A column named like ``out`` is replaced.

    Patterns go to the tasks in blocks of about ``block_chars`` characters,
    each searched in a pass of its own, so the benchmark may have any size.
    """
    texts = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    texts = texts.where("text is not null")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    found = docs.withColumn(out, F.lit(None).cast(HITS))
    store = (workspace or Workspace(docs.sparkSession)) if blocks > 1 else None
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        items = [(r["item"] or "", r["text"]) for r in part.collect()]
        found = found.withColumn(out, _searcher(items, window, short_items)(F.col(text_col), F.col(out)))
        if store:
            found = store.write(found, "searched")
    return found


def _searcher(items: list[tuple[str, str]], window: int, short_items: bool):
    @F.pandas_udf(HITS)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        tables = searches(items, window, short_items)
        for texts, earlier in batches:
            rows = []
            for text, old_items, old_spans in zip(texts, earlier["items"], earlier["spans"], strict=True):
                words = split_words(text)
                names = set(old_items) if old_items is not None else set()
                spans = [(s["start"], s["end"]) for s in old_spans] if old_spans is not None else []
                for table in tables:
                    for start, hit in table.find(words):
                        names |= hit
                        spans.append((start, start + table.length))
                spans = merge(spans)
                rows.append((len(words), sum(b - a for a, b in spans), sorted(names),
                             [{"start": a, "end": b} for a, b in spans]))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])
    return search
