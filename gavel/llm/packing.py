"""Packing documents into training sequences of one fixed length.

Documents longer than a sequence fill whole sequences and leave a rest. The
rests and the short documents are packed by their lengths alone: the
histogram of lengths has at most ``sequence_length`` entries, however large
the corpus, so patterns of lengths are planned on it and then joined back to
the pieces by each piece's rank among those of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.staging import Workspace
from gavel.llm.token_files import id_arrays, with_end
from gavel.llm.tokens import encoder

PIECE_SCHEMA = ("doc_id bigint, start bigint, length int, doc_tokens bigint, ids binary, "
                "task int, rank_in_task bigint")


def plan_packs(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how often each is used, shortest pack first.

    Lengths are placed from the longest down. Each goes to the packs with the
    most space left, as long as it fits there, and otherwise opens packs that
    hold as many of it as fit.
    """
    room: dict[int, list[tuple[list[int], int]]] = {}

    def keep(pack: list[int], n: int) -> None:
        if n:
            room.setdefault(size - sum(pack), []).append((pack, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            space = max((s for s, packs in room.items() if packs), default=0)
            if space < length:
                per_pack = size // length
                keep([length] * per_pack, left // per_pack)
                keep([length] * (left % per_pack), int(left % per_pack > 0))
                break
            pack, n = room[space].pop()
            used = min(n, left)
            keep(pack, n - used)
            keep([*pack, length], used)
            left -= used
    return [p for _, packs in sorted(room.items()) for p in packs]


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``size`` ids of every document, numbered by length within each task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            flat, offsets = with_end(*encoder(tokenizer).encode(batch.column(1)), end_id)
            totals = np.diff(offsets)
            pieces = -(-totals // size)
            doc = np.repeat(np.arange(len(totals)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            length = np.minimum(size, totals[doc] - start)
            order = np.argsort(length, kind="stable")
            groups = np.bincount(length, minlength=size + 1)
            rank = np.empty(len(doc), dtype=np.int64)
            rank[order] = np.arange(len(doc)) - np.repeat(np.cumsum(groups) - groups, groups)
            rank += seen[length]
            seen += groups
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(doc)), pa.array(start), pa.array(length.astype(np.int32)),
                pa.array(totals[doc]), id_arrays(flat, np.append(offsets[doc] + start, len(flat))),
                pa.array(np.full(len(doc), task, dtype=np.int32)), pa.array(rank),
            ], names=["doc_id", "start", "length", "doc_tokens", "ids", "task", "rank_in_task"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, PIECE_SCHEMA))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text",
                   workspace: Workspace | None = None, ids_as: Column | None = None) -> DataFrame:
    """Assign every piece of every document to a place in a sequence of ``size`` ids.

    Returns doc_id, start (ids of the document before the piece), length,
    doc_tokens, ids (little-endian unsigned 32-bit), sequence_id and offset.
    A null text counts as empty and still has its end id; other columns are
    ignored; rows that repeat an id are packed each on its own; an empty
    table gives an empty result. ``ids_as`` replaces the ids by an expression
    of them, such as a checksum, before they move to their places.
    """
    store = workspace or Workspace(docs.sparkSession)
    pieces = store.write(cut_documents(docs, tokenizer, end_id, size, id_col, text_col), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    # At most one row for each possible length reaches the driver.
    counts = {r["length"]: r["total"] for r in per_task.groupBy("length").agg(F.sum("n").alias("total")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    slots, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for pack, n in plan_packs(counts, size):
        offset = 0
        for length in pack:
            slots.append((length, used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    slots.sort()
    lengths, firsts, sequences, offsets = (np.array(c, dtype=np.int64) for c in zip(*slots)) if slots else [np.empty(0, np.int64)] * 4
    starts = (lengths << 48) + firsts

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        slot = np.searchsorted(starts, (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[slot] + rank.to_numpy() - firsts[slot],
                             "offset": offsets[slot]})

    if ids_as is not None:
        pieces = pieces.withColumn("ids", ids_as)
    return (pieces.join(bases, ["length", "task"])
            .withColumn("_place", place("length", F.col("base") + F.col("rank_in_task")))
            .select("doc_id", "start", F.col("length").cast("bigint").alias("length"), "doc_tokens", "ids",
                    "_place.sequence_id", "_place.offset"))
