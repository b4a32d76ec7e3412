"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most three bits differ in at most one bit
within one of their halves. So each half is indexed under all its variants
with one bit deleted: an equality join on these finds every such pair, and
the full distance then confirms it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gavel.llm.components import connected_components
from gavel.llm.staging import Workspace

SEED = 42


def simhash(text: bytes, shingle: int) -> int:
    """Majority bits of the hashes of all word shingles; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[:max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)], dtype=">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint of every document. A null text has no words."""
    @F.pandas_udf("bigint")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = [simhash(bytes(t), shingle) if t is not None else 0 for t in texts]
            yield pd.Series(np.array(values, dtype=np.uint64).astype(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"),
                       fingerprint(F.col(text_col).cast("binary")).alias("fingerprint"))


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits. NumPy counts those of the magnitude if a number has a sign."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Enough links between close values to connect all that are linked, not every pair."""
    links, rest = [], values
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            value = reached.pop()
            near = distance(value, rest) <= max_bits
            if near.any():
                links.append((np.full(near.sum(), value), rest[near]))
                reached.extend(rest[near])
                rest = rest[~near]
    return links


def _half_keys(value: str, half_bits: int) -> str:
    """SQL for the key of the half and deleted bit that column ``slot`` numbers."""
    half = f"(shiftrightunsigned({value}, {half_bits} * (slot div {half_bits})) & {(1 << half_bits) - 1}L)"
    return f"(cast(slot as bigint) << 32) | ({half} & ~(1L << (slot % {half_bits})))"


def link_fingerprints(distinct: DataFrame, workspace: Workspace, max_bits: int = 3,
                      bucket: int = 4096) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` has each fingerprint once. Halves that more than half of
    ``bucket`` fingerprints share are indexed a second time by the other half,
    cut in two in the same way, so no bucket grows with the number of rows:
    only 18 bits are then left open.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves find fingerprints that differ in at most 3 bits")
    slots = distinct.selectExpr("fingerprint", "explode(sequence(0, 63)) as slot")
    keyed = slots.selectExpr("fingerprint", f"{_half_keys('fingerprint', 32)} as key", "slot")
    shared = (distinct.selectExpr("explode(array(struct(0 as half, fingerprint & 4294967295L as value), struct(1 as half, "
                                  "shiftrightunsigned(fingerprint, 32) as value))) as part")
              .groupBy("part.half", "part.value").count().where(F.col("count") > bucket // 2))
    crowded = workspace.write(
        shared.selectExpr("half", "value", "explode(sequence(0, 31)) as bit")
        .selectExpr("(cast(32 * half + bit as bigint) << 32) | (value & ~(1L << bit)) as key").distinct(), "crowded")
    if crowded.isEmpty():
        keyed = keyed.selectExpr("key", "-1L as second_key", "fingerprint")
    else:
        marked = keyed.join(crowded.withColumn("crowded", F.lit(True)), "key", "left")
        other = "if(slot < 32, shiftrightunsigned(fingerprint, 32), fingerprint & 4294967295L)"
        again = (marked.where("crowded").selectExpr("key", "fingerprint", f"{other} as other",
                                                    "explode(sequence(0, 31)) as slot")
                 .selectExpr("key", f"{_half_keys('other', 16)} as second_key", "fingerprint"))
        keyed = marked.where("crowded is null").selectExpr("key", "-1L as second_key", "fingerprint").union(again)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty((0, 3), dtype=np.int64)]

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            fresh = np.any(rows[1:, :2] != rows[:-1, :2], axis=1)
            starts = np.concatenate(([0], np.flatnonzero(fresh) + 1))
            sizes = np.diff(np.append(starts, len(rows)))
            values, pairs = rows[:, 2], starts[sizes == 2]
            near = distance(values[pairs], values[pairs + 1]) <= max_bits
            found = [(values[pairs[near]], values[pairs[near] + 1])]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
                found += spanning_links(values[start:start + size], max_bits)
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            rows = np.column_stack([c.to_numpy() for c in batch.columns])
            if not len(rows):
                continue
            # The last bucket may go on in the next batch.
            last = int(np.argmax(np.all(rows[:, :2] == rows[-1, :2], axis=1)))
            if last or (held[-1].size and np.any(held[-1][-1, :2] != rows[0, :2])):
                ready = np.concatenate([*held, rows[:last]])
                held = [rows[last:]]
                yield linked(ready)
            else:
                held.append(rows)
        rows = np.concatenate(held)
        if len(rows):
            yield linked(rows)

    return (keyed.repartition("key", "second_key").sortWithinPartitions("key", "second_key")
            .mapInArrow(link, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text", workspace: Workspace | None = None) -> DataFrame:
    """The fingerprint of every document and the group that it belongs to.

    Returns doc_id, fingerprint (bigint) and component_id, the smallest
    doc_id that links reach, itself included. Null and empty texts have
    fingerprint zero and are linked like any other. Other columns are
    ignored; rows that repeat a doc_id each get a row; an empty table gives
    an empty result.
    """
    store = workspace or Workspace(docs.sparkSession)
    rows = store.write(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = store.write(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    stars = connected_components(link_fingerprints(distinct.select("fingerprint"), store, max_bits), store)
    linked = stars.unionByName(stars.selectExpr("root as node", "root").distinct())
    lowest = (linked.join(distinct, F.col("node") == F.col("fingerprint"))
              .groupBy("root").agg(F.min("first_id").alias("component_id")))
    groups = linked.join(lowest, "root").select(F.col("node").alias("fingerprint"), "component_id")
    named = (distinct.join(groups, "fingerprint", "left")
             .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
