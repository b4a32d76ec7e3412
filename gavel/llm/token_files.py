"""Token ids of a corpus in compressed blocks, written and read by Spark.

Documents are range-partitioned by id, so each partition becomes one shard of
consecutive documents. A shard holds segments of whole documents, and a
segment's payload holds blocks in patched frame-of-reference form: the block
minimum is subtracted, the differences are packed at the bit width that a
percentile of them needs, and the few that need more go to an exception list.
``block_starts`` indexes the blocks within the payload.

The rows of a shard are Parquet rows, so Spark's committer keeps the files
whole when executors are lost, on any storage that Spark can write.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tokens import encoder

BLOCK = 4096
HEADER = struct.Struct("<IIII")  # values, minimum, bit width, exceptions
SEGMENT_SCHEMA = ("shard int, segment int, segment_start bigint, n_ids bigint, doc_ids array<bigint>, "
                  "lengths array<bigint>, block_starts array<bigint>, payload binary")
DOCUMENT_SCHEMA = "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, ids binary"


def pack_block(values: np.ndarray, percentile: float) -> bytes:
    """One block of unsigned 32-bit values in patched frame-of-reference form."""
    low = int(values.min())
    rest = values - np.uint32(low)
    k = min(len(rest) - 1, int(len(rest) * percentile))
    width = int(np.partition(rest, k)[k]).bit_length()
    over = np.flatnonzero(rest >= 1 << width) if width < 32 else np.empty(0, dtype=np.int64)
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    packed = np.packbits(bits[:, :width], bitorder="little")
    return b"".join((HEADER.pack(len(values), low, width, len(over)), packed.tobytes(),
                     over.astype("<u4").tobytes(), rest[over].astype("<u4").tobytes()))


def unpack_block(payload: memoryview, start: int) -> np.ndarray:
    """The values of the block that begins at ``start``."""
    n, low, width, n_over = HEADER.unpack_from(payload, start)
    start += HEADER.size
    size = (n * width + 7) // 8
    packed = np.frombuffer(payload, np.uint8, size, start)
    bits = np.zeros((n, 32), dtype=np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=n * width, bitorder="little").reshape(n, width)
    values = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    over = np.frombuffer(payload, "<u4", n_over, start + size)
    values[over] = np.frombuffer(payload, "<u4", n_over, start + size + 4 * n_over)
    return values + np.uint32(low)


def with_end(flat: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each document."""
    return (np.insert(flat, offsets[1:], np.uint32(end_id)).astype("<u4"),
            offsets + np.arange(len(offsets)))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text", shards: int | None = None,
                      segment_ids: int = 1 << 18, percentile: float = 0.99) -> None:
    """Encode every text (null: empty), in ascending order of ``id_col``, into files at ``path``.

    Other columns are ignored. Rows with a null id come first; rows that
    repeat an id keep their own entries. A document longer than
    ``segment_ids`` has a segment of its own. An empty table gives no segments.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, segment, start = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[np.ndarray, np.ndarray, list]] = []

        def flush() -> pa.RecordBatch:
            nonlocal segment, start
            ids = np.concatenate([h[0] for h in held])
            blocks = [pack_block(ids[i:i + BLOCK], percentile) for i in range(0, len(ids), BLOCK)]
            sizes = np.cumsum([0, *map(len, blocks)])[:-1]
            row = {"shard": shard, "segment": segment, "segment_start": start, "n_ids": len(ids),
                   "doc_ids": [d for h in held for d in h[2]],
                   "lengths": np.concatenate([h[1] for h in held]).tolist(),
                   "block_starts": sizes.tolist(), "payload": b"".join(blocks)}
            segment, start = segment + 1, start + len(ids)
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=SEGMENT_ARROW)

        waiting = 0
        for batch in batches:
            flat, offsets = with_end(*encoder(tokenizer).encode(batch.column(1)), end_id)
            keys, first = batch.column(0).to_pylist(), 0
            while first < len(keys):
                # As many whole documents as the segment still takes, one at least.
                room = offsets[first] + segment_ids - waiting
                last = max(first + 1, int(np.searchsorted(offsets, room, "right")) - 1)
                held.append((flat[offsets[first]:offsets[last]], np.diff(offsets[first:last + 1]),
                             keys[first:last]))
                waiting += offsets[last] - offsets[first]
                first = last
                if first < len(keys) or waiting >= segment_ids:
                    yield flush()
                    waiting = 0
        if held:
            yield flush()

    spark = docs.sparkSession
    count = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange(count, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, SEGMENT_SCHEMA).write.parquet(path))


SEGMENT_ARROW = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int32()), ("segment_start", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("block_starts", pa.list_(pa.int64())), ("payload", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: its position in the corpus and its ids.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                payload = memoryview(row["payload"])
                ids = np.concatenate([unpack_block(payload, s) for s in row["block_starts"]])
                offsets = np.cumsum([0, *row["lengths"]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(np.full(len(offsets) - 1, row["shard"], dtype=np.int32)),
                    pa.array(offsets[:-1] + row["segment_start"]),
                    pa.array(row["lengths"], pa.int64()), id_arrays(ids, offsets),
                ], names=["doc_id", "shard", "start_in_shard", "n_tokens", "ids"])

    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row per shard, so neither the running sum nor the broadcast grows with the documents.
    sizes = segments.groupBy("shard").agg(F.sum("n_ids").alias("n")).selectExpr(
        "shard", "coalesce(sum(n) over (order by shard rows between unbounded preceding and 1 preceding), 0)"
                 " as shard_start")
    return (segments.mapInArrow(read, DOCUMENT_SCHEMA).join(F.broadcast(sizes), "shard")
            .select("doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"),
                    "n_tokens", "ids"))


def id_arrays(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Slices of ``ids`` as one Arrow array of binary values, without a copy for each."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])
