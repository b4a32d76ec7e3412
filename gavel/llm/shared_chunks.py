"""Token ids of whole texts, with text that many documents share encoded once.

A rolling hash cuts texts where their content says so, so equal passages fall
into equal chunks wherever they stand. The chunks that recur most are encoded
once and sent to every worker. At each joint between chunks the text is
encoded anew, out to the nearest word start on either side: from there on both
encodings agree, whatever stands beyond.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from gavel.llm.tokens import byte_letters, encoder

WINDOW = 32
MIN_CHUNK = 64
# White space ends every token before it, unless that ends in white space too.
WORD_START = re.compile(r"(?<=\S)(?=[ \t-\r])")
# Texts encoded at a time, as the encoder needs many times their size.
TEXTS_AT_ONCE = 500
LAST_WORD_START = re.compile(r"(?s:.*)(?<=\S)(?=[ \t-\r])")


class Chunk(NamedTuple):
    """An encoded chunk: the places of its first and last word start, and the ids of the text between these."""

    first: int
    last: int
    ids: bytes


def cut_points(data: np.ndarray, chunk_bytes: int) -> np.ndarray:
    """Places in UTF-8 ``data`` where the hash of the 32 bytes before them says to cut.

    Of places closer than 64 bytes only the first counts, so that text of
    short repeats isn't cut to pieces.
    """
    rolling, factor, width = data.astype(np.uint32) * np.uint32(0x9E3779B1), 0x01000193, 1
    while width < WINDOW:
        rolling[width:] += rolling[:-width] * np.uint32(factor)
        factor, width = factor * factor % (1 << 32), 2 * width
    rolling ^= rolling >> np.uint32(15)
    places = np.flatnonzero(rolling * np.uint32(0x85EBCA77) < np.uint32((1 << 32) // chunk_bytes)) + 1
    places = places[places < len(data)]
    places = places[(data[places] & 0xC0) != 0x80]
    return places[np.diff(places, prepend=-MIN_CHUNK) >= MIN_CHUNK]


def chunks_of(texts: pa.Array, chunk_bytes: int) -> Iterator[list[bytes]]:
    """The chunks of each text; none for a null or empty one."""
    for text in texts.cast(pa.large_binary()):
        data = text.as_buffer() if text.is_valid else b""
        if not len(data):
            yield []
            continue
        view, places = memoryview(data), [0]
        if len(data) > WINDOW:
            places += cut_points(np.frombuffer(data, dtype=np.uint8), chunk_bytes).tolist()
        places.append(len(data))
        yield [bytes(view[a:b]) for a, b in zip(places[:-1], places[1:], strict=True)]


def signed(chunk: bytes) -> int:
    return xxh3_64_intdigest(chunk) - (1 << 63)


def shared_chunks(docs: DataFrame, tokenizer: str, text_col: str, chunk_bytes: int, max_shared: int) -> dict[bytes, Chunk]:
    """The ``max_shared`` chunks that recur most, each encoded once, by their bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [signed(c) for chunks in chunks_of(batch.column(0), chunk_bytes) for c in chunks]
            values, counts = np.unique(np.array(hashes, dtype=np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], names=["chunk", "n"])

    texts = docs.select(text_col)
    most = (texts.mapInArrow(count, "chunk bigint, n bigint").groupBy("chunk").agg(F.sum("n").alias("n"))
            .where("n > 1").orderBy(F.desc("n"), "chunk").limit(max_shared))
    wanted = docs.sparkSession.sparkContext.broadcast({r["chunk"] for r in most.collect()})

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = {}
            for chunks in chunks_of(batch.column(0), chunk_bytes):
                for chunk in chunks:
                    key = signed(chunk)
                    if key in wanted.value and key not in seen:
                        seen.add(key)
                        found[key] = chunk
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())],
                                             names=["chunk", "bytes"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, bodies, edges = [], [], []
            for chunk in batch.column(0).to_pylist():
                text = chunk.decode()
                first, last = WORD_START.search(text), LAST_WORD_START.match(text)
                if first and last.end() > first.end():
                    kept.append(chunk)
                    bodies.append(text[first.end():last.end()])
                    edges.append((len(text[:first.end()].encode()), len(text[:last.end()].encode())))
            flat, offsets = encoder(tokenizer).encode(pa.array(bodies, pa.string()))
            ids = [flat[a:b].astype("<u4").tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(kept, pa.binary()), pa.array([a for a, _ in edges], pa.int32()),
                 pa.array([b for _, b in edges], pa.int32()), pa.array(ids, pa.binary())],
                names=["bytes", "first", "last", "ids"])

    picked = texts.mapInArrow(pick, "chunk bigint, bytes binary").dropDuplicates(["chunk"]).select("bytes")
    encoded = picked.mapInArrow(encode, "bytes binary, first int, last int, ids binary").toLocalIterator()
    shared = {bytes(r["bytes"]): Chunk(r["first"], r["last"], bytes(r["ids"])) for r in encoded}
    wanted.unpersist()
    return shared


def join_chunks(chunks: list[bytes], shared: dict[bytes, Chunk]) -> tuple[list[bytes], list[bytes]]:
    """The stretches of a text still to be encoded, and the known ids that stand between them."""
    stretches, known, open_text = [], [], []
    for chunk in chunks:
        found = shared.get(chunk)
        if found is None:
            open_text.append(chunk)
        else:
            stretches.append(b"".join((*open_text, chunk[:found.first])))
            known.append(found.ids)
            open_text = [chunk[found.last:]]
    stretches.append(b"".join(open_text))
    return stretches, known


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text", out: str = "ids",
                 chunk_bytes: int = 256, max_shared: int = 30_000) -> DataFrame:
    """Add the column ``out``: the token ids of each text as little-endian unsigned 32-bit integers.

    The ids are those that the tokenizers library gives for the whole text
    without special tokens. Null and empty texts have none. Other columns and
    repeated rows stay as they are; a column named like ``out`` is replaced.

    Chunks have about ``chunk_bytes`` bytes. ``max_shared`` bounds what is sent
    to the workers; chunks that recur less are encoded where they stand.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        shared_chunks(docs, tokenizer, text_col, chunk_bytes, max_shared))

    def encode_some(texts: pa.Array) -> list[bytes]:
        stretches: list[bytes] = []
        between: list[list[bytes]] = []
        for chunks in chunks_of(texts, chunk_bytes):
            found, known = join_chunks(chunks, shared.value)
            stretches += found
            between.append(known)
        flat, offsets = encoder(tokenizer).encode(pa.array(stretches, pa.large_binary()).cast(pa.large_string()))
        view, places = memoryview(flat.astype("<u4").tobytes()), (4 * offsets).tolist()
        rows, at = [], 0
        for known in between:
            parts = [view[places[at]:places[at + 1]]]
            for i, ids in enumerate(known, at + 1):
                parts += ids, view[places[i]:places[i + 1]]
            rows.append(b"".join(parts))
            at += 1 + len(known)
        return rows

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = (encode_some(texts.slice(i, TEXTS_AT_ONCE)) for i in range(0, len(texts), TEXTS_AT_ONCE))
            yield pa.array([ids for part in parts for ids in part], pa.binary())

    return docs.withColumn(out, encode(F.col(text_col)))


@lru_cache(maxsize=2)
def token_bytes(path: str) -> np.ndarray:
    """The bytes of all tokens, in order of their ids."""
    tokenizer = Tokenizer.from_file(path)
    spelled = {letter: byte for byte, letter in byte_letters().items()}
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return np.array([t.translate(spelled).encode("latin-1") for t in tokens], dtype=object)


def decode_ids(ids: Column, tokenizer: str) -> Column:
    """The text of a column of token ids, special tokens included. Null ids give an empty text."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = token_bytes(tokenizer)
        for batch in batches:
            rows = (np.frombuffer(row.as_buffer(), dtype="<u4") if row.is_valid else () for row in batch)
            yield pa.array([b"".join(tokens[row]).decode(errors="replace") if len(row) else "" for row in rows], pa.string())

    return decode(ids)
