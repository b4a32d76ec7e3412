"""Fill-in-the-middle examples from texts stored as seekable compressed frames.

A text is kept as independent zstandard frames with the number of text units
before each. To cut it, only the frames that hold a cut are decompressed; all
others move into the new order as they are. Digests read the frames in order,
so no step needs a long text as a whole in memory but in compressed form.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.staging import Workspace

# A unit is a word with the white space before it; white space at the end is one more.
UNIT_START = re.compile(r"(?<=[^ \t-\r])[ \t-\r]")
FRAMES = "struct<frames: array<binary>, units: array<bigint>, chars: array<bigint>>"
FRAMES_ARROW = pa.struct([("frames", pa.list_(pa.binary())), ("units", pa.list_(pa.int64())),
                          ("chars", pa.list_(pa.int64()))])
EXAMPLE = "struct<prefix_chars: bigint, middle_chars: bigint, frames: array<binary>>"
EXAMPLE_ARROW = pa.struct([("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("frames", pa.list_(pa.binary()))])
# Order of the parts in the output, each behind its mark.
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}


class Marks(NamedTuple):
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def frames(self) -> dict[str, bytes]:
        return {part: zstandard.compress(mark.encode()) for part, mark in self._asdict().items()}


def frame_texts(text: Column, frame_chars: int = 1 << 16) -> Column:
    """Each text as frames of ``frame_chars`` characters.

    ``units`` and ``chars`` count the units that start, and the characters that
    stand, before each frame; the last entry is the total. Null and empty texts have no frame.
    """
    @F.arrow_udf(FRAMES)
    def frame(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packer = zstandard.ZstdCompressor(level=3)
        for texts in batches:
            rows = []
            for value in texts:
                whole = value.as_py() or ""
                frames, units, chars = [], [0], [0]
                for start in range(0, len(whole), frame_chars):
                    part = whole[start:start + frame_chars]
                    fresh = not start or UNIT_START.match(whole, start) is not None
                    frames.append(packer.compress(part.encode()))
                    units.append(units[-1] + fresh + sum(1 for _ in UNIT_START.finditer(part)))
                    chars.append(start + len(part))
                rows.append({"frames": frames, "units": units, "chars": chars})
            yield pa.array(rows, FRAMES_ARROW)

    return frame(text)


def unpack(frame: bytes) -> str:
    return zstandard.decompress(frame).decode()


def locate(row: dict, unit: int) -> tuple[int, int]:
    """The frame in which a unit starts and its first character there; past the last unit, the end of the text."""
    units = row["units"]
    if unit == units[-1]:
        return len(row["frames"]), 0
    frame = bisect_right(units, unit) - 1
    starts = [m.start() for m in UNIT_START.finditer(unpack(row["frames"][frame]))]
    if units[frame + 1] - units[frame] > len(starts):
        starts.insert(0, 0)
    return frame, starts[unit - units[frame]]


def cut(row: dict, start: tuple[int, int], end: tuple[int, int]) -> list[bytes]:
    """The frames of a text from one place to another; those cut through are compressed anew."""
    frames, (first, a), (last, b) = row["frames"], start, end
    if first == last:
        return [zstandard.compress(unpack(frames[first])[a:b].encode())] if b > a else []
    begun = [zstandard.compress(unpack(frames[first])[a:].encode())] if a else [frames[first]]
    ended = [zstandard.compress(unpack(frames[last])[:b].encode())] if b else []
    return [*begun, *frames[first + 1:last], *ended]


def make_examples(framed: Column, form: Column, first_cut: Column, second_cut: Column,
                  marks: Marks = Marks()) -> Column:
    """The text of each row in the order that ``form`` names, cut before two of its units.

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or
    plain (as it was). The result holds the lengths of prefix and middle (null
    if plain) and the output as frames, with one for each mark.
    """
    @F.arrow_udf(EXAMPLE)
    def make(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        names = marks.frames()
        for batch in batches:
            rows = []
            for row, order, low, high in zip(*(column.to_pylist() for column in batch), strict=True):
                if order not in ORDERS:
                    rows.append({"prefix_chars": None, "middle_chars": None, "frames": row["frames"]})
                    continue
                a, b = locate(row, low), locate(row, high)
                parts = {"prefix": cut(row, (0, 0), a), "middle": cut(row, a, b),
                         "suffix": cut(row, b, (len(row["frames"]), 0))}
                before = row["chars"][a[0]] + a[1]
                rows.append({"prefix_chars": before, "middle_chars": row["chars"][b[0]] + b[1] - before,
                             "frames": [f for part in ORDERS[order] for f in (names[part], *parts[part])]})
            yield pa.array(rows, EXAMPLE_ARROW)

    return make(framed, form, first_cut, second_cut)


def digest(frames: Column) -> Column:
    """SHA-256 of the text in an array of frames, read one after the other."""
    @F.arrow_udf("string")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for row in batch:
                found = hashlib.sha256()
                for frame in row.values if row.is_valid else ():
                    found.update(zstandard.decompress(frame.as_buffer()))
                rows.append(found.hexdigest())
            yield pa.array(rows, pa.string())

    return read(frames)


def join_text(frames: Column) -> Column:
    """The text in an array of frames."""
    @F.arrow_udf("string")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([b"".join(map(zstandard.decompress, row or ())).decode() for row in batch.to_pylist()], pa.string())

    return read(frames)


def restore(frames: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The frames of the text that the output of :func:`make_examples` was made from.

    No text with a mark is cut, so a frame that equals a mark's is that mark.
    """
    place = {part: F.array_position(frames, F.lit(frame)) for part, frame in marks.frames().items()}

    def between(start: Column, end: Column) -> Column:
        return F.slice(frames, start + 1, end - start - 1)

    end = F.size(frames) + 1
    middle = between(place["middle"], end)
    return (F.when(form == "psm", F.concat(between(place["prefix"], place["suffix"]), middle,
                                           between(place["suffix"], place["middle"])))
            .when(form == "spm", F.concat(between(place["prefix"], place["middle"]), middle,
                                          between(place["suffix"], place["prefix"])))
            .otherwise(frames))


def draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2^32 for each row, from a hash of the seed and its id (null: empty)."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(hashed, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", out: str = "infilling",
                   percent: int = 50, spm_percent: int = 80, seed: int = 42, marks: Marks = Marks(),
                   frame_chars: int = 1 << 16, workspace: Workspace | None = None) -> DataFrame:
    """Add the struct ``out`` to every document: n, form and example.

    ``n`` counts the units of the text, ``form`` is psm, spm or plain, and
    ``example`` is that of :func:`make_examples`. About ``percent`` of the
    documents are cut before two random units, ``spm_percent`` of these in the
    order suffix, prefix, middle. Empty and null texts, and those that hold a
    mark, stay plain. What happens to a document depends only on its id and
    the seed, so rows that repeat an id are cut by the same draws. The other
    columns stay, without the text, which the frames hold; one named like
    ``out`` is replaced. An empty table gives no rows.
    """
    store = workspace or Workspace(docs.sparkSession)
    text = F.col(text_col)
    marked = F.greatest(*(F.contains(text, F.lit(m)) for m in marks))
    others = [c for c in docs.columns if c not in (text_col, out)]
    framed = store.write(docs.select(F.struct(*others).alias("document"), frame_texts(text, frame_chars).alias("framed"),
                                     F.coalesce(marked, F.lit(True)).alias("marked")), "frames")
    first, second, chosen, order = draws(f"document.{id_col}", seed)
    n = F.element_at("framed.units", -1)
    form = (F.when(F.col("marked") | (n == 0) | (chosen % 100 >= percent), "plain")
            .when(order % 100 < spm_percent, "spm").otherwise("psm"))
    cuts = [first % (n + 1), second % (n + 1)]
    planned = framed.select("document", "framed", n.alias("n"), form.alias("form"), F.least(*cuts).alias("low"),
                            F.greatest(*cuts).alias("high"))
    example = make_examples(F.col("framed"), F.col("form"), F.col("low"), F.col("high"), marks)
    found = planned.select("document", F.struct("n", "form", example.alias("example")).alias("found"))
    return found.select("document.*", F.col("found").alias(out))
