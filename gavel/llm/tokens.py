r"""Token ids of whole texts, from a byte-level BPE file of the tokenizers library.

The library spends most of its time merging the bytes of words it has seen
before. A byte-level BPE never merges across the start of a run of white
space, nor between ASCII letters and the digits or signs beside them. So texts
are cut there, each distinct piece of a batch is encoded once, and the Python
worker remembers the ids of the pieces that it meets most.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
# White space that the tokenizer's pattern knows beyond the ASCII kinds.
RARE = "[\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
# Kinds of bytes. Texts are never cut beside OTHER, except before white space.
OTHER, SPACE, LETTER, DIGIT, SIGN = range(5)


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_letters() -> dict[int, int]:
    """The printable character by which a byte-level BPE file writes each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = sorted(set(range(256)) - set(plain))
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(rest)}


def byte_kinds(unsplit: set[str]) -> np.ndarray:
    """The kind of each byte; signs and digits in ``unsplit`` count as OTHER, like all that isn't ASCII."""
    kinds = np.full(256, OTHER, dtype=np.uint8)
    for byte in range(33, 127):
        sign = chr(byte)
        if sign.isalpha():
            kinds[byte] = LETTER
        elif sign not in unsplit:
            kinds[byte] = DIGIT if sign.isdecimal() else SIGN
    kinds[[ord(" "), *range(9, 14)]] = SPACE
    return kinds


class TextEncoder:
    """Encodes batches of texts into one flat id array with offsets.

    ``remembered`` bounds the ids kept for later batches.
    """

    def __init__(self, path: str, remembered: int = 500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = np.array([letter for _, letter in sorted(byte_letters().items())], dtype="<u4")
        # An apostrophe may belong to the letters after it, and special tokens must stay whole.
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.kinds = byte_kinds({"'"}.union(*(t.content for t in special)))
        self.remembered = remembered
        self.pieces = pa.array([], pa.large_string())
        self.ids = np.empty(0, dtype="<u4")
        self.sizes = self.uses = np.empty(0, dtype=np.int64)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the pieces of the texts begin in their UTF-8 ``data``, and its end."""
        kinds = self.kinds[data]
        before, after = kinds[:-1], kinds[1:]
        starts = np.zeros(len(data) + 1, dtype=bool)
        starts[1:-1] = (before != after) & ((after == SPACE) | ((before > SPACE) & (after > SPACE)))
        # A lone line feed or tab stands apart from what follows, unlike a blank.
        space = kinds == SPACE
        starts[2:-1] |= ~space[:-2] & space[1:-1] & (data[1:-1] != ord(" ")) & ~space[2:]
        starts[offsets] = True
        return np.flatnonzero(starts)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of ``pieces``, and how many each has. Plain words need only the merges of the model."""
        plain = [p.removeprefix(" ").isalpha() for p in pieces]
        words = "\n".join(p for p, is_word in zip(pieces, plain, strict=True) if is_word).encode()
        spelled = self.letters[np.frombuffer(words, dtype=np.uint8)].tobytes().decode("utf-32-le")
        word = iter(spelled.split(chr(self.letters[ord("\n")])))
        ids, sizes = array("I"), array("I")
        for piece, is_word in zip(pieces, plain, strict=True):
            found = [t.id for t in self.model.tokenize(next(word))] if is_word else self._whole(piece)
            ids.fromlist(found)
            sizes.append(len(found))
        return np.array(ids, dtype="<u4"), np.array(sizes, dtype=np.int64)

    def _remember(self, pieces: pa.Array, ids: np.ndarray, sizes: np.ndarray, uses: np.ndarray) -> None:
        if len(ids) > self.remembered:
            most = np.argsort(-uses, kind="stable")
            kept = np.sort(most[np.cumsum(sizes[most]) <= self.remembered // 2])
            pieces, ids = pieces.take(pa.array(kept)), spread(ids, sizes, kept)[0]
            # Older uses count less, so that the words of other texts find room.
            sizes, uses = sizes[kept], uses[kept] // 2
        self.pieces, self.ids, self.sizes, self.uses = pieces, ids, sizes, uses

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of ``texts`` (null: empty) and the offsets of each text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        rare = pc.match_substring_regex(texts, RARE)
        common = pc.if_else(rare, "", texts)
        ends = np.concatenate(([0], np.cumsum(pc.binary_length(common).to_numpy(zero_copy_only=False), dtype=np.int64)))
        data = np.frombuffer(common.buffers()[2] or b"", dtype=np.uint8)[:ends[-1]]
        starts = self._starts(data, ends)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        # The remembered pieces come first, so they keep their places in the dictionary.
        n = len(self.pieces)
        coded = pa.concat_arrays([self.pieces, pieces]).dictionary_encode()
        codes = coded.indices.to_numpy()[n:]
        ids, sizes = self._encode_pieces(coded.dictionary[n:].to_pylist())
        ids, sizes = np.concatenate((self.ids, ids)), np.concatenate((self.sizes, sizes))
        flat, offsets = spread(ids, sizes, codes)
        offsets = offsets[np.searchsorted(starts, ends)]
        uses = np.bincount(codes, minlength=len(sizes))
        uses[:n] += self.uses
        self._remember(coded.dictionary, ids, sizes, uses)
        if not pc.any(rare).as_py():
            return flat, offsets
        rows = [np.array(self._whole(t), dtype="<u4") if r else flat[a:b] for r, t, a, b
                in zip(rare.to_pylist(), texts.to_pylist(), offsets[:-1], offsets[1:], strict=True)]
        return np.concatenate(rows), np.concatenate(([0], np.cumsum([len(r) for r in rows])))


def spread(values: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs of ``values`` that ``codes`` name; also their offsets."""
    starts = np.cumsum(sizes) - sizes
    lengths = sizes[codes]
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    index = np.repeat(starts[codes] - offsets[:-1], lengths) + np.arange(offsets[-1])
    return values[index], offsets


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The Python worker's encoder, kept with its remembered words between tasks."""
    return TextEncoder(path)
