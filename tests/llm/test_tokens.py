"""The encoder of token ids: the same ids as the library, without merging the same words again."""

import random

import pyarrow as pa
from tokenizers import Tokenizer

from gavel.llm.tokens import TextEncoder, tokenizer_path


def test_ids_are_those_of_the_library():
    # Made-up texts: random rows of signs at which a tokenizer's pattern may or may not split.
    signs = ["a", "the", "é", "слово", "漢字", "'", "'s", "'ll", "’", "“", ",", "(", "×", "42", "٣", "½", "\u0301", "😀", "<", "|>",
             "<|endoftext|>", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x00", "\x1c", "\x7f"]
    rare = [*signs, "\x85", "\xa0", "\u3000"]
    rng = random.Random(7)
    encoder, library = TextEncoder(tokenizer_path(), remembered=300), Tokenizer.from_file(tokenizer_path())
    for size in (0, 1, 500, 500, 500):
        texts = [None, "", *("".join(rng.choices(rng.choice([signs, rare]), k=rng.randint(1, 12))) for _ in range(size))]
        flat, offsets = encoder.encode(pa.array(texts, pa.string()).slice(1))
        got = [flat[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        assert got == [library.encode(t, add_special_tokens=False).ids for t in texts[1:]]


def test_frequent_words_are_merged_once_however_many_others_there_are():
    encoder, merged = TextEncoder(tokenizer_path(), remembered=1000), []

    class Counted:
        def __init__(self, model):
            self.model = model

        def tokenize(self, word):
            merged.append(word)
            return self.model.tokenize(word)

    encoder.model = Counted(encoder.model)
    rng = random.Random(7)
    for _ in range(5):
        # Made-up words, each in one batch only, among a few frequent ones.
        others = ["".join(rng.choices("abcdefghij", k=12)) for _ in range(2000)]
        encoder.encode(pa.array([f"where {word} (frequent), words" for word in others]))
    assert [merged.count(word) for word in ("where", "frequent", "Ġwords")] == [1, 1, 1]
