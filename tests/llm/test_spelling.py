"""Spelling variants against a comparison of all pairs of words, on texts made up here."""

import random
import re
from collections import Counter

import pytest

from gavel.llm.spelling import ALPHABET, WordFilters, by_length, group_spellings, likely_edits, near_words
from gavel.llm.staging import Workspace

SCHEMA = "n bigint, text string, word string, form int"


def one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(texts):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[word] = best if best and words[best] >= 5 * words[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n, len(near[w]), words.get(forms[w])) for w, n in words.items()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    stems = ["".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(40)]
    # Long words, words of one letter, and a chain in which each form is a misspelling of the next.
    stems += ["z" * 300, "z" * 299, "aaaaaaa", "aaaaaa"]
    chain = ["chainab"] * 5 + ["chainac"] * 30 + ["chainaa"] * 7 + ["Chainc"] * 160 + ["chaine"] * 801
    words = [w for s in stems for w in [s] * rng.choice([4, 5, 30, 200])] + chain
    rng.shuffle(words)
    return [None, "", " \n", "x1y2", *(" ".join(words[i:i + 50]) for i in range(0, len(words), 50))]


def test_variants_equal_a_comparison_of_all_pairs(spark, texts):
    docs = spark.createDataFrame([(1, t, "x", 2) for t in texts], SCHEMA).repartition(3)
    got = [tuple(r) for r in group_spellings(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(got) == len(set(got)) and set(got) == expected(texts)
    assert {(r[0], r[2]) for r in got} >= {("chainab", "chaine"), ("chainac", "chaine")}


def test_filters_that_are_too_small_change_nothing(spark, texts):
    counts = Counter(w.lower() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{6,}", t or ""))
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    got = [tuple(r) for r in near_words(vocabulary, Workspace(spark), max_filter_bytes=8).collect()]
    want = {(a, b, counts[b]) for a in counts for b in counts if one_edit_apart(a, b)}
    assert len(got) == len(set(got)) and set(got) == want


def test_filters_let_few_others_through(spark):
    rng = random.Random(4)
    words = sorted({"".join(rng.choices("abcdefgh", k=rng.randint(6, 8))) for _ in range(5000)})
    sizes = WordFilters({n: sum(len(w) == n for w in words) for n in (6, 7, 8)}, 40, 1 << 20)
    filters = sizes.build(spark.createDataFrame([(w,) for w in words], "word string"))
    vocabulary = set(words)
    edits = [e for _, letters in by_length(words) for _, found in likely_edits(letters, filters, sizes) for e in found]
    known = len([e for e in edits if e in vocabulary])
    tried = sum((ALPHABET > ord(letter)).sum() for word in words for letter in word)
    assert 0 < known <= len(edits) < known + 0.001 * tried


def test_an_empty_table_has_no_words(spark):
    assert group_spellings(spark.createDataFrame([], SCHEMA)).count() == 0
