"""Texts encoded by shared chunks, and cut as compressed frames, against the same done on whole texts."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gavel.llm.infilling import Marks, digest, fill_in_middle, join_text, restore
from gavel.llm.jobs import encode_and_decode, make_infilling_examples
from gavel.llm.shared_chunks import chunks_of, decode_ids, encode_texts, join_chunks, shared_chunks
from gavel.llm.tokens import tokenizer_path

SCHEMA = "doc_id bigint, text string, n int, form string, ids int, chunk string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    signs = ["a", "be", "  ", " ", "\n", "\n\n", "\t", " ", " ", "é", "日本", "語。", "12", "'s", "'", "...", "😀", "<|endoftext|>",
             "word", "Word", " The", "\x1f"]
    passages = ["".join(rng.choices(signs, k=600)) for _ in range(3)] + [
        " ".join("".join(rng.choices("etaoin", k=5)) for _ in range(400)), "x" * 3000, "ab" * 2000, " " * 2000, "日本語" * 500]
    texts = [None, "", " ", "one", " one ", "one\n", "a <P> b", *passages]
    texts += ["".join(rng.choices(signs, k=rng.randint(0, 9))) + rng.choice(passages)[rng.randint(0, 50):] + rng.choice(passages)
              for _ in range(60)]
    return [(i // 2 if i < 8 else i, t) for i, t in enumerate(texts)] + [(None, passages[0]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x", 2, "y") for i, t in rows], SCHEMA).repartition(4)


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, *map(str, r[1:])))


def test_ids_equal_those_of_whole_texts(docs, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    want = [(i, t, np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, dtype="<u4").tobytes()) for i, t in rows]
    coded = encode_texts(docs, tokenizer_path())
    got = coded.select("doc_id", "text", "ids", "n", decode_ids(F.col("ids"), tokenizer_path()).alias("back")).collect()
    assert by_id((r.doc_id, r.text, bytes(r.ids)) for r in got) == by_id(want)
    assert all(r.back == (r.text or "") and r.n == 1 for r in got)


def test_most_of_a_shared_passage_is_encoded_once(spark):
    rng = random.Random(2)
    passage = " ".join("".join(rng.choices("etaoin", k=5)) for _ in range(2000))
    texts = [f"{'x' * rng.randint(0, 99)} {i} {passage}" for i in range(20)]
    shared = shared_chunks(spark.createDataFrame([(t,) for t in texts], "text string"), tokenizer_path(), "text", 256, 1000)
    joined = [join_chunks(chunks, shared) for chunks in chunks_of(pa.array(texts), 256)]
    assert sum(len(s) for stretches, _ in joined for s in stretches) < sum(map(len, texts)) / 5


def test_cut_texts_equal_slices_of_their_units(docs, rows):
    unit = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
    # Frames of seven characters, so that cuts, units and marks fall on their borders.
    made = fill_in_middle(docs, percent=90, spm_percent=50, frame_chars=7)
    example, form = F.col("infilling.example"), F.col("infilling.form")
    got = made.select("doc_id", "n", "infilling", join_text(example["frames"]).alias("output"),
                      join_text(restore(example["frames"], form)).alias("back"),
                      digest(example["frames"]).alias("digest")).collect()
    want = []
    for doc_id, text in rows:
        text = text or ""
        units = unit.findall(text)
        key = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(key[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        before, middle, after = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or "<P>" in text or h[2] % 100 >= 90:
            want.append((doc_id, len(units), "plain", None, None, text, text))
        elif h[3] % 100 < 50:
            want.append((doc_id, len(units), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}", text))
        else:
            want.append((doc_id, len(units), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}", text))
    assert by_id((r.doc_id, r.infilling.n, r.infilling.form, r.infilling.example.prefix_chars,
                  r.infilling.example.middle_chars, r.output, r.back) for r in got) == by_id(want)
    assert all(r.digest == hashlib.sha256(r.output.encode()).hexdigest() and r.n == 1 for r in got)
    assert {r.infilling.form for r in got} == {"plain", "spm", "psm"} and "text" not in made.columns


def test_own_marks(spark):
    marks = Marks("[a]", "[b]", "[c]")
    docs = spark.createDataFrame([(i, "one two <P> three") for i in range(20)] + [(1, "has [c]")], "doc_id bigint, text string")
    got = fill_in_middle(docs, percent=100, marks=marks).select(
        "infilling.form", join_text(F.col("infilling.example.frames")).alias("output"),
        join_text(restore(F.col("infilling.example.frames"), F.col("infilling.form"), marks)).alias("back")).collect()
    assert {r.output for r in got if r.form == "plain"} == {"has [c]"}
    assert {r.back for r in got} == {"one two <P> three", "has [c]"}


def test_jobs_give_their_columns(spark, docs, rows, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    coded, made = encode_and_decode(spark, scratch).collect(), make_infilling_examples(spark, scratch).collect()
    digests = sorted(hashlib.sha256((t or "").encode()).hexdigest() for _, t in rows)
    assert sorted(r.decoded_sha256 for r in coded) == sorted(r.restored_sha256 for r in made) == digests


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert encode_texts(docs, tokenizer_path()).count() == fill_in_middle(docs).count() == 0
