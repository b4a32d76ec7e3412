"""Each operation against a brute-force version, a round trip or held-out accuracy, on rows made up here."""

import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gavel.llm.decontamination import find_benchmark
from gavel.llm.jobs import pack_sequences, prepare
from gavel.llm.language import language_samples, predict_language
from gavel.llm.order_minhash import compare_edited
from gavel.llm.packing import pack_documents, plan_packs
from gavel.llm.perspectives import rotate_perspectives
from gavel.llm.quality import score_quality
from gavel.llm.repeated_passages import _passages, _split_crowded, anchors, compress, remove_repeated
from gavel.llm.secrets import find_secrets, list_spans, redact
from gavel.llm.simhash import link_fingerprints, near_duplicates
from gavel.llm.staging import Workspace
from gavel.llm.components import connected_components
from gavel.llm.token_files import pack_block, read_token_files, unpack_block, write_token_files
from gavel.llm.tokens import tokenizer_path

# Column names that the operations use themselves, to see that they do not clash.
SCHEMA = "doc_id bigint, text string, source string, lang string, row int, score double, fingerprint string, start int"


def words(rng, n):
    return [rng.choice("amber birch cedar delta ember fjord grove haven inlet jetty Knoll, lagoon. über café".split())
            + rng.choice(["", "s", "ing", "ed"]) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [None, "", "  \n\t ", "one", "one two", "x  y   z\n\n w", "naïve  text   here", "it's <|endoftext|> !!"]
    texts += [" ".join(words(rng, rng.choice([5, 40, 200]))) for _ in range(40)]
    long = words(rng, 6000)
    passage = words(rng, 30)
    texts += [" ".join(long), " ".join(long[:-1]), " ".join(long), "z" * 5000]
    texts += [" ".join(words(rng, 20) + passage[i:] + words(rng, 15)) for i in range(12)]
    return [(3 * i + 7, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    prepare(spark)
    return spark.createDataFrame([(d, t, f"src{d % 4}", None, 1, 0.5, "x", 2) for d, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def as_bytes(ids):
    return np.array(ids, dtype="<u4").tobytes()


def test_token_files_give_back_the_ids(spark, docs, rows, empty, encode, scratch):
    write_token_files(docs, f"{scratch}/ids", tokenizer_path(), end_id=2, shards=3, segment_ids=500)
    got = {r.doc_id: r for r in read_token_files(spark, f"{scratch}/ids").collect()}
    start = 0
    for doc_id, text in rows:
        ids = [*encode(text), 2]
        assert (got[doc_id].start, got[doc_id].n_tokens, bytes(got[doc_id].ids)) == (start, len(ids), as_bytes(ids))
        start += len(ids)
    write_token_files(empty, f"{scratch}/none", tokenizer_path(), end_id=2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("values", [[0], [7] * 50, [2**32 - 1, 0, 5], [*range(1000), 2**31]])
def test_blocks_round_trip(values):
    block = pack_block(np.array(values, dtype=np.uint32), 0.9)
    assert unpack_block(memoryview(b"skip" + block), 4).tolist() == values


def test_packing_places_every_id_once(docs, rows, empty, encode):
    got = pack_documents(docs, tokenizer_path(), size=64).collect()
    texts = {d: [*encode(t), 0] for d, t in rows}
    filled, covered = {}, {d: 0 for d in texts}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
        assert bytes(r.ids) == as_bytes(texts[r.doc_id][r.start:r.start + r.length])
        covered[r.doc_id] += r.length
    assert covered == {d: len(ids) for d, ids in texts.items()}
    assert max(filled.values()) <= 64 and sum(filled.values()) > 0.9 * 64 * len(filled)
    assert pack_documents(empty, tokenizer_path()).count() == 0


def test_packs_hold_all_lengths():
    counts = {1: 500, 3: 7, 60: 10, 64: 2}
    packs = plan_packs(counts, 64)
    assert {n: sum(p.count(n) * k for p, k in packs) for n in counts} == counts
    assert all(sum(p) <= 64 for p, _ in packs)


def plain_simhash(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, max_bits):
    """Smallest reachable position of each value, by comparing all pairs."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            low = min(root[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= max_bits)
            changed |= low != root[i]
            root[i] = low
    return root


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    values = [plain_simhash(t) for _, t in rows]
    assert [got[d].fingerprint % 2**64 for d, _ in rows] == values
    assert [got[d].component_id for d, _ in rows] == [rows[i][0] for i in groups(values, 3)]
    assert near_duplicates(empty).count() == 0


@pytest.mark.parametrize("bucket", [4096, 4])
def test_crowded_buckets_lose_no_link(spark, bucket):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(4)}
    for value in list(values):
        for _ in range(60):  # chains that wander off from a value by up to three bits a step
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    values = sorted(values)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    store = Workspace(spark)
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    stars = {r.node: r.root for r in connected_components(link_fingerprints(table, store, 3, bucket), store).collect()}
    found, want = {}, {}
    for v, s, g in zip(values, signed, groups(values, 3), strict=True):
        found.setdefault(stars.get(s, s), set()).add(v)
        want.setdefault(g, set()).add(v)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, want.values()))


def test_edited_texts_and_their_likeness(docs, rows, empty):
    got = {r.doc_id: r for r in compare_edited(docs, buckets=4).collect()}
    for i, (doc_id, text) in enumerate(rows):
        text, following = text or "", rows[(i + 1) % len(rows)][1] or ""
        half = len(text) // 2
        assert got[doc_id].edited_text == text[:len(text) - half] + following[:half]
        assert 0 <= got[doc_id].near_edited <= 1
        if text == following:
            assert got[doc_id].near_next == 1
    by_text = {}
    for doc_id, text in rows:
        by_text.setdefault(text, set()).add(tuple(got[doc_id].fingerprint))
    assert all(len(f) == 1 for f in by_text.values())
    long = [r for r in got.values() if 150 < len(r.text.split()) < 300]
    assert sum(r.near_edited > r.near_next for r in long) > 0.9 * len(long)
    assert compare_edited(empty).count() == 0


def test_order_changes_a_fingerprint(spark):
    text = words(random.Random(1), 400)
    swapped = text[200:] + text[:200]
    rows = compare_edited(spark.createDataFrame([(1, " ".join(text)), (2, " ".join(swapped))], "doc_id long, text string")).collect()
    assert 0.2 < rows[0].near_next < 1


def test_short_texts_and_scripts_without_spaces_keep_a_likeness(spark):
    rng = random.Random(8)
    han = ["".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(n)) for n in (60, 60, 3000, 3000)]
    texts = ["Call me at noon tomorrow, then.", "Rain is due over all the north.", *han, " ".join(words(rng, 300)),
             " ".join(words(rng, 60)), "", " "]
    rows = compare_edited(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    # With half of the k-mers unchanged, both of a bin's stay the smallest in about one bin of nine.
    assert all(0 < r.near_edited < 0.5 and r.near_next == 0 for r in rows[:8])
    assert 0.08 < sum(r.near_edited for r in rows[:8]) / 8 < 0.3
    assert rows[8].near_edited == rows[8].near_next == 1


def test_repeated_passages_match_brute_force(docs, rows, empty):
    seen, want = {}, {}
    split = [(d, (t or "").encode().split()) for d, t in rows]
    for doc_id, found in split:
        for i in range(len(found) - 12):
            seen.setdefault(tuple(found[i:i + 13]), doc_id)
    for doc_id, found in split:
        gone = {j for i in range(len(found) - 12) if seen[tuple(found[i:i + 13])] < doc_id for j in range(i, i + 13)}
        want[doc_id] = (len(found), len(gone), b" ".join(w for j, w in enumerate(found) if j not in gone).decode())
    for shard_words, crowded in ((500_000, 5000), (50, 5000), (50, 1)):
        got = {r.doc_id: tuple(r)[1:] for r in remove_repeated(docs, shard_words=shard_words, crowded=crowded).collect()}
        assert got == want
    assert sum(n for _, n, _ in want.values()) > 6000
    assert remove_repeated(empty).count() == 0


def test_repetitive_texts_do_not_meet_in_one_shard(spark):
    phrase = "to be or not to be that is".split()
    texts = [" ".join((phrase * 400)[:n]) for n in range(1100, 3100, 50)]
    shared = [int(a) for a in anchors(texts[0].encode().split(), 13)[0]]
    docs = spark.createDataFrame([(i, t, shared) for i, t in enumerate(texts)], "doc_id bigint, text string, shared array<bigint>")
    passages = _passages(docs.withColumn("text", compress(F.col("text").cast("binary"))), 13)
    dealt = _split_crowded(passages, 13, 5000, 2000, Workspace(spark)).select("anchor", F.col("passage").cast("string")).distinct()
    sizes = dealt.groupBy("anchor").agg(F.sum(F.size(F.split("passage", " "))).alias("words"))
    assert sizes.agg(F.max("words")).first()[0] <= 2000
    got = {r.doc_id: r.n_removed for r in remove_repeated(docs, shard_words=2000).collect()}
    # Every window of the phrase stands in the first text already.
    assert got == {i: len(t.split()) if i else 0 for i, t in enumerate(texts)}


def test_benchmark_passages_match_brute_force(spark, docs, rows, empty):
    plain = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return plain.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))

    items = [(1, " ".join(split(rows[20][1])[:25])), (2, "Two-one"), (3, ""), (4, None), (5, rows[60][1]), (1, "one TWO")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for block_chars in (4_000_000, 150):
        got = find_benchmark(docs, benchmark, block_chars=block_chars).collect()
        for r in got:
            found, hit, names = split(r.text), set(), set()
            for item, text in items:
                pattern = split(text)
                n = min(10, len(pattern))
                windows = {tuple(pattern[i:i + n]) for i in range(len(pattern) - n + 1)} if n else set()
                for i in range(len(found) - n + 1):
                    if tuple(found[i:i + n]) in windows:
                        hit.update(range(i, i + n))
                        names.add(str(item))
            assert (r.benchmark_hits.n_words, r.benchmark_hits.n_hit, r.benchmark_hits["items"]) == (
                len(found), len(hit), sorted(names))
    assert find_benchmark(empty, benchmark).count() == 0
    assert find_benchmark(docs, benchmark.limit(0)).where("benchmark_hits.n_hit > 0").count() == 0


def test_secrets_by_ownership(spark, empty):
    # Credentials made up for this test.
    shared, own = "Zx9" * 8, "Qw7" * 8
    rows = [(i, f"see {shared} é", f"team{i}") for i in range(5)]
    rows += [(10, f"key {own} end", "team1"), (11, None, None), (12, "", "a"), (12, "token: abcdef12", "a"), (13, "pwd token = 'abc'", "a"),
             (14, "é password=hunter22 then AKIA" + "B2" * 8 + " and " + "0a" * 12 + " token=tok:abcdefg", "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    listed, spans = find_secrets(docs)
    got = sorted((r.doc_id, [(s.kind, s.start, s.end) for s in r.spans]) for r in list_spans(listed, spans).collect())
    assert got == sorted([*((i, []) for i in range(5)), (10, [("owned", 4, 28)]), (11, []), (12, []), (12, [("assign", 0, 15)]),
                          (13, []), (14, [("assign", 2, 19), ("access", 25, 45), ("hex", 50, 74)])])
    cuts = list_spans(listed, spans).where("doc_id = 14").select("spans")
    text = docs.where("doc_id = 14").crossJoin(cuts).select(redact(F.col("text"), F.col("spans"))).first()[0]
    assert text == "é [SECRET] then [SECRET] and [SECRET] token=tok:abcdefg"
    assert list_spans(*find_secrets(empty)).count() == 0


def test_paths_and_hyphenated_words_are_no_secrets(spark):
    # Addresses and credentials made up for this test.
    plain = ["https://example.com/news/2021/05/long-title-of-a-story", "covid-19-related-deaths", "state-of-the-art-21st-century",
             "http://example.org/wp-content/uploads/2019/07/IMG_20190704_123456-1024x768.jpg", "backup-20210105T103000Z",
             "example.com/article/us-usa-election-idUSKBN27E1VX", "covid19vaccinationprogramme"]
    secret = ["ghp_16C7e42F292c6912E7710c838347Ae178B4a", "k3jd8fk2lq7mz09xw4ht", "9fQ/x2Lr+7TbWc81/ZpAe5Hn3+kVuY60sJdGm4oR",
              "3f2b8c1e-9d47-4a6b-8e05-7c1d2f9a4b36"]
    docs = spark.createDataFrame([(i, f"see {t} there", "a") for i, t in enumerate(plain + secret)],
                                 "doc_id bigint, text string, source string")
    assert sorted(r.value for r in find_secrets(docs)[1].collect()) == sorted(secret)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["the", "and", "ing", "er", "th"], "bb": ["sch", "ung", "ein", "keit", "zu"], "cc": ["eau", "que", "oi", "tre", "le"]}
    texts = [(lang, " ".join("".join(rng.choices(p, k=3)) for _ in range(60))) for lang, p in parts.items() for _ in range(40)]
    table = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts)], "doc_id bigint, text string, lang string")
    samples = language_samples(table.where("doc_id % 2 = 0"))
    assert set(samples) == set(parts)
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 !!", None)], table.schema)
    got = predict_language(table.where("doc_id % 2 = 1").unionByName(odd), samples, out="lang_found").collect()
    assert all(r.lang_found.lang == (r.lang or "und") and 0 <= r.lang_found.score <= 1 for r in got)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(240):
        text = words(rng, 40)
        rows.append((i, " ".join(text if i % 3 else [w.upper() + "!!" for w in text]), i, int(i % 3 > 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int, quality int")
    odd = spark.createDataFrame([(900, None, None, None), (901, "", 0, None)], table.schema)
    got = score_quality(table.unionByName(odd), table.where("doc_id < 120").select("doc_id", "quality"), metadata=("n_chars",),
                        keep=("quality",)).collect()
    assert len(got) == 242 and all(0 <= r.score <= 1 for r in got)
    late = [r for r in got if 120 <= r.doc_id < 900]
    assert sum(r.predicted == r.document.quality for r in late) > 0.95 * len(late)
    with pytest.raises(ValueError, match="quality"):
        score_quality(table, table.where("quality = 1"))


def test_perspectives(spark):
    # Dialogue made up for this test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bo", "Yes <|im_end|>"), (1, 2, "Bo", "Yes <|im_end|>"),
             (1, 300, "Ann", None), (2, 0, "system", "alone"), (3, None, None, "lost")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    got = {(r.conv_id, r.perspective, r.part): r for r in rotate_perspectives(table).collect()}
    assert set(got) == {(1, "Ann", 0), (1, "Ann", 2), (1, "Bo", 0), (1, "Bo", 2), (3, "unknown", 0)}
    bo = got[1, "Bo", 0]
    assert bo.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=Ann\nHi<|im_end|>\n"
                       "<|im_start|>assistant\nYes <| im_end|><|im_end|>\n")
    assert [bo.text[s.start:s.end] for s in bo.trained] == ["Yes <| im_end|><|im_end|>\n"]
    assert got[1, "Bo", 2].text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=Ann\n<|im_end|>\n")
    assert got[1, "Bo", 2].n_turns == 1
    assert rotate_perspectives(table.limit(0)).count() == 0


def test_a_long_dialogue_keeps_every_turn(spark):
    # Dialogue made up for this test.
    rng = random.Random(9)
    turns = [(1, 0, "system", "Be kind.")] + [(1, i, rng.choice(["Ann", "Bo", "Cy"]), f"line {i % 7}") for i in range(1, 300)]
    loose = [(1, None, "Ann", "again")] * 200 + [(1, None, "Bo", f"x{i}") for i in range(100)]
    table = spark.createDataFrame(rng.sample(turns + loose, 600) + turns[5:9], "conv_id bigint, turn int, role string, text string")
    got = rotate_perspectives(table, part_turns=128).collect()

    def render(lines, name):
        heads = {"system": "system", name: "assistant"}
        return "".join(f"<|im_start|>{heads.get(who, f'user name={who}')}\n{text}<|im_end|>\n" for _, _, who, text in lines)

    for name in ("Ann", "Bo", "Cy"):
        parts = sorted((r for r in got if r.perspective == name), key=lambda r: r.part)
        assert [r.text for r in parts[:3]] == [render(turns[:128], name), render(turns[:1] + turns[128:256], name),
                                               render(turns[:1] + turns[256:], name)]
        rest = parts[3:]
        assert len(rest) == 3 and sum(r.n_turns for r in rest) == 300 and all(r.text.startswith(render(turns[:1], name)) for r in rest)
        assert sum(r.text.count("\nagain<") for r in rest) == 200
        for r in parts:
            spoken = "".join(r.text[s.start:s.end] for s in r.trained)
            assert spoken.count("<|im_end|>") == r.text.count("<|im_start|>assistant")


def test_checksums_of_ids_are_unsigned(spark):
    assert spark.range(1).select(F.crc32(F.lit(b"\x01\x02"))).first()[0] == zlib.crc32(b"\x01\x02")


def test_packed_pieces_carry_checksums_of_their_ids(spark, docs, encode, rows, scratch):
    docs.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    texts = dict(rows)
    got = pack_sequences(spark, scratch).collect()
    assert sum(r.length for r in got) == sum(len(encode(t)) + 1 for t in texts.values())
    for r in got:
        ids = [*encode(texts[r.doc_id]), 0]
        assert (r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(as_bytes(ids[r.start:r.start + r.length])))
