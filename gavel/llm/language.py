"""Language of documents by compression.

A text compresses best with a dictionary of its own language. Each language's
dictionary is raw text sampled from documents that carry its code.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
BLOCK = 4096


def plain_words(text: str) -> bytes:
    """Lower-case words alone, so that signs and capitals do not hide the language."""
    return NOT_LETTERS.sub(" ", text.lower()).encode()


def language_samples(docs: DataFrame, size: int = 256 << 10, passage: int = 384, id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """About ``size`` characters of raw text for each language, from passages all over its documents.

    Passages are chosen by a hash at a rate that follows from the language's
    total, so what reaches the driver is bounded for each language however
    large the corpus is.
    """
    known = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = known.withColumn("last", F.floor((F.length("text") - 1) / passage))
    totals = known.groupBy("lang").agg(F.sum(F.col("last") + 1).alias("passages"))
    chosen = F.expr(f"filter(sequence(0L, last), i -> pmod(xxhash64(id, i), 1000003) * passages "
                    f"< 1000003L * {size // passage})")
    rows = (known.join(F.broadcast(totals), "lang").select("lang", "text", F.explode(chosen).alias("i"))
            .select("lang", F.expr(f"substring(text, cast(i * {passage} as int) + 1, {passage})").alias("part"),
                    "i").collect())
    found: dict[str, list[bytes]] = {}
    for lang, part, _ in sorted(rows):
        found.setdefault(lang, []).append(plain_words(part))
    return {lang: b" ".join(parts) for lang, parts in found.items()}


def predict_language(docs: DataFrame, samples: dict[str, bytes], text_col: str = "text", out: str = "language",
                     min_margin: float = 0.01, level: int = 3) -> DataFrame:
    """Add the struct ``out`` with ``lang``, ``score`` and ``accepted`` to every document.

    The whole text is compressed in blocks with each language's dictionary;
    the smallest total wins, and ties go to the first code in the alphabet.
    ``score`` (0 to 1) is higher the more a block gains over the other
    languages; ``accepted`` is false when the winner's total is less than
    ``min_margin`` below the next. Null texts and texts without a letter are
    ``und`` with score 0, and so are all if there are no ``samples``. A column that is named like ``out`` is replaced.
    """
    if not samples:
        return docs.withColumn(out, F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"),
                                             F.lit(False).alias("accepted")))
    languages = sorted(samples)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = []
        for lang in languages:
            words = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=level)
            compressors.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False,
                                                        write_dict_id=False))
        for texts in batches:
            rows = []
            for text in texts:
                words = plain_words(text) if text else b""
                if not any(map(str.isalpha, words.decode())):
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                blocks = [words[i:i + BLOCK] for i in range(0, len(words), BLOCK)]
                sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors], dtype=float)
                best = int(sizes.argmin())
                others = np.delete(sizes, best)
                gain = (others - sizes[best]) / len(blocks)
                rows.append((languages[best], 1 / (1 + np.exp(-gain / 4).sum()),
                             bool((others - sizes[best] >= min_margin * others).all())))
            yield pd.DataFrame(rows, columns=["lang", "score", "accepted"])

    return docs.withColumn(out, predict(F.col(text_col)))
