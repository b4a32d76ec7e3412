"""Document quality by a factorisation machine.

The model adds pairwise interactions of low rank to a logistic regression
over hashed words, statistics of the text's structure, and metadata columns.
Its sum over all pairs takes time linear in the features, by the identity
``sum over pairs = ((sum v x)^2 - sum (v x)^2) / 2``, which Spark's model
applies. Features, training and scores all stay in Spark's own operators.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = ("capitals", "signs", "digits", "distinct_words", "repeats", "word_length", "empty", "size")


def structure(text: Column, words: Column) -> dict[str, Column]:
    """Shares and sizes, each about 0 to 1, that describe a text's structure."""
    size = F.greatest(F.length(text), F.lit(1))
    n_words = F.greatest(F.size(words), F.lit(1))
    return {
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / size,
        "signs": F.least(F.lit(1.0), F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]+")) / n_words),
        "digits": F.regexp_count(text, F.lit(r"[0-9]")) / size,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        # Words that stand twice in a row.
        "repeats": F.regexp_count(text, F.lit(r"(?<!\S)(\S++)(?=\s\1(?!\S))")) / n_words,
        "word_length": F.least(F.lit(1.0), size / n_words / 20),
        "empty": (F.length(F.trim(text)) == 0).cast("double"),
        "size": F.log10(size + 1.0) / 6,
    }


def features(docs: DataFrame, keep: list[Column], text_col: str, metadata: tuple[str, ...],
             word_features: int) -> DataFrame:
    """``keep`` columns and the vector ``features`` of each document.

    A null text counts as empty. A metadata column gives its size on a log
    scale and whether it is null.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    extra = [c for m in metadata for c in (
        F.coalesce(F.log10(F.abs(F.col(m).cast("double")) + 1) / 6, F.lit(0.0)).alias(f"meta_{m}"),
        F.col(m).isNull().cast("double").alias(f"missing_{m}"))]
    rows = docs.select(F.struct(*keep).alias("kept"), text.alias("text"), F.split(F.lower(text), r"\s+").alias("words"),
                       *extra)
    stats = structure(F.col("text"), F.col("words"))
    names = [*STATISTICS, *(f"{k}_{m}" for m in metadata for k in ("meta", "missing"))]
    rows = rows.withColumns(stats).select("kept", "words", *names)
    steps = PipelineModel([
        HashingTF(numFeatures=word_features, inputCol="words", outputCol="counts"),
        Normalizer(inputCol="counts", outputCol="word_shares"),
        VectorAssembler(inputCols=["word_shares", *names], outputCol="features")])
    return steps.transform(rows).select("kept", "features")


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", metadata: tuple[str, ...] = (), training_rows: int = 10_000,
                  word_features: int = 1 << 11, rank: int = 4, rounds: int = 60,
                  threshold: float = 0.3, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score every document by a model learned from ``labels``.

    Returns the id column, ``score`` (0 to 1, higher: label 1 likelier),
    ``predicted`` (1 from ``threshold``) and ``document``, a struct of the id
    and the columns named in ``keep``. ``labels`` has the id column and 0 or 1 in ``label_col``;
    null labels are left out. The model is fitted on about ``training_rows``
    labelled rows, chosen by a hash of their id. Null and empty texts are
    scored too. Without labels of both kinds there is nothing to learn, and a
    ValueError says so; an empty table of documents gives an empty result.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("labelled_id"), F.col(label_col).cast("double").alias("label")).distinct()
    kinds = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(kinds) < 2:
        raise ValueError(f"{label_col} needs rows with 0 and rows with 1")
    share = min(1.0, training_rows / sum(kinds.values()))
    # About training_rows pairs of numbers, whatever the size of the input.
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) < int(share * 1_000_000)))
    train = features(docs.select(id_col, text_col, *metadata).join(chosen, F.col(id_col) == F.col("labelled_id")),
                     [F.col("label")], text_col, metadata, word_features)
    train = train.select("kept.label", "features").coalesce(8).persist()
    model = FMClassifier(factorSize=rank, maxIter=rounds, stepSize=0.1, regParam=0.0, seed=7).fit(train)
    train.unpersist()
    kept = list(dict.fromkeys((id_col, *keep)))
    scored = model.transform(features(docs, [F.col(c) for c in kept], text_col, metadata, word_features))
    scored = scored.select("kept", vector_to_array("probability")[1].alias("score"))
    return scored.select(F.col("kept")[id_col].alias(id_col), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), F.col("kept").alias("document"))
