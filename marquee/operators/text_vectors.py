"""TF-IDF text blocks with one training vocabulary per column.

Tokens are lower-cased runs of two or more word characters with stop words
removed.  The vocabulary keeps the ``max_terms`` most frequent training terms
(ties by term), idf = ln((1 + n) / (1 + df)) + 1 over training documents,
and rows are L2-normalised.  Counting is table work; the vectors are built
JVM-side by MLlib from the fitted vocabulary, which is bounded by
``max_terms``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, StopWordsRemover
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = r"(?U)\b\w\w+\b"


def default_stop_words() -> list[str]:
    return StopWordsRemover.loadDefaultStopWords("english")


def tokens(text: str | Column, stop_words: Sequence[str]) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    words = F.regexp_extract_all(F.lower(F.coalesce(t, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    stop = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    return F.filter(words, lambda w: ~F.array_contains(stop, w))


def fit_vocabulary(train: DataFrame, tokens_col: str, max_terms: int = 5000) -> tuple[list[str], list[float]]:
    """Most frequent training terms and their smoothed idf, in vocabulary order."""
    n_docs = train.count()
    terms = train.select(F.monotonically_increasing_id().alias("_d"), F.explode(tokens_col).alias("t"))
    stats = terms.groupBy("t").agg(F.count(F.lit(1)).alias("tf"),
                                   F.count_distinct("_d").alias("df"))
    top = stats.orderBy(F.col("tf").desc(), F.col("t")).limit(max_terms).collect()
    vocab = [r["t"] for r in top]
    idf = [math.log((1 + n_docs) / (1 + r["df"])) + 1 for r in top]
    return vocab, idf


def fit_vocabularies(train: DataFrame, token_cols: Sequence[str], max_terms: int = 5000
                     ) -> dict[str, tuple[list[str], list[float]]]:
    """``fit_vocabulary`` for several token columns in a single aggregation job.

    Terms are counted per (column, term) with map-side partial aggregation;
    a ranking window with a group limit keeps ``max_terms`` rows per column,
    so at most ``len(token_cols) * max_terms`` rows reach the Spark driver.
    """
    from pyspark.sql import Window
    docs = train.select(F.monotonically_increasing_id().alias("_d"), *token_cols)
    long = docs.select("_d", F.explode(F.array(*[
        F.struct(F.lit(c).alias("col"), F.col(c).alias("toks")) for c in token_cols])).alias("x"))
    terms = long.select("_d", "x.col", F.explode("x.toks").alias("t"))
    stats = terms.groupBy("col", "t").agg(F.count(F.lit(1)).alias("tf"), F.count_distinct("_d").alias("df"))
    w = Window.partitionBy("col").orderBy(F.col("tf").desc(), F.col("t"))
    top = stats.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= max_terms)
    n_docs = F.lit(docs.select(F.count(F.lit(1))).scalar())
    rows = top.select("col", "t", "df", "_r", n_docs.alias("n")).collect()
    out: dict[str, tuple[list[str], list[float]]] = {c: ([], []) for c in token_cols}
    for r in sorted(rows, key=lambda r: (r["col"], r["_r"])):
        out[r["col"]][0].append(r["t"])
        out[r["col"]][1].append(math.log((1 + r["n"]) / (1 + r["df"])) + 1)
    return out


def tfidf_block(df: DataFrame, tokens_col: str, vocab: list[str], idf: list[float], out: str) -> DataFrame:
    """Sparse L2-normalised TF-IDF vector of ``tokens_col`` over the fitted vocabulary."""
    if not vocab:
        # No training terms: a one-slot vocabulary that no token can match.
        vocab, idf = ["\u0000"], [1.0]
    counts = CountVectorizerModel.from_vocabulary(vocab, inputCol=tokens_col, outputCol=out + "_tf")
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol=out + "_tf", outputCol=out + "_w")
    norm = Normalizer(p=2.0, inputCol=out + "_w", outputCol=out)
    return norm.transform(scaled.transform(counts.transform(df))).drop(out + "_tf", out + "_w")
