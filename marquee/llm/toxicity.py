"""Toxicity scores from a chain of linear classifiers.

Categories are predicted one after the other.  Each model sees which telling
words a text holds and the probabilities of the categories before it.  For
training these come from models that did not see the row (out-of-fold), so a
later model does not trust them more than it can at scoring time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm import text as tx
from marquee.llm.scratch import Stored

# Labelled rows to train on, taken by a hash of their id; all of them if there are fewer.
MAX_LABELLED = 20_000
# Bounds the memory of the fit; twice the words that reach MIN_SCORE in 20,000 texts of four languages.
MAX_WORDS = 4_000
# A word in fewer texts may just mark a family of copies that share a label.  There is no floor by
# share: the telling words of a small language are in few of all texts.
MIN_TEXTS = 5
FOLDS = 4
# Ridge penalty, most Newton steps, the step that ends a fit, and the share of the slope left in each step's solution.
RIDGE, STEPS, CLOSE, SOLVED = 0.3, 40, 1e-2, 1e-3
# Words of the labelled texts that a fit adds up at once.
FIT_WORDS = 1 << 20
# Chi-square that a word must reach; among a million words without meaning, none is expected to.
MIN_SCORE = 30.0


class Chain(NamedTuple):
    """Vocabulary and one model per category, in the order of prediction."""

    vocabulary: list[bytes]
    models: list[tuple[str, np.ndarray]]


def raw_text() -> Column:
    """``text`` as UTF-8 bytes, empty if it is null."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def distinct_words(raw: bytes) -> set[bytes]:
    """Runs of letters and digits, A-Z in lower case."""
    return set(tx.words(raw, tx.LOWER_ALNUM))


def telling_words(rows: DataFrame, categories: Sequence[str]) -> list[bytes]:
    """The words with the largest chi-square statistic for any category."""
    @F.pandas_udf("array<binary>")
    def cut(raws: pd.Series) -> pd.Series:
        return raws.map(lambda raw: list(distinct_words(raw)))

    total = rows.agg(F.count("*"), *(F.sum(c) for c in categories)).first()
    seen = (rows.select(F.explode(cut("raw")).alias("word"), *categories).groupBy("word")
            .agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories))
            .where(F.col("n") >= MIN_TEXTS))
    scores = []
    for name, positive in zip(categories, total[1:]):
        share = (positive or 0) / max(total[0], 1)
        expected = F.col("n") * share
        spread = expected * (1 - share) * (1 - F.col("n") / (total[0] + 1))
        scores.append(F.when(spread > 0, F.pow(F.col(name) - expected, 2) / spread).otherwise(0.0))
    best = seen.select("word", F.greatest(*scores, F.lit(0.0)).alias("score")).where(F.col("score") >= MIN_SCORE).orderBy(F.desc("score"), "word").limit(MAX_WORDS)
    return [bytes(r["word"]) for r in best.collect()]


def held_words(raw: bytes, place: dict[bytes, int]) -> np.ndarray:
    """Sorted numbers of the vocabulary words that a text holds, and one more number that every text has."""
    return np.array([*sorted(place[word] for word in distinct_words(raw) & place.keys()), len(place)], np.int32)


def probability(sums: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


class Inputs(NamedTuple):
    """What a model sees of some texts: a matrix of words, kept as the numbers of those present, and of ``before``."""

    words: np.ndarray     # numbers of each text's words, one text after the other
    bounds: np.ndarray    # where each text's numbers start, and the end
    n_words: int
    before: np.ndarray    # probabilities of the categories before, a column each

    @classmethod
    def of(cls, held: Iterable[np.ndarray], n_words: int) -> Inputs:
        """Inputs of the first model."""
        held = list(held)
        bounds = np.cumsum([0, *map(len, held)])
        return cls(np.concatenate(held), bounds, n_words, np.zeros((len(held), 0)))

    def followed_by(self, found: np.ndarray) -> Inputs:
        """Inputs of the next model, given the probabilities of this one's category."""
        return self._replace(before=np.column_stack([self.before, found]))

    def pieces(self) -> Iterator[tuple[int, int]]:
        """Ranges of texts with about ``FIT_WORDS`` words."""
        return pairwise(np.unique([*np.searchsorted(self.bounds, np.arange(0, self.bounds[-1], FIT_WORDS)), len(self.before)]))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """The matrix times a vector: each text's sum of weights."""
        sums = [np.add.reduceat(weights[self.words[self.bounds[a]:self.bounds[b]]], self.bounds[a:b] - self.bounds[a]) for a, b in self.pieces()]
        return np.concatenate(sums) + self.before @ weights[self.n_words:]

    def turned_times(self, values: np.ndarray) -> np.ndarray:
        """The transposed matrix times a vector: each input's sum over the texts that have it."""
        sums = np.zeros(self.n_words)
        for a, b in self.pieces():
            spread = np.repeat(values[a:b], np.diff(self.bounds[a:b + 1]))
            sums += np.bincount(self.words[self.bounds[a]:self.bounds[b]], spread, self.n_words)
        return np.append(sums, values @ self.before)


def newton_step(inputs: Inputs, slope: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Solve for the step by conjugate gradients, so that the curvature of all pairs of words is never held."""
    scale = inputs.turned_times(spread) + RIDGE
    step, rest, way = np.zeros(len(slope)), slope, slope / scale
    energy = rest @ way
    enough = SOLVED ** 2 * energy
    while energy > enough:
        curved = inputs.turned_times(spread * inputs.times(way)) + RIDGE * way
        size = energy / (way @ curved)
        step, rest = step + size * way, rest - size * curved
        last, energy = energy, rest @ (rest / scale)
        way = rest / scale + energy / last * way
    return step


def fit_weights(inputs: Inputs, labels: np.ndarray, used: np.ndarray, start: np.ndarray | None = None) -> np.ndarray:
    """Logistic regression on the ``used`` rows with a ridge penalty, by Newton steps from ``start`` until they are small."""
    weights = np.zeros(inputs.n_words + inputs.before.shape[1]) if start is None else start
    for _ in range(STEPS):
        chance = probability(inputs.times(weights))
        slope = inputs.turned_times(used * (labels - chance)) - RIDGE * weights
        step = newton_step(inputs, slope, used * np.maximum(chance * (1 - chance), 1e-4))
        weights = weights + step
        if np.abs(step).max() < CLOSE:
            break
    return weights


def chain_probabilities(inputs: Inputs, models: list[tuple[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Probability of each category, fed on to the later ones."""
    found = {}
    for name, weights in models:
        found[name] = probability(inputs.times(weights))
        inputs = inputs.followed_by(found[name])
    return found


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_labelled: int = MAX_LABELLED) -> Chain:
    """Train one model per category of ``labels`` (``doc_id`` and 0/1 columns).

    Rows with a null label are left out, and at most ``max_labelled`` are used.
    Without any labelled row the chain is empty.
    """
    chosen = (labels.select("doc_id", *(F.col(c).cast("double").alias(c) for c in categories)).na.drop().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # At most max_labelled short rows, so the texts needn't be shuffled to meet their labels.
    stored = Stored(docs.select("doc_id", raw_text().alias("raw")).join(F.broadcast(chosen), "doc_id"), "labelled")
    vocabulary = telling_words(stored.df, categories)

    place = {word: i for i, word in enumerate(vocabulary)}

    @F.pandas_udf("binary")
    def held(raws: pd.Series) -> pd.Series:
        return raws.map(lambda raw: held_words(raw, place).tobytes())

    rows = stored.df.select("doc_id", held("raw").alias("found"), *categories).orderBy("doc_id").toPandas()
    stored.remove()
    if rows.empty:
        return Chain([], [])
    inputs = Inputs.of((np.frombuffer(found, np.int32) for found in rows.pop("found")), len(place) + 1)
    fold, models = np.arange(len(rows)) % FOLDS, []
    for name in categories:
        labels_of = rows[name].to_numpy()
        whole = fit_weights(inputs, labels_of, np.ones(len(rows)))
        models.append((name, whole))
        outside = np.zeros(len(rows))
        for part in range(FOLDS):
            weights = fit_weights(inputs, labels_of, (fold != part).astype(float), whole)
            outside = np.where(fold == part, probability(inputs.times(weights)), outside)
        inputs = inputs.followed_by(outside)
    return Chain(vocabulary, models)


def _scores(chain: Chain) -> Column:
    """Struct of the categories' probabilities of ``text``."""
    @F.pandas_udf(", ".join(f"{name} double" for name, _ in chain.models))
    def score(raws: pd.Series) -> pd.DataFrame:
        place = {word: i for i, word in enumerate(chain.vocabulary)}
        inputs = Inputs.of((held_words(raw, place) for raw in raws), len(place) + 1)
        return pd.DataFrame(chain_probabilities(inputs, chain.models))

    return score(raw_text())


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and ``p_<category>`` for every row of ``docs``; an empty chain gives no such columns.

    Null and empty texts are scored as texts without a known word.
    """
    if not chain.models:
        return docs.select("doc_id")
    return docs.select("doc_id", _scores(chain).alias("p")).select("doc_id", *(F.col(f"p.{c}").alias(f"p_{c}") for c, _ in chain.models))


def remove_category(docs: DataFrame, chain: Chain, category: str, threshold: float = 0.5) -> DataFrame:
    """Rows of ``docs`` with all their columns whose probability of ``category`` stays below ``threshold``.

    An empty chain removes nothing.
    """
    if not chain.models:
        return docs
    return (docs.select(F.struct(*docs.columns).alias("whole"), _scores(chain).alias("p"))
            .where(F.col(f"p.{category}") < threshold).select("whole.*"))
