"""Severity of toxic language by cumulative-link ordinal regression.

One weight vector over word counts serves all grades; ordered thresholds turn
its score into the chances of reaching each grade, and their sum is the
expected severity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.common import prepare, unused
from skylag.llm.language import LETTERS_ONLY

GRADES = 3
PENALTY = 3e-4
STEPS = 600
# Log-likelihood ratio of a feature; chance alone gives hardly one of a million features as much.
EVIDENCE = 12.0


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split()


def word_features(word: bytes) -> list[bytes]:
    """The word and, for its inflections and compounds, its openings of 4 to 9 bytes."""
    return [word, *(word[:n] + b"*" for n in range(4, min(9, len(word)) + 1))]


def strengths(counts: np.ndarray) -> np.ndarray:
    """Feature values: 0 without an occurrence, 1 for one, and more slowly upwards."""
    return np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0.0)


@dataclass(frozen=True)
class SeverityModel:
    """Features of words with their weights, and the thresholds of grades 1 and up."""

    features: dict[bytes, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def count(self, words: list[bytes]) -> Counter[int]:
        """Occurrences of each known feature."""
        found: Counter[int] = Counter()
        for word, n in Counter(words).items():
            for feature in word_features(word):
                if feature in self.features:
                    found[self.features[feature]] += n
        return found

    def reach(self, texts: list[str | None]) -> np.ndarray:
        """Per text the chance of each grade from 1 up."""
        score = np.zeros(len(texts))
        for i, text in enumerate(texts):
            found = self.count(words_of(text))
            if found:
                score[i] = strengths(np.fromiter(found.values(), float)) @ self.weights[list(found)]
        return 1 / (1 + np.exp((self.thresholds[None] - score[:, None]).clip(-50, 50)))


def fit_ordinal(x: np.ndarray, grades: np.ndarray, levels: int = GRADES) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that maximise the penalised likelihood of ``grades`` (0 to ``levels``)."""
    weights, first, gaps = np.zeros(x.shape[1]), np.array(1.0), np.zeros(levels - 1)
    values = [weights, first, gaps]
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in values]
    rows = np.arange(len(x))
    for step in range(1, STEPS + 1):
        weights, first, gaps = values
        thresholds = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        # The chance of at most each grade, with 0 before the first and 1 at the last.
        below = 1 / (1 + np.exp(-(thresholds[None] - (x @ weights)[:, None]).clip(-50, 50)))
        below = np.hstack([np.zeros((len(x), 1)), below, np.ones((len(x), 1))])
        slope = below * (1 - below)
        chance = np.maximum(below[rows, grades + 1] - below[rows, grades], 1e-12)
        up, down = slope[rows, grades + 1] / chance, slope[rows, grades] / chance
        by_threshold = np.zeros((len(x), levels + 2))
        by_threshold[rows, grades + 1] -= up
        by_threshold[rows, grades] += down
        toward = by_threshold[:, 1:-1].mean(0)
        gradient = [x.T @ (up - down) / len(x) + PENALTY * weights, toward.sum(),
                    np.cumsum(toward[::-1])[::-1][1:] * np.exp(gaps)]
        for i, g in enumerate(gradient):
            mean, square = moments[i]
            moments[i] = [0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g]
            values[i] = values[i] - 0.05 * (moments[i][0] / (1 - 0.9**step)) / (np.sqrt(moments[i][1] / (1 - 0.99**step)) + 1e-9)
    weights, first, gaps = values
    return weights, first + np.concatenate([[0], np.cumsum(np.exp(gaps))])


def severity_grades(toxic: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Grade 0 for clean texts; toxic ones get 1 to 3 by thirds of their number of features that mark toxic texts."""
    cuts = np.quantile(marked[toxic], [1 / GRADES, 2 / GRADES]) if toxic.any() else np.zeros(2)
    return np.where(toxic, 1 + np.searchsorted(cuts, marked, side="left"), 0)


def fit_severity_model(labelled: DataFrame, text_column: str = "text", toxic_column: str = "toxic",
                       id_column: str = "doc_id", max_examples: int = 10_000, max_features: int = 300) -> SeverityModel:
    """Learn from about ``max_examples`` labelled texts, chosen by a hash of the id.

    Features are the words and word openings, ``max_features`` at most, whose
    presence tells toxic texts from clean ones best and beyond chance.  Rows without text or label teach nothing; without toxic
    and clean examples the model finds no text toxic.
    """
    prepare(labelled)
    rows = labelled.where(F.col(text_column).isNotNull() & F.col(toxic_column).isNotNull()).select(
        F.col(text_column).alias("text"), (F.col(toxic_column) > 0).alias("toxic"),
        (F.pmod(F.xxhash64(F.col(id_column).cast("string")), F.lit(1_000_000)) / 1e6).alias("draw"))
    total = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return SeverityModel({}, np.zeros(0), np.full(GRADES, np.inf))
    sample = rows.where(F.col("draw") < max_examples / sum(total.values())).select("text", "toxic").checkpoint()
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return SeverityModel({}, np.zeros(0), np.full(GRADES, np.inf))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list({f for w in set(words_of(t)) for f in word_features(w)}) for t in batch.column(0).to_pylist()]
            at = pa.array(np.repeat(np.arange(len(found)), [len(w) for w in found]))
            yield pa.RecordBatch.from_arrays([pa.array([w for ws in found for w in ws], pa.binary()), batch.column(1).take(at)],
                                             ["word", "toxic"])

    in_toxic, in_clean = (F.count_if(F.col("toxic") == t) for t in (True, False))
    # The log-likelihood ratio of a word's presence against equal rates, from its counts in both classes.
    def part(n, share, whole):
        return F.when(n > 0, n * F.log(n / (share * whole))).otherwise(0.0)

    share = size[True] / (size[True] + size[False])
    t, c = F.col("t"), F.col("c")
    told = part(t, F.lit(share), t + c) + part(c, F.lit(1 - share), t + c)
    best = (sample.mapInArrow(distinct, "word binary, toxic boolean").groupBy("word").agg(in_toxic.alias("t"), in_clean.alias("c"))
            .where(told > EVIDENCE).orderBy(told.desc(), "word").limit(max_features).collect())
    features = {bytes(r["word"]): i for i, r in enumerate(best)}
    marks = np.array([r["t"] * size[False] > 2 * r["c"] * size[True] for r in best], bool)
    unfitted = SeverityModel(features, np.zeros(len(features)), np.zeros(GRADES))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, toxic = [], []
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = unfitted.count(words_of(text))
                counts.append(np.bincount(list(found), list(found.values()), len(features)).astype(np.float32))
            toxic += batch.column(1).to_pylist()
        if counts:
            x, label = np.array(counts), np.array(toxic, bool)
            weights, thresholds = fit_ordinal(strengths(x), severity_grades(label, x[:, marks].sum(1)))
            yield pa.RecordBatch.from_pydict({"weights": [weights.tolist()], "thresholds": [thresholds.tolist()]})

    model = sample.repartition(1).mapInArrow(fit, "weights array<double>, thresholds array<double>").first()
    return SeverityModel(features, np.array(model["weights"]), np.array(model["thresholds"]))


def score_severity(docs: DataFrame, model: SeverityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``severity`` (expected grade, 0 to 3), ``grade`` (the highest that is likely) and ``toxic``.

    Columns of these names are replaced.  A null or empty text scores as one
    without any known word.
    """
    spark = prepare(docs)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, grade int")
    def score(texts):
        import pandas as pd

        reach = shared.value.reach([t if isinstance(t, str) else None for t in texts])
        return pd.DataFrame({"severity": reach.sum(1), "grade": (reach > 0.5).sum(1).astype("int32")})

    pair = unused(docs, "_found")
    return (docs.withColumn(pair, score(F.col(text_column)))
            .withColumns({"severity": F.col(pair)["severity"], "grade": F.col(pair)["grade"], "toxic": F.col(pair)["grade"] > 0})
            .drop(pair))
