"""Language identification by error-correcting output codes.

Every language gets a codeword of bits, and one linear classifier per bit
predicts it from the text's character trigrams.  Decoding takes the language
whose codeword loses least, each bit weighted by how reliable its classifier
is; a text about as near to a second codeword is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.common import prepare, type_of, unused

UNDETERMINED = "und"
FEATURES = 4096
RIDGE = 0.01
# Everything but letters separates words; bytes from 128 on belong to letters beyond ASCII.
LETTERS_ONLY = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to five languages use every way to split them in two; more use random
    columns, the best of several draws by its least distance between rows.
    """
    if languages <= 5:
        splits = np.arange(1, max(2, 2 ** (languages - 1)))
        bits = (splits[None, :] >> np.arange(languages)[:, None]) & 1
        return np.where(bits == 1, 1.0, -1.0)
    rng = np.random.default_rng(seed)
    width = int(np.ceil(10 * np.log2(languages)))
    draws = (rng.choice([-1.0, 1.0], (languages, width)) for _ in range(50))
    return max(draws, key=lambda c: -np.max(c @ c.T - 2 * width * np.eye(languages)))


def trigram_shares(texts: list[str]) -> np.ndarray:
    """Per text the square roots of its hashed trigrams' shares, a vector of length one."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in enumerate(texts):
        words = b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split())
        b = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
        grams = ((b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * np.uint32(2654435761)) >> np.uint32(20)
        if len(grams):
            out[row] = np.sqrt(np.bincount(grams, minlength=FEATURES) / len(grams))
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, and the bit classifiers with their reliability."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; the score is 0 at a tie and 1 for a perfect codeword."""
        known = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        bits = trigram_shares([t or "" for t in texts]) @ self.weights
        loss = np.maximum(0, 1 - bits[:, None, :] * self.codes[None]) @ self.reliability
        order = np.sort(np.column_stack([loss, np.full(len(texts), 2.0)]), axis=1)
        score = np.where(known, (order[:, 1] - order[:, 0]) / np.maximum(order[:, 1] + order[:, 0], 1e-9), 0.0)
        best = np.argmin(loss, axis=1)
        return [self.languages[i] if k else UNDETERMINED for i, k in zip(best, known, strict=True)], score.clip(0, 1)


def fit_bits(texts: list[str], labels: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ridge regression of every code bit on the trigram shares; reliability is the share of variance explained."""
    x = trigram_shares(texts).astype(np.float64)
    y = codes[labels]
    # Rare languages count as much as common ones.
    weight = np.sqrt(1 / np.bincount(labels, minlength=len(codes))[labels])[:, None]
    xw, yw = x * weight, y * weight
    dual = np.linalg.solve(xw @ xw.T + RIDGE * np.mean(weight**2) * np.eye(len(x)), yw)
    weights = xw.T @ dual
    error = np.mean((x @ weights - y) ** 2, axis=0)
    reliability = 1 / (error + 0.01)
    return weights.astype(np.float32), reliability / reliability.sum()


def fit_language_model(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
                       id_column: str = "doc_id", texts_per_language: int = 500,
                       max_texts: int = 4000) -> LanguageModel:
    """Learn every labelled language from about ``texts_per_language`` whole texts, or fewer if all would be over ``max_texts``.

    The sample is chosen by a hash of the id, so it is the same in every run.
    Rows without a text or a language teach nothing; without any, every text
    is predicted as ``und``.
    """
    spark = prepare(labelled)
    rows = labelled.where(F.col(text_column).isNotNull() & F.col(lang_column).isNotNull()).select(
        F.col(text_column).alias("text"), F.col(lang_column).alias("lang"),
        (F.pmod(F.xxhash64(F.col(id_column).cast("string")), F.lit(1_000_000)) / 1e6).alias("draw"))
    counts = rows.groupBy("lang").count().collect()
    languages = sorted(r["lang"] for r in counts)
    if not languages:
        return LanguageModel([], np.empty((0, 0)), np.empty((0, 0)), np.empty(0))
    wanted = max(1.0, min(texts_per_language, max_texts / len(languages)))
    shares = spark.createDataFrame([(r["lang"], min(1.0, wanted / r["count"])) for r in counts],
                                   "lang string, share double")
    codes = codewords(len(languages))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if table.num_rows:
            labels = np.array([languages.index(x) for x in table["lang"].to_pylist()])
            weights, reliability = fit_bits(table["text"].to_pylist(), labels, codes)
            yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "reliability": [reliability.tobytes()]})

    sample = rows.join(F.broadcast(shares), "lang").where("draw < share").select("text", "lang")
    model = sample.repartition(1).mapInArrow(fit, "weights binary, reliability binary").first()
    if model is None:
        return LanguageModel([], np.empty((0, 0)), np.empty((0, 0)), np.empty(0))
    weights = np.frombuffer(model["weights"], np.float32).reshape(FEATURES, -1)
    return LanguageModel(languages, codes, weights, np.frombuffer(model["reliability"]))


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                       ambiguous_below: float = 0.05) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous`` (columns of these names are replaced).

    A null text or one without a letter is ``und`` with score 0 and not
    ambiguous.  Each text is read whole.
    """
    spark = prepare(docs)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        languages, scores = [], []
        for at in range(0, len(texts), 100):
            part = [t if isinstance(t, str) else None for t in texts.iloc[at:at + 100]]
            found, score = shared.value.predict(part)
            languages += found
            scores += score.tolist()
        return pd.DataFrame({"lang_pred": pd.Series(languages, dtype=object), "score": pd.Series(scores, dtype=float)})

    pair = unused(docs, "_found")
    # A filter on the prediction would otherwise predict a second time.
    found = docs.withColumn(pair, predict.asNondeterministic()(F.col(text_column)))
    return (found.withColumns({"lang_pred": F.col(pair)["lang_pred"], "score": F.col(pair)["score"]})
            .withColumn("ambiguous", (F.col("lang_pred") != UNDETERMINED) & (F.col("score") < ambiguous_below))
            .drop(pair))
