"""Tokens per section of a document, from one encoding of the whole text.

Encoding sections one by one counts wrongly, because tokens cross their
borders.  Here the whole text is encoded once, each token is mapped to its
characters, and the spans of tokens and sections are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.common import prepare, type_of
from skylag.llm.encoding import shared_encoder


def line_sections(text: str) -> np.ndarray:
    """Where each line starts; a line owns its line end."""
    lengths = [len(line) + 1 for line in text.split("\n")]
    return np.cumsum([0, *lengths[:-1]])


def attribute(tokens: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Tokens per section; ``starts`` tile the text.

    A token that crosses a border belongs to the section that holds most of its
    characters, and to the first of several that hold equally many.
    """
    first = np.searchsorted(starts, tokens[:, 0], side="right") - 1
    last = np.searchsorted(starts, np.maximum(tokens[:, 1] - 1, tokens[:, 0]), side="right") - 1
    borders = np.append(starts, length)
    for i in np.flatnonzero(first != last):
        inner = np.clip(borders[first[i]:last[i] + 2], *tokens[i])
        first[i] += int(np.argmax(np.diff(inner)))
    return np.bincount(first, minlength=len(starts))


def count_section_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                         sections: Callable[[str], np.ndarray] = line_sections) -> DataFrame:
    """One row per section of each input row: ``id, section, start, length, n_tokens``.

    ``section`` counts from 0; ``start`` and ``length`` are in characters.  The
    counts of a document's sections add up to the tokens of its whole text.  A
    null or empty text is one empty section.
    """
    spark = prepare(docs)
    shared = spark.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value, spans=True)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            starts = [sections(t) for t in texts]
            if not texts:
                continue
            counts = [attribute(tokens, s, len(t)) for tokens, s, t in zip(encoder.encode(texts), starts, texts, strict=True)]
            sizes = [len(s) for s in starts]
            lengths = [np.diff(np.append(s, max(len(t), s[-1]))) for s, t in zip(starts, texts, strict=True)]
            rows = pa.array(np.repeat(np.arange(len(texts)), sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), *(pa.array(np.concatenate(c).astype(np.int64)) for c in (
                    [np.arange(n) for n in sizes], starts, lengths, counts))], ["id", "section", "start", "length", "n_tokens"])

    slim = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return slim.mapInArrow(count, f"id {type_of(slim, 'id')}, section long, start long, length long, n_tokens long"
                           ).withColumnRenamed("id", id_column)
