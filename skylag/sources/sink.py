"""Handing emitted messages to user code instead of printing them.

The callback runs on executors, once per message; with task retries a
message may be handed over more than once, so callbacks should be
idempotent per ``seq`` (at-least-once delivery).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skylag.session import ship_library
from skylag.sources.published import PublishedTable
from skylag.streaming.runner import DEFAULT_TRIGGER, follow

RESULT_SCHEMA = "seq BIGINT, status STRING, detail STRING"


def _deliver(fn: Callable[[str, str], object]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            status, detail = [], []
            for topic, content in zip(pdf["topic"].tolist(), pdf["content"].tolist()):
                try:
                    result = fn(topic, content)
                    status.append("sent")
                    detail.append(None if result is None else str(result))
                except Exception as exc:
                    status.append("failed")
                    detail.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"seq": pdf["seq"], "status": status, "detail": detail})
    return run


def callback_sink(messages: DataFrame, fn: Callable[[str, str], object]) -> DataFrame:
    """Call ``fn(topic, content)`` for every ``(seq, topic, content)`` row.

    Returns one ``(seq, status, detail)`` row per message: 'sent' with the
    callback's return value as text, or 'failed' with the error.  The
    callbacks run when the result is computed.
    """
    ship_library(messages.sparkSession)
    return messages.select("seq", "topic", "content").mapInPandas(_deliver(fn), RESULT_SCHEMA)


def callback_stream(messages: DataFrame, fn: Callable[[str, str], object], results_path: str,
                    checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Streaming form: each micro-batch is handed to ``fn`` and its results go to the table at ``results_path``.

    A batch that is repeated after a restart may hand messages over again, but its
    results are kept once (read them with ``delivery_results``).  Without a
    trigger it takes what is there and stops.
    """
    results = delivery_results(messages.sparkSession, results_path)
    return follow(messages, lambda rows, batch: results.change(callback_sink(rows, fn), batch=batch), checkpoint, trigger)


def delivery_results(spark: SparkSession, results_path: str) -> PublishedTable:
    """The table of hand-over results that ``callback_stream`` fills."""
    return PublishedTable(spark, results_path, RESULT_SCHEMA, "status")
