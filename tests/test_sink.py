"""Messages handed to user code."""

import pytest

from skylag.sources.sink import callback_sink, callback_stream, delivery_results

MESSAGES = "seq BIGINT, topic STRING, content STRING"


@pytest.fixture
def send():
    def send(topic, content):
        if topic is None:
            raise ValueError("no topic")
        return f"{topic}:{content}" if content else None
    return send


def rows(spark, *found):
    return spark.createDataFrame(found, MESSAGES)


def test_each_message_has_a_result(spark, send):
    got = callback_sink(rows(spark, (1, "a", "x"), (2, None, "x"), (3, "a", "")), send).collect()
    assert sorted(map(tuple, got)) == [(1, "sent", "a:x"), (2, "failed", "ValueError: no topic"), (3, "sent", None)]
    assert callback_sink(rows(spark, (1, "a", "x")).limit(0), send).count() == 0


def test_results_of_a_stream_are_kept_once(spark, tmp_path, send):
    feed, results = str(tmp_path / "feed"), delivery_results(spark, str(tmp_path / "results"))
    for seq in (1, 2):
        rows(spark, (seq, "a", "x")).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(MESSAGES).parquet(feed)
        callback_stream(stream, send, str(tmp_path / "results"), str(tmp_path / "checkpoint"), trigger=None).awaitTermination()
    # A repeated micro-batch changes nothing.
    results.change(callback_sink(rows(spark, (2, "a", "x")), send), batch=(str(tmp_path / "checkpoint"), 1))
    assert sorted(r.seq for r in results.read().collect()) == [1, 2]
