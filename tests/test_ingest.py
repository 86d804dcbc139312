"""Loading log lines and notices into typed rows."""

import datetime as dt

from pyspark.sql import functions as F

from skylag.operators.ingest import line_observations, split_rejects
from skylag.sources import messages as M


def test_line_fields_map_missing_markers_and_keep_text(spark):
    # A made-up log line: empty and '?UNKNOWN?' fields are missing, 'None' is text.
    line = "t!!?UNKNOWN?!a!ABI!G16 !None!2024-01-01T00:01:00!2024-01-01 00:00:00.5!!"
    lines = spark.createDataFrame([(1, line), (2, "t!b"), (3, "x!1!2!3!4!5!6!junk!2024-01-01T00:00:00!!!extra")],
                                  "line_id BIGINT, value STRING")
    stored, rejects = split_rejects(line_observations(lines), "line_id", "value")
    row = stored.collect()
    assert len(row) == 1
    r = row[0]
    assert (r.band, r.coverage, r.section, r.end_time, r.create_time) == (None, None, "None", None, None)
    assert r.satellite_id == "G16 " and r.ingest_source == "a"
    assert (r.reception_time - r.start_time).total_seconds() == 59.5
    assert r.start_date == dt.date(2024, 1, 1)
    assert {(x.line_id, x.reason) for x in rejects.collect()} == {(2, "start_time"), (3, "time")}


def test_decode_rejects_everything_but_objects(spark):
    # Made-up bodies: valid objects, and the kinds of junk a feed can carry.
    bodies = ['{"a": 1}', "{}", "null", "[1]", '"s"', "3", "", '{"a": ', None]
    df = spark.createDataFrame([(i, dt.datetime(2026, 3, 2), "h", "t", b) for i, b in enumerate(bodies)],
                               "seq BIGINT, arrival_time TIMESTAMP, host STRING, topic STRING, body STRING")
    msgs, rejects = M.message_decode(df)
    assert sorted(r.seq for r in msgs.collect()) == [0, 1]
    assert sorted(r.seq for r in rejects.collect()) == [2, 3, 4, 5, 6, 7, 8]


def test_envelope_payload_values_win(spark):
    # Made-up relayed message carrying its first reception time and host.
    body = '{"__reception_time__": "2026-03-02T01:00:00.5", "__reception_host__": "up", "x": 1}'
    df = spark.createDataFrame([(1, dt.datetime(2026, 3, 2, 2), "h", "t", body)],
                               "seq BIGINT, arrival_time TIMESTAMP, host STRING, topic STRING, body STRING")
    msgs, _ = M.message_decode(df)
    r = M.envelope_defaults(msgs).first()
    assert (r.topic, r.reception_host) == ("t", "up")
    assert r.reception_time == dt.datetime(2026, 3, 2, 1, 0, 0, 500000)


def test_render_template_marks_absent_and_null(spark):
    body = '{"a": "x", "n": null, "num": 3, "o": {"k": "v"}}'
    df = spark.createDataFrame([(1, dt.datetime(2026, 3, 2), "h", None, body)],
                               "seq BIGINT, arrival_time TIMESTAMP, host STRING, topic STRING, body STRING")
    msgs, _ = M.message_decode(df)
    line = msgs.select(M.render_template("{__topic__}!{a}!{n}!{num}!{missing}!{o[k]}", F.col("payload"),
                                         M.envelope_fallbacks()).alias("l")).first().l
    assert line == "?UNKNOWN?!x!None!3!?UNKNOWN?!v"
