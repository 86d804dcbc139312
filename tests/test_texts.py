"""Reading the fields of a body in one pass."""

import datetime as dt

from skylag.operators.ingest import notice_observations
from skylag.plans import feeds
from skylag.schema import NOTICES
from skylag.sources import messages as M
from skylag.streaming import jobs

# Made-up bodies: objects with odd values, and texts that are not one JSON object.
OBJECTS = ['{"band": "x"}', ' {"band": 1.50}', '{"band": 1e400}', '{"band": null}', '{}', '{"band": 1, "band": "last"}',
           '{"band": {"a": 12345678.5, "b": [1, 2]}}', '{"band": "{not json"}', '{"x": {"band": null}}', '{"band": true}']
OTHERS = ['', 'null', '[1]', '"band"', '3', '{"band": 01}', '{"band": NaN}', "{'band': 1}", '{"band": 1} x', '{"band": 1}, {"band": 2}',
          '{"band": 1}], "x": [{"band": 2}', '{"band": 1', '[{"band": 1}]', None]


def landed(spark, bodies):
    rows = [(i, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), "relay-a", "t", body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, NOTICES)


def test_texts_are_those_of_single_objects(spark):
    found = M.with_texts(landed(spark, OBJECTS + OTHERS), ["band"]).orderBy("seq").collect()
    assert [r.is_object for r in found] == [True] * len(OBJECTS) + [False] * len(OTHERS)


def test_observations_and_lines_keep_what_the_body_spells(spark):
    rows = landed(spark, OBJECTS)
    expected = ["x", "1.50", "1e400", None, None, "last", '{"a":12345678.5,"b":[1,2]}', "{not json", None, "true"]
    assert [r.band for r in notice_observations(rows).orderBy("seq").collect()] == expected
    lines = [r[0] for r in rows.orderBy("seq").select(M.render_template("{band}")).collect()]
    assert lines == [*expected[:3], "None", "?UNKNOWN?", *expected[5:8], "?UNKNOWN?", "true"]


def test_fields_are_read_together(spark):
    rows = landed(spark, OBJECTS)
    line = rows.select(M.render_template(feeds.LINE_TEMPLATE, fallbacks=M.envelope_fallbacks()).alias("line"))
    # Once for all fields, and once more only for bodies with bare numbers or nulls.
    for found in (jobs.typed_notices(rows), notice_observations(rows), line):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 2
    assert "parseJson" not in feeds.race_openers(rows)._jdf.queryExecution().optimizedPlan().toString()
