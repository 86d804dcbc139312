"""Filters and exports as users ask for them, and formats at their edges."""

import ast
import json
import os
import threading

import pytest
from pyspark.sql import functions as F

from skylag.functions import payload as P
from skylag.operators.catalog import catalog_drift
from skylag.operators.dedup import race_dedup
from skylag.operators.filters import dimension_filter, time_like_filter
from skylag.operators.query import latency_query
from skylag.session import new_run_dir
from skylag.sources.export import json_array_export
from skylag.operators.ingest import notice_observations
from skylag.sources.messages import render_template, topic_lines, with_payload
from skylag.sources.store import materialized_store, read_store
from skylag.sources.tables import read_stream_table, read_table


def test_comma_lists_and_date_patterns(spark, small_tables):
    store = read_table(spark, small_tables, "latency_store")
    typed = latency_query(store, "2026-03-02", "2026-03-29", instruments=" ABI , SVR", date_like="%-09T%")
    listed = store.where("instrument in ('ABI', 'SVR') and start_time >= '2026-03-09' and start_time < '2026-03-10'")
    assert typed.count() == listed.count()
    assert dimension_filter(store, bands=[]).count() == 0
    assert dimension_filter(store, bands=None).count() == store.count()
    assert time_like_filter(store, "2026\\%").count() == 0


def test_json_array_holds_every_row(spark, small_tables):
    rows = latency_query(read_table(spark, small_tables, "latency_store"), "2026-03-09", "2026-03-10", columns=None)
    for df in (rows, rows.limit(1), rows.limit(0)):
        out = new_run_dir(spark, "array-test")
        json_array_export(df, out)
        array = json.loads("\n".join(r.value for r in spark.read.text(out, wholetext=True).collect()))
        assert len(array) == df.count() and all("satellite_ID" in row for row in array)


def test_topic_lines_give_the_payload_back(spark):
    # Made-up notices with quotes, backslashes, line breaks and characters of two UTF-16 units.
    bodies = [{"n": "it's"}, {"a\\b": ['"', "\n", "é😀x"], "c": {"d": 1.5}}, {}]
    rows = [(i, None, None if i == 2 else "a.b", json.dumps(b, ensure_ascii=False)) for i, b in enumerate(bodies)]
    messages = with_payload(spark.createDataFrame(rows, "seq long, arrival_time timestamp, topic string, body string"))
    for row in topic_lines(messages).collect():
        topic, quoted = row.line.split(": ", 1)
        assert topic == ("None" if row.seq == 2 else "a.b") and row.line.isascii() and "\n" not in row.line
        payload = json.loads(ast.literal_eval(quoted))
        assert {k: v for k, v in payload.items() if not k.startswith("__")} == bodies[row.seq]


def test_catalog_drift_names_what_is_new_and_gone(spark):
    now = spark.createDataFrame([("gs17", "Full", "A"), ("GS17", "Full", "B"), ("new", None, "A")],
                                "satellite_id string, coverage string, instrument string")
    aliases = spark.createDataFrame([("gs17", "GS17"), ("GS17", "GS17")], "variant string, canonical string")

    def doc(**satellites):
        return json.dumps({"satellites": list(satellites), "relationships": {
            k: {"coverages": ["Full"], "instruments": v, "coverage_instruments": {"Full": v}} for k, v in satellites.items()}})

    saved = spark.createDataFrame([(1, "2026-03-08", doc(GS17=["Z"])), (2, "2026-03-15", doc(gs17=["A", "C"])),
                                   (3, "2026-03-22", doc(GS17=["Y"]))], "snapshot_id long, end_date string, doc string")
    assert {tuple(r) for r in catalog_drift(now, aliases, saved, "2026-03-22").collect()} == {
        ("GS17", "Full", "B", "NEW"), ("GS17", "Full", "C", "GONE"), ("new", "Not Available", "A", "NEW")}
    assert {r.change for r in catalog_drift(now, aliases, saved, "2026-03-01").collect()} == {"NEW"}


@pytest.mark.parametrize(("body", "valid"), [
    ('{"a":1}', True), (' {"a":{"b":[1]}}\n', True), ('{"a":1,"a":2}', True), ('{"a":1} junk', False),
    ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":1}] [{}', False), ("[1]", False), ("null", False), ("", False)])
def test_only_whole_objects_are_payloads(spark, body, valid):
    assert with_payload(spark.createDataFrame([(body,)], "body string")).first().is_object is valid


@pytest.mark.parametrize("hours", [1 / 3, 24])
def test_long_windows(spark, hours):
    step = int(hours * 3600)
    rows = spark.range(40).select(F.col("id").alias("seq"), F.timestamp_seconds(F.col("id") * (step // 4)).alias("arrival_time"))
    kept = sorted(r.seq for r in race_dedup(rows, F.lit("k"), window_seconds=step).collect())
    assert kept == list(range(0, 40, 5))


def test_concurrent_first_users_share_one_store(spark, small_tables):
    path = os.path.join(small_tables, "receipts.parquet")
    rows = read_table(spark, small_tables, "latency_store")
    found = []
    users = [threading.Thread(target=lambda: found.append(materialized_store(spark, rows, path))) for _ in range(2)]
    for user in users:
        user.start()
    for user in users:
        user.join()
    found.append(materialized_store(spark, rows, path))
    assert {read_store(spark, f).count() for f in found} == {rows.count()}


def test_streams_read_tables_that_are_folders(spark, small_tables, tmp_path):
    rows = read_table(spark, small_tables, "notices")
    rows.repartition(3).write.parquet(str(tmp_path / "tables" / "notices.parquet"))
    query = (read_stream_table(spark, str(tmp_path / "tables"), "notices").writeStream.format("memory").queryName("landed")
             .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("landed").count() == rows.count()


def test_numbers_keep_their_spelling(spark):
    # Made-up bodies: a nested field and a text hold the same key with other numbers.
    body = '{"x": {"band": 1.500}, "note": "\\"band\\": 1.5000", "band" : 1.50, "section": 2.0, "coverage": "1.10", "instrument": 7}'
    rows = with_payload(spark.createDataFrame([(1, None, "t", body)], "seq long, arrival_time timestamp, topic string, body string"))
    stored = notice_observations(rows).first()
    assert (stored.band, stored.section, stored.coverage, stored.instrument, stored.satellite_id) == ("1.50", "2.0", "1.10", "7", None)
    line = rows.select(render_template("{band}!{section}!{coverage}!{x[band]}!{instrument}")).first()[0]
    assert line == "1.50!2.0!1.10!1.500!7"
