"""Reading an Arrow IPC day-file archive: reopened files, cut-off files, odd columns."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.ipc as ipc

from skylag.sources import archive

UTC = dt.timezone.utc
TS = pa.timestamp("us", tz=UTC)
# The old writer's column spelling; ``section`` is missing on purpose.
OLD_SCHEMA = pa.schema([("topic", pa.string()), ("band", pa.string()), ("coverage", pa.string()),
                        ("ingest_source", pa.string()), ("instrument", pa.string()),
                        ("satellite_ID", pa.string()), ("reception_time", TS), ("start_time", TS),
                        ("end_time", TS), ("create_time", TS)])


def batch(day, ids, start_hours):
    n = len(ids)
    starts = [None if h is None else dt.datetime(day.year, day.month, day.day, h, tzinfo=UTC) for h in start_hours]
    received = [dt.datetime(day.year, day.month, day.day, 23, tzinfo=UTC)] * n
    return pa.record_batch([pa.array(["t"] * n), pa.array(["1"] * n), pa.array([None] * n, pa.string()),
                            pa.array(["src"] * n), pa.array(["ISR"] * n), pa.array(ids),
                            pa.array(received, TS), pa.array(starts, TS), pa.array([None] * n, TS),
                            pa.array([None] * n, TS)], schema=OLD_SCHEMA)


def write_stream(path, batches):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with pa.OSFile(path, "ab") as sink, ipc.new_stream(sink, OLD_SCHEMA) as writer:
        for b in batches:
            writer.write_batch(b)


def test_reads_every_stream_and_reports_cut_files(spark):
    root = tempfile.mkdtemp(prefix="archive-test-")
    d1, d2, d3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)
    p1, p2, p3 = (os.path.join(root, archive.day_file(d)) for d in (d1, d2, d3))
    # d1 was reopened: two streams in one file.
    write_stream(p1, [batch(d1, ["GS17", "gs17"], [1, 2])])
    write_stream(p1, [batch(d1, ["GS18"], [3]), batch(d1, ["GS18"], [None])])
    # d2's file was cut off in its second batch.
    write_stream(p2, [batch(d2, ["A"], [1]), batch(d2, ["B", "C"], [2, 3])])
    os.truncate(p2, os.path.getsize(p2) - 30)
    write_stream(p3, [])
    read = archive.read_archive(spark, root)
    rows = archive.archive_rows(read).collect()
    assert sorted((r.start_date, r.satellite_id) for r in rows) == [
        (d1, "GS17"), (d1, "GS18"), (d1, "GS18"), (d1, "gs17"), (d2, "A")]
    assert all(r.section is None for r in rows)
    nulls = [r for r in rows if r.start_time is None]
    assert len(nulls) == 1 and nulls[0].start_date == d1
    (damage,) = archive.archive_damage(read).collect()
    assert damage.source_file.endswith(archive.day_file(d2)) and (damage.stream, damage.batch) == (0, 1)
    assert damage.damage_offset > 0 and damage.damage


def test_reads_on_after_a_cut_stream():
    day = dt.date(2026, 3, 2)
    root = tempfile.mkdtemp(prefix="archive-test-")
    whole, after = os.path.join(root, "whole"), os.path.join(root, "after")
    write_stream(whole, [batch(day, ["A", "B"], [1, 2]), batch(day, ["C"] * 9, [3] * 9)])
    write_stream(after, [batch(day, ["D"], [4]), batch(day, ["E"], [5])])
    with open(whole, "rb") as w, open(after, "rb") as a:
        first, second = w.read(), a.read()
    # Cut within the last batch, at its border, and only the end marker missing.
    for cut, ids, damaged in ((60, "ABDE", 1), (61, "ABDE", 1), (333, "ABDE", 1), (8, "AB" + "C" * 9 + "DE", 0)):
        got = list(archive.read_streams(pa.BufferReader(first[:-cut] + second), "f"))
        rows = [r for b in got for r in b.to_pylist()]
        assert "".join(r["satellite_id"] for r in rows if not r["damage"]) == ids
        assert sum(bool(r["damage"]) for r in rows) == damaged


def test_day_file_layout():
    assert archive.day_file(dt.date(2026, 3, 7)) == "2026/2026_03/2026_03_07_latencies.arrows"
