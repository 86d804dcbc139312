"""Work done once for each notice, and the files that renderings write."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from skylag.functions import payload as P
from skylag.plans import feeds
from skylag.schema import NOTICES, SAT_ALIASES
from skylag.session import work_root
from skylag.sources import messages as M

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def notices(spark, n):
    # Made-up notices that land in reverse order of arrival.
    rows = [(i, START + dt.timedelta(seconds=n - i), "relay-a", "sat.geo.gs17.isr", f'{{"path": "file {i}", "size": {i}}}') for i in range(n)]
    return spark.createDataFrame(rows, NOTICES)


def test_bodies_are_parsed_once(spark):
    found = M.with_payload(notices(spark, 3)).where("is_object").select(*[P.field_text(F.col("payload"), c).alias(c) for c in ("path", "size")])
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
    assert sorted(map(tuple, found.collect())) == [(f"file {i}", str(i)) for i in range(3)]


def test_framed_stream_is_written_by_several_tasks_in_order(spark, tmp_path):
    notices(spark, 3000).write.parquet(str(tmp_path / "notices.parquet"))
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k"}
    before = set(glob.glob(f"{work_root(spark).removeprefix('file:')}/runs/framed-*"))
    for name, value in sizes.items():
        spark.conf.set(name, value)
    try:
        records = {r.seq: r.record for r in feeds.framed_stream(spark, str(tmp_path)).collect()}
    finally:
        for name in sizes:
            spark.conf.unset(name)
    out, = set(glob.glob(f"{work_root(spark).removeprefix('file:')}/runs/framed-*")) - before
    files = sorted(glob.glob(f"{out}/**/part-*.txt", recursive=True))
    assert len(files) > 1
    assert "".join(open(f, encoding="utf-8", newline="").read() for f in files) == "".join(records[i] for i in reversed(range(3000)))


def test_subscriber_feeds_keep_only_what_windows_need(spark, tmp_path, monkeypatch):
    notices(spark, 20).write.parquet(str(tmp_path / "notices.parquet"))
    spark.createDataFrame([("GS17", "GS17")], SAT_ALIASES).write.parquet(str(tmp_path / "sat_aliases.parquet"))
    frame = type(spark.range(1))
    kept, checkpoint = [], frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a, **k: kept.append(df.columns) or checkpoint(df, *a, **k))
    found = feeds.subscriber_feeds(spark, str(tmp_path)).groupBy("subscriber").count().collect()
    assert sorted(map(tuple, found)) == [("GS17", 20), ("all", 20), ("imager", 20)]
    assert kept and not any({"topic", "host"} & set(columns) for columns in kept)
