"""Live tables hold what a batch job gives, whatever the order of landing, the batches' limits and restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from skylag.schema import NOTICES
from skylag.sources.tables import read_stream_table, read_table


def content(df, *columns):
    return sorted(repr(tuple(r)) for r in (df.select(*columns) if columns else df).collect())


def at(second):
    return dt.datetime.fromtimestamp(second, dt.timezone.utc)


def land(spark, feed, rows):
    """Made-up notices: (seq, second, host, path)."""
    found = [(seq, at(t), host, "t", f'{{"path": "{path}"}}') for seq, t, host, path in rows]
    spark.createDataFrame(found, NOTICES).coalesce(1).write.mode("append").parquet(feed)


@pytest.fixture(scope="module")
def landed(spark, small_tables, tmp_path_factory):
    """The notices in four files, each relay's newest half before its oldest; the last file repeats some rows."""
    feed = str(tmp_path_factory.mktemp("feed"))
    notices = read_table(spark, small_tables, "notices")
    late, own = F.col("arrival_time") < "2026-03-16", F.col("host") == "relay-a"
    parts = [notices.where(~late & own), notices.where(late & ~own), notices.where(late & own | (F.col("seq") % 7 == 0)), notices.where(~late & ~own)]
    return feed, parts


def test_a_stream_reads_only_its_own_table(spark, small_tables, tmp_path):
    notices = read_table(spark, small_tables, "notices").toPandas()
    for name in ("notices", "notices_old"):
        notices.to_parquet(tmp_path / f"{name}.parquet", coerce_timestamps="us")
    query = (read_stream_table(spark, str(tmp_path), "notices").writeStream.format("memory").queryName("own_table")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("own_table").count() == len(notices)
