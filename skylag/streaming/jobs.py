"""Streaming transformations: landed notices in, deduplicated, typed or monitored rows out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from skylag.functions.topics import word_count_is
from skylag.operators.dedup import encode_key
from skylag.operators.ingest import PAYLOAD_FIELDS, notice_observations
from skylag.schema import NOTICES, OBSERVATION_COLUMNS
from skylag.session import ship_library
from skylag.sources import messages as M
from skylag.streaming import state as S

# How long a row may land after newer ones and still take its place in order.
DEFAULT_DELAY_SECONDS = 7200
# State groups; a fixed number, because a restarted query must find its state again.
BUCKETS = 128
# Host of the rows that only tell the time (see ``with_clock``).
CLOCK_HOST = "\u0000clock"


def is_tick() -> Column:
    return F.col("host").eqNullSafe(F.lit(CLOCK_HOST))


def with_clock(landed: DataFrame, folder: str) -> DataFrame:
    """``landed`` notices and the clock rows written to ``folder`` (see ``tell_time``)."""
    return landed.unionByName(landed.sparkSession.readStream.schema(NOTICES).parquet(folder))


def tell_time(spark: SparkSession, folder: str, time: str | None) -> None:
    """Say that no notice before ``time`` is to come, so that held rows go out; None only makes the folder."""
    row = spark.range(1).select(F.lit(0).cast("long").alias("seq"), F.lit(time).cast("timestamp").alias("arrival_time"),
                                F.lit(CLOCK_HOST).alias("host"), F.lit(None).cast("string").alias("topic"), F.lit("").alias("body"))
    row.where(F.lit(time is not None)).write.mode("append").parquet(folder)


def _in_order(stream: DataFrame, key: Column, fold, output: T.StructType | str, delay_seconds: float,
              step_us: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Fold the stream's rows in order of arrival within each key (see ``state.in_arrival_order``)."""
    ship_library(stream.sparkSession)
    if isinstance(output, str):
        output = T.StructType.fromDDL(output)
    own = F.array(_bucket(F.col("_k"), buckets).cast("int"))
    everywhere = F.sequence(F.lit(0), F.lit(buckets - 1))
    keyed = (stream.withColumns({"_tick": is_tick(), "_k": key, "_t": F.unix_micros("arrival_time")})
                   .withColumn("_b", F.explode(F.when(F.col("_tick"), everywhere).otherwise(own))))
    return keyed.groupBy("_b").applyInPandasWithState(
        S.in_arrival_order(fold, int(delay_seconds * 1_000_000), output.names, step_us), output, S.HELD_STATE, "append",
        GroupStateTimeout.NoTimeout)


def _with_late(stream: DataFrame) -> T.StructType:
    return T.StructType([*(T.StructField(f.name, f.dataType) for f in stream.schema), T.StructField("late", T.BooleanType())])


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def compete_dedup_stream(stream: DataFrame, key: Column, window_seconds: float = 60, null_keys: str = "group",
                         delay_seconds: float = DEFAULT_DELAY_SECONDS, buckets: int = BUCKETS) -> DataFrame:
    """Delivery with the best ``score`` of each anchored window, once it has closed.

    It has the stream's columns, ``window_start`` and ``late``.  A worker holds a
    bucket's rows of one micro-batch, so large ones need more ``buckets``; a
    restarted query must keep their number.
    """
    output = _with_late(stream.withColumn("window_start", F.col("arrival_time")))
    return _in_order(stream, encode_key(key, F.col("seq"), null_keys), S.best_of_window(int(window_seconds * 1_000_000)),
                     output, delay_seconds, buckets=buckets)


def typed_notices(landed: DataFrame, topic_words: int = 9) -> DataFrame:
    """Landed notices as ``live.LiveStore`` takes them: observation columns, or a ``reason`` and the ``body``.

    Messages are typed before redundant ones are dropped, so only rejected ones
    carry their body along.  A message failing the topic or body check has a
    window of its own.
    """
    landed = M.with_texts(landed, [*PAYLOAD_FIELDS, "path"])
    early = (F.when(~word_count_is(F.col("topic"), topic_words), F.lit("topic"))
              .when(~F.col("is_object"), F.lit("body")))
    landed = landed.withColumns({"early_reason": early, "path": F.col("texts")["path"]})
    typed = notice_observations(landed)
    reason = F.coalesce(F.col("early_reason"), F.col("reject_reason"))
    return typed.select(
        "seq", "arrival_time", reason.alias("reason"), F.when(reason.isNotNull(), F.col("body")).alias("body"),
        F.when(F.col("early_reason").isNotNull(), F.concat(F.lit("message "), F.col("seq")))
         .otherwise(F.concat(F.lit("path "), F.col("path"))).alias("key"),
        *[F.when(reason.isNull(), F.col(c)).alias(c) for c in [*OBSERVATION_COLUMNS, "start_date"]])


def sliding_rates(ledger: DataFrame, seconds: int = 10, step: int = 1, delay: str = "1 minute") -> DataFrame:
    """Per destination, success and failure rates over windows ``[s, s + seconds)`` starting
    every ``step`` seconds; a window is emitted once the watermark has passed its end."""
    ok = F.col("status") == "DELIVERED"
    windows = (ledger.withWatermark("publish_time", delay)
               .groupBy("destination", F.window("publish_time", f"{seconds} seconds", f"{step} seconds"))
               .agg(F.count_if(ok).alias("d"), F.count_if(~ok).alias("f")))
    return windows.select(
        "destination", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        (F.col("d") / F.lit(float(seconds))).alias("success_rate"),
        (F.col("f") / F.lit(float(seconds))).alias("failure_rate"))
