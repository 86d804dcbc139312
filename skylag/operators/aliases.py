"""Satellite id spellings: canonical ids and widening a request to every spelling.

An alias row maps a ``variant`` spelling to its ``canonical`` id, compared
exactly (case, spaces and Unicode matter).  Ids that are not listed are their
own canonical id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.operators.lookup import MAX_BROADCAST_ROWS, bounded_broadcast, has_at_most
from skylag.schema import NOT_AVAILABLE

# Largest accepted id set that is inlined as an IN-list (pushed into the scan).
MAX_INLINE_IDS = 10_000


def unique_aliases(aliases: DataFrame) -> DataFrame:
    """One row per variant (the least canonical wins should a variant repeat)."""
    return aliases.groupBy("variant").agg(F.min("canonical").alias("canonical"))


def canonicalize_id(df: DataFrame, aliases: DataFrame, id_col: str = "satellite_id",
                    out_col: str = "canonical_satellite_id") -> DataFrame:
    """Add ``out_col``: the canonical id of ``id_col``, the id itself if unlisted, NULL if NULL."""
    a = unique_aliases(aliases).select(F.col("variant").alias("_alias_variant"),
                                       F.col("canonical").alias("_alias_canonical"))
    joined = df.join(bounded_broadcast(a), F.col(id_col) == F.col("_alias_variant"), "left")
    return (joined.withColumn(out_col, F.coalesce(F.col("_alias_canonical"), F.col(id_col)))
                  .drop("_alias_variant", "_alias_canonical"))


def accepted_ids(spark, requested: Sequence[str], aliases: DataFrame) -> DataFrame:
    """Every spelling a request stands for: each requested id, its canonical id and
    every variant of that canonical id (column ``id``)."""
    req = spark.createDataFrame([(r,) for r in requested], "requested STRING")
    a = unique_aliases(aliases)
    canon = (req.join(bounded_broadcast(a), req.requested == a.variant, "left")
                .select("requested", F.coalesce(F.col("canonical"), F.col("requested")).alias("canonical_id")))
    variants = a.join(canon, a.canonical == canon.canonical_id, "left_semi").select(F.col("variant").alias("id"))
    return (canon.select(F.col("requested").alias("id"))
            .union(canon.select(F.col("canonical_id").alias("id")))
            .union(variants).distinct())


def variant_filter(df: DataFrame, requested: Sequence[str], aliases: DataFrame,
                   id_col: str = "satellite_id") -> DataFrame:
    """Rows whose id is any spelling of a requested satellite; NULL never matches.

    The accepted set is at most the request plus the alias table.  When that is
    proven small it becomes an IN-list that reaches the Parquet scan; otherwise
    it is a broadcast (or shuffled) semi-join.
    """
    spark = df.sparkSession
    accepted = accepted_ids(spark, list(requested), aliases)
    if has_at_most(aliases, MAX_BROADCAST_ROWS) and has_at_most(accepted, MAX_INLINE_IDS):
        ids = [r.id for r in accepted.collect()]
        return df.where(F.col(id_col).isin(ids)) if ids else df.where(F.lit(False))
    return df.join(bounded_broadcast(accepted), F.col(id_col) == accepted.id, "left_semi")


def bare_id(col: Column) -> Column:
    """An id's letters A-Z and digits in lower case; NULL if it has none."""
    return F.nullif(F.lower(F.regexp_replace(col, "[^A-Za-z0-9]", "")), F.lit(""))


def alias_candidates(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Ids that no alias lists, with the known satellites that they may be another spelling of."""
    ids = (df.where(~F.col("satellite_id").isin("", NOT_AVAILABLE)).groupBy("satellite_id")
           .agg(F.count(F.lit(1)).alias("observations"), F.min("start_time").alias("first_seen"),
                F.max("start_time").alias("last_seen")))
    unknown = ids.join(aliases, ids.satellite_id == aliases.variant, "left_anti").withColumn("bare", bare_id(F.col("satellite_id")))
    alike = (aliases.select(bare_id(F.col("variant")).alias("bare"), "canonical").where(F.col("bare").isNotNull())
             .groupBy("bare").agg(F.array_sort(F.collect_set("canonical")).alias("candidates")))
    return unknown.join(alike, "bare", "left").select(
        "satellite_id", F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"),
        "observations", "first_seen", "last_seen")
