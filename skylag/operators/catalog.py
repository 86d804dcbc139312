"""Relationship catalogs: which coverages and instruments each satellite reports.

Everything here first reduces rows to distinct (satellite, coverage,
instrument) combinations, with map-side partial aggregation, so the grouped
work is bounded by the number of distinct combinations, not by row count.
Lists are sorted by code point (Spark's binary string order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.operators.aliases import canonicalize_id
from skylag.operators.lookup import bounded_broadcast
from skylag.schema import NOT_AVAILABLE

CATALOG_DOC_SCHEMA = (
    "satellites ARRAY<STRING>, coverages ARRAY<STRING>, instruments ARRAY<STRING>, "
    "relationships MAP<STRING, STRUCT<coverages: ARRAY<STRING>, instruments: ARRAY<STRING>, "
    "coverage_instruments: MAP<STRING, ARRAY<STRING>>>>"
)
CATALOG_SCHEMA = (
    CATALOG_DOC_SCHEMA + ", satellite_variants MAP<STRING, ARRAY<STRING>>, "
    "date_range STRUCT<start_date: STRING, end_date: STRING, days: INT>"
)


def fill_missing(col: Column, label: str = NOT_AVAILABLE) -> Column:
    """NULL or empty text becomes ``label``."""
    return F.when(col.isNull() | (col == ""), F.lit(label)).otherwise(col)


def sorted_entries(entries: Column) -> Column:
    """Sort an array of (key, value) structs by key only (values may be unorderable maps)."""
    return F.array_sort(entries, lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0))


def entry(key: Column, value: Column) -> Column:
    return F.struct(key.alias("k"), value.alias("v"))


def _sorted_union(arrays: Column) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_list(arrays))))


def relationship_quads(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct (canonical_satellite_id, satellite_id, coverage, instrument), missing filled first."""
    filled = df.select(fill_missing(F.col("satellite_id")).alias("satellite_id"),
                       fill_missing(F.col("coverage")).alias("coverage"),
                       fill_missing(F.col("instrument")).alias("instrument")).distinct()
    return canonicalize_id(filled, aliases).select(
        "canonical_satellite_id", "satellite_id", "coverage", "instrument")


def relationships_by_satellite(quads: DataFrame, *by: str) -> DataFrame:
    """Per canonical id (and ``by``): sorted coverages, sorted instruments, coverage -> sorted instruments."""
    per_cov = (quads.groupBy(*by, "canonical_satellite_id", "coverage")
                    .agg(F.array_sort(F.collect_set("instrument")).alias("cov_instruments")))
    return per_cov.groupBy(*by, "canonical_satellite_id").agg(
        F.array_sort(F.collect_list("coverage")).alias("coverages"),
        _sorted_union(F.col("cov_instruments")).alias("instruments"),
        F.map_from_entries(F.array_sort(F.collect_list(
            F.struct(F.col("coverage"), F.col("cov_instruments"))))).alias("coverage_instruments"))


def daily_combinations(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """``relationship_quads`` of every day of observation: what a catalog of any range of days is put together from."""
    filled = df.select(F.to_date("start_time").alias("start_date"),
                       *[fill_missing(F.col(c)).alias(c) for c in ("satellite_id", "coverage", "instrument")]).distinct()
    return canonicalize_id(filled, aliases).select("start_date", "canonical_satellite_id", "satellite_id", "coverage", "instrument")


def catalogs_by_run_day(daily: DataFrame, days: int) -> DataFrame:
    """The catalog of every run day up to the day after the last one in ``daily``, each over the ``days`` days before it."""
    last = daily.agg(F.date_add(F.max("start_date"), 1)).first()[0]
    runs = F.explode(F.sequence(F.date_add("start_date", 1), F.date_add("start_date", days)))
    quads = daily.withColumn("run_date", runs).where(F.col("run_date") <= F.lit(last)).drop("start_date").distinct()
    return relationships_by_satellite(quads, "run_date").withColumn("end_date", F.date_sub("run_date", 1))


def relationship_catalog(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per canonical satellite id with its coverages, instruments and their pairing."""
    return relationships_by_satellite(relationship_quads(df, aliases))


def catalog_document(df: DataFrame, aliases: DataFrame, start_date: str, end_date: str, days: int) -> DataFrame:
    """The whole catalog as one row (the nested document the viewer loads)."""
    quads = relationship_quads(df, aliases)
    rel = relationships_by_satellite(quads)
    variants = quads.groupBy("canonical_satellite_id").agg(
        F.array_sort(F.collect_set("satellite_id")).alias("variants"))
    per_sat = rel.join(variants, "canonical_satellite_id")
    return per_sat.agg(
        F.array_sort(F.collect_list("canonical_satellite_id")).alias("satellites"),
        _sorted_union(F.col("coverages")).alias("coverages"),
        _sorted_union(F.col("instruments")).alias("instruments"),
        F.map_from_entries(sorted_entries(F.collect_list(entry(
            F.col("canonical_satellite_id"),
            F.struct("coverages", "instruments", "coverage_instruments"))))).alias("relationships"),
        F.map_from_entries(sorted_entries(F.collect_list(entry(
            F.col("canonical_satellite_id"), F.col("variants"))))).alias("satellite_variants"),
    ).withColumn("date_range", F.struct(F.lit(start_date).alias("start_date"), F.lit(end_date).alias("end_date"),
                                        F.lit(days).cast("int").alias("days")))


def variant_groups(df: DataFrame, aliases: DataFrame, id_col: str = "satellite_id") -> DataFrame:
    """Observed spellings per canonical id and a label listing the alternatives.

    The label is the canonical id alone when one spelling was seen; otherwise
    'CANON (other, other)' listing the spellings that differ from it.
    """
    ids = df.select(F.col(id_col).alias("satellite_id")).where(F.col("satellite_id").isNotNull()).distinct()
    grouped = (canonicalize_id(ids, aliases).groupBy("canonical_satellite_id")
               .agg(F.array_sort(F.collect_set("satellite_id")).alias("variants")))
    others = F.array_remove(F.col("variants"), F.col("canonical_satellite_id"))
    label = F.when((F.size("variants") <= 1) | (F.size(others) == 0), F.col("canonical_satellite_id")).otherwise(
        F.concat(F.col("canonical_satellite_id"), F.lit(" ("), F.array_join(others, ", "), F.lit(")")))
    return grouped.select("canonical_satellite_id", "variants", label.alias("label"))


def domain_values(df: DataFrame, dimensions: Sequence[str], hide_missing: bool = True) -> DataFrame:
    """Distinct values per dimension with their 1-based code-point rank.

    NULL is never listed; ``hide_missing`` also hides the 'Not Available' label.
    """
    long = df.select(*[F.col(d).cast("string") for d in dimensions]).unpivot(
        [], list(dimensions), "dimension", "value")
    cond = F.col("value").isNotNull()
    if hide_missing:
        cond = cond & (F.col("value") != NOT_AVAILABLE)
    distinct = long.where(cond).distinct()
    from pyspark.sql.window import Window
    rank = F.row_number().over(Window.partitionBy("dimension").orderBy("value")).cast("int")
    return distinct.withColumn("rank", rank)


def parse_catalog_docs(snapshots: DataFrame) -> DataFrame:
    """Snapshots with their JSON document parsed (column ``doc`` becomes a struct)."""
    return snapshots.withColumn("doc", F.from_json(F.col("doc"), CATALOG_DOC_SCHEMA))


def catalog_merge(snapshots: DataFrame, aliases: DataFrame) -> DataFrame:
    """Fold raw-id catalogs into canonical-id catalogs, by set union at every level.

    Per snapshot, every listed raw id maps to its canonical id; a listed id
    without an entry contributes empty lists; entries of unlisted ids are
    ignored.  One row per snapshot and canonical id of a listed id.
    """
    docs = parse_catalog_docs(snapshots)
    listed = (docs.select("snapshot_id", F.explode(F.array_distinct("doc.satellites")).alias("raw_id"))
                  .where(F.col("raw_id").isNotNull()))
    entries = docs.select("snapshot_id", F.explode("doc.relationships").alias("raw_id", "entry"))
    joined = listed.join(entries, ["snapshot_id", "raw_id"], "left")
    joined = canonicalize_id(joined, aliases, id_col="raw_id")
    empty = F.array().cast("array<string>")
    base = joined.groupBy("snapshot_id", "canonical_satellite_id").agg(
        F.array_sort(F.collect_set("raw_id")).alias("raw_ids"),
        _sorted_union(F.coalesce(F.col("entry.coverages"), empty)).alias("coverages"),
        _sorted_union(F.coalesce(F.col("entry.instruments"), empty)).alias("instruments"))
    pairs = (joined.select("snapshot_id", "canonical_satellite_id",
                           F.explode("entry.coverage_instruments").alias("coverage", "cov_instruments"))
                   .groupBy("snapshot_id", "canonical_satellite_id", "coverage")
                   .agg(_sorted_union(F.coalesce(F.col("cov_instruments"), empty)).alias("cov_instruments"))
                   .groupBy("snapshot_id", "canonical_satellite_id")
                   .agg(F.map_from_entries(F.array_sort(F.collect_list(
                       F.struct("coverage", "cov_instruments")))).alias("coverage_instruments")))
    empty_map = F.map_from_entries(F.array().cast("array<struct<coverage:string,cov_instruments:array<string>>>"))
    return (base.join(pairs, ["snapshot_id", "canonical_satellite_id"], "left")
                .select("snapshot_id", "canonical_satellite_id", "raw_ids", "coverages", "instruments",
                        F.coalesce(F.col("coverage_instruments"), empty_map).alias("coverage_instruments")))


def facet_catalog(merged: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Facet lookup rows: one per canonical id, plus one with a NULL id holding
    the document's global coverage and instrument lists (used when no
    satellite is selected)."""
    docs = parse_catalog_docs(snapshots)
    global_row = docs.select(
        "snapshot_id", F.lit(None).cast("string").alias("canonical_satellite_id"),
        F.col("doc.coverages").alias("coverages"), F.col("doc.instruments").alias("instruments"),
        F.lit(None).cast("map<string,array<string>>").alias("coverage_instruments"))
    return merged.select("snapshot_id", "canonical_satellite_id", "coverages", "instruments",
                         "coverage_instruments").unionByName(global_row)


def viewer_choices(values: Column) -> Column:
    """Drop NULL, empty and 'Not Available' unless that label is the only value; sort."""
    kept = F.filter(values, lambda x: x.isNotNull() & (x != "") & (x != NOT_AVAILABLE))
    only_missing = (F.size(kept) == 0) & F.coalesce(F.array_contains(values, NOT_AVAILABLE), F.lit(False))
    return F.array_sort(F.when(only_missing, F.array(F.lit(NOT_AVAILABLE))).otherwise(kept))


def facet_cascade(facets: DataFrame, selections: DataFrame) -> DataFrame:
    """Coverage and instrument choices for each (satellite, coverage) selection.

    No satellite: the global lists, coverage ignored.  Unknown satellite: both
    empty.  Known satellite: its coverages, and the instruments of the chosen
    coverage when it has that coverage, else all its instruments.
    """
    f = facets.select(F.col("canonical_satellite_id").alias("_sat"), F.col("coverages").alias("_covs"),
                      F.col("instruments").alias("_ins"), F.col("coverage_instruments").alias("_cov_ins"))
    joined = selections.join(bounded_broadcast(f), selections.satellite.eqNullSafe(f._sat), "left")
    empty = F.array().cast("array<string>")
    known = F.col("_sat").isNotNull() | F.col("satellite").isNull() & F.col("_covs").isNotNull()
    chosen = F.when(F.col("coverage").isNotNull(), F.try_element_at(F.col("_cov_ins"), F.col("coverage")))
    coverage_values = F.when(known, F.coalesce(F.col("_covs"), empty)).otherwise(empty)
    instrument_values = F.when(known, F.coalesce(chosen, F.col("_ins"), empty)).otherwise(empty)
    return joined.select("satellite", "coverage", viewer_choices(coverage_values).alias("coverage_choices"),
                         viewer_choices(instrument_values).alias("instrument_choices"))


def catalog_drift(df: DataFrame, aliases: DataFrame, snapshots: DataFrame, end_date: str) -> DataFrame:
    """Combinations of satellite, coverage and instrument that are new in ``df``, or gone since
    the last catalog saved for a day before ``end_date``."""
    combination = ["canonical_satellite_id", "coverage", "instrument"]
    last = snapshots.where(F.col("end_date") < end_date).orderBy(F.desc("end_date"), F.desc("snapshot_id")).limit(1)
    saved = (catalog_merge(last, aliases)
             .select("canonical_satellite_id", F.explode("coverage_instruments").alias("coverage", "instruments"))
             .select("canonical_satellite_id", "coverage", F.explode("instruments").alias("instrument")))
    both = (relationship_quads(df, aliases).select(*combination, F.lit(True).alias("now"))
            .unionByName(saved.withColumn("now", F.lit(False))))
    return (both.groupBy(*combination).agg(F.bool_or("now").alias("current"), F.bool_and("now").alias("only_current"))
            .where(F.col("current") == F.col("only_current"))
            .select(*combination, F.when(F.col("current"), "NEW").otherwise("GONE").alias("change")))
