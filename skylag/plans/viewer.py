"""The day view of the latency viewer and the catalogs behind its filters.

A day request widens the chosen satellites to all their spellings, reads one
UTC day from the store, cleans and labels the rows, and hands them to the
chart (thinned to about 2,000 points), the table (first 1,000 rows) and the
CSV download (every row).  The relationship catalog and dropdown lists are
built from the store; saved weekly catalogs are merged onto canonical ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.times import to_utc_date
from skylag.operators import aliases as alias_ops
from skylag.operators import catalog as catalog_ops
from skylag.operators import views
from skylag.operators.filters import day_filter, with_latency
from skylag.operators.ordering import stride_downsample
from skylag.plans.store_reports import observation_store, observation_store_path
from skylag.schema import DIMENSIONS
from skylag.session import apply_job_settings, new_run_dir
from skylag.sources import store as store_io
from skylag.sources.export import csv_export
from skylag.sources.tables import read_table

# The day request of the operations page: two satellites (any spelling) and two instruments.
VIEW_DAY = "2026-03-10"
VIEW_SATELLITES = ["gs17", "PX-21"]
VIEW_INSTRUMENTS = ["ISR", "MWS"]

# Satellites asked for by the alias screen, in the spellings users type.
ALIAS_REQUEST = ["gs17", "PX-21", "XT-1", "Gs14"]

# The chart and table day.
CHART_DAY = "2026-03-20"

# Weekly catalog: seven days ending on this date.
CATALOG_END = "2026-03-22"
CATALOG_DAYS = 7
# The weekly check of the catalog runs on this day, for the days before it.
DRIFT_RUN_DAY = "2026-03-23"

# Dimensions offered as data-driven dropdown lists.
DROPDOWN_DIMENSIONS = ["satellite_id", "coverage", "instrument", "ingest_source"]

# Chart thinning: more than THRESHOLD points are cut to about TARGET.
CHART_THRESHOLD = 5000
CHART_TARGET = 2000
TABLE_ROWS = 1000

DAY_VIEW_COLUMNS = ["satellite_id", "canonical_satellite_id", "band", "coverage", "ingest_source", "instrument",
                    "section", "start_time", "latency"]


def day_view_rows(store: DataFrame, aliases: DataFrame, day, satellites, instruments) -> DataFrame:
    """One UTC day of rows for the chosen satellites (all spellings) and instruments,
    with latency, missing dimensions labelled, and canonical ids."""
    df = day_filter(store, day)
    df = alias_ops.variant_filter(df, satellites, aliases)
    df = df.where(F.col("instrument").isin(list(instruments)) if instruments else F.lit(False))
    df = views.record_clean(with_latency(df))
    return alias_ops.canonicalize_id(df, aliases).select(*DAY_VIEW_COLUMNS)


def _aliases(spark, tables_dir):
    return read_table(spark, tables_dir, "sat_aliases")


def day_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return day_view_rows(observation_store(spark, tables_dir), _aliases(spark, tables_dir),
                         VIEW_DAY, VIEW_SATELLITES, VIEW_INSTRUMENTS)


def canonical_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = alias_ops.canonicalize_id(read_table(spark, tables_dir, "latency_store"), _aliases(spark, tables_dir))
    return df.select("satellite_id", "canonical_satellite_id", "start_time", "topic")


def alias_request_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = alias_ops.variant_filter(read_table(spark, tables_dir, "latency_store"), ALIAS_REQUEST,
                                  _aliases(spark, tables_dir))
    return df.select("satellite_id", "instrument", "start_time", "reception_time")


def cleaned_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_settings(spark)
    df = views.record_clean(read_table(spark, tables_dir, "latency_store"))
    return df.select("topic", *DIMENSIONS, "start_time", "latency")


def _chart_day_display(spark, tables_dir) -> DataFrame:
    return views.display_normalize(views.record_clean(observation_store(spark, tables_dir)), CHART_DAY)


def chart_day_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chart_day_display(spark, tables_dir)


def thinned_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole store in stored order, thinned to about 2,000 rows."""
    apply_job_settings(spark)
    df = read_table(spark, tables_dir, "latency_store")
    thinned = stride_downsample(df, views.asc_nulls_first(views.STORED_ORDER), CHART_THRESHOLD, CHART_TARGET,
                                bucket=F.date_trunc("minute", "start_time"))
    return thinned.select("position", "start_time", "reception_time", "topic", "satellite_id")


def chart_day_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every displayed row of the chart day as one series per source (not thinned)."""
    return views.source_series(_chart_day_display(spark, tables_dir))


def chart_day_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.table_head(_chart_day_display(spark, tables_dir), TABLE_ROWS)


def chart_day_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart: the day's cleaned rows thinned in stored order, labelled, one series per source."""
    cleaned = views.record_clean(day_filter(observation_store(spark, tables_dir), CHART_DAY))
    thinned = stride_downsample(cleaned, views.asc_nulls_first(views.STORED_ORDER), CHART_THRESHOLD, CHART_TARGET,
                                bucket=F.date_trunc("minute", "start_time"))
    return views.chart_series(views.display_labels(thinned.select(*views.DISPLAY_COLUMNS)))


def day_view_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download the whole day view as one CSV file; returns the file parsed back as text columns."""
    out = new_run_dir(spark, "day-view-csv")
    csv_export(day_view(spark, tables_dir), out)
    schema = ", ".join(f"{c} STRING" for c in DAY_VIEW_COLUMNS)
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("emptyValue", "").csv(out))


def day_view_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.result_summary(day_view(spark, tables_dir))


def store_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.dimension_profile(read_table(spark, tables_dir, "latency_store"))


def dropdown_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_ops.domain_values(read_table(spark, tables_dir, "latency_store"), DROPDOWN_DIMENSIONS, True)


def store_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_ops.relationship_catalog(read_table(spark, tables_dir, "latency_store"),
                                            _aliases(spark, tables_dir))


def satellite_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_ops.variant_groups(read_table(spark, tables_dir, "latency_store"), _aliases(spark, tables_dir))


def unknown_satellites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Satellite ids missing from the alias table, with suggestions."""
    apply_job_settings(spark)
    return alias_ops.alias_candidates(read_table(spark, tables_dir, "latency_store"), _aliases(spark, tables_dir))


def catalog_changes(spark: SparkSession, tables_dir: str, run_day: str = DRIFT_RUN_DAY) -> DataFrame:
    """What is new or gone in the seven days before ``run_day`` against the last saved catalog."""
    end = to_utc_date(run_day) - dt.timedelta(days=1)
    rows = store_io.range_scan(spark, observation_store_path(spark, tables_dir), end - dt.timedelta(days=CATALOG_DAYS - 1), end)
    return catalog_ops.catalog_drift(rows, _aliases(spark, tables_dir), read_table(spark, tables_dir, "catalog_snapshots"),
                                     end.isoformat())


def merged_catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_ops.catalog_merge(read_table(spark, tables_dir, "catalog_snapshots"),
                                     _aliases(spark, tables_dir))


def build_catalog_snapshot(spark: SparkSession, store_path: str, aliases: DataFrame, out: str,
                           end_date=None, days: int = 7) -> DataFrame:
    """Build the relationship catalog of the ``days`` days ending on ``end_date``, yesterday unless given.

    Saves the nested catalog as one JSON document under ``out/catalog`` and the
    flat (canonical, raw id, coverage, instrument) rows under ``out/triples``;
    returns the document read back with its explicit schema.
    """
    end = to_utc_date(end_date or dt.datetime.now(dt.timezone.utc)) - dt.timedelta(days=0 if end_date else 1)
    start = end - dt.timedelta(days=days - 1)
    rows = store_io.range_scan(spark, store_path, start, end)
    catalog_ops.relationship_quads(rows, aliases).write.mode("errorifexists").parquet(f"{out}/triples")
    doc = catalog_ops.catalog_document(rows, aliases, start.isoformat(), end.isoformat(), days)
    doc.coalesce(1).write.mode("errorifexists").json(f"{out}/catalog")
    return spark.read.schema(catalog_ops.CATALOG_SCHEMA).json(f"{out}/catalog")


def past_catalogs(spark: SparkSession, tables_dir: str, days: int = CATALOG_DAYS) -> DataFrame:
    """The catalog of every past run day with today's aliases, saved as one JSON document for each day.

    The rows are reduced once to each day's combinations, which are saved as well:
    late rows change those of their own day only.
    """
    apply_job_settings(spark)
    out = new_run_dir(spark, "past-catalogs")
    daily = catalog_ops.daily_combinations(read_table(spark, tables_dir, "latency_store"), _aliases(spark, tables_dir))
    daily.write.partitionBy("start_date").parquet(f"{out}/days")
    saved = spark.read.schema("canonical_satellite_id STRING, satellite_id STRING, coverage STRING, instrument STRING, start_date DATE").parquet(f"{out}/days")
    catalogs = catalog_ops.catalogs_by_run_day(saved, days).checkpoint()
    entries = F.collect_list(catalog_ops.entry(F.col("canonical_satellite_id"), F.struct("coverages", "instruments", "coverage_instruments")))
    documents = catalogs.groupBy("run_date", "end_date").agg(F.map_from_entries(catalog_ops.sorted_entries(entries)).alias("relationships"))
    documents.write.partitionBy("run_date").json(f"{out}/catalogs")
    return catalogs.select("run_date", "end_date", "canonical_satellite_id", "coverages", "instruments", "coverage_instruments")


def weekly_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_catalog_snapshot(spark, observation_store_path(spark, tables_dir), _aliases(spark, tables_dir),
                                  new_run_dir(spark, "catalog"), CATALOG_END, CATALOG_DAYS)



# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# input tables registered as views under their own names.
_LATENCY = "(epoch_us(reception_time) // 1000 - epoch_us(start_time) // 1000) / 1000.0"
_ALIASES = "(SELECT variant, min(canonical) AS canonical FROM sat_aliases GROUP BY variant)"
_CLEAN = f"""(SELECT topic, coalesce(band, 'Not Available') AS band, coalesce(coverage, 'Not Available') AS coverage,
    coalesce(ingest_source, 'Not Available') AS ingest_source, coalesce(instrument, 'Not Available') AS instrument,
    coalesce(satellite_id, 'Not Available') AS satellite_id, coalesce(section, 'Not Available') AS section,
    reception_time, start_time, end_time, create_time, {_LATENCY} AS latency
  FROM latency_store WHERE {_LATENCY} IS NOT NULL)"""
_DISPLAY = f"""(SELECT CASE WHEN satellite_id = '' THEN 'Unknown' ELSE satellite_id END AS satellite_id,
    CASE WHEN instrument IN ('', 'Not Available') THEN 'Unknown' ELSE instrument END AS instrument,
    CASE WHEN coverage IN ('', 'Not Available') THEN 'Unknown' ELSE coverage END AS coverage,
    CASE WHEN ingest_source = 'Not Available' THEN 'Unknown' ELSE ingest_source END AS ingest_source,
    start_time, latency
  FROM {_CLEAN} WHERE start_time >= TIMESTAMPTZ '2026-03-20 00:00:00+00'
    AND start_time < TIMESTAMPTZ '2026-03-21 00:00:00+00')"""
_DAY_VIEW = f"""(WITH req(r) AS (VALUES ('gs17'), ('PX-21')),
  rc AS (SELECT r, coalesce(a.canonical, r) AS c FROM req LEFT JOIN {_ALIASES} a ON a.variant = r),
  acc AS (SELECT r AS id FROM rc UNION SELECT c FROM rc
          UNION SELECT variant FROM {_ALIASES} WHERE canonical IN (SELECT c FROM rc)),
  kept AS (SELECT * FROM latency_store
           WHERE start_time >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND start_time < TIMESTAMPTZ '2026-03-11 00:00:00+00'
             AND satellite_id IN (SELECT id FROM acc) AND instrument IN ('ISR', 'MWS')
             AND {_LATENCY} IS NOT NULL)
  SELECT coalesce(k.satellite_id, 'Not Available') AS satellite_id,
         coalesce(a.canonical, coalesce(k.satellite_id, 'Not Available')) AS canonical_satellite_id,
         coalesce(band, 'Not Available') AS band, coalesce(coverage, 'Not Available') AS coverage,
         coalesce(ingest_source, 'Not Available') AS ingest_source, coalesce(instrument, 'Not Available') AS instrument,
         coalesce(section, 'Not Available') AS section, start_time, {_LATENCY} AS latency
  FROM kept k LEFT JOIN {_ALIASES} a ON a.variant = coalesce(k.satellite_id, 'Not Available'))"""

DAY_VIEW_SQL = f"SELECT * FROM {_DAY_VIEW}"

CANONICALIZE_ID_SQL = f"""
SELECT s.satellite_id, coalesce(a.canonical, s.satellite_id) AS canonical_satellite_id, s.start_time, s.topic
FROM latency_store s LEFT JOIN {_ALIASES} a ON a.variant = s.satellite_id
"""

VARIANT_FILTER_SQL = f"""
WITH req(r) AS (VALUES ('gs17'), ('PX-21'), ('XT-1'), ('Gs14')),
rc AS (SELECT r, coalesce(a.canonical, r) AS c FROM req LEFT JOIN {_ALIASES} a ON a.variant = r),
acc AS (SELECT r AS id FROM rc UNION SELECT c FROM rc
        UNION SELECT variant FROM {_ALIASES} WHERE canonical IN (SELECT c FROM rc))
SELECT satellite_id, instrument, start_time, reception_time FROM latency_store
WHERE satellite_id IN (SELECT id FROM acc)
"""

RECORD_CLEAN_SQL = f"""
SELECT topic, band, coverage, ingest_source, instrument, satellite_id, section, start_time, latency FROM {_CLEAN}
"""

DISPLAY_NORMALIZE_SQL = f"SELECT * FROM {_DISPLAY}"

STRIDE_DOWNSAMPLE_SQL = """
WITH o AS (
  SELECT row_number() OVER (ORDER BY start_time ASC NULLS FIRST, reception_time ASC NULLS FIRST,
           topic ASC NULLS FIRST, satellite_id ASC NULLS FIRST, instrument ASC NULLS FIRST,
           coverage ASC NULLS FIRST, band ASC NULLS FIRST, section ASC NULLS FIRST,
           ingest_source ASC NULLS FIRST, end_time ASC NULLS FIRST, create_time ASC NULLS FIRST) - 1 AS position,
         start_time, reception_time, topic, satellite_id, count(*) OVER () AS n
  FROM latency_store)
SELECT position, start_time, reception_time, topic, satellite_id FROM o
WHERE position % (CASE WHEN n > 5000 THEN CAST(ceil(n / 2000.0) AS BIGINT) ELSE 1 END) = 0
"""

SOURCE_SERIES_SQL = f"""
SELECT ingest_source,
       list_sort(list({{'start_time': start_time, 'latency': latency}})) AS points,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM {_DISPLAY} GROUP BY ingest_source
"""

TABLE_HEAD_SQL = f"""
WITH d AS (SELECT *, count(*) OVER () AS total FROM {_DISPLAY}),
o AS (SELECT *, row_number() OVER (ORDER BY start_time, latency, satellite_id NULLS FIRST, instrument NULLS FIRST,
                                   coverage NULLS FIRST, ingest_source NULLS FIRST) AS position FROM d),
m AS (SELECT *, CAST(round(latency * 1000) AS BIGINT) AS ms FROM o WHERE position <= 1000)
SELECT CAST(position AS INTEGER) AS position, strftime(start_time, '%Y-%m-%d %H:%M:%S.%g') AS time_text,
       satellite_id, instrument, coverage, ingest_source,
       (CASE WHEN ms < 0 THEN '-' ELSE '' END) || CAST((abs(ms) + 5) // 10 // 100 AS VARCHAR) || '.'
         || lpad(CAST((abs(ms) + 5) // 10 % 100 AS VARCHAR), 2, '0') AS latency_text,
       total
FROM m
"""

RESULT_SUMMARY_SQL = f"""
SELECT count(*) AS row_count, list_sort(list(DISTINCT instrument)) AS instruments,
       list_sort(list(DISTINCT coverage)) AS coverages
FROM {_DAY_VIEW}
"""

DIMENSION_PROFILE_SQL = """
WITH h AS (
  SELECT * FROM latency_store
  ORDER BY start_time NULLS FIRST, reception_time NULLS FIRST, topic NULLS FIRST, satellite_id NULLS FIRST,
           instrument NULLS FIRST, coverage NULLS FIRST, band NULLS FIRST, section NULLS FIRST,
           ingest_source NULLS FIRST
  LIMIT 1000),
f AS (SELECT topic, start_time FROM h
  ORDER BY start_time NULLS FIRST, reception_time NULLS FIRST, topic NULLS FIRST, satellite_id NULLS FIRST,
           instrument NULLS FIRST, coverage NULLS FIRST, band NULLS FIRST, section NULLS FIRST,
           ingest_source NULLS FIRST LIMIT 1),
p AS (SELECT
  list_sort(list(DISTINCT CASE WHEN satellite_id IS NULL OR satellite_id = '' THEN 'undefined' ELSE satellite_id END)) AS satellites,
  list_sort(list(DISTINCT CASE WHEN instrument IS NULL OR instrument = '' THEN 'undefined' ELSE instrument END)) AS instruments,
  list_sort(list(DISTINCT CASE WHEN coverage IS NULL OR coverage = '' THEN 'undefined' ELSE coverage END)) AS coverages
  FROM h)
SELECT satellites, CAST(len(satellites) AS INTEGER) AS n_satellites, instruments,
       CAST(len(instruments) AS INTEGER) AS n_instruments, coverages, CAST(len(coverages) AS INTEGER) AS n_coverages,
       f.topic AS first_topic, f.start_time AS first_start_time, (SELECT count(*) FROM latency_store) AS row_count
FROM p, f
"""

DOMAIN_VALUES_SQL = """
WITH v AS (
  SELECT DISTINCT 'satellite_id' AS dimension, satellite_id AS value FROM latency_store
  UNION SELECT DISTINCT 'coverage', coverage FROM latency_store
  UNION SELECT DISTINCT 'instrument', instrument FROM latency_store
  UNION SELECT DISTINCT 'ingest_source', ingest_source FROM latency_store)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS rank
FROM v WHERE value IS NOT NULL AND value <> 'Not Available'
"""

_QUADS = f"""(WITH f AS (SELECT DISTINCT
    CASE WHEN satellite_id IS NULL OR satellite_id = '' THEN 'Not Available' ELSE satellite_id END AS satellite_id,
    CASE WHEN coverage IS NULL OR coverage = '' THEN 'Not Available' ELSE coverage END AS coverage,
    CASE WHEN instrument IS NULL OR instrument = '' THEN 'Not Available' ELSE instrument END AS instrument
  FROM latency_store)
  SELECT coalesce(a.canonical, f.satellite_id) AS canonical_satellite_id, f.satellite_id, coverage, instrument
  FROM f LEFT JOIN {_ALIASES} a ON a.variant = f.satellite_id)"""

RELATIONSHIP_CATALOG_SQL = f"""
WITH q AS {_QUADS},
pc AS (SELECT canonical_satellite_id, coverage, list_sort(list(DISTINCT instrument)) AS ins
       FROM q GROUP BY canonical_satellite_id, coverage)
SELECT canonical_satellite_id, list_sort(list(coverage)) AS coverages,
       list_sort(list_distinct(flatten(list(ins)))) AS instruments,
       map_from_entries(list((coverage, ins))) AS coverage_instruments
FROM pc GROUP BY canonical_satellite_id
"""

VARIANT_GROUPS_SQL = f"""
WITH ids AS (SELECT DISTINCT satellite_id FROM latency_store WHERE satellite_id IS NOT NULL),
g AS (SELECT coalesce(a.canonical, ids.satellite_id) AS canonical_satellite_id,
             list_sort(list(DISTINCT ids.satellite_id)) AS variants
      FROM ids LEFT JOIN {_ALIASES} a ON a.variant = ids.satellite_id GROUP BY 1)
SELECT canonical_satellite_id, variants,
  CASE WHEN len(variants) <= 1 OR len(list_filter(variants, lambda x: x <> canonical_satellite_id)) = 0
       THEN canonical_satellite_id
       ELSE canonical_satellite_id || ' (' || array_to_string(list_filter(variants, lambda x: x <> canonical_satellite_id), ', ') || ')'
  END AS label
FROM g
"""

ALIAS_CANDIDATES_SQL = """
WITH a AS (SELECT DISTINCT lower(regexp_replace(variant, '[^A-Za-z0-9]', '', 'g')) AS bare, canonical FROM sat_aliases),
i AS (SELECT satellite_id, lower(regexp_replace(satellite_id, '[^A-Za-z0-9]', '', 'g')) AS bare, count(*) AS observations,
        min(start_time) AS first_seen, max(start_time) AS last_seen FROM latency_store
      WHERE satellite_id NOT IN ('', 'Not Available') AND satellite_id NOT IN (SELECT variant FROM sat_aliases) GROUP BY satellite_id)
SELECT satellite_id, (SELECT coalesce(list_sort(list(canonical)), []) FROM a WHERE a.bare = i.bare AND a.bare <> '') AS candidates,
       observations, first_seen, last_seen FROM i
"""

CATALOG_BACKFILL_SQL = f"""
WITH r AS (SELECT DISTINCT CAST(start_time AS DATE) AS day, coalesce(a.canonical, s) AS canonical_satellite_id, c, i FROM (
    SELECT start_time, coalesce(nullif(satellite_id, ''), 'Not Available') AS s, coalesce(nullif(coverage, ''), 'Not Available') AS c,
           coalesce(nullif(instrument, ''), 'Not Available') AS i FROM latency_store) LEFT JOIN {_ALIASES} a ON a.variant = s),
d AS (SELECT DISTINCT day + n::INTEGER AS run_date, canonical_satellite_id, c, i FROM r, range(1, 8) t(n)
      WHERE day + n::INTEGER <= (SELECT max(day) + 1 FROM r)),
p AS (SELECT run_date, canonical_satellite_id, c, list_sort(list(DISTINCT i)) AS ins FROM d GROUP BY ALL)
SELECT run_date, CAST(run_date - 1 AS DATE) AS end_date, canonical_satellite_id, list_sort(list(c)) AS coverages,
       list_sort(list_distinct(flatten(list(ins)))) AS instruments, map_from_entries(list((c, ins) ORDER BY c)) AS coverage_instruments
FROM p GROUP BY run_date, canonical_satellite_id
"""
