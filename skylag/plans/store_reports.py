"""Reports over the observation store: the filtered latency query and its
building blocks, day-range reads, the import of an existing table and the
migration of an archive of Arrow IPC day files.

The store is the day-partitioned copy of the ``latency_store`` table, built
once per source (see ``skylag.sources.store.materialized_store``) and read with
day pruning afterwards.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.operators import filters
from skylag.operators.aliases import variant_filter
from skylag.operators.query import latency_query
from skylag.schema import OBSERVATION_COLUMNS, QUERY_COLUMNS
from skylag.session import apply_job_settings, new_run_dir
from skylag.sources import archive
from skylag.sources import store as store_io
from skylag.sources.export import EXPORT_FIELDS, json_array_export, json_lines_export
from skylag.sources.tables import read_table, table_path

# Weekly report: one week of the two imager instruments' level-1b products.
WEEK_START = "2026-03-09 00:00:00"
WEEK_END = "2026-03-15 23:59:59.999999"
WEEK_INSTRUMENTS = ["ISR", "svr"]
WEEK_TOPIC_REGEX = "l1b"

# An overnight window that crosses midnight, so two day partitions are read.
OVERNIGHT_START = "2026-03-10 23:00:00"
OVERNIGHT_END = "2026-03-11 01:00:00"

# The coverage/source screen of the operations desk.
DESK_COVERAGES = ["Full Disk", "CONUS", "Not Available"]
DESK_SOURCES = ["dish-east"]

# Quarter-past-the-hour files of mid-March, matched on the ISO text of start_time.
QUARTER_PAST_PATTERN = "2026-03-1_T__:15:%"

# Level-1b imager files of the two east/west geostationary platforms.
IMAGER_L1B_TOPIC_REGEX = r"\.(gs|GS)1[67]\.isr\.l1b\."

# A range that starts late on one day and ends early two days later.
SCAN_START = "2026-03-12 23:00:00"
SCAN_END = "2026-03-14 01:00:00"

# Two weeks of one satellite family's imager files, as typed into the request form.
TEXT_REQUEST = {"from": "2026-03-09", "until": "2026-03-22T23:59:59.999999", "satellites": "gs17, PX-21",
                "coverages": "Full Disk,CONUS", "instruments": "ISR", "date": "%T1_:%"}

LATENCY_QUERY_SQL = """
SELECT satellite_id, band, coverage, ingest_source, instrument, section, start_time,
       (epoch_us(reception_time) // 1000 - epoch_us(start_time) // 1000) / 1000.0 AS latency
FROM latency_store
WHERE start_time BETWEEN TIMESTAMPTZ '2026-03-09 00:00:00+00' AND TIMESTAMPTZ '2026-03-15 23:59:59.999999+00'
  AND instrument IN ('ISR', 'svr')
  AND regexp_matches(topic, 'l1b')
"""

TIME_FILTER_SQL = """
SELECT topic, satellite_id, reception_time, start_time FROM latency_store
WHERE start_time BETWEEN TIMESTAMPTZ '2026-03-10 23:00:00+00' AND TIMESTAMPTZ '2026-03-11 01:00:00+00'
"""

DIMENSION_FILTER_SQL = """
SELECT satellite_id, coverage, band, ingest_source, start_time FROM latency_store
WHERE coverage IN ('Full Disk', 'CONUS', 'Not Available') AND ingest_source IN ('dish-east')
"""

TIME_LIKE_FILTER_SQL = """
SELECT topic, satellite_id, start_time FROM latency_store
WHERE strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') LIKE '2026-03-1_T__:15:%'
"""

TOPIC_REGEX_FILTER_SQL = r"""
SELECT topic, satellite_id, start_time FROM latency_store
WHERE regexp_matches(topic, '\.(gs|GS)1[67]\.isr\.l1b\.')
"""

WITH_LATENCY_SQL = """
SELECT topic, satellite_id, start_time, reception_time,
       (epoch_us(reception_time) // 1000 - epoch_us(start_time) // 1000) / 1000.0 AS latency
FROM latency_store
"""

RANGE_SCAN_SQL = """
SELECT topic, satellite_id, start_time, reception_time FROM latency_store
WHERE CAST(start_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-03-12' AND DATE '2026-03-14'
"""

TEXT_REQUEST_SQL = """
WITH c AS (SELECT coalesce(a.canonical, r.id) AS id FROM (VALUES ('gs17'), ('PX-21')) r(id) LEFT JOIN sat_aliases a ON a.variant = r.id),
ids AS (SELECT id FROM c UNION SELECT variant FROM sat_aliases WHERE canonical IN (SELECT id FROM c)
        UNION SELECT unnest(['gs17', 'PX-21']))
SELECT satellite_id, band, coverage, ingest_source, instrument, section, start_time,
       (epoch_us(reception_time) // 1000 - epoch_us(start_time) // 1000) / 1000.0 AS latency
FROM latency_store
WHERE start_time BETWEEN TIMESTAMPTZ '2026-03-09 00:00:00+00' AND TIMESTAMPTZ '2026-03-22 23:59:59.999999+00'
  AND satellite_id IN (SELECT id FROM ids) AND coverage IN ('Full Disk', 'CONUS') AND instrument = 'ISR'
  AND strftime(start_time, '%Y-%m-%dT%H:%M:%S.%f') LIKE '%T1_:%'
"""

STORE_IMPORT_SQL = """
SELECT *, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS start_date FROM latency_store
"""


def observation_store_path(spark: SparkSession, tables_dir: str) -> str:
    """Path of the day-partitioned store built from ``tables_dir``'s latency_store."""
    apply_job_settings(spark)
    return store_io.materialized_store(
        spark, read_table(spark, tables_dir, "latency_store"), table_path(tables_dir, "latency_store"))


def observation_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_io.read_store(spark, observation_store_path(spark, tables_dir))


def weekly_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The week's level-1b latencies of the ISR and svr instruments (default columns)."""
    return latency_query(observation_store(spark, tables_dir), WEEK_START, WEEK_END,
                         instruments=WEEK_INSTRUMENTS, topic_regex=WEEK_TOPIC_REGEX)


def weekly_latency_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly query with all twelve columns written as JSON lines; returns the lines."""
    rows = latency_query(observation_store(spark, tables_dir), WEEK_START, WEEK_END,
                         instruments=WEEK_INSTRUMENTS, topic_regex=WEEK_TOPIC_REGEX, columns=None)
    out = new_run_dir(spark, "latency-json")
    json_lines_export(rows, out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def text_request(spark: SparkSession, tables_dir: str, request: dict[str, str] = TEXT_REQUEST) -> DataFrame:
    """Answer a request as users type it; the answer is also written as one JSON array document."""
    satellites = filters.as_list(request["satellites"])
    store = variant_filter(observation_store(spark, tables_dir), satellites, read_table(spark, tables_dir, "sat_aliases"))
    rows = latency_query(store, request["from"], request["until"], coverages=request["coverages"],
                         instruments=request["instruments"], date_like=request["date"])
    names = dict(EXPORT_FIELDS)
    json_array_export(rows, new_run_dir(spark, "text-request"), [(c, names[c]) for c in QUERY_COLUMNS])
    return rows


def overnight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose start time falls in the overnight window, both ends included."""
    df = filters.time_filter(observation_store(spark, tables_dir), OVERNIGHT_START, OVERNIGHT_END)
    return df.select("topic", "satellite_id", "reception_time", "start_time")


def desk_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the desk's coverage and source lists."""
    df = filters.dimension_filter(read_table(spark, tables_dir, "latency_store"),
                                  coverages=DESK_COVERAGES, ingest_sources=DESK_SOURCES)
    return df.select("satellite_id", "coverage", "band", "ingest_source", "start_time")


def quarter_past_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = filters.time_like_filter(read_table(spark, tables_dir, "latency_store"), QUARTER_PAST_PATTERN)
    return df.select("topic", "satellite_id", "start_time")


def imager_l1b_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = filters.topic_regex_filter(read_table(spark, tables_dir, "latency_store"), IMAGER_L1B_TOPIC_REGEX)
    return df.select("topic", "satellite_id", "start_time")


def all_latencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with its latency."""
    apply_job_settings(spark)
    df = filters.with_latency(read_table(spark, tables_dir, "latency_store"))
    return df.select("topic", "satellite_id", "start_time", "reception_time", "latency")


def day_range_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole stored days touched by the scan range, read by partition."""
    df = store_io.range_scan(spark, observation_store_path(spark, tables_dir), SCAN_START, SCAN_END)
    return df.select("topic", "satellite_id", "start_time", "reception_time")


def migrate_archive(spark: SparkSession, archive_root: str, store_path: str, damage_path: str) -> DataFrame:
    """Move every readable row of an Arrow IPC day-file archive into the store.

    Every stream of every day file is read (reopened days hold several), also
    those after a damaged batch, which is reported under ``damage_path`` with its
    place.  Returns the per-day row counts of the store.
    """
    apply_job_settings(spark)
    _store_archive(archive.read_archive(spark, archive_root), store_path, damage_path)
    return store_io.read_store(spark, store_path).groupBy("start_date").count().withColumnRenamed("count", "rows")


def _store_archive(read: DataFrame, store_path: str, damage_path: str) -> None:
    read = read.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store_io.partitioned_append(archive.archive_rows(read), store_path)
        archive.archive_damage(read).write.mode("append").parquet(damage_path)
    finally:
        read.unpersist()


def imported_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the day files kept in the table ``arrow_archive`` into a fresh store; returns its rows."""
    apply_job_settings(spark)
    out = new_run_dir(spark, "archive-import")
    _store_archive(archive.read_archive_table(read_table(spark, tables_dir, "arrow_archive")), f"{out}/store", f"{out}/damage")
    return store_io.read_store(spark, f"{out}/store").select(*OBSERVATION_COLUMNS, "start_date")


def import_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate latency_store into a fresh day-partitioned store and read it back.

    The per-day row counts are saved beside the store as ``_report``.
    """
    apply_job_settings(spark)
    out = new_run_dir(spark, "store-import")
    counts = store_io.store_import(read_table(spark, tables_dir, "latency_store"), f"{out}/store")
    counts.coalesce(1).write.mode("overwrite").parquet(f"{out}/_report")
    return store_io.read_store(spark, f"{out}/store").select(*OBSERVATION_COLUMNS, F.col("start_date"))
