"""Daily latency figures per satellite: a report by ingest source, and an alarm for slow days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.times import ts_literal
from skylag.operators.aliases import canonicalize_id
from skylag.operators.filters import trailing_ranges
from skylag.operators.quantiles import exact_quantiles, value_counts
from skylag.schema import NOT_AVAILABLE
from skylag.session import apply_job_settings, new_run_dir
from skylag.sources.tables import read_table

BASELINE_DAYS = 7
# The status page's time and ranges.
STATUS_AS_OF = "2026-03-20 06:00:00"
STATUS_HOURS = (1, 3, 6, 12)

# Start and end of each duration in the report.
DURATIONS = {
    "latency": ("start_time", "reception_time"),
    "observing": ("start_time", "end_time"),
    "processing": ("end_time", "create_time"),
    "transfer": ("create_time", "reception_time"),
}


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, canonical satellite, source and durations in milliseconds of every stored row."""
    apply_job_settings(spark)
    rows = canonicalize_id(read_table(spark, tables_dir, "latency_store"), read_table(spark, tables_dir, "sat_aliases"))
    return rows.select(
        F.to_date("start_time").alias("start_date"),
        F.coalesce("canonical_satellite_id", F.lit(NOT_AVAILABLE)).alias("satellite"),
        F.coalesce("ingest_source", F.lit(NOT_AVAILABLE)).alias("ingest_source"),
        *[(F.unix_millis(end) - F.unix_millis(start)).alias(name) for name, (start, end) in DURATIONS.items()])


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How slow each satellite's data was per day and source, and which part of the way took the time."""
    keys = ["start_date", "satellite", "ingest_source"]
    long = _observations(spark, tables_dir).unpivot(keys, list(DURATIONS), "duration", "ms")
    by_duration = [*keys, "duration"]
    found = exact_quantiles(value_counts(long, by_duration, "ms"), by_duration, "ms", {"median": 50, "p95": 95})

    def of(duration: str, column: str):
        return F.max(F.when(F.col("duration") == duration, F.col(column)))

    # Every row counts, also one that lacks a time.
    rows = long.where("duration = 'latency'").groupBy(*keys).agg(F.count(F.lit(1)).alias("observations"))
    medians = found.groupBy(*keys).agg(
        (of("latency", "median") / 1000).alias("median_latency"),
        (of("latency", "p95") / 1000).alias("p95_latency"),
        *[(of(d, "median") / 1000).alias(f"median_{d}") for d in DURATIONS if d != "latency"])
    report = rows.join(medians, keys, "left")
    out = new_run_dir(spark, "latency-report")
    report.write.parquet(out)
    return spark.read.schema(report.schema).parquet(out)


def satellite_status(spark: SparkSession, tables_dir: str, as_of: str = STATUS_AS_OF, hours: Sequence[int] = STATUS_HOURS) -> DataFrame:
    """What each satellite delivered in the last hours and how late it was; a silent one has rows without observations."""
    apply_job_settings(spark)
    rows = canonicalize_id(read_table(spark, tables_dir, "latency_store"), read_table(spark, tables_dir, "sat_aliases")).select(
        F.coalesce("canonical_satellite_id", F.lit(NOT_AVAILABLE)).alias("satellite"), "start_time",
        (F.unix_millis("reception_time") - F.unix_millis("start_time")).alias("latency"))
    seen = rows.groupBy("satellite").agg(F.max(F.when(F.col("start_time") <= ts_literal(as_of), F.col("start_time"))).alias("last_start"))
    keys = ["satellite", "hours"]
    recent = trailing_ranges(rows, as_of, hours)
    counts = recent.groupBy(*keys).agg(F.count(F.lit(1)).alias("observations"))
    medians = exact_quantiles(value_counts(recent, keys, "latency"), keys, "latency", {"median": 50}).drop("n")
    return (seen.withColumn("hours", F.explode(F.array(*[F.lit(h) for h in hours])))
            .join(counts, keys, "left").join(medians, keys, "left")
            .select(*keys, F.coalesce("observations", F.lit(0).cast("long")).alias("observations"),
                    (F.col("median") / 1000).alias("median_latency"), "last_start"))


def slow_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each satellite's median latency per day against the one of the seven days before; slow if over 1.5 times that."""
    keys = ["satellite", "start_date"]
    counts = value_counts(_observations(spark, tables_dir), keys, "latency")
    days = exact_quantiles(counts, keys, "latency", {"day": 50}).drop("n")
    later = F.explode(F.sequence(F.date_add("start_date", 1), F.date_add("start_date", BASELINE_DAYS)))
    before = (counts.select("satellite", later.alias("start_date"), "latency", "n")
              .groupBy(*keys, "latency").agg(F.sum("n").alias("n")))
    baseline = exact_quantiles(before, keys, "latency", {"baseline": 50})
    return days.join(baseline, keys).select(
        *keys, (F.col("day") / 1000).alias("day_median"), (F.col("baseline") / 1000).alias("baseline_median"),
        F.col("n").alias("baseline_observations"), (F.col("day") * 2 > F.col("baseline") * 3).alias("slow"))


_ROWS_SQL = """(SELECT CAST(start_time AS DATE) AS start_date, coalesce(a.canonical, s.satellite_id, 'Not Available') AS satellite,
  coalesce(ingest_source, 'Not Available') AS ingest_source,
  epoch_us(reception_time) // 1000 - epoch_us(start_time) // 1000 AS latency,
  epoch_us(end_time) // 1000 - epoch_us(start_time) // 1000 AS observing,
  epoch_us(create_time) // 1000 - epoch_us(end_time) // 1000 AS processing,
  epoch_us(reception_time) // 1000 - epoch_us(create_time) // 1000 AS transfer
 FROM latency_store s LEFT JOIN (SELECT variant, min(canonical) AS canonical FROM sat_aliases GROUP BY variant) a
 ON s.satellite_id = a.variant)"""

LATENCY_REPORT_SQL = f"""
SELECT start_date, satellite, ingest_source, count(*) AS observations,
       quantile_disc(latency, 0.5) / 1000.0 AS median_latency, quantile_disc(latency, 0.95) / 1000.0 AS p95_latency,
       quantile_disc(observing, 0.5) / 1000.0 AS median_observing,
       quantile_disc(processing, 0.5) / 1000.0 AS median_processing,
       quantile_disc(transfer, 0.5) / 1000.0 AS median_transfer
FROM {_ROWS_SQL} GROUP BY ALL
"""

SATELLITE_STATUS_SQL = """
WITH r AS (SELECT coalesce(a.canonical, s.satellite_id, 'Not Available') AS satellite, start_time,
    epoch_us(reception_time) // 1000 - epoch_us(start_time) // 1000 AS latency
  FROM latency_store s LEFT JOIN (SELECT variant, min(canonical) AS canonical FROM sat_aliases GROUP BY variant) a
  ON s.satellite_id = a.variant),
q AS (SELECT TIMESTAMPTZ '2026-03-20 06:00:00+00' AS as_of),
s AS (SELECT satellite, max(start_time) FILTER (WHERE start_time <= as_of) AS last_start FROM r, q GROUP BY satellite)
SELECT s.satellite, h.hours, count(r.start_time) AS observations, quantile_disc(latency, 0.5) / 1000.0 AS median_latency, any_value(last_start) AS last_start
FROM s CROSS JOIN (VALUES (1), (3), (6), (12)) h(hours) CROSS JOIN q
LEFT JOIN r ON r.satellite = s.satellite AND r.start_time BETWEEN as_of - to_hours(h.hours) AND as_of
GROUP BY s.satellite, h.hours
"""

LATENCY_REGRESSIONS_SQL = f"""
WITH r AS {_ROWS_SQL},
d AS (SELECT satellite, start_date, quantile_disc(latency, 0.5) AS m FROM r GROUP BY ALL)
SELECT d.satellite, d.start_date, m / 1000.0 AS day_median, quantile_disc(r.latency, 0.5) / 1000.0 AS baseline_median,
       count(*) AS baseline_observations, m > 1.5 * quantile_disc(r.latency, 0.5) AS slow
FROM d JOIN r ON r.satellite = d.satellite AND r.start_date BETWEEN d.start_date - 7 AND d.start_date - 1
GROUP BY d.satellite, d.start_date, m
"""
