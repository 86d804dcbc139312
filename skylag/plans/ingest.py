"""Loading the observation store: backfill from the landed notice feed, bulk load
of ingest log lines, and the original chain that renders notices as lines and
loads them.  Each job appends accepted rows to a day-partitioned store and
quarantines the rest with a reason."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.topics import word_count_is
from skylag.operators import ingest
from skylag.operators.filters import null_line_filter
from skylag.plans import feeds
from skylag.schema import OBSERVATION_COLUMNS, STORE
from skylag.session import apply_job_settings, new_run_dir
from skylag.sources import messages as M
from skylag.sources.published import PublishedTable
from skylag.sources.store import partitioned_append
from skylag.sources.tables import read_table

# Notices are stored only under complete nine-word topics.
TOPIC_WORDS = 9


def ingest_notices(notices: DataFrame, store_path: str, quarantine_path: str) -> None:
    """Backfill: subscribe, decode, drop redundant deliveries, type and store by start day.

    Rejects, with the first failing reason: 'topic' (not nine words), 'body'
    (not a JSON object), then for window openers 'start_time' or 'time'.
    Deliveries dropped as redundant are not rejects.
    """
    routed = word_count_is(F.col("topic"), TOPIC_WORDS)
    first_reason = F.when(~routed, F.lit("topic")).when(~F.col("is_object"), F.lit("body"))
    landed = M.with_texts(notices, []).withColumn("early_reason", first_reason)
    early = M.collapse_copies(landed.where(F.col("early_reason").isNotNull()).select(
        "seq", F.col("early_reason").alias("reason"), "body"))
    survivors = feeds.race_openers(notices.where(routed))
    # Typed once, then written twice (store and quarantine); only rejects keep their body.
    body = F.when(F.col("reject_reason").isNotNull(), F.col("body"))
    typed = ingest.notice_observations(survivors).withColumn("body", body).drop("host").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored, late = ingest.split_rejects(typed, "seq", "body")
        partitioned_append(stored, store_path)
        early.unionByName(late).write.mode("append").parquet(quarantine_path)
    finally:
        typed.unpersist()


def load_lines(lines: DataFrame, key: str, store_path: str, quarantine_path: str) -> None:
    """Load '!'-separated lines: one stored row per line with a valid start time."""
    value = F.when(F.col("reject_reason").isNotNull(), F.col("value"))
    typed = ingest.line_observations(lines).drop("_parts").withColumn("value", value).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored, rejects = ingest.split_rejects(typed, key, "value")
        partitioned_append(stored, store_path)
        rejects.write.mode("append").parquet(quarantine_path)
    finally:
        typed.unpersist()


def _read_store(spark, path, key):
    return spark.read.schema(f"{key} BIGINT, {STORE}").parquet(path).select(key, *OBSERVATION_COLUMNS, "start_date")


def _notice_run(spark, tables_dir) -> str:
    apply_job_settings(spark)
    out = new_run_dir(spark, "notice-ingest")
    ingest_notices(read_table(spark, tables_dir, "notices"), f"{out}/store", f"{out}/quarantine")
    return out


def notice_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the store from the notice feed; returns the stored rows."""
    return _read_store(spark, f"{_notice_run(spark, tables_dir)}/store", "seq")


def notice_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the store from the notice feed; returns the quarantined messages."""
    out = _notice_run(spark, tables_dir)
    return spark.read.schema("seq BIGINT, reason STRING, body STRING").parquet(f"{out}/quarantine")


def _line_run(spark, tables_dir) -> str:
    apply_job_settings(spark)
    out = new_run_dir(spark, "line-load")
    lines = M.collapse_copies(read_table(spark, tables_dir, "wire_lines"), "line_id")
    load_lines(lines, "line_id", f"{out}/store", f"{out}/quarantine")
    return out


def line_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-load the ingest log into the store; returns the stored rows."""
    return _read_store(spark, f"{_line_run(spark, tables_dir)}/store", "line_id")


def line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-load the ingest log into the store; returns the rejected lines."""
    out = _line_run(spark, tables_dir)
    return spark.read.schema("line_id BIGINT, reason STRING, value STRING").parquet(f"{out}/quarantine")


def rebuilt_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean store from the notice feed, the line logs and the existing store, each observation once.

    Observations are the same if all their columns are.  ``origins`` names the
    inputs that hold one and ``copies`` counts its rows there.  Counts per day
    are written beside the store, and unusable notices and lines with the runs
    that found them.
    """
    inputs = {"feed": notice_backfill(spark, tables_dir), "log": line_backfill(spark, tables_dir),
              "store": read_table(spark, tables_dir, "latency_store")}
    rows = None
    for origin, df in inputs.items():
        tagged = df.select(*OBSERVATION_COLUMNS, F.lit(origin).alias("origin"))
        rows = tagged if rows is None else rows.unionByName(tagged)
    once = (rows.groupBy(*OBSERVATION_COLUMNS)
            .agg(F.array_sort(F.collect_set("origin")).alias("origins"), F.count(F.lit(1)).alias("copies"))
            .withColumn("start_date", F.to_date("start_time")))
    out = new_run_dir(spark, "store-rebuild")
    partitioned_append(once, f"{out}/store")
    store = spark.read.schema(f"{STORE}, origins ARRAY<STRING>, copies BIGINT").parquet(f"{out}/store")
    (store.groupBy("start_date").agg(F.count(F.lit(1)).alias("observations"), F.sum(F.col("copies") - 1).alias("removed_copies"))
     .write.parquet(f"{out}/report"))
    return store.select(*OBSERVATION_COLUMNS, "start_date", "origins", "copies")


def legacy_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original chain: dedup notices, render lines, drop lines mentioning null, load them.

    The 'null' filter also drops words such as 'annulled' and keeps JSON nulls,
    which render as 'None', exactly as the production pipe did.
    """
    apply_job_settings(spark)
    out = new_run_dir(spark, "legacy-chain")
    survivors = feeds.race_openers(read_table(spark, tables_dir, "notices").where(word_count_is(F.col("topic"), TOPIC_WORDS)))
    lines = survivors.select(
        "seq", M.render_template(feeds.LINE_TEMPLATE, fallbacks=M.envelope_fallbacks()).alias("value"))
    # The rendered log is the hand-over between the two halves of the chain.
    lines.write.mode("errorifexists").parquet(f"{out}/lines")
    logged = spark.read.schema("seq BIGINT, value STRING").parquet(f"{out}/lines")
    load_lines(null_line_filter(logged), "seq", f"{out}/store", f"{out}/quarantine")
    return _read_store(spark, f"{out}/store", "seq")


def compacted_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill a store in 24 appends, by the hour of observation, and merge each day's files; returns files before and after."""
    rows = notice_backfill(spark, tables_dir).withColumn("hour", F.hour("start_time")).checkpoint()
    table = PublishedTable(spark, new_run_dir(spark, "compacted-store"), f"seq BIGINT, {STORE}", "start_date")
    for hour in range(24):
        table.change(rows.where(F.col("hour") == hour))
    before = table.files()
    table.compact()
    after = table.files()
    # One row for each day.
    files = spark.createDataFrame([(day, before[day][0], n) for day, (n, _) in after.items()], "day STRING, files_before BIGINT, files_after BIGINT")
    counts = table.read().groupBy("start_date").agg(F.count(F.lit(1)).alias("observations"))
    return counts.join(files, F.col("start_date").cast("string") == F.col("day")).drop("day")


def chain_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation that the original chain and the notice ingest store differently, and in which columns."""
    columns = [*OBSERVATION_COLUMNS, "start_date"]
    old, new = (df.select("seq", F.struct(*columns).alias(side))
                for side, df in (("old", legacy_chain(spark, tables_dir)), ("new", notice_backfill(spark, tables_dir))))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(columns)]))
    change = F.when(F.col("new").isNull(), "LOST").when(F.col("old").isNull(), "GAINED").otherwise("CHANGED")
    both = old.join(new, "seq", "full").select("seq", change.alias("change"), differing.alias("differing"))
    none = F.array().cast("array<string>")
    return both.where((F.col("change") != "CHANGED") | (F.size("differing") > 0)).select(
        "seq", "change", F.when(F.col("change") == "CHANGED", F.col("differing")).otherwise(none).alias("changed_columns"))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# input tables registered as views under their own names.
_TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_NAMES = ["topic", "band", "coverage", "ingest_source", "instrument", "satellite_id", "section",
          "reception_time", "start_time", "end_time", "create_time"]


def _parse(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '{_TIME_RE}') THEN timezone('UTC', try_cast({text} AS TIMESTAMP)) END)"


def _bad(text: str) -> str:
    return f"({text} IS NOT NULL AND {_parse(text)} IS NULL)"


def _typed_select(key: str, src: str, reception_fallback: str | None = None) -> str:
    """Typed rows with a reason, from a relation holding the text fields (times as ``r_*``)."""
    reception = _parse("r_reception_time")
    if reception_fallback:
        reception = f"(CASE WHEN r_reception_time IS NULL THEN {reception_fallback} ELSE {reception} END)"
    times = ", ".join(f"{_parse('r_' + t)} AS {t}" for t in ("start_time", "end_time", "create_time"))
    return f"""(SELECT {key}, raw, topic, band, coverage, ingest_source, instrument, satellite_id, section,
       {reception} AS reception_time, {times},
       CAST(timezone('UTC', {_parse('r_start_time')}) AS DATE) AS start_date,
       CASE WHEN {_parse('r_start_time')} IS NULL THEN 'start_time'
            WHEN {_bad('r_reception_time')} OR {_bad('r_end_time')} OR {_bad('r_create_time')} THEN 'time' END AS reason
  FROM {src})"""


_LINE_FIELDS = "(SELECT line_id, value AS raw, " + ", ".join(
    f"CASE WHEN parts[{i + 1}] IN ('', '?UNKNOWN?') THEN NULL ELSE parts[{i + 1}] END AS "
    + (f"r_{n}" if n.endswith("_time") else n) for i, n in enumerate(_NAMES)) + """
  FROM (SELECT line_id, value, string_split(value, '!') AS parts
        FROM (SELECT DISTINCT ON (line_id) * FROM wire_lines ORDER BY line_id)))"""

_OUT = ("topic, band, coverage, ingest_source, instrument, satellite_id, section, reception_time, start_time, "
        "end_time, create_time, start_date")

LINE_LOG_LOAD_SQL = f"SELECT line_id, {_OUT} FROM {_typed_select('line_id', _LINE_FIELDS)} WHERE reason IS NULL"
LINE_REJECTS_SQL = (f"SELECT line_id, reason, raw AS value FROM {_typed_select('line_id', _LINE_FIELDS)} "
                    "WHERE reason IS NOT NULL")

_MESSAGES = """(SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' END, false) AS is_object,
                   coalesce(len(string_split(topic, '.')) = 9, false) AS nine
               FROM (SELECT DISTINCT ON (seq) * FROM notices ORDER BY seq))"""

_SURVIVORS = f"""m AS (SELECT *, coalesce('1' || json_extract_string(body, '$.path'), '0') AS k
        FROM {_MESSAGES} WHERE is_object AND nine),
o AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY arrival_time, seq) AS rn FROM m),
nx AS (SELECT a.k, a.rn, min(b.rn) AS next_rn FROM o a LEFT JOIN o b
         ON a.k = b.k AND b.arrival_time > a.arrival_time + INTERVAL 60 SECOND GROUP BY a.k, a.rn),
chain AS (SELECT k, rn FROM o WHERE rn = 1
  UNION ALL SELECT nx.k, nx.next_rn FROM chain JOIN nx ON nx.k = chain.k AND nx.rn = chain.rn
  WHERE nx.next_rn IS NOT NULL),
f AS (SELECT seq, body AS raw, topic, arrival_time,
        json_extract_string(body, '$.band') AS band, json_extract_string(body, '$.coverage') AS coverage,
        json_extract_string(body, '$.ingest_source') AS ingest_source,
        json_extract_string(body, '$.instrument') AS instrument,
        json_extract_string(body, '$.satellite_ID') AS satellite_id, json_extract_string(body, '$.section') AS section,
        json_extract_string(body, '$.__reception_time__') AS r_reception_time,
        json_extract_string(body, '$.start_time') AS r_start_time, json_extract_string(body, '$.end_time') AS r_end_time,
        json_extract_string(body, '$.create_time') AS r_create_time
      FROM o JOIN chain USING (k, rn))"""

NOTICE_INGEST_SQL = f"""WITH RECURSIVE {_SURVIVORS}
SELECT seq, {_OUT} FROM {_typed_select('seq', 'f', 'arrival_time')} WHERE reason IS NULL"""

NOTICE_REJECTS_SQL = f"""WITH RECURSIVE {_SURVIVORS}
SELECT seq, CASE WHEN NOT nine THEN 'topic' ELSE 'body' END AS reason, body FROM {_MESSAGES}
WHERE NOT nine OR NOT is_object
UNION ALL
SELECT seq, reason, raw AS body FROM {_typed_select('seq', 'f', 'arrival_time')} WHERE reason IS NOT NULL"""

# The original chain: renderings of the survivors among nine-word topics, lines
# mentioning null dropped, then loaded as the line log is.
_NINE_WORD_MESSAGES = f"(SELECT * FROM {feeds.OBJECT_MESSAGES_SQL} WHERE len(string_split(topic, '.')) = 9)"
_LEGACY_FIELDS = _LINE_FIELDS.replace(
    "FROM wire_lines",
    f"FROM (SELECT seq AS line_id, line AS value FROM ({feeds.message_render_sql(_NINE_WORD_MESSAGES)})"
    " WHERE NOT contains(lower(line), 'null'))")
LEGACY_LINE_INGEST_SQL = (f"SELECT line_id AS seq, {_OUT} FROM {_typed_select('line_id', _LEGACY_FIELDS)} "
                          "WHERE reason IS NULL")

STORE_REBUILD_SQL = f"""
SELECT {_OUT}, list_sort(list(DISTINCT origin)) AS origins, count(*) AS copies FROM (
  SELECT {_OUT}, 'feed' AS origin FROM ({NOTICE_INGEST_SQL})
  UNION ALL SELECT {_OUT}, 'log' FROM ({LINE_LOG_LOAD_SQL})
  UNION ALL SELECT {_OUT.replace("start_date", "CAST(start_time AS DATE)")}, 'store' FROM latency_store)
GROUP BY {_OUT}
"""

_DIFFERING = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in sorted([*OBSERVATION_COLUMNS, "start_date"]))
CHAIN_COMPARISON_SQL = f"""
SELECT * FROM (
  SELECT coalesce(o.seq, n.seq) AS seq, CASE WHEN n.seq IS NULL THEN 'LOST' WHEN o.seq IS NULL THEN 'GAINED' ELSE 'CHANGED' END AS change,
         CASE WHEN o.seq IS NULL OR n.seq IS NULL THEN [] ELSE list_filter([{_DIFFERING}], lambda c: c IS NOT NULL) END AS changed_columns
  FROM ({LEGACY_LINE_INGEST_SQL}) o FULL JOIN ({NOTICE_INGEST_SQL}) n ON o.seq = n.seq)
WHERE change <> 'CHANGED' OR len(changed_columns) > 0
"""
