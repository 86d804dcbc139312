"""Jobs over the landed notice feed: decoding, subscriptions, deduplication of
redundant relay deliveries, renderings for line-based consumers, and feed
health (unfinished scans, silent relays)."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions import payload as P
from skylag.operators import dedup, monitor
from skylag.functions.topics import subscribers_of
from skylag.operators.filters import null_line_filter
from skylag.operators.transform import field_transform
from skylag.session import apply_job_settings, new_run_dir, work_root
from skylag.sources import messages as M
from skylag.sources import sink
from skylag.sources.tables import read_table

# Production dedup: keyed on the data file's path, 60 s windows on arrival time.
DEDUP_FIELD = "path"
DEDUP_WINDOW_SECONDS = 60
# Score of a delivery in best-of-window dedup: the producer's quality number.
SCORE_FIELD = "quality"

# Subscriptions of the three relays (relay-b only follows one satellite).
RELAY_SUBSCRIPTIONS = {"relay-a": "#", "relay-b": "sat.geo.gs17.#", "relay-c": "*.*.*.*.*.*.*.*.*"}
# The archive's subscription: complete nine-word topics and everything of gs17.
ARCHIVE_PATTERNS = ["*.*.*.*.*.*.*.*.*", "sat.geo.gs17.#"]

# Subscriptions beside those of the satellites' own users.
EXTRA_SUBSCRIPTIONS = [("imager", "*.*.*.isr.#"), ("imager", "#.l1b.#.complete"), ("all", "#")]

# The line the old ingest tool consumes: eleven fields separated by '!'.
LINE_TEMPLATE = ("{__topic__}!{band}!{coverage}!{ingest_source}!{instrument}!{satellite_ID}!{section}"
                 "!{__reception_time__}!{start_time}!{end_time}!{create_time}")

# Relay silence watch: five minutes without a message, reported up to the end of the month's feed.
IDLE_TIMEOUT_SECONDS = 300
IDLE_AS_OF = "2026-04-05 00:00:00"

# Rewrites applied after dedup; each reads the original message, the last rule per name wins.
TRANSFORM_RULES = [
    ("satellite_ID", "upper(trim(satellite_ID))"),
    ("coverage", "instrument"),
    ("instrument", "coverage"),
    ("satellite_ID", "upper(satellite_ID)"),
]


def landed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose body is a JSON object, copies included, with ``payload``."""
    apply_job_settings(spark)
    return M.with_payload(read_table(spark, tables_dir, "notices")).where("is_object").drop("is_object")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed message (copies collapsed) whose body is a JSON object, with ``body``."""
    apply_job_settings(spark)
    landed = M.collapse_copies(read_table(spark, tables_dir, "notices"))
    return M.with_payload(landed).where("is_object").drop("is_object")


def dedup_key():
    return P.field_text(F.col("payload"), DEDUP_FIELD)


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What deduplication needs of each landed row whose body is a JSON object, copies included.

    It is read twice, to find the windows and to pick from them, so it is written
    once without the bodies.
    """
    work_root(spark)
    return landed_messages(spark, tables_dir).select(
        "seq", "host", "topic", "arrival_time", dedup_key().alias("path"),
        P.field_number(F.col("payload"), SCORE_FIELD).alias("quality")).checkpoint()


def race_openers(landed: DataFrame) -> DataFrame:
    """The ``landed`` rows with a JSON object that open a delivery window, once each, as they landed.

    Windows are found without the bodies, so bodies are shuffled once and not decoded before.
    """
    keyed = M.with_texts(landed, [DEDUP_FIELD]).where("is_object").select("seq", "arrival_time", F.col("texts")[DEDUP_FIELD].alias("path"))
    openers = dedup.anchor_windows(keyed, F.col("path"), window_seconds=DEDUP_WINDOW_SECONDS).where("is_anchor").select("seq")
    return landed.join(openers, "seq", "left_semi").dropDuplicates(["seq"])


def race_survivors(landed: DataFrame) -> DataFrame:
    """``race_openers`` with ``payload``."""
    return M.with_payload(race_openers(landed)).where("is_object").drop("is_object")


def first_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed messages without redundant deliveries, with ``body`` and ``payload``."""
    apply_job_settings(spark)
    return race_survivors(read_table(spark, tables_dir, "notices"))


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with a JSON-object body, decoded; other rows are quarantined."""
    apply_job_settings(spark)
    out = new_run_dir(spark, "decode")
    decoded, rejects = M.message_decode(read_table(spark, tables_dir, "notices"))
    rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    return decoded


def stamped_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_settings(spark)
    decoded, _ = M.message_decode(read_table(spark, tables_dir, "notices"))
    return M.envelope_defaults(decoded)


def relay_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = read_table(spark, tables_dir, "notices")
    return M.subscribe_hosts(landed, RELAY_SUBSCRIPTIONS).select("seq", "host", "arrival_time", "topic", "body")


def archive_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = read_table(spark, tables_dir, "notices")
    return M.topic_filter(landed, ARCHIVE_PATTERNS).select("seq", "arrival_time", "host", "topic")


def lines_without_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_line_filter(read_table(spark, tables_dir, "wire_lines"))


def first_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data file's first delivery per 60 s window; redundant deliveries dropped."""
    found = deliveries(spark, tables_dir).select("seq", "host", "arrival_time", "path")
    return dedup.race_dedup(found, F.col("path"), "arrival_time", "seq", DEDUP_WINDOW_SECONDS)


def best_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 60 s delivery window of each file, the delivery with the best quality score."""
    best = dedup.best_of_window(deliveries(spark, tables_dir), F.col("path"), F.col("quality"), "arrival_time", "seq",
                                DEDUP_WINDOW_SECONDS)
    return best.select("seq", "host", "topic", "path", "window_start", "score")


def rendered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated notices rendered as the '!'-separated lines of the line-based ingest,
    written as text files; returns ``(seq, line)``."""
    apply_job_settings(spark)
    survivors = race_openers(read_table(spark, tables_dir, "notices"))
    out = new_run_dir(spark, "lines")
    survivors.select("seq", M.render_template(LINE_TEMPLATE, fallbacks=M.envelope_fallbacks()).alias("line")).write.parquet(f"{out}/lines")
    lines = spark.read.schema("seq BIGINT, line STRING").parquet(f"{out}/lines")
    lines.select("line").write.text(f"{out}/text")
    return lines


def framed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated notices as one NUL-separated stream of ``[topic, payload]`` records,
    in arrival order; returns ``(seq, record)``.

    The stream is the text files in order of their names, each written by a task of its own.
    """
    out = new_run_dir(spark, "framed")
    M.framed_records(first_messages(spark, tables_dir)).write.parquet(f"{out}/records")
    records = spark.read.schema("seq BIGINT, arrival_time TIMESTAMP, record STRING").parquet(f"{out}/records")
    (records.orderBy("arrival_time", "seq")
            .select(F.expr("substring(record, 1, length(record) - 1)").alias("value"))
            .write.option("lineSep", "\u0000").text(f"{out}/stream"))
    return records.select("seq", "record")


def topic_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated notices as lines of topic and quoted JSON, written as text files; returns ``(seq, line)``."""
    out = new_run_dir(spark, "topic-lines")
    M.topic_lines(first_messages(spark, tables_dir)).write.parquet(f"{out}/lines")
    lines = spark.read.schema("seq BIGINT, line STRING").parquet(f"{out}/lines")
    lines.select("line").write.text(f"{out}/text")
    return lines


def readable_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated notices as readable blocks of sorted 'key: value' lines."""
    return M.block_records(first_messages(spark, tables_dir))


def transformed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    survivors = first_messages(spark, tables_dir)
    payload = F.col("payload")
    fields = survivors.select("seq", *[P.field_text(payload, n).alias(n)
                                       for n in ("satellite_ID", "coverage", "instrument")])
    out = field_transform(fields, TRANSFORM_RULES)
    return out.select("seq", F.col("satellite_ID").alias("satellite_id"), "coverage", "instrument")


def subscriptions(aliases: DataFrame) -> DataFrame:
    """``(subscriber, pattern)``: every satellite's own feed in all spellings, two selections and one of everything."""
    own = aliases.select(F.col("canonical").alias("subscriber"), F.concat(F.lit("sat.geo."), F.translate("variant", string.ascii_uppercase, string.ascii_lowercase), F.lit(".#")).alias("pattern"))
    return own.union(aliases.sparkSession.createDataFrame(EXTRA_SUBSCRIPTIONS, "subscriber STRING, pattern STRING"))


def subscriber_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscriber's own feed, without redundant deliveries, written with bodies by subscriber."""
    apply_job_settings(spark)
    landed = M.with_payload(read_table(spark, tables_dir, "notices")).where("is_object")
    slim = landed.select("seq", "arrival_time", "host", "topic", "body", dedup_key().alias("path"))
    matched = subscribers_of(slim.select("topic"), subscriptions(read_table(spark, tables_dir, "sat_aliases")))
    received = slim.drop("body").join(matched, "topic").select("seq", "arrival_time", F.to_json(F.struct("subscriber", "path")).alias("feed"))
    kept = (dedup.anchor_windows(received, F.col("feed"), window_seconds=DEDUP_WINDOW_SECONDS).where("is_anchor")
            .select("seq", F.from_json(F.substring("dedup_key", 2, 1 << 30), "subscriber STRING")["subscriber"].alias("subscriber")))
    out = new_run_dir(spark, "subscriber-feeds")
    bodies = slim.select("seq", "arrival_time", "host", "topic", "body").dropDuplicates(["seq"])
    kept.join(bodies, "seq").hint("rebalance", "subscriber").write.partitionBy("subscriber").parquet(out)
    return spark.read.schema("seq BIGINT, arrival_time TIMESTAMP, host STRING, topic STRING, body STRING, subscriber STRING").parquet(out).select(
        "subscriber", "seq", "arrival_time", "host", "topic")


def relay_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and relay, the data files it failed to deliver and those that came through it alone."""
    path, start = dedup_key().alias("path"), P.field_text(F.col("payload"), "start_time").alias("start_time")
    found = landed_messages(spark, tables_dir).select("host", "arrival_time", path, start).where("path IS NOT NULL")
    return monitor.relay_losses(found, ["path", "start_time"])


def unfinished_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.band_completeness(monitor.scan_bands(messages(spark, tables_dir)))


def relay_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_settings(spark)
    landed = M.collapse_copies(read_table(spark, tables_dir, "notices"))
    return monitor.idle_detect(landed, "arrival_time", IDLE_TIMEOUT_SECONDS, ["host"], IDLE_AS_OF).select(
        "host", "silence_start", "silence_end", "idle_seconds")


def relay_first_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per relay and day: how often it delivered a file's first copy (in the 60 s
    dedup windows keyed on the file path) and its median lead over the next relay."""
    msgs = messages(spark, tables_dir).select("seq", "host", "arrival_time", dedup_key().alias("path"))
    return monitor.relay_lead(msgs, "path", DEDUP_WINDOW_SECONDS)


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# input tables registered as views under their own names.
OBJECT_MESSAGES_SQL = """(SELECT * FROM (SELECT DISTINCT ON (seq) * FROM notices ORDER BY seq)
  WHERE CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END)"""

RACE_DEDUP_SQL = f"""
WITH RECURSIVE m AS (
  SELECT seq, host, arrival_time, json_extract_string(body, '$.path') AS path,
         coalesce('1' || json_extract_string(body, '$.path'), '0') AS k
  FROM {OBJECT_MESSAGES_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY arrival_time, seq) AS rn FROM m),
nx AS (SELECT a.k, a.rn, min(b.rn) AS next_rn FROM o a LEFT JOIN o b
         ON a.k = b.k AND b.arrival_time > a.arrival_time + INTERVAL 60 SECOND
       GROUP BY a.k, a.rn),
chain AS (
  SELECT k, rn FROM o WHERE rn = 1
  UNION ALL
  SELECT nx.k, nx.next_rn FROM chain JOIN nx ON nx.k = chain.k AND nx.rn = chain.rn WHERE nx.next_rn IS NOT NULL)
SELECT o.seq, o.host, o.arrival_time, o.path FROM o JOIN chain USING (k, rn)
"""

_CHAIN = """o AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY arrival_time, seq) AS rn FROM m),
nx AS (SELECT a.k, a.rn, min(b.rn) AS next_rn FROM o a LEFT JOIN o b
         ON a.k = b.k AND b.arrival_time > a.arrival_time + INTERVAL 60 SECOND
       GROUP BY a.k, a.rn),
chain AS (
  SELECT k, rn FROM o WHERE rn = 1
  UNION ALL
  SELECT nx.k, nx.next_rn FROM chain JOIN nx ON nx.k = chain.k AND nx.rn = chain.rn WHERE nx.next_rn IS NOT NULL)"""

COMPETE_DEDUP_SQL = f"""
WITH RECURSIVE m AS (
  SELECT seq, host, topic, arrival_time, json_extract_string(body, '$.path') AS path,
         coalesce('1' || json_extract_string(body, '$.path'), '0') AS k,
         CASE WHEN json_type(body, '$.quality') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(body, '$.quality') AS DOUBLE) END AS score
  FROM {OBJECT_MESSAGES_SQL}),
{_CHAIN},
w AS (SELECT o.*, (SELECT max(c.rn) FROM chain c WHERE c.k = o.k AND c.rn <= o.rn) AS anchor_rn FROM o),
ws AS (SELECT w.*, a.arrival_time AS window_start FROM w JOIN o a ON a.k = w.k AND a.rn = w.anchor_rn),
r AS (SELECT *, row_number() OVER (PARTITION BY k, anchor_rn ORDER BY score IS NULL, score DESC, seq) AS pick FROM ws)
SELECT seq, host, topic, path, window_start, score FROM r WHERE pick = 1
"""

FIELD_TRANSFORM_SQL = f"""
WITH RECURSIVE m AS (
  SELECT seq, arrival_time, body, coalesce('1' || json_extract_string(body, '$.path'), '0') AS k
  FROM {OBJECT_MESSAGES_SQL}),
{_CHAIN}
SELECT o.seq, upper(json_extract_string(o.body, '$.satellite_ID')) AS satellite_id,
       json_extract_string(o.body, '$.instrument') AS coverage, json_extract_string(o.body, '$.coverage') AS instrument
FROM o JOIN chain USING (k, rn)
"""


def _render_sql(field: str, fallback: str = "'?UNKNOWN?'") -> str:
    return (f"CASE WHEN json_type(o.body, '$.{field}') IS NULL THEN {fallback} "
            f"WHEN json_type(o.body, '$.{field}') = 'NULL' THEN 'None' "
            f"ELSE json_extract_string(o.body, '$.{field}') END")


def message_render_sql(source: str) -> str:
    """``(seq, line)`` of the race-dedup survivors of ``source`` (distinct messages)."""
    return f"""
WITH RECURSIVE m AS (
  SELECT seq, topic, arrival_time, body, coalesce('1' || json_extract_string(body, '$.path'), '0') AS k
  FROM {source}),
{_CHAIN}
SELECT o.seq, concat_ws('!',
  {_render_sql('__topic__', "coalesce(o.topic, '?UNKNOWN?')")},
  {_render_sql('band')}, {_render_sql('coverage')}, {_render_sql('ingest_source')}, {_render_sql('instrument')},
  {_render_sql('satellite_ID')}, {_render_sql('section')},
  {_render_sql('__reception_time__', "strftime(o.arrival_time, '%Y-%m-%dT%H:%M:%S.%f')")},
  {_render_sql('start_time')}, {_render_sql('end_time')}, {_render_sql('create_time')}) AS line
FROM o JOIN chain USING (k, rn)
"""


MESSAGE_RENDER_SQL = message_render_sql(OBJECT_MESSAGES_SQL)

SUBSCRIBER_FEEDS_SQL = f"""
WITH RECURSIVE p AS (
  SELECT canonical AS subscriber, '^sat\\.geo\\.' || regexp_replace(translate(variant, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '([^a-z0-9])', '\\\\\\1', 'g') || '(\\.[^.]*)*$' AS re FROM sat_aliases
  UNION ALL VALUES ('imager', '^[^.]*\\.[^.]*\\.[^.]*\\.isr(\\.[^.]*)*$'), ('imager', '^([^.]*\\.)*l1b(\\.[^.]*)*\\.complete$'), ('all', '.*')),
r AS (SELECT DISTINCT p.subscriber, m.seq, m.arrival_time, m.host, m.topic, json_extract_string(m.body, '$.path') AS path
      FROM {OBJECT_MESSAGES_SQL} m JOIN p ON regexp_matches(m.topic, p.re)),
m AS (SELECT *, to_json([subscriber, path]) AS k FROM r),
{_CHAIN}
SELECT o.subscriber, o.seq, o.arrival_time, o.host, o.topic FROM o JOIN chain USING (k, rn)
"""

RELAY_LOSSES_SQL = f"""
WITH m AS (SELECT host, arrival_time, json_extract_string(body, '$.path') AS p, json_extract_string(body, '$.start_time') AS s
           FROM {OBJECT_MESSAGES_SQL} WHERE json_extract_string(body, '$.path') IS NOT NULL),
f AS (SELECT p, s, CAST(min(arrival_time) AS DATE) AS day, list(DISTINCT host) AS hosts FROM m GROUP BY p, s)
SELECT day, h.host, count(*) FILTER (WHERE list_contains(hosts, h.host)) AS delivered,
       count(*) FILTER (WHERE NOT list_contains(hosts, h.host)) AS missed, count(*) FILTER (WHERE hosts = [h.host]) AS only_here
FROM f CROSS JOIN (SELECT DISTINCT host FROM m) h GROUP BY day, h.host
"""

BAND_COMPLETENESS_SQL = f"""
WITH s AS (
  SELECT json_extract_string(body, '$.adde_dataset') AS ds, json_extract_string(body, '$.start_time') AS st,
    CASE WHEN json_type(body, '$.band') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(json_extract_string(body, '$.band') AS INTEGER)
         WHEN json_type(body, '$.band') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.band'), '[0-9]+')
           THEN try_cast(json_extract_string(body, '$.band') AS INTEGER) END AS band
  FROM {OBJECT_MESSAGES_SQL}
  WHERE json_type(body, '$.adde_dataset') = 'VARCHAR' AND json_type(body, '$.start_time') = 'VARCHAR'),
g AS (SELECT ds, st, coalesce(list(DISTINCT band) FILTER (WHERE band IS NOT NULL), []) AS seen FROM s GROUP BY ds, st),
r AS (SELECT ds AS adde_dataset, st AS start_time,
        list_sort(list_filter(range(1, 17), lambda b: NOT list_contains(seen, b))) AS missing,
        list_sort(list_filter(seen, lambda b: b < 1 OR b > 16)) AS unexpected FROM g)
SELECT * FROM r WHERE len(missing) > 0 OR len(unexpected) > 0
"""

IDLE_DETECT_SQL = """
WITH a AS (SELECT DISTINCT host, arrival_time FROM notices),
g AS (SELECT host, arrival_time AS silence_start,
             coalesce(lead(arrival_time) OVER (PARTITION BY host ORDER BY arrival_time),
                      TIMESTAMPTZ '2026-04-05 00:00:00+00') AS silence_end FROM a)
SELECT host, silence_start, silence_end, (epoch_us(silence_end) - epoch_us(silence_start)) / 1e6 AS idle_seconds
FROM g WHERE epoch_us(silence_end) - epoch_us(silence_start) > 300000000
"""

TOPIC_FILTER_SQL = """
SELECT seq, arrival_time, host, topic FROM notices
WHERE len(string_split(topic, '.')) = 9 OR topic = 'sat.geo.gs17' OR topic LIKE 'sat.geo.gs17.%'
"""

FEED_UNION_SQL = """
SELECT seq, host, arrival_time, topic, body FROM notices
WHERE topic IS NOT NULL AND (host = 'relay-a'
   OR host = 'relay-b' AND (topic = 'sat.geo.gs17' OR topic LIKE 'sat.geo.gs17.%')
   OR host = 'relay-c' AND len(string_split(topic, '.')) = 9)
"""

NULL_LINE_FILTER_SQL = "SELECT line_id, value FROM wire_lines WHERE NOT contains(lower(value), 'null')"

_TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def _parse_sql(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '{_TIME_RE}') THEN timezone('UTC', try_cast({text} AS TIMESTAMP)) END)"


ENVELOPE_DEFAULTS_SQL = f"""
SELECT seq, coalesce(json_extract_string(body, '$.__topic__'), topic) AS topic,
       coalesce({_parse_sql("json_extract_string(body, '$.__reception_time__')")}, arrival_time) AS reception_time,
       coalesce(json_extract_string(body, '$.__reception_host__'), host) AS reception_host
FROM notices WHERE CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END
"""

RELAY_FIRST_SHARE_SQL = f"""
WITH RECURSIVE m AS (
  SELECT seq, host, arrival_time, json_extract_string(body, '$.path') AS k
  FROM {OBJECT_MESSAGES_SQL} WHERE json_extract_string(body, '$.path') IS NOT NULL),
{_CHAIN},
w AS (SELECT o.*, (SELECT max(c.rn) FROM chain c WHERE c.k = o.k AND c.rn <= o.rn) AS anchor_rn FROM o),
fr AS (SELECT k, anchor_rn, host, min(arrival_time) AS first_at, min(rn) AS first_rn FROM w GROUP BY k, anchor_rn, host),
rk AS (SELECT *, row_number() OVER (PARTITION BY k, anchor_rn ORDER BY first_rn) AS place FROM fr),
win AS (SELECT k, anchor_rn, max(first_at) FILTER (WHERE place = 1) AS t1, max(first_at) FILTER (WHERE place = 2) AS t2
        FROM rk GROUP BY k, anchor_rn),
j AS (SELECT rk.host, CAST(win.t1 AS DATE) AS day, rk.place = 1 AS opened,
             CASE WHEN rk.place = 1 THEN epoch_us(win.t2) // 1000 - epoch_us(win.t1) // 1000 END AS won_lead
      FROM rk JOIN win USING (k, anchor_rn))
SELECT host, day, count(*) AS windows, count(*) FILTER (WHERE opened) AS first_copies,
       (count(*) FILTER (WHERE opened))::DOUBLE / count(*) AS first_share, count(won_lead) AS contested,
       quantile_disc(won_lead, 0.5) / 1000.0 AS median_lead_seconds
FROM j GROUP BY host, day
"""

IDLE_DETECT_STREAM_SQL = """
WITH a AS (SELECT DISTINCT host, arrival_time FROM notices),
g AS (SELECT host, arrival_time AS silence_start,
             lead(arrival_time) OVER (PARTITION BY host ORDER BY arrival_time) AS silence_end FROM a)
SELECT host, silence_start, silence_end, (epoch_us(silence_end) - epoch_us(silence_start)) / 1e6 AS idle_seconds
FROM g WHERE epoch_us(silence_end) - epoch_us(silence_start) > 300000000
"""


def prefer_quality(a: dict, b: dict) -> dict:
    """Pairwise chooser: the higher quality wins, a missing quality loses, ties keep the earlier seq."""
    qa, qb = a.get("quality"), b.get("quality")
    qa = None if qa is None or qa != qa else qa
    qb = None if qb is None or qb != qb else qb
    if qa is None and qb is None:
        return a if a["seq"] <= b["seq"] else b
    if qa is None or qb is None:
        return a if qb is None else b
    if qa != qb:
        return a if qa > qb else b
    return a if a["seq"] <= b["seq"] else b


def chosen_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 60 s delivery window of each file, the delivery a pairwise chooser keeps."""
    msgs = messages(spark, tables_dir).select(
        "seq", "host", "topic", "arrival_time", dedup_key().alias("path"),
        P.field_number(F.col("payload"), SCORE_FIELD).alias("quality"))
    return dedup.comparator_dedup(msgs, F.col("path"), prefer_quality, "arrival_time", "seq",
                                  DEDUP_WINDOW_SECONDS).select(
        "seq", "host", "topic", "path", "window_start", F.col("quality").alias("score"))


def printed_form(topic: str, content: str) -> str:
    """The text a console consumer would print for a message: ``topic: 'json'``."""
    return f"{topic}: {content!r}"


def handed_over(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated notices handed to a consumer callback; returns each hand-over's status."""
    survivors = first_messages(spark, tables_dir)
    return sink.callback_sink(survivors.select("seq", "topic", F.to_json("payload").alias("content")),
                              printed_form)
