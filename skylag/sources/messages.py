"""Landed broker messages: decoding, envelope defaults, subscriptions and text renderings.

A landed message is ``(seq, arrival_time, host, topic, body)``; rows with the
same ``seq`` are copies of one message.  Decoding keeps bodies that are JSON
objects as a ``VARIANT`` payload and sends everything else to a reject table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions import payload as P
from skylag.functions.once import let, with_columns_once
from skylag.functions.times import iso_micros_text, parse_zoneless_utc
from skylag.functions.topics import matches_subscription


def collapse_copies(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per ``key``: copies (same key, same content) are landed more than once."""
    return df.dropDuplicates([key])


def with_payload(notices: DataFrame) -> DataFrame:
    """Add ``payload`` (VARIANT) and ``is_object`` (the body is a JSON object)."""
    body = F.col("body")
    found = with_columns_once(notices, {"payload": let(P.decode_json(body), lambda decoded: P.decoded_object(body, decoded))})
    return found.withColumn("is_object", F.col("payload").isNotNull())


def with_texts(notices: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``texts`` (the named fields, see ``payload.object_texts``) and ``is_object``, which takes less time than a payload."""
    found = with_columns_once(notices, {"texts": P.object_texts(F.col("body"), names)})
    return found.withColumn("is_object", F.col("texts").isNotNull())


def message_decode(notices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into decoded messages and rejects.

    Messages keep ``seq, arrival_time, host, topic`` and the parsed object as
    ``payload`` (nested values, Unicode and numbers preserved); every row whose
    body is not a JSON object (invalid, truncated, empty, null, array, string,
    number) becomes a reject ``(seq, reason='body', body)``.  Repeated rows stay.
    """
    parsed = with_payload(notices)
    messages = parsed.where("is_object").select("seq", "arrival_time", "host", "topic", "payload")
    rejects = parsed.where(~F.col("is_object")).select("seq", F.lit("body").alias("reason"), "body")
    return messages, rejects


def envelope_defaults(messages: DataFrame) -> DataFrame:
    """Topic, reception time and reception host of each message; payload values win.

    A relayed message keeps the first reception time its payload carries in
    ``__reception_time__``; otherwise the local arrival time is used.
    """
    payload = F.col("payload")
    relayed = parse_zoneless_utc(P.field_text(payload, "__reception_time__"))
    return messages.select(
        "seq",
        F.coalesce(P.field_text(payload, "__topic__"), F.col("topic")).alias("topic"),
        F.coalesce(relayed, F.col("arrival_time")).alias("reception_time"),
        F.coalesce(P.field_text(payload, "__reception_host__"), F.col("host")).alias("reception_host"))


def topic_filter(df: DataFrame, patterns, column: str = "topic") -> DataFrame:
    """Rows whose topic matches any broker-style subscription pattern."""
    return df.where(matches_subscription(F.col(column), patterns))


def feed_union(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """UNION ALL of several feeds, each tagged with its host; no deduplication."""
    tagged = [df.withColumn("host", F.lit(host)) for host, df in feeds.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def subscribe_hosts(landed: DataFrame, subscriptions: Mapping[str, str | list[str]]) -> DataFrame:
    """The union of each listed host's feed under its own subscription, from one landing table.

    Equivalent to ``feed_union`` over one filtered feed per host, but planned
    as a single scan with one predicate; rows of unlisted hosts drop.
    """
    cond = F.lit(False)
    for host, patterns in subscriptions.items():
        cond = cond | ((F.col("host") == host) & matches_subscription(F.col("topic"), patterns))
    return landed.where(cond)


# Fields a rendering supplies from the envelope when the payload lacks them.
def envelope_fallbacks() -> dict[str, Column]:
    return {
        "__topic__": F.col("topic"),
        "__reception_time__": iso_micros_text(F.col("arrival_time")),
    }


def render_template(template: str, payload: Column | None = None, fallbacks: Mapping[str, Column] | None = None) -> Column:
    """Fill a '{field}' template: strings verbatim, other values as JSON text, JSON null as 'None'.

    Unless a ``payload`` is given, the fields are those of column ``body``, with
    numbers as it spells them; fields of nested objects also need column ``payload``.

    A field absent from the message takes its envelope fallback when one is
    given (``__topic__``, ``__reception_time__``), else '?UNKNOWN?'.
    """
    fallbacks = dict(fallbacks or {})
    parts = P.template_parts(template)
    body = F.col("body")
    own = list(dict.fromkeys(names[0] for kind, names in parts if kind == "field" and len(names) == 1))

    def fill(texts: Column | None = None, bare: Column | None = None) -> Column:
        pieces = []
        for kind, value in parts:
            if kind == "text":
                pieces.append(F.lit(value))
                continue
            default = F.lit("?UNKNOWN?")
            if len(value) == 1 and value[0] in fallbacks:
                default = F.coalesce(fallbacks[value[0]], default)
            if payload is not None:
                pieces.append(P.render_value(None, payload, value, default))
            elif len(value) > 1:
                pieces.append(P.render_value(body, F.col("payload"), value, default))
            else:
                text = P.text_as_written(body, texts, bare, value[0])
                pieces.append(F.coalesce(text, F.when(bare[value[0]].isNotNull(), F.lit("None")), default))
        return F.concat(*pieces) if pieces else F.lit("")

    if payload is not None or not own:
        return fill()
    return let(P.object_texts(body, own), lambda texts: let(
        P.bare_texts(body, texts, own, nulls=True), lambda bare: fill(texts, bare)))


def with_envelope_fields(messages: DataFrame) -> Column:
    """Payload with ``__topic__`` and ``__reception_time__`` supplied where absent."""
    fills = {}
    for name, col in envelope_fallbacks().items():
        fills[name] = F.when(col.isNull(), F.parse_json(F.lit("null"))).otherwise(P.string_variant(col))
    return P.set_fields(F.col("payload"), fills, overwrite=False)


def framed_records(messages: DataFrame) -> DataFrame:
    """``(seq, arrival_time, record)``: the JSON array ``[topic, payload]`` with the envelope fields
    supplied, followed by one NUL character."""
    topic_json = F.expr("substring(to_json(array(topic)), 2, length(to_json(array(topic))) - 2)")
    record = F.concat(F.lit("["), topic_json, F.lit(","), F.to_json(with_envelope_fields(messages)),
                      F.lit("]"), F.lit("\u0000"))
    return messages.select("seq", "arrival_time", record.alias("record"))


def block_records(messages: DataFrame) -> DataFrame:
    """``(seq, block)``: one 'key: value' line per payload field, keys sorted."""
    entries = F.array_sort(F.map_entries(P.as_map(with_envelope_fields(messages))),
                           lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0))
    lines = F.transform(entries, lambda e: F.concat(
        e["key"], F.lit(": "),
        F.when(F.is_variant_null(e["value"]), F.lit("None")).otherwise(
            F.coalesce(F.try_variant_get(e["value"], "$", "string"), F.to_json(e["value"])))))
    return messages.select("seq", F.array_join(lines, "\n").alias("block"))


def ascii_json(text: Column) -> Column:
    """JSON text with every character beyond ASCII written as \\u escapes."""
    runs = F.regexp_extract_all(text, F.lit(r"[\x00-\x7F]+|[^\x00-\x7F]+"), F.lit(0))
    escaped = F.transform(runs, lambda run: F.when(
        run.rlike(r"^[^\x00-\x7F]"), F.regexp_replace(F.hex(F.encode(run, "UTF-16BE")), "(.{4})", r"\\u$1")).otherwise(run))
    return F.array_join(escaped, "")


def topic_lines(messages: DataFrame) -> DataFrame:
    """``(seq, line)``: the topic and the payload as JSON in single quotes, as a console shows them."""
    quoted = F.replace(F.replace(ascii_json(F.to_json(with_envelope_fields(messages))), F.lit("\\"), F.lit("\\\\")),
                       F.lit("'"), F.lit("\\'"))
    return messages.select("seq", F.concat(F.coalesce("topic", F.lit("None")), F.lit(": '"), quoted, F.lit("'")).alias("line"))
