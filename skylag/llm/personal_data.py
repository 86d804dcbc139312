"""Find and redact personal data: patterns propose, checks confirm, context words adjust the score.

Everything is a column expression, so a scan of the texts is the whole job.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.common import let
from skylag.llm.spans import merge_spans, replace_spans

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
# A fold copies what it has gathered at each step, so no fold goes over more matches than this.
BLOCK_SPANS = 200
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _byte_parts(found: Column) -> Column:
    return found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|\z)){4}\z")


def _luhn(found: Column) -> Column:
    digits = _digits(found)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _mod_97(found: Column) -> Column:
    """An account number's check: its letters read as 10 to 35, its first four characters moved to the end."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(
        F.when(c <= "9", r * 10 + F.ascii(c) - 48).otherwise(r * 100 + F.ascii(c) - 55) % 97))
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """One sort of personal data.

    ``hint`` is a cheap test that every text with a match passes, ``score`` the
    trust in a confirmed match without context.
    """

    name: str
    pattern: str
    hint: str
    score: float
    context: str
    confirm: Callable[[Column], Column] = lambda found: F.lit(True)


# Patterns start where a run of their first characters starts, or where the match before ended, and give no
# character back: a long run without a match is then read once and not once from each of its characters.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", 0.9, "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         "[0-9]", 0.6, "address|host|server", _byte_parts),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", 0.8, "card|visa|pay", _luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "[0-9]", 0.6, "call|phone|tel|fax",
         lambda found: F.length(_digits(found)).between(9, 15)),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?|[A-Z0-9]{11,30})"
                 r"(?![A-Za-z0-9])", "[0-9]", 0.8, "iban|account|konto", _mod_97),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]", 0.3, "ssn|social security"),
    Kind("secret", r"(?<![A-Za-z0-9])[0-9a-f]{32,128}(?![A-Za-z0-9])", "[0-9]", 0.3, "token|secret|key|password"),
)


def _matches(text: Column, kind: Kind) -> Column:
    """All leftmost, non-overlapping matches with their places.

    Splitting by the same pattern gives the stretches between the matches, and
    the lengths of both add up to the places.  Context is the text on either
    side of a match, other matches included.
    """
    def last(*parts: Column) -> Column:
        return F.right(F.concat(*parts), F.lit(CONTEXT_CHARS))

    def place(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        near = F.lower(last(acc["before"], pair["gap"])).rlike(kind.context) | F.lower(pair["after"]).rlike(kind.context)
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0))
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        before = last(acc["before"], pair["gap"], pair["found"])
        return F.struct(end.alias("at"), before.alias("before"), F.when(kind.confirm(pair["found"]), F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).alias("spans"))

    def block_starts(pairs: Column) -> Column:
        """``first`` pair of each block and the place ``at`` which it begins."""
        def add(acc: Column, first: Column) -> Column:
            size = F.aggregate(F.slice(pairs, first + 1, F.lit(BLOCK_SPANS)), F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.length(p["found"]))
            block = F.struct(first.alias("first"), acc["at"].alias("at"))
            return F.struct((acc["at"] + size).alias("at"), F.concat(acc["starts"], F.array(block)).alias("starts"))
        none = F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<struct<first:int,at:int>>").alias("starts"))
        return F.aggregate(F.sequence(F.lit(0), F.size(pairs) - 1, F.lit(BLOCK_SPANS)), none, add)["starts"]

    def block(pairs: Column, start: Column) -> Column:
        # As many pairs as context has characters hold enough of it.
        ahead = F.slice(pairs, F.greatest(start["first"] - CONTEXT_CHARS + 1, F.lit(1)), F.least(start["first"], F.lit(CONTEXT_CHARS)))
        before = last(F.array_join(F.transform(ahead, lambda p: F.concat(p["gap"], p["found"])), ""))
        nothing = F.struct(start["at"].alias("at"), before.alias("before"), F.lit([]).cast(SPAN_TYPE).alias("spans"))
        return F.aggregate(F.slice(pairs, start["first"] + 1, F.lit(BLOCK_SPANS)), nothing, place)["spans"]

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(found))
        after = F.regexp_extract_all(text, F.lit(rf"{kind.pattern}(?=((?s:.{{0,{CONTEXT_CHARS}}})))"), F.lit(1))
        pairs = F.arrays_zip(gaps.alias("gap"), found.alias("found"), after.alias("after"))
        return F.when(F.size(found) > 0, let(pairs, lambda some: F.flatten(F.transform(
            block_starts(some), lambda start: block(some, start))))).otherwise(F.lit([]).cast(SPAN_TYPE))

    hinted = F.contains(text, F.lit("@")) if kind.hint == "@" else text.rlike(kind.hint)
    return F.when(hinted, let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), placed)).otherwise(
        F.lit([]).cast(SPAN_TYPE))


def find_personal_data(text: Column, threshold: float = 0.5, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """Spans ``(kind, start, end, score)`` of the whole text, by start and then in the order of ``kinds``.

    Kinds are searched one by one, so their spans may overlap.  A null or empty
    text has none.
    """
    text = F.coalesce(text, F.lit(""))
    found = F.filter(F.concat(*(_matches(text, k) for k in kinds)), lambda s: s["score"] >= threshold)
    order = F.create_map(*(F.lit(x) for i, k in enumerate(kinds) for x in (k.name, i)))
    ranked = F.transform(found, lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("rank"), s.alias("span")))
    return F.transform(F.sort_array(ranked), lambda r: r["span"])


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_personal_data(docs: DataFrame, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with every found span replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans become one, named for the first.  Null texts stay null,
    and all rows and other columns stay as they are.
    """
    text = F.col(text_column)
    labelled = F.transform(find_personal_data(text, threshold), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")).alias("label")))
    return docs.withColumn(text_column, let(labelled, lambda s: F.when(F.size(s) > 0, let(
        merge_spans(s), lambda merged: replace_spans(text, merged))).otherwise(text)))
