"""Access to decoded JSON payloads held as ``VARIANT`` values."""

from __future__ import annotations

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylag.functions.once import let

NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
# The next number or null of a JSON text that is not in a string, and what comes before it.
NEXT_BARE = r'\G((?:[^"0-9n-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+|null)'


def json_path(*names: str) -> str:
    """Variant path for nested object fields, quoting each name."""
    return "$" + "".join("['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']" for name in names)


# Closes the array that a body is parsed in; no body can foresee it.
END_MARK = secrets.token_hex(16)


def decode_json(body: Column) -> Column:
    """The body as the first of two elements of a JSON array, as a variant; NULL when that does not parse.

    The parser stops after the first value of a text.  In an array before a mark,
    anything else in the body breaks the array or moves the mark.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END_MARK}"]')))


def decoded_object(body: Column, decoded: Column) -> Column:
    """The variant in ``decoded`` (see ``decode_json``) if ``body`` is one JSON object and nothing else, or else NULL."""
    single = (F.try_variant_get(decoded, "$[1]", "string") == END_MARK) & F.try_variant_get(decoded, "$[2]", "variant").isNull()
    return F.when(single & body.rlike(r"^[ \t\n\r]*\{"), F.try_variant_get(decoded, "$[0]", "variant"))


# What a body is wrapped in while its fields are read, and where a text that does not parse goes.
WRAP, END, BROKEN = (f"{name}_{secrets.token_hex(8)}" for name in ("wrap", "end", "broken"))
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": BROKEN}


def object_texts(body: Column, names: Sequence[str]) -> Column:
    """The text of the named fields as a struct, NULL unless ``body`` is one JSON object and nothing else.

    One pass over the body reads them all.  As in ``decode_json``, the body is
    the first of two elements of an array.
    """
    fields = "".join(f"`{name}`: STRING, " for name in names)
    schema = f"STRUCT<`{WRAP}`: ARRAY<STRUCT<{fields}`{END}`: STRING>>, `{BROKEN}`: STRING>"
    wrapped = F.concat(F.lit(f'{{"{WRAP}":['), body, F.lit(f',{{"{END}":"."}}]}}'))
    return let(F.from_json(wrapped, schema, STRICT_JSON), lambda found: F.when(
        found[BROKEN].isNull() & F.get(found[WRAP], F.lit(1))[END].isNotNull(), F.get(found[WRAP], F.lit(0))))


def bare_texts(body: Column, texts: Column, names: Sequence[str], nulls: bool = False) -> Column:
    """``object_texts`` with numbers as the body spells them, such as 1.50, and JSON null as a text.

    It is NULL where ``texts`` has no number with a fraction under these names
    and, with ``nulls``, the body has no null.
    """
    bare = F.concat_ws("\n", *[texts[name] for name in names]).rlike(r'(?m)^"?-?(?:[0-9]+\.|Infinity)')
    return F.when(bare | body.contains("null") if nulls else bare, object_texts(quoted(body), names))


def quoted(body: Column) -> Column:
    """The body with every number and null as a string."""
    return F.regexp_replace(body, NEXT_BARE, '$1"$2"')


def text_as_written(body: Column, texts: Column, bare: Column, name: str) -> Column:
    """A field's text from ``object_texts`` and ``bare_texts``: NULL when absent or null, objects and arrays as JSON text."""
    text = texts[name]
    return (F.when(text.startswith("{") | text.startswith("["), field_text(F.try_parse_json(body), name))
             .when(text.isNotNull(), F.coalesce(bare[name], text)))


def field(payload: Column, *names: str) -> Column:
    """The field as a variant: SQL NULL when absent, a variant null for JSON null."""
    return F.variant_get(payload, json_path(*names), "variant")


def field_text(payload: Column, *names: str) -> Column:
    """The field as text: strings verbatim, numbers as JSON text, NULL when absent or null."""
    return F.try_variant_get(payload, json_path(*names), "string")


def written_text(body: Column, payload: Column, *names: str) -> Column:
    """``field_text`` with numbers as the body spells them, such as 1.50, which a decoded number no longer knows."""
    fraction = body.rlike(rf'"{re.escape(names[-1])}"\s*:\s*-?[0-9]+[.eE]')
    # The same field where every number is a string.
    spelled = field_text(F.try_parse_json(quoted(body)), *names)
    return let(field_text(payload, *names), lambda text: F.when(
        text.rlike("^-?[0-9]") & fraction, F.coalesce(spelled, text)).otherwise(text))


def field_is_null(payload: Column, *names: str) -> Column:
    """True when the field is present and JSON null."""
    return F.coalesce(F.is_variant_null(field(payload, *names)), F.lit(False))


def field_type(payload: Column, *names: str) -> Column:
    """Spark type name of the field's JSON value, e.g. 'STRING', 'BIGINT', 'OBJECT<...>'."""
    return F.schema_of_variant(field(payload, *names))


def field_number(payload: Column, *names: str) -> Column:
    """The field as a double when it is a JSON number, else NULL (strings do not count)."""
    return F.when(field_type(payload, *names).rlike(NUMERIC_TYPES),
                  F.try_variant_get(payload, json_path(*names), "double"))


def as_map(payload: Column) -> Column:
    """A JSON object as ``map<string, variant>`` (NULL for anything else)."""
    return F.try_variant_get(payload, "$", "map<string,variant>")


def string_variant(text: Column) -> Column:
    """A JSON string value holding ``text``."""
    return F.variant_get(F.to_variant_object(F.struct(text.alias("v"))), "$.v", "variant")


def set_fields(payload: Column, values: dict[str, Column], overwrite: bool = True) -> Column:
    """Object ``payload`` with fields set to variants; ``overwrite=False`` only fills absent fields."""
    fields = as_map(payload)
    if overwrite:
        kept = F.map_filter(fields, lambda k, _v: ~k.isin(list(values)))
        added = F.map_from_arrays(F.array(*[F.lit(k) for k in values]), F.array(*values.values()))
        return F.to_variant_object(F.map_concat(kept, added))
    merged = fields
    for name, value in values.items():
        merged = let(merged, lambda known: F.when(F.map_contains_key(known, name), known).otherwise(
            F.map_concat(known, F.create_map(F.lit(name), value))))
    return F.to_variant_object(merged)


def render_value(body: Column | None, payload: Column, names: list[str], default: Column | None = None) -> Column:
    """Text of a field for a line template: strings verbatim, other values as JSON
    text, JSON null as 'None', absent as ``default`` (or '?UNKNOWN?').
    Without a ``body``, numbers are spelled as decoded."""
    text = field_text(payload, *names) if body is None else written_text(body, payload, *names)
    missing = default if default is not None else F.lit("?UNKNOWN?")
    return let(field(payload, *names), lambda value: F.when(value.isNull(), missing)
               .when(F.is_variant_null(value), F.lit("None"))
               .otherwise(F.coalesce(text, F.to_json(value))))


def template_parts(template: str) -> list[tuple[str, object]]:
    """Split a '{field}' template into literal text and field paths.

    ``{a}`` names field ``a``; ``{a[b]}`` names field ``b`` of object ``a``.
    """
    parts: list[tuple[str, object]] = []
    pos = 0
    for m in re.finditer(r"\{([^{}]*)\}", template):
        if m.start() > pos:
            parts.append(("text", template[pos:m.start()]))
        spec = m.group(1)
        names = [spec.split("[", 1)[0]] + re.findall(r"\[([^\[\]]*)\]", spec)
        parts.append(("field", names))
        pos = m.end()
    if pos < len(template):
        parts.append(("text", template[pos:]))
    return parts
