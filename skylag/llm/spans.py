"""Work on character spans of a text as column expressions.

A span is a struct with ``start`` and ``end`` in code points, end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylag.llm.common import let

BLOCK = 512


def merge_spans(spans: Column) -> Column:
    """Sorted, disjoint spans that cover what ``spans`` cover; a merged span keeps its first label."""
    def merge(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"),
                          last["label"].alias("label"))
        return (F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] > span["start"]),
                       F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined)))
                .otherwise(F.concat(done, F.array(span))))

    slim = F.transform(spans, lambda s: F.struct(s["start"].cast("int").alias("start"), s["end"].cast("int").alias("end"),
                                                 s["label"].cast("string").alias("label")))
    return F.aggregate(F.sort_array(slim), F.lit([]).cast("array<struct<start:int,end:int,label:string>>"), merge)


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with each of its sorted, disjoint ``spans`` replaced by the span's ``label``.

    The text is cut into blocks first, so that copying a stretch costs its own
    length and not its distance from the start of the text.
    """
    def stretch(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        some = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(some, ""), start - first * BLOCK + 1, end - start)

    def rebuild(blocks: Column, length: Column) -> Column:
        done = F.aggregate(
            spans, F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<string>").alias("parts")),
            lambda acc, s: F.struct(s["end"].alias("at"), F.concat(
                acc["parts"], F.array(stretch(blocks, acc["at"], s["start"]), s["label"])).alias("parts")))
        return let(done, lambda d: F.concat(F.array_join(d["parts"], ""), stretch(blocks, d["at"], length)))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, let(blocks, lambda b: rebuild(b, F.length(text)))).otherwise(text)
