"""Near-duplicate documents by SimHash, matched by meet-in-the-middle ball hashing.

Two 64-bit fingerprints that differ in at most r bits have a half of 32 bits in
which they differ in at most r // 2.  So every fingerprint emits, for each of
its halves, all variants within half the radius; the variants are shuffled to
the fingerprints that have just that half, and each meeting is verified on all
64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.common import prepare, set_aside, type_of
from skylag.llm.components import connected_components

HALF = 32
SHINGLES_AT_ONCE = 100_000


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half of the shingles' hashes.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    A text of fewer words than a shingle is one shingle; one without words has
    fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        part = words[at:at + SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [part]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``(id, bits)`` per input row; ``bits`` is the fingerprint as a signed long."""
    prepare(docs)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "bits"])

    slim = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return slim.mapInArrow(hashed, f"id {type_of(slim, 'id')}, bits long")


def near_fingerprints(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``(node, other)``, node < other, of ``distinct`` (bits) that differ in at most ``max_distance`` bits."""
    flips = [sum(1 << b for b in some) for n in range(max_distance // 2 + 1) for some in combinations(range(HALF), n)]
    halves = F.array(F.struct(F.lit(0).alias("side"), F.expr(f"bits & {2**HALF - 1}L").alias("value")),
                     F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("bits", HALF).alias("value")))
    homes = distinct.select("bits", F.inline(halves))
    balls = (homes.select(F.col("bits").alias("near"), "side", F.col("value").alias("own"))
             .select("near", "side", F.explode(F.transform(F.lit(flips).cast("array<bigint>"),
                                                           lambda flip: F.col("own").bitwiseXOR(flip))).alias("value")))
    differ = F.bit_count(F.col("bits").bitwiseXOR(F.col("near")))
    return (homes.join(balls, ["side", "value"]).where((F.col("bits") < F.col("near")) & (differ <= max_distance))
            .select(F.col("bits").alias("node"), F.col("near").alias("other")).distinct())


def _with_component(groups: DataFrame, max_distance: int) -> DataFrame:
    """``groups`` (one row per ``bits``) with ``component``, the smallest fingerprint each is linked to."""
    components = connected_components(near_fingerprints(groups.select("bits"), max_distance))
    return groups.join(components.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Each row's ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id it is linked to.

    Links join fingerprints that differ in at most ``max_distance`` bits, and
    components follow links of any number.  Only distinct fingerprints are
    compared, so a group of copies, however large, costs as much as one
    document.  Texts without words share fingerprint zero and are linked like
    any other.  Repeated rows each return; a null id returns too, and gives its
    component its name only if no other id does.
    """
    found = fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    groups = found.groupBy("bits").agg(F.min("id").alias("first_id")).checkpoint()
    linked = _with_component(groups, max_distance)
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(names, "component").select("bits", "component_id")
    return found.join(named, "bits").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def remove_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each component (see ``near_duplicates``): the one with the smallest id.

    Null ids come last.  Rows of one id are told apart by their text and then by
    their other columns, so an id may keep several rows, one for each component
    that it is the smallest id of.
    """
    docs, restored = set_aside(docs, id_column, text_column)
    # Maps have no hash of their own.
    hashable = [F.to_json(F.struct(c)) if "map<" in type_of(docs, c) or "variant" in type_of(docs, c) else F.col(c) for c in docs.columns]
    key = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"),
                   F.xxhash64(text_column).alias("text"), F.xxhash64(*hashable).alias("row"))
    keyed = docs.withColumn("_row", key)
    groups = fingerprints(keyed, "_row", text_column, shingle_words).groupBy("bits").agg(F.min("id").alias("_row")).checkpoint()
    first = _with_component(groups, max_distance).groupBy("component").agg(F.min("_row").alias("_row")).select("_row")
    return restored(keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]))
