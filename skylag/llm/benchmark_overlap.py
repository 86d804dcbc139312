"""Benchmark decontamination: find and remove passages of test items in training documents.

The items' word n-grams are the small side of two hash joins.  A window of ten
words holds a whole stretch of five that starts at a multiple of five, so a
first scan probes the items' five-grams with those stretches alone.  In the
documents that it finds, every window is then compared with the items' windows
word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.common import let, lower_ascii, prepare, set_aside
from skylag.llm.spans import replace_spans

WINDOW = 10
ANCHOR = WINDOW // 2
BLOCK_WORDS = 4096
BROADCAST_ROWS = 1_000_000
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """A-Z lower-cased runs of digits, letters and all characters beyond ASCII; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def windows_of(words: Column, size: int) -> Column:
    """Each run of ``size`` consecutive words with the position of its first."""
    def window(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.struct(
            i.alias("at"), F.array_join(F.slice(words, i + 1, F.lit(size)), " ").alias("window")))

    return let(words, lambda w: F.when(F.size(w) >= size, window(w)).otherwise(
        F.lit([]).cast("array<struct<at:int,window:string>>")))


def benchmark_windows(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``(window, size, items)``: all windows of the items, each once, with the items that hold it.

    An item of fewer words than a window is one window; one without words has none.
    """
    items = benchmark.select(F.col(id_column).alias("item"), words_of(F.col(text_column)).alias("words"))
    short = items.where(F.size("words").between(1, WINDOW - 1)).select(
        "item", F.array_join("words", " ").alias("window"), F.size("words").alias("size"))
    full = items.select("item", F.explode(windows_of(F.col("words"), WINDOW)["window"]).alias("window"),
                        F.lit(WINDOW).alias("size"))
    return full.union(short).groupBy("window", "size").agg(F.collect_set("item").alias("items"))


def _anchors(words: Column, step: int) -> Column:
    """Hashes of the stretches of five words at every ``step``-th word; none in texts shorter than a window."""
    return let(words, lambda w: F.when(F.size(w) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(w) - ANCHOR, F.lit(step)),
        lambda at: F.xxhash64(*(F.get(w, at + i) for i in range(ANCHOR))))).otherwise(F.lit([]).cast("array<bigint>")))


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def find_overlap(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document that holds a window: ``id, text_hash, hit_words, items``.

    ``hit_words`` are the sorted positions of words inside any occurrence,
    ``items`` the distinct items.  Rows of equal id and text share one result.
    Windows are made for blocks of words that overlap by a window, so memory
    does not grow with a text's length.  The items' windows and the ids of
    suspected documents are broadcast up to a million rows, and shuffled beyond.
    """
    prepare(docs)
    windows = benchmark_windows(benchmark).checkpoint()
    sizes = {r["size"]: r["count"] for r in windows.groupBy("size").count().collect()}
    anchors = windows.where(F.col("size") == WINDOW).select(
        F.explode(_anchors(F.split("window", " "), 1)).alias("anchor")).distinct()
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    suspects = (texts.select("id", "text_hash", F.explode(_anchors(words_of(F.col("text")), ANCHOR)).alias("anchor"))
                .join(_small(anchors, 6 * sizes.get(WINDOW, 0)), "anchor", "left_semi").select("id", "text_hash").distinct().checkpoint())
    suspects = suspects.withColumnsRenamed({"id": "_id", "text_hash": "_hash"})
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    suspected = texts.join(_small(suspects, suspects.count()), same, "left_semi")

    def probes(texts: DataFrame, size: int) -> DataFrame:
        blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(BLOCK_WORDS)), lambda at: F.struct(
            at.alias("first"), F.slice(F.col("words"), at + 1, F.lit(BLOCK_WORDS + size - 1)).alias("block")))
        return (texts.select("id", "text_hash", words_of(F.col("text")).alias("words")).select("id", "text_hash", F.inline(blocks))
                .select("id", "text_hash", "first", F.inline(windows_of(F.col("block"), size))))

    found = probes(suspected, WINDOW)
    # Items shorter than a window have no room for an anchor; each of their few lengths is searched in all texts.
    for size in sorted(set(sizes) - {WINDOW}):
        found = found.union(probes(texts, size))
    hits = found.join(_small(windows, sum(sizes.values())), "window").select(
        "id", "text_hash", (F.col("first") + F.col("at")).alias("at"), "size", "items")
    return hits.groupBy("id", "text_hash").agg(
        F.sort_array(F.array_distinct(F.flatten(F.transform(
            F.collect_set(F.struct("at", "size")), lambda h: F.sequence(h["at"], h["at"] + h["size"] - 1))))).alias("hit_words"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def _with_overlap(docs: DataFrame, benchmark: DataFrame, id_column: str, text_column: str) -> DataFrame:
    found = find_overlap(docs, benchmark, id_column, text_column).withColumnsRenamed(
        {"id": "_id", "text_hash": "_hash", "hit_words": "_hit_words", "items": "_items"})
    same = F.col(id_column).eqNullSafe(F.col("_id")) & (F.xxhash64(text_column) == F.col("_hash"))
    return docs.join(found, same, "left").drop("_id", "_hash")


def overlap_report(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ``n_words, n_hit, n_items, items_sha256, contaminated``; one row per input row.

    ``items_sha256`` is the hash of the sorted item ids, comma-joined.
    """
    counted = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
                          F.size(words_of(F.col(text_column))).cast("long").alias("n_words"))
    found = find_overlap(docs, benchmark, id_column, text_column).select(
        F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.size("hit_words").alias("hit"), "items")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    items = F.coalesce(F.array_sort(F.col("items").cast("array<string>")), F.lit([]).cast("array<string>"))
    return counted.join(found, same, "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("hit").isNotNull().alias("contaminated"))


def remove_overlap(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   max_share: float = 0.5) -> DataFrame:
    """``docs`` without the benchmark's passages.

    Hit words go with what stands between them.  Documents with more than
    ``max_share`` of their words hit go as a whole; all others stay, with their
    other columns as they are.
    """
    docs, restored = set_aside(docs, id_column, text_column)
    text = F.col(text_column)
    # Runs of hit words: a run starts where the word before is not hit, and ends where the next is not.
    hit = F.col("_hit_words")
    starts = F.filter(hit, lambda x, i: F.coalesce(F.get(hit, i - 1) != x - 1, F.lit(True)))
    ends = F.filter(hit, lambda x, i: F.coalesce(F.get(hit, i + 1) != x + 1, F.lit(True)))
    marked = (_with_overlap(docs, benchmark, id_column, text_column)
              .withColumns({"_starts": starts, "_ends": ends})
              .withColumn("_words", F.when(hit.isNotNull(), F.regexp_extract_all(
                  text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))))
              .withColumn("_gaps", F.when(hit.isNotNull(), F.split(text, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", -1))))
    # Lengths of everything before a word, as running sums per run of hits.
    def width(parts: Column, start: Column, end: Column) -> Column:
        return F.length(F.array_join(F.slice(parts, start + 1, end - start), ""))

    def spans(words: Column, gaps: Column) -> Column:
        done = F.aggregate(
            F.arrays_zip(F.col("_starts").alias("s"), F.col("_ends").alias("e")),
            F.struct(F.lit(0).alias("word"), F.lit(0).alias("at"),
                     F.lit([]).cast("array<struct<start:int,end:int,label:string>>").alias("spans")),
            lambda acc, run: let(
                acc["at"] + width(words, acc["word"], run["s"]) + width(gaps, acc["word"], run["s"] + 1),
                lambda start: let(start + width(words, run["s"], run["e"] + 1) + width(gaps, run["s"] + 1, run["e"] + 1),
                                  lambda end: F.struct(
                                      (run["e"] + 1).alias("word"), end.alias("at"),
                                      F.concat(acc["spans"], F.array(F.struct(
                                          start.alias("start"), end.alias("end"), F.lit("").alias("label")))).alias("spans")))))
        return done["spans"]

    kept = marked.where(hit.isNull() | (F.size(hit) <= F.lit(max_share) * F.size("_words")))
    cleaned = kept.withColumn("_cut", F.when(hit.isNotNull(), let(F.col("_words"), lambda w: let(
        F.col("_gaps"), lambda g: spans(w, g)))))
    return restored(cleaned.withColumn(text_column, F.when(hit.isNotNull(), replace_spans(text, F.col("_cut"))).otherwise(text)))
