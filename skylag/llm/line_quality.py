"""Quality rules for documents, and removal of lines that many documents of a host share."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.common import let, set_aside

SPACES = r"[\x20\x09-\x0D]+"
FEW_REPEATS = 64


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of three that occurs more than once in the text."""
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(
            F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def repeats(ordered: Column) -> Column:
        return F.array_distinct(F.filter(ordered, lambda x, i: x == F.get(ordered, i + 1)))

    def places(h: Column, again: Column) -> Column:
        """Where windows of ``again`` start; many different ones are found by sorting, not one by one."""
        located = F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
        few = F.filter(F.transform(h, lambda x, i: F.when(F.array_contains(again, x), i)), lambda i: i.isNotNull())
        many = let(F.sort_array(located), lambda o: F.sort_array(F.filter(o, lambda x, i: (
            x["hash"] == F.get(o, i - 1)["hash"]) | (x["hash"] == F.get(o, i + 1)["hash"]))["at"]))
        return F.when(F.size(again) <= FEW_REPEATS, few).otherwise(many)

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(h: Column) -> Column:
        return let(let(F.sort_array(h), repeats), lambda again: F.when(F.size(again) > 0, let(places(h, again), covered)).otherwise(0))

    return let(words, lambda w: F.when(F.size(w) > 3, let(hashes(w), count)).otherwise(0)).cast("long")


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts of one text by name; null has none of anything."""
    text = F.coalesce(text, F.lit(""))
    words = words_of(text)
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules.

    A line is boilerplate of its host when the host's documents that hold it are
    more than ``max_documents`` and more than ``max_host_share`` of all that the
    host has, so the same share counts in a small and in a large host.  A
    document is depleted when the lines that stay have fewer than ``min_words``
    words or less than ``min_share`` of its words.
    """

    max_documents: int = 4
    max_host_share: float = 0.05
    min_words: int = 50
    min_share: float = 0.3


def _lines(text: Column) -> Column:
    """The lines in lower case, without white space around them."""
    return F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), "\n", -1), lambda line: F.trim(line))


def _line_sizes(text: Column) -> Column:
    """``at, line, n_words`` of each line that is not blank; ``line`` is the hash of its normalised text."""
    return F.filter(F.transform(_lines(text), lambda x, at: F.struct(
        at.alias("at"), F.xxhash64(x).alias("line"), F.size(words_of(x)).alias("n_words"))), lambda x: x["n_words"] > 0)


def frequent_lines(docs: DataFrame, id_column: str, host_column: str, text_column: str, rules: LineRules) -> DataFrame:
    """``(host, line)`` of every line that is boilerplate of its host.

    Rows of one id are one document, and each row without an id is one of its
    own.  A line counts once in a document.
    """
    n_documents = F.count_distinct("id") + F.count_if(F.col("id").isNull())
    slim = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"),
                       F.col(text_column).alias("text"))
    lines = slim.select("id", "host", F.explode(F.array_remove(F.array_distinct(F.transform(_lines(F.col("text")), lambda x: F.when(
        x != "", F.xxhash64(x)).otherwise(0))), 0)).alias("line"))
    shared = lines.groupBy("host", "line").agg(n_documents.alias("n")).where(F.col("n") > rules.max_documents)
    hosts = slim.groupBy("host").agg(n_documents.alias("of"))
    return shared.join(hosts, "host").where(F.col("n") > rules.max_host_share * F.col("of")).select("host", "line")


def removed_lines(docs: DataFrame, id_column: str, text_column: str, host_column: str, rules: LineRules) -> DataFrame:
    """``_id, _hash, _removed, _removed_words`` of the documents that hold frequent lines of their host."""
    lines = docs.select(F.col(id_column).alias("_id"), F.xxhash64(text_column).alias("_hash"),
                        F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"),
                        F.inline(_line_sizes(F.col(text_column))))
    found = lines.join(frequent_lines(docs, id_column, host_column, text_column, rules), ["host", "line"])
    places = F.collect_set(F.struct("at", "n_words"))
    return found.groupBy("_id", "_hash").agg(places.alias("places")).select(
        "_id", "_hash", F.col("places.at").alias("_removed"),
        F.aggregate(F.col("places.n_words"), F.lit(0), lambda total, n: total + n).alias("_removed_words"))


def quality_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   host_column: str = "source", rules: LineRules = LineRules()) -> DataFrame:
    """One row per input row: the text's counts, ``base_failed``, ``removed_words`` and ``kept``.

    A text fails the base rules with fewer than 50 words or with over half of
    its words in repeated windows of three.  It is kept if it passes them and
    is not depleted by the removal of its host's boilerplate lines.  A null
    text has no words; null hosts are one host.
    """
    text = F.col(text_column)
    counted = docs.select(F.col(id_column), F.xxhash64(text_column).alias("_text"),
                          *(c.alias(n) for n, c in text_statistics(text).items()))
    removed = removed_lines(docs, id_column, text_column, host_column, rules).drop("_removed")
    same = F.col(id_column).eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words")
    return (counted.join(removed, same, "left")
            .withColumn("removed_words", F.coalesce("_removed_words", F.lit(0)).cast("long"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ((F.col("removed_words") == 0) | (
                (left >= rules.min_words) & (left >= rules.min_share * F.col("n_words")))))
            .drop("_text", "_id", "_hash", "_removed_words"))


def remove_frequent_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          host_column: str = "source", rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` without the lines that are boilerplate of their host; a text may become empty."""
    docs, restored = set_aside(docs, id_column, text_column, host_column)
    removed = removed_lines(docs, id_column, text_column, host_column, rules).drop("_removed_words")
    same = F.col(id_column).eqNullSafe(F.col("_id")) & (F.xxhash64(text_column) == F.col("_hash"))
    text = F.col(text_column)
    stays = F.array_join(F.filter(F.split(text, "\n", -1), lambda _, at: ~F.array_contains(F.col("_removed"), at)), "\n")
    return restored(docs.join(removed, same, "left").withColumn(text_column, F.when(F.col("_removed").isNull(), text).otherwise(stays)))
