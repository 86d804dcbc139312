"""Group the spelling variants of words, found by asymmetric q-chunks.

Two words are near if one inserted, deleted or replaced character leads from one
to the other.  One word gives two disjoint chunks, its halves; the other gives
its grams of a chunk's length at the chunk's place or one beside it.  An edit
touches one half at most, so near words share a chunk, and each meeting is
verified.  Where very many words share a chunk, what the chunk leaves of them is
halved again in the same way, so no crowd is ever compared pair by pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.common import lower_ascii, prepare

LETTERS = r"A-Za-zÀ-ÿ"
# Chunks that more words share are halved again, until a 64th of a word is left.
CROWD = 500
LEVELS = 6


def letter_runs(text: Column, least: int = 1) -> Column:
    """The runs of at least ``least`` Latin letters of a whole text, A-Z lower-cased; a null text has none."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))


def _piece(start: Column, length: Column) -> Column:
    return F.substring(F.col("word"), start + 1, length)


def _pieces(rows: DataFrame, pieces: list[Column]) -> DataFrame:
    """A row for each ``(size, part, chunk, start, end)``: what is shared becomes the key, start to end is still to compare."""
    piece = F.explode(F.filter(F.array(*pieces), lambda p: p["end"] >= p["start"]))
    return rows.select("word", "n", "key", piece.alias("p")).select(
        F.xxhash64("key", "p.size", "p.part", "p.chunk").alias("key"), "word", "n", "p.start", "p.end")


def _one(size: Column, part: int, chunk: Column, start: Column, end: Column) -> Column:
    return F.struct(size.alias("size"), F.lit(part).alias("part"), chunk.alias("chunk"), start.alias("start"), end.alias("end"))


def _chunks(rows: DataFrame) -> DataFrame:
    """Both halves of what each word has still to compare."""
    start, end = F.col("start"), F.col("end")
    size, half = end - start, F.floor((end - start) / 2).cast("int")
    return _pieces(rows, [_one(size, 0, _piece(start, half), start + half, end),
                          _one(size, 1, _piece(start + half, size - half), start, start + half)])


def _grams(rows: DataFrame) -> DataFrame:
    """The grams that can equal a half of a word one shorter, as long or one longer.

    Ahead of an edit nothing moves, and behind it everything moves by the difference in length.
    """
    start, end = F.col("start"), F.col("end")
    pieces = []
    for longer in (-1, 0, 1):
        size = end - start + longer
        half = F.floor(size / 2).cast("int")
        pieces += [_one(size, 0, _piece(start, half), start + half, end),
                   _one(size, 1, _piece(end - (size - half), size - half), start, end - (size - half))]
    return _pieces(rows, pieces)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``(word, n, other, other_n)``, word < other, of the distinct ``words`` (word, n) that are one edit apart."""
    prepare(words)
    whole = words.select("word", "n", F.lit(0).cast("long").alias("key"), F.lit(0).alias("start"), F.length("word").alias("end"))
    chunks = grams = whole
    met = []

    def meet(chunks: DataFrame, grams: DataFrame) -> DataFrame:
        other = grams.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
        return (chunks.select("key", "word", "n").join(other, "key")
                .where((F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1)).drop("key"))

    for level in range(LEVELS):
        chunks, grams = _chunks(chunks), _grams(grams)
        crowds = chunks.groupBy("key").count().where(F.col("count") > CROWD).select("key").checkpoint()
        if level == LEVELS - 1 or crowds.isEmpty():
            met.append(meet(chunks, grams))
            break
        met.append(meet(chunks.join(crowds, "key", "left_anti"), grams))
        chunks, grams = (rows.join(crowds, "key", "left_semi").checkpoint() for rows in (chunks, grams))
    return reduce(DataFrame.union, met).distinct()


def _roots(links: DataFrame) -> DataFrame:
    """``(word, root)``: the end of the chain of forms that starts at each word of ``links`` (word, form).

    Every round doubles the stretch of the chain that is known, so a handful of rounds is enough.
    """
    known = links.select("word", F.col("form").alias("root"))
    while True:
        further = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = known.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                              F.col("next").isNotNull().alias("moved")).checkpoint()
        known = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return known


def spelling_variants(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10) -> DataFrame:
    """Each distinct word with its count ``n`` and the form that it is a variant of.

    ``occurrences`` has a row with ``word`` for every time a word occurs; null
    words, words shorter than ``min_length`` characters and words seen fewer than
    ``min_count`` times are left out.  Returns ``word, n, n_near`` (near words),
    ``form`` (the near word seen most often, the first of several by code points,
    if it is seen at least ``dominance`` times as often; else null), ``form_n``
    and ``root`` (where the chain of forms ends; the word itself without one).
    """
    prepare(occurrences)
    words = (occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= min_count).checkpoint())
    pairs = near_words(words).checkpoint()
    both = pairs.union(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"),
                                    F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = both.groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"),
                                         F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("form"))).alias("b"))
    strong = -F.col("b.order") >= F.col("n") * dominance
    near = best.select("word", "n_near", F.when(strong, F.col("b.form")).alias("form"),
                       F.when(strong, -F.col("b.order")).alias("form_n")).checkpoint()
    roots = _roots(near.where("form is not null").select("word", "form"))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form", "form_n",
                    F.coalesce("root", "word").alias("root")))
