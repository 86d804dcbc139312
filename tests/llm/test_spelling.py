"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skylag.llm import spelling
from skylag.llm.spelling import letter_runs, near_words, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts, dominance=10):
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= dominance * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


@pytest.mark.parametrize("crowd", [500, 3])
def test_variants_match_all_pairs(spark, monkeypatch, crowd):
    # With a low limit, nearly every shared chunk is crowded and halved again.
    monkeypatch.setattr(spelling, "CROWD", crowd)
    rng = random.Random(crowd)
    words = {"".join(rng.choices("abé", k=rng.choice([7, 8, 9]))) for _ in range(150)} | {"a" * n for n in (7, 8, 9, 10, 200, 201)}
    words |= {"misspelling", "mispelling", "mispeling", "misspellings"}
    counts = {w: rng.choice([2, 3, 30, 400]) for w in sorted(words)}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("short",), ("shorts",), ("onlyonce",)]
    got = spelling_variants(spark.createDataFrame(rows, "word string")).collect()
    assert {tuple(r) for r in got} == expected(counts) and len(got) == len(counts)


def test_pairs_are_found_once_and_never_for_equal_words(spark):
    words = spark.createDataFrame([("ab", 1), ("a", 1), ("b", 1), ("", 1), ("abc", 2)], "word string, n long")
    assert sorted((r.word, r.other) for r in near_words(words).collect()) == [("", "a"), ("", "b"), ("a", "ab"), ("a", "b"), ("ab", "abc"), ("ab", "b")]


def test_empty_table_and_letters(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n string")).count() == 0
    texts = spark.createDataFrame([("It's ÉTÉ-Naïve_x",), (None,), ("",)], "text string")
    found = [r[0] for r in texts.select(letter_runs(F.col("text"), 2)).collect()]
    assert Counter(map(tuple, found)) == {("it", "ÉtÉ", "naïve"): 1, (): 2}
