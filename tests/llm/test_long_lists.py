"""Texts with very many matches stay fast, and every match is found."""

import time

from pyspark.sql import functions as F

from skylag.llm.personal_data import find_personal_data


def test_a_text_with_very_many_addresses(spark):
    # Made-up addresses.
    text = " ".join(f"user{i}@example.org" for i in range(40_000))
    docs = spark.createDataFrame([(text,)], "text string")
    start = time.monotonic()
    found = docs.select(find_personal_data(F.col("text")).alias("found")).select(
        F.size("found").alias("n"), F.element_at("found", -1)["end"].alias("end"), F.size(F.array_distinct("found.start")).alias("starts")).first()
    assert (found.n, found.end, found.starts) == (40_000, len(text), 40_000)
    assert time.monotonic() - start < 60


def test_matches_are_the_same_in_blocks_of_any_length(spark, monkeypatch):
    # Made-up numbers; each takes its context from the text around it, other matches included.
    texts = ["SSN: 123-45-6789, 987-65-4321 " * 4 + "x" * 50 + " 111-22-3333", "phone +1 (555) 010-9999 or +1 555 010 8888; ip 10.0.0.1, 10.0.0.300, 1.2.3.4 " * 3]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    whole = docs.select(find_personal_data(F.col("text"))).collect()
    monkeypatch.setattr("skylag.llm.personal_data.BLOCK_SPANS", 2)
    assert docs.select(find_personal_data(F.col("text"))).collect() == whole and len(whole[0][0]) == 8
