"""Tables that are changed while others read them."""

import datetime as dt

import pytest

SCHEMA = "seq BIGINT, text STRING, day DATE"


def rows(spark, *found):
    return spark.createDataFrame([(seq, text, day and dt.date(2026, 3, day)) for seq, text, day in found], SCHEMA)


def content(df):
    return sorted(((r.seq, r.text, r.day and r.day.day) for r in df.collect()), key=repr)


def test_a_listing_is_created_once(spark, tmp_path):
    from skylag.sources import fs
    assert fs.create_text_file(spark, f"{tmp_path}/x/1.json", "one") and not fs.create_text_file(spark, f"{tmp_path}/x/1.json", "two")
    assert fs.read_text_file(spark, f"{tmp_path}/x/1.json") == "one" and fs.file_names(spark, f"{tmp_path}/x") == ["1.json"]
