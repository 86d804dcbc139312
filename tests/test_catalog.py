"""Aliases, catalogs and facet fallbacks."""

import json

from pyspark.sql import functions as F

from skylag.operators import aliases as A
from skylag.operators import catalog as C
from skylag.operators import views

# Made-up spellings and catalog documents for the tests.
ALIASES = [("G16", "G16"), ("g16", "G16"), ("N20", "N20"), ("n20", "N20")]


def alias_df(spark):
    return spark.createDataFrame(ALIASES, "variant STRING, canonical STRING")


def test_variant_groups_labels(spark):
    df = spark.createDataFrame([("G16",), ("g16",), ("n20",), (None,)], "satellite_id STRING")
    got = {r.canonical_satellite_id: r.label for r in C.variant_groups(df, alias_df(spark)).collect()}
    assert got == {"G16": "G16 (g16)", "N20": "N20"}


def test_variant_filter_widens_to_every_spelling(spark):
    df = spark.createDataFrame([("G16",), ("g16",), (" G16",), ("n20",), (None,)], "satellite_id STRING")
    kept = A.variant_filter(df, ["g16"], alias_df(spark))
    assert sorted(r.satellite_id for r in kept.collect()) == ["G16", "g16"]
    assert "In" in kept._jdf.queryExecution().optimizedPlan().toString() or kept.count() == 2


def _snapshot(spark, docs):
    return spark.createDataFrame([(i, "2026-03-08", json.dumps(d)) for i, d in enumerate(docs, 1)],
                                 "snapshot_id BIGINT, end_date STRING, doc STRING")


def test_catalog_merge_unions_spellings_and_ignores_unlisted(spark):
    doc = {"satellites": ["G16", "g16", "X1"], "coverages": ["CONUS"], "instruments": ["ABI"],
           "relationships": {
               "G16": {"coverages": ["CONUS"], "instruments": ["ABI"], "coverage_instruments": {"CONUS": ["ABI"]}},
               "g16": {"coverages": ["Full Disk"], "instruments": ["GLM"],
                       "coverage_instruments": {"Full Disk": ["GLM"], "CONUS": ["GLM"]}},
               "Z9": {"coverages": ["Meso"], "instruments": ["Q"], "coverage_instruments": {}}}}
    rows = {r.canonical_satellite_id: r for r in C.catalog_merge(_snapshot(spark, [doc]), alias_df(spark)).collect()}
    assert set(rows) == {"G16", "X1"}
    assert rows["G16"].raw_ids == ["G16", "g16"]
    assert rows["G16"].coverages == ["CONUS", "Full Disk"]
    assert rows["G16"].coverage_instruments == {"CONUS": ["ABI", "GLM"], "Full Disk": ["GLM"]}
    assert rows["X1"].coverages == [] and rows["X1"].coverage_instruments == {}


def test_merge_of_a_raw_catalog_equals_the_catalog_built_from_rows(spark):
    rows = spark.createDataFrame(
        [("G16", "CONUS", "ABI"), ("g16", "Full Disk", "GLM"), ("n20", None, "VIIRS"), ("n20", "", "viirs")],
        "satellite_id STRING, coverage STRING, instrument STRING")
    raw = C.relationship_catalog(rows, spark.createDataFrame([], "variant STRING, canonical STRING")).collect()
    doc = {"satellites": [r.canonical_satellite_id for r in raw], "coverages": [], "instruments": [],
           "relationships": {r.canonical_satellite_id: {"coverages": r.coverages, "instruments": r.instruments,
                                                      "coverage_instruments": r.coverage_instruments} for r in raw}}
    merged = {r.canonical_satellite_id: (r.coverages, r.instruments, r.coverage_instruments)
              for r in C.catalog_merge(_snapshot(spark, [doc]), alias_df(spark)).collect()}
    direct = {r.canonical_satellite_id: (r.coverages, r.instruments, r.coverage_instruments)
              for r in C.relationship_catalog(rows, alias_df(spark)).collect()}
    assert merged == direct


def test_facet_fallbacks(spark):
    doc = {"satellites": ["G16"], "coverages": ["CONUS", "Not Available", ""], "instruments": ["ABI", "GLM"],
           "relationships": {"G16": {"coverages": ["CONUS", "Not Available"], "instruments": ["Not Available"],
                                     "coverage_instruments": {"CONUS": ["Not Available"]}}}}
    snaps = _snapshot(spark, [doc])
    facets = C.facet_catalog(C.catalog_merge(snaps, alias_df(spark)), snaps).drop("snapshot_id")
    sel = spark.createDataFrame([("G16", "CONUS"), ("G16", "Meso"), ("QQ", "CONUS"), (None, "CONUS")],
                                "satellite STRING, coverage STRING")
    got = {(r.satellite, r.coverage): (r.coverage_choices, r.instrument_choices)
           for r in C.facet_cascade(facets, sel).collect()}
    assert got[("G16", "CONUS")] == (["CONUS"], ["Not Available"])
    assert got[("G16", "Meso")] == (["CONUS"], ["Not Available"])
    assert got[("QQ", "CONUS")] == ([], [])
    assert got[(None, "CONUS")] == (["CONUS"], ["ABI", "GLM"])


def test_latency_text_rounds_half_up_from_milliseconds(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (1234.5,), (0.004,)], "latency DOUBLE")
    got = [r.t for r in df.select(views.latency_text(F.col("latency")).alias("t")).collect()]
    assert got == ["1.01", "-1.01", "1234.50", "0.00"]
