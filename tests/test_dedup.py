"""Anchored-window dedup against a direct sequential fold, across chunk boundaries."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from skylag.operators import dedup

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = "seq BIGINT, k STRING, arrival_time TIMESTAMP, score DOUBLE"


def frame(spark, rows):
    return spark.createDataFrame(
        [(s, k, BASE + dt.timedelta(seconds=t), q) for s, k, t, q in rows], SCHEMA)


def sequential_fold(rows, window):
    """The definition: per key in (time, seq) order, anchors open windows of ``window`` seconds."""
    by_key = {}
    for s, k, t, q in sorted(rows, key=lambda r: (r[2], r[0])):
        by_key.setdefault(k, []).append((t, s, q))
    anchors, members = set(), {}
    for k, items in by_key.items():
        until, anchor = None, None
        for t, s, q in items:
            if until is None or t > until:
                anchor, until = (t, s), t + window
                anchors.add(s)
            members.setdefault((k, anchor), []).append((s, q))
    return anchors, members


def test_documented_example_keeps_0_80_141(spark):
    rows = [(i, "p", t, None) for i, t in enumerate([0, 40, 60, 80, 130, 141])]
    kept = dedup.race_dedup(frame(spark, rows), F.col("k"), window_seconds=60)
    assert sorted(r.arrival_time for r in kept.collect()) == [
        BASE.replace(tzinfo=None) + dt.timedelta(seconds=t) for t in (0, 80, 141)]


def test_best_of_window_example(spark):
    scores = [1, 5, 3, 2, 9, 4]
    rows = [(i, "p", t, float(q)) for i, (t, q) in enumerate(zip([0, 40, 60, 80, 130, 141], scores))]
    best = dedup.best_of_window(frame(spark, rows), F.col("k"), F.col("score"), window_seconds=60)
    assert sorted(r.seq for r in best.collect()) == [1, 4, 5]


@pytest.mark.parametrize("chunk_windows", [1, 2, 3, 60])
def test_matches_sequential_fold_with_hot_keys_and_ties(spark, chunk_windows):
    rng = random.Random(chunk_windows)
    rows, seq = [], 0
    # A hot key that never pauses long, sparse keys, ties in time, and the NULL key.
    for _ in range(400):
        seq += 1
        rows.append((seq, "hot", round(rng.uniform(0, 3000), 1), rng.choice([None, 1.0, 2.0])))
    for k in range(60):
        for _ in range(rng.randint(1, 5)):
            seq += 1
            rows.append((seq, f"f{k}", rng.choice([0, 10, 59, 60, 61, 120, 600]) + 3000 * (k % 3), 1.0))
    for _ in range(30):
        seq += 1
        rows.append((seq, None, float(rng.randint(0, 400)), None))
    for _ in range(20):
        seq += 1
        rows.append((seq, "tie", 100.0, float(rng.randint(0, 2))))
    window = 45
    anchors, members = sequential_fold(rows, window)
    df = frame(spark, rows)
    kept = dedup.race_dedup(df, F.col("k"), window_seconds=window, chunk_windows=chunk_windows)
    assert {r.seq for r in kept.collect()} == anchors
    labels = dedup.anchor_windows(df, F.col("k"), window_seconds=window, chunk_windows=chunk_windows)
    assert labels.count() == len(rows)

    def best(ms):
        return sorted(ms, key=lambda m: (m[1] is None, -(m[1] or 0), m[0]))[0][0]
    expected_best = {best(ms) for ms in members.values()}
    got = dedup.best_of_window(df, F.col("k"), F.col("score"), window_seconds=window,
                               chunk_windows=chunk_windows)
    assert {r.seq for r in got.collect()} == expected_best


def test_null_keys_can_pass_individually(spark):
    rows = [(1, None, 0, None), (2, None, 1, None), (3, "a", 0, None), (4, "a", 1, None)]
    kept = dedup.race_dedup(frame(spark, rows), F.col("k"), window_seconds=60, null_keys="pass")
    assert sorted(r.seq for r in kept.collect()) == [1, 2, 3]


def test_comparator_fold_equals_best_of_window(spark):
    rng = random.Random(7)
    rows = [(i, f"k{rng.randint(0, 20)}", float(rng.randint(0, 900)), rng.choice([None, 1.0, 3.0]))
            for i in range(300)]
    df = frame(spark, rows)

    def better(a, b):
        qa, qb = a["score"], b["score"]
        qa = None if qa != qa else qa
        qb = None if qb != qb else qb
        if (qa is None) != (qb is None):
            return a if qb is None else b
        if qa is not None and qa != qb:
            return a if qa > qb else b
        return a if a["seq"] < b["seq"] else b
    chosen = dedup.comparator_dedup(df, F.col("k"), better, window_seconds=30)
    best = dedup.best_of_window(df, F.col("k"), F.col("score"), window_seconds=30)
    assert {r.seq for r in chosen.collect()} == {r.seq for r in best.collect()}
