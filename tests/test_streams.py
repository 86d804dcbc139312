"""Streaming jobs agree with their batch forms across batch splits and a restart."""

import datetime as dt
import os
import tempfile

import pandas as pd
from skylag.streaming import jobs
from skylag.streaming import state as state_functions


DAY = 86_400


class _State:
    """What a bucket remembers between micro-batches."""

    exists, get = False, None

    def update(self, saved):
        self.exists, self.get = True, saved


def test_a_bucket_is_folded_in_pieces():
    # One key announced again and again, as a rolling file is, and many of few rows.
    rows = pd.DataFrame({"seq": range(60_000), "_t": [i * 7 % 60_000 for i in range(60_000)]})
    rows = rows.assign(_k=["latest" if i % 3 else f"file {i // 9}" for i in rows["seq"]], score=rows["seq"] % 11 * 1.0, _tick=False)
    sizes = []

    def noting(fold):
        def fn(memory, part, *more):
            sizes.append(len(part))
            return fold(memory, part, *more)
        return fn

    state, columns = _State(), ["seq", "late"]
    found = []
    for batch in (rows, pd.DataFrame({"seq": [0], "_t": [10**9], "_k": ["0"], "score": [None], "_tick": [True]})):
        run = state_functions.in_arrival_order(noting(state_functions.best_of_window(50)), 1000, columns)
        found += [int(s) for out in run(("bucket",), iter([batch]), state) for s in out["seq"]]
    expected = []
    for _, group in rows.sort_values(["_k", "_t"]).groupby("_k"):
        end, best = None, None
        for seq, t, score in zip(group["seq"], group["_t"], group["score"]):
            if end is None or t > end:
                expected += [best[1]] if best else []
                end, best = t + 50, (score, seq)
            elif score > best[0] or (score == best[0] and seq < best[1]):
                best = (score, seq)
        expected.append(best[1])
    assert sorted(found) == sorted(expected)
    assert max(sizes) <= len(rows) // 2
