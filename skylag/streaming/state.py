"""State functions for ``applyInPandasWithState``.

Rows land in any order, but anchored windows and silences depend on the order
of arrival.  ``in_arrival_order`` therefore holds a bucket's rows until its
clock, the newest arrival it has seen, is a delay past them, and only then
folds them in (time, seq) order.  The result does not depend on how rows are
spread over files and micro-batches, unless a row lands later than the delay;
such a row is put out marked ``late`` and takes no part.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

HELD_STATE = "saved BINARY"

# Takes what is remembered, rows in order, the time up to which all rows are known, and the key that has more rows, if any;
# returns the rows to put out.
Fold = Callable[[dict, pd.DataFrame, int, str | None], pd.DataFrame]
# Rows folded at a time.
PIECE = 20_000


def _in_pieces(rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, str | None]]:
    """The rows in order of key, time and seq, a piece at a time, and the key that goes on in the next piece."""
    keys = pd.factorize(rows["_k"])[0]
    order = np.lexsort((rows["seq"].to_numpy(), rows["_t"].to_numpy(), keys))
    for at in range(0, len(order), PIECE):
        end = at + PIECE
        goes_on = end < len(order) and keys[order[end - 1]] == keys[order[end]]
        yield rows.iloc[order[at:end]], rows["_k"].iloc[order[end]] if goes_on else None


def in_arrival_order(fold: Fold, delay_us: int, columns: list[str], step_us: int = 1):
    """Run ``fold`` over each bucket's rows in order of key, time and seq, a delay behind its newest arrival.

    ``_tick`` rows only move the clock.  Output has ``columns``, of which
    ``late`` is set here; a column that the fold doesn't give is null.  Rows
    of one step of time, ``step_us`` long, are folded together or late together.
    """
    def known(clock: int) -> int:
        return (clock - delay_us + 1) // step_us * step_us - 1

    def fn(bucket, pdfs: Iterator[pd.DataFrame], state):
        held, clock, memory = pickle.loads(bytes(state.get[0])) if state.exists else ([], None, {})
        landed = [p for p in pdfs if len(p)]
        if not landed:
            return
        rows = pd.concat(landed, ignore_index=True)
        # A bucket may hold many rows, so none is kept twice for long.
        del landed
        if clock is not None:
            is_late = (rows["_t"] <= known(clock)) & ~rows["_tick"]
            if is_late.any():
                yield rows[is_late].assign(late=True).reindex(columns=columns)
            rows = rows[~is_late]
        if rows.empty:
            return
        newest = int(rows["_t"].max())
        clock = newest if clock is None else max(clock, newest)
        known_until = known(clock)
        rows = pd.concat([*held, rows[~rows["_tick"]]], ignore_index=True)
        is_ready = rows["_t"] <= known_until
        rest, rows = rows[~is_ready], rows[is_ready]
        # Without new rows, windows may still have closed.
        for piece, goes_on in _in_pieces(rows) if len(rows) else [(rows, None)]:
            out = fold(memory, piece, known_until, goes_on)
            if len(out):
                yield out.assign(late=False).reindex(columns=columns)
        state.update((pickle.dumps(([rest] if len(rest) else [], clock, memory)),))
    return fn


def best_of_window(window_us: int) -> Fold:
    """The best message of each anchored window, once it has closed.

    The highest score wins, then the smallest seq; a missing score ranks last.
    Remembers each key's open window: its end, start, best rank and best row.
    """
    def fold(open_: dict, rows: pd.DataFrame, known_until: int, goes_on: str | None = None) -> pd.DataFrame:
        closed = []
        columns = [c for c in rows.columns if c != "window_start"]
        for row in rows[columns].itertuples(index=False, name=None):
            row = dict(zip(columns, row))
            k, t, score = row["_k"], row["_t"], row["score"]
            rank = (not pd.isna(score), 0.0 if pd.isna(score) else score, -row["seq"])
            window = open_.get(k)
            if window is None or t > window[0]:
                if window is not None:
                    closed.append((window[1], window[3]))
                open_[k] = (t + window_us, t, rank, row)
            elif rank > window[2]:
                open_[k] = (*window[:2], rank, row)
        for k in [k for k, window in open_.items() if window[0] <= known_until and k != goes_on]:
            window = open_.pop(k)
            closed.append((window[1], window[3]))
        out = pd.DataFrame([row for _, row in closed])
        return out.assign(window_start=pd.to_datetime([start for start, _ in closed], unit="us", utc=True))
    return fold
