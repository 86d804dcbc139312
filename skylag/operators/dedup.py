"""Anchored-window deduplication of redundant deliveries.

Per key, in (time, seq) order: a message with no open window opens one and
is its anchor; a message arriving at or before ``anchor + window`` joins that
window and never moves the anchor; the first later message opens the next
window.  With a 60 s window, arrivals at 0, 40, 60, 80, 130 and 141 s open
windows at 0, 80 and 141.  No window frame expresses this (each anchor depends
on the previous one), and ``dropDuplicates``, session or tumbling windows all
give other answers.

How it scales.  One key may hold a large share of all rows (a rolling file
path re-announced all month, or the shared key of messages without a path),
so work is never grouped by key alone.  Time is cut into chunks of
``chunk_windows`` windows and rows are processed per (key, chunk):

1. Each (key, chunk) group is folded assuming no window is open when the
   chunk begins.  Only a window opened in the previous chunk can reach into
   this one, and only into its first ``window`` seconds, so the group also
   reports, for every possible entry state, the state it hands on.  These
   "transfer" rows are few: one per distinct arrival in the chunk's head.
2. Per key, the transfer rows (one small set per chunk) are chained in chunk
   order to find the true entry state of every chunk.
3. Only chunks whose true entry differs from "nothing open" are folded again.

Every task holds at most one key's rows of one chunk, whatever the key's
total size.  The folds are vectorised with numpy over sorted Arrow batches
(``mapInPandas``); the chunk loop of step 2 runs per key over one row per
chunk and head arrival.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.session import ship_library, work_root

NONE = np.iinfo(np.int64).min  # "no window open" / "no state handed on"
_SPAN_BITS = 44  # room for a chunk-relative time in microseconds (about 200 days)

MARK_SCHEMA = "k STRING, chunk BIGINT, seq BIGINT, t BIGINT, win BIGINT, anchor BOOLEAN"
TRANSFER_SCHEMA = "k STRING, chunk BIGINT, lo BIGINT, exit BIGINT"
FIX_SCHEMA = "k STRING, chunk BIGINT, entry BIGINT"
STAGE_SCHEMA = "kind STRING, " + MARK_SCHEMA + ", lo BIGINT, exit BIGINT"


def encode_key(key: Column, seq: Column, null_keys: str = "group") -> Column:
    """Non-null grouping text for a possibly NULL key.

    ``group``: all NULL keys form one key (they suppress each other);
    ``pass``: every NULL-key message is its own key.
    """
    if null_keys == "group":
        null_key = F.lit("0")
    elif null_keys == "pass":
        null_key = F.concat(F.lit("2"), seq.cast("string"))
    else:
        raise ValueError("null_keys must be 'group' or 'pass'")
    return F.when(key.isNull(), null_key).otherwise(F.concat(F.lit("1"), key))


def _complete_groups(batches: Iterator[pd.DataFrame], cols: list[str]) -> Iterator[pd.DataFrame]:
    """Re-cut sorted Arrow batches so no group of ``cols`` is split across frames."""
    pending: list[pd.DataFrame] = []
    for pdf in batches:
        if pdf.empty:
            continue
        # A group that fills whole batches is gathered and put together once.
        ends = [pdf.iloc[i] for i in (0, -1)]
        if pending and all((end[cols] == pending[-1].iloc[-1][cols]).all() for end in ends):
            pending.append(pdf)
            continue
        pdf = pd.concat([*pending, pdf], ignore_index=True)
        last = pdf.iloc[-1]
        same = np.ones(len(pdf), dtype=bool)
        for c in cols:
            same &= (pdf[c].to_numpy() == last[c])
        # Rows of the last group sit at the end (the frame is sorted by ``cols``).
        cut = len(pdf) - int(np.argmin(same[::-1])) if not same.all() else 0
        pending = [pdf.iloc[cut:]]
        if cut:
            yield pdf.iloc[:cut].reset_index(drop=True)
    if pending:
        yield pd.concat(pending, ignore_index=True)


class _Groups:
    """Index arithmetic for a frame sorted by (k, chunk, t, seq)."""

    def __init__(self, pdf: pd.DataFrame, window: int, chunk_len: int):
        k = pdf["k"].to_numpy()
        c = pdf["chunk"].to_numpy(dtype=np.int64)
        t = pdf["t"].to_numpy(dtype=np.int64)
        n = len(pdf)
        new = np.ones(n, dtype=bool)
        if n > 1:
            new[1:] = (k[1:] != k[:-1]) | (c[1:] != c[:-1])
        gid = np.cumsum(new) - 1
        self.starts = np.flatnonzero(new)
        self.ends = np.append(self.starts[1:], n)
        self.gid, self.n, self.t, self.c = gid, n, t, c
        self.gstart = self.starts[gid]
        self.gend = self.ends[gid]
        self.rel = t - c * chunk_len
        self.comb = (gid.astype(np.int64) << _SPAN_BITS) + self.rel
        # First later row (same group) arriving after this row's window closes.
        self.nxt = np.searchsorted(self.comb, self.comb + window, side="right")
        self.window = window

    def mark(self, starts: np.ndarray, entry_win: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anchors reached from ``starts`` (one per group) and each row's window start.

        Rows before their group's start belong to the window opened before the
        chunk (anchor ``entry_win``).
        """
        anchor = np.zeros(self.n, dtype=bool)
        frontier = starts[starts < self.ends]
        while frontier.size:
            anchor[frontier] = True
            nx = self.nxt[frontier]
            frontier = nx[nx < self.gend[frontier]]
        idx = np.where(anchor, np.arange(self.n), -1)
        last = np.maximum.accumulate(idx) if self.n else idx
        inside = last >= self.gstart
        win = np.where(inside, self.t[np.clip(last, 0, None)], entry_win[self.gid])
        return anchor, win

    def transfers(self, chunk_len: int) -> pd.DataFrame:
        """For every distinct entry state of each group, the state handed to the next chunk.

        An entry state is ``u`` = the open window's anchor + window (NONE if
        none).  Entry ``u`` makes the first row with ``t > u`` the first anchor,
        so only arrivals in the chunk's first window seconds distinguish
        states.  ``lo`` is the least ``u`` of a class, ``exit`` the state after
        the chunk (NONE: the entry state passes through unchanged).
        """
        n, t, w = self.n, self.t, self.window
        ar = np.arange(n)
        jump = np.where(self.nxt >= self.gend, ar, self.nxt)
        while True:
            nj = jump[jump]
            if np.array_equal(nj, jump):
                break
            jump = nj
        exit_from = t[jump] + w
        prev_in_head = np.zeros(n, dtype=bool)
        if n > 1:
            prev_in_head[1:] = (self.rel[:-1] < w) & (t[1:] != t[:-1])
        cls = (ar == self.gstart) | (prev_in_head & (ar != self.gstart))
        rows = np.flatnonzero(cls)
        lo = np.where(rows == self.gstart[rows], NONE, t[np.clip(rows - 1, 0, None)])
        exits = exit_from[rows]
        gids = self.gid[rows]
        # The class whose entry blocks the whole group: no anchor, state passes through.
        last_rows = self.ends - 1
        blocked = self.rel[last_rows] < w
        b_g = np.flatnonzero(blocked)
        lo = np.concatenate([lo, t[last_rows[b_g]]])
        exits = np.concatenate([exits, np.full(b_g.size, NONE)])
        gids = np.concatenate([gids, b_g])
        return pd.DataFrame({"gid": gids, "lo": lo, "exit": exits})


def _stage_one(window: int, chunk_len: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _complete_groups(batches, ["k", "chunk"]):
            g = _Groups(pdf, window, chunk_len)
            anchor, win = g.mark(g.starts, np.full(len(g.starts), NONE))
            marks = pd.DataFrame({"kind": "m", "k": pdf["k"], "chunk": pdf["chunk"], "seq": pdf["seq"],
                                  "t": pdf["t"], "win": win, "anchor": anchor, "lo": None, "exit": None})
            tr = g.transfers(chunk_len)
            first = g.starts[tr["gid"].to_numpy()]
            transfers = pd.DataFrame({"kind": "c", "k": pdf["k"].to_numpy()[first],
                                      "chunk": pdf["chunk"].to_numpy()[first], "seq": None, "t": None,
                                      "win": None, "anchor": None, "lo": tr["lo"].to_numpy(),
                                      "exit": tr["exit"].to_numpy()})
            yield pd.concat([marks, transfers], ignore_index=True)
    return run


def _resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chain transfer rows per key in chunk order; emit chunks entered with a window open."""
    for pdf in _complete_groups(batches, ["k"]):
        out_k, out_c, out_u = [], [], []
        k = pdf["k"].to_numpy()
        chunk = pdf["chunk"].to_numpy(dtype=np.int64)
        lo = pdf["lo"].to_numpy(dtype=np.int64)
        ex = pdf["exit"].to_numpy(dtype=np.int64)
        bounds = np.flatnonzero(np.r_[True, k[1:] != k[:-1], True])
        for a, b in zip(bounds[:-1], bounds[1:]):
            if chunk[a] == chunk[b - 1]:
                continue  # a single chunk is always entered with nothing open
            u = NONE
            cb = np.flatnonzero(np.r_[True, chunk[a + 1:b] != chunk[a:b - 1], True]) + a
            for s, e in zip(cb[:-1], cb[1:]):
                i = s + int(np.searchsorted(lo[s:e], u, side="right")) - 1
                if i > s:
                    out_k.append(k[s]); out_c.append(chunk[s]); out_u.append(u)
                if ex[i] != NONE:
                    u = ex[i]
        if out_k:
            yield pd.DataFrame({"k": out_k, "chunk": np.array(out_c, dtype=np.int64),
                                "entry": np.array(out_u, dtype=np.int64)})


def _refold(window: int, chunk_len: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _complete_groups(batches, ["k", "chunk"]):
            g = _Groups(pdf, window, chunk_len)
            entry = pdf["entry"].to_numpy(dtype=np.int64)[g.starts]
            probe = (g.gid[g.starts].astype(np.int64) << _SPAN_BITS) + (entry - g.c[g.starts] * chunk_len)
            starts = np.maximum(np.searchsorted(g.comb, probe, side="right"), g.starts)
            anchor, win = g.mark(starts, entry - window)
            yield pd.DataFrame({"k": pdf["k"], "chunk": pdf["chunk"], "seq": pdf["seq"], "t": pdf["t"],
                                "win": win, "anchor": anchor})
    return run


def anchor_windows(messages: DataFrame, key: Column, time: str = "arrival_time", seq: str = "seq",
                   window_seconds: float = 60, chunk_windows: int = 60, null_keys: str = "group") -> DataFrame:
    """Label every message with its anchored window.

    Returns ``(seq, dedup_key, window_start, is_anchor)`` for every row:
    ``window_start`` is the arrival time of the window's anchor and ``is_anchor``
    marks the message that opened it.  Of several equal rows with one ``seq``,
    one at most is an anchor.
    ``dedup_key`` is the grouping form of ``key`` (see ``encode_key``).
    """
    window = int(round(window_seconds * 1_000_000))
    # Longer windows get shorter chunks.
    chunk_len = window * max(min(int(chunk_windows), (1 << _SPAN_BITS) // window - 2), 1)
    if chunk_len + window >= (1 << _SPAN_BITS):
        raise ValueError("a window of more than 100 days is too long")
    spark = messages.sparkSession
    work_root(spark)
    ship_library(spark)
    t = F.unix_micros(F.col(time))
    rows = messages.select(encode_key(key, F.col(seq), null_keys).alias("k"),
                           F.floor(t / chunk_len).cast("long").alias("chunk"),
                           F.col(seq).cast("long").alias("seq"), t.alias("t"))
    staged = (rows.repartition("k", "chunk").sortWithinPartitions("k", "chunk", "t", "seq")
                  .mapInPandas(_stage_one(window, chunk_len), STAGE_SCHEMA)
                  .checkpoint(eager=True))
    marks = staged.where(F.col("kind") == "m").select("k", "chunk", "seq", "t", "win", "anchor")
    transfers = staged.where(F.col("kind") == "c").select("k", "chunk", "lo", "exit")
    fixes = (transfers.repartition("k").sortWithinPartitions("k", "chunk", "lo")
                      .mapInPandas(_resolve, FIX_SCHEMA).checkpoint())
    refolded = (marks.join(fixes, ["k", "chunk"])
                     .repartition("k", "chunk").sortWithinPartitions("k", "chunk", "t", "seq")
                     .mapInPandas(_refold(window, chunk_len), MARK_SCHEMA))
    final = marks.join(fixes, ["k", "chunk"], "left_anti").unionByName(refolded)
    return final.select("seq", F.col("k").alias("dedup_key"),
                        F.timestamp_micros("win").alias("window_start"), F.col("anchor").alias("is_anchor"))


def race_dedup(messages: DataFrame, key: Column, time: str = "arrival_time", seq: str = "seq",
               window_seconds: float = 60, **kwargs) -> DataFrame:
    """The messages that opened a window: each key's first delivery, then the first
    delivery after each window closes.  Redundant deliveries are dropped, and so are
    further rows with the ``seq`` of one that stays."""
    labels = anchor_windows(messages, key, time, seq, window_seconds, **kwargs)
    openers = labels.where("is_anchor").select(F.col("seq").alias(seq))
    return messages.join(openers, seq, "left_semi").dropDuplicates([seq])


def best_of_window(messages: DataFrame, key: Column, score: Column, time: str = "arrival_time",
                   seq: str = "seq", window_seconds: float = 60, **kwargs) -> DataFrame:
    """One message per anchored window: the highest ``score``, ties to the smallest
    ``seq``; NULL scores rank below every number.  Adds ``window_start`` and ``score``."""
    labels = anchor_windows(messages, key, time, seq, window_seconds, **kwargs)
    scored = messages.withColumn("score", score.cast("double"))
    rank = F.struct(F.col("score").isNotNull(), F.coalesce(F.col("score"), F.lit(0.0)), (-F.col(seq)).alias("order"))
    best = (labels.join(scored.select(F.col(seq).alias("seq"), "score"), "seq").groupBy("dedup_key", "window_start")
            .agg((-F.max(rank)["order"]).alias(seq)).select(seq, "window_start"))
    return scored.join(best, seq).dropDuplicates([seq])


def _choose_in_windows(better, columns: list[str], time_col: str, seq: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _complete_groups(batches, ["dedup_key", "window_start"]):
            pdf = pdf.sort_values(["dedup_key", "window_start", time_col, seq], kind="stable")
            records = pdf[columns].to_dict("records")
            groups = list(zip(pdf["dedup_key"], pdf["window_start"]))
            chosen, chosen_keys, best = [], [], None
            for i, rec in enumerate(records):
                if i and groups[i] != groups[i - 1]:
                    chosen.append(best)
                    chosen_keys.append(groups[i - 1][0])
                    best = None
                best = dict(rec) if best is None else better(best, dict(rec))
            if best is not None:
                chosen.append(best)
                chosen_keys.append(groups[-1][0])
            out = pd.DataFrame(chosen, columns=columns)
            out["dedup_key"] = chosen_keys
            yield out
    return run


def comparator_dedup(messages: DataFrame, key: Column, better, time: str = "arrival_time", seq: str = "seq",
                     window_seconds: float = 60, **kwargs) -> DataFrame:
    """One message per anchored window, picked by a user's pairwise chooser.

    ``better(a, b)`` receives two messages as dicts (in arrival order) and
    returns the one to keep; it is folded over each window's members.  Windows
    are formed exactly as in ``race_dedup``; a window holds at most the
    deliveries of one key within ``window_seconds``, so each fold is small,
    and windows (not keys) are spread over tasks.
    The result keeps the message columns and adds ``window_start``.
    """
    ship_library(messages.sparkSession)
    labels = anchor_windows(messages, key, time, seq, window_seconds, **kwargs)
    columns = [*messages.columns, "window_start"]
    members = messages.join(labels.select(seq, "dedup_key", "window_start"), seq)
    schema = T.StructType([members.schema[c] for c in columns])
    # Windows, not keys, are the unit of work: a hot key's windows spread over many tasks.
    return (members.repartition("dedup_key", "window_start")
            .sortWithinPartitions("dedup_key", "window_start", time, seq)
            .select(*columns, "dedup_key")
            .mapInPandas(_choose_in_windows(better, columns, time, seq),
                         T.StructType([*schema.fields, T.StructField("dedup_key", T.StringType())]))
            .select(*columns))
