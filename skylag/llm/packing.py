"""Pack tokenized documents into fixed-size training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments and loss-bearing tokens.
While it is open, the dot-product heuristic chooses the document whose demand
points most in the direction of the room that is left; if none fits whole, the
chosen one is cut and the rest waits for a later sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.common import prepare, type_of
from skylag.llm.encoding import shared_encoder


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


@dataclass
class Packer:
    """Packs examples given as (tokens, leading tokens without loss), in groups.

    ``pack`` fills sequences while more than ``reserve`` tokens wait, so that
    the next group finds company for the odd ones; with ``last=True`` it places
    everything.  A sequence that can't be filled is cut back to a power of two,
    a length that needs no padding, and what is cut off waits again.
    """

    limits: Limits = field(default_factory=Limits)
    reserve: int = 65_536

    def __post_init__(self) -> None:
        self.keys: list = []
        self.start = self.end = self.prompt = np.empty(0, np.int64)
        self.sequences = 0

    def add(self, keys: list, tokens: np.ndarray, prompt: np.ndarray) -> None:
        self.keys += keys
        self.start = np.concatenate([self.start, np.zeros(len(keys), np.int64)])
        self.end = np.concatenate([self.end, tokens.astype(np.int64)])
        self.prompt = np.concatenate([self.prompt, prompt.astype(np.int64)])

    def pack(self, last: bool = False) -> Iterator[tuple[object, int, int, int, int]]:
        """Yield pieces: (key, start, length, sequence, offset in the sequence)."""
        waiting = int((self.end - self.start).sum())
        while waiting > (0 if last else self.reserve):
            pieces = self._fill()
            used = sum(n for _, _, n in pieces)
            if used < self.limits.tokens:
                pieces, used = self._cut_back(pieces, used)
            offset = 0
            for i, start, n in pieces:
                yield self.keys[i], start, n, self.sequences, offset
                offset += n
            self.sequences += 1
            waiting -= used
        left = np.flatnonzero(self.end > self.start)
        self.keys = [self.keys[i] for i in left]
        self.start, self.end, self.prompt = self.start[left], self.end[left], self.prompt[left]

    def _fill(self) -> list[tuple[int, int, int]]:
        most = self.limits
        tokens, segments, loss = most.tokens, most.segments, most.loss_tokens
        pieces = []
        length = self.end - self.start
        bearing = self.end - np.maximum(self.start, self.prompt).clip(max=self.end)
        while tokens and segments:
            fits = (length > 0) & (length <= tokens) & (bearing <= loss)
            demand = (length * (tokens / most.tokens**2) + bearing * (loss / most.loss_tokens**2)
                      + segments / most.segments**2)
            i = int(np.argmax(np.where(fits, demand, -1.0)))
            n = int(length[i])
            if not fits[i]:
                quiet = length - bearing
                room = np.minimum(np.minimum(length, tokens), quiet + loss)
                i = int(np.argmax(room))
                n = int(room[i])
                if n <= 0:
                    break
            pieces.append((i, int(self.start[i]), n))
            self.start[i] += n
            tokens, segments = tokens - n, segments - 1
            now = self.end[i] - min(max(self.start[i], self.prompt[i]), self.end[i])
            loss -= int(bearing[i] - now)
            length[i], bearing[i] = length[i] - n, now
        return pieces

    def _cut_back(self, pieces: list[tuple[int, int, int]], used: int) -> tuple[list[tuple[int, int, int]], int]:
        goal = 1 << (used.bit_length() - 1)
        kept, at = [], 0
        # A document's pieces go back from the end, so what waits stays one stretch.
        for i, start, n in pieces:
            take = min(n, goal - at)
            if take:
                kept.append((i, start, take))
            if take < n:
                self.start[i] = min(self.start[i], start + take)
            at += take
        return kept, goal


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(),
                   id_column: str = "doc_id", text_column: str = "text", prompt_column: str | None = None) -> DataFrame:
    """Pieces of all documents, placed in sequences: ``id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset, ids`` (little-endian unsigned 32-bit).

    In instruction data, ``prompt_column`` holds the text's beginning that bears
    no loss; as many leading tokens count as it has by itself.

    Every text is encoded whole with the tokenizer whose JSON definition is
    given, and closed with ``end_id``; a null text is empty, so it is the end id
    alone.  Each input row is a document of its own, repeated and null ids
    included.  Each task packs the documents that it reads, so nothing is
    shuffled; a sequence holds documents of one task, and its number has the
    task's partition in the upper bits.
    """
    spark = prepare(docs)
    shared = spark.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = shared_encoder(shared.value), Packer(limits)
        first = TaskContext.get().partitionId() << 40
        waiting: dict[int, tuple[object, np.ndarray]] = {}
        rows = 0

        def placed(last: bool) -> pa.RecordBatch:
            found = []
            for row, start, n, sequence, offset in packer.pack(last):
                key, ids = waiting[row]
                piece = ids[start:start + n].tobytes()
                found.append((key, start, n, zlib.crc32(piece), len(ids), first + sequence, offset, piece))
            left = set(packer.keys)
            for row in [r for r in waiting if r not in left]:
                del waiting[row]
            columns = list(zip(*found, strict=True)) or [[]] * 8
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type[0]), *(pa.array(c, pa.int64()) for c in columns[1:7]), pa.array(columns[7], pa.binary())],
                ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

        id_type: list[pa.DataType] = [pa.null()]
        for batch in batches:
            id_type[0] = batch.schema.field(0).type
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = [np.append(x, np.uint32(end_id)) for x in encoder.encode(texts)]
            keys = range(rows, rows + len(ids))
            rows += len(ids)
            waiting.update(zip(keys, zip(batch.column(0).to_pylist(), ids, strict=True), strict=True))
            sizes = np.array([len(x) for x in ids])
            prompts = encoder.encode([t or "" for t in batch.column(2).to_pylist()]) if prompt_column else [()] * len(ids)
            packer.add(list(keys), sizes, np.minimum([len(p) for p in prompts], sizes))
            yield placed(False)
        if rows:
            yield placed(True)

    slim = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       *([F.col(prompt_column).alias("prompt")] if prompt_column else []))
    return slim.mapInArrow(pack, f"id {type_of(slim, 'id')}, start long, length long, ids_crc32 long, "
                                 "doc_tokens long, sequence_id long, offset long, ids binary").withColumnRenamed("id", id_column)
