"""Token ids on disk: canonical, length-limited Huffman codes from global counts.

A folder of token files holds ``code`` (the code length of every id in use) and
``documents``, one independent block per document in ascending order of id.  A
block carries its bits and the bit offset of every 256th id, so a reader starts
anywhere and decodes all stretches of many blocks side by side, each step one
look-up in a table of ``2 ** max_length`` entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.llm.common import prepare, type_of
from skylag.llm.encoding import largest_id, shared_encoder
from skylag.session import new_run_dir

STRIDE = 256
MAX_LENGTH = 16


def code_lengths(counts: np.ndarray, max_length: int = MAX_LENGTH) -> np.ndarray:
    """Optimal code lengths of at most ``max_length`` bits for symbols with these counts (package-merge)."""
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    n = len(leaves)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 2**max_length:
        raise ValueError(f"{n} symbols need codes of more than {max_length} bits")
    lists, is_leaf = leaves, [np.ones(n, bool)]
    for _ in range(max_length - 1):
        pairs = lists[: len(lists) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([leaves, pairs])
        rank = np.argsort(merged, kind="stable")
        lists = merged[rank]
        is_leaf.append(rank < n)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for level in reversed(is_leaf):
        chosen = int(level[:taken].sum())
        lengths[:chosen] += 1
        taken = 2 * (taken - chosen)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


@dataclass(frozen=True)
class Code:
    """The canonical code of ``ids`` (ascending) with ``lengths`` in bits."""

    ids: np.ndarray
    lengths: np.ndarray

    @cached_property
    def bits(self) -> int:
        return int(max(self.lengths, default=1))

    @cached_property
    def _order(self) -> np.ndarray:
        return np.lexsort((self.ids, self.lengths))

    @cached_property
    def encoding(self) -> tuple[np.ndarray, np.ndarray]:
        """Code and length by id; codes ascend by length and then by id."""
        lengths = self.lengths[self._order]
        share = np.int64(1) << (self.bits - lengths)
        codes = (np.cumsum(share) - share) >> (self.bits - lengths)
        size = int(self.ids.max()) + 1
        by_id, length_by_id = np.zeros(size, np.uint32), np.zeros(size, np.int64)
        by_id[self.ids[self._order]], length_by_id[self.ids[self._order]] = codes, lengths
        return by_id, length_by_id

    @cached_property
    def decoding(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and length by the next ``bits`` bits of a stream."""
        lengths = self.lengths[self._order]
        share = np.int64(1) << (self.bits - lengths)
        ids, sizes = np.zeros(1 << self.bits, np.uint32), np.ones(1 << self.bits, np.int64)
        ids[: share.sum()] = np.repeat(self.ids[self._order], share)
        sizes[: share.sum()] = np.repeat(lengths, share)
        return ids, sizes

    def encode(self, documents: list[np.ndarray]) -> list[tuple[bytes, bytes]]:
        """Per document its bits, padded to a byte, and the bit offset of every 256th id but the first."""
        codes, lengths = self.encoding
        n = np.array([len(d) for d in documents])
        ids = np.concatenate(documents)
        size = lengths[ids]
        end = np.cumsum(size)
        last = np.cumsum(n)
        bits = np.diff(np.concatenate([[0], end[last - 1]]))
        first_byte = np.concatenate([[0], np.cumsum((bits + 7) // 8)])
        inside = end - size - np.repeat(end[last - 1] - bits, n)
        at = inside + 8 * np.repeat(first_byte[:-1], n)
        word = codes[ids].astype(np.int64) << (32 - size - (at & 7))
        out = np.zeros(first_byte[-1] + 4)
        for lane in range((self.bits + 7 + 7) // 8):
            out += np.bincount((at >> 3) + lane, (word >> (24 - 8 * lane)) & 255, minlength=len(out))[: len(out)]
        payload = out.astype(np.uint8).tobytes()
        return [(payload[first_byte[i]:first_byte[i + 1]], inside[last[i] - n[i]:last[i]][STRIDE::STRIDE].astype("<u8").tobytes())
                for i in range(len(documents))]

    def decode(self, blocks: list[tuple[bytes, bytes, int]]) -> list[np.ndarray]:
        """The ids of each block (bits, offsets, number of ids)."""
        table, sizes = self.decoding
        n = np.array([b[2] for b in blocks])
        raw = np.frombuffer(b"".join(b[0] for b in blocks) + bytes(4), np.uint8).astype(np.uint32)
        words = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        first_bit = 8 * np.concatenate([[0], np.cumsum([len(b[0]) for b in blocks])[:-1]])
        stretches = -(-n // STRIDE)
        at = np.concatenate([np.concatenate([[0], np.frombuffer(b[1], "<u8").astype(np.int64)]) for b in blocks])
        at = at + np.repeat(first_bit, stretches)
        block_start = np.cumsum(n) - n
        nth = np.arange(len(at)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        target = np.repeat(block_start, stretches) + nth * STRIDE
        left = np.minimum(np.repeat(n, stretches) - nth * STRIDE, STRIDE)
        order = np.argsort(-left, kind="stable")
        at, target, left = at[order], target[order], left[order]
        out = np.empty(n.sum(), np.uint32)
        active = len(at)
        for step in range(int(left[0])):
            active = int(np.searchsorted(-left, -step, side="left"))
            here = at[:active]
            peek = (words[here >> 3] >> (32 - self.bits - (here & 7)).astype(np.uint32)) & np.uint32((1 << self.bits) - 1)
            out[target[:active] + step] = table[peek]
            at[:active] = here + sizes[peek]
        return np.split(out, np.cumsum(n)[:-1])


def _count_ids(ids: DataFrame, kind: str) -> Code:
    """The code from the counts of all ids; the table has at most one row for each id of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    rows.sort()
    # Very many ids need longer codes.
    longest = max(MAX_LENGTH, len(rows).bit_length() + 1)
    return Code(np.array([r["id"] for r in rows], np.int64), code_lengths(np.array([r["n"] for r in rows], np.int64), longest))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, close it with ``end_id`` and write token files to the new ``folder``.

    The tokenizer is given by its JSON definition and may have millions of ids.  A
    null text is empty.  Each row is a document; rows of one id stay side by
    side, null ids come first.  Texts are encoded once: the ids wait in a
    scratch table in the shared work folder until their counts are known.
    """
    spark = prepare(docs)
    shared = spark.sparkContext.broadcast(tokenizer)
    kind = "<u2" if max(end_id, largest_id(tokenizer)) < 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        for batch in batches:
            found = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([np.append(x, np.uint32(end_id)).astype(kind).tobytes() for x in found], pa.binary())],
                ["id", "ids"])

    slim = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = type_of(slim, "id")
    scratch = new_run_dir(spark, "token-ids")
    slim.mapInArrow(encode, f"id {id_type}, ids binary").write.option("compression", "zstd").parquet(scratch)
    ids = spark.read.parquet(scratch)
    code = _count_ids(ids, kind)
    spark.createDataFrame(list(zip(code.ids.tolist(), code.lengths.tolist(), strict=True)), "id long, length long").coalesce(
        1).write.parquet(f"{folder}/code")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x, kind) for x in batch.column(1).to_pylist()]
            if found:
                bits, offsets = zip(*code.encode(found), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(x) for x in found], pa.int64()), pa.array(offsets, pa.binary()),
                     pa.array(bits, pa.binary())], ["id", "n_tokens", "offsets", "bits"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = np.asarray(batch.column(1))
            starts = before + np.cumsum(n) - n
            before += int(n.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(n), part)), pa.array(starts)],
                                             [*batch.schema.names, "part", "before"])

    block = f"id {id_type}, n_tokens long, offsets binary, bits binary"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (ids.mapInArrow(compress, block).repartitionByRange(parts, "id").sortWithinPartitions("id")
     .mapInArrow(number, f"{block}, part long, before long").write.option("compression", "none").parquet(f"{folder}/documents"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``id, start, n_tokens, ids`` per document; ``start`` is the number of ids of all documents before it.

    ``ids`` is binary, little-endian unsigned 32-bit.  Blocks are decoded from
    the files, in any order and on any task.
    """
    rows = spark.read.parquet(f"{folder}/code").orderBy("id").collect()
    code = Code(np.array([r["id"] for r in rows], np.int64), np.array([r["length"] for r in rows], np.int64))
    blocks = spark.read.parquet(f"{folder}/documents")
    prepare(blocks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("bits", "offsets", "n_tokens")]
            if columns[0]:
                ids = code.decode(list(zip(*columns, strict=True)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name) for name in ("id", "part", "before", "n_tokens")),
                     pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())], ["id", "part", "before", "n_tokens", "ids"])

    # One row for each written file.
    parts = blocks.groupBy("part").agg(F.max(F.col("before") + F.col("n_tokens")).alias("size"))
    bases = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("base"))
    found = blocks.mapInArrow(decode, f"id {type_of(blocks, 'id')}, part long, before long, n_tokens long, ids binary")
    return found.join(F.broadcast(bases), "part").select(
        "id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids")
