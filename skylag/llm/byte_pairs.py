"""Byte-pair encoding of whole texts and back, with the ids that the tokenizer's own library gives.

A word is cut into single bytes.  Its parts and the rank of the merge at each
boundary between them lie side by side in a row: the smallest rank is looked up,
its boundary deleted, and the ranks on either side refreshed, until no merge is
left.  All new words of a batch of texts go through these steps together, as the
rows of one table.  Words repeat, so a worker remembers their ids, up to a bound
on their characters.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.common import prepare, type_of
from skylag.llm.encoding import LETTERS, SINGLE_SPACE, SPACES_IN_A_ROW

MEMORY_CHARS = 12_000_000
# Bytes; beyond this length, rows of ranks cost more than keeping a queue of them.
SHORT_WORD = 64
# Parts in one table of words.
TABLE_PARTS = 1 << 20
NO_MERGE = np.iinfo(np.int32).max
# ASCII marks but for the apostrophe, which some endings begin with.
MARKS = re.escape("!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")
# Of these characters, each run of one kind is a word, with a space ahead of it, and so is a single line break.
PLAIN = re.compile(rf" ?[{LETTERS}0-9{MARKS}]+(?:\n[{LETTERS}0-9{MARKS}]+)*")
WORDS = re.compile(rf" ?[{LETTERS}]+| ?[0-9]+| ?[{MARKS}]+|\n")


def byte_letters() -> dict[str, int]:
    """The visible character that stands for each byte: itself where it is visible, else the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Encodes and decodes with a byte-level tokenizer, given by its JSON definition."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        content = json.loads(definition)
        if content["normalizer"] or content["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("the tokenizer must work on bytes and leave texts as they are")
        self.split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        vocabulary = content["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in content["added_tokens"]}
        # Longer ones first, as they win where several start at one place.
        names = sorted(self.added, key=len, reverse=True)
        self.marks = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

        letters = byte_letters()
        self.bytes = np.array([vocabulary[c] for c in sorted(letters, key=letters.get)], np.int64)
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in content["model"]["merges"]]
        merges = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], np.int64).reshape(-1, 3)
        self.merged = merges[:, 2]
        pairs = merges[:, 0] << 32 | merges[:, 1]
        self.ranks = np.argsort(pairs, kind="stable").astype(np.int32)
        self.pairs = pairs[self.ranks]

        names = {i: t for t, i in (vocabulary | self.added).items()}
        self.spelled = np.full(max(names) + 1, b"", object)
        for i, name in names.items():
            known = all(c in letters for c in name)
            self.spelled[i] = bytes(letters[c] for c in name) if known else name.encode()
        self._forget()

    def _forget(self) -> None:
        # Ids of words, and of the stretches between spaces: the same words come back with ever other marks.
        self.words: dict[str, bytes] = {}
        self.stretches: dict[str, dict[str, bytes]] = {"": {}, " ": {}}
        self.chars = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of two parts, or ``NO_MERGE``; a part below zero is none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.ranks[at], NO_MERGE)

    def _merge_table(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word after all merges, smallest rank and then leftmost first."""
        sizes = np.array([len(w) for w in words])
        parts = np.full((len(words), sizes.max()), -1, np.int64)
        parts[np.arange(parts.shape[1]) < sizes[:, None]] = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        rows, found = np.arange(len(words)), [b""] * len(words)
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), int)
            least = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_MERGE)
            done = least == NO_MERGE
            ended = parts[done]
            ids, stops = ended[ended >= 0].astype("<u4").tobytes(), np.cumsum((ended >= 0).sum(1)) * 4
            for row, start, stop in zip(rows[done].tolist(), [0, *stops.tolist()], stops.tolist()):
                found[row] = ids[start:stop]
            rows, parts, ranks, at, least = (x[~done] for x in (rows, parts, ranks, at, least))
            if not len(rows):
                break
            # The boundary goes: every row loses one part and one rank.
            each, place = np.arange(len(rows)), at[:, None]
            parts = parts[np.arange(parts.shape[1]) != place + 1].reshape(len(rows), -1)
            ranks = ranks[np.arange(ranks.shape[1]) != place].reshape(len(rows), -1)
            parts[each, at] = self.merged[least]
            for side in (at - 1, at):
                near = (side >= 0) & (side < ranks.shape[1])
                row, k = each[near], side[near]
                ranks[row, k] = self._rank(parts[row, k], parts[row, k + 1])
        return found

    def _merge_long(self, word: bytes) -> bytes:
        """The same for a long word: a queue finds the smallest rank, links lead from part to part."""
        n = len(word)
        parts = self.bytes[np.frombuffer(word, np.uint8)]
        ranks = [*self._rank(parts[:-1], parts[1:]).tolist(), NO_MERGE]
        parts, after, before = parts.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        known = self._rank_of_pair
        queue = [(r, i) for i, r in enumerate(ranks) if r != NO_MERGE]
        heapify(queue)
        while queue:
            least, i = heappop(queue)
            if ranks[i] != least:
                continue
            gone = after[i]
            parts[i], after[i], ranks[gone] = int(self.merged[least]), after[gone], NO_MERGE
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0:
                    ranks[k] = known(parts[k], parts[after[k]]) if after[k] < n else NO_MERGE
                    if ranks[k] != NO_MERGE:
                        heappush(queue, (ranks[k], k))
        kept, at = [], 0
        while at < n:
            kept.append(parts[at])
            at = after[at]
        return np.array(kept, "<u4").tobytes()

    @cached_property
    def _rank_of_pair(self):
        ranks = dict(zip(self.pairs.tolist(), self.ranks.tolist()))
        return lambda left, right: ranks.get(left << 32 | right, NO_MERGE)

    def merge(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of every word, in tables of words that are about as long."""
        spelled = sorted(((word.encode(), word) for word in words), key=lambda pair: len(pair[0]))
        found, at = {}, 0
        while at < len(spelled) and len(spelled[at][0]) <= SHORT_WORD:
            size = len(spelled[at][0]) * 5 // 4 + 1
            table = [pair for pair in spelled[at:at + TABLE_PARTS // size] if len(pair[0]) <= min(size, SHORT_WORD)]
            found.update(zip([word for _, word in table], self._merge_table([word for word, _ in table])))
            at += len(table)
        return found | {word: self._merge_long(letters) for letters, word in spelled[at:]}

    def _learn(self, lead: str, new: set[str]) -> None:
        """Remember the ids of stretches, each with ``lead`` ahead of it."""
        cut = {}
        for stretch in new:
            text = lead + stretch
            cut[stretch] = WORDS.findall(text) if PLAIN.fullmatch(text) else [text[a:b] for _, (a, b) in self.split(text)]
        words = {word for found in cut.values() for word in found} - self.words.keys()
        self.words |= self.merge(words)
        self.stretches[lead] |= {stretch: b"".join(map(self.words.__getitem__, found)) for stretch, found in cut.items()}
        self.chars += sum(map(len, words)) + sum(map(len, new))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers; added tokens' strings give their one id.

        A space before a visible character starts a new word in any case.
        """
        if self.chars > MEMORY_CHARS:
            self._forget()
        # Every other part is an added token.
        parts = [self.marks.split(text) if self.marks else [text] for text in texts]
        plain = [[SINGLE_SPACE.split(part) if SPACES_IN_A_ROW.search(part) else part.split(" ") for part in found[::2]] for found in parts]
        heads, others = self.stretches[""], self.stretches[" "]
        self._learn("", {part[0] for found in plain for part in found} - heads.keys())
        self._learn(" ", set().union(*(part[1:] for found in plain for part in found)) - others.keys())
        encoded = []
        for marks, found in zip(parts, plain):
            ids = []
            for mark, (head, *rest) in zip([None, *marks[1::2]], found):
                ids += [] if mark is None else [np.uint32(self.added[mark]).tobytes()]
                ids.append(heads[head])
                ids += map(others.__getitem__, rest)
            encoded.append(b"".join(ids))
        return encoded

    def decode(self, ids: bytes) -> str:
        """The text that ``ids`` spell; ids without a token spell nothing, bytes that are no text give U+FFFD."""
        numbers = np.frombuffer(ids, "<u4")
        return b"".join(self.spelled[numbers[numbers < len(self.spelled)]].tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _shared(definition: str) -> BytePairs:
    """One per worker process, kept between tasks."""
    return BytePairs(definition)


def encode_texts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_tokens, ids`` of every row, whole texts encoded with the tokenizer whose JSON definition is given.

    ``ids`` is binary, little-endian unsigned 32-bit.  A null text is empty and
    has no ids.  Each row is taken by itself: repeated rows and null ids stay,
    other columns are not carried.
    """
    shared = prepare(docs).sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _shared(shared.value)
        for batch in batches:
            found = pairs.encode([text or "" for text in batch.column(1).to_pylist()])
            counts = pa.array([len(x) // 4 for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, pa.array(found, pa.binary())], ["id", "n_tokens", "ids"])

    slim = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return slim.mapInArrow(encode, f"id {type_of(slim, 'id')}, n_tokens long, ids binary").withColumnRenamed("id", id_column)


def decode_texts(encoded: DataFrame, tokenizer: str, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with the text that its ids spell as column ``text``; null ids give a null text."""
    shared = prepare(encoded).sparkContext.broadcast(tokenizer)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _shared(shared.value)
        for ids in batches:
            yield pa.array([None if x is None else pairs.decode(x) for x in ids.to_pylist()], pa.string())

    return encoded.withColumn("text", decode(F.col(ids_column)))
