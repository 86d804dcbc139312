"""Token ids and token spans of whole texts, with each distinct word encoded once.

The supported tokenizers never merge across a space between two visible
characters, so a text's tokens are those of its space-separated words, each
word but the first taken with its leading space.  Words repeat, so a worker
remembers the tokens of those it has seen, up to a bound on their characters.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np

MEMORY_CHARS = 24_000_000
SPACES_IN_A_ROW = re.compile(r"\s\s")
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Letters in every Unicode version in use; not U+0130, whose lower case has a combining dot.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
WORD = re.compile(f"[{LETTERS}]+")
# Of these characters, every run of letters or of marks and every single line break is encoded on its own.
PLAIN = re.compile(rf"[{LETTERS}!#$%&*,.\n]+")
RUN = re.compile(rf"[{LETTERS}]+|[!#$%&*,.]+|\n")


def read_definition(folder: str | None, name: str) -> str:
    """The JSON definition of tokenizer file ``name``; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def largest_id(definition: str) -> int:
    """The largest id that the tokenizer may give."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values())


class _Memory(dict):
    """Tokens of the words met so far, each taken with ``lead`` before it; a new word is encoded when it is looked up."""

    def __init__(self, encode: Callable[[str, str], bytes], lead: str):
        self.encode, self.lead, self.chars = encode, lead, 0

    def __missing__(self, word: str) -> bytes:
        found = self.encode(word, self.lead)
        # Two words around a line break hardly ever meet again.
        if "\n" not in word:
            self[word] = found
            self.chars += len(word)
        return found


class WordEncoder:
    """Encodes texts to ids (``spans=False``) or to character spans of tokens (``spans=True``)."""

    def __init__(self, definition: str, spans: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.spans = spans
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.lower = normal is not None and normal.normalize_str("A") == "a"
        self.leads = {"": "", " ": split.pre_tokenize_str(" a")[0][0][:-1]}
        self.spelling = {ord(c): split.pre_tokenize_str(c)[0][0] for c in map(chr, range(0x250)) if WORD.match(c)}
        self.line_break = self._encode("\n")
        self._forget()

    def _forget(self) -> None:
        self.heads, self.words = _Memory(self._new_word, ""), _Memory(self._new_word, " ")

    def _new_word(self, word: str, lead: str) -> bytes:
        if WORD.fullmatch(word):
            return self._encode(lead + word) if self.spans else self._letters(word, lead)
        if not PLAIN.fullmatch(word) or "\n\n" in word or word[-1] == "\n":
            return self._encode(lead + word)
        first, *rest = RUN.findall(word)
        if not rest:
            return self._encode(lead + word)
        pieces, at = [(self.words if lead else self.heads)[first]], len(lead) + len(first)
        for run in rest:
            found = self.heads[run] if run != "\n" else self.line_break
            pieces.append((np.frombuffer(found, "<u4") + np.uint32(at)).tobytes() if self.spans else found)
            at += len(run)
        return b"".join(pieces)

    def _letters(self, word: str, lead: str) -> bytes:
        """Ids of a run of letters, asked of the model in the spelling that the steps before it would give."""
        if self.lower:
            word = word.lower()
        if not word.isascii():
            word = word.translate(self.spelling)
        return array("I", [t.id for t in self.model.tokenize(self.leads[lead] + word)]).tobytes()

    def _encode(self, text: str) -> bytes:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return np.array(found.offsets if self.spans else found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Per text its ids, or an (n, 2) array of start and end characters."""
        if self.heads.chars + self.words.chars > MEMORY_CHARS:
            self._forget()
        get = self.words.__getitem__
        out = []
        for text in texts:
            head, *words = SINGLE_SPACE.split(text) if SPACES_IN_A_ROW.search(text) else text.split(" ")
            pieces = [self.heads[head], *map(get, words)]
            found = np.frombuffer(b"".join(pieces), "<u4")
            if self.spans:
                found = found.reshape(-1, 2).astype(np.int64)
                starts = np.cumsum([0, len(head), *(len(w) + 1 for w in words[:-1])])[:len(pieces)]
                found += np.repeat(starts, [len(p) // 8 for p in pieces])[:, None]
            out.append(found)
        return out


@lru_cache(maxsize=2)
def shared_encoder(definition: str, spans: bool = False) -> WordEncoder:
    """One encoder per worker process, kept between tasks."""
    return WordEncoder(definition, spans)
