"""Byte-pair encoding against the tokenizer's own library, and back."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from skylag.llm.byte_pairs import SHORT_WORD, BytePairs, decode_texts, encode_texts


@pytest.fixture(scope="module")
def pairs(byte_tokenizer):
    return BytePairs(byte_tokenizer)


def ids(found):
    return np.frombuffer(found, "<u4").tolist()


def test_ids_are_those_of_the_library(pairs, byte_tokenizer):
    whole = Tokenizer.from_str(byte_tokenizer)
    rng = random.Random(4)
    letters = [*map(chr, range(0x600)), *map(chr, range(0x2000, 0x2070)), *"日本語👍🏽\U0010ffff՘࢏", "<|endoftext|>", "  ", "\n\n"]
    texts = ["".join(rng.choice(letters) if rng.random() < 0.5 else rng.choice("aeinrst' \n1<|,.") for _ in range(rng.randint(0, 30)))
             for _ in range(5000)]
    for text, found in zip(texts, pairs.encode(texts), strict=True):
        assert ids(found) == whole.encode(text, add_special_tokens=False).ids, repr(text)
        assert pairs.decode(found) == text == whole.decode(ids(found), skip_special_tokens=False)


def test_long_words_merge_as_short_ones_do(pairs, byte_tokenizer, monkeypatch):
    rng = random.Random(5)
    words = ["".join(rng.choices(letters, k=k)) for letters in ("ab", "x", "aeinrst", "éö日") for k in (1, 2, 30, SHORT_WORD, SHORT_WORD + 1)]
    found = pairs.merge(words)
    monkeypatch.setattr("skylag.llm.byte_pairs.SHORT_WORD", 0)
    assert found == pairs.merge(words)
    word = "".join(rng.choices("aeinrst", k=100_000))
    assert ids(pairs.encode([word])[0]) == Tokenizer.from_str(byte_tokenizer).encode(word, add_special_tokens=False).ids


def test_bytes_that_are_no_text_and_unknown_ids(pairs, byte_tokenizer):
    odd = np.array([1, 255, 200, 60_000, 50256], "<u4")
    assert pairs.decode(odd.tobytes()) == Tokenizer.from_str(byte_tokenizer).decode(odd.tolist(), skip_special_tokens=False)


def test_tables_go_there_and_back(odd_docs, byte_tokenizer):
    there = encode_texts(odd_docs, byte_tokenizer)
    got = sorted((r.doc_id, r.text) for r in decode_texts(there, byte_tokenizer).collect())
    assert got == sorted((r.doc_id, r.text or "") for r in odd_docs.collect())
    assert all(r.n_tokens == len(r.ids) // 4 for r in there.collect())
    assert decode_texts(encode_texts(odd_docs.limit(0), byte_tokenizer), byte_tokenizer).count() == 0


def test_memory_is_bounded_and_other_tokenizers_are_refused(byte_tokenizer, word_tokenizer, monkeypatch):
    monkeypatch.setattr("skylag.llm.byte_pairs.MEMORY_CHARS", 50)
    small = BytePairs(byte_tokenizer)
    texts = [f"some words number {i}" for i in range(50)]
    assert [small.decode(small.encode([t])[0]) for t in texts] == texts and small.chars < 100
    assert small.encode([]) == []
    with pytest.raises(ValueError, match="bytes"):
        BytePairs(word_tokenizer)
