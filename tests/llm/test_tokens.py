"""Encoding, token files, section counts and packing against the tokenizer's own encoding of whole texts."""

import json
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skylag.llm.encoding import WordEncoder
from skylag.llm.packing import Limits, Packer, pack_documents
from skylag.llm.token_counts import count_section_tokens
from skylag.llm.token_files import Code, code_lengths, read_token_files, write_token_files


def whole(definition, texts):
    tokenizer = Tokenizer.from_str(definition)
    return tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)


@pytest.mark.parametrize("name", ["byte_tokenizer", "word_tokenizer"])
def test_words_encode_as_whole_texts_do(request, odd_docs, name):
    definition = request.getfixturevalue(name)
    texts = [r.text or "" for r in odd_docs.collect()]
    expected = whole(definition, texts)
    assert [x.tolist() for x in WordEncoder(definition).encode(texts)] == [e.ids for e in expected]
    spans = WordEncoder(definition, spans=True).encode(texts)
    assert [[tuple(s) for s in x.tolist()] for x in spans] == [e.offsets for e in expected]


def test_code_lengths_are_limited_complete_and_best():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    free = code_lengths(counts, 16)
    assert (counts * free).sum() == sum([2, 4, 7, 12, 20, 33, 54, 88, 143])  # the sums of a Huffman tree's inner nodes
    tight = code_lengths(counts, 4)
    assert tight.max() == 4 and (2.0 ** -tight).sum() == 1 and (counts * tight).sum() >= (counts * free).sum()
    assert code_lengths(np.array([7])).tolist() == [1]


def test_blocks_decode_in_any_company():
    rng = np.random.default_rng(1)
    documents = [np.minimum(rng.geometric(0.01, n), 900) for n in (1, 255, 256, 257, 5000)]
    ids, counts = np.unique(np.concatenate(documents), return_counts=True)
    code = Code(ids, code_lengths(counts))
    blocks = [(*b, len(d)) for b, d in zip(code.encode(documents), documents, strict=True)]
    for chosen in ([0, 1, 2, 3, 4], [4, 1], [3]):
        for i, back in zip(chosen, code.decode([blocks[i] for i in chosen]), strict=True):
            assert back.tolist() == documents[i].tolist()


def test_token_files_hold_every_id_in_order(spark, odd_docs, byte_tokenizer, tmp_path):
    write_token_files(odd_docs, byte_tokenizer, 0, str(tmp_path / "files"))
    rows = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    texts = sorted((r.doc_id, r.text or "") for r in odd_docs.collect())
    at = 0
    for row, (doc_id, _), e in zip(rows, texts, whole(byte_tokenizer, [t for _, t in texts]), strict=True):
        assert (row.id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, at, [*e.ids, 0])
        at += row.n_tokens


def test_ids_of_a_large_vocabulary_survive(spark, byte_tokenizer, tmp_path):
    # Made-up names of two letters for ids above 65,535.
    large = json.loads(byte_tokenizer)
    names = [chr(0x4E00 + i // 500) + chr(0x5E00 + i % 500) for i in range(150_000)]
    first = max(large["model"]["vocab"].values()) + 1
    large["added_tokens"] += [{"id": first + i, "content": n, "single_word": False, "lstrip": False, "rstrip": False,
                               "normalized": False, "special": True} for i, n in enumerate(names[::1000])]
    large["model"]["vocab"] |= {n: first + i for i, n in enumerate(names)}
    definition = json.dumps(large)
    texts = ["plain words", names[0] + names[149_000], names[70_000] * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    write_token_files(docs, definition, 0, str(tmp_path / "files"))
    got = {r.id: np.frombuffer(r.ids, "<u4").tolist() for r in read_token_files(spark, str(tmp_path / "files")).collect()}
    assert got == {i: [*e.ids, 0] for i, e in enumerate(whole(definition, texts))}
    assert max(got[1]) > 150_000


def test_codes_of_very_many_ids():
    ids = np.arange(0, 200_000, 2)
    code = Code(ids, code_lengths(np.ones(len(ids), np.int64), 18))
    document = np.random.default_rng(3).choice(ids, 3000).astype(np.uint32)
    (bits, offsets), = code.encode([document])
    assert code.decode([(bits, offsets, len(document))])[0].tolist() == document.tolist()


def test_prompts_bear_no_loss(spark, byte_tokenizer):
    # Made-up instructions: a prompt of four words and an answer of eight.
    rows = [(i, "say it once more " + "yes " * 8, "say it once more") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt string").coalesce(1)
    pieces = pack_documents(docs, byte_tokenizer, 0, Limits(tokens=64, loss_tokens=20), prompt_column="prompt").collect()
    for sequence in {p.sequence_id for p in pieces}:
        own = [p for p in pieces if p.sequence_id == sequence]
        assert sum(p.length for p in own) <= 64
        assert sum(max(0, p.start + p.length - max(p.start, 4)) for p in own) <= 20
    assert sum(p.length for p in pieces) == sum(len(p.ids) // 4 for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)


def test_empty_tables(spark, odd_docs, byte_tokenizer):
    none = odd_docs.limit(0)
    assert pack_documents(none, byte_tokenizer, 0).count() == count_section_tokens(none, byte_tokenizer).count() == 0


def test_section_counts_add_up(odd_docs, byte_tokenizer):
    counts = {r.doc_id: r.n for r in count_section_tokens(odd_docs, byte_tokenizer).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    rows = odd_docs.collect()
    expected = {}
    for row, e in zip(rows, whole(byte_tokenizer, [r.text for r in rows]), strict=True):
        expected[row.doc_id] = expected.get(row.doc_id, 0) + len(e.ids)
    assert counts == expected


def test_every_id_is_packed_once(odd_docs, word_tokenizer):
    pieces = pack_documents(odd_docs.where("doc_id != 7"), word_tokenizer, 2).collect()
    rows = odd_docs.where("doc_id != 7").collect()
    ids = {r.doc_id: np.array([*e.ids, 2], "<u4") for r, e in zip(rows, whole(word_tokenizer, [r.text for r in rows]), strict=True)}
    for doc_id, expected in ids.items():
        own = sorted((p.start, p.length, p.ids_crc32) for p in pieces if p.doc_id == doc_id)
        assert own[0][0] == 0 and sum(p[1] for p in own) == len(expected)
        assert all(zlib.crc32(expected[s:s + n].tobytes()) == crc for s, n, crc in own)


def test_all_three_limits_hold():
    rng = np.random.default_rng(2)
    limits = Limits(tokens=256, segments=8, loss_tokens=100)
    packer = Packer(limits, reserve=0)
    tokens = rng.integers(1, 400, 300)
    prompt = np.minimum(tokens, rng.integers(0, 300, 300))
    packer.add(list(range(300)), tokens, prompt)
    sequences = {}
    for key, start, n, sequence, offset in packer.pack(last=True):
        assert offset == sum(p[2] for p in sequences.setdefault(sequence, []))
        sequences[sequence].append((key, start, n))
    seen = np.zeros(300, int)
    for pieces in sequences.values():
        assert sum(n for _, _, n in pieces) <= 256 and len(pieces) <= 8
        assert sum(max(0, s + n - max(s, prompt[k])) for k, s, n in pieces) <= 100
        for key, _, n in pieces:
            seen[key] += n
    assert seen.tolist() == tokens.tolist()
