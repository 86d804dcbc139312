import os

import pytest

from skylag.llm.encoding import read_definition


@pytest.fixture(scope="session")
def byte_tokenizer():
    return read_definition(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer():
    return read_definition(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty, blank, long, repeated and with a clashing column name."""
    texts = [None, "", " ", "\n\n a  b\t c \n", "It's “odd”, isn't it? <|endoftext|> 日本語 👍🏽 x́", "word, word. " * 3000, "x" * 5000,
             "one two three four five", "one two three four five", "1234 " * 30, "Été, ÉTÉ... don't stop  now \x1c end "]
    rows = [(i, t, "en", None if i % 3 else "site", 0, "x") for i, t in enumerate(texts)] + [(7, texts[7], "en", "site", 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id string")
