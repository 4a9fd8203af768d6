import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, extra int"


@pytest.fixture()
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with a column that no operator knows."""
    def make(rows):
        return spark.createDataFrame([(d, t, "en", 7) for d, t in rows], DOCUMENTS)
    return make


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts that are easy to get wrong."""
    return [None, "", " ", "\n\n", "a", "one two  three\t\tfour \n five ", "x" * 3000, "the " * 2000,
            "It's   we'll  DON'T\n\n\nstop", "é ü ß 漢字 かな 😀😀 \U0001f468‍\U0001f469", "!\x1c\x1d a\x1f b\x85c d e",
            "<|endoftext|> mid<|endoftext|>dle <|endoftext|>", "12345 67890 1,234.50 $$$ ***", "tail   ",
            "  lead", "a\r\nb\r\n\r\nc", "word" + " " * 500 + "word"]
