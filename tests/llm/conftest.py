import os

import pytest

LONG = " ".join(f"word{i % 977}" for i in range(30_000))

# Made-up rows: nulls, empty, very long and repeated texts, repeated and missing ids, an extra column.
ODD = [
    (1, "The quick brown fox, it's here. 42% more!", "a"),
    (1, "The quick brown fox, it's here. 42% more!", "b"),
    (2, None, None),
    (3, "", "c"),
    (4, " \t\n", "d"),
    (5, "İstanbul <|endoftext|> ÀÖ×÷ß ²", "e"),
    (6, LONG, "f"),
    (7, LONG + " and one more", "g"),
    (None, "no id at all", "h"),
    (8, "x", "i"),
]


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id bigint, text string, score string")


@pytest.fixture()
def none(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")
