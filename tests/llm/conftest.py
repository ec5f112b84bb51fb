import os
import random

import pytest

from fleetlife.llm.common import ship_library


@pytest.fixture(scope="session", autouse=True)
def library(spark):
    ship_library(spark)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: prose of a small vocabulary, copies, near copies and odd ones."""
    rng = random.Random(4)
    words = [f"w{i}é" if i % 7 == 0 else f"word{i}" for i in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(60, 160))) + "." for _ in range(30)]
    near = []
    for text in prose[:12]:
        edited = text.split()
        for _ in range(rng.randint(1, 4)):
            edited[rng.randrange(len(edited))] = "changed"
        near.append(" ".join(edited))
    odd = [None, "", " \t\n", "one", "One", "a b c d", "A  b\nc d", "same " * 300, "   x", " ".join(rng.choices(words, k=20_000)),
           "It's <|endoftext|> <|ENDOFTEXT|> don't 'S é İ ΣΣ 12.5 中文"]
    return [*prose, *prose[:5], *near, *odd]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """One row per text, the first one twice, with columns named like the operators' own."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", 0, 0, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string, part int, node long, n_words long")
