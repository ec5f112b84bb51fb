"""Word-wise encoding gives the tokenizer's own ids, whatever the text."""

import random

import pytest

from fleetlife.llm import ngram_join, tokens
from fleetlife.llm.tokens import WordCounter, WordEncoder


def test_random_texts_encode_like_the_tokenizer(tokenizer):
    encoder = WordEncoder(tokenizer)
    rng = random.Random(6)
    letters = [*"aJzİıßΣσǰéÉŁ中ñ", "J̌", "é", "̇", "ͅ", *"  \n\t.,!?%#'12", "<|endoftext|>", " ", " ", "ﬁ", "🎉", "ALİ!"]
    pools = [letters, [chr(c) for c in [*range(33, 0x250), *range(0x300, 0x370), *range(0x370, 0x600)] if chr(c).isprintable()] + [" ", ".", "!"]]
    for k in range(30_000):
        text = "".join(rng.choices(pools[k % 2], k=rng.randint(1, 8)))
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)
    for text in ("ALİ!", "J̌", "J̌!"):
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_counts_are_the_numbers_of_ids(tokenizer, texts):
    encoder, counter = WordEncoder(tokenizer), WordCounter(tokenizer)
    for text in [*texts, "ALİ!", "J̌!", "Łódź, żółć..."]:
        assert counter.count((text or "").encode()) == len(encoder.encode(text))
    assert all(isinstance(n, int) for n in counter.values())


@pytest.mark.parametrize("step", [ngram_join.shingle_table, ngram_join.shared_shingles])
def test_near_duplicates_free_the_encoders_of_earlier_steps(spark, monkeypatch, step):
    class Task:
        """Runs a step's first function as a worker does that has encoded texts before."""
        sparkSession = spark

        def select(self, *_):
            return self

        def mapInArrow(self, work, _):
            list(work(iter(())))
            return spark.createDataFrame([], "part int")
    monkeypatch.setattr(tokens, "_ENCODERS", {"before": "words"})
    step(Task())
    assert not tokens._ENCODERS
