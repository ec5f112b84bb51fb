"""Fingerprints of neighbouring documents against a plain loop over all of them."""

import hashlib
import random

import numpy as np

from fleetlife.llm.fingerprints import BUCKETS, REACH, beside_next, digest


def plain_digest(text):
    raw = text.encode()
    data = raw + bytes(REACH[-1])
    counts = [0] * BUCKETS
    for i in range(len(raw)):
        key = data[i] | data[i + REACH[1]] << 8 | data[i + REACH[2]] << 16
        counts[(key * 2654435769 % 2**32) >> 24] += 1
    cuts = [sorted(counts)[BUCKETS * q // 4 - 1] for q in (1, 2, 3)]
    bits = "".join(f"{sum(c > cut for cut in cuts):02b}" for c in counts)
    return f"{round(8 * np.log2(1 + len(raw))):02x}{int(bits, 2):0{BUCKETS // 2}x}"


def test_digest_counts_all_triplets():
    rng = random.Random(1)
    for text in ["", "a", "yes", "é" * 40, "".join(rng.choices("abcdefg hij", k=3000)), "ab " * 70_000]:
        assert digest(text) == plain_digest(text)
    assert digest(None) == digest("")


def test_neighbours_across_ranges_and_an_outlying_id(spark):
    rng = random.Random(2)
    rows = [(i * 3, "".join(rng.choices("abcdé ", k=rng.randint(0, 60)))) for i in range(200)] + [(10**15, None), (-5, "last one")]
    docs = spark.createDataFrame([(*r, 1) for r in rows] + [(None, "no id", 1)], "doc_id long, text string, part int")
    join = lambda a, b: a + "|" + b
    got = {r.doc_id: r for r in beside_next(docs, join).collect()}
    order = sorted(rows, reverse=True)
    assert len(got) == len(rows)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        made = join(text, following)
        assert tuple(got[i]) == (i, len(text), digest(text), hashlib.sha256(made.encode()).hexdigest(), digest(made), digest(following))


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert [r.next_fingerprint for r in beside_next(one, max).collect()] == [digest("abc")]
    assert beside_next(one.limit(0), max).count() == 0
