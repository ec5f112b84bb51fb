"""The document operators against brute force, round trips and empty tables."""

import math
import random
import re
import zlib
from collections import Counter
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlife.llm import language_model, mixing, ngram_join, packing, quality_rules, token_files, topics
from fleetlife.llm.common import stretch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return (text or "").encode().lower().split()


def ids_of(tokenizer, texts, end):
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(tokenizer).encode
    return [np.array([*encode(t or "", add_special_tokens=False).ids, end], "<u4") for t in texts]


def test_statistics_match_brute_force(docs, texts):
    got = {r["doc_id"]: tuple(r)[1:6] for r in quality_rules.judge(docs, []).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert got[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_rules_find_what_sets_bad_documents_apart(spark):
    rng = np.random.default_rng(1)
    good = [" ".join(f"w{x}" for x in rng.integers(0, 999, 80)) for _ in range(90)]
    bad = [t.replace(" ", "### ") for t in good[:30]] + [t.upper() for t in good[30:60]]
    docs = spark.createDataFrame(list(enumerate([*good, *bad])), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 90).cast("int").alias("quality")).where("doc_id % 2 = 0")
    rules = quality_rules.learn_rules(docs, labels)
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(docs, rules).collect()}
    assert all(kept[i] == (i < 90) for i in kept)
    assert {r["doc_id"] for r in quality_rules.keep_good(docs, rules).collect()} == set(range(90))
    assert quality_rules.learn_rules(docs, labels.where("quality = 1")) == []


def brute_groups(texts, percent=75):
    sets = []
    for text in texts:
        w = lower(text)
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [len(s) for s in sets], label


def test_near_duplicates_match_brute_force(docs, texts):
    sizes, groups = brute_groups(texts)
    rows = ngram_join.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 1
    assert all((r["n_shingles"], r["component_id"]) == (sizes[r["doc_id"]], groups[r["doc_id"]]) for r in rows)


def test_near_duplicates_of_one_large_family(spark, monkeypatch):
    """Many versions of one text, few of which resemble each other directly; frequent shingles; split groups."""
    monkeypatch.setattr(ngram_join, "PART", 40)
    rng = np.random.default_rng(2)
    base = [f"w{i}" for i in range(90)]
    texts = []
    for _ in range(150):
        words = list(base)
        for _ in range(rng.integers(0, 7)):
            words[rng.integers(0, 90)] = f"x{rng.integers(0, 9999)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    _, groups = brute_groups(texts)
    assert {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicates(docs).collect()} == dict(enumerate(groups))


def test_token_files_round_trip(spark, docs, texts, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 3000)
    token_files.write_tokens(docs, f"{tmp_path}/files", tokenizer, end=1)
    rows = sorted(token_files.read_tokens(spark, f"{tmp_path}/files").collect(), key=lambda r: r["start"])
    want = ids_of(tokenizer, texts, 1)
    assert [r["doc_id"] for r in rows] == [0, *range(len(texts))]
    at = 0
    for r in rows:
        own = want[r["doc_id"]]
        assert (r["start"], r["n_tokens"], bytes(r["ids"]), r["ids_crc32"]) == (at, len(own), own.tobytes(), zlib.crc32(own.tobytes()))
        at += len(own)


@pytest.mark.parametrize("counts, longest", [([5, 0, 1, 1, 9, 2], 3), ([0, 4], 5), ([0, 0], 5), ([1 << k for k in range(12)], 6)])
def test_codes_are_prefix_free_and_short(counts, longest):
    lengths = token_files.code_lengths(np.array(counts), longest)
    used = np.array(counts) > 0
    assert (lengths[used] >= 1).all() and (lengths[~used] == 0).all() and lengths.max() <= longest
    assert sum(2.0 ** -int(n) for n in lengths[used]) <= 1
    ids = np.repeat(np.arange(len(counts)), np.minimum(counts, 700))
    np.random.default_rng(0).shuffle(ids)
    bits, offsets = token_files.encode(ids, lengths, token_files.canonical_codes(lengths))
    if len(ids):
        assert (token_files.decode(bits, offsets, len(ids), token_files.decode_table(lengths)) == ids).all()


def test_packing_places_every_piece_once(docs, texts, tokenizer):
    want = ids_of(tokenizer, texts, 0)
    rows = packing.pack(packing.token_pieces(docs, tokenizer)).toPandas()
    assert rows["length"].sum() == sum(map(len, want)) + len(want[0])
    for r in rows.itertuples():
        assert r.ids_crc32 == zlib.crc32(want[r.doc_id][r.start:r.start + r.length].tobytes())
        assert r.start == r.piece * packing.LENGTH
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= packing.LENGTH
    assert rows["sequence_id"].nunique() <= math.ceil(rows["length"].sum() / packing.LENGTH) + 1


def test_bin_completion_beats_best_fit():
    lengths = np.array([6, 5, 4, 3, 3, 3])  # best fit needs three of 12: 6+5, 4+3+3, 3
    assert len(packing.best_fit(lengths, 12)) == 3
    bins = packing.bin_completion(lengths, 12)
    assert len(bins) == 2 and sorted(i for b in bins for i in b) == list(range(6))
    assert all(lengths[b].sum() <= 12 for b in bins)
    assert packing.bin_completion(np.ones(3000, np.int64), 2048)  # very many tiny pieces


def test_bin_completion_improves_large_groups():
    lengths = np.repeat([1024, 854, 682, 512], [8000, 8000, 8000, 24_000])
    assert len(packing.best_fit(lengths, 2048)) > 16_000
    bins = packing.bin_completion(lengths, 2048)
    assert len(bins) == 16_000 and max(lengths[b].sum() for b in bins) <= 2048
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))


def test_bin_completion_is_as_good_in_large_groups():
    def excess(n: int) -> float:
        """Share of sequences beyond the ``n`` that triples of equal sum fill exactly."""
        rng = np.random.default_rng(1)
        a, b = rng.integers(300, 1000, (2, n))
        return len(packing.bin_completion(np.concatenate((a, b, 2048 - a - b)), 2048)) / n - 1
    assert excess(16_000) <= excess(500) + 0.002


def test_mix_meets_its_targets(spark):
    rows = [(a, b, c, float(10 + 7 * i)) for i, (a, b, c) in enumerate((a, b, c) for a in ("x", "y", None) for b in ("en", "de") for c in ("p", "q"))]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens double")
    targets = {axis: mixing.flattened(cells, axis, 0.5) for axis in mixing.AXES}
    mixed = mixing.rake(cells, targets, tolerance=1e-6).toPandas()
    mixed["now"] = mixed["tokens"] * mixed["weight"]
    for axis in mixing.AXES:
        want = targets[axis].toPandas().set_index(axis)["target"]
        now = mixed.groupby(axis, dropna=False)["now"].sum()
        assert np.allclose(sorted(now), sorted(want / want.sum()), atol=1e-4)


def test_topics_follow_from_the_words(spark, tokenizer):
    rng = random.Random(6)
    # Made-up texts: each language has words that all texts share, and two subjects with words of their own.
    rows = [(i, " ".join(rng.choices([f"{lang}{k}" for k in range(9)], k=60) + rng.choices([f"{lang}{subject}{k}" for k in range(5)], k=60)), lang, subject)
            for i, (lang, subject) in enumerate((a, b) for a in ("en", "de") for b in ("tide", "loom") for _ in range(25))]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, subject string")
    found = topics.with_topics(topics.measure(df, tokenizer), 4).select("lang", "subject", "_topic").distinct().toPandas()
    assert all(own["subject"].nunique() == 1 for _, own in found.groupby(["lang", "_topic"]))


def test_drawn_documents_keep_their_columns(docs, texts, tokenizer):
    drawn = mixing.draw_mix(docs, tokenizer, keep=0.5)
    sizes = {r[0]: r[1] for r in drawn.select("doc_id", "_mix.tokens").collect()}
    assert sizes == {i: max(1, len(ids) - 1) for i, ids in enumerate(ids_of(tokenizer, texts, 0))}
    assert drawn.drop("_mix").columns == docs.columns and drawn.count() == docs.count()
    share = drawn.select(F.col("_mix.tokens").alias("n"), "_mix.probability").agg(F.sum(F.col("n") * F.col("probability")) / F.sum("n")).first()[0]
    assert abs(share - 0.5) < 0.01
    again = mixing.draw_mix(docs.repartition(7), tokenizer, keep=0.5)
    assert {r[0] for r in drawn.where("_mix.kept").select("doc_id").collect()} == {r[0] for r in again.where("_mix.kept").select("doc_id").collect()}


def test_language_model_is_a_distribution_and_beats_frequencies(spark, docs, texts):
    aside = language_model.held_out(F.col("doc_id"))
    train = docs.where(~aside)
    model = language_model.train(train)
    assert abs(model.words.agg(F.sum("probability")).first()[0] + model.unknown - 1) < 1e-6
    seen = Counter(w for r in train.collect() for w in [*lower(r["text"]), b""])
    n, v = sum(seen.values()), len(seen)
    rows = language_model.score(docs, model).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = [*lower(texts[r["doc_id"]]), b""]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in seen for w in words), n)
        assert math.isclose(r["base_score"], sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words), rel_tol=1e-9)
    held = [r for r in rows if zlib.crc32(str(r["doc_id"]).encode()) % 10 == 0]
    assert held and sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_language_model_hears_the_order_of_words(spark):
    rng = np.random.default_rng(3)
    chain = [f"w{i}" for i in range(30)]
    texts = [" ".join((chain * 3)[k:k + 40]) for k in rng.integers(0, 30, 60)]
    shuffled = " ".join(rng.permutation(texts[0].split()))
    train = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.train(train)
    asked = spark.createDataFrame([(0, texts[0]), (1, shuffled)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language_model.score(asked, model).collect()}
    assert math.isclose(got[0]["base_score"], got[1]["base_score"]) and got[0]["score"] > got[1]["score"] + 20
    # After any word, all words and the unknown one add up to 1.
    p = {r["word"].decode(): r for r in model.words.collect()}
    pairs = {key: above for r in model.pairs.collect()
             for key, above in zip(language_model.unpack_keys(r["keys"], model.parts, r["part"]).tolist(), stretch(r["above"], np.float32).tolist())}
    key = lambda a, b: int(language_model.pair_keys(*(np.array([p[x]["key"]]).view(np.uint64) for x in (a, b)), model.bits)[0])
    total = sum(pairs.get(key("w5", w), 0) / (model.strength + p["w5"]["n"]) + p["w5"]["rest"] * p[w]["probability"] for w in p)
    assert math.isclose(total + p["w5"]["rest"] * model.unknown, 1, rel_tol=1e-6)


def test_empty_tables_give_no_rows(spark, docs, tokenizer, tmp_path):
    none = docs.limit(0)
    token_files.write_tokens(none, f"{tmp_path}/none", tokenizer)
    results = [quality_rules.judge(none, []), ngram_join.near_duplicates(none), packing.pack(packing.token_pieces(none, tokenizer)),
               mixing.draw_mix(none, tokenizer), token_files.read_tokens(spark, f"{tmp_path}/none"), language_model.score(none, language_model.train(none))]
    assert [r.count() for r in results] == [0] * 6


def test_shingles_leave_their_task_in_small_batches():
    docs = MagicMock()
    docs.sparkSession.conf.get.return_value = "4"
    ngram_join.shared_shingles(docs)
    deal = docs.select.return_value.mapInArrow.call_args[0][0]
    texts = [" ".join(map(str, range(i, i + 50_000))) for i in range(0, 1_000_000, 50_000)]
    sent = [b.nbytes for b in deal([pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])])]
    assert max(sent) < 3 << 20 and sum(sent) > 900_000 * 6
