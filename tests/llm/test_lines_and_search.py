"""Shared lines, ranked search and tokenizer alignment against plain Python."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from fleetlife.llm import alignment, lexical_search, line_dedup


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


# --- lines ------------------------------------------------------------------------

def kept_lines(rows, least, min_chars):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    seen = defaultdict(set)
    for row in set(rows):
        for line in (row[1] or "").split("\n"):
            seen[key(line)].add(row)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < min_chars or len(seen[key(x)]) < least]
        out.append((i, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("least, min_chars", [(3, 1), (2, 0), (3, 4)])
def test_shared_lines_go(spark, least, min_chars):
    rng = random.Random(3)
    common = ["Menu", "  menu\t", "MENU ", "© é", "İ", "", " ", "Terms\r", "a b", "abcd"]
    rows = [(i, "\n".join(rng.choice(common + [f"own {i} {k}" for k in range(4)]) for _ in range(rng.randint(1, 9)))) for i in range(40)]
    rows += rows[:3] + [(None, "menu\nx"), (None, "menu\ny"), (50, None), (51, ""), (52, "\n"), (52, "other text of one id"), (53, "menu\n" * 30_000 + "end")]
    docs = spark.createDataFrame([(*r, 7, "clash") for r in rows], "doc_id long, text string, n_lines int, gone string")
    got = line_dedup.drop_shared_lines(docs, least, min_chars)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.collect()), key=repr) == kept_lines(rows, least, min_chars)


def test_shared_lines_of_an_empty_table(spark):
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# --- search -----------------------------------------------------------------------

def best(docs, items, k):
    terms = lambda text: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
    held = [(i, c) for i, c in ((i, Counter(terms(t))) for i, t in docs) if c]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in df.items()}
    out = []
    for item, text in set(items):
        scores = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("leaf", [1, 3, 256])
def test_ranked_search_is_exact(spark, monkeypatch, leaf):
    rng = random.Random(leaf)
    words = [f"w{i}" for i in range(60)] + ["É", "straße", "中文", "a-b", "x_y"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randint(1, 60)))) for i in range(300)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(60)]  # ties
    docs += [docs[0], (None, docs[1][1]), (2000, None), (2001, ""), (2002, " .,! "), (2003, "w1 W1 " * 50_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 25)))) for i in range(25)]
    items += [items[0], (3, "another text of this id"), (90, None), (91, ""), (92, "nowhere"), (93, "W0 w0 W0")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").coalesce(2)
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int")
    monkeypatch.setattr(lexical_search, "LEAF", leaf)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 150)
    got = sorted(map(tuple, lexical_search.search(table, asked, 7).collect()))
    assert got == best(docs, items, 7)


def test_tree_bounds_hold_and_prune():
    import numpy as np
    rng = np.random.default_rng(5)
    docs = []
    for i in range(6000):
        ranks = np.flatnonzero(rng.random(40) < 1 / (1 + np.arange(40) / 3)).astype(np.int64)
        docs.append((i, int(rng.integers(30, 300)), ranks, rng.integers(1, 9, len(ranks))))
    tree = lexical_search.Tree(docs)
    assert len(tree.root.children) > 1
    dense, asked = np.zeros(40, np.int64), np.arange(0, 40, 3)
    weights = 100 * (1 + asked)
    score = {i: int((weights[np.searchsorted(asked, r[r % 3 == 0])] * lexical_search.part_score(c[r % 3 == 0], m)).sum()) for i, m, r, c in docs}

    def walk(node):
        assert node.bound(asked, weights) >= max(score[i] for i in tree.ids[node.start:node.end].tolist())
        for child in node.children:
            walk(child)
    walk(tree.root)
    expected = sorted((-s, i) for i, s in score.items() if s)[:10]
    assert tree.search(asked, weights, dense, [], 10) == expected and not dense.any()
    # With the best already known, some subtrees are left out.
    assert any(n.bound(asked, weights) < -expected[-1][0] for n in _leaves(tree.root))


def _leaves(node):
    return [node] if not node.children else [x for c in node.children for x in _leaves(c)]


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search(none, asked).count() == 0
    assert lexical_search.search(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), asked.limit(0)).count() == 0


# --- alignment --------------------------------------------------------------------

@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def encoder(files):
    return alignment.WordPairs(*files)


def test_words_encode_like_whole_texts(encoder):
    import numpy as np
    rng = random.Random(8)
    pieces = [*"abAB   \n\t.,'é中　 \x1c\x85🎉1<|>", "<|endoftext|>", "<s>", "<unk>", "▁", " the", "'ll", "   ", "\x00"]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        a, b = encoder.a.encode(" " + text, add_special_tokens=False).ids, encoder.b.encode(text)
        spelled = b"".join(encoder.bytes_a[i] for i in a) == (" " + text).encode() == b"".join(encoder.bytes_b[i] for i in b)
        got = [np.frombuffer(b"".join(x), np.uint32).tolist() for x in zip(*encoder.parts(text))]
        assert got == ([a, b] if spelled else []), repr(text)


def linked(encoder, text):
    """Groups and links of a text, by comparing all tokens' byte ranges."""
    a, b = encoder.a.encode(" " + text, add_special_tokens=False).ids, encoder.b.encode(text)
    if not text or b"".join(encoder.bytes_b[i] for i in b) != (" " + text).encode():
        return [], [], [], []
    spans = []
    for ids, known in ((a, encoder.bytes_a), (b, encoder.bytes_b)):
        at, own = 0, []
        for i in ids:
            own.append((at, at + len(known[i]), i))
            at += len(known[i])
        spans.append(own)
    links = [(x, y) for s, e, x in spans[0] for s2, e2, y in spans[1] if s < e2 and s2 < e]
    cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = ["|".join(",".join(str(i) for _, e, i in side if low < e <= high) for side in spans) for low, high in zip([0, *cuts], cuts)]
    return a, b, groups, links


@pytest.mark.parametrize("part", [1 << 15, 5])
def test_alignment_matches_all_overlaps(spark, files, encoder, monkeypatch, part):
    monkeypatch.setattr(alignment, "PART", part)
    monkeypatch.setattr(alignment, "MOST_PAIRS", 1 << 20 if part > 5 else 10)
    rng = random.Random(2)
    words = ["the", "internationalisation", "straße", "中文字", "don't", "12345", "naïve", "...", "x\ny", "🎉", "Zurückhaltung"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(60)]
    rows += [rows[0], (None, "the end"), (70, None), (71, ""), (72, " "), (73, "a▁b"), (74, "<s> <|endoftext|>"), (75, "two  spaces ")]
    found = [linked(encoder, text or "") for _, text in rows]
    counts = Counter(pair for *_, links in found for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    expected = [(i, len(a), len(b), len(g), len(ls), sum(counts[p] == most[p[0]] for p in ls), sum(counts[p] for p in ls),
                 hashlib.sha256(";".join(g).encode()).hexdigest() if a else "") for (i, _), (a, b, g, ls) in zip(rows, found)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n_a int, pairs string")
    documents, table = alignment.align(docs, *files)
    assert documents.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, documents.collect()), key=repr) == sorted(expected, key=repr)
    assert {(r.a, r.b): (r.documents, r.best) for r in table.collect()} == {p: (n, n == most[p[0]]) for p, n in counts.items()}


def test_alignment_of_an_empty_table(spark, files):
    documents, table = alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert documents.count() == table.count() == 0
