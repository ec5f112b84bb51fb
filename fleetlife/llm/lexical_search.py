"""Ranks all documents for each of a set of query texts, exactly.

Only terms of the queries matter, so each document shrinks to those it holds,
the most frequent first.  Documents in the order of these vectors form a
frequent-pattern tree: documents that begin alike lie side by side and share a
path.  Every subtree knows the highest count of each term and the smallest
length figure among its documents, which bounds what any of them can score.  A
query walks the tree depth first, the most promising child first, and leaves out
each subtree whose bound lies below its tenth best document so far.

Each task searches its own documents, block by block, and Spark merges the
tasks' best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.llm.common import text_slices, written

#: Queries are searched together up to this many bytes of text, which bounds what is broadcast.
QUERY_BYTES = 32 << 20
#: A task's tree holds about so many documents, and at most so many terms of them.
BLOCK_DOCS, BLOCK_TERMS = 1 << 16, 1 << 23
#: Subtrees of up to this many documents are scored as a whole.
LEAF = 256
#: The weight in percent of a text's length in its score.
LENGTH_PERCENT = 75

# Terms are runs of ASCII letters and digits and of everything beyond ASCII.
_OTHER = bytes(c for c in range(128) if not chr(c).isalnum())
_SPACED = bytes.maketrans(_OTHER, b" " * len(_OTHER))


def terms(raw: bytes, block: int = 1 << 20) -> Iterator[list[bytes]]:
    """The terms of a text with A-Z as a-z, block by block, so that memory does not grow with the text."""
    at = 0
    while at < len(raw):
        stop = min(len(raw), at + block)
        while stop < len(raw) and raw[stop - 1] not in _OTHER:
            stop += 1
        yield raw[at:stop].lower().translate(_SPACED).split()
        at = stop


def count_terms(raw: bytes, numbers: dict[bytes, int]) -> tuple[int, Counter]:
    """How many terms the text has in all, and how often it has each of the numbered ones."""
    total, counts = 0, Counter()
    for found in terms(raw):
        total += len(found)
        counts.update(map(numbers.get, found))
    del counts[None]
    return total, counts


def _vectors(numbers):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            found = [count_terms(raw, numbers.value) for raw in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([list(c) for _, c in found], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for _, c in found], pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])
    return count


def part_score(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds for each unit of its weight; it grows with the count and shrinks with the length figure."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * length)


class Subtree:
    """A run of documents ``start`` to ``end`` with the highest count of each of their terms."""

    def __init__(self, start: int, end: int, terms: np.ndarray, counts: np.ndarray, length: int, children: list["Subtree"]) -> None:
        self.start, self.end, self.length, self.children = start, end, length, children
        order = np.lexsort((-counts, terms))
        first = np.ones(len(order), bool)
        first[1:] = terms[order][1:] != terms[order][:-1]
        self.terms, self.counts = terms[order][first], counts[order][first]

    def bound(self, query: np.ndarray, weights: np.ndarray) -> int:
        """No document below scores more than this."""
        if not len(self.terms):
            return 0
        at = np.minimum(np.searchsorted(self.terms, query), len(self.terms) - 1)
        held = self.terms[at] == query
        return int((weights[held] * part_score(self.counts[at[held]], self.length)).sum())


class Tree:
    """The shared paths of a block of documents (id, length figure, term ranks, counts); rank 0 is the most frequent term."""

    def __init__(self, docs: list[tuple[int, int, np.ndarray, np.ndarray]]) -> None:
        vectors = []
        for doc, length, ranks, counts in docs:
            order = np.argsort(ranks)
            vectors.append((ranks[order].astype(">u4").tobytes(), doc, length, ranks[order], counts[order]))
        vectors.sort(key=lambda v: v[:2])
        self.ids = np.array([v[1] for v in vectors], np.int64)
        self.lengths = np.array([v[2] for v in vectors], np.int64)
        self.sizes = np.array([len(v[3]) for v in vectors])
        self.offsets = np.concatenate(([0], np.cumsum(self.sizes)))
        self.terms = np.concatenate([v[3] for v in vectors])
        self.counts = np.concatenate([v[4] for v in vectors])
        self.parts = part_score(self.counts, np.repeat(self.lengths, self.sizes))
        self.root = self._grow(0, len(vectors), 0)

    def _leaf(self, start: int, end: int) -> Subtree:
        held = slice(self.offsets[start], self.offsets[end])
        return Subtree(start, end, self.terms[held], self.counts[held], int(self.lengths[start:end].min()), [])

    def _grow(self, start: int, end: int, depth: int, level: int = 0) -> Subtree:
        """The subtree of documents that share their first ``depth`` terms; below 200 branchings all are one leaf."""
        if end - start <= LEAF or level == 200:
            return self._leaf(start, end)
        # Paths that all documents share need no nodes of their own.
        while self.sizes[start] > depth and self.terms[self.offsets[start] + depth] == self.terms[self.offsets[end - 1] + depth]:
            depth += 1
        # Documents that end here come first, then one run for each next term.
        ended = start + int(np.searchsorted(self.sizes[start:end] > depth, True))
        following = self.terms[self.offsets[ended:end] + depth]
        edges = [start, *(ended + np.flatnonzero(np.diff(following, prepend=-1))).tolist(), end]
        children, at = [], start
        for low, high in zip(edges, edges[1:]):
            if high - low > LEAF and low >= ended:  # small neighbours share a leaf
                if at < low:
                    children.append(self._leaf(at, low))
                children.append(self._grow(low, high, depth + 1, level + 1))
                at = high
            elif high - at > LEAF and at < low:
                children.append(self._leaf(at, low))
                at = low
        if at < end:
            children.append(self._leaf(at, end))
        held = [c.terms for c in children], [c.counts for c in children]
        return Subtree(start, end, np.concatenate(held[0]), np.concatenate(held[1]), min(c.length for c in children), children)

    def search(self, query: np.ndarray, weights: np.ndarray, dense: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The ``k`` best (-score, id) of ``best`` and these documents; ``dense`` is all zeros, one place for each term."""
        dense[query] = weights
        stack = [(self.root.bound(query, weights), self.root)]
        while stack:
            bound, node = stack.pop()
            if bound <= 0 or len(best) == k and bound < -best[-1][0]:
                continue
            if node.children:
                stack += sorted(((c.bound(query, weights), c) for c in node.children), key=lambda b: b[0])
                continue
            held = slice(self.offsets[node.start], self.offsets[node.end])
            upto = np.concatenate(([0], np.cumsum(dense[self.terms[held]] * self.parts[held])))
            scores = np.diff(upto[self.offsets[node.start:node.end + 1] - self.offsets[node.start]])
            least = -best[-1][0] if len(best) == k else 1
            good = np.flatnonzero(scores >= least)
            if len(good):
                good = good[np.lexsort((self.ids[node.start + good], -scores[good]))[:k]]
                best = sorted([*best, *zip((-scores[good]).tolist(), self.ids[node.start + good].tolist())])[:k]
        dense[query] = 0
        return best


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of (id, length figure, ranks, counts) in lists of bounded size."""
    held, size = [], 0
    for batch in batches:
        doc, length, ranks, counts = (batch.column(k) for k in range(4))
        ends = ranks.offsets.to_numpy()
        all_ranks, all_counts = ranks.values.to_numpy(), counts.values.to_numpy()
        for i, (d, m) in enumerate(zip(doc.to_pylist(), length.to_pylist())):
            own = slice(ends[i], ends[i + 1])
            held.append((d, m, all_ranks[own], all_counts[own]))
            size += own.stop - own.start
            if len(held) >= BLOCK_DOCS or size >= BLOCK_TERMS:
                yield held
                held, size = [], 0
    if held:
        yield held


def _search(queries, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, n_terms = queries.value
        best = [[] for _ in asked]
        dense = np.zeros(n_terms, np.int64)
        for block in _blocks(batches):
            tree = Tree(block)
            for q, (ranks, weights) in enumerate(asked):
                best[q] = tree.search(ranks, weights, dense, best[q], k)
        rows = [(q, doc, -score) for q, found in enumerate(best) for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((), (), ()), (pa.int32(), pa.int64(), pa.int64()))],
                                         ["query", "doc_id", "score"])
    return search


def _rank_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The ``k`` best documents of each (number, text) of ``items``."""
    spark = docs.sparkSession
    asked = [(number, Counter(t for found in terms((text or "").encode()) for t in found)) for number, text in items]
    numbers = {t: i for i, t in enumerate(sorted({t for _, counts in asked for t in counts}))}
    vectors = written(docs.mapInArrow(_vectors(spark.sparkContext.broadcast(numbers)), "doc_id long, n long, terms array<int>, counts array<long>"), "term-vectors")
    total = vectors.where("n > 0").agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = dict(vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect())  # a row for each term of the queries at most
    df = np.array([held.get(i, 0) for i in range(len(numbers))], np.int64)
    rank = np.empty(len(df), np.int64)
    rank[np.lexsort((np.arange(len(df)), -df))] = np.arange(len(df))
    weight = [math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * n + 1))) for n in df.tolist()]
    weighed = []
    for _, counts in asked:
        own = np.array([numbers[t] for t in counts], np.int64)
        order = np.argsort(rank[own]) if len(own) else own
        weighed.append((rank[own][order], np.array([weight[numbers[t]] * c for t, c in counts.items()], np.int64)[order]))
    queries = spark.sparkContext.broadcast((weighed, len(df)))
    ranks = spark.sparkContext.broadcast(rank.astype(np.int32))

    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(2)
            new = pa.ListArray.from_arrays(old.offsets, pa.array(ranks.value[old.values.to_numpy()], pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), new, batch.column(3)], ["doc_id", "length", "terms", "counts"])

    length = F.expr(f"{100 - LENGTH_PERCENT} + ({LENGTH_PERCENT} * n * {total['docs']}L) div {max(1, total['terms'])}L")
    usable = vectors.where("size(terms) > 0 and doc_id is not null").select("doc_id", length.alias("length"), "terms", "counts")
    found = usable.mapInArrow(lambda batches: _search(queries, k)(renumber(batches)), "query int, doc_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ids = spark.createDataFrame([(i, number) for i, (number, _) in enumerate(asked)], "query int, number long")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(F.broadcast(ids), "query").select("number", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    A term's score grows with how rare it is and how often the document has
    it, and shrinks with the document's length; terms repeated in an item count
    each time.  Only scores above 0 count, and equal ones rank by ascending
    doc_id.  The result is exact.

    A null or empty text has no terms: such an item gives no rows, and such a
    document does not count.  A document without an id counts in the
    statistics but is never a result.  Repeated rows of documents are documents
    of their own; repeated rows of items are one item, and items that share an
    id but not the text are ranked apart.  Empty tables give no rows, and other
    columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    items = items.select("item_id", "text").where("text is not null").distinct().withColumn("number", F.xxhash64("item_id", "text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // QUERY_BYTES
    found = spark.createDataFrame([], "number long, rank int, doc_id long, score long")
    for part in range(parts):
        held = items.where(F.pmod("number", F.lit(parts)) == part).select("number", "text").collect()
        if held:
            found = found.union(_rank_block(docs, [tuple(r) for r in held], k))
    return found.join(items.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")
