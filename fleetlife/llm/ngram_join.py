"""Which documents share at least three quarters of their five-word shingles.

An exact Jaccard join on sets of word shingles:

1. Shingles are counted over all documents.  Only shingles that a second text
   holds can be shared, so a text with too few of those has no partner.
2. The others order their shingles from rare to frequent and index a prefix.
   Rare shingles are indexed singly; frequent ones would put too many texts
   into one list, so the prefix is extended and combinations of two are
   indexed instead.  Two similar texts still share an index entry (see
   ``signatures``).
3. Texts that share entries meet in one task, which counts their common
   shingles exactly.

Texts with equal sets are one node throughout, so copies never multiply links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.common import mix, shingle_sets, task_count, text_slices, written
from fleetlife.llm.components import components
from fleetlife.llm.tokens import forget

WIDTH = 5
PERCENT = 75
#: A shingle of more texts than this is frequent: combinations of two are indexed.
FREQUENT = 16
#: Texts that are compared in one task; larger candidate groups are split into pairs of parts.
PART = 4096
_U = np.uint64


def _node(own: np.ndarray) -> int:
    """64 bits that stand for a set of shingles."""
    places = np.arange(1, len(own) + 1, dtype=np.uint64)
    return int(mix(np.bitwise_xor.reduce(mix(own + places), keepdims=True) + _U(len(own))).view(np.int64)[0]) if len(own) else 0


def shingle_table(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document: doc_id, n_shingles and the node that stands for its set."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for rows, texts in text_slices(batches):
            found = shingle_sets(texts, width)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([len(x) for x in found], pa.int64()), pa.array([_node(x) for x in found], pa.int64())],
                ["doc_id", "n_shingles", "node"])
    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, n_shingles long, node long")


def _pack(key: np.ndarray, parts: int, node: np.ndarray, size: np.ndarray, own: np.ndarray, *more: np.ndarray) -> Iterator[tuple]:
    """Rows sorted by (``key``, node): per key the nodes, their sizes, how many values each has, and the values."""
    order = np.argsort(key.astype(np.uint16) if parts <= 1 << 16 else key, kind="stable")
    key, node, size = key[order], node[order], size[order]
    cuts = np.flatnonzero(np.diff(key, prepend=-1))
    for a, b in zip(cuts, np.append(cuts[1:], len(key))):
        heads = np.flatnonzero(np.concatenate(([True], node[a + 1:b] != node[a:b - 1])))
        yield (int(key[a]), node[a:b][heads].tobytes(), size[a:b][heads].astype("<u4").tobytes(),
               np.diff(np.append(heads, b - a)).astype("<u4").tobytes(), *(x[order[a:b]].tobytes() for x in (own, *more)))


def _unpack(table: pa.Table) -> tuple[np.ndarray, ...]:
    """The columns that ``_pack`` wrote, each row's node and size repeated for each of its values."""
    nodes, sizes, counts = (np.frombuffer(b"".join(table.column(k).to_pylist()), kind)
                            for k, kind in (("nodes", "<i8"), ("sizes", "<u4"), ("counts", "<u4")))
    return np.repeat(nodes, counts), np.repeat(sizes, counts)


def shared_shingles(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The texts that may have a partner, with their shared shingles from rare to frequent.

    Returns node, size (of the whole set), shingles (6 bytes each) and ranks
    (log2 of the number of texts that hold the shingle, one byte each).
    """
    parts = task_count(docs)
    pieces = "part int, nodes binary, sizes binary, counts binary, shingles binary"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All shingles by hash, a quarter of a million at a time; copies inside a task go once."""
        forget()
        seen: set[int] = set()
        held: list[tuple[int, np.ndarray]] = []
        total = 0

        def flush() -> Iterator[pa.RecordBatch]:
            own = np.concatenate([x for _, x in held])
            n = [len(x) for _, x in held]
            node = np.repeat(np.array([k for k, _ in held], np.int64), n)
            rows = list(_pack((own % _U(parts)).astype(np.int64), parts, node, np.repeat(n, n), (own >> _U(16)).astype("<u8")))
            cols = [[r[k] for r in rows] for k in range(5)]
            cols[4] = [np.frombuffer(x, np.uint8).reshape(-1, 8)[:, :6].tobytes() for x in cols[4]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(cols[0], pa.int32()), *(pa.array(c, pa.binary()) for c in cols[1:])],
                ["part", "nodes", "sizes", "counts", "shingles"])

        for _, texts in text_slices(batches):
            for own in shingle_sets(texts, width):
                if len(own) and (node := _node(own)) not in seen:
                    seen.add(node)
                    held.append((node, own))
                    total += len(own)
            if total > 1 << 18:
                yield from flush()
                held, total = [], 0
        if held:
            yield from flush()

    def rank(table: pa.Table) -> pa.Table:
        """Of one share of the shingles: those that several texts hold, dealt out by text."""
        node, size = _unpack(table)
        own = _wide(b"".join(table.column("shingles").to_pylist()))
        order = np.argsort(own)
        own, node, size = own[order], node[order], size[order]
        same = own[1:] == own[:-1]
        some = np.zeros(len(own), bool)
        some[1:] |= same
        some[:-1] |= same
        own, node, size = own[some], node[some], size[some]
        order = np.lexsort((node, own))  # copies from different tasks are one text
        own, node, size = own[order], node[order], size[order]
        new = np.concatenate(([True], (own[1:] != own[:-1]) | (node[1:] != node[:-1])))[:len(own)]
        own, node, size = own[new], node[new], size[new]
        heads = np.flatnonzero(np.diff(own, prepend=own[:1] + _U(1)))
        held = np.diff(np.append(heads, len(own)))
        ranks = np.repeat(np.log2(np.maximum(held, 1)).astype(np.uint8) + (held > FREQUENT).astype(np.uint8) * 64, held)
        keep = np.repeat(held > 1, held)
        own, node, size, ranks = own[keep], node[keep], size[keep], ranks[keep]
        order = np.argsort(node, kind="stable")
        own, node, size, ranks = own[order], node[order], size[order], ranks[order]
        part = int(table.column("part")[0].as_py())
        # The share's number completes the shingle: it is what the 48 bits left out.
        own = mix(own * _U(parts) + _U(part)) >> _U(16)
        rows = list(_pack((mix(node.view(np.uint64)) % _U(parts)).astype(np.int64), parts, node, size, own.astype("<u8"), ranks))
        cols = [[r[k] for r in rows] for k in range(6)]
        cols[4] = [np.frombuffer(x, np.uint8).reshape(-1, 8)[:, :6].tobytes() for x in cols[4]]
        return pa.table([pa.array(cols[0], pa.int32()), *(pa.array(c, pa.binary()) for c in cols[1:])],
                        ["part", "nodes", "sizes", "counts", "shingles", "ranks"])

    def gather(table: pa.Table) -> pa.Table:
        """Of one share of the texts: those with enough shared shingles, each from rare to frequent."""
        node, size = _unpack(table)
        own = _wide(b"".join(table.column("shingles").to_pylist()))
        ranks = np.frombuffer(b"".join(table.column("ranks").to_pylist()), np.uint8)
        order = np.lexsort((own, ranks, node))
        own, node, size, ranks = own[order], node[order], size[order], ranks[order]
        heads = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))[:len(node)]
        ends = np.append(heads[1:], len(node)).astype(np.int64)
        keep = [(a, b) for a, b in zip(heads.tolist(), ends.tolist()) if 100 * (b - a) >= percent * int(size[a])]
        return pa.table([pa.array([int(node[a]) for a, _ in keep], pa.int64()), pa.array([int(size[a]) for a, _ in keep], pa.int64()),
                         pa.array([_narrow(own[a:b]) for a, b in keep], pa.binary()),
                         pa.array([ranks[a:b].tobytes() for a, b in keep], pa.binary())], ["node", "size", "shingles", "ranks"])

    return (docs.select("doc_id", "text").mapInArrow(deal, pieces)
            .groupBy("part").applyInArrow(rank, f"{pieces}, ranks binary")
            .groupBy("part").applyInArrow(gather, "node long, size long, shingles binary, ranks binary"))


def _wide(raw: bytes) -> np.ndarray:
    """6-byte values as 64-bit integers."""
    out = np.zeros((len(raw) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    return out.view("<u8").reshape(-1)


def _narrow(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def signatures(size: int, own: np.ndarray, ranks: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Index entries of a text such that any two similar texts share one.

    A partner misses at most ``spare`` of the text's shingles.  The prefix runs
    from rare to frequent until more than ``spare`` of it is left over after
    setting aside one shingle for each class of frequent ones; so a partner
    holds a rare shingle of the prefix, or two of one class.  The prefix of
    whichever text ends first lies within the other's, so both index the entry.
    Classes are small enough that their pairs stay about as many as their
    shingles.  They depend on the size level, so a text is indexed under its
    own level and that of its largest possible partner.
    """
    spare = size - -(-percent * size // 100)
    spare -= size - len(own)  # shingles that no other text holds come first and are missed
    if spare < 0:
        return np.zeros(0, np.uint64)
    found = []
    for level in {size.bit_length(), (size * 100 // percent).bit_length()}:
        classes = _U(max(1, (1 << level) // 12))
        often = ranks >= 64
        kind = np.where(often, (mix(own) % classes).astype(np.int64), -1)
        # A shingle counts towards the prefix unless it is the first of its class.
        first = np.zeros(len(own), bool)
        k = np.flatnonzero(often)
        first[k[np.unique(kind[k], return_index=True)[1]]] = True
        end = int(np.searchsorted(np.cumsum(~first), spare + 1)) + 1
        one = own[:end][~often[:end]]
        two, group = own[:end][often[:end]], kind[:end][often[:end]]
        order = np.lexsort((two, group))
        two, group = two[order], group[order]
        pairs = []
        for gap in range(1, len(two)):
            same = group[gap:] == group[:-gap]
            if not same.any():
                break
            pairs.append(mix(two[:-gap][same] * _U(3) + mix(two[gap:][same])))
        found.extend(mix(x + _U(level)) for x in (one, *pairs))
    return np.concatenate(found)


def _index(texts: DataFrame, percent: int) -> DataFrame:
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = signatures(row["size"], _wide(row["shingles"]), np.frombuffer(row["ranks"], np.uint8), percent)
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(np.full(len(own), row["node"]))], ["entry", "node"])
    return texts.mapInArrow(entries, "entry long, node long")


def connect(sets: list[np.ndarray], size: list[int], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Pairs of places whose links connect all similar texts; at most one fewer than there are texts."""
    size = np.array(size)
    who = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    own = np.concatenate(sets)
    order = np.argsort(own, kind="stable")
    own, who = own[order], who[order]
    label = np.arange(len(sets))
    found = []
    for i, s in enumerate(sets):
        a = np.searchsorted(own, s)
        n = np.searchsorted(own, s, "right") - a
        places = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(who[places], minlength=len(sets))
        for j in np.flatnonzero((100 * common >= percent * (size + size[i] - common)) & (label != label[i])).tolist():
            if label[j] != label[i]:
                found.append((i, j))
                label[label == label[j]] = label[i]
    return found


def _compare(percent: int):
    def links(table: pa.Table) -> pa.Table:
        """Links inside each candidate group of one task."""
        found: list[tuple[int, int]] = []
        for _, group in groupby(sorted(table.to_pylist(), key=lambda r: r["component"]), lambda r: r["component"]):
            rows = list(group)
            found.extend((rows[i]["node"], rows[j]["node"]) for i, j in
                         connect([_wide(r["shingles"]) for r in rows], [r["size"] for r in rows], percent))
        a, b = zip(*found) if found else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return links


def similar_links(texts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) between nodes that connect every pair of similar texts."""
    index = written(_index(texts, percent), "index")
    # Written, as adaptive execution splits a common entry only where neither side is an aggregate.
    least = written(index.groupBy("entry").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n"), "entries")
    near = index.join(least, "entry").where("node != least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()
    groups = components(near)
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / PART).cast("int").alias("k"))
    tasks = task_count(texts)
    # A group of several parts is compared part by part, each pair of parts in its own task.
    side = F.pmod(F.xxhash64("node"), F.col("k")).cast("int")
    placed = (groups.join(sizes, "component").withColumn("side", side)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("k") - 1))).where("k = 1 or other != side")
              .select("node", "component", F.when(F.col("k") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks)).cast("string"))
                      .otherwise(F.concat_ws("/", "component", F.least("side", "other"), F.greatest("side", "other"))).alias("task")))
    return (texts.select("node", "size", "shingles").join(placed, "node").groupBy("task")
            .applyInArrow(_compare(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Two documents link when their shingle sets have a Jaccard similarity of at
    least ``percent`` in a hundred.  Words are split at ASCII white space, A-Z
    read as a-z.  Fewer than ``width`` words count as one shingle; a null,
    empty or blank text has none and links with nothing.  Reads ``doc_id`` and
    ``text`` only; repeated rows stay, an empty table gives no rows.
    """
    table = written(shingle_table(docs, width), "shingles")
    links = written(similar_links(written(shared_shingles(docs, width, percent), "shared"), percent), "similar")
    groups = components(links)
    nodes = table.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
    joined = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = joined.join(ids, "component").select("node", "component_id")
    return (table.join(named, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
