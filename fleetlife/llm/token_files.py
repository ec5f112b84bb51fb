"""Token ids in compact files: canonical length-limited Huffman codes in independent blocks.

One code is built from the counts of all ids.  A block holds whole documents:
their ids and lengths, the coded bits, and the bit offset of every
``STRIDE``-th token.  The offsets let a reader start anywhere in the block;
this module's reader starts at all of them at once and decodes by table, one
lookup per token.  Files are Parquet, so blocks split, compress and commit
like any Spark table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm.common import task_count, written
from fleetlife.llm.tokens import encoder, ship

MAX_BITS = 18
STRIDE = 256
BLOCK_TOKENS = 1 << 20


def code_lengths(counts: np.ndarray, longest: int = MAX_BITS) -> np.ndarray:
    """Code lengths (0 for unused ids) of least total size with none above ``longest``.

    Package-merge: the cheapest pairs of one level become packages of the
    next, and an id's length is how many of the chosen packages hold it.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids do not fit codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    levels, weights = [], leaves
    for _ in range(longest):
        # True: the entry is a leaf; false: a package of two entries of the level before.
        if levels:
            pairs = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(1)
            merged = np.concatenate((leaves, pairs))
            rank = np.argsort(merged, kind="stable")
            weights, is_leaf = merged[rank], rank < len(leaves)
        else:
            is_leaf = np.ones(len(leaves), bool)
        levels.append(is_leaf)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id: the lengths alone define them."""
    codes = np.zeros(len(lengths), np.uint64)
    code = last = 0
    for n in range(1, int(lengths.max(initial=0)) + 1):
        ids = np.flatnonzero(lengths == n)
        code <<= n - last
        last = n
        codes[ids] = code + np.arange(len(ids))
        code += len(ids)
    return codes


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' bits, first bit highest, and the bit offset of every STRIDE-th id."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    size = lengths[ids].astype(np.int64)
    at = np.cumsum(size) - size
    word, shift = at >> 5, 64 - (at & 31) - size
    bits = codes[ids] << shift.astype(np.uint64)  # spans at most two 32-bit words
    first = np.flatnonzero(np.diff(word, prepend=-1))
    out = np.zeros(int(word[-1]) + 2, np.uint64)
    out[word[first]] += np.add.reduceat(bits >> np.uint64(32), first)
    out[word[first] + 1] += np.add.reduceat(bits & np.uint64(0xFFFFFFFF), first)
    return out.astype(">u4").tobytes(), at[::STRIDE]


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For every possible next ``width`` bits: the id they start with and its length."""
    width = max(1, int(lengths.max(initial=0)))
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    spans = 1 << (width - lengths[order].astype(np.int64))
    ids, sizes = np.repeat(order, spans), np.repeat(lengths[order], spans)
    spare = (1 << width) - len(ids)  # only a single id leaves bits unused
    return np.pad(ids, (0, spare)).astype(np.uint32), np.pad(sizes, (0, spare), constant_values=1).astype(np.int64), width


def decode(bits: bytes, offsets: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The ``n`` ids of a block, decoded from all its offsets side by side."""
    symbol, size, width = table
    words = np.concatenate((np.frombuffer(bits, ">u4").astype(np.uint64), np.zeros(2, np.uint64)))
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at = np.asarray(offsets, np.int64).copy()
    out = np.zeros((STRIDE, len(at)), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for k in range(STRIDE):
        if k == n - (len(at) - 1) * STRIDE:  # the last stretch may be shorter
            at = at[:-1]
        if not len(at):
            break
        next_ = (pairs[at >> 5] >> (64 - width - (at & 31)).astype(np.uint64)) & mask
        out[k, :len(at)] = symbol[next_]
        at += size[next_]
    return out.T.reshape(-1)[:n]


def _token_rows(docs: DataFrame, tokenizer: str, end: int, kind: str) -> DataFrame:
    """Each document's ids, and how many ids its partition holds before it.

    Partitions are ranges of ``doc_id`` in ascending order, sorted inside.
    """
    name = ship(docs.sparkSession, tokenizer)
    ordered = (docs.select("doc_id", "text").repartitionByRange(task_count(docs), "doc_id")
               .sortWithinPartitions("doc_id").select("doc_id", F.spark_partition_id().alias("part"), "text"))

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, at = encoder(name), 0
        for batch in batches:
            for i in range(0, len(batch), 500):
                some = batch.slice(i, 500)
                own = [code.encode(text.as_py(), end) for text in some.column(2)]
                n = np.array([len(x) for x in own])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array(at + np.cumsum(n) - n), pa.array(n),
                     pa.array([x.astype(kind).tobytes() for x in own], pa.binary())],
                    ["doc_id", "part", "at", "n", "ids"])
                at += int(n.sum())

    return ordered.mapInArrow(ids, "doc_id long, part int, at long, n long, ids binary")


def _runs(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Neighbouring documents with up to BLOCK_TOKENS ids together (or one document), and those ids."""
    for batch in batches:
        part, at, n = (batch.column(k).to_numpy() for k in (1, 2, 3))
        first, held = 0, 0
        for i in range(len(batch) + 1):
            if i == len(batch) or i > first and (
                    held + n[i] > BLOCK_TOKENS or part[i] != part[i - 1] or at[i] != at[i - 1] + n[i - 1]):
                if i > first:
                    some = batch.slice(first, i - first)
                    yield some, np.frombuffer(b"".join(some.column(4).to_pylist()), kind)
                first, held = i, 0
            if i < len(batch):
                held += n[i]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, *, end: int = 1) -> None:
    """Encode ``docs`` (doc_id, text) and write ``path``/code and ``path``/blocks.

    Blocks number their tokens in ascending ``doc_id`` order.  Every document
    ends with ``end``; a null or empty text is ``end`` alone.  Repeated rows
    are written as often as they occur; no rows give a code without ids.
    """
    from tokenizers import Tokenizer
    spark = docs.sparkSession
    vocabulary = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end + 1)
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"
    rows = written(_token_rows(docs, tokenizer, end, kind), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for _, ids in _runs(batches, kind):
            total += np.bincount(ids, minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(vocabulary, np.int64)
    for r in rows.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[r["id"]] = r["n"]  # at most one row per id of the vocabulary
    starts, before = {}, 0
    for r in rows.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect():  # one row per partition
        starts[r["part"]], before = before, before + r["n"]
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    spark.createDataFrame([(bytearray(lengths.tobytes()), STRIDE)], "lengths binary, stride int").coalesce(1).write.parquet(f"{path}/code")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, ids in _runs(batches, kind):
            bits, offsets = encode(ids, lengths, codes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([some.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([some.column(3).to_pylist()], pa.list_(pa.int64())),
                 pa.array([starts[some.column(1)[0].as_py()] + some.column(2)[0].as_py()], pa.int64()),
                 pa.array([offsets.astype("<i8").tobytes()], pa.binary()), pa.array([bits], pa.binary())],
                ["doc_ids", "lengths", "start", "offsets", "bits"])

    rows.mapInArrow(blocks, "doc_ids array<long>, lengths array<long>, start long, offsets binary, bits binary").write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, start (tokens before it), n_tokens, ids, ids_crc32."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()["lengths"], np.uint8)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decode_table(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["lengths"], np.int64)
                ends = np.cumsum(sizes)
                ids = decode(row["bits"], np.frombuffer(row["offsets"], "<i8"), int(ends[-1]), table).astype("<u4")
                own = [ids[e - n:e].tobytes() for e, n in zip(ends, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes),
                     pa.array(own, pa.binary()), pa.array([zlib.crc32(x) for x in own], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids", "ids_crc32"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary, ids_crc32 long")
