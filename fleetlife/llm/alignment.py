"""Links the tokens that two tokenizers make of the same texts.

Both token sequences of a text cover the same bytes, so two tokens are linked
where their byte ranges overlap.  Ends of tokens are running sums of their
lengths within each text.  A full outer join on (text, end) brings both sides'
ends together, and each row of it is one link: of the token that ends there, or
next, on either side.  Where both sides end, a group of linked tokens ends.

All of this is Arrow's own columnar work on a batch of texts at a time.  Each
task counts in how many texts it found each pair of ids; Spark adds these up to
a table that translates one vocabulary into the other.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.common import written
from fleetlife.llm.tokens import ship
from fleetlife.operators.sizing import join_checked

#: Texts are linked together up to so many words at a time; longer ones are linked in parts.
PART = 1 << 15
#: Where a text's number begins in the key of a token's end; a part is shorter than that.
TEXT_BIT = 40
#: A task hands on its counts once they cover about so many pairs of ids.
MOST_PAIRS = 1 << 20

# A text with a space before it can be cut before any space that follows other text:
# neither tokenizer joins anything across such a place.
_CUT = re.compile(r"(?<=\S)(?= )")
_ENCODERS: dict[tuple[str, str], "WordPairs"] = {}


class WordPairs(dict):
    """Ids of a word with the space before it, by a byte-level and a piece tokenizer, as unsigned 32-bit integers.

    None where either one's bytes are not those of the word.  A word of over
    ``LONGEST`` characters is not kept; after ``MOST`` words, words still in use
    move on to a new generation, which bounds the memory.
    """

    LONGEST, MOST = 48, 300_000

    def __init__(self, bytes_path: str, pieces_path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a, self.b = Tokenizer.from_file(bytes_path), SentencePieceProcessor(model_file=pieces_path)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.older: dict = {}
        # Byte-level vocabularies show a printable byte as itself, and the others by the characters from 256 on.
        shown = [c for c in range(256) if c != 32 and chr(c).isprintable()]
        alphabet = {chr(c): c for c in shown} | {chr(256 + i): c for i, c in enumerate(sorted({*range(256)} - {*shown}))}
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(alphabet[c] for c in token)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(i)]]
        self.space = self.b.piece_to_id("▁")

    def _learn(self, words: set[str]) -> None:
        """Encode the words not seen lately, all at once, which costs half as much as one by one."""
        new = [word for word in words if word not in self.older]
        self.update((word, self.older[word]) for word in words if word in self.older)
        ids_b = iter(self.b.encode([word[1:] for word in new if word != " "], num_threads=1))
        for word, a in zip(new, self.a.encode_batch_fast(new, add_special_tokens=False)):
            a, b, raw = a.ids, [self.space] if word == " " else next(ids_b), word.encode()
            same = b"".join(map(self.bytes_a.__getitem__, a)) == raw == b"".join(map(self.bytes_b.__getitem__, b))
            self[word] = (array("I", a).tobytes(), array("I", b).tobytes()) if same else None

    def parts(self, text: str | None) -> list[tuple[bytes, bytes]]:
        """Ids of a text by both tokenizers, in parts that end at the same place; none if either can't spell it."""
        if not text:
            return []
        if len(self) >= self.MOST:
            self.older = dict(self)
            self.clear()
        words = _CUT.split(" " + text)
        new = {word for word in set(words) if word not in self}
        if new:
            self._learn(new)
        found = [self[word] for word in words]
        for word in new:
            if len(word) > self.LONGEST:
                del self[word]
        if None in found:
            return []
        return [tuple(map(b"".join, zip(*found[at:at + PART]))) for at in range(0, len(found), PART)]


def _lists(parts: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.uint32).astype(np.int64)))


def _ends(tokens: pa.ListArray, sizes: pa.Array, name: str) -> pa.Table:
    """The id of every token and where it ends: its text's number above ``TEXT_BIT``, the bytes of the text so far below."""
    ids, text = pc.list_flatten(tokens), pc.list_parent_indices(tokens)
    upto = np.concatenate(([0], pc.cumulative_sum(sizes.take(ids)).to_numpy()))
    starts = tokens.offsets.to_numpy()
    own = (np.arange(len(tokens)) << TEXT_BIT) - upto[starts[:-1]]
    return pa.table({"end": pc.add(pa.array(upto[1:]), pa.array(own).take(text)), name: ids})


def link(a: pa.ListArray, b: pa.ListArray, sizes_a: pa.Array, sizes_b: pa.Array) -> pa.Table:
    """All links of texts whose ids are ``a`` and ``b``, in order: text, a, b, and whether each of the two tokens ends there.

    A row where both end also ends a group of linked tokens.
    """
    both = _ends(a, sizes_a, "a").join(_ends(b, sizes_b, "b"), "end", join_type="full outer", use_threads=False)
    both = both.sort_by("end").combine_chunks()
    return pa.table({"text": pc.shift_right(both["end"], TEXT_BIT), "a": pc.fill_null_backward(both["a"]), "b": pc.fill_null_backward(both["b"]),
                     "last_a": both["a"].is_valid(), "last_b": both["b"].is_valid()})


def group_lists(links: pa.Table) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
    """The text of each group of linked tokens, and the group's ids on both sides."""
    last = {side: links[f"last_{side}"].to_numpy() for side in "ab"}
    closing = np.flatnonzero(last["a"] & last["b"])
    lists = []
    for side in "ab":
        ends = np.concatenate(([0], np.cumsum(last[side])[closing])).astype(np.int32)
        lists.append(pa.ListArray.from_arrays(pa.array(ends), links[side].filter(links[f"last_{side}"]).combine_chunks()))
    return links["text"].to_numpy()[closing], *lists


def _spelled(links: pa.Table, texts: int) -> tuple[list[str], np.ndarray]:
    """Each text's groups as ``a1,a2|b1;a3|b2`` and their number."""
    of, *sides = group_lists(links)
    joined = [pc.binary_join(pa.ListArray.from_arrays(s.offsets, s.values.cast("string")), ",") for s in sides]
    per_text = np.bincount(of, minlength=texts)
    offsets = pa.array(np.concatenate(([0], np.cumsum(per_text))).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pc.binary_join_element_wise(*joined, "|")), ";").to_pylist(), per_text


class _Linker:
    """One task's work: links texts batch by batch and counts in how many each pair of ids is linked."""

    def __init__(self, encoder: WordPairs) -> None:
        self.encoder = encoder
        self.sizes = [pa.array([len(t) for t in tokens], pa.int64()) for tokens in (encoder.bytes_a, encoder.bytes_b)]
        self.counts: list[pa.Table] = []

    def rows(self, texts: list[str | None]) -> dict[str, list]:
        """What the texts come to; see ``_SCHEMA``."""
        n = len(texts)
        sums = {name: np.zeros(n, np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
        digests, pairs = [hashlib.sha256() for _ in texts], []
        for of, a, b in self._dealt(texts):
            links = link(a, b, *self.sizes)
            spelled, groups = _spelled(links, len(of))
            np.add.at(sums["n_a"], of, np.diff(a.offsets.to_numpy()))
            np.add.at(sums["n_b"], of, np.diff(b.offsets.to_numpy()))
            for i, part, k in zip(of.tolist(), spelled, groups.tolist()):
                digests[i].update(f"{';' if sums['n_groups'][i] else ''}{part}".encode())
                sums["n_groups"][i] += k
            text = pa.array(of).take(links["text"])
            pairs.append(pa.table({"text": text, "pair": pc.add(pc.shift_left(links["a"], 32), links["b"]), "n": pa.repeat(1, len(links))})
                         .group_by(["text", "pair"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["text", "pair", "n"]))
        held = pa.concat_tables(pairs) if pairs else pa.table({c: pa.array([], pa.int64()) for c in ("text", "pair", "n")})
        if len(pairs) > 1:  # a text of several parts may hold a pair in each
            held = held.group_by(["text", "pair"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["text", "pair", "n"])
        held = held.sort_by("text").combine_chunks()
        self.counts.append(held.group_by("pair", use_threads=False).aggregate([("n", "count")]).rename_columns(["pair", "n"]))
        per_text = np.bincount(held["text"].to_numpy(), minlength=n)
        sums["n_links"] = np.bincount(held["text"].to_numpy(), held["n"].to_numpy(), minlength=n).astype(np.int64)
        offsets = pa.array(np.concatenate(([0], np.cumsum(per_text))).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, held[c].combine_chunks()) for c in ("pair", "n")]
        hexes = [d.hexdigest() if k else "" for d, k in zip(digests, sums["n_a"].tolist())]
        return [*map(pa.array, sums.values()), pa.array(hexes, pa.string()), *lists]

    def _dealt(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, pa.ListArray, pa.ListArray]]:
        """The texts' ids in batches of bounded size, and which text each list is of."""
        held, size = [], 0
        for i, text in enumerate(texts):
            for part in self.encoder.parts(text):
                held.append((i, *part))
                size += len(part[0])
                if size >= 8 * PART:
                    yield self._batch(held)
                    held, size = [], 0
        if held:
            yield self._batch(held)

    @staticmethod
    def _batch(held: list[tuple[int, bytes, bytes]]) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
        of, a, b = zip(*held)
        return np.array(of), _lists(a), _lists(b)

    def merged(self) -> pa.Table:
        """The counts so far, one row per pair."""
        merged = pa.concat_tables(self.counts).group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])
        self.counts = [merged]
        return merged


# One row per document, and rows without a number of tokens that hold a task's counts of pairs.
_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def _encoder(names: tuple[str, str]) -> WordPairs:
    if names not in _ENCODERS:
        _ENCODERS[names] = WordPairs(*map(SparkFiles.get, names))
    return _ENCODERS[names]


def _linked(names: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        linker, held = _Linker(_encoder(names)), 0
        columns = None

        def counted() -> Iterator[pa.RecordBatch]:
            table = linker.merged().combine_chunks()
            for at in range(0, len(table), PART):
                part = table.slice(at, PART)
                lists = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part[c].combine_chunks()) for c in ("pair", "n")]
                yield pa.RecordBatch.from_arrays([*(pa.nulls(1, t) for t in columns[:-2]), *lists], names=_NAMES)
            linker.counts = []

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = linker.rows(part.column(1).to_pylist())
                out = pa.RecordBatch.from_arrays([part.column(0), *rows], names=_NAMES)
                columns = [c.type for c in out.columns]
                yield out
                held += len(linker.counts[-1])
                if held >= MOST_PAIRS:
                    held = len(linker.merged())
                    if held >= MOST_PAIRS // 2:
                        yield from counted()
                        held = 0
        if linker.counts:
            yield from counted()
    return run


_NAMES = ["doc_id", *(c.split()[0] for c in _SCHEMA.split(", "))]


def align(docs: DataFrame, bytes_tokenizer: str, pieces_tokenizer: str) -> tuple[DataFrame, DataFrame]:
    """Every document's links between the tokens of two tokenizers, and the table of all linked ids.

    ``docs`` has doc_id and text.  ``bytes_tokenizer`` is the file of a
    byte-level tokenizer, which reads each text with a space before it;
    ``pieces_tokenizer`` that of a piece tokenizer, which adds this space itself.

    The first table has a row for each row of ``docs``: doc_id; n_a and n_b, its
    tokens; n_groups and n_links; groups_sha256, the digest of its groups
    written as ``a1,a2|b1;a3|b2``; count_sum, the sum over its links of the
    number of documents that hold the pair; and n_best, the links no other
    partner of whose first id is in more documents.  The second has a row for
    each pair: a, b, documents, and best, whether no partner of ``a`` has more.

    Null and empty texts, and those that either tokenizer can't spell byte by
    byte, have no tokens: zeros, and an empty digest.  Repeated rows count as
    documents of their own, null ids stay null, empty tables give no rows, and
    other columns are not read.
    """
    spark = docs.sparkSession
    names = ship(spark, bytes_tokenizer), ship(spark, pieces_tokenizer)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    linked = written(docs.select("doc_id", "text").mapInArrow(_linked(names), f"doc_id {id_type}, {_SCHEMA}"), "token-links")
    each = F.explode(F.arrays_zip("pairs", "times")).alias("p")
    counts = linked.where("n_a is null").select(each).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("documents"))
    counts = counts.withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    table = written(counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "linked-ids")
    rows = linked.where("n_a is not null").withColumn("row", F.monotonically_increasing_id())
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    # Where the table is too large to broadcast, a pair that most documents hold is split like any skewed key of two written tables.
    links = rows.select("row", each).select("row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    scored = (join_checked(links, table, "pair", "inner").groupBy("row").agg(F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
                                                      F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (rows.select("row", *kept).join(scored, "row", "left").select(*kept[:-1], zero("n_best"), zero("count_sum"), kept[-1]),
            table.select(F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND((1 << 32) - 1).cast("int").alias("b"), "documents", "best"))
