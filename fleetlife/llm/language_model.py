"""How probable texts are under a hierarchical Pitman-Yor model of the corpus.

Every word is drawn from the restaurant of the word before it.  These share one
parent over the whole vocabulary, which each of their tables sends a customer
to, and whose base is a spelling model: restaurants for every context of up to three letters, each
sharing its parent, the context without its first letter.  So frequent words
are known by their counts, and rare and unseen ones by how they are spelled.

Seatings are sampled by Gibbs sweeps.  In a sweep every word's customers are
seated anew given all other tables; the words of new tables are spelled out to
the letter restaurants, which are seated in turn, and then the customers of
every pair of words are.  Scores use the predictive
probabilities averaged over the kept sweeps.  Words outside the training
vocabulary count as one unknown word, which gets the probability that the
spelling model leaves to all of them together.

The vocabulary and the pairs stay distributed tables.  Pairs are dealt into
parts by their hash, so that a very frequent word's restaurant is spread over
all parts, and travel as packed sorted numbers, one row for a part of each slice
of text.  The letter restaurants have at most ``SYMBOLS ** 4`` cells, whatever
the corpus, and are shared with every task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.common import Steps, mix, squeeze, stretch, task_count, text_slices, word_hashes

SYMBOLS = 32
DEPTH = 3
#: Letters, full stop, comma and the lead byte of Latin letters with accents have
#: symbols of their own; continuation bytes share one, and so do all others.
_OWN = b"abcdefghijklmnopqrstuvwxyz.,\xc3"
_CODE = np.full(256, 31, np.int64)
_CODE[0x80:0xC0] = 30
_CODE[list(_OWN)] = np.arange(1, 30)
_CODE[32] = 0  # stands for the end of a word
_INSIDE = np.zeros(SYMBOLS)
_INSIDE[30], _INSIDE[31] = -np.log(64), -np.log(256 - 64 - len(_OWN) - 6)
LETTER_DISCOUNT, LETTER_STRENGTH = 0.5, 1.0


def _spell(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cells (context and symbol) of all letters and ends of the words, and where each word starts."""
    code = _CODE[np.frombuffer(b" ".join(words) + b" ", np.uint8)]
    sizes = np.array([len(w) + 1 for w in words])
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(code)) - np.repeat(starts, sizes)
    cell = code.copy()
    for k in range(1, DEPTH + 1):
        back = np.zeros_like(code)
        back[k:] = code[:-k]
        cell += np.where(place >= k, back, 0) * SYMBOLS ** k
    return cell, starts


def seat(customers: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that ``customers`` of one dish take when seated one by one.

    ``new`` weighs opening a table (strength and discounts times the parent's
    probability of the dish).  Customers are seated singly at first and then in
    blocks of an eighth of those seated, within which the odds hardly move.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    seated, left = 1, np.flatnonzero(customers > 1)
    while len(left):
        block = max(1, seated // 8)
        n = np.minimum(customers[left] - seated, block)
        weight = new[left]
        tables[left] += rng.binomial(n, weight / (seated + (n - 1) / 2 - discount * tables[left] + weight))
        seated += block
        left = left[customers[left] > seated]
    return tables


class Letters:
    """The letter restaurants: customers per cell, and their seating."""

    def __init__(self, customers: np.ndarray, seed: int = 5) -> None:
        self.rng = np.random.default_rng(seed)
        self.customers = customers.reshape(-1, SYMBOLS)
        self.tables = [np.minimum(self.customers, 1)]
        for _ in range(DEPTH):
            self.tables.append(np.minimum(self._parents(self.tables[-1]), 1))

    @staticmethod
    def _parents(tables: np.ndarray) -> np.ndarray:
        """What the tables of all contexts add up to in the contexts without their first letter."""
        return tables.reshape(SYMBOLS, -1, SYMBOLS).sum(0)

    def _levels(self) -> list[np.ndarray]:
        return [self.customers, *(self._parents(t) for t in self.tables[:-1])]

    def sweep(self) -> None:
        """Seat the customers of every level anew, given their parents' present predictions."""
        predictions = self._predictions()
        customers = self.customers
        for k in range(DEPTH + 1):
            parent = np.tile(predictions[k + 1], (len(customers) // len(predictions[k + 1]), 1))
            weight = (LETTER_STRENGTH + LETTER_DISCOUNT * self.tables[k].sum(1, keepdims=True)) * parent
            self.tables[k] = seat(customers.ravel(), weight.ravel(), LETTER_DISCOUNT, self.rng).reshape(customers.shape)
            if k < DEPTH:
                customers = self._parents(self.tables[k])

    def _predictions(self) -> list[np.ndarray]:
        """Predictive probabilities of every level, the longest contexts first, the even base last."""
        found = [np.full((1, SYMBOLS), 1 / SYMBOLS)]
        for customers, tables in zip(reversed(self._levels()), reversed(self.tables)):
            parent = np.tile(found[0], (len(customers) // len(found[0]), 1))
            rest = LETTER_STRENGTH + LETTER_DISCOUNT * tables.sum(1, keepdims=True)
            found.insert(0, (np.maximum(customers - LETTER_DISCOUNT * tables, 0) + rest * parent)
                         / (LETTER_STRENGTH + customers.sum(1, keepdims=True)))
        return found

    def log_probabilities(self) -> np.ndarray:
        """Natural logarithm of every cell's predictive probability."""
        return (np.log(self._predictions()[0]) + _INSIDE).astype(np.float32).ravel()


@dataclass
class Sample:
    """One kept sweep: the spelling model and how many tables the vocabulary takes."""
    letters: np.ndarray
    tables: int
    customers: int


@dataclass
class Model:
    """The vocabulary and the word pairs as tables, and the figures that all words share."""
    words: DataFrame  # word, key, part, n, probability, and rest: what the word leaves of the next one's probability
    pairs: DataFrame  # part, keys, above: the pairs' customers less their tables' discounts, packed
    parts: int
    bits: int  # of a pair's hash
    tokens: int
    distinct: int
    unknown: float  # the probability of any word outside the vocabulary
    strength: float


def spelled(words: list[bytes], letters: np.ndarray) -> np.ndarray:
    """Each word's probability under the spelling model."""
    cell, starts = _spell(words)
    return np.exp(np.add.reduceat(letters[cell].astype(float), starts))


def new_table(sample: Sample, discount: float, strength: float) -> float:
    """The probability that a customer opens a table, whose word is then drawn by its spelling."""
    return (strength + discount * sample.tables) / (strength + sample.customers)


def count_words(docs: DataFrame, most: int = 300_000) -> DataFrame:
    """Word counts of all texts; the empty word counts the texts' ends.

    Each task adds up its own words first, at most ``most`` distinct ones at a time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                held.update((text.as_py() or "").encode().lower().split())
                held[b""] += 1
                if len(held) > most:
                    yield rows()
                    held.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, each text closed by a 0 for its end, and their number per text."""
    if not texts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, counts = word_hashes(texts)
    return np.insert(keys, np.cumsum(counts), np.uint64(0)), counts + 1


def pair_keys(before: np.ndarray, word: np.ndarray, bits: int) -> np.ndarray:
    """One hash of ``bits`` bits for each pair of word hashes."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word + np.uint64(1)) >> np.uint64(64 - bits)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting is several times faster than hashing where most differ."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every part that holds some of the keys, in ascending order, and the places of its keys."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part.astype(np.uint16) if parts <= 1 << 16 else part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
    for start, end in zip(cuts, np.append(cuts[1:], len(order))):
        yield int(part[order[start]]), order[start:end]


def pack_keys(keys: np.ndarray, parts: int) -> bytes:
    """Sorted keys of one part; the part's number completes them."""
    return squeeze(np.diff(keys // np.uint64(parts), prepend=np.uint64(0)))


def unpack_keys(raw: bytes, parts: int, part: int) -> np.ndarray:
    return np.cumsum(stretch(raw, np.uint64), dtype=np.uint64) * np.uint64(parts) + np.uint64(part)


def words_before(keys: np.ndarray) -> np.ndarray:
    """The word before each; a text's first word follows an end."""
    return np.concatenate((np.zeros(1, np.uint64), keys[:-1]))[:len(keys)]


_INDEX = np.uint32
_PAIRS = "part int, once_keys binary, once_names binary, once_customers binary, once_followers binary, once long, twice long"
_REPEATED = "part int, names binary, before binary, word binary, n binary, kept binary, customers binary, followers binary, tables long"


def count_pairs(docs: DataFrame, parts: int, bits: int) -> DataFrame:
    """How often each word follows each other one: a row for each part of the pairs.

    Pairs are added up within slices of 16 MB of text first.  Those that occur
    once are told apart: of them the hashes are kept, and how many each word is
    in.  The others keep their words, as places in the part's list of names.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches, 1 << 24):
            names, word = np.unique(word_keys(texts)[0], return_inverse=True)
            before = np.concatenate((np.zeros(1, np.int64), word[:-1]))  # ends have the smallest hash, 0
            pair, n = np.unique(before * len(names) + word, return_counts=True)
            before, word = np.divmod(pair, len(names))
            rows, place = [], np.zeros(len(names), _INDEX)
            for part, own in by_part(pair_keys(names[before], names[word], bits), parts):
                used = distinct(np.concatenate((before[own], word[own])))
                place[used] = np.arange(len(used))
                rows.append((part, squeeze(np.diff(names[used], prepend=np.uint64(0))), squeeze(np.diff(place[before[own]], prepend=_INDEX(0))),
                             squeeze(place[word[own]]), squeeze(n[own])))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary() if k else pa.int32()) for k, x in enumerate(zip(*rows))],
                                             ["part", "names", "before", "word", "n"])

    def merge(table: pa.Table) -> pa.Table:
        rows = [(np.cumsum(stretch(names, np.uint64), dtype=np.uint64), np.cumsum(stretch(before, _INDEX)), stretch(word, _INDEX), stretch(n, np.int64))
                for names, before, word, n in zip(*(table.column(c).to_pylist() for c in ("names", "before", "word", "n")))]
        names = distinct(np.concatenate([r[0] for r in rows]))
        places = [np.searchsorted(names, r[0]) for r in rows]
        pair = np.concatenate([at[r[1]] * len(names) + at[r[2]] for at, r in zip(places, rows)])
        order = np.argsort(pair)
        pair = pair[order]
        heads = np.flatnonzero(np.diff(pair, prepend=-1))
        n = np.add.reduceat(np.concatenate([r[3] for r in rows])[order], heads)
        before, word = np.divmod(pair[heads], len(names))
        one, more = np.flatnonzero(n == 1), np.flatnonzero(n > 1)
        counts = [np.bincount(x[one], minlength=len(names)).astype(_INDEX) for x in (word, before)]
        some = np.flatnonzero(counts[0] + counts[1])
        used = distinct(np.concatenate((before[more], word[more])))
        before, word, n = np.searchsorted(used, before[more]), np.searchsorted(used, word[more]), n[more]
        own = np.sort(pair_keys(names[np.divmod(pair[heads][one], len(names))[0]], names[pair[heads][one] % len(names)], bits))
        part = table.column("part")[0].as_py()
        known = {"part": part, "once_keys": pack_keys(own, parts), "once_names": squeeze(np.diff(names[some], prepend=np.uint64(0))),
                 "once_customers": squeeze(counts[0][some]), "once_followers": squeeze(counts[1][some]), "once": len(one), "twice": int((n == 2).sum())}
        return pa.table({c: pa.array([x], pa.binary() if isinstance(x, bytes) else pa.int32() if c == "part" else pa.int64())
                         for c, x in (known | _seated(names[used], before, word, n, np.ones_like(n), np.zeros_like(n))).items()})

    return (docs.select("text").mapInArrow(deal, "part int, names binary, before binary, word binary, n binary")
            .groupBy("part").applyInArrow(merge, _PAIRS + _REPEATED.removeprefix("part int")))


def _seated(names: np.ndarray, before: np.ndarray, word: np.ndarray, n: np.ndarray, tables: np.ndarray, kept: np.ndarray) -> dict:
    """A part's repeated pairs, packed, and what their tables add up to by word."""
    customers, followers = (np.bincount(x, tables, len(names)).astype(np.int64) for x in (word, before))
    return {"names": squeeze(np.diff(names, prepend=np.uint64(0))), "before": squeeze(before.astype(_INDEX)), "word": squeeze(word.astype(_INDEX)), "n": squeeze(n),
            "kept": squeeze(kept), "customers": squeeze(customers), "followers": squeeze(followers), "tables": int(tables.sum())}


def add_up(parts: DataFrame, names: str, customers: str, followers: str, kind: type) -> DataFrame:
    """All parts' tables by word: c, those that serve it, and f, those in the restaurant of what follows it."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, c, f in zip(*(x.to_pylist() for x in batch.columns)):
                yield pa.RecordBatch.from_arrays([pa.array(np.cumsum(stretch(own, np.uint64), dtype=np.uint64).view(np.int64)),
                                                  *(pa.array(stretch(x, kind).astype(np.int64)) for x in (c, f))], ["key", "c", "f"])
    return (parts.select(names, customers, followers).mapInArrow(rows, "key long, c long, f long")
            .groupBy("key").agg(F.sum("c").alias("c"), F.sum("f").alias("f")))


def discount_for(once: int | None, twice: int | None) -> float:
    """The discount that fits how many things occur once and twice."""
    return min(0.95, max(0.05, (once or 0) / max(1, (once or 0) + 2 * (twice or 0))))


def train(docs: DataFrame, *, sweeps: int = 4, keep: int = 2, strength: float = 1.0, seed: int = 5) -> Model:
    """Fit the model to all texts of ``docs``; predictions average the last ``keep`` of ``sweeps`` sweeps.

    Hashes of pairs have so many bits that an unseen pair is taken for a known one less than once in 10 million times.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_pylist()
            keys = np.zeros(len(own), np.uint64)
            some = [i for i, w in enumerate(own) if w]
            if some:
                keys[some] = word_hashes([own[i] for i in some])[0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], ["word", "n", "key"])

    steps, parts, zero = Steps(docs.sparkSession), task_count(docs), F.lit(0).cast("long")
    words = steps.write(count_words(docs).mapInArrow(keyed, "word binary, n long, key long"), "words")
    tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    bits = min(64, int(tokens).bit_length() + 24)
    pairs = steps.write(count_pairs(docs, parts, bits), "word-pairs")
    once, twice, repeated_tables = pairs.agg(F.sum("once"), F.sum("twice"), F.coalesce(F.sum("tables"), F.lit(0))).first()
    pair_discount = discount_for(once, twice)
    # A pair that occurs once has one table in every sweep; only the others are seated anew.
    repeated = pairs.select(*(x.split()[0] for x in _REPEATED.split(", ")))

    def gather(words: DataFrame, repeated: DataFrame) -> DataFrame:
        """The words with the customers and followers that the pairs' present tables give them."""
        return (words.join(add_up(repeated, "names", "customers", "followers", np.int64), "key", "left").fillna(0, ["c", "f"])
                .withColumns({"customers": F.col("single_customers") + F.col("c"), "followers": F.col("single_followers") + F.col("f")}).drop("c", "f"))

    single = add_up(pairs, "once_names", "once_customers", "once_followers", _INDEX)
    words = gather(words.join(single.withColumnsRenamed({"c": "single_customers", "f": "single_followers"}), "key", "left")
                   .fillna(0, ["single_customers", "single_followers"])
                   .withColumns({"tables": F.lit(1).cast("long"), "seated": F.lit(0.0), "kept": zero}), repeated)
    words = steps.write(words, "words")
    once_customers, twice_customers = words.agg(F.count_if(F.col("customers") == 1), F.count_if(F.col("customers") == 2)).first()
    discount = discount_for(once_customers, twice_customers)
    customers = (once or 0) + repeated_tables
    letters, total, samples = np.full(SYMBOLS ** (DEPTH + 1), -np.log(SYMBOLS), np.float32), vocabulary, []

    for turn in range(sweeps):
        keeps = int(turn >= sweeps - keep)

        def reseat(batches: Iterator[pa.RecordBatch], letters=letters, total=total, turn=turn) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                own, n = batch.column("word").to_pylist(), batch.column("customers").to_numpy()
                # Seeded by its words, so that a repeated task draws the same.
                rng = np.random.default_rng([seed, turn, len(own), int(n.sum())])
                tables = seat(n, (strength + discount * total) * spelled(own, letters), discount, rng)
                yield pa.RecordBatch.from_arrays([pa.array(tables) if name == "tables" else batch.column(name) for name in batch.schema.names],
                                                 batch.schema.names)

        def letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(SYMBOLS ** (DEPTH + 1), np.int64)
            for batch in batches:
                if len(batch):
                    own = batch.column(0).to_pylist()
                    cell, _ = _spell(own)
                    counts += np.bincount(cell, np.repeat(batch.column(1).to_numpy(), [len(w) + 1 for w in own]), len(counts)).astype(np.int64)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["cell", "n"])

        seated = (F.col("customers") - discount * F.col("tables")) / (strength + customers)
        words = steps.write(words.mapInArrow(reseat, words.schema).withColumn("seated", F.col("seated") + keeps * seated), "words")
        cells = words.select("word", "tables").mapInArrow(letter_counts, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()  # at most SYMBOLS ** 4 rows
        spelt = np.zeros(SYMBOLS ** (DEPTH + 1), np.int64)
        spelt[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
        total = words.agg(F.coalesce(F.sum("tables"), F.lit(0))).first()[0]
        restaurants = Letters(spelt, seed + turn)
        for _ in range(3):
            restaurants.sweep()
        letters = restaurants.log_probabilities()
        sample = Sample(letters, total, customers)
        samples = [*samples, sample][-keep:]

        def weigh(batches: Iterator[pa.RecordBatch], sample=sample) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    p = batch.column(2).to_numpy() + new_table(sample, discount, strength) * spelled(batch.column(1).to_pylist(), sample.letters)
                    yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p), batch.column(3)], ["key", "p", "followers"])

        def names_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, names in zip(*(x.to_pylist() for x in batch.columns)):
                    own = np.cumsum(stretch(names, np.uint64), dtype=np.uint64).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), part, np.int32)), pa.array(own)], ["part", "key"])

        def reseat_pairs(own: pa.Table, known: pa.Table, *, turn=turn, keeps=keeps) -> pa.Table:
            row = own.to_pylist()[0]
            names = np.cumsum(stretch(row["names"], np.uint64), dtype=np.uint64)
            order = np.argsort(known.column("key").to_numpy().view(np.uint64))  # one row for each name
            p, followers = (known.column(c).to_numpy()[order] for c in ("p", "followers"))
            before, word, n, kept = (stretch(row[c], kind) for c, kind in (("before", _INDEX), ("word", _INDEX), ("n", np.int64), ("kept", np.int64)))
            tables = seat(n, (strength + pair_discount * followers[before]) * p[word], pair_discount, np.random.default_rng([seed, turn, len(n), int(n.sum())]))
            new = row | _seated(names, before, word, n, tables, kept + keeps * tables)
            return pa.table({c: pa.array([new[c]], own.schema.field(c).type) for c in own.column_names})

        figures = words.select("key", "word", seated.alias("seated"), "followers").mapInArrow(weigh, "key long, p double, followers long")
        asked = repeated.select("part", "names").mapInArrow(names_of, "part int, key long")
        repeated = steps.write(repeated.groupBy("part").cogroup(asked.hint("merge").join(figures, "key").groupBy("part")).applyInArrow(reseat_pairs, _REPEATED), "repeated-pairs")
        words = gather(words.drop("customers", "followers"), repeated)
        if keeps:
            words = words.withColumn("kept", F.col("kept") + F.col("followers"))
        customers = (once or 0) + repeated.agg(F.coalesce(F.sum("tables"), F.lit(0))).first()[0]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                by_spelling = np.mean([new_table(x, discount, strength) * spelled(batch.column(0).to_pylist(), x.letters) for x in samples], 0)
                part = (batch.column(1).to_numpy().view(np.uint64) % np.uint64(parts)).astype(np.int32)
                p = batch.column(3).to_numpy() / len(samples) + by_spelling
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(part), batch.column(2), pa.array(p), batch.column(4), pa.array(by_spelling)],
                                                 ["word", "key", "part", "n", "probability", "rest", "by_spelling"])

    def once_above(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, keys, n in zip(*(x.to_pylist() for x in batch.columns)):
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([keys], pa.binary()), pa.array([squeeze(np.full(n, 1 - pair_discount, np.float32))], pa.binary())],
                                                 ["part", "keys", "above"])

    def repeated_above(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, names, before, word, n, kept in zip(*(x.to_pylist() for x in batch.columns)):
                names = np.cumsum(stretch(names, np.uint64), dtype=np.uint64)
                keys = pair_keys(names[stretch(before, _INDEX)], names[stretch(word, _INDEX)], bits)
                order = np.argsort(keys)
                above = stretch(n, np.int64) - pair_discount * stretch(kept, np.int64) / len(samples)
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([pack_keys(keys[order], parts)], pa.binary()),
                                                  pa.array([squeeze(above[order].astype(np.float32))], pa.binary())], ["part", "keys", "above"])

    rest = (strength + pair_discount * F.col("kept") / len(samples)) / (strength + F.col("n"))
    words = steps.write(words.select("word", "key", "n", "seated", rest.alias("rest")).mapInArrow(
        predict, "word binary, key long, part int, n long, probability double, rest double, by_spelling double"), "words")
    known = words.agg(F.coalesce(F.sum("by_spelling"), F.lit(0.0))).first()[0]
    unknown = np.mean([new_table(x, discount, strength) for x in samples]) - known
    packed = "part int, keys binary, above binary"
    above = steps.write(pairs.select("part", "once_keys", "once").mapInArrow(once_above, packed)
                        .union(repeated.select("part", "names", "before", "word", "n", "kept").mapInArrow(repeated_above, packed)), "pairs")
    steps.remove("word-pairs")
    steps.remove("repeated-pairs")
    return Model(words.drop("by_spelling"), above, parts, bits, tokens, vocabulary, float(unknown), strength)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities).

    The documents are dealt into chunks.  Each chunk asks every part of the
    model for its distinct words and pairs once, as packed sorted hashes, and
    gets their figures in the same order.
    A null or empty text consists of its end alone; repeated rows are scored alike.
    """
    chunks = task_count(docs)
    placed = (docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int").alias("chunk"))
              .repartition(chunks, "chunk"))
    tokens, vocabulary, unknown, strength, parts, bits = model.tokens, model.distinct, model.unknown, model.strength, model.parts, model.bits
    kinds = {"n": np.int64, "value": np.float32, "rest": np.float32}

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All words and pairs, the number of tokens per text, and the distinct keys among them."""
        words, counts = word_keys([(t.as_py() or "").encode() for t in table.column("text")])
        pairs = pair_keys(words_before(words), words, bits)
        return words, pairs, counts, distinct(np.concatenate((words, pairs)))

    def ask(table: pa.Table) -> pa.Table:
        own = keys_of(table)[3]
        rows = [(part, pack_keys(own[at], parts)) for part, at in by_part(own, parts)]
        return pa.table({"chunk": pa.array([table.column("chunk")[0].as_py()] * len(rows), pa.int32()),
                         "part": pa.array([r[0] for r in rows], pa.int32()), "keys": pa.array([r[1] for r in rows], pa.binary())})

    def pack_words(table: pa.Table) -> pa.Table:
        table = table.take(np.argsort(table.column("key").to_numpy().view(np.uint64)))
        cells = {"keys": pack_keys(table.column("key").to_numpy().view(np.uint64), parts)} | {
            c: squeeze(table.column(c).to_numpy().astype(kind)) for c, kind in kinds.items()}
        return pa.table({"part": table.column("part")[:1], **{c: pa.array([x], pa.binary()) for c, x in cells.items()}})

    def answer(asked: pa.Table, figures: pa.Table) -> pa.Table:
        part = (asked if len(asked) else figures).column("part")[0].as_py()
        rows = figures.to_pylist()
        keys = np.concatenate([np.zeros(0, np.uint64), *(unpack_keys(r["keys"], parts, part) for r in rows)])
        order = np.argsort(keys)
        keys = np.append(keys[order], np.uint64(0))  # the last place stands for what is unknown
        sizes = [int.from_bytes(r["keys"][:8], "little") for r in rows]
        values = {c: np.append(np.concatenate([np.zeros(0, kind), *(stretch(r[c], kind) if r[c] else np.zeros(n, kind) for r, n in zip(rows, sizes))])[order], kind(0))
                  for c, kind in kinds.items()}
        found = {c: [] for c in kinds}
        for own in asked.column("keys").to_pylist():
            own = unpack_keys(own, parts, part)
            at = np.searchsorted(keys[:-1], own)
            at = np.where(keys[at] == own, at, len(keys) - 1)
            for c in kinds:
                found[c].append(squeeze(values[c][at]))
        return pa.table({"chunk": asked.column("chunk"), "part": asked.column("part"), **{c: pa.array(x, pa.binary()) for c, x in found.items()}})

    def rate(texts: pa.Table, known: pa.Table) -> pa.Table:
        words, pairs, counts, keys = keys_of(texts)
        known = known.sort_by("part")
        order = np.concatenate([np.zeros(0, np.int64), *(at for _, at in by_part(keys, parts))])
        n, value, rest = (np.empty(len(keys), kind if kind is np.int64 else float) for kind in kinds.values())
        for column, (c, kind) in zip((n, value, rest), kinds.items()):
            column[order] = np.concatenate([np.zeros(0, kind), *(stretch(x, kind) for x in known.column(c).to_pylist())])
        at, pair = np.searchsorted(keys, words), np.searchsorted(keys, pairs)
        before = np.concatenate((np.searchsorted(keys, np.zeros(1, np.uint64)), at[:-1]))[:len(at)]
        is_known = n > 0
        p = value[pair] / (strength + n[before]) + np.where(is_known, rest, 1.0)[before] * np.where(is_known, value, unknown)[at]
        base = np.log10((n[at] + 0.1) / (tokens + 0.1 * (vocabulary + 1)))
        starts = np.cumsum(counts) - counts
        return pa.table({"doc_id": texts.column("doc_id"), "n_tokens": counts.astype(np.int64), "n_known": np.add.reduceat(is_known[at].astype(np.int64), starts),
                         "train_tokens": np.full(len(counts), tokens, np.int64), "base_score": np.add.reduceat(base, starts),
                         "score": np.add.reduceat(np.log10(p), starts)})

    asked = placed.groupBy("chunk").applyInArrow(ask, "chunk int, part int, keys binary")
    none = F.lit(None).cast("binary")
    figures = (model.words.select("part", "key", "n", F.col("probability").alias("value"), "rest").groupBy("part")
               .applyInArrow(pack_words, "part int, keys binary, n binary, value binary, rest binary")
               .union(model.pairs.select("part", "keys", none, "above", none)))
    known = asked.groupBy("part").cogroup(figures.groupBy("part")).applyInArrow(answer, "chunk int, part int, n binary, value binary, rest binary")
    return placed.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        rate, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out(doc_id: Column) -> Column:
    """True for the tenth of all documents that the model must not learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 10 == 0
