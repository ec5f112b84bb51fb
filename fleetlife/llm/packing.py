"""Packing token sequences into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into full pieces; then every piece is
placed whole.  Pieces are packed in large groups by bin completion: take the
longest piece left, list the fillings of the rest of its sequence that no other
filling dominates, and branch over them, pruning where the space wasted so far
rules out beating the best known packing.  A best-fit-decreasing packing is the
first such incumbent, and wherever it meets the lower bound nothing is searched.
Otherwise the fullest filling is settled sequence by sequence, and branching
goes over small batches of sequences, so that large groups gain as small ones do.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.common import written
from fleetlife.llm.tokens import encoder, ship

LENGTH = 2048


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Best fit, longest first: each piece goes where it leaves the least room."""
    order = np.argsort(-lengths, kind="stable")
    open_: list[tuple[int, int]] = []  # room left and sequence, ascending
    bins: list[list[int]] = []
    for i in order.tolist():
        n = int(lengths[i])
        at = bisect_left(open_, (n, -1))
        if at < len(open_):
            room, b = open_.pop(at)
        else:
            room, b = size, len(bins)
            bins.append([])
        bins[b].append(i)
        if room > n:
            insort(open_, (room - n, b))
    return bins


def fillings(counts: dict[int, int], room: int, limit: int, *, one_full: bool = False) -> list[tuple[int, ...]]:
    """Up to ``limit`` undominated ways to fill ``room`` from the lengths in stock, fullest first.

    A filling is dominated if one more piece in stock would fit beside it.
    With ``one_full``, the first filling that leaves no room ends the search.
    """
    sizes = sorted((n for n, c in counts.items() if c and n <= room), reverse=True)
    found: list[tuple[int, tuple[int, ...]]] = []
    tries = [(0, room, 0, (), room + 1)]  # size, room left, taken of that size, filling, smallest size skipped
    visits = 50 * limit + room  # enough for one filling even of single tokens
    while tries and len(found) < limit and visits:
        visits -= 1
        k, left, taken, chosen, skipped = tries.pop()
        while k < len(sizes) and (sizes[k] > left or taken >= counts[sizes[k]]):
            k, taken = k + 1, 0
        if k < len(sizes):
            n = sizes[k]
            if k + 1 < len(sizes):
                tries.append((k + 1, left, 0, chosen, min(skipped, n)))
            tries.append((k, left - n, taken + 1, (*chosen, n), skipped))
        elif skipped > left:
            found.append((left, chosen))
            if one_full and not left:
                break
    return [c for _, c in sorted(found, key=lambda x: x[0])]


def bin_completion(lengths: np.ndarray, size: int, *, steps: int = 100, width: int = 24) -> list[list[int]]:
    """Packing of ``lengths`` (each at most ``size``) by branch and bound.

    ``steps`` are the branches of every batch, however many there are, besides those
    that it needs to fill its sequences, and ``width`` the fillings per branch.
    The best packing found is returned, which is optimal whenever it meets the
    bound of total length over ``size``.
    """
    best = best_fit(lengths, size)
    least = -(-int(lengths.sum()) // size)
    if len(best) <= least:
        return best
    settled = _settle(lengths, size, width)
    if len(settled) <= len(best):
        best = settled
    gained = True
    while gained and len(best) > least:
        gained, packed = False, []
        batches = _batches(best, lengths, size)
        for batch in batches:
            own = [i for b in batch for i in b]
            found = _search(lengths[own], size, len(batch), 2 * len(batch) + steps, width)
            gained |= found is not None
            packed += batch if found is None else [[own[i] for i in b] for b in found]
        best = packed
    return best


def _settle(lengths: np.ndarray, size: int, width: int) -> list[list[int]]:
    """Packing that gives the longest piece left its fullest filling, again and again."""
    places: dict[int, list[int]] = {}
    for i in np.argsort(-lengths, kind="stable").tolist():
        places.setdefault(int(lengths[i]), []).append(i)
    counts = {n: len(p) for n, p in places.items()}
    bins = []
    while counts:
        top = next(iter(counts))  # lengths are held in descending order
        counts[top] -= 1
        way = (top, *fillings(counts, size - top, width, one_full=True)[0])
        counts[top] += 1
        need = Counter(way)
        # The filling stays the fullest for as long as its pieces last.
        for _ in range(min(counts[n] // k for n, k in need.items())):
            bins.append([places[n].pop() for n in way])
        for n in need:
            counts[n] = len(places[n])
            if not counts[n]:
                del counts[n]
    return bins


def _batches(bins: list[list[int]], lengths: np.ndarray, size: int, full: int = 16) -> list[list[list[int]]]:
    """The sequences in batches that each have room for one sequence's worth, with up to ``full`` full ones each.

    Full sequences beyond that make up batches of their own, which have nothing to gain.
    """
    room = [size - int(lengths[b].sum()) for b in bins]
    order = sorted(range(len(bins)), key=lambda b: -room[b])
    batches: list[list[list[int]]] = [[]]
    free = 0
    for at, b in enumerate(order):
        if not room[b]:
            break
        if free >= size:
            batches.append([])
            free = 0
        batches[-1].append(bins[b])
        free += room[b]
    else:
        at = len(order)
    if free < size and len(batches) > 1:
        last = batches.pop()
        batches[-1] += last
    rest = [bins[b] for b in order[at:]]
    share = min(full, -(-len(rest) // len(batches)))
    for k, batch in enumerate(batches):
        batch += rest[k * share:(k + 1) * share]
    left = rest[len(batches) * share:]
    return [*batches, left] if left else batches


def _search(lengths: np.ndarray, size: int, known: int, steps: int, width: int) -> list[list[int]] | None:
    """A packing into fewer than ``known`` sequences, if the search meets one."""
    places: dict[int, list[int]] = {}
    for i, n in enumerate(lengths.tolist()):
        places.setdefault(n, []).append(i)
    counts = {n: len(p) for n, p in places.items()}
    spare = (known - 1) * size - int(lengths.sum())
    if spare < 0:
        return None
    done: list[tuple[int, ...]] = []
    # Each level holds the fillings not yet tried and the waste before it.
    levels: list[tuple[int, int, Iterator[tuple[int, ...]]]] = []

    def descend(waste: int) -> None:
        top = max(n for n, c in counts.items() if c)
        counts[top] -= 1
        levels.append((top, waste, iter(fillings(counts, size - top, width))))

    descend(0)
    while levels and steps:
        top, waste, ways = levels[-1]
        if len(done) == len(levels):  # back from a branch that failed
            for n in done.pop()[1:]:
                counts[n] += 1
        way = next(ways, None)
        now = waste + size - top - sum(way or ())
        if way is None or now > spare:  # fullest first: the others waste more
            levels.pop()
            counts[top] += 1
            continue
        steps -= 1
        for n in way:
            counts[n] -= 1
        done.append((top, *way))
        if not any(counts.values()):
            return [[places[n].pop() for n in b] for b in done]
        descend(now)
    return None


def token_pieces(docs: DataFrame, tokenizer: str, *, size: int = LENGTH, end: int = 0) -> DataFrame:
    """Each document's ids and ``end``, cut where longer than ``size``; with length and checksum.

    Reads ``doc_id`` and ``text``; a null or empty text gives one piece that
    holds ``end`` alone.
    """
    name = ship(docs.sparkSession, tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(name).encode
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py(), end)
                rows.extend((doc, k, at, len(ids[at:at + size]), zlib.crc32(ids[at:at + size].tobytes()))
                            for k, at in enumerate(range(0, len(ids), size)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, *, size: int = LENGTH, group: int = 50_000) -> DataFrame:
    """Place every piece: adds ``sequence_id`` and ``offset`` to the pieces.

    ``pieces`` needs ``length`` (1 to ``size``).  Groups of about ``group``
    pieces, dealt out evenly, are packed side by side; each can leave at most
    its last sequences unfilled, a share that vanishes in so large a group.
    Ids are unique but not contiguous.  No pieces give no rows.
    """
    pieces = written(pieces, "pieces")
    groups = max(1, -(-pieces.count() // group))
    key = F.pmod(F.xxhash64(*pieces.columns), F.lit(groups))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for b, members in enumerate(bin_completion(lengths, size)):
            sequence[members] = b
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        first = int(rows["_group"].iat[0])
        return rows.drop(columns="_group").assign(sequence_id=sequence * groups + first, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.withColumn("_group", key).groupBy("_group").applyInPandas(
        place, f"{schema}, sequence_id long, offset long")
