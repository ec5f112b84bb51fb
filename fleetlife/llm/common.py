"""What the corpus operators share: shared-folder tables, text slices and word hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.session import run_dir, ship_library

#: Bytes that separate words; ``bytes.split()`` separates at exactly these.
SPACES = b" \t\n\v\f\r"
#: A word: anything between those separators.
WORD = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Tables that a job of several steps writes under the shared folder.

    Writing a table again removes the version before, and every write removes
    its own shuffle files, so the disk holds one step at a time.  A DataFrame
    that reads a removed version can't be used any more.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as Parquet in place of the former ``name``, and read back."""
        path, setting = run_dir(self.spark, name), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        before = self.spark.conf.get(setting, "false")
        self.spark.conf.set(setting, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(setting, before)
        self.remove(name)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, name: str) -> None:
        """Delete what was written as ``name``, if anything."""
        if name in self.paths:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def squeeze(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of the same place value side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + (pa.compress(planes, codec="zstd", asbytes=True) if planes else b"")


def stretch(raw: bytes, kind: type) -> np.ndarray:
    """The numbers that ``squeeze`` packed, of type ``kind``."""
    n, width = int.from_bytes(raw[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(raw[8:], n * width, codec="zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, n).T).view(kind).reshape(-1)


def task_count(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which follows the size of the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_slices(batches: Iterable[pa.RecordBatch], limit: int = 1 << 18) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Pieces of the batches with at most ``limit`` bytes of text (or one document each).

    The last column holds the text; a null text counts as empty.
    """
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        start, size, held = 0, 0, []
        for i, text in enumerate(texts):
            raw = (text.as_py() or "").encode()
            if held and size + len(raw) > limit:
                yield batch.slice(start, len(held)), held
                start, size, held = i, 0, []
            held.append(raw)
            size += len(raw)
        if held:
            yield batch.slice(start, len(held)), held


_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += _U(32)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> _U(33))
    x *= _U(0xFF51AFD7ED558CCD)
    x ^= x >> _U(33)
    x *= _U(0xC4CEB9FE1A85EC53)
    x ^= x >> _U(33)
    return x


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as many as needed so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            k = len(self.up)
            self.up = np.concatenate((self.up, self.up * _U(pow(_BASE, k, 1 << 64))))
            self.down = np.concatenate((self.down, self.down * _U(pow(_BASE, -k, 1 << 64))))
        return self.up, self.down


_POWERS = _Powers()


def _hash_words(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of ``raw``, which ends with a separator."""
    data = np.frombuffer(raw, np.uint8)
    space = _SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edge = np.concatenate((np.zeros(1, edge.dtype), edge))
    start, end = edge[0::2], edge[1::2]
    up, down = _POWERS.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data] + _U(1)) * up[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start]), start


def word_hashes(texts: list[bytes], block: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z read as a-z, and the number of words of each text.

    Texts are hashed in blocks cut between words, so memory does not grow with a text.
    """
    raw = b"\n".join(texts) + b"\n"
    ends = np.cumsum([len(t) + 1 for t in texts])
    hashes, starts, at = [], [], 0
    while at < len(raw):
        stop = min(len(raw), at + block)
        while stop < len(raw) and raw[stop - 1] not in SPACES:
            stop += 1
        h, s = _hash_words(raw[at:stop])
        hashes.append(h)
        starts.append(s + at)
        at = stop
    upto = np.searchsorted(np.concatenate(starts), ends)
    return np.concatenate(hashes), np.diff(upto, prepend=0)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Each text's distinct word shingles as sorted 64-bit hashes.

    A text of fewer than ``width`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    words, counts = word_hashes(texts)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled += words[k:len(rolled) + k] * _U(pow(_BASE, k + 1, 1 << 64))
    rolled = mix(rolled)
    sets, at = [], 0
    for n in counts.tolist():
        if n >= width:
            own = np.sort(rolled[at:at + n - width + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            own = own[keep]
        elif n:
            whole = sum(int(w) * pow(_BASE, k + 1, 1 << 64) for k, w in enumerate(words[at:at + n]))
            own = mix(np.array([(whole + n) % (1 << 64)], np.uint64))
        else:
            own = rolled[:0]
        sets.append(own)
        at += n
    return sets
