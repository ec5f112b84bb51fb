"""Locality-sensitive digests of texts: similar texts get similar fingerprints.

Triplets of bytes are hashed into buckets and counted; the digest keeps, per
bucket, which quartile of the text's own counts it falls into, and the text's
length on a log scale.  A changed sentence moves few buckets, so two digests
compare by how far their quartiles lie apart, up to the distance that unrelated
texts with as many filled buckets have.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.common import task_count

BUCKETS = 256
#: Places of a triplet's bytes: wide enough to span words, so that what a text
#: says weighs more than which language it is in.
REACH = (0, 4, 9)
_BLOCK = 1 << 16


def bucket_counts(raw: bytes) -> np.ndarray:
    """How many byte triplets of ``raw`` fall into each bucket; memory does not grow with the text.

    Zeros follow the last byte, so that every byte starts a triplet, also in a short text.
    """
    total = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(raw), _BLOCK):
        n = min(_BLOCK, len(raw) - at)
        data = np.frombuffer(raw[at:at + n + REACH[-1]].ljust(n + REACH[-1], b"\0"), np.uint8).astype(np.uint32)
        key = data[:n] | data[REACH[1]:n + REACH[1]] << np.uint32(8) | data[REACH[2]:n + REACH[2]] << np.uint32(16)
        total += np.bincount((key * np.uint32(2654435769)) >> np.uint32(24), minlength=BUCKETS)
    return total


def digest(text: str | None) -> str:
    """Two hex digits for the length, then two bits per bucket; a null text is an empty one."""
    raw = (text or "").encode()
    counts = bucket_counts(raw)
    cuts = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    code = np.searchsorted(cuts, counts).astype(np.uint8).reshape(-1, 4)
    packed = code[:, 0] << 6 | code[:, 1] << 4 | code[:, 2] << 2 | code[:, 3]
    length = round(8 * np.log2(1 + len(raw)))  # no text reaches 4 GB, where this would need a third digit
    return f"{length:02x}{packed.tobytes().hex()}"


def _codes(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    return raw[:, 0].astype(np.int16), ((raw[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3).reshape(len(raw), -1).astype(np.int16)


def compare(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness from 0 to 1 of two columns of digests: 1 for equal ones, null where either is null."""
    known = a.notna() & b.notna()
    out = pd.Series(np.nan, a.index)
    if known.any():
        (la, ca), (lb, cb) = _codes(a[known]), _codes(b[known])
        # The mean distance if b's buckets were shuffled: 1.25 for long texts, less the fewer buckets are filled.
        unrelated = np.zeros(len(ca))
        for k in (1, 2, 3):
            pa, pb = (ca >= k).mean(1), (cb >= k).mean(1)
            unrelated += pa * (1 - pb) + pb * (1 - pa)
        # One doubling of the length counts like an eighth of that.
        apart = np.abs(ca - cb).mean(1) / np.maximum(unrelated, 1e-9) + np.maximum(0, np.abs(la - lb) - 8) / 64
        out[known] = 1 - np.minimum(1, apart)
    return out


def fingerprint(text: Column) -> Column:
    """The digest of a text column."""
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(digest, na_action=None)
    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two digest columns, from 0 (unrelated) to 1 (equal)."""
    @F.pandas_udf("double")
    def of(x: pd.Series, y: pd.Series) -> pd.Series:
        return compare(x, y)
    return of(a, b)


def _beside_next(derive: Callable[[str, str], str]):
    names = ["doc_id", "n_chars", "fingerprint", "derived_sha256", "derived_fingerprint", "next_fingerprint"]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rows = None, []
        for batch in batches:
            for doc, text, part, lent in zip(*(batch.column(k) for k in range(4))):
                doc, text, part, lent = doc.as_py(), text.as_py(), part.as_py(), lent.as_py()
                own = digest(text)
                if last and last[2] == part and not last[3]:
                    made = derive(last[1], text)
                    rows.append((last[0], len(last[1]), last[4], hashlib.sha256(made.encode()).hexdigest(), digest(made), own))
                last = (doc, text, part, lent, own)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, types)], names)
            rows = []
    return run


def beside_next(docs: DataFrame, derive: Callable[[str, str], str]) -> DataFrame:
    """Fingerprints of every document, of the one after it, and of a text that ``derive`` makes of the two.

    Documents (doc_id, text) follow each other by descending doc_id, and the first
    follows the last.  Columns: doc_id, n_chars (code points), fingerprint,
    derived_sha256, derived_fingerprint and next_fingerprint.  Texts are compared
    where they are held, so only digests leave a task.

    A null text counts as empty.  Rows without an id are left out; rows that
    share one follow each other by text.  An empty table gives no rows, and other
    columns are not read.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Ranges of ids with about as many documents each; the top one of a range
    # also goes to the range above, whose last document it follows.
    n = task_count(docs)
    place = docs.withColumn("at", F.col("doc_id").cast("double"))
    edges = sorted(set(place.approxQuantile("at", [i / n for i in range(1, n)], 0.25 / n))) or [0.0]
    placed = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol="at", outputCol="part").transform(place).withColumn("part", F.col("part").cast("int"))
    tops = placed.groupBy("part").agg(F.max("doc_id").alias("top")).orderBy("part").collect()  # one row per range
    above = {r["top"]: tops[(k + 1) % len(tops)]["part"] for k, r in enumerate(tops)} or {0: 0}
    lent = F.create_map(*(F.lit(x) for pair in above.items() for x in pair))[F.col("doc_id")]
    dealt = placed.select("doc_id", "text", F.explode(F.array_compact(F.array(
        F.struct("part", F.lit(False).alias("lent")), F.when(lent.isNotNull(), F.struct(lent.alias("part"), F.lit(True).alias("lent")))))).alias("to"))
    return (dealt.select("doc_id", "text", "to.part", "to.lent").repartition(n, "part").sortWithinPartitions("part", "lent", F.desc("doc_id"), "text")
            .mapInArrow(_beside_next(derive), "doc_id long, n_chars long, fingerprint string, derived_sha256 string, derived_fingerprint string, next_fingerprint string"))
