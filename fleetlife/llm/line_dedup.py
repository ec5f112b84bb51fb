"""Drops lines that many documents share, such as menus, licences and notices.

Every text is taken apart into normalised lines, each a 64-bit hash with its
document and position.  Documents are counted per hash, and the lines of hashes
that reach the threshold are found again by a join.  Each text is then put
together from its remaining positions.  Only hashes and positions travel for the
counts; a line that is in most documents is counted within each task first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.common import let, text_slices, written


def line_keys(raw: bytes, min_chars: int = 1) -> tuple[list[int], list[int]]:
    """Position and hash of each line whose key has at least ``min_chars`` code points.

    A line's key is the line without white space at its ends and with A-Z as a-z.
    """
    places, hashes = [], []
    for place, line in enumerate(raw.lower().split(b"\n")):
        key = line.strip()
        if len(key) >= min_chars and (min_chars < 2 or len(key.decode()) >= min_chars):
            places.append(place)
            hashes.append(xxhash.xxh3_64_intdigest(key))
    return places, hashes


def _exploded(min_chars: int):
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            found = [line_keys(raw, min_chars) for raw in texts]
            parents = pa.array(np.repeat(np.arange(len(found)), [len(p) for p, _ in found]))
            places = pa.array(np.fromiter((p for ps, _ in found for p in ps), np.int32))
            hashes = pa.array(np.fromiter((h for _, hs in found for h in hs), np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(parents), batch.column(1).take(parents), places, hashes], ["doc_id", "row", "place", "line"])
    return lines


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """doc_id, text, n_lines and n_dropped of every row of ``docs`` (doc_id, text).

    Lines whose key has at least ``min_chars`` code points and is found in at
    least ``min_documents`` documents go, from every document; the others stay,
    joined by line breaks.  ``n_lines`` counts the lines before that.

    A null or empty text is one empty line.  Rows equal in id and text are one
    document for the counts, and each comes back; other rows, null ids included,
    are documents of their own.  An empty table gives no rows.  Columns other
    than the two named are not passed on.  Hashes of 64 bits tell lines apart.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    lines = written(docs.select("doc_id", "row", "text").mapInArrow(
        _exploded(min_chars), f"doc_id {id_type}, row long, place int, line long"), "lines")
    # Written first: a join of two written tables is split where one line is in very many documents.
    shared = written(lines.groupBy("line").agg(F.count_distinct("row").alias("n")).where(F.col("n") >= min_documents).select("line"), "shared-lines")
    gone = lines.join(shared, "line").groupBy(F.col("doc_id").alias("of"), F.col("row").alias("of_row")).agg(F.collect_set("place").alias("gone"))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("row") == F.col("of_row"))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
    stay = F.array_except(F.sequence(F.lit(0), n_lines - 1), "gone")
    kept = let(F.split("text", "\n"), lambda parts: F.array_join(F.transform(stay, lambda at: F.get(parts, at)), "\n"))
    return docs.join(gone, same, "left").select(
        "doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        n_lines.cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))
