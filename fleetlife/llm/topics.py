"""Topics of a corpus, learned from the words of all its documents.

A document's words are added up in a few hashed dimensions.  What its language
usually says is taken off, so that topics are not just languages, and k-means
groups what is left.  All figures are whole numbers: sums don't depend on
how the rows are dealt, so neither do the topics.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.common import text_slices, word_hashes, written
from fleetlife.llm.tokens import WordCounter, encoder, ship
from fleetlife.operators.sizing import join_checked

DIMENSIONS = 64


def word_sums(texts: list[bytes]) -> np.ndarray:
    """One row per text: how its words fall into the dimensions, counted up or down by their hash.

    Relative to the text's length; some fifty words weigh half as much as very many.
    """
    words, counts = word_hashes(texts)
    place = np.repeat(np.arange(len(texts)), counts) * DIMENSIONS + (words % np.uint64(DIMENSIONS)).astype(np.int64)
    sign = np.where(words >> np.uint64(63), 1.0, -1.0)
    sums = np.bincount(place, sign, len(texts) * DIMENSIONS).reshape(-1, DIMENSIONS)
    return np.rint(4096 * sums / (counts[:, None] + 50)).astype("<i2")


def measure(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``_tokens``, each text's number of tokens (at least 1), and ``_words``, its word sums."""
    name = ship(docs.sparkSession, tokenizer)

    @F.arrow_udf("tokens long, words binary")
    def measured(text: pa.Array) -> pa.Array:
        count, tokens, words = encoder(name, WordCounter).count, [], []
        for _, raw in text_slices([pa.RecordBatch.from_arrays([text], ["text"])]):
            tokens += [max(1, count(t)) for t in raw]
            words += [row.tobytes() for row in word_sums(raw)]
        return pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(words, pa.binary())], ["tokens", "words"])

    found = docs.withColumn("_measured", measured("text"))
    return found.select(*docs.columns, F.col("_measured.tokens").alias("_tokens"), F.col("_measured.words").alias("_words"))


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(rows), "<i2").reshape(-1, DIMENSIONS).astype(np.int64)


def nearest(centres: np.ndarray) -> Column:
    """The number of the centre that ``_words`` lies nearest to."""
    @F.pandas_udf("int")
    def topic(words: pd.Series) -> pd.Series:
        return pd.Series(((centres ** 2).sum(1) - 2 * _matrix(words) @ centres.T).argmin(1).astype("int32"))
    return topic("_words")


def mean_words(df: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` the mean of ``_words``, added up within each batch first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                place, values = pd.factorize(batch.column(0).to_pandas(), use_na_sentinel=False)
                sums = np.zeros((len(values), DIMENSIONS), np.int64)
                np.add.at(sums, place, _matrix(batch.column(1).to_pandas()))
                own = pa.array(np.repeat(np.asarray(values, object), DIMENSIONS), batch.schema.field(0).type, from_pandas=True)
                yield pa.RecordBatch.from_arrays([own, pa.array(np.tile(np.arange(DIMENSIONS), len(values))), pa.array(sums.ravel()),
                                                  pa.array(np.repeat(np.bincount(place), DIMENSIONS))], ["key", "dimension", "total", "n"])

    kind = df.schema[key].dataType.simpleString()
    sums = df.select(key, "_words").mapInArrow(add, f"key {kind}, dimension long, total long, n long")
    means = sums.groupBy("key", "dimension").agg(F.round(F.sum("total") / F.sum("n")).cast("int").alias("mean"))
    return means.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("dimension", "mean"))).getField("mean").alias("mean"))


def first_centres(points: np.ndarray, most: int, seed: int = 5) -> np.ndarray:
    """Up to ``most`` of the points, each drawn by its squared distance from those drawn before it."""
    rng, chosen = np.random.default_rng(seed), [0]
    away = ((points - points[0]) ** 2).sum(1)
    while len(chosen) < most and away.any():
        upto = np.cumsum(away)
        chosen.append(int(np.searchsorted(upto, rng.integers(upto[-1]), "right")))
        away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(1))
    return points[chosen]


def with_topics(measured: DataFrame, topics: int = 16, rounds: int = 5) -> DataFrame:
    """``measured`` (see ``measure``) with ``_topic`` instead of ``_words``: 0 up to ``topics`` - 1.

    The first centres are drawn from 1,024 documents chosen by hash; then ``rounds``
    passes over all documents move them.
    """
    usual = mean_words(measured, "lang").select(F.col("key").alias("_lang"), F.col("mean").alias("_usual"))

    @F.pandas_udf("binary")
    def beyond(words: pd.Series, mean: pd.Series) -> pd.Series:
        rest = _matrix(words) - np.concatenate(mean.to_numpy()).reshape(-1, DIMENSIONS)
        return pd.Series([row.tobytes() for row in rest.astype("<i2")], dtype=object)

    centred = (join_checked(measured, usual, F.col("lang").eqNullSafe(F.col("_lang")), "inner")
               .withColumn("_words", beyond("_words", "_usual")).drop("_lang", "_usual"))
    points = written(centred.select("_words"), "word-sums")
    some = points.distinct().orderBy(F.xxhash64("_words"), "_words").limit(1024).toPandas()["_words"]  # 128 bytes each
    if some.empty:
        return measured.withColumn("_topic", F.lit(0)).drop("_words")
    centres = first_centres(_matrix(some), topics)
    for _ in range(rounds):
        moved = centres.copy()
        for row in mean_words(points.withColumn("topic", nearest(centres)), "topic").collect():  # one row per topic
            moved[row["key"]] = row["mean"]
        if (moved == centres).all():
            break
        centres = moved
    return centred.withColumn("_topic", nearest(centres)).drop("_words")
