"""Mixing a corpus to target shares of source, language and topic.

Tokens are counted by a tokenizer, and topics are learned from the words.
Iterative proportional fitting rakes the tokens of every (source, language,
topic) cell until the three marginals meet their targets at once.  A document
is then kept with a probability proportional to its cell's weight, scaled to
the share of tokens to keep.  Sampling is by a seeded hash of
the document's id: the same documents stay wherever the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.llm.common import written
from fleetlife.llm.topics import measure, with_topics
from fleetlife.operators.sizing import join_checked

AXES = ("source", "lang", "topic")


def flattened(cells: DataFrame, axis: str, power: float) -> DataFrame:
    """Targets for one axis: each value's present share of the tokens, raised to ``power``.

    Below 1 this lifts small values against large ones; 1 keeps the shares.
    """
    return (cells.groupBy(axis).agg(F.sum("tokens").alias("tokens"))
            .select(axis, F.pow("tokens", F.lit(power)).alias("target")))


def rake(cells: DataFrame, targets: dict[str, DataFrame], *, tolerance: float = 1e-3, rounds: int = 50) -> DataFrame:
    """Adds ``weight``, the factor by which each cell's tokens count in the mix.

    ``cells`` has the axes and ``tokens``; ``targets`` has, per axis, each
    value's ``target`` in any unit.  Values without a target get weight 0.
    Rounds end when no marginal was off its target by more than ``tolerance``.
    """
    mixed = cells.withColumn("weight", F.lit(1.0))
    for axis, target in targets.items():
        total = target.agg(F.sum("target")).first()[0] or 1.0
        share = target.select(F.col(axis).alias("_value"), (F.col("target") / total).alias(f"_{axis}"))
        mixed = mixed.join(share, F.col(axis).eqNullSafe(F.col("_value")), "left").drop("_value").fillna(0.0, [f"_{axis}"])
    mixed = written(mixed, "cells")
    for _ in range(rounds):
        off = F.lit(0.0)
        for axis in targets:
            now = F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(axis))
            mixed = (mixed.withColumn("_now", now).withColumn(f"_was_{axis}", F.abs(F.col("_now") / F.greatest(f"_{axis}", F.lit(1e-300)) - 1))
                     .withColumn("weight", F.when(F.col("_now") > 0, F.col("weight") * F.col(f"_{axis}") / F.col("_now")).otherwise(0.0)))
            off = F.greatest(off, F.when(F.col("_now") > 0, F.col(f"_was_{axis}")).otherwise(0.0))
            mixed = mixed.withColumn("_off", off).drop("_now")
        mixed = written(mixed.drop(*(f"_was_{a}" for a in targets)), "cells")
        if (mixed.agg(F.max("_off")).first()[0] or 0.0) <= tolerance:
            break
        mixed = mixed.drop("_off")
    return mixed.drop("_off", *(f"_{a}" for a in targets))


def _scale(mixed: DataFrame, keep: float) -> float:
    """The factor at which probabilities of at most 1 keep ``keep`` of all tokens."""
    ends = mixed.where("weight > 0").agg(F.min("weight"), F.max("weight"), F.sum("tokens")).first()
    if ends[0] is None:
        return 0.0
    low, high, wanted = 0.0, 1 / ends[0], keep * ends[2]
    for _ in range(4):
        steps = [low + (high - low) * k / 64 for k in range(65)]
        kept = mixed.agg(*(F.sum(F.col("tokens") * F.least(F.lit(1.0), F.col("weight") * x)) for x in steps)).first()
        k = max(i for i in range(65) if i == 0 or kept[i] <= wanted)
        low, high = steps[k], steps[min(k + 1, 64)]
    return low


def mix_cells(docs: DataFrame, *, keep: float = 0.7, powers: dict[str, float] | None = None) -> DataFrame:
    """Per (source, lang, topic): documents, tokens, weight and the probability of keeping a document.

    ``docs`` has ``source``, ``lang``, ``_topic`` and ``_tokens``.
    ``keep`` is the share of all tokens to keep; ``powers`` flattens each axis
    (see ``flattened``).  Cells too small for their weight are kept whole.
    """
    powers = powers or {"source": 0.7, "lang": 0.7, "topic": 0.9}
    cells = written(docs.select("source", "lang", F.col("_topic").alias("topic"), F.col("_tokens").cast("double").alias("tokens"))
                    .groupBy(*AXES).agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens")), "cells")
    mixed = written(rake(cells, {axis: flattened(cells, axis, powers[axis]) for axis in AXES}), "cells")
    return mixed.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * _scale(mixed, keep)))


def drawn(doc_id: Column, seed: int) -> Column:
    """An even draw from [0, 1) that depends on the id and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) / float(1 << 53)


def draw_mix(docs: DataFrame, tokenizer: str, *, topics: int = 16, seed: int = 11, **options) -> DataFrame:
    """All documents and columns, plus ``_mix``: tokens, topic, weight, probability and whether the document is drawn.

    ``tokenizer`` is the vocabulary file that tokens are counted with.  A null
    source or language is a value of its own; null and empty texts
    weigh one token; rows that repeat an id are drawn together if their other columns are equal.
    An empty table gives no rows.
    """
    placed = with_topics(written(measure(docs, tokenizer), "measured"), topics)
    cells = mix_cells(placed, **options).select(
        F.col("source").alias("_source"), F.col("lang").alias("_lang"),
        F.struct("topic", "weight", "probability").alias("_cell"))
    joined = join_checked(placed, cells, F.col("source").eqNullSafe(F.col("_source"))
                          & F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("_topic") == F.col("_cell.topic")), "inner")
    kept = F.coalesce(drawn(F.col("doc_id"), seed) < F.col("_cell.probability"), F.lit(False))
    mix = F.struct(F.col("_tokens").alias("tokens"), "_cell.topic", "_cell.weight", "_cell.probability", kept.alias("kept"))
    return joined.select(*docs.columns, mix.alias("_mix"))
