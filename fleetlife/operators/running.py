"""Running totals, and exact quantiles, that never order one group in a single task.

A window that orders all rows of a unit puts them into one task, however many
they are.  Here rows fall into ordered buckets, such as hours or stretches of
cycles.  The totals of whole buckets give each bucket what came before it, and
only the rows within a bucket are ordered.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KINDS = {"sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
          "min": (F.min, F.least), "max": (F.max, F.greatest)}


def running(df: DataFrame, keys: Sequence[str], bucket: Column, order: str, totals: Mapping[str, tuple[str, str | Column]],
            inclusive: bool = True, descending: bool = False) -> DataFrame:
    """Every row with totals over the rows of its keys that come no later in ``order``.

    ``totals`` maps a new column to ("sum", "min" or "max", column or expression).  ``bucket``
    must never fall while ``order`` rises.  Rows equal in ``order`` count for each
    other; with ``inclusive`` off the row itself doesn't count, and ``order``
    must then be unique within the keys.  Rows with a null key are left out.
    """
    rows = df.withColumn("_bucket", bucket)
    at = lambda c: F.col(c).desc() if descending else F.col(c).asc()
    sizes = rows.groupBy(*keys, "_bucket").agg(*(_KINDS[kind][0](c).alias(f"_{name}") for name, (kind, c) in totals.items()))
    earlier = Window.partitionBy(*keys).orderBy(at("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_bucket", *(_KINDS[kind][0](f"_{name}").over(earlier).alias(f"_{name}") for name, (kind, _) in totals.items()))
    within = Window.partitionBy(*keys, "_bucket").orderBy(at(order))
    within = within.rangeBetween(Window.unboundedPreceding, Window.currentRow) if inclusive else within.rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(offsets, [*keys, "_bucket"])
    return joined.select(*df.columns, *(_KINDS[kind][1](F.col(f"_{name}"), _KINDS[kind][0](c).over(within)).alias(name)
                                        for name, (kind, c) in totals.items()))


def exact_quantiles(df: DataFrame, by: str, value: str, shares: Mapping[str, float], buckets: int = 1024) -> DataFrame:
    """Per group, for each named share, the smallest value that at least this share of the values don't exceed.

    Values fall into equal-width buckets between a group's extremes; only the bucket
    that holds the wanted rank is ordered, by distinct value.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count(F.lit(1)).alias("_n"))
    extent = counts.groupBy(by).agg(F.min(value).alias("_low"), F.max(value).alias("_high"), F.sum("_n").alias("_all"))
    width = F.greatest((F.col("_high") - F.col("_low")) / buckets, F.lit(1e-300))
    placed = counts.join(extent, by)
    ranked = running(placed, [by], F.least(F.floor((F.col(value) - F.col("_low")) / width), F.lit(buckets - 1)), value, {"_upto": ("sum", "_n")})
    return ranked.groupBy(by).agg(*(F.min(F.when(F.col("_upto") >= F.ceil(F.lit(share) * F.col("_all") - 1e-9), F.col(value))).alias(name)
                                    for name, share in shares.items()))
