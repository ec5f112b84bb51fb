"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.common import written


class Forest:
    """Union-find whose roots are the smallest members."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        up = self.parent.setdefault(x, x)
        while up != self.parent[up]:
            self.parent[up] = self.parent[self.parent[up]]
            up = self.parent[up]
        self.parent[x] = up
        return up

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)
        return a != b


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task as stars around their smallest members."""
    forest = Forest()
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            forest.join(a, b)
    found = [(x, r) for x in forest.parent if (r := forest.root(x)) != x]
    if found:
        a, b = np.array(found, np.int64).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that the ``links`` (a, b) touch.

    The component is its smallest node.  Links first shrink to stars inside
    each task; then every node's links move to the smallest of its neighbours,
    round by round, until each component is one star.  The smallest neighbour is
    aggregated and written before it is joined back: adaptive execution splits a
    node with very many links only where neither side of the join is an aggregate.
    """
    schema = "a long, b long"  # a > b
    stars = written(links.select(F.col("a").cast("long"), F.col("b").cast("long"))
                    .where("a is not null and b is not null").mapInArrow(_contract, schema), "links")
    while True:
        # Every node's links, seen from both ends, go to its smallest neighbour.
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = written(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")), "least")
        moved = both.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = least.where("a > m").select("a", F.col("m").alias("b"))
        after = written(moved.union(own).distinct().mapInArrow(_contract, schema), "links")
        tally = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
        if stars.agg(*tally).first() == after.agg(*tally).first():
            break
        stars = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
