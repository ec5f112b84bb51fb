"""Growing a forest of regression trees level by level, on histograms of all rows.

Rows are kept as bin numbers, one byte per feature.  For each level, every
partition sums its rows' labels by tree, node, feature and bin, and the sums are
added up tree by tree to choose the splits.  A tree's sums for one feature fit
the processor's cache, whatever the number of trees.  Only the trees themselves
reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.operators.sizing import stored
from fleetlife.session import run_dir, ship_library


def cut_points(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins`` - 1 ascending thresholds, about equally many values apart; a value belongs below its equal."""
    values = np.sort(values[~np.isnan(values)])
    distinct = np.unique(values)
    return distinct[:-1] if len(distinct) <= bins else np.unique(values[np.arange(1, bins) * len(values) // bins])


def binned(data: DataFrame, features: Sequence[str], label: str, cuts: Sequence[np.ndarray], block: int = 1 << 16) -> DataFrame:
    """The rows in blocks of at most ``block``: the block's number, its rows' bin numbers and their labels."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        held, size, number = [], 0, TaskContext.get().partitionId() << 32

        def blocks(least: int) -> Iterator[pa.RecordBatch]:
            nonlocal held, size, number
            rows = pa.Table.from_batches(held)
            while len(rows) >= least:
                taken, rows = rows.slice(0, block), rows.slice(block)
                bins = np.empty((len(taken), len(cuts)), np.uint8)
                for i, c in enumerate(cuts):
                    bins[:, i] = np.searchsorted(c, taken.column(i).to_numpy())
                y = taken.column(len(cuts)).to_numpy().astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([bins.tobytes()], pa.binary()), pa.array([y.tobytes()], pa.binary())],
                                                 ["block", "bins", "labels"])
                number += 1
            held, size = rows.to_batches(), len(rows)

        for batch in batches:
            if len(batch):
                held.append(batch)
                size += len(batch)
            if size >= block:
                yield from blocks(block)
        if size:
            yield from blocks(1)
    columns = [F.coalesce(F.col(f).cast("double"), F.lit(float("nan"))).alias(f"x{i}") for i, f in enumerate(features)]
    return data.select(*columns, label).mapInArrow(pack, "block long, bins binary, labels binary")


def packed(sums: np.ndarray) -> bytes:
    """Sums as compressed bytes, whole ones of usual size in four bytes each; none as no bytes."""
    with np.errstate(invalid="ignore"):
        whole = sums.astype(np.int32)
    kind, values = (b"i", whole) if (whole == sums).all() else (b"d", sums)
    return kind + pa.compress(values.tobytes(), codec="lz4", asbytes=True) if sums.size else b""


def unpacked(raw: bytes, size: int) -> np.ndarray:
    kind = np.dtype(np.int32 if raw[:1] == b"i" else np.float64)
    return np.frombuffer(pa.decompress(raw[1:], size * kind.itemsize, codec="lz4"), kind)


def at(table: np.ndarray, places: np.ndarray, axis: int | None = None) -> np.ndarray:
    """``table[places]`` for places that are all inside, in numpy's quickest mode."""
    return table.take(places, axis, mode="wrap")


def keep_memory() -> None:
    """Let arrays reuse freed memory: after a block this large is freed, the C library no longer returns smaller ones to the system."""
    np.empty(31 << 20, np.uint8)


def upper_nodes(columns: np.ndarray, tree: dict, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes ``levels`` steps below the root, and every row's place among them.

    All nodes' questions are put to all rows and the answers chosen from by the rows' earlier
    turns, which on packed bits is several times faster than looking up each row's own question.
    """
    def right(nodes: list[int], turns: list[np.ndarray]) -> np.ndarray:
        if not turns:
            return np.packbits(columns[tree["feature"][nodes[0]]] > tree["cut"][nodes[0]])
        half = len(nodes) // 2
        a, b = right(nodes[:half], turns[1:]), right(nodes[half:], turns[1:])
        b ^= a
        b &= turns[0]
        b ^= a
        return b
    nodes, turns, place = [0], [], np.zeros(columns.shape[1], np.uint8)
    for _ in range(levels):
        turns.append(right(nodes, turns))
        place += place
        place += np.unpackbits(turns[-1], count=len(place))
        nodes = [child for i in nodes for child in (tree["child"][i], tree["child"][i] + (tree["child"][i] != i))]
    return np.array(nodes, np.int64), place


def reached(columns: np.ndarray, tree: dict, steps: int, rows: np.ndarray) -> np.ndarray:
    """The nodes that ``rows`` reach ``steps`` steps below the root; ``columns`` hold all rows' bin numbers by feature."""
    upper = min(steps, 5)
    top, place = upper_nodes(columns, tree, upper)
    node, flat, start = at(top, at(place, rows)), columns.reshape(-1), tree["feature"] * columns.shape[1]
    for _ in range(steps - upper):
        node = at(tree["child"], node) + (at(flat, rows + at(start, node)) > at(tree["cut"], node))
    return node


def feature_sums(x: np.ndarray, node: np.ndarray, value: np.ndarray, nodes: int, bins: int) -> np.ndarray:
    """``value`` summed by feature, node and bin; ``x`` holds the rows' bin numbers, a row of it per row.

    Few nodes are summed by the bins of two features at once, whose sums then add up to each one's own.
    """
    features = x.shape[1]
    if nodes * bins * bins > 1 << 12:
        start = node * bins
        return np.stack([np.bincount(start + column, value, nodes * bins) for column in np.ascontiguousarray(x.T)])
    sums, start, ones = np.empty((features, nodes, bins)), node * (bins * bins), np.ones(bins)
    two = np.ascontiguousarray((x[:, 0:features - 1:2].astype(np.uint16) * np.uint16(bins) + x[:, 1::2]).T)
    for i, column in enumerate(two):
        both = np.bincount(start + column, value, nodes * bins * bins).reshape(nodes, bins, bins)
        sums[2 * i], sums[2 * i + 1] = both @ ones, ones @ both
    if features % 2:
        sums[-1] = np.bincount(node * bins + x[:, -1], value, nodes * bins).reshape(nodes, bins)
    return sums.reshape(features, -1)


def level_sums(blocks: DataFrame, trees: list[dict], features: int, bins: int, seed: int, last: bool, groups: int = 1) -> DataFrame:
    """Per partition and growing tree: its newest nodes' ``totals``, and unless ``last`` the ``sums`` by node, feature and bin.

    Where a tree names the ``small`` ones of its newest nodes, only those are summed.
    A row counts in a tree as often as a Poisson draw of mean 1 says, which stands for
    drawing all rows with replacement.  Draws follow from the seed, the tree and the block's number.
    Tasks of their own see to each of the ``groups`` of trees.
    """
    def adder(trees: list[tuple[int, dict]]):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chances = np.cumsum(np.exp(-1) / np.cumprod(np.maximum(np.arange(8.0), 1)))
            times = np.searchsorted((chances * (1 << 16)).astype(np.uint16), np.arange(1 << 16), "right").astype(np.uint8)
            keep_memory()
            held = [(number.as_py(), np.frombuffer(x.as_py(), np.uint8).reshape(-1, features), np.frombuffer(y.as_py()))
                    for b in batches for number, x, y in zip(b.column(0), b.column(1), b.column(2))]
            if not held:
                return
            held = [(number, x, np.ascontiguousarray(x.T), y) for number, x, y in held]
            # Whole labels are summed together with the rows' number, as multiples of ``unit``, as long as both stay exact.
            most = 100 + 3 * sum(len(y) for *_, y in held)  # more than are ever drawn
            unit = 2.0 ** np.ceil(np.log2(2 + 2 * most * max(np.abs(y).max() for *_, y in held)))
            together = most * unit < 2 ** 52 and all((y == np.rint(y)).all() for *_, y in held)
            for t, tree in trees:
                new = np.arange(tree["first"], len(tree["child"]))
                new = new[tree["small"]] if "small" in tree else new
                nodes = len(new)
                if not nodes:
                    continue
                slot = np.full(len(tree["child"]), -1)
                slot[new] = np.arange(nodes)
                totals, sums = np.zeros((3, nodes)), np.zeros((1 if together else 2, 0 if last else features, nodes * bins))
                for number, x, columns, y in held:
                    chance = np.random.SFC64([seed % (1 << 64), t, number]).random_raw(-(-len(x) // 4)).view(np.uint16)[:len(x)]
                    drawn = at(times, chance)
                    rows = np.flatnonzero(drawn != 0)
                    if tree["depth"]:
                        node = at(slot, reached(columns, tree, tree["depth"], rows))
                        own = np.flatnonzero(node >= 0)
                        rows, node = at(rows, own), at(node, own)
                    else:
                        node = np.zeros(len(rows), np.int64)
                    w, y = at(drawn, rows).astype(np.float64), at(y, rows)
                    wy = w * y
                    for total, value in zip(totals, (w, wy, wy * y)):
                        total += np.bincount(node, value, nodes)
                    if not last:
                        x = at(x, rows, 0)
                        for total, value in zip(sums, [w * unit + wy] if together else [w, wy]):
                            total += feature_sums(x, node, value, nodes, bins)
                if together:
                    n = np.rint(sums[0] / unit)
                    sums = np.stack((n, sums[0] - n * unit))
                yield pa.RecordBatch.from_arrays([pa.array([t], pa.int32()), pa.array([totals.tobytes()], pa.binary()), pa.array([packed(sums)], pa.binary())],
                                                 ["tree", "totals", "sums"])
        return add
    asked = [(t, {name: value for name, value in tree.items() if name not in ("stats", "split")}) for t, tree in enumerate(trees)]
    return reduce(DataFrame.union, (blocks.mapInArrow(adder(asked[g::groups]), "tree int, totals binary, sums binary") for g in range(groups)))


def with_siblings(small: np.ndarray, parents: np.ndarray, tree: dict) -> np.ndarray:
    """The figures of all newest nodes (second to last axis), from those of the ``small`` ones and of the level above."""
    both = np.empty((*small.shape[:-2], 2 * small.shape[-2], small.shape[-1]))
    both[..., tree["small"], :] = small
    both[..., tree["small"] ^ 1, :] = parents[..., tree["split"], :] - small
    return both


def best_splits(sums: DataFrame, features: int, bins: int, trees: list[dict] | None = None, above: DataFrame | None = None, keep: bool = False) -> DataFrame:
    """Per tree and node: its rows, their labels' sum and sum of squares, and the split that lowers the variance most.

    ``gain`` is by how much, and 0 where no split does; ``below`` counts the rows on the split's left.
    Each tree's first node also has the tree's ``totals`` and, to ``keep`` them, its ``sums``.  Given as ``above``
    for the next level, they supply the figures of the nodes that were not summed.
    """
    known = {t: {name: tree[name] for name in ("small", "split")} for t, tree in enumerate(trees or []) if "small" in tree}

    def choose(tree: int, totals: np.ndarray, sums: np.ndarray | None) -> pa.RecordBatch:
        n, s, squares = totals
        feature, cut, gain, rows = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64), np.zeros(len(n)), np.zeros(len(n))
        if sums is not None:
            below = np.cumsum(sums, axis=3)
            (left, left_sum), (right, right_sum) = below[..., :-1], below[..., -1:] - below[..., :-1]
            with np.errstate(divide="ignore", invalid="ignore"):
                apart = left_sum / left - right_sum / right
                gains = np.where((left > 0) & (right > 0), left * right * (apart / n[:, None]) ** 2, 0)
            gains = gains.transpose(1, 0, 2).reshape(len(n), -1)
            best = gains.argmax(1)
            feature, cut = np.divmod(best, bins - 1)
            gain, rows = gains[np.arange(len(n)), best], left[feature, np.arange(len(n)), cut]
            gain[gain * n <= 1e-12 * squares] = 0  # rounding
        state = [pa.array([x] + [None] * (len(n) - 1), pa.binary()) for x in (totals.tobytes(), packed(sums) if keep and sums is not None else b"")]
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), tree, np.int32)), pa.array(np.arange(len(n))),
                                           *map(pa.array, (n, s, squares, feature, cut, gain, rows)), *state],
                                          ["tree", "node", "n", "s", "squares", "feature", "cut", "gain", "below", "totals", "sums"])

    def complete(tree: int, found: dict[bool, list]) -> pa.RecordBatch:
        (totals, sums), parents = found[False], found.get(True)
        if parents:
            totals = with_siblings(totals[..., None], parents[0][..., None], known[tree])[..., 0]
            sums = None if sums is None else with_siblings(sums, parents[1], known[tree])
        return choose(tree, totals, sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, found = None, {}
        for batch in batches:
            for t, more, raw, is_above in zip(*(c.to_pylist() for c in batch.columns)):
                if t != tree:
                    if False in found:  # else the tree has stopped growing
                        yield complete(tree, found)
                    tree, found = t, {}
                more = np.frombuffer(more).reshape(3, -1)
                shape = (2, features, more.shape[1], bins)
                held = found.setdefault(is_above, [np.zeros(more.shape), np.zeros(shape) if raw else None])
                held[0] += more
                if raw:
                    held[1] += unpacked(raw, held[1].size).reshape(shape)
        if False in found:
            yield complete(tree, found)
    rows = sums.withColumn("above", F.lit(False))
    rows = rows if above is None else rows.union(above.withColumn("above", F.lit(True)))
    return rows.repartition("tree").sortWithinPartitions("tree").mapInArrow(
        add, "tree int, node long, n double, s double, squares double, feature long, cut long, gain double, below double, totals binary, sums binary")


def grow(blocks: DataFrame, trees: int, features: int, bins: int, max_depth: int, seed: int, groups: int = 1) -> list[dict]:
    """The trees' nodes, level by level: the right child follows the left one, and a leaf is its own child.

    Of two siblings only the one with fewer rows is summed; the other has the rest of their parent's sums.
    """
    grown = [dict(first=0, depth=0, child=np.zeros(1, np.int64), feature=np.zeros(1, np.int64), cut=np.full(1, 255, np.uint8),
                  stats=np.zeros((0, 4))) for _ in range(trees)]
    above = None
    for depth in range(max_depth + 1):
        sums = level_sums(blocks, grown, features, bins, seed, depth == max_depth, groups)
        found = stored(best_splits(sums, features, bins, grown, above, keep=depth < max_depth - 1), "forest-level")
        above = found.where("node = 0").select("tree", "totals", "sums")
        for t, level in found.drop("totals", "sums").toPandas().sort_values(["tree", "node"]).groupby("tree"):
            tree, size = grown[t], len(grown[t]["child"])
            tree["split"] = np.flatnonzero(level["gain"].to_numpy() > 0)
            chosen, at = level.iloc[tree["split"]], tree["first"] + tree["split"]
            tree["small"] = 2 * np.arange(len(at)) + (2 * chosen["below"] > chosen["n"]).to_numpy()
            tree["child"][at] = size + 2 * np.arange(len(at))
            tree["feature"][at], tree["cut"][at] = chosen["feature"], chosen["cut"]
            tree["stats"] = np.vstack((tree["stats"], level[["n", "s", "squares", "gain"]].to_numpy()))
            new = np.arange(size, size + 2 * len(at))
            tree["child"], tree["feature"] = np.append(tree["child"], new), np.append(tree["feature"], 0 * new)
            tree["cut"] = np.append(tree["cut"], np.full(len(new), 255, np.uint8))
            tree["first"], tree["depth"] = size, depth + 1
        if all(tree["first"] == len(tree["child"]) for tree in grown):
            break
    return grown


def by_bins(grown: list[dict], cuts: Sequence[np.ndarray], centre: float) -> Callable[[Sequence[Column]], Column]:
    """The trees' mean prediction as a function of the features' columns; equals MLlib's, which looks at row after row."""
    trees = [{name: tree[name] for name in ("child", "feature", "cut", "depth")} | {"value": tree["stats"][:, 1] / np.maximum(tree["stats"][:, 0], 1) + centre}
             for tree in grown]

    @F.pandas_udf("double")
    def predict(*values: pd.Series) -> pd.Series:
        keep_memory()
        columns = np.array([np.searchsorted(c, v.to_numpy(float)) for c, v in zip(cuts, values)], np.uint8)
        rows, total = np.arange(columns.shape[1]), np.zeros(columns.shape[1])
        for tree in trees:
            total += tree["value"].take(reached(columns, tree, tree["depth"] - 1, rows))
        return pd.Series(total / len(trees))
    once = predict.asNondeterministic()  # else Spark predicts anew for every use of the column
    return lambda features: once(*(c.cast("double") for c in features))


def as_model(data: DataFrame, grown: list[dict], cuts: Sequence[np.ndarray], centre: float, forest: RandomForestRegressor) -> RandomForestRegressionModel:
    """The trees as MLlib's model, with the settings of ``forest``.

    MLlib writes a forest of single leaves, whose table of nodes is then replaced, and reads it back.
    The model's ``by_bins`` predicts the same many rows at a time.
    """
    spark, path = data.sparkSession, run_dir(data.sparkSession, "forest")
    blank = spark.range(1).select(array_to_vector(F.array(*[F.lit(0.0)] * len(cuts))).alias(forest.getFeaturesCol()), F.lit(0.0).alias(forest.getLabelCol()))
    forest.fit(blank).save(path)
    sizes = [len(tree["child"]) for tree in grown]
    child, feature, cut = (np.concatenate([tree[name] for tree in grown]) for name in ("child", "feature", "cut"))
    n, s, squares, gain = np.concatenate([tree["stats"] for tree in grown]).T
    number, drawn = np.concatenate([np.arange(size) for size in sizes]), np.maximum(n, 1)  # a tree may have drawn none of very few rows
    mean, inner = s / drawn, child != number
    limits = np.array([np.pad(c, (0, 256 - len(c))) for c in cuts])[feature, cut]
    nodes = spark.createDataFrame(pa.table(dict(
        treeID=np.repeat(np.arange(len(grown), dtype=np.int32), sizes), id=number.astype(np.int32), prediction=mean + centre,
        impurity=np.maximum(squares / drawn - mean ** 2, 0), n=n, gain=np.where(inner, gain, -1), inner=inner,
        child=child.astype(np.int32), feature=feature.astype(np.int32), limit=limits)))
    value, when_inner = F.col("prediction"), lambda c: F.when(F.col("inner"), c).otherwise(-1)
    nodes.select("treeID", F.struct(
        "id", "prediction", "impurity", F.array("n", F.col("n") * value, F.col("n") * (F.col("impurity") + value * value)).alias("impurityStats"),
        F.col("n").cast("long").alias("rawCount"), "gain", when_inner(F.col("child")).alias("leftChild"), when_inner(F.col("child") + 1).alias("rightChild"),
        F.struct(when_inner(F.col("feature")).alias("featureIndex"), F.filter(F.array("limit"), lambda _: F.col("inner")).alias("leftCategoriesOrThreshold"),
                 F.lit(-1).alias("numCategories")).alias("split")).alias("nodeData")).write.mode("overwrite").parquet(f"{path}/data")
    model = RandomForestRegressionModel.load(path)
    model.by_bins = by_bins(grown, cuts, centre)
    return model


def fit_on_bins(data: DataFrame, features: Sequence[str], label: str, forest: RandomForestRegressor, rows: int, mean: float, most: float, seen: int = 100_000) -> RandomForestRegressionModel:
    """``forest`` fitted on all ``rows`` of ``data``, whose partitions and their order must follow from the rows alone.

    Labels, of at most ``most`` in size, are summed by their distance from about their ``mean``, in multiples of so
    small a unit that rounding them hardly matters and their sums are exact, in whatever order tasks end.
    Thresholds between bins come from about ``seen`` rows, spread evenly over the partitions.
    """
    ship_library(data.sparkSession)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    some = data.withColumn("_place", place).where(F.col("_place") % -(-rows // seen) == 0).select(*(F.col(f).cast("double") for f in features)).toPandas()
    bins, centre = min(forest.getMaxBins(), 256), float(round(mean))
    cuts = [cut_points(some.iloc[:, i].to_numpy(float), bins) for i in range(len(features))]
    unit = 2.0 ** (np.ceil(np.log2((100 + 3 * rows) * (1 + most + abs(centre)))) - 52)
    blocks = stored(binned(data.withColumn(label, F.rint((F.col(label) - centre) / float(unit)) * float(unit)), features, label, cuts), "binned-rows")
    groups = 4 if rows > 1_000_000 else 1  # smaller tasks keep all cores busy to the end of a level
    grown = grow(blocks, forest.getNumTrees(), len(features), bins, forest.getMaxDepth(), forest.getSeed(), groups)
    return as_model(data, grown, cuts, centre, forest)
