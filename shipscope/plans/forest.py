"""A random forest for two classes that grows all its trees together, one level at a time.

Rows are stored once as small codes: the bin of each number, the level of each text. To split the open
nodes, every task adds up the class weights on either side of each possible split over its own rows, and
only these sums are shuffled, by tree. Their size depends on the nodes, not on the rows. The trees, some
thousand nodes each, go to the tasks with the next step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipscope.session import ensure_checkpoint_dir

BINS = 32
ROWS_AT_ONCE = 1 << 16  # a step's arrays then stay in the processor's cache
BLOCKS_AT_ONCE = 16  # so many rows are worth preparing a step for each tree
TOP_LEVELS = 5
NODES_AT_ONCE = 2048  # open nodes of a tree that one pass over the rows splits; others wait for the next
NODE = np.dtype([("column", "i4"), ("first", "i4"), ("span", "i4"), ("left", "i4"), ("gain", "f8"), ("on_time", "f8"), ("late", "f8")])
# How often a row is drawn for a tree, as in drawing with replacement: by 16 random bits.
DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 9)])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype("u1")


@dataclass(frozen=True)
class Coding:
    """How rows become codes: the upper edges of each number's bins, and the names of each text's levels.

    A number can be split at each edge, a text between one level and all others.
    """

    numbers: list[str]
    edges: list[list[float]]
    texts: list[str]
    levels: list[list[str]]

    @property
    def names(self) -> list[str]:
        return self.numbers + [f"{t}={level}" for t, levels in zip(self.texts, self.levels) for level in levels]

    @property
    def sizes(self) -> list[int]:
        """The number of codes in each column; a level that is not known has a code of its own."""
        return [len(e) + 1 for e in self.edges] + [len(levels) + 1 for levels in self.levels]

    @property
    def kind(self) -> np.dtype:
        return np.min_scalar_type(max(self.sizes) + 1)  # one code is left over, which no row has

    def encode(self, columns: list[np.ndarray]) -> np.ndarray:
        codes = np.empty((len(columns), len(columns[0])), self.kind)
        for i, values in enumerate(columns):
            codes[i] = np.searchsorted(self.edges[i], values) if i < len(self.edges) else values
        return codes

    def splits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each possible split: its feature, its column and the code that it is made at."""
        ways = [len(e) for e in self.edges] + [len(levels) for levels in self.levels]
        column = np.repeat(np.arange(len(ways)), ways)
        code = np.concatenate([np.arange(n) for n in ways])
        before = np.cumsum([0, *map(len, self.levels)])
        feature = np.where(column < len(self.edges), column, len(self.edges) + before[np.maximum(column - len(self.edges), 0)] + code)
        return feature, column, code


def walk(tree: np.ndarray, codes: np.ndarray, depth: int, rows: np.ndarray | None = None) -> np.ndarray:
    """The node that each row reaches, or each of ``rows``. Right of a node go codes from ``first`` on,
    ``span`` more at most.

    The few nodes at the top are compared with all rows at once, which costs less than to look up the node
    that each row has come to.
    """
    n, top, ends = codes.shape[1], np.iinfo(codes.dtype).max, []

    def reached(node: int, levels: int) -> np.ndarray:
        column, first, span, left = tree[node].item()[:4]
        if not levels or first == top:
            ends.append(node)
            return np.uint8(len(ends) - 1)
        on_left, on_right = reached(left, levels - 1), reached(left + 1, levels - 1)
        right = codes[column] - codes.dtype.type(first) <= codes.dtype.type(span)
        return on_left ^ ((on_left ^ on_right) & -right.view("u1"))

    end = np.broadcast_to(reached(0, min(depth, TOP_LEVELS)), n)
    rows = np.arange(n) if rows is None else rows
    at = np.array(ends)[end[rows]]
    if depth > TOP_LEVELS:
        column, left, flat = tree["column"].astype("i8") * n, tree["left"].astype("i8"), codes.ravel()
        bounds = np.stack([tree["first"], tree["span"]], axis=1).astype(codes.dtype)
        pair = bounds.view(f"u{2 * bounds.itemsize}").ravel()  # both are looked up at once
        for _ in range(depth - TOP_LEVELS):
            first, span = pair[at].view(codes.dtype).reshape(-1, 2).T
            at = left[at] + (flat[column[at] + rows] - first <= span)
    return at


def tried(seed: int, tree: int, nodes: np.ndarray, feature: np.ndarray, features: int) -> np.ndarray:
    """Which splits each node may use: those of as many random features as the root of their number."""
    order = np.random.default_rng([seed, tree, nodes[0]]).random((len(nodes), features))
    count = int(np.ceil(np.sqrt(features)))
    picked = order <= np.partition(order, count - 1, axis=1)[:, count - 1 : count]
    return picked[:, feature]


class Sides:
    """Adds up, per class, the weight in each node and right of each split that ``mask`` lets the node use.

    A row is only looked up in the columns that its node tries, and counts for one split in each: a text's
    level, or the last edge below a number. What lies right of the edges before it follows in the end.
    """

    def __init__(self, mask: np.ndarray, coding: Coding):
        self.nodes, self.width, sizes = len(mask), int(mask.sum()), np.array(coding.sizes)
        _, column, code = coding.splits()
        begin = np.cumsum(sizes) - sizes
        place = np.full((self.nodes, sizes.sum()), self.width)  # the last place is for codes that no split is at
        place[:, begin[column] + code + (column < len(coding.edges))] = np.where(mask, np.cumsum(mask).reshape(mask.shape) - 1, self.width)
        self.place = place.ravel()
        self.used = np.stack([mask[:, column == i].any(axis=1) for i in range(len(sizes))], axis=1)
        self.tries = self.used.sum(axis=1)
        self.order = np.argsort(~self.used, axis=1, kind="stable")
        self.begin = begin + np.arange(self.nodes)[:, None] * sizes.sum()
        self.edges = [(self.begin[self.used[:, i], i] + 1, len(e)) for i, e in enumerate(coding.edges) if e]
        self.total, self.found = np.zeros(2 * self.nodes), np.zeros(2 * (self.width + 1))

    def add(self, codes: np.ndarray, late: np.ndarray, weight: np.ndarray, slot: np.ndarray, rows: np.ndarray) -> None:
        """Counts ``rows`` of ``codes``, whose class, weight and node are given."""
        self.total += np.bincount(slot * 2 + late, weight, len(self.total))
        flat, n, own = codes.ravel(), codes.shape[1], late * (self.width + 1)
        for turn in range(self.tries.max()):
            if turn >= self.tries.min():
                more = np.flatnonzero((self.tries > turn)[slot])
                slot, rows, own, weight = slot[more], rows[more], own[more], weight[more]
            column = self.order[:, turn]
            code = flat[(column * n)[slot] + rows]
            at = self.place[self.begin[np.arange(self.nodes), column][slot] + code] + own
            self.found += np.bincount(at, weight, len(self.found))

    def sums(self) -> np.ndarray:
        found = self.found.reshape(2, -1)[:, :-1].copy()
        for first, edges in self.edges:
            at = self.place[first][:, None] + np.arange(edges)
            found[:, at] = np.cumsum(found[:, at][..., ::-1], axis=2)[..., ::-1]
        return np.concatenate([self.total.reshape(-1, 2).T, found], axis=1)


def side_weights(codes, late, weight, slot, mask, coding: Coding) -> np.ndarray:
    """Per class: the weight in each node, then right of each split that ``mask`` lets the node use."""
    sides = Sides(mask, coding)
    sides.add(codes, late.astype("i8"), weight, slot, np.arange(codes.shape[1]))
    return sides.sums()


def best_splits(sums: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per node: its weights by class, the split that lowers the Gini impurity most, by how much in all its
    weight, and the weights by class right of it."""
    nodes = len(mask)
    total, right = sums[:, :nodes], np.zeros((2, *mask.shape))
    right[:, mask] = sums[:, nodes:]
    left = total[:, :, None] - right
    impurity = lambda w: 2 * w[0] * w[1] / np.maximum(w.sum(0), 1e-300)
    least = 1e-6 * total.sum(0)[:, None]  # below this a side is empty but for rounding
    used = mask & (left.sum(0) > np.minimum(least, 0.5)) & (right.sum(0) > 0)
    gain = np.where(used, impurity(total)[:, None] - impurity(left) - impurity(right), -1.0)
    best = gain.argmax(axis=1) if mask.shape[1] else np.zeros(nodes, int)
    each = np.arange(nodes)
    return total, best, gain[each, best], right[:, each, best]


class Forest(Estimator):
    """Learns ``late`` (0 or 1) from the columns ``numbers`` and the indexed columns of ``texts``.

    Each tree draws its rows with replacement, and each node tries as many features as the root of their
    number; a level of a text is a feature. ``weight`` names a column with the weight of each row.
    """

    def __init__(self, numbers, texts=(), weight: str | None = None, trees: int = 100, max_depth: int = 10, seed: int = 42):
        super().__init__()
        self.numbers, self.texts, self.weight = list(numbers), list(texts), weight
        self.trees, self.max_depth, self.seed = trees, max_depth, seed

    def coding(self, rows: DataFrame) -> Coding:
        steps = [i / BINS for i in range(1, BINS + 1)]
        found = rows.approxQuantile(self.numbers, steps, 0.001) if self.numbers else []
        edges = [sorted(set(q))[:-1] for q in found]  # nothing lies above the largest
        levels = [rows.schema[f"{t}__idx"].metadata["ml_attr"]["vals"][:-1] for t in self.texts]  # the last: unknown
        return Coding(self.numbers, edges, self.texts, levels)

    def coded(self, rows: DataFrame, coding: Coding) -> DataFrame:
        """Rows as codes, many to a record."""
        names, seed = coding.numbers + [f"{t}__idx" for t in coding.texts], self.seed

        def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            random = np.random.default_rng([seed, TaskContext.get().partitionId()])
            for batch in batches:
                codes = coding.encode([batch[c].to_numpy() for c in names])
                key = random.integers(0, 1 << 32, len(batch), "u4")
                parts = [codes, batch["late"].to_numpy("u1"), batch["weight"].to_numpy("f4"), key]
                yield pd.DataFrame([[p.tobytes() for p in parts]], columns=["codes", "late", "weight", "key"])

        weight = F.col(self.weight).cast("float") if self.weight else F.lit(1.0).cast("float")
        columns = [F.col(c).cast("double").alias(c) for c in names]
        chosen = rows.select(*columns, F.col("late").cast("int").alias("late"), weight.alias("weight"))
        return chosen.mapInPandas(encode, "codes binary, late binary, weight binary, key binary")

    def _fit(self, rows: DataFrame) -> ForestModel:
        spark, seed, coding = rows.sparkSession, self.seed, self.coding(rows)
        ensure_checkpoint_dir(spark)
        stored = self.coded(rows, coding).checkpoint().coalesce(spark.sparkContext.defaultParallelism)
        feature, column, code = coding.splits()
        features, top = len(coding.names), np.iinfo(coding.kind).max
        root = np.zeros(1, NODE)
        root["first"] = top  # no row has this code, so all stay
        forest = [root] * self.trees
        waiting = [np.zeros(1, "i8")] * self.trees
        depths = [np.zeros(1, "i4")] * self.trees
        while any(map(len, waiting)):
            opened = {t: nodes[:NODES_AT_ONCE] for t, nodes in enumerate(waiting) if len(nodes)}
            deepest = max(int(depths[t][nodes].max()) for t, nodes in opened.items())
            masks = lambda t: tried(seed, t, opened[t], feature, features)

            def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                sums = {}
                for some in batched(blocks(batches, coding), BLOCKS_AT_ONCE):
                    for t, nodes in opened.items():
                        slots = np.full(len(forest[t]), -1)
                        slots[nodes] = np.arange(len(nodes))
                        sides = Sides(masks(t), coding)
                        for codes, late, weight, key in some:
                            times = DRAWS[mixed(key, t)]
                            drawn = np.flatnonzero(times != 0)
                            slot = slots[walk(forest[t], codes, deepest, drawn)]
                            if (slot < 0).any():
                                here = np.flatnonzero(slot >= 0)
                                drawn, slot = drawn[here], slot[here]
                            sides.add(codes, late[drawn], (times * weight)[drawn], slot, drawn)
                        sums[t] = sums[t] + sides.sums() if t in sums else sides.sums()
                for t, found in sums.items():
                    yield pd.DataFrame({"tree": [t], "sums": [found.astype("f4").tobytes()]})

            def choose(parts: pd.DataFrame) -> pd.DataFrame:
                t = int(parts["tree"].iloc[0])
                sums = sum(np.frombuffer(p, "f4").astype("f8") for p in parts["sums"]).reshape(2, -1)
                total, best, gain, right = best_splits(sums, masks(t))
                return pd.DataFrame({"tree": [t], "found": [np.vstack([total, best, gain, right]).tobytes()]})

            steps = stored.mapInPandas(add_up, "tree int, sums binary").groupBy("tree").applyInPandas(choose, "tree int, found binary")
            answers = {r["tree"]: np.frombuffer(r["found"]).reshape(6, -1) for r in steps.collect()}
            if not answers:
                raise ValueError("a forest needs rows to learn from")
            forest = list(forest)
            for t, nodes in opened.items():
                on_time, late, best, gain, right_on_time, right_late = answers[t]
                tree = forest[t].copy()
                tree["on_time"][nodes], tree["late"][nodes] = on_time, late
                cut = gain > 1e-9 * (on_time + late)
                split, best = nodes[cut], best[cut].astype(int)
                number = column[best] < len(coding.numbers)
                tree["column"][split], tree["gain"][split] = column[best], gain[cut]
                tree["first"][split] = code[best] + number
                tree["span"][split] = np.where(number, top - 1 - tree["first"][split], 0)
                tree["left"][split] = len(tree) + 2 * np.arange(len(split))
                below = np.zeros(2 * len(split), NODE)
                below["first"], below["left"] = top, len(tree) + np.arange(len(below))
                below["on_time"][1::2], below["late"][1::2] = right_on_time[cut], right_late[cut]
                below["on_time"][::2], below["late"][::2] = (on_time - right_on_time)[cut], (late - right_late)[cut]
                depth = np.repeat(depths[t][split] + 1, 2)
                least = 1e-6 * (below["on_time"] + below["late"])
                more = (depth < self.max_depth) & (below["on_time"] > least) & (below["late"] > least)
                forest[t], depths[t] = np.concatenate([tree, below]), np.concatenate([depths[t], depth])
                waiting[t] = np.concatenate([waiting[t][len(nodes) :], len(tree) + np.flatnonzero(more)])
        return ForestModel(coding, forest, max(int(d.max()) for d in depths))


def mixed(key: np.ndarray, tree: int) -> np.ndarray:
    """16 bits for each row's key that look random from tree to tree."""
    x = key + np.uint32(tree * 0x9E3779B9 & 0xFFFFFFFF)
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x >> np.uint32(16)


def blocks(batches: Iterator[pd.DataFrame], coding: Coding) -> Iterator[tuple[np.ndarray, ...]]:
    """Stored records, joined until they hold ``ROWS_AT_ONCE`` rows."""
    held, rows = [], 0
    join = lambda parts: tuple(np.concatenate(p, axis=-1) for p in zip(*parts))
    for batch in batches:
        for r in batch.itertuples(index=False):
            late = np.frombuffer(r.late, "u1")
            codes = np.frombuffer(r.codes, coding.kind).reshape(-1, len(late))
            held.append((codes, late.astype("i8"), np.frombuffer(r.weight, "f4").astype("f8"), np.frombuffer(r.key, "u4")))
            rows += len(late)
            if rows >= ROWS_AT_ONCE:
                yield join(held)
                held, rows = [], 0
    if held:
        yield join(held)


class ForestModel(Model, MLWritable, MLReadable):
    """A grown forest. ``transform`` adds the late ``probability``, the mean of the trees' late shares, and
    the ``prediction``, which is 1 above a half."""

    def __init__(self, coding: Coding | None = None, forest: list[np.ndarray] | None = None, depth: int = 0):
        super().__init__()
        self.coding, self.forest, self.depth = coding, forest, depth

    @property
    def names(self) -> list[str]:
        """The features; a level of a text as ``text=level``."""
        return self.coding.names

    @property
    def numFeatures(self) -> int:
        return len(self.names)

    @property
    def featureImportances(self) -> np.ndarray:
        """Each feature's share in the fall of impurity, as the mean over trees."""
        feature, column, code = self.coding.splits()
        at = {(c, k): f for f, c, k in zip(feature, column, code)}
        found = np.zeros(self.numFeatures)
        for tree in self.forest:
            own = np.zeros(self.numFeatures)
            for node in tree[tree["gain"] > 0]:
                c = int(node["column"])
                own[at[c, int(node["first"]) - (c < len(self.coding.numbers))]] += node["gain"]
            found += own / (own.sum() or 1.0)
        return found / (found.sum() or 1.0)

    def _transform(self, rows: DataFrame) -> DataFrame:
        coding, forest, depth = self.coding, self.forest, self.depth

        def late_share(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            shares = [tree["late"] / np.maximum(tree["late"] + tree["on_time"], 1e-300) for tree in forest]
            for columns in batches:
                codes = coding.encode([c.to_numpy() for c in columns])
                yield pd.Series(sum(share[walk(tree, codes, depth)] for tree, share in zip(forest, shares)) / len(forest))

        names = coding.numbers + [f"{t}__idx" for t in coding.texts]
        share = F.pandas_udf(late_share, "double")(*(F.col(c).cast("double") for c in names))
        return rows.withColumn("probability", share).withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))

    def write(self) -> MLWriter:
        return ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return ForestReader()


class ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, {"coding": vars(self.model.coding), "depth": self.model.depth})
        trees = [(i, bytearray(tree.tobytes())) for i, tree in enumerate(self.model.forest)]
        self.sparkSession.createDataFrame(trees, "tree int, nodes binary").coalesce(1).write.parquet(f"{path}/trees")


class ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        about = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        trees = self.sparkSession.read.parquet(f"{path}/trees").orderBy("tree").collect()
        return ForestModel(Coding(**about["coding"]), [np.frombuffer(t["nodes"], NODE) for t in trees], about["depth"])
