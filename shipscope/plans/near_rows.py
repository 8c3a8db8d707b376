"""Nearest rows over numbers and text levels together, found in several tables of random projections.

Each table sorts all rows by the cells that a few random projections put them in, and compares each row
with those around it. Near rows meet in most tables, and the best of all tables are kept. Work grows in
proportion to the rows, whatever their values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a differing text level adds to the squared distance: as much as between two one-hot vectors.
LEVEL_GAP = 2.0


class Table:
    """One table: random directions for numbers and levels, and the cuts between their cells."""

    def __init__(self, numbers: np.ndarray, levels: np.ndarray, cells: int, seed: int):
        random = np.random.default_rng(seed)
        self.weights = random.standard_normal((numbers.shape[1], cells + 1))
        self.salts = random.integers(1, 1 << 62, (levels.shape[1], cells + 1))
        shares = (np.arange(4) + random.random((cells, 1))) / 4
        along = self.along(numbers, levels)
        self.cuts = [np.quantile(along[:, i], share) for i, share in enumerate(shares)]

    def along(self, numbers: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Each row's place along each direction. A level's share in it is a random number of its own."""
        out = numbers @ self.weights
        for column, salts in enumerate(self.salts):
            mixed = (levels[:, column, None] ^ salts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
            out += (mixed >> np.uint64(11)) / 2.0**53 * math.sqrt(12) - math.sqrt(3)
        return out

    def keys(self, numbers: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each row, and its place there."""
        along = self.along(numbers, levels)
        cell = np.zeros(len(along), np.int64)
        for i, cuts in enumerate(self.cuts):
            cell = cell * 5 + np.searchsorted(cuts, along[:, i])
        return cell, along[:, -1]


def _matrix(lists: pd.Series, kind: type) -> np.ndarray:
    return np.stack(lists).astype(kind).reshape(len(lists), -1)


def near_rows(rows: DataFrame, k: int = 5, tables: int = 12, chunk: int = 1000, seed: int = 42) -> DataFrame:
    """``id`` and ``near``, the ids of about the ``k`` nearest other rows, nearest first.

    ``rows`` has ``id``, ``numbers`` (array of doubles, on one scale) and ``levels`` (array of hashed
    texts), and should be stored. Distances are Euclidean, with ``LEVEL_GAP`` for a differing level. Up to
    ``chunk`` rows are compared all with all, so a smaller table gets exact answers; with more tables,
    more of the true nearest are found in a larger one.
    """
    count = rows.count()
    sample = rows.orderBy(F.xxhash64("id")).limit(5000).toPandas()
    if sample.empty:
        return rows.select("id", F.array("id").alias("near"))
    known = _matrix(sample["numbers"], float), _matrix(sample["levels"], np.int64)
    cells = max(0, math.ceil(math.log(count / chunk, 4)))
    fitted = [Table(*known, cells, seed + i) for i in range(tables if cells else 1)]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = _matrix(batch["numbers"], float), _matrix(batch["levels"], np.int64)
            for number, table in enumerate(fitted):
                cell, at = table.keys(*both)
                yield batch.assign(table=number, cell=cell, at=at)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = -(-len(batch) // chunk)
            for begin, end in zip(*(np.linspace(0, len(batch), pieces + 1).astype(int)[i:] for i in (0, 1))):
                some = batch.iloc[begin:end]
                ids, numbers, levels = some["id"].to_numpy(), _matrix(some["numbers"], float), _matrix(some["levels"], np.int64)
                squares = (numbers**2).sum(1)
                distance = np.maximum(squares[:, None] + squares - 2 * numbers @ numbers.T, 0)
                for column in levels.T:
                    distance += LEVEL_GAP * (column[:, None] != column)
                distance[ids[:, None] == ids] = np.inf
                best = np.argsort(distance, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(distance, best, axis=1)
                one, other = np.nonzero(np.isfinite(found))
                yield pd.DataFrame({"id": ids[one], "near": ids[best[one, other]], "distance": found[one, other]})

    kind = "id long, numbers array<double>, levels array<long>, table int, cell long, at double"
    order = ["table", "cell", "at", "id"]
    placed = rows.select("id", "numbers", "levels").mapInPandas(place, kind)
    sorted_rows = placed.repartitionByRange(1 + count * len(fitted) // (16 * chunk), *order).sortWithinPartitions(*order)
    pairs = sorted_rows.mapInPandas(compare, "id long, near long, distance double")
    closest = pairs.groupBy("id", "near").agg(F.min("distance").alias("distance"))
    nearest = Window.partitionBy("id").orderBy("distance", "near")
    kept = closest.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return kept.groupBy("id").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "near"))), lambda x: x["near"]).alias("near"))
