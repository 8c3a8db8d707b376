"""Nearest vectors along several shifted space-filling curves.

Vectors are projected to a few dimensions, differently for each curve, and ordered by their place on a
Hilbert curve. Near vectors tend to be near on some curve, so a query is compared with a window of
each order, and the best of all windows are its answer. How wide windows must be depends on the data:
it is measured on a sample of queries whose true neighbours are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipscope.llm.common import durable
from shipscope.llm.ranks import positions

DIMENSIONS, BITS = 8, 7


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on a Hilbert curve of each row of whole coordinates below ``2 ** bits``.

    Skilling's method: undo the turns of each level from the coarsest on, Gray-code the axes, and
    interleave their bits.
    """
    axes = [column.copy() for column in cells.astype(np.int64).T]
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for axis in range(len(axes)):
            upper = (axes[axis] & level) > 0
            swap = np.where(upper, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] = axes[0] ^ np.where(upper, low, swap)
            axes[axis] = axes[axis] ^ swap if axis else axes[0]
        level >>= 1
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    turned = np.zeros(len(cells), np.int64)
    for bit in range(1, bits):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turned) >> bit & 1)
    return key


class Curves:
    """Projections, shifts and scales of some curves, fitted to a sample of vectors."""

    def __init__(self, sample: np.ndarray, count: int, seed: int = 0):
        random = np.random.default_rng(seed)
        self.center = sample.mean(0)
        self.turns = [random.standard_normal((sample.shape[1], DIMENSIONS)) for _ in range(count)]
        self.shifts = random.random((count, DIMENSIONS)) / 4
        self.scales = [np.abs((sample - self.center) @ turn).max(0) * 1.25 + 1e-12 for turn in self.turns]
        self.sorted = [np.sort(self.keys(sample, curve)) for curve in range(count)]

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        spread = (vectors - self.center) @ self.turns[curve] / self.scales[curve]
        cells = ((spread + 1) / 2 * 0.75 + self.shifts[curve]) * (1 << BITS)
        return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1))

    def share(self, keys: np.ndarray, curve: int) -> np.ndarray:
        """About which part of all vectors comes before each key."""
        return np.searchsorted(self.sorted[curve], keys) / (len(self.sorted[curve]) + 1)


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has that many finite components, not all of them zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) == dimensions) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores, ties to smaller ids."""
    if len(ids) > most:
        edge = np.partition(scores, len(scores) - most)[len(scores) - most]
        ids, scores = ids[scores >= edge], scores[scores >= edge]
    order = np.lexsort((ids, -scores))[:most]
    return ids[order], scores[order]


def _merge(_: tuple, found: pd.DataFrame) -> pd.DataFrame:
    ids, first = np.unique(np.concatenate(list(found["ids"])), return_index=True)
    scores = np.concatenate(list(found["scores"]))[first]
    ids, scores = _best(ids, scores, int(found["most"].iloc[0]))
    return pd.DataFrame({"query_id": found["query_id"].iloc[:1], "ids": [ids], "scores": [scores], "most": found["most"].iloc[:1]})


FOUND = "query_id long, ids array<long>, scores array<double>, most int"


def exact_neighbors(rows: DataFrame, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The true nearest rows (``id``, ``vector``) of a few given vectors, by comparing with all rows."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            theirs = batch["id"].to_numpy()
            scores = vectors @ np.stack(batch["vector"]).astype(float).T
            best = [_best(theirs[theirs != q], s[theirs != q], k) for q, s in zip(ids, scores)]
            yield pd.DataFrame({"query_id": ids, "ids": [b[0] for b in best], "scores": [b[1] for b in best], "most": k})

    return rows.mapInPandas(compare, FOUND).groupBy("query_id").applyInPandas(_merge, FOUND).toPandas()


def nearest(
    vectors: DataFrame, k: int = 20, curves: int = 3, recall: float = 0.96, block: int = 4096, sample: int = 2000, probes: int = 200
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` for the rows of ``vectors`` marked ``query``.

    ``vectors`` has ``id``, ``vector`` and ``query``. Scores are inner products in double precision; a
    row is no neighbour of its own. Curves are fitted to ``sample`` vectors; windows are as wide as it
    takes for ``probes`` of those to find the share ``recall`` of their true neighbours. Vectors that
    are null, zero, not finite or of another length than most take no part, nor do rows without an id. Of equal
    vectors only the ``k + 1`` smallest ids can be among anyone's nearest, so others are only queries.
    """
    out = "query_id long, rank int, id long, score double"
    present = vectors.where((F.size("vector") > 0) & F.col("id").isNotNull()).select("id", F.col("vector").cast("array<double>").alias("vector"), "query")
    common = present.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], out)
    rows = durable(present.where(usable(F.col("vector"), common["n"])))
    few = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("id", "vector").toPandas()
    if few.empty:
        return vectors.sparkSession.createDataFrame([], out)
    known = np.stack(few["vector"])
    fitted = Curves(known, curves)

    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    copies = (
        rows.select("vector", "id", F.row_number().over(same).alias("copy"))
        .where(F.col("copy") <= k + 1)
        .groupBy("vector")
        .agg(F.max("copy").alias("copies"), F.max("id").alias("last"))
        .where(F.col("copies") > k)
        .select("vector", "last")
    )
    marked = rows.join(copies, "vector", "left").withColumn("candidate", F.col("last").isNull() | (F.col("id") <= F.col("last")))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            theirs = np.stack(batch["vector"])
            for curve in range(curves):
                keys = fitted.keys(theirs, curve)
                yield batch.assign(curve=curve, key=keys, at=fitted.share(keys, curve))

    kind = "id long, vector array<double>, query boolean, candidate boolean, curve int, key long, at double"
    keyed = durable(marked.where("candidate or query").select("id", "vector", "query", "candidate").mapInPandas(place, kind))
    placed = durable(positions(keyed, "curve", "at", ["key", "id"]))
    total = placed.where("curve = 0").count()

    asked = few.iloc[:probes]
    truth = exact_neighbors(rows, asked["id"].to_numpy(), known[:probes], k)
    pairs = [(int(q), int(i)) for q, ids in zip(truth["query_id"], truth["ids"]) for i in ids]
    named = placed.sparkSession.createDataFrame(sorted({i for pair in pairs for i in pair}) or [-1], "long").toDF("id")
    at = {(r["id"], r["curve"]): r["place"] for r in placed.join(F.broadcast(named), "id").select("id", "curve", "place").collect()}
    gaps = sorted(
        min(abs(at.get((q, c), total) - at.get((i, c), -total)) for c in range(curves)) for q, i in pairs
    )
    window = gaps[min(len(gaps) - 1, int(recall * len(gaps)))] + k if gaps else k

    spots = placed.withColumn("block", F.expr(f"place div {block}"))
    parts = max(1, spots.where("query and curve = 0").count() * min(total, 2 * window + block) // max(total, 1) // 5000)
    reach = F.sequence(
        F.expr(f"greatest(place - {window}, 0) div {block}"), F.expr(f"least(place + {window}, {total - 1}) div {block}")
    )
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    questions = spots.where("query").select("id", "vector", "curve", part.alias("part"), F.explode(reach).alias("block"))
    answers = spots.where("candidate").select(
        "id", "vector", "curve", "block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    )

    def compare(theirs: pd.DataFrame, ours: pd.DataFrame) -> pd.DataFrame:
        if theirs.empty or ours.empty:
            return pd.DataFrame(columns=["query_id", "ids", "scores", "most"], dtype=object)
        ids, matrix, found = theirs["id"].to_numpy(), np.stack(theirs["vector"]).T, []
        for start in range(0, len(ours), 500):
            some = ours.iloc[start : start + 500]
            for q, scores in zip(some["id"], np.stack(some["vector"]) @ matrix):
                best, values = _best(ids, scores, k + 1)
                found.append((q, best[best != q], values[best != q], k))
        return pd.DataFrame(found, columns=["query_id", "ids", "scores", "most"])

    keys = ["curve", "block", "part"]
    found = answers.groupBy(*keys).cogroup(questions.groupBy(*keys)).applyInPandas(compare, FOUND)
    merged = found.where(F.size("ids") > 0).groupBy("query_id").applyInPandas(_merge, FOUND)
    return merged.select("query_id", F.posexplode(F.arrays_zip("ids", "scores")).alias("rank", "one")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("one.ids").alias("id"), F.col("one.scores").alias("score")
    )


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 20) -> DataFrame:
    """The 20 nearest embeddings of every row whose ``vec_id`` is divisible by ``every``."""
    rows = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    marked = rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), (F.col("vec_id") % every == 0).alias("query"))
    return nearest(marked).withColumnRenamed("id", "vec_id")
