"""Hard negatives: rows of another label that are almost as near to an anchor as its own kind.

Rows are laid out along a Hilbert curve and stored in blocks, each with the smallest and largest value
of every dimension. From these, interval arithmetic tells how high and how low the score of any row in a
block can be. Only blocks that can hold a row within an anchor's window of scores are read for it, and a
first look at a few promising blocks makes the windows narrow. Results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipscope.llm.common import durable
from shipscope.llm.curve_search import Curves
from shipscope.session import scratch_path

#: Rows in a block, anchors in a group, blocks whose bounds are compared with a group's at once.
BLOCK, GROUP, PAGE = 1024, 512, 4096
#: Beyond every score.
FAR = 1 << 62
#: Results that a task holds before it hands them on.
HELD = 1 << 20

PACKED = "ids array<long>, labels array<long>, vectors binary, zone binary"
FOUND = "group long, window int, id long, score long"


def _pack(size: int):
    """Cut rows, in the order given, into packed ones of up to ``size``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), size):
                rows = batch.iloc[begin : begin + size]
                vectors = np.stack(rows["vector"]).astype(np.int64)
                zone = np.stack([vectors.min(0), vectors.max(0)])
                packed = [rows["id"].to_numpy(), rows["label"].to_numpy(), vectors.tobytes(), zone.tobytes()]
                yield pd.DataFrame([packed], columns=["ids", "labels", "vectors", "zone"])

    return cut


def _along_curve(rows: DataFrame, size: int, name: str) -> DataFrame:
    """``rows`` (``key``, ``id``, ``label``, ``vector``) packed in the curve's order, and numbered as ``name``."""
    parts = 1 + rows.count() // (16 * size)
    packed = rows.repartitionByRange(parts, "key", "id").sortWithinPartitions("key", "id")
    path = scratch_path(rows.sparkSession, name)
    numbered = packed.select("id", "label", "vector").mapInPandas(_pack(size), PACKED).withColumn(name, F.monotonically_increasing_id())
    numbered.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _trim(found: dict[str, np.ndarray], k: int) -> dict[str, np.ndarray]:
    """The ``k`` best of each window: highest scores, then smallest ids."""
    order = np.lexsort((found["id"], -found["score"], found["window"]))
    window = found["window"][order]
    place = np.arange(len(window)) - np.searchsorted(window, window)
    return {name: values[order][place < k] for name, values in found.items()}


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("group", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _matrix(dimensions: int, kind: type, data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(-1, dimensions).astype(kind)


class Search:
    """Blocks of all rows, and the search of them for windows of scores around groups of anchors."""

    def __init__(self, blocks: DataFrame, dimensions: int, largest: int):
        self.blocks = blocks
        # Whole numbers stay exact in doubles up to 2^53, and those multiply much faster.
        self.matrix = partial(_matrix, dimensions, np.float64 if dimensions * largest**2 < 1 << 53 else np.int64)
        pages = 1 + blocks.count() // PAGE

        def collect(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame([[key[0], rows["block"].to_numpy(), b"".join(rows["zone"])]], columns=["page", "blocks", "zones"])

        paged = blocks.select(F.pmod(F.xxhash64("block"), F.lit(pages)).cast("int").alias("page"), "block", "zone")
        self.pages = durable(paged.groupBy("page").applyInPandas(collect, "page int, blocks array<long>, zones binary"))
        self.every_page = F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))

    def _choose(self, groups: DataFrame, first: int | None) -> DataFrame:
        """``group`` and ``block`` where some window overlaps the scores that the block can hold.

        With ``first``, only so many blocks of a page: those whose middle is nearest to the anchors.
        """

        matrix = self.matrix

        def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    anchors, zones = matrix(row.vectors), matrix(row.zones)
                    above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
                    low, high = zones[::2].T, zones[1::2].T
                    most, least = above @ high + below @ low, above @ low + below @ high
                    reached = np.zeros(len(row.blocks), bool)
                    for place, bottom, top in zip(row.places, row.bottoms, row.tops):
                        reached |= (most[place] >= bottom) & (least[place] <= top)
                    if first:
                        middle = np.where(reached, (most + least).mean(0), -np.inf)
                        reached[np.argsort(-middle)[first:]] = False
                    yield pd.DataFrame({"group": row.group, "block": row.blocks[reached]})

        asked = groups.select("group", "vectors", "places", "bottoms", "tops", self.every_page.alias("page"))
        return asked.join(self.pages, "page").drop("page").mapInPandas(choose, "group long, block long")

    def _read(self, groups: DataFrame, pairs: DataFrame, k: int, same: bool) -> DataFrame:
        """The ``k`` best rows of each window in the chosen blocks; other tasks may have better ones."""

        matrix = self.matrix

        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held: dict[int, dict[str, np.ndarray]] = {}
            for batch in batches:
                for row in batch.itertuples(index=False):
                    scores = (matrix(row.vectors) @ matrix(row.theirs).T).astype(np.int64)[row.places]
                    fits = (scores >= row.bottoms[:, None]) & (scores <= row.tops[:, None])
                    fits &= (row.labels[row.places][:, None] == row.their_labels) == same
                    fits &= row.ids[row.places][:, None] != row.their_ids
                    if scores.shape[1] > k:  # drop what k others in the block surpass
                        fitting = np.where(fits, scores, -FAR)
                        fits &= scores >= np.partition(fitting, -k, axis=1)[:, -k, None]
                    window, at = np.nonzero(fits)
                    found = {"window": window, "id": row.their_ids[at], "score": scores[window, at]}
                    before = held.get(row.group, {name: values[:0] for name, values in found.items()})
                    held[row.group] = _trim({name: np.append(before[name], found[name]) for name in found}, k)
                if sum(len(found["id"]) for found in held.values()) > HELD:
                    yield from hand_on(held)
                    held = {}
            yield from hand_on(held)

        def hand_on(held: dict[int, dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
            for group, found in held.items():
                yield pd.DataFrame({"group": group, **found})

        theirs = self.blocks.select(
            "block", F.col("ids").alias("their_ids"), F.col("labels").alias("their_labels"), F.col("vectors").alias("theirs")
        )
        asked = groups.select("group", "ids", "labels", "vectors", "places", "bottoms", "tops")
        return _best(pairs.join(theirs, "block").join(asked, "group").drop("block").mapInPandas(read, FOUND), k)

    def best(self, groups: DataFrame, k: int, same: bool, first: int = 4) -> DataFrame:
        """``group``, ``window``, ``rank``, ``id`` and ``score`` of the ``k`` best rows in each window.

        ``groups`` are packed anchors with ``places``, ``bottoms`` and ``tops``: the anchor that each
        window is for, and its lowest and highest score. Rows are of the anchor's label if ``same``, else
        of others. What ``first`` promising blocks hold raises the bottoms before all others are chosen.
        """
        seen = self._read(groups, durable(self._choose(groups, first)), k, same).where(F.col("rank") == k)
        raised = seen.groupBy("group").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("seen"))
        narrowed = durable(
            groups.join(raised, "group", "left").withColumn(
                "bottoms", F.transform("bottoms", lambda bottom, i: F.greatest(bottom, F.try_element_at("seen", i)))
            )
        )
        return durable(self._read(narrowed, durable(self._choose(narrowed, None)), k, same))


def mine(rows: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``rows`` has ``id``, ``label``, ``vector`` (whole numbers) and ``anchor``. Scores are inner products;
    the highest come first, equal ones by smaller ``id``. Each anchor's ``positives`` best rows of its own
    label are its positives. For each of them, up to ``negatives`` rows of other labels are returned, the
    best of those that score from ``low`` to ``high`` percent of the positive.

    Rows without an id or label take no part, nor do vectors that are null, hold a null or have another
    length than most. Ids are expected to differ; rows that share one are never compared. A hundred times
    any score must fit 64 bits. Other columns are not read.
    """
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    whole = F.forall("vector", lambda x: x.isNotNull()) & F.col("id").isNotNull() & F.col("label").isNotNull()
    present = rows.where(whole).select("id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"), "anchor")
    common = present.where(F.size("vector") > 0).groupBy(F.size("vector").alias("n")).agg(
        F.count("*").alias("rows"), F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))).alias("largest")
    ).orderBy(F.desc("rows"), "n").first()
    if common is None:
        return rows.sparkSession.createDataFrame([], out)
    present = present.where(F.size("vector") == common["n"])
    sample = present.orderBy(F.xxhash64("id"), "id").limit(2000).select("vector").toPandas()
    curve = Curves(np.stack(sample["vector"]).astype(float), 1)

    @F.pandas_udf("long")
    def key(vectors: pd.Series) -> pd.Series:
        return pd.Series(curve.keys(np.stack(vectors).astype(float), 0))

    keyed = durable(present.withColumn("key", key("vector")))
    search = Search(_along_curve(keyed, BLOCK, "block"), common["n"], common["largest"])
    groups = _along_curve(keyed.where("anchor"), GROUP, "group").drop("zone")
    every = F.sequence(F.lit(0), F.size("ids") - 1)
    fixed = lambda value: F.transform("ids", lambda _: F.lit(value).cast("long"))
    own = search.best(
        groups.select("*", every.alias("places"), fixed(-FAR).alias("bottoms"), fixed(FAR).alias("tops")), positives, True
    )
    # A window for each positive whose percentages leave room; scores below zero leave none.
    score = F.col("score")
    bottom, top = F.expr(f"({low} * score + 99) div 100"), F.expr(f"{high} * score div 100")
    wanted = own.where(score >= 0).groupBy("group").agg(
        F.array_sort(F.collect_list(F.struct(F.col("window").alias("place"), "rank", "id", "score", bottom.alias("bottom"), top.alias("top")))).alias("asked")
    )
    windows = durable(
        groups.join(wanted, "group").select(
            "*", F.col("asked.place").alias("places"), F.col("asked.bottom").alias("bottoms"), F.col("asked.top").alias("tops")
        )
    )
    others = search.best(windows, negatives, False).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    named = windows.select("group", "ids", F.posexplode("asked").alias("window", "one")).select(
        "group",
        "window",
        F.get("ids", F.col("one.place")).alias("anchor_id"),
        F.col("one.id").alias("positive_id"),
        F.col("one.score").alias("positive_score"),
    )
    return others.join(named, ["group", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every 50th embedding, its components as whole 256ths.

    To have near rows of another label, those whose ``vec_id`` is divisible by 7 get the next of ten labels.
    """
    vec_id, label = F.col("vec_id"), F.col("label")
    finite = lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x.cast("double") * 256))
    rows = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet").select(
        vec_id.alias("id"),
        F.when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label).alias("label"),
        F.transform("embedding", finite).alias("vector"),
        (vec_id % 50 == 0).alias("anchor"),
    )
    return mine(rows)
