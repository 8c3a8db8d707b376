"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipscope.llm.common import documents, durable, keep_rows, numbered, plain_id, ranked_id, unused
from shipscope.llm.components import connected

BITS = 64


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of a text: each bit is the majority of that bit over all shingle hashes.

    ASCII letters are lower-cased; a shingle is ``shingle`` neighbouring words, or all words of a
    shorter text. A text with no words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    runs = range(max(1, len(words) - shingle + 1))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(runs), 1 << 16):
        hashes = np.array([digest(b" ".join(words[i : i + shingle]), 42) for i in runs[start : start + (1 << 16)]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(runs), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, row: Column, shingle: int = 4) -> DataFrame:
    """``ranked`` (id and number) and ``fingerprint`` (long, its 64 bits) for each row of ``docs``."""

    @F.pandas_udf("long")
    def mark(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((simhash(t, shingle) for t in texts), np.int64, len(texts)))

    return docs.select(ranked_id(row).alias("ranked"), mark("text").alias("fingerprint"))


def segments(distance: int, count: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of ``count`` segments that cover a fingerprint.

    Radii add up to ``distance - count + 1``: two fingerprints that exceeded each segment's radius
    would differ in more than ``distance`` bits, so any linked pair agrees within it somewhere.
    """
    spare = max(0, distance - count + 1)
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a, spare // count + (i < spare % count)) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def near_pairs(nodes: DataFrame, distance: int, count: int) -> DataFrame:
    """Links ``a``, ``b`` between rows (``node``, ``fingerprint``) that differ in few bits.

    Every fingerprint stands in one table per segment under the segment's exact bits. It looks up the
    small Hamming ball around its own bits there, and the whole distance is checked as the tables are
    joined. Of a ball only keys from the own one upwards are tried: the other row of a pair tries the
    rest. More segments mean fewer look-ups and more rows to verify for each; with two segments, a
    key has 32 bits. Any number gives the same links.
    """
    tables, probes = [], []
    for number, (shift, width, radius) in enumerate(segments(distance, count)):
        bits = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << width) - 1))
        masks = [sum(1 << i for i in flips) for r in range(radius + 1) for flips in combinations(range(width), r)]
        ball = F.filter(
            F.transform(F.lit(masks).cast("array<bigint>"), lambda mask: mask.bitwiseXOR(F.col("bits"))),
            lambda key: key >= F.col("bits"),
        )
        placed = nodes.select("node", "fingerprint", F.lit(number).alias("segment"), bits.alias("bits"))
        tables.append(placed.withColumnRenamed("bits", "key"))
        probes.append(placed.select("node", "fingerprint", "segment", "bits", F.explode(ball).alias("key")))
    table, probe = tables[0], probes[0]
    for more_rows, more_probes in zip(tables[1:], probes[1:]):
        table, probe = table.unionByName(more_rows), probe.unionByName(more_probes)
    a, b = probe.alias("a"), table.alias("b")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance
    once = (F.col("a.key") != F.col("a.bits")) | (F.col("a.node") < F.col("b.node"))
    same = (F.col("a.segment") == F.col("b.segment")) & (F.col("a.key") == F.col("b.key"))
    return a.join(b, same & near & once).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def cheapest_segments(rows: int, distance: int) -> int:
    """The number of segments that costs the least look-ups and rows to verify, for so many fingerprints.

    A look-up meets all rows with the same key, whose number falls by half with each of its bits. So
    growing tables get fewer and longer segments, and the work for each row stays nearly level.
    """

    def cost(count: int) -> float:
        balls = [(width, sum(math.comb(width, r) for r in range(radius + 1))) for _, width, radius in segments(distance, count)]
        return sum(ball * (1 + rows / 2**width) for width, ball in balls)

    return min(range(2, distance + 2), key=cost)


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, tables: int | None = None) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to. Equal fingerprints are one node
    of the graph, so copies cost nothing. Null and empty texts share fingerprint 0. Repeated rows
    each get a row; a null ``doc_id`` counts as the largest. Other columns are not read.
    Without ``tables``, their number fits the number of different fingerprints.
    """
    return _with_component(docs, F.monotonically_increasing_id(), shingle, distance, tables).select(
        plain_id("ranked").alias("doc_id"), "fingerprint", plain_id("component").alias("component_id")
    )


def _with_component(docs: DataFrame, row: Column, shingle: int, distance: int, tables: int | None = None) -> DataFrame:
    """``ranked`` (id and number), ``fingerprint`` and ``component``, the least ``ranked`` of the group."""
    rows = durable(fingerprints(docs, row, shingle))
    nodes = durable(rows.groupBy("fingerprint").agg(F.min("ranked").alias("node")))
    groups = connected(near_pairs(nodes, distance, tables or cheapest_segments(nodes.count(), distance)))
    named = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component")
    )
    return rows.join(named, "fingerprint")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row, that of the smallest ``doc_id``, of each group of near duplicates.

    Rows are told apart by numbers of their own, so ids may be null or shared by different texts.
    """
    row = unused(docs, "row")
    stored = numbered(docs, row)
    grouped = _with_component(stored, F.col(row), shingle, distance)
    return keep_rows(stored, grouped.where("ranked.row = component.row").select("ranked.row"), row)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
