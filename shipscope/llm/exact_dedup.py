"""Exact copies of texts, with the most frequent texts resolved where their rows are.

A text that fills a third of the corpus must not meet in one task. Misra-Gries counters find the
digests that can be that frequent; the row that stays of each is found by a partial aggregate and
sent to all tasks. Other digests are shuffled as usual.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipscope.llm.common import BLANKS, documents, durable, keep_rows, numbered, plain_id, ranked_id, unused, whole_text


def frequent(digests: DataFrame, column: str, counters: int) -> DataFrame:
    """At most ``counters`` values of ``column``, among them the most frequent ones.

    Each task keeps so many Misra-Gries counters: when there are more, the largest that would be
    cut is taken from all. A value that makes up more than one in ``counters`` rows of a task
    survives there.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: Counter = Counter()
        for batch in batches:
            kept.update(batch[column].value_counts().to_dict())
            if len(kept) > counters:
                cut = sorted(kept.values(), reverse=True)[counters]
                kept = Counter({k: n - cut for k, n in kept.items() if n > cut})
        yield pd.DataFrame({column: list(kept), "n": list(kept.values())})

    kind = digests.schema[column].dataType.simpleString()
    summaries = digests.select(column).mapInPandas(count, f"{column} {kind}, n long")
    merged = summaries.groupBy(column).agg(F.sum("n").alias("n"))
    return merged.orderBy(F.desc("n"), column).limit(counters).select(column)


def mark_copies(docs: DataFrame, counters: int = 1000) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``digest``, ``keep_id``, ``group_size``, ``kept``.

    Texts are equal if they are identical without blanks. Of equal texts the longest original
    stays, then the smallest ``doc_id``, a null one last. A null text counts as an empty one, and all empty texts are
    equal. If rows repeat a ``doc_id``, each counts in ``group_size`` and all with the id that stays
    are marked as kept. Other columns are not read.
    """
    return _with_best(docs, F.monotonically_increasing_id(), counters).select(
        plain_id("ranked").alias("doc_id"),
        "digest",
        plain_id("best.ranked").alias("keep_id"),
        "group_size",
        plain_id("ranked").eqNullSafe(plain_id("best.ranked")).alias("kept"),
    )


def _with_best(docs: DataFrame, row: Column, counters: int = 1000) -> DataFrame:
    """``ranked`` (id and number), ``digest``, ``best`` (of the one row that stays) and ``group_size``."""
    text = whole_text()
    rows = durable(
        docs.select(
            ranked_id(row).alias("ranked"),
            F.length(text).alias("length"),
            F.unhex(F.sha2(F.regexp_replace(text, BLANKS + "+", ""), 256)).alias("digest"),
        )
    )
    best = [
        F.min(F.struct((-F.col("length")).alias("shorter"), F.col("ranked"))).alias("best"),
        F.count("*").alias("group_size"),
    ]
    heavy = rows.join(F.broadcast(frequent(rows, "digest", counters)), "digest").groupBy("digest").agg(*best)
    winners = durable(heavy)  # one row for each of the counters at most
    hot = rows.join(F.broadcast(winners), "digest")
    rest = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    cold = rest.join(rest.groupBy("digest").agg(*best), "digest")
    return hot.unionByName(cold)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, as ``mark_copies`` decides.

    Rows are told apart by numbers of their own, so ids may be null or shared by different texts.
    """
    row = unused(docs, "row")
    stored = numbered(docs, row)
    return keep_rows(stored, _with_best(stored, F.col(row)).where("ranked.row = best.ranked.row").select("ranked.row"), row)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the equal one that stays and the size of its group."""
    marked = mark_copies(documents(spark, folder))
    return marked.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
