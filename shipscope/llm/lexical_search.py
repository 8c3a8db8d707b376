"""Documents ranked by the words that they share with queries, rare words weighing more.

Documents are read once, for the words that some query has. A block of documents then holds a list of
documents for each such word. Short lists are summed term at a time into accumulators. These act as one
more list beside the long ones, with a bound on what it adds, as document-at-a-time search reads them
together: long lists are only looked at for documents that can still reach the best ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipscope.llm.common import documents, whole_text
from shipscope.session import scratch_path

#: Each ASCII character's part in terms: capitals become small letters, all but letters and digits end a term.
SPELLING = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Texts are split in pieces of about so many bytes.
PIECE = 1 << 22
#: Queries of so many characters are searched for together; more take further passes.
PASS_SIZE = 1 << 22


def terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, piece by piece."""
    spelled = text.encode("utf-8", "replace").translate(SPELLING)
    begin = 0
    while begin < len(spelled):
        end = spelled.find(b" ", begin + PIECE)
        end = len(spelled) if end < 0 else end
        yield spelled[begin:end].split()
        begin = end


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``missing`` (it is null), ``size`` (all terms), ``terms`` (those in ``numbers``) and ``counts``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, keys = np.zeros(len(batch), np.int64), [np.zeros(0, np.int64)]
            for row, text in enumerate(batch["text"]):
                for piece in terms(text):
                    sizes[row] += len(piece)
                    found = [n for n in map(numbers.get, piece) if n is not None]
                    keys.append(np.array(found, np.int64) + row * len(numbers))
            unique, counts = np.unique(np.concatenate(keys), return_counts=True)
            ends = np.searchsorted(unique, np.arange(1, len(batch)) * len(numbers))
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "missing": batch["missing"],
                    "size": sizes,
                    "terms": np.split(unique % max(1, len(numbers)), ends),
                    "counts": np.split(counts, ends),
                }
            )

    known = F.coalesce("doc_id", F.lit(0)).alias("doc_id")  # a null would turn a batch's ids into floats
    return docs.select(known, F.col("doc_id").isNull().alias("missing"), whole_text().alias("text")).mapInPandas(
        count, "doc_id long, missing boolean, size long, terms array<int>, counts array<long>"
    )


class Block:
    """Some documents, by rising id, with a list of documents and gains for each term."""

    def __init__(self, rows: pd.DataFrame, weights: np.ndarray, documents: int, length: int):
        rows = rows.sort_values(["missing", "doc_id"], ignore_index=True)
        self.ids, self.missing = rows["doc_id"].to_numpy(), rows["missing"].to_numpy()
        held = np.concatenate([np.zeros(0, np.int64), *rows["terms"]]).astype(np.int64)
        counts = np.concatenate([np.zeros(0, np.int64), *rows["counts"]]).astype(np.int64)
        place = np.repeat(np.arange(len(rows)), rows["terms"].map(len).to_numpy())
        balance = 50 + 50 * rows["size"].to_numpy() * documents // max(1, length)
        gains = weights[held] * (1_000_000_000 * counts // (1000 * counts + 20 * balance[place]))
        order = np.argsort(held, kind="stable")
        self.place, self.gains = place[order], gains[order]
        self.edges = np.searchsorted(held[order], np.arange(len(weights) + 1))

    def lists(self, chosen: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places of documents and gains for each of the chosen terms that occurs here."""
        spans = [(self.edges[t], self.edges[t + 1]) for t in chosen.tolist()]
        return [(self.place[a:b], self.gains[a:b]) for a, b in spans if a < b]

    def accumulators(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists of the chosen terms as one: each document once, with the sum of its gains."""
        lists = self.lists(chosen)
        if not lists:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        places, first = np.unique(np.concatenate([p for p, _ in lists]), return_inverse=True)
        sums = np.zeros(len(places), np.int64)
        np.add.at(sums, first, np.concatenate([g for _, g in lists]))
        return places, sums


def best(lists: list[tuple[np.ndarray, np.ndarray]], k: int, least: int, window: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Places and sums of the documents that have the ``k`` highest sums over all lists, ``least`` or more.

    Documents are taken in order, a window of them at a time, and ``least`` rises as good ones are found.
    Lists whose highest gains together stay below it bring up no document. They are only searched for
    documents from other lists, and only as long as such a document can still reach ``least``.
    """
    lists = sorted((one for one in lists if len(one[0])), key=lambda one: one[1].max())
    reach = np.cumsum([0, *(gains.max() for _, gains in lists)])
    found, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for begin in range(0, 1 + max((places[-1] for places, _ in lists), default=-1), window):
        leading = int(np.searchsorted(reach[1:], least))
        if leading == len(lists):
            break
        total = np.zeros(window, np.int64)
        for places, gains in lists[leading:]:
            a, b = np.searchsorted(places, (begin, begin + window))
            total[places[a:b] - begin] += gains[a:b]
        open_places = np.flatnonzero(total)
        for i in range(leading, -1, -1):
            open_places = open_places[total[open_places] + reach[i] >= least]
            if i == 0 or not len(open_places):
                break
            places, gains = lists[i - 1]
            at = np.minimum(np.searchsorted(places, open_places + begin), len(places) - 1)
            total[open_places] += np.where(places[at] == open_places + begin, gains[at], 0)
        found, sums = np.append(found, open_places + begin), np.append(sums, total[open_places])
        if len(found) > k:
            kept = np.sort(np.lexsort((found, -sums))[:k])
            found, sums = found[kept], sums[kept]
        if len(found) == k:
            least = max(least, int(sums.min()))
    return found, sums


def top(rows: DataFrame, k: int, *ties: Column) -> DataFrame:
    """Each query's ``k`` rows with the highest ``score``, numbered from 1 as ``rank``."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), *ties)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(docs: DataFrame, queries: list[set[bytes]], k: int, short: float) -> DataFrame:
    """``query`` (its number), ``rank``, ``doc_id`` and ``score``."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    asked = [np.array(sorted(numbers[t] for t in query), np.int64) for query in queries]
    path = scratch_path(spark, "terms")
    count_terms(docs, numbers).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)

    total, length = stored.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    spread = np.zeros(len(numbers), np.int64)
    for term, n in stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        spread[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in spread.tolist()], np.int64)
    rare = spread <= short * total

    def ahead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block = Block(batch, weights, total, length)
            for query, chosen in enumerate(asked):
                sums = block.accumulators(chosen[rare[chosen]])[1]
                yield pd.DataFrame({"query": query, "score": np.sort(sums)[::-1][:k]})

    # What the k-th best document has from rare terms alone is a score that the k best all reach.
    least = np.ones(len(queries), np.int64)
    sums = stored.select("doc_id", "missing", "size", "terms", "counts").mapInPandas(ahead, "query int, score long")
    for query, score in top(sums, k).where(F.col("rank") == k).select("query", "score").collect():
        least[query] = max(1, score)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block = Block(batch, weights, total, length)
            for query, chosen in enumerate(asked):
                lists = [block.accumulators(chosen[rare[chosen]]), *block.lists(chosen[~rare[chosen]])]
                places, scores = best(lists, k, int(least[query]))
                yield pd.DataFrame(
                    {"query": query, "doc_id": block.ids[places], "missing": block.missing[places], "score": scores}
                )

    found = stored.mapInPandas(search, "query int, doc_id long, missing boolean, score long")
    return top(found, k, F.col("missing"), F.col("doc_id")).withColumn("doc_id", F.when(~F.col("missing"), F.col("doc_id")))


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, short: float = 0.01) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for each query.

    ``queries`` has ``item_id`` and ``text``; rows with one id, or with none, are one query. A term is a
    run of letters, digits and characters beyond ASCII, with A-Z as small letters. With N documents that
    have terms and L terms in them, a term in df of them weighs w = floor(1000 ln((2N + 2) / (2df + 1))).
    A document of n terms, tf of them this one, gains w * (10^9 tf div (1000 tf + 20 m)) for it, with
    m = 50 + 50 n N div L. Equal scores go to the smaller ``doc_id``, a null one last; scores are above 0.

    Terms in at most the share ``short`` of documents have short lists; it changes no result. Null texts
    have no terms, and repeated rows are documents of their own. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = queries.select("item_id", whole_text().alias("text"))
    passes = 1 + texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // PASS_SIZE
    kind = queries.schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for turn in range(passes):
        together: dict[object, set[bytes]] = {}
        for item_id, text in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).collect():
            together.setdefault(item_id, set()).update(*terms(text))
        if not any(together.values()):
            continue
        names = spark.createDataFrame(list(enumerate(together)), f"query int, item_id {kind}")
        found = _search(docs, list(together.values()), k, short).join(F.broadcast(names), "query")
        out = out.unionByName(found.select("item_id", "rank", "doc_id", "score"))
    return out


def ranked_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that are most like each benchmark item."""
    return rank_documents(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
