"""Text quality by a linear classifier on n-gram indicators, trained on labelled documents.

Each indicator is scaled by its log-count ratio between the classes, as naive Bayes would weigh it; a
hinge-loss model is then fitted on the scaled indicators by dual coordinate descent. Indicators are
single words and runs of one to three word shapes, which show tables, shouting, markup and stutter
in any language.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipscope.llm.common import documents, durable, unused

BUCKETS = 1 << 18
#: Bytes to shapes: lower-case and accented letters to a, upper-case ones to A, digits to 0.
SHAPE = bytes(
    ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else ord("a") if 97 <= b <= 122 or b >= 128 else b
    for b in range(256)
)
RUN = re.compile(rb"([aA0])\1+")


def indicators(text: str | None) -> np.ndarray:
    """The distinct n-grams of a text as sorted bucket numbers. The whole text is read."""
    data = (text or "").encode("utf-8", "replace")
    words = data.lower().split()
    shapes = [b"", b"", *RUN.sub(rb"\1", data.translate(SHAPE)).split()]
    threes = set(zip(shapes, shapes[1:], shapes[2:]))
    grams = {b" ".join(gram) for gram in (*threes, *{x[1:] for x in threes}, *{x[2:] for x in threes})}
    same = bytes(map(eq, words, words[1:]))
    grams.update(b"=" * n for n in (1, 2, 4) if b"\1" * n in same)
    grams.add(b"")
    hashes = [*map(zlib.crc32, set(words)), *(zlib.crc32(gram, 1) for gram in grams)]
    return np.unique(np.array(hashes, np.int64) % BUCKETS)


def fit(rows: list[np.ndarray], labels: np.ndarray, passes: int = 20, cost: float = 1.0, seed: int = 0) -> np.ndarray:
    """Weights per bucket, the class ratios included."""
    good = labels > 0
    counts = np.ones((2, BUCKETS))
    for row, label in zip(rows, good):
        counts[int(label), row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, dual = np.zeros(BUCKETS), np.zeros(len(rows))
    sign = np.where(good, 1.0, -1.0)
    scaled = []
    for row in rows:
        values = ratio[row]
        norm = np.sqrt(values @ values) or 1.0
        scaled.append(values / norm)
    # The rarer class weighs as much as the other.
    most = cost * len(rows) / (2 * np.where(good, max(good.sum(), 1), max((~good).sum(), 1)))
    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            row, values = rows[i], scaled[i]
            slope = sign[i] * (weights[row] @ values) - 1
            new = min(max(dual[i] - slope, 0.0), most[i])
            if new != dual[i]:
                weights[row] += (new - dual[i]) * sign[i] * values
                dual[i] = new
    return np.stack([ratio, weights])


def margin(model: np.ndarray, row: np.ndarray) -> float:
    """The model's value for one document, whose indicators are scaled to unit length."""
    values = model[0][row]
    return float(model[1][row] @ values / (np.sqrt(values @ values) or 1.0))


def train(sample: pd.DataFrame, passes: int = 20) -> tuple[np.ndarray, float, float]:
    """The model and the two numbers that turn its margin into a chance of the better class.

    ``sample`` has ``grams`` and ``label``. One row in four is kept from a first fit, to see what
    margins mean on texts that the model hasn't read; the model itself is then fitted on all rows.
    """
    rows, labels = list(sample["grams"]), sample["label"].to_numpy()
    if len(set(labels > 0)) < 2:
        share = (float((labels > 0).sum()) + 1) / (len(labels) + 2)
        return np.zeros((2, BUCKETS)), 1.0, float(np.log(share / (1 - share)))
    apart = np.arange(len(rows)) % 4 == 0
    first = fit([r for r, x in zip(rows, apart) if not x], labels[~apart], passes)
    seen, good = np.array([margin(first, r) for r, x in zip(rows, apart) if x]), labels[apart] > 0
    # Logistic regression on one value by Newton's method; targets short of 0 and 1 keep it finite.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs, line = np.stack([seen, np.ones(len(seen))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-6 * np.eye(2)
        line = line - np.clip(np.linalg.solve(bend, inputs.T @ (chance - target)), -2, 2)
    return fit(rows, labels, passes), max(float(line[0]), 0.0), float(line[1])


def train_on(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_bytes: int = 200_000_000) -> DataFrame:
    """One row with the fitted model: ``model`` (binary), ``slope`` and ``offset``.

    ``labels`` has ``doc_id`` and ``label`` (1: better, 0: worse; null ones are left out). The model is
    fitted in one task on ``most_rows`` labelled documents at most, those with the smallest hash of
    their id, and on fewer if their texts have more than ``most_bytes`` together, so that long texts do not
    fill its memory. With no labels at all, or of one class only, it knows just the share of that class.
    Rows of ``docs`` that share a labelled id are all learnt from.
    """
    chosen = (
        labels.where("label is not null")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_rows)
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [indicators(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "grams": grams})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch for batch in batches if len(batch)]
        sample = pd.concat(parts) if parts else pd.DataFrame({"doc_id": [], "label": [], "grams": []})
        model, slope, offset = train(sample.sort_values("doc_id", ignore_index=True))
        yield pd.DataFrame({"model": [model.astype("<f4").tobytes()], "slope": [slope], "offset": [offset]})

    sizes = docs.select("doc_id", F.octet_length("text").alias("size")).join(F.broadcast(durable(chosen)), "doc_id")
    upto = F.sum(F.coalesce("size", F.lit(0))).over(Window.partitionBy(F.lit(0)).orderBy(F.xxhash64("doc_id"), "doc_id"))
    few = sizes.withColumn("upto", upto).where(F.col("upto") <= most_bytes).select("doc_id", "label").distinct()
    texts = docs.select("doc_id", "text").join(F.broadcast(durable(few)), "doc_id")
    grams = texts.mapInPandas(read, "doc_id long, label int, grams array<int>")
    return grams.repartition(1).mapInPandas(learn, "model binary, slope double, offset double")


def score_documents(docs: DataFrame, model: DataFrame, column: str) -> DataFrame:
    """``docs`` with ``column``: the chance, from 0 to 1, that a text is of the better class.

    Only the text is read. A null text scores as an empty one; other columns pass unchanged.
    """
    data, slope, offset = model.first()
    shared = docs.sparkSession.sparkContext.broadcast(bytes(data))

    @F.pandas_udf("double")
    def chance(texts: pd.Series) -> pd.Series:
        weights = np.frombuffer(shared.value, "<f4").reshape(2, BUCKETS).astype(float)
        margins = np.array([margin(weights, indicators(text)) for text in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30))))

    return docs.withColumn(column, chance(F.col("text")))


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """A model of ``labels.quality``, learnt from documents outside the held-out fifth."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~held_out(F.col("doc_id")))
    return train_on(docs, labels.select("doc_id", F.col("quality").cast("int").alias("label")))


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """The quality of every document, and whether it is good enough to keep."""
    docs = documents(spark, folder).select("doc_id", "text")
    return score_documents(docs, quality_model(spark, folder, docs), "score").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def good_documents(docs: DataFrame, model: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``."""
    score = unused(docs, "score")
    return score_documents(docs, model, score).where(F.col(score) >= threshold).select(*docs.columns)
