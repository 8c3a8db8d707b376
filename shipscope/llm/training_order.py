"""Token sequences in the order in which training reads them, as fixed-stride binary shards.

The order is a keyed permutation, so no table of it is kept: any sequence's slot can be computed
from its number, and a stopped run goes on from a slot number alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipscope.llm.common import documents
from shipscope.llm.tokens import token_ids, vocabulary_path
from shipscope.session import scratch_path

#: Sequences in a shard.
SHARD_ROWS = 4096


def permute(numbers: np.ndarray, count: int, key: int, rounds: int = 6) -> np.ndarray:
    """Each number from 0 to below ``count`` as another one there, no two alike.

    A Feistel network permutes the smallest range of an even number of bits that holds ``count``.
    Results beyond ``count`` go through it again, until they fall inside.
    """
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = [np.uint64((key * 0x9E3779B97F4A7C15 + r * 0xBF58476D1CE4E5B9 + r) % (1 << 64)) for r in range(rounds)]

    def once(values: np.ndarray) -> np.ndarray:
        left, right = values >> np.uint64(half), values & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x94D049BB133111EB)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << np.uint64(half)) | right

    out = once(np.asarray(numbers, np.uint64))
    while (outside := out >= count).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


class Packing:
    """Makes token ids shorter while they are stored and moved, by what they share with some ``known`` ids.

    A sequence alone is too short to compress well. What is known changes only the size.
    """

    def __init__(self, known: bytes):
        self.known = known

    def _shared(self) -> zstandard.ZstdCompressionDict:
        return zstandard.ZstdCompressionDict(self.known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)

    def packer(self) -> Callable[[bytes], bytes]:
        return zstandard.ZstdCompressor(level=9, dict_data=self._shared()).compress

    def unpacker(self) -> Callable[[bytes], bytes]:
        return zstandard.ZstdDecompressor(dict_data=self._shared()).decompress


def token_sequences(
    docs: DataFrame, length: int = 1024, end: int = 2, vocabulary: str | None = None, packing: Packing | None = None
) -> DataFrame:
    """Documents joined end to end and cut into sequences of ``length`` tokens.

    Returns ``part``, ``number`` (within it), ``doc_ids`` (whose tokens it holds) and ``ids`` (16-bit,
    little-endian; a larger id fails the job). A null text is an empty one, which still has its ``end``;
    a null ``doc_id`` stays null. The last sequence of a partition is filled up with ``end``.
    """
    path = vocabulary or vocabulary_path()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = packing.packer() if packing else bytes
        ids, owners = np.zeros(0, "<u2"), []  # what waits for more, and (doc_id, end of its tokens there)
        number = 0
        for batch in batches:
            for part in range(0, len(batch), 500):
                pieces = [ids]
                at = len(ids)
                for doc_id, missing, text in batch.iloc[part : part + 500].itertuples(index=False):
                    found = token_ids(text, path, end)
                    if found.max() > 0xFFFF:
                        raise ValueError(f"token id {found.max()} does not fit 16 bits")
                    pieces.append(found.astype("<u2"))
                    at += len(found)
                    owners.append((None if missing else doc_id, at))
                ids = np.concatenate(pieces)
                whole = len(ids) // length
                if whole:
                    yield rows(number, ids[: whole * length], owners, pack)
                number, ids = number + whole, ids[whole * length :].copy()
                owners = [(d, e - whole * length) for d, e in owners if e > whole * length]
        if len(ids):
            yield rows(number, np.concatenate([ids, np.full(length - len(ids), end, "<u2")]), owners, pack)

    def rows(number: int, ids: np.ndarray, owners: list[tuple[int | None, int]], pack: Callable[[bytes], bytes]) -> pd.DataFrame:
        held: list[list[int | None]] = [[] for _ in range(len(ids) // length)]
        begin = 0
        for doc_id, stop in owners:
            for i in range(begin // length, min(len(held), (stop - 1) // length + 1)):
                held[i].append(doc_id)
            begin = stop
        return pd.DataFrame(
            {
                "number": np.arange(number, number + len(held)),
                "doc_ids": held,
                "ids": [pack(ids[i * length : (i + 1) * length].tobytes()) for i in range(len(held))],
            }
        )

    known = F.coalesce("doc_id", F.lit(0)).alias("doc_id")  # a null would turn a batch's ids into floats
    cut_rows = docs.select(known, F.col("doc_id").isNull().alias("missing"), "text").mapInPandas(cut, "number long, doc_ids array<long>, ids binary")
    return cut_rows.select(F.spark_partition_id().alias("part"), "number", "doc_ids", "ids")


def with_slots(sequences: DataFrame, key: int = 1) -> DataFrame:
    """``sequences`` with ``slot``, each one's place in the training order.

    ``sequences`` is stored and has ``part`` and ``number``. Parts are laid end to end to number all
    sequences, and the keyed permutation gives each number its slot.
    """
    sizes = sequences.groupBy("part").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("offset"))  # one row per task
    count = sequences.count()

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), count, key))

    numbered = sequences.join(F.broadcast(offsets), "part")
    return numbered.withColumn("slot", slot(F.col("offset") + F.col("number"))).drop("part", "number", "offset")


def in_shards(sequences: DataFrame, key: int = 1, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``sequences`` with ``slot``, ``shard`` and ``place``: shard ``s`` holds the slots from ``s * shard_rows`` on."""
    return (
        with_slots(sequences, key)
        .withColumn("shard", F.expr(f"slot div {shard_rows}"))
        .withColumn("place", F.col("slot") % shard_rows)
    )


def in_training_order(sequences: DataFrame, key: int = 1, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """What ``in_shards`` returns, each shard's rows together and in order."""
    shards = max(1, -(-sequences.count() // shard_rows))
    return in_shards(sequences, key, shard_rows).repartitionByRange(shards, "shard").sortWithinPartitions("slot")


def write_shards(placed: DataFrame, path: str, packing: Packing | None = None) -> None:
    """Binary shards of sequences from ``in_shards``, under a new folder: ``shard=s/part-...``, one file each.

    A record is a sequence's ids and two zero bytes, so record ``i`` begins at ``i`` times the stride. After
    the last one come the ``doc_ids`` of all records as JSON, and that text's length in ten digits.
    Spark's own writer commits the files, so a repeated or lost task leaves no half shard. Ids that
    ``packing`` packed are moved so, and unpacked at their place.
    """
    documents_of = F.transform(F.array_sort(F.collect_list(F.struct("slot", "doc_ids"))), lambda one: one["doc_ids"])
    index = placed.groupBy("shard").agg(F.to_json(documents_of).alias("index"))
    ending = F.concat("index", F.lpad(F.octet_length("index").cast("string"), 10, "0")).cast("binary")
    last = index.select("shard", F.lit((1 << 63) - 1).alias("slot"), ending.alias("value"), F.lit(False).alias("packed"))
    lines = placed.select("shard", "slot", F.col("ids").alias("value"), F.lit(packing is not None).alias("packed")).unionByName(last)
    shards = 1 + (placed.agg(F.max("shard")).first()[0] or 0)
    together = lines.repartitionByRange(shards, "shard")
    if packing:

        @F.pandas_udf("binary")
        def unpacked(values: pd.Series, packed: pd.Series) -> pd.Series:
            unpack = packing.unpacker()
            return pd.Series([unpack(value) if small else value for value, small in zip(values, packed)], dtype=object)

        together = together.withColumn("value", unpacked("value", "packed"))
    together = together.select("shard", "slot", F.col("value").cast("string").alias("value"))
    one_file = together.sortWithinPartitions("shard", "slot").select("shard", "value")
    one_file.write.partitionBy("shard").option("lineSep", "\0\0").text(path)


def read_slots(spark: SparkSession, path: str, first: int, last: int, length: int = 1024, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``slot``, ``doc_ids`` and ``ids`` of the slots from ``first`` to ``last``; only their shards are opened."""
    stride = 2 * length + 2
    files = spark.read.format("binaryFile").load(path)
    if "shard" not in files.columns:  # no shards, as there were no sequences
        files = files.withColumn("shard", F.lit(0))
    files = files.where(F.col("shard").between(first // shard_rows, last // shard_rows))
    size = F.substring("content", -12, 10).cast("string").cast("int")
    index = F.substring("content", F.length("content") - size - 11, size).cast("string")

    def records(content: Column) -> Column:
        return F.transform(
            F.from_json(index, "array<array<bigint>>"),
            lambda doc_ids, i: F.struct(
                (F.col("shard").cast("long") * shard_rows + i).alias("slot"),
                doc_ids.alias("doc_ids"),
                F.substring(content, i * stride + 1, F.lit(2 * length)).alias("ids"),
            ),
        )

    # As an element of an array the shard is read once, as a column it would be copied for each record.
    return files.select(F.inline(F.flatten(F.transform(F.array("content"), records)))).where(F.col("slot").between(first, last))


def ordered_sequences(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents as token sequences in training order, written as shards and read from them.

    The shards lie in a new folder under the checkpoint root. Until they are written, ids are packed with
    the help of the first documents' ids.
    """
    docs, path = documents(spark, folder), vocabulary or vocabulary_path()
    few = docs.select(F.substring("text", 1, 10_000).alias("text")).limit(100).collect()
    packing = Packing(b"".join(token_ids(row["text"], path, 2).astype("<u2").tobytes() for row in few)[: 1 << 17])
    stored, shards = scratch_path(spark, "sequences"), scratch_path(spark, "shards")
    token_sequences(docs, vocabulary=path, packing=packing).write.parquet(stored)
    sequences = spark.read.parquet(stored)
    write_shards(in_shards(sequences), shards, packing)
    return read_slots(spark, shards, 0, sequences.count() - 1).select(
        "doc_ids", "ids", "slot", F.expr(f"slot div {SHARD_ROWS}").alias("shard"), (F.col("slot") % SHARD_ROWS).alias("place")
    )
