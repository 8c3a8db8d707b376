"""Packing documents into training sequences of a fixed length, with proof of how few can do.

Each partition packs its pieces best fit decreasing. Dual feasible functions give a number of
sequences that no packing of those pieces can beat. Partitions that need more, and the loosest
sequence of each other one, hand over the pieces of sequences with room, which are dealt anew and
packed again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shipscope.llm.common import documents, durable
from shipscope.llm.tokens import token_ids, vocabulary_path
from shipscope.session import scratch_path


def _halves_apart(ids: np.ndarray) -> bytes:
    """All lower 16 bits, then all upper ones, which are mostly zeros and compress to nothing."""
    return ids.view("<u2").reshape(-1, 2).T.tobytes()


def token_pieces(
    docs: DataFrame,
    length: int = 1024,
    end: int = 2,
    vocabulary: str | None = None,
    layout: Callable[[np.ndarray], bytes] = np.ndarray.tobytes,
) -> DataFrame:
    """The pieces to pack: ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (32-bit, little-endian).

    Each text, a null one as an empty one, becomes its token ids and ``end``. Only documents longer
    than ``length`` are cut; their first piece takes the remainder, all others are full. ``layout`` says how
    ids become bytes.
    """
    path = vocabulary or vocabulary_path()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), 500):
                out = []
                for doc_id, text, missing in batch.iloc[part : part + 500].itertuples(index=False):
                    ids = token_ids(text, path, end)
                    first = len(ids) % length or length
                    edges = [0, *range(first, len(ids) + 1, length)]
                    out += [(doc_id, missing, i, a, b - a, layout(ids[a:b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                yield pd.DataFrame(out, columns=["doc_id", "missing", "piece", "start", "length", "ids"])

    known = F.coalesce("doc_id", F.lit(-1)).alias("doc_id")  # a null would turn a batch's ids into floats
    pieces = docs.select(known, "text", F.col("doc_id").isNull().alias("missing")).mapInPandas(
        cut, "doc_id long, missing boolean, piece int, start long, length long, ids binary"
    )
    return pieces.withColumn("doc_id", F.when(~F.col("missing"), F.col("doc_id"))).drop("missing")


def fewest(lengths: np.ndarray, room: int) -> int:
    """A number of sequences that no packing of pieces with these lengths can go below.

    A dual feasible function maps lengths so that what fits together still does; the mapped total
    over the mapped room is then a bound. Tried are the plain total, the functions that round up
    pieces too long to meet one of ``k`` tokens, which they drop, and those that round down to
    multiples of 1/k.
    """
    counts = np.bincount(lengths, minlength=room + 1)[: room + 1].astype(np.int64)
    sizes = np.arange(room + 1)
    rows, totals = np.cumsum(counts), np.cumsum(counts * sizes)
    k = np.arange(room // 2 + 1)
    below = np.where(k > 0, totals[np.maximum(k - 1, 0)], 0)
    bound = int(np.max(-(-((rows[-1] - rows[room - k]) * room + totals[room - k] - below) // room)))
    for parts in range(1, 21):
        exact = sizes * (parts + 1) % room == 0
        mapped = np.where(exact, sizes * parts, sizes * (parts + 1) // room * room)
        bound = max(bound, -(-int((counts * mapped).sum()) // (parts * room)))
    return bound


def best_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence and offset of each piece, longest first into the tightest room; each one's fill."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets, left = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(room + 1)]
    open_rooms = 0  # bit r is set if a sequence has exactly r tokens of room
    for i in order.tolist():
        size = int(lengths[i])
        fits = open_rooms >> size
        if fits:
            r = size + (fits & -fits).bit_length() - 1
            b = by_room[r].pop()
            if not by_room[r]:
                open_rooms &= ~(1 << r)
        else:
            b, r = len(left), room
            left.append(room)
        bins[i], offsets[i], left[b] = b, room - r, r - size
        if r > size:
            by_room[r - size].append(b)
            open_rooms |= 1 << (r - size)
    return bins, offsets, room - np.array(left, np.int64)


def pack(pieces: DataFrame, room: int = 1024, partition_rows: int = 20_000, rounds: int = 6) -> DataFrame:
    """``pieces`` (``item``: unique long, ``length``: 1 to ``room``) with ``sequence_id`` and ``offset``.

    Full pieces are sequences by themselves. The others are packed in partitions of about
    ``partition_rows``; see the module's text. Dealing anew ends when no loose sequence is left, after
    ``rounds``, or when it saves nothing; the last packing that saved something then holds.
    """
    places = pieces.where(F.col("length") >= room).select(
        "item", (F.col("item") * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    waiting, fallback, used = pieces.where(F.col("length") < room).select("item", "length"), None, None
    for turn in range(rounds):
        packed = durable(_pack_partitions(waiting, room, partition_rows, turn))
        total, loose = packed.agg(F.sum("sequences"), F.sum("loose")).first()
        if used is not None and total >= used:
            break
        placed = packed.select("item", "sequence_id", "offset", "settled")
        places = places.unionByName(placed.where("settled").drop("settled"))
        fallback, used = placed.where("not settled").drop("settled"), loose
        if not loose:
            break
        waiting = packed.where("not settled").select("item", "length")
    return pieces.join(places.unionByName(fallback), "item")


def _pack_partitions(pieces: DataFrame, room: int, partition_rows: int, turn: int) -> DataFrame:
    """Each piece's place, and whether its sequence is ``settled`` or may be packed again.

    The first row of a partition carries its numbers of sequences and of loose ones.
    """
    groups = max(1, -(-pieces.count() // partition_rows))

    def repack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "item"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins, offsets, fill = best_fit(lengths, room)
        loose = np.zeros(len(fill), bool)
        if len(fill) > fewest(lengths, room):
            loose = fill < room
        elif groups > 1 and fill.min() < room:
            loose[fill.argmin()] = True
        first = (np.arange(len(rows)) == 0).astype(np.int64)
        return pd.DataFrame(
            {
                "item": rows["item"],
                "length": lengths,
                "sequence_id": (((((turn << 31) + int(key[0])) << 24) + bins) * 2),
                "offset": offsets,
                "settled": ~loose[bins],
                "sequences": first * len(fill),
                "loose": first * int(loose.sum()),
            }
        )

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(F.lit(turn), "item"), F.lit(groups)))
    return dealt.groupBy("part").applyInPandas(
        repack,
        "item long, length long, sequence_id long, offset long, settled boolean, sequences long, loose long",
    )


def packed_sequences(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a check sum of its ids."""
    return packed_documents(documents(spark, folder), vocabulary).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


@F.pandas_udf(BinaryType())
def _halves_together(ids: pd.Series) -> pd.Series:
    return ids.map(lambda x: np.frombuffer(x, "<u2").reshape(2, -1).T.tobytes())


def packed_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The pieces of each row, as ``token_pieces`` gives them, with ``sequence_id`` and ``offset``.

    A row that repeats another is packed beside it. Packing reads only the lengths of the stored pieces;
    their ids move once, to meet their places.
    """
    path = scratch_path(docs.sparkSession, "pieces")
    pieces = token_pieces(docs, vocabulary=vocabulary, layout=_halves_apart)
    pieces.withColumn("item", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    packed = pack(docs.sparkSession.read.parquet(path))
    return packed.withColumn("ids", _halves_together("ids")).drop("item")
