"""A training mix in which every source holds its target share at any point.

Slots of equal length follow a golden-ratio sequence, whose points spread over the sources' shares
more evenly than random ones. The n-th slot of a source takes the n-th block of its shuffled
documents; small sources begin again from their first document. So the schedule alone decides how much
of a source is taken, and when.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipscope.llm.common import WORD, documents, durable, numbered, unused, whole_text
from shipscope.llm.ranks import positions, unit_hash

#: The golden ratio's fraction, in 64 bits.
GOLDEN = 0x9E3779B97F4A7C15
#: The number of slots that a mix has at least, unless it has fewer words.
SLOTS = 4_000_000


def source_targets(sources: DataFrame, repeats: int = 3) -> DataFrame:
    """``sources`` (``source``, ``weight``, ``source_size``) with ``target``.

    All sizes together are shared by weight. A target stops at ``repeats`` times its source's size,
    and the excess goes to the others by weight. Sources are taken in the order in which a rising
    level per weight fills them: one is full if the level that the rest would share lies above it.
    Beyond the first that is not full, the computed levels only fall.
    There is one row per source, so the table is small.
    """
    whole = Window.partitionBy(F.lit(0))
    filling = whole.orderBy(F.col("most") / F.col("weight"), "source")
    filled = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    leveled = sources.withColumn("most", F.col("source_size") * repeats).withColumn(
        "level", (F.sum("source_size").over(whole) - filled) / weights
    )
    full = F.col("most") <= F.col("level") * F.col("weight")
    return (
        leveled.withColumn("rest", F.max(F.when(~full, F.col("level"))).over(whole))
        .withColumn("target", F.when(full, F.col("most")).otherwise(F.col("rest") * F.col("weight")).cast("double"))
        .drop("most", "level", "rest")
    )


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """``slot``, ``source`` and ``block`` (from 0): which block of which source comes when.

    ``sources`` has ``source`` and ``words``, its part of the mix. Slot t of ``slots`` lies at the fraction
    of t times the golden ratio, and the source whose share of [0, 1) holds that point gets it. So each
    source gets its share of any run of slots but for very few. Points are matched with shares by cells, so
    a long list of sources is no cross join.
    """
    spark = sources.sparkSession
    words, count = sources.agg(F.coalesce(F.sum("words"), F.lit(0)), F.count("*")).first()
    cells = 16 * count + 1
    upto = Window.partitionBy(F.lit(0)).orderBy("source")  # one row per source
    top = F.sum("words").over(upto)
    shares = sources.select("source", ((top - F.col("words")) / words).alias("low"), (top / words).alias("high"))
    cell = lambda at: F.least(F.floor(at * cells), F.lit(cells - 1))
    shares = shares.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    # A double holds t times the ratio to few places once t is large, so t is split in two.
    step, stride = GOLDEN / 2**64, (GOLDEN << 20) % 2**64 / 2**64
    turns = lambda t, by: t * F.lit(by) - F.floor(t * F.lit(by))
    far = turns(F.shiftright("slot", 20), stride) + turns(F.col("slot").bitwiseAND(F.lit((1 << 20) - 1)), step)
    points = spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", far - F.floor(far))
    inside = (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high"))
    given = points.withColumn("cell", cell(F.col("point"))).join(shares, "cell").where(inside)
    given = durable(given.select("slot", "source", (F.col("slot") / F.lit(float(max(slots, 1)))).alias("at")))
    return positions(given, "source", "at", ["slot"]).select("slot", "source", F.col("place").alias("block"))


def mix(
    docs: DataFrame, weights: Sequence[int] = (1, 2, 3), repeats: int = 3, block: int | None = None, seed: int = 0
) -> DataFrame:
    """What a mix as long as the whole corpus takes of each document, counted in words.

    Sources in code-point order, a null one last, get ``weights`` in turn. Returns a row per row of
    ``docs``: ``doc_id``, ``size``, ``source_size``, ``target`` (its source's), ``taken`` (repeats
    counted, ``repeats`` times the size at most) and ``first_slot`` (when the mix first reaches it;
    null if it never does). What is taken of a source is a few slots of ``block`` words away from its
    target; by default, blocks are short enough for four million slots, and 256 words at most. Null and
    empty texts have size 0 and are not taken. The seed, the ``doc_id`` and the text order a source's documents,
    so reruns agree. Other columns are not read.
    """
    stream, order = _mix(docs, F.monotonically_increasing_id(), weights, repeats, block, seed)
    return _taken(stream, order).drop("row")


def mix_order(
    docs: DataFrame, weights: Sequence[int] = (1, 2, 3), repeats: int = 3, block: int | None = None, seed: int = 0
) -> DataFrame:
    """The same mix in its order: ``slot``, ``doc_id``, and the words from ``begin`` to before ``end`` of it.

    A slot holds the ends and beginnings of several documents, in the order of ``place``.
    """
    stream, order = _mix(docs, F.monotonically_increasing_id(), weights, repeats, block, seed)
    return order.join(stream.select("row", "doc_id"), "row").select("slot", "place", "doc_id", "begin", "end")


def _mix(
    docs: DataFrame, row: Column, weights: Sequence[int] = (1, 2, 3), repeats: int = 3, block: int | None = None, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """All documents by ``row``, with sizes and targets; and the ranges of words that each slot takes of them."""
    rows = durable(
        docs.select(
            "doc_id",
            F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source"),
            F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"),
            unit_hash("doc_id", whole_text(), seed=seed).alias("shuffled"),
            row.alias("row"),
        )
    )
    turn = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source") == "", "source")) - 1
    cycle = F.array(*map(F.lit, weights))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = durable(
        source_targets(sources.withColumn("weight", F.get(cycle, turn % len(weights))), repeats).withColumn(
            "words", F.round("target").cast("long")
        )
    )
    words = targets.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    block = block or min(256, max(1, words // SLOTS))
    slots = durable(schedule(targets.select("source", "words").where("words > 0"), -(-words // block)))
    given = slots.groupBy("source").agg((F.count("*") * block).alias("given"))
    stream = durable(positions(rows, "source", "shuffled", ["doc_id", "row"], "size").join(targets, "source"))
    passes = (
        stream.where("size > 0")
        .join(given, "source")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("from", F.col("pass") * F.col("source_size") + F.col("size_before"))
        .withColumn("to", F.least(F.col("from") + F.col("size"), F.col("given")))
        .where("from < to")
    )
    pieces = passes.select("row", "source", "from", "to", F.explode(F.expr(f"sequence(from div {block}, (to - 1) div {block})")).alias("block"))
    first = F.greatest("from", F.col("block") * block)
    order = pieces.join(slots, ["source", "block"]).select(
        "slot",
        (first - F.col("block") * block).alias("place"),
        "row",
        (first - F.col("from")).alias("begin"),
        (F.least("to", (F.col("block") + 1) * block) - F.col("from")).alias("end"),
    )
    return stream, order


def _taken(stream: DataFrame, order: DataFrame) -> DataFrame:
    """What ``mix`` returns, with each row's number as ``row``."""
    taken = order.groupBy("row").agg(F.sum(F.col("end") - F.col("begin")).alias("taken"), F.min("slot").alias("first_slot"))
    return stream.join(taken, "row", "left").select(
        "row", "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each document as often as the mix takes it, to the nearest whole copy."""
    copies, row = unused(docs, "copies"), unused(docs, "row")
    stored = numbered(docs, row)
    often = (
        _taken(*_mix(stored, F.col(row)))
        .where("size > 0")
        .select(F.col("row").alias(row), F.round(F.col("taken") / F.col("size")).cast("int").alias(copies))
        .where(F.col(copies) > 0)
    )
    repeated = stored.join(often.hint("shuffle_hash"), row)
    return repeated.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix takes."""
    return mix(documents(spark, folder))
