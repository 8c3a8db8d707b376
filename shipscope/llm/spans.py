"""Positions of pattern matches in texts, without leaving Spark's own functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HITS = "array<struct<kind:int,turn:int,gap:int,value:string,before:string>>"
#: The last two words of a text and the blanks after them, found in time that grows with the text alone.
LAST_WORDS = r"(?<!\S)(\S++\s++\S++)\s*+$"


def hits(text: Column, kind: int, pattern: str, words: bool = False) -> Column:
    """Leftmost non-overlapping matches as an array for ``spans``: what lies before each, and its value.

    With ``words``, ``before`` holds the two words in front of it, in small letters and one blank apart.
    """
    pairs = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")),
    )
    last_words = lambda gap: F.lower(F.regexp_replace(F.regexp_extract(gap, LAST_WORDS, 1), r"\s+", " "))
    found = F.transform(
        F.filter(pairs, lambda pair: pair["hit"].isNotNull()),
        lambda pair, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("turn"),
            F.length(pair["gap"]).alias("gap"),
            pair["hit"].alias("value"),
            (last_words(pair["gap"]) if words else F.lit("")).alias("before"),
        ),
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_HITS))


def spans(scanned: DataFrame, *keep: str) -> DataFrame:
    """A row for each match in ``scanned`` (``row``, ``hits``), with the columns ``keep``.

    Adds ``kind``, ``start`` and ``end`` (in code points, end exclusive), ``value`` and ``before``. The
    lengths of all that lies ahead of a match add up to its position.
    """
    each = scanned.select("row", *keep, F.explode("hits").alias("hit")).select("row", *keep, "hit.*")
    ahead = Window.partitionBy("row", "kind").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    passed = F.coalesce(F.sum(F.col("gap") + F.length("value")).over(ahead), F.lit(0))
    placed = each.withColumn("start", (passed + F.col("gap")).cast("int"))
    return placed.withColumn("end", F.col("start") + F.length("value")).drop("turn", "gap")


def apart(found: DataFrame, first: Column) -> DataFrame:
    """The spans for which ``first`` holds, and those others that overlap none of them in their text."""
    text = Window.partitionBy("row")
    until = text.orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    beyond = text.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, -1)
    marked = found.withColumn("first", first).withColumns(
        {
            "reach": F.max(F.when(F.col("first"), F.col("end"))).over(until),
            "next": F.min(F.when(F.col("first"), F.col("start"))).over(beyond),
        }
    )
    overlaps = F.coalesce(F.col("reach") > F.col("start"), F.lit(False)) | F.coalesce(F.col("next") < F.col("end"), F.lit(False))
    return marked.where(F.col("first") | ~overlaps).drop("first", "reach", "next")


def named(kind: Column, kinds: Sequence[str]) -> Column:
    """The name of a kind given by its number."""
    return F.get(F.array(*map(F.lit, kinds)), kind)


def written(spans: Column) -> Column:
    """``kind:start:end``, comma-joined in the order given."""
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))),
        ",",
    )
