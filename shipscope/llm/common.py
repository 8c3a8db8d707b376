"""Small pieces that the corpus jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipscope.session import checkpoint_root, scratch_path

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, also after executors are lost, and see the same values of
    ``monotonically_increasing_id`` each time.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def whole_text(name: str = "text") -> Column:
    """The text, a null one as an empty one."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def numbered(docs: DataFrame, row: str) -> DataFrame:
    """``docs`` stored with ``row``, a number of its own for each row, the same whenever it is read."""
    path = scratch_path(docs.sparkSession, "rows")
    docs.withColumn(row, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def keep_rows(stored: DataFrame, kept: DataFrame, row: str) -> DataFrame:
    """The rows of ``stored``, from ``numbered``, whose number is in ``kept``'s column ``row``; without it.

    Only numbers are built into hash tables; texts are neither sorted nor collected.
    """
    numbers = kept.select(F.col("row").alias(row))
    return stored.join(numbers.hint("shuffle_hash"), row, "left_semi").drop(row)


def ranked_id(row: Column) -> Column:
    """A row's ``doc_id`` and number as one value that differs for all rows; null ids come last."""
    return F.struct(
        F.col("doc_id").isNull().alias("missing"), F.coalesce("doc_id", F.lit(0)).alias("id"), row.alias("row")
    )


def plain_id(ranked: str) -> Column:
    """The ``doc_id`` in a column made by ``ranked_id``."""
    return F.when(~F.col(f"{ranked}.missing"), F.col(f"{ranked}.id"))
