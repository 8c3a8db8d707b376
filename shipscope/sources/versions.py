"""Data sets that are replaced as a whole: readers always find the newest complete version.

Each version's files lie in a folder of their own, which nothing changes later. A version counts once
the version list beside them names it. That entry is written last and appears at once, so a job stopped
half-way changes nothing for readers, and those who still read an older version keep its files.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY = "number long, folder string, state string, published timestamp"


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet files under ``path``, or None if there is no such folder."""
    reader = spark.read.option("recursiveFileLookup", True)
    try:
        return (reader.schema(schema) if schema else reader).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def versions(spark: SparkSession, root: str) -> DataFrame:
    """All complete versions under ``root``: ``number``, ``folder``, ``state`` and when it was ``published``.

    Folders of any but the newest can be deleted once nobody reads them.
    """
    found = read_if_present(spark, f"{root.rstrip('/')}/versions", ENTRY)
    return spark.createDataFrame([], ENTRY) if found is None else found


def newest(spark: SparkSession, root: str, state: str | None = None) -> str | None:
    """The folder of the newest complete version, of those made from ``state`` if one is given."""
    found = read_if_present(spark, f"{root.rstrip('/')}/versions", ENTRY)
    if found is None:
        return None
    if state is not None:
        found = found.where(F.col("state") == state)
    last = found.orderBy(F.desc("number"), F.desc("published"), "folder").first()
    return f"{root.rstrip('/')}/{last['folder']}" if last else None


def new_folder(root: str) -> str:
    """Where to write the next version's files: a folder under ``root`` that nobody else uses."""
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, folder: str, state: str = "") -> None:
    """Make the complete files in ``folder``, from ``new_folder``, the newest version.

    ``state`` says what it was made from, for those who only want a version made from just that.
    """
    root = root.rstrip("/")
    last = versions(spark, root).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    entry = spark.range(1).select(
        F.lit(last + 1).cast("long").alias("number"),
        F.lit(folder.removeprefix(f"{root}/")).alias("folder"),
        F.lit(state).alias("state"),
        F.current_timestamp().alias("published"),
    )
    entry.coalesce(1).write.parquet(f"{root}/versions/{uuid.uuid4().hex}")
