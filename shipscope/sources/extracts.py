"""Extracts: query results written once and re-read by later analyses.

Extracts are Parquet, so types survive the round trip (a CSV extract would lose them and need
its timestamps re-parsed). Writing a result also cuts its lineage, which keeps later plans short
and lets a lost executor recompute from the written files instead of from the raw tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipscope.session import checkpoint_root, scratch_path
from shipscope.sources.tables import Tables
from shipscope.sources.versions import new_folder, newest, publish, read_if_present


def write_extract(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to the new folder ``path``; an existing one makes the job fail.

    Nothing is ever replaced, so a stopped run cannot harm an earlier extract, and readers keep
    theirs until they are pointed to the new folder.
    """
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_extract(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def through_extract(spark: SparkSession, df: DataFrame, path: str | None, name: str) -> DataFrame:
    """Write ``df`` as an extract and return it as read back. Without a ``path`` it goes to a new
    folder, called ``name``, under the session's checkpoint folder."""
    path = path or scratch_path(spark, name)
    write_extract(df, path)
    return read_extract(spark, path, df.schema)


def _shelf(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/extracts/{name}"


def _state(t: Tables, tables: Sequence[str]) -> str:
    """What an extract of these tables depends on: where they are, and their files."""
    return repr(t.version(*tables)[1:])


def keep_extract(t: Tables, name: str, tables: Sequence[str], df: DataFrame) -> DataFrame:
    """Store ``df``, made from the given ``tables`` alone, for ``extract_or`` to find; return it as read back.

    It replaces an earlier one of that ``name``, which stays on disk for those who still read it.
    """
    shelf = _shelf(t.spark, name)
    folder, state = new_folder(shelf), _state(t, tables)
    write_extract(df, folder)
    publish(t.spark, shelf, folder, state)
    return read_extract(t.spark, folder, df.schema)


def extract_or(t: Tables, name: str, tables: Sequence[str], make: Callable[[Tables], DataFrame]) -> DataFrame:
    """The stored extract ``name`` if it was made from the tables as they are now, else ``make(t)``.

    An extract of tables that have changed since, or whose files are gone, is passed over.
    """
    if not t.spark.conf.get("spark.checkpoint.dir", None):
        return make(t)  # there is nowhere to keep extracts
    shelf = _shelf(t.spark, name)
    if read_if_present(t.spark, f"{shelf}/versions") is None:
        return make(t)
    folder = newest(t.spark, shelf, _state(t, tables))
    stored = read_if_present(t.spark, folder) if folder else None
    return make(t) if stored is None else stored


def write_csv_extract(df: DataFrame, path: str) -> None:
    """A CSV copy for tools that cannot read Parquet (map and chart tools)."""
    df.write.option("header", True).csv(path)


def typed_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Turn records whose fields are all text into typed columns; a value that does not parse
    becomes NULL instead of failing the job (the coerce behaviour)."""
    return records.select(
        *[F.expr(f"try_cast(`{f.name}` as {f.dataType.simpleString()})").alias(f.name) for f in schema.fields]
    )


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON records holding text fields and type them with ``typed_records``."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    return typed_records(spark.read.schema(text_schema).json(path), schema)
