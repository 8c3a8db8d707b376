"""Reading raw marketplace exports with declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipscope.sources.tables import SCHEMAS

# Stands for a quoted empty field while a file is read, so that it is not taken for a missing one.
EMPTY_TEXT = "\x01empty\x01"


def _typed(text: Column, field: T.StructField) -> Column:
    """The text as the field's type; one that doesn't fit, or only fits rounded, fails the job."""
    value = text.try_cast(field.dataType)
    if isinstance(field.dataType, T.DecimalType):
        value = F.when(value == text.try_cast("decimal(38,18)"), value)
    wrong = F.raise_error(F.concat(F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), text))
    return F.coalesce(value, F.when(text.isNotNull(), wrong))


def read_raw(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read export ``name`` from ``<path>/<name>.<fmt>`` with its declared schema.

    Columns are selected by name, so the file's column order does not matter. CSV exports are
    read with a header, quoted multi-line fields (review comments contain line breaks) and no
    type inference; a value that does not fit its declared type fails the job.
    """
    schema = SCHEMAS[name]
    root = path.rstrip("/")
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(f"{root}/{name}.parquet")
    if fmt == "csv":
        # With a schema given, Spark matches CSV columns by position: read text, then pick by name.
        rows = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("multiLine", True)
            .option("escape", '"')
            .option("nullValue", "")
            .option("emptyValue", EMPTY_TEXT)
            .option("mode", "FAILFAST")
            .csv(f"{root}/{name}.csv")
        )
        text = lambda name: F.when(F.col(f"`{name}`") == EMPTY_TEXT, "").otherwise(F.col(f"`{name}`"))
        return rows.select(*(_typed(text(f.name), f).alias(f.name) for f in schema.fields))
    raise ValueError(f"unsupported raw format {fmt!r}")
