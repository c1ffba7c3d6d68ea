"""The manifest: labelled image paths from a table, a SQL query or files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def read_manifest(
    spark: SparkSession,
    table: str | None = None,
    query: str | None = None,
    path: str | None = None,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Reads the manifest from exactly one of a catalog table, a SQL query, a file path or a connector.

    Every column and row comes through unchanged. A warehouse is read through the connector that
    ``format`` names, without a path: its ``options``, such as the connection and the SQL text that the
    warehouse is to answer, are handed on as they are.
    """
    given = [x is not None for x in (table, query, path)]
    if sum(given) != 1 and (any(given) or not options):
        raise ValueError("give exactly one of table, query or path, or the options of a connector")
    if table is not None:
        return spark.table(table)
    if query is not None:
        return spark.sql(query)
    reader = spark.read.format(format).options(**(options or {}))
    return reader.load(path) if path is not None else reader.load()


def _label_index(df: DataFrame) -> F.Column:
    if "label_index" not in df.columns:
        return F.lit(None).cast("bigint")
    dtype = df.schema["label_index"].dataType
    col = F.col("label_index")
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return col.cast("bigint")
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        bad = col.isNotNull() & ~col.rlike(INTEGER_TEXT)
        parsed = F.trim(col).cast("bigint")
        overflow = col.isNotNull() & col.rlike(INTEGER_TEXT) & parsed.isNull()
        return (
            F.when(bad | overflow, F.raise_error(F.concat(F.lit("label_index is not a base-10 integer: "), col)))
            .otherwise(parsed)
            .cast("bigint")
        )
    if isinstance(dtype, T.NullType):
        return col.cast("bigint")
    raise TypeError(f"label_index must hold integers or integer strings, not {dtype.simpleString()}")


def to_records(manifest: DataFrame) -> DataFrame:
    """Projects label, path and label_index; a missing column becomes null and others are dropped."""
    def text(name: str) -> F.Column:
        return F.col(name).cast("string") if name in manifest.columns else F.lit(None).cast("string")

    return manifest.select(text("label").alias("label"), text("path").alias("path"), _label_index(manifest).alias("label_index"))
