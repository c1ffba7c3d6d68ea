"""The JSON record stored beside every image."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_FIELDS = ("label", "path", "label_index")


def record_json(label: str = "label", path: str = "path", label_index: str = "label_index") -> Column:
    """Compact JSON with keys in the order label, path, label_index; null values are left out."""
    return F.to_json(
        F.struct(F.col(label).alias("label"), F.col(path).alias("path"), F.col(label_index).alias("label_index"))
    )


RECORD_SCHEMA = "label string, path string, label_index bigint"


def parse_record(json_col: Column, schema: str = RECORD_SCHEMA) -> Column:
    """Parses a record member back into a struct, by default of label, path and label_index; JSON escapes are undone."""
    return F.from_json(json_col, schema)


MULTI_LABEL_SCHEMA = "path string, labels array<struct<label: string, label_index: bigint>>"


def multi_label_json() -> Column:
    """Compact JSON of a path and the list of all its labels; null values are left out."""
    return F.to_json(F.struct("path", "labels"))
