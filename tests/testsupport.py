"""Helpers shared by the tests: the test data folder and multiset comparison with DuckDB."""

import datetime
import decimal
import os
from pathlib import Path


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def rows_multiset(rows):
    from collections import Counter

    return Counter(tuple(normalise(v) for v in row) for row in rows)


def duckdb_rows(sql: str, data_dir: str, tables=("manifest", "image_files", "class_labels", "shard_files", "documents")):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
