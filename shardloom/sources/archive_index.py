"""Indexes of tar archives, by which many tasks read one archive and single samples are fetched alone.

The index of ``<folder>/<archive>`` is the Parquet file ``<folder>/_index/<archive>.parquet``. It names every
member with the position and length of its data. Compressed archives have no index, as they can only be
read from their start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardloom.session import prepare
from shardloom.sources import fs, tar
from shardloom.sources.webdataset import published_files

INDEX_DIR = "_index"
INDEX_SCHEMA = "archive string, member_name string, sample_key string, data_offset bigint, member_bytes bigint"

# Neighbouring members within this many bytes of an archive are read by one task.
RANGE_BYTES = 64 << 20

_FIELDS = pa.schema([(n, pa.string()) for n in ("archive", "member_name", "sample_key")] + [(n, pa.int64()) for n in ("data_offset", "member_bytes")])


def index_archives(spark: SparkSession, folder: str) -> int:
    """Writes the index of every published, uncompressed archive below ``folder`` and returns their number.

    Each archive is read once, as a stream, and stays as it is. A repeated run replaces the indexes.
    """
    prepare(spark)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with fs.open_input(fs.join(folder, name)) as stream:
                    rows = [(name, m.name, tar.split_member_name(m.name)[0], m.offset, m.size) for m in tar.file_members(name, stream, False)]
                columns = zip(*rows) if rows else [[]] * len(_FIELDS)
                table = pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FIELDS)], schema=_FIELDS)
                with fs.open_output(fs.join(folder, INDEX_DIR, f"{name}.parquet")) as out:
                    pq.write_table(table, out)
            yield batch

    names = [name for name in published_files(folder) if tar.compression_of(name) is None]
    if names:
        listed = spark.createDataFrame([(name,) for name in names], "archive string").repartition(len(names))
        listed.mapInArrow(scan, "archive string").write.format("noop").mode("overwrite").save()
    return len(names)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """All indexed members: archive, member_name, sample_key, data_offset and member_bytes."""
    indexes = fs.join(folder, INDEX_DIR)
    if not fs.list_files(indexes):
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).option("recursiveFileLookup", "true").parquet(indexes)


def read_members_at(members: DataFrame, folder: str) -> DataFrame:
    """Adds ``data`` and ``member_md5`` to rows of ``read_index``, reading only these members' bytes.

    An archive's members are dealt to tasks by ranges of bytes, so a large archive keeps many tasks busy.
    """
    prepare(members.sparkSession)
    schema = pa.schema([*_FIELDS, ("data", pa.binary()), ("member_md5", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, stream = None, None
        try:
            for batch in batches:
                for row in batch.to_pylist():
                    if row["archive"] != name:
                        if stream:
                            stream.close()
                        name, stream = row["archive"], fs.open_random(fs.join(folder, row["archive"]))
                    stream.seek(row["data_offset"])
                    data = stream.read(row["member_bytes"])
                    if len(data) < row["member_bytes"]:
                        raise EOFError(f"{name} is shorter than its index says")
                    yield pa.RecordBatch.from_pylist([row | {"data": data, "member_md5": hashlib.md5(data).hexdigest()}], schema=schema)
        finally:
            if stream:
                stream.close()

    # A given number of tasks, as the rows are far smaller than the data they stand for.
    tasks = -(-(members.agg(F.sum("member_bytes")).first()[0] or 1) // RANGE_BYTES)
    ranged = members.repartition(min(tasks, 100_000), "archive", F.floor(F.col("data_offset") / RANGE_BYTES)).sortWithinPartitions("archive", "data_offset")
    return ranged.select(*_FIELDS.names).mapInArrow(read, INDEX_SCHEMA + ", data binary, member_md5 string")
