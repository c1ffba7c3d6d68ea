"""Attaching stored file bytes to manifest rows, and reading folders of image files."""

from __future__ import annotations

import os
import random
import re
import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardloom.config import READ_ERROR
from shardloom.sources import fs


def _join_files(records: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Left join of records to one stored row per path, hot paths spread over salted groups."""
    from shardloom.operators.joins import hot_keys, salted_join

    hot = hot_keys(records, key)
    return salted_join(records, stored, key, "left", F.xxhash64(F.monotonically_increasing_id()), hot)


def fetch_digests(records: DataFrame, files: DataFrame, key: str = "path") -> DataFrame:
    """Each record with the length and md5 of the file whose path equals its own exactly.

    The digest is taken on the file side before the join, so only (path, length, md5) are
    shuffled, never the file bytes. A null path or a path naming no file gets
    ``error_code = IMAGE_READ_EXCEPTION``.
    """
    digests = files.select(
        F.col("path").alias(key),
        F.length("content").cast("bigint").alias("byte_length"),
        F.md5("content").alias("content_md5"),
        F.lit(True).alias("_found"),
    )
    return (
        _join_files(records, digests, key)
        .withColumn("error_code", F.when(F.col("_found").isNull(), F.lit(READ_ERROR)))
        .drop("_found")
    )


def fetch_images(records: DataFrame, files: DataFrame, key: str = "path") -> DataFrame:
    """Each record with ``content``, the bytes of the file whose path equals its own, and
    ``error_code`` IMAGE_READ_EXCEPTION when there is none. Paths are compared byte for byte."""
    stored = files.select(F.col("path").alias(key), "content", F.lit(True).alias("_found"))
    return (
        _join_files(records, stored, key)
        .withColumn("error_code", F.when(F.col("_found").isNull(), F.lit(READ_ERROR)))
        .drop("_found")
    )


def _empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of the zero-byte files below ``folder``; tasks list its subfolders."""
    import pyarrow as pa

    from shardloom.session import prepare

    prepare(spark)
    folders, empty = fs.list_folder(folder)

    def below(batches):
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found = [f"{name}/{rel}" for rel, size in fs.list_files(fs.join(folder, name)) if size == 0]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["path"])

    direct = spark.createDataFrame([(name,) for name in empty], "path string")
    if not folders:
        return direct
    listed = spark.createDataFrame([(name,) for name in folders], "path string").repartition(len(folders))
    return direct.unionByName(listed.mapInArrow(below, "path string"))


def read_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` as (path relative to the folder, modification_time, length, content).

    Spark's file scan skips zero-byte files, so those are added with empty content and rejected later
    like any other undecodable file.
    """
    scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:/*"
    if not re.match(scheme, folder):
        folder = os.path.abspath(folder)  # Spark would resolve it against the JVM's own directory
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    absolute = F.regexp_replace(F.col("path"), scheme, "/")
    root = "/" + re.sub(scheme, "", folder).strip("/") + "/"
    stored = raw.select(
        F.when(absolute.startswith(root), F.substring(absolute, len(root) + 1, 1 << 30))
        .otherwise(F.col("path"))
        .alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )
    blank = _empty_files(spark, folder).select(
        "path",
        F.current_timestamp().alias("modification_time"),
        F.lit(0).cast("bigint").alias("length"),
        F.lit(b"").cast("binary").alias("content"),
    )
    return stored.unionByName(blank)


# Output batches of files read from storage are cut at this many content bytes.
_READ_BATCH_BYTES = 64 << 20

# Files that a task requests at the same time, while the finished ones it holds are below this many bytes.
READ_AHEAD_FILES = 32
READ_AHEAD_BYTES = 128 << 20

# Pauses in seconds before a failed read is tried again.
RETRY_PAUSES = (0.1, 0.5, 2.0)

# A task that has tried this many files and could not read most of them takes the store for broken.
BROKEN_AFTER = 50


class FileErrors(Exception):
    """Too many stored files cannot be read."""


def read_file(path: str, pauses: tuple[float, ...] = RETRY_PAUSES) -> tuple[bytes | None, str | None]:
    """(content, None), or (None, why the file cannot be read), or (None, None) if there is no such file.

    A failed read is tried again after each of the growing ``pauses``.
    """
    for pause in (*pauses, None):
        try:
            return fs.read_bytes(path), None
        except ValueError:  # not a possible file name
            return None, None
        except OSError as error:
            problem = error
        try:
            if not fs.is_file(path):
                return None, None
        except OSError as error:
            problem = error
        if pause is not None:
            time.sleep(pause * random.uniform(0.8, 1.2))
    return None, str(problem) or type(problem).__name__


def read_ahead(paths: Iterator[str], read: Callable[[str], tuple[bytes | None, str | None]]) -> Iterator[tuple[str, bytes | None, str | None]]:
    """(path, content, error) in the order of ``paths``, with many reads under way at the same time."""
    waiting: deque[tuple[str, Future]] = deque()
    with ThreadPoolExecutor(READ_AHEAD_FILES) as pool:
        try:
            while True:
                held = sum(len(f.result()[0] or b"") for _, f in waiting if f.done())
                while len(waiting) < READ_AHEAD_FILES and (held < READ_AHEAD_BYTES or not waiting):
                    path = next(paths, None)
                    if path is None:
                        break
                    waiting.append((path, pool.submit(read, path)))
                if not waiting:
                    return
                path, future = waiting.popleft()
                yield path, *future.result()
        finally:
            pool.shutdown(cancel_futures=True)


def read_with_later_retries(names: Iterator[str], read: Callable[[str], tuple[bytes | None, str | None]]) -> Iterator[tuple[str, bytes | None, str | None]]:
    """(name, content, error) for every name. Failed reads are tried again after ``RETRY_PAUSES``, but only when
    all other names were read, so that no sound file waits for a broken one.

    If most of at least ``BROKEN_AFTER`` names have failed, those are tried again at once; if most still
    cannot be read, the store is at fault, which raises ``FileErrors``.
    """
    tried = unreadable = 0

    def again(failed: list[tuple[str, str]]) -> Iterator[tuple[str, bytes | None, str | None]]:
        nonlocal unreadable
        for pause in RETRY_PAUSES:
            if failed:
                time.sleep(pause * random.uniform(0.8, 1.2))
            still = []
            for name, data, error in read_ahead((name for name, _ in failed), read):
                if error is None:
                    yield name, data, None
                else:
                    still.append((name, error))
            failed = still
        for name, error in failed:
            unreadable += 1
            if tried >= BROKEN_AFTER and unreadable > tried / 2:
                raise FileErrors(f"{unreadable} of {tried} files cannot be read, the last one because: {error}")
            yield name, None, error

    failed: list[tuple[str, str]] = []
    for name, data, error in read_ahead(names, read):
        tried += 1
        if error is None:
            yield name, data, None
            continue
        failed.append((name, error))
        if tried >= BROKEN_AFTER and unreadable + len(failed) > tried / 2:
            yield from again(failed)
            failed = []
    yield from again(failed)


def read_stored_files(paths: DataFrame, base_dir: str, key: str = "path") -> DataFrame:
    """(path, content, read_error) for each distinct non-null path in ``paths`` that names a file below
    ``base_dir`` on any file system ``pyarrow.fs`` reaches. Paths that name no file give no row.

    A file that exists but cannot be read, also when tried again, has no content and a ``read_error``. A
    task that cannot read most of its files fails, since then the store is at fault and not the files.

    Each path is taken literally (no globbing) and read whole in the task that holds it, so a
    build over a small part of a large store reads only the files it needs, without listing the
    store. While one file is processed, the next ones are already being read. The result plugs into
    ``fetch_images`` and the build in place of a file listing.
    """
    import pyarrow as pa

    from shardloom.session import prepare

    prepare(paths.sparkSession)
    root = base_dir.rstrip("/")
    schema = pa.schema([("path", pa.string()), ("content", pa.binary()), ("read_error", pa.string())])

    def read(batches):
        # Some file systems would tidy up a path with such parts and find another name's file.
        names = (rel for b in batches for rel in b.column(0).to_pylist() if {"", ".", ".."}.isdisjoint(rel.split("/")))
        rows: list[tuple] = []
        size = 0
        for rel, data, error in read_with_later_retries(names, lambda rel: read_file(f"{root}/{rel}", ())):
            if data is None and error is None:
                continue
            rows.append((rel, data, error))
            size += len(data or b"")
            if size >= _READ_BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    wanted = paths.where(F.col(key).isNotNull()).select(F.col(key).alias("path")).distinct()
    return wanted.mapInArrow(read, "path string, content binary, read_error string")
