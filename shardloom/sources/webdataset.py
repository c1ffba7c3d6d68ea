"""WebDataset tar shards as a Spark data source, plus member scans over tables of archives.

Writing: ``df.write.format("webdataset")`` takes rows of ``split string, shard int,
sample_key string, members map<string, binary>`` and writes one tar member per map entry, named
``<sample_key>.<entry>``, the members of a sample adjacent and sorted by name. Each task writes
attempt-specific files below ``_temporary/<job>/``; the job commit sets an earlier completion file
aside, renames the reported files into place, creates any requested shard that received no sample as a closed empty archive, and
writes ``_SUCCESS`` last, listing the published files. ``write_webdataset`` splits the commit in two: the
data source only stores the list of finished files, and a Spark job then puts them into place. Options:

``shards``       JSON object of split folder to shard count, e.g. ``{"train": 4, "valid": 1}``;
                 the folder ``""`` means archives directly under the output path.
``compression``  ``gzip``, ``bzip2``, ``zstd`` or ``deflate`` for whole-file compression.
``suffix``       archive suffix, ``.tar`` by default.
``prefix``       file name prefix, ``output`` by default.
``marker``       name of the completion file, ``_SUCCESS`` by default.
``job``          names the folder below ``_temporary`` and leaves publishing to ``publish_archives``.

With ``job``, rows may also have ``slice int``: an archive too large for one task is then written in slices
by several tasks, and publishing joins them in order (see ``route_to_shards``). Compressed slices are members
or frames of one gzip, bzip2 or zstd stream. zlib has none, so ``deflate`` is applied when slices are joined.

Reading: ``spark.read.format("webdataset").load(path)`` lists one row per complete member of
every published archive (the ``_SUCCESS`` list when present, else every file outside
``_temporary``); the slices of a large archive are read by several tasks, and small archives share one; option ``with_data`` adds the member bytes.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from shardloom.config import COMPRESSION_EXTENSIONS
from shardloom.sources import fs, tar

log = logging.getLogger("shardloom.webdataset")

TEMP_DIR = "_temporary"
DEFAULT_MARKER = "_SUCCESS"
SUPERSEDED_DIR = "_superseded"
PLAN_FILE = "_finished.json"

# Archives put into place at the same time; on an object store each one is a copy made by the store.
PUBLISH_THREADS = 32

MEMBER_COLUMNS = [
    ("archive", pa.string()),
    ("member_name", pa.string()),
    ("sample_key", pa.string()),
    ("extension", pa.string()),
    ("member_bytes", pa.int64()),
    ("member_md5", pa.string()),
]
MEMBER_SCHEMA = "archive string, member_name string, sample_key string, extension string, member_bytes bigint, member_md5 string"
MEMBER_SCHEMA_WITH_DATA = MEMBER_SCHEMA + ", data binary"

SCAN_SCHEMA = (
    "archive string, compressed boolean, members bigint, finished boolean, truncated boolean, "
    "incomplete_samples bigint"
)

# Archives and slices that one task reads together, in bytes. Up to SCAN_TASKS ones of equal size are read alone.
SCAN_BYTES = 64 << 20
SCAN_TASKS = 128

_COPY_CHUNK = 4 << 20

# Output batches of member scans are cut at this many bytes of member data.
_BATCH_BYTES = 32 << 20


def archive_name(shard: int, count: int, prefix: str, suffix: str, compression: str | None) -> str:
    ext = COMPRESSION_EXTENSIONS[compression] if compression else ""
    return f"{prefix}-{shard:05d}-of-{count:05d}{suffix}{ext}"


def _rel(split: str, name: str) -> str:
    return f"{split}/{name}" if split else name


def is_temporary(path: str) -> bool:
    return f"/{TEMP_DIR}/" in f"/{path}"


def published_files(path: str, marker: str = DEFAULT_MARKER) -> list[str]:
    """Archives a reader should see: the completion file's list, or every file outside
    ``_temporary`` when there is none."""
    info = _completion(path, marker)
    if "files" in info:
        return sorted(info["files"])
    return [rel for rel, _ in fs.list_files(path) if not _hidden(rel)]


def _completion(path: str, marker: str) -> dict:
    """The published files and their slices by the completion file, or by all files of a folder ``marker``."""
    names = [fs.join(path, marker, rel) for rel, _ in fs.list_files(fs.join(path, marker))]
    with ThreadPoolExecutor(PUBLISH_THREADS) as pool:
        parts = [json.loads(data or b"{}") for data in pool.map(fs.read_bytes, names)]
    merged = {}
    for part in parts:
        if "files" in part:
            merged.setdefault("files", []).extend(part["files"])
        merged.setdefault("slices", {}).update(part.get("slices", {}))
    return merged


def archive_sizes(path: str) -> dict[str, int]:
    """The length in bytes of every published archive."""
    lengths = dict(fs.list_files(path))
    return {name: lengths[name] for name in published_files(path)}


def _hidden(rel: str) -> bool:
    """Bookkeeping files: any path segment starting with '_' or '.' (``_SUCCESS``, ``_temporary``)."""
    return any(part.startswith(("_", ".")) for part in rel.split("/"))


class _FileCommit(WriterCommitMessage):
    def __init__(self, files: list[dict]):
        self.files = files


class WebDatasetWriter(DataSourceArrowWriter):
    def __init__(self, options: dict, overwrite: bool):
        self.path = options["path"]
        self.shards = json.loads(options.get("shards", "{}"))
        self.compression = options.get("compression") or None
        self.suffix = options.get("suffix", ".tar")
        self.prefix = options.get("prefix", "output")
        self.marker = options.get("marker", DEFAULT_MARKER)
        self.overwrite = overwrite
        self.report_unlisted = options.get("report_unlisted", "true").lower() == "true"
        self.published_later = "job" in options
        self.job = options.get("job") or uuid.uuid4().hex
        self.made_temp_root = not fs.exists(fs.join(self.path, TEMP_DIR))
        if self.compression and self.compression not in COMPRESSION_EXTENSIONS:
            raise ValueError(f"unknown compression {self.compression!r}")

    def _job_dir(self) -> str:
        return fs.join(self.path, TEMP_DIR, self.job)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _FileCommit:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        attempt = f"attempt-{ctx.taskAttemptId()}" if ctx is not None else f"attempt-{uuid.uuid4().hex}"
        open_archives: dict[tuple[str, int, int | None], tuple[tar.ArchiveWriter, dict]] = {}

        def archive_for(split: str, shard: int, part: int | None):
            key = (split, shard, part)
            if key not in open_archives:
                count = int(self.shards.get(split, 0)) or (shard + 1)
                name = _rel(split, archive_name(shard, count, self.prefix, self.suffix, self.compression))
                temp = fs.join(self._job_dir(), attempt, name if part is None else f"{name}.{part}")
                compression = self.compression if part is None else _slice_compression(self.compression)
                writer = tar.ArchiveWriter(fs.open_output(temp), compression, ends=part is None)
                open_archives[key] = (writer, {"final": name, "temp": temp, "slice": part})
            return open_archives[key][0]

        for batch in iterator:
            splits = batch.column("split").to_pylist()
            shards = batch.column("shard").to_pylist()
            keys = batch.column("sample_key").to_pylist()
            parts = batch.column("slice").to_pylist() if "slice" in batch.schema.names else [None] * batch.num_rows
            members = batch.column("members")
            offsets = members.offsets.to_pylist()
            names = members.keys
            values = members.items
            valid = members.is_valid().to_pylist()
            for i in range(batch.num_rows):
                if not valid[i]:
                    continue
                entries = [(names[j].as_py(), values[j].as_py()) for j in range(offsets[i], offsets[i + 1])]
                archive_for(splits[i] or "", int(shards[i]), parts[i]).add_sample(keys[i], entries)
        files = []
        for writer, info in open_archives.values():
            writer.close()
            info.update(samples=writer.samples, members=writer.members)
            if info["slice"] is not None:
                info.update(length=writer.length, stored=fs.size(info["temp"]))
            files.append(info)
        return _FileCommit(files)

    def commit(self, messages: list[_FileCommit]) -> None:
        published = {}
        sliced: dict[str, dict[int, dict]] = {}
        for message in messages:
            for info in message.files:
                name, part = info["final"], info.get("slice")
                if name in published or part in sliced.get(name, {}) or (part is None and name in sliced):
                    raise RuntimeError(f"two tasks wrote {name}")
                if part is None:
                    published[name] = info
                else:
                    sliced.setdefault(name, {})[part] = info
        for name, parts in sliced.items():
            published[name] = _joined(name, fs.join(self._job_dir(), "joined", name), [parts[i] for i in sorted(parts)])
        if not self.overwrite:
            clashes = [name for name in published if fs.exists(fs.join(self.path, name))]
            if clashes:
                self.abort(messages)
                raise FileExistsError(f"archives already exist in {self.path}: {clashes[:5]}")
        for split, count in self.shards.items():
            for shard in range(int(count)):
                name = _rel(split, archive_name(shard, int(count), self.prefix, self.suffix, self.compression))
                if name not in published:
                    published[name] = {"final": name, "temp": None, "samples": 0, "members": 0}
        self._retire_marker()
        plan = {
            "files": [published[name] for name in sorted(published)],
            "compression": self.compression,
            "marker": self.marker,
            "report_unlisted": self.overwrite and self.report_unlisted,
            "made_temp_root": self.made_temp_root,
        }
        if self.published_later:
            fs.write_bytes(fs.join(self._job_dir(), PLAN_FILE), json.dumps(plan).encode())
            return
        with ThreadPoolExecutor(PUBLISH_THREADS) as pool:
            list(pool.map(lambda info: _put_into_place(self.path, info["temp"], info["final"], self.compression), plan["files"]))
        _complete(self.path, self.job, plan)

    def _retire_marker(self) -> None:
        """Sets an earlier write's completion file aside before its archives are replaced, so that a
        write that stops half-way never looks complete."""
        marker = fs.join(self.path, self.marker)
        if fs.exists(marker):
            fs.move(marker, fs.join(self.path, SUPERSEDED_DIR, f"{self.job}-{self.marker.rsplit('/', 1)[-1]}"))

    def abort(self, messages: list[_FileCommit]) -> None:
        for message in messages or []:
            if message is None:
                continue
            for info in message.files:
                fs.remove_file(info["temp"])
        self._remove_own_temp()

    def _remove_own_temp(self) -> None:
        _remove_job_dir(self.path, self.job, self.made_temp_root)


def _slice_compression(compression: str | None) -> str | None:
    return None if compression == "deflate" else compression


def _joined(name: str, temp: str, parts: list[dict]) -> dict:
    """An archive to be joined from its slices; each has its position in the file, and the last entry is the
    archive's end, which follows from the ``length`` before it."""
    pieces, at, length = [], 0, 0
    for info in parts:
        pieces.append({"source": info["temp"], "position": at, "length": 0})
        at += info["stored"]
        length += info["length"]
    pieces.append({"source": None, "position": at, "length": length})
    return {"final": name, "temp": temp, "pieces": pieces, "samples": sum(i["samples"] for i in parts), "members": sum(i["members"] for i in parts)}


def _piece_chunks(piece: dict, compression: str | None) -> Iterator[bytes]:
    if piece["source"] is None:
        yield tar.archive_end(piece["length"], compression)
        return
    with fs.open_input(piece["source"]) as stream:
        while chunk := stream.read(_COPY_CHUNK):
            yield chunk


def _join_slices(spark: SparkSession, path: str, files: list[dict], compression: str | None) -> None:
    """Joins the slices of large archives. Each slice is put into place by a task of its own, unless the
    storage or the compression only takes a file from start to end; then a task streams a whole archive."""
    together = compression == "deflate" or not fs.fills_in_parts(path)
    inner = _slice_compression(compression)
    work = []
    for info in files:
        if "pieces" in info:
            work += [(info["temp"], info["pieces"])] if together else [(info["temp"], [piece]) for piece in info["pieces"]]
    if not work:
        return

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if together:
                    out = tar.compressing_stream(fs.open_output(row["target"]), compression if inner is None else None)
                    for piece in row["pieces"]:
                        for chunk in _piece_chunks(piece, inner):
                            out.write(chunk)
                    out.close()
                else:
                    for piece in row["pieces"]:
                        fs.write_part(row["target"], piece["position"], _piece_chunks(piece, inner))
            yield batch.select(["id"])

    schema = "id int, target string, pieces array<struct<source string, position bigint, length bigint>>"
    listed = spark.createDataFrame([(i, *row) for i, row in enumerate(work)], schema)
    listed.repartitionById(len(work), F.col("id")).mapInArrow(join, "id int").write.format("noop").mode("overwrite").save()


def _remove_job_dir(path: str, job: str, made_temp_root: bool) -> None:
    fs.remove_tree(fs.join(path, TEMP_DIR, job))
    if made_temp_root:
        fs.remove_dir_if_empty(fs.join(path, TEMP_DIR))


def _put_into_place(path: str, temp: str | None, name: str, compression: str | None) -> None:
    """Renames a finished archive, or makes an empty one. Safe to repeat after it was done."""
    target = fs.join(path, name)
    if temp is None:
        fs.write_bytes(target, tar.empty_archive(compression))
    elif fs.exists(temp) or not fs.exists(target):
        fs.move(temp, target)


def _complete(path: str, job: str, plan: dict) -> dict:
    """Removes the job's own temporary files and writes the completion file of published archives."""
    files = {info["final"]: info for info in plan["files"]}
    stale = []
    if plan["report_unlisted"]:
        stale = [rel for rel, _ in fs.list_files(path) if rel not in files and not _hidden(rel)]
        if stale:
            log.warning("%d earlier files in %s are not part of this write and are not listed", len(stale), path)
    summary = {
        "files": sorted(files),
        "samples": sum(int(i["samples"]) for i in files.values()),
        "members": sum(int(i["members"]) for i in files.values()),
        "per_file": {name: int(info["samples"]) for name, info in files.items()},
        "unlisted_earlier_files": sorted(stale),
    }
    if plan["compression"] != "deflate":
        # Where each slice starts: from there an archive can be read without what comes before.
        summary["slices"] = {name: [p["position"] for p in info["pieces"][:-1]] for name, info in files.items() if "pieces" in info}
    _remove_job_dir(path, job, plan["made_temp_root"])
    fs.write_bytes(fs.join(path, plan["marker"]), json.dumps(summary, sort_keys=True).encode())
    return summary


def publish_archives(spark: SparkSession, path: str, job: str) -> dict:
    """Puts the finished archives of ``job`` into place with a Spark job and completes the write.

    Tasks may be repeated. If it stops half-way there is no completion file, and it can be called again.
    """
    plan = json.loads(fs.read_bytes(fs.join(path, TEMP_DIR, job, PLAN_FILE)))
    compression = plan["compression"]

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            with ThreadPoolExecutor(PUBLISH_THREADS) as pool:
                list(pool.map(lambda pair: _put_into_place(path, *pair, compression), pairs))
            yield batch.select(["name"])

    _join_slices(spark, path, plan["files"], compression)
    listed = spark.createDataFrame([(info["temp"], info["final"]) for info in plan["files"]], "temp string, name string")
    tasks = -(-len(plan["files"]) // (4 * PUBLISH_THREADS))
    if plan["files"]:
        listed.repartition(max(1, tasks)).mapInArrow(put, "name string").write.format("noop").mode("overwrite").save()
    return _complete(path, job, plan)


class _ArchivePartition(InputPartition):
    def __init__(self, files: list[tuple[str, int, int | None]]):
        self.files = files


def _scan_tasks(files: list[str], lengths: dict[str, int], slices: dict[str, list[int]]) -> list[list[tuple[str, int, int | None]]]:
    """(archive, start, length) of what each task reads; a length of None means the whole archive."""
    pieces = []
    for name in files:
        size, starts = lengths.get(name, 0), slices.get(name, [])
        if starts and starts[-1] < size:
            pieces += [(name, start, end - start) for start, end in zip(starts, [*starts[1:], size])]
        else:
            pieces.append((name, 0, None))
    most = min(SCAN_BYTES, sum(lengths.get(name, 0) for name in files) / SCAN_TASKS)
    tasks, held = [[]], 0
    for piece in pieces:
        size = piece[2] or lengths.get(piece[0], 0)
        if tasks[-1] and held + size > most:
            tasks.append([])
            held = 0
        tasks[-1].append(piece)
        held += size
    return tasks


def _open_piece(path: str, name: str, start: int, length: int | None):
    """A stream of what ``_scan_tasks`` lists as one entry."""
    name = fs.join(path, name)
    return fs.open_input(name) if length is None else fs.open_part(name, start, length)


class WebDatasetReader(DataSourceReader):
    def __init__(self, options: dict, with_data: bool):
        self.path = options["path"]
        self.with_data = with_data
        self.marker = options.get("marker", DEFAULT_MARKER)
        self.published_only = options.get("published_only", "true").lower() == "true"

    def partitions(self):
        lengths = dict(fs.list_files(self.path))
        slices = {}
        if self.published_only:
            files = published_files(self.path, self.marker)
            slices = _completion(self.path, self.marker).get("slices", {})
        else:
            files = [rel for rel in lengths if not rel.rsplit("/", 1)[-1].startswith("_")]
        return [_ArchivePartition(task) for task in _scan_tasks(files, lengths, slices)]

    def read(self, partition: _ArchivePartition):
        def rows():
            for rel, start, length in partition.files:
                with _open_piece(self.path, rel, start, length) as stream:
                    for m in tar.file_members(rel, stream, self.with_data):
                        key, ext = tar.split_member_name(m.name)
                        row = (rel, m.name, key, ext, m.size, m.md5)
                        yield row + (m.data,) if self.with_data else row

        yield from _member_batches(rows(), self.with_data)


class WebDatasetSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "webdataset"

    def schema(self):
        with_data = self.options.get("with_data", "false").lower() == "true"
        return MEMBER_SCHEMA_WITH_DATA if with_data else MEMBER_SCHEMA

    def reader(self, schema):
        return WebDatasetReader(self.options, self.options.get("with_data", "false").lower() == "true")

    def writer(self, schema, overwrite: bool):
        if "slice" in schema.names and "job" not in self.options:
            raise ValueError("archives in slices are joined by publish_archives; use write_webdataset")
        return WebDatasetWriter(dict(self.options), overwrite)


def _prepare(df: DataFrame) -> None:
    from shardloom.session import prepare

    prepare(df.sparkSession)


def register_data_source(spark: SparkSession) -> None:
    spark.dataSource.register(WebDatasetSource)


def _member_batches(rows, with_data: bool) -> Iterator[pa.RecordBatch]:
    names = [n for n, _ in MEMBER_COLUMNS] + (["data"] if with_data else [])
    cols: dict[str, list] = {n: [] for n in names}
    size = 0
    for row in rows:
        for n, v in zip(names, row):
            cols[n].append(v)
        size += (len(row[6]) if row[6] is not None else 64) if with_data else 64
        if size >= _BATCH_BYTES:
            yield _to_batch(cols, with_data)
            cols = {n: [] for n in names}
            size = 0
    if cols["archive"]:
        yield _to_batch(cols, with_data)


def _to_batch(cols: dict[str, list], with_data: bool) -> pa.RecordBatch:
    fields = list(MEMBER_COLUMNS) + ([("data", pa.binary())] if with_data else [])
    return pa.RecordBatch.from_arrays([pa.array(cols[n], type=t) for n, t in fields], names=[n for n, _ in fields])


def archive_members(
    archives: DataFrame,
    with_data: bool | tuple[str, ...] = False,
    path: str = "path",
    content: str = "content",
) -> DataFrame:
    """One row per complete member of each archive in a table of (path, content) rows.

    Archives whose name ends in a compression suffix are decompressed first; archives without
    end-of-archive blocks are read up to their end; a member cut short is not listed.
    ``with_data`` adds a ``data`` column: True for every member, or a tuple of extensions whose
    members carry their bytes (null for the others).
    """
    keep_data = bool(with_data)
    only = None if with_data is True or not with_data else frozenset(with_data)

    def scan_batches(batches):
        def rows():
            for batch in batches:
                paths = batch.column(0).to_pylist()
                blobs = batch.column(1)
                for i, p in enumerate(paths):
                    data = blobs[i].as_py() or b""
                    for m in tar.archive_members(p, data, keep_data):
                        key, ext = tar.split_member_name(m.name)
                        row = (p, m.name, key, ext, m.size, m.md5)
                        if keep_data:
                            row = row + ((m.data if only is None or ext in only else None),)
                        yield row

        yield from _member_batches(rows(), keep_data)

    _prepare(archives)
    source = archives.select(archives[path].alias("archive"), archives[content].alias("content"))
    return source.mapInArrow(scan_batches, MEMBER_SCHEMA_WITH_DATA if keep_data else MEMBER_SCHEMA)


_SCAN_FIELDS = pa.schema(
    [
        ("archive", pa.string()),
        ("compressed", pa.bool_()),
        ("members", pa.int64()),
        ("finished", pa.bool_()),
        ("truncated", pa.bool_()),
        ("incomplete_samples", pa.int64()),
    ]
)


def _check(name: str, scan) -> pa.RecordBatch:
    """The findings about one archive; ``scan(result)`` yields its members."""
    result = tar.ScanResult()
    seen: dict[str, set[str]] = {}
    for m in scan(result):
        key, ext = tar.split_member_name(m.name)
        seen.setdefault(key, set()).add(ext)
    incomplete = sum(1 for exts in seen.values() if ("image" in exts) != ("record" in exts))
    row = (name, tar.compression_of(name) == "gzip", result.members, result.finished, result.truncated, incomplete)
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _SCAN_FIELDS)], schema=_SCAN_FIELDS)


def archive_checks(archives: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """Per archive: compressed, complete member count, finished, truncated and the number of
    sample keys present with only one of ``.image`` and ``.record``."""
    def check_batches(batches):
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield _check(name, lambda result: tar.archive_members(name, content.as_py() or b"", False, result))

    _prepare(archives)
    source = archives.select(archives[path].alias("archive"), archives[content].alias("content"))
    return source.mapInArrow(check_batches, SCAN_SCHEMA)


def written_archive_checks(spark: SparkSession, path: str) -> DataFrame:
    """``archive_checks`` of the archives published under ``path``, read as streams. The slices of a large
    archive are checked by several tasks; it is finished if its last slice is and no slice breaks off."""
    def check_batches(batches):
        for batch in batches:
            for name, start, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                with _open_piece(path, name, start, length) as stream:
                    found = _check(name, lambda result: tar.file_members(name, stream, False, result))
                yield found.append_column("start", pa.array([start], pa.int64()))

    names = published_files(path)
    tasks = _scan_tasks(names, dict(fs.list_files(path)), _completion(path, DEFAULT_MARKER).get("slices", {}))
    pieces = [(*piece, i) for i, task in enumerate(tasks) for piece in task]
    listed = spark.createDataFrame(pieces, "archive string, start bigint, length bigint, task int")
    _prepare(listed)
    placed = listed.repartitionById(len(tasks), F.col("task")).drop("task")
    checked = placed.mapInArrow(check_batches, SCAN_SCHEMA + ", start bigint")
    return checked.groupBy("archive").agg(
        F.first("compressed").alias("compressed"),
        F.sum("members").alias("members"),
        (F.max_by("finished", "start") & (F.count_if("finished") == 1) & ~F.bool_or("truncated")).alias("finished"),
        F.bool_or("truncated").alias("truncated"),
        F.sum("incomplete_samples").alias("incomplete_samples"),
    )


def read_webdataset(
    spark: SparkSession, path: str, with_data: bool = False, published_only: bool = True, marker: str = DEFAULT_MARKER
) -> DataFrame:
    """Members of the archives published under ``path``, as listed by the completion file or folder of such files ``marker``."""
    from shardloom.session import prepare

    prepare(spark)
    return (
        spark.read.format("webdataset")
        .option("with_data", str(with_data).lower())
        .option("published_only", str(published_only).lower())
        .option("marker", marker)
        .load(path)
    )


def write_webdataset(
    samples: DataFrame,
    path: str,
    shards: dict[str, int],
    compression: str | None = None,
    suffix: str = ".tar",
    overwrite: bool = True,
    prefix: str = "output",
    marker: str = DEFAULT_MARKER,
    report_unlisted: bool = True,
) -> dict:
    """Writes rows of (split, shard, sample_key, members) and returns the job's summary.

    Rows must already be arranged by shard, with ``slice`` where several tasks write one (see ``route_to_shards``).
    """
    _prepare(samples)
    job = uuid.uuid4().hex
    (
        samples.select("split", "shard", "sample_key", "members", *(["slice"] if "slice" in samples.columns else []))
        .write.format("webdataset")
        .mode("overwrite" if overwrite else "append")
        .option("shards", json.dumps(shards))
        .option("compression", compression or "")
        .option("suffix", suffix)
        .option("prefix", prefix)
        .option("marker", marker)
        .option("report_unlisted", str(report_unlisted).lower())
        .option("job", job)
        .save(path)
    )
    return publish_archives(samples.sparkSession, path, job)
