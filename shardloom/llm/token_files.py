"""Binary token files: ids in patched frame-of-reference blocks, with an index of block starts.

Layout of one file, all numbers little-endian:

    blocks     for each block of BLOCK_IDS ids: the packed low bits of (id - minimum), then the
               exceptions' places (uint16) and their remaining high bits (uint32)
    block table   per block: start (uint64), minimum (uint32), exceptions (uint16), width (uint8)
    document table   per document: doc_id (int64), 1 if it has one (uint8), count of its ids (int64)
    footer     ids, blocks and documents (3 x uint64) and the bytes ``MAGIC``

The width of a block is chosen so that a given share of its values fits; the few larger values keep
their low bits in place and store the rest as exceptions. A reader finds any id by its block's start.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardloom.llm.storage import ship_package, shared_path
from shardloom.llm.tokens import encoder, with_end_ids
from shardloom.sources import fs

MAGIC = b"PFORIDS1"
BLOCK_IDS = 1024
FITTING_SHARE = 0.9

# Text bytes per file: a reader holds one file in memory at a time.
FILE_TEXT_BYTES = 24 << 20

_BLOCK = np.dtype([("start", "<u8"), ("minimum", "<u4"), ("exceptions", "<u2"), ("width", "u1")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("ids", "<i8")])
_FOOTER = np.dtype([("ids", "<u8"), ("blocks", "<u8"), ("documents", "<u8")])


def encode_blocks(ids: np.ndarray, start: int = 0) -> tuple[bytes, np.ndarray]:
    """The stored blocks of ``ids`` and their table; ``start`` is the first block's place in the file."""
    count = -(-len(ids) // BLOCK_IDS)
    padded = np.full(count * BLOCK_IDS, ids[-1] if len(ids) else 0, np.uint32)
    padded[: len(ids)] = ids
    blocks = padded.reshape(count, BLOCK_IDS)
    minimum = blocks.min(1)
    values = blocks - minimum[:, None]
    fitting = np.partition(values, int(BLOCK_IDS * FITTING_SHARE) - 1, axis=1)[:, int(BLOCK_IDS * FITTING_SHARE) - 1]
    widths = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.uint8)
    table = np.zeros(count, _BLOCK)
    table["minimum"], table["width"] = minimum, widths
    packed: list[bytes] = [b""] * count
    for width in np.unique(widths):
        some = np.flatnonzero(widths == width)
        bits = (values[some][:, :, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
        rows = np.packbits(bits.astype(np.uint8).reshape(len(some), -1), axis=1, bitorder="little")
        high = values[some].astype(np.uint64) >> np.uint64(width)
        for block, row, rest in zip(some, rows, high):
            places = np.flatnonzero(rest)
            table["exceptions"][block] = len(places)
            packed[block] = row.tobytes() + places.astype("<u2").tobytes() + rest[places].astype("<u4").tobytes()
    sizes = np.array([len(p) for p in packed], np.uint64)
    table["start"] = start + np.cumsum(sizes) - sizes
    return b"".join(packed), table


def decode_blocks(data: bytes, table: np.ndarray, ids: int) -> np.ndarray:
    """All ids of a file's blocks."""
    out = np.zeros((len(table), BLOCK_IDS), np.uint32)
    for width in np.unique(table["width"]):
        some = np.flatnonzero(table["width"] == width)
        size = BLOCK_IDS * int(width) // 8
        if size:
            starts = table["start"][some].astype(np.int64)
            packed = np.frombuffer(data, np.uint8)[starts[:, None] + np.arange(size)]
            bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(some), BLOCK_IDS, int(width))
            for bit in range(int(width)):
                out[some] |= bits[:, :, bit].astype(np.uint32) << np.uint32(bit)
    for block in np.flatnonzero(table["exceptions"]):
        width, count = int(table["width"][block]), int(table["exceptions"][block])
        at = int(table["start"][block]) + BLOCK_IDS * width // 8
        places = np.frombuffer(data, "<u2", count, at)
        rest = np.frombuffer(data, "<u4", count, at + 2 * count)
        out[block, places] |= (rest.astype(np.uint64) << np.uint64(width)).astype(np.uint32)
    return (out + table["minimum"][:, None]).reshape(-1)[:ids]


def read_file(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The document table and all ids of one stored file."""
    if data[-len(MAGIC) :] != MAGIC:
        raise ValueError("not a complete token file")
    end = len(data) - len(MAGIC) - _FOOTER.itemsize
    footer = np.frombuffer(data, _FOOTER, 1, end)[0]
    documents = np.frombuffer(data, _DOCUMENT, int(footer["documents"]), end := end - int(footer["documents"]) * _DOCUMENT.itemsize)
    table = np.frombuffer(data, _BLOCK, int(footer["blocks"]), end - int(footer["blocks"]) * _BLOCK.itemsize)
    return documents, decode_blocks(data, table, int(footer["ids"]))


class _Writer:
    """Writes one file; the ids of at most a few blocks wait in memory."""

    def __init__(self, stream):
        self.stream = stream
        self.waiting: list[np.ndarray] = []
        self.held = self.ids = self.written = 0
        self.tables: list[np.ndarray] = []
        self.documents: list[np.ndarray] = []

    def add(self, documents: np.ndarray, ids: np.ndarray) -> None:
        self.documents.append(documents)
        self.waiting.append(ids)
        self.held += len(ids)
        self.ids += len(ids)
        if self.held >= BLOCK_IDS << 9:
            self._flush(self.held // BLOCK_IDS * BLOCK_IDS)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        data, table = encode_blocks(ids[:count], self.written)
        self.stream.write(data)
        self.written += len(data)
        self.tables.append(table)
        self.waiting, self.held = [ids[count:]], len(ids) - count

    def close(self) -> tuple[int, int]:
        self._flush(self.held)
        blocks = np.concatenate(self.tables)
        documents = np.concatenate(self.documents) if self.documents else np.zeros(0, _DOCUMENT)
        footer = np.array([(self.ids, len(blocks), len(documents))], _FOOTER)
        for part in (blocks, documents, footer):
            self.stream.write(part.tobytes())
        self.stream.write(MAGIC)
        return len(documents), self.ids


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None) -> str:
    """Writes the token ids of all documents, in ascending ``doc_id`` order, and returns the folder.

    Each text is followed by id 0. Files are named ``tokens-NNNNN.pfor``; reading them by name gives
    the documents in order. The table ``files`` in the same folder lists every finished file with
    its counts; it is written last, so a folder without it is incomplete. A retried task writes under
    a name of its own and then replaces the file, so no attempt leaves a partial file behind.

    Null texts read as empty, and null ids come first. Rows that share a ``doc_id`` are all kept, in
    any order among themselves. An empty table gives a folder with an empty list of files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or shared_path(spark, "token-files")
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(1, spark.sparkContext.defaultParallelism, -(-size // FILE_TEXT_BYTES))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        context = TaskContext.get()
        name = f"tokens-{context.partitionId():05d}.pfor"
        partial = f"{folder}/_partial/{name}.{context.taskAttemptId()}"
        with fs.open_output(partial) as stream:
            writer = _Writer(stream)
            for batch in batches:
                doc_ids = batch.column(0)
                for row, ids, offsets in encode(batch.column(1)):
                    ids, offsets = with_end_ids(ids, offsets)
                    some = doc_ids.slice(row, len(offsets) - 1)
                    table = np.zeros(len(some), _DOCUMENT)
                    table["known"] = some.is_valid().to_numpy(zero_copy_only=False)
                    table["doc_id"] = some.fill_null(0).to_numpy()
                    table["ids"] = np.diff(offsets)
                    writer.add(table, ids)
            documents, count = writer.close()
        if documents:
            fs.move(partial, f"{folder}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "documents": [documents], "ids": [count]})
        else:
            fs.remove_file(partial)

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "file string, documents bigint, ids bigint").write.parquet(f"{folder}/files")
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files: ``doc_id``, ``start`` (the ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    return _read(spark, folder, "ids binary", lambda ids: ids)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """As ``read_token_files``, with the CRC-32 of the ids read back in place of the ids."""
    return _read(spark, folder, "ids_crc32 bigint", zlib.crc32)


def _read(spark: SparkSession, folder: str, column: str, value) -> DataFrame:
    ship_package(spark)
    out_type = pa.binary() if column.endswith("binary") else pa.int64()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                documents, ids = read_file(content.as_py())
                starts = np.cumsum(documents["ids"]) - documents["ids"]
                data = memoryview(ids.astype("<u4").tobytes())
                step = max(1, (1 << 24) * len(documents) // max(1, 4 * len(ids)))
                for k in range(0, len(documents), step):
                    some = documents[k : k + step]
                    cuts = [(4 * a, 4 * (a + n)) for a, n in zip(starts[k : k + step].tolist(), some["ids"].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([path.as_py().rpartition("/")[2]] * len(some)),
                            pa.array(some["doc_id"], mask=some["known"] == 0),
                            pa.array(starts[k : k + step]),
                            pa.array(some["ids"]),
                            pa.array([value(data[a:b]) for a, b in cuts], out_type),
                        ],
                        names=["file", "doc_id", "_at", "n_tokens", column.split()[0]],
                    )

    files = spark.read.schema("file string, documents bigint, ids bigint").parquet(f"{folder}/files")
    # One row per file, so this window is small; all other work stays in the files' own tasks.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    places = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("_before"))
    stored = spark.read.format("binaryFile").option("pathGlobFilter", "tokens-*.pfor").load(folder).select("path", "content")
    found = stored.mapInArrow(read, f"file string, doc_id bigint, _at bigint, n_tokens bigint, {column}")
    return found.join(F.broadcast(places), "file").select(
        "doc_id", (F.col("_before") + F.col("_at")).alias("start"), "n_tokens", column.split()[0]
    )
