"""Packing token ids into fixed-length training sequences by multiway number differencing.

Documents are tokenised and dealt into bounded groups of pieces. Within a group, the Karmarkar-Karp
method spreads the pieces over windows of near-equal length: it starts from one partial partition
per piece and keeps merging the two most unbalanced ones, joining the longest windows of one with
the shortest of the other. If the fullest window exceeds the capacity, the group gets another window.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardloom.llm.storage import ship_package
from shardloom.llm.tokens import encoder, with_end_ids

SEQUENCE_TYPE = (
    "sequence_id bigint, ids binary, pieces array<struct<doc_id:bigint, start:bigint, length:bigint,"
    " offset:bigint, doc_tokens:bigint>>"
)

# Pieces packed together. More pieces balance better; the work grows with pieces times windows.
GROUP_PIECES = 1024


def balanced_windows(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, by Karmarkar-Karp differencing into ``windows`` sets.

    A partial partition holds one load per window in descending order, and for each load the node
    of the merge tree that lists its pieces. Empty windows are left out: ``windows`` counts them.
    """
    n = len(lengths)
    left: list[np.ndarray] = []
    right: list[np.ndarray] = []
    nodes = n
    heap = [(-int(length), i, np.array([length]), np.array([i])) for i, length in enumerate(lengths)]
    heapq.heapify(heap)
    tie = n
    while len(heap) > 1:
        _, _, load_a, node_a = heapq.heappop(heap)
        _, _, load_b, node_b = heapq.heappop(heap)
        # The longest of one meet the shortest of the other; where both are short, windows stay apart.
        shared = max(0, len(load_a) + len(load_b) - windows)
        met = load_a[len(load_a) - shared :] + load_b[len(load_b) - shared :][::-1]
        left.append(node_a[len(node_a) - shared :])
        right.append(node_b[len(node_b) - shared :][::-1])
        load = np.concatenate((load_a[: len(load_a) - shared], load_b[: len(load_b) - shared], met))
        node = np.concatenate(
            (node_a[: len(node_a) - shared], node_b[: len(node_b) - shared], np.arange(nodes, nodes + shared))
        )
        nodes += shared
        order = np.argsort(-load, kind="stable")
        load, node = load[order], node[order]
        spread = load[0] - (load[-1] if len(load) == windows else 0)
        heapq.heappush(heap, (-int(spread), tie, load, node))
        tie += 1
    window = np.zeros(nodes, np.int64)
    if heap:
        window[heap[0][3]] = np.arange(len(heap[0][3]))
    if nodes > n:
        a, b = np.concatenate(left), np.concatenate(right)
        for k in range(nodes - n - 1, -1, -1):
            window[a[k]] = window[b[k]] = window[n + k]
    return window[:n]


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """The window of each piece and the number of windows; no window exceeds ``capacity``."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        window = balanced_windows(lengths, windows)
        fullest = int(np.bincount(window, weights=lengths, minlength=1).max()) if len(lengths) else 0
        if fullest <= capacity:
            return window, windows
        # The excess over the capacity, spread over all windows, is about what is missing.
        windows += max(1, (fullest - capacity) * windows // (4 * capacity))


def cut_points(tokens: int, capacity: int, piece: int) -> list[int]:
    """Cuts a document into full sequences and, for the rest, near-equal pieces of at most ``piece``."""
    whole = tokens // capacity * capacity
    rest = tokens - whole
    parts = -(-rest // piece)
    return [*range(0, whole, capacity), *(whole + rest * k // parts for k in range(parts)), tokens]


class _Packer:
    """Collects one task's pieces and gives finished sequences as Arrow batches."""

    def __init__(self, task: int, capacity: int, piece: int):
        self.next_id = task << 33
        self.capacity = capacity
        self.piece = piece
        self.pieces: list[tuple] = []
        self.parts: list[np.ndarray] = []
        self.rows: list[tuple] = []
        self.ready = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        cuts = cut_points(len(ids), self.capacity, self.piece)
        for start, end in zip(cuts[:-1], cuts[1:]):
            piece = (doc_id, start, end - start, len(ids))
            if end - start == self.capacity:
                self._emit([(piece, ids[start:end])])
            else:
                self.pieces.append(piece)
                self.parts.append(ids[start:end].copy())
        if len(self.pieces) >= GROUP_PIECES:
            self.pack()

    def pack(self) -> None:
        if self.pieces:
            lengths = np.array([p[2] for p in self.pieces], np.int64)
            window, _ = pack_lengths(lengths, self.capacity)
            order = np.argsort(window, kind="stable")
            for members in np.split(order, np.flatnonzero(np.diff(window[order])) + 1):
                self._emit([(self.pieces[i], self.parts[i]) for i in members])
            self.pieces, self.parts = [], []

    def _emit(self, members: list[tuple]) -> None:
        offset, pieces = 0, []
        for (doc_id, start, length, total), _ in members:
            pieces.append({"doc_id": doc_id, "start": start, "length": length, "offset": offset, "doc_tokens": total})
            offset += length
        self.rows.append((self.next_id, np.concatenate([m[1] for m in members]).astype("<u4").tobytes(), pieces))
        self.next_id += 1
        self.ready += offset

    def batch(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*self.rows)
        out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        self.rows, self.ready = [], 0
        return out


def _schema() -> pa.Schema:
    long = pa.int64()
    piece = pa.struct([(n, long) for n in ("doc_id", "start", "length", "offset", "doc_tokens")])
    return pa.schema([("sequence_id", long), ("ids", pa.binary()), ("pieces", pa.list_(piece))])


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, piece: int = 256) -> DataFrame:
    """Packs whole texts into sequences of at most ``capacity`` token ids.

    Returns one row per sequence: ``sequence_id``, ``ids`` (little-endian unsigned 32-bit) and
    ``pieces``, which name for each run of ids its document, the ids before it in the document, its
    length, its place in the sequence and the document's id count. Every document ends with id 0.

    A document longer than ``capacity`` first fills whole sequences; what remains is cut into pieces
    of at most ``piece`` ids, since small pieces leave little padding. Packing happens within each
    input partition, so no text is shuffled, and only a partition's last group can leave a sequence
    part empty. Null and empty texts give a single id 0. A null ``doc_id`` stays null; rows that
    repeat are packed as often as they occur; further columns are ignored.
    """
    ship_package(docs.sparkSession)
    schema = _schema()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        packer = _Packer(TaskContext.get().partitionId(), capacity, piece)
        for batch in batches:
            doc_ids = batch.column(0)
            for row, ids, offsets in encode(batch.column(1)):
                ids, offsets = with_end_ids(ids, offsets)
                for i in range(len(offsets) - 1):
                    packer.add(doc_ids[row + i].as_py(), ids[offsets[i] : offsets[i + 1]])
                    if packer.ready >= 1 << 21:
                        yield packer.batch(schema)
        packer.pack()
        if packer.rows:
            yield packer.batch(schema)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, SEQUENCE_TYPE)


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece: its document, place and the CRC-32 of its ids as stored in the sequence."""
    piece = sequences.select("sequence_id", "ids", F.explode("pieces").alias("p"))
    stored = F.expr("substring(ids, CAST(4 * p.offset + 1 AS INT), CAST(4 * p.length AS INT))")
    return piece.select(
        "p.doc_id", "p.start", "p.length", F.crc32(stored).alias("ids_crc32"), "p.doc_tokens", "sequence_id", "p.offset"
    )
