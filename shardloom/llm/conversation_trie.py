"""A prefix trie of conversations: which openings many conversations share, and what sharing them saves.

A node is a distinct sequence of first turns. Conversations are combined in batches, each by a z-fast
trie: nodes without a fork are compacted into edges, each edge is hashed at the depth within it that is
divisible by the largest power of two, and a conversation finds the edge where it leaves the trie by a
binary search over such depths. The edges of all batches are then expanded into nodes and merged by
Spark, so an opening that millions of conversations share costs one row per batch.

A prefix is known by two 64-bit numbers: the exclusive or of the hashes of its turns with their depths.
So the hash of a long conversation's prefixes can be worked out in parallel, too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardloom.llm.storage import ship_package, written
from shardloom.operators.joins import hot_keys, salted_join

# Turns of one conversation that travel in one row; longer ones are combined in several parts.
PART_TURNS = 4096

ROOT = "0-0"

EDGE_TYPE = "prefix string, parent string, depth bigint, bytes bigint, bytes_before bigint, n_convs bigint, conv_id bigint, repeated bigint, repeated_sum bigint, n_leaves bigint"


def number_turns(turns: DataFrame) -> DataFrame:
    """Gives every turn its ``place`` in its conversation, from 1, and keeps ``conv_id``, ``role`` and ``text``.

    Turns follow ``turn``, null first, then role and text. Null roles and texts become empty, rows without
    a ``conv_id`` are left out. A conversation may span many tasks.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *text)
    # Numbers grow with the order of the rows; their upper bits name the block. Stored, as blocks may differ on the next run.
    ordered = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    rows = written(ordered.select("conv_id", "role", "text", F.monotonically_increasing_id().alias("at")), "turns")
    rows = rows.withColumn("block", F.shiftright("at", 33))
    blocks = rows.groupBy("conv_id", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(blocks, ["conv_id", "block"]).select(
        "conv_id", (F.col("at") - F.col("first") + F.col("before") + 1).alias("place"), "role", "text"
    )


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, prefix, parent, bytes, bytes_before) for every turn; ``bytes`` is its text's size."""
    numbered = number_turns(turns).withColumnRenamed("place", "depth")
    hashed = numbered.select(
        "conv_id", "depth", F.xxhash64("depth", "role", "text").alias("x"), F.xxhash64("text", "role", "depth").alias("y"),
        F.octet_length("text").cast("bigint").alias("bytes"), F.floor((F.col("depth") - 1) / PART_TURNS).alias("part"),
    )
    rows = written(hashed, "turn-hashes")
    # What each part of a conversation adds is summed up first, so no task needs more than one part.
    parts = rows.groupBy("conv_id", "part").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("bytes").alias("bytes"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"px": F.bit_xor("x"), "py": F.bit_xor("y"), "before": F.sum("bytes")}
    parts = parts.select("conv_id", "part", *[F.coalesce(f.over(earlier), F.lit(0)).alias(c) for c, f in sums.items()])
    running = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    x, y = (F.bit_xor(c).over(running).bitwiseXOR(F.col("p" + c)) for c in "xy")
    rows = rows.join(parts, ["conv_id", "part"]).select(
        "*", x.alias("to_x"), y.alias("to_y"), (F.sum("bytes").over(running) - F.col("bytes") + F.col("before")).alias("bytes_before")
    )

    def name(*numbers):
        return F.concat_ws("-", *[F.hex(n) for n in numbers])

    return rows.select(
        "conv_id", "part", "depth", name("to_x", "to_y").alias("prefix"),
        name(F.col("to_x").bitwiseXOR(F.col("x")), F.col("to_y").bitwiseXOR(F.col("y"))).alias("parent"), "bytes", "bytes_before",
    )


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the largest power of two."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """A compacted trie of paths; ``prefixes[start + i]`` names the first i + 1 steps of the path at ``start``.

    Edge e covers the depths above ``tops[e]`` to ``ends[e]`` of the path at ``starts[e]``.
    """

    def __init__(self, prefixes: list[str]):
        self.prefixes = prefixes
        self.starts: list[int] = []
        self.tops: list[int] = []
        self.ends: list[int] = []
        self.by_handle: dict[str, int] = {}
        self.by_first: dict[str, int] = {}

    def _handle(self, edge: int) -> str:
        return self.prefixes[self.starts[edge] + two_fattest(self.tops[edge], self.ends[edge]) - 1]

    def _add(self, start: int, top: int, end: int) -> int:
        edge = len(self.starts)
        self.starts.append(start)
        self.tops.append(top)
        self.ends.append(end)
        self.by_handle[self._handle(edge)] = self.by_first[self.prefixes[start + top]] = edge
        return edge

    def _exit(self, start: int, size: int) -> tuple[int | None, int]:
        """The edge where the path ends or leaves the trie, and a depth down to which they agree.

        Without such an edge, the path needs a new one from that depth on.
        """
        low, high, edge = 0, size, None
        while low < high:
            middle = two_fattest(low, high)
            found = self.by_handle.get(self.prefixes[start + middle - 1])
            if found is None:
                high = middle - 1
                continue
            end = self.ends[found]
            if end > size or self.prefixes[self.starts[found] + end - 1] != self.prefixes[start + end - 1]:
                return found, middle
            low, edge = end, found
        return (edge, low) if low == size else (self.by_first.get(self.prefixes[start + low]), low)

    def insert(self, start: int, size: int) -> int:
        """Adds the path of ``size`` steps at ``start`` and returns the edge at whose end it ends."""
        edge, agreed = self._exit(start, size)
        if edge is None:
            return self._add(start, agreed, size)
        other = self.starts[edge]
        low, high = max(agreed, self.tops[edge]), min(size, self.ends[edge])
        while low < high:
            middle = (low + high + 1) // 2
            if self.prefixes[start + middle - 1] == self.prefixes[other + middle - 1]:
                low = middle
            else:
                high = middle - 1
        if low < self.ends[edge]:
            # The path leaves within the edge: its upper part becomes an edge of its own.
            del self.by_handle[self._handle(edge)]
            top, self.tops[edge] = self.tops[edge], low
            self.by_handle[self._handle(edge)] = self.by_first[self.prefixes[other + low]] = edge
            edge = self._add(other, top, low)
        return edge if low == size else self._add(start, low, size)


def _batch_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Combines the paths of one batch and expands the trie's edges into one row per distinct prefix."""
    steps = batch.column("path").flatten()
    prefix, parent, depth, size, before = steps.flatten()
    starts = np.concatenate(([0], np.cumsum(batch.column("path").value_lengths().to_numpy(zero_copy_only=False))))
    trie = ZFastTrie(prefix.to_pylist())
    at = np.array([trie.insert(int(a), int(b - a)) for a, b in zip(starts[:-1], starts[1:])], np.int64)
    tops, ends, edge_starts = np.array(trie.tops), np.array(trie.ends), np.array(trie.starts)

    # Sums over the paths that end on each edge, carried up to the edges above, longest first.
    conv_id, repeated, leaf = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("conv_id", "repeated", "is_leaf"))
    sums = np.zeros((len(tops), 3), np.int64)
    np.add.at(sums, at, np.stack((np.ones(len(at), np.int64), repeated, leaf), 1))
    order = np.argsort(conv_id, kind="stable")
    least = np.full(len(tops), len(order))
    np.minimum.at(least, at[order], np.arange(len(order)))
    edge_at = {trie.prefixes[s + e - 1]: i for i, (s, e) in enumerate(zip(trie.starts, trie.ends))}
    for edge in np.argsort(-ends, kind="stable").tolist():
        if tops[edge]:
            above = edge_at[trie.prefixes[edge_starts[edge] + tops[edge] - 1]]
            sums[above] += sums[edge]
            least[above] = min(least[above], least[edge])

    length = ends - tops
    edge = np.repeat(np.arange(len(tops)), length)
    step = pa.array((edge_starts + tops - np.cumsum(length) + length)[edge] + np.arange(len(edge)))
    first = order[least[edge]]
    columns = [*(c.take(step) for c in (prefix, parent, depth, size, before)), *map(pa.array, (sums[edge, 0], conv_id[first], repeated[first], sums[edge, 1], sums[edge, 2]))]
    return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in EDGE_TYPE.split(", ")])


def _nodes(paths: DataFrame) -> DataFrame:
    """One row per distinct prefix with sums over the conversations that start with it."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _batch_edges(batch)

    merged = paths.mapInArrow(combine, EDGE_TYPE).groupBy("prefix").agg(
        *[F.min(c).alias(c) for c in ("parent", "depth", "bytes", "bytes_before")],
        F.min(F.struct("conv_id", "repeated")).alias("first"),
        *[F.sum(c).alias(c) for c in ("n_convs", "repeated_sum", "n_leaves")],
    )
    return merged.select("*", "first.*").drop("first")


def _member_digests(ends: DataFrame) -> DataFrame:
    """(prefix, ends_sha256): the SHA-256 of the sorted, comma-joined ids of the conversations that end there.

    Ids are sorted and joined by many tasks; only the digest itself reads a prefix's ids in one go, as a
    stream.
    """
    block = F.spark_partition_id().alias("block")
    ordered = ends.repartitionByRange("prefix", "conv_id").select("prefix", "conv_id", block)
    runs = ordered.groupBy("prefix", "block").agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    runs = runs.select("prefix", F.col("ids")[0].alias("first"), F.array_join("ids", ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for prefix, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if prefix == current:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((current, state.hexdigest()))
                current, state = prefix, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["prefix", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (current, state.hexdigest())], ["prefix", "ends_sha256"])

    sorted_runs = runs.repartition("prefix").sortWithinPartitions("prefix", "first").select("prefix", "ids")
    return sorted_runs.mapInArrow(digest, "prefix string, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are equal if role and text are.
    ``conversations`` (``conv_id``) may list further conversations, which have no turns.

    Returns ``conv_id`` (the smallest conversation that starts so), ``depth`` (turns), ``parent_conv_id``
    (the same for one turn less), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children at or
    below this one), ``saved_tokens`` (bytes of text that need no second pass at or below this node, if
    every node is worked off once) and ``ends_sha256`` (a digest of the conversations that end here).

    The root has depth 0; without any conversation there are no rows. Turns follow their number, null
    first, then role and text; repeated rows are turns of their own. Null roles and texts read as empty,
    rows without ``conv_id`` are left out, further columns are ignored.
    """
    ship_package(turns.sparkSession)
    steps = written(_prefixes(turns), "turn-prefixes")
    path = F.transform(F.sort_array(F.collect_list(F.struct("depth", "prefix", "parent", "bytes", "bytes_before"))), lambda s: F.struct(*[s[c] for c in ("prefix", "parent", "depth", "bytes", "bytes_before")]))
    paths = steps.groupBy("conv_id", "part").agg(path.alias("path"))
    # Similar conversations meet in one batch; no group of them is too large to be parted.
    alike = [F.col("path")[0]["prefix"], F.try_element_at("path", F.lit(2))["prefix"], F.element_at("path", -1)["prefix"], F.col("conv_id")]
    paths = written(paths.repartitionByRange(*alike).sortWithinPartitions(*alike), "conversation-paths")

    # First pass: each node's smallest conversation, and with it which text is repeated and which is new.
    plain = _nodes(paths.select("conv_id", "path", F.lit(0).cast("bigint").alias("repeated"), F.lit(0).cast("bigint").alias("is_leaf")))
    children = plain.groupBy(F.col("parent").alias("prefix")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = written(plain.join(children, "prefix", "left").select("prefix", "conv_id", "bytes", F.coalesce("n_children", F.lit(0)).alias("n_children")), "trie-nodes")
    new = nodes.groupBy("conv_id").agg(F.sum("bytes").alias("new"), F.sum((F.col("n_children") == 0).cast("bigint")).alias("is_leaf"))
    sizes = steps.groupBy("conv_id").agg(F.sum("bytes").alias("bytes"), F.max(F.struct("depth", "prefix"))["prefix"].alias("prefix"))
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint")).distinct()
        sizes = sizes.join(ids, "conv_id", "full")
    members = written(
        sizes.join(new, "conv_id", "left").select(
            "conv_id", F.coalesce("prefix", F.lit(ROOT)).alias("prefix"), F.coalesce(F.col("bytes") - F.coalesce("new", F.lit(0)), F.lit(0)).alias("repeated"),
            F.coalesce("is_leaf", F.lit(0)).alias("is_leaf"),
        ),
        "conversations",
    )

    # Second pass: sums of those figures over every subtree. Any part of a conversation carries them.
    summed = _nodes(paths.select("conv_id", "path").join(members.select("conv_id", "repeated", "is_leaf"), "conv_id"))
    zero = F.lit(0).cast("bigint")
    root = members.agg(
        F.lit(ROOT).alias("prefix"), F.lit(None).cast("string").alias("parent"), zero.alias("depth"), zero.alias("bytes"), zero.alias("bytes_before"),
        F.count(F.lit(1)).alias("n_convs"), F.sum("repeated").alias("repeated_sum"), F.greatest(F.sum("is_leaf"), F.lit(1)).alias("n_leaves"),
        F.min("conv_id").alias("conv_id"), zero.alias("repeated"),
    ).where("n_convs > 0")
    trie = written(summed.unionByName(root).join(children, "prefix", "left"), "conversation-trie")
    above = trie.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = salted_join(trie, above, "parent", "left", F.xxhash64("prefix"), hot_keys(trie, "parent"))
    return trie.join(_member_digests(members), "prefix", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        (F.col("repeated_sum") - F.col("repeated") - (F.col("n_convs") - 1) * F.col("bytes_before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
