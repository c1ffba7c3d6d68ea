"""Near-duplicate embeddings by a pivot permutation index.

A few vectors serve as reference points, the pivots. Every vector is described by its nearest pivots
in order, and listed under each of them. Vectors that point the same way have nearly the same nearest
pivots, so two that share any of them are candidates, whose cosine is then computed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardloom.llm.components import connected_components
from shardloom.llm.storage import ship_package, written

# Pivots that describe a vector, at least. The more pivots there are, the less two similar vectors agree
# on the nearest ones, so each doubling from 1024 pivots on adds one.
NEAREST = 8

# Pivots per square root of the number of vectors, and their bounds. They are the only sampled rows.
PIVOT_RATE = 3
MIN_PIVOTS, MAX_PIVOTS = 32, 8192
PIVOT_COSINE = 0.7

# Vectors compared with each other at once; longer lists are worked off in blocks of this size.
BLOCK = 1024

MIN_COSINE = 0.9


def _unit(table: pa.Table | pa.RecordBatch, name: str = "embedding") -> np.ndarray:
    column = table.column(name)
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Scaling by the largest component first keeps squares of extreme values in range.
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spread(units: np.ndarray, most: float) -> np.ndarray:
    """Leaves out every vector with a cosine of ``most`` or more to one that is kept before it.

    Pivots within one group of near-duplicates would describe its members by chance differences.
    """
    kept = np.zeros_like(units)
    count = 0
    for unit in units:
        if not count or (kept[:count] @ unit).max() < most:
            kept[count] = unit
            count += 1
    return kept[:count]


def _nearest_pivots(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, the nearest first."""
    count = min(max(NEAREST, len(pivots).bit_length() - 2), len(pivots))
    likeness = units @ pivots.T
    near = np.argpartition(-likeness, count - 1, axis=1)[:, :count]
    return np.take_along_axis(near, np.argsort(-np.take_along_axis(likeness, near, 1), axis=1, kind="stable"), 1)


def _local_groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link table, the first row of its group."""
    group = np.arange(len(linked))
    while True:
        least = np.minimum(group, np.where(linked, group[None, :], len(group)).min(1, initial=len(group)))
        least = least[least]
        if (least == group).all():
            return group
        group = least


def _links_in_list(pivot: int, members: pa.Table, min_cosine: float) -> pa.Table:
    """Links between the members of one pivot's list, or between two of its blocks.

    Gives every linked member its number of links and the first member of its local group. A pair on
    several common lists is counted only on that of the smallest pivot.
    """
    units = _unit(members)
    nearest = members.column("nearest").combine_chunks().flatten().to_numpy().reshape(len(units), -1)
    ids, copies, side = (members.column(n).to_numpy() for n in ("vec_id", "copies", "side"))
    order = np.argsort(ids, kind="stable")
    units, nearest, ids, copies, side = units[order], nearest[order], ids[order], copies[order], side[order]
    known, codes = np.unique(nearest, return_inverse=True)
    listed = np.zeros((len(units), len(known)), np.float32)
    listed[np.arange(len(units))[:, None], codes.reshape(nearest.shape)] = 1
    lower = listed[:, known < pivot]
    candidate = lower @ lower.T == 0
    if len(np.unique(side)) > 1:
        candidate &= side[:, None] != side[None, :]
    np.fill_diagonal(candidate, False)
    linked = candidate & (units @ units.T >= min_cosine)
    some = linked.any(1)
    return pa.table({"vec_id": ids[some], "links": (linked @ copies)[some], "first": ids[_local_groups(linked)][some]})


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    ``n_links`` counts the other vectors found with a cosine of at least ``min_cosine``, computed in
    double precision; no pair below it is linked. ``component_id`` is the smallest ``vec_id``
    reachable over links, and ``kept`` marks the rows that are their component's smallest.

    Equal vectors are compared once and counted as often as they occur. Vectors that are null, empty
    or zero, or hold a null or non-finite component, link with nothing. Vectors of different lengths
    are never linked; each length has pivots of its own, which are chosen one length after the other.
    A null ``vec_id`` takes no part. Further columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    distinct = written(
        sound.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors"
    )
    # Per vector length, its pivots and the number of the first one.
    chosen, first = {}, 0
    for length, count in sorted(distinct.groupBy(F.size("embedding")).count().collect()):
        pivots = int(min(max(MIN_PIVOTS, PIVOT_RATE * count**0.5), MAX_PIVOTS, count))
        some = distinct.where(F.size("embedding") == length).orderBy(F.xxhash64("vec_id")).limit(pivots)
        chosen[length] = _spread(_unit(some.select("embedding").toArrow()), PIVOT_COSINE), first
        first += len(chosen[length][0])
    shared = spark.sparkContext.broadcast(chosen)

    def describe(batches):
        for batch in batches:
            lengths = pc.list_value_length(batch.column(0))
            alike = [(length, batch.filter(pc.equal(lengths, length))) for length in pc.unique(lengths).to_pylist()]
            for length, some in ((n, part.slice(at, 4096)) for n, part in alike for at in range(0, len(part), 4096)):
                pivots, first = shared.value[length]
                near = _nearest_pivots(_unit(some), pivots) + first
                lists = pa.FixedSizeListArray.from_arrays(pa.array(near.reshape(-1).astype(np.int32)), near.shape[1]).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*some.columns, lists], names=[*some.schema.names, "nearest"])

    described = written(distinct.mapInArrow(describe, "embedding array<double>, vec_id bigint, copies bigint, nearest array<int>"), "pivot-index")
    # A list of several blocks compares every block with itself and with each later one.
    lists = described.select(F.explode("nearest").alias("pivot")).groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    listed = described.withColumn("pivot", F.explode("nearest")).join(F.broadcast(lists), "pivot")
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    meetings = listed.withColumn("side", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    meetings = meetings.select(
        "pivot", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side", "vec_id", "copies", "nearest",
        F.col("embedding"),
    )

    def link(table: pa.Table) -> pa.Table:
        return _links_in_list(table.column("pivot")[0].as_py(), table, min_cosine)

    found = written(meetings.groupBy("pivot", "i", "j").applyInArrow(link, "vec_id bigint, links bigint, first bigint"), "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("first").alias("b")))
    owners = distinct.join(links, "vec_id", "left").join(groups, F.col("vec_id") == F.col("id"), "left").select(
        F.col("embedding").alias("_embedding"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
        F.coalesce("component", "vec_id").alias("_component"),
    )
    whole = rows.join(owners, (F.col("embedding") == F.col("_embedding")) & F.col("vec_id").isNotNull(), "left")
    component = F.coalesce("_component", "vec_id")
    return whole.select(
        "vec_id", F.coalesce("_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
