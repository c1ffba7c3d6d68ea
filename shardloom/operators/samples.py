"""WebDataset samples: the member map of each row and routing rows to shards."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardloom.functions.records import record_json
from shardloom.operators.sampling import ORDER_BUCKETS, order_bucket
from shardloom.session import default_parallelism

# A tar file is made of blocks; two empty ones end it, and the whole is filled up to full records.
TAR_BLOCK = 512
TAR_RECORD = 10_240

# Bytes of samples that one task writes, and the most archives that it writes at the same time.
TASK_BYTES = 128 << 20
ARCHIVES_PER_TASK = 200


def sample_members(image: Column, record: Column | None = None) -> Column:
    """map<string, binary> {'image': image bytes, 'record': UTF-8 record JSON}."""
    record = record if record is not None else record_json()
    return F.create_map(F.lit("image"), image, F.lit("record"), F.encode(record, "UTF-8"))


def to_samples(fetched: DataFrame, content: str = "content") -> DataFrame:
    """Adds ``members`` for rows whose file was fetched; rows with an error are dropped."""
    return fetched.where(F.col("error_code").isNull()).withColumn("members", sample_members(F.col(content)))


def route_to_shards(
    samples: DataFrame, shard_counts: dict[str, int], order: str = "order_hash", sizes: DataFrame | None = None
) -> DataFrame:
    """One partition per (split, shard), shards of all splits numbered consecutively, each in
    ``order``. Only the samples (already resized) are shuffled.

    With ``sizes`` (split, shard, size; summed per archive) no partition grows with an archive: one of more
    than ``TASK_BYTES`` is cut into slices by ranges of the hash ``order``, numbered by ``slice``, and many
    small ones share a partition. The archives' bytes stay the same.
    """
    if sizes is not None:
        return _route_by_size(samples, sizes, order)
    ends = list(accumulate(shard_counts.values(), initial=0))
    total = max(1, ends[-1])
    first = F.create_map(*[F.lit(v) for pair in zip(shard_counts, ends) for v in pair])
    routed = samples.withColumn("_gid", (F.col("shard") + first[F.coalesce(F.col("split"), F.lit(""))]).cast("int"))
    return routed.repartitionById(total, F.col("_gid")).sortWithinPartitions("_gid", order).drop("_gid")


def _route_by_size(samples: DataFrame, sizes: DataFrame, order: str) -> DataFrame:
    split = F.coalesce("split", F.lit(""))
    totals = sizes.groupBy(split.alias("_split"), F.col("shard").alias("_shard")).agg(F.sum("size").cast("bigint")).collect()
    # Small data still keeps every task slot busy.
    even = sum(row[2] for row in totals) / (4 * default_parallelism(samples.sparkSession))
    placed, task, held, archives = [], 0, 0, 0
    for name, shard, size in sorted(totals):
        slices = max(1, -(-size // TASK_BYTES))
        if archives and (held + size > min(TASK_BYTES, even) or archives == ARCHIVES_PER_TASK):
            task, held, archives = task + 1, 0, 0
        placed.append((name, shard, task, slices))
        held, archives = held + size, archives + 1
        if slices > 1:
            task, held, archives = task + slices, 0, 0
    tasks = F.broadcast(samples.sparkSession.createDataFrame(placed, "_split string, _shard int, _first int, _slices int"))
    joined = samples.join(tasks, (split == F.col("_split")) & (F.col("shard") == F.col("_shard")), "left")
    part = F.when(F.col("_slices") > 1, F.floor(order_bucket(order) * F.col("_slices") / ORDER_BUCKETS).cast("int"))
    routed = joined.withColumn("slice", part).withColumn("_task", F.coalesce(F.col("_first") + F.coalesce("slice", F.lit(0)), F.lit(0)))
    ordered = routed.repartitionById(task + 1, F.col("_task")).sortWithinPartitions("_task", "split", "shard", order)
    return ordered.drop("_split", "_shard", "_first", "_slices", "_task")


def stored_size(members: list[Column]) -> Column:
    """Bytes that members of the given lengths take in an archive: a header block each, and full blocks of data."""
    return sum((TAR_BLOCK + F.ceil(length / TAR_BLOCK) * TAR_BLOCK for length in members), F.lit(0)).cast("bigint")


def cut_by_size(samples: DataFrame, target_bytes: int, order: str = "order_hash", size: str = "size") -> DataFrame:
    """Adds ``shard``: each split, in the order of the hash ``order``, is cut into archives of about ``target_bytes``.

    An archive misses the target by at most the size of one sample and of one tar record; only a split's
    last archive may be shorter. ``size`` is a sample's size within the archive. Sizes are added up in
    buckets of the hash, so no step needs a single task and the cut follows from the samples alone.
    """
    usable = max(target_bytes - 2 * TAR_BLOCK - TAR_RECORD // 2, 1)
    bucketed = samples.withColumn("_bucket", order_bucket(order))
    totals = bucketed.groupBy("split", "_bucket").agg(F.sum(size).alias("_sum"))
    earlier = Window.partitionBy("split").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("split", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("split", "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    placed = bucketed.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0))).join(F.broadcast(offsets), ["split", "_bucket"])
    start = F.col("_offset") + F.col("_within")
    return placed.withColumn("shard", F.floor(start / usable).cast("int")).drop("_bucket", "_within", "_offset")
