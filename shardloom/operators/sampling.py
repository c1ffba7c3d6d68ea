"""Seeded order, sampling, splitting and sample keys over manifest records.

Everything derives from the rows' own values (see ``shardloom.functions.hashing``), so results
are the same on every run, after task retries, and under any input partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardloom.config import DEFAULT_SEED
from shardloom.functions.hashing import seeded_md5, seeded_u32, seeded_unit, uuid_form
from shardloom.functions.records import record_json

# The copies of one row are written out in runs of this many, so that no array grows with their number.
COPY_RUN = 100_000

# A distributed top-k keeps n rows in every task and merges them in one task, so it is used only
# while n times the number of partitions stays below this many rows; larger limits first find an
# exact hash threshold from a prefix histogram and move only the rows of one bucket.
TOP_K_LIMIT = 2_000_000

_HIST_DIGITS = 4
ORDER_BUCKETS = 16**_HIST_DIGITS


def number_copies(df: DataFrame, key: Column | None = None, name: str = "occurrence") -> DataFrame:
    """Adds ``name``: 1..k over the k rows sharing ``key`` (by default, all columns).

    Equal rows are counted in one aggregation and written out again with their numbers, so a row
    repeated millions of times is a single counted row on the way, and neither the order nor the
    partitioning of ``df`` matters. Different rows with the same key take consecutive ranges.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    if key is None:
        before = F.lit(0).cast("bigint")
    else:
        earlier = Window.partitionBy("_key").orderBy(F.sha2(F.to_json(F.struct(*df.columns)), 256))
        counted = counted.withColumn("_key", key)
        before = F.coalesce(F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"), F.lit(COPY_RUN).cast("bigint")))
    runs = counted.withColumn("_before", before).withColumn("_first", first)
    last = F.least(F.col("_n"), F.col("_first") + (COPY_RUN - 1))
    copies = runs.withColumn("_copy", F.explode(F.sequence("_first", last)))
    return copies.select(*df.columns, (F.col("_before") + F.col("_copy")).alias(name))


def assign_sample_keys(
    records: DataFrame, seed: int = DEFAULT_SEED, scope: str = "", record: Column | None = None
) -> DataFrame:
    """Adds ``row_id``, ``sample_key`` (UUID form) and ``order_hash`` to each row.

    ``row_id`` is the row's record (by default the JSON of label, path and label_index) plus its
    copy number, so rows identical in every field still get distinct keys; keys depend only on the
    seed and the rows' values. A non-empty ``scope`` (such as a stream batch) keeps keys of
    separately keyed inputs apart.
    """
    whole = record is None and set(records.columns) <= {"label", "path", "label_index"}
    record = record if record is not None else record_json()
    numbered = number_copies(records, None if whole else record, "_copy")
    row_id = F.concat(F.lit(scope), record, F.lit("#"), F.col("_copy").cast("string"))
    return (
        numbered.withColumn("row_id", row_id)
        .withColumn("sample_key", uuid_form(seeded_md5("key", F.col("row_id"), seed)))
        .withColumn("order_hash", seeded_md5("order", F.col("row_id"), seed))
        .drop("_copy")
    )


def split_of(key: Column, test: float, valid: float, seed: int = DEFAULT_SEED) -> Column:
    """'test' when u < test, 'valid' when u < test + valid, else 'train'; u from the key's hash."""
    u = seeded_unit("split", key, seed)
    return (
        F.when(key.isNull(), F.lit(None).cast("string"))
        .when(u < F.lit(test), F.lit("test"))
        .when(u < F.lit(test + valid), F.lit("valid"))
        .otherwise(F.lit("train"))
    )


def validate_proportions(test: float, valid: float) -> None:
    if not (0.0 <= test <= 1.0 and 0.0 <= valid <= 1.0):
        raise ValueError(f"proportions must lie in [0, 1], got test={test}, valid={valid}")
    if test + valid > 1.0:
        raise ValueError(f"test + valid must not exceed 1, got {test + valid}")


def split_dataset(
    records: DataFrame, test: float = 0.1, valid: float = 0.1, key: str = "path", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Adds ``split`` from a seeded hash of ``key``; rows with equal keys share a split."""
    validate_proportions(test, valid)
    return records.withColumn("split", split_of(F.col(key), test, valid, seed))


def order_bucket(order: str) -> Column:
    """One of 65 536 equal ranges of a hexadecimal hash."""
    return F.conv(F.substring(F.col(order), 1, _HIST_DIGITS), 16, 10).cast("int")


def shuffle_rows(keyed: DataFrame, order: str = "order_hash") -> DataFrame:
    """Adds ``position`` 1..n in the order of ``order``, a hexadecimal hash.

    Rows fall into 65 536 buckets by the hash's leading digits. Each bucket is ordered on its own and
    starts where the counts of the buckets before it end, so no step needs a single task, and a row's
    position follows from the values alone.
    """
    sizes = keyed.groupBy(order_bucket(order).alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(order))
    return (
        keyed.withColumn("_bucket", order_bucket(order))
        .withColumn("_within", within)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn("position", (F.col("_offset") + F.col("_within")).cast("bigint"))
        .drop("_bucket", "_within", "_offset")
    )


def random_limit(keyed: DataFrame, n: int, order: str = "order_hash") -> DataFrame:
    """Keeps the n rows with the smallest order hashes: a seeded uniform sample without
    replacement. ``n <= 0`` keeps every row."""
    if n <= 0:
        return keyed
    parts = max(1, int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if n * parts <= TOP_K_LIMIT:
        return keyed.orderBy(order).limit(n)
    prefix = order_bucket(order)
    counts = sorted(
        (r["_b"], r["_n"]) for r in keyed.groupBy(prefix.alias("_b")).agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    taken = 0
    for bucket, count in counts:
        if taken + count >= n:
            below = keyed.where(prefix < F.lit(bucket))
            edge = keyed.where(prefix == F.lit(bucket)).orderBy(order).limit(n - taken)
            return below.unionByName(edge)
        taken += count
    return keyed


def shard_of(sample_key: Column, shards: Column, seed: int = DEFAULT_SEED) -> Column:
    """The shard a sample goes to: a seeded hash of its key modulo the split's shard count."""
    return F.pmod(seeded_u32("shard", sample_key, seed), shards).cast("int")
