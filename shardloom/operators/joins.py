"""Joins that stay balanced when one key, or no key at all, stands on a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one key that a single task should join; a key with more is spread over several groups.
HOT_KEY_ROWS = 200_000

# Only this many of the most frequent keys are spread. Any further key holds at most one in this many
# of the rows, which is an ordinary task's share.
HOT_KEYS = 10_000

# Rows without a key match nothing, so they may lie anywhere; they are spread over this many groups.
NULL_KEY_GROUPS = 4096


def hot_keys(df: DataFrame, key: str, most: int | None = None) -> dict[str, int]:
    """The most frequent keys with more than ``most`` rows (by default ``HOT_KEY_ROWS``), and the groups each one needs."""
    most = HOT_KEY_ROWS if most is None else most
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.where(F.col("_n") > most).orderBy(F.desc("_n")).limit(HOT_KEYS).collect()
    return {r[0]: -(-r[1] // most) for r in top}


def salted_join(left: DataFrame, right: DataFrame, key: str, how: str, salt_of: Column, hot: dict[str, int]) -> DataFrame:
    """Equi-join on ``key`` where the right side has one row per key.

    Left rows of a hot key are spread over its groups by ``salt_of``, and the right row of that key is
    repeated once per group, so many tasks join the hot key's rows. Left rows without a key are spread
    as well.
    """
    group = F.lit(0)
    groups = F.when(F.col(key).isNull(), F.array(F.lit(-1))).otherwise(F.array(F.lit(0)))
    if hot:
        table = F.broadcast(left.sparkSession.createDataFrame(list(hot.items()), f"`{key}` {left.schema[key].dataType.simpleString()}, _groups int"))
        left, right = left.join(table, key, "left"), right.join(table, key, "left")
        group = F.coalesce(F.pmod(salt_of, F.col("_groups")), F.lit(0))
        groups = F.sequence(F.lit(0), F.coalesce(F.col("_groups"), F.lit(1)) - 1)
    group = F.when(F.col(key).isNull(), F.pmod(salt_of, F.lit(NULL_KEY_GROUPS))).otherwise(group)
    left = left.withColumn("_salt", group.cast("int"))
    right = right.withColumn("_salt", F.explode(groups) if hot else groups[0])
    return left.join(right, [key, "_salt"], how).drop("_salt", "_groups")
