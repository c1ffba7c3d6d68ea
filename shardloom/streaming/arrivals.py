"""Structured Streaming jobs over manifest rows as they arrive.

Label counts are a stateful streaming aggregation whose state lives in the query's checkpoint; its
update-mode output, the fetch counts of each batch and the shard builds go through ``foreachBatch``, where a batch's output is
written to a staging folder and renamed to ``batch-<id>`` in one step, and a batch whose folder
already exists is skipped. With the checkpoint this makes every job exactly-once across stops and
restarts: a replayed batch never writes twice and no batch is lost. Side outputs use Spark's
exactly-once Parquet file sink. Final results are batch queries over the published output.
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardloom.config import BuildConfig
from shardloom.plans.build import build_dataset, read_samples
from shardloom.sources import fs

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 86_400_000_000


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, independent of the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def batch_folder(root: str, batch_id: int) -> str:
    return fs.join(root, f"batch-{batch_id:09d}")


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> None:
    """Publishes one batch's rows as ``root/batch-<id>`` exactly once."""
    target = batch_folder(root, batch_id)
    if fs.exists(target):
        return
    staging = fs.join(root, "_staging", f"{batch_id:09d}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(staging)
    fs.move(staging, target)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    if not fs.exists(root) or not any(not rel.startswith("_") for rel, _ in fs.list_files(root)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(fs.join(root, "batch-*"))


def _run(stream: DataFrame, checkpoint: str, handle, available_now: bool):
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query
    return query.start()


def _latest(partials: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The last emitted value of every key: update-mode output holds a row per key and batch in
    which the key changed, and the highest batch id carries the running total."""
    return partials.groupBy(*keys).agg(*[F.max_by(v, "batch_id").cast("bigint").alias(v) for v in values])


def _updates_sink(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), root, batch_id)

    return handle


LABEL_COUNT_SCHEMA = "day date, label_index bigint, on_time bigint, late bigint, batch_id bigint"
LATE_ROW_SCHEMA = (
    "image_id string, label string, path string, label_index bigint, labelled_at timestamp, added_at timestamp"
)


def stream_label_arrivals(stream: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True) -> list:
    """Running counts per UTC labelling day and label_index of rows that arrived within a day of
    being labelled (on time) and rows that arrived later, plus a side output of the late rows.

    The counts are a stateful streaming aggregation (state in the checkpoint, no watermark, so a
    late row always updates its day, however late it arrives), emitted in update mode; the late
    rows go to a Parquet file sink. Returns both running queries.
    """
    is_late = F.unix_micros("added_at") - F.unix_micros("labelled_at") > F.lit(DAY_MICROS)
    flagged = stream.withColumn("_late", is_late)
    counts = flagged.groupBy(utc_day(F.col("labelled_at")).alias("day"), "label_index").agg(
        F.sum(F.when(~F.col("_late"), 1).otherwise(0)).cast("bigint").alias("on_time"),
        F.sum(F.when(F.col("_late"), 1).otherwise(0)).cast("bigint").alias("late"),
    )
    counting = counts.writeStream.outputMode("update").foreachBatch(_updates_sink(fs.join(output_dir, "counts")))
    counting = counting.option("checkpointLocation", fs.join(checkpoint, "counts"))
    late = flagged.where(F.col("_late")).select("image_id", "label", "path", "label_index", "labelled_at", "added_at")
    side = (
        late.writeStream.format("parquet")
        .option("path", fs.join(output_dir, "late"))
        .option("checkpointLocation", fs.join(checkpoint, "late"))
    )
    if available_now:
        counting, side = counting.trigger(availableNow=True), side.trigger(availableNow=True)
    return [counting.start(), side.start()]


def label_arrival_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    partials = read_batches(spark, fs.join(output_dir, "counts"), LABEL_COUNT_SCHEMA)
    return _latest(partials, ["day", "label_index"], ["on_time", "late"])


def late_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    path = fs.join(output_dir, "late")
    if not fs.exists(path):
        return spark.createDataFrame([], LATE_ROW_SCHEMA)
    return spark.read.schema(LATE_ROW_SCHEMA).parquet(path)


FETCH_COUNT_SCHEMA = "window_start timestamp, rows bigint, fetchable bigint, batch_id bigint"


def stream_fetch_monitor(
    stream: DataFrame, files: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True
) -> list:
    """Running counts per UTC hour of arrival (added_at) of rows that name a stored file and rows
    that name none. Every batch adds its own counts, so no row is dropped for lateness. The rows are
    counted per path and hour before they meet the stored paths, so neither a path on most rows nor
    rows without one burden a single task. Returns the running query."""
    stored = files.select("path", F.lit(True).alias("_stored"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        named = batch.groupBy("path", hour_start(F.col("added_at")).alias("window_start")).agg(F.count(F.lit(1)).alias("rows"))
        counts = named.join(stored, "path", "left").groupBy("window_start").agg(
            F.sum("rows").alias("rows"),
            F.sum(F.when(F.col("_stored"), F.col("rows")).otherwise(0)).alias("fetchable"),
        )
        write_batch_once(counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")), output_dir, batch_id)

    return [_run(stream.select("path", "added_at"), checkpoint, handle, available_now)]


def fetch_monitor_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    partials = read_batches(spark, output_dir, FETCH_COUNT_SCHEMA)
    totals = partials.groupBy("window_start").agg(F.sum("rows").alias("rows"), F.sum("fetchable").alias("fetchable"))
    return totals.withColumn(
        "missing", (F.col("rows") - F.col("fetchable")).cast("bigint")
    )


# The folder with the completion file of every batch of archives.
BATCH_MARKERS = "_batches"


def stream_build_shards(
    stream: DataFrame, files: DataFrame, config: BuildConfig, checkpoint: str, available_now: bool = True
):
    """Builds each batch of arriving manifest rows into new closed archives below the output
    folder's split folders, named ``batch-<id>-SSSSS-of-NNNNN``; a batch's completion file is
    written last and a batch that already has one is skipped."""
    config.validate()

    def handle(batch: DataFrame, batch_id: int) -> None:
        marker = f"{BATCH_MARKERS}/batch-{batch_id:09d}.json"
        if fs.exists(fs.join(config.output_dir, marker)):
            return
        build_dataset(
            batch,
            files,
            dataclasses.replace(config, overwrite=True),
            scope=f"batch-{batch_id:09d}",
            prefix=f"batch-{batch_id:09d}",
            marker=marker,
        )

    return [_run(stream, checkpoint, handle, available_now)]


def streamed_samples(spark: SparkSession, output_dir: str) -> DataFrame:
    """The samples of all completed batches. Their completion files say where large archives can be cut for
    reading, so that no task has to read a whole one."""
    return read_samples(spark, output_dir, marker=BATCH_MARKERS)
