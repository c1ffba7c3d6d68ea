"""What operators share with their executors: stored tables that cut lineage, and this package."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import shardloom

from shardloom.session import checkpoint_root


def shared_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the folder that the driver and all executors share."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet and returns the stored rows.

    Later steps read the files, so a lost executor costs only its own tasks, and a value that was
    computed once (such as a partition number) never changes between uses.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the Python workers, once per Spark application.

    Workers import it as a module, so what a module keeps (such as encoded words) serves all tasks
    of a worker.
    """
    sc = spark.sparkContext
    if getattr(sc, "_shardloom_shipped", False):
        return
    root = Path(shardloom.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="shardloom-package-"), "shardloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for path in sorted(root.rglob("*.py")):
            out.write(path, path.relative_to(root.parent))
    sc.addPyFile(archive)
    sc._shardloom_shipped = True
