"""Session set-up shared by every job: the tar data source and scratch space."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("shardloom")

_lock = threading.Lock()


def prepare(spark: SparkSession) -> SparkSession:
    """Registers the ``webdataset`` data source in this session and ships the package to its workers.

    The image functions register themselves when they are first used (``functions/codec.py``).
    """
    from shardloom.sources.webdataset import register_data_source

    _ship_package_by_value()
    register_data_source(spark)
    return spark


def _ship_package_by_value() -> None:
    """Pickles this package's functions and classes by value, so Python workers on a cluster run
    them without the package installed on every node."""
    from pyspark import cloudpickle

    import shardloom

    cloudpickle.register_pickle_by_value(shardloom)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a fresh local folder as its checkpoint directory; a cluster
    session without one is an error, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        current = sc._jsc.sc().getCheckpointDir()
        if not current.isDefined():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    with _lock:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            return current.get().rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is unset: set it to a folder every executor shares (HDFS, S3, ...)"
            )
        local = tempfile.mkdtemp(prefix="shardloom-checkpoints-")
        sc.setCheckpointDir(local)
        log.warning("spark.checkpoint.dir is unset; using the local folder %s for this local session", local)
        return sc._jsc.sc().getCheckpointDir().get().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one job's output."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    from shardloom.sources.fs import make_dirs

    make_dirs(path)
    return path


def default_parallelism(spark: SparkSession) -> int:
    return max(1, int(spark.sparkContext.defaultParallelism))
