"""Spark session setup and helpers for materializing intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from changeflow import storage

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single view micro-batch can generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each column's Python call site increases plan construction time by 50%.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writes a DataFrame to the checkpoint directory and returns the materialized result.
Materializer = Callable[[DataFrame], DataFrame]


def build_session(
    app_name: str = "changeflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the project defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a single-process session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="changeflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def _materialize(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, letting Spark free unneeded shuffle files."""
    spark = frame.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(frame.schema).parquet(path)


def materialized(frame: DataFrame, purpose: str) -> DataFrame:
    """Eagerly materialize ``frame`` in the checkpoint directory for the rest of the run.

    This truncates lineage and survives executor loss. Unlike a checkpoint, it also gives the
    planner accurate size statistics for choosing between a broadcast and a shuffle join.
    """
    spark = frame.sparkSession
    return _materialize(
        frame, storage.new_temp_path(spark, get_checkpoint_dir(spark), purpose)
    )


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialized` whose tables are deleted on context exit."""
    with storage.short_lived_folder(
        spark, get_checkpoint_dir(spark), purpose
    ) as temp_dir:
        yield lambda frame: _materialize(frame, f"{temp_dir}/{uuid.uuid4().hex}")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for reuse within a batch, preserving lineage so it can be recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
