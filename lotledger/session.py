"""Spark session setup, shared scratch storage and concurrent execution of Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

HOT_GROUP_ROWS = "spark.lotledger.hotGroupRows"
BROADCAST_ROWS = "spark.lotledger.broadcastRows"
KEY_BUCKETS = "spark.lotledger.keyBuckets"
BATCH_BYTES = "spark.lotledger.batchBytes"
PARSE_TASKS = "spark.lotledger.parseTasks"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The tables are highly compressed, so their on-disk size would trigger oversized broadcasts.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Request ids are never evicted from streaming state, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One report needs more generated classes than the default 100, and every batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs load no custom JVM code, so generated classes can share one class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SCOPED_SCRATCH_FOLDERS: ContextVar[list[str]] = ContextVar("scratch folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("lotledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_hot_group_rows(spark: SparkSession) -> int:
    """Return the skew threshold: the maximum rows of one group assigned to a single task."""
    return int(spark.conf.get(HOT_GROUP_ROWS, "100000"))


def get_broadcast_rows(spark: SparkSession) -> int:
    """Return the broadcast threshold for a key bitmap, in 64-bit words."""
    return int(spark.conf.get(BROADCAST_ROWS, "500000"))


def get_key_buckets(spark: SparkSession) -> int:
    """Return the number of buckets for a new keyed table."""
    return int(spark.conf.get(KEY_BUCKETS, "8"))


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the on-disk byte limit per micro-batch; a single larger file may exceed it."""
    return int(spark.conf.get(BATCH_BYTES, str(1 << 30)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB, unless the session already configures a limit.

    Each batch is copied several times off-heap, so Spark's default of 10,000 rows uses too much
    memory for full texts or pages. The setting is not restored, since evaluation is lazy.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, str(4 << 20))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors, from ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lotledger-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder for a temporary table of the current job."""
    folder = f"{get_shared_folder(spark)}/staged-{uuid.uuid4().hex}"
    _SCOPED_SCRATCH_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created within this context."""
    token = _SCOPED_SCRATCH_FOLDERS.set(created_folders := [])
    try:
        yield
    finally:
        _SCOPED_SCRATCH_FOLDERS.reset(token)
        for folder in created_folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a scratch folder and read it back, optionally in another session.

    Unlike a checkpoint, the table supports column pruning and gives Spark size statistics for
    choosing between a broadcast join and a shuffle join.
    """
    folder = new_scratch_folder(df.sparkSession)
    df.write.parquet(folder)
    return (target_session or df.sparkSession).read.schema(df.schema).parquet(folder)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Like ``materialize``, but delete the scratch tables created by ``build`` afterwards."""
    folder = new_scratch_folder(spark)
    with scratch_scope(spark):
        df = build()
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that short ones do not leave executors idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
