"""Spark session setup and the shared checkpoint directory for data that must survive executor loss."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The daily jobs generate far more than the 100 classes that Spark caches by default, and share many of them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # No session adds its own classes, so code generation does not need a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
}

_conf_lock = Lock()
_active_override_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults. The library does not require these settings."""
    builder = SparkSession.builder.appName("muster").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A single-machine session without the setting gets a temporary folder. A cluster has to name one,
    since a folder local to one machine would be lost with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="muster-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def get_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def tuned(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily set a SQL config, unless the user has already set it.

    Overrides are reference-counted across threads: the first to enter sets the config, and the last to exit unsets it.
    """
    with _conf_lock:
        is_managed = (spark, key) in _active_override_counts or spark.conf.get(
            key, None
        ) is None
        if is_managed:
            if (spark, key) not in _active_override_counts:
                spark.conf.set(key, str(value))
            _active_override_counts[spark, key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _conf_lock:
                _active_override_counts[spark, key] -= 1
                if not _active_override_counts[spark, key]:
                    del _active_override_counts[spark, key]
                    spark.conf.unset(key)
