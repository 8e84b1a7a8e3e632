"""Session construction and the shared working folder.

Jobs that persist tables or cut lineage need a folder every executor can
reach. That folder is the cluster's ``spark.checkpoint.dir``, which a session
takes when it starts; it is never chosen here.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "requestmart",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the pipeline relies on.

    UTC session zone (instants render the same everywhere), adaptive query
    execution with skew handling, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, scratch copies and job tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; start the session with a folder shared by all executors"
        )
    return configured.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/requestmart-runs/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def small_scans(spark: SparkSession, limit_bytes: int = 32 * 1024 * 1024) -> Iterator[None]:
    """Let each task read less of a stored table, for steps that sort whole rows as they are read.

    Stored requests take some twenty times as much memory as space; sorting a scan of the usual size would spill.
    """
    usual = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    with _setting(spark, "spark.sql.files.maxPartitionBytes", str(min(limit_bytes, usual))):
        yield


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Keep generated code in methods short enough for Java to compile, for steps that parse many columns.

    Java only interprets methods of over 8,000 bytes, and one that types all columns of a request is longer.
    """
    with _setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000"):
        yield


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop each query's shuffle files when the query ends, not when its plan is forgotten.

    For jobs whose steps store what the next ones read; together, their
    shuffles would take several times the disk of the largest one.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
