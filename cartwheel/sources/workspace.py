"""Working directories that are shared by all executors and survive executor loss."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cartwheel.sources.files import Files, join_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_LOCAL_DIR_SETTING = "spark.cartwheel.localFolder"
_LOG = logging.getLogger("cartwheel")
_STEPS: ContextVar[list[str]] = ContextVar("steps")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    if not spark.conf.get(_LOCAL_DIR_SETTING, None):
        spark.conf.set(_LOCAL_DIR_SETTING, tempfile.mkdtemp(prefix="cartwheel-"))
    return spark.conf.get(_LOCAL_DIR_SETTING)


def allocate_work_dir(
    spark: SparkSession, purpose: str, *, announce: bool = False
) -> str:
    """Return a unique path under the checkpoint directory. Set ``announce`` to log a path that will hold results."""
    work_dir = join_path(
        get_checkpoint_dir(spark), "cartwheel", f"{purpose}-{uuid4().hex}"
    )
    if announce:
        _LOG.warning("no folder was given for the %s; using %s", purpose, work_dir)
    return work_dir


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list tracking the directories :func:`materialize` creates in this context, and delete them on exit."""
    work_dirs: list[str] = []
    token = _STEPS.set(work_dirs)
    try:
        yield work_dirs
    finally:
        _STEPS.reset(token)
        files = Files(spark, get_checkpoint_dir(spark))
        for work_dir in work_dirs:
            files.delete(work_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet under the checkpoint directory and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike an RDD checkpoint, the
    written table supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    work_dir = allocate_work_dir(spark, "step")
    _STEPS.get([]).append(work_dir)
    rows.write.parquet(work_dir)
    return spark.read.schema(rows.schema).parquet(work_dir)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also collect aggregate metrics during the write."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get
