"""Session-level helpers: where durable intermediate and output tables go.

Jobs that write tables, exports or streaming checkpoints need a folder every
executor can reach.  The cluster names that folder in ``spark.checkpoint.dir``;
it is read from the session.  Only a local-mode session without the setting
(a laptop, a unit test) gets a fresh private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "sensorstats.output.dir"
_FILE_PARTS_CONF = "spark.sql.files.minPartitionNum"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="sensorstats-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder for written tables and exports: ``sensorstats.output.dir`` or the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/sensorstats-output"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path for one run of a job named ``name``."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, table: str) -> str:
    """Location of a Parquet table stored as ``<data_dir>/<table>.parquet``."""
    return os.path.join(data_dir, f"{table}.parquet")


@contextmanager
def file_parts(spark: SparkSession, least: int) -> Iterator[None]:
    """Let jobs that start inside read their files in at least ``least`` parts, as far as the files can be split."""
    before = spark.conf.get(_FILE_PARTS_CONF, None)
    spark.conf.set(_FILE_PARTS_CONF, str(max(least, int(before or 1))))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FILE_PARTS_CONF)
        else:
            spark.conf.set(_FILE_PARTS_CONF, before)
