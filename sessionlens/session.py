"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "sessionlens",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes (UTC, AQE on)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir``.  Only when
    nothing is configured (local runs and tests) a fresh local folder is made and
    registered as the checkpoint folder; on a cluster that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    local = tempfile.mkdtemp(prefix="sessionlens-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the work folder for one run's output."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def small_table(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A few ``rows`` as a table that is part of every plan that reads it.

    ``createDataFrame`` on a list gives an RDD of pickled rows: each job that reads it starts Python workers on all cores,
    which takes seconds on machines that have none yet.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)
    columns = [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(arrow)]
    return spark.createDataFrame(pa.Table.from_arrays(columns, schema=arrow), schema)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for intermediates that several later steps read (a per-visitor
    profile, a score table): they are computed once, survive executor loss,
    and later plans start from the written files instead of the raw export.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def packed(df, rows_per_task: int = 100_000):
    """Compute ``df`` once and cache it in as few partitions as its rows need.

    For tables that hundreds of short jobs read, such as a likelihood search: each job then starts a task for every
    ``rows_per_task`` rows, not one for every shuffle partition.
    """
    kept = materialize(df)
    return kept.coalesce(max(1, math.ceil(kept.count() / rows_per_task))).cache()


def side_by_side(spark: SparkSession, jobs: list[Callable], at_once: int = 5) -> list:
    """Results of independent ``jobs``, ``at_once`` of them running at a time so that short Spark jobs fill all cores."""
    if not jobs:
        return []
    with ThreadPool(min(at_once, len(jobs))) as pool:
        return pool.map(lambda job: job(), [inheritable_thread_target(spark)(job) for job in jobs], chunksize=1)
