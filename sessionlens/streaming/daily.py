"""Structured Streaming jobs over the session export.

The export is read as an append-only file stream.  Each micro-batch is
cleaned and written idempotently with ``foreachBatch``: rows go to a table
partitioned by batch id with dynamic partition overwrite, so a replayed
batch after a restart replaces exactly its own files and is never counted
twice.  Daily tables (partitioned by month) are then recomputed only for the
months the batch touched (late rows update their own day), again by dynamic
overwrite.  A run takes all files that are new when it starts as one batch, so
it recomputes a month once, however many files hold rows of that month.
Progress lives in the checkpoint folder, so a restart neither skips nor
repeats input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.sources.tables import RAW_SESSIONS, spread_row_groups


def session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export as a stream; every file is read once."""
    return (spark.readStream.schema(RAW_SESSIONS)
            # A stream takes a plain path for a folder; as a pattern it may be a single file as well.
            .parquet(f"{data_dir.rstrip('/')}/web_sessions.parque[t]"))


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))


def _months_of(df: DataFrame) -> list:
    """Distinct months of a micro-batch (a calendar's worth at most)."""
    return [r[0] for r in df.select("_month").distinct().collect()]


def _month_filter(months: list):
    known = [m for m in months if m is not None]
    cond = F.col("_month").isin(known) if known else F.lit(False)
    if any(m is None for m in months):
        cond = cond | F.col("_month").isNull()
    return cond


def run_daily_stream(spark: SparkSession, data_dir: str, out_path: str,
                     to_rows: Callable[[DataFrame], DataFrame],
                     to_daily: Callable[[DataFrame], DataFrame] | None,
                     quarantine: Callable[[DataFrame], DataFrame] | None = None,
                     parse: Callable[[DataFrame], DataFrame] | None = None, columns: Iterable[str] = tuple(RAW_SESSIONS.names)) -> None:
    """Stream the export through ``to_rows`` into ``out_path/rows``; keep ``out_path/daily`` current.

    Only ``columns`` are read: a micro-batch is a finished read, so what ``to_rows`` leaves out later would have been read
    already.  What ``parse`` makes of a batch is kept on disk for both ``to_rows`` and ``quarantine``.
    """
    rows_path, daily_path = f"{out_path}/rows", f"{out_path}/daily"

    def handle(batch: DataFrame, batch_id: int) -> None:
        cores = spark.sparkContext.defaultParallelism
        if batch.rdd.getNumPartitions() < cores:
            batch = batch.repartition(cores)
        else:
            batch = spread_row_groups(batch)
        if parse is not None:
            batch = parse(batch).persist(StorageLevel.DISK_ONLY)
        rows = to_rows(batch).withColumn("batch_id", F.lit(batch_id)) \
            .withColumn("_month", F.date_format("session_date", "yyyy-MM"))
        _overwrite_partitions(rows, rows_path, ["batch_id"])
        if quarantine is not None:
            bad = quarantine(batch).withColumn("batch_id", F.lit(batch_id))
            _overwrite_partitions(bad, f"{out_path}/quarantine", ["batch_id"])
        if parse is not None:
            batch.unpersist()
        if to_daily is None:
            return
        months = _months_of(spark.read.parquet(rows_path).filter(F.col("batch_id") == batch_id))
        if not months:
            return
        touched = spark.read.parquet(rows_path).filter(_month_filter(months))
        daily = to_daily(touched).withColumn("_month", F.date_format("session_date", "yyyy-MM"))
        _overwrite_partitions(daily, daily_path, ["_month"])

    query = (session_stream(spark, data_dir).select(*columns).writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", f"{out_path}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
