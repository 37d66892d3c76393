"""Restartable batch load of the session export into the clean table, by session date.

Committed dates are recorded in a small commit log next to the table.  A run
skips committed dates, (re)writes the pending ones with dynamic partition
overwrite (a date whose write was interrupted is simply replaced), and only
then records them as committed.  Pending dates are written several at a
time, so a run is a handful of Spark jobs, not one per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INVALID_DATE = "invalid"


def _batch_key(col: str = "session_date"):
    """Batch name per row: ``d`` plus the ISO date (kept text when read back), or ``invalid``."""
    return F.coalesce(F.concat(F.lit("d"), F.date_format(col, "yyyy-MM-dd")), F.lit(INVALID_DATE))


def committed_batches(spark: SparkSession, log_path: str) -> DataFrame | None:
    """The commit log, or None before the first commit."""
    return spark.read.parquet(log_path) if _exists(spark, log_path) else None


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def resume_load(clean: DataFrame, table_path: str, dates_per_job: int = 128,
                max_jobs: int | None = None) -> DataFrame:
    """Load ``clean`` into ``table_path`` partitioned by batch (session date, invalid dates together).

    ``max_jobs`` stops after that many write jobs (a controlled stop, as an
    interruption would); calling again continues where the last run stopped.
    Returns the commit log: one row per committed batch with its row count.
    """
    spark = clean.sparkSession
    log_path = table_path.rstrip("/") + "_commits"
    keyed = clean.withColumn("load_batch", _batch_key())
    all_batches = sorted(r[0] for r in keyed.select("load_batch").distinct().collect())
    done = committed_batches(spark, log_path)
    done_keys = set() if done is None else {r[0] for r in done.select("load_batch").collect()}
    pending = [b for b in all_batches if b not in done_keys]
    jobs = 0
    for start in range(0, len(pending), dates_per_job):
        if max_jobs is not None and jobs >= max_jobs:
            break
        chunk = pending[start:start + dates_per_job]
        part = keyed.filter(F.col("load_batch").isin(chunk))
        (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("load_batch").parquet(table_path))
        counts = spark.read.parquet(table_path).filter(F.col("load_batch").isin(chunk)) \
            .groupBy("load_batch").agg(F.count(F.lit(1)).alias("rows_written"))
        counts.write.mode("append").parquet(log_path)
        jobs += 1
    return spark.read.parquet(log_path) if _exists(spark, log_path) else \
        spark.createDataFrame([], "load_batch string, rows_written bigint")
