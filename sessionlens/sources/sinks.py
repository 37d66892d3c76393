"""Writing result tables: Parquet stages partitioned by month, CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.funnel import csv_ready


def write_partitioned_by_month(df: DataFrame, path: str, date_col: str = "session_date",
                               mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet under ``path`` partitioned by the ``yyyy-MM`` of ``date_col``.

    Rows are shuffled by month, and Spark splits large months and joins small
    ones by size: a month has few, large files and no task owns a month of
    terabytes.  A null date lands in the default (null) partition.
    """
    month = F.date_format(F.col(date_col), "yyyy-MM")
    (df.withColumn("session_month", month)
       .hint("rebalance", F.col("session_month"))
       .write.mode(mode).partitionBy("session_month").parquet(path))


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header; nested values become JSON text."""
    csv_ready(df).write.mode(mode).option("header", True).option("escape", '"').csv(path)
