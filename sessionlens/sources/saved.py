"""Results that are worked out once for an input, saved, and read by every later job."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sessionlens.session import new_output_path, small_table, work_dir


#: Records read before; a finished folder never changes.
_FOUND: dict[str, str] = {}


def input_stamp(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> str:
    """Changes whenever a file of the input tables is added, removed or rewritten.

    Spark lists the files with their sizes and times, on any storage that it reads; their content is not read.
    """
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    row = files.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("sum")).first()
    return f"{row['n']}-{int(row['sum'] or 0) % 2**64:016x}"


def saved_once(spark: SparkSession, data_dir: str, tables: Iterable[str], name: str, build: Callable[[str], None]) -> str:
    """The folder that ``build(folder)`` filled for the present state of the input tables; built on first use.

    A folder is recorded only when ``build`` has ended, so one that was cut off is never read.  Each build has a fresh
    folder: two jobs that build at the same time don't disturb each other.
    """
    record = f"{work_dir(spark)}/{name}-of-{input_stamp(spark, data_dir, tables)}"
    if record in _FOUND:
        return _FOUND[record]
    try:
        found = spark.read.schema("folder string").json(record).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = None
    if found:
        return _FOUND.setdefault(record, found["folder"])
    folder = new_output_path(spark, name)
    build(folder)
    small_table(spark, [(folder,)], "folder string").coalesce(1).write.mode("append").json(record)
    return folder
