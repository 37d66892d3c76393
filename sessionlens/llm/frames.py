"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.session import new_output_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it from there: no lost executor can undo it."""
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(taken: Iterable[str], wanted: str) -> str:
    """``wanted``, with underscores added until no column has that name (Spark ignores case)."""
    names = {name.lower() for name in taken}
    while wanted.lower() in names:
        wanted += "_"
    return wanted


def quoted(name: str) -> Column:
    """A column by its exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def without_ids(docs: DataFrame, id_column: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in the only column of ``dropped``; rows with a null id stay."""
    name = free_name(docs.columns, "dropped")
    return docs.join(dropped.toDF(name).distinct().hint("merge"), quoted(id_column) == quoted(name), "left_anti")
