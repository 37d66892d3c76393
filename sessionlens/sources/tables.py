"""Declared schemas for the input tables and a reader that never infers.

Visitor ids are 19-digit cookies whose leading zeros matter, so they are
always read as text.  Nested session objects arrive as text and are typed
later by :mod:`sessionlens.functions.parsing`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Raw sessions that one task parses before spreading them pays for itself.
ROWS_PARSED_BY_TASK = 50_000

RAW_SESSIONS = T.StructType([
    T.StructField("fullVisitorId", T.StringType()),
    T.StructField("visitId", T.LongType()),
    T.StructField("visitNumber", T.LongType()),
    T.StructField("visitStartTime", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("channelGrouping", T.StringType()),
    T.StructField("socialEngagementType", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("geoNetwork", T.StringType()),
    T.StructField("totals", T.StringType()),
    T.StructField("trafficSource", T.StringType()),
    T.StructField("customDimensions", T.StringType()),
    T.StructField("hits", T.StringType()),
])

AUDIENCE_LISTS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("fullVisitorId", T.StringType()),
    T.StructField("audience", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("list_source", T.StringType()),
])

SEGMENT_ASSUMPTIONS = T.StructType([
    T.StructField("rule_order", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("gross_margin", T.DoubleType()),
    T.StructField("cac", T.DoubleType()),
    T.StructField("aov_fraction", T.DoubleType()),
    T.StructField("uplift", T.DoubleType()),
])

SCENARIO_GRID = T.StructType([
    T.StructField("scenario_id", T.IntegerType()),
    T.StructField("cac", T.DoubleType()),
    T.StructField("response_rate", T.DoubleType()),
    T.StructField("gross_margin", T.DoubleType()),
])

EXPERIMENT_BASELINES = T.StructType([
    T.StructField("segment_name", T.StringType()),
    T.StructField("baseline_rate", T.DoubleType()),
    T.StructField("daily_visitors", T.LongType()),
])

SEGMENT_PLAYBOOK = T.StructType([
    T.StructField("segment_name", T.StringType()),
    T.StructField("objective", T.StringType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("avoid", T.StringType()),
    T.StructField("kpi", T.StringType()),
])

SOURCE_FAMILIES = T.StructType([
    T.StructField("rule_order", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("pattern", T.StringType()),
])

SCHEMAS = {
    "web_sessions": RAW_SESSIONS,
    "member_sessions": RAW_SESSIONS,
    "audience_lists": AUDIENCE_LISTS,
    "segment_assumptions": SEGMENT_ASSUMPTIONS,
    "scenario_grid": SCENARIO_GRID,
    "experiment_baselines": EXPERIMENT_BASELINES,
    "segment_playbook": SEGMENT_PLAYBOOK,
    "source_families": SOURCE_FAMILIES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread_row_groups(raw: DataFrame) -> DataFrame:
    """``raw``, dealt over more tasks where few of its partitions hold most rows.

    One task reads a whole Parquet row group, however many splits the file has, and a row group may hold a million rows.
    """
    held = raw.groupBy(F.spark_partition_id().alias("part")).count().agg(F.max("count").alias("most"), F.sum("count").alias("rows")).first()
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if (held["most"] or 0) <= max(ROWS_PARSED_BY_TASK, 2 * held["rows"] / cores if held["rows"] else 0):
        return raw
    return raw.repartition(max(cores, math.ceil(held["rows"] / ROWS_PARSED_BY_TASK)))
