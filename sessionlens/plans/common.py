"""Loading helpers shared by the query plans."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators import sessions as S
from sessionlens.session import small_table
from sessionlens.sources.saved import saved_once
from sessionlens.sources.sinks import write_partitioned_by_month
from sessionlens.sources.tables import read_table, spread_row_groups

log = logging.getLogger(__name__)

#: What clean sessions are made of.
SESSION_INPUTS = ("web_sessions", "source_families")
# Raised whenever the cleaning rules change, so tables saved by older rules are not read.
CLEAN_VERSION = 2
CLEAN_NAMES = [c for c, _ in S.CLEAN_COLUMNS]


def raw_sessions(spark: SparkSession, data_dir: str, spread: bool = False, table: str = "web_sessions") -> DataFrame:
    """Raw export rows, spread over all cores when the files give fewer splits than cores.

    Parsing hit lists is CPU-heavy; a small export stored as one row group
    would otherwise be parsed by one task.  Large inputs already have many
    splits and are left as they are (no shuffle).  Only worth it when the hit
    lists are parsed (``spread=True``).
    """
    raw = read_table(spark, data_dir, table)
    cores = spark.sparkContext.defaultParallelism
    if spread and raw.rdd.getNumPartitions() < cores:
        raw = raw.repartition(cores)
    return raw


def source_rules(spark: SparkSession, data_dir: str):
    return S.collect_source_rules(read_table(spark, data_dir, "source_families"))


def parsed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sessions as a lazy plan over the raw export (parse, junk filter, defaults)."""
    return S.clean_sessions(raw_sessions(spark, data_dir), source_rules(spark, data_dir))


def write_clean_sessions(spark: SparkSession, data_dir: str, path: str, table: str = "web_sessions") -> dict:
    """Parse, clean and write the session table partitioned by month; return parse counts.

    Unparseable values are counted with an ``Observation`` during the write,
    so the raw text is parsed exactly once.
    """
    flat = S.flatten_sessions(spread_row_groups(raw_sessions(spark, data_dir, table=table).select(*S.FLAT_INPUTS)))
    obs = Observation("parse_failures")
    bad_cols = ("device", "geoNetwork", "totals", "trafficSource")
    observed = flat.observe(obs, F.count(F.lit(1)).alias("rows"),
                            *[F.count_if(F.col(f"bad_{c}")).alias(c) for c in bad_cols])
    flags = S.junk_flags(S.default_counters(observed))
    filled = S.fill_defaults(flags.filter(~F.col("is_junk")))
    rules = source_rules(spark, data_dir)
    out = filled.selectExpr(*[f"CAST({S.source_family_sql(rules) if c == 'source_family' else c} AS {t}) AS {c}"
                              for c, t in S.CLEAN_COLUMNS])
    write_partitioned_by_month(out, path)
    counts = obs.get
    small_table(spark, [(k, int(v)) for k, v in counts.items()], "column_name string, unparseable bigint") \
        .coalesce(1).write.mode("overwrite").json(path.rstrip("/") + "_parse_report")
    log.info("unparseable values per column: %s", json.dumps(counts))
    return counts


def clean(spark: SparkSession, data_dir: str, table: str = "web_sessions") -> DataFrame:
    """Clean sessions of one export of ``data_dir``, read from the table that the first job to need them writes."""
    path = saved_once(spark, data_dir, (table, "source_families"), f"clean-{table.replace('_', '-')}-v{CLEAN_VERSION}",
                      lambda folder: write_clean_sessions(spark, data_dir, folder, table))
    return spark.read.schema(", ".join(f"{c} {t}" for c, t in S.CLEAN_COLUMNS)).parquet(path).select(*CLEAN_NAMES)


def flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """All parsed sessions (junk kept) with counters defaulted and junk rule flags."""
    return S.junk_flags(S.default_counters(S.flatten_sessions(raw_sessions(spark, data_dir))))
