"""Rows of one large Parquet row group are parsed by many tasks."""

from __future__ import annotations

from sessionlens.sources import tables


def test_rows_of_one_row_group_are_spread(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PARSED_BY_TASK", 100)
    # Many partitions, but one holds all rows, as when a file of one row group is split.
    lopsided = spark.range(1000, numPartitions=1).union(spark.range(0, numPartitions=7))
    spread = tables.spread_row_groups(lopsided)
    assert max(spread.rdd.glom().map(len).collect()) <= 250
    assert sorted(row.id for row in spread.collect()) == list(range(1000))


def test_even_and_empty_tables_stay_as_they_are(spark):
    even, empty = spark.range(1000, numPartitions=8), spark.range(0)
    assert tables.spread_row_groups(even) is even
    assert tables.spread_row_groups(empty) is empty
