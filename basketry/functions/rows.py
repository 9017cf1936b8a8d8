"""How rows are dealt out to tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def deal_rows(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """``rows`` dealt out by ``columns``, for groups that hold few rows each.

    Otherwise the tasks that read the files group their rows first. That merges little when
    nearly every row is a group of its own, and keeps a whole part of a file in memory,
    which grows with the files. Choose ``columns`` that no value fills by itself.
    """
    return rows.repartition(*columns)


def deal_apart(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """As :func:`deal_rows`, into as many parts as the session's shuffles have.

    Spark joins small parts of other shuffles until they fill a task. Grouping these rows takes
    many times their size in memory, so here they stay apart and a task holds few groups.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
