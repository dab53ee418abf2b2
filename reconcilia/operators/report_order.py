"""Putting a report in order and numbering its rows, without a single-task sort.

Rows are dealt to tasks by ranges of the order, each task sorts and numbers its
own, and the row counts of the tasks before give every task its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reconcilia.session import saved


def numbered(df: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``df`` with ``position``: each row's place, from 1, among the rows of its ``group``
    in ``order``, which must be total."""
    rows = df.orderBy(group, *order).withColumns({"_task": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
    rows = saved(rows, "ordered_report")  # the numbers of tasks and rows are fixed from here on
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy(group, "_task").agg(F.count("*").alias("_rows"), F.min("_id").alias("_first"))
    tasks = tasks.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    position = F.col("_id") - F.col("_first") + F.col("_before") + 1
    return rows.join(tasks, [group, "_task"]).withColumn("position", position).drop("_task", "_id", "_rows", "_first", "_before")


def write_in_order(df: DataFrame, order: list[str], path: str) -> None:
    """Write ``df`` so that its files, read in name order, give the rows in ``order``."""
    df.orderBy(*order).write.mode("overwrite").parquet(path)
