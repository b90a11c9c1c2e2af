"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableworks.session import shared_dir


def number_within(rows: DataFrame, group: str, name: str) -> DataFrame:
    """``rows`` with a long column ``name`` that numbers the rows of each ``group`` from 0 without gaps.

    Each task's rows are numbered on their own and start where the tasks before it ended,
    so a group that holds most rows is still numbered by many tasks. ``rows`` are written
    once first, which fixes which task has which row.
    """
    spark = rows.sparkSession
    spark.sparkContext.setCheckpointDir(shared_dir(spark))
    fixed = rows.checkpoint().withColumns({"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    fixed = fixed.withColumn("_nth", F.row_number().over(Window.partitionBy(group, "_task").orderBy("_row")))
    counts = fixed.groupBy(group, "_task").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_task")) - F.col("_n")
    starts = counts.select(group, "_task", before.alias("_before"))
    return fixed.join(starts, [group, "_task"]).withColumn(name, F.col("_before") + F.col("_nth") - 1).select(*rows.columns, name)
