"""Random but repeatable comment records generated from a word list.

Rows come from ``spark.range`` split over the requested tasks; every field is a
seeded hash of the row number, so the same parameters always give the same rows
and no task needs any other's state. The word list is shipped to every task as
one array, a scalar subquery evaluated once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def _uniform(seed: int, row, salt: int, bound: int):
    return F.pmod(F.xxhash64(F.lit(seed), row, F.lit(salt)), F.lit(bound))


def generate_comments(
    spark: SparkSession,
    words: DataFrame,
    tasks: int,
    rows_per_task: int,
    seed: int,
    start: dt.datetime = dt.datetime(2010, 1, 1),
    end: dt.datetime = dt.datetime(2015, 1, 1),
    word_col: str = "word",
    max_words: int = 30,
) -> DataFrame:
    """``tasks * rows_per_task`` comments with ids, dates in ``[start, end)`` and 1-30 words."""
    if tasks < 1 or rows_per_task < 0:
        raise ValueError("tasks must be positive and rows per task non-negative")
    span_ms = int((end - start).total_seconds() * 1000)
    start_ntz = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    vocab = words.where(F.col(word_col).isNotNull() & (F.col(word_col) != "")).agg(
        F.array_sort(F.collect_set(word_col))
    ).scalar()
    rows = spark.range(0, tasks * rows_per_task, 1, tasks).withColumn("__words", vocab)
    r = F.col("id")
    n_words = (_uniform(seed, r, 7, max_words) + 1).cast("int")
    text = F.array_join(
        F.transform(
            F.sequence(F.lit(1), n_words),
            lambda i: F.get(F.col("__words"), F.pmod(F.xxhash64(F.lit(seed), r, F.lit(8), i), F.size("__words")).cast("int")),
        ),
        " ",
    )
    ts = F.timestamp_add("MILLISECOND", _uniform(seed, r, 6, span_ms), start_ntz)
    return rows.select(
        _uniform(seed, r, 1, 1_000_000_000).alias("id"),
        _uniform(seed, r, 2, 100_000_000).alias("post_id"),
        _uniform(seed, r, 3, 1_000_000).alias("user_id"),
        _uniform(seed, r, 4, 15_000).cast("int").alias("score"),
        ts.alias("creation_date"),
        text.alias("text"),
    )
