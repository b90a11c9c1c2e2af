"""Streams of responses and sessions, daily sketches and samples of each group."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableworks.operators import filters as FL
from tableworks.plans import filtering, summaries
from tableworks.sources.schemas import POSTS, read_table
from tests.conftest import data_root


def test_distinct_commenters_from_sketches(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.01")
    ranges = [*summaries.COMMENTER_RANGES, ("2000-01-01", "2020-01-01")]
    comments = read_table(spark, base, "comments")
    exact = [
        comments.where(F.to_date("creation_date").between(F.to_date(F.lit(a)), F.to_date(F.lit(b)))).select("user_id").where("user_id IS NOT NULL").distinct().count() for a, b in ranges
    ]
    by_range = lambda df: [r.commenters for a, b in ranges for r in df.collect() if (str(r.first_day), str(r.last_day)) == (a, b)]
    assert by_range(summaries.distinct_commenters_by_range(spark, base, ranges)) == pytest.approx(exact, rel=0.05)
    # A load in two parts, where most days are in both, gives the same answers.
    for part in range(2):
        comments.where(F.col("id") % 2 == part).write.parquet(f"{tmp_path}/{part}/comments.parquet")
    summaries.distinct_commenters_by_range(spark, f"{tmp_path}/0", ranges, f"{tmp_path}/first")
    assert by_range(summaries.distinct_commenters_by_range(spark, f"{tmp_path}/1", ranges, f"{tmp_path}/both", f"{tmp_path}/first")) == pytest.approx(exact, rel=0.05)


def test_samples_of_each_group(spark):
    base = os.path.join(data_root(), "odd")
    comments = {r.id: r for r in read_table(spark, base, "comments").collect()}
    sizes = Counter(r.user_id for r in comments.values())
    draw = lambda **options: {r.id: r for r in filtering.stratified_comment_sample(spark, base, **options).collect()}
    first, again, other = draw(), draw(), draw(seed=7)
    assert first == again and first.keys() != other.keys()
    for sample in (first, other):
        assert Counter(r.user_id for r in sample.values()) == {u: min(n, 3) for u, n in sizes.items()}
        assert all(tuple(r)[:-1] == tuple(comments[i]) and r.group_size == sizes[r.user_id] for i, r in sample.items())
    assert draw(size=0) == {}


def test_every_row_of_a_group_is_equally_likely(spark):
    rows = spark.range(10).withColumn("g", F.lit(None).cast("int"))
    drawn = Counter(r.id for seed in range(60) for r in FL.sample_each_group(rows, "id", "g", 3, seed).collect())
    assert len(drawn) == 10 and max(drawn.values()) < 32 and min(drawn.values()) > 6


def test_large_groups_are_cut_before_the_shuffle(spark):
    rows = spark.range(1000).withColumn("g", F.col("id") % 2)
    assert "WindowGroupLimit" in FL.sample_each_group(rows, "id", "g", 3, 1)._jdf.queryExecution().executedPlan().toString()
