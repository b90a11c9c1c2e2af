import itertools
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from tableworks.functions.text import whitespace_tokens
from tableworks.operators import bloom as B
from tableworks.session import new_output_dir
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bloom_size_matches_formula():
    assert B.bloom_size(100, 0.01) == (958, 7)
    assert B.bloom_size(1, 0.5) == (1, 1)
    with pytest.raises(ValueError):
        B.bloom_size(10, 1.0)


def test_bloom_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(0, 5000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"))
    bloom, summary = B.build_bloom(keys, "key", new_output_dir(spark, "test_bloom"), p=0.01)
    row = summary.first()
    assert (row.num_bits, row.num_hashes, row.keys_added) == (bloom.num_bits, bloom.num_hashes, 5000)
    assert 0 < row.bits_set <= row.num_bits
    loaded = B.load_bloom(spark, bloom.path)
    assert B.bloom_filter_rows(keys, loaded, F.col("key")).count() == 5000
    others = spark.range(0, 20000).select(F.concat(F.lit("z"), F.col("id").cast("string")).alias("key"))
    false_pos = B.bloom_filter_rows(others, loaded, F.col("key")).count()
    assert false_pos <= 1.5 * 20000 * 0.01 + 100


def test_hot_word_filter_keeps_every_exact_match(spark):
    base = os.path.join(data_root(), "sf0.001")
    from tableworks.plans import filtering

    exact = {r.id for r in filtering.comment_hotword_exact_filter(spark, base).collect()}
    approx = {r.id for r in filtering.comment_hotword_bloom_filter(spark, base).collect()}
    assert exact <= approx


def brute_force_pairs(rows, similarity=0.8):
    """Every pair of ids with similar words, as classes of equal words and pairs of their smallest ids."""
    classes = {}
    for i, text in rows:
        words = frozenset(re.findall(r"[^ \t\n\x0b\f\r]+", text or ""))
        if i is not None and words:
            classes.setdefault(words, set()).add(i)
    first = {words: min(ids) for words, ids in classes.items()}
    out = {(first[words], i, 1.0) for words, ids in classes.items() for i in ids if i != first[words]}
    for a, b in itertools.combinations(classes, 2):
        alike = len(a & b) / len(a | b)
        if alike >= similarity:
            out.add((*sorted((first[a], first[b])), alike))
    return out


def test_whitespace_tokens_never_empty(spark):
    df = spark.createDataFrame([("  a\t\x0bb \r\n",)], "text string")
    assert df.select(whitespace_tokens(F.col("text")).alias("t")).first().t == ["a", "b"]


def test_filter_past_the_bound_is_an_error(spark):
    huge = B.BloomFilter("unused", B.MAX_BROADCAST_BITS + 1, 7)
    with pytest.raises(ValueError, match="exceeds the bound"):
        B.bloom_filter_rows(spark.range(1), huge, F.col("id"))


def test_large_filter_loads_within_seconds(spark):
    keys = spark.range(1_000_000)
    bloom, _ = B.build_bloom(keys, "id", new_output_dir(spark, "test_large_bloom"))
    start = time.perf_counter()
    assert B.bloom_filter_rows(keys.where("id % 1000 = 0"), bloom, F.col("id")).count() == 1000
    assert time.perf_counter() - start < 20


def test_saved_hot_word_filter_serves_later_runs(spark):
    from tableworks.plans import filtering

    base = os.path.join(data_root(), "sf0.001")
    saved = filtering.build_hotlist_bloom(spark, base)[0].path
    runs = [sorted(r.id for r in filtering.comment_hotword_bloom_filter(spark, base, saved=saved).collect()) for _ in range(2)]
    assert runs[0] == runs[1] == sorted(r.id for r in filtering.comment_hotword_bloom_filter(spark, base).collect())
