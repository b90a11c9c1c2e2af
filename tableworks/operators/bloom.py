"""Bloom filters built and probed with Spark expressions.

A filter over ``n`` expected keys at false-positive rate ``p`` has
``m = trunc(-n ln p / (ln 2)^2)`` bits and ``k = round(m ln 2 / n)`` hash functions.
Bit positions use double hashing, ``(h1 + i * h2) mod m`` for ``i < k``, with
``h1 = xxhash64(key)`` and ``h2 = hash(key)`` (Murmur3) over the key as text.

Building is a distributed aggregate: every key explodes into its ``k`` positions,
and positions are OR-ed into 64-bit words grouped by word index. The saved filter
is a Parquet table of ``(word, bits)`` plus a one-row table of its parameters.
Probing ships the words, as one dense array, to every task as a scalar subquery:
Spark evaluates it once and sends the value with each stage's task binary, which
is itself broadcast. The array has ``m / 8`` bytes, checked against a bound.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Largest filter shipped to every task: 2^28 bits, 32 MiB, enough for 28 million keys at a rate of 0.01.
MAX_BROADCAST_BITS = 1 << 28


@dataclass(frozen=True)
class BloomFilter:
    """A saved filter: its folder and parameters."""

    path: str
    num_bits: int
    num_hashes: int


def bloom_size(n: int, p: float, max_bits: int | None = None) -> tuple[int, int]:
    """(m, k) for ``n`` expected keys at false-positive rate ``p``; both at least 1.

    ``max_bits`` bounds m; past it the false-positive rate rises.
    """
    if not 0.0 < p < 1.0:
        raise ValueError(f"false-positive rate must be within (0, 1), got {p}")
    n = max(int(n), 1)
    m = max(1, int(-n * math.log(p) / (math.log(2) ** 2)))
    if max_bits is not None:
        m = min(m, max_bits)
    k = max(1, int(math.floor(m * math.log(2) / n + 0.5)))
    return m, k


def key_hashes(key: Column, num_bits: int) -> Column:
    """The two base hashes of a key, reduced modulo ``m``, as ``struct(a, b)``."""
    s = key.cast("string")
    return F.struct(
        F.pmod(F.xxhash64(s), F.lit(num_bits)).alias("a"),
        F.pmod(F.hash(s).cast("bigint"), F.lit(num_bits)).alias("b"),
    )


def positions_from_hashes(h: Column, num_bits: int, num_hashes: int) -> Column:
    """Array of the ``k`` bit positions ``(a + i * b) mod m`` from precomputed hashes."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(num_hashes - 1)),
        lambda i: F.pmod(h["a"] + i.cast("bigint") * h["b"], F.lit(num_bits)),
    )


def bit_positions(key: Column, num_bits: int, num_hashes: int) -> Column:
    """Array of the key's ``k`` bit positions in ``[0, m)``."""
    return positions_from_hashes(key_hashes(key, num_bits), num_bits, num_hashes)


def build_bloom(keys: DataFrame, key: str, path: str, n: int | None = None, p: float = 0.01, max_bits: int | None = None) -> tuple[BloomFilter, DataFrame]:
    """Build a filter over the distinct non-null values of ``key`` and save it at ``path``.

    ``n`` defaults to the number of distinct keys; ``max_bits`` bounds the filter's size at
    the cost of more false positives. Returns the filter and a one-row
    summary ``num_bits, num_hashes, keys_added, bits_set`` read back from the saved
    files.
    """
    spark = keys.sparkSession
    distinct = keys.select(F.col(key).cast("string").alias("key")).where(F.col("key").isNotNull()).distinct()
    keys_added = distinct.count()
    m, k = bloom_size(keys_added if n is None else n, p, max_bits)
    set_bits = distinct.select(F.explode(bit_positions(F.col("key"), m, k)).alias("pos")).select(
        (F.col("pos") / 64).cast("bigint").alias("word"),
        F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("pos") % 64).cast("int")).alias("bits"),
    )
    # Words without a set bit are saved too, so that a reader only has to put them in order.
    every_word = spark.range((m + 63) // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    words = set_bits.unionByName(every_word).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    words.write.mode("errorifexists").parquet(f"{path}/words")
    spark.createDataFrame([(m, k, keys_added)], "num_bits bigint, num_hashes int, keys_added bigint").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{path}/params")
    bloom = BloomFilter(path, m, k)
    bits_set = spark.read.parquet(f"{path}/words").agg(F.sum(F.bit_count("bits")).cast("bigint")).scalar()
    summary = load_params(spark, path).withColumn("bits_set", bits_set)
    return bloom, summary.select("num_bits", "num_hashes", "keys_added", F.coalesce("bits_set", F.lit(0)).alias("bits_set"))


def load_params(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("num_bits bigint, num_hashes int, keys_added bigint").parquet(f"{path}/params")


def load_bloom(spark: SparkSession, path: str) -> BloomFilter:
    """Read a saved filter's parameters (one small row) for probing."""
    row = load_params(spark, path).first()
    return BloomFilter(path, int(row["num_bits"]), int(row["num_hashes"]))


def _dense_words(spark: SparkSession, bloom: BloomFilter) -> DataFrame:
    """One row holding all words of the filter as a dense ``array<bigint>``."""
    if bloom.num_bits > MAX_BROADCAST_BITS:
        raise ValueError(f"filter of {bloom.num_bits} bits exceeds the bound of {MAX_BROADCAST_BITS}; build it with max_bits or a higher false-positive rate")
    words = spark.read.schema("word bigint, bits bigint").parquet(f"{bloom.path}/words")
    in_order = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return words.agg(in_order.alias("__in_order")).select(F.transform("__in_order", lambda w: w["bits"]).alias("__bloom_words"))


def bloom_words(spark: SparkSession, bloom: BloomFilter) -> Column:
    """The filter's words as one array value, computed once per query."""
    return _dense_words(spark, bloom).select("__bloom_words").scalar()


def might_contain(key: Column, bloom: BloomFilter, words: Column) -> Column:
    """True when every one of the key's bits is set in ``words`` (false positives possible)."""
    return hashes_might_contain(key_hashes(key, bloom.num_bits), bloom, words)


def hashes_might_contain(h: Column, bloom: BloomFilter, words: Column) -> Column:
    """``might_contain`` from a key's precomputed ``key_hashes``."""
    return F.forall(
        positions_from_hashes(h, bloom.num_bits, bloom.num_hashes),
        lambda pos: F.call_function("shiftright", F.get(words, (pos / 64).cast("int")), (pos % 64).cast("int")).bitwiseAND(F.lit(1)) == 1,
    )


def _with_words(df: DataFrame, bloom: BloomFilter) -> DataFrame:
    # A subquery may not appear inside a lambda, so the array is projected first.
    return df.withColumn("__bloom_words", bloom_words(df.sparkSession, bloom))


def bloom_filter_rows(df: DataFrame, bloom: BloomFilter, key: Column) -> DataFrame:
    """Rows whose ``key`` may be in the filter."""
    cols = df.columns
    return _with_words(df, bloom).where(might_contain(key, bloom, F.col("__bloom_words"))).select(*cols)


def bloom_filter_any_token(df: DataFrame, bloom: BloomFilter, tokens: Column) -> DataFrame:
    """Rows where at least one element of ``tokens`` may be in the filter."""
    cols = df.columns
    words = F.col("__bloom_words")
    # Each token is hashed once; its k positions all derive from that pair.
    hashed = F.transform(tokens, lambda t: key_hashes(t, bloom.num_bits))
    return _with_words(df, bloom).where(F.exists(hashed, lambda h: hashes_might_contain(h, bloom, words))).select(*cols)
