"""Filters and projections: grep, sampling, keying, validity guards, anonymising, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableworks.functions.text import col_of, strip_control


def grep(df: DataFrame, text: str, pattern: str, full: bool = True) -> DataFrame:
    """Rows whose text, trimmed of characters <= U+0020, matches ``pattern``.

    With ``full`` the whole trimmed text must match (anchored at both ends); the
    row is returned unchanged, text untrimmed.
    """
    regex = r"\A(?:" + pattern + r")\z" if full else pattern
    return df.where(strip_control(F.col(text)).rlike(regex))


def row_hash(df: DataFrame, seed: int) -> Column:
    """A seeded 64-bit hash of each row's place: its file and its number there.

    It does not depend on how the files are split into tasks, and equal rows get
    different hashes. ``df`` must come from files, through filters and projections at most.
    """
    return F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))


def random_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample of a table read from files: each row is kept independently with probability ``fraction``.

    The same seed over the same files keeps the same rows, however they are split.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must be within [0, 1], got {fraction}")
    return df.where(F.shiftrightunsigned(row_hash(df, seed), 11) < fraction * 2**53)


def sample_each_group(df: DataFrame, key: str, group: str, size: int, seed: int, total: str = "group_size") -> DataFrame:
    """``size`` random rows of each ``group``, or all of a smaller one, with the group's number of rows as ``total``.

    ``key`` identifies a row. The rows with the smallest seeded hashes are drawn: the same
    ones for the same seed, whatever the order. Each task keeps ``size`` rows of a group at
    most before the shuffle, so a very large group costs no more than others. Null is a group.
    """
    if size < 0:
        raise ValueError(f"the sample size must not be negative, got {size}")
    sizes = df.groupBy(F.col(group).alias("__group")).agg(F.count("*").alias(total))
    drawn = Window.partitionBy(group).orderBy(F.xxhash64(F.lit(seed), key), key)
    sample = df.withColumn("__nth", F.row_number().over(drawn)).where(F.col("__nth") <= size).drop("__nth")
    return sample.join(sizes, F.col(group).eqNullSafe(F.col("__group"))).drop("__group")


def key_by(df: DataFrame, column: str, key: str = "key") -> DataFrame:
    """Put ``column``'s value as text in front of each row; rows without a key are dropped."""
    if column not in df.columns:
        raise ValueError(f"unknown column {column!r}; expected one of {df.columns}")
    k = F.col(column).cast("string")
    return df.select(k.alias(key), *df.columns).where(F.col(key).isNotNull() & (F.col(key) != ""))


def filter_valid(df: DataFrame, required: Sequence[str], predicate: Column | None = None) -> DataFrame:
    """Rows carrying every ``required`` column and passing ``predicate``."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    if predicate is not None:
        cond = cond & predicate
    return df.where(cond)


def anonymize(df: DataFrame, drop: Sequence[str], dates: Sequence[str]) -> DataFrame:
    """Drop identifying columns and cut timestamps to their calendar date.

    This removes fields; it is not a privacy guarantee.
    """
    out = df.drop(*drop)
    for d in dates:
        out = out.withColumn(d, F.to_date(d))
    return out


def top_k(df: DataFrame, score: str, k: int, tie_break: str, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the highest score, ties broken by ascending ``tie_break``.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a final top-k of
    at most ``k`` rows per task, so the global sort never happens; the rank is then
    numbered over those ``k`` rows only.
    """
    top = df.where(F.col(score).isNotNull() & F.col(tie_break).isNotNull()).orderBy(
        F.col(score).desc(), F.col(tie_break).asc()
    ).limit(k)
    w = Window.orderBy(F.col(score).desc(), F.col(tie_break).asc())
    return top.select(F.row_number().over(w).cast("int").alias(rank), *df.columns)


def top_k_distinct_scores(df: DataFrame, score: str, k: int, tie_break: str, carry: Sequence[str], rank: str = "rank") -> DataFrame:
    """The ``k`` highest distinct scores, each with the row of the lowest ``tie_break``.

    One partial row per score and task goes through the shuffle, so a score shared
    by a third of the rows costs no more than any other.
    """
    best = (
        df.where(F.col(score).isNotNull() & F.col(tie_break).isNotNull())
        .groupBy(score)
        .agg(F.min(F.struct(tie_break, *carry)).alias("__best"))
        .orderBy(F.col(score).desc())
        .limit(k)
    )
    w = Window.orderBy(F.col(score).desc())
    return best.select(
        F.row_number().over(w).cast("int").alias(rank),
        F.col(score),
        *[F.col("__best")[c].alias(c) for c in [tie_break, *carry]],
    )


def rows_with_any_key(df: DataFrame, tokens: Column, keys: DataFrame, key: str, max_keys: int = 100_000) -> DataFrame:
    """Rows where some element of ``tokens`` equals a key, each input row at most once.

    The keys are a short list: they travel with the filter as a hashed set, so the rows
    are never shuffled. More than ``max_keys`` distinct keys are an error; filter by a
    Bloom filter or join on the tokens then.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    count = distinct.count()
    if count > max_keys:
        raise ValueError(f"{count} keys are too many to send to every task (at most {max_keys})")
    listed = [r[0] for r in distinct.collect()]
    return df.where(F.exists(tokens, lambda t: t.isin(listed)))
