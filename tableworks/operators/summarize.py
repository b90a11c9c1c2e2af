"""Summaries: counts, extremes, means, exact and approximate medians, indexes.

Every aggregate here is either a built-in declarative aggregate (partial on the map
side, merged after the shuffle) or a percentile over value counts, so a hot key
costs one partial row per task, not one row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableworks.functions.text import code_point_length, col_of, decode_basic_entities

# The 50 US state postal codes, alphabetical by state name.
US_STATE_CODES = [
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA",
    "HI", "ID", "IL", "IN", "IA", "KS", "KY", "LA", "ME", "MD",
    "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
]

# Links to the encyclopedia host in lower-cased post bodies; a link stops at '#',
# white space, a double quote or an angle bracket.
WIKI_LINK_PATTERN = r"https?://[a-z]+\.wiki\.example\.org/wiki/[^# \t\n\x0B\f\r\"<>]+"


def word_count(df: DataFrame, text: str | Column, unescape: bool = True) -> DataFrame:
    """Occurrences of each word: lower-case, decode entities, delete apostrophes, runs of a-z."""
    t = F.lower(col_of(text))
    if unescape:
        t = decode_basic_entities(t)
    t = F.replace(t, F.lit("'"), F.lit(""))
    return (
        df.select(F.explode(F.regexp_extract_all(t, F.lit("[a-z]+"), 0)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def min_max_count(df: DataFrame, key: str, value: str, names: Sequence[str] = ("min_value", "max_value", "n")) -> DataFrame:
    """Smallest and largest value and row count per key; rows missing either are skipped."""
    lo, hi, n = names
    return (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.min(value).alias(lo), F.max(value).alias(hi), F.count(F.lit(1)).alias(n))
    )


def _hour_and_length(df: DataFrame, ts: str, text: str) -> DataFrame:
    return df.where(F.col(ts).isNotNull() & F.col(text).isNotNull()).select(
        F.hour(ts).alias("hour"), code_point_length(text).alias("length")
    )


def count_average(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """Row count and mean value per key (the mean merges as a count-weighted sum)."""
    return (
        df.select(key.alias("key"), value.alias("value"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"))
    )


def length_count_mean_by_hour(df: DataFrame, ts: str, text: str) -> DataFrame:
    """Rows and mean text length (code points) per hour of the day."""
    return (
        _hour_and_length(df, ts, text)
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("comment_count"), F.avg("length").cast("double").alias("mean_length"))
    )


def length_median_stddev_by_hour(df: DataFrame, ts: str, text: str) -> DataFrame:
    """Exact median and sample standard deviation of text length per hour.

    ``median`` is an exact percentile that keeps a count per distinct value, so the
    state per hour grows with distinct lengths, not rows.
    """
    return (
        _hour_and_length(df, ts, text)
        .groupBy("hour")
        .agg(
            F.median("length").cast("double").alias("median_length"),
            F.stddev_samp("length").alias("stddev_length"),
        )
        .withColumn(
            "stddev_length", F.when(F.col("stddev_length").isNaN(), F.lit(None)).otherwise(F.col("stddev_length"))
        )
    )


def value_histogram(df: DataFrame, keys: Sequence[str], value: str, freq: str = "frequency") -> DataFrame:
    """How many rows have each value, per key: the mergeable state behind a median."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(freq))


def length_histogram_by_hour(df: DataFrame, ts: str, text: str) -> DataFrame:
    return value_histogram(_hour_and_length(df, ts, text), ["hour"], "length")


def histogram_median_stddev(hist: DataFrame, key: str, value: str, freq: str) -> DataFrame:
    """Median and sample deviation per key from a (key, value, frequency) histogram.

    The median is ``percentile`` weighted by frequency; the deviation is summed
    around each key's mean. Work and memory follow the number of distinct values.
    """
    w = Window.partitionBy(key)
    centred = hist.withColumn(
        "__mean", F.sum(F.col(value) * F.col(freq)).over(w) / F.sum(freq).over(w)
    )
    return (
        centred.groupBy(key)
        .agg(
            F.percentile(F.col(value), F.lit(0.5), F.col(freq)).cast("double").alias("median_length"),
            F.sum(freq).alias("__n"),
            F.sum(F.col(freq) * (F.col(value) - F.col("__mean")) ** 2).alias("__ss"),
        )
        .select(
            key,
            "median_length",
            F.when(F.col("__n") > 1, F.sqrt(F.col("__ss") / (F.col("__n") - 1))).alias("stddev_length"),
        )
    )


def approx_median_by_hour(df: DataFrame, ts: str, text: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median length per hour from a fixed-size quantile sketch.

    ``percentile_approx`` returns a value that occurs, with rank error about
    ``1/accuracy`` of the group size, whatever the group size.
    """
    return (
        _hour_and_length(df, ts, text)
        .groupBy("hour")
        .agg(F.percentile_approx("length", 0.5, accuracy).cast("double").alias("approx_median_length"))
    )


def approx_distinct(df: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values with a HyperLogLog++ sketch of fixed size."""
    return df.agg(F.approx_count_distinct(key, rsd).cast("double").alias("distinct_users"))


def link_postings(df: DataFrame, id_col: str, text: str, pattern: str = WIKI_LINK_PATTERN, unescape: bool = True) -> DataFrame:
    """One row per (url, post) with the number of matches: the flat, skew-safe index."""
    t = F.lower(col_of(text))
    if unescape:
        t = decode_basic_entities(t)
    return (
        df.select(F.col(id_col).alias("post_id"), F.explode(F.regexp_extract_all(t, F.lit(pattern), 0)).alias("url"))
        .groupBy("url", "post_id")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


def inverted_index(postings: DataFrame) -> DataFrame:
    """url -> ascending post ids, each repeated once per mention, from the postings.

    The postings are already combined per (url, post), so the shuffle into the final
    groups carries one row per citing post, not one per mention.
    """
    return postings.groupBy("url").agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("post_id", "mentions"))),
                lambda p: F.array_repeat(p["post_id"], p["mentions"].cast("int")),
            )
        ).alias("post_ids")
    )


def first_code_category(df: DataFrame, text: str, codes: Sequence[str], label: str = "state") -> DataFrame:
    """The first token of the upper-cased text that is one of ``codes``.

    The text is split at every single white-space character, so runs of white space
    give empty tokens, which never match. Null or empty text is ``Null or Empty``;
    text with no code is ``Unknown``.
    """
    c = col_of(text)
    tokens = F.split(F.upper(c), r"[ \t\n\x0B\f\r]", -1)
    codes_arr = F.array(*[F.lit(x) for x in codes])
    first = F.get(F.filter(tokens, lambda t: F.array_contains(codes_arr, t)), 0)
    return df.select(
        F.when(c.isNull() | (c == ""), F.lit("Null or Empty")).otherwise(F.coalesce(first, F.lit("Unknown"))).alias(label)
    )


def count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-null values of ``key``."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def count_per_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def per_key_totals(df: DataFrame, key: str) -> DataFrame:
    """Rows with a key, distinct keys, and rows per key, in one row."""
    return (
        df.where(F.col(key).isNotNull())
        .agg(F.count(F.lit(1)).alias("owned_posts"), F.count_distinct(key).alias("owners"))
        .withColumn("mean_posts_per_owner", F.try_divide(F.col("owned_posts").cast("double"), F.col("owners")))
    )


def global_average(df: DataFrame, value: str | Column, name: str) -> DataFrame:
    """Mean of a column over all rows, skipping nulls and values that are not numbers."""
    return df.agg(F.avg(col_of(value).try_cast("double")).alias(name))


def daily_sketches(df: DataFrame, value: str, time: str, stored: DataFrame | None = None, precision: int = 14) -> DataFrame:
    """One sketch of the distinct non-null values of each day, as ``day, sketch``.

    A sketch takes ``2 ** precision`` bytes at most. ``stored`` sketches of earlier loads are
    merged in, so a day may arrive in parts.
    """
    new = df.where(F.col(value).isNotNull() & F.col(time).isNotNull()).groupBy(F.to_date(time).alias("day")).agg(F.hll_sketch_agg(value, precision).alias("sketch"))
    return new if stored is None else stored.select("day", "sketch").unionByName(new).groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))


def distinct_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct values in each of the ``ranges(first_day, last_day)``, both days included, as ``estimate``."""
    asked = ranges.select("first_day", "last_day").distinct()
    inside = F.col("day").between(F.col("first_day"), F.col("last_day"))
    merged = sketches.join(F.broadcast(asked), inside).groupBy("first_day", "last_day").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("estimate"))
    return asked.join(merged, ["first_day", "last_day"], "left").fillna(0.0, ["estimate"])
