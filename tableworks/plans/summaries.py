"""Summaries over comments, posts and users: word counts, per-user extremes,
per-hour length statistics, link indexes, state counts and simple totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators import summarize as S
from tableworks.session import new_output_dir
from tableworks.sources.schemas import read_table

# Ranges of days, both included, that commenters are counted in unless others are given.
COMMENTER_RANGES = [("2010-01-01", "2010-12-31"), ("2012-03-15", "2012-03-15"), ("2011-11-20", "2014-02-10"), ("2009-01-01", "2009-01-31")]


def comments_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "comments")


def comment_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each word occurs over all comment texts (case-folded, entities decoded)."""
    return S.word_count(comments_table(spark, base_dir), "text")


def user_comment_min_max_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per commenter: first and last comment time and number of comments."""
    return S.min_max_count(comments_table(spark, base_dir), "user_id", "creation_date", ("first_date", "last_date", "comment_count"))


def comment_length_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments and their mean text length (code points) per hour of the day."""
    return S.length_count_mean_by_hour(comments_table(spark, base_dir), "creation_date", "text")


def comment_length_median_stddev_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and sample deviation of comment length per hour of the day."""
    return S.length_median_stddev_by_hour(comments_table(spark, base_dir), "creation_date", "text")


def comment_length_histogram_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments per (hour, text length): the mergeable state behind the median."""
    return S.length_histogram_by_hour(comments_table(spark, base_dir), "creation_date", "text")


def comment_length_median_stddev_from_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and sample deviation per hour computed from the length histogram."""
    hist = S.length_histogram_by_hour(comments_table(spark, base_dir), "creation_date", "text")
    return S.histogram_median_stddev(hist, "hour", "length", "frequency")


def approx_comment_length_median_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median comment length per hour from a bounded quantile sketch."""
    return S.approx_median_by_hour(comments_table(spark, base_dir), "creation_date", "text")


def approx_distinct_commenters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct commenters from a fixed-size HyperLogLog sketch."""
    return S.approx_distinct(comments_table(spark, base_dir), "user_id")


def _answer_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = read_table(spark, base_dir, "posts")
    return posts.where((F.col("post_type_id").isNull() | (F.col("post_type_id") != 1)) & F.col("body").isNotNull())


def wiki_link_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (encyclopedia link, citing non-question post) with its mentions."""
    return S.link_postings(_answer_bodies(spark, base_dir), "id", "body")


def wiki_link_inverted_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each encyclopedia link -> the ascending ids of the non-question posts citing it."""
    return S.inverted_index(S.link_postings(_answer_bodies(spark, base_dir), "id", "body"))


def users_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per US state code found first in their free-text location."""
    users = read_table(spark, base_dir, "users")
    return S.count_by(S.first_code_category(users, "location", S.US_STATE_CODES), "state", "user_count")


def distinct_commenters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user id that wrote at least one comment."""
    return S.distinct_keys(comments_table(spark, base_dir), "user_id")


def posts_per_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts owned by each user id."""
    return S.count_per_key(read_table(spark, base_dir, "posts"), "owner_user_id", "post_count")


def posts_per_owner_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owned posts, owners and the mean posts per owner, in one row."""
    return S.per_key_totals(read_table(spark, base_dir, "posts"), "owner_user_id")


def average_reputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean reputation over all user records."""
    return S.global_average(read_table(spark, base_dir, "users"), "reputation", "mean_reputation")


def distinct_commenters_by_range(spark: SparkSession, base_dir: str, ranges: Sequence[tuple[str, str]] = COMMENTER_RANGES, target: str | None = None, stored: str | None = None) -> DataFrame:
    """Estimated numbers of different people who commented in each range of days.

    One small sketch for each day is written to the new folder ``target``, and the ranges are
    answered from these. ``stored`` is the folder of an earlier load, whose days are kept.
    """
    schema = "day date, sketch binary"
    earlier = None if stored is None else spark.read.schema(schema).parquet(stored)
    target = target or new_output_dir(spark, "daily_commenters")
    S.daily_sketches(read_table(spark, base_dir, "comments"), "user_id", "creation_date", earlier).write.parquet(target)
    asked = spark.createDataFrame(list(ranges), "first_day string, last_day string").select(F.to_date("first_day").alias("first_day"), F.to_date("last_day").alias("last_day"))
    return S.distinct_in_ranges(spark.read.schema(schema).parquet(target), asked).withColumnRenamed("estimate", "commenters")


# --- SQL stating each result, for DuckDB over the same tables -----------------

_DECODED_LOWER_TEXT = (
    "replace(replace(replace(replace(replace(replace(lower({c}), '&lt;', '<'), '&gt;', '>'), "
    "'&quot;', '\"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&')"
)

COMMENT_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(replace({_DECODED_LOWER_TEXT.format(c='text')}, '''', ''), '[a-z]+')) AS word
      FROM comments)
GROUP BY word
"""

USER_COMMENT_MIN_MAX_COUNT_SQL = """
SELECT user_id, min(creation_date) AS first_date, max(creation_date) AS last_date, count(*) AS comment_count
FROM comments WHERE user_id IS NOT NULL AND creation_date IS NOT NULL
GROUP BY user_id
"""

COMMENT_LENGTH_BY_HOUR_SQL = """
SELECT CAST(hour(creation_date) AS INTEGER) AS hour, count(*) AS comment_count,
       CAST(avg(length(text)) AS DOUBLE) AS mean_length
FROM comments WHERE creation_date IS NOT NULL AND text IS NOT NULL
GROUP BY 1
"""

COMMENT_LENGTH_MEDIAN_STDDEV_BY_HOUR_SQL = """
SELECT CAST(hour(creation_date) AS INTEGER) AS hour,
       CAST(median(length(text)) AS DOUBLE) AS median_length,
       CAST(stddev_samp(length(text)) AS DOUBLE) AS stddev_length
FROM comments WHERE creation_date IS NOT NULL AND text IS NOT NULL
GROUP BY 1
"""

COMMENT_LENGTH_HISTOGRAM_BY_HOUR_SQL = """
SELECT CAST(hour(creation_date) AS INTEGER) AS hour, CAST(length(text) AS INTEGER) AS length, count(*) AS frequency
FROM comments WHERE creation_date IS NOT NULL AND text IS NOT NULL
GROUP BY 1, 2
"""

_LINKS = (
    "SELECT id AS post_id, unnest(regexp_extract_all("
    + _DECODED_LOWER_TEXT.format(c="body")
    + ", 'https?://[a-z]+\\.wiki\\.example\\.org/wiki/[^# \\t\\n\\x0B\\f\\r\"<>]+')) AS url "
    "FROM posts WHERE (post_type_id IS NULL OR post_type_id <> 1) AND body IS NOT NULL"
)

WIKI_LINK_POSTINGS_SQL = f"""
SELECT url, post_id, count(*) AS mentions FROM ({_LINKS}) GROUP BY url, post_id
"""

WIKI_LINK_INVERTED_INDEX_SQL = f"""
SELECT url, list_sort(list(post_id)) AS post_ids FROM ({_LINKS}) GROUP BY url
"""

USERS_BY_STATE_SQL = (
    """
SELECT state, count(*) AS user_count FROM (
  SELECT CASE WHEN location IS NULL OR location = '' THEN 'Null or Empty'
         ELSE coalesce(list_filter(string_split_regex(upper(location), '[ \\t\\n\\x0B\\f\\r]'),
                                   lambda t: list_contains(["""
    + ", ".join(f"'{c}'" for c in S.US_STATE_CODES)
    + """], t))[1], 'Unknown') END AS state
  FROM users)
GROUP BY state
"""
)

DISTINCT_COMMENTERS_SQL = "SELECT DISTINCT user_id FROM comments WHERE user_id IS NOT NULL"

POSTS_PER_OWNER_SQL = """
SELECT owner_user_id, count(*) AS post_count FROM posts WHERE owner_user_id IS NOT NULL GROUP BY 1
"""

POSTS_PER_OWNER_SUMMARY_SQL = """
SELECT count(*) AS owned_posts, count(DISTINCT owner_user_id) AS owners,
       CASE WHEN count(DISTINCT owner_user_id) = 0 THEN NULL
            ELSE CAST(count(*) AS DOUBLE) / count(DISTINCT owner_user_id) END AS mean_posts_per_owner
FROM posts WHERE owner_user_id IS NOT NULL
"""

AVERAGE_REPUTATION_SQL = "SELECT CAST(avg(reputation) AS DOUBLE) AS mean_reputation FROM users"

COMMENT_LENGTH_MEDIAN_STDDEV_FROM_HISTOGRAM_SQL = COMMENT_LENGTH_MEDIAN_STDDEV_BY_HOUR_SQL
