"""Filtering jobs: top users, grep, sampling, Bloom filters over the hot word list,
keying comments, and the validity guard used by later jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.text import strip_one_trailing_cr, whitespace_tokens
from tableworks.operators import bloom as B
from tableworks.operators import filters as FL
from tableworks.session import new_output_dir
from tableworks.sources.schemas import read_table

# Regular expression for the grep job: comments holding an address at the example domain.
DEFAULT_GREP_PATTERN = r"(?s).*[a-z0-9]+@[a-z]+\.example\.com.*"
DEFAULT_SAMPLE_FRACTION = 0.01
DEFAULT_SEED = 42
HOTWORD_FALSE_POSITIVE_RATE = 0.01
REPUTATION_THRESHOLD = 1500


def top_ten_users_by_reputation(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten user records with the highest reputation, ties by lower id, ranked 1..10."""
    return FL.top_k(read_table(spark, base_dir, "users"), "reputation", k, "id")


def top_users_distinct_reputation(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten highest distinct reputations, each with its lowest-id user."""
    return FL.top_k_distinct_scores(read_table(spark, base_dir, "users"), "reputation", k, "id", ["display_name"])


def comment_grep(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_GREP_PATTERN) -> DataFrame:
    """Comments whose trimmed text fully matches ``pattern``."""
    return FL.grep(read_table(spark, base_dir, "comments"), "text", pattern)


def comment_random_sample(spark: SparkSession, base_dir: str, fraction: float = DEFAULT_SAMPLE_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """A repeatable Bernoulli sample of comments."""
    return FL.random_sample(read_table(spark, base_dir, "comments"), fraction, seed)


def hotlist_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hot words with one trailing CR removed; empty words dropped."""
    words = read_table(spark, base_dir, "hotlist").select(strip_one_trailing_cr(F.col("word")).alias("word"))
    return words.where(F.col("word") != "")


def build_hotlist_bloom(spark: SparkSession, base_dir: str, p: float = HOTWORD_FALSE_POSITIVE_RATE, n: int | None = None) -> tuple[B.BloomFilter, DataFrame]:
    return B.build_bloom(hotlist_keys(spark, base_dir), "word", new_output_dir(spark, "hotlist_bloom"), n=n, p=p)


def hotlist_bloom_build(spark: SparkSession, base_dir: str, p: float = HOTWORD_FALSE_POSITIVE_RATE, n: int | None = None) -> DataFrame:
    """Build and save a Bloom filter over the hot words; returns its size and fill."""
    _, summary = build_hotlist_bloom(spark, base_dir, p, n)
    return summary


def comment_hotword_bloom_filter(spark: SparkSession, base_dir: str, p: float = HOTWORD_FALSE_POSITIVE_RATE, saved: str | None = None) -> DataFrame:
    """Comments with a token the hot-word filter may contain (false positives allowed).

    ``saved`` is the folder of a filter that an earlier run saved; without it a filter is
    built first.
    """
    bloom = B.load_bloom(spark, saved or build_hotlist_bloom(spark, base_dir, p)[0].path)
    comments = read_table(spark, base_dir, "comments")
    return B.bloom_filter_any_token(comments, bloom, whitespace_tokens(F.col("text")))


def comment_hotword_exact_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments with a token exactly equal to a hot word (case and punctuation kept)."""
    comments = read_table(spark, base_dir, "comments")
    return FL.rows_with_any_key(comments, whitespace_tokens(F.col("text")), hotlist_keys(spark, base_dir), "word")


def comments_keyed_by_user(spark: SparkSession, base_dir: str, column: str = "user_id") -> DataFrame:
    """Each comment with ``column``'s value as text in front; rows without one dropped."""
    return FL.key_by(read_table(spark, base_dir, "comments"), column)


def valid_high_reputation_users(spark: SparkSession, base_dir: str, threshold: int = REPUTATION_THRESHOLD) -> DataFrame:
    """Users with id, reputation and last access present, and reputation above the threshold."""
    users = read_table(spark, base_dir, "users")
    return FL.filter_valid(users, ["id", "reputation", "last_access_date"], F.col("reputation") > threshold).select(
        "id", "reputation", "creation_date", "display_name", "last_access_date", "location"
    )


def stratified_comment_sample(spark: SparkSession, base_dir: str, group: str = "user_id", size: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """The same number of random comments from every group, with the size of its group."""
    return FL.sample_each_group(read_table(spark, base_dir, "comments").dropDuplicates(["id"]), "id", group, size, seed)


# --- SQL stating each result, for DuckDB over the same tables -----------------

TOP_TEN_USERS_BY_REPUTATION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY reputation DESC, id) AS INTEGER) AS rank, *
FROM users WHERE id IS NOT NULL AND reputation IS NOT NULL
ORDER BY reputation DESC, id LIMIT 10
"""

TOP_USERS_DISTINCT_REPUTATION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY reputation DESC) AS INTEGER) AS rank, reputation,
       min(id) AS id, arg_min(display_name, id) AS display_name
FROM users WHERE id IS NOT NULL AND reputation IS NOT NULL
GROUP BY reputation ORDER BY reputation DESC LIMIT 10
"""

COMMENT_GREP_SQL = """
SELECT * FROM comments
WHERE regexp_full_match(regexp_replace(text, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                        '(?s).*[a-z0-9]+@[a-z]+\\.example\\.com.*')
"""

COMMENT_HOTWORD_EXACT_FILTER_SQL = """
SELECT * FROM comments
WHERE len(list_intersect(regexp_extract_all(text, '[^ \\t\\n\\x0B\\f\\r]+'),
                         (SELECT list(regexp_replace(word, '\\r$', '')) FROM hotlist))) > 0
"""

COMMENTS_KEYED_BY_USER_SQL = """
SELECT CAST(user_id AS VARCHAR) AS key, * FROM comments WHERE user_id IS NOT NULL
"""

VALID_HIGH_REPUTATION_USERS_SQL = """
SELECT id, reputation, creation_date, display_name, last_access_date, location FROM users
WHERE id IS NOT NULL AND reputation IS NOT NULL AND last_access_date IS NOT NULL AND reputation > 1500
"""
