"""Multi-step jobs: posters split by the mean post count, mean reputation per bin
(from result files or end to end), reputation-threshold bins, and one pass over
comments with two outputs. Each is one lazy Spark plan; intermediate results are
never written out and read back between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators import filters as FL
from tableworks.operators import organize as O
from tableworks.operators import summarize as S
from tableworks.session import new_output_dir
from tableworks.sources import lines as L
from tableworks.sources.schemas import read_table

AVERAGE_BINS = ["belowAverage", "aboveAverage"]
REPUTATION_BINS = ["below5000", "above5000"]
REPUTATION_SPLIT = 5000
DEFAULT_SEED = 42
SHUFFLED_FILES = 4


def posts_per_owner_with_reputation(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    """``user_id, posts, reputation``: post counts per owner joined to users by id.

    Counting happens first, so the join sees one row per owner.
    """
    counts = S.count_per_key(read_table(spark, base_dir, "posts"), "owner_user_id", "posts").withColumnRenamed(
        "owner_user_id", "user_id"
    )
    users = read_table(spark, base_dir, "users").select(F.col("id").alias("__uid"), "reputation")
    if how == "inner":
        users = users.distinct()
    return counts.join(users,F.col("user_id") == F.col("__uid"), how).select("user_id", "posts", "reputation")


def split_by_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """``bin, user_id, posts, reputation``: owners below, or at or above, the mean count.

    The mean is a scalar subquery over the per-owner counts; the comparison
    ``posts * owners < owned_posts`` is exact in integers.
    """
    joined = posts_per_owner_with_reputation(spark, base_dir, "left")
    totals = S.count_per_key(read_table(spark, base_dir, "posts"), "owner_user_id", "n").agg(
        F.sum("n").alias("total"), F.count(F.lit(1)).alias("owners")
    )
    total, owners = totals.select("total").scalar(), totals.select("owners").scalar()
    below = F.col("posts") * owners < total
    return joined.select(
        F.when(below, F.lit("belowAverage")).otherwise(F.lit("aboveAverage")).alias("bin"), "user_id", "posts", "reputation"
    )


def _write_bins(spark: SparkSession, rows: DataFrame, label: str, names: list[str]) -> DataFrame:
    path = new_output_dir(spark, label)
    O.write_named_outputs(rows, "bin", path, names)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "bin")
    return spark.read.schema(schema + ", bin string").parquet(path).select(*rows.columns)


def poster_split_by_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owners split into below-average and at-or-above-average posters; each bin its own output."""
    return _write_bins(spark, split_by_average(spark, base_dir), "poster_split", AVERAGE_BINS)


def bin_average_reputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean reputation of each poster-bin result file, all bins in one pass."""
    return L.parse_bin_lines(read_table(spark, base_dir, "tsv_lines")).groupBy("bin").agg(
        F.avg("reputation").alias("mean_reputation")
    )


def poster_cohort_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean reputation of below- versus at-or-above-average posters, end to end."""
    return split_by_average(spark, base_dir).groupBy("bin").agg(F.avg("reputation").alias("mean_reputation"))


def poster_reputation_bins(spark: SparkSession, base_dir: str, split: int = REPUTATION_SPLIT) -> DataFrame:
    """Known owners with their post counts, binned by a reputation threshold."""
    joined = posts_per_owner_with_reputation(spark, base_dir, "inner")
    rows = joined.select(
        F.when(F.col("reputation") < split, F.lit("below5000")).otherwise(F.lit("above5000")).alias("bin"),
        "user_id",
        "posts",
        "reputation",
    )
    return _write_bins(spark, rows, "poster_reputation_bins", REPUTATION_BINS)


def comment_anonymize_and_distinct(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One read of comments, two outputs: anonymised rows (shuffled) and distinct commenters.

    The comments are persisted once and both outputs derive from that copy; the two
    outputs are returned as one frame labelled by ``output``.
    """
    comments = read_table(spark, base_dir, "comments")
    # The order is drawn before persisting, because only the file scan knows each row's place.
    comments = comments.withColumn("order", FL.row_hash(comments, seed)).persist()
    try:
        root = new_output_dir(spark, "anonymize_and_distinct")
        anon = FL.anonymize(comments, ["id", "user_id"], ["creation_date"])
        O.write_ordered(anon, "order", SHUFFLED_FILES, f"{root}/anonymize")
        S.distinct_keys(comments, "user_id").write.mode("errorifexists").parquet(f"{root}/distinct")
    finally:
        comments.unpersist()
    anon_back = spark.read.schema(anon.drop("order").schema).parquet(f"{root}/anonymize")
    distinct_back = spark.read.schema("user_id bigint").parquet(f"{root}/distinct")
    cols = ["output", "user_id", "post_id", "score", "text", "creation_date", "user_display_name"]
    return (
        anon_back.withColumn("output", F.lit("anonymize"))
        .withColumn("user_id", F.lit(None).cast("bigint"))
        .unionByName(distinct_back.withColumn("output", F.lit("distinct")), allowMissingColumns=True)
        .select(*cols)
    )


# --- SQL stating each result, for DuckDB over the same tables -----------------

_SPLIT = """
WITH c AS (SELECT owner_user_id AS user_id, count(*) AS posts FROM posts WHERE owner_user_id IS NOT NULL GROUP BY 1),
m AS (SELECT avg(posts) AS mean FROM c)
SELECT CASE WHEN c.posts < m.mean THEN 'belowAverage' ELSE 'aboveAverage' END AS bin, c.user_id, c.posts, u.reputation
FROM c CROSS JOIN m LEFT JOIN users u ON u.id = c.user_id
"""

POSTER_SPLIT_BY_AVERAGE_SQL = _SPLIT

POSTER_COHORT_AVERAGE_SQL = f"""
SELECT bin, CAST(avg(reputation) AS DOUBLE) AS mean_reputation FROM ({_SPLIT}) GROUP BY bin
"""

BIN_AVERAGE_REPUTATION_SQL = """
WITH t AS (SELECT source, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f FROM tsv_lines
           WHERE starts_with(source, 'aboveAverage/') OR starts_with(source, 'belowAverage/'))
SELECT split_part(source, '/', 1) AS bin,
       CAST(avg(CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END) AS DOUBLE) AS mean_reputation
FROM t
WHERE len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
GROUP BY 1
"""

POSTER_REPUTATION_BINS_SQL = """
WITH c AS (SELECT owner_user_id AS user_id, count(*) AS posts FROM posts WHERE owner_user_id IS NOT NULL GROUP BY 1),
u AS (SELECT DISTINCT id, reputation FROM users)
SELECT CASE WHEN u.reputation < 5000 THEN 'below5000' ELSE 'above5000' END AS bin, c.user_id, c.posts, u.reputation
FROM c JOIN u ON u.id = c.user_id
"""

COMMENT_ANONYMIZE_AND_DISTINCT_SQL = """
SELECT 'anonymize' AS output, CAST(NULL AS BIGINT) AS user_id, post_id, score, text,
       CAST(creation_date AS DATE) AS creation_date, user_display_name FROM comments
UNION ALL
SELECT 'distinct' AS output, user_id, NULL, NULL, NULL, NULL, NULL
FROM (SELECT DISTINCT user_id FROM comments WHERE user_id IS NOT NULL)
"""
