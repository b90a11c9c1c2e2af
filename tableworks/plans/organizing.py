"""Organising jobs: globally sorted user files, shuffled anonymised comments,
posts with nested comments, questions with nested answers, users partitioned by
year, tag bins of posts, and one current row per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.operators import filters as FL
from tableworks.operators import organize as O
from tableworks.session import new_output_dir
from tableworks.sources.schemas import USERS, read_table

SORTED_FILES = 5
SHUFFLED_FILES = 4
DEFAULT_SEED = 42
COMMENT_FIELDS = ["id", "user_id", "score", "creation_date", "text"]
ANSWER_FIELDS = ["id", "owner_user_id", "score", "creation_date", "body"]
ORDER_COLUMNS = ["id", "last_access_date", "reputation", "creation_date", "display_name", "location"]
YEAR_COLUMNS = ["id", "reputation", "display_name", "last_access_date", "location"]

# Named bins of tagged posts: a tag (case-insensitive) or a word in the body.
TAG_BINS = {"wheels-tag": "wheels", "chain-tag": "chain", "weight-tag": "weight", "pedals-tag": "pedals"}
BODY_BIN = ("bike-post", "bike")


def users_total_order_by_last_access(spark: SparkSession, base_dir: str, files: int = SORTED_FILES) -> DataFrame:
    """Users sorted by last access (then id) into contiguous files, read back with positions."""
    users = read_table(spark, base_dir, "users").where(F.col("last_access_date").isNotNull()).select(*ORDER_COLUMNS)
    path = new_output_dir(spark, "users_by_last_access")
    O.write_total_order(users, ["last_access_date", "id"], files, path)
    return O.read_with_positions(spark, path, users.schema)


def _anonymized(comments: DataFrame) -> DataFrame:
    return FL.anonymize(comments, ["id", "user_id"], ["creation_date"])


def anonymized_shuffled_comments(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, files: int = SHUFFLED_FILES) -> DataFrame:
    """Comments without ids, dated to the day, written in a seeded random order."""
    anon = _anonymized(read_table(spark, base_dir, "comments"))
    path = new_output_dir(spark, "anonymized_comments")
    O.write_shuffled(anon, files, seed, path)
    return spark.read.schema(anon.schema).parquet(path)


def post_comment_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post with its comments nested as a list sorted by comment id."""
    posts = read_table(spark, base_dir, "posts").select("id", "post_type_id", "title")
    comments = read_table(spark, base_dir, "comments")
    return O.nest_children(posts, comments, "id", "post_id", COMMENT_FIELDS, "comments")


def question_answer_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each question with its answers nested as a list sorted by answer id."""
    posts = read_table(spark, base_dir, "posts")
    questions = posts.where(F.col("post_type_id") == 1).select("id", "title", "tags")
    answers = posts.where(F.col("post_type_id").isNull() | (F.col("post_type_id") != 1))
    return O.nest_children(questions, answers, "id", "parent_id", ANSWER_FIELDS, "answers")


def users_partitioned_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users written to one folder per year of last access, read back with the year."""
    users = read_table(spark, base_dir, "users").where(F.col("last_access_date").isNotNull())
    rows = users.select(F.year("last_access_date").alias("year"), *YEAR_COLUMNS)
    path = new_output_dir(spark, "users_by_year")
    O.write_partitioned(rows, "year", path)
    schema = T.StructType([f for f in rows.schema.fields if f.name != "year"] + [T.StructField("year", T.IntegerType())])
    return spark.read.schema(schema).parquet(path).select("year", *YEAR_COLUMNS)


def tag_bins(posts: DataFrame) -> DataFrame:
    """``bin, id, title, tags``: one row per distinct (bin, post) for tagged posts."""
    tagged = posts.where(F.col("tags").isNotNull())
    names = F.regexp_extract_all(F.lower("tags"), F.lit("<([^>]*)>"), 1)
    bins = {b: F.array_contains(names, t) for b, t in TAG_BINS.items()}
    bins[BODY_BIN[0]] = F.coalesce(F.lower("body").contains(BODY_BIN[1]), F.lit(False))
    return (
        tagged.select(F.explode(O.bin_labels(bins)).alias("bin"), "id", "title", "tags")
        .dropDuplicates(["bin", "id"])
    )


def post_tag_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged posts copied into named bins by tag and body word; each bin its own output."""
    rows = tag_bins(read_table(spark, base_dir, "posts"))
    path = new_output_dir(spark, "post_tag_bins")
    O.write_named_outputs(rows, "bin", path, [*TAG_BINS, BODY_BIN[0]])
    return spark.read.schema("id bigint, title string, tags string, bin string").parquet(path).select("bin", "id", "title", "tags")


def users_latest_upsert(spark: SparkSession, base_dir: str, target: str | None = None, stored: str | None = None) -> DataFrame:
    """Merge all user records into a current users table: one row per id, newest wins.

    The merged table is written to the new folder ``target``; ``stored`` is the folder of
    the table so far, if there is one. Merging the same records again changes nothing.
    """
    old = None if stored is None else spark.read.schema(USERS).parquet(stored)
    target = target or new_output_dir(spark, "users_current")
    O.merge_latest(old, read_table(spark, base_dir, "users"), "id", ["last_access_date", "reputation"]).write.mode("errorifexists").parquet(target)
    return spark.read.schema(USERS).parquet(target)


# --- SQL stating each result, for DuckDB over the same tables -----------------

USERS_TOTAL_ORDER_BY_LAST_ACCESS_SQL = """
SELECT row_number() OVER (ORDER BY last_access_date, id) AS position,
       id, last_access_date, reputation, creation_date, display_name, location
FROM users WHERE last_access_date IS NOT NULL
"""

ANONYMIZED_SHUFFLED_COMMENTS_SQL = """
SELECT post_id, score, text, CAST(creation_date AS DATE) AS creation_date, user_display_name FROM comments
"""

POST_COMMENT_HIERARCHY_SQL = """
WITH p AS (SELECT DISTINCT id, post_type_id, title FROM posts),
c AS (SELECT DISTINCT id, post_id, user_id, score, creation_date, text FROM comments),
n AS (SELECT post_id, list({'id': id, 'user_id': user_id, 'score': score, 'creation_date': creation_date, 'text': text}
                          ORDER BY id) AS comments
      FROM c GROUP BY post_id)
SELECT p.id, p.post_type_id, p.title,
       CASE WHEN n.comments IS NULL THEN [] ELSE n.comments END AS comments
FROM p LEFT JOIN n ON n.post_id = p.id
"""

QUESTION_ANSWER_HIERARCHY_SQL = """
WITH p AS (SELECT DISTINCT * FROM posts),
q AS (SELECT id, title, tags FROM p WHERE post_type_id = 1),
a AS (SELECT parent_id, list({'id': id, 'owner_user_id': owner_user_id, 'score': score,
                             'creation_date': creation_date, 'body': body} ORDER BY id) AS answers
      FROM p WHERE (post_type_id IS NULL OR post_type_id <> 1) AND parent_id IS NOT NULL GROUP BY parent_id)
SELECT q.id, q.title, q.tags, CASE WHEN a.answers IS NULL THEN [] ELSE a.answers END AS answers
FROM q LEFT JOIN a ON a.parent_id = q.id
"""

USERS_PARTITIONED_BY_YEAR_SQL = """
SELECT CAST(year(last_access_date) AS INTEGER) AS year, id, reputation, display_name, last_access_date, location
FROM users WHERE last_access_date IS NOT NULL
"""

POST_TAG_BINS_SQL = """
WITH t AS (SELECT DISTINCT id, title, tags, body, regexp_extract_all(lower(tags), '<([^>]*)>', 1) AS names
           FROM posts WHERE tags IS NOT NULL)
SELECT DISTINCT bin, id, title, tags FROM (
  SELECT 'wheels-tag' AS bin, * FROM t WHERE list_contains(names, 'wheels')
  UNION ALL SELECT 'chain-tag', * FROM t WHERE list_contains(names, 'chain')
  UNION ALL SELECT 'weight-tag', * FROM t WHERE list_contains(names, 'weight')
  UNION ALL SELECT 'pedals-tag', * FROM t WHERE list_contains(names, 'pedals')
  UNION ALL SELECT 'bike-post', * FROM t WHERE contains(lower(body), 'bike'))
"""

USERS_LATEST_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_access_date DESC NULLS LAST, reputation DESC) AS rn
  FROM users)
WHERE rn = 1
"""


def question_answer_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per question: answers found, their best score, and the accepted answer's score.

    Posts are one row per distinct id. Answers (every post that is not a question)
    are counted per parent on the map side before the join with the questions, so
    a question with a third of all answers costs one partial row per task. The
    accepted answer is looked up by id among all posts; it is null when that post
    does not exist.
    """
    posts = read_table(spark, base_dir, "posts").dropDuplicates(["id"])
    questions = posts.where(F.col("post_type_id") == 1).select("id", "accepted_answer_id")
    answers = (
        posts.where((F.col("post_type_id").isNull() | (F.col("post_type_id") != 1)) & F.col("parent_id").isNotNull())
        .groupBy(F.col("parent_id").alias("__qid"))
        .agg(F.count(F.lit(1)).alias("answers"), F.max("score").alias("best_answer_score"))
    )
    scores = posts.select(F.col("id").alias("__aid"), F.col("score").alias("accepted_answer_score"))
    return (
        questions.join(answers, F.col("id") == F.col("__qid"), "left")
        .join(scores, F.col("accepted_answer_id") == F.col("__aid"), "left")
        .select(
            "id",
            F.coalesce("answers", F.lit(0)).alias("answers"),
            "best_answer_score",
            "accepted_answer_id",
            "accepted_answer_score",
        )
    )


QUESTION_ANSWER_STATS_SQL = """
WITH p AS (SELECT DISTINCT * FROM posts),
q AS (SELECT id, accepted_answer_id FROM p WHERE post_type_id = 1),
a AS (SELECT parent_id, count(*) AS answers, max(score) AS best_answer_score FROM p
      WHERE (post_type_id IS NULL OR post_type_id <> 1) AND parent_id IS NOT NULL GROUP BY parent_id)
SELECT q.id, coalesce(a.answers, 0) AS answers, a.best_answer_score, q.accepted_answer_id,
       s.score AS accepted_answer_score
FROM q LEFT JOIN a ON a.parent_id = q.id LEFT JOIN p s ON s.id = q.accepted_answer_id
"""
