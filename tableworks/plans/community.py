"""Community jobs: the best answerers of each tag, how long sign-up cohorts stay
active, references between records that lead nowhere, influence among users, and search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.operators import graph as G
from tableworks.operators import search as SE
from tableworks.session import new_output_dir
from tableworks.sources.schemas import read_table

ANSWERERS_PER_TAG = 10
POSTS_PER_TASK = 50_000
POST_FIELDS = ["parent_id", "accepted_answer_id"]
USER_FIELDS = ["owner_user_id", "last_editor_user_id"]


def _once_per_id(spark: SparkSession, base_dir: str, table: str, *columns: str) -> DataFrame:
    """A table's rows without their repeats, which are equal in ``id``."""
    return read_table(spark, base_dir, table).select("id", *columns).dropDuplicates(["id"])


def tag_top_answerers(spark: SparkSession, base_dir: str, top: int = ANSWERERS_PER_TAG) -> DataFrame:
    """The best answerers of each tag by the total score of their answers.

    Answers are combined per question and owner before they meet the question's tags, so
    a question with very many answers costs no more than it has answerers.
    """
    posts = _once_per_id(spark, base_dir, "posts", "post_type_id", "parent_id", "owner_user_id", "score", "tags")
    tags = F.array_distinct(F.regexp_extract_all(F.lower("tags"), F.lit("<([^>]+)>"), 1))
    questions = posts.where("post_type_id = 1").select("id", tags.alias("tags"))
    answers = posts.where("post_type_id = 2 AND owner_user_id IS NOT NULL AND parent_id IS NOT NULL")
    combined = answers.groupBy("parent_id", F.col("owner_user_id").alias("user_id")).agg(F.count("*").alias("n"), F.sum("score").alias("sum"))
    per_tag = (
        combined.join(questions, combined["parent_id"] == questions["id"])
        .select(F.explode("tags").alias("tag"), "user_id", "n", "sum")
        .groupBy("tag", "user_id")
        .agg(F.sum("n").alias("answers"), F.sum("sum").alias("total_score"))
    )
    best_first = Window.partitionBy("tag").orderBy(F.desc("total_score"), F.desc("answers"), "user_id")
    return per_tag.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top).select("tag", "rank", "user_id", "answers", "total_score")


def signup_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users of each sign-up month posted or commented in each month after it."""
    month = lambda c: F.trunc(c, "month")
    members = read_table(spark, base_dir, "users").groupBy("id").agg(month(F.min("creation_date")).alias("cohort_month"))
    sizes = members.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    activity = [(read_table(spark, base_dir, "posts"), "owner_user_id"), (read_table(spark, base_dir, "comments"), "user_id")]
    posts, comments = (rows.where(F.col(user).isNotNull()).select(F.col(user).alias("id"), month("creation_date").alias("month")) for rows, user in activity)
    offset = F.months_between("month", "cohort_month").cast("int")
    active = (
        posts.unionByName(comments).distinct().join(members, "id").where("month >= cohort_month")
        .groupBy("cohort_month", offset.alias("month_offset")).agg(F.count("*").alias("active_users"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention")
    )


def broken_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """References in posts and comments to missing users or posts, and accepted answers of other questions."""
    posts = _once_per_id(spark, base_dir, "posts", *POST_FIELDS, *USER_FIELDS)
    comments = _once_per_id(spark, base_dir, "comments", "post_id", "user_id")
    users = read_table(spark, base_dir, "users").select(F.col("id").alias("target_id")).distinct()

    def references(rows: DataFrame, table: str, fields: list[str]) -> DataFrame:
        each: list[Column] = [F.struct(F.lit(f).alias("field"), F.col(f).alias("target_id")) for f in fields]
        return rows.select(F.lit(table).alias("source_table"), F.col("id").alias("record_id"), F.inline(F.array(*each))).where("target_id IS NOT NULL")

    to_users = references(posts, "posts", USER_FIELDS).unionByName(references(comments, "comments", ["user_id"]))
    lost_users = to_users.join(users, "target_id", "left_anti").withColumn("problem", F.lit("missing"))
    to_posts = references(posts, "posts", POST_FIELDS).unionByName(references(comments, "comments", ["post_id"]))
    targets = posts.select(F.col("id").alias("target_id"), F.col("parent_id").alias("answers"), F.lit(True).alias("found"))
    other_answer = (F.col("field") == "accepted_answer_id") & ~F.col("answers").eqNullSafe(F.col("record_id"))
    problem = F.when(F.col("found").isNull(), "missing").when(other_answer, "not its answer")
    lost_posts = to_posts.join(targets, "target_id", "left").withColumn("problem", problem).where("problem IS NOT NULL")
    columns = ["source_table", "record_id", "field", "target_id", "problem"]
    return lost_users.select(*columns).unionByName(lost_posts.select(*columns))


def broken_reference_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of broken references for each table, field and problem."""
    return broken_references(spark, base_dir).groupBy("source_table", "field", "problem").agg(F.count("*").alias("failures"))


def user_influence_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users by their influence in the network of who answers and comments on whom.

    A comment links its author to the post's owner, an answer the asker to the answerer.
    """
    posts = _once_per_id(spark, base_dir, "posts", "parent_id", "owner_user_id")
    owners = posts.select(F.col("id").alias("about"), F.col("owner_user_id").alias("owner")).where("owner IS NOT NULL")
    comments = _once_per_id(spark, base_dir, "comments", "post_id", "user_id").select(F.col("post_id").alias("about"), F.col("user_id").alias("author"), F.lit(True).alias("comment"))
    answers = posts.select(F.col("parent_id").alias("about"), F.col("owner_user_id").alias("author"), F.lit(False).alias("comment"))
    # Counted per post and author first, so a post with very many comments costs no more than it has authors.
    written = comments.unionByName(answers).where("author IS NOT NULL AND about IS NOT NULL").groupBy("about", "author", "comment").agg(F.count("*").alias("n"))
    links = written.join(owners, "about").where("author != owner")
    source, target = (F.when(F.col("comment"), x).otherwise(y) for x, y in ((F.col("author"), F.col("owner")), (F.col("owner"), F.col("author"))))
    return G.influence(links.groupBy(source.alias("a"), target.alias("b")).agg(F.sum("n").alias("weight"))).withColumnRenamed("node", "user_id")


def post_search(spark: SparkSession, base_dir: str, words: str = "headset bearing squeak", top: int = 20, index: str | None = None) -> DataFrame:
    """The posts that match the search words best: ``rank, post_id, score``.

    ``index`` is the folder of an index that an earlier call of ``build_post_index`` wrote; without one, it is built first.
    """
    return SE.search(spark, index or build_post_index(spark, base_dir), words, top).withColumnRenamed("doc_id", "post_id")


def build_post_index(spark: SparkSession, base_dir: str) -> str:
    """Index the words of all titles and bodies; returns the index's folder."""
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("body", F.lit("")))
    path = new_output_dir(spark, "post_index")
    posts = read_table(spark, base_dir, "posts").select("id", "title", "body")
    # Whole texts move here: the number of tasks follows that of the posts, so that none holds more of them in a larger table.
    tasks = max(spark.sparkContext.defaultParallelism, -(-posts.count() // POSTS_PER_TASK))
    SE.write_index(posts.repartition(tasks, "id").dropDuplicates(["id"]).select(F.col("id").alias("doc_id"), SE.markup_to_spaces(text).alias("text")), path)
    return path


# --- SQL stating each result, for DuckDB over the same tables -----------------

TAG_TOP_ANSWERERS_SQL = """
WITH p AS (SELECT DISTINCT id, post_type_id, parent_id, owner_user_id, score, tags FROM posts),
q AS (SELECT DISTINCT id, unnest(regexp_extract_all(lower(tags), '<([^>]+)>', 1)) AS tag FROM p WHERE post_type_id = 1),
s AS (SELECT tag, owner_user_id AS user_id, count(*) AS answers, CAST(sum(score) AS BIGINT) AS total_score
      FROM p JOIN q ON p.parent_id = q.id WHERE post_type_id = 2 AND owner_user_id IS NOT NULL GROUP BY ALL)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY total_score DESC, answers DESC, user_id) AS rank, user_id, answers, total_score
FROM s QUALIFY rank <= 10
"""

SIGNUP_COHORT_RETENTION_SQL = """
WITH u AS (SELECT id, CAST(date_trunc('month', min(creation_date)) AS DATE) AS cohort_month FROM users GROUP BY id),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM u GROUP BY ALL),
a AS (SELECT owner_user_id AS id, CAST(date_trunc('month', creation_date) AS DATE) AS month FROM posts
      UNION SELECT user_id, CAST(date_trunc('month', creation_date) AS DATE) FROM comments),
m AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS month_offset, count(*) AS active_users
      FROM a JOIN u USING (id) WHERE month >= cohort_month GROUP BY ALL)
SELECT cohort_month, month_offset, cohort_size, active_users, active_users / cohort_size AS retention FROM m JOIN n USING (cohort_month)
"""

BROKEN_REFERENCES_SQL = """
WITH p AS (SELECT DISTINCT id, parent_id, accepted_answer_id, owner_user_id, last_editor_user_id FROM posts),
c AS (SELECT DISTINCT id, post_id, user_id FROM comments),
r AS (SELECT 'posts' AS source_table, id AS record_id, 'parent_id' AS field, parent_id AS target_id, FALSE AS to_user FROM p
      UNION ALL SELECT 'posts', id, 'accepted_answer_id', accepted_answer_id, FALSE FROM p
      UNION ALL SELECT 'posts', id, 'owner_user_id', owner_user_id, TRUE FROM p
      UNION ALL SELECT 'posts', id, 'last_editor_user_id', last_editor_user_id, TRUE FROM p
      UNION ALL SELECT 'comments', id, 'post_id', post_id, FALSE FROM c
      UNION ALL SELECT 'comments', id, 'user_id', user_id, TRUE FROM c)
SELECT source_table, record_id, field, target_id, 'missing' AS problem FROM r
WHERE target_id IS NOT NULL AND NOT CASE WHEN to_user THEN target_id IN (SELECT id FROM users) ELSE target_id IN (SELECT id FROM posts) END
UNION ALL
SELECT source_table, record_id, field, target_id, 'not its answer' FROM r JOIN p ON p.id = r.target_id
WHERE field = 'accepted_answer_id' AND p.parent_id IS DISTINCT FROM record_id
"""

BROKEN_REFERENCE_COUNTS_SQL = f"SELECT source_table, field, problem, count(*) AS failures FROM ({BROKEN_REFERENCES_SQL}) GROUP BY ALL"
