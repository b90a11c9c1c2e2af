"""Input and output jobs: dump ingest with quarantine, tagged multi-input scans,
tab-separated results of earlier jobs, text and XML record round trips, record
generation, and the sharded key-value store (export, import, month partitions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.text import parse_int, parse_long
from tableworks.operators import organize as O
from tableworks.plans.organizing import POST_COMMENT_HIERARCHY_SQL, post_comment_hierarchy
from tableworks.plans.filtering import hotlist_keys
from tableworks.session import new_output_dir
from tableworks.sources import dump as D
from tableworks.sources import generate as G
from tableworks.sources import kv as KV
from tableworks.sources import lines as L
from tableworks.sources import xml_records as X
from tableworks.sources.schemas import read_table

KV_HASH_NAME = "user_reputation"
KV_HOSTS = 4
DEFAULT_MONTHS = "JAN,DEC"
GENERATION_TASKS = 4
GENERATION_ROWS_PER_TASK = 100
DEFAULT_SEED = 42


def ingest_dump(
    spark: SparkSession, lines: DataFrame, out_dir: str, entities: tuple[str, ...] = tuple(D.ENTITY_SCHEMAS), place: tuple[str, ...] = ("source_file", "line_no")
) -> dict[str, str]:
    """Parse dump lines once and write the typed tables of ``entities`` and the
    quarantine of rejected lines under ``out_dir``; returns their paths.

    The classified lines are persisted so the writes share one parse. The columns
    ``place`` say where a line is from and stay with its row.
    """
    classified = D.classify_records(lines.withColumn("entity", D.entity_of(F.col("source_file")))).persist()
    try:
        paths = {}
        for entity in entities:
            paths[entity] = f"{out_dir}/{entity}"
            D.typed_rows(classified.where(F.col("entity") == entity), entity, place).write.mode("errorifexists").parquet(paths[entity])
        paths["quarantine"] = f"{out_dir}/quarantine"
        classified.where(F.col("status") == "reject").select(*place, "line").write.mode("errorifexists").parquet(paths["quarantine"])
        return paths
    finally:
        classified.unpersist()


def user_activity(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per user: reputation by the latest user record, numbers of posts and comments, first and last of these.

    One row for each id that a user record, post or comment names. All rows are combined in
    a single aggregate, on the map side first, so a user who writes most comments does no harm.
    """
    kinds = {"posts": posts.withColumnRenamed("owner_user_id", "user_id"), "comments": comments}
    rows = users.select(F.col("id").alias("user_id"), F.struct("last_access_date", "reputation").alias("record"))
    for kind, written in kinds.items():
        rows = rows.unionByName(written.select("user_id", "creation_date", F.lit(kind).alias("kind")), allowMissingColumns=True)
    count = lambda kind: F.count_if(F.coalesce(F.col("kind") == kind, F.lit(False))).alias(kind)
    return rows.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.max("record").alias("record"), *map(count, kinds), F.min("creation_date").alias("first_activity"), F.max("creation_date").alias("last_activity")
    ).select("user_id", "record.reputation", *kinds, "first_activity", "last_activity")


def dump_files_user_activity(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder of dump files, plain or gzip, and report each user's posts, comments and active period.

    The typed tables and the quarantine of rejected lines, each with its file, are written
    under the new folder ``out_dir``.
    """
    lines = L.scan_lines(spark, {"dump": folder}).select(F.col("path").alias("source_file"), "line")
    paths = ingest_dump(spark, lines, out_dir or new_output_dir(spark, "dump_files"), place=("source_file",))
    return user_activity(*[spark.read.schema(D.ENTITY_SCHEMAS[e]).parquet(paths[e]) for e in ("users", "posts", "comments")])


def _ingest_one(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    lines = read_table(spark, base_dir, "dump_lines").where(F.col("source_file").endswith(D.ENTITY_FILE_SUFFIX[entity]))
    paths = ingest_dump(spark, lines, new_output_dir(spark, f"dump_{entity}"), (entity,))
    schema = D.typed_rows(D.classify_records(lines), entity).schema
    return spark.read.schema(schema).parquet(paths[entity])


def dump_ingest_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed comments from the comment dump lines, with each record's file and line."""
    return _ingest_one(spark, base_dir, "comments")


def dump_ingest_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed posts from the post dump lines, with each record's file and line."""
    return _ingest_one(spark, base_dir, "posts")


def dump_ingest_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed users from the user dump lines, with each record's file and line."""
    return _ingest_one(spark, base_dir, "users")


def dump_ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dump record line that cannot become a typed row, as stored."""
    return D.rejected_lines(read_table(spark, base_dir, "dump_lines"))


def dump_ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dump file: record lines, typed rows, rejects and rows with unparseable values."""
    return D.ingest_summary(read_table(spark, base_dir, "dump_lines"))


def anonymized_comment_dump(spark: SparkSession, base_dir: str, files: int = 4, seed: int = DEFAULT_SEED) -> DataFrame:
    """The comment dump as flat XML records without ids and times of day, in random order, for publishing."""
    path = new_output_dir(spark, "anonymized_dump")
    comments = read_table(spark, base_dir, "dump_lines").where(F.col("source_file").endswith(D.ENTITY_FILE_SUFFIX["comments"]))
    D.write_anonymized(comments, path, files, seed)
    return L.read_lines(spark, path)


def multi_source_line_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dump lines and tab-separated result lines in one frame, marked by origin."""
    return L.label_lines(
        {
            "dump": (read_table(spark, base_dir, "dump_lines"), "source_file", "line"),
            "tsv": (read_table(spark, base_dir, "tsv_lines"), "source", "line"),
        }
    )


def tsv_bins_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the poster-bin result files."""
    return L.parse_bin_lines(read_table(spark, base_dir, "tsv_lines"))


def keyed_records_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key and record columns of the keyed result files."""
    return L.parse_keyed_lines(read_table(spark, base_dir, "tsv_lines"))


def user_location_tsv_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users written as ``id<TAB>location`` text lines and read back."""
    path = new_output_dir(spark, "user_location_tsv")
    L.write_delimited(read_table(spark, base_dir, "users"), "id", "location", path)
    return L.read_lines(spark, path)


def post_comment_xml_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts with nested comments stored as one XML element per line and read back."""
    nested = post_comment_hierarchy(spark, base_dir)
    path = new_output_dir(spark, "post_comment_xml")
    X.write_xml_records(nested, "post", "comment", path)
    return X.read_xml_records(spark, path, nested.schema, "post", "comment")


def random_comment_generation(
    spark: SparkSession,
    base_dir: str,
    tasks: int = GENERATION_TASKS,
    rows_per_task: int = GENERATION_ROWS_PER_TASK,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Random valid comment records from the hot word list, written as one file per task."""
    rows = G.generate_comments(spark, hotlist_keys(spark, base_dir), tasks, rows_per_task, seed)
    path = new_output_dir(spark, "generated_comments")
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _winning_users(spark: SparkSession, base_dir: str, required: list[str]) -> DataFrame:
    users = read_table(spark, base_dir, "users").select("id", "reputation", "last_access_date")
    for c in required:
        users = users.where(F.col(c).isNotNull())
    return O.latest_per_key(users, "id", [F.col("last_access_date"), F.col("reputation")])


def reputation_kv_export(
    spark: SparkSession, base_dir: str, hash_name: str = KV_HASH_NAME, hosts: int = KV_HOSTS, target: str | None = None, stored: str | None = None
) -> DataFrame:
    """Upsert each user's reputation into a named hash of the sharded store.

    The store's new contents are written to the new folder ``target``; ``stored`` is the
    folder of its earlier contents, if any. Returns the entries of the hash.
    """
    entries = KV.kv_entries(_winning_users(spark, base_dir, ["id", "reputation"]), "id", "reputation", hash_name, hosts)
    old = None if stored is None else spark.read.schema(KV.STORE_SCHEMA).parquet(stored)
    target = target or new_output_dir(spark, "kv_store")
    KV.write_store(KV.upsert_entries(old, entries), target)
    return KV.read_store(spark, target, [hash_name]).select("shard", "hash_name", "field", "value")


def reputation_kv_import(spark: SparkSession, base_dir: str, hash_name: str = KV_HASH_NAME) -> DataFrame:
    """Every field and value of one named hash, from every host of the store, each host read by tasks of its own.

    Nothing is de-duplicated: the same field on two hosts gives two rows.
    """
    store = new_output_dir(spark, "kv_hosts")
    KV.write_by_host(read_table(spark, base_dir, "kv_entries").where(F.col("hash_name") == hash_name), store)
    return KV.read_hosts(spark, store, hash_name)


def _monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's reputation under the month of last access."""
    return _winning_users(spark, base_dir, ["id", "reputation", "last_access_date"]).select(KV.month_name(F.col("last_access_date")).alias("month"), "id", "reputation")


def month_partition_write(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """User reputations stored under the month of last access, two months per host, in the new folder ``target``."""
    target = target or new_output_dir(spark, "month_partitions")
    KV.write_months(KV.with_shard(_monthly(spark, base_dir)), target)
    return spark.read.schema(KV.MONTH_SCHEMA).parquet(target).select("month", "shard", "id", "reputation")


def _journal_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each host holds after all writes: ``newest(written_at, write_id, value)`` of each hash and field."""
    newest = F.max(F.struct("written_at", "write_id", "value")).alias("newest")
    return read_table(spark, base_dir, "kv_writes").groupBy("host", "hash_name", "field").agg(newest).where("newest.value IS NOT NULL")


def _journal_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """The month entry that the write journal leaves for each user: the newest one over all hosts and months."""
    return (
        _journal_copies(spark, base_dir).where(F.col("hash_name").isin(KV.MONTHS))
        .select("newest", F.col("hash_name").alias("month"), parse_long("field").alias("id"), parse_int("newest.value").alias("reputation"))
        .where("id IS NOT NULL AND reputation IS NOT NULL")
        .groupBy("id").agg(F.max(F.struct("newest.written_at", "newest.write_id", "month", "reputation")).alias("last"))
        .select("last.month", "id", "last.reputation")
    )


def month_store_update(spark: SparkSession, base_dir: str, target: str | None = None, stored: str | None = None) -> DataFrame:
    """The month store brought up to date with the users table, each user under one month only.

    The new contents are written to the new folder ``target``, and ``stored`` is the folder
    of the earlier ones; the first run takes what the write journal left. ``change`` says
    what the load did to the entry.
    """
    old = _journal_months(spark, base_dir) if stored is None else spark.read.schema(KV.MONTH_SCHEMA).parquet(stored)
    target = target or new_output_dir(spark, "month_store")
    KV.write_months(KV.update_months(old, _monthly(spark, base_dir)), target)
    return spark.read.schema(KV.MONTH_SCHEMA).parquet(target).select("month", "shard", "id", "reputation", "change")


def reputation_store_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current value of every field of the store, and how many stale copies other hosts hold.

    The stale copies are also written, with their hosts, to the folder ``stale`` beside the result, for removal.
    """
    copy = F.struct("newest.written_at", "newest.write_id", "newest.value", "host")
    # A field has one copy on a host at most, so these lists are as short as the list of hosts.
    fields = _journal_copies(spark, base_dir).groupBy("hash_name", "field").agg(F.sort_array(F.collect_list(copy), asc=False).alias("copies"))
    path = new_output_dir(spark, "reconciled")
    fields.write.parquet(f"{path}/fields")
    fields = spark.read.schema(fields.schema).parquet(f"{path}/fields")
    stale = fields.select("hash_name", "field", F.inline(F.slice("copies", F.lit(2), F.size("copies"))))
    stale.select("host", "hash_name", "field", "value", "written_at").write.parquet(f"{path}/stale")
    now = F.col("copies")[0]
    return fields.select(
        "hash_name", "field", now["value"].alias("value"), now["host"].alias("host"), now["written_at"].alias("written_at"),
        (F.size("copies") - 1).cast("bigint").alias("stale_copies"),
    )


def month_partition_read(spark: SparkSession, base_dir: str, months: str = DEFAULT_MONTHS) -> DataFrame:
    """Reputations for the requested months only; the month filter reaches the scan."""
    names = KV.parse_months(months)
    return KV.month_entries(read_table(spark, base_dir, "kv_entries"), names)


# --- SQL stating each result, for DuckDB over the same tables -----------------

MULTI_SOURCE_LINE_SCAN_SQL = """
SELECT 'dump' AS origin, source_file AS path, line FROM dump_lines
UNION ALL SELECT 'tsv' AS origin, source AS path, line FROM tsv_lines
"""

TSV_BINS_SCAN_SQL = """
WITH t AS (SELECT source, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f FROM tsv_lines
           WHERE starts_with(source, 'aboveAverage/') OR starts_with(source, 'belowAverage/'))
SELECT split_part(source, '/', 1) AS bin, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS posts,
       CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS reputation
FROM t
WHERE len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""

KEYED_RECORDS_SCAN_SQL = """
SELECT split_part(substr(source, 7), '/', 1) AS dataset,
       substr(line, 1, strpos(line, chr(9)) - 1) AS key,
       substr(line, strpos(line, chr(9)) + 1) AS record
FROM tsv_lines WHERE starts_with(source, 'keyed/') AND strpos(line, chr(9)) > 1
"""

USER_LOCATION_TSV_WRITE_SQL = "SELECT CAST(id AS VARCHAR) || chr(9) || coalesce(location, '') AS line FROM users"

REPUTATION_KV_IMPORT_SQL = "SELECT host, field, value FROM kv_entries WHERE hash_name = 'user_reputation'"

MONTH_PARTITION_WRITE_SQL = """
WITH w AS (SELECT * FROM (
  SELECT id, reputation, last_access_date,
         row_number() OVER (PARTITION BY id ORDER BY last_access_date DESC, reputation DESC) AS rn
  FROM users WHERE id IS NOT NULL AND reputation IS NOT NULL AND last_access_date IS NOT NULL) WHERE rn = 1)
SELECT upper(strftime(last_access_date, '%b')) AS month, CAST((month(last_access_date) - 1) // 2 AS INTEGER) AS shard,
       id, reputation
FROM w
"""

MONTH_STORE_UPDATE_SQL = f"""
WITH c AS (SELECT * FROM kv_writes WHERE hash_name IN ('JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC')
           QUALIFY row_number() OVER (PARTITION BY host, hash_name, field ORDER BY written_at DESC, write_id DESC) = 1),
v AS (SELECT hash_name AS month, TRY_CAST(field AS BIGINT) AS id, TRY_CAST(value AS INTEGER) AS reputation, written_at, write_id
      FROM c WHERE regexp_full_match(field, '-?[0-9]+') AND regexp_full_match(value, '-?[0-9]+')),
o AS (SELECT * FROM v WHERE id IS NOT NULL AND reputation IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, write_id DESC) = 1),
n AS ({MONTH_PARTITION_WRITE_SQL}),
b AS (SELECT coalesce(n.month, o.month) AS month, coalesce(n.id, o.id) AS id, coalesce(n.reputation, o.reputation) AS reputation,
             CASE WHEN n.id IS NULL THEN 'kept' WHEN o.id IS NULL THEN 'added' WHEN n.month <> o.month THEN 'moved'
                  WHEN n.reputation <> o.reputation THEN 'updated' ELSE 'kept' END AS change
      FROM n FULL JOIN o ON n.id = o.id)
SELECT month, CAST((month(strptime('2000 ' || month, '%Y %b')) - 1) // 2 AS INTEGER) AS shard, id, reputation, change FROM b
"""

REPUTATION_STORE_RECONCILE_SQL = """
WITH c AS (SELECT * FROM kv_writes QUALIFY row_number() OVER (PARTITION BY host, hash_name, field ORDER BY written_at DESC, write_id DESC) = 1)
SELECT hash_name, field, value, host, written_at, count(*) OVER (PARTITION BY hash_name, field) - 1 AS stale_copies
FROM c WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hash_name, field ORDER BY written_at DESC, write_id DESC) = 1
"""

MONTH_PARTITION_READ_SQL = """
SELECT CAST(CASE hash_name WHEN 'JAN' THEN 0 WHEN 'DEC' THEN 11 END AS INTEGER) AS month,
       TRY_CAST(field AS BIGINT) AS id, TRY_CAST(value AS INTEGER) AS reputation
FROM kv_entries
WHERE hash_name IN ('JAN', 'DEC') AND regexp_full_match(field, '-?[0-9]+') AND regexp_full_match(value, '-?[0-9]+')
  AND TRY_CAST(field AS BIGINT) IS NOT NULL AND TRY_CAST(value AS INTEGER) IS NOT NULL
"""

POST_COMMENT_XML_ROUNDTRIP_SQL = POST_COMMENT_HIERARCHY_SQL
