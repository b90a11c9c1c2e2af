"""Declared schemas of the site's tables, so no job infers a schema at read time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _struct(
    ("id", _L), ("reputation", _I), ("creation_date", _TS), ("display_name", _S),
    ("last_access_date", _TS), ("website_url", _S), ("location", _S), ("about_me", _S),
    ("views", _I), ("up_votes", _I), ("down_votes", _I), ("email_hash", _S), ("age", _I),
    ("profile_image_url", _S),
)

POSTS = _struct(
    ("id", _L), ("post_type_id", _I), ("parent_id", _L), ("accepted_answer_id", _L),
    ("creation_date", _TS), ("score", _I), ("view_count", _I), ("body", _S),
    ("owner_user_id", _L), ("owner_display_name", _S), ("last_editor_user_id", _L),
    ("last_editor_display_name", _S), ("last_edit_date", _TS), ("last_activity_date", _TS),
    ("title", _S), ("tags", _S), ("answer_count", _I), ("comment_count", _I),
    ("favorite_count", _I), ("closed_date", _TS), ("community_owned_date", _TS),
)

COMMENTS = _struct(
    ("id", _L), ("post_id", _L), ("score", _I), ("text", _S), ("creation_date", _TS),
    ("user_id", _L), ("user_display_name", _S),
)

DUMP_LINES = _struct(("source_file", _S), ("line_no", _L), ("line", _S))
TSV_LINES = _struct(("source", _S), ("line", _S))
KV_ENTRIES = _struct(("host", _S), ("hash_name", _S), ("field", _S), ("value", _S))
KV_WRITES = _struct(("write_id", _L), ("written_at", _TS), ("host", _S), ("hash_name", _S), ("field", _S), ("value", _S))
HOTLIST = _struct(("word", _S))

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "posts": POSTS,
    "comments": COMMENTS,
    "dump_lines": DUMP_LINES,
    "tsv_lines": TSV_LINES,
    "kv_entries": KV_ENTRIES,
    "kv_writes": KV_WRITES,
    "hotlist": HOTLIST,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the site's Parquet tables under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
