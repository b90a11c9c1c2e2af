"""Text expressions: trimming, tokenising, entity decoding and strict number parsing.

All of them are built from Spark's own string functions so they run inside
whole-stage code generation, with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the Java and RE2 ``\s`` class sees it: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"
NON_WHITESPACE_RUN = r"[^ \t\n\x0B\f\r]+"

# The common HTML entities decoded by text summaries, in the order they are
# replaced; ``&amp;`` comes last so that ``&amp;lt;`` decodes to ``&lt;`` only.
BASIC_ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&apos;", "'"),
    ("&amp;", "&"),
]

WHOLE_NUMBER = r"^-?[0-9]+\z"
DUMP_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: str | Column) -> Column:
    """Remove every character at or below U+0020 from both ends.

    Spark's ``trim`` removes spaces only; tabs, CR and LF count here too.
    """
    return F.regexp_replace(col_of(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def strip_one_trailing_cr(c: str | Column) -> Column:
    """Drop one carriage return at the end of a line, as left by CR LF files."""
    return F.regexp_replace(col_of(c), r"\r\z", "")


def whitespace_tokens(c: str | Column) -> Column:
    """The maximal runs of non-white-space characters; never an empty token."""
    return F.regexp_extract_all(col_of(c), F.lit(NON_WHITESPACE_RUN), 0)


def decode_basic_entities(c: str | Column) -> Column:
    """Decode the common HTML entities once, ``&amp;`` last."""
    out = col_of(c)
    for entity, char in BASIC_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def parse_long(c: str | Column) -> Column:
    """A strict whole number (optional minus, digits) within the long range, else null."""
    c = col_of(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("bigint"))


def parse_int(c: str | Column) -> Column:
    """A strict whole number within the int range, else null."""
    c = col_of(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("int"))


def parse_dump_timestamp(c: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS`` naming a real calendar time, else null."""
    c = col_of(c)
    return F.when(c.rlike(DUMP_TIMESTAMP), c.try_cast("timestamp_ntz"))


def code_point_length(c: str | Column) -> Column:
    """Length in Unicode code points (an emoji counts once), as Spark's ``length``."""
    return F.char_length(col_of(c))
