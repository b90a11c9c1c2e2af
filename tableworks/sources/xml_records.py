"""Nested records stored as one XML element per line, and read back.

Each record is written as ``<tag a="..." ...><child b="..." .../>...</tag>``: scalar
fields become attributes (a null field is left out, an empty string stays
``a=""``), and each element of a list of structs becomes one empty child element.
Markup characters, tabs and line breaks are written as references, so they and edge spaces
survive, and every record fits on one line. Characters that XML forbids are written with
backslashes, so that any XML parser can read the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.functions.text import parse_dump_timestamp
from tableworks.functions.xml import ESCAPED, attribute_map, is_well_formed_element, without_backslashes, xml_attribute

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def _format(c: Column, t: T.DataType) -> Column:
    if isinstance(t, T.TimestampNTZType):
        return F.date_format(c, _TS_FORMAT)
    return c.cast("string")


def _parse(c: Column, t: T.DataType) -> Column:
    if isinstance(t, T.TimestampNTZType):
        return parse_dump_timestamp(c)
    return c.try_cast(t)


def _value(attributes: Column, field: T.StructField) -> Column:
    """A field's value from a record's attributes."""
    value = attributes[field.name]
    if isinstance(field.dataType, T.StringType):
        return F.coalesce(value, without_backslashes(attributes[field.name + ESCAPED]))
    return _parse(value, field.dataType)


def _attribute(c: Column, field: T.StructField) -> Column:
    if isinstance(field.dataType, T.StringType):
        return xml_attribute(field.name, c)
    # Numbers and times hold nothing to escape.
    return F.coalesce(F.concat(F.lit(f' {field.name}="'), _format(c, field.dataType), F.lit('"')), F.lit(""))


def _attributes(fields: list[T.StructField], getter) -> Column:
    return F.concat(*[_attribute(getter(f.name), f) for f in fields])


def to_xml_line(schema: T.StructType, tag: str, child_tag: str) -> Column:
    """One XML element per row: scalar columns as attributes, one list column as children."""
    scalars = [f for f in schema.fields if not isinstance(f.dataType, T.ArrayType)]
    lists = [f for f in schema.fields if isinstance(f.dataType, T.ArrayType)]
    if len(lists) != 1:
        raise ValueError("exactly one list-of-struct column is supported")
    lst = lists[0]
    child_fields = lst.dataType.elementType.fields
    children = F.array_join(
        F.transform(F.col(lst.name), lambda e: F.concat(F.lit(f"<{child_tag}"), _attributes(child_fields, lambda n: e[n]), F.lit("/>"))),
        "",
    )
    return F.concat(F.lit(f"<{tag}"), _attributes(scalars, F.col), F.lit(">"), children, F.lit(f"</{tag}>"))


def write_xml_records(df: DataFrame, tag: str, child_tag: str, path: str) -> None:
    """Write each row as one XML element on its own line."""
    df.select(to_xml_line(df.schema, tag, child_tag).alias("value")).write.mode("errorifexists").text(path)


def read_xml_records(spark: SparkSession, path: str, schema: T.StructType, tag: str, child_tag: str) -> DataFrame:
    """Read records written by ``write_xml_records``; lines that do not parse are dropped."""
    scalars = [f for f in schema.fields if not isinstance(f.dataType, T.ArrayType)]
    lst = next(f for f in schema.fields if isinstance(f.dataType, T.ArrayType))
    child_fields = lst.dataType.elementType.fields
    lines = spark.read.text(path)
    # Values are written with '<' and '>' escaped, so an element never holds a bare one.
    open_re = r"^(<" + tag + r"[^<>]*)>(.*)</" + tag + r">\z"
    parsed = lines.select(
        F.regexp_extract("value", open_re, 1).alias("__head"),
        F.regexp_extract("value", open_re, 2).alias("__body"),
    ).where(F.col("__head") != "")
    head = F.concat(F.col("__head"), F.lit("/>"))
    children = F.regexp_extract_all(F.col("__body"), F.lit(r"<" + child_tag + r"[^<>]*/>"), 0)
    rebuilt_body = F.array_join(children, "")
    child_ok = F.forall(children, lambda c: is_well_formed_element(c, child_tag))
    ok = is_well_formed_element(head, tag) & (rebuilt_body == F.col("__body")) & child_ok
    attrs = attribute_map(head)

    # The attributes are parsed in a step of their own, as each field would parse them anew otherwise.
    def child_struct(m: Column) -> Column:
        return F.struct(*[_value(m, f).alias(f.name) for f in child_fields])

    return parsed.where(ok).select(
        *[_value(attrs, f).alias(f.name) for f in scalars],
        F.transform(F.transform(children, attribute_map), child_struct).cast(lst.dataType).alias(lst.name),
    ).select(*schema.fieldNames())
