"""Ingest of XML dump lines into typed tables, with a quarantine for bad records.

Each dump file holds a declaration, a root element and one ``<row .../>`` line per
record. A record line that is not exactly one well-formed empty ``row`` element, or
whose ``Id`` is not a whole number, is a reject. Attribute values are decoded once
and trimmed; each known attribute fills the typed column of the same name in snake
case, and values that do not parse as the column's type become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.functions.text import parse_dump_timestamp, parse_int, parse_long, strip_control
from tableworks.functions.xml import attribute_map, is_record_line, is_well_formed_element, without_attributes
from tableworks.sources.schemas import COMMENTS, POSTS, USERS

# Typed schema of each entity and the file-name suffix of its dump files.
ENTITY_SCHEMAS: dict[str, T.StructType] = {"users": USERS, "posts": POSTS, "comments": COMMENTS}
ENTITY_FILE_SUFFIX: dict[str, str] = {"users": "Users.xml", "posts": "Posts.xml", "comments": "Comments.xml"}


def attribute_name(column: str) -> str:
    """The dump attribute behind a snake-case column: ``post_type_id`` -> ``PostTypeId``."""
    return "".join(part.capitalize() for part in column.split("_"))


def entity_of(source_file: Column) -> Column:
    """``users``, ``posts`` or ``comments`` by the dump file's name, compressed or not, else null."""
    out = F.lit(None).cast("string")
    for entity, suffix in ENTITY_FILE_SUFFIX.items():
        out = F.when(source_file.endswith(suffix) | source_file.endswith(f"{suffix}.gz"), F.lit(entity)).otherwise(out)
    return out


def _typed(value: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.LongType):
        return parse_long(value)
    if isinstance(data_type, T.IntegerType):
        return parse_int(value)
    if isinstance(data_type, T.TimestampNTZType):
        return parse_dump_timestamp(value)
    return value


def classify_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep record lines and add ``attrs`` (decoded, trimmed), ``id`` and ``status``.

    ``status`` is ``ok`` or ``reject``; ``attrs`` is null for rejects. All input
    columns are kept.
    """
    trimmed = strip_control(F.col(line_col))
    return (
        lines.withColumn("__trimmed", trimmed)
        .where(is_record_line(F.col("__trimmed")))
        .withColumn(
            "attrs",
            F.when(
                is_well_formed_element(F.col("__trimmed")),
                F.transform_values(attribute_map(F.col("__trimmed")), lambda _, v: strip_control(v)),
            ),
        )
        .withColumn("id", parse_long(F.col("attrs")["Id"]))
        .withColumn("status", F.when(F.col("id").isNotNull(), F.lit("ok")).otherwise(F.lit("reject")))
        .drop("__trimmed")
    )


def typed_rows(classified: DataFrame, entity: str, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """The typed rows of one entity from ``classify_records`` output (``ok`` lines only)."""
    schema = ENTITY_SCHEMAS[entity]
    cols = [F.col(k) for k in keep]
    for field in schema.fields:
        if field.name == "id":
            cols.append(F.col("id"))
        else:
            cols.append(_typed(F.col("attrs")[attribute_name(field.name)], field.dataType).alias(field.name))
    return classified.where(F.col("status") == "ok").select(*cols)


def ingest_entity(lines: DataFrame, entity: str) -> DataFrame:
    """Typed rows of one entity from raw dump lines (``source_file``, ``line_no``, ``line``)."""
    mine = lines.where(F.col("source_file").endswith(ENTITY_FILE_SUFFIX[entity]))
    return typed_rows(classify_records(mine), entity)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Record lines of any dump file that cannot become a typed row, untrimmed."""
    return classify_records(lines).where(F.col("status") == "reject").select("source_file", "line_no", "line")


def bad_value_flags(classified: DataFrame) -> Column:
    """True for an ``ok`` record holding a present, non-empty attribute that its
    entity's typed column could not parse (a bad date, junk in a number)."""
    checks = []
    for entity, schema in ENTITY_SCHEMAS.items():
        failed = []
        for field in schema.fields:
            if isinstance(field.dataType, T.StringType) or field.name == "id":
                continue
            raw = F.col("attrs")[attribute_name(field.name)]
            failed.append(raw.isNotNull() & (raw != "") & _typed(raw, field.dataType).isNull())
        any_failed = failed[0]
        for f in failed[1:]:
            any_failed = any_failed | f
        checks.append((entity, any_failed))
    out = F.lit(False)
    for entity, cond in checks:
        out = F.when(F.col("entity") == entity, F.coalesce(cond, F.lit(False))).otherwise(out)
    return (F.col("status") == "ok") & out


def ingest_summary(lines: DataFrame) -> DataFrame:
    """Per dump file: its entity, record lines, typed rows, rejects, and typed rows
    with at least one value that became null because it did not parse."""
    classified = classify_records(lines.withColumn("entity", entity_of(F.col("source_file"))))
    return classified.groupBy("source_file", "entity").agg(
        F.count(F.lit(1)).alias("record_lines"),
        F.count_if(F.col("status") == "ok").alias("typed_rows"),
        F.count_if(F.col("status") == "reject").alias("rejects"),
        F.count_if(bad_value_flags(classified)).alias("rows_with_bad_values"),
    )


def write_anonymized(lines: DataFrame, path: str, files: int, seed: int) -> None:
    """Write comment records without their ids and times of day, one XML element per text line.

    ``lines(source_file, line_no, line)``; lines that are no well-formed record are left out.
    The order is random, and the same for the same ``seed``.
    """
    trimmed = strip_control("line")
    records = lines.where(is_record_line(trimmed) & is_well_formed_element(trimmed))
    shuffled = records.select(F.xxhash64("source_file", "line_no", F.lit(seed)).alias("order"), without_attributes(trimmed, ["Id", "UserId"], ["CreationDate"]).alias("line"))
    shuffled.repartitionByRange(files, "order").sortWithinPartitions("order").select("line").write.mode("errorifexists").text(path)
