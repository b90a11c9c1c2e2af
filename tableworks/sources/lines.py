"""Line inputs and plain-text outputs: tagged multi-input scans, tab-separated
results of earlier jobs, keyed records, and ``key<TAB>value`` text files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.text import WHOLE_NUMBER, parse_int, parse_long, strip_one_trailing_cr


def scan_lines(spark: SparkSession, inputs: Mapping[str, str]) -> DataFrame:
    """Read text files as ``origin, path, line``, one row per line, from paths by their origin.

    A path is a file or a folder, which is read with all its subfolders. Lines end at LF,
    CR LF or CR. Files may be compressed; their names tell how (``.gz``).
    """
    frames = [
        spark.read.option("recursiveFileLookup", True).text(path).select(F.lit(tag).alias("origin"), F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
        for tag, path in inputs.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def label_lines(inputs: Mapping[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Union several line tables, each marked with its origin: ``{origin: (df, path_col, line_col)}``."""
    frames = [df.select(F.lit(tag).alias("origin"), F.col(p).alias("path"), F.col(l).alias("line")) for tag, (df, p, l) in inputs.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def parse_bin_lines(lines: DataFrame, source: str = "source", line: str = "line", bins: tuple[str, ...] = ("aboveAverage", "belowAverage")) -> DataFrame:
    """Typed ``bin, user_id, posts, reputation`` rows from poster-bin result lines.

    A line (one trailing CR removed) gives a row only with exactly three tab-separated
    fields whose first two are whole numbers; a third field that is not a whole
    number (such as the text ``null``) gives a null reputation.
    """
    src = F.col(source)
    cond = F.lit(False)
    for b in bins:
        cond = cond | src.startswith(b + "/")
    fields = F.split(strip_one_trailing_cr(F.col(line)), "\t", -1)
    f0, f1, f2 = F.get(fields, 0), F.get(fields, 1), F.get(fields, 2)
    return (
        lines.where(cond)
        .select(F.substring_index(src, "/", 1).alias("bin"), fields.alias("__f"), f0.alias("__a"), f1.alias("__b"), f2.alias("__c"))
        .where((F.size("__f") == 3) & parse_long(F.col("__a")).isNotNull() & parse_long(F.col("__b")).isNotNull())
        .select("bin", parse_long(F.col("__a")).alias("user_id"), parse_long(F.col("__b")).alias("posts"), parse_int(F.col("__c")).alias("reputation"))
    )


def parse_keyed_lines(lines: DataFrame, source: str = "source", line: str = "line", prefix: str = "keyed/") -> DataFrame:
    """``dataset, key, record`` from ``key<TAB>record`` lines, record kept whole.

    The dataset is the path segment after ``prefix``; lines without a tab or with an
    empty key are dropped. Nothing is trimmed.
    """
    src, ln = F.col(source), F.col(line)
    tab = F.instr(ln, "\t")
    return (
        lines.where(src.startswith(prefix))
        .select(
            F.substring_index(F.substring(src, len(prefix) + 1, 1 << 30), "/", 1).alias("dataset"),
            F.when(tab > 0, F.substring(ln, F.lit(1), tab - 1)).alias("key"),
            F.when(tab > 0, F.substring(ln, tab + 1, F.lit(1 << 30))).alias("record"),
        )
        .where(F.col("key").isNotNull() & (F.col("key") != ""))
    )


def delimited_line(key: Column, value: Column, sep: str = "\t") -> Column:
    """``key<sep>value`` with a null side written as the empty string."""
    return F.concat(F.coalesce(key.cast("string"), F.lit("")), F.lit(sep), F.coalesce(value.cast("string"), F.lit("")))


def write_delimited(df: DataFrame, key: str, value: str, path: str, sep: str = "\t") -> None:
    """Write ``key<sep>value`` text lines, one file per task."""
    df.select(delimited_line(F.col(key), F.col(value), sep).alias("value")).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


__all__ = [
    "WHOLE_NUMBER",
    "scan_lines",
    "label_lines",
    "parse_bin_lines",
    "parse_keyed_lines",
    "delimited_line",
    "write_delimited",
    "read_lines",
]
