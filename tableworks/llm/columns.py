"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Everything in ASCII but digits and lower-case letters separates words; all other characters belong to them.
NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same before lower-casing.
NON_WORD_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# ASCII white space.
BLANKS = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    Inside higher-order functions Spark evaluates a repeated expression at every use;
    a lambda variable holds its value instead.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged.

    ``lower`` is much faster than ``translate`` but changes other alphabets too, so it serves texts of ASCII only.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def split_words(text: Column, separators: str) -> Column:
    """The words of ``text`` in order; null and empty texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def upto(count: Column) -> Column:
    """The array 0, 1, ..., count - 1; empty if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def word_grams(words: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` consecutive words, by start position."""
    return F.transform(upto(F.size(words) - (size - 1)), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(size)]))


def located(text: Column, pattern: Column, found: Column, measure: Callable[[Column], Column] = F.length) -> Column:
    """Where the matches ``found`` of ``pattern`` stand in ``text``; see ``matches``."""
    kind = "array<struct<start:int,end:int,found:string>>"

    def step(done: Column, pair: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + measure(pair["gap"])
        return F.concat(done, let(start, lambda s: F.array(F.struct(s.alias("start"), (s + measure(pair["found"])).alias("end"), pair["found"].alias("found")))))

    pairs = let(F.split(text, pattern), lambda gaps: F.transform(found, lambda m, i: F.struct(F.get(gaps, i).alias("gap"), m.alias("found"))))
    return F.when(F.size(found) > 0, F.aggregate(pairs, F.array().cast(kind), step)).otherwise(F.array().cast(kind))


def matches(text: Column, pattern: str, measure: Callable[[Column], Column] = F.length) -> Column:
    """Leftmost non-overlapping matches of a regular expression, as ``(start, end, found)``.

    Positions count what ``measure`` counts in the text before them: characters unless
    stated otherwise. ``pattern`` must not match the empty string.
    """
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: located(text, F.lit(pattern), found, measure))
