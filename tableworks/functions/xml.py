"""Expressions for XML dump lines: one ``<row A="..." ... />`` element per line.

A line is checked against the grammar of a single empty element with quoted
attributes, its attributes are pulled out with regular expressions and their
values are entity-decoded, all with Spark's built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableworks.functions.text import col_of

_S = r"[ \t\r\n]"
# Characters that may start an XML name, and those that may follow.
_NAME_START = r":A-Z_a-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C-\u200D\u2070-\u218F\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD"
_NAME = "[" + _NAME_START + "][" + _NAME_START + r"0-9.\u00B7\u0300-\u036F\u203F-\u2040-]*"
_VALUE = r"(?:\"[^\"]*\"|'[^']*')"

# One attribute: white space, name, '=', quoted value (double or single quotes).
ATTRIBUTE = _S + r"+(" + _NAME + r")" + _S + r"*=" + _S + r"*(?:\"([^\"]*)\"|'([^']*)')"

# A valid entity or character reference; any other '&' breaks well-formedness.
_BAD_AMPERSAND = r"&(?!(?:lt|gt|amp|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);)"


# Characters that no XML text may hold, not even as references.
_FORBIDDEN = r"\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF"
# Follows the name of an attribute whose value had such characters; see ``xml_attribute``.
ESCAPED = ".escaped"


def element_pattern(tag: str) -> str:
    """Full-line pattern of one empty element, ``<tag .../>`` or ``<tag ...></tag>``, with quoted attributes."""
    return r"^<" + tag + r"(?:" + _S + r"+" + _NAME + _S + r"*=" + _S + r"*" + _VALUE + r")*" + _S + r"*(?:/>|></" + tag + _S + r"*>)\z"


def is_record_line(trimmed: Column, tag: str = "row") -> Column:
    """True when a trimmed line opens a ``<tag`` element (followed by space or '/')."""
    return trimmed.rlike(r"^<" + tag + r"[ \t\r\n/]")


def attribute_names(trimmed: Column) -> Column:
    return F.regexp_extract_all(trimmed, F.lit(ATTRIBUTE), 1)


def attribute_raw_values(trimmed: Column) -> Column:
    """Raw (still escaped) attribute values; one of the two quote groups is empty."""
    return F.transform(
        F.arrays_zip(
            F.regexp_extract_all(trimmed, F.lit(ATTRIBUTE), 2).alias("d"),
            F.regexp_extract_all(trimmed, F.lit(ATTRIBUTE), 3).alias("s"),
        ),
        lambda z: F.concat(z["d"], z["s"]),
    )


def _code(digits: Column, base: int) -> Column:
    """The character code that a numeric reference's digits name; null if no XML text may hold it."""
    short = F.regexp_replace(digits, "^0+(?=.)", "")
    code = F.when(F.length(short) <= 7, F.conv(short, base, 10).cast("long"))
    allowed = code.isin(0x9, 0xA, 0xD) | code.between(0x20, 0xD7FF) | code.between(0xE000, 0xFFFD) | code.between(0x10000, 0x10FFFF)
    return F.when(allowed, code)


def has_bad_reference(trimmed: Column) -> Column:
    """True if an '&' starts no reference, or a numeric one names no XML character."""
    named = lambda pattern, base: F.exists(F.regexp_extract_all(trimmed, F.lit(pattern), 1), lambda d: _code(d, base).isNull())
    return trimmed.rlike(_BAD_AMPERSAND) | (trimmed.contains("&#") & (named("&#([0-9]+);", 10) | named("&#x([0-9A-Fa-f]+);", 16)))


def is_well_formed_element(trimmed: Column, tag: str = "row") -> Column:
    """One well-formed empty element: grammar, characters, references, a single '<', unique names."""
    names = attribute_names(trimmed)
    inside = F.regexp_replace(F.substring(trimmed, 2, 1 << 30), "></" + tag + _S + r"*>\z", "")
    return (
        trimmed.rlike(element_pattern(tag))
        & ~trimmed.rlike(f"[{_FORBIDDEN}]")
        & ~has_bad_reference(trimmed)
        & (F.instr(inside, "<") == 0)
        & (F.size(names) == F.size(F.array_distinct(names)))
    )


def _character(digits: Column, base: int) -> Column:
    return F.decode(F.unhex(F.lpad(F.hex(_code(digits, base)), 8, "0")), "UTF-32")


def decode_xml_entities(c: str | Column) -> Column:
    """Decode the five XML entities and numeric references, once.

    Values without '&' pass through untouched; others are split into references and
    text runs, and each reference is replaced by its character. References to what is no
    XML character stay as they are.
    """
    c = col_of(c)
    pieces = F.regexp_extract_all(c, F.lit(r"&#[0-9]+;|&#x[0-9A-Fa-f]+;|&[a-z]+;|[^&]+|&"), 0)

    def one(p: Column) -> Column:
        n = F.length(p)
        return (
            F.when(p == "&lt;", "<")
            .when(p == "&gt;", ">")
            .when(p == "&amp;", "&")
            .when(p == "&quot;", '"')
            .when(p == "&apos;", "'")
            .when(p.startswith("&#x"), F.coalesce(_character(F.substring(p, F.lit(4), n - 4), 16), p))
            .when(p.startswith("&#"), F.coalesce(_character(F.substring(p, F.lit(3), n - 3), 10), p))
            .otherwise(p)
        )

    return F.when(F.instr(c, "&") == 0, c).otherwise(F.array_join(F.transform(pieces, one), ""))


def escape_xml_attribute(c: str | Column) -> Column:
    """Escape a value for a double-quoted attribute so that it reads back unchanged.

    Markup characters become entities, and tabs and line breaks numeric references, so the
    value survives on one line. The value must hold characters that XML allows only.
    """
    out = F.replace(col_of(c).cast("string"), F.lit("&"), F.lit("&amp;"))
    for char, entity in [("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("\t", "&#x9;"), ("\n", "&#xA;"), ("\r", "&#xD;")]:
        out = F.replace(out, F.lit(char), F.lit(entity))
    return out


def _pieces(c: Column, pattern: str, change: Callable[[Column], Column]) -> Column:
    return F.array_join(F.transform(F.regexp_extract_all(c, F.lit(pattern), 0), change), "")


def with_backslashes(c: Column) -> Column:
    """Text with ``\\uXXXX`` for characters that XML forbids, and each backslash doubled."""
    code = lambda p: F.concat(F.lit("\\u"), F.lpad(F.hex(F.ascii(p)), 4, "0"))
    return _pieces(c, rf"[{_FORBIDDEN}]|\\|[^{_FORBIDDEN}\\]+", lambda p: F.when(p == "\\", "\\\\").when(p.rlike(f"^[{_FORBIDDEN}]"), code(p)).otherwise(p))


def without_backslashes(c: Column) -> Column:
    """Undo ``with_backslashes``."""
    character = lambda p: F.decode(F.unhex(F.substring(p, 3, 4)), "UTF-16BE")
    return _pieces(c, r"\\u[0-9A-F]{4}|\\\\|[^\\]+", lambda p: F.when(p == "\\\\", "\\").when(p.startswith("\\u"), character(p)).otherwise(p))


def xml_attribute(name: str, c: str | Column) -> Column:
    """`` name="value"`` with the value escaped; an empty string when the value is null.

    XML has no way to write most control characters. A value with any of them gets
    backslash escapes, and its attribute's name the ending ``.escaped``.
    """
    c = col_of(c).cast("string")
    plain = F.concat(F.lit(f' {name}="'), escape_xml_attribute(c), F.lit('"'))
    escaped = F.concat(F.lit(f' {name}{ESCAPED}="'), escape_xml_attribute(with_backslashes(c)), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(c.rlike(f"[{_FORBIDDEN}]"), escaped).otherwise(plain)


def attribute_map(trimmed: Column) -> Column:
    """Attribute name -> decoded value, for a line already known to be well formed."""
    return F.map_from_arrays(
        attribute_names(trimmed),
        F.transform(attribute_raw_values(trimmed), decode_xml_entities),
    )


def without_attributes(trimmed: Column, dropped: list[str], dated: list[str], tag: str = "row") -> Column:
    """A well-formed element without the ``dropped`` attributes, as a line of its own.

    Values stay as written, references included; raw line breaks become spaces, and of the
    ``dated`` attributes only the date before the ``T`` stays.
    """
    found = F.arrays_zip(attribute_names(trimmed).alias("name"), F.regexp_extract_all(trimmed, F.lit(ATTRIBUTE), 0).alias("whole"))

    def one(a: Column) -> Column:
        quote = F.right(a["whole"], F.lit(1))
        value = F.regexp_replace(F.regexp_extract(a["whole"], r"(?s)=[ \t\r\n]*[\"'](.*)[\"']\z", 1), r"\r\n|\r|\n", " ")
        return F.concat(F.lit(" "), a["name"], F.lit("="), quote, F.when(a["name"].isin(dated), F.substring_index(value, "T", 1)).otherwise(value), quote)

    kept = F.transform(F.filter(found, lambda a: ~a["name"].isin(dropped)), one)
    return F.concat(F.lit(f"<{tag}"), F.array_join(kept, ""), F.lit(" />"))
