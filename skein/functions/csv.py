"""CSV record parsing as column expressions.

A CSV line is validated against a regular expression for an exact number of
fields and its fields are pulled out in one pass, so parsing stays inside
whole-stage code generation and never depends on which columns a query reads
(Spark's own ``DROPMALFORMED`` mode does).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted field with doubled quotes inside, or a plain field without commas or quotes.
DOUBLED_QUOTE_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
# A quoted field where a backslash escapes the next character, as in the medal files.
BACKSLASH_QUOTE_FIELD = r'"(?:[^"\\]++|\\.)*+"'
PLAIN_FIELD = r'[^,"]*+'


def record_pattern(n_fields: int, quoted: str = DOUBLED_QUOTE_FIELD) -> str:
    """Regex matching a whole line of exactly ``n_fields`` comma-separated fields."""
    field = f"(?:{quoted}|{PLAIN_FIELD})"
    return "^" + ",".join([field] * n_fields) + r"\z"


def field_pattern(quoted: str = DOUBLED_QUOTE_FIELD) -> str:
    """Regex matching one field: it starts the line or follows a comma and ends at a comma or the end."""
    return rf"(?<=^|,)({quoted}|{PLAIN_FIELD})(?=,|\z)"


def split_record(line: Column, quoted: str = DOUBLED_QUOTE_FIELD) -> Column:
    """Raw field texts of a CSV line, quotes still in place (valid only for well-formed lines)."""
    return F.regexp_extract_all(line, F.lit(field_pattern(quoted)), 1)


def field_count(line: Column, quoted: str = DOUBLED_QUOTE_FIELD) -> Column:
    """Number of fields of a line, counting commas outside quoted sections."""
    unquoted = F.regexp_replace(line, quoted, "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def unquote_doubled(raw: Column) -> Column:
    """Field text without its surrounding quotes, ``""`` read as one quote."""
    body = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return F.when(raw.startswith('"'), F.regexp_replace(body, '""', '"')).otherwise(raw)


def unquote_backslash(raw: Column) -> Column:
    """Field text without its surrounding quotes, ``\\"`` read as one quote."""
    body = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return F.when(raw.startswith('"'), F.regexp_replace(body, r'\\"', '"')).otherwise(raw)


def null_if_blank_or_null(raw: Column, value: Column) -> Column:
    """NULL for an empty field or the unquoted text ``null``; ``value`` otherwise."""
    return F.when((raw == "") | (raw == "null"), F.lit(None)).otherwise(value)


def strict_integer(text: Column, type_name: str) -> Column:
    """``text`` as an integer of ``type_name`` if it is an optional minus and ASCII digits that fit; else NULL.

    No trimming, signs other than ``-``, points or exponents are accepted, unlike a plain cast.
    """
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast(type_name))
