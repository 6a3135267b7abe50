"""Tokenisers and token predicates as native column expressions.

Three splitting rules are in use and they differ on purpose:

- ``split_literal``: split on a literal separator, keeping every empty token.
- ``split_spaces``: drop trailing spaces, split on single U+0020 characters;
  leading and inner empty tokens stay, spaces only give no token, and the empty
  text gives one empty token.
- ``split_words``: lower-case, split on runs of characters other than ASCII
  letters, digits and underscore; trailing empty tokens go, a leading one stays.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every word of a lower-cased text, after an empty match where other characters stand before the first one.
WORDS = r"\A(?=\W+\w)|\w+"


def split_literal(col: Column, sep: str) -> Column:
    """Tokens of ``col`` split on the literal ``sep``; all empty tokens kept, NULL stays NULL."""
    return F.split(col, re.escape(sep), -1)


def split_spaces(col: Column) -> Column:
    """Tokens of ``col`` split on single spaces after removing trailing spaces."""
    trimmed = F.rtrim(col)
    return F.when(col == "", F.array(F.lit(""))).when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def split_words(col: Column) -> Column:
    """Lower-cased tokens of ``col`` split on runs of non-word characters, found in one pass over the text."""
    return F.regexp_extract_all(F.lower(col), F.lit(WORDS), F.lit(0))


def is_ascii_number(token: Column) -> Column:
    """True when ``token`` is one or more ASCII digits and nothing else, and fits a bigint."""
    return token.rlike(r"^[0-9]+\z") & token.try_cast("bigint").isNotNull()


def local_name(iri: Column) -> Column:
    """The part of an IRI after its last ``/`` or ``#`` (the whole IRI when neither occurs)."""
    return F.regexp_extract(iri, r"([^/#]*)\z", 1)
