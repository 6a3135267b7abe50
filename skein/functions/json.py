"""JSON value helpers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """True when ``text`` holds a JSON object (``{}`` included); false for other JSON, broken text or NULL."""
    # The parser behind json_object_keys also takes single quotes and text behind the object; the other tests do not.
    whole = text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$") & F.try_parse_json(text).isNotNull()
    return F.coalesce(whole & F.json_object_keys(text).isNotNull(), F.lit(False))


def json_fields_as_text(text: Column, names: list[str]) -> Column:
    """Struct of the named members as text: strings unescaped, numbers and nested values as written.

    Reading members as text first, then casting, keeps a quoted number such as
    ``{"id":"123"}`` usable where a typed read would give NULL.
    """
    schema = ", ".join(f"`{n}` string" for n in names)
    return F.from_json(text, schema)


def to_compact_json(*cols: Column) -> Column:
    """Compact JSON object of the given columns, in order, NULL members written as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
