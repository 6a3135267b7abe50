"""N-Triples terms as column expressions: line parsing, literal escapes and canonical rendering.

Triples use the flat schema ``(s, s_kind, p, o, o_kind, o_datatype, o_lang)``:
IRIs without brackets, blank nodes as ``_:label``, literal text decoded, kinds
``iri``/``bnode``/``literal``, and ``''`` for an absent datatype or language so
that equi-joins on all seven columns work.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRIPLE_COLUMNS = ["s", "s_kind", "p", "o", "o_kind", "o_datatype", "o_lang"]

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
RDF_TYPE = RDF + "type"

_IRI = r'[^\x00-\x20<>"]*:[^\x00-\x20<>"]*'
_BNODE = r"_:[A-Za-z0-9_](?:[A-Za-z0-9_.\-]*[A-Za-z0-9_\-])?"
# Escaped characters: a pair of surrogates counts as one, a lone surrogate or a number above 10FFFF is none.
_SHORT = r"\\u(?:(?![Dd][89A-Fa-f])[0-9A-Fa-f]{4}|[Dd][89ABab][0-9A-Fa-f]{2}\\u[Dd][C-Fc-f][0-9A-Fa-f]{2})"
_LONG = r"\\U(?!0000[Dd][89A-Fa-f])(?:000[0-9A-Fa-f]|0010)[0-9A-Fa-f]{4}"
_LITERAL_BODY = r'(?:[^"\\\n\r]|\\[tbnrf"\'\\]|' + _SHORT + "|" + _LONG + ")*+"
_LANG = r"[A-Za-z]+(?:-[A-Za-z0-9]+)*"
_SEP = "\u0000"

# One anchored pattern for a whole triple line; groups: subject IRI, subject blank node, predicate,
# object IRI, object blank node, literal language, literal datatype, literal body.
TRIPLE_LINE = (
    r"^[ \t]*(?:<(" + _IRI + r")>|(" + _BNODE + r"))[ \t]+<(" + _IRI + r")>[ \t]+"
    r"(?:<(" + _IRI + r")>|(" + _BNODE + r')|"(' + _LITERAL_BODY + r')"(?:@(' + _LANG + r")|\^\^<(" + _IRI + r")>)?)"
    r"[ \t]*\.[ \t]*\z"
)
# The rewrite puts the literal body last so that a split with a limit keeps it whole.
_REWRITE = _SEP.join(["\u0000OK", "$1", "$2", "$3", "$4", "$5", "$7", "$8", "$6"])
_MARK = "\u0000OK\u0000"


def strip_cr(line: Column) -> Column:
    """The line without one final carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_skipped(line: Column) -> Column:
    """Blank lines and comment lines (first non-blank character ``#``)."""
    return line.rlike(r"^[ \t]*(#|\z)")


def triple_parts(line: Column) -> Column:
    """The eight captured groups of a valid line as an array (subject IRI, subject blank node, predicate,
    object IRI, object blank node, language, datatype, literal body); NULL for an invalid line."""
    rewritten = F.regexp_replace(line, TRIPLE_LINE, _REWRITE)
    return F.when(rewritten.startswith(_MARK), F.split(F.substring(rewritten, len(_MARK) + 1, 1 << 30), _SEP, 8))


def triple_from_parts(parts: Column) -> Column:
    """Struct of the triple columns from ``triple_parts``; NULL stays NULL."""
    s_iri, s_bnode, p, o_iri, o_bnode, lang, dt, lit = [F.get(parts, i) for i in range(8)]
    s_is_iri = s_iri != ""
    o_kind = F.when(o_iri != "", F.lit("iri")).when(o_bnode != "", F.lit("bnode")).otherwise(F.lit("literal"))
    o = F.when(o_iri != "", o_iri).when(o_bnode != "", o_bnode).otherwise(unescape_literal(lit))
    literal = o_kind == "literal"
    return F.when(
        parts.isNotNull(),
        F.struct(
            F.when(s_is_iri, s_iri).otherwise(s_bnode).alias("s"),
            F.when(s_is_iri, F.lit("iri")).otherwise(F.lit("bnode")).alias("s_kind"),
            p.alias("p"),
            o.alias("o"),
            o_kind.alias("o_kind"),
            F.when(literal, dt).otherwise(F.lit("")).alias("o_datatype"),
            F.when(literal, lang).otherwise(F.lit("")).alias("o_lang"),
        ),
    )


def parse_triple_line(line: Column) -> Column:
    """Struct of the triple columns for a valid line; NULL for an invalid one. ``line`` has its CR removed.

    For whole tables prefer ``triple_parts`` in one projection and ``triple_from_parts`` in the next,
    so the line is matched once rather than once per extracted field.
    """
    return triple_from_parts(triple_parts(line))


_ESCAPE_PIECES = r"\\U[0-9A-Fa-f]{8}|(?:\\u[0-9A-Fa-f]{4})+|\\.|[^\\]+"
# Single-character escapes of N-Triples string literals and the characters they stand for.
_SIMPLE_ESCAPES = {"\\t": "\t", "\\b": "\b", "\\n": "\n", "\\r": "\r", "\\f": "\f", '\\"': '"', "\\'": "'", "\\\\": "\\"}


def _decode_piece(piece: Column) -> Column:
    out = (
        F.when(piece.startswith("\\U"), F.decode(F.unhex(F.substring(piece, 3, 8)), "UTF-32"))
        .when(piece.startswith("\\u"), F.decode(F.unhex(F.replace(piece, F.lit("\\u"), F.lit(""))), "UTF-16BE"))
    )
    for esc, ch in _SIMPLE_ESCAPES.items():
        out = out.when(piece == esc, F.lit(ch))
    return out.otherwise(piece)


def unescape_literal(body: Column) -> Column:
    """Decode the escapes of a literal body; bodies without a backslash pass through untouched."""
    pieces = F.regexp_extract_all(body, F.lit(_ESCAPE_PIECES), 0)
    decoded = F.array_join(F.transform(pieces, _decode_piece), "")
    return F.when(body.contains("\\"), decoded).otherwise(body)


def escape_literal(text: Column) -> Column:
    """Literal body for output: backslash, quote, LF, CR and tab escaped; everything else raw."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for raw, esc in [('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")]:
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def term_text(term: Column, kind: Column, datatype: Column | None = None, lang: Column | None = None) -> Column:
    """N-Triples form of a term: ``<iri>``, ``_:label`` or a quoted literal with ``@lang`` / ``^^<datatype>``."""
    dt = datatype if datatype is not None else F.lit("")
    lg = lang if lang is not None else F.lit("")
    suffix = F.when(lg != "", F.concat(F.lit("@"), lg)).when(dt != "", F.concat(F.lit("^^<"), dt, F.lit(">"))).otherwise(F.lit(""))
    literal = F.concat(F.lit('"'), escape_literal(term), F.lit('"'), suffix)
    return F.when(kind == "iri", F.concat(F.lit("<"), term, F.lit(">"))).when(kind == "bnode", term).otherwise(literal)


def triple_line(s: Column, s_kind: Column, p: Column, o: Column, o_kind: Column, o_dt: Column, o_lang: Column) -> Column:
    """One canonical N-Triples line: terms separated by one space, then `` .``."""
    return F.concat_ws(" ", term_text(s, s_kind), F.concat(F.lit("<"), p, F.lit(">")), term_text(o, o_kind, o_dt, o_lang), F.lit("."))
