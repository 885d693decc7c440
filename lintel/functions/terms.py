"""Serialize and parse the ``terms`` column: tag lists like ``['Freehold', "Buyer's fee"]``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    translate,
    when,
)

# Maps each control character to the letter in its backslash escape sequence.
_ESCAPE_LETTERS = {"\n": "n", "\r": "r", "\t": "t"}

# Possessive quantifiers prevent a regex stack overflow on long tags.
_QUOTED_STRING = r"""(?s:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_LIST_LITERAL = rf"\A\[(?:{_QUOTED_STRING}(?:, {_QUOTED_STRING})*+)?\]\z"
_ESCAPE_OR_LITERAL = r"(?s)\\.|[^\\]++"


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _quote(tag: Column) -> Column:
    escaped = _replace(tag, "\\", "\\\\")
    for character, letter in _ESCAPE_LETTERS.items():
        escaped = _replace(escaped, character, "\\" + letter)
    double_quoted = concat(lit('"'), escaped, lit('"'))
    single_quoted = concat(lit("'"), _replace(escaped, "'", "\\'"), lit("'"))
    return when(tag.contains("'") & ~tag.contains('"'), double_quoted).otherwise(
        single_quoted
    )


def _unescape(piece: Column) -> Column:
    unescaped = translate(
        substring(piece, 2, 1),
        "".join(_ESCAPE_LETTERS.values()),
        "".join(_ESCAPE_LETTERS),
    )
    return when(piece.startswith("\\"), unescaped).otherwise(piece)


def _unquote(quoted: Column) -> Column:
    body = substring(quoted, 2, length(quoted) - 2)
    tokens = regexp_extract_all(body, lit(_ESCAPE_OR_LITERAL), 0)
    return array_join(transform(tokens, _unescape), "")


def format_terms(tags: Column) -> Column:
    """Format an array of tags as a list literal, skipping nulls. An empty array returns ``[]``."""
    return concat(lit("["), concat_ws(", ", transform(tags, _quote)), lit("]"))


def parse_terms(terms: Column) -> Column:
    """Parse the output of :func:`format_terms`. Null or malformed input returns an empty array."""
    tags = transform(regexp_extract_all(terms, lit(_QUOTED_STRING), 0), _unquote)
    return when(terms.rlike(_LIST_LITERAL), tags).otherwise(array())
