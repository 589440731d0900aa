"""Text clean-up expressions.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python in the hot path.  Literal tokens
are always escaped before they are put into a regular expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by the export trim: spaces and tabs only.  A no-break
# space is an ordinary character and survives.
EXPORT_PAD = " \t"
# Characters removed by the final key trim: space, tab, CR and LF.
KEY_PAD = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_literal(value: str | int) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(int(value))


def sql_array(values: Iterable[str | int]) -> str:
    """SQL text of a constant array, for one expression however many values it holds."""
    return "array(" + ", ".join(_sql_literal(v) for v in values) + ")"


def trim_chars(c: Column | str, chars: str = EXPORT_PAD) -> Column:
    """Strip any of ``chars`` from both ends."""
    return F.btrim(_col(c), F.lit(chars))


def clean_text(c: Column | str) -> Column:
    """Export rule for text cells: trim spaces and tabs, then ``NA`` is NULL.

    An empty text stays empty; it is a value, not a missing one.
    """
    return F.nullif(trim_chars(c), F.lit("NA"))


_REGEX_META = set(".^$*+?()[]{}|\\")


def escape_regex(token: str) -> str:
    """Quote regex metacharacters so the token matches literally.

    Only the metacharacters get a backslash, which keeps the pattern valid
    for both Java's engine and RE2.
    """
    return "".join("\\" + ch if ch in _REGEX_META else ch for ch in token)


def _alternation(tokens: Iterable[str]) -> str:
    # Longest first, so that where two tokens start at one place the longer
    # one wins, as in a longest-match regex engine.
    ordered = sorted(tokens, key=len, reverse=True)
    return "|".join(escape_regex(t) for t in ordered)


def delete_tokens(c: Column | str, tokens: Iterable[str]) -> Column:
    """Delete every occurrence of any literal token, in one left-to-right pass."""
    return F.regexp_replace(_col(c), _alternation(tokens), "")


def replace_literal(c: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of a literal substring."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def cut_from_any(c: Column | str, chars: str, also_delete: Iterable[str] = ()) -> Column:
    """Drop everything from the first of ``chars``; also delete listed tokens.

    Both happen in one pass: the cut always reaches the end of the text, and
    a token before the cut is deleted on the way.
    """
    parts = ["(?s)[" + escape_regex(chars) + "].*"]
    tokens = list(also_delete)
    if tokens:
        parts.append(_alternation(tokens))
    return F.regexp_replace(_col(c), "|".join(parts), "")


def recode_values(c: Column | str, aliases: Mapping[str, str]) -> Column:
    """Replace whole values found in ``aliases``; other values pass through.

    The aliases become one literal map, so the expression stays the same size
    however many aliases there are.
    """
    c = _col(c)
    pairs = []
    for old, new in aliases.items():
        pairs += [F.lit(old), F.lit(new)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)


def contains_any(c: Column | str, tokens: Iterable[str]) -> Column:
    """True when any literal token occurs; false (never NULL) on a NULL input."""
    return F.coalesce(_col(c).rlike(_alternation(tokens)), F.lit(False))
