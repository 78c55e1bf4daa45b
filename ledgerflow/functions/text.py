"""Text cleaning of fact cells, as native column expressions.

Every function maps a Column to a Column, keeps null as null and stays inside
Spark's code-generated expressions, so it can be used in any select without a
Python round trip.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as the account pivot sees it: space, tab, LF, VT, FF and CR.
ASCII_WHITESPACE_CLASS = "[ \\t\\n\\u000B\\f\\r]"

# The literal replacements that undo the most common escaped markup.
HTML_ESCAPES = [("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_newlines(c: Column | str) -> Column:
    """Delete every CR and LF character."""
    return F.regexp_replace(_col(c), "[\\r\\n]", "")


def drop_whitespace_runs(c: Column | str, replacement: str = "") -> Column:
    """Delete each whitespace run from its start through its last space.

    Only runs whose last space is at least the run's second character are
    touched, so a single space between words stays while "a  b" becomes "ab".
    The regex is greedy, so the match ends at the last space of the run.
    """
    return F.regexp_replace(_col(c), ASCII_WHITESPACE_CLASS + "+ ", replacement)


def strip_markup(c: Column | str) -> Column:
    """Delete tabs and every '<' ... '>' span that holds no line feed."""
    return F.regexp_replace(_col(c), "<[^>\\n]*>|\\t", "")


def encode_char_refs(c: Column | str) -> Column:
    """Replace each non-ASCII character by '&#<decimal code point>;'.

    The text is cut into runs of ASCII and single non-ASCII code points; only
    values that hold a non-ASCII character pay for the split.
    """
    c = _col(c)
    tokens = F.regexp_extract_all(c, F.lit("[\\x00-\\x7F]+|[^\\x00-\\x7F]"), 0)
    encoded = F.array_join(
        F.transform(
            tokens,
            lambda t: F.when(F.ascii(t) < 128, t).otherwise(
                F.concat(F.lit("&#"), F.ascii(t).cast("string"), F.lit(";"))
            ),
        ),
        "",
    )
    return F.when(c.rlike("[^\\x00-\\x7F]"), encoded).otherwise(c)


def _code_point_char(n: Column) -> Column:
    """The character of a Unicode scalar value given as a bigint."""
    return F.decode(F.unhex(F.lpad(F.hex(n), 8, "0")), "UTF-32")


def decode_char_refs(c: Column | str) -> Column:
    """Turn each decimal '&#N;' into its character in a single left-to-right pass.

    References outside the Unicode scalar range, hex and named references stay
    as written; the output is never rescanned.
    """
    c = _col(c)
    tokens = F.regexp_extract_all(c, F.lit("&#[0-9]+;|&|[^&]+"), 0)

    def decode_token(t: Column) -> Column:
        digits = F.regexp_extract(t, "^&#0*([0-9]+);$", 1)
        n = F.when(F.length(digits).between(1, 7), digits.try_cast("bigint"))
        valid = (n <= 1114111) & ~n.between(55296, 57343)
        return F.when(valid, _code_point_char(n)).otherwise(t)

    decoded = F.array_join(F.transform(tokens, decode_token), "")
    return F.when(c.contains("&#"), decoded).otherwise(c)


def replace_many(c: Column | str, pairs: Iterable[tuple[str, str]]) -> Column:
    """Apply literal replacements in order; each sees the previous output."""
    out = _col(c)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def safe_length(c: Column | str) -> Column:
    """Number of code points of a string, with null counted as 0."""
    return F.coalesce(F.length(_col(c)), F.lit(0))


def safe_size(c: Column | str) -> Column:
    """Number of elements of an array, with null counted as 0."""
    return F.coalesce(F.size(_col(c)), F.lit(0))


def strip_unit_prefix(c: Column | str) -> Column:
    """Remove every 'word:' namespace prefix, so 'iso4217:DKK' gives 'DKK'."""
    return F.regexp_replace(_col(c), "[A-Za-z0-9_]+:", "")


def clean_label(c: Column | str) -> Column:
    """Plain chart label from a generated aggregate name such as 'avg(fsa:Assets)'.

    One outer 'avg(...)' or 'type(...)' wrapper is removed, then every
    character that is not a letter, a digit or '_' is deleted.
    """
    unwrapped = F.regexp_replace(_col(c), "(?s)^(?:avg|type)\\((.*)\\)$", "$1")
    return F.regexp_replace(unwrapped, "[^\\p{L}\\p{Nd}_]", "")
