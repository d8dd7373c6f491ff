"""Text column expressions: JVM-style splitting, trimming, punctuation stripping.

All of these run inside whole-stage code generation; none calls Python per row.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space class of Java regular expressions: space, tab, line feed,
# vertical tab, form feed and carriage return.  U+00A0 and other Unicode
# spaces are not in it and stay inside tokens.
WHITESPACE = r"[ \t\n\x0B\f\r]"

# One ASCII punctuation mark: a printable ASCII character that is neither a
# letter, a digit nor a space.
PUNCT = r"\p{Punct}"

# The same 32 ASCII punctuation characters (Python's string.punctuation).
PUNCT_CHARS = string.punctuation


def empty_text_array() -> Column:
    """An empty array of strings."""
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_like_java(text: Column | str, runs: bool = True) -> Column:
    """Split on white space with the JVM's ``String.split`` rules.

    ``runs=True`` splits on runs of white space, ``runs=False`` on every single
    white-space character (so two adjacent spaces give an empty piece).
    Leading white space gives an empty first piece; trailing white space gives
    no pieces; white-space-only text gives no pieces; empty text gives one
    empty piece.
    """
    text = _col(text)
    body = F.regexp_replace(text, WHITESPACE + r"+\z", "")
    pattern = WHITESPACE + ("+" if runs else "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(body == "", empty_text_array())
        .otherwise(F.split(body, pattern, -1))
    )


def jvm_trim(text: Column | str) -> Column:
    """Trim every character up to U+0020 from both ends (tabs and CR included)."""
    return F.regexp_replace(_col(text), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def strip_one_punct(token: Column | str) -> Column:
    """Remove one trailing, then one leading ASCII punctuation mark.

    The end characters are looked up in the punctuation set, so no regular
    expression runs per token.
    """
    marks = list(PUNCT_CHARS)
    token = _col(token)
    n = F.length(token)
    trailing_gone = F.when(F.substring(token, -1, 1).isin(marks), F.substring(token, 1, n - 1)).otherwise(token)
    rest = F.substring(trailing_gone, 2, 2147483647)
    return F.when(F.substring(trailing_gone, 1, 1).isin(marks), rest).otherwise(trailing_gone)


def text_lines(text: Column | str) -> Column:
    """The lines of a text blob; lines end at LF, CRLF or CR.

    A final terminator does not start another line, and empty text has no
    lines, matching how line-oriented text readers see a file.
    """
    text = _col(text)
    body = F.regexp_replace(text, r"(\r\n|\r|\n)\z", "")
    return F.when(text == "", empty_text_array()).otherwise(F.split(body, r"\r\n|\r|\n", -1))


def delimited_field(line: Column | str, index: int, sep: str = "\t") -> Column:
    """Zero-based field of a delimited line, as text, or null when missing.

    Fields are the pieces between separators, empty pieces included; there is
    no quoting and no trimming.
    """
    return F.get(F.split(_col(line), re.escape(sep), -1), index)
