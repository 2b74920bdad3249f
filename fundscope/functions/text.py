"""Column expressions for the shop's text handling.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen on the executors.  The regular expressions are written for Java's
engine with the Unicode flag so that Korean, accented Latin and no-break
spaces behave the way the recommender and the summariser expect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of descriptions used for features and records (a LOB prefix).
DESC_PREFIX_CHARS = 4000

# Unicode white space, plus the four separators U+001C..U+001F that
# Python's str.isspace also counts and Java's \s does not.
WHITESPACE_CLASS = r"[\s\u001c-\u001f]"

# A term: a maximal run of two or more Unicode letters, numbers or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Sentence boundary: white space after '.', '!' or '?', or a newline.
SENTENCE_BREAK = r"(?U)(?<=[.!?])" + WHITESPACE_CLASS + r"+|\n"

# Sentences of at most this many characters are dropped.
MIN_SENTENCE_CHARS = 5


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(
        col_(c), r"(?U)^" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+$", ""
    )


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL, empty or only white space."""
    c = col_(c)
    return c.isNull() | (F.length(strip_ws(c)) == 0)


def desc_prefix(c: Column | str) -> Column:
    """The description as the jobs use it: its first 4000 characters; NULL stays NULL."""
    return F.substring(col_(c), 1, DESC_PREFIX_CHARS)


def item_text(name: Column | str, desc: Column | str) -> Column:
    """Document text of a funding: name, one space, description prefix; NULL reads as ''."""
    return F.concat(
        F.coalesce(col_(name), F.lit("")),
        F.lit(" "),
        F.coalesce(desc_prefix(desc), F.lit("")),
    )


def terms(text: Column | str) -> Column:
    """Array of terms of a text, in order, repeats kept; NULL text gives []."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(col_(text)), F.lit(TERM_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def sentences(text: Column | str) -> Column:
    """Array of sentences of a text in their original order.

    The text is stripped, split at white space after sentence punctuation and
    at newlines; each piece is stripped and kept when longer than five
    characters.  A piece without closing punctuation stays joined to what
    follows it on the same line.
    """
    pieces = F.split(strip_ws(text), SENTENCE_BREAK, -1)
    stripped = F.transform(pieces, lambda s: strip_ws(s))
    return F.filter(stripped, lambda s: F.length(s) > MIN_SENTENCE_CHARS)
