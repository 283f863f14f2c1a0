"""Column expressions for splitting and tagging text.

Word counts follow the JVM ``String.split`` rule: leading and inner empty
tokens stay, trailing empty tokens are dropped, and an empty string gives one
empty token.  Spark's ``split`` keeps trailing empty tokens, so the trailing
separators are stripped before splitting.  Everything here is a native
expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \W is ASCII-only: anything but ASCII letters, digits and underscore.
NON_WORD_RUN = "[^A-Za-z0-9_]+"
# Tried only where a run begins, and whole: a long run inside a text costs one look at each character.
TRAILING_RUN = "(?<![^A-Za-z0-9_])[^A-Za-z0-9_]++$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_spaces(text) -> Column:
    """Split at every single space (U+0020) with the JVM trailing-token rule.

    ``' a  b  '`` gives ``['', 'a', '', 'b']``, ``''`` gives ``['']`` and a
    string of spaces only gives ``[]``.  Tabs stay inside tokens.
    """
    text = _col(text)
    stripped = F.rtrim(text)
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def split_non_word(text) -> Column:
    """Split at runs of non-word characters with the JVM trailing-token rule."""
    text = _col(text)
    stripped = F.regexp_replace(text, TRAILING_RUN, "")
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, NON_WORD_RUN, -1))
    )


def hashtags(text) -> Column:
    """Space-split tokens that start with ``#``; case and punctuation kept.

    A NULL text has no tags.  Repeats within one text are kept.
    """
    tokens = F.coalesce(split_spaces(text), F.array().cast("array<string>"))
    return F.filter(tokens, lambda t: t.startswith("#"))


def contains_ignore_case(text, needle: str) -> Column:
    """True where ``text`` contains ``needle`` after lower-casing both."""
    return F.lower(_col(text)).contains(needle.lower())


def url_host(url) -> Column:
    """Lower-cased host part of a URL, NULL when the URL is NULL or has none."""
    host = F.try_parse_url(_col(url), F.lit("HOST"))
    return F.when(host == F.lit(""), F.lit(None)).otherwise(F.lower(host))
