"""Text cleaning and tokenisation as built-in column expressions.

Two tokenisations exist because the two search schemes differ:

* ``whitespace_terms`` -- lower-case, split on ASCII whitespace, drop empty tokens and
  stop words.  Punctuation other than the commas removed by ``clean_text`` stays attached,
  so ``love.`` and ``love`` are different terms.  U+00A0 is not a separator.
* ``word_tokens`` -- lower-case, then maximal runs of two or more word characters
  (Unicode letters, numbers, underscore); no stop words are removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessella.functions.stop_words import english_stop_words

# The six ASCII whitespace characters: space, tab, LF, CR, VT, FF.
ASCII_WHITESPACE = "[ \\t\\n\\r\\x0B\\f]+"
# A word token for cosine search: a run of at least two letters, numbers or underscores.
WORD_TOKEN = "[\\p{L}\\p{N}_]{2,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text) -> Column:
    """Replace every comma by a space, then each non-overlapping double space by one space
    (a single left-to-right pass, so three spaces become two)."""
    return F.replace(F.replace(_col(text), F.lit(","), F.lit(" ")), F.lit("  "), F.lit(" "))


def stop_word_array() -> Column:
    return F.array(*[F.lit(w) for w in english_stop_words()])


def whitespace_tokens(text) -> Column:
    """Lower-cased tokens split on ASCII whitespace, with empty strings dropped."""
    parts = F.split(F.lower(F.coalesce(_col(text), F.lit(""))), ASCII_WHITESPACE, -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def is_stop_word(token) -> Column:
    """Membership in the stop list; with this many literals Spark plans a hash-set lookup."""
    return _col(token).isin(list(english_stop_words()))


def remove_stop_words(tokens) -> Column:
    """Drop tokens found in the default English stop list; order and repeats are kept."""
    return F.filter(_col(tokens), lambda t: ~is_stop_word(t))


def whitespace_terms(text) -> Column:
    """Term-search tokenisation of already cleaned text."""
    return remove_stop_words(whitespace_tokens(text))


def word_tokens(text) -> Column:
    """Cosine-search tokenisation: lower-cased runs of two or more word characters.

    Each character is lower-cased on its own: the two that ``lower`` treats by their
    surroundings or turns into two characters are translated first."""
    lowered = F.lower(F.translate(F.coalesce(_col(text), F.lit("")), "\u03a3\u0130", "\u03c3i"))
    return F.regexp_extract_all(lowered, F.lit(WORD_TOKEN), 0)
