"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of letters and decimal digits; anything else separates words.
_SEPARATOR = r"([^\p{L}\p{Nd}])"
_NOT_WORD_OR_SPACE = r"[^\p{L}\p{Nd} ]"
# Put after every separator.  In the result it only occurs where it was put, even if the text holds it already.
_BREAK = "\u0001 "


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of every letter/digit run and lower-case the rest.

    Spark's ``initcap`` only starts a word after a space, so ``T-LIGHT`` would
    become ``T-light``.  A mark that ends in a space is put after every separator, ``initcap``
    runs, and the marks are removed again.  NULL stays NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    spaced = F.regexp_replace(col, _SEPARATOR, "$1" + _BREAK)
    general = F.replace(F.initcap(spaced), F.lit(_BREAK), F.lit(""))
    # Most descriptions hold only letters, digits and spaces; for them the
    # words are exactly the space-separated runs, so ``initcap`` alone is
    # equal and a regex test replaces a regex rewrite.
    return F.when(col.rlike(_NOT_WORD_OR_SPACE), general).otherwise(F.initcap(col))


def blank_to_null(c: Column | str) -> Column:
    """Strip surrounding spaces; an empty result becomes NULL."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(col)
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)
