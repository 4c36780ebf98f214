"""Text cleaning expressions, all evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space: spaces, tabs, newlines and the other ASCII blanks.
_OUTER_BLANKS = r"^\s+|\s+\z"

# A title-case word is a run of characters that are neither white space nor
# punctuation; the apostrophe counts as part of a word (Levi's, d'Ivoire).
_BREAK = r"[\s\p{Z}\p{Punct}\p{P}&&[^']]"
_TOKENS = rf"{_BREAK}+|(?:(?!{_BREAK}).)+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_outer(c: Column | str) -> Column:
    """Remove leading and trailing white space, including tabs and newlines."""
    return F.regexp_replace(_col(c), _OUTER_BLANKS, "")


def title_case(c: Column | str) -> Column:
    """First letter of every word upper case, the rest lower case.

    Words break at white space and at punctuation other than the apostrophe,
    so ``t-shirts`` becomes ``T-Shirts``. Case mapping follows Unicode.
    The string is split into word and separator tokens, each token is
    re-cased and the tokens are joined again; no Python runs per row.
    """
    tokens = F.regexp_extract_all(_col(c), F.lit(_TOKENS), 0)
    recased = F.transform(
        tokens,
        lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))),
    )
    # NULL in gives a NULL token array, and array_join of NULL is NULL.
    return F.array_join(recased, "")


def clean_label(c: Column | str) -> Column:
    """Trimmed and title-cased; NULL stays NULL."""
    return title_case(trim_outer(c))
