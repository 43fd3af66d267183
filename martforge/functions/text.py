"""Text cleaning for landed names, codes and statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts at the beginning of the text or right after any character that
# is neither a letter (accented letters included) nor a decimal digit.
_WORD_START = r"(?<=[^\p{L}\p{Nd}])"


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing spaces (U+0020 only; tabs and other white space stay)."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(" "))


def lower_trimmed(col: Column | str) -> Column:
    return F.lower(trim_spaces(col))


def upper_trimmed(col: Column | str) -> Column:
    return F.upper(trim_spaces(col))


def title_case(col: Column | str) -> Column:
    """Trim, lower-case, then upper-case the first letter of every word.

    Unlike ``initcap``, which only starts words after white space, a word here
    starts after any non-alphanumeric character: ``EMBU-GUACU`` becomes
    ``Embu-Guacu`` and ``santa barbara d'oeste`` becomes ``Santa Barbara D'Oeste``.
    NULL stays NULL.
    """
    pieces = F.split(lower_trimmed(col), _WORD_START)
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.array_join(capitalised, "")
