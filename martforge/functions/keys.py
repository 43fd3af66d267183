"""Surrogate keys and integer date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for NULL inside a hashed key, so that (NULL, 'a') and
# ('', 'a') hash differently.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case MD5 hex of the columns' text joined by '-', NULLs as a sentinel.

    ``surrogate_key('o1', 1)`` over the values ('o1', 1) is
    ``d6deb0c4ae1b1259b4e11dd05bf8d397``.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_TEXT))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))


def date_key(ts: Column | str) -> Column:
    """The day of a timestamp or date as an integer yyyymmdd; NULL stays NULL."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_from_date_key(key: Column | str) -> Column:
    """First day of the month of a yyyymmdd key, as a date."""
    k = F.col(key) if isinstance(key, str) else key
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), F.lit(1))
