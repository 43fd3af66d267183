"""Conform a source batch to its landing table by column name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.schemas import LANDING_SCHEMAS, LOADED_AT


class UnknownColumnError(ValueError):
    """A source carries a column its landing table does not have."""


def conform(batch: DataFrame, table: str, now: Column | None = None) -> DataFrame:
    """Match columns by name to the landing table ``table``.

    Columns come out in landing order with landing types; a column absent
    from the batch lands as NULL, and a column the landing table does not know
    is an error.  Values are cast, never trimmed or otherwise changed.  With
    ``now`` the rows are stamped ``_loaded_at = now``.
    """
    schema = LANDING_SCHEMAS[table]
    known = {f.name for f in schema.fields}
    unknown = [c for c in batch.columns if c not in known and c != LOADED_AT]
    if unknown:
        raise UnknownColumnError(f"columns {unknown} are not in landing table {table}")
    present = set(batch.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    if now is not None:
        cols.append(now.cast("timestamp_ntz").alias(LOADED_AT))
    return batch.select(*cols)
