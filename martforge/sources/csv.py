"""Headed CSV source files, read by column name with the landing types.

Values are read as text first (nothing is inferred, so '01234' keeps its
leading zero and padded text keeps its spaces), checked against the landing
table's columns by header name, then cast.  Quoted fields may hold commas,
doubled quotes and CR LF line breaks; an empty unquoted field is NULL.

A multi-line CSV file cannot be split between tasks, so a large source should
arrive as a folder of many files.  Files of one folder may order their
columns differently: files are grouped by their header line (read from the
file system, one line per file), each group is read on its own, and the
groups are combined by column name.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.sources.conform import conform
from martforge.sources.files import FileSystem

# Spark reads both an unquoted empty field and a quoted "" as the null text
# unless told apart: quoted empty fields are read as this marker first and
# turned back into empty strings afterwards.
_QUOTED_EMPTY = "\u0000quoted-empty\u0000"

#: Header lines read at the same time.
READERS = 32

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": _QUOTED_EMPTY,
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    fs = FileSystem(spark)
    if not fs.is_dir(path):
        return [[path]]
    groups: dict[str | None, list[str]] = {}
    files = fs.list_files(path)
    with ThreadPoolExecutor(max_workers=READERS) as pool:
        for f, header in zip(files, pool.map(fs.first_line, files), strict=True):
            groups.setdefault(header, []).append(f)
    return [files for _, files in sorted(groups.items(), key=lambda kv: kv[0] or "")] or [[path]]


def read_csv_source(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The CSV file or folder at ``path`` as a batch of landing table ``table`` (no load stamp).

    An unknown header raises ``UnknownColumnError``; an absent column is NULL.
    """
    parts = []
    for files in _files_by_header(spark, path):
        raw = spark.read.options(**CSV_OPTIONS).csv(files)
        text = raw.select(
            *[F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) for c in raw.columns]
        )
        parts.append(conform(text, table))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
