"""Small helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.session import job_folder


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written to the cluster's shared folder and read back.

    Later steps read the files, so a lost executor costs no more than its own
    tasks and nothing above this point runs twice.  The files stay until the
    folder's owner clears them, because the returned frame reads them lazily.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh(taken: list[str], name: str) -> str:
    """``name``, with underscores appended until no column in ``taken`` bears it (letter case aside)."""
    lower = {c.lower() for c in taken}
    while name.lower() in lower:
        name += "_"
    return name


def numbered_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and that column's name.

    The numbers are stored: Spark gives them out by partition, and a second read
    of the same files may be split in another way.
    """
    row = fresh(docs.columns, "row")
    return written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows"), row


def total_bytes(df: DataFrame, column: str) -> int:
    """UTF-8 bytes of a text column over all rows."""
    return df.agg(F.sum(F.octet_length(column)).alias("n")).first()["n"] or 0
