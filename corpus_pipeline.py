"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept, is written as Parquet and read back,
so a run that stops can go on from the last finished table and no stage's work
is done twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.cotraining import keep_fit, quality_labels
from martforge.llm.decontamination import remove_items
from martforge.llm.packing import VOCABULARY, pack
from martforge.llm.secrets import redact
from martforge.llm.simhash import drop_near_duplicates
from martforge.llm.tables import table, written


def drop_unfit(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Poor and toxic documents go, as the classifier trained on the label table judges them."""
    return keep_fit(docs, quality_labels(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return drop_near_duplicates(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of benchmark items are cut out of the texts."""
    return _measured(remove_items(docs, table(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Live credentials are masked."""
    return _measured(redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2,048."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality classifier", drop_unfit),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", cut_benchmarks),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
