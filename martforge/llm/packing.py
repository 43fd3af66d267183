"""Packing: documents into fixed-length token sequences with little padding.

Documents are dealt at random into groups of bounded size.  Each group is
packed on its own by first-fit decreasing: pieces go, longest first, into the
first sequence with room, which a tournament tree over the free space of all
sequences finds in logarithmic time.  Groups share nothing, so the work scales
with the number of groups and one task never holds more than one of them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from martforge.llm.tables import table, total_bytes
from martforge.llm.word_tokens import WordTokens

VOCABULARY = "word_bpe_49k.json"
#: UTF-8 bytes of text in a group, on average: several hundred sequences, so
#: that the few sequences left open at a group's end hardly count.
GROUP_BYTES = 8_000_000
#: Pieces in one batch on their way back to Spark.
ROWS_OUT = 2_000


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordTokens:
    """One encoder per worker, so that what it has learned serves the next group."""
    return WordTokens(tokenizer_json)


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) of each length; ties keep the given order.  No length may exceed ``capacity``."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        need, node = lengths[k], 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        placed[k] = (node - leaves, capacity - room[node])
        room[node] -= need
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return placed


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    group_bytes: int = GROUP_BYTES,
    seed: int = 7,
) -> DataFrame:
    """Every document's token ids, ended by ``end_id``, as pieces placed in sequences of ``capacity`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    the piece), ``length``, ``ids`` (binary, little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  A document
    longer than a sequence fills whole sequences and leaves one rest.

    A null or empty text is a document of the end id alone.  Rows with the same
    id, or a null id, are separate documents.  Other columns are ignored,
    whatever their names.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())  # a vocabulary file: its size doesn't depend on the data
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    groups = max(1, round(total_bytes(rows, "text") / group_bytes))
    id_type = rows.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])

    end = end_id.to_bytes(4, "little")

    def pack_group(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary.value).encode
        pieces: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encode(text) + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    pieces.append((doc_id, start, len(piece) // 4, piece, total))
        places = first_fit_decreasing([p[2] for p in pieces], capacity)
        first = key[0].as_py() << 32
        for k in range(0, len(pieces), ROWS_OUT):
            rows = [(*p, first + b, offset) for p, (b, offset) in zip(pieces[k : k + ROWS_OUT], places[k : k + ROWS_OUT], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=schema.names)

    types = [to_arrow_type(f.dataType) for f in schema]
    group = F.floor(F.rand(seed) * groups).cast("long").alias("group")
    return rows.select(group, "doc_id", "text").groupBy("group").applyInArrow(pack_group, schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens: where each piece lies, with a checksum of its ids."""
    pieces = pack(table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
