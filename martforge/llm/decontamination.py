"""Benchmark decontamination: passages of test items found and cut out of documents.

A window is ten consecutive words of an item (a shorter item is one window).
Training text is indexed shard by shard as an FM-index of word numbers; windows
are backward-searched in every index, their occurrences located from sampled
suffix positions, and overlapping occurrences merged into spans to remove.
Words that no item uses end a search, so each run of them is one boundary.

Items are the query set.  They reach the tasks in blocks of bounded size, one
pass over the documents for each block, however many items there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from martforge.llm.fm_index import FMIndex
from martforge.llm.tables import fresh, table, total_bytes

WINDOW = 10
#: Words of the documents under one index, at least; a longer document has one of its own.
SHARD_WORDS = 400_000
#: UTF-8 bytes of item text sent to the tasks at once.
BLOCK_BYTES = 4_000_000

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: ASCII letters in lower case; whatever no word holds becomes a blank.
_PLAIN = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))

SPAN = T.StructType([T.StructField(n, T.LongType()) for n in ("first_word", "last_word", "start", "end")])
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(SPAN)),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


@dataclass
class Windows:
    """Distinct windows of a block of items, by length, and the items each belongs to."""

    vocabulary: dict[bytes, int]
    by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # windows, first owner of each, owners
    items: list[str | None]

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window: int) -> Windows:
        vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], dict[int, None]] = {}
        for k, (_, text) in enumerate(items):
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
            size = min(window, len(ids))
            for start in range(len(ids) - size + 1 if size else 0):
                owners.setdefault(tuple(ids[start : start + size]), {})[k] = None
        by_length = []
        for size in sorted({len(w) for w in owners}):
            own = {w: o for w, o in owners.items() if len(w) == size}
            counts = [len(o) for o in own.values()]
            by_length.append((np.array(list(own)), np.concatenate([[0], np.cumsum(counts)]), np.array([k for o in own.values() for k in o])))
        return cls(vocabulary, by_length, [i for i, _ in items])


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from low to high, exclusive, for each pair; and the pair it came from."""
    counts = high - low
    owner = np.repeat(np.arange(len(low)), counts)
    return np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + low[owner], owner


def search_shard(texts: list[str | None], windows: Windows) -> list[dict]:
    """What FOUND says of each text."""
    number = windows.vocabulary.get
    parts = []
    for text in texts:
        words = words_of(text)
        parts.append(np.fromiter(map(number, words, repeat(0)), np.int64, len(words)))
    n_words = np.array([len(p) for p in parts])
    first = np.concatenate([[0], np.cumsum(n_words + 1)])  # a boundary follows each text
    symbols = np.concatenate([x for p in parts for x in (p, np.zeros(1, np.int64))])
    found = [{"n_words": int(n), "spans": [], "items": []} for n in n_words]
    kept = symbols != 0
    if not kept.any():
        return found
    kept[1:] |= kept[:-1]
    at = np.flatnonzero(kept)
    index = FMIndex(symbols[at], len(windows.vocabulary))
    depth = np.zeros(len(symbols) + 1, np.int64)
    items: dict[int, set[int]] = {}
    for phrases, offsets, owners in windows.by_length:
        rows, phrase = _ranges(*index.search(phrases))
        if not len(rows):
            continue
        start = at[index.locate(rows)]
        depth += np.bincount(start, minlength=len(depth)) - np.bincount(start + phrases.shape[1], minlength=len(depth))
        text = np.searchsorted(first, start, side="right") - 1
        pairs = np.unique(text * len(phrases) + phrase)
        phrase = pairs % len(phrases)
        owner, pair = _ranges(offsets[phrase], offsets[phrase + 1])
        for t, o in zip((pairs // len(phrases))[pair].tolist(), owners[owner].tolist(), strict=True):
            items.setdefault(t, set()).add(o)
    edge = np.flatnonzero(np.diff(np.concatenate([[0], (np.cumsum(depth) > 0).astype(np.int8), [0]])))
    for a, b in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True):
        t = int(np.searchsorted(first, a, side="right")) - 1
        found[t]["spans"].append((a - int(first[t]), b - int(first[t])))
    for t, own in items.items():
        found[t]["items"] = sorted({i for o in own if (i := windows.items[o]) is not None})
        places = [m.span() for m in WORD.finditer(texts[t])]
        found[t]["spans"] = [{"first_word": a, "last_word": b - 1, "start": places[a][0], "end": places[b - 1][1]} for a, b in found[t]["spans"]]
    return found


def _merged(old: dict | None, new: dict) -> dict:
    """Findings of two blocks of items about one text as one."""
    if not old:
        return new
    spans: list[dict] = []
    for s in sorted([*old["spans"], *new["spans"]], key=lambda s: s["first_word"]):
        if spans and s["first_word"] <= spans[-1]["last_word"] + 1:
            if s["last_word"] > spans[-1]["last_word"]:
                spans[-1] = spans[-1] | {"last_word": s["last_word"], "end": s["end"]}
        else:
            spans.append(s)
    return new | {"spans": spans, "items": sorted({*old["items"], *new["items"]})}


def find_items(
    docs: DataFrame, items: DataFrame, into: str, *, text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with a column ``into`` that no column is named yet: words, merged spans, items found.

    Spans count words from 0, both ends included, and code points, end
    exclusive.  Items are ids as sorted strings, each once; an item without id
    still marks spans.  A null or empty text has no words; an item without
    words, like an empty item table, marks nothing.
    """
    items = items.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    blocks = max(1, -(-total_bytes(items, "text") // block_bytes))
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()  # block_bytes on average
        docs = _search(docs, Windows.of([(r.id, r.text) for r in block], window), into, text_col)
    return docs


def _search(docs: DataFrame, windows: Windows, into: str, text_col: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    names, again = docs.columns, into in docs.columns
    text_at = names.index(text_col)
    kind = to_arrow_type(FOUND)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at)
            start = words = 0
            for k in range(len(texts)):
                words += len(texts[k].as_buffer() or b"") // 6 if texts[k].is_valid else 0
                if words >= SHARD_WORDS or k == len(texts) - 1:
                    part = batch.slice(start, k + 1 - start)
                    found = search_shard(part.column(text_at).to_pylist(), shared.value)
                    columns = part.columns
                    if again:
                        found = [_merged(old, new) for old, new in zip(columns.pop().to_pylist(), found, strict=True)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(found, kind)], names=[*names[: len(columns)], into])
                    start, words = k + 1, 0

    schema = docs.schema if again else T.StructType([*docs.schema, T.StructField(into, FOUND)])
    return docs.mapInArrow(search, schema)


def remove_items(docs: DataFrame, items: DataFrame, *, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the same columns and rows, the passages of ``items`` cut out of the text.

    A cut leaves a line break.  Texts without such a passage stay as they are.
    """
    into = fresh(docs.columns, "found")
    found = find_items(docs, items, into, text_col=text_col, **options)
    spans = F.col(into)["spans"]
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text_col).cast("long")))
    left = F.zip_with(ends, starts, lambda a, b: F.substring(F.col(text_col), (a + 1).cast("int"), (b - a).cast("int")))
    text = F.when(F.size(spans) > 0, F.array_join(left, "\n")).otherwise(F.col(text_col))
    return found.withColumn(text_col, text).drop(into)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document: its words, those inside benchmark passages, and the items these come from."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_items(docs, table(spark, sf_dir, "benchmark"), "found").select("doc_id", "found.*")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
