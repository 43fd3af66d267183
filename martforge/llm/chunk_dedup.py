"""Substring dedup: passages that several documents share, by content-defined chunks.

A gear hash rolls over the words of a text.  Boundaries stand where it is
smallest within a few words, so they depend on the words around them alone: an
insertion moves those near it and no others.  From each boundary a chunk runs to
the last one within reach.  Chunks with the same digest in several documents
show where they share text; there, every run of ``words`` words is compared, so
a passage is found exactly if it has at least that many.

Chunks are so long that each shared passage holds one whole, wherever it stands.

Copies would have the same runs compared over and over.  So runs are also taken
in blocks, from one boundary to the next: of the documents that hold the same
block, only the first has its runs compared, and the others follow it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm.tables import fresh, numbered_rows, table, written

#: Words of the shortest passage to find.
WORDS = 50
#: Of so many boundary candidates in a row, the smallest becomes a boundary of blocks.
BLOCK = 32
#: Words that the rolling hash remembers.
MEMORY = 4

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit numbers
INVERSE = pow(BASE, -1, 1 << 64)

#: Digests of parts, and from which word to before which other the runs begin that belong to each.
Parts = tuple[np.ndarray, np.ndarray, np.ndarray]


class Words:
    """The words of a text, where they lie in its UTF-8 bytes, and digests of any runs of them."""

    def __init__(self, text: str | None):
        data = (text or "").encode()
        codes = np.frombuffer(data, np.uint8)
        self.start, self.end = _stretches((codes != 32) & ((codes < 9) | (codes > 13)))
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, data.split()), np.uint64, len(self.start))
        powers = np.full((2, len(self.start) + 1), [[BASE], [INVERSE]], np.uint64)
        powers[:, 0] = 1
        powers, self.back = np.cumprod(powers, axis=1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * powers[:-1])])

    def digests(self, first: np.ndarray, after: np.ndarray) -> np.ndarray:
        return ((self.sums[after] - self.sums[first]) * self.back[first]).view(np.int64)

    def parts(self, first: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Digests of the parts from word ``first`` to before ``after``, and the first and last part that each stands for.

        Equal parts in a row, as in periodic text, are one.
        """
        digests = self.digests(first, after)
        new = (digests[1:] != digests[:-1]) | (first[1:] > after[:-1])
        begins, ends = (np.flatnonzero(np.concatenate(x)) if len(digests) else np.empty(0, np.int64) for x in (([True], new), (new, [True])))
        return digests[begins], begins, ends


def _stretches(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of true values begin, and where they are over."""
    steps = np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def _covered(size: int, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, first, 1)
    np.subtract.at(steps, after, 1)
    return np.cumsum(steps[:-1]) > 0


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def boundaries(hashes: np.ndarray, window: int) -> np.ndarray:
    """Words at which parts may begin or end: the smallest of any ``window`` candidates in a row."""
    rolled = hashes.copy()
    for k in range(1, MEMORY):  # as a shift for each word would leave it
        rolled[k:] += hashes[:-k] << np.uint64(64 // MEMORY * k)
    rolled = rolled[MEMORY - 1 :]
    if len(rolled) < window:
        return np.empty(0, np.int64)
    pad = np.zeros(window - 1, np.uint64)
    least = _extreme(rolled, window, np.minimum)
    return np.flatnonzero(_extreme(np.concatenate([pad, least, pad]), window, np.maximum) == rolled) + MEMORY - 1


def chunks(held: Words, words: int = WORDS) -> Parts:
    """The chunks of a text; the runs of a chunk are those that hold it whole.

    The first boundary that a passage shares lies within its first MEMORY +
    window words.  A chunk may reach so far that a window more still fits in.
    """
    window = words // 4
    longest = words - MEMORY - 2 * window + 2
    at = boundaries(held.hashes, window)
    until = at[np.searchsorted(at, at + longest, "right") - 1] if len(at) else at
    whole = until - at > longest - window
    at, until = at[whole], until[whole]
    digests, begins, ends = held.parts(at, until)
    runs = len(held.start) - words + 1
    return digests, np.maximum(until[begins] - words, 0), np.minimum(at[ends] + 1, runs)


def blocks(held: Words, words: int = WORDS) -> Parts:
    """The runs of ``words`` words in blocks, from one boundary to the next."""
    runs = len(held.start) - words + 1
    at = boundaries(held.hashes, BLOCK)
    first = np.concatenate([[0], at[at < runs]])
    after = np.append(first[1:], runs)
    digests, begins, ends = held.parts(first, after + words - 1)
    return digests, first[begins], after[ends]


def parts(held: Words, words: int = WORDS) -> tuple[Parts, int]:
    """Chunks and then blocks, and the number of chunks; none where not even one run fits in."""
    if len(held.start) < words:
        return (np.empty(0, np.int64),) * 3, 0
    own = chunks(held, words)
    return tuple(map(np.concatenate, zip(own, blocks(held, words), strict=True))), len(own[0])


def runs(text: str | None, shared: list[int], words: int = WORDS) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], list[dict]]:
    """Digests, starts and ends of the runs of ``words`` words to compare, and what shared blocks tell already, as spans with their ``kind``.

    ``shared`` has twice the place of each shared part, and 1 more where an earlier
    row holds it.  Any run that other rows share holds a shared chunk.  Runs in a
    block that an earlier row has needn't be compared.
    """
    held = Words(text)
    (_, first, after), own = parts(held, words)
    at, before = np.divmod(np.array(shared), 2)
    block = at >= own
    picks = at[~block], at[block & (before == 1)], at[block & (before == 0)]
    wanted, earlier, later = (_covered(len(held.start) - words + 1, first[p], after[p]) for p in picks)
    left = np.flatnonzero(wanted & ~earlier)
    if later.any():  # the text may hold the same run once more, in a block that no other row has
        digests = held.digests(left, left + words)
        later[left[np.isin(digests, digests[later[left]])]] = True
    told = [
        {"start": held.start[a], "end": held.end[b + words - 2], "kind": kind}
        for mask, kind in ((earlier, EARLIER), (later, LATER)) for a, b in zip(*_stretches(mask), strict=True)]
    digests, begins, ends = held.parts(left, left + words)
    return (digests, held.start[left[begins]], held.end[left[ends] + words - 1]), told


def joined_spans(spans: list[tuple[int, int]]) -> list[dict]:
    """Spans that overlap or touch as one."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [{"start": a, "end": b} for a, b in out]


SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])

#: Kinds of shared spans: an earlier row holds them, or later ones alone.
EARLIER, LATER = range(2)


def _first_rows(held: DataFrame, name: str) -> DataFrame:
    """(digest, first): every digest that several rows of a stored table hold, and the first of them."""
    each = held.select("row", F.explode(F.array_distinct("digest")).alias("digest"))
    rows = each.groupBy("digest").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    return written(rows.where("first < last").select("digest", "first"), name)


def _joined(marks: DataFrame) -> DataFrame:
    """(row, repeated, later): the (row, start, end, kind) marks of each row as joined spans."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated, later = [], []
            for marks in batch.column(1).to_pylist():
                repeated.append(joined_spans([(m["start"], m["end"]) for m in marks]))
                later.append(joined_spans([(m["start"], m["end"]) for m in marks if m["kind"] == EARLIER]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.list_(SPAN)) for x in (repeated, later))], names=["row", "repeated", "later"])

    gathered = marks.groupBy("row").agg(F.collect_list(F.struct("start", "end", "kind")).alias("marks"))
    spans = "array<struct<start:int,end:int>>"
    return gathered.mapInArrow(join, f"row long, repeated {spans}, later {spans}")


def repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """(id, repeated, later) for every row that shares a passage of at least ``words`` (25 or more) words with another row.

    Both are lists of byte ranges of the text in UTF-8.  ``repeated`` has every
    shared passage, ``later`` those that an earlier row holds already, which can
    go without loss.  Words lie between ASCII white space, whose kind and length
    don't count.  Repeats within one text don't count.  Rows with the same id, or
    none, are separate documents.  Null, empty and short texts share nothing.
    Other columns are ignored.
    """
    if words < 25:
        raise ValueError(f"passages of {words} words are too short to hold a chunk")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = pa.array([parts(Words(t.as_py()), words)[0][0] for t in batch.column(1)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, digests], names=["id", "text", "digest"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs(text.as_py(), shared.as_py(), words) for text, shared in zip(batch.column(1), batch.column(2), strict=True)]
            lists = [pa.array([x[k] for x, _ in found], pa.list_(kind)) for k, kind in enumerate((pa.int64(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists, pa.array([t for _, t in found], told)], names=["row", "digest", "start", "end", "told"])

    told = pa.list_(pa.struct([*SPAN, ("kind", pa.int32())]))
    cuts = rows.mapInArrow(cut, T.StructType([*rows.schema, T.StructField("digest", T.ArrayType(T.LongType()))]))
    held = written(cuts.withColumn("row", F.monotonically_increasing_id()), "text-parts")
    before = F.col("first") < F.col("row")
    places = held.select("row", F.posexplode("digest").alias("at", "digest")).join(_first_rows(held, "shared-parts"), "digest")
    shared = places.groupBy("row").agg(F.collect_list(F.col("at") * 2 + before.cast("int")).alias("shared"))
    there = held.select("row", "text").join(written(shared, "places"), "row")
    compared = written(there.mapInArrow(compare, "row long, digest array<long>, start array<int>, end array<int>, told array<struct<start:int,end:int,kind:int>>"), "word-runs")
    each = compared.select("row", F.explode(F.arrays_zip("digest", "start", "end")).alias("run")).select("row", "run.*")
    marks = each.join(_first_rows(compared, "shared-runs"), "digest").select("row", "start", "end", F.when(before, EARLIER).otherwise(LATER).alias("kind"))
    found = _joined(marks.unionByName(compared.select("row", F.inline("told"))))
    return held.select("row", "id").join(found, "row").drop("row")


def drop_repeats(docs: DataFrame, *, text_col: str = "text", words: int = WORDS) -> DataFrame:
    """``docs`` with the same columns and rows; each shared passage stays in its first document alone."""
    later = fresh(docs.columns, "later")
    numbered, row = numbered_rows(docs)
    found = repeated_passages(numbered, id_col=row, text_col=text_col, words=words).where(F.size("later") > 0)
    marked = numbered.join(written(found.select(F.col("id").alias(row), F.col("later").alias(later)), "later-passages"), row, "left")
    # Byte ranges never split a character, so each rest is valid text again.
    data, spans = F.encode(text_col, "UTF-8"), F.col(later)
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(text_col)))
    rest = F.zip_with(ends, starts, lambda a, b: F.decode(F.substring(data, a + 1, b - a), "UTF-8"))
    text = F.when(spans.isNull(), F.col(text_col)).otherwise(F.array_join(rest, ""))
    return marked.withColumn(text_col, text).select(*docs.columns)


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that shares a passage with another, with the passages and those an earlier document holds."""
    found = repeated_passages(table(spark, sf_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")
