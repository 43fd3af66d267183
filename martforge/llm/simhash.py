"""SimHash near-duplicates: fingerprints a few bits apart, linked into groups.

A fingerprint is embedded as the bit counts of its 32 two-bit segments.  The
Manhattan distance of two such vectors never exceeds the bits in which the
fingerprints differ, so a range join over the counts loses no pair.  Its grid:
the 32 coordinates lie in blocks, twice as many as the largest distance; two
vectors within that distance differ in at most half the blocks, so they share
the cell of some half.  Pairs that share a cell are held to the Manhattan bound
and then to the exact distance.

Equal fingerprints are one point of the grid, and a cell yields links that
connect its members, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm.components import components
from martforge.llm.tables import numbered_rows, table, written

SHINGLE = 4
DISTANCE = 4
#: Members of a cell that one task compares; a larger cell is dealt out as pairs of shares.
CROWD = 50_000
#: One in so many fingerprints is counted to find crowded cells.  A miss costs memory, not links.
SAMPLE = 64

_EVEN = 0x5555555555555555
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: max(len(words) - shingle, 0)]]
    shingles = [line[a : b - 1] for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :], strict=True)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], ">u8").view(np.uint8).reshape(-1, 8)
    if len(hashes) < 64:
        ones = np.unpackbits(hashes, axis=1).sum(axis=0)
    else:
        ones = np.concatenate([np.bincount(byte, minlength=256) @ _BITS for byte in hashes.T])
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(id, fingerprint) of every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], names=["id", "fingerprint"])

    return rows.mapInArrow(hashed, T.StructType([rows.schema["id"], T.StructField("fingerprint", T.LongType())]))


def bit_counts(f: Column) -> Column:
    """The counts of all two-bit segments in unary (00, 01, 11), so that Manhattan distance is a count of differing bits."""
    high = F.shiftrightunsigned(f, 1)
    some, both = f.bitwiseOR(high).bitwiseAND(F.lit(_EVEN)), f.bitwiseAND(high).bitwiseAND(F.lit(_EVEN))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _cells(points: DataFrame, distance: int) -> DataFrame:
    """(cell, fingerprint): every point in the cell of each half of the blocks."""
    blocks = max(2 * distance, 1)
    edges = [2 * (32 * k // blocks) for k in range(blocks + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in half) for half in combinations(range(blocks), blocks - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    counts = bit_counts(F.col("fingerprint"))
    cells = F.array(*[F.xxhash64(F.lit(k), F.col("counts").bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(signed)])
    return points.withColumn("counts", counts).select(F.explode(cells).alias("cell"), "fingerprint")


def _shared_out(cells: DataFrame, sampled: DataFrame, crowd: int, sample: int) -> DataFrame:
    """Crowded cells as one cell for each pair of shares, so that any two members still meet."""
    crowded = written(
        sampled.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") * sample > crowd)
        .select("cell", F.ceil(F.col("n") * (2 * sample) / crowd).cast("int").alias("shares")), "crowded-cells")
    if crowded.isEmpty():
        return cells
    own = F.pmod(F.xxhash64("fingerprint"), F.col("shares")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1))
    dealt = cells.join(crowded, "cell", "left").select("*", own.alias("own"), other.alias("other"))
    pair = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    return dealt.select(F.when(F.col("shares").isNull(), F.col("cell")).otherwise(pair).alias("cell"), "fingerprint")


def _near(a: np.ndarray, b: np.ndarray | np.uint64, distance: int) -> np.ndarray:
    """Which pairs lie within the Manhattan bound and then within the exact distance."""
    def unary(f):
        high = f >> np.uint64(1)
        return (f | high) & np.uint64(_EVEN) | (f & high & np.uint64(_EVEN)) << np.uint64(1)

    near = np.bitwise_count(unary(a) ^ unary(b)) <= distance
    near[near] = np.bitwise_count((a ^ b)[near]) <= distance
    return near


def cell_links(cell: np.ndarray, point: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever lies within ``distance`` in the same cell; rows are sorted by cell."""
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    sizes = np.diff(np.append(starts, len(cell)))
    links, small = [], np.repeat(sizes <= 16, sizes)
    for k in range(1, 16):  # small cells, all at once: each member with the k-th after it
        i = np.flatnonzero(small[:-k] & (cell[:-k] == cell[k:])) if len(cell) > k else np.empty(0, np.int64)
        if not len(i):
            break
        i = i[_near(point[i], point[i + k], distance)]
        links.append((point[i], point[i + k]))
    for start, size in zip(starts[sizes > 16], sizes[sizes > 16], strict=True):
        left = np.unique(point[start : start + size])
        while len(left) > 1:  # a search from each component's first member; who is reached is never compared again
            reached, left = [left[:1]], left[1:]
            while reached and len(left):
                batch = reached.pop()
                for p in batch:
                    near = _near(left, p, distance)
                    if near.any():
                        links.append((np.full(int(near.sum()), p), left[near]))
                        reached.append(left[near])
                        left = left[~near]
    return links


def fingerprint_links(points: DataFrame, distance: int = DISTANCE, crowd: int = CROWD, sample: int = SAMPLE) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of ``points.fingerprint`` within ``distance``."""
    picked = points.where(F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.lit(sample)) == 0)
    cells = _shared_out(_cells(points, distance), _cells(picked, distance), crowd, sample)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, point = np.empty(0, np.int64), np.empty(0, np.uint64)
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def links(cell: np.ndarray, point: np.ndarray) -> Iterator[pa.RecordBatch]:
            for a, b in cell_links(cell, point, distance) if len(cell) > 1 else []:
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)))
            if held[0][0][0] == held[-1][0][-1]:
                continue  # one cell so far, and it may go on
            cell, point = (np.concatenate(x) for x in zip(*held, strict=True))
            last = int(np.searchsorted(cell, cell[-1]))
            yield from links(cell[:last], point[:last])
            held = [(cell[last:], point[last:])]
        if held:
            yield from links(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(joined, "a long, b long")


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE,
) -> DataFrame:
    """(id, fingerprint, component) of every row; the component is the smallest id that links reach.

    Fingerprints at ``distance`` or fewer differing bits are linked.  Texts
    without words, null ones too, have fingerprint 0 and link like any other.
    Repeated rows stay; a null id belongs to its component without naming it.
    Other columns are ignored.  An empty table gives no rows.
    """
    marked = written(fingerprints(docs, id_col=id_col, text_col=text_col, shingle=shingle), "fingerprints")
    points = written(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprint-points")
    root = components(fingerprint_links(points.select("fingerprint"), distance)).toDF("fingerprint", "root")
    rooted = written(points.join(root, "fingerprint", "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "fingerprint-roots")
    # As a table of its own, so that the join can split the rows of a root with very many fingerprints.
    names = written(rooted.groupBy("root").agg(F.min("first").alias("component")), "component-names")
    named = written(rooted.join(names, "root").select("fingerprint", "component"), "fingerprint-components")
    return marked.join(named, "fingerprint").select("id", "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each component left: its first."""
    numbered, row = numbered_rows(docs)
    groups = near_duplicates(numbered, id_col=row, **options)
    gone = written(groups.where("id <> component").select(F.col("id").alias(row)), "near-duplicates")
    return numbered.join(gone, row, "left_anti").drop(row)


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest document id among its near-duplicates."""
    groups = near_duplicates(table(spark, sf_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
