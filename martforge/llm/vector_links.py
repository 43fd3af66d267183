"""Near-duplicate vectors by cosine: int8 tile products with exact error bounds.

A vector of length one is stored as int8 codes and one scale.  What the codes
miss is a vector too, and its length bounds the error of every product with it.
Products of codes rule out nearly all pairs and settle most of the others; the
rest, within the error of the threshold, are computed again in double precision.

Vectors lie in tiles, each around a pivot.  A vector visits the tiles that may
hold partners of it: by the triangle inequality, those whose pivot is no
farther, as an angle, than the tile's radius and the threshold's angle together.
So no pair is lost, and on clustered data most tiles never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm.components import components
from martforge.llm.tables import table, written

THRESHOLD = 0.95
#: Vectors of a tile, and visitors, that one task compares.
SHARE = 32_768
#: Most tiles, and so most pivots in memory.  Beyond it tiles grow and are compared in shares.
MOST_TILES = 8192
#: Products computed at once: a strip of visitors with a whole tile.
STRIP = 8_000_000
#: Pairs computed again at once.
AGAIN = 200_000

FOUND = "number long, links long, root long"


def _usable(vector: Column) -> Column:
    """Not null or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column at length one, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that no square leaves the range of doubles
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, their scale, and the length of what they miss, for each vector."""
    scale = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(units - codes * scale[:, None], axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of all pairs of unit vectors with a cosine of ``threshold`` or more, strip by strip.

    With x = u + e and y = v + f, where u and v are the codes' vectors, x.y
    differs from u.v by at most |e| + |f| + |e||f|.
    """
    codes, scale, missed = quantised(left)
    others, other_scale, other_missed = quantised(right)
    others, other_scale = others.astype(np.float32).T, other_scale.astype(np.float32)  # BLAS has no int8; small integers are exact as floats
    rounding = (left.shape[1] + 4) * 2.0**-23
    worst = other_missed.max()
    rows = max(1, STRIP // len(right))
    for start in range(0, len(left), rows):
        part = slice(start, start + rows)
        product = codes[part].astype(np.float32) @ others
        product *= other_scale
        least = (threshold - rounding - missed[part] - worst - missed[part] * worst) / scale[part]
        at = np.flatnonzero(product >= least.astype(np.float32)[:, None] * np.float32(1 - 1e-6))
        a, b = at // len(right), at % len(right)
        near = product.ravel()[at] * scale[part][a]
        a += start
        error = rounding + missed[a] + other_missed[b] + missed[a] * other_missed[b]
        keep = near - error >= threshold
        unsure = np.flatnonzero(~keep & (near + error >= threshold))
        for k in range(0, len(unsure), AGAIN):
            again = unsure[k : k + AGAIN]
            keep[again] = np.einsum("ij,ij->i", left[a[again]], right[b[again]]) >= threshold
        yield a[keep], b[keep]


def _roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest node that each of ``size`` nodes reaches by the links (a, b)."""
    root = np.arange(size)
    while True:
        low, new = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (onward := new[new]).tobytes() != new.tobytes():
            new = onward
        if (new == root).all():
            return root
        root = new


def compare(tile: pa.Table, visitors: pa.Table, threshold: float) -> pa.Table:
    """For every vector with a link here: the copies it links to, and the first of those that links here join it to."""
    names = ("number", "links", "root")
    if not len(tile) or not len(visitors):
        return pa.table({n: pa.array([], pa.int64()) for n in names})
    own, guests = (np.asarray(t["number"]) for t in (tile, visitors))
    copies, guest_copies = (np.asarray(t["copies"]).astype(np.int64) for t in (tile, visitors))
    at_home = np.asarray(visitors["home"]) == tile["home"][0].as_py()
    links, guest_links = np.zeros(len(own), np.int64), np.zeros(len(guests), np.int64)
    joins: list[tuple[np.ndarray, np.ndarray]] = []
    for a, b in linked_pairs(_units(visitors["vector"]), _units(tile["vector"]), threshold):
        once = ~at_home[a] | (guests[a] < own[b])  # vectors of the tile itself meet twice
        a, b = a[once], b[once]
        if not len(a):
            continue
        np.add.at(guest_links, a, copies[b])
        np.add.at(links, b, guest_copies[a])
        # Every guest of b is joined to b's first guest here, so that a crowd of links leaves few.
        first = np.full(len(own), len(guests))
        np.minimum.at(first, b, a)
        pairs = np.unique(a * len(guests) + first[b])
        met = np.flatnonzero(first < len(guests))
        joins += [(pairs // len(guests), pairs % len(guests)), (first[met], len(guests) + met)]
    if not joins:
        return pa.table({n: pa.array([], pa.int64()) for n in names})
    root = _roots(*(np.concatenate(x) for x in zip(*joins, strict=True)), len(guests) + len(own))
    number, total = np.concatenate([guests, own]), np.concatenate([guest_links, links])
    linked = np.flatnonzero(total)
    return pa.table([number[linked], total[linked], number[root[linked]]], names=names)


def _tiled(points: DataFrame, count: int, threshold: float, share: int) -> tuple[DataFrame, DataFrame]:
    """``points`` with their home tile, and with each tile that they visit; both with the cell of a task."""
    context = points.sparkSession.sparkContext
    tiles = min(MOST_TILES, -(-count // share))
    drawn = points.select("vector").orderBy(F.xxhash64("vector"), "number").limit(tiles).toArrow()
    pivots = context.broadcast(_units(drawn["vector"]))  # MOST_TILES at most

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = _units(batch.column(at)) @ pivots.value.T
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.argmax(axis=1)), pa.array(near.max(axis=1))], names=[*names, "home", "near"])

    names, at = points.columns, points.columns.index("vector")
    kind = T.StructType([*points.schema, T.StructField("home", T.LongType()), T.StructField("near", T.DoubleType())])
    settled = written(points.mapInArrow(settle, kind), "vector-tiles")
    least = np.ones(tiles)
    for r in settled.groupBy("home").agg(F.min("near").alias("near")).collect():  # a row for each tile
        least[r.home] = r.near
    reach = np.arccos(np.clip(least, -1, 1)) + np.arccos(threshold) + 1e-6
    farthest = context.broadcast(np.where(reach < np.pi, np.cos(np.minimum(reach, np.pi)), -2))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        other = np.arange(tiles)
        for batch in batches:
            if len(batch):
                home = np.asarray(batch.column(names.index("home")))[:, None]
                # Of two tiles one visits the other; which one alternates, so that all have like numbers of guests.
                turn = (home == other) | ((home < other) == ((home + other) % 2 == 0))
                row, tile = np.nonzero(turn & (_units(batch.column(at)) @ pivots.value.T >= farthest.value))
                ends = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(tile))], names=[*names, "visits"])

    settled = settled.drop("near")
    names = settled.columns
    routed = written(settled.mapInArrow(route, T.StructType([*settled.schema, T.StructField("visits", T.ArrayType(T.LongType()))])), "vector-visits")
    shares = routed.groupBy(F.col("home").alias("tile")).agg(F.ceil(F.count("*") / share).cast("int").alias("shares"))
    guests = routed.select(F.explode("visits").alias("tile")).groupBy("tile").agg(F.ceil(F.count("*") / share).cast("int").alias("blocks"))
    sizes = F.broadcast(written(shares.join(guests, "tile"), "tile-sizes"))  # a row for each tile

    def one_of(parts: str) -> Column:
        return F.pmod(F.xxhash64("number"), F.col(parts)).cast("int")

    def each_of(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    members = routed.withColumn("tile", F.col("home")).join(sizes, "tile").select("*", one_of("shares").alias("share"), each_of("blocks").alias("block"))
    visitors = routed.withColumn("tile", F.explode("visits")).join(sizes, "tile").select("*", each_of("shares").alias("share"), one_of("blocks").alias("block"))
    needed = ["tile", "share", "block", "number", "copies", "home", "vector"]
    return members.select(needed), visitors.select(needed).toDF(*needed)  # columns of its own, as both come from one table


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, *, id_col: str = "vec_id", vector_col: str = "embedding", share: int = SHARE) -> DataFrame:
    """(id, n_links, component) of every row: the other rows linked to it, and the smallest id that links reach.

    Rows link at a cosine of ``threshold`` (above 0) or more.  Vectors that are
    null, zero or hold a null or non-finite component link with nothing, nor do
    vectors whose length isn't the most common one.  Repeated rows and ids stay
    and link like any others.  A null id belongs to its component without naming
    it.  Other columns are ignored.  An empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    usable = rows.where(_usable(F.col("vector")))
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    usable = usable.where(F.size("vector") == (sizes["size"] if sizes else 0))
    alone = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    if not sizes:
        return alone
    # Equal vectors are one point, however many there are.
    points = usable.groupBy("vector").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
    points = written(points.withColumn("number", F.monotonically_increasing_id()), "vector-points")
    tile, visitors = _tiled(points.select("number", "copies", "vector"), points.count(), threshold, share)
    cell = ["tile", "share", "block"]
    found = tile.groupBy(*cell).cogroup(visitors.groupBy(*cell)).applyInArrow(lambda a, b: compare(a, b, threshold), FOUND)
    found = written(found, "vector-links")
    links = found.groupBy("number").agg(F.sum("links").alias("links"))
    root = components(found.select(F.col("number").alias("a"), F.col("root").alias("b"))).toDF("number", "root")
    linked = points.join(links, "number", "left").join(root, "number", "left")
    linked = written(linked.select("vector", "first", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "number").alias("root")), "linked-vectors")
    names = written(linked.groupBy("root").agg(F.min("first").alias("component")), "vector-components")
    named = linked.join(names, "root").select("vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component")
    # Only vectors with a partner or a copy need their links looked up; a table of their own lets the join split copies.
    named = written(named.where("n_links > 0"), "vector-partners")
    joined = rows.join(named, "vector", "left")
    return joined.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component")).alias("component"))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's near-duplicates: how many, the smallest id among them, and whether it is kept."""
    groups = near_vectors(table(spark, sf_dir, "embeddings"))
    return groups.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
