"""Approximate nearest neighbours by inner product, with balanced posting lists.

Vectors lie in posting lists, each around a centroid.  A sample is halved over
and over, which gives lists of nearly equal size.  A vector near a boundary is
replicated to the lists on the other side.  Centroids form a graph that fits in
memory; a search walks it and selects every list whose centroid is not much
farther than the nearest one.  Selected lists are then compared exactly.  Lists
that lie next to each other share a shelf, which one task compares with all its
queries, so a query brings back one short answer from each shelf.

Inner products become distances by one more coordinate, which lifts all vectors
to the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from martforge.llm.tables import table, written

#: Vectors in a list before replication.
LIST_SIZE = 500
#: Most lists, and so most centroids in memory.  Beyond it lists grow, and their shelf is compared in shares.
MOST_LISTS = 8192
#: Numbers in the vectors drawn to place the centroids (100,000 vectors of 64).  Every vector is indexed.
SAMPLE = 6_400_000
#: Lists that hold one vector, at most.
REPLICAS = 3
#: How much farther than the nearest centroid a list's may be, for a vector to be replicated and for a search.
EDGE_RATIO = 1.05
SEARCH_RATIO = 1.1
#: Rows of a shelf, and queries, that one task compares.
SHARE = 20_000


@dataclass
class Centroids:
    """Centres of the lists, linked to their nearest and to a few at random."""

    centres: np.ndarray
    links: list[np.ndarray]

    @classmethod
    def of(cls, sample: np.ndarray, lists: int) -> Centroids:
        parts = [sample]
        while len(parts) < lists:
            parts = [half for part in parts for half in _halves(part)]
        centres = np.array([p.mean(axis=0) for p in parts if len(p)], np.float32)
        rng = np.random.default_rng(5)
        square, links = (centres**2).sum(axis=1), []
        for start in range(0, len(centres), 512):
            distance = square - 2 * centres[start : start + 512] @ centres.T
            near = np.argpartition(distance, min(24, len(centres) - 1), axis=1)[:, :25]
            links += [np.unique(np.concatenate([row, rng.integers(0, len(centres), 4)])) for row in near]
        return cls(centres, links)

    def near(self, vector: np.ndarray, ratio: float, least: int) -> list[int]:
        """Lists by distance, as far as ``ratio`` times the nearest one's, and ``least`` lists if there are as many."""
        seen = np.zeros(len(self.centres), bool)
        heap: list[tuple[float, int]] = []
        reached: list[tuple[float, int]] = []

        def visit(lists: np.ndarray) -> None:
            lists = lists[~seen[lists]]
            seen[lists] = True
            for d, c in zip(((self.centres[lists] - vector) ** 2).sum(axis=1).tolist(), lists.tolist(), strict=True):
                heappush(heap, (d, c))

        visit(np.arange(0, len(self.centres), max(1, len(self.centres) // 8)))
        bound = ratio * ratio
        while heap and (len(reached) < least or heap[0][0] <= bound * min(reached)[0]):
            d, c = heappop(heap)
            reached.append((d, c))
            visit(self.links[c])
        reached.sort()
        return [c for k, (d, c) in enumerate(reached) if k < least or d <= bound * reached[0][0]]


def _halves(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two halves of equal size, divided across the direction between two means."""
    if len(part) < 2:
        return part, part[:0]
    rng = np.random.default_rng(len(part))
    a, b = part[rng.choice(len(part), 2, replace=False)]
    for _ in range(4):
        side = part @ (a - b)
        order = np.argsort(side, kind="stable")
        a, b = part[order[len(part) // 2 :]].mean(axis=0), part[order[: len(part) // 2]].mean(axis=0)
    order = np.argsort(part @ (a - b), kind="stable")
    return part[order[: len(part) // 2]], part[order[len(part) // 2 :]]


def _usable(vector: Column) -> Column:
    """Not null or zero, and all components finite."""
    infinite = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more coordinate, so that every vector is as long as the longest."""
    rest = np.sqrt(np.maximum(longest * longest - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest]).astype(np.float32)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _best_of_shelf(
    held: np.ndarray, lists: np.ndarray, smallest: np.ndarray, wanted: np.ndarray, selected: list[np.ndarray], k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, point, score) of each query's best ``k + 1`` points in the lists it has selected.

    ``lists`` is sorted.  ``smallest`` is a point's first id, which breaks ties.
    Replicas of a vector, one in each of several lists, count once.
    """
    owner, chosen = np.repeat(np.arange(len(selected)), [len(s) for s in selected]), np.concatenate(selected)
    found = []
    for number in np.unique(lists):
        start, end = np.searchsorted(lists, [number, number + 1])
        queries = owner[chosen == number]
        for part in np.array_split(queries, len(queries) // 256 + 1):
            scores = wanted[part] @ held[start:end].T
            least = np.partition(scores, -k - 1, axis=1)[:, -k - 1 : -k] if end - start > k + 1 else np.full((len(part), 1), -np.inf)
            query, point = np.nonzero(scores >= least - 1e-9 * np.abs(np.nan_to_num(least)))
            found.append((part[query], start + point))
    query, point = (np.concatenate(x) for x in zip(*found, strict=True))
    score = (held[point] * wanted[query]).sum(axis=1)  # the same sum for a vector in every list
    order = np.lexsort((smallest[point], -score, query))
    query, point, score = query[order], point[order], score[order]
    new = np.ones(len(query), bool)
    same = (query[1:] == query[:-1]) & (smallest[point[1:]] == smallest[point[:-1]]) & (score[1:] == score[:-1])
    same[same] = (held[point[1:][same]] == held[point[:-1][same]]).all(axis=1)
    new[1:] = ~same
    query, point, score = query[new], point[new], score[new]
    near = np.arange(len(query)) - np.searchsorted(query, query) <= k
    return query[near], point[near], score[near]


def nearest(
    vectors: DataFrame, queries: Column, k: int = 20, *, id_col: str = "vec_id", vector_col: str = "embedding",
    list_size: int = LIST_SIZE, search_ratio: float = SEARCH_RATIO, share: int = SHARE,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each row where ``queries`` holds.

    Nearest means the largest inner product; ties go to the smaller id.  A row
    is no neighbour of its own id.  Vectors that are null, zero, or hold a null
    or non-finite component take no part, nor do null ids and vectors whose
    length isn't the most common one.  Rows that repeat id and vector count
    once.  Other columns are ignored; with no usable vectors there are no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("query"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    rows = rows.where(F.size("vector") == (sizes["size"] if sizes else 0))

    # Of equal vectors only the k + 1 smallest ids can be in an answer.  They share a row, and so a score.
    first = Window.partitionBy("vector").orderBy("id")
    copies = rows.select("vector", "id").withColumn("n", F.dense_rank().over(first)).where(F.col("n") <= k + 1)
    points = written(copies.groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")), "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    count, longest = points.agg(F.count("*"), F.max(length)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lists = min(MOST_LISTS, max(1, count // list_size))
    drawn = points.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE // sizes["size"])
    sample = _matrix(drawn.toArrow().column(0).combine_chunks())
    index = spark.sparkContext.broadcast(Centroids.of(_lifted(sample, longest), lists))

    def placed(frame: DataFrame, ratio: float, least: int, most: int | None, lift: bool) -> DataFrame:
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    vectors = _matrix(batch.column(1))
                    vectors = _lifted(vectors, longest) if lift else np.column_stack([vectors, np.zeros(len(vectors))]).astype(np.float32)
                    found = [index.value.near(v, ratio, least)[:most] for v in vectors]
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], names=[*names, "lists"])

        names = frame.columns
        return frame.mapInArrow(place, T.StructType([*frame.schema, T.StructField("lists", T.ArrayType(T.IntegerType()))]))

    posted = written(placed(points.select("ids", "vector"), EDGE_RATIO, 1, REPLICAS, True), "postings")
    posted = posted.select("ids", "vector", F.explode("lists").alias("list"))
    asked = rows.where("query").select("id", "vector").distinct()
    asked = written(placed(asked, search_ratio, 8, None, False), "query-lists")
    width = max(1, share // (list_size * REPLICAS))  # lists on a shelf
    posted = posted.withColumn("shelf", F.floor(F.col("list") / width).cast("int"))
    shelves = F.explode(F.array_distinct(F.transform("lists", lambda c: F.floor(c / width).cast("int"))))
    asked = asked.select("id", "vector", "lists", shelves.alias("shelf"))

    def counted(rows: DataFrame, into: str) -> DataFrame:
        return rows.groupBy("shelf").agg(F.ceil(F.count("*") / share).cast("int").alias(into))

    # Each shelf is cut by its own number of points and of queries.
    cuts = F.broadcast(counted(posted, "shares").join(counted(asked, "blocks"), "shelf"))  # a row for each shelf, of which there are MOST_LISTS at most

    def numbers(upto: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), upto - 1))

    def dealt(key: str, parts: Column) -> Column:
        return F.pmod(F.xxhash64(key), parts).cast("int")

    left = posted.join(cuts, "shelf").select(
        "ids", "vector", "list", "shelf", dealt("vector", F.col("shares")).alias("share"), numbers(F.col("blocks")).alias("block"))
    right = asked.join(cuts, "shelf").select(
        "id", "vector", "lists", "shelf", numbers(F.col("shares")).alias("share"), dealt("id", F.col("blocks")).alias("block"))
    cell = ["shelf", "share", "block"]

    def compare(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if points.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "ids": [], "score": []})
        points = points.sort_values("list", kind="stable")
        smallest = np.array([ids[0] for ids in points["ids"]])
        query, point, score = _best_of_shelf(
            np.stack(points["vector"]), points["list"].to_numpy(), smallest, np.stack(asked["vector"]), list(asked["lists"]), k)
        return pd.DataFrame({"query_id": asked["id"].to_numpy()[query], "ids": points["ids"].to_numpy()[point], "score": score})

    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(compare, "query_id long, ids array<long>, score double")
    found = found.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # A vector replicated to several lists is found in each: at most REPLICAS rows, side by side.
    top = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= REPLICAS * k).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return top.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id, among all others."""
    return nearest(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
