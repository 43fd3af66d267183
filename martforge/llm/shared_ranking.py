"""Ranked lexical search of many items at once, sharing what they have in common.

Each item is a sum over its terms.  Terms that several items hold together are
mined: a pair found in two items or more becomes a part of its own, then pairs of
parts do, until nothing is shared.  That gives a graph in which each part is the
sum of two others.  For a batch of documents every part is added up once, and
each item adds the few parts that are left to it.

Items are the query set.  They reach the tasks in blocks of bounded size, one
pass over the documents for each block, however many items there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from martforge.llm.decontamination import words_of
from martforge.llm.tables import table, total_bytes, written

#: UTF-8 bytes of item text sent to the tasks at once.
BLOCK_BYTES = 500_000
#: Terms of an item that are mined together; a longer item is mined in several groups.
GROUP = 64
#: Sums held at once, for all parts and a batch of documents.
SUMS = 4_000_000

Part = tuple[int, int]


@dataclass
class SharedParts:
    """Leaves are (term, repeats).  Part ``len(leaves) + k`` is the sum of the two parts in ``sums[k]``."""

    leaves: list[Part]
    sums: list[Part]
    items: list[list[int]]  # the parts that make up each item

    @classmethod
    def mined(cls, items: list[dict[int, int]]) -> SharedParts:
        """From each item's terms with their repeats."""
        numbers: dict[Part, int] = {}
        held = [[numbers.setdefault(leaf, len(numbers)) for leaf in item.items()] for item in items]
        common = Counter(leaf for own in held for leaf in own)
        groups, owner = [], []
        for k, own in enumerate(held):
            own.sort(key=lambda leaf: (-common[leaf], leaf))
            for start in range(0, len(own), GROUP):
                groups.append(set(own[start : start + GROUP]))
                owner.append(k)
        sums: list[Part] = []
        while True:
            shared = Counter(pair for own in groups for pair in combinations(sorted(own), 2))
            shared = {pair: n for pair, n in shared.items() if n > 1}
            chosen: dict[Part, list[int]] = {}
            for k, own in enumerate(groups):
                free = set(own)
                for pair in sorted((p for p in combinations(sorted(own), 2) if p in shared), key=lambda p: (-shared[p], p)):
                    if free.issuperset(pair):
                        free.difference_update(pair)
                        chosen.setdefault(pair, []).append(k)
            chosen = {pair: own for pair, own in chosen.items() if len(own) > 1}
            if not chosen:
                break
            for pair, own in chosen.items():
                for k in own:
                    groups[k].difference_update(pair)
                    groups[k].add(len(numbers) + len(sums))
                sums.append(pair)
        parts: list[list[int]] = [[] for _ in items]
        for k, own in zip(owner, groups, strict=True):
            parts[k] += sorted(own)
        return cls(list(numbers), sums, parts)

    def levels(self) -> list[np.ndarray]:
        """Rows (part, left, right), grouped so that each group needs only the groups before it."""
        depth = [0] * len(self.leaves)
        by_depth: dict[int, list[tuple[int, int, int]]] = {}
        for a, b in self.sums:
            depth.append(1 + max(depth[a], depth[b]))
            by_depth.setdefault(depth[-1], []).append((len(depth) - 1, a, b))
        return [np.array(by_depth[d]) for d in sorted(by_depth)]


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_factor(words: int, documents: int, total: int) -> int:
    return 100 - 25 + 25 * words * documents // total


class Best:
    """The ``k`` best documents of each item so far: highest score, then smallest id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.rows = np.zeros((3, 0), np.int64)  # item, document, score

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """``scores`` has a row for each item and a column for each document."""
        item, at = np.nonzero(scores >= self.least[:, None])
        if not len(item):
            return
        rows = np.concatenate([self.rows, np.stack([item, docs[at], scores[item, at]])], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, place == self.k - 1]
        self.least[last[0]] = last[2]
        self.rows = rows[:, place < self.k]


def _postings(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, counts): a document's words, and how often it holds each of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, ends, held, counts = [], [0], [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                found, times = np.unique(np.fromiter(map(number, words, repeat(-1)), np.int32, len(words)), return_counts=True)
                known = found >= 0
                sizes.append(len(words))
                held.append(found[known])
                counts.append(times[known])
                ends.append(ends[-1] + len(held[-1]))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([[], *x]), pa.int32())) for x in (held, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>")


def _holding(postings: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term; a task adds up its own before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten(), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])

    out = np.zeros(terms, np.int64)
    for r in postings.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[r.term] = r.n  # a row for each term of the block
    return out


def _ranked(postings: DataFrame, parts: SharedParts, weights: np.ndarray, documents: int, total: int, k: int) -> DataFrame:
    """(item, id, score): each task's best documents of every item."""
    leaves = np.array(parts.leaves, np.int64).reshape(-1, 2)
    order = np.argsort(leaves[:, 0], kind="stable")  # a term's leaves lie together
    first = np.searchsorted(leaves[order, 0], np.arange(len(weights) + 1))
    size = len(parts.leaves) + len(parts.sums)
    members = np.array([p for own in parts.items for p in own], np.int64)
    starts = np.cumsum([0, *(len(own) for own in parts.items)])[:-1]
    shared = postings.sparkSession.sparkContext.broadcast((leaves[:, 1], order, first, parts.levels(), members, starts, weights))
    step = max(1, SUMS // (size + len(members)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats, order, first, levels, members, starts, weights = shared.value
        best = Best(len(starts), k)
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
                held = np.diff(np.asarray(batch.column(2).offsets))
                factor = np.array([length_factor(n, documents, total) for n in batch.column(1).to_pylist()])
                doc = np.repeat(np.arange(len(batch)), held)
                value = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * factor[doc]))
                sums = np.zeros((size, len(batch)), np.int64)
                own = first[terms + 1] - first[terms]
                for turn in range(int(own.max(initial=0))):  # mostly once: few terms have several counts of repeats
                    some = own > turn
                    leaf = order[first[terms[some]] + turn]
                    sums[leaf, doc[some]] = value[some] * repeats[leaf]
                for level in levels:
                    sums[level[:, 0]] = sums[level[:, 1]] + sums[level[:, 2]]
                best.add(np.add.reduceat(sums[members], starts), np.asarray(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.rows], names=["item", "id", "score"])

    return postings.mapInArrow(rank, "item long, id long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, *, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that match each item best, with a score above 0.

    Equal scores go by the smaller document id.  A null or empty text has no
    terms: such an item finds nothing, such a document counts for nothing.
    Repeated rows are documents, and items, of their own.  A document without id
    counts towards the statistics but isn't listed.  Very long texts are read
    whole, and other columns ignored.  If either table is empty there are no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    blocks = max(1, -(-total_bytes(items, "text") // block_bytes))
    kind = items.schema["id"].dataType
    result = docs.sparkSession.createDataFrame([], T.StructType().add("item_id", kind).add("rank", "integer").add("doc_id", "long").add("score", "long"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()  # block_bytes on average
        terms: dict[bytes, int] = {}
        counted = [(r.id, Counter(terms.setdefault(w, len(terms)) for w in words_of(r.text))) for r in own]
        counted = [(i, c) for i, c in counted if c]
        if counted:
            result = result.unionByName(_of_block(rows, counted, kind, terms, k))
    return result


def _of_block(rows: DataFrame, items: list[tuple[object, Counter]], kind: T.DataType, terms: dict[bytes, int], k: int) -> DataFrame:
    spark = rows.sparkSession
    postings = written(_postings(rows, terms), "postings")
    documents, total = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([term_weight(documents, int(n)) for n in _holding(postings, len(terms))], np.int64)
    named = postings.where("id IS NOT NULL AND n > 0")
    found = _ranked(named, SharedParts.mined([c for _, c in items]), weights, documents, total, k)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    top = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(items)], T.StructType().add("item", "long").add("item_id", kind))
    return top.join(F.broadcast(names), "item").select("item_id", "rank", F.col("id").alias("doc_id"), "score")  # a row for each item of the block


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
