"""Phrases whose words belong together, found by best-first growth.

A phrase of two to four words scores by how often it occurs against its two
parts, at the cut that suits it least.  Counts of prefixes bound what can still
come: however a prefix goes on, the result occurs no more often than the prefix,
while its first word occurs as often as ever.  The same holds from the end.  So
each language has a level, the score that its last listed phrase reaches at
least, and only prefixes and endings that may reach the level are grown.  The
level starts at the best pairs and sinks until enough of them have survived.

Counting is spread over tasks, which add up their own phrases before the
shuffle.  What is to be grown reaches the tasks as a bitmap of fixed size: a
phrase that shares a bit by chance is counted in vain, and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martforge.llm.tables import table, written

LONGEST = 4
OFTEN = 30
LISTED = 2000
#: Share, in percent, of a phrase's occurrences inside a longer one that drops it.
INSIDE = 80
#: Words counted together in a task.
BATCH_WORDS = 1 << 21
#: Counts handed to Spark at a time.
BATCH_COUNTS = 1 << 16
#: Bits of a bitmap (16 MB).
BITS = 1 << 27

#: ASCII letters in lower case, blanks as spaces, and a full stop for whatever ends a piece.
_PLAIN = bytes(0x20 if b == 9 else 0x2E if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
COUNTS = "lang string, phrase string, n long"


def pieces(text: str | None) -> list[bytes]:
    """A text's words, with a full stop between pieces and at the end."""
    return [w for w in (text or "").encode().translate(_PLAIN).replace(b".", b" . ").split(b" ") if w] + [b"."]


class Numbers(dict):
    """Numbers words as they are first met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang.encode())
    return np.array([xxhash.xxh64_intdigest(w, seed) for w in words], np.uint64)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases from those of their words, in order."""
    return reduce(lambda h, w: (h ^ (h >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + w, parts)


def _in_bitmap(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(BITS - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def bitmap(phrases: DataFrame) -> np.ndarray:
    """One bit for the hash of each (lang, phrase); tasks hash, Spark joins the bits."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.zeros(len(batch), np.int64)
            for k, (lang, phrase) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                at[k] = int(_joined(list(_word_hashes(lang, phrase.encode().split(b" "))[:, None]))[0]) & (BITS - 1)
            bit = np.uint64(1) << (at & 63).astype(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(bit.view(np.int64))], names=["word", "bit"])

    words = phrases.select("lang", "phrase").mapInArrow(hashed, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(BITS >> 6, np.uint64)
    out[np.asarray(words["word"])] = np.asarray(words["bits"]).view(np.uint64)
    return out


def _phrases(words: np.ndarray, valid: np.ndarray, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct phrases that start where ``valid`` says, as word numbers, and their counts."""
    start, width = np.flatnonzero(valid), int(words.max(initial=0)) + 1
    code = words[start].astype(np.int64)
    for k in range(1, size):
        if k > 1:
            code = np.unique(code, return_inverse=True)[1]
        code = code * width + words[start + k]  # both below the number of words held
    _, first, counts = np.unique(code, return_index=True, return_counts=True)
    return [words[start[first] + k] for k in range(size)], counts


def count_phrases(
    docs: DataFrame, size: int, often: int, parts: np.ndarray | None = None,
    heads: np.ndarray | None = None, tails: np.ndarray | None = None, inner: np.ndarray | None = None,
) -> DataFrame:
    """(lang, phrase, n) of phrases of ``size`` words that occur ``often``.

    With bitmaps, only those whose words (of pairs) or pairs of neighbours (of
    longer phrases) are all in ``parts``, and whose first words but one are in
    ``heads`` or last words but one in ``tails``.  With ``inner``, they must be in
    both, or either of the two in ``inner``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((parts, heads, tails, inner))

    def counted(lang: str, words: np.ndarray, numbers: Numbers) -> Iterator[pa.RecordBatch]:
        spelled = list(numbers)
        parts, heads, tails, inner = shared.value
        valid = np.ones(max(len(words) - size + 1, 0), bool)
        end = numbers.get(b".", -1)
        for k in range(size):
            valid &= words[k : k + len(valid)] != end
        if parts is not None:
            hashes = _word_hashes(lang, spelled)[words]
            below = _joined([hashes[k : k + len(valid) + 1] for k in range(size - 1)])
            known = _in_bitmap(parts, below if size < 4 else _joined([hashes[:-1], hashes[1:]]))
            del hashes
            for k in range(2 if size < 4 else size - 1):
                valid &= known[k : k + len(valid)]
            if heads is not None:
                head, tail = _in_bitmap(heads, below[:-1]), _in_bitmap(tails, below[1:])
                if inner is None:
                    valid &= head | tail
                else:
                    within = _in_bitmap(inner, below)
                    valid &= head & tail | within[:-1] | within[1:]
            del below
        found, counts = _phrases(words, valid, size)
        pool = pa.array([w.decode() for w in spelled], pa.string())
        for at in range(0, len(counts), BATCH_COUNTS):
            columns = [pool.take(pa.array(f[at : at + BATCH_COUNTS])) for f in found]
            phrase = pc.binary_join_element_wise(*columns, " ") if size > 1 else columns[0]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrase), pa.string()), phrase, pa.array(counts[at : at + BATCH_COUNTS], pa.int64())], names=["lang", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, Numbers] = {}
        held: dict[str, list[np.ndarray]] = {}
        total = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = pieces(text.as_py())
                if total + len(words) > BATCH_WORDS:
                    for k, own in held.items():
                        yield from counted(k, np.concatenate(own), numbers[k])
                    numbers, held, total = {}, {}, 0
                number = numbers.setdefault(lang, Numbers())
                held.setdefault(lang, []).append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
                total += len(words)
        for k, own in held.items():
            yield from counted(k, np.concatenate(own), numbers[k])

    found = docs.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return written(found.where(F.col("n") >= often), f"phrases-of-{size}")


def _ratio(part: Column, whole: Column) -> Column:
    """2,000,000 * part / whole, rounded down, in decimals: products may pass 64 bits."""
    return F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * part.cast("decimal(20,0)"), whole.cast("decimal(20,0)"))


def _bounded(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with the most that anything starting (``head``) or ending (``tail``) with them can score."""
    first, last = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
    one = words.select("lang", F.col("phrase").alias("first"), F.col("n").alias("f"))
    two = words.select("lang", F.col("phrase").alias("last"), F.col("n").alias("g"))
    joined = phrases.withColumns({"first": first, "last": last}).join(one, ["lang", "first"]).join(two, ["lang", "last"])
    return joined.select("lang", "phrase", "n", _ratio(F.col("n"), F.col("f") + F.col("n")).alias("head"), _ratio(F.col("n"), F.col("g") + F.col("n")).alias("tail"))


def scored(phrases: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """(lang, phrase, a, l, r, score) at the lowest-scoring cut; phrases whose parts weren't counted are left out."""
    cuts = F.explode(F.array(*[F.struct(F.lit(k).alias("cut"), F.substring_index("phrase", " ", k).alias("first"), F.substring_index("phrase", " ", k - size).alias("rest")) for k in range(1, size)]))
    cut = phrases.select("lang", "phrase", F.col("n").alias("a"), cuts.alias("c")).select("lang", "phrase", "a", "c.*")
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    rows = cut.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", _ratio(F.col("a"), F.col("l") + F.col("r")))
    lowest = rows.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"), F.count("*").alias("cuts"))
    return lowest.where(F.col("cuts") == size - 1).select("lang", "phrase", "a", "low.l", "low.r", "low.score")


def _surviving(candidates: DataFrame, longer: DataFrame, inside: int) -> DataFrame:
    """Without candidates that mostly occur inside a phrase of one word more.

    Longer phrases than that can't drop what these leave: each holds one of them, which occurs no less often.
    """
    shorter = F.explode(F.array(F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)"), F.expr("substring(phrase, 1, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1)")))
    around = longer.select("lang", shorter.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    kept = candidates.join(around, ["lang", "phrase"], "left")
    wide = "decimal(30,0)"
    return kept.where(F.coalesce(100 * F.col("most").cast(wide) < inside * F.col("a").cast(wide), F.lit(True))).drop("most")


def _level(ranked: DataFrame, place: int) -> DataFrame:
    """(lang, level): the score at a place of each language's ranking; languages with fewer phrases are left out."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"))
    return ranked.select("lang", "score").withColumn("at", F.row_number().over(best)).where(F.col("at") <= place).where(F.col("at") == place).select("lang", F.col("score").alias("level"))


def _reaching(phrases: DataFrame, level: DataFrame, column: str) -> DataFrame:
    return phrases.join(level, "lang", "left").where(F.col(column) >= F.coalesce("level", F.lit(0))).drop("level")


def collocations(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", often: int = OFTEN, listed: int = LISTED, inside: int = INSIDE,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``listed`` best phrases of two to four words.

    A phrase occurs ``a`` times, ``often`` or more; its parts at the lowest-scoring
    cut ``l`` and ``r`` times; the language has ``n`` words.  Phrases go by score,
    then by ``a``, then by spelling.  One that occurs mostly (``inside`` percent)
    within a longer phrase is left out.  Repeated rows count each time.  Null
    languages are one language, ``und``.  A null or empty text has no words; very
    long texts are read whole, and other columns ignored.  An empty table gives no rows.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    every = count_phrases(rows, 1, 1)
    totals = written(every.groupBy("lang").agg(F.sum("n").alias("n")), "language-words")
    words = written(every.where(F.col("n") >= often), "frequent-words")
    pairs = count_phrases(rows, 2, often, bitmap(words))
    scores = written(scored(pairs, words, 2), "scored-pairs")
    grown = written(_bounded(pairs, words), "bounded-pairs")
    parts = bitmap(pairs)

    reach = 2 * listed
    while True:
        level = written(_level(scores, reach), "phrase-levels")
        triples = count_phrases(rows, 3, often, parts, bitmap(_reaching(grown, level, "head")), bitmap(_reaching(grown, level, "tail")))
        kept = written(_surviving(_reaching(scores, level, "score"), triples, inside), "surviving-pairs")
        found = written(_level(kept, listed), "phrase-levels")
        if level.join(found, "lang", "left_anti").isEmpty():
            break
        reach *= 16  # each turn reads all texts again

    # Pairs alone already fill the list down to this level, so nothing below it can enter.
    counts = words.unionByName(pairs).unionByName(triples)
    # A phrase of four that can't enter still drops a triple that would, even if its other triple never was counted.
    grown = written(_bounded(triples, words), "bounded-triples")
    entering = written(_reaching(scored(triples, counts, 3), found, "score"), "scored-triples")
    quads = count_phrases(rows, 4, often, parts, bitmap(_reaching(grown, found, "head")), bitmap(_reaching(grown, found, "tail")), bitmap(entering))
    longer = _surviving(entering, quads, inside).unionByName(scored(quads, counts, 4))
    ranked = _reaching(kept.unionByName(longer), found, "score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed)
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def frequent_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words belong together most."""
    return collocations(table(spark, sf_dir, "documents"))
