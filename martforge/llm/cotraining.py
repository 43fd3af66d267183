"""Quality classifier by co-training: two views of a page teach each other.

One classifier reads the words of a document, the other its page metadata:
where it comes from, its language, size and layout.  Both start from labelled
documents.  In each round, both judge every unlabelled document, and what one
view is sure of becomes an example for the other.  At the end both are calibrated
on labelled documents that neither has seen, joined into one score, and every
document is scored.

Each kind of label (poor, toxic) has a pair of views of its own, and a document
that any of them rejects is unfit.  Views are fitted in Spark tasks, each on a
bounded sample of examples; only weights and held-out scores reach the driver.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from martforge.llm.tables import fresh, table, written

#: Largest number of labelled documents to train and calibrate on.
LABELLED = 12_000
#: Largest number of examples of each label that a view takes from the other in a round, out of all that it is sure of.
TAUGHT = 2_000
ROUNDS = 2
#: Chance of being right above which a view passes its label on.
SURE = 0.995
#: Share of good documents that each kind's threshold may reject, by the held-out labels.
LOST = 0.01

SLOTS = 1 << 18  # hashed features of each view
KNOWN_WORDS = 400_000  # that a worker remembers
TEXTS = 256  # handled at a time
TOKEN = re.compile(r"\w+|[^\w\s]+")

Features = tuple[np.ndarray, np.ndarray]  # slots and values


_ASCII = [chr(b) for b in range(128)]
#: ASCII letters in lower case; whatever stands in no word, or in no run of symbols, becomes a blank.
_IN_WORDS = "".join([x.lower() if x.isalnum() or x == "_" else " " for x in _ASCII]).encode().ljust(256)
_IN_SYMBOLS = "".join([" " if x.isalnum() or x == "_" or x.isspace() else x for x in _ASCII]).encode().ljust(256)


def tokens(text: str) -> list[str]:
    """Words and runs of symbols in lower case, in any order."""
    if not text.isascii():
        return TOKEN.findall(text.lower())
    data = text.encode()
    return data.translate(_IN_WORDS).decode().split() + data.translate(_IN_SYMBOLS).decode().split()


def _slot(feature: str) -> int:
    return zlib.crc32(feature.encode()) % SLOTS


PREFIXES = (3, 4, 5, 6)


def _word_slots(word: str) -> tuple[int, ...]:
    """A word and its first letters, which inflected and compound forms share."""
    return _slot(word), *(_slot(f"{word[:n]}-") for n in PREFIXES if len(word) > n)


#: What a byte does to a CRC-32 under way.
_CRC = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)


def slots_of_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """What _word_slots says of many words at once: a row for the words and for each prefix, and which of them exist."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    heads = "".join([w[: PREFIXES[-1]] for w in words]).encode()
    data = np.frombuffer(heads + b"-", np.uint8)
    letters = np.flatnonzero(data & 0xC0 != 0x80)  # where each begins
    first = np.cumsum(np.minimum(sizes, PREFIXES[-1])) - np.minimum(sizes, PREFIXES[-1])
    start = letters[first]
    slots = np.zeros((1 + len(PREFIXES), len(words)), np.int64)
    slots[0] = np.fromiter((zlib.crc32(w.encode()) for w in words), np.int64, len(words))
    there = np.concatenate([[np.ones(len(words), bool)], sizes > np.array(PREFIXES)[:, None]])
    state, read = np.full(len(words), 0xFFFFFFFF, np.uint32), np.zeros(len(words), np.int64)

    def step(state: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
        return _CRC[(state ^ byte) & 0xFF] ^ (state >> 8)

    for row, n in enumerate(PREFIXES, 1):
        size = np.where(there[row], letters[np.minimum(first + n, len(letters) - 1)] - start, 0)
        while len(more := np.flatnonzero(read < size)):
            state[more] = step(state[more], data[start[more] + read[more]])
            read[more] += 1
        slots[row] = ~step(state, ord("-"))
    return slots % SLOTS, there


def text_view(text: str) -> Features:
    slots: list[int] = []
    values: list[float] = []
    square = 0.0
    for word, n in Counter(TOKEN.findall(text.lower())).items():
        value = math.log1p(n)
        square += value * value
        own = _word_slots(word)
        slots += own
        values += [value] * len(own)
    return np.array(slots, np.int32), np.array(values, np.float32) * np.float32(3 / math.sqrt(square or 1))


#: Which bytes are something else, a capital, small letter, digit, blank or symbol.
_CLASSES = np.zeros((256, 6), np.int64)
for _b in range(256):
    _c = chr(_b)
    _CLASSES[_b, 0 if _b > 127 else 1 if _c.isupper() else 2 if _c.islower() else 3 if _c.isdigit() else 4 if _c.isspace() else 5] = 1


def metadata_view(text: str, metadata: tuple) -> Features:
    """Page columns, and size and layout in steps, each a feature of its own."""
    data = np.frombuffer(text.encode(), np.uint8)
    size = len(data)
    shares = np.bincount(data, minlength=256) @ _CLASSES / max(size, 1)
    words = text.split()
    layout = [int(2 * math.log2(size + 1)), int(math.log2(text.count("\n") + 1)), int(10 * len(set(words)) / max(len(words), 1)), int(2 * size / max(len(words), 1))]
    steps = [*layout, *(int(x) for x in 20 * shares)]
    names = [f"{k}={v}" for k, v in enumerate(metadata)] + [f"layout{k}={v}" for k, v in enumerate(steps)]
    return np.array([_slot(n) for n in names], np.int32), np.full(len(names), 0.5, np.float32)


@dataclass
class Linear:
    weights: np.ndarray
    bias: float

    def score(self, view: Features) -> float:
        return float(self.weights[view[0]] @ view[1]) + self.bias


def fit(views: list[Features], labels: np.ndarray, epochs: int = 6, rate: float = 0.3, shrink: float = 1e-4) -> Linear:
    """Logistic regression by adaptive stochastic gradient steps, in a fixed random order."""
    order = np.random.default_rng(1)
    weights, seen = np.zeros(SLOTS, np.float32), np.full(SLOTS, 1e-2, np.float32)
    bias, bias_seen = 0.0, 1e-2
    for _ in range(epochs):
        for k in order.permutation(len(views)):
            slots, values = views[k]
            wrong = _chance(float(weights[slots] @ values) + bias) - labels[k]
            if abs(wrong) < 1e-3:
                continue
            step = wrong * values + shrink * weights[slots]
            seen[slots] += step * step
            weights[slots] -= rate * step / np.sqrt(seen[slots])
            bias_seen += wrong * wrong
            bias -= rate * wrong / math.sqrt(bias_seen)
    return Linear(weights, bias)


class TextScores(dict):
    """The text views' scores of whole texts: what a word adds to each is worked out once."""

    def __init__(self, views: list[Linear]):
        super().__init__()
        self.weights = np.column_stack([v.weights for v in views]).astype(float)
        self.biases = np.array([v.bias for v in views])
        self.adds = np.zeros((1024, len(views)))
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def _learn(self) -> None:
        """Fill in what the new words add."""
        if not self.new:
            return
        if len(self) > len(self.adds):
            self.adds = np.concatenate([self.adds, np.zeros((len(self), self.adds.shape[1]))])
        slots, there = slots_of_words(self.new)
        adds = self.adds[len(self) - len(self.new) : len(self)]
        adds[:] = 0
        for own, some in zip(slots, there, strict=True):
            adds[some] += self.weights[own[some]]
        self.new = []

    def of(self, *texts: str) -> np.ndarray:
        """Scores by view and text."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        counted = []
        for text in texts:
            words = Counter(tokens(text))
            counted.append((np.fromiter(map(self.__getitem__, words), np.int64, len(words)), np.fromiter(words.values(), np.int64, len(words))))
        self._learn()
        scores = np.empty((len(self.biases), len(texts)))
        for k, (found, counts) in enumerate(counted):
            values = np.log1p(counts)
            scores[:, k] = 3 / math.sqrt(values @ values or 1) * (values @ self.adds[found]) + self.biases
        return scores


def _chance(score):
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def calibrate(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of the score columns, and a constant, that turn them into log odds (Newton's method, lightly held to 0)."""
    x = np.column_stack([scores, np.ones(len(scores))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = _chance(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (p - labels) + 0.1 * w)
    return w


@dataclass
class View(Linear):
    """A fitted view, the calibration of its score, and its scores of the held-out examples with their labels."""

    slope: float
    constant: float
    held: np.ndarray

    def sure(self, scores: np.ndarray, least: float) -> np.ndarray:
        """1 or 0 where a label is at least that likely, else -1."""
        chance = _chance(self.slope * scores + self.constant)
        return np.where(np.maximum(chance, 1 - chance) >= least, chance > 0.5, -1)


@dataclass
class Model:
    """Both views, the weights that join their scores, and the largest log odds of a document that stays."""

    views: tuple[View, View]
    joined: np.ndarray
    threshold: float

    @classmethod
    def of(cls, views: tuple[View, View], lost: float) -> Model:
        labels = views[0].held[1]
        scores = np.column_stack([v.held[0] for v in views])
        joined = calibrate(scores, labels)
        odds = np.column_stack([scores, np.ones(len(labels))]) @ joined
        good, bad = np.quantile(odds[labels == 0], 1 - lost, method="higher"), np.quantile(odds[labels == 1], lost, method="lower")
        return cls(views, joined, float(max(good, (good + bad) / 2)))  # midway, where there is a gap


def _scores(batch: pa.RecordBatch, text_at: int, metadata_at: list[int], texts: TextScores, pages: list[Linear]) -> np.ndarray:
    """Scores of each row: view, kind of label, row."""
    out = np.zeros((2, len(pages), len(batch)))
    for start in range(0, len(batch), TEXTS):
        part = batch.slice(start, TEXTS)
        words = [text or "" for text in part.column(text_at).to_pylist()]
        out[0, :, start : start + TEXTS] = texts.of(*words)
        metadata = zip(*[part.column(k).cast(pa.string()).to_pylist() for k in metadata_at], strict=True) if metadata_at else repeat(())
        for k, (text, own) in enumerate(zip(words, metadata), start):
            page = metadata_view(text, own)
            out[1, :, k] = [view.score(page) for view in pages]
    return out


EXAMPLE = "kind int, view int, key long, held boolean, flag int, slots binary, values binary"


def _examples(rows: DataFrame) -> DataFrame:
    """EXAMPLE rows from (key, text, metadata, uses), where a use is an example's kind, view, held and flag."""
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(k, TEXTS) for batch in batches for k in range(0, len(batch), TEXTS)):
            found = []
            for key, text, metadata, uses in zip(*(part.column(k).to_pylist() for k in range(4)), strict=True):
                views = text_view(text), metadata_view(text, tuple(metadata))
                found += [{**use, "key": key, "slots": views[use["view"]][0].tobytes(), "values": views[use["view"]][1].tobytes()} for use in uses]
            yield pa.RecordBatch.from_pylist(found, kind)

    kind = pa.schema([("kind", pa.int32()), ("view", pa.int32()), ("key", pa.int64()), ("held", pa.bool_()), ("flag", pa.int32()), ("slots", pa.binary()), ("values", pa.binary())])
    return written(rows.select("key", "text", "metadata", "uses").mapInArrow(both, EXAMPLE), "examples")


def vectors(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """Binary values as arrays of four-byte numbers that share the column's memory: examples fill most of a worker's."""
    found: list[np.ndarray] = []
    for part in column.cast(pa.large_binary()).chunks:
        _, offsets, data = part.buffers()
        edges = np.frombuffer(offsets, np.int64)[part.offset : part.offset + len(part) + 1]
        numbers = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]].view(kind)
        found += [numbers[a:b] for a, b in pairwise(((edges - edges[0]) // 4).tolist())]
    return found


def _fitted(examples: DataFrame) -> dict[tuple[int, int], View]:
    """A view for each kind and view, fitted by a task of its own; none where training or held-out examples show one label only."""
    def one(rows: pa.Table) -> pa.Table:
        order = pc.sort_indices(rows, [("key", "ascending"), ("flag", "ascending"), ("values", "ascending")])
        slots, values = vectors(rows["slots"], np.int32), vectors(rows["values"], np.float32)
        views = [(slots[k], values[k]) for k in order.to_pylist()]
        held, flags = np.asarray(rows["held"].take(order)), np.asarray(rows["flag"].take(order)).astype(float)
        if any(len(np.unique(flags[part])) < 2 for part in (held, ~held)):
            return pa.Table.from_pylist([], kind)
        model = fit([views[k] for k in np.flatnonzero(~held)], flags[~held])
        scores = np.array([model.score(views[k]) for k in np.flatnonzero(held)])
        slope, constant = calibrate(scores[:, None], flags[held])
        found = {"weights": model.weights.tobytes(), "bias": model.bias, "slope": slope, "constant": constant, "held": np.stack([scores, flags[held]]).tobytes()}
        return pa.Table.from_pylist([{"kind": rows["kind"][0].as_py(), "view": rows["view"][0].as_py(), **found}], kind)

    kind = pa.schema([("kind", pa.int32()), ("view", pa.int32()), ("weights", pa.binary()), ("bias", pa.float64()), ("slope", pa.float64()), ("constant", pa.float64()), ("held", pa.binary())])
    fitted = examples.groupBy("kind", "view").applyInArrow(one, "kind int, view int, weights binary, bias double, slope double, constant double, held binary")
    return {
        (r.kind, r.view): View(np.frombuffer(r.weights, np.float32), r.bias, r.slope, r.constant, np.frombuffer(r.held).reshape(2, -1))
        for r in fitted.collect()  # two for each kind of label
    }


def _taught(rows: DataFrame, known: DataFrame, views: dict[tuple[int, int], View], sure: float, taught: int) -> DataFrame:
    """Examples for each view from what the other is sure of, out of all rows without a label."""
    kinds = sorted({kind for kind, _ in views})
    shared = rows.sparkSession.sparkContext.broadcast([[views[k, v] for k in kinds] for v in range(2)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = TextScores(shared.value[0])
        for batch in batches:
            scores = _scores(batch, 1, list(range(3, batch.num_columns)), texts, shared.value[1])
            for v in range(2):
                for k, view in enumerate(shared.value[v]):
                    labels = view.sure(scores[v, k], sure)
                    some = np.flatnonzero(labels >= 0)
                    columns = [pa.array(np.full(len(some), x, np.int32)) for x in (kinds[k], 1 - v)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(some)), *columns, pa.array(labels[some].astype(np.int32))], names=["id", "kind", "view", "flag"])

    spread = rows.select("id", "text", "metadata", *[F.col("metadata")[k].alias(f"m{k}") for k in range(_width(rows))])
    judged = spread.mapInArrow(judge, T.StructType([rows.schema["id"]]).add("kind", "integer").add("view", "integer").add("flag", "integer"))
    best = Window.partitionBy("kind", "view", "flag").orderBy(F.xxhash64("id"), "id")
    new = judged.where("id IS NOT NULL").join(known.select("id"), "id", "left_anti")
    chosen = new.withColumn("n", F.row_number().over(best)).where(F.col("n") <= taught)
    use = F.struct("kind", "view", F.lit(False).alias("held"), "flag")
    uses = written(chosen.groupBy("id").agg(F.collect_list(use).alias("uses")), "taught")
    return _examples(rows.join(F.broadcast(uses), "id").withColumn("key", F.xxhash64("id")))  # TAUGHT for each label, kind and view


def _width(rows: DataFrame) -> int:
    return rows.schema["metadata"].metadata["width"]


def train(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", metadata_cols: tuple[str, ...] = ("source", "lang"),
    labelled: int = LABELLED, taught: int = TAUGHT, rounds: int = ROUNDS, sure: float = SURE, lost: float = LOST,
) -> list[Model]:
    """A model for each column of ``labels`` beside the id: 1 for a document to reject, 0 for a good one.

    Of several labels of one id the largest counts; rows with a null are left
    out.  A column that doesn't show both values gives no model.
    """
    flags = [c for c in labels.columns if c != id_col]
    metadata = F.array(*[F.col(c).cast("string") for c in metadata_cols]).alias("metadata", metadata={"width": len(metadata_cols)})
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), metadata)
    largest = F.array(*[F.max(F.col(c).cast("int")) for c in flags])
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(largest.alias("flags"))
    known = known.where(~F.exists("flags", lambda f: f.isNull()))

    ids = rows.select("id").where("id IS NOT NULL").distinct()
    key = F.xxhash64("id")
    drawn = written(ids.join(known, "id").orderBy(key, "id").limit(labelled), "labelled")
    held = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) == 0

    def use(kind: int, view: int) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(view).alias("view"), held.alias("held"), F.col("flags")[kind].alias("flag"))

    uses = F.array(*[use(k, v) for k in range(len(flags)) for v in range(2)])
    given = _examples(rows.join(F.broadcast(drawn), "id").withColumns({"key": key, "uses": uses}))  # LABELLED at most
    views = _fitted(given)
    for _ in range(rounds):
        if not views:
            break
        views = _fitted(given.unionByName(_taught(rows, known, views, sure, taught)))
    return [Model.of((views[k, 0], views[k, 1]), lost) for k in range(len(flags)) if (k, 0) in views and (k, 1) in views]


def score(docs: DataFrame, models: list[Model], into: str, *, text_col: str = "text", metadata_cols: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """``docs`` with a new column ``into``: the largest log odds above a threshold; over 0 means unfit.

    Every row gets a score, repeated ones the same.  Null and empty texts have no
    words, so metadata decides; very long texts are read whole.  Without a model
    the score is null, and an empty table stays empty.
    """
    if not models:
        return docs.withColumn(into, F.lit(None).cast("double"))
    shared = docs.sparkSession.sparkContext.broadcast(models)  # weight vectors of fixed length
    names = docs.columns
    text_at, metadata_at = names.index(text_col), [names.index(c) for c in metadata_cols]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        texts, pages = TextScores([m.views[0] for m in models]), [m.views[1] for m in models]
        for batch in batches:
            scores = _scores(batch, text_at, metadata_at, texts, pages)
            odds = [m.joined[:2] @ scores[:, k] + m.joined[2] - m.threshold for k, m in enumerate(models)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.max(odds, axis=0))], names=[*names, into])

    return docs.mapInArrow(judge, T.StructType([*docs.schema, T.StructField(into, T.DoubleType())]))


def keep_fit(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that no classifier trained on ``labels`` rejects; all rows, if none can be trained."""
    into = fresh(docs.columns, "odds")
    return score(docs, train(docs, labels, **options), into).where(F.coalesce(F.col(into) <= 0, F.lit(True))).drop(into)


def quality_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(doc_id, poor, toxic) from the label table."""
    return table(spark, sf_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document: a score from 0 to 1, half at the threshold, and whether it stays."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "source", "lang")
    odds = score(docs, train(docs, quality_labels(spark, sf_dir)), "odds")
    return odds.select("doc_id", (1 / (1 + F.exp("odds"))).alias("score"), F.coalesce(F.col("odds") <= 0, F.lit(True)).alias("keep"))
