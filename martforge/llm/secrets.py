"""Secret scans: credentials told from copied examples by how many owners hold them.

A pattern can't tell a live key from the sample key of a manual.  The corpus
can: a sample is copied by many owners, or all over the repositories of one,
while a live credential stays where it is used.  Every candidate value is hashed and counted by distinct repositories and
owners over the whole corpus, and the verdict goes back to each occurrence.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from martforge.llm.tables import fresh, numbered_rows, table, written

#: A value that so many owners hold is an example.
EXAMPLE_OWNERS = 3
#: So is one in so many repositories, whoever owns them.
EXAMPLE_REPOSITORIES = 20
#: Bits per character below which a value is filler such as ``xxxxxxxxxxxx``.
LEAST_ENTROPY = 2.5
MASK = "[secret]"

#: Kinds in the order in which spans with the same start are listed.  "live"
#: marks the value of a candidate that the counts judge a real credential.
KINDS = ("assign", "access", "hex", "live")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

CANDIDATE = T.StructType([
    T.StructField("start", T.LongType()), T.StructField("kind", T.IntegerType()), T.StructField("end", T.LongType()),
    T.StructField("value_start", T.LongType()), T.StructField("value", T.BinaryType()), T.StructField("random", T.BooleanType()),
])


def _random(value: str) -> bool:
    counts = Counter(value).values()
    return -sum(n / len(value) * math.log2(n / len(value)) for n in counts) >= LEAST_ENTROPY


def candidates(text: str | None) -> list[tuple]:
    """Every candidate of a text as CANDIDATE lists it, in order of start and kind."""
    if not text:
        return []
    lower = text.lower()
    found = []
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return [(*f, hashlib.blake2b(text[f[3] : f[2]].encode(), digest_size=16).digest(), _random(text[f[3] : f[2]])) for f in sorted(found)]


def scan(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
    owner_col: str = "source", min_owners: int = EXAMPLE_OWNERS, min_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """One row per document: ``id``, its ``candidates`` and its ``live`` spans (start, end).

    A candidate is live if its value looks random and is found with fewer than
    ``min_owners`` owners and in fewer than ``min_repositories`` repositories.
    Null owners count as one owner, and so do null repositories of an owner.  A null or empty
    text has no candidates; repeated rows each keep theirs, and count once.
    Other columns are ignored.
    """
    rows = docs.select(*[F.col(c).alias(n) for c, n in ((id_col, "id"), (repository_col, "repository"), (owner_col, "owner"), (text_col, "text"))])
    schema = T.StructType([*rows.schema[:3], T.StructField("candidates", T.ArrayType(CANDIDATE))])
    kind = to_arrow_type(schema["candidates"].dataType)
    fields = CANDIDATE.names

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(fields, c, strict=True)) for c in candidates(text.as_py())] for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, kind)], names=schema.names)

    found = written(rows.mapInArrow(find, schema).withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    each = found.select("row", "repository", "owner", F.explode("candidates").alias("c")).select("row", "repository", "owner", "c.*").where("random")
    held = each.groupBy("value", "owner", "repository").agg(F.lit(1).alias("n")).groupBy("value", "owner").agg(F.sum("n").alias("repositories"))
    spread = written(held.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")), "secret-owners")
    own = each.join(spread.where((F.col("owners") < min_owners) & (F.col("repositories") < min_repositories)), "value")
    live = own.groupBy("row").agg(F.array_sort(F.collect_set(F.struct(F.col("value_start").alias("start"), "end"))).alias("live"))
    return found.join(live, "row", "left").select("id", "candidates", F.coalesce("live", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("live"))


def redact(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the same columns and rows; live credentials give way to ``[secret]``."""
    text_col = options.get("text_col", "text")
    live = fresh(docs.columns, "live")
    numbered, row = numbered_rows(docs)
    found = scan(numbered, **{"repository_col": row} | options | {"id_col": row}).where(F.size("live") > 0)
    spans = written(found.select(F.col("id").alias(row), F.col("live").alias(live)), "secret-spans")
    marked = numbered.join(spans, row, "left").drop(row).select(*docs.columns, live)
    names = docs.columns
    at = names.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, texts = batch.columns[:-1], None
            for k, own in enumerate(batch.column(len(columns))):
                if own.is_valid:
                    texts = texts or columns[at].to_pylist()
                    texts[k] = masked(texts[k], [(s["start"], s["end"]) for s in own.as_py()])
            if texts:
                columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return marked.mapInArrow(mask, docs.schema)


def masked(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` with each run of overlapping spans replaced by one mask; spans are sorted."""
    parts, at = [], 0
    for start, end in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document: its candidates by kind, and all spans with those of live credentials."""
    found = scan(table(spark, sf_dir, "documents"))

    def listed(spans: Column) -> Column:
        name = F.array(*[F.lit(k) for k in KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("candidates", lambda c: c["kind"] == KINDS.index(kind))).cast("long")

    base = F.transform("candidates", lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
    live = F.transform("live", lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index("live")).alias("kind"), s["end"].alias("end")))
    return found.select(
        F.col("id").alias("doc_id"), count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.array_sort(F.concat(base, live))).alias("spans"), F.size("live").cast("long").alias("n_live"),
    )
