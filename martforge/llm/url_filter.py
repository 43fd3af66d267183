"""URL filters: host and path rules found by hashed expressions.

A URL stands for a set of expressions: each suffix of its host with each prefix
of its path that ends at a slash.  Rules are keyed the same way.  Both sides
join on a short hash; the full digests and the rule itself then confirm a
match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.tables import fresh, numbered_rows, table, written

#: Rules of the crawl: block a zone, allow or block parts of it.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Hex digits of the digest that the join compares.
SHORT = 8


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty for null or a text without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    after = F.substring(rest, F.length(host) + 1, F.length(rest))
    return lower_ascii(host), F.regexp_extract(after, r"^[^?#]*", 0)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _to_last_slash(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^.*/", 0)


def _parts(text: Column, mark: str, n: Column) -> Column:
    """The first ``n`` parts of a text between marks, or the last ones if ``n`` is negative."""
    return F.call_function("substring_index", text, F.lit(mark), n)


def judge(pages: DataFrame, rules: DataFrame, *, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, one row for each row.

    ``rules`` has host, path and verdict.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's.  The longest rule
    wins, host and path together; of equals the longer host, then the larger
    verdict in alphabetical order.  Without one the verdict is ``default`` and
    the rule null.  Rules with a null host or path fit nothing.  A column of
    ``pages`` with one of the four names gives way to the result.  Repeated rows
    are judged alike, and an empty table gives no rows.
    """
    pages, row = numbered_rows(pages)
    host, path = (fresh(pages.columns, n) for n in ("url_host", "url_path"))
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").select(lower_ascii(F.col("host")).alias("host"), "path", "verdict")
    rules = written(rules.select(
        "*", _digest(F.col("host"), _to_last_slash(F.col("path"))).alias("digest"), F.size(F.split("host", r"\.")).alias("labels"),
        F.length(F.regexp_replace("path", "[^/]", "")).alias("slashes")), "url-rules")
    labels, slashes = rules.agg(F.coalesce(F.max("labels"), F.lit(0)), F.coalesce(F.max("slashes"), F.lit(0))).first()

    found_host, found_path = host_and_path(F.col(url_col))
    pages = pages.select("*", found_host.alias(host), found_path.alias(path))
    # Suffixes and prefixes deeper than any rule's can't match one.
    urls = pages.select(F.col(row).alias("row"), F.col(host).alias("host"), F.col(path).alias("path"))
    depth = F.least(F.size(F.split("host", r"\.")), F.lit(max(labels, 1)))
    suffixes = F.transform(F.sequence(F.lit(1), depth), lambda n: _parts(F.col("host"), ".", -n))
    slash_count = F.length(F.regexp_replace("path", "[^/]", ""))
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(slash_count, F.lit(slashes))),
        lambda n: F.when(n == 0, "").otherwise(F.concat(_parts(F.col("path"), "/", n), F.lit("/"))))
    each = urls.select("row", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
    each = each.select("row", "path", "suffix", F.explode("prefixes").alias("prefix"))
    each = each.withColumn("digest", _digest(F.col("suffix"), F.col("prefix"))).withColumn("short", F.substring("digest", 1, SHORT))
    keyed = rules.select(F.substring("digest", 1, SHORT).alias("short"), *[F.col(c).alias(f"rule_{c}") for c in ("digest", "host", "path")], "verdict")
    hits = each.join(keyed, "short").where(
        (F.col("digest") == F.col("rule_digest")) & (F.col("suffix") == F.col("rule_host")) & F.startswith("path", "rule_path"))
    rule = F.concat("rule_host", "rule_path")
    rank = F.struct(F.length(rule).alias("size"), F.length("rule_host").alias("host_size"), "verdict", rule.alias("rule"))
    best = hits.groupBy("row").agg(F.max(rank).alias("best")).select(F.col("row").alias(row), "best")

    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", "best", row, host, path)]
    return pages.join(best, row, "left").select(
        *kept, F.col(host).alias("host"), F.col(path).alias("path"), F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every crawled page's host, path, the rule that decides and its verdict."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(table(spark, sf_dir, "pages").select("page_id", "url"), rules).drop("url")
