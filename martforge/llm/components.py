"""Connected components of a link table, by contraction: no task ever holds a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that ``links`` (columns a and b, both long) names.

    Each round hooks every node to its smallest neighbour, follows the hooks to
    their ends, and keeps the links between different ends.  Hooks lead to
    smaller nodes, so they form trees; a node that has a smaller neighbour is
    gone after its round.  Direction and repeats of links don't matter.
    """
    links = _distinct(links)
    label = None
    while True:
        links = written(links, "component-links")
        if links.isEmpty():
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        tree = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root"))
        tree = _flattened(written(tree, "component-hooks"))
        a, b = tree.toDF("a", "root_a"), tree.toDF("b", "root_b")
        links = _distinct(links.join(a, "a").join(b, "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
        label = tree if label is None else _followed(label, tree)
    return links.toDF("node", "root") if label is None else label


def _distinct(links: DataFrame) -> DataFrame:
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()


def _followed(label: DataFrame, tree: DataFrame) -> DataFrame:
    """``label`` with each root replaced by its own root in ``tree``, where it has one."""
    onward = tree.toDF("root", "next")
    return label.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))


def _flattened(tree: DataFrame) -> DataFrame:
    """Every node's hook replaced by the end of its chain; chains halve in each step."""
    while True:
        onward = tree.toDF("root", "next")
        step = tree.join(onward, "root", "left")  # every hook leads to a node of the table
        if step.where("next <> root").isEmpty():
            return tree
        tree = written(step.select("node", F.col("next").alias("root")), "component-hooks")
