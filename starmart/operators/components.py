"""Connected components of a graph by contraction.

Each round points every node at the smallest of itself and its neighbours,
follows those pointers to their ends, and replaces the nodes of every link by
the ends they reached.  Links whose two nodes met disappear, and at most half
of the nodes remain, so the number of rounds grows with the logarithm of the
number of nodes; a long chain folds up in one round.

A node may hold a third of all links.  Smallest neighbours are partial-then-final
minimums, so no task gathers a node's links, and every join reads two
checkpointed tables, which lets Spark split a hot node's rows over many tasks.
The checkpoints also keep the lineage one step deep, so a lost executor costs
the current step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.store import ensure_checkpoint_dir


def link_components(links: DataFrame, a: str = "a", b: str = "b", progress: list[int] | None = None) -> DataFrame:
    """Label every node that has a link with the smallest node of its component.

    ``links`` holds node pairs in columns ``a`` and ``b``; NULLs, repeats and
    links of a node to itself are ignored.  Returns ``node, component``.  When
    ``progress`` is a list, the links left are appended to it after each round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    left = _proper(links.select(F.col(a).alias("a"), F.col(b).alias("b"))).checkpoint()
    labels = None
    while not left.isEmpty():
        roots = _follow(_smallest_neighbour(left).checkpoint())
        step_a = roots.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        step_b = roots.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        left = _proper(
            left.join(step_a, "a").join(step_b, "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        ).checkpoint()
        if labels is None:
            labels = roots
        else:
            onward = roots.select(F.col("node").alias("root"), F.col("root").alias("_next"))
            labels = (
                labels.join(onward, "root", "left")
                .select("node", F.coalesce("_next", "root").alias("root"))
                .checkpoint()
            )
        if progress is not None:
            progress.append(left.count())
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.select("node", F.col("root").alias("component"))


def _proper(links: DataFrame) -> DataFrame:
    """Each link between two different nodes once, the smaller node first."""
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    ends = links.select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("node"), F.col("a").alias("near")),
                F.struct(F.col("b").alias("node"), F.col("a").alias("near")),
            )
        ).alias("end")
    )
    return ends.groupBy("end.node").agg(F.min("end.near").alias("root"))


def _follow(pointers: DataFrame) -> DataFrame:
    """Replace each pointer by the end of its path, doubling the steps taken each time."""
    while True:
        onward = pointers.select(F.col("node").alias("root"), F.col("root").alias("_next"))
        jumped = pointers.join(onward, "root").select("node", F.col("_next").alias("root"), (F.col("_next") != F.col("root")).alias("moved")).checkpoint()
        pointers = jumped.select("node", "root")
        if jumped.where("moved").isEmpty():
            return pointers


def connected_components(
    nodes: DataFrame, edges: DataFrame, node: str = "node", key: str = "key", progress: list[int] | None = None
) -> DataFrame:
    """Label every node with the smallest node of its component, nodes being linked when they share a key.

    ``nodes`` holds one row per node in column ``node``; ``edges`` holds
    (``node``, ``key``) pairs.  Returns ``node, component``.  A node without
    edges is its own component.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    members = edges.select(F.col(node).alias("b"), F.col(key).alias("key")).dropna()
    first = members.groupBy("key").agg(F.min("b").alias("a")).checkpoint()
    found = link_components(members.join(first, "key").select("a", "b"), progress=progress)
    return (
        nodes.select(F.col(node).alias("node"))
        .distinct()
        .join(found, "node", "left")
        .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component"))
    )
