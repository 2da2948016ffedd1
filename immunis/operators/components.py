"""Connected components of a graph given as shared keys.

First every key is replaced by its least node, and every node is hung below the
least node that it shares a key with. Only nodes that hold a key together with
several such least nodes still link groups, so what follows works on those least
nodes alone, and on numbers instead of keys.

There every node starts as its own parent. In each round a node learns the least
grandparent among all nodes it shares a key with, and its parent, its parent's
parent and the node itself are hooked to it; then parents are replaced by
grandparents. Hooking whole trees makes the number of rounds grow with the
logarithm of the longest chain, not with the chain.

Links are never expanded into pairs, labels are checkpointed each round, and
all aggregations are minimums, which are combined before they are shuffled.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunis.plans.session import require_checkpoint_dir

log = logging.getLogger(__name__)


def connected_components(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Least node of each node's component: (node, label), both bigint.

    ``nodes`` holds distinct ``node`` numbers, ``members`` (node, key) pairs;
    nodes with a common key are linked. All nodes of ``members`` are among ``nodes``.
    """
    require_checkpoint_dir(nodes.sparkSession)
    members = members.select("node", "key").checkpoint(eager=True)
    least = members.groupBy("key").agg(F.min("node").alias("hub"))
    held = members.join(least, "key").select("node", "hub").distinct().checkpoint(eager=True)
    below = held.groupBy("node").agg(F.min("hub").alias("above")).checkpoint(eager=True)
    open_links = held.join(below, "node").where("hub != above").select("hub", "above").distinct()
    links = open_links.select(F.inline(F.array(
        F.struct(F.col("hub").alias("node"), F.col("above").alias("key")),
        F.struct(F.col("above").alias("node"), F.col("above").alias("key"))))).distinct()
    settled = _settle(links).toDF("above", "label")
    return nodes.select("node").join(below, "node", "left").join(settled, "above", "left").select(
        "node", F.coalesce("label", "above", "node").alias("label"))


def _settle(members: DataFrame) -> DataFrame:
    """Least node of the component of every node in ``members``."""
    members = members.checkpoint(eager=True)
    nodes = members.select("node").distinct()
    trees = nodes.select("node", F.col("node").alias("parent"), F.col("node").alias("top")).checkpoint(eager=True)
    rounds = 0
    while True:
        rounds += 1
        by_key = members.join(trees, "node").groupBy("key").agg(F.min("top").alias("least"))
        offers = members.join(by_key, "key").groupBy("node").agg(F.min("least").alias("least"))
        offered = trees.join(offers, "node", "left").withColumn("least", F.least("top", "least"))
        hooked = (
            offered.select(F.inline(F.array(
                F.struct("node", F.least("parent", "least").alias("parent")),
                F.struct(F.col("parent").alias("node"), F.col("least").alias("parent")),
            )))
            .groupBy("node").agg(F.min("parent").alias("parent"))
        )
        tops = hooked.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        grown = (
            hooked.join(tops, "parent")
            .join(trees.select("node", F.col("top").alias("before")), "node")
            .select("node", "parent", "top", (F.col("top") != F.col("before")).alias("changed"))
            .checkpoint(eager=True)
        )
        trees = grown.drop("changed")
        if grown.where("changed").limit(1).count() == 0:
            log.info("components settled after %d rounds", rounds)
            return trees.select("node", F.col("top").alias("label"))
