"""Connected components, and customers linked through shared order ids.

Components come from alternating two contractions until every component is a
star around its smallest node: first each node hands its larger neighbours to
its smallest neighbour, then each node moves its own smaller neighbours there.
Paths shorten by a factor each time, so the number of rounds grows with the
logarithm of the longest chain and needs no limit.  Each round is a few
partial aggregates and joins over the edges, stored at its end, so lineage
stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.sources.warehouse import Stages, materialized

c = F.col


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node in ``edges(a, b)``: columns ``node`` and ``component``.

    ``component`` is the smallest node that can be reached.  Nodes may be of
    any orderable type.  Edges may repeat or point either way; a self-edge
    lists its node, and an edge with a NULL end is ignored.
    """
    stages = Stages(edges.sparkSession)
    edges = stages.save(
        "edges",
        edges.where(c("a").isNotNull() & c("b").isNotNull())
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
    )
    while True:
        both = edges.union(edges.where("a != b").select(c("b").alias("a"), c("a").alias("b")))
        nearest = stages.save(
            "nearest",
            both.groupBy("a").agg(
                F.min("b").alias("low"),
                F.max("b").alias("high"),
                F.count_if(c("b") < c("a")).alias("below"),
            ),
        ).withColumn("low", F.least("a", "low"))
        # In a forest of stars a node is either a centre or has one smaller neighbour alone.
        bent = nearest.where((c("below") > 1) | ((c("below") == 1) & (c("high") > c("a"))))
        if bent.isEmpty():
            stages.drop("edges")
            return nearest.select(c("a").alias("node"), c("low").alias("component"))
        centres = nearest.select("a", "low")
        outward = both.where("b > a").join(centres, "a").select(c("b").alias("a"), c("low").alias("b"))
        alone = edges.where("a = b")
        outward = outward.union(alone).distinct()
        inward = outward.groupBy("a").agg(F.min("b").alias("low"))
        edges = stages.save(
            "edges",
            outward.join(inward, "a")
            .select(F.explode(F.array(F.struct("a", c("low").alias("b")), F.struct(c("b").alias("a"), c("low").alias("b")))).alias("e"))
            .select("e.*")
            .where("a != b")
            .union(alone)
            .distinct(),
        )


def shared_order_pairs(fact: DataFrame) -> DataFrame:
    """Distinct (order_id, customer_id) pairs of order ids carried by more than one customer."""
    pairs = fact.where(c("order_id").isNotNull() & c("customer_id").isNotNull()).select("order_id", "customer_id").distinct()
    shared = pairs.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where(c("_n") > 1).select("order_id")
    return pairs.join(shared, "order_id", "left_semi")


def customer_components(pairs: DataFrame) -> DataFrame:
    """Component label (smallest customer id) per customer appearing in ``pairs``."""
    first = pairs.groupBy("order_id").agg(F.min("customer_id").alias("b"))
    edges = pairs.join(first, "order_id").select(c("customer_id").alias("a"), "b")
    return connected_components(edges).select(c("node").alias("customer_id"), c("component").alias("label"))


def order_customer_components(fact: DataFrame) -> DataFrame:
    """Customers in components of two or more, with component id, size and shared order ids."""
    pairs = materialized(shared_order_pairs(fact))
    labels = customer_components(pairs)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    # All customers of an order share a component, so an order counts once, at its first customer.
    shared = (
        pairs.groupBy("order_id")
        .agg(F.min("customer_id").alias("customer_id"))
        .join(labels, "customer_id")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("shared_order_ids"))
    )
    return labels.join(sizes, "label").join(shared, "label").select(
        "customer_id",
        c("label").alias("component_id"),
        c("component_size").cast("bigint").alias("component_size"),
        c("shared_order_ids").cast("bigint").alias("shared_order_ids"),
    )
