"""Customer identity resolution: which customer ids belong to one person.

Two ids are linked when they share an email (trimmed, lower-cased) or the same
first name, last name and postal code; links are transitive. This is a
connected-components problem on a graph whose edges come from shared keys.

Edges never pair up all members of a key group: every id of a group is linked
to the group's smallest id only, so a key shared by millions of ids gives as
many edges, not their square. Components are then found by iterative minimum
label propagation with pointer jumping, each round a join and an aggregation;
the labels are checkpointed every round so lineage stays short and a lost
executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.lineage import reliable_checkpoint


def _star_edges(members: DataFrame, key: list[Column]) -> DataFrame:
    """(id, hub) edges linking every id of a key group to the group's smallest id."""
    names = [f"k{i}" for i in range(len(key))]
    present = F.lit(True)
    for n in names:
        present = present & F.col(n).isNotNull()
    pairs = (
        members.select(F.col("id"), *[k.alias(n) for k, n in zip(key, names)])
        .where(present)
        .distinct()
    )
    hubs = pairs.groupBy(*names).agg(F.min("id").alias("hub"))
    return pairs.join(hubs, names).where(F.col("id") != F.col("hub")).select("id", "hub")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) with component = the smallest id of the node's component.

    ``nodes`` has column ``id``; ``edges`` has ``id`` and ``hub`` (undirected).
    Labels only ever get smaller, so the rounds end when none changes.
    """
    both = reliable_checkpoint(
        edges.select(F.col("id").alias("src"), F.col("hub").alias("dst"))
        .unionByName(edges.select(F.col("hub").alias("src"), F.col("id").alias("dst")))
        .distinct()
    )
    labels = reliable_checkpoint(nodes.select("id", F.col("id").alias("label")).distinct())
    settled = False
    while not settled:
        # Each node takes the smallest label among itself and its neighbours.
        offered = both.join(labels.withColumnRenamed("id", "dst"), "dst").select(
            F.col("src").alias("id"), "label"
        )
        proposed = labels.unionByName(offered).groupBy("id").agg(F.min("label").alias("label"))
        # Pointer jumping: follow the label to that node's own label.
        jumped = reliable_checkpoint(
            proposed.alias("p")
            .join(proposed.alias("q"), F.col("p.label") == F.col("q.id"), "left")
            .select(F.col("p.id").alias("id"),
                    F.least(F.col("p.label"), F.coalesce(F.col("q.label"), F.col("p.label"))).alias("label"))
        )
        moved = (
            jumped.alias("n")
            .join(labels.alias("o"), "id")
            .where(F.col("n.label") != F.col("o.label"))
        )
        settled = moved.isEmpty()
        labels = jumped
    return labels.select("id", F.col("label").alias("component"))


def customer_identity_resolution(raw: DataFrame) -> DataFrame:
    """(customer_id, person_id): person_id is the smallest id linked to the customer."""
    members = raw.where(F.col("sale_customer_id").isNotNull()).select(
        F.col("sale_customer_id").alias("id"), "customer_email", "customer_first_name",
        "customer_last_name", "customer_postal_code",
    )
    by_email = _star_edges(members, [F.lower(F.trim(F.col("customer_email")))])
    by_name = _star_edges(
        members,
        [F.col("customer_first_name"), F.col("customer_last_name"), F.col("customer_postal_code")],
    )
    nodes = members.select("id").distinct()
    components = connected_components(nodes, by_email.unionByName(by_name))
    return components.select(
        F.col("id").cast("int").alias("customer_id"), F.col("component").cast("int").alias("person_id")
    )
