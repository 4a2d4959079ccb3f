"""Linking employee ids that look like the same person.

Two ids are linked when rows of both share a person key: the standardised full
name together with the parsed hire date. Clusters are the connected components
of those links, labelled by their smallest id.

Links are never expanded to all pairs: every id of a person key is linked to the
key's smallest id only (a star), which keeps the edge list linear in the rows.
Components are then found by spreading the smallest label to neighbours and to the
node a label names, with pointer jumping; each round is a pair of joins and a grouped
minimum, written so the lineage stays short. The loop runs until no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.dates import parse_date_text
from rowsmith.functions.text import title_case, trim_spaces
from rowsmith.workdir import materialize, release


def person_key_links(staged: DataFrame, key: str = "employee_id") -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): distinct non-null ids, and undirected star edges (src, dst) through shared person keys."""
    rows = staged.where(F.col(key).isNotNull())
    nodes = rows.select(F.col(key).alias("id")).distinct()
    name = title_case(trim_spaces(F.col("full_name")))
    hired = parse_date_text(F.col("hire_date"), "raise", "hire_date")
    keyed = (rows.select(F.col(key).alias("id"), name.alias("_name"), hired.alias("_hired"))
             .where(F.col("_name").isNotNull() & (F.col("_name") != "Unknown") & F.col("_hired").isNotNull())
             .distinct())
    centres = keyed.groupBy("_name", "_hired").agg(F.min("id").alias("centre"))
    star = (keyed.join(centres, ["_name", "_hired"])
            .where(F.col("id") != F.col("centre"))
            .select(F.col("id").alias("src"), F.col("centre").alias("dst")))
    edges = star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): each node labelled with the smallest node id of its component.

    ``edges`` holds every link in both directions, between ids of ``nodes``. The rounds grow with the
    logarithm of the longest path. A label that most nodes share is a hot join key, so every join reads
    both of its sides straight from written tables: adaptive execution can then split the hot partition.
    """
    edges = materialize(edges.select("src", "dst"))
    labels = None
    while True:
        if labels is None:
            # At first every node is its own label, so neighbours need no join.
            own = nodes.select("id", F.col("id").alias("label"), F.col("id").alias("_old"))
            heard = edges.select(F.col("src").alias("id"), F.col("dst").alias("label"))
        else:
            own = labels.select("id", "label", F.col("label").alias("_old"))
            heard = (edges.join(labels.select(F.col("id").alias("dst"), "label"), "dst")
                     .select(F.col("src").alias("id"), "label")
                     # A node that found a smaller label tells the node whose label it had, and so all others with it.
                     .unionByName(labels.where("label != _before").select(F.col("_before").alias("id"), "label")))
        stepped = materialize(own.unionByName(heard, allowMissingColumns=True)
                              .groupBy("id").agg(F.min("label").alias("label"), F.max("_old").alias("_old")))
        if labels is not None:
            release(labels)
        if stepped.where("label != _old").limit(1).count() == 0:
            release(edges)
            return stepped.select("id", F.col("label").alias("component"))
        # Pointer jumping: adopt the label of one's label, halving path lengths each round.
        via = stepped.select(F.col("id").alias("label"), F.col("label").alias("_via"))
        labels = materialize(stepped.join(via, "label").select(
            "id", F.least("label", "_via").alias("label"), F.col("_old").alias("_before")))
        release(stepped)


def person_clusters(staged: DataFrame, key: str = "employee_id") -> DataFrame:
    """One row per non-null id: ``cluster_id``, the smallest id (byte order) linked to it transitively."""
    nodes, edges = person_key_links(staged, key)
    return connected_components(nodes, edges).select(F.col("id").alias(key), F.col("component").alias("cluster_id"))
