"""Connected components of a link table, found by joins alone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): each linked node with the smallest node it can reach.

    `links` has two id columns of one type, each row joining its two ids; rows with a null
    or with equal ids count for nothing. Nodes that no row links are absent.

    Every round points the neighbours of a node at the smallest of them, first among
    smaller neighbours, then among larger ones, until all point at a root; the number of
    rounds grows with the logarithm of the longest chain. Each round is a grouped minimum
    and a join, so a node with very many links is split like any skewed key.
    """
    a, b = links.columns[:2]
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
    )
    while True:
        edges = materialize(edges)
        nodes = edges.groupBy("node").agg(F.min("root").alias("least"), F.max("root").alias("most"))
        unsettled = nodes.join(edges.select("root").distinct(), nodes.node == F.col("root"), "left").where(
            "root is not null or least < most"
        )
        if unsettled.isEmpty():
            return edges.select("node", F.col("root").alias("component")).unionByName(
                edges.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
            )
        small = (
            edges.join(nodes.select("node", "least"), "node")
            .select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
            .where("node != root")
            .distinct()
        )
        small = materialize(small)
        both = small.unionByName(small.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        edges = (
            both.where("root > node")
            .join(least, "node")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .where("node != root")
            .unionByName(small.join(least, "node").select("node", F.col("least").alias("root")).where("node != root"))
            .distinct()
        )


def spanning_labels(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix of links, the smallest position each one reaches."""
    labels = np.arange(len(linked))
    rows, columns = np.nonzero(linked)
    while True:
        least = labels.copy()
        np.minimum.at(least, rows, labels[columns])
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least
