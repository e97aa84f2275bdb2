"""Connected components, and clusters of artists credited on the same entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.config import checkpoint_root


def _pairs(node, label) -> list:
    return [F.col(node).alias("node"), F.col(label).alias("label")]


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = pairs.unionByName(pairs.select(*_pairs("label", "node")))
    least = both.groupBy("node").agg(F.min(F.least("node", "label")).alias("root"))
    return both.filter("label > node").join(least, "node").select(*_pairs("label", "root")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("node").agg(F.min("label").alias("root"))
    moved = pairs.join(least, "node").filter("label > root").select(*_pairs("label", "root"))
    return moved.unionByName(least.select(*_pairs("node", "root"))).distinct()


def connected_components(links: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """(node, component) for every node of ``links``; a component is named
    after its smallest node.

    Alternates large-star and small-star steps, which shorten any chain by a
    constant factor whatever the order of its ids, until the links form stars.
    Each round is written to the shared checkpoint folder.  Links with a null
    end and links of a node to itself join nothing.
    """
    checkpoint_root(links.sparkSession)
    pairs = (
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("label"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        summary = pairs.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))
        ).first()
        if summary == state:
            break
        state = summary
        pairs = _small_star(_large_star(pairs)).checkpoint()
    roots = pairs.select(*_pairs("label", "label")).distinct()
    return pairs.unionByName(roots).select("node", F.col("label").alias("component"))


def artist_edges(entries: DataFrame) -> DataFrame:
    """Links (src, dst) joining every id of an album to the album's smallest
    id: a star per album instead of all pairs, which keeps the same components
    with one link per credit.  An album's only id is linked to itself."""
    ids = entries.select(F.array_distinct("main_artists").alias("ids")).filter(F.size("ids") > 0)
    return ids.select(F.array_min("ids").alias("src"), F.explode("ids").alias("dst")).distinct()


def artist_components(entries: DataFrame) -> DataFrame:
    """The cluster of each artist credited on an album, with its size."""
    credits = artist_edges(entries).checkpoint()
    linked = connected_components(credits)
    labels = (
        credits.select(F.col("dst").alias("node")).distinct().join(linked, "node", "left")
        .select("node", F.coalesce("component", "node").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("artist_id"), F.col("label").alias("component"), "size"
    )
