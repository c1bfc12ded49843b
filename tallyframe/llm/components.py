"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tallyframe.plans.joins import lookup_join
from tallyframe.plans.staging import stage_with_count


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to `root`, its component's smallest node.

    The edge count never grows, and even a long chain converges in logarithmically many steps. Each
    step is staged to shared storage. A node's neighbours are only aggregated or used in salted
    joins, so components can be any size. Null endpoints, self-loops and duplicate edges are ignored.
    """
    src, dst = edge_list.columns
    edges = edge_list.filter(col(src) != col(dst))
    edges = edges.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    edges, edge_count = stage_with_count(edges.distinct())
    while edge_count:
        parents, child_count = _find_parents(edges)
        if child_count < edge_count:
            edges, edge_count = stage_with_count(_small_stars(edges, parents))
            parents, child_count = _find_parents(edges)
        is_forest = child_count == edge_count

        # Large-star step: replace each edge's lower endpoint with that endpoint's parent.
        observation = Observation()
        edges_with_parent = lookup_join(
            edges, parents.withColumnRenamed("high", "low"), "low"
        )
        updated_edges = edges_with_parent.groupBy(
            "high", coalesce("parent", "low").alias("low")
        ).agg(count("parent").alias("moves"))
        updated_edges = updated_edges.observe(
            observation, F.sum("moves").alias("moves")
        )
        edges, edge_count = stage_with_count(updated_edges.drop("moves"))
        if is_forest and not observation.get["moves"]:
            break
    return edges.toDF("node", "root")


def _find_parents(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the smallest neighbour of each node that has a smaller one, and the row count."""
    return stage_with_count(edges.groupBy("high").agg(F.min("low").alias("parent")))


def _small_stars(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to the node's parent."""
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    edges_with_parent = lookup_join(edges, parents, "high")
    return edges_with_parent.select(
        child.alias("high"), col("parent").alias("low")
    ).distinct()
