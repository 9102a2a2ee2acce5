"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.joins import join_skewed
from fleetgauge.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a ``component``, identified by one of its nodes.

    Each iteration maps every node to the lowest-hashing node among itself and its neighbors, using a new seed, and
    drops the resulting self-loops. The graph shrinks by a constant factor, so even a long chain takes few iterations.
    """
    remaining_edges = materialize(edges.select("a", "b"))
    leader_mappings = [_select_leaders(remaining_edges, seed=0)]
    while not (
        remaining_edges := materialize(
            _contract_edges(remaining_edges, leader_mappings[-1])
        )
    ).isEmpty():
        leader_mappings.append(
            _select_leaders(remaining_edges, seed=len(leader_mappings))
        )
    components = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        components = relabel(mapping, "component", components)
    return components


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component. Nodes without a component are left unchanged."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labeled = join_skewed(df, labels, [column], "left")
    return labeled.withColumn(column, F.coalesce("_label", column)).select(df.columns)


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), name), F.col(name).alias("node"))
            for name in ("a", "b")
        )
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first_end")
    )
    return endpoints.groupBy("node").agg(F.min("first_end")["node"].alias("component"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    contracted = relabel(relabel(edges, "a", leaders), "b", leaders).where("a != b")
    return contracted.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
