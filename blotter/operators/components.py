"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode, expr, lit, min_by, xxhash64

from blotter.operators.joins import lookup_join
from blotter.scratch import StagedDataFrame, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return node and component for every endpoint of the undirected `edges` (bigint columns a and b).

    Each iteration merges every node into the lowest-hashing node in its neighbourhood, until no edges remain.
    This shrinks the graph by a constant factor regardless of topology, so a long chain needs no more
    iterations than a compact cluster. Each component is labelled with one of its node ids.
    """
    graph = stage(edges.select("a", "b"))
    mappings = []
    while graph.n_rows:
        mappings.append(stage(_choose_representatives(graph.frame, seed=len(mappings))))
        graph = stage(_contract_edges(graph.frame, mappings[-1]))
    labels = (mappings.pop() if mappings else graph).frame.toDF("node", "component")
    for representatives in reversed(mappings):
        joined = lookup_join(
            representatives.frame,
            labels.withColumnRenamed("node", "leader"),
            ["leader"],
            "left",
        )
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = expr(f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b)")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", xxhash64(lit(seed), "leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: StagedDataFrame) -> DataFrame:
    """Replace each endpoint with its representative, one per join; the two columns swap after each join."""
    for _ in range(2):
        edges = lookup_join(
            edges.toDF("node", "other"), representatives, ["node"], "left"
        ).select("other", "leader")
    non_loop_edges = edges.filter("other != leader")
    return non_loop_edges.selectExpr(
        "least(other, leader) AS a", "greatest(other, leader) AS b"
    ).distinct()
