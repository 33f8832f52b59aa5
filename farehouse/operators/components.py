"""Connected components by randomised contraction.

The method is from Bögeholz, Brand and Todor, "In-database connected component analysis", 2020.
Each step shrinks the graph by a constant factor in expectation, even for long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.storage.scratch import materialize, scratch_tables

# Reuse each hash ordering for several steps: after one step, a star's centre is its lowest-ranked
# node, so the next step contracts the whole star.
_STEPS_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every non-isolated ``node`` with a ``component``, identified by one of its nodes.

    ``edges`` is undirected and has string or integer ``src`` and ``dst`` columns.
    The graph is contracted with joins until no edges remain.
    """
    with scratch_tables() as store:
        edges, steps = store(_to_simple_graph(edges)), []
        while not steps or not edges.isEmpty():
            leaders = store(_choose_leaders(edges, salt=len(steps) // _STEPS_PER_ORDER))
            steps.append(leaders)
            for endpoint in ("src", "dst"):
                edges = edges.join(
                    leaders.withColumnRenamed("node", endpoint), endpoint
                )
                edges = edges.withColumn(endpoint, F.col("leader")).drop("leader")
            edges = store(_to_simple_graph(edges))

        labels = steps.pop().toDF("node", "component")
        for leaders in reversed(steps):
            labels = leaders.join(
                labels.toDF("leader", "component"), "leader", "left"
            ).selectExpr("node", "coalesce(component, leader) AS component")
        return materialize(labels)


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("src != dst").select(
        F.least("src", "dst"), F.greatest("src", "dst")
    )
    return ordered.toDF("src", "dst").distinct()


def _choose_leaders(edges: DataFrame, salt: int) -> DataFrame:
    """Choose each node's leader: the node with the lowest hash among itself and its neighbours."""
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(F.lit(salt), endpoint).alias("rank"),
                F.col(endpoint).alias("leader"),
            )
            for endpoint in ("src", "dst")
        )
    )
    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))
