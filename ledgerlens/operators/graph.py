"""Clusters of subcontractors that bill the same interventions.

Two subcontractors are linked when both bill one intervention. Instead of
emitting every pair of billers of an intervention, each biller is linked to
the intervention's smallest biller (a star), which keeps the same connected
components with one edge per biller. Components are then found by joining
every node to ever smaller neighbours until all point to the smallest; each
round's edges are written to a table, so long chains do not grow the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def billing_links(scored: DataFrame) -> DataFrame:
    """Star edges (src, dst) between subcontractors billing the same intervention.

    One aggregate per intervention collects its distinct billers (combined
    map-side, so a heavily billed intervention costs one partial set per map
    task); each biller is linked to the smallest one.
    """
    billers = (
        scored.where(
            F.col("invoice_id").isNotNull() & F.col("intervention_id").isNotNull() & F.col("subcontractor_id").isNotNull()
        )
        .groupBy("intervention_id")
        .agg(F.collect_set("subcontractor_id").alias("_billers"))
        .where(F.size("_billers") > 1)
    )
    edges = billers.select(F.array_min("_billers").alias("src"), F.explode("_billers").alias("dst"))
    return edges.where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) with component = the smallest node of the node's component.

    ``edges`` has the columns ``src`` and ``dst``. Rounds alternate two steps
    that keep the components: every node links its larger neighbours to the
    smallest one around it, then every node links itself and its smaller
    neighbours to the smallest of them. The rounds needed grow with the
    logarithm of the longest path, and they end when a round changes nothing.
    Each round writes its edges under ``folder`` and reads them back.
    """
    spark = edges.sparkSession
    larger, smaller = F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    links = edges.where(F.col("src") != F.col("dst")).select(larger, smaller).distinct()
    before, round_no = None, 0
    while True:
        observation = Observation(f"components-round-{round_no}")
        state = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("src", "dst")).alias("digest")]
        path = f"{folder}/links-{round_no}"
        links.observe(observation, *state).write.parquet(path)
        links = spark.read.schema(links.schema).parquet(path)
        now = observation.get
        if now == before:
            break
        before, round_no = now, round_no + 1
        links = _link_smaller(_link_larger(links))
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)


def _link_larger(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours, linked to the smallest node among it and all its neighbours."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("smallest"))
    larger = both.where(F.col("dst") > F.col("src")).join(smallest, "src")
    return larger.select(F.col("dst").alias("src"), F.col("smallest").alias("dst")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the smallest of those neighbours."""
    smallest = links.groupBy("src").agg(F.min("dst").alias("smallest"))
    own = smallest.select("src", F.col("smallest").alias("dst"))
    others = links.join(smallest, "src").where(F.col("dst") != F.col("smallest"))
    return own.unionByName(others.select(F.col("dst").alias("src"), F.col("smallest").alias("dst"))).distinct()


def shared_intervention_clusters(scored: DataFrame, folder: str) -> DataFrame:
    """Linked subcontractors with their cluster id (smallest member) and cluster size.

    ``folder`` (under the shared checkpoint root) holds the per-round tables.
    """
    components = connected_components(billing_links(scored), folder)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("subcontractor_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
