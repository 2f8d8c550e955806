"""Propagate trust forward and distrust backward over the host link graph.

Trust is personalised PageRank from trusted seeds (Gyöngyi et al., VLDB 2004). Distrust is the same from blocked seeds
over reversed links (Krishnan and Raj, AIRWeb 2006): links to a bad host are penalised, but links from one are not.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from rillwork.session import materialize

TRUST, DISTRUST = "trust", "distrust"


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for every host reachable from a seed.

    ``edges`` has ``source`` and ``target``; duplicates, self-loops and nulls are dropped. ``seeds`` has ``host`` and
    ``kind``, which is ``TRUST`` or ``DISTRUST``. Each seed starts with unit mass, so scores don't shrink as the graph
    grows. A host retains ``1 - damping`` of its incoming mass and splits the rest evenly over its outgoing edges. Mass
    leaving dangling nodes is dropped. Compared with returning it to the seeds, this scales all scores of a kind by the
    same factor.

    Each iteration propagates only the residual mass and is materialized in the shared folder. Iteration stops once the
    residual is below ``tolerance`` at every host. Sums are partially aggregated before the shuffle, and Spark can split
    the skewed join partitions of high-degree hosts.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "the damping must be between 0 and 1, and the tolerance positive"
        )
    distinct_edges = (
        edges.select("source", "target").filter("source != target").distinct()
    )
    bidirectional_expr = f"stack(2, '{TRUST}', source, target, '{DISTRUST}', target, source) AS (kind, host, next)"
    transitions = materialize(distinct_edges.selectExpr(bidirectional_expr))
    out_degrees = materialize(
        transitions.groupBy("kind", "host").agg(count("*").alias("degree"))
    )
    transitions = materialize(transitions.join(out_degrees, ["kind", "host"]))

    residuals = [
        materialize(
            seeds.select("kind", "host")
            .dropna()
            .distinct()
            .withColumn("mass", lit(1.0))
        )
    ]
    while not residuals[-1].filter(col("mass") >= tolerance).isEmpty():
        contributions = (
            residuals[-1]
            .join(transitions, ["kind", "host"])
            .groupBy("kind", col("next").alias("host"))
        )
        residuals.append(
            materialize(
                contributions.agg(
                    F.sum(damping * col("mass") / col("degree")).alias("mass")
                )
            )
        )

    retained = (1 - damping) * col("mass")
    scores = (
        F.sum(when(col("kind") == kind, retained).otherwise(0.0)).alias(kind)
        for kind in (TRUST, DISTRUST)
    )
    return reduce(DataFrame.unionByName, residuals).groupBy("host").agg(*scores)
