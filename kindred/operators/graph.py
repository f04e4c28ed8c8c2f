"""Graph jobs over the best-match graph, by pointer doubling.

In the best-match graph every node has exactly one out-edge (its best
match), so it is a functional graph: each weakly connected component is a
set of trees whose roots lie on one cycle. Because scores are symmetric and
ties break by a total order, such cycles have length two (a mutual pair).

Pointer doubling reaches every node's cycle in ``O(log depth)`` rounds of
joins instead of ``O(depth)`` rounds of label propagation, and computes the
damped-walk rank exactly by summing the walk in doubling steps. Lineage is
cut after each round with ``checkpoint()`` into the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.session import work_dir

MAX_ROUNDS = 64


def ensure_checkpoint_dir(df: DataFrame) -> None:
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        work_dir(spark, "graph")


def _compose(p: DataFrame) -> DataFrame:
    """``(node, target)`` composed with itself: target of the target."""
    q = p.select(F.col("node").alias("target"), F.col("target").alias("next"))
    return p.join(q, "target").select("node", F.col("next").alias("target"))


def components(best: DataFrame) -> DataFrame:
    """``(user, component)``: component = smallest node id (as a string) of each component."""
    ensure_checkpoint_dir(best)
    f = best.select(F.col("user").alias("node"), F.col("other").alias("target")).checkpoint()
    # p jumps an even number of steps (2, 4, 8, ...). Once p(x) is on x's
    # cycle, further even jumps leave it in place, and a pointer that stays
    # put after a doubling must be on a cycle, so "no pointer moved" means
    # every pointer has reached its component's mutual pair.
    p = _compose(f).checkpoint()
    for _ in range(MAX_ROUNDS):
        nxt = _compose(p).checkpoint()
        moved = nxt.join(p.select("node", F.col("target").alias("before")), "node").where(
            F.col("target") != F.col("before")
        )
        p = nxt
        if moved.limit(1).count() == 0:
            break
    # Root pair key: the cycle node reached from x and its partner, in order.
    back = f.select(F.col("node").alias("target"), F.col("target").alias("back"))
    roots = p.join(back, "target").select(
        "node", F.least("target", "back").alias("r1"), F.greatest("target", "back").alias("r2")
    )
    smallest = roots.groupBy("r1", "r2").agg(F.min("node").alias("component"))
    return roots.join(smallest, ["r1", "r2"]).select(F.col("node").alias("user"), "component")


def damped_rank(best: DataFrame, damping: float = 0.85, rounds: int = 9) -> DataFrame:
    """``(user, rank)``: stationary value of the damped walk with uniform teleport.

    rank = (1 - d)/N * sum_k d^k A^k 1, with A moving each node's mass to its
    best match. The sum over 2^rounds steps is built by doubling:
    S_2K = S_K + d^K A^K S_K and A^2K = A^K A^K; the truncated tail is below
    d^(2^rounds), under 1e-18 for the default nine rounds.
    """
    ensure_checkpoint_dir(best)
    p = best.select(F.col("user").alias("node"), F.col("other").alias("target")).checkpoint()
    n = p.count()
    s = p.select("node", F.lit(1.0).alias("mass")).checkpoint()
    weight = damping
    for _ in range(rounds):
        pushed = (
            s.join(p, "node")
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum("mass").alias("pushed"))
        )
        s = (
            s.join(pushed, "node", "left")
            .select("node", (F.col("mass") + F.lit(weight) * F.coalesce(F.col("pushed"), F.lit(0.0))).alias("mass"))
            .checkpoint()
        )
        p = _compose(p).checkpoint()
        weight = weight * weight
    scale = (1.0 - damping) / n if n else 0.0
    return s.select(F.col("node").alias("user"), (F.col("mass") * F.lit(scale)).alias("rank"))
