"""Connected components by alternating large-star and small-star steps.

``edges`` links nodes through shared link values (a bipartite graph node --
link). Each link is first turned into a star on its smallest node, so a link
shared by n nodes gives n - 1 pairs, never all pairs. The pairs are kept as
undirected edges ``(hi, lo)`` with ``hi > lo`` and rewritten by the two steps
of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014):

* large-star: every node hands each larger neighbour over to the smallest
  node of its own neighbourhood;
* small-star: every node moves itself and its smaller neighbours onto the
  smallest of them.

Both keep the components and finish in O(log^2 n) rounds, each of them a
grouped minimum, an equi-join and a distinct. The loop ends when the edges
form stars: no node is both a centre and a leaf, and every leaf has one
centre, which is then the smallest node of its component. A node of huge
degree is combined map-side (min is algebraic) and its join partition is
split by adaptive skew handling.

Each round is written as a Parquet table in the shared folder and read back,
which keeps the next round's lineage to one scan and lets a lost executor's
work be re-read instead of recomputed. (A checkpoint would also cut the
lineage, but the plan it returns still holds the plan it came from, so over
many rounds that hidden history and the planning time grow geometrically.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.session import run_folder, shuffles_freed


def _large_star(e: DataFrame) -> DataFrame:
    # m(u): smallest of u and its neighbours; only smaller ones can win.
    low = e.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    return (e.join(low, F.col("lo") == F.col("u"), "left")
            .select("hi", F.coalesce("m", "lo").alias("lo"))
            .distinct())


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    leaves = (e.join(low, F.col("hi") == F.col("u"))
              .where(F.col("lo") != F.col("m"))
              .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    return leaves.unionByName(low.select(F.col("u").alias("hi"), F.col("m").alias("lo"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """No node is both a centre and a leaf, and no leaf has two centres: one
    aggregate over both ends of every edge."""
    ends = F.explode(F.array(F.struct(F.col("hi").alias("v"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")),
                             F.struct(F.col("lo").alias("v"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))))
    per_node = (e.select(ends.alias("x")).select("x.*").groupBy("v")
                .agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre")))
    bad = per_node.where((F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("centre") > 0)))
    return not bad.limit(1).count()


def component_labels(edges: DataFrame, node: str, link: str, max_rounds: int = 1000) -> DataFrame:
    """(node, label) for every node of ``edges``: label = smallest node of its
    component. ``node`` may be any orderable type, structs included."""
    spark = edges.sparkSession
    edges = edges.select(node, link).distinct()
    nodes = edges.select(node).distinct()
    hub = edges.groupBy(link).agg(F.min(node).alias("_hub"), F.max(node).alias("_top"))
    shared = hub.where(F.col("_hub") != F.col("_top")).select(link, "_hub")
    # Usually no link joins two nodes; then every node is its own component.
    if not shared.limit(1).count():
        return nodes.withColumn("label", F.col(node))
    folder = run_folder(spark, "components")
    pairs = (edges.join(shared, link).where(F.col(node) != F.col("_hub"))
             .select(F.col(node).alias("hi"), F.col("_hub").alias("lo")).distinct())
    with shuffles_freed(spark):
        pairs.write.parquet(f"{folder}/stars")
    pairs = spark.read.parquet(f"{folder}/stars")
    round_no = 0
    while not _is_star_forest(pairs):
        if round_no == max_rounds:
            raise RuntimeError("connected components did not converge")
        path = f"{folder}/round-{round_no}"
        with shuffles_freed(spark):
            _small_star(_large_star(pairs)).write.parquet(path)
        pairs = spark.read.parquet(path)
        round_no += 1
    centre = pairs.select(F.col("hi").alias(node), F.col("lo").alias("_centre"))
    return nodes.join(centre, node, "left").select(node, F.coalesce("_centre", node).alias("label"))
