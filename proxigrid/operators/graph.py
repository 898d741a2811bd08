"""Connected groups of points linked by within-eps pairs: proximity components and density clusters.

Components are found by alternating large-star and small-star steps, each a
grouped minimum and a join, until every component is a star around its
smallest node. Each step's edges are checkpointed to the session's reliable
checkpoint folder, so lineage stays short and a lost executor recomputes at
most one step.

Points link to far more others than there are points, so their pairs are never
written. A point is first merged with the smallest id near it, its hub, and only
distinct links between hubs are kept. The join runs again where its pairs are
needed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxigrid.functions.points import usable_points
from proxigrid.operators import neighbors as nb
from proxigrid.operators.grid import Grid
from proxigrid.operators.join import distance_join, matched_pairs
from proxigrid.session import work_dir


def _settle(df: DataFrame) -> DataFrame:
    """Compute once and cut lineage with a reliable checkpoint, which Spark drops when nothing refers to it."""
    return df.checkpoint(eager=True)


def _symmetric(edges: DataFrame) -> DataFrame:
    """Both orientations of each edge, without self loops or repeats; the edges are computed once."""
    both = F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))
    return edges.where("a <> b").select(F.explode(both).alias("e")).select("e.u", "e.v").distinct()


def _large_star(nbr: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    m = nbr.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return nbr.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(nbr: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lower = nbr.where(F.col("v") < F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    to_min = lower.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    self_link = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    # an edge to a larger neighbour is handled from that neighbour's side
    return to_min.unionByName(self_link)


def _is_star_forest(nbr: DataFrame) -> bool:
    """True when every component is a star around its smallest node: a node with a smaller neighbour has no other."""
    per = nbr.groupBy("u").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    return per.where((F.col("lo") < F.col("u")) & (F.col("hi") != F.col("lo"))).limit(1).count() == 0


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``edges`` has long columns src, dst (either direction; self loops allowed);
    ``nodes`` optionally adds nodes without edges, in a column named node.
    Alternates large-star and small-star steps (Kiveris et al., 2014) until each
    component is a star around its smallest node; each step keeps the edge count
    at most the input's. Returns node, component.
    """
    work_dir(edges.sparkSession)
    nbr = _settle(_symmetric(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))))
    while not _is_star_forest(nbr):
        nbr = _settle(_symmetric(_small_star(_settle(_symmetric(_large_star(nbr))))))
    labels = nbr.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("node"), F.least("u", "m").alias("component"))
    if nodes is not None:
        labels = (
            labels.unionByName(nodes.select("node", F.col("node").alias("component")))
            .groupBy("node").agg(F.min("component").alias("component"))
        )
    return labels


def proximity_components(r: DataFrame, s: DataFrame, grid: Grid) -> DataFrame:
    """Connected groups of R and S ids joined by chains of pairs within eps, labelled by their smallest R id.

    The hub of an S id is the smallest R id near it. An R id links the hubs of all S ids near it, and R and S ids
    take the label of a hub.
    """
    work_dir(r.sparkSession)
    r, s = usable_points(r), usable_points(s)
    hubs = _settle(matched_pairs(r, s, grid).groupBy("s_id").agg(F.min("r_id").alias("hub")))
    near = _settle(matched_pairs(r, s.join(hubs.withColumnRenamed("s_id", "id"), "id"), grid, s_extra=["hub"]).select("r_id", "hub").distinct())
    first = near.groupBy("r_id").agg(F.min("hub").alias("first"))
    links = near.join(first, "r_id").where("first <> hub").select(F.col("hub").alias("src"), F.col("first").alias("dst"))
    labels = connected_components(links, hubs.select(F.col("hub").alias("node")).distinct()).withColumnRenamed("node", "hub")
    r_rows = first.withColumnRenamed("first", "hub").join(labels, "hub").select(F.lit("R").alias("side"), F.col("r_id").alias("id"), "component")
    s_rows = hubs.join(labels, "hub").select(F.lit("S").alias("side"), F.col("s_id").alias("id"), "component")
    return r_rows.unionByName(s_rows)


def density_clusters(points: DataFrame, grid: Grid, k: int) -> DataFrame:
    """Density-based clusters of one point set; ids are linked within eps, each with itself too.

    Core ids have more than k linked ids, themselves included. Cores linked
    through chains of cores form a cluster named by its smallest core id; a
    non-core id linked to cores joins the smallest of their clusters.
    """
    work_dir(points.sparkSession)
    points = usable_points(points)
    counts = nb.neighbor_counts(distance_join(points, points, grid.eps, grid.cell_factor, (grid.x0, grid.y0)))
    core = _settle(counts.where(F.col("neighbor_count") > F.lit(int(k))).select(F.col("r_id").alias("id")))
    cores = points.join(core, "id", "left_semi")
    hubs = _settle(matched_pairs(cores, cores, grid).groupBy("r_id").agg(F.min("s_id").alias("hub")))
    placed = points.join(hubs.withColumnRenamed("r_id", "id"), "id")
    links = matched_pairs(placed.withColumnRenamed("hub", "src"), placed.withColumnRenamed("hub", "dst"), grid, r_extra=["src"], s_extra=["dst"])
    labels = _settle(
        hubs.join(connected_components(links.where("src < dst").select("src", "dst").distinct(), hubs.select(F.col("hub").alias("node")).distinct())
                  .withColumnRenamed("node", "hub"), "hub").select("r_id", F.col("component").alias("cluster_id")))
    border = (
        matched_pairs(points.join(core, "id", "left_anti"), points.join(labels.withColumnRenamed("r_id", "id"), "id"), grid, s_extra=["cluster_id"])
        .groupBy("r_id").agg(F.min("cluster_id").alias("cluster_id"))
    )
    return labels.withColumn("core", F.lit(True)).unionByName(border.withColumn("core", F.lit(False)))
