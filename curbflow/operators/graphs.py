"""Connected components and shortest paths via iterative joins and aggregations on ``src``/``dst`` edges.

Each pass is materialized in the shared folder to truncate lineage, so losing an executor costs one pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.operators.joins import broadcast_if_small, join_lookup, salted_join
from curbflow.sources.scratch import materialize, temporary_folder

PATH_STEPS_PER_PASS = 6


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, using a single scan."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(
        F.inline(F.array(F.struct("src", "dst"), reversed_edge)), *other_cols
    )


def relabel(df: DataFrame, labels: DataFrame, *node_cols: str) -> DataFrame:
    """Replace the nodes in ``node_cols`` using ``labels``, a two-column (node, label) mapping."""
    for name in node_cols:
        labelled = join_lookup(
            df, labels.toDF(name, "new_label"), [name], F.struct(*df.columns), "left"
        )
        df = labelled.withColumn(name, F.coalesce("new_label", name)).drop("new_label")
    return df


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (labelled by its smallest node) and the component ``size``.

    An edge with one null endpoint only declares a node. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each node is assigned to the lowest-hashing node among itself and its neighbours, and
    these groups become the nodes of the next pass. Each pass shrinks the graph by a constant factor, so
    even a long chain takes a logarithmic number of passes, and adjacency lists are never collected.
    Joins are salted to handle skew from high-degree nodes and giant components.
    """
    with temporary_folder(edges.sparkSession) as scratch_dir:
        roots = materialize(_contract_edges(edges, scratch_dir))
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(roots, components, ["leader"], "node").drop("leader")


def _contract_edges(input_edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Contract the graph and return each ``node`` with its component's representative, ``leader``."""
    input_edges = materialize(input_edges, scratch_dir)
    edges = input_edges.filter(F.col("src") != F.col("dst"))
    contractions = []
    while not edges.isEmpty():
        min_endpoint = F.least(
            *(_hash_order(endpoint, len(contractions)) for endpoint in ("src", "dst"))
        )
        leaders = (
            symmetrize_edges(edges)
            .groupBy("src")
            .agg(F.min(min_endpoint)["node"].alias("leader"))
        )
        contractions.append(materialize(leaders, scratch_dir))
        remaining = relabel(edges, contractions[-1], "src", "dst").filter(
            F.col("src") != F.col("dst")
        )
        edges = materialize(remaining.distinct(), scratch_dir)

    nodes = (
        input_edges.select(F.explode(F.array("src", "dst")).alias("node"))
        .dropna()
        .distinct()
    )
    # Compose the contractions in reverse, smallest first, so each is joined only once.
    *earlier_levels, roots = [nodes.withColumn("leader", F.col("node")), *contractions]
    for leaders in reversed(earlier_levels):
        roots = materialize(relabel(leaders, roots, "leader"), scratch_dir)
    return roots


def _hash_order(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("hash"), F.col(node_col).alias("node")
    )


def shortest_paths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources``, its minimum ``cost`` and the fewest ``legs`` at that cost.

    Edges must have a positive ``length``. After k steps all shortest paths of up to k edges are known,
    so the search stops once every path has fewer edges than the number of steps run.
    """
    # Zero-cost self-loops carry each node's current best path into the next step.
    edges = materialize(edges)
    nodes = sources.select("node").union(edges.select("dst")).distinct()
    transitions = edges.select("src", "dst", "length", F.lit(1).alias("leg")).union(
        nodes.select("node", "node", F.lit(0), F.lit(0))
    )
    transitions = broadcast_if_small(materialize(transitions))

    extended_path = F.struct(
        (F.col("cost") + F.col("length")).alias("cost"),
        (F.col("legs") + F.col("leg")).alias("legs"),
    )
    best_paths = sources.select("node", F.lit(0).alias("cost"), F.lit(0).alias("legs"))
    steps = 0
    while True:
        for _ in range(PATH_STEPS_PER_PASS):
            by_dst = best_paths.join(
                transitions, F.col("node") == F.col("src")
            ).groupBy("dst")
            best_paths = by_dst.agg(F.min(extended_path).alias("path")).select(
                F.col("dst").alias("node"), "path.*"
            )
        best_paths = materialize(best_paths)
        steps += PATH_STEPS_PER_PASS
        if best_paths.filter(F.col("legs") == steps).isEmpty():
            return best_paths
