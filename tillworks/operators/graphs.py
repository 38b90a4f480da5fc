"""Connected components and PageRank using joins and aggregations, staged to shared storage between iterations."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.frames import cached, observe_metrics, explode_records
from tillworks.operators.joins import get_broadcast_threshold, lookup_join
from tillworks.session import get_shuffle_partitions
from tillworks.sources.scratch import ScratchDir, stage

_SCORE_ROW_BYTES = 32
_MIN_EDGES_PER_TASK = 100_000
_MAX_EDGES_PER_PARTITION = 50_000_000
_MAX_NODES_PER_BLOCK = 2_000_000
_ITERATIONS_PER_STAGE = 5


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted. Alternating large-star and small-star passes (Kiveris et al.,
    SoCC 2014) shorten paths geometrically and never collect a node's neighbours in a single task.
    """
    src, dst = edge_list.columns
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    oriented_edges = edge_list.where(F.col(src) != F.col(dst)).select(*endpoints)
    min_neighbour = F.col("least")
    with ScratchDir(edge_list.sparkSession) as scratch:

        def run_star_pass(
            edges: DataFrame, join_key: str, should_relink: Column, relink_col: str
        ) -> tuple[DataFrame, int]:
            """Where ``should_relink`` is true, link ``relink_col`` to the minimum lower neighbour of ``join_key``."""
            min_neighbours = edges.groupBy(F.col("node").alias(join_key)).agg(
                F.min("root").alias("least")
            )
            relinked, observation = observe_metrics(
                lookup_join(
                    edges,
                    min_neighbours,
                    join_key,
                    spread_by="node" if join_key == "root" else "root",
                )
                .groupBy(
                    F.when(should_relink, F.col(relink_col))
                    .otherwise(F.col("node"))
                    .alias("node"),
                    F.coalesce(min_neighbour, "root").alias("root"),
                )
                .agg(F.bool_or(should_relink).alias("moved")),
                moved=F.count_if("moved"),
            )
            return scratch.stage(relinked.drop("moved")), observation.get["moved"]

        edges = scratch.stage(oriented_edges.distinct())
        while True:
            edges, large_star_changes = run_star_pass(
                edges, "root", min_neighbour.isNotNull(), "node"
            )
            edges, small_star_changes = run_star_pass(
                edges, "node", min_neighbour != F.col("root"), "root"
            )
            if not large_star_changes and not small_star_changes:
                return stage(edges)


def pagerank(edge_list: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over undirected edges, each listed once as two nodes and a weight.

    Returns each ``node`` with its degree (``neighbours``) and ``score``. Edges are partitioned and cached
    once, so only the scores move. If the node count is small enough, the scores are broadcast and an
    iteration needs no shuffle. Otherwise, edges are partitioned into a square grid by the hash blocks of
    their endpoints, with about one cell per core. Each iteration then shuffles one contribution and one
    partial sum per node and block, regardless of the edge count, and a high-degree node is spread across
    a full row and column of cells.
    """
    spark = edge_list.sparkSession
    src, dst, weight = map(F.col, edge_list.columns)
    both_directions = explode_records(
        {"node": src, "target": dst}, {"node": dst, "target": src}
    )
    degree_aggs = F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
    with ScratchDir(spark) as scratch:
        edges = scratch.stage(edge_list).select(both_directions, weight.alias("weight"))
        nodes = scratch.stage(edges.groupBy("node").agg(*degree_aggs))
        node_count, edge_count = (
            count or 1 for count in nodes.agg(F.count("*"), F.sum("neighbours")).first()
        )
        if node_count * _SCORE_ROW_BYTES <= get_broadcast_threshold(spark):
            num_partitions = min(
                get_shuffle_partitions(spark),
                math.ceil(edge_count / _MIN_EDGES_PER_TASK),
            )
            num_blocks, partitioned_edges = 0, edges.repartition(
                num_partitions, "target"
            )
        else:
            min_blocks = max(
                node_count / _MAX_NODES_PER_BLOCK,
                math.sqrt(edge_count / _MAX_EDGES_PER_PARTITION),
            )
            num_blocks = max(
                2,
                math.isqrt(spark.sparkContext.defaultParallelism),
                math.ceil(min_blocks),
            )
            partitioned_edges = _partition_by_grid(
                edges, num_blocks, _node_block_id("target", num_blocks)
            )

        with cached(partitioned_edges) as edges:
            scores = nodes.withColumn("score", F.lit(1 / node_count))
            for iteration in range(iterations):
                if iteration and iteration % _ITERATIONS_PER_STAGE == 0:
                    scores = scratch.stage(scores)
                contributions = scores.select(
                    "node", (F.col("score") / F.col("strength")).alias("share")
                )
                if num_blocks:
                    replicated = _partition_by_grid(
                        contributions,
                        num_blocks,
                        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))),
                    )
                    messages = edges.join(
                        replicated.hint("shuffle_hash"), ["cell", "node"]
                    )
                else:
                    messages = edges.join(F.broadcast(contributions), "node")
                score = (1 - damping) / node_count + damping * F.sum(
                    F.col("share") * F.col("weight")
                )
                scores = messages.groupBy(F.col("target").alias("node")).agg(
                    *degree_aggs, score.alias("score")
                )
            return stage(scores.drop("strength"))


def _node_block_id(node_col: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(node_col), F.lit(num_blocks)).cast("int")


def _partition_by_grid(
    df: DataFrame, num_blocks: int, grid_column: Column
) -> DataFrame:
    """Repartition into one partition per grid ``cell``, at the row of the ``node``'s block and ``grid_column``."""
    with_cell = df.withColumn("column", grid_column).withColumn(
        "cell", _node_block_id("node", num_blocks) * num_blocks + F.col("column")
    )
    return with_cell.drop("column").repartitionById(num_blocks**2, "cell")
