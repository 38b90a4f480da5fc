"""Approximate nearest neighbours by Euclidean distance: a small-world graph per shard, with the results merged.

Rows are dealt to shards by their ids, so copies of one vector never crowd a shard. The index is an ordinary
table with a row for each node, which can be written once and searched many times.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    hashed,
    to_list_array,
    concat_ranges,
)
from tillworks.llm.documents import ship_package
from tillworks.llm.small_world import NO_NODE, HnswGraph, layer_shapes
from tillworks.operators.frames import repartition_by_keys

DEGREE = 16
BUILD_BEAM_WIDTH = 100
SEARCH_BEAM_WIDTH = 128

# What one task holds: the vectors and links of a shard, and the vectors and results of a block of queries.
SHARD_BYTES = 48 << 20
QUERY_BLOCK_BYTES = 16 << 20

_NODE_SCHEMA = "dimensions int, shard int, degree int, node int, vec_ids array<bigint>, vector array<double>, links array<int>"
_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ROW_OVERHEAD_BYTES = 256


def build_index(
    embeddings: DataFrame,
    degree: int = DEGREE,
    beam_width: int = BUILD_BEAM_WIDTH,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Index every usable ``embedding`` under its ``vec_id``.

    A node holds its ``vector``, the sorted ``vec_ids`` of its shard that have it, and as ``links`` the flat
    array of its neighbours: twice ``degree`` slots for the bottom layer, then ``degree`` for each further one.
    The number of shards grows with the root of the number of rows until they reach ``shard_bytes``.

    A row takes no part if its id is null, or its vector is null, empty, zero, or has a null or non-finite
    component. Vectors of different lengths get graphs of their own. Other columns are ignored.
    """
    if degree < 2:
        raise ValueError("degree must be at least 2")
    vectors = _filter_valid_embeddings(embeddings)
    n_rows, n_bytes = vectors.agg(F.count("*"), _estimate_total_bytes()).first()
    shards = max(math.ceil(math.sqrt(n_rows) / 20), math.ceil(n_bytes / shard_bytes))
    dealt = vectors.withColumn("shard", _hash_bucket("vec_id", shards)).repartitionById(
        shards, "shard"
    )
    return dealt.groupBy("dimensions", "shard").applyInArrow(
        lambda rows: _build_shard_graph(rows, degree, beam_width), _NODE_SCHEMA
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = SEARCH_BEAM_WIDTH,
    *,
    skip_own_id: bool = True,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Queries have ``vec_id`` and ``embedding``, take part under the rules of :func:`build_index`, and meet the
    vectors of their own length. Each block of them searches every shard. The score is the exact distance in
    double precision, and ties go to the smaller id. An id that repeats, on either side, counts once with its
    least distance. The index is read twice, so store it first.
    """
    asked = _filter_valid_embeddings(queries)
    blocks = math.ceil(asked.agg(_estimate_total_bytes()).first()[0] / block_bytes)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    cell = "dimensions", "shard", "block"
    graphs = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    sent = asked.withColumn("block", _hash_bucket("vec_id", blocks)).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard)))
    )
    cells = (
        repartition_by_keys(graphs, *cell)
        .groupBy(*cell)
        .cogroup(repartition_by_keys(sent, *cell).groupBy(*cell))
    )
    found = cells.applyInArrow(
        lambda nodes, block: _search_shard(nodes, block, k, beam_width, skip_own_id),
        _SEARCH_RESULT_SCHEMA,
    )
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.select(
        "query_id", F.row_number().over(nearest_first).alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    ship_package(embeddings.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    takes_part = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda component: component != 0)
    )
    return embeddings.where(takes_part).select(
        F.col("vec_id").cast("bigint"),
        vector.alias("vector"),
        F.size(vector).alias("dimensions"),
    )


def _estimate_total_bytes() -> Column:
    return F.coalesce(F.sum(8 * F.col("dimensions") + _ROW_OVERHEAD_BYTES), F.lit(1))


def _hash_bucket(column: str, count: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return flatten_lists(rows["vector"])[0].reshape(rows.num_rows, -1)


def _compute_link_offsets(
    n_nodes: int, degree: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Where each layer's matrix lies among the links of all nodes, and the bounds of each node's links."""
    shapes = layer_shapes(n_nodes, degree)
    bounds = lengths_to_offsets(
        sum(width * (np.arange(n_nodes) < size) for size, width in shapes)
    )
    columns = pairwise(lengths_to_offsets([width for _, width in shapes]))
    return [
        bounds[:size, None] + np.arange(*own)
        for (size, _), own in zip(shapes, columns, strict=True)
    ], bounds


def _build_shard_graph(rows: pa.Table, degree: int, beam_width: int) -> pa.Table:
    """A shard's graph, which does not depend on the order of its rows. Equal vectors become one node."""
    distinct, holders = np.unique(_to_matrix(rows), axis=0, return_inverse=True)
    shuffled = np.argsort(hashed(np.arange(len(distinct))))
    graph = HnswGraph.build(distinct[shuffled], degree, beam_width)
    members = np.unique(
        np.column_stack([np.argsort(shuffled)[holders], rows["vec_id"].to_numpy()]),
        axis=0,
    )
    slots, bounds = _compute_link_offsets(len(distinct), degree)
    links = np.empty(bounds[-1], np.int32)
    for own, layer in zip(slots, graph.layers, strict=True):
        links[own] = layer
    numbers = np.arange(len(distinct) + 1)
    return pa.table(
        {
            "dimensions": pa.repeat(rows["dimensions"][0], len(distinct)),
            "shard": pa.repeat(rows["shard"][0], len(distinct)),
            "degree": np.full(len(distinct), degree, np.int32),
            "node": numbers[:-1].astype(np.int32),
            "vec_ids": to_list_array(
                members[:, 1].copy(), np.searchsorted(members[:, 0], numbers)
            ),
            "vector": to_list_array(graph.vectors.ravel(), numbers * distinct.shape[1]),
            "links": to_list_array(links, bounds),
        }
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam_width: int, skip_own_id: bool
) -> pa.Table:
    """Each query's nearest rows in one shard. All rows of one id lie in one shard, and all its queries in one block."""
    if not nodes.num_rows or not queries.num_rows:
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    nodes = nodes.sort_by("node")
    (links, _), (ids, id_bounds) = flatten_lists(nodes["links"]), flatten_lists(
        nodes["vec_ids"]
    )
    slots, _ = _compute_link_offsets(nodes.num_rows, nodes["degree"][0].as_py())
    graph = HnswGraph(_to_matrix(nodes), [links[own] for own in slots])
    asked = _to_matrix(queries)

    def best_of(
        query_id: int, vector: np.ndarray, beam: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        beam = beam[beam != NO_NODE]
        counts = np.minimum(id_bounds[beam + 1] - id_bounds[beam], k + 1)
        candidates = ids[concat_ranges(id_bounds[beam], counts)]
        # A running sum adds the components in their order, so a score does not depend on how numpy groups them.
        scores = np.repeat(
            np.sqrt(np.square(graph.vectors[beam] - vector).cumsum(axis=1)[:, -1]),
            counts,
        )
        order = np.lexsort((candidates, scores))
        order = order[np.sort(np.unique(candidates[order], return_index=True)[1])]
        best = (order[candidates[order] != query_id] if skip_own_id else order)[:k]
        return np.full(len(best), query_id), candidates[best], scores[best]

    answers = map(
        best_of,
        queries["vec_id"].to_numpy(),
        asked,
        graph.search(asked, max(beam_width, k + 1)),
    )
    found = pa.table(
        list(map(np.concatenate, zip(*answers, strict=True))),
        ["query_id", "vec_id", "score"],
    )
    return (
        found.group_by(["query_id", "vec_id"])
        .aggregate([("score", "min")])
        .rename_columns({"score_min": "score"})
    )
