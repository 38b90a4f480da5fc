import math
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, group_records, rows, read_parquet_rows
from tillworks.llm import queries
from tillworks.llm.neighbours import build_index, search_index
from tillworks.llm.small_world import NO_NODE, HnswGraph
from tillworks.sources.scratch import stage


def embeddings(spark, pairs: list[tuple]):
    ids, vectors = zip(*pairs, strict=True)
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def find_exact_neighbours(vectors: dict[int, list], query_id: int) -> list[int]:
    candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
    return sorted(
        candidate_ids,
        key=lambda vec_id: (math.dist(vectors[query_id], vectors[vec_id]), vec_id),
    )[:10]


def compute_recall(
    results: list[dict], vectors: dict[int, list], query_ids: list[int]
) -> float:
    by_query = group_records(
        sorted(results, key=itemgetter("rank")), itemgetter("query_id")
    )
    assert sorted(by_query) == query_ids
    for query_id, neighbours in by_query.items():
        assert [row["rank"] for row in neighbours] == list(range(1, 11))
        assert neighbours == sorted(neighbours, key=itemgetter("score", "vec_id"))
        for row in neighbours:
            assert math.isclose(
                row["score"],
                math.dist(vectors[query_id], vectors[row["vec_id"]]),
                rel_tol=1e-14,
            )
    hits = sum(
        len(
            {row["vec_id"] for row in by_query[key]}
            & {*find_exact_neighbours(vectors, key)}
        )
        for key in by_query
    )
    return hits / len(results)


def test_recall_on_sample(spark, large_sample):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_rows(large_sample, "embeddings")
    }
    results = rows(queries.nearest_embeddings(spark, large_sample))
    assert (
        compute_recall(
            results, vectors, sorted(key for key in vectors if key % 100 == 0)
        )
        >= 0.97
    )


def test_recall_with_tight_clusters_duplicate_skew_and_batched_queries(
    spark, large_scale
):
    rng = np.random.default_rng(1)
    points = (
        1000
        + rng.normal(size=(12, 16))[rng.integers(12, size=1800)]
        + rng.normal(0, 0.01, (1800, 16))
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    embeddings_df = embeddings(spark, list(vectors.items()))
    index = stage(build_index(embeddings_df))
    assert sorted(vec_id for node in rows(index) for vec_id in node["vec_ids"]) == list(
        vectors
    )
    results = rows(
        search_index(index, embeddings_df.where("vec_id % 20 = 0"), block_bytes=12_000)
    )
    assert compute_recall(results, vectors, list(range(0, 1800, 20))) >= 0.97


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark, tmp_path):
    valid = [
        (0, [1, 0]),
        (7, [1, 3]),
        (7, [1, 3]),
        (5, [4, 0]),
        (9, [1, 0]),
        (600, [1, 1, 1]),
        (8, [1, 1, 3]),
    ]
    invalid = [
        (100, None),
        (200, [0, 0]),
        (300, [1, None]),
        (400, [math.nan, 1]),
        (500, [1, -math.inf]),
        (None, [1, 1]),
    ]
    embeddings(spark, [*valid, *invalid, (2, []), (700, [5])]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = [(0, 1, 9, 0.0), (0, 2, 5, 3.0), (0, 3, 7, 3.0), (600, 1, 8, 2.0)]
    result = queries.nearest_embeddings(spark, str(tmp_path))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_same_rows(
        result, [dict(zip(result.columns, row, strict=True)) for row in expected]
    )


def test_hnsw_layers_shrink_and_edges_stay_within_layer():
    graph = HnswGraph.build(
        np.random.default_rng(2).normal(size=(600, 8)), degree=4, beam_width=20
    )
    assert [layer.shape for layer in graph.layers] == [
        (600, 8),
        (150, 4),
        (37, 4),
        (9, 4),
        (2, 4),
    ]
    for layer in graph.layers:
        for node, row in enumerate(layer):
            neighbours = row[row != NO_NODE].tolist()
            assert 0 < len(neighbours) == len({*neighbours} - {node}) and max(
                neighbours
            ) < len(layer)


def test_empty_corpus(spark, empty_corpus):
    assert rows(queries.nearest_embeddings(spark, empty_corpus)) == []
