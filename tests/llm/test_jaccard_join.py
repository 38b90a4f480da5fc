import random

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import create_docs_df, document
from tests.support import assert_same_rows, rows
from tillworks.llm import jaccard_join, queries, sql
from tillworks.llm.arrays import lengths_to_offsets
from tillworks.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tillworks.llm.set_index import SetIndex


def build_similarity_graph(sets: dict[int, set], percent: int) -> dict[int, list[int]]:
    def is_similar(left: set, right: set) -> bool:
        return bool(left) and 100 * (overlap := len(left & right)) >= percent * (
            len(left) + len(right) - overlap
        )

    return {
        key: [
            other
            for other in sets
            if other != key and is_similar(sets[key], sets[other])
        ]
        for key in sets
    }


def find_component_id(graph: dict[int, list[int]], start: int) -> int:
    visited = frontier = {start}
    while (
        frontier := {neighbour for node in frontier for neighbour in graph[node]}
        - visited
    ):
        visited = visited | frontier
    return min(visited)


def brute_force_near_duplicates(
    documents: list[dict], shingle_size: int, percent: int
) -> list[dict]:
    words_by_doc = {
        row["doc_id"]: (row["text"] or "").encode().lower().split() for row in documents
    }
    shingles = {
        doc_id: {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for doc_id, words in words_by_doc.items()
    }
    graph = build_similarity_graph(shingles, percent)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": find_component_id(graph, doc_id),
            "n_links": len(neighbours),
        }
        for doc_id, neighbours in graph.items()
    ]


def build_set_index(sets: list[set], percent: int) -> SetIndex:
    sizes = np.array([len(tokens) for tokens in sets])
    return SetIndex(
        np.array([token for tokens in sets for token in sorted(tokens)]),
        lengths_to_offsets(sizes),
        sizes,
        percent,
    )


def test_groups_match_reference_sql(spark, data_root):
    sf_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        connection.read_parquet(str(sf_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = rows(connection.sql(sql.NEAR_DUPLICATE_GROUPS).to_arrow_table())
    assert any(row["n_links"] for row in expected)
    assert_same_rows(queries.near_duplicate_groups(spark, str(sf_dir)), expected)


def test_skewed_groups_with_small_tiles_match_brute_force(docs, documents, large_scale):
    assert_same_rows(
        find_near_duplicates(docs, tile_sets=7, block_bytes=30_000),
        brute_force_near_duplicates(documents, 5, 80),
    )


def test_sets_without_unique_shingles_match_brute_force(spark):
    rng = random.Random(8)
    documents = [
        document(n, " ".join(rng.sample("abcdefghijklmnopqr", rng.randrange(12))))
        for n in range(300)
    ]
    result_df = find_near_duplicates(
        create_docs_df(spark, documents), 1, 60, tile_sets=30
    )
    assert_same_rows(result_df, brute_force_near_duplicates(documents, 1, 60))


def test_templated_pages_collapse_to_one_set_before_join(spark, monkeypatch):
    def make_page(template: str, n_unique_words: int, doc_id: int) -> str:
        return " ".join(
            [
                *(f"{template}{n}" for n in range(16)),
                *(f"{doc_id}.{n}" for n in range(n_unique_words)),
            ]
        )

    # Template "a" pages match each other, "b" pages match only the bare template, and "c" pages match nothing.
    page_specs = [("a", 2), ("b", 4), ("c", 4)] * 50 + [("b", 0)]
    documents = [
        document(doc_id, make_page(*spec, doc_id))
        for doc_id, spec in enumerate(page_specs)
    ]
    join_input_counts = []
    original_cells = jaccard_join._cells
    monkeypatch.setattr(
        jaccard_join,
        "_cells",
        lambda sets_df, *args: join_input_counts.append(sets_df.count())
        or original_cells(sets_df, *args),
    )
    assert_same_rows(
        find_near_duplicates(create_docs_df(spark, documents), 1),
        brute_force_near_duplicates(documents, 1, 80),
    )
    assert join_input_counts == [4]


def test_threshold_is_inclusive_and_duplicate_or_null_ids_are_kept(spark):
    pairs = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "A b c d e"),
        (3, "b c d e"),
        (4, "a b c"),
        (None, "a b c d"),
    ]
    deduplicated = rows(
        drop_near_duplicates(
            create_docs_df(
                spark, [document(*pair) for pair in [*pairs, (5, ""), (6, "")]]
            ),
            1,
        )
    )
    assert sorted((row["doc_id"] for row in deduplicated), key=str) == [
        1,
        1,
        4,
        5,
        6,
        None,
    ]


@pytest.mark.parametrize("percent", [1, 34, 50, 80, 90, 100])
def test_probed_and_derived_neighbours_match_brute_force(percent):
    rng = random.Random(percent)
    base_sets = [set(rng.sample(range(90), rng.randint(4, 40))) for _ in range(25)]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(90), rng.randrange(4)))
        for _ in range(200)
    ]
    graph = build_similarity_graph(dict(enumerate(sets)), percent)
    index = build_set_index(sets, percent)
    actual = sorted(
        (set_id, root, neighbours.tolist())
        for set_id, root, neighbours in index.answers()
    )
    assert actual == [
        (set_id, find_component_id(graph, set_id), neighbours)
        for set_id, neighbours in graph.items()
    ]
    assert all(
        index.probe(set_id).tolist() == neighbours
        for set_id, neighbours in graph.items()
    )


def test_cluster_of_similar_sets_is_probed_once(monkeypatch):
    index = build_set_index([set(range(50)) - {missing} for missing in range(50)], 90)
    probed_ids = []
    monkeypatch.setattr(
        index,
        "probe",
        lambda set_id, probe=index.probe: probed_ids.append(set_id) or probe(set_id),
    )
    assert [len(neighbours) for _, _, neighbours in index.answers()] == [49] * 50
    assert probed_ids == [0]


def test_positional_filter_prunes_candidates():
    query_set = {10, *range(20, 29)}
    late_overlap_set = {1, 2, 10, *range(20, 27)}
    assert build_set_index(
        [query_set, late_overlap_set, query_set - {28} | {30}], 80
    ).candidates(0).tolist() == [2]


def test_empty_input(spark, empty_corpus):
    assert rows(queries.near_duplicate_groups(spark, empty_corpus)) == []
