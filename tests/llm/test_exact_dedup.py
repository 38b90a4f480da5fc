import duckdb
import pytest

from tests.llm.corpus import create_docs_df, document
from tests.support import assert_same_rows, group_records, rows
from tillworks.llm import queries, sql
from tillworks.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillworks.operators import joins


def run_reference_sql(docs) -> list[dict]:
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return rows(connection.sql(sql.EXACT_DUPLICATE_GROUPS).to_arrow_table())


def test_groups_match_reference_sql(spark, corpus, docs, large_scale):
    assert_same_rows(
        queries.exact_duplicate_groups(spark, corpus), run_reference_sql(docs)
    )


@pytest.mark.parametrize(
    "counted_share", [0.0, 1.0], ids=["no block is hot", "common blocks are hot"]
)
def test_distinct_texts_with_same_blocks_are_not_duplicates(
    spark, monkeypatch, counted_share
):
    monkeypatch.setattr(joins, "_COUNTED_SHARE", counted_share)
    texts = [
        "",
        "a",
        "ab",
        "aba",
        "abab",
        "ababa",
        "ababab",
        "abababab",
        "abcd",
        "cdab",
        "abcdab",
        "ababcd",
        " ab",
    ]
    docs = create_docs_df(
        spark, [document(doc_id, text) for doc_id, text in enumerate(texts * 2)]
    )
    actual = rows(find_exact_duplicates(docs, block_characters=2))
    assert {row["doc_id"]: row["keep_id"] for row in actual} == {
        n: n % len(texts) for n in range(2 * len(texts))
    }
    assert len(group_records(actual, lambda row: row["identity"])) == len(texts)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    pairs = [
        (4, "x"),
        (4, "x"),
        (None, "x"),
        (4, "other"),
        (None, "y  z"),
        (None, "y z"),
        (7, None),
        (6, ""),
    ]
    docs = create_docs_df(spark, [document(*pair) for pair in pairs])
    deduplicated = [
        (row["doc_id"], " ".join(row["text"].split()))
        for row in rows(drop_exact_duplicates(docs))
    ]
    assert sorted(deduplicated, key=str) == [
        (4, "other"),
        (4, "x"),
        (6, ""),
        (None, "y z"),
    ]
    group_sizes = [
        (row["keep_id"], row["group_size"])
        for row in rows(find_exact_duplicates(docs))
        if row["kept"]
    ]
    assert sorted(group_sizes, key=str) == [(4, 1), (4, 3), (6, 2), (None, 2)]


def test_empty_input(spark, empty_corpus):
    assert rows(queries.exact_duplicate_groups(spark, empty_corpus)) == []
