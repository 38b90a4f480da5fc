import math

import pytest

from tests.llm.corpus import create_docs_df, document, library_ids
from tests.support import assert_same_rows, rows
from tillworks.llm import queries
from tillworks.llm.token_lengths import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_stats,
)


@pytest.fixture(scope="module")
def lengths(documents) -> list[int]:
    return sorted(len(library_ids(row["text"])) for row in documents)


@pytest.fixture(scope="module")
def histogram(spark, corpus):
    return queries.token_length_histogram(spark, corpus)


def test_histogram_counts_and_suffix_sums(histogram, lengths):
    expected = [
        {
            "n_tokens": length,
            "n_docs": lengths.count(length),
            "docs_at_least": sum(other >= length for other in lengths),
            "tokens_at_least": sum(other for other in lengths if other >= length),
            "total_docs": len(lengths),
            "total_tokens": sum(lengths),
            "quantile": sum(other <= length for other in lengths) / len(lengths),
            "truncated_tokens": sum(min(other, length) for other in lengths),
        }
        for length in set(lengths)
    ]
    assert_same_rows(histogram, expected)


def test_truncation_stats_per_context_limit(histogram, lengths):
    limits = [0, 1, 5, 128, 2048, lengths[-1], 10**12]
    expected = [
        {
            "context_limit": limit,
            "docs_cut": sum(length > limit for length in lengths),
            "tokens_kept": sum(min(length, limit) for length in lengths),
            "tokens_lost": sum(max(length - limit, 0) for length in lengths),
        }
        for limit in limits
    ]
    assert_same_rows(compute_truncation_stats(histogram, limits), expected)


def test_quantiles_are_exact(histogram, lengths):
    expected = [
        {
            "n_tokens": lengths[max(math.ceil(percent * len(lengths) / 100), 1) - 1],
            "share": percent / 100,
        }
        for percent in (0, 7, 50, 90, 100)
    ]
    assert_same_rows(
        compute_length_quantiles(histogram, [row["share"] for row in expected]),
        expected,
    )


def test_histogram_includes_duplicates_and_nulls(spark):
    docs = create_docs_df(
        spark,
        [
            document(1, "the end"),
            document(1, "the end"),
            document(None, None, None, None),
        ],
    )
    assert_same_rows(
        compute_length_histogram(docs),
        [{"n_tokens": 0, "n_docs": 1}, {"n_tokens": 2, "n_docs": 2}],
    )


def test_empty_corpus(spark, empty_corpus):
    assert rows(queries.token_length_histogram(spark, empty_corpus)) == []
