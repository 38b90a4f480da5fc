from collections import Counter
from dataclasses import replace
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import library_ids
from tests.support import create_df, group_records, rows, total
from tillworks.llm import queries
from tillworks.llm.mixing import MixtureConfig, sample_mixture, plan_mixture

RECIPE = MixtureConfig(
    domains={"novels": "books", "poems": "books"},
    default_domain="web",
    domain_weights={"web": 3, "books": 1},
    lang_weights={"en": 2, "books/en": 1},
    source_weights={"spam": 0},
)

# Document count per (lang, source) leaf. Each document has ten tokens.
LEAVES = {
    ("en", "crawl"): 100,
    ("en", "forum"): 5,
    ("en", "spam"): 50,
    ("fr", "crawl"): 30,
    ("en", "novels"): 40,
    (None, "poems"): 2,
}


def create_token_counts_df(spark, values: list[tuple]):
    return create_df(
        spark,
        values,
        doc_id="bigint",
        lang="string",
        source="string",
        n_tokens="bigint",
    ).coalesce(2)


@pytest.mark.parametrize(
    ("total_tokens", "max_epochs", "budgets"),
    [
        pytest.param(
            80, 1, [20, 20, 0, 20, 10, 10], id="weights multiply down the tree"
        ),
        pytest.param(
            800, 1, [350, 50, 0, 200, 180, 20], id="siblings make up a shortage"
        ),
        pytest.param(
            1600,
            1,
            [850, 50, 0, 300, 380, 20],
            id="a short language leaves the rest to its domain",
        ),
        pytest.param(
            1760,
            1,
            [990, 50, 0, 300, 400, 20],
            id="a short domain leaves the rest to the root",
        ),
        pytest.param(
            9000,
            2,
            [2000, 100, 0, 600, 800, 40],
            id="a short corpus gives all its epochs",
        ),
    ],
)
def test_token_budget_allocation(spark, total_tokens, max_epochs, budgets):
    leaves = [leaf for leaf, count in LEAVES.items() for _ in range(count)]
    docs = create_token_counts_df(
        spark, [(doc_id, *leaf, 10) for doc_id, leaf in enumerate(leaves)]
    )
    plan = rows(
        plan_mixture(
            docs, replace(RECIPE, total_tokens=total_tokens, max_epochs=max_epochs)
        )
    )
    assert {
        (row["leaf"]["lang"], row["leaf"]["source"]): row["budget"] for row in plan
    } == dict(zip(LEAVES, budgets))


def test_samples_leaf_in_seeded_epoch_order_up_to_token_budget(spark, large_scale):
    docs = create_token_counts_df(
        spark, [(doc_id, "en", "crawl", doc_id % 23) for doc_id in range(300)]
    )
    config = MixtureConfig(total_tokens=7777, max_epochs=3, seed=9)
    sampled = rows(sample_mixture(docs, plan_mixture(docs, config), config))

    epochs_df = docs.withColumn(
        "epoch", F.explode(F.lit([0, 1, 2]).cast("array<bigint>"))
    )
    expected, remaining = [], 7777
    for row in rows(
        epochs_df.orderBy("epoch", F.xxhash64(F.lit(9), "epoch", "doc_id"))
    ):
        if remaining > 0:
            expected.append(
                (
                    row["epoch"],
                    row["doc_id"],
                    remaining if remaining <= row["n_tokens"] else None,
                )
            )
        remaining -= row["n_tokens"]
    actual = sorted(sampled, key=itemgetter("epoch", "place"))
    assert [
        (row["epoch"], row["document"]["doc_id"], row["token_limit"]) for row in actual
    ] == expected
    assert [doc_id for _, doc_id, _ in expected[:20]] != [
        doc_id for _, doc_id, _ in expected[300:320]
    ]


def test_training_mixture_matches_token_budget_exactly(spark, corpus, documents):
    sampled = rows(queries.source_mixture(spark, corpus))
    token_counts = {row["doc_id"]: len(library_ids(row["text"])) for row in documents}
    assert total(sampled, "tokens_taken") == round(0.8 * sum(token_counts.values()))
    assert all(row["n_tokens"] == token_counts[row["doc_id"]] for row in sampled)
    assert max(Counter(row["doc_id"] for row in sampled).values()) == 2
    for leaf_rows in group_records(sampled, itemgetter("lang", "source")).values():
        assert sum(row["tokens_taken"] < row["n_tokens"] for row in leaf_rows) <= 1


def test_null_keys_form_a_leaf_and_duplicates_are_sampled_together(spark):
    docs = create_token_counts_df(
        spark,
        [
            (None, None, None, 4),
            (None, None, None, 4),
            (1, "en", "a", 9),
            (2, "en", "b", None),
        ],
    )
    config = MixtureConfig(total_tokens=4)
    sampled = rows(sample_mixture(docs, plan_mixture(docs, config), config))
    assert Counter(
        (row["document"]["doc_id"], row["token_limit"]) for row in sampled
    ) == {(None, 2): 2, (1, 2): 1}


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(lang_weights={"en": -1})


def test_empty_corpus(spark, empty_corpus):
    assert rows(queries.source_mixture(spark, empty_corpus)) == []
