import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_docs_df,
    document,
    apply_random_edits,
    library_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, total
from tillworks.sources.scratch import stage

CLEAN_DOC_IDS = range(60)


@pytest.fixture(scope="module")
def results(spark) -> dict[str, list[dict]]:
    rng = random.Random(9)
    leaves = [
        (lang, source)
        for lang in ("en", "en", "fr", "de")
        for source in ("src0", "src0", "src0", "src16", None)
    ]
    clean_docs = [
        document(n, generate_text(rng, 150, leaves[n % 20][0]), *leaves[n % 20])
        for n in CLEAN_DOC_IDS
    ]
    dirty_docs = [
        document(100, None, None, None),
        document(101, "404 -- 404"),
        document(102, clean_docs[0]["text"].replace(" ", "\t ")),
        clean_docs[1],
        document(103, apply_random_edits(rng, clean_docs[2]["text"], 1), None),
        document(None, generate_text(rng, 3000)),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, clean_docs + dirty_docs))
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(stage_fn(spark, docs, "unused"))
        stage_outputs[name] = rows(docs)
    return stage_outputs


@pytest.mark.parametrize(
    ("name", "others"),
    [
        ("language_id", [102, 1, 103, None]),
        ("exact_dedup", [103, None]),
        ("jaccard_join", [None]),
    ],
)
def test_each_filter_drops_targeted_rows_and_keeps_clean_documents(
    results, name, others
):
    assert Counter(row["doc_id"] for row in results[name]) == Counter(
        [*CLEAN_DOC_IDS, *others]
    )


def test_mixing_upsamples_scarce_domain_and_downsamples_others(results):
    sample_counts = Counter(row["doc_id"] for row in results["source_mixing"])
    assert {sample_counts[doc_id] for doc_id in CLEAN_DOC_IDS} == {0, 1, 2}
    assert all(
        row["score"] == row["epoch"] == row["odd.name"] == "extra"
        for row in results["source_mixing"]
    )


def test_every_sampled_row_is_tokenized(results):
    expected = Counter(
        (row["doc_id"], *library_ids(row["text"])) for row in results["source_mixing"]
    )
    assert (
        Counter(
            (row["doc_id"], *np.frombuffer(row["packed_ids"], "<u4"))
            for row in results["bpe"]
        )
        == expected
    )


def test_pipeline_runs_on_edge_case_documents(spark, corpus):
    assert total(rows(corpus_pipeline.run_pipeline(spark, corpus)), "n_tokens") > 0


def test_empty_input(spark, empty_corpus):
    assert rows(corpus_pipeline.run_pipeline(spark, empty_corpus)) == []
