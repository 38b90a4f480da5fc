import random
from zlib import crc32

import pyarrow as pa
import pytest

from tests.llm.corpus import SYLLABLES, create_docs_df, document, generate_text
from tests.support import get_physical_plan, rows, read_parquet_rows
from tillworks.llm import language, queries
from tillworks.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)


@pytest.fixture(scope="module")
def model(spark, documents):
    return fit_language_model(create_docs_df(spark, documents))


def test_held_out_accuracy_on_sample(spark, sample):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(sample, "documents")
    }
    predictions = rows(queries.language_predictions(spark, sample))
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    labelled = [
        document(
            n, "some text", "hidden" if crc32(str(n).encode()) % 4 == 2 else "shown"
        )
        for n in range(40)
    ]
    create_docs_df(spark, labelled).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row["lang_pred"]
        for row in rows(queries.language_predictions(spark, str(tmp_path)))
    } == {"shown"}


def test_only_texts_without_letters_are_undetermined(docs, documents, model):
    predictions = rows(identify_languages(docs, model))
    assert len(predictions) == len(documents)
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
        assert 0.25 <= row["score"] <= 1 if has_letter else row["score"] == 0
        assert row["odd.name"] == "extra"


def test_classification_uses_full_text(model):
    rng = random.Random(1)
    text = f"{generate_text(rng, 20_000, 'de')} {generate_text(rng, 60_000, 'el')}"
    assert model.classify(pa.array([text]))[0]["lang_pred"].as_py() == "el"


def test_scores_are_independent_of_batching_and_chunk_size(model, monkeypatch):
    texts = ["e", "", "ge on", "n", "ai er"]
    batch_scores = model.classify(pa.array(texts)).field("score").to_pylist()
    monkeypatch.setattr(language, "_CELLS_AT_ONCE", 3 * len(model.languages))
    assert model.classify(pa.array(texts)).field("score").to_pylist() == pytest.approx(
        batch_scores
    )
    assert [
        model.classify(pa.array([text]))[0]["score"].as_py() for text in texts
    ] == pytest.approx(batch_scores)


def test_tie_predicts_first_language_and_is_filtered_out(spark):
    docs = create_docs_df(
        spark, [document(None, "same", "b"), document(None, "same", "a")]
    )
    model = fit_language_model(docs)
    assert [
        (row["lang_pred"], row["score"])
        for row in rows(identify_languages(docs, model))
    ] == [("a", 0.5)] * 2
    assert rows(filter_by_language_score(docs, model)) == []


def test_filter_relabels_in_one_pass_without_shuffle(spark, model):
    text = generate_text(random.Random(2), 30, "fr")
    filtered_df = filter_by_language_score(
        create_docs_df(
            spark, [document(1, text, None), document(2, "12 34"), document(3, None)]
        ),
        model,
    )
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert rows(filtered_df) == [document(1, text, "fr")]


@pytest.mark.parametrize("labelled", [[], [document(1, "text", None)]])
def test_model_without_labels_predicts_undetermined(spark, labelled):
    model = fit_language_model(create_docs_df(spark, labelled))
    assert model.classify(pa.array(["text"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]
    assert (
        rows(
            filter_by_language_score(
                create_docs_df(spark, [*labelled, document(2, "404", None)]), model
            )
        )
        == labelled
    )


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            create_docs_df(spark, [document(1, "text", lang) for lang in "abc"])
        )


def test_empty_corpus(spark, empty_corpus):
    assert rows(queries.language_predictions(spark, empty_corpus)) == []
