import pytest

from tests.llm.corpus import (
    generate_edge_case_documents,
    create_docs_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def documents() -> list[dict]:
    return generate_edge_case_documents()


@pytest.fixture(scope="session")
def corpus(spark, documents, tmp_path_factory) -> str:
    """Write the edge-case documents, with extra columns to expose name conflicts, and return the directory."""
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    with_conflicting_columns(create_docs_df(spark, documents)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return corpus_dir


@pytest.fixture
def docs(spark, corpus):
    return spark.read.parquet(f"{corpus}/documents.parquet")


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("empty_corpus"))
    create_docs_df(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame([], "vec_id bigint, embedding array<float>").write.parquet(
        f"{corpus_dir}/embeddings.parquet"
    )
    return corpus_dir
