"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage consumes the full output of the previous one. Its result is written as Parquet to the shared directory and
read back, so losing an executor never requires recomputing more than the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import bpe
from tillworks.llm.documents import read_table
from tillworks.llm.exact_dedup import drop_exact_duplicates
from tillworks.llm.jaccard_join import drop_near_duplicates
from tillworks.llm.language import fit_language_model, filter_by_language_score
from tillworks.llm.mixing import sample_mixture, plan_mixture
from tillworks.llm.queries import TRAINING_RECIPE
from tillworks.llm.tokenizing import count_tokens
from tillworks.sources.scratch import ScratchDir, stage


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the documents' labels and set ``lang`` to the predicted language.

    Drops documents whose text is null or has no letters, or for which no language reaches a probability of 0.65. If no
    document is labelled, there is nothing to train on and every document containing a letter is kept.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the lowest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each connected component of near duplicates (Jaccard >= 0.8 on five-word shingles).

    Rows with no words or a null id belong to no component and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to the training recipe's token budgets; a document sampled in two epochs appears twice.

    A null language or source forms its own leaf in the mixture. Leaves with no tokens are excluded.
    """
    plan = plan_mixture(count_tokens(docs), TRAINING_RECIPE)
    return sample_mixture(docs, plan, TRAINING_RECIPE).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids packed as little-endian uint32, along with the SHA-256 of the decoded text.

    Null text produces no tokens.
    """
    decoded_sha256 = F.sha2("decoded", 256).alias("decoded_sha256")
    return bpe.round_trip(docs).select(
        "doc_id", "lang", "source", "n_tokens", "packed_ids", decoded_sha256
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", deduplicate_exactly),
    ("jaccard_join", deduplicate_nearly),
    ("source_mixing", mix_sources),
    ("bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage_fn) = STAGES
    with ScratchDir(spark) as scratch:
        for _, stage_fn in intermediate_stages:
            docs = scratch.stage(stage_fn(spark, docs, sf_dir))
        return stage(final_stage_fn(spark, docs, sf_dir))
