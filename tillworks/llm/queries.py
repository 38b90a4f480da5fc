"""Each corpus operator as a job over a folder with ``documents.parquet`` or ``embeddings.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import bpe
from tillworks.llm.chunk_dedup import remove_duplicate_chunks
from tillworks.llm.documents import read_table
from tillworks.llm.exact_dedup import find_exact_duplicates
from tillworks.llm.jaccard_join import find_near_duplicates
from tillworks.llm.language import fit_language_model, identify_languages
from tillworks.llm.mixing import MixtureConfig, sample_mixture, plan_mixture
from tillworks.llm.neighbours import build_index, search_index
from tillworks.llm.repeat_dedup import MIN_LENGTH, remove_duplicate_substrings
from tillworks.llm.token_files import read_token_files, write_token_files
from tillworks.llm.token_lengths import compute_length_histogram
from tillworks.llm.tokenizing import count_tokens
from tillworks.sources.scratch import ScratchDir, stage

# Target 80% of the corpus size, downweighting web crawl and English relative to their natural proportions.
TRAINING_RECIPE = MixtureConfig(
    domains={f"src{i}": "reference" for i in range(10, 16)}
    | {f"src{i}": "books" for i in range(16, 20)},
    default_domain="web",
    domain_weights={"web": 50, "reference": 25, "books": 25},
    lang_weights={"en": 9, "de": 4, "fr": 4, "es": 4},
    corpus_share=0.8,
    max_epochs=2,
    seed=1,
)


def packed_token_files(spark: SparkSession, source: str) -> DataFrame:
    """Write all token ids as Arrow files, and read back each document's location and checksum.

    The files go to the shared scratch directory; use ``token_files.write_token_files`` for persistent output.
    """
    output_dir = ScratchDir(spark).new_location()
    write_token_files(read_table(spark, source), output_dir)
    return read_token_files(spark, output_dir, with_ids=False)


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Sample documents with the training recipe, returning each sample and the tokens it adds to its leaf's budget."""
    token_counts = stage(
        count_tokens(read_table(spark, source)).select(
            "doc_id", "lang", "source", "n_tokens"
        )
    )
    sampled = sample_mixture(
        token_counts, plan_mixture(token_counts, TRAINING_RECIPE), TRAINING_RECIPE
    )
    tokens_taken = F.least("document.n_tokens", "token_limit").alias("tokens_taken")
    return sampled.select("document.*", "domain", "epoch", "place", tokens_taken)


def repeated_string_removal(
    spark: SparkSession, source: str, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove long substrings that occur in an earlier document, and return per-document removal statistics."""
    return _summarize_removals(
        remove_duplicate_substrings(read_table(spark, source), min_length)
    )


def nearest_embeddings(
    spark: SparkSession, source: str, query_step: int = 100, k: int = 10
) -> DataFrame:
    """Find the nearest neighbours of each row whose id is divisible by ``query_step``, excluding self-matches."""
    embeddings = read_table(spark, source, "embeddings")
    return search_index(
        stage(build_index(embeddings)),
        embeddings.where(F.col("vec_id") % query_step == 0),
        k,
    )


def repeated_chunk_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove content-defined chunks that occur in an earlier document, and return per-document removal statistics."""
    return _summarize_removals(remove_duplicate_chunks(read_table(spark, source)))


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% split marked ``held_out``."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, source).select(
        "doc_id", "text", "lang", held_out.eqNullSafe(True).alias("held_out")
    )
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_length_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Count documents by length in tokens, with the quantile and the truncated total at each length."""
    return compute_length_histogram(read_table(spark, source))


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, source)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_duplicate_groups(
    spark: SparkSession, source: str, shingle_words: int = 3, min_percent: int = 90
) -> DataFrame:
    """Return each document's near-duplicate group and its number of similarity links."""
    return find_near_duplicates(read_table(spark, source), shingle_words, min_percent)


def bpe_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    return bpe.round_trip(read_table(spark, source)).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _summarize_removals(deduplicated: DataFrame) -> DataFrame:
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
