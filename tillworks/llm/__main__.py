"""Command-line entry point for the corpus jobs: ``python -m tillworks.llm JOB SOURCE [options]``."""

from pyspark.sql import DataFrame, SparkSession

from tillworks import cli
from tillworks.llm import queries
from tillworks.llm.documents import read_table
from tillworks.llm.token_files import Layout, write_token_files


def export_token_files(
    spark: SparkSession,
    source: str,
    folder: str,
    *,
    tokenizer_file: str = "",
    sequence_length: int = Layout.sequence_length,
    end_id: int = Layout.end_id,
) -> DataFrame:
    """Write the documents' token IDs as Arrow files to a new directory and return a listing of the shards."""
    return write_token_files(
        read_table(spark, source),
        folder,
        tokenizer_file or None,
        Layout(sequence_length, end_id),
    )


JOBS = {
    job.__name__: job
    for job in (
        queries.language_predictions,
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
        queries.repeated_string_removal,
        queries.repeated_chunk_removal,
        queries.source_mixture,
        queries.token_length_histogram,
        queries.bpe_round_trip,
        queries.packed_token_files,
        export_token_files,
        queries.nearest_embeddings,
    )
}

if __name__ == "__main__":
    cli.main(jobs=JOBS)
