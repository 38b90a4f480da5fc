"""Exact histogram of document lengths in tokens, and statistics derived from its suffix sums.

A corpus of T tokens has fewer than sqrt(2 T) + 1 distinct lengths, so the histogram is cheap to store.
Statistics for any context limit can then be computed without rescanning the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.tokenizing import count_tokens
from tillworks.operators.ordered import add_running_aggregates
from tillworks.sources.scratch import stage


def compute_length_histogram(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with its document count ``n_docs``.

    ``docs_at_least`` and ``tokens_at_least`` sum over documents of this length or longer; ``total_docs`` and
    ``total_tokens`` are corpus totals. ``quantile`` is the fraction of documents of this length or shorter, and
    ``truncated_tokens`` is the number of tokens remaining if every document is truncated to this length.

    Every row is counted, including duplicates, and only ``text`` is read. A null text has length 0.
    Empty input produces an empty histogram.
    """
    length = F.col("n_tokens")
    n_docs = F.col("n_docs")
    lengths = count_tokens(docs.select("text"), tokenizer_file)
    cumulative_counts = add_running_aggregates(
        stage(lengths.groupBy(length).agg(F.count("*").alias("n_docs"))),
        [],
        [length.desc()],
        sums={"longer_docs": n_docs, "longer_tokens": n_docs * length},
        totals={"total_docs": n_docs, "total_tokens": n_docs * length},
        block=-F.floor(F.sqrt(length)),
    )
    longer_docs = F.col("longer_docs")
    longer_tokens = F.col("longer_tokens")
    total_docs = F.col("total_docs")
    return cumulative_counts.select(
        length,
        n_docs,
        (longer_docs + n_docs).alias("docs_at_least"),
        (longer_tokens + n_docs * length).alias("tokens_at_least"),
        total_docs,
        "total_tokens",
        ((total_docs - longer_docs) / total_docs).alias("quantile"),
        (F.col("total_tokens") - longer_tokens + longer_docs * length).alias(
            "truncated_tokens"
        ),
    )


def compute_truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` for truncation at each ``context_limit``."""
    limit = F.col("context_limit")
    n_long_docs, long_doc_tokens = (
        F.coalesce(
            F.max(F.when(F.col("n_tokens") > limit, F.col(suffix_sum))), F.lit(0)
        )
        for suffix_sum in ("docs_at_least", "tokens_at_least")
    )
    tokens_lost = long_doc_tokens - n_long_docs * limit
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy(limit)
        .agg(
            n_long_docs.alias("docs_cut"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return, for each probability ``share``, the smallest ``n_tokens`` covering at least that fraction of documents."""
    decimal_probabilities = F.lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(13,12)>"
    )
    docs_at_most = F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")
    return (
        histogram.withColumn("share", F.explode(decimal_probabilities))
        .where(docs_at_most >= F.col("share") * F.col("total_docs"))
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
