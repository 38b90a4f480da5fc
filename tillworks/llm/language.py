"""Language identification: multinomial naive Bayes over hashed character n-grams.

Letters are lowercased and all other characters become blanks, so digits and markup carry no signal. The model
only predicts languages it was trained on; it cannot detect that a text is in an unknown language.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    flatten_bytes,
    hashed,
    iter_batch_slices,
    to_struct_array,
)
from tillworks.llm.documents import map_texts, prepare_workers, sanitize_text

UNDETERMINED = "und"
MIN_SCORE = 0.65

LONGEST_NGRAM = 4
BUCKET_BITS = 17

# At 4 bytes per bucket per language, the broadcast matrix stays within 128 MiB.
MAX_LANGUAGES = 256

_BUCKETS = 1 << BUCKET_BITS
_GAP = " " * (LONGEST_NGRAM - 1)
_ORDER_MULTIPLIERS = hashed(np.arange(LONGEST_NGRAM)) | 1
_CELLS_AT_ONCE = 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model. ``log_likelihoods`` has a row per bucket and a column per entry of sorted ``languages``."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        letters, bounds = _normalize_characters(texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            # All n-gram orders cover the same characters, so average their log-likelihoods.
            logits = (
                self.log_priors + self._log_likelihood(letters, bounds) / LONGEST_NGRAM
            )
            best_posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            has_letter = np.maximum.reduceat(letters, bounds[:-1]) > 0
            labels = np.where(
                has_letter,
                np.array(self.languages, object)[logits.argmax(axis=1)],
                labels,
            )
            scores = np.where(has_letter, best_posterior, scores)
        return to_struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)

    def _log_likelihood(self, letters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Multiply the sparse text-by-bucket count matrix by the model matrix, one chunk of positions at a time."""
        totals = np.zeros((len(bounds) - 1, len(self.languages)))
        for start, buckets_by_order in _iter_ngram_buckets(
            letters, _CELLS_AT_ONCE // len(self.languages)
        ):
            by_position = sum(
                self.log_likelihoods.take(buckets, axis=0)
                for buckets in buckets_by_order
            )
            first = np.searchsorted(bounds, start, "right") - 1
            last = np.searchsorted(bounds, start + len(by_position))
            text_starts = np.maximum(bounds[first:last] - start, 0)
            totals[first:last] += np.add.reduceat(
                by_position.astype(np.float64), text_starts
            )
        return totals


def fit_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train a model on the full ``text`` of every document with a non-null ``lang``.

    N-grams are pre-aggregated in each task, so only counts are shuffled, however skewed the languages are.
    Duplicate rows are each counted. If no document is labelled, the model has no languages.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, n bigint"
    )
    ngram_counts = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )

    counts = np.zeros((_BUCKETS, len(doc_counts)))
    lang_indices = pc.index_in(
        ngram_counts["lang"], pa.array(doc_counts.keys(), pa.string())
    )
    counts[ngram_counts["bucket"].to_numpy(), lang_indices.to_numpy()] = ngram_counts[
        "n"
    ].to_numpy()
    # Skip buckets unseen in training, which would only favor the language with the least text.
    seen = counts.any(axis=1)
    smoothed = counts[seen] + smoothing
    log_likelihoods = np.zeros(counts.shape, np.float32)
    log_likelihoods[seen] = np.log(smoothed / smoothed.sum(axis=0))
    class_sizes = np.fromiter(doc_counts.values(), float)
    return LanguageModel(
        tuple(doc_counts), np.log(class_sizes / class_sizes.sum()), log_likelihoods
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, replacing any existing columns with those names.

    Each row is classified independently on its full text. A text that is null or has no letters gets ``und`` with
    score 0, as does every text if the model has no languages. Ties go to the language that sorts first.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    pred = map_texts(
        docs.sparkSession,
        lambda texts: model_bc.value.classify(texts),
        "lang_pred string, score double",
    )
    return docs.withColumn("score", pred).withColumns(
        {"lang_pred": F.col("score.lang_pred"), "score": F.col("score.score")}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``min_score``, and set ``lang`` to the prediction.

    If the model has no languages, only texts without letters are dropped and the rest are returned unchanged.
    """
    if not model.languages:
        return docs.where(sanitize_text().rlike(r"\p{L}"))
    scored = identify_languages(
        docs.select("text", F.struct("*").alias("document")), model
    )
    accepted = scored.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    relabelled = F.col("document").withField("lang", F.col("lang_pred"))
    return accepted.select(relabelled.alias("document")).select("document.*")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in iter_batch_slices(flatten_bytes(texts)[1], 1 << 20):
                for _, buckets in _iter_ngram_buckets(
                    _normalize_characters(texts[row_slice])[0], _CELLS_AT_ONCE
                ):
                    counts_by_lang[language.as_py()] += np.bincount(
                        np.concatenate(buckets), minlength=_BUCKETS
                    )
    for language, counts in counts_by_lang.items():
        nonzero = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "n": counts[nonzero],
            }
        )


def _normalize_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-folded code points of all texts and their offsets, padded so no n-gram spans two texts."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        _GAP.join(["", *strings, ""]).encode("utf-32-le"), "<u4"
    )
    return _build_case_folding_table().take(code_points), lengths_to_offsets(
        [len(_GAP) + len(text) for text in strings]
    )


def _iter_ngram_buckets(
    letters: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each chunk's start offset and, for each n-gram order, the hash bucket at every position.

    All-blank n-grams hash to bucket 0, which is never counted.
    """
    for start in range(0, len(letters) - len(_GAP), chunk_size):
        window = letters[start : start + chunk_size + len(_GAP)].astype(np.uint64)
        hashes = np.zeros(len(window) - len(_GAP), np.uint64)
        buckets_by_order = []
        for offset, multiplier in enumerate(_ORDER_MULTIPLIERS):
            hashes = hashes * GOLDEN_RATIO_64 + window[offset : offset + len(hashes)]
            buckets_by_order.append(
                (hashes * multiplier >> (64 - BUCKET_BITS)).view(np.int64)
            )
        yield start, buckets_by_order


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0 (blank)."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters),
        np.uint32,
        sys.maxunicode + 1,
    )
