"""Substring deduplication by content-defined chunking with a gear rolling hash.

The gear hash shifts left and adds a table entry for each byte, so it depends only on the last 32 bytes. A text is
split where the hash is a local minimum within ``min_size`` bytes on either side (Bjørner, Blass and Gurevich,
JCSS 2010). Unlike a bit mask with a minimum chunk size, this rule never depends on the previous cut point. An
insertion therefore moves only nearby cut points, and a copied passage is chunked identically almost from its start.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import arrays
from tillworks.llm.documents import (
    map_texts,
    precedence,
    prepare_workers,
    sanitize_text,
)
from tillworks.operators.joins import lookup_join
from tillworks.sources.scratch import ScratchDir, stage

MIN_SPAN = 50

_GEAR = arrays.hashed(np.arange(256)).astype(np.uint32)
_GEAR_BYTES = 32
_NO_CUT = np.iinfo(np.uint32).max
_DIGEST_BYTES = 16
_BATCH_BYTES = 1 << 18
_CHUNKS = "digest binary, precedence bigint, row bigint"


@dataclass(frozen=True)
class Chunker:
    """Splits texts at character boundaries into chunks of about twice ``min_size`` bytes.

    A chunk is shorter than ``min_size`` only if the whole text is. Regions with no content-defined cut point
    are split every ``forced_size`` bytes.
    """

    min_size: int = 32
    forced_size: int = 256

    def __post_init__(self):
        if not _GEAR_BYTES <= self.min_size <= self.forced_size // 2:
            raise ValueError(
                f"min_size must lie between {_GEAR_BYTES} and half of forced_size"
            )

    def chunks(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, list[bytes]]:
        """Return the chunk offsets and chunk digests for a buffer of concatenated texts."""
        cut_points = np.union1d(bounds, self._natural_cuts(data, bounds))
        cut_points = np.sort(
            np.concatenate([cut_points, self._forced_cuts(data, cut_points)])
        )
        content = data.tobytes()
        chunks = (content[start:end] for start, end in pairwise(cut_points.tolist()))
        return cut_points, [
            blake2b(chunk, digest_size=_DIGEST_BYTES).digest() for chunk in chunks
        ]

    def _natural_cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        radius = self.min_size - 1
        # Hash the bytes before each offset, masking offsets inside a character or near a text boundary.
        padded = np.pad(
            compute_gear_hashes(data), (radius + 1, radius), constant_values=_NO_CUT
        )
        hashes = padded[radius:-radius]
        hashes[:-1][_is_continuation_byte(data)] = _NO_CUT
        padded[bounds[:, None] + np.arange(2 * radius + 1)] = _NO_CUT
        minima = np.flatnonzero(
            (hashes == arrays.sliding_min(padded, 2 * radius + 1)) & (hashes != _NO_CUT)
        )
        # A short repeating pattern produces tied minima. Keep those at least min_size past the previous cut point.
        keep = np.diff(minima, prepend=0) > radius
        next_allowed = np.searchsorted(minima, minima + self.min_size)
        for idx in np.flatnonzero(keep[:-1] & ~keep[1:]):
            while (idx := next_allowed[idx]) < len(minima) and not keep[idx]:
                keep[idx] = True
        return minima[keep]

    def _forced_cuts(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        counts = np.maximum(np.diff(cuts) - self.min_size, 0) // self.forced_size
        forced = (
            np.repeat(cuts[:-1], counts)
            + arrays.concat_ranges(np.ones_like(counts), counts) * self.forced_size
        )
        while (is_mid_character := _is_continuation_byte(data[forced])).any():
            forced -= is_mid_character
        return forced


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte, vectorized by doubling the window size."""
    hashes, window_size = _GEAR.take(data), 1
    while window_size < _GEAR_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def remove_duplicate_chunks(
    docs: DataFrame, chunker: Chunker = Chunker(), min_span: int = MIN_SPAN
) -> DataFrame:
    """Remove the chunks whose digests also occur in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (the UTF-8 size of its text), the maximal removed
    ``spans`` (byte offsets, end exclusive) and the ``kept`` text. Chunks repeated only within one document are
    kept. So are runs of duplicate chunks under ``min_span`` bytes in a longer text, as those are just common phrases.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other, and rows with a
    null id count as one document that sorts last. Other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    row_hash = F.xxhash64("doc_id", "text").alias("row")
    texts = docs.select(
        "doc_id",
        precedence().alias("precedence"),
        row_hash,
        sanitize_text().alias("text"),
    )
    with_duplicates = texts.join(
        _find_duplicate_chunks(texts, chunker), ["precedence", "row"], "left"
    )
    result = map_texts(
        spark,
        lambda batch, digests: _without(batch, digests, chunker, min_span),
        "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept string",
        F.coalesce("digests", F.array()),
        batch_bytes=_BATCH_BYTES,
    )
    return with_duplicates.select("doc_id", result.alias("cut")).select(
        "doc_id", "cut.*"
    )


def _find_duplicate_chunks(texts: DataFrame, chunker: Chunker) -> DataFrame:
    """Return the ``digests`` to remove from each ``row``, bounded by its own chunk count even if ids repeat."""
    with ScratchDir(texts.sparkSession) as scratch:
        chunks = scratch.stage(
            texts.mapInArrow(
                lambda batches: _compute_chunk_digests(batches, chunker), _CHUNKS
            )
        )
        id_ranges = chunks.groupBy("digest").agg(
            F.min("precedence").alias("first"), F.max("precedence").alias("last")
        )
        shared_digests = scratch.stage(
            id_ranges.where(F.col("first") < F.col("last")).drop("last")
        )
        occurrences = lookup_join(
            chunks, shared_digests, "digest", spread_by="row", how="inner"
        )
        duplicates = occurrences.where(F.col("first") < F.col("precedence"))
        return stage(
            duplicates.groupBy("precedence", "row").agg(
                F.collect_set("digest").alias("digests")
            )
        )


def _compute_chunk_digests(
    batches: Iterator[pa.RecordBatch], chunker: Chunker
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.iter_batch_slices(
            arrays.flatten_bytes(batch["text"])[1], _BATCH_BYTES
        ):
            data, bounds = arrays.flatten_bytes(batch["text"][row_slice])
            cut_points, digests = chunker.chunks(data, bounds)
            counts = np.diff(np.searchsorted(cut_points, bounds))
            row_keys = {
                name: np.repeat(batch[name][row_slice].to_numpy(), counts)
                for name in ("precedence", "row")
            }
            yield pa.record_batch({"digest": pa.array(digests, pa.binary())} | row_keys)


def _without(
    texts: pa.Array, duplicate_digests: pa.Array, chunker: Chunker, min_span: int
) -> pa.StructArray:
    """Re-chunk each text and remove the chunks listed in its ``duplicate_digests``."""
    data, bounds = arrays.flatten_bytes(texts)
    cuts, digests = chunker.chunks(data, bounds)
    offsets = np.searchsorted(cuts, bounds)
    is_dup = np.zeros(len(digests), bool)
    for (start, end), to_drop in zip(
        pairwise(offsets.tolist()), map(set, duplicate_digests.to_pylist()), strict=True
    ):
        if to_drop:
            is_dup[start:end] = [digest in to_drop for digest in digests[start:end]]
    text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    runs = arrays.find_run_offsets(is_dup, text_idx)
    removed = is_dup[runs[:-1]] & (
        np.diff(cuts[runs])
        >= np.minimum(np.diff(bounds)[text_idx[runs[:-1]]], min_span)
    )
    spans, kept = arrays.remove_byte_ranges(
        data, bounds, cuts[runs[:-1][removed]], cuts[runs[1:][removed]]
    )
    return arrays.to_struct_array(
        n_bytes=np.diff(bounds), spans=spans, kept=kept.cast(pa.string())
    )


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80
