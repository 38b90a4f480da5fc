"""Find duplicate fingerprints in a corpus that has one fingerprint for every few bytes of text.

Documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its fingerprint counts,
which are packed into arrays, shuffled to buckets and summed. Only duplicates are shuffled back. Even a hot
fingerprint produces at most one entry per block, and no task processes more than a block or bucket at a time.

Texts are shuffled only once: all passes over the blocks reuse the same exchange if they belong to one query.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    flatten_lists,
    to_list_array,
    release_memory,
    find_run_offsets,
)
from tillworks.llm.documents import ship_package, sanitize_text
from tillworks.operators.frames import repartition_by_keys
from tillworks.session import get_shuffle_partitions

BLOCK_BYTES = 4 << 20

_BUCKET_ENTRIES = 1 << 20
_ROW_BYTES = 64
_ENTRY_SCHEMA = (
    "block int, bucket int, keys array<int>, counts array<int>, tags array<bigint>"
)
_MAX_COUNT = np.iinfo(np.int32).max

# Maps a block's documents to a 64-bit fingerprint and an optional tag for each occurrence.
type Fingerprinter = Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]]


class DuplicateFingerprints:
    """Lookup table of corpus-wide counts and minimum tags for a block's duplicate fingerprints.

    Fingerprints are compared only by bucket and a 32-bit key, so about one in 4,000 collides with another.
    Collisions can overcount but never undercount. All blocks get the same result for a given fingerprint.
    """

    def __init__(self, duplicates: pa.Table, n_buckets: int):
        slots, counts, tags, _ = _unpack_entries(duplicates)
        order = np.argsort(slots)
        self._buckets = n_buckets
        self._slots = np.append(slots[order], np.iinfo(np.int64).max)
        self._counts = np.append(counts[order], 1)
        self._tags = (
            np.zeros(len(self._slots), np.int64)
            if tags is None
            else np.append(tags[order], 0)
        )

    def look_up(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each fingerprint's corpus-wide count and, for duplicates, its minimum tag."""
        slots = _slots(fingerprints, self._buckets)
        indices = np.searchsorted(self._slots, slots)
        indices[self._slots[indices] != slots] = -1
        return self._counts[indices], self._tags[indices]


@dataclass(frozen=True)
class CorpusBlocks:
    """A partitioned corpus of ``block``, ``doc_id`` and ``text``. Every pass reads a block in the same row order."""

    rows: DataFrame
    count: int
    n_bytes: int

    @classmethod
    def deal(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Self:
        ship_package(docs.sparkSession)
        texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        )
        n_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 1
        # Beyond a few terabytes, block size and entries per hot fingerprint grow with the square root of corpus size.
        block_bytes = max(block_bytes, 2 * math.isqrt(n_bytes))
        n_blocks = max(
            math.ceil(n_bytes / block_bytes), get_shuffle_partitions(docs.sparkSession)
        )
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
        return cls(
            repartition_by_keys(texts.withColumn("block", block_id), "block"),
            n_blocks,
            n_bytes,
        )

    def with_repeats(
        self,
        fingerprinter: Fingerprinter,
        bytes_per_fingerprint: float,
        func: Callable[[pa.Table, DuplicateFingerprints], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count fingerprints across all blocks, then apply ``func`` to each block and its duplicate fingerprints."""
        n_buckets = math.ceil(self.n_bytes / bytes_per_fingerprint / _BUCKET_ENTRIES)
        n_buckets = max(n_buckets, get_shuffle_partitions(self.rows.sparkSession))
        entries = self.rows.groupBy("block").applyInArrow(
            lambda docs: _count_block_fingerprints(
                docs["block"][0].as_py(),
                *fingerprinter(_sort_documents(docs)),
                n_buckets,
            ),
            _ENTRY_SCHEMA,
        )
        duplicates_df = entries.groupBy("bucket").applyInArrow(
            _aggregate_bucket_duplicates, _ENTRY_SCHEMA
        )
        return self.with_rows(
            duplicates_df,
            lambda docs, duplicates: func(
                docs, DuplicateFingerprints(duplicates, n_buckets)
            ),
            schema,
        )

    def with_rows(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``other_df`` by block and apply ``func`` to each pair of groups."""
        cogrouped = self.rows.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda docs, other_rows: func(_sort_documents(docs), other_rows), schema
        )


def _sort_documents(docs: pa.Table) -> pa.Table:
    release_memory()
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _slots(fingerprints: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each fingerprint's bucket into the high 32 bits and its key within the bucket into the low 32 bits."""
    return (
        (fingerprints >> 32) * n_buckets >> 32 << 32 | fingerprints & 0xFFFFFFFF
    ).view(np.int64)


def _count_block_fingerprints(
    block_id: int, fingerprints: np.ndarray, tags: np.ndarray | None, n_buckets: int
) -> pa.Table:
    """Return a block's distinct fingerprints with their counts and minimum tags."""
    slots = _slots(fingerprints, n_buckets)
    if tags is None:
        slots.sort()
        offsets = find_run_offsets(slots)
        return _pack_entries(
            np.full(len(offsets) - 1, block_id),
            slots[offsets[:-1]],
            np.diff(offsets),
            None,
        )
    order = np.argsort(slots)
    offsets = find_run_offsets(slots[order])
    slots = slots[order[offsets[:-1]]]
    min_tags = np.minimum.reduceat(tags[order], offsets[:-1])
    # Sort each bucket by text position so that adjacent entries have similar tags and compress well.
    text_order = np.argsort(slots >> 32 << 32 | order[offsets[:-1]])
    return _pack_entries(
        np.full(len(slots), block_id),
        slots[text_order],
        np.diff(offsets)[text_order],
        min_tags[text_order],
    )


def _aggregate_bucket_duplicates(entries: pa.Table) -> pa.Table:
    """Return a bucket's entries for duplicate fingerprints, with the total count and minimum tag across blocks."""
    slots, counts, tags, block_ids = _unpack_entries(entries)
    order = np.argsort(slots)
    offsets = find_run_offsets(slots[order])
    group_ids = np.empty(len(slots), np.int32)
    group_ids[order] = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    totals = np.add.reduceat(counts[order], offsets[:-1], dtype=np.int64)
    duplicate_indices = np.flatnonzero((totals > 1)[group_ids])
    min_tags = (
        None
        if tags is None
        else np.minimum.reduceat(tags[order], offsets[:-1])[
            group_ids[duplicate_indices]
        ]
    )
    return _pack_entries(
        block_ids[duplicate_indices],
        slots[duplicate_indices],
        totals[group_ids[duplicate_indices]],
        min_tags,
    )


def _pack_entries(
    block_ids: np.ndarray,
    slots: np.ndarray,
    counts: np.ndarray,
    tags: np.ndarray | None,
) -> pa.Table:
    offsets = find_run_offsets(block_ids, slots >> 32)
    return pa.table(
        {
            "block": block_ids[offsets[:-1]].astype(np.int32),
            "bucket": (slots[offsets[:-1]] >> 32).astype(np.int32),
            "keys": to_list_array(slots.astype(np.int32), offsets),
            "counts": to_list_array(
                np.minimum(counts, _MAX_COUNT).astype(np.int32), offsets
            ),
            "tags": (
                pa.nulls(len(offsets) - 1, pa.list_(pa.int64()))
                if tags is None
                else to_list_array(tags, offsets)
            ),
        }
    )


def _unpack_entries(
    entries: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray]:
    """Unpack entries into flat arrays of slots, counts, tags and block IDs."""
    keys, offsets = flatten_lists(entries["keys"])
    bucket_ids, block_ids = (
        np.repeat(entries[name].to_numpy(), np.diff(offsets))
        for name in ("bucket", "block")
    )
    tags = None if entries["tags"].null_count else flatten_lists(entries["tags"])[0]
    return (
        bucket_ids.astype(np.int64) << 32 | keys.view(np.uint32),
        flatten_lists(entries["counts"])[0],
        tags,
        block_ids,
    )
