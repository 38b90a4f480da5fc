"""Cross-document deduplication of long substrings, using run-length indexes over shards of the corpus.

A *window* is a substring of the minimum match length. Identical windows must be co-located in one index:

1. Each window selects a content-defined minimizer as its *anchor*. Adjacent windows usually share an anchor.
2. A global count finds the duplicate anchors. The text range where each first occurs determines its *shard*.
   Windows with a unique anchor cannot be duplicates and are not shuffled.
3. The remaining windows are shuffled to their shard as whole spans, so a passage and its copies stay contiguous.
4. Within a shard, spans of later documents are streamed through the indexes of earlier ones. A window is marked
   as a duplicate when its matching statistic equals the window length.

The shard of a very frequent anchor is split into sub-shards (*pieces*). The first occurrences of each window in a
piece are then compared directly with those of the other pieces. The result is always exact.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm import arrays
from tillworks.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    find_run_offsets,
)
from tillworks.llm.census import BLOCK_BYTES, CorpusBlocks, DuplicateFingerprints
from tillworks.llm.documents import MAX_DOC_ID
from tillworks.llm.run_length_index import RunLengthIndex, Texts
from tillworks.operators.frames import repartition_by_keys

MIN_LENGTH = 50
MAX_SHARD_COPIES = 4096

_LENGTH_LIMITS = (16, 1 << 14)
_DOC_RANGE_BITS = 9
_SPAN_WINDOWS = 640
_WINDOW_BATCH_SIZE = 1 << 15
_INDEX_BYTES = 2 << 20

_SPAN_SCHEMA = "shard bigint, is_piece boolean, precedence bigint, block int, start bigint, content binary"
_MARK_SCHEMA = (
    "block int, starts array<bigint>, size bigint, precedence bigint, claim binary"
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    *,
    max_shard_copies: int = MAX_SHARD_COPIES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs in a document with a smaller id.

    For each row, returns ``doc_id``, the UTF-8 text size ``n_bytes``, the maximal removed ``spans`` (byte offsets,
    end exclusive) and the ``kept`` bytes. A removal may split a multi-byte character. Substrings are matched
    against the original input and never cross documents. The two keyword-only arguments affect only partitioning.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other, and rows with a
    null id count as one document that sorts last. Other columns are ignored, and empty input gives empty output.
    """
    if not _LENGTH_LIMITS[0] <= min_length <= _LENGTH_LIMITS[1]:
        raise ValueError(f"min_length must lie within {_LENGTH_LIMITS}")
    blocks = CorpusBlocks.deal(docs, block_bytes)
    spans = blocks.with_repeats(
        partial(_compute_tagged_anchors, length=min_length),
        min_length / 4,
        partial(_find_candidate_spans, length=min_length, max_copies=max_shard_copies),
        _SPAN_SCHEMA,
    )
    binned = repartition_by_keys(
        spans.withColumn("bin", F.pmod("shard", F.lit(blocks.count))), "bin"
    )
    marks = binned.groupBy("bin").applyInArrow(
        lambda bin_spans: _mark_duplicates_in_bin(bin_spans, min_length), _MARK_SCHEMA
    )
    return blocks.with_rows(_resolve_marks(marks), _remove_marked_spans, _RESULT_SCHEMA)


class _Anchors(NamedTuple):
    """Runs of windows that share an anchor. ``starts``, ``ends`` and ``positions`` are byte offsets in the block."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    positions: np.ndarray
    fingerprints: np.ndarray


def _find_anchors(data: np.ndarray, doc_offsets: np.ndarray, length: int) -> _Anchors:
    """Compute all windows' mod-minimizers (Groot Koerkamp and Pibiri, WABI 2024), about one per ``0.3 * length``."""
    n_candidates = (length - 7) // 2
    words = arrays.overlapping_words(data)
    anchor_offsets = np.empty(max(len(data) - length + 1, 0), np.int16)
    for start in range(0, len(anchor_offsets), _WINDOW_BATCH_SIZE):
        batch_offsets = anchor_offsets[start : start + _WINDOW_BATCH_SIZE]
        indices = np.arange(len(batch_offsets) + 2 * n_candidates - 1, dtype=np.uint32)
        hash_keys = (
            words[start : start + len(indices)] * arrays.GOLDEN_RATIO_64 >> 48
        ).astype(np.uint32) << 16 | indices
        batch_offsets[:] = (
            arrays.sliding_min(hash_keys, 2 * n_candidates) & 0xFFFF
        ) - indices[: len(batch_offsets)]
        batch_offsets -= np.int16(n_candidates) * (batch_offsets >= n_candidates)

    is_run_start = np.ones(len(anchor_offsets), bool)
    is_run_start[1:] = anchor_offsets[1:] + 1 != anchor_offsets[:-1]
    is_run_start[doc_offsets[doc_offsets < len(anchor_offsets)]] = True
    starts = np.flatnonzero(is_run_start)
    rows = np.repeat(
        np.arange(len(doc_offsets) - 1), np.diff(np.searchsorted(starts, doc_offsets))
    )
    ends = np.minimum(
        np.append(starts, len(anchor_offsets))[1:], doc_offsets[rows + 1] - length + 1
    )
    rows, starts, ends = (column[starts < ends] for column in (rows, starts, ends))
    positions = starts + anchor_offsets[starts]
    last_word_offset = length - n_candidates - 7
    anchor_words = (
        words[positions + offset]
        for offset in (*range(0, last_word_offset, 8), last_word_offset)
    )
    return _Anchors(rows, starts, ends, positions, arrays.hashed(*anchor_words))


def _get_precedences(docs: pa.Table) -> np.ndarray:
    return docs["doc_id"].fill_null(MAX_DOC_ID).to_numpy()


def _compute_tagged_anchors(
    docs: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return anchor fingerprints and sortable tags that identify each anchor's document and byte range.

    Very large ids overflow the tag, which only changes which range sorts first.
    """
    data, doc_offsets = flatten_bytes(docs["text"])
    anchors = _find_anchors(data, doc_offsets, length)
    range_ids = (anchors.positions - doc_offsets[anchors.rows]) >> _DOC_RANGE_BITS
    return (
        anchors.fingerprints,
        _get_precedences(docs)[anchors.rows] << (31 - _DOC_RANGE_BITS) | range_ids,
    )


def _find_candidate_spans(
    docs: pa.Table, repeats: DuplicateFingerprints, length: int, max_copies: int
) -> pa.Table:
    """Find a block's windows with duplicate anchors, merging consecutive windows of the same shard into spans."""
    block = docs["block"][0].as_py()
    data, doc_offsets = flatten_bytes(docs["text"])
    anchors = _find_anchors(data, doc_offsets, length)
    counts, tags = repeats.look_up(anchors.fingerprints)
    rows, starts, ends, counts, tags = (
        column[counts > 1] for column in (*anchors[:3], counts, tags)
    )
    n_pieces = 1 << np.ceil(np.log2(np.maximum(counts / max_copies, 1))).astype(
        np.int64
    )
    shards = arrays.hashed(tags, n_pieces, block % n_pieces).view(np.int64)

    skipped_windows = starts - lengths_to_offsets(ends - starts)[:-1]
    run_offsets = find_run_offsets(shards, skipped_windows)
    relative_starts = starts - np.repeat(starts[run_offsets[:-1]], np.diff(run_offsets))
    span_offsets = find_run_offsets(
        shards, skipped_windows, relative_starts // _SPAN_WINDOWS
    )
    first = span_offsets[:-1]
    last = span_offsets[1:] - 1
    sizes = ends[last] - starts[first] + length - 1
    return pa.table(
        {
            "shard": shards[first],
            "is_piece": n_pieces[first] > 1,
            "precedence": _get_precedences(docs)[rows[first]],
            "block": np.full(len(first), block, np.int32),
            "start": starts[first],
            "content": arrays.to_binary_array(
                data[concat_ranges(starts[first], sizes)], lengths_to_offsets(sizes)
            ),
        }
    )


def _mark_duplicates_in_bin(spans: pa.Table, length: int) -> pa.Table:
    """Mark duplicates in all shards of a bin, building their indexes in batches of a few megabytes."""
    spans = spans.sort_by([("shard", "ascending"), ("precedence", "ascending")])
    shard_offsets = find_run_offsets(spans["shard"].to_numpy())
    batches = arrays.iter_batch_slices(
        flatten_bytes(spans["content"])[1][shard_offsets], _INDEX_BYTES
    )
    return pa.concat_tables(
        marks
        for batch in batches
        for marks in _mark_duplicate_ranges(
            spans[shard_offsets[batch.start] : shard_offsets[batch.stop]], length
        )
    )


def _mark_duplicate_ranges(spans: pa.Table, length: int) -> Iterator[pa.Table]:
    """Yield the byte ranges to remove, then the *claims*: each piece's first occurrences, to compare across pieces."""
    data, span_offsets = flatten_bytes(spans["content"])
    blocks = spans["block"].to_numpy()
    precedences = spans["precedence"].to_numpy()
    is_window_start = np.ones(len(data), bool)
    is_window_start[span_offsets[1:, None] - np.arange(1, length)] = False
    is_first = _find_first_occurrences(spans, is_window_start, length)

    def build_marks(
        starts: np.ndarray, row_offsets: np.ndarray, sizes: np.ndarray, claims: pa.Array
    ) -> pa.Table:
        span_ids = np.searchsorted(span_offsets, starts, "right") - 1
        return pa.table(
            {
                "block": blocks[span_ids[row_offsets[:-1]]],
                "starts": arrays.to_list_array(
                    spans["start"].to_numpy()[span_ids]
                    + starts
                    - span_offsets[span_ids],
                    row_offsets,
                ),
                "size": sizes,
                "precedence": precedences[span_ids[row_offsets[:-1]]],
                "claim": claims,
            }
        )

    starts, counts = arrays.find_true_runs(is_window_start & ~is_first)
    yield build_marks(
        starts,
        np.arange(len(starts) + 1),
        counts + length - 1,
        pa.nulls(len(starts), pa.binary()),
    )

    # A window repeated within a document produces a single claim listing all its start offsets.
    starts = np.flatnonzero(
        is_first & np.repeat(spans["is_piece"].to_numpy(), np.diff(span_offsets))
    )
    windows = np.lib.stride_tricks.sliding_window_view(data, length)[starts].ravel()
    claims = arrays.to_binary_array(
        windows, np.arange(len(starts) + 1) * length
    ).dictionary_encode()
    order = np.argsort(claims.indices.to_numpy(), kind="stable")
    claim_codes = claims.indices.to_numpy()[order]
    span_ids = np.searchsorted(span_offsets, starts[order], "right") - 1
    row_offsets = find_run_offsets(claim_codes, blocks[span_ids], precedences[span_ids])
    yield build_marks(
        starts[order],
        row_offsets,
        np.full(len(row_offsets) - 1, length),
        claims.dictionary.take(claim_codes[row_offsets[:-1]]),
    )


def _find_first_occurrences(
    spans: pa.Table, is_window_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the windows that do not occur in an earlier document of the same shard."""
    data, span_offsets = flatten_bytes(spans["content"])
    is_first = is_window_start.copy()
    for groups, is_indexed in _iter_comparison_passes(
        spans["shard"].to_numpy(), spans["precedence"].to_numpy()
    ):
        # Windows already marked as duplicates do not need to be matched again or indexed.
        starts, counts = arrays.find_true_runs(is_first)
        span_ids = np.searchsorted(span_offsets, starts, "right") - 1
        texts = Texts(starts, counts + length - 1, groups[span_ids])
        is_earlier = is_indexed[span_ids]
        earlier = texts.where(
            is_earlier & np.isin(texts.groups, texts.groups[~is_earlier])
        )
        later = texts.where(~is_earlier & np.isin(texts.groups, earlier.groups))
        if len(later.starts):
            match_lengths = RunLengthIndex(data, earlier, length).matching_statistics(
                later
            )
            is_first[
                concat_ranges(later.starts, later.lengths)[match_lengths == length]
            ] = False
    return is_first


def _iter_comparison_passes(
    shards: np.ndarray, precedences: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield passes that together compare each document with all earlier documents in its shard.

    Each pass gives the spans' group ids and a mask of the spans to index. The first pass compares all documents
    with the earliest one, since most of their text duplicates it. The remaining text is then compared in groups
    that double in size, as in a bottom-up merge.
    """
    shard_offsets = find_run_offsets(shards)
    doc_offsets = find_run_offsets(shards, precedences)
    doc_indices = _offsets_to_segment_ids(doc_offsets)
    ranks = (
        doc_indices
        - np.repeat(doc_indices[shard_offsets[:-1]], np.diff(shard_offsets))
        - 1
    )
    yield _offsets_to_segment_ids(shard_offsets), ranks < 0
    for level in range(max(int(ranks.max()), 0).bit_length()):
        yield _offsets_to_segment_ids(find_run_offsets(shards, ranks >> (level + 1))), (
            ranks >> level
        ) % 2 == 0


def _offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _resolve_marks(marks: DataFrame) -> DataFrame:
    """Return confirmed duplicates, plus claims also found in an earlier document. Each piece emits a claim once."""
    is_confirmed = F.col("claim").isNull()
    claim_window = Window.partitionBy(
        "claim", F.when(is_confirmed, F.xxhash64("block", "starts"))
    )
    with_min_precedence = marks.withColumn(
        "first", F.min("precedence").over(claim_window)
    )
    duplicates = with_min_precedence.where(
        is_confirmed | (F.col("first") < F.col("precedence"))
    )
    return duplicates.select("block", F.explode("starts").alias("start"), "size")


def _remove_marked_spans(docs: pa.Table, marks: pa.Table) -> pa.Table:
    """Merge a block's marked ranges into maximal spans within each document, and remove them from the text."""
    data, doc_offsets = flatten_bytes(docs["text"])
    marks = marks.sort_by("start")
    starts = marks["start"].to_numpy()
    max_ends = np.maximum.accumulate(starts + marks["size"].to_numpy())
    gaps_before = np.cumsum(starts > np.roll(max_ends, 1))
    span_offsets = find_run_offsets(
        gaps_before, np.searchsorted(doc_offsets, starts, "right")
    )
    spans, kept_bytes = arrays.remove_byte_ranges(
        data, doc_offsets, starts[span_offsets[:-1]], max_ends[span_offsets[1:] - 1]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(doc_offsets),
            "spans": spans,
            "kept": kept_bytes,
        }
    )
