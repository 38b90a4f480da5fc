"""An r-index: a run-length encoded Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

Its size scales with the number of runs, which is small for repetitive text (Gagie, Navarro and Prezza, JACM 2020).
Matching statistics are computed by streaming patterns from right to left (Boucher et al., DCC 2021).

One instance stores the indexes of many independent *groups* of texts, so that each numpy call
advances thousands of streams by one byte.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillworks.llm.arrays import (
    lengths_to_offsets,
    overlapping_words,
    concat_ranges,
    find_run_offsets,
)

_END_OF_TEXT, _END_OF_GROUP = 256, 257
_SYMBOL_BITS = 9
_WORD_SYMBOLS = 4


class Texts(NamedTuple):
    """Slices of a shared byte buffer, sorted by group in ascending order."""

    starts: np.ndarray
    lengths: np.ndarray
    groups: np.ndarray

    def where(self, selector: np.ndarray) -> "Texts":
        return Texts(*(column[selector] for column in self))


class RunLengthIndex:
    """An index over selected texts in ``data``, used to match other texts from the same buffer.

    Runs are sorted by group, symbol and row. This is also the order of their LF-mapped rows, so one binary
    search finds either the run containing a row or the symbol's nearest runs above and below it.
    """

    def __init__(self, data: np.ndarray, texts: Texts, max_match_length: int):
        self._longest_match = max_match_length
        self._data = np.pad(
            data.astype(np.uint16), (0, max_match_length + _WORD_SYMBOLS)
        )
        symbols = self._data[concat_ranges(texts.starts, texts.lengths + 1)]
        ends = lengths_to_offsets(texts.lengths + 1)[1:] - 1
        symbols[ends] = _END_OF_TEXT
        symbols[ends[find_run_offsets(texts.groups)[1:] - 1]] = _END_OF_GROUP
        buffers = self._data, np.pad(symbols, (0, max_match_length + _WORD_SYMBOLS))
        self._data_words, self._text_words = map(overlapping_words, buffers)
        self._data_windows, self._text_windows = (
            sliding_window_view(buffer, max_match_length + 1) for buffer in buffers
        )

        groups = np.repeat(texts.groups.astype(np.int64), texts.lengths + 1)
        suffix_array = _build_suffix_array(symbols, groups)
        bwt = groups << _SYMBOL_BITS | symbols[suffix_array - 1]
        run_offsets = find_run_offsets(bwt)
        keys = np.sort(bwt[run_offsets[:-1]] << 32 | np.arange(len(run_offsets) - 1))
        run_ids = keys & 0xFFFFFFFF
        heads = run_offsets[run_ids]
        tails = run_offsets[run_ids + 1] - 1

        # Empty sentinel runs at both ends give every search a predecessor and a successor.
        self._keys = np.concatenate(
            [[-1], keys - run_ids + heads, [np.iinfo(np.int64).max]]
        )
        self._targets = lengths_to_offsets(np.pad(tails - heads + 1, 1)).astype(
            np.int32
        )
        self._head_samples, self._tail_samples = (
            np.pad(suffix_array[rows].astype(np.int32), 1) for rows in (heads, tails)
        )

    @property
    def n_runs(self) -> int:
        return len(self._keys) - 2

    def matching_statistics(self, patterns: Texts) -> np.ndarray:
        """Return the length of the longest match starting at each pattern byte, among its group's indexed texts.

        Lengths are capped at ``max_match_length`` and concatenated in pattern order.
        """
        offsets = lengths_to_offsets(patterns.lengths)
        statistics = np.zeros(offsets[-1], np.int32)
        longest_first = np.argsort(-patterns.lengths, kind="stable")
        starts, sizes, groups = patterns.where(longest_first)
        ends = starts + sizes
        result_ends = offsets[1:][longest_first]
        groups = groups.astype(np.int64) << _SYMBOL_BITS
        rows, lengths = np.zeros((2, len(sizes)), np.int64)
        steps = np.arange(1, sizes.max(initial=0) + 1)
        for step, n_active in zip(
            steps.tolist(),
            np.searchsorted(-sizes, -steps, "right").tolist(),
            strict=True,
        ):
            positions = ends[:n_active] - step
            rows, lengths = self._extend(
                rows[:n_active],
                lengths[:n_active],
                groups[:n_active] | self._data[positions],
                positions + 1,
            )
            statistics[result_ends[:n_active] - step] = lengths
        return statistics

    def _extend(
        self,
        rows: np.ndarray,
        lengths: np.ndarray,
        symbols: np.ndarray,
        match_starts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each match left by one symbol. On a BWT mismatch, resume from a run boundary of that symbol."""
        search_keys = symbols << 32 | rows
        run_ids = self._keys.searchsorted(search_keys, "right") - 1
        rows = self._targets[run_ids] + (search_keys - self._keys[run_ids])
        new_lengths = np.minimum(lengths + 1, self._longest_match)
        (mismatches,) = (rows >= self._targets[run_ids + 1]).nonzero()
        if len(mismatches):
            prev_runs = run_ids[mismatches]
            symbols = symbols[mismatches]
            samples = np.stack(
                [self._tail_samples[prev_runs], self._head_samples[prev_runs + 1]]
            )
            has_symbol = (
                np.stack([self._keys[prev_runs], self._keys[prev_runs + 1]]) >> 32
                == symbols
            )
            prev_lengths, next_lengths = (
                self._common_lengths(
                    match_starts[mismatches], samples, lengths[mismatches]
                )
                + 1
            ) * has_symbol
            rows[mismatches] = self._targets[prev_runs + 1] - (
                prev_lengths > next_lengths
            )
            new_lengths[mismatches] = np.minimum(
                np.maximum(prev_lengths, next_lengths), self._longest_match
            )
        return rows, new_lengths

    def _common_lengths(
        self, match_starts: np.ndarray, samples: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pattern with its two samples, capped at its limit.

        Most comparisons mismatch within the first machine word.
        """
        diff_bits = self._data_words[match_starts] ^ self._text_words[samples]
        lcp = (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 4).astype(np.int64)
        sides, long_matches = ((diff_bits == 0) & (limits > _WORD_SYMBOLS)).nonzero()
        if len(long_matches):
            is_mismatch = (
                self._data_windows[match_starts[long_matches]]
                != self._text_windows[samples[sides, long_matches]]
            )
            is_mismatch[:, -1] = True
            lcp[sides, long_matches] = is_mismatch.argmax(axis=1)
        return np.minimum(lcp, limits)


def _build_suffix_array(symbols: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Build each group's suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    keys = groups
    padded = np.pad(symbols, (0, _WORD_SYMBOLS))
    for offset in range(_WORD_SYMBOLS):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + len(symbols)]
    suffix_array = np.arange(len(keys))
    tied = np.arange(len(keys))
    ranks = np.empty(len(keys), np.int64)
    prefix_length = _WORD_SYMBOLS
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied[order]]
        run_offsets = find_run_offsets(keys[order])
        sizes = np.diff(run_offsets)
        ranks[suffix_array[tied]] = np.repeat(tied[run_offsets[:-1]], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = (
            ranks[suffix_array[tied]] << 32 | ranks[suffix_array[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array
