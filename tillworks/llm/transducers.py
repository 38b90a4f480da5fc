"""State machines for streaming BPE encoding (symbols to tokens) and decoding (tokens to text)."""

import codecs
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

from tillworks.llm.arrays import flatten_bytes


class MergeTransducer:
    """Applies BPE merges to an unbounded symbol stream, using a buffer whose size depends only on the merge list.

    Later input can change buffered tokens only through a chain of merges of increasing rank that propagates
    left from the end of the buffer (Berglund and van der Merwe, NCMA 2023). ``lookahead`` is the maximum
    span of such a chain, so a token that ends at least that far from the end of the buffer is final.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        """``merges`` holds (left, right, merged) in rank order. Each merged token must be defined once, before use."""
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = [merged for _, _, merged in merges]
        self._widths: dict[int, int] = {}
        for left, right, merged in merges:
            if merged in self._widths:
                raise ValueError(
                    f"the merge list makes token {merged} twice, or after using it"
                )
            self._widths[merged] = self._widths.setdefault(
                left, 1
            ) + self._widths.setdefault(right, 1)
        self.lookahead = self._longest_reach(merges)
        self.buffer_size = 2 * self.lookahead + max(self._widths.values(), default=1)

    def transduce(self, symbols: Iterable[int]) -> Iterator[int]:
        """Yield the tokens of one word, emitting the finalized tokens each time the buffer fills."""
        symbols, buffer = iter(symbols), []
        while True:
            buffer += islice(symbols, self.buffer_size - len(buffer))
            tokens = self.merge(buffer)
            if len(buffer) < self.buffer_size:
                yield from tokens
                return
            n_consumed = 0
            for token in tokens:
                end = n_consumed + self._widths.get(token, 1)
                if end > self.buffer_size - self.lookahead:
                    break
                n_consumed = end
                yield token
            del buffer[:n_consumed]

    def merge(self, symbols: Sequence[int]) -> list[int]:
        """Merge a complete symbol sequence into tokens, lowest rank first, breaking ties by leftmost position."""
        get_rank = self._ranks.get
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        # Doubly linked list over symbol positions. The extra last slot is the sentinel for both ends.
        tokens = [*symbols, None]
        prev_pos = [*range(-1, len(symbols))]
        next_pos = [*range(1, len(symbols) + 1)]
        while heap:
            rank, pos = heappop(heap)
            right = next_pos[pos]
            if get_rank((tokens[pos], tokens[right])) == rank:
                tokens[pos], tokens[right], next_pos[pos] = (
                    self._merged[rank],
                    None,
                    next_pos[right],
                )
                prev_pos[next_pos[pos]] = pos
                if (rank := get_rank((tokens[prev_pos[pos]], tokens[pos]))) is not None:
                    heappush(heap, (rank, prev_pos[pos]))
                if (rank := get_rank((tokens[pos], tokens[next_pos[pos]]))) is not None:
                    heappush(heap, (rank, pos))
        return [token for token in tokens if token is not None]

    def _longest_reach(self, merges: Sequence[tuple[int, int, int]]) -> int:
        """Return the maximum span, in symbols, of a chain of merges propagating left.

        If a merge's right token can still change, so can its left token and every token with that prefix.
        """
        left_child = {merged: left for left, _, merged in merges}
        span_by_token = defaultdict(int)
        for left, right, _ in reversed(merges):
            span = self._widths[left] + span_by_token[left]
            prefix = right
            while prefix is not None:
                span_by_token[prefix] = max(span_by_token[prefix], span)
                prefix = left_child.get(prefix)
        return max(span_by_token.values(), default=0)


class TextTransducer:
    """Incrementally decodes token ids, tracking any incomplete UTF-8 character and whether a token has been seen.

    ``token_bytes`` maps each id to its bytes. Each entry starts with a separator of ``separator_bytes`` bytes,
    which is stripped from the first token. Unknown ids are skipped, and invalid UTF-8 is decoded as the
    replacement character.
    """

    def __init__(self, token_bytes: pa.Array, separator_bytes: int = 0):
        self._spellings = token_bytes
        self._to_skip = separator_bytes
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next token ids and return the completed characters."""
        raw_bytes, _ = flatten_bytes(
            self._spellings.take(ids[(ids >= 0) & (ids < len(self._spellings))])
        )
        if len(raw_bytes):
            raw_bytes, self._to_skip = raw_bytes[self._to_skip :], 0
        return self._characters.decode(raw_bytes.tobytes())

    def finish(self) -> str:
        """Flush the decoder at the end of the input and return any remaining text."""
        return self._characters.decode(b"", final=True)
