"""Load tokenizer files and batch-encode texts with the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tillworks.llm.arrays import flatten_bytes, iter_batch_slices, release_memory
from tillworks.llm.documents import BATCH_BYTES, map_texts
from tillworks.sources.files import FileSystem

DEFAULT_TOKENIZER = "word_bpe_49k.json"

type BatchEncoder = Callable[[pa.Array], pa.ListArray]
type StringEncoder = Callable[[list[str]], Iterable[Sequence[int]]]

_CACHE_BYTES = 48 << 20
_PYTHON_BATCH_BYTES = 1 << 16
_ASCII_SPACES = " \t\n\v\f\r"
_PROBE_STRINGS = ("the", "Éa", "7", "?!", "'s", "\u0301x", "語")


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON definition, whose size depends on the vocabulary rather than the corpus.

    A path without a scheme is local to the driver; executors never open it. Defaults to
    ``DEFAULT_TOKENIZER`` in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    if tokenizer_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "name a tokenizer file, or set TOKENIZER_DIR to the folder of the default one"
            )
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    uri = (
        tokenizer_file
        if ":/" in tokenizer_file
        else f"file:{os.path.abspath(tokenizer_file)}"
    )
    return spark.sparkContext.broadcast(FileSystem(spark, uri).read_text(uri))


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add or replace ``n_tokens``, the untruncated token count of each row's text (0 for a null text)."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return (
            create_library_encoder(definition.value)(texts)
            .value_lengths()
            .cast(pa.int64())
        )

    return docs.withColumn(
        "n_tokens",
        map_texts(
            docs.sparkSession, count_batch_tokens, "bigint", batch_bytes=BATCH_BYTES
        ),
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, disabling any configured truncation and padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def narrowest_id_type(tokenizer: Tokenizer, *extra_ids: int) -> np.dtype:
    return np.dtype(
        "<u2"
        if max(chain(tokenizer.get_vocab().values(), extra_ids)) < 1 << 16
        else "<u4"
    )


def create_library_encoder(definition: str) -> BatchEncoder:
    """Return a batch encoder backed by the ``tokenizers`` library. It does not add special tokens."""
    return worker_encoder(_create_library_string_encoder, definition)


@lru_cache(maxsize=1)
def worker_encoder(
    make_encoder: Callable[[Tokenizer], StringEncoder], definition: str
) -> BatchEncoder:
    """Return the worker process's single cached encoder, which is reused across tasks along with its word cache."""
    tokenizer = load_tokenizer(definition)
    id_type = pa.from_numpy_dtype(narrowest_id_type(tokenizer))
    encode = partial(_encode_column, make_encoder(tokenizer), pa.list_(id_type))
    return (
        CachingEncoder(encode).encode if _splits_at_white_space(tokenizer) else encode
    )


class CachingEncoder:
    """Encoder that splits texts on whitespace and caches the token ids of each distinct word.

    Cached words and their ids are stored in two Arrow arrays. When these exceed ``capacity`` bytes,
    entries with a usage count at or below the median are evicted.
    """

    def __init__(self, encode: BatchEncoder, capacity: int = _CACHE_BYTES):
        self._encode = encode
        self._capacity = capacity
        self._pieces = pa.array([], pa.string())
        self._ids = encode(self._pieces)
        self._uses = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        word_indices = pc.index_in(self._pieces, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        if len(cache_misses := np.flatnonzero(cache_indices < 0)):
            new_words = distinct_words.take(cache_misses)
            cache_indices[cache_misses] = len(self._pieces) + np.arange(
                len(cache_misses)
            )
            self._ids = _append_array(self._ids, self._encode(new_words))
            self._pieces = _append_array(self._pieces, new_words)
            self._uses = np.pad(self._uses, (0, len(cache_misses)))
        self._uses[cache_indices] += 1
        ids = self._ids.take(cache_indices)
        while (
            len(self._uses) and self._pieces.nbytes + self._ids.nbytes > self._capacity
        ):
            keep_mask = self._uses > np.median(self._uses)
            self._pieces, self._ids, self._uses = (
                self._pieces.filter(keep_mask),
                self._ids.filter(keep_mask),
                self._uses[keep_mask],
            )
        release_memory()
        return ids


def _append_array(array: pa.Array, new_values: pa.Array) -> pa.Array:
    release_memory()
    return pa.concat_arrays([array, new_values])


def _create_library_string_encoder(tokenizer: Tokenizer) -> StringEncoder:
    # Spark allocates one core per task, but the library would start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return lambda strings: (
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    )


def _encode_column(
    encode: StringEncoder, list_type: pa.DataType, texts: pa.Array
) -> pa.ListArray:
    slices = iter_batch_slices(flatten_bytes(texts)[1], _PYTHON_BATCH_BYTES)
    batches = (
        texts[batch_slice].to_numpy(zero_copy_only=False).tolist()
        for batch_slice in slices
    )
    return pa.chunked_array(
        [pa.array(list(encode(batch)), list_type) for batch in batches], list_type
    ).combine_chunks()


def _splits_at_white_space(tokenizer: Tokenizer) -> bool:
    """Probe whether the tokenizer splits on ASCII whitespace and discards it, regardless of adjacent characters."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    added_token_text = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    words = [
        word
        for left in _PROBE_STRINGS
        for right in _PROBE_STRINGS
        for word in (left, right)
    ]
    expected_ids = list(chain.from_iterable(map(encode, words)))
    return all(
        space not in added_token_text
        and encode(space.join(["", *words, ""])) == expected_ids
        for space in _ASCII_SPACES
    )
