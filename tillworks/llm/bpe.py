"""Streaming BPE encoding and decoding that matches the ``tokenizers`` library for the same tokenizer file.

Words are split by the file's normalizer and pre-tokenizer, so Unicode handling follows its configuration exactly.
Merging and decoding are implemented in :mod:`tillworks.llm.transducers`. No shuffle is required.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillworks.llm.arrays import (
    to_binary_array,
    flatten_lists,
    iter_batch_slices,
    to_struct_array,
)
from tillworks.llm.documents import BATCH_BYTES, map_texts, prepare_workers
from tillworks.llm.tokenizing import StringEncoder, broadcast_tokenizer, worker_encoder
from tillworks.llm.transducers import MergeTransducer, TextTransducer

# Byte-level alphabet: printable Latin-1 bytes map to themselves, the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_SYMBOL = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(0x100)} - {*_PRINTABLE}))
}

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
    "fuse_unk",
)
_ID_BATCH_SIZE = 1 << 16


def encode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add or replace ``token_ids`` by encoding the full text without adding special tokens. Null yields no IDs."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return worker_encoder(_create_streaming_encoder, definition.value)(texts).cast(
            pa.list_(pa.int32())
        )

    return docs.withColumn(
        "token_ids",
        map_texts(
            docs.sparkSession, encode_batch, "array<int>", batch_bytes=BATCH_BYTES
        ),
    )


def decode(
    encoded: DataFrame, tokenizer_file: str | None = None, readable: bool = False
) -> DataFrame:
    """Add or replace ``decoded`` by decoding each row's ``token_ids``, including special tokens.

    If the tokenizer defines no decoder, raw vocabulary tokens are joined with spaces. With ``readable``,
    tokens are converted back to bytes regardless, and end-of-word suffixes become spaces.
    Null and unknown IDs are skipped, and a null list decodes to an empty string.
    """
    definition = broadcast_tokenizer(encoded.sparkSession, tokenizer_file)
    prepare_workers(encoded.sparkSession)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                flatten_lists(batch)[1], 16 * _ID_BATCH_SIZE
            ):
                yield _decode_column(batch[batch_slice], definition.value, readable)

    ids = F.coalesce(F.array_compact("token_ids"), F.array()).cast("array<int>")
    return encoded.withColumn("decoded", decode_batches(ids))


def round_trip(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, processing each row independently.

    Adds or replaces ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit token IDs) and ``decoded``.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        encoded = worker_encoder(_create_streaming_encoder, definition.value)(texts)
        ids, offsets = flatten_lists(encoded)
        packed = to_binary_array(ids.astype("<u4"), 4 * offsets)
        return to_struct_array(
            packed_ids=packed,
            text=_decode_column(encoded, definition.value, readable=False),
        )

    result = map_texts(
        docs.sparkSession,
        round_trip_batch,
        "packed_ids binary, text string",
        batch_bytes=BATCH_BYTES // 2,
    )
    packed_ids = F.col("decoded.packed_ids")
    n_tokens = F.shiftright(F.octet_length(packed_ids), 2).cast("bigint")
    return docs.withColumn("decoded", result).withColumns(
        {
            "n_tokens": n_tokens,
            "packed_ids": packed_ids,
            "decoded": F.col("decoded.text"),
        }
    )


class StreamingEncoder:
    """Lazy encoder that maps special tokens directly to their IDs and applies BPE merges to each word."""

    def __init__(self, tokenizer: Tokenizer):
        definition = json.loads(tokenizer.to_str())
        _validate_tokenizer_options(definition)
        model = definition["model"]
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._vocabulary = vocab = model["vocab"]
        self._unknown = vocab.get(model["unk_token"])
        self._word_end = model["end_of_word_suffix"] or ""
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.merges = MergeTransducer(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in model["merges"]
            ]
        )

    def encode(self, text: str) -> Iterator[int]:
        for part in self._around_added.split(text):
            if part in self._added:
                yield self._added[part]
            elif part:
                for word in self._words(part):
                    yield from self.merges.transduce(self._symbols(word))

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text] if text else []
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _symbols(self, word: str) -> Iterator[int]:
        for character in chain(word[:-1], [word[-1] + self._word_end]):
            if (symbol := self._vocabulary.get(character, self._unknown)) is not None:
                yield symbol


def create_decoder(definition: str, readable: bool = False) -> TextTransducer:
    """Create a stateful decoder for a single text from a tokenizer's JSON definition."""
    return TextTransducer(*_spellings(definition, readable))


def _create_streaming_encoder(tokenizer: Tokenizer) -> StringEncoder:
    encoder = StreamingEncoder(tokenizer)
    return lambda strings: (list(encoder.encode(text)) for text in strings)


def _decode_column(encoded: pa.ListArray, definition: str, readable: bool) -> pa.Array:
    decoder_args = _spellings(definition, readable)
    ids, offsets = flatten_lists(encoded)

    def decode_row(token_ids: np.ndarray) -> str:
        decoder = TextTransducer(*decoder_args)
        parts = [
            decoder.feed(token_ids[start : start + _ID_BATCH_SIZE])
            for start in range(0, len(token_ids), _ID_BATCH_SIZE)
        ]
        return "".join(parts) + decoder.finish()

    return pa.array(
        [decode_row(ids[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.string(),
    )


@lru_cache(maxsize=2)
def _spellings(definition: str, readable: bool) -> tuple[pa.Array, int]:
    """Return the bytes for each token ID and the length of the separator prefixed to each token."""
    config = json.loads(definition)
    decoder = config["decoder"] and config["decoder"]["type"]
    if decoder not in (None, "ByteLevel"):
        raise ValueError(f"the decoder {decoder} is not supported")
    as_bytes = readable or decoder is not None
    word_suffix = readable and config["model"].get("end_of_word_suffix")

    def token_to_bytes(token: str) -> bytes:
        if not as_bytes:
            return b" " + token.encode()
        if word_suffix and token.endswith(word_suffix):
            return token_to_bytes(token.removesuffix(word_suffix)) + b" "
        return (
            bytes(map(_BYTE_OF_SYMBOL.get, token))
            if _BYTE_OF_SYMBOL.keys() >= set(token)
            else token.encode()
        )

    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in config["added_tokens"]}
    token_bytes = [
        token_to_bytes(id_to_token[token_id]) if token_id in id_to_token else b""
        for token_id in range(max(id_to_token) + 1)
    ]
    return pa.array(token_bytes, pa.large_binary()), 0 if as_bytes else 1


def _validate_tokenizer_options(definition: dict) -> None:
    model = definition["model"]
    if model["type"] != "BPE":
        raise ValueError(f"the tokenizer's model is {model['type']}, not BPE")
    token_options = ("single_word", "lstrip", "rstrip") + ("normalized",) * bool(
        definition["normalizer"]
    )
    unsupported = {option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)}
    unsupported |= {
        option
        for option in token_options
        for token in definition["added_tokens"]
        if token[option]
    }
    if unsupported:
        raise ValueError(
            f"the tokenizer uses options that are not supported: {', '.join(sorted(unsupported))}"
        )
