"""Store token ids as fixed-length sequences in Arrow stream files that can be memory-mapped for training.

A folder contains the shards and a Parquet ``manifest`` table, written last, that records their order:

- ``<shard>.tokens.arrows``: ``input_ids`` and ``attention_mask``, both fixed-size lists. Documents are packed
  across sequences, each terminated by ``end_id``. Only a shard's last sequence is padded; the padding is masked.
- ``<shard>.documents.arrows``: each document's ``doc_id``, ``offset`` within the shard and ``n_tokens``.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    iter_batch_slices,
    find_run_offsets,
)
from tillworks.llm.documents import BATCH_BYTES, prepare_workers, sanitize_text
from tillworks.llm.tokenizing import (
    broadcast_tokenizer,
    create_library_encoder,
    load_tokenizer,
    narrowest_id_type,
)
from tillworks.operators.frames import repartition_by_keys
from tillworks.operators.ordered import add_running_aggregates
from tillworks.sources.files import FileSystem
from tillworks.sources.scratch import ScratchDir

_SHARD_SCHEMA = (
    "part bigint, shard string, n_documents bigint, n_tokens bigint, n_sequences bigint"
)
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64()}
)
_READ_BATCH_TOKENS = 1 << 21


@dataclass(frozen=True)
class Layout:
    """Sequence packing and sharding settings.

    A shard ends with the document that brings the partition's token count to or past a multiple of ``shard_tokens``.
    """

    sequence_length: int = 2048
    end_id: int = 1
    pad_id: int = 0
    sequences_per_batch: int = 512
    shard_tokens: int = 1 << 27


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    layout: Layout = Layout(),
) -> DataFrame:
    """Tokenize documents without truncation, write them to a new folder by ascending ``doc_id`` and return the manifest.

    The manifest holds the counts for each ``shard`` and its global offsets, ``first_token`` and ``first_sequence``.
    Token ids are 16-bit if the vocabulary fits, otherwise 32-bit. The folder must be on a file system that Arrow
    can access from the executors. Task retries are idempotent: they overwrite whole files with the same content.

    A null text produces only ``end_id``. Every row is written: duplicate ``doc_id`` values are ordered by text,
    and null ones sort last. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    filesystem = FileSystem(spark, folder)
    if filesystem.exists(folder):
        raise FileExistsError(folder)
    folder = filesystem.qualified(folder)
    definition = broadcast_tokenizer(spark, tokenizer_file)
    id_type = narrowest_id_type(
        load_tokenizer(definition.value), layout.end_id, layout.pad_id
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_index, shard_batches in groupby(
            _iter_shard_batches(batches, definition.value, layout), key=itemgetter(0)
        ):
            shard = f"part-{partition_id:07d}-{shard_index:05d}"
            counts = _write_shard(
                f"{folder}/{shard}",
                (batch[1:] for batch in shard_batches),
                layout,
                id_type,
            )
            yield pa.RecordBatch.from_pylist(
                [{"part": partition_id, "shard": shard} | counts]
            )

    prepare_workers(spark)
    doc_id_order = F.asc_nulls_last("doc_id")
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    sorted_texts = texts.repartitionByRange(doc_id_order).sortWithinPartitions(
        doc_id_order, "text"
    )
    with ScratchDir(spark) as scratch:
        shards = scratch.stage(sorted_texts.mapInArrow(write_partition, _SHARD_SCHEMA))
        sums = {
            "first_token": F.col("n_tokens"),
            "first_sequence": F.col("n_sequences"),
        }
        manifest = add_running_aggregates(
            shards, [], ["shard"], sums=sums, block=F.shiftright("part", 10)
        )
        manifest.drop("part").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``token_ids``.

    ``start`` is the global token offset, excluding padding. The checksum covers the ids as little-endian unsigned
    32-bit integers, and is computed from the stored sequences even when ``with_ids`` is false.
    """
    folder = FileSystem(spark, folder).qualified(folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for documents in _read_shard_documents(
                f"{folder}/{entry['shard']}", entry["first_token"]
            ):
                yield documents if with_ids else documents.drop_columns("token_ids")

    prepare_workers(spark)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    manifest = repartition_by_keys(
        spark.read.parquet(f"{folder}/manifest").select("shard", "first_token"), "shard"
    )
    return manifest.mapInArrow(
        read_shards, f"{schema}, token_ids array<int>" if with_ids else schema
    )


class TokenShard:
    """Random-access reader for the sequences in one shard, given its path without the file suffixes.

    Local files are memory-mapped and sequences are zero-copy views. Remote files are read fully into memory.
    """

    def __init__(self, shard: str):
        self._batches = list(_open_stream_reader(f"{shard}.tokens.arrows"))
        self._batch_size = self._batches[0].num_rows

    def __len__(self) -> int:
        return self._batch_size * (len(self._batches) - 1) + self._batches[-1].num_rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return zero-copy views of a sequence's token ids and attention mask."""
        batch_index, row = divmod(range(len(self))[index], self._batch_size)
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )

    def ids_between(self, start: int, end: int) -> np.ndarray:
        """Return a copy of the token ids in ``[start, end)``, which may span multiple sequences."""
        batch_tokens = len(self._batches[0]["input_ids"].values)
        batches = self._batches[start // batch_tokens : -(-end // batch_tokens)]
        return np.concatenate([batch["input_ids"].values for batch in batches])[
            start % batch_tokens :
        ][: end - start]


class TokenSequences:
    """Random-access reader for the training sequences across all shards in a folder. Needs no Spark session.

    Shards are opened lazily and held in an LRU cache of size ``open_shards``.
    """

    def __init__(self, folder: str, open_shards: int = 8):
        filesystem, path = _resolve_location(f"{folder}/manifest")
        manifest = pq.read_table(
            path, columns=["shard", "n_sequences"], filesystem=filesystem
        ).sort_by("shard")
        self._bounds = lengths_to_offsets(manifest["n_sequences"].to_numpy())
        self._shard = lru_cache(open_shards)(
            lambda index: TokenShard(f"{folder}/{manifest['shard'][index]}")
        )

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask. Both remain valid after the shard is evicted."""
        index = range(len(self))[index]
        shard_index = int(np.searchsorted(self._bounds, index, "right")) - 1
        return self._shard(shard_index)[index - int(self._bounds[shard_index])]


def _iter_shard_batches(
    batches: Iterator[pa.RecordBatch], definition: str, layout: Layout
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Yield (shard index, document ids, token ids, token offsets) for consecutive documents in the same shard."""
    tokens_written = 0
    for batch in batches:
        for batch_slice in iter_batch_slices(
            flatten_bytes(batch["text"])[1], BATCH_BYTES
        ):
            doc_ids = batch["doc_id"][batch_slice]
            ids, offsets = flatten_lists(
                create_library_encoder(definition)(batch["text"][batch_slice])
            )
            ids = np.insert(ids.astype("<u4"), offsets[1:], layout.end_id)
            offsets = offsets + np.arange(len(offsets))
            shard_indices = (tokens_written + offsets[:-1]) // layout.shard_tokens
            for start, end in pairwise(find_run_offsets(shard_indices)):
                doc_offsets = offsets[start : end + 1]
                yield int(shard_indices[start]), doc_ids[start:end], ids[
                    doc_offsets[0] : doc_offsets[-1]
                ], doc_offsets - doc_offsets[0]
            tokens_written += len(ids)


def _write_shard(
    shard: str,
    batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    layout: Layout,
    id_type: np.dtype,
) -> dict[str, int]:
    buffer = np.empty(0, id_type)
    batch_tokens = layout.sequence_length * layout.sequences_per_batch
    n_documents = n_tokens = 0
    with (
        _open_atomic_writer(
            f"{shard}.tokens.arrows", _build_sequence_batch(buffer, layout).schema
        ) as sequence_writer,
        _open_atomic_writer(
            f"{shard}.documents.arrows", _DOCUMENT_SCHEMA
        ) as doc_writer,
    ):
        for doc_ids, ids, offsets in batches:
            doc_writer.write_batch(
                pa.record_batch(
                    [doc_ids, n_tokens + offsets[:-1], np.diff(offsets)],
                    _DOCUMENT_SCHEMA,
                )
            )
            n_documents, n_tokens = n_documents + len(doc_ids), n_tokens + len(ids)
            buffer = np.concatenate([buffer, ids.astype(id_type)])
            while len(buffer) >= batch_tokens:
                sequence_writer.write_batch(
                    _build_sequence_batch(buffer[:batch_tokens], layout)
                )
                buffer = buffer[batch_tokens:]
        if len(buffer):
            sequence_writer.write_batch(_build_sequence_batch(buffer, layout))
    return {
        "n_documents": n_documents,
        "n_tokens": n_tokens,
        "n_sequences": -(-n_tokens // layout.sequence_length),
    }


def _build_sequence_batch(ids: np.ndarray, layout: Layout) -> pa.RecordBatch:
    padding = (0, -len(ids) % layout.sequence_length)
    columns = {
        "input_ids": np.pad(ids, padding, constant_values=layout.pad_id),
        "attention_mask": np.pad(np.ones(len(ids), bool), padding),
    }
    return pa.record_batch(
        {
            name: pa.FixedSizeListArray.from_arrays(values, layout.sequence_length)
            for name, values in columns.items()
        }
    )


def _read_shard_documents(shard: str, first_token: int) -> Iterator[pa.RecordBatch]:
    token_shard = TokenShard(shard)
    for batch in _open_stream_reader(f"{shard}.documents.arrows"):
        for batch_slice in iter_batch_slices(
            lengths_to_offsets(batch["n_tokens"].to_numpy()), _READ_BATCH_TOKENS
        ):
            offsets = batch["offset"][batch_slice].to_numpy()
            lengths = batch["n_tokens"][batch_slice].to_numpy()
            ids, list_offsets = token_shard.ids_between(
                offsets[0], offsets[-1] + lengths[-1]
            ).astype("<u4"), lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][batch_slice],
                    "start": first_token + offsets,
                    "n_tokens": lengths,
                    "ids_crc32": [
                        crc32(ids[start:end])
                        for start, end in pairwise(list_offsets.tolist())
                    ],
                    "token_ids": to_list_array(ids.view("<i4"), list_offsets),
                }
            )


@contextmanager
def _open_atomic_writer(
    location: str, schema: pa.Schema
) -> Iterator[pa.ipc.RecordBatchStreamWriter]:
    """Yield a stream writer for a temporary file that is moved to ``location`` only once it is complete."""
    filesystem, path = _resolve_location(location)
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/.draft-{uuid4().hex}"
    filesystem.create_dir(parent)
    with (
        filesystem.open_output_stream(temp_path) as sink,
        pa.ipc.new_stream(sink, schema) as writer,
    ):
        yield writer
    filesystem.move(temp_path, path)


def _open_stream_reader(location: str) -> pa.ipc.RecordBatchStreamReader:
    filesystem, path = _resolve_location(location)
    return pa.ipc.open_stream(filesystem.open_input_file(path))


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and path."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(use_mmap=True), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
