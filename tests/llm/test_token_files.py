from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import create_docs_df, document, library_ids
from tests.support import LARGE_SCALE_CONF, assert_same_rows, rows, settings
from tillworks.llm import queries
from tillworks.llm.token_files import (
    Layout,
    TokenSequences,
    TokenShard,
    read_token_files,
    write_token_files,
)

SMALL_LAYOUT = Layout(
    sequence_length=64, sequences_per_batch=5, shard_tokens=9000, pad_id=7
)


@pytest.fixture(scope="module")
def expected(documents) -> list[dict]:
    start, records = 0, []
    for row in sorted(documents, key=itemgetter("doc_id")):
        ids = [*library_ids(row["text"]), 1]
        metadata = {
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": crc32(np.array(ids, "<u4")),
        }
        records.append({"doc_id": row["doc_id"], **metadata, "token_ids": ids})
        start += len(ids)
    return records


@pytest.fixture(scope="module")
def written(spark, documents, tmp_path_factory) -> tuple[str, list[dict]]:
    folder = str(tmp_path_factory.mktemp("tokens") / "5% of é")
    with settings(spark, LARGE_SCALE_CONF):
        manifest = rows(
            write_token_files(
                create_docs_df(spark, documents), folder, layout=SMALL_LAYOUT
            )
        )
    return folder, sorted(manifest, key=itemgetter("shard"))


def test_offsets_and_checksums(spark, corpus, expected):
    expected_metadata = [
        {name: value for name, value in row.items() if name != "token_ids"}
        for row in expected
    ]
    assert_same_rows(queries.packed_token_files(spark, corpus), expected_metadata)


def test_round_trip_over_many_shards(spark, written, expected):
    folder, manifest = written
    assert len(manifest) > 8
    assert_same_rows(read_token_files(spark, folder), expected)


def test_sequences_have_fixed_length_and_only_padding_is_masked(written, expected):
    folder, manifest = written
    tokens, n_sequences = [], 0
    for entry in manifest:
        shard = TokenShard(f"{folder}/{entry['shard']}")
        assert (entry["first_token"], entry["first_sequence"]) == (
            len(tokens),
            n_sequences,
        )
        n_sequences += len(shard)
        for ids, mask in shard:
            assert ids.shape == (64,) and ids.dtype == np.uint16
            assert set(ids[~np.asarray(mask)]) <= {7}
            tokens += ids[np.asarray(mask)].tolist()
    assert tokens == [token for row in expected for token in row["token_ids"]]


def test_random_access_is_zero_copy(written):
    folder, manifest = written
    allocated_before = pa.total_allocated_bytes()
    shard = TokenShard(f"{folder}/{manifest[0]['shard']}")
    (ids, _), (reread_ids, _) = shard[-2], shard[len(shard) - 2]
    assert (
        np.shares_memory(ids, reread_ids)
        and pa.total_allocated_bytes() <= allocated_before
    )


def test_sequences_support_random_access_across_shards(written, expected):
    sequences = TokenSequences(written[0], open_shards=2)
    by_index = {
        i: sequences[i] for i in np.random.default_rng(1).permutation(len(sequences))
    }
    tokens = [
        token
        for _, (ids, mask) in sorted(by_index.items())
        for token in ids[np.asarray(mask)].tolist()
    ]
    assert tokens == [token for row in expected for token in row["token_ids"]]
    assert np.shares_memory(sequences[-1][0], sequences[len(sequences) - 1][0])


def test_empty_input_writes_no_sequences(spark, target):
    write_token_files(create_docs_df(spark, []), target)
    assert list(TokenSequences(target)) == []


def test_round_trip_with_duplicate_and_null_doc_ids_and_wide_token_ids(spark, target):
    pairs = [(None, "c"), (2, "b"), (2, "a"), (2, "a"), (1, None)]
    write_token_files(
        create_docs_df(spark, [document(*pair) for pair in pairs]),
        target,
        layout=Layout(end_id=70_000),
    )
    actual = sorted(rows(read_token_files(spark, target)), key=itemgetter("start"))
    assert [(row["doc_id"], row["token_ids"]) for row in actual] == [
        (doc_id, [*library_ids(text), 70_000]) for doc_id, text in reversed(pairs)
    ]


def test_write_fails_if_folder_exists(spark, written):
    with pytest.raises(FileExistsError):
        write_token_files(create_docs_df(spark, []), written[0])


def test_empty_corpus(spark, empty_corpus):
    assert rows(queries.packed_token_files(spark, empty_corpus)) == []
