import random
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, document, generate_text
from tests.support import assert_same_rows, rows
from tillworks.llm import chunk_dedup, queries
from tillworks.llm.arrays import flatten_bytes
from tillworks.llm.chunk_dedup import (
    Chunker,
    compute_gear_hashes,
    remove_duplicate_chunks,
)
from tillworks.sources.scratch import stage

GEAR_TABLE = [int(compute_gear_hashes(np.array([byte]))[0]) for byte in range(256)]


def chunk_texts(*texts: str, chunker: Chunker = Chunker()) -> list[bytes]:
    data, offsets = flatten_bytes(pa.array(texts))
    return [
        data[start:end].tobytes()
        for start, end in pairwise(chunker.chunks(data, offsets)[0])
    ]


def chunk_byte_by_byte(text: str, forced_size: int) -> list[bytes]:
    data = text.encode()
    hashes = list(
        accumulate(
            data, lambda state, byte: (2 * state + GEAR_TABLE[byte]) % 2**32, initial=0
        )
    )
    candidates = {
        pos: hashes[pos] for pos in range(32, len(data) - 31) if data[pos] >> 6 != 2
    }
    boundaries = [0]
    for pos, gear_hash in candidates.items():
        if pos - boundaries[-1] >= 32 and all(
            gear_hash <= candidates.get(i, gear_hash) for i in range(pos - 31, pos + 32)
        ):
            boundaries.append(pos)
    boundaries = sorted({*boundaries, len(data)})
    forced_boundaries = [
        pos
        for start, end in pairwise(boundaries)
        for pos in range(start + forced_size, end - 31, forced_size)
    ]
    boundaries += [
        max(i for i in range(pos - 3, pos + 1) if data[i] >> 6 != 2)
        for pos in forced_boundaries
    ]
    return [data[start:end] for start, end in pairwise(sorted(boundaries))]


@pytest.mark.parametrize("forced_size", [64, 256])
def test_batch_chunking_matches_byte_by_byte_reference(forced_size):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(random.Random(n), 7 * n, "fr") for n in range(20)
    ]
    expected = [
        chunk for text in texts for chunk in chunk_byte_by_byte(text, forced_size)
    ]
    assert chunk_texts(*texts, chunker=Chunker(forced_size=forced_size)) == expected


def test_repeated_word_runs_share_chunks_regardless_of_offset():
    assert set(chunk_texts("buy " * 51)) & set(chunk_texts("Do " + "buy " * 60))


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(random.Random(4), 2000)
    original_chunks = chunk_texts(text)
    assert (
        55 < len(text) / len(original_chunks) < 75
        and min(map(len, original_chunks)) >= 32
    )
    for pos in (0, 1000, 5003):
        assert (
            len(set(chunk_texts(f"{text[:pos]}+{text[pos:]}")) - set(original_chunks))
            <= 4
        )


def test_chunk_dedup_matches_sequential_reference(docs, documents, large_scale):
    seen, expected = set(), []
    for row in sorted(documents, key=lambda row: row["doc_id"]):
        chunks = chunk_texts(row["text"] or "")
        runs = [
            (is_duplicate, b"".join(run))
            for is_duplicate, run in groupby(chunks, seen.__contains__)
        ]
        retained_bytes = b"".join(
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run) < 50 and len(runs) > 1
        )
        expected.append({"doc_id": row["doc_id"], "kept": retained_bytes.decode()})
        seen.update(chunks)
    actual = rows(remove_duplicate_chunks(docs))
    assert_same_rows(actual, expected)
    for row in actual:
        assert sum(span["end"] - span["start"] for span in row["spans"]) == row[
            "n_bytes"
        ] - len(row["kept"].encode())
        assert all(
            span["end"] < next_span["start"]
            for span, next_span in pairwise(row["spans"])
        )


def test_detects_all_shared_passages_and_preserves_first_occurrences(spark, tmp_path):
    rng = random.Random(6)
    passages = [generate_text(rng, 51) for _ in range(200)]
    texts = [
        f"{generate_text(rng, rng.randrange(90))} {passage} {generate_text(rng, 40)}"
        for passage in passages * 2
    ]
    create_docs_df(spark, [document(*pair) for pair in enumerate(texts)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = rows(queries.repeated_chunk_removal(spark, str(tmp_path)))
    assert sorted(row["doc_id"] for row in actual if row["n_removed"]) == list(
        range(200, 400)
    )


def test_preserves_identical_rows_and_orders_null_ids_last(spark):
    text = generate_text(random.Random(7), 60)
    actual = rows(
        remove_duplicate_chunks(
            create_docs_df(spark, [document(doc_id, text) for doc_id in (None, 3, 3)])
        )
    )
    assert sorted(((row["doc_id"], row["kept"]) for row in actual), key=str) == [
        (3, text),
        (3, text),
        (None, ""),
    ]


def test_rows_sharing_an_id_aggregate_only_their_own_digests(spark, monkeypatch):
    staged_rows = []
    monkeypatch.setattr(
        chunk_dedup, "stage", lambda df: staged_rows.extend(rows(df)) or stage(df)
    )
    texts = [generate_text(random.Random(seed), 60) for seed in range(40)]
    pairs = [
        *enumerate(texts),
        *((None, text) for text in texts),
        *[(99, texts[0])] * 40,
    ]
    actual = rows(
        remove_duplicate_chunks(
            create_docs_df(spark, [document(*pair) for pair in pairs])
        )
    )
    assert sorted(row["kept"] for row in actual) == [""] * 80 + sorted(texts)
    assert max(len(row["digests"]) for row in staged_rows) == max(
        len(chunk_texts(text)) for text in texts
    )


def test_empty_input(spark, empty_corpus):
    assert rows(queries.repeated_chunk_removal(spark, empty_corpus)) == []
