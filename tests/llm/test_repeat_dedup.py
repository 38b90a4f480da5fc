import random
from hashlib import sha256
from itertools import compress, groupby

import numpy as np
import pytest

from tests.llm.corpus import create_docs_df, document, generate_text
from tests.support import assert_same_rows, get_physical_plan, rows
from tillworks.llm import queries
from tillworks.llm.arrays import lengths_to_offsets
from tillworks.llm.repeat_dedup import remove_duplicate_substrings
from tillworks.llm.run_length_index import RunLengthIndex, Texts


def brute_force_remove_repeats(documents: list[dict], length: int) -> list[dict]:
    seen, results = set(), []
    for row in sorted(documents, key=lambda row: row["doc_id"]):
        data = (row["text"] or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        keep_mask = [True] * len(data)
        for start in (start for start, window in enumerate(windows) if window in seen):
            keep_mask[start : start + length] = [False] * length
        seen.update(windows)
        removed_runs = [
            list(run)
            for keep, run in groupby(range(len(data)), keep_mask.__getitem__)
            if not keep
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in removed_runs]
        kept_bytes = bytes(compress(data, keep_mask))
        results.append(
            {
                "doc_id": row["doc_id"],
                "n_bytes": len(data),
                "spans": spans,
                "kept": kept_bytes,
            }
        )
    return results


def laid_out(texts: list[bytes], groups: list[int]) -> tuple[np.ndarray, Texts]:
    offsets = lengths_to_offsets([len(text) for text in texts])
    return np.frombuffer(b"".join(texts), np.uint8), Texts(
        offsets[:-1], np.diff(offsets), np.array(groups)
    )


def test_removal_stats_match_brute_force(spark, corpus, documents):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": sha256(row["kept"]).hexdigest(),
        }
        for row in brute_force_remove_repeats(documents, 50)
    ]
    result = queries.repeated_string_removal(spark, corpus)
    assert_same_rows(result, expected)
    assert get_physical_plan(result).partition("Initial Plan")[0].count("FileScan") == 1


def test_splitting_hot_shards_preserves_results(docs, documents, large_scale):
    assert_same_rows(
        remove_duplicate_substrings(docs, max_shard_copies=3, block_bytes=9000),
        brute_force_remove_repeats(documents, 50),
    )


@pytest.mark.parametrize("length", [16, 17, 23])
def test_low_entropy_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    documents = [
        document(n, "".join(rng.choices("ab", [3, 1], k=rng.randrange(400))))
        for n in range(150)
    ]
    result = remove_duplicate_substrings(
        create_docs_df(spark, documents), length, max_shard_copies=40
    )
    assert_same_rows(result, brute_force_remove_repeats(documents, length))


def test_matches_never_span_documents_and_require_lower_doc_id(spark):
    text, other = (generate_text(random.Random(seed), 20)[:60] for seed in (1, 2))
    pairs = [
        (1, text[:30]),
        (2, text[30:]),
        (3, text * 2),
        (3, text * 2),
        (None, text),
        (None, other),
        (None, other),
    ]
    actual = rows(
        remove_duplicate_substrings(
            create_docs_df(spark, [document(*pair) for pair in pairs])
        )
    )
    assert len(actual) == len(pairs)
    assert [(row["doc_id"], row["kept"]) for row in actual if row["spans"]] == [
        (None, b"")
    ]


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_agree_with_brute_force(seed):
    rng = random.Random(seed)
    alphabet = [0, 255, 97, 98][: 2 + seed % 3]
    cap = rng.choice([3, 9, 200])
    texts = [
        bytes(rng.choices(alphabet, k=rng.randint(1, 25))) * rng.randint(1, 4)
        for _ in range(24)
    ]
    texts[5] = texts[0][1:] + b"?" + texts[2]
    groups = [i // 6 for i in range(24)]
    is_indexed = np.arange(24) % 2 == 0
    data, spans = laid_out(texts, groups)
    actual = RunLengthIndex(data, spans.where(is_indexed), cap).matching_statistics(
        spans.where(~is_indexed)
    )

    def find_longest_match_length(suffix: bytes, group: int) -> int:
        indexed_texts = texts[6 * group : 6 * group + 6 : 2]
        return max(
            size
            for size in range(len(suffix) + 1)
            if any(suffix[:size] in text for text in indexed_texts)
        )

    patterns = zip(texts[1::2], groups[1::2], strict=True)
    expected = [
        find_longest_match_length(text[i : i + cap], group)
        for text, group in patterns
        for i in range(len(text))
    ]
    assert actual.tolist() == expected


def test_duplicate_texts_add_at_most_two_runs():
    text = generate_text(random.Random(3), 100).encode()
    single_index, duplicated_index = (
        RunLengthIndex(*laid_out([text] * copies, [0] * copies), 50)
        for copies in (1, 200)
    )
    assert duplicated_index.n_runs <= single_index.n_runs + 2


def test_empty_corpus(spark, empty_corpus):
    assert rows(queries.repeated_string_removal(spark, empty_corpus)) == []
