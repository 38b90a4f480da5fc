import json
import random
from hashlib import sha256
from itertools import count, cycle, islice

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    document,
    library_ids,
    library_tokenizer,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, get_physical_plan, rows
from tillworks.llm import bpe, queries
from tillworks.llm.tokenizing import (
    DEFAULT_TOKENIZER,
    CachingEncoder,
    create_library_encoder,
)
from tillworks.llm.transducers import MergeTransducer

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"

any_text = st.lists(
    st.text() | st.sampled_from([" ", "\n", "'s", "<|endoftext|>", "́", "Σ"])
).map("".join)


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, BYTE_LEVEL_TOKENIZER])
def encoders(request):
    tokenizer = library_tokenizer(request.param)
    return tokenizer, tokenizer.to_str(), bpe.StreamingEncoder(tokenizer)


def test_round_trip_digests_match_tokenizers_library(spark, corpus, documents):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids := library_ids(row["text"])),
            "ids_sha256": sha256(np.array(ids, "<u4")).hexdigest(),
            "decoded_sha256": sha256(
                library_tokenizer().decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }
        for row in documents
    ]
    result_df = queries.bpe_round_trip(spark, corpus)
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(result_df, expected)


def test_byte_level_round_trip_is_lossless(spark):
    docs = create_docs_df(spark, [document(None, text) for text in EDGE_CASE_TEXTS])
    actual = rows(
        bpe.decode(
            bpe.encode(docs, get_tokenizer_path(BYTE_LEVEL_TOKENIZER)),
            get_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        )
    )
    assert [row["decoded"] for row in actual] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert [row["token_ids"] for row in actual] == [
        library_ids(text, BYTE_LEVEL_TOKENIZER) for text in EDGE_CASE_TEXTS
    ]


def test_readable_decoding_skips_null_and_unknown_ids(spark):
    encoded_df = spark.createDataFrame(
        [([-1, *library_ids("Déjà  vu"), None, 10**6],), (None,)],
        "token_ids array<int>",
    )
    assert [
        row["decoded"]
        for row in rows(bpe.decode(encoded_df.coalesce(1), readable=True))
    ] == ["déjà vu ", ""]


@settings(deadline=None, database=None, max_examples=300)
@given(any_text)
def test_encode_and_decode_match_tokenizers_library(encoders, text):
    tokenizer, definition, encoder = encoders
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert list(encoder.encode(text)) == ids
    assert create_library_encoder(definition)(
        pa.array(["x", text])[1:]
    ).to_pylist() == [ids]
    # Skip the first id and feed the rest one at a time to exercise split and incomplete multi-byte characters.
    decoder = bpe.create_decoder(definition)
    decoded = (
        "".join(decoder.feed(np.array([token_id])) for token_id in ids[1:])
        + decoder.finish()
    )
    assert decoded == tokenizer.decode(ids[1:], skip_special_tokens=False)


@pytest.mark.parametrize("seed", range(40))
def test_streaming_matches_batch_merge_for_random_merge_rules(seed):
    rng, merge_rules = random.Random(seed), {}
    while len(merge_rules) < 12:
        merge_rules.setdefault(
            (
                rng.randrange(3 + len(merge_rules) // 2),
                rng.randrange(3 + len(merge_rules) // 2),
            ),
            3 + len(merge_rules),
        )
    transducer = MergeTransducer(
        [(*pair, merged) for pair, merged in merge_rules.items()]
    )
    symbols = rng.choices(range(3), k=1500)
    assert transducer.buffer_size < 100
    assert list(transducer.transduce(symbols)) == transducer.merge(symbols)


def test_lookahead_covers_merge_cascade_triggered_by_last_symbol():
    transducer = MergeTransducer(
        [(left, left + 1, 100 + left) for left in reversed(range(9))]
    )
    assert transducer.lookahead == 9
    assert transducer.merge(range(9))[0] == 0 and transducer.merge(range(10))[0] == 100


def test_emits_tokens_incrementally_on_unbounded_input():
    transducer = MergeTransducer([(0, 1, 2), (2, 2, 3)])
    read_counter = count()
    infinite_stream = (symbol for symbol, _ in zip(cycle([0, 1]), read_counter))
    assert list(islice(transducer.transduce(infinite_stream), 50)) == [3] * 50
    assert next(read_counter) <= 200 + transducer.buffer_size


def test_streaming_rejects_out_of_order_merges_and_dropout():
    with pytest.raises(ValueError, match="after using it"):
        MergeTransducer([(2, 0, 3), (0, 1, 2)])
    definition = json.loads(library_tokenizer().to_str())
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.StreamingEncoder(Tokenizer.from_str(json.dumps(definition)))


def test_full_cache_evicts_rare_pieces_without_changing_output():
    cache_misses = []

    def encode_as_lengths(pieces: pa.Array) -> pa.Array:
        cache_misses.extend(pieces.to_pylist())
        return pa.array(
            [[len(piece)] for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    encoder = CachingEncoder(encode_as_lengths, capacity=200)
    for length in [*range(1, 30)] * 2:
        assert encoder.encode(pa.array([f"the {'x' * length} the"])).to_pylist() == [
            [3, length, 3]
        ]
    assert cache_misses.count("the") == 1 and cache_misses.count("xxx") == 2


def test_empty_input(spark, empty_corpus):
    assert rows(queries.bpe_round_trip(spark, empty_corpus)) == []
