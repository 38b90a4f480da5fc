"""Prefilters affect only which rows are shuffled, never the result, even when the filter is saturated."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, measured
from tillworks.operators import sieves
from tillworks.sources.scratch import ScratchDir

KEYS = [*range(300), None, None, 3, 3, 4, 200]


@pytest.fixture(params=[1, 20], ids=["full", "roomy"])
def keyed(request, spark, large_scale, monkeypatch):
    monkeypatch.setattr(sieves, "_ADDRESS_BITS", request.param)
    return create_df(spark, list(enumerate(KEYS)), id="bigint", key="bigint")


def test_duplicate_keys_are_never_classified_as_unique(keyed):
    unique_rows, candidate_rows = (
        df.collect() for df in sieves.split_duplicate_candidates(keyed, ["key"])
    )
    assert sorted(map(tuple, unique_rows + candidate_rows)) == list(enumerate(KEYS))
    assert len(unique_rows) > 250 and all(
        KEYS.count(row.key) == 1 for row in unique_rows
    )


@pytest.mark.parametrize("nulls", [[], [None]])
def test_membership_flag_is_independent_of_hint(spark, keyed, nulls):
    members = [3, *range(0, 400, 3), *nulls]
    members_df = create_df(spark, [(key,) for key in members], key="bigint")
    flagged_df = sieves.flag_key_membership(
        keyed, members_df, "key", "is_member", likely=F.col("id") % 2 == 0
    )
    assert_same_rows(
        flagged_df,
        [
            {"id": n, "key": key, "is_member": key in members}
            for n, key in enumerate(KEYS)
        ],
    )


@pytest.mark.parametrize("guess", [True, False])
def test_membership_distinguishes_keys_across_bigint_range(spark, large_scale, guess):
    keys = [
        None,
        -(2**63),
        1 - 2**63,
        -65,
        -64,
        -63,
        -1,
        0,
        1,
        63,
        64,
        2**32,
        2**63 - 2,
        2**63 - 1,
    ]
    keys_df, members_df = (
        create_df(spark, [(key,) for key in values], key="bigint")
        for values in (keys, keys[1::2])
    )
    flagged_df = sieves.flag_key_membership(
        keys_df, members_df, "key", "is_member", likely=F.lit(guess)
    )
    assert_same_rows(
        flagged_df, [{"key": key, "is_member": key in keys[1::2]} for key in keys]
    )


def test_membership_shuffles_few_rows_for_consecutive_keys(
    spark, tmp_path, large_scale
):
    df = spark.range(100_000)
    with measured(spark, tmp_path) as shuffle_metrics:
        flagged_df = sieves.flag_key_membership(
            df, df.where("id % 1000 != 0"), "id", "is_member", likely=F.lit(True)
        )
        unmatched_rows = flagged_df.where(~F.col("is_member")).collect()
    assert sorted(row.id for row in unmatched_rows) == list(range(0, 100_000, 1000))
    assert shuffle_metrics.rows < 10_000


def test_prefilter_keeps_all_rows_with_unknown_keys(spark, keyed):
    known_df = create_df(
        spark, [(key,) for key in (None, 4, *range(4, 290))], key="bigint"
    )
    with ScratchDir(spark) as scratch:
        candidate_keys = [
            row.key
            for row in sieves.prefilter_unknown_keys(
                keyed, known_df, "key", scratch
            ).collect()
        ]
    assert {None, *range(4), *range(290, 300)} <= set(candidate_keys)
    assert len(candidate_keys) < 50 and all(
        candidate_keys.count(key) == KEYS.count(key) for key in candidate_keys
    )
