"""Test the general-purpose operators on skewed data, where one key accounts for a third of the rows."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, create_df, get_physical_plan, rows, settings
from tillworks.operators import baskets
from tillworks.operators.calendar import fill_missing_days
from tillworks.operators.graphs import connected_components, pagerank
from tillworks.operators.joins import HotKeys, lookup_join
from tillworks.operators.ordered import (
    add_running_aggregates,
    exact_percentile,
    compute_value_distribution,
)
from tillworks.operators.upsert import upsert, assign_surrogate_keys


@pytest.fixture
def skewed(spark):
    rng = random.Random(3)
    keys = [0 if n % 3 == 0 else rng.choice([None, *range(1, 60)]) for n in range(3000)]
    records = [(n, key, rng.randrange(-3000, 9000)) for n, key in enumerate(keys)]
    return create_df(
        spark, records, id="bigint", key="bigint", value="bigint"
    ).repartition(4)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, large_scale, skewed, how):
    lookup = create_df(
        spark,
        [(key, f"name {key}") for key in (None, 0, 0, *range(1, 40))],
        key="bigint",
        name="string",
    )
    assert_same_rows(
        lookup_join(skewed, lookup, "key", spread_by="id", how=how),
        rows(skewed.join(lookup, "key", how)),
    )


def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, large_scale, skewed
):
    joined = lookup_join(skewed, spark.range(60).toDF("key"), "key", spread_by="id")
    partition_counts = (
        joined.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("key") == 0).alias("hot"))
        .collect()
    )
    assert max(row.hot for row in partition_counts) < 300


@pytest.mark.parametrize(("partitions", "hot_rows"), [(8, 0), (20_000, 9000)])
def test_hot_key_threshold_depends_on_shuffle_partitions(spark, partitions, hot_rows):
    keys = spark.range(10_000_000).select(F.greatest("id", F.lit(8999)).alias("key"))
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        is_hot = HotKeys(keys, "key").is_hot("key")
    assert keys.where(is_hot).count() == hot_rows


def test_multiple_lookups_share_one_hot_key_sample(
    spark, large_scale, skewed, monkeypatch
):
    calls, original_sample = [], skewed.sample
    monkeypatch.setattr(
        skewed,
        "sample",
        lambda *args, seed: calls.append(seed) or original_sample(*args, seed),
    )
    hot_keys = HotKeys(skewed, "key", "value")
    for key in ("key", "value"):
        lookup_join(
            skewed, spark.range(60).toDF(key), key, spread_by="id", keys_from=hot_keys
        )
    assert len(calls) == 1


def test_small_table_is_broadcast_without_salting(spark, skewed):
    plan = get_physical_plan(
        lookup_join(skewed, spark.range(60).toDF("key"), "key", spread_by="id")
    )
    assert "BroadcastHashJoin" in plan and "_piece" not in plan


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("given_blocks", [False, True])
def test_running_aggregates_match_sequential_computation(
    spark, large_scale, skewed, by, given_blocks
):
    value = F.col("value")
    block = F.floor(F.col("id") / 100) if given_blocks else None
    actual = add_running_aggregates(
        skewed,
        by,
        ["id"],
        sums={"before": value},
        maxima={"best": value},
        totals={"all": value},
        block=block,
    )
    groups = {}
    for row in sorted(rows(skewed), key=lambda row: row["id"]):
        groups.setdefault(row["key"] if by else None, []).append(row)
    expected = []
    for records in groups.values():
        values = [record["value"] for record in records]
        expected += [
            record
            | {
                "before": sum(values[:n]),
                "best": max(values[:n], default=None),
                "all": sum(values),
            }
            for n, record in enumerate(records)
        ]
    assert_same_rows(actual, expected)


def test_percentiles_are_exact(spark, large_scale, skewed):
    percents = (1, 50, 99, 100)
    percentiles_expr = F.array(
        *(exact_percentile("value", percent) for percent in percents)
    )
    result = dict(
        compute_value_distribution(skewed, ["key"], "value")
        .groupBy("key")
        .agg(percentiles_expr)
        .collect()
    )
    input_rows = rows(skewed)
    assert len(result) == 61
    for key, actual in result.items():
        values = sorted(row["value"] for row in input_rows if row["key"] == key)
        assert actual == [
            values[-(-len(values) * percent // 100) - 1] for percent in percents
        ]


def test_upsert_updates_only_specified_columns(spark):
    schema = {"key": "int", "kept": "string", "replaced": "string"}
    existing = create_df(spark, [(1, "a", "b"), (2, None, "d")], **schema)
    incoming = create_df(spark, [(2, "x", None), (3, "y", "z")], **schema)
    assert sorted(
        map(tuple, upsert(existing, incoming, "key", ["replaced"]).collect())
    ) == [
        (1, "a", "b", "kept", False),
        (2, None, None, "updated", True),
        (3, "y", "z", "inserted", True),
    ]


def test_surrogate_keys_are_unique_and_existing_keys_are_preserved(
    spark, large_scale, skewed
):
    partially_keyed = skewed.withColumn(
        "number", F.when(F.col("id") < 500, F.col("id"))
    )
    actual = rows(
        assign_surrogate_keys(partially_keyed.repartition("id"), "number", last_id=499)
    )
    assert len({row["number"] for row in actual}) == 3000
    assert all(
        row["number"] == row["id"] if row["id"] < 500 else row["number"] > 499
        for row in actual
    )


def test_missing_days_are_filled_with_zeros(spark):
    daily = create_df(
        spark, [(date(2024, 3, 2), 7), (date(2024, 2, 28), 5)], day="date", units="int"
    )
    assert [
        row.units for row in fill_missing_days(daily, "day").orderBy("day").collect()
    ] == [5, 0, 0, 7]


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(4).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, leaf) for leaf in range(500, 700)),
        (7, 7),
        (3, 2),
        (2, 3),
    ]
    expected = (
        dict.fromkeys(range(101, 400), 100)
        | dict.fromkeys([*range(501, 700), 900], 500)
        | {3: 2}
    )
    assert (
        dict(connected_components(create_df(spark, edges, a="int", b="int")).collect())
        == expected
    )


def test_pagerank_without_broadcasts(spark, large_scale):
    rng = random.Random(5)
    weights = {
        (rng.choice([0, rng.randrange(40)]), 40 + n % 50): rng.randrange(1, 9)
        for n in range(200)
    }
    edges = create_df(
        spark,
        [(*pair, weight) for pair, weight in weights.items()],
        a="int",
        b="int",
        weight="bigint",
    )
    assert_same_rows(
        pagerank(edges, iterations=6, damping=0.7),
        brute_force.pagerank(weights, 6, 0.7),
    )


@pytest.fixture
def uneven_baskets():
    rng = random.Random(6)
    sizes = [60, 45, 45, 30, 20, 12, 11, *(rng.randrange(1, 7) for _ in range(150))]
    return [set(rng.sample(range(max(size, 14) + 5), size)) for size in sizes]


def create_basket_items_df(spark, basket_items: list[set[int]]):
    pairs = [
        (f"b{basket_id}", item)
        for basket_id, basket in enumerate(basket_items)
        for item in basket
    ]
    return create_df(spark, pairs, basket="string", item="bigint")


@pytest.mark.parametrize(
    ("min_baskets", "max_held"), [(1, 500), (3, 500), (9, 500), (5, 2)]
)
def test_pair_counts_are_exact_when_baskets_are_tiled(
    spark, monkeypatch, uneven_baskets, min_baskets, max_held
):
    monkeypatch.setattr(baskets, "MAX_HELD_BASKETS", max_held)
    actual = baskets.find_frequent_pairs(
        create_basket_items_df(spark, uneven_baskets), min_baskets, tile_items=10
    ).collect()
    expected = brute_force.count_pairs(uneven_baskets, min_baskets)
    assert sorted(((a, b), n) for a, b, n in actual) == sorted(expected.items())


@pytest.mark.parametrize("tile_items", [2, 1024])
def test_finds_frequent_itemsets_of_every_size(
    spark, uneven_baskets, monkeypatch, tile_items
):
    monkeypatch.setattr(baskets, "TILE_ITEMS", tile_items)
    basket_items = [*uneven_baskets[5:], *[{1, 2, 3, 4, 30}] * 6]
    actual = baskets.frequent_sets(
        create_basket_items_df(spark, basket_items), 6
    ).collect()
    assert sorted((tuple(items), n) for items, n in actual) == sorted(
        brute_force.find_frequent_itemsets(basket_items, 6).items()
    )
