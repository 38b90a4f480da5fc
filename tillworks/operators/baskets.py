"""Exact item co-occurrence counts for baskets of any size.

The input is a DataFrame of distinct ``(basket, item)`` rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.frames import observe_metrics, repartition_by_keys, union_all
from tillworks.operators.joins import HotKeys, fits_broadcast, lookup_join
from tillworks.sources.scratch import stage

# Approximate limit on the number of items from one basket that a task holds or pairs.
TILE_ITEMS = 1024

# Maximum number of oversized baskets deferred per item. The rest are expanded into pairs, so counts stay exact.
MAX_HELD_BASKETS = 500

# Approximate limit on the number of pairs that a task aggregates in memory.
_PAIRS_PER_TASK = 2_000_000

# Column suffixes for both directions of a pair, as (side, other side).
BOTH_SIDES = (("a", "b"), ("b", "a"))


def find_frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the items found in at least ``min_baskets`` baskets, with their support count as ``baskets``."""
    return (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )


def filter_by_items(basket_items: DataFrame, items: DataFrame) -> DataFrame:
    """Keep only the rows whose item appears in ``items``."""
    return lookup_join(
        basket_items, items.select("item"), "item", spread_by="basket", how="left_semi"
    )


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_baskets`` baskets, with exact counts.

    Small baskets have a bounded number of pairs, which are shuffled as arrays. Oversized baskets are
    expanded only where necessary. A frequent pair must also co-occur outside each item's
    ``min_baskets - 1`` largest baskets (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006), so
    those rows are deferred and only looked up for candidate pairs found elsewhere.
    """
    size = F.col("size")
    basket_sizes, observation = observe_metrics(
        basket_items.groupBy("basket").agg(F.count("*").alias("size")),
        pairs=F.sum(F.when(size <= tile_items, size * (size - 1) / 2)),
    )
    oversized_baskets = stage(basket_sizes.where(size > tile_items))
    min_partitions = int(observation.get["pairs"] or 0) // _PAIRS_PER_TASK + 1
    if oversized_baskets.isEmpty():
        return _count_small_basket_pairs(basket_items, min_partitions).where(
            F.col("baskets") >= min_baskets
        )

    items_with_size = lookup_join(
        basket_items, oversized_baskets, "basket", spread_by="item"
    )
    oversized_rows = stage(items_with_size.where(F.isnotnull("size")))
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    deferred = stage(
        oversized_rows.withColumn("rank", F.row_number().over(size_window))
        .where(F.col("rank") <= min(min_baskets - 1, MAX_HELD_BASKETS))
        .groupBy("item")
        .agg(F.collect_list("basket").alias("held"))
    )
    is_deferred = F.coalesce(F.array_contains("held", F.col("basket")), F.lit(False))
    non_deferred = stage(
        lookup_join(oversized_rows, deferred, "item", spread_by="basket")
        .where(~is_deferred)
        .drop("held")
    )
    small_basket_pairs = _count_small_basket_pairs(
        items_with_size.where(F.isnull("size")), min_partitions
    )
    oversized_flags = stage(
        oversized_rows.groupBy("item").agg(F.lit(True).alias("may_grow"))
    )
    if fits_broadcast(oversized_flags):
        for side, _ in BOTH_SIDES:
            side_flags = oversized_flags.toDF(f"item_{side}", f"may_grow_{side}")
            small_basket_pairs = small_basket_pairs.join(
                F.broadcast(side_flags), f"item_{side}", "left"
            )
        is_candidate = (F.col("baskets") >= min_baskets) | (
            F.col("may_grow_a") & F.col("may_grow_b")
        )
        small_basket_pairs = small_basket_pairs.where(is_candidate).select(
            "item_a", "item_b", "baskets"
        )
    cooccurrences = small_basket_pairs.unionByName(
        _generate_tiled_pairs(non_deferred, tile_items).withColumn("baskets", F.lit(1))
    )
    pair_counts = cooccurrences.groupBy("item_a", "item_b").agg(
        F.sum("baskets").alias("baskets")
    )
    return _add_deferred_basket_counts(
        stage(pair_counts), deferred, non_deferred, min_baskets
    )


def frequent_sets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return itemsets of two or more ``items`` (ascending) found in at least ``min_baskets`` baskets, with counts.

    Itemsets grow by one item per pass. For each frequent itemset it contains, a basket keeps only the
    later items known to extend it to another frequent itemset, so the work shrinks with each pass.
    A basket's row holds only frequent items, whose number is bounded by the input row count divided
    by ``min_baskets``. That bound is constant if ``min_baskets`` is a fixed fraction of all baskets.
    """
    basket_items = filter_by_items(
        basket_items, stage(find_frequent_items(basket_items, min_baskets))
    )
    pairs = stage(find_frequent_pairs(basket_items, min_baskets))
    paired_items = pairs.select(
        F.explode(F.array("item_a", "item_b")).alias("item")
    ).distinct()
    level = pairs.select(
        F.array("item_a").alias("prefix"), F.col("item_b").alias("item"), "baskets"
    )
    suffixes = stage(
        _collect_basket_items(filter_by_items(basket_items, paired_items)).withColumn(
            "prefix", F.slice("items", 1, 0)
        )
    )
    levels = []
    while not levels or not level.isEmpty():
        levels.append(level)
        extensions = level.groupBy("prefix").agg(
            F.collect_list("item").alias("extensions")
        )
        extended = _explode_suffixes_distributed(suffixes, "basket", "prefix").select(
            "basket", F.array_append("prefix", F.col("item_a")).alias("prefix"), "items"
        )
        suffixes = stage(
            lookup_join(
                extended.where(F.size("items") > 1),
                extensions,
                "prefix",
                spread_by="basket",
                how="inner",
            )
            .select(
                "basket",
                "prefix",
                F.array_intersect("items", "extensions").alias("items"),
            )
            .where(F.size("items") > 1)
            .hint("rebalance")
        )
        level = stage(
            _explode_pairs(_explode_suffixes_distributed(suffixes, "prefix"))
            .groupBy(
                F.array_append("prefix", F.col("item_a")).alias("prefix"),
                F.col("item_b").alias("item"),
            )
            .agg(F.count("*").alias("baskets"))
            .where(F.col("baskets") >= min_baskets)
        )
    return union_all(levels).select(
        F.array_append("prefix", F.col("item")).alias("items"), "baskets"
    )


def _collect_basket_items(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _explode_suffixes(
    item_lists: DataFrame, *carried: str, heads: Column | str = "items"
) -> DataFrame:
    """Explode ``heads``, a prefix of each sorted array, into rows of ``item_a`` and the ``items`` after it."""
    exploded = item_lists.select(
        *carried, "items", F.posexplode(heads).alias("position", "item_a")
    )
    return exploded.select(
        *carried,
        "item_a",
        F.slice("items", F.col("position") + 2, F.size("items")).alias("items"),
    )


def _explode_suffixes_distributed(item_lists: DataFrame, *carried: str) -> DataFrame:
    """Apply :func:`_explode_suffixes` to arrays of any length, splitting long ones across tasks by item position."""
    size = F.size("items")
    chunk_size = F.ceil(TILE_ITEMS**2 / size).cast("int")
    chunk_starts = item_lists.where(size > TILE_ITEMS).withColumn(
        "start", F.explode(F.sequence(F.lit(1), size, chunk_size))
    )
    chunks = repartition_by_keys(chunk_starts, "basket", "prefix", "start").withColumns(
        {
            "heads": F.slice("items", "start", chunk_size),
            "items": F.slice("items", "start", size),
        }
    )
    short_list_suffixes = _explode_suffixes(
        item_lists.where(size <= TILE_ITEMS), *carried
    )
    return short_list_suffixes.unionByName(
        _explode_suffixes(chunks, *carried, heads="heads")
    )


def _explode_pairs(suffixes: DataFrame) -> DataFrame:
    return suffixes.withColumn("item_b", F.explode("items")).drop("items")


def _count_small_basket_pairs(
    basket_items: DataFrame, min_partitions: int
) -> DataFrame:
    """Return every item pair with its support count as ``baskets``.

    Most pairs occur once, so map-side aggregation would save little. Instead, the suffix arrays are shuffled by
    ``item_a``, then exploded and counted. Only the pairs of hot items are aggregated before the shuffle.
    """
    suffixes = _explode_suffixes(
        _collect_basket_items(repartition_by_keys(basket_items, "basket"))
    ).where(F.size("items") > 0)
    suffixes = suffixes.withColumn("item", F.col("item_a"))
    is_hot = HotKeys(basket_items, "item").is_hot("item")
    repartitioned = repartition_by_keys(
        suffixes.where(~is_hot), "item_a", at_least=min_partitions
    )
    return _count_pairs(_explode_pairs(repartitioned)).unionByName(
        _count_pairs(_explode_pairs(suffixes.where(is_hot)))
    )


def _generate_tiled_pairs(basket_items: DataFrame, tile_items: int) -> DataFrame:
    """Generate the pairs of oversized baskets by hashing items into buckets and partitioning by bucket pair (tile)."""
    num_buckets = F.ceil(F.col("size") / tile_items)
    item_lists = basket_items.groupBy(
        "basket", "size", F.pmod(F.xxhash64("item"), num_buckets).alias("strip")
    ).agg(F.collect_list("item").alias("items"))
    bucket = F.col("strip")
    item = F.col("item")
    partner = F.col("partner")
    tile_keys = ["basket", "low", "high"]
    left = item_lists.select(
        "basket", bucket, F.explode(F.sequence(bucket, num_buckets - 1)), "items"
    ).toDF(*tile_keys, "items")
    right = item_lists.select(
        "basket", F.explode(F.sequence(F.lit(0), bucket)), bucket, "items"
    ).toDF(*tile_keys, "partners")
    return (
        repartition_by_keys(left, *tile_keys)
        .join(right.hint("merge"), tile_keys)
        .select(
            (F.col("low") < F.col("high")).alias("across"),
            F.explode("items").alias("item"),
            "partners",
        )
        .select("across", item, F.explode("partners").alias("partner"))
        .where(F.col("across") | (item < partner))
        .select(
            F.least(item, partner).alias("item_a"),
            F.greatest(item, partner).alias("item_b"),
        )
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))


def _add_deferred_basket_counts(
    pair_counts: DataFrame,
    deferred: DataFrame,
    non_deferred: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Add the shared baskets deferred by either item to each pair's count and return the frequent pairs."""
    candidates = pair_counts
    for side, other in BOTH_SIDES:
        side_deferred = deferred.toDF(f"item_{side}", f"held_{side}")
        candidates = lookup_join(
            candidates,
            side_deferred,
            f"item_{side}",
            spread_by=f"item_{other}",
            keys_from=pair_counts,
        )
        candidates = candidates.withColumn(
            f"held_{side}", F.coalesce(f"held_{side}", F.array())
        )
    candidates = candidates.where(
        F.col("baskets") + F.size(F.array_union("held_a", "held_b")) >= min_baskets
    )

    deferred_by_both = F.size(F.array_intersect("held_a", "held_b"))
    partial_counts = [
        candidates.select(
            "item_a", "item_b", (F.col("baskets") + deferred_by_both).alias("baskets")
        )
    ]
    if not non_deferred.isEmpty():
        non_deferred_keys = non_deferred.select(
            F.struct("basket", "item").alias("membership")
        )
        for side, other in BOTH_SIDES:
            probes = candidates.withColumn(
                "basket", F.explode(F.array_except(f"held_{side}", f"held_{other}"))
            )
            probes = probes.withColumn(
                "membership", F.struct("basket", F.col(f"item_{other}").alias("item"))
            )
            matches = lookup_join(
                probes,
                non_deferred_keys,
                "membership",
                spread_by=f"item_{side}",
                how="left_semi",
            )
            partial_counts.append(
                matches.select("item_a", "item_b", F.lit(1).alias("baskets"))
            )
    totals = (
        union_all(partial_counts)
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )
    return totals.where(F.col("baskets") >= min_baskets)
