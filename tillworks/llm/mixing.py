"""Data mixing to target weights, by allocating a token budget down a hierarchy of domains, languages and sources.

Each node splits its budget among its children by weight. A child with too few tokens is capped at its supply, and
the shortfall is redistributed to its siblings by weight. Only a shortfall of the whole subtree moves to the parent's
siblings. Each leaf is then sampled in epochs, each in its own seeded order, until its budget is reached.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup_join
from tillworks.operators.ordered import add_running_aggregates
from tillworks.sources.scratch import ScratchDir, stage

HIERARCHY_LEVELS = ("domain", "lang", "source")

# Weights are scaled to integer millionths, so that budgets are whole token counts that sum exactly.
_WEIGHT_UNITS = 1_000_000


@dataclass(frozen=True)
class MixtureConfig:
    """Weights and token budget for sampling a corpus.

    ``domains`` maps each source to its domain; unmapped sources use ``default_domain``. Weights are relative among
    siblings. A node's weight is looked up by path (``"web/en"``), then by name (``"en"``), and defaults to 1;
    a weight of 0 excludes the node. The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of all
    tokens. No document is sampled more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "other"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = chain.from_iterable(level.values() for level in self.weights)
        if (
            min(self.total_tokens or 0, self.corpus_share, self.max_epochs, *weights)
            < 0
        ):
            raise ValueError("weights, budget and epochs cannot be negative")

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        """The weight mappings, in ``HIERARCHY_LEVELS`` order."""
        return self.domain_weights, self.lang_weights, self.source_weights


def plan_mixture(sized_docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each leaf's token budget and last-epoch cutoff from ``doc_id``, ``lang``, ``source`` and ``n_tokens``.

    Returns one row per ``leaf``: ``n_docs``, ``n_tokens``, ``budget`` and the ``full_epochs`` that fit in the budget.
    A remaining partial epoch ends at sort key ``last_place``, taking ``last_tokens`` from the document there. The
    budgets sum to the configured total, or to all that the corpus can supply if that is less.

    A null language or source is a separate node with weight 1, and a null token count is treated as 0.
    """
    length = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0))
    with ScratchDir(sized_docs.sparkSession) as scratch:
        sizes = scratch.stage(
            sized_docs.select("doc_id", _leaf_key(config), length.alias("length"))
        )
        totals = F.count("*").alias("n_docs"), F.sum("length").alias("n_tokens")
        leaves = scratch.stage(
            _with_token_budgets(
                scratch.stage(sizes.groupBy("leaf").agg(*totals)), config
            )
        )
        return stage(
            leaves.join(
                _find_epoch_cutoffs(sizes, leaves, config.seed, scratch), "leaf", "left"
            ).drop("remainder")
        )


def sample_mixture(
    docs: DataFrame, plan: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Sample ``docs`` according to the plan, emitting each row once per epoch in which it is selected.

    Returns the input row as the struct ``document``, with its ``domain``, zero-based ``epoch``, ``place`` (its sort
    key in that epoch) and ``token_limit``. The limit is null except for the document that exhausts a leaf's budget;
    truncating it to the limit meets the budget exactly. Rows in a leaf with the same id, or a null id, share a sort
    key and are sampled together. Texts are not shuffled as long as the plan is within the broadcast threshold.
    """
    keyed_docs = docs.select(
        "doc_id", _leaf_key(config), F.struct("*").alias("document")
    )
    cutoffs = plan.select("leaf", "full_epochs", "last_place", "last_tokens")
    in_last_epoch = F.col("epoch") == F.col("full_epochs")
    return (
        lookup_join(keyed_docs, cutoffs, "leaf", spread_by="doc_id", how="inner")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "full_epochs")))
        .withColumn("place", _place(config.seed, "epoch"))
        .where(~in_last_epoch | (F.col("place") <= F.col("last_place")))
        .select(
            "document",
            "leaf.domain",
            "epoch",
            "place",
            F.when(
                in_last_epoch & (F.col("place") == F.col("last_place")),
                F.col("last_tokens"),
            ).alias("token_limit"),
        )
    )


def _leaf_key(config: MixtureConfig) -> Column:
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    domain = F.coalesce(
        _map_lookup(config.domains, source), F.lit(config.default_domain)
    )
    return F.struct(
        domain.alias("domain"), lang.alias("lang"), source.alias("source")
    ).alias("leaf")


def _place(seed: int, epoch_col: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(epoch_col).cast("bigint"), "doc_id")


def _map_lookup(mapping: Mapping, key: Column) -> Column:
    entries = map(F.lit, chain.from_iterable(mapping.items()))
    return F.try_element_at(F.create_map(*entries), key) if mapping else F.lit(None)


def _ancestor_key(depth: int) -> Column:
    """Build a null-safe struct join key for a leaf's ancestor at ``depth``, where 0 is the root."""
    return F.struct(
        F.lit(depth).alias("depth"),
        *(f"leaf.{level}" for level in HIERARCHY_LEVELS[:depth]),
    )


def _node_weight(config: MixtureConfig, depth: int) -> Column:
    weights = {
        name: round(weight * _WEIGHT_UNITS)
        for name, weight in config.weights[depth - 1].items()
    }
    names = [F.col(f"leaf.{level}") for level in HIERARCHY_LEVELS[:depth]]
    path = F.array_join(F.array(*names), "/", "")
    return F.coalesce(
        _map_lookup(weights, path),
        _map_lookup(weights, names[-1]),
        F.lit(_WEIGHT_UNITS),
    ).cast("bigint")


def _with_token_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``budget``, and split it into ``full_epochs`` and a ``remainder``."""
    total = config.total_tokens
    if total is None:
        total = round(
            config.corpus_share * (leaves.agg(F.sum("n_tokens")).first()[0] or 0)
        )
    depths = range(1, len(HIERARCHY_LEVELS) + 1)
    has_positive_weight = (
        F.least(*(_node_weight(config, depth) for depth in depths)) > 0
    )
    eligible_leaves = leaves.where(has_positive_weight & (F.col("n_tokens") > 0))
    budgets = None
    for depth in depths:
        nodes = eligible_leaves.groupBy(
            _ancestor_key(depth - 1).alias("parent"),
            _ancestor_key(depth).alias("node"),
            _node_weight(config, depth).alias("weight"),
        ).agg((F.sum("n_tokens") * config.max_epochs).alias("supply"))
        children = (
            nodes.withColumn("budget", F.lit(total))
            if budgets is None
            else nodes.join(budgets, "parent")
        )
        budgets = _allocate_parent_budget(children).withColumnRenamed("node", "parent")
    budget = F.coalesce("budget", F.lit(0))
    epoch_tokens = F.greatest("n_tokens", F.lit(1))
    return (
        leaves.withColumn("parent", _ancestor_key(len(HIERARCHY_LEVELS)))
        .join(budgets, "parent", "left")
        .withColumns(
            {"budget": budget, "full_epochs": _integer_divide(budget, epoch_tokens)}
        )
        .withColumn("remainder", budget % epoch_tokens)
        .drop("parent")
    )


def _allocate_parent_budget(children: DataFrame) -> DataFrame:
    """Allocate each ``node`` a share of its parent's ``budget`` by ``weight``, capped at its ``supply``.

    Uses water-filling: sorting by ascending supply per weight puts the capped nodes first. A node is capped if
    its supply is within its share of the budget that would remain if all preceding nodes were capped.
    """
    budget = F.col("budget")
    supply = F.col("supply")
    weight = F.col("weight")
    sibling_window = Window.partitionBy("parent").orderBy(
        _to_decimal(supply) / _to_decimal(weight), "node"
    )
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget_left = budget - F.sum(supply).over(running_window) + supply
    weight_left = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    flagged = children.withColumn(
        "short",
        _to_decimal(supply) * _to_decimal(weight_left)
        <= _to_decimal(budget_left) * _to_decimal(weight),
    )

    is_capped = F.col("short")
    residual = _to_decimal(
        budget - F.sum(F.when(is_capped, supply).otherwise(0)).over(full_window)
    )
    uncapped_weight = F.sum(F.when(~is_capped, weight))
    cum_weight = uncapped_weight.over(running_window)
    total_weight = _to_decimal(uncapped_weight.over(full_window))
    share = _integer_divide(
        residual * _to_decimal(cum_weight), total_weight
    ) - _integer_divide(residual * _to_decimal(cum_weight - weight), total_weight)
    return flagged.select(
        "node", F.when(is_capped, supply).otherwise(share).alias("budget")
    )


def _find_epoch_cutoffs(
    sizes: DataFrame, leaves: DataFrame, seed: int, scratch: ScratchDir
) -> DataFrame:
    """Find the sort key in each leaf's last epoch at which the running token total reaches ``remainder``.

    A leaf with n documents is summed in about sqrt(n) blocks, keyed by the leading bits of the sort key.
    """
    partial_epoch_leaves = leaves.where(F.col("remainder") > 0)
    block_bits = F.greatest(F.ceil(F.log2("n_docs") / 2), F.lit(1)).cast("int")
    lengths = scratch.stage(
        lookup_join(
            sizes, partial_epoch_leaves, "leaf", spread_by="doc_id", how="inner"
        )
        .withColumn("place", _place(seed, "full_epochs"))
        .withColumn(
            "block", F.call_function("shiftright", F.col("place"), 64 - block_bits)
        )
        .groupBy("leaf", "remainder", "block", "place")
        .agg(F.sum("length").alias("length"))
    )
    remaining_tokens = F.col("remainder") - F.col("before")
    return (
        add_running_aggregates(
            lengths,
            ["leaf"],
            ["place"],
            sums={"before": F.col("length")},
            block=F.col("block"),
        )
        .where(remaining_tokens.between(1, F.col("length")))
        .select(
            "leaf",
            F.col("place").alias("last_place"),
            remaining_tokens.alias("last_tokens"),
        )
    )


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal, so that the product of two counts is exact."""
    return count.cast("decimal(18,0)")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
