"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Compute the document frequency of every shingle and sort each set rarest first. A set whose prefix contains
   only shingles unique to it cannot match any other set, and is pruned.
2. Collapse sets of equal size that differ only in their unique shingles, such as copies or templated pages.
   They have the same overlap with any other set.
3. For each prefix shingle, choose one set containing it as its *host*, which serves as the partition key. A set
   is shuffled once to each of its hosts, and near duplicates usually have just one.
4. Join the sets of each host with :class:`~tillworks.llm.set_index.SetIndex`. Groups too large for one task are
   split into tiles and joined pairwise. Tasks return a spanning forest and counts, never the matching pairs.

Shingles are compared by 64-bit hashes, so two sets of n shingles have a collision probability of n^2 / 2^64.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillworks.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    flatten_lists,
    hashed,
    to_list_array,
    concat_ranges,
)
from tillworks.llm.census import BLOCK_BYTES, CorpusBlocks, DuplicateFingerprints
from tillworks.llm.set_index import SetIndex, prefix_length
from tillworks.operators.frames import repartition_by_keys
from tillworks.operators.graphs import connected_components
from tillworks.operators.joins import lookup_join
from tillworks.sources.scratch import ScratchDir, stage

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# A tile holds about this many sets, or fewer if they have over ``_TILE_SET_TOKENS`` shingles on average.
TILE_SETS = 1024
_TILE_SET_TOKENS = 512
_BYTES_PER_WORD = 6

_SETS = "doc_id bigint, n_shingles bigint, digest binary, tokens array<bigint>"
_LINKS = "digest binary, set_id bigint, linked_id bigint, n_links bigint"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    *,
    tile_sets: int = TILE_SETS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets satisfy ``100 * intersection >= min_percent * union``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (its set size), ``component_id`` (the smallest id in
    its connected component) and ``n_links`` (the number of other rows it matches). Text is split into words on
    ASCII whitespace, with A-Z lowercased. The two keyword-only arguments affect only how work is partitioned.

    A text with too few words becomes a single shingle. Rows with null text, no words or a null id match
    nothing. Rows that share an id are each compared by their own text, but may merge their components.
    Other columns are ignored, and empty input gives empty output.
    """
    if shingle_words < 1 or not 1 <= min_percent <= 100:
        raise ValueError(
            "shingles need at least one word, and min_percent must lie between 1 and 100"
        )
    ordered_sets = CorpusBlocks.deal(docs, block_bytes).with_repeats(
        lambda block: (build_shingle_sets(block["text"], shingle_words)[0], None),
        _BYTES_PER_WORD,
        partial(_build_ordered_sets, words=shingle_words, percent=min_percent),
        _SETS,
    )
    with ScratchDir(docs.sparkSession) as scratch:
        sets = scratch.stage(ordered_sets)
        candidates = sets.where(F.col("digest").isNotNull())
        counts = candidates.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
        )
        distinct_sets = (
            candidates.where(F.size("tokens") > 0)
            .drop("doc_id")
            .dropDuplicates(["digest"])
        )
        collapsed_sets = scratch.stage(
            distinct_sets.withColumn("listed", F.size("tokens")).join(counts, "digest")
        )
        cells = _cells(collapsed_sets, min_percent, tile_sets, scratch)
        by_cell = repartition_by_keys(cells, "host", "low", "high").groupBy(
            "host", "low", "high"
        )
        links = scratch.stage(
            by_cell.applyInArrow(lambda cell: _join_cell(cell, min_percent), _LINKS)
        )
        components = stage(_assign_components(collapsed_sets, links, min_percent))
        doc_digests = stage(sets.drop("tokens"))
    return lookup_join(doc_digests, components, "digest", spread_by="doc_id").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_near_duplicates` component, columns unchanged.

    Rows that share an id are kept or dropped together, and rows with a null id are always kept.
    """
    components = find_near_duplicates(docs, shingle_words, min_percent)
    duplicate_ids = stage(
        components.where(F.col("component_id") < F.col("doc_id")).select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def build_shingle_sets(
    texts: pa.ChunkedArray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a flat array and its offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    encoded = word_lists.values.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    lengths = np.diff(lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()])

    # Zero-pad each text so that a short one still produces one full shingle.
    starts = lengths_to_offsets(lengths + words - 1)
    padded = np.zeros(starts[-1] + words - 1, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[
        encoded.indices.to_numpy()[is_word]
    ]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(words):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    counts = np.maximum(lengths - words + 1, lengths > 0)
    shingles = hashed(rolling_hashes[concat_ranges(starts[:-1], counts)])
    bounds = lengths_to_offsets(counts)

    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_new = shingles != np.roll(shingles, 1)
    is_new[bounds[:-1][counts > 0]] = True
    return shingles[is_new], lengths_to_offsets(is_new)[bounds]


def _build_ordered_sets(
    docs: pa.Table, repeats: DuplicateFingerprints, words: int, percent: int
) -> pa.Table:
    """Return each document's set size and, for match candidates, a ``digest`` of that size and its ``tokens``.

    ``tokens`` holds the shingles shared with other documents, rarest first. Within a block, it is populated
    only for the first row with each digest.
    """
    shingles, bounds = build_shingle_sets(docs["text"], words)
    frequencies, _ = repeats.look_up(shingles)
    sizes = np.diff(bounds)
    n_unique = np.diff(lengths_to_offsets(frequencies == 1)[bounds])
    is_candidate = (n_unique < np.minimum(prefix_length(sizes, percent), sizes)) & docs[
        "doc_id"
    ].is_valid().to_numpy()
    digests = [None] * len(sizes)
    tokens = [shingles[:0]] * len(sizes)
    seen = set()
    for row in np.flatnonzero(is_candidate).tolist():
        doc_slice = slice(bounds[row], bounds[row + 1])
        shared_shingles = shingles[doc_slice][
            np.argsort(frequencies[doc_slice], kind="stable")[n_unique[row] :]
        ]
        digests[row] = digest = xxh3_128_digest(shared_shingles, seed=int(sizes[row]))
        if digest not in seen:
            seen.add(digest)
            tokens[row] = shared_shingles
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "tokens": to_list_array(
                np.concatenate(tokens).view(np.int64),
                lengths_to_offsets(list(map(len, tokens))),
            ),
        }
    )


def _cells(
    sets: DataFrame, percent: int, tile_sets: int, scratch: ScratchDir
) -> DataFrame:
    """Replicate each set to every join cell (``host``, ``low``, ``high``) that involves its ``tile``.

    ``hosted`` lists the positions of the set's prefix shingles assigned to that host. A shingle's host is the set
    with the fewest unique shingles. Among near duplicates that is the original, whose prefix covers the others'.
    """
    n_unique = F.col("n_shingles") - F.col("listed")
    prefix = F.slice(
        "tokens",
        1,
        (F.expr(f"n_shingles * {100 - percent} div 100") + 1 - n_unique).cast("int"),
    )
    postings = sets.select(
        "digest", n_unique.alias("n_unique"), "listed", prefix.alias("prefix")
    ).select(
        "digest", "n_unique", "listed", F.posexplode("prefix").alias("place", "token")
    )
    stats = postings.groupBy("token").agg(
        F.min(F.struct("n_unique", "digest")).alias("first"), F.count("*").alias("n")
    )
    hosts = scratch.stage(
        stats.where(F.col("n") > 1).select(
            "token", F.xxhash64("first.digest").alias("host")
        )
    )
    assignments = scratch.stage(
        lookup_join(postings, hosts, "token", spread_by="digest", how="inner")
        .groupBy("digest", "listed", "host")
        .agg(F.collect_list("place").alias("hosted"))
    )
    load = F.sum(F.greatest("listed", F.lit(_TILE_SET_TOKENS))) / (
        tile_sets * _TILE_SET_TOKENS
    )
    tile_counts = assignments.groupBy("host").agg(
        F.least(F.ceil(load), F.count("*")).alias("tiles")
    )
    skewed_hosts = scratch.stage(tile_counts.where(F.col("tiles") > 1))
    n_tiles = F.coalesce("tiles", F.lit(1))
    return (
        lookup_join(assignments, skewed_hosts, "host", spread_by="digest")
        .join(sets.drop("listed"), "digest")
        .withColumn("tile", F.pmod(F.xxhash64("digest"), n_tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .drop("listed", "tiles", "other")
    )


def _join_cell(cell: pa.Table, percent: int) -> pa.Table:
    """Self-join one cell, returning a component representative and a link count for each set with a match.

    A pair can appear in several cells. To avoid double counting, it is counted only under the host of its first
    shared shingle, and only in the cell for its two tiles.
    """
    index = SetIndex(
        *flatten_lists(cell["tokens"]), cell["n_shingles"].to_numpy(), percent
    )
    hosted_positions, hosted_bounds = flatten_lists(cell["hosted"])
    ids, copies, tiles = (
        cell[name].to_numpy() for name in ("set_id", "copies", "tile")
    )
    is_single_tile = cell["low"][0] == cell["high"][0]
    roots = np.full(len(ids), -1)
    n_links = np.zeros(len(ids), np.int64)
    for set_idx, root, matches in index.answers():
        if len(matches):
            roots[set_idx] = root
            neighbors = (
                matches if is_single_tile else matches[tiles[matches] != tiles[set_idx]]
            )
            positions = hosted_positions[
                hosted_bounds[set_idx] : hosted_bounds[set_idx + 1]
            ]
            n_links[set_idx] = copies[
                neighbors[np.isin(index.first_shared(set_idx, neighbors), positions)]
            ].sum()
    linked = np.flatnonzero(roots >= 0)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots[linked], ids[linked])
    return pa.table(
        {
            "digest": cell["digest"].take(linked),
            "set_id": ids[linked],
            "linked_id": min_ids[roots[linked]],
            "n_links": n_links[linked],
        }
    )


def _assign_components(
    collapsed_sets: DataFrame, links: DataFrame, percent: int
) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each ``digest`` whose documents have at least one link."""
    roots = connected_components(links.select("set_id", "linked_id")).toDF(
        "set_id", "root"
    )
    external_link_counts = links.groupBy("digest").agg(
        F.sum("n_links").alias("to_others")
    )
    n_shared = F.col("listed").cast("bigint")
    has_internal_links = 100 * n_shared >= percent * (
        2 * F.col("n_shingles") - n_shared
    )
    n_links = F.when(has_internal_links, F.col("copies") - 1).otherwise(0) + F.coalesce(
        "to_others", F.lit(0)
    )
    return (
        collapsed_sets.join(external_link_counts, "digest", "left")
        .where(n_links > 0)
        .join(roots, "set_id", "left")
        .select(
            "digest",
            F.coalesce("root", "set_id").alias("component_id"),
            n_links.alias("n_links"),
        )
    )
