"""Exact deduplication by deterministic block naming, using only DataFrame functions.

Each text is split into fixed-size blocks, which are sorted to give every distinct block a unique integer id.
Adjacent ids are then paired and assigned new ids in the same way, level by level, until each text is reduced
to a single id (Karp, Miller and Rosenberg, STOC 1972). Hashes only choose the bucket a block is sorted in, so
two texts get the same content id if and only if they are equal.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.documents import precedence, sanitize_text
from tillworks.operators.frames import union_all
from tillworks.operators.joins import HotKeys, lookup_join
from tillworks.sources.scratch import ScratchDir, stage

BLOCK_CHARS = 1024

# Symbols are sorted within buckets. The count is fixed so that ids do not depend on the cluster size.
_NUM_BUCKETS = 1 << 24

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]"


def find_exact_duplicates(
    docs: DataFrame, block_characters: int = BLOCK_CHARS
) -> DataFrame:
    """Group documents whose texts are equal after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id in its group), ``group_size``,
    ``kept``, ``text_sha256`` (of the normalized text), ``identity`` (the group's integer content id) and
    ``text_hash`` (of the raw text, to distinguish rows that share an id).

    Null text is treated as empty. Exactly one row per group is kept, even if rows repeat; a row with a null id
    is kept only if all ids in its group are null. Other columns are ignored, and empty input gives empty output.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        blocks = scratch.stage(_split_into_blocks(docs, block_characters))
        doc_metadata = blocks.where(F.col("position") == 0).select("row", "head.*")
        members = stage(doc_metadata.join(_compute_content_ids(blocks, scratch), "row"))
    first_member = F.min(F.struct(precedence().alias("precedence"), "doc_id", "row"))
    groups = members.groupBy("identity").agg(
        first_member.alias("first"), F.count("*").alias("group_size")
    )
    duplicate_groups = stage(groups.where(F.col("group_size") > 1))
    return lookup_join(members, duplicate_groups, "identity", spread_by="row").select(
        "doc_id",
        F.coalesce("first.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
        "identity",
        "text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, block_characters: int = BLOCK_CHARS
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all columns unchanged.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    kept_keys = (
        find_exact_duplicates(docs, block_characters)
        .where("kept")
        .select(_row_key(F.col("text_hash")))
    )
    keyed_docs = docs.select(
        _row_key(F.xxhash64("text")), F.struct("*").alias("document")
    )
    return (
        keyed_docs.join(stage(kept_keys), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("document.*")
    )


def _row_key(text_hash: Column) -> Column:
    """Build a single string join key, so null ids match and ``dropDuplicates`` reuses the join's partitioning."""
    return F.concat_ws(":", "doc_id", text_hash).alias("key")


def _split_into_blocks(docs: DataFrame, block_characters: int) -> DataFrame:
    """Explode each ``row`` into ``length`` level-0 symbols. The first carries the document metadata in ``head``."""
    normalized = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.regexp_replace(sanitize_text(), _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
            "text"
        ),
    )
    with_blocks = normalized.select(
        "row",
        F.struct("doc_id", "text_hash", F.sha2("text", 256).alias("text_sha256")).alias(
            "head"
        ),
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_characters}}}"), 0).alias(
            "blocks"
        ),
    )
    with_length = with_blocks.withColumn(
        "length", F.greatest(F.size("blocks"), F.lit(1))
    )
    return with_length.select(
        "row",
        "head",
        "length",
        F.posexplode_outer("blocks").alias("position", "symbol"),
    ).select(
        "row",
        "length",
        F.coalesce("position", F.lit(0)).alias("position"),
        F.coalesce("symbol", F.lit("")).alias("symbol"),
        F.when(F.coalesce("position", F.lit(0)) == 0, F.col("head")).alias("head"),
    )


def _compute_content_ids(blocks: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Compute the ``identity`` of each ``row`` from its final symbol id and the level at which that is reached."""
    (max_length,) = blocks.agg(F.coalesce(F.max("length"), F.lit(1))).first()
    symbols, ids_by_level = blocks.drop("head"), []
    for level in range((max_length - 1).bit_length() + 1):
        pairs = scratch.stage(_pair_adjacent_ids(_assign_symbol_ids(symbols, scratch)))
        content_id = F.shiftleft("symbol.left", 5) + level
        ids_by_level.append(
            pairs.where("finished").select("row", content_id.alias("identity"))
        )
        symbols = pairs.where(~F.col("finished")).drop("finished")
    return union_all(ids_by_level)


def _assign_symbol_ids(symbols: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Replace each ``symbol`` with an integer id (``name``) built from its bucket and its rank in that bucket.

    To avoid skew, each hot symbol is sorted only once and its id is broadcast-joined to its occurrences. The
    number of hot symbols is bounded by the partition count, and their size is fixed.
    """
    is_hot = HotKeys(symbols, "symbol").is_hot("symbol")
    hot_rows = symbols.where(is_hot)
    bucketed = union_all(
        [symbols.where(~is_hot), hot_rows.select("symbol").distinct()]
    ).withColumn("bucket", F.pmod(F.xxhash64("symbol"), F.lit(_NUM_BUCKETS)))
    rank = (
        F.dense_rank()
        .over(Window.partitionBy("bucket").orderBy("symbol"))
        .cast("bigint")
    )
    is_placeholder = F.col("row").isNull()
    with_ids = scratch.stage(
        bucketed.withColumn("name", rank * _NUM_BUCKETS + F.col("bucket"))
        .withColumn("symbol", F.when(is_placeholder, F.col("symbol")))
        .drop("bucket")
    )
    hot_ids = with_ids.where(is_placeholder).select("symbol", "name")
    return union_all(
        [with_ids.where(~is_placeholder), hot_rows.join(F.broadcast(hot_ids), "symbol")]
    ).drop("symbol")


def _pair_adjacent_ids(symbol_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level's symbols. If the count is odd, the last id is paired with null."""
    left, right = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    )
    return symbol_ids.groupBy("row", F.shiftright("position", 1).alias("position")).agg(
        F.shiftright(F.max("length") + 1, 1).alias("length"),
        F.struct(left.alias("left"), right.alias("right")).alias("symbol"),
        (F.max("length") == 1).alias("finished"),
    )
