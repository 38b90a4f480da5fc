"""Match abbreviated and misspelled product names using blocking keys instead of pairwise comparison.

Each name is reduced to a bag of words, ignoring word order and punctuation. Two bags can only be
variants if they differ in a single word, so blocking keys combine a word's prefixes and single-character
deletions with a hash of the remaining words. Each candidate is compared only with the top-ranked word
in its block, which keeps the cost linear regardless of how many names are similar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup_join
from tillworks.sources.scratch import ScratchDir

# Typo matching skips shorter words and words with digits, which often legitimately differ by one character.
MIN_TYPO_LENGTH = 4

# Across stock codes, a correction must appear in at least this many times as many names as the typo.
TYPO_FREQUENCY_RATIO = 10

_WORD_PATTERN = r"[\p{L}\p{M}]+|\p{N}+(?:[.,]\p{N}+)*"
_ABBREVIATION_PATTERN = r"([\p{L}\p{M}]+)\."
_HASH_SUM_TYPE = "decimal(38,0)"


def bag_of_words_hash(name: Column) -> Column:
    """Return an order-independent hash of a name's tokens, or a hash of the name itself if it has none."""
    return F.xxhash64(
        F.coalesce(
            F.nullif(F.array_join(F.sort_array(tokenize_name(name)), " "), F.lit("")),
            name,
        )
    )


def match_name_variants(names: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each variant ``bag`` to its preferred ``target`` bag, with the ``kind`` of match.

    Expects the columns stock_code, name, bag and lines. Each bag gets at most one target, so an ambiguous
    variant can never merge two products. Matches within the same stock code take precedence over
    matches across all names (null scope).
    """
    tokens = _find_variant_candidates(names, scratch).withColumn(
        "scope", F.explode(F.array("stock_code", F.lit(None)))
    )
    full_words = tokens.where(~F.col("is_cut"))
    typos = scratch.stage(_match_typos(full_words, scratch))
    non_typos = lookup_join(
        full_words,
        typos.select("bag").distinct(),
        "bag",
        spread_by="stock_code",
        how="left_anti",
    )
    matches = _match_abbreviations(
        tokens.where("is_cut"), non_typos, scratch
    ).unionByName(typos)
    best_match = F.min(F.struct(F.isnull("scope"), "kind", "target"))
    return (
        matches.where(F.col("bag") != F.col("target"))
        .groupBy("bag")
        .agg(best_match["target"].alias("target"), best_match["kind"].alias("kind"))
    )


def _find_variant_candidates(names: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return one row per word whose ``context`` (a hash of the name's other words) also occurs with another word.

    A name ending in a full stop may have had a whole word truncated, so it also gets an empty token.
    """
    name, word = F.col("name"), F.col("word")
    hash_sum = F.aggregate(
        "words",
        F.lit(0).cast(_HASH_SUM_TYPE),
        lambda acc, token: (acc + F.xxhash64(token)).cast(_HASH_SUM_TYPE),
    )
    abbreviations = F.regexp_extract_all(name, F.lit(_ABBREVIATION_PATTERN), 1)
    words = F.when(name.endswith("."), F.array_append("words", "")).otherwise(
        F.col("words")
    )
    tokens = scratch.stage(
        names.withColumn("words", tokenize_name(name))
        .withColumns({"all_hashes": hash_sum, "cut_words": abbreviations})
        .withColumn("word", F.explode(F.array_distinct(words)))
        .select(
            "stock_code",
            "bag",
            "lines",
            word,
            ((word == "") | F.array_contains("cut_words", word)).alias("is_cut"),
            F.xxhash64(
                F.col("all_hashes") - F.when(word == "", 0).otherwise(F.xxhash64(word))
            ).alias("context"),
        )
    )
    word_counts = tokens.groupBy("word").agg(F.count("*").alias("word_uses"))
    candidates = lookup_join(
        tokens,
        _find_keys_with_multiple_words(tokens, "context"),
        "context",
        spread_by="stock_code",
        how="left_semi",
    )
    return scratch.stage(
        lookup_join(
            candidates, word_counts, "word", spread_by="stock_code", keys_from=tokens
        )
    )


def _match_typos(full_words: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Match words to a more frequent word in the same context that is one edit away or an anagram."""
    word = F.col("word")
    pos = F.col("at")
    top_word = F.col("leader")
    candidates = full_words.where(
        (F.length(word) >= MIN_TYPO_LENGTH) & ~word.rlike(r"\p{N}")
    )
    deletions = _with_blocking_key(
        _explode_char_positions(candidates),
        F.concat(F.left(word, pos), F.substr(word, pos + 2)),
    )
    shared_keys = scratch.stage(_find_keys_with_multiple_words(deletions, "key"))
    similar = scratch.stage(
        lookup_join(
            deletions, shared_keys, "key", spread_by="stock_code", how="left_semi"
        )
    )
    top_words = similar.groupBy("key").agg(
        F.max(F.struct("word_uses", "lines", "word", "bag")).alias("leader")
    )
    is_near_match = (F.levenshtein(word, top_word["word"], 1) == 1) | (
        sorted_chars(word) == sorted_chars(top_word["word"])
    )
    is_confident = F.isnotnull("scope") | (
        top_word["word_uses"] >= F.col("word_uses") * TYPO_FREQUENCY_RATIO
    )
    return (
        lookup_join(similar, top_words, "key", spread_by="stock_code", how="inner")
        .where((word != top_word["word"]) & is_confident & is_near_match)
        .select(
            "bag", top_word["bag"].alias("target"), "scope", F.lit("typo").alias("kind")
        )
    )


def _match_abbreviations(
    abbreviations: DataFrame, full_words: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Match each word ending in a full stop to its unique prefix completion in the same context, if any.

    A fully truncated word is matched only against names with the same stock code.
    """
    word = F.col("word")
    keyed_abbrevs = _with_blocking_key(
        abbreviations.where((word != "") | F.isnotnull("scope")), word
    )
    prefixes = _with_blocking_key(
        _explode_char_positions(full_words), F.left(word, "at")
    )
    completions = scratch.stage(
        lookup_join(
            prefixes,
            keyed_abbrevs.select("key").distinct(),
            "key",
            spread_by="stock_code",
            how="left_semi",
        )
        .groupBy("key")
        .agg(
            F.min("bag").alias("target"),
            (F.min("bag") == F.max("bag")).alias("is_unambiguous"),
        )
        .where("is_unambiguous")
    )
    matches = lookup_join(
        keyed_abbrevs, completions, "key", spread_by="stock_code", how="inner"
    )
    return matches.select("bag", "target", "scope", F.lit("abbreviation").alias("kind"))


def _explode_char_positions(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("word"))))


def _with_blocking_key(tokens: DataFrame, word_fragment: Column) -> DataFrame:
    return tokens.withColumn("key", F.xxhash64("scope", "context", word_fragment))


def _find_keys_with_multiple_words(tokens: DataFrame, key: str) -> DataFrame:
    word_hash = F.xxhash64("word")
    return (
        tokens.groupBy(key)
        .agg((F.min(word_hash) < F.max(word_hash)).alias("differs"))
        .where("differs")
        .select(key)
    )


def tokenize_name(name: Column) -> Column:
    return F.regexp_extract_all(name, F.lit(_WORD_PATTERN), 0)


def sorted_chars(word: Column) -> Column:
    return F.sort_array(F.split(word, ""))
