"""Entity resolution for counterparty names.

An IBAN identifies a counterparty, whose canonical name is the one most often used with it. A name without an IBAN is
assigned to a counterparty if it matches exactly one: by exact name, by prefix, or within one typo. Names with no
match or an ambiguous match are clustered with their variants into separate counterparties.

Blocking avoids pairwise comparison. Each name is indexed under a few keys that its variants share, and the index is
aggregated to one row per key before the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    md5,
    nullif,
    posexplode,
    regexp_replace,
    split,
    struct,
    trim,
    unhex,
    upper,
    when,
    xxhash64,
)

from tallylake.functions.hashing import HashKey
from tallylake.functions.text import is_non_empty, normalize_iban
from tallylake.operators.dedup import first_per_key
from tallylake.operators.graph import connected_components
from tallylake.operators.skew import lookup
from tallylake.sources.scratch import materialize

# Affixes added by payment terminals: a processor prefix such as "TILL*" or a branch number suffix such as "#12".
_TERMINAL_AFFIX_PATTERN = r"\A\s*[\p{L}\p{N}]{1,12} ?\*|#\s*[0-9]+\s*\z"


def clean_name(name: Column) -> Column:
    """Strip payment terminal affixes and normalise whitespace. Return null if the result is empty."""
    cleaned = trim(
        regexp_replace(regexp_replace(name, _TERMINAL_AFFIX_PATTERN, ""), r"\s+", " ")
    )
    return nullif(cleaned, lit(""))


def resolve_counterparties(transactions: DataFrame, key: HashKey) -> DataFrame:
    """Return one row per counterparty, spelling and match type, with its ``canonicalName`` and ``txCount``.

    ``matchedBy`` is iban, same_name, similar_name, or name_only for a counterparty that has no known IBAN.
    ``counterpartyId`` is the pseudonym of the normalised IBAN, or of the name if there is no IBAN.
    """
    cleaned_name = clean_name(col("counterpartyName"))
    spellings = materialize(
        transactions.filter(is_non_empty("counterpartyName"))
        .groupBy("counterpartyName", "counterpartyIban")
        .agg(count("*").alias("txCount"))
        .withColumns(
            {
                "iban": nullif(normalize_iban("counterpartyIban"), lit("")),
                "tidy": cleaned_name,
            }
        )
        .filter(col("tidy").isNotNull())
        .select(
            "counterpartyName", "iban", "tidy", upper("tidy").alias("name"), "txCount"
        )
    )
    with_iban = spellings.filter(col("iban").isNotNull()).withColumnRenamed(
        "iban", "entity"
    )
    without_iban = spellings.filter(col("iban").isNull()).drop("iban")
    matches = materialize(
        _match_names(_uses(without_iban, "name"), _uses(with_iban, "entity", "name"))
    )
    matched_by_name = lookup(without_iban, matches, ["name"])
    resolved = materialize(
        with_iban.withColumn("matchedBy", lit("iban")).unionByName(matched_by_name)
    )
    return (
        lookup(resolved, _canonical_names(resolved), ["entity"])
        .groupBy("entity", "canonicalName", "counterpartyName", "matchedBy")
        .agg(F.sum("txCount").alias("txCount"))
        .withColumn("entity", key.digest("entity"))
        .withColumnRenamed("entity", "counterpartyId")
    )


def _uses(spellings: DataFrame, *keys: str) -> DataFrame:
    return spellings.groupBy(*keys).agg(F.sum("txCount").alias("txCount"))


def _name_sort_key() -> Column:
    """Sort the best canonical candidate first: most frequent, then longest, as corrupted names tend to be shorter."""
    return struct(
        (-col("txCount")).alias("uses"), (-length("name")).alias("length"), "name"
    )


def _canonical_names(resolved: DataFrame) -> DataFrame:
    """Return each entity's top-ranked name in its most frequent spelling, breaking ties in favour of mixed case."""
    names = (
        _uses(resolved, "entity", "name", "tidy")
        .groupBy("entity", "name")
        .agg(
            F.max(struct("txCount", "tidy"))["tidy"].alias("canonicalName"),
            F.sum("txCount").alias("txCount"),
        )
    )
    return first_per_key(names, ["entity"], [_name_sort_key()]).select(
        "entity", "canonicalName"
    )


def _match_names(unresolved: DataFrame, known: DataFrame) -> DataFrame:
    """Return the ``entity`` and ``matchedBy`` for each name that has no IBAN."""
    bounds = [F.min("entity").alias("low"), F.max("entity").alias("high")]
    exact = unresolved.select("name").join(
        known.groupBy("name").agg(*bounds, lit("same_name").alias("matchedBy")), "name"
    )
    canonical = first_per_key(known, ["entity"], [_name_sort_key()])
    fuzzy = _find_similar_names(
        unresolved,
        _add_blocking_keys(canonical, all_starts=True).groupBy("key").agg(*bounds),
    )
    fuzzy = fuzzy.groupBy("name").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    candidates = exact.union(fuzzy.withColumn("matchedBy", lit("similar_name")))
    matched = materialize(
        first_per_key(candidates, ["name"], ["matchedBy"])
        .filter(col("low") == col("high"))
        .select("name", col("low").alias("entity"), "matchedBy")
    )
    return matched.union(
        _cluster_names(materialize(unresolved.join(matched, "name", "left_anti")))
    )


def _cluster_names(names: DataFrame) -> DataFrame:
    """Link each name to its top-ranked similar name and treat each connected component as one counterparty."""
    top_names = (
        _add_blocking_keys(names, all_starts=True)
        .groupBy("key")
        .agg(F.min(_name_sort_key()).alias("leader"))
    )
    edges = (
        _find_similar_names(names, top_names)
        .groupBy(col("name").alias("src"))
        .agg(F.min("leader")["name"].alias("dst"))
    )
    clusters = connected_components(edges).withColumnRenamed("node", "name")
    entity = concat(lit("name:"), coalesce("component", "name"))
    return names.join(clusters, "name", "left").select(
        "name", entity.alias("entity"), lit("name_only")
    )


def _find_similar_names(names: DataFrame, index: DataFrame) -> DataFrame:
    return lookup(
        _add_blocking_keys(names, all_starts=False),
        materialize(index),
        ["key"],
        "inner",
    )


def _add_blocking_keys(names: DataFrame, all_starts: bool) -> DataFrame:
    """Add blocking keys for each name and its single-character deletions, so names one typo apart share a key.

    The full name also gets a prefix key. With ``all_starts`` so does every shorter prefix, to match truncated names.
    A key is the XOR of its (character, position) hashes, so cumulative XORs produce all keys in one pass.
    """
    name_window = Window.partitionBy("nameHash").orderBy("place")
    running_frame = name_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    char_hash, shifted_hash = (
        xxhash64("character", col("place") - shift) for shift in (0, 1)
    )
    prefix_hash = bit_xor(char_hash).over(running_frame)
    is_last = col("place") == F.max("place").over(full_frame)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(full_frame)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_frame))
    )
    deletion_hash = prefix_hash.bitwiseXOR(char_hash).bitwiseXOR(suffix_hash)
    keys = array(
        deletion_hash,
        when(is_last, prefix_hash),
        when(is_last | lit(all_starts), xxhash64(prefix_hash)),
    )

    hashed_names = names.withColumn("nameHash", unhex(md5("name")))
    characters = posexplode(split("name", "")).alias("place", "character")
    name_chars = (
        hashed_names.select("nameHash", "name")
        .distinct()
        .select("nameHash", characters)
    )
    blocking_keys = name_chars.select("nameHash", keys.alias("keys")).select(
        "nameHash", explode("keys").alias("key")
    )
    # Exclude key 0: it represents the empty string, produced by a deletion from a single-character name.
    return hashed_names.join(blocking_keys.filter(col("key") != 0), "nameHash").drop(
        "nameHash"
    )
