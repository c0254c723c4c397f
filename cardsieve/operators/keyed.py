"""Joins and aggregations by key that tolerate data skew."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from cardsieve.functions import ColumnOrName
from cardsieve.operators.shaping import alias_columns
from cardsieve.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 1_000_000
MAX_SALTED_KEYS = 1_000
# Offsets of the 6-bit slices of a key's hash that select its bits in a Bloom filter word.
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with a plan that lets adaptive query execution split skewed partitions.

    Spark only splits a skewed join that has its own shuffles. It skips the optimisation if either
    side has just been grouped by the join key, or if the result is about to be, which is how most
    lookups are used. Adding a hash of the key to the join keys gives the join its own partitioning,
    and a selective eight-byte sort prefix when ids share their leading characters.
    """
    key_hash = xxhash64(*keys)
    joined = rows.withColumn("_key_hash", key_hash).join(
        lookup.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def broadcast_or_shuffle_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, lookup_count: int
) -> DataFrame:
    """Join a narrow lookup table by broadcast if `lookup_count` is small enough, else by shuffle."""
    if lookup_count <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    return lookup_join(rows, lookup, keys, how)


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop non-matching rows ahead of a shuffle, if `lookup` is small enough to broadcast.

    Only key hashes are broadcast. Non-matching rows may remain, so an exact join must follow.
    """
    if lookup.count() > MAX_BROADCAST_ROWS:
        return rows
    hashes = broadcast(lookup.select(xxhash64(*keys).alias("_wanted")).distinct())
    return rows.join(hashes, xxhash64(*keys) == col("_wanted"), "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those that may match `lookup` and those that cannot.

    Each lookup key sets a few bits in one of at most `MAX_BROADCAST_ROWS` words, so the broadcast
    size is bounded regardless of key count. More keys only raise the false positive rate in the
    first DataFrame, which still requires an exact join.
    """
    key_hash = xxhash64(*keys)
    one = lit(1).cast("bigint")
    word_index = pmod(key_hash, lit(MAX_BROADCAST_ROWS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BLOOM_FILTER_SHIFTS
    )
    bits = (call_function("shiftleft", one, position) for position in bit_positions)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = coalesce(col("_bits").bitwiseAND(mask) == mask, lit(False))
    candidates = joined.filter(may_match)
    unmatched = joined.filter(~may_match)
    return candidates.select(*rows.columns), unmatched.select(*rows.columns)


def salts_for_hot_keys(rows: DataFrame, key: str) -> dict[str, int]:
    """Return salt counts for the most frequent keys that exceed the average partition size."""
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    top_k = call_function("approx_top_k", key, lit(min(n_partitions, MAX_SALTED_KEYS)))
    key_counts, total = rows.agg(top_k, F.count("*")).first()
    salt_counts = {
        value: math.ceil(count * n_partitions / total) for value, count in key_counts
    }
    return {value: n_salts for value, n_salts in salt_counts.items() if n_salts > 1}


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Keep each key's first row by `order`, with any `aggregates` over all the key's rows.

    Partial aggregation means each task emits one row per key, regardless of duplicates. The
    aggregation is sort-based, and the leading hash makes the sort cheap.
    """
    value_columns = [column for column in rows.columns if column not in keys]
    first_row = min_by(struct(*value_columns), struct(*order))
    return (
        rows.groupBy(xxhash64(*keys), *keys)
        .agg(*alias_columns(_first=first_row, **aggregates))
        .select(*keys, "_first.*", *aggregates)
    )


def distinct_transactions(
    transactions: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Deduplicate to one row per `message_id`, keeping only the requested columns.

    Rows that share a message id are duplicates. Projecting first keeps the shuffle small, and
    DISTINCT uses a hash aggregation, whereas `dropDuplicates` on the id would sort.
    """
    return transactions.select(
        "message_id", *columns, *alias_columns(**derived)
    ).distinct()
