"""Skew-resistant joins for data where a few keys dominate the larger side."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.functions.columns import derive, aliased_columns
from voltspan.workspace import stage

MAX_BROADCAST_BYTES = 64 * 2**20

# Limits the keys collected to the driver. Any key beyond the limit has less than 0.1% of the rows.
MAX_SALTED_KEYS = 1_000

_MIN_ROWS_PER_SALT = 100
_BROADCAST_ROW_OVERHEAD = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it is small and :func:`salted_join` otherwise."""
    lookup_df, is_small = _materialize_and_check_size(lookup_df)
    return (
        df.join(F.broadcast(lookup_df), key, how)
        if is_small
        else salted_join(df, lookup_df, key, spread_by, how)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is small enough. Intended for joins without hot keys."""
    df, is_small = _materialize_and_check_size(df)
    return F.broadcast(df) if is_small else df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left ``df.join(lookup_df, key, how)``, salting hot keys to distribute them across tasks.

    A hot key's salt count is proportional to its row count. Each row's salt is a hash of the ``spread_by`` columns.
    Pass ``sizes`` if the row ``count`` per key is already known; otherwise ``df`` is read twice.
    """
    sizes = df.groupBy(key).count() if sizes is None else sizes
    key_hash_expr = f"xxhash64({key})"
    salt_counts = _compute_salt_counts(
        sizes.select(*aliased_columns(key=key_hash_expr, size="count"))
    )
    if not salt_counts:
        return df.join(lookup_df, key, how)
    hot_key_hashes = ", ".join(f"{key_hash}L" for key_hash in salt_counts)
    map_entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
    )
    num_salts_expr = f"IF({key_hash_expr} IN ({hot_key_hashes}), map({map_entries})[{key_hash_expr}], 1)"
    salted_df = derive(
        df, _salt=f"pmod(hash({', '.join(spread_by)}), {num_salts_expr})"
    )
    replicated_df = derive(
        lookup_df, _salt=f"explode(sequence(0, {num_salts_expr} - 1))"
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    row_bytes = f"octet_length(STRING(struct({', '.join(df.columns)}))) + {_BROADCAST_ROW_OVERHEAD}"
    df = stage(df, "lookup")
    (total_bytes,) = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()
    return df, total_bytes <= MAX_BROADCAST_BYTES


def _compute_salt_counts(sizes: DataFrame) -> dict[int, int]:
    """Return the salt count each hot key needs so that no salt exceeds half an average shuffle partition."""
    top_keys_df = sizes.orderBy("size", ascending=False).limit(MAX_SALTED_KEYS)
    row_counts = dict(
        top_keys_df.union(sizes.selectExpr("NULL", "coalesce(sum(size), 0)")).collect()
    )
    num_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(row_counts.pop(None) / (2 * num_partitions), _MIN_ROWS_PER_SALT)
    return {
        key: math.ceil(size / rows_per_salt)
        for key, size in row_counts.items()
        if size > rows_per_salt
    }
