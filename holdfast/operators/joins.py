"""Lookup joins that handle any table size and key skew by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.functions.literals import quoted
from holdfast.session import get_shuffle_partitions

BROADCAST_BYTES = 64 * 2**20
HOT_KEY_SHARE = 0.001
HOT_KEY_ROWS = 100
SALTS_PER_PARTITION = 4
STREAM_SALTS = 16
_ROW_OVERHEAD_BYTES = 64


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Scan ``df`` and return whether its estimated size as a hash table is at most ``limit`` bytes."""
    row_bytes = octet_length(
        concat_ws("", *[col(name).cast("string") for name in df.columns])
    )
    (total_bytes,) = df.agg(zeroifnull(F.sum(row_bytes + _ROW_OVERHEAD_BYTES))).first()
    return total_bytes <= limit


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    limit: int = BROADCAST_BYTES,
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per join key.

    Broadcasts the lookup table if it is at most ``limit`` bytes, and otherwise falls back to ``salted_join``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df, limit):
        return df.join(broadcast(lookup_df), join_keys, how)
    return salted_join(df, lookup_df, join_keys, how, row_key)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Shuffle-join ``df`` to ``lookup_df``, which has one row per key, salting hot keys to split them across tasks.

    Keys with more than ``HOT_KEY_SHARE`` of the rows, and more than ``HOT_KEY_ROWS``, are salted over all partitions.
    Hot keys cannot be detected in a streaming DataFrame, so every key is salted ``STREAM_SALTS`` ways.

    The salt is a hash of ``row_key``, the columns that uniquely identify a row. If omitted, all columns and the input
    partition ID are hashed, so duplicate rows keep their existing distribution. Neither hash depends on row order,
    which can change when a task is retried.
    """
    if df.isStreaming:
        is_hot, num_salts = lit(True), STREAM_SALTS
    else:
        key_hash_sql = f"xxhash64({', '.join(map(quoted, join_keys))})"
        is_hot = _is_in(
            key_hash_sql,
            _find_hot_key_hashes(df.selectExpr(f"{key_hash_sql} AS digest")),
        )
        num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)

    row_hash = (
        xxhash64(*row_key)
        if row_key
        else xxhash64(*map(quoted, df.columns), spark_partition_id())
    )
    salted_df = df.withColumn(
        "_salt", when(is_hot, pmod(row_hash, lit(num_salts)).cast("int")).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _find_hot_key_hashes(hashes_df: DataFrame) -> list[int]:
    """Find frequent ``digest`` values with a sketch, then count them to avoid replicating rows for false positives."""
    (candidates,) = hashes_df.freqItems(["digest"], HOT_KEY_SHARE).first()
    counts = (
        hashes_df.groupBy(
            when(_is_in("digest", candidates), col("digest")).alias("proposal")
        )
        .count()
        .collect()
    )
    threshold = max(HOT_KEY_ROWS, HOT_KEY_SHARE * sum(count for _, count in counts))
    return [
        key_hash
        for key_hash, count in counts
        if key_hash is not None and count > threshold
    ]


def _is_in(expression: str, values: Sequence[int]) -> Column:
    return expr(
        f"{expression} IN ({', '.join(map(str, values))})" if values else "false"
    )
