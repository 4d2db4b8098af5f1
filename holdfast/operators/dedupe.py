"""Remove duplicate and superseded rows. Map-side partial aggregation means hot keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, max_by, struct


def deduplicate_by_key(
    df: DataFrame, key_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row of ``key_col`` and ``columns`` per key, assuming redelivered rows are exact duplicates."""
    return df.select(key_col, *columns).distinct()


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Return the full row with the highest version for each key. If set, ``count_col`` holds the key's input row count."""
    value_cols = [name for name in df.columns if name not in key_cols]
    count_aggs = [count("*").alias(count_col)] if count_col else []
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(*version_cols)).alias("_latest"), *count_aggs
    )
    output_cols = [
        name if name in key_cols else f"_latest.`{name}`" for name in df.columns
    ]
    return latest_df.select(*output_cols, *([count_col] if count_col else []))
